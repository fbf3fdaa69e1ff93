"""Near-duplicate embeddings: binary codes by iterative quantisation, multi-index Hamming tables, exact reranking.

Rotations are learned on a bounded sample so that the signs of the rotated vectors lose little of them. The signs are a
vector's code, cut into keys somewhat longer than the logarithm of the number of vectors; each key has a table of its
own. There are as many keys as it takes for nearly all pairs at the threshold to agree in one. Vectors with an equal key
meet in a bucket, where the original vectors decide in double precision; a pair counts in the first table that it shares.
Buckets return counts and one link for each member, not pairs, and large buckets are split into blocks of members that
meet pairwise. Equal vectors are searched once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import components
from ledgerloom.llm.files import saved

#: Share of pairs right at the threshold that the keys must find, measured on the sample.
RECALL = 0.99
#: Most keys of a vector.
TABLES = 200
#: Members of a block of a large bucket, and rows that one group of buckets holds on average.
BLOCK, TOGETHER = 300, 5_000


def rotation(sample: np.ndarray, seed: int, rounds: int = 15) -> np.ndarray:
    """A projection of centred vectors whose signs lose little of them; each seed gives another."""
    axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(axes), len(axes))))[0]
    own = sample @ axes
    for _ in range(rounds):
        u, _, v = np.linalg.svd(own.T @ np.where(own @ turn >= 0, 1.0, -1.0))
        turn = u @ v
    return axes @ turn


def _partners(sample: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Up to 4,000 pairs of unit vectors at the given cosine: half differ in any direction, half as the sample's vectors do."""
    rng = np.random.default_rng(0)
    own = sample[rng.permutation(len(sample))[:2000]]
    away = np.concatenate([rng.normal(size=own.shape), sample[rng.integers(0, len(sample), len(own))] - sample[rng.integers(0, len(sample), len(own))]])
    own = np.concatenate([own, own])
    away -= (away * own).sum(1, keepdims=True) * own
    size = np.linalg.norm(away, axis=1, keepdims=True)
    usable = size[:, 0] > 1e-9
    return own[usable], cosine * own[usable] + math.sqrt(1 - cosine**2) * away[usable] / size[usable]


def learn(sample: np.ndarray, cosine: float, bits: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Mean, projections, and number and length of the keys that find ``RECALL`` of the pairs at the threshold.

    Keys have ``bits`` bits, or half as many as often as ``TABLES`` keys are too few; without bits, all vectors meet.
    """
    mean, (x, y) = sample.mean(0), _partners(sample, cosine)
    turns, differ = [], np.zeros((len(x), 0), bool)
    while bits and len(x):
        found = np.zeros(len(x), bool)
        for table in range(TABLES):
            while differ.shape[1] < (table + 1) * bits:
                turns.append(rotation(sample - mean, len(turns)))
                differ = np.concatenate([differ, ((x - mean) @ turns[-1] >= 0) != ((y - mean) @ turns[-1] >= 0)], 1)
            found |= ~differ[:, table * bits : (table + 1) * bits].any(1)
            if found.mean() >= RECALL:
                return mean, np.concatenate(turns, 1)[:, : (table + 1) * bits], table + 1, bits
        bits //= 2
    return mean, np.zeros((len(mean), 0)), 1, 0


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(own: np.ndarray) -> np.ndarray:
    own = own / np.abs(own).max(1, keepdims=True)
    return own / np.linalg.norm(own, axis=1, keepdims=True)


def _codes(distinct: DataFrame, size: int, count: int, cosine: float, sample: int, bits: int | None) -> DataFrame:
    """``id`` and ``code``, the keys, of all vectors of one length."""
    own = distinct.where(F.col("size") == size)
    seen = _unit(np.array([r.v for r in own.orderBy(F.xxhash64("id")).limit(sample).select("v").collect()]))
    bits = bits or max(8, min(28, round(math.log2(count)) + 3))
    mean, turns, tables, bits = learn(seen, cosine, bits)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a in range(0, len(whole), 500):
                batch = whole.slice(a, 500)
                signs = (_unit(_matrix(batch.column(1))) - mean) @ turns >= 0
                keys = signs.reshape(len(batch), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
                ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * tables)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(keys.ravel().astype(np.int32)))], ["id", "code"])

    return own.select("id", "v").mapInArrow(encode, "id long, code array<int>")


def _compare(bucket: pd.DataFrame, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Ids of a bucket that link there, how many vectors each links with, and the smallest id that its links reach."""
    unit = _unit(np.stack(bucket["v"].to_numpy()))
    near = unit @ unit.T >= cosine
    if bucket["i"].iat[0] != bucket["j"].iat[0]:
        own = bucket["own"].to_numpy()
        near &= own[:, None] != own[None, :]
    np.fill_diagonal(near, False)
    x, y = np.nonzero(near)
    if not len(x):
        return None
    np.fill_diagonal(near, True)
    code, ids, n = np.stack(bucket["code"].to_numpy()), bucket["id"].to_numpy(), bucket["n"].to_numpy()
    first = (code[x] == code[y]).argmax(1) == bucket["table"].iat[0]
    others = np.bincount(x[first], n[y[first]], len(ids)).astype(np.int64)
    low, before = np.arange(len(ids)), None
    while before is None or (low != before).any():
        before = low
        low = np.where(near, low, len(ids)).min(1)
        low = low[low]
    linked = np.unique(x)
    return ids[linked], others[linked], ids[low[linked]]


def _links(distinct: DataFrame, codes: DataFrame, cosine: float) -> DataFrame:
    """``id``, ``others`` and ``low``: counts of linked vectors to be added up, and links that keep groups together."""
    keys = codes.join(distinct.select("id", "size"), "id").select("id", "size", F.posexplode("code").alias("table", "key"))
    shared = keys.groupBy("size", "table", "key").agg(F.count("*").alias("members")).where("members > 1")
    shared = shared.withColumn("blocks", F.ceil(F.col("members") / BLOCK))
    # Sizes of exploded tables are not known when the join is planned: merge, never broadcast.
    met = keys.join(shared.hint("merge"), ["size", "table", "key"]).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    met = met.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    met = met.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).withColumn("bucket", F.xxhash64("size", "table", "key", "i", "j"))
    met = saved(met.select("id", "table", "own", "i", "j", "bucket"), "buckets")
    together = F.pmod(F.xxhash64("bucket"), F.lit(math.ceil(met.count() / TOGETHER) or 1))
    rows = met.hint("merge").join(distinct.select("id", "n", "v").join(codes, "id"), "id").withColumn("together", together)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        found = [_compare(bucket, cosine) for _, bucket in rows.sort_values("id").groupby("bucket") if len(bucket) > 1]
        found = [f for f in found if f] or [(np.zeros(0, np.int64),) * 3]
        return pd.DataFrame(dict(zip(("id", "others", "low"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return saved(rows.groupBy("together").applyInPandas(join, "id long, others long, low long"), "vector-links")


def near_vectors(vectors: DataFrame, cosine: float = 0.95, sample: int = 5_000, key: str = "vec_id", vector: str = "embedding", bits: int | None = None) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``n_links`` counts the other rows with at least ``cosine``; ``component_id`` is the smallest key that links
    reach. Vectors that are null, empty, zero or hold null or non-finite parts link with nothing. Vectors of
    different lengths do not link; each length is searched by itself. Rows that share a key are vectors of their own and
    have one component; a row without a key links with nothing. ``sample`` vectors of a length, those with the smallest
    hashes of their keys, teach the rotations; all vectors are indexed and searched. ``bits`` is the length of a key, by
    default three more than the logarithm of the number of vectors; it changes the time taken, not the share of links found.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    usable = F.expr("forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(v, x -> x != 0)")
    distinct = rows.where(usable & F.col("id").isNotNull()).groupBy("v").agg(F.min("id").alias("low"), F.count("*").alias("n"))
    # A vector's own hash tells it from others that share its key.
    distinct = saved(distinct.select(F.xxhash64("v", "low").alias("id"), "low", "n", "v", F.size("v").alias("size")), "vectors")
    lengths = [r for r in distinct.groupBy("size").count().collect() if r["count"] > 1]
    if lengths:
        codes = saved(reduce(DataFrame.union, [_codes(distinct, r["size"], r["count"], cosine, sample, bits) for r in lengths]), "codes")
        links = _links(distinct, codes, cosine)
    else:
        links = distinct.select("id", F.col("n").alias("others"), F.col("id").alias("low")).limit(0)
    links_of = distinct.select("id", "low", "n", "v").join(links.groupBy("id").agg(F.sum("others").alias("others")), "id", "left")
    links_of = links_of.join(components(links, "id", "low"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = links_of.groupBy("component").agg(F.min("low").alias("component_id"))
    group = links_of.join(smallest, "component").select("v", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    keyed = F.col("id").isNotNull()
    out = rows.join(group, "v", "left").select(
        F.col("id").alias(key),
        F.coalesce(F.when(keyed, F.col("n_links")), F.lit(0)).cast("long").alias("n_links"),
        F.when(keyed, F.coalesce("component_id", "id")).alias("component_id"),
    )
    return out.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def near_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.95."""
    return near_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
