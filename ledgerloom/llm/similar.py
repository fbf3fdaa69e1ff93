"""Groups of documents whose word shingles are alike: a Jaccard join over prefix trees.

A document's set holds its distinct five-word shingles. Two documents link when their sets' Jaccard
similarity is at least a threshold; linked documents form groups. The join loses no link:

1. Under any fixed order of all shingles, two similar sets share many of the first shingles of both
   (prefix filter). Shingles that only one document has among these first ones are counted, and
   documents with too few shared ones have no partner.
2. Equal sets are joined once, by the smallest id that has them.
3. The *home* of a shingle is the smallest document that holds it. A set's main homes are those of
   most of its shingles; two similar sets share a main home, so the sets of one home form a block.
   A set that has enough shingles from its home links with the home's own document. Such *near* sets
   are one group already, so a large family of copies is never compared pair by pair.
4. The other sets of a block are compared with those that share some of their rarest shingles, directly
   or through other sets. These, ordered from the commonest shingle to the rarest, are stored in a trie,
   which each probe walks once: sets with a common beginning share its overlap, and a subtree is left as
   soon as the remaining lengths cannot reach the threshold. Large blocks are cut into chunks whose pairs
   are joined by separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.components import components
from ledgerloom.llm.encoding import slices
from ledgerloom.llm.files import saved
from ledgerloom.llm.words import mixed, shingle_set, words_of

#: Shingles in one chunk of a block: bounds the memory of a task, not the result.
CHUNK = 400_000


def needed(size: int, percent: int) -> int:
    """The fewest shingles that a set of ``size`` shares with any similar set: at least ``percent`` of its own."""
    return -(-size * percent // 100)


def extra(size: int) -> int:
    """How many shared shingles the first part of a set of ``size`` is long enough to guarantee."""
    return size * 15 // 100 + 1


def _shingles(texts: pa.Array, shingle: int) -> Iterator[tuple[int, np.ndarray]]:
    for a, b in slices(texts, 1 << 20):
        words = words_of(texts.slice(a, b - a), lower=True)
        for i in range(b - a):
            yield a + i, shingle_set(words, i, shingle)


def shingle_sizes(documents: DataFrame, shingle: int) -> DataFrame:
    """``id``, ``n_shingles`` and ``set_key`` (equal for equal sets) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, key = [], []
            for _, own in _shingles(batch.column(1), shingle):
                size.append(len(own))
                key.append(own.sum().tobytes() + mixed(own.view(np.uint64)).sum().tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), pa.array(key, pa.binary())], ["id", "n_shingles", "set_key"])

    return documents.mapInArrow(run, "id long, n_shingles long, set_key binary")


def first_shingles(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``id`` and ``shingle`` for the first shingles of each set, in the order of their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, own_sets, many = [], [], 0
            for i, own in _shingles(batch.column(1), shingle):
                own_sets.append(own[: len(own) - needed(len(own), percent) + extra(len(own))])
                ids.append(np.full(len(own_sets[-1]), i))
                many += len(own_sets[-1])
                if many > 100_000 or i == batch.num_rows - 1:
                    rows = batch.column(0).take(pa.array(np.concatenate(ids)))
                    yield pa.RecordBatch.from_arrays([rows, pa.array(np.concatenate(own_sets))], ["id", "shingle"])
                    ids, own_sets, many = [], [], 0

    return documents.mapInArrow(run, "id long, shingle long")


def full_sets(documents: DataFrame, shingle: int) -> DataFrame:
    """``id`` and the sorted array ``shingles`` of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1), 1 << 20):
                own = [s for _, s in _shingles(batch.column(1).slice(a, b - a), shingle)]
                ends = np.concatenate([[0], np.cumsum([len(s) for s in own])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(ends, np.concatenate(own))], ["id", "shingles"]
                )

    return documents.mapInArrow(run, "id long, shingles array<long>")


class Trie:
    """Sets of ranks stored as runs that leave an earlier set's path where the two begin to differ."""

    def __init__(self, sets: list[np.ndarray]):
        """``sets``: ascending ranks, in lexicographic order."""
        self.sizes = [len(s) for s in sets]
        shared = [0]
        for x, y in zip(sets[:-1], sets[1:], strict=True):
            n = min(len(x), len(y))
            differ = np.flatnonzero(x[:n] != y[:n])
            shared.append(int(differ[0]) if len(differ) else n)
        own = [s[c:] for s, c in zip(sets, shared, strict=True)]
        self.ranks = np.concatenate(own)
        self.ends = np.cumsum([len(s) for s in own])
        # Children of a set's run, by where they leave it, and the largest set below each.
        self.shared, self.children = shared, [[] for _ in sets]
        path: list[int] = []
        self.roots: list[int] = []
        for i, c in enumerate(shared):
            while path and shared[path[-1]] >= c:
                path.pop()
            (self.children[path[-1]] if path else self.roots).append(i)
            path.append(i)
        self.largest = list(self.sizes)
        for i in range(len(sets) - 1, -1, -1):
            self.largest[i] = max([self.sizes[i], *(self.largest[k] for k in self.children[i])])

    def groups(self, group: list[int]) -> list[int]:
        """For each set's subtree, the group that all of its sets are in, or -1."""
        whole = list(group)
        for i in range(len(group) - 1, -1, -1):
            if any(whole[k] != group[i] for k in self.children[i]):
                whole[i] = -1
        return whole

    def similar(self, member: np.ndarray, size: int, percent: int, group: int, whole: list[int]) -> Iterator[int]:
        """Sets whose similarity with a probe of ``size`` reaches ``percent``; ``member`` marks the probe's ranks.

        Subtrees that are known to be wholly in the probe's own ``group`` are left out.
        """
        if all(whole[i] == group for i in self.roots):
            return
        hits = np.concatenate([[0], np.cumsum(member[self.ranks])])
        ends, sizes, shared = self.ends, self.sizes, self.shared
        stack = [(i, 0) for i in self.roots]
        while stack:
            i, before = stack.pop()
            if whole[i] == group:
                continue
            start = int(ends[i]) - (sizes[i] - shared[i])
            most = before + min(size - before, self.largest[i] - shared[i])
            if 100 * most < percent * (size + shared[i] - before):
                continue
            overlap = before + int(hits[ends[i]] - hits[start])
            if 100 * overlap >= percent * (size + sizes[i] - overlap):
                yield i
            for k in self.children[i]:
                stack.append((k, before + int(hits[start + shared[k] - shared[i]] - hits[start])))


def comparable(ranked: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Places of the sets, parted so that similar ones stay together; sets that nothing can be similar to are left out.

    ``ranked`` holds ascending ranks, the rarest last. The rarest shingle that two similar sets share is at most as far from
    the end of either as the shingles it may miss, so sets that only have common passages in common come apart.
    """
    rare = [own[needed(len(own), percent) - 1 :] for own in ranked]
    at, owner = np.concatenate(rare), np.repeat(np.arange(len(rare)), [len(own) for own in rare])
    shared = np.bincount(at)[at] > 1
    at, owner = at[shared], owner[shared]
    part, before = np.arange(len(ranked)), None
    while before is None or (part != before).any():
        before, low = part.copy(), np.full(at.max(initial=0) + 1, len(ranked))
        np.minimum.at(low, at, part[owner])
        np.minimum.at(part, owner, low[at])
        part = part[part]
    order = np.argsort(part, kind="stable")
    return [own for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(own) > 1]


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int, near: np.ndarray) -> list[int]:
    """For each set, the smallest id that links within these sets reach from it; those marked ``near`` are one group."""
    distinct, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(distinct), dtype=np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(distinct))
    ends = np.cumsum([len(s) for s in sets])
    ranked = [np.sort(rank[place[e - len(s) : e]]) for s, e in zip(sets, ends, strict=True)]
    root = list(range(len(sets)))
    together = np.flatnonzero(near)
    for i in together:
        root[i] = int(together[np.argmin(ids[together])])

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    member = np.zeros(len(distinct), dtype=bool)
    for part in comparable(ranked, percent):
        order = sorted(part.tolist(), key=lambda i: ranked[i].astype(">i8").tobytes())
        probes = [i for i in order if not near[i]]
        trie = Trie([ranked[i] for i in order]) if probes else None
        for n, i in enumerate(probes):
            if n & (n - 1) == 0 or n % 64 == 0:
                whole = trie.groups([top(k) for k in order])
            own = ranked[i]
            member[own] = True
            for k in trie.similar(member, len(own), percent, top(i), whole):
                x, y = top(i), top(order[k])
                if x != y:
                    root[max(x, y, key=lambda z: ids[z])] = min(x, y, key=lambda z: ids[z])
            member[own] = False
    return [int(ids[top(i)]) for i in range(len(sets))]


def blocks(sets: DataFrame, percent: int) -> DataFrame:
    """``id``, ``home``, ``size`` and ``near`` for each main home of a set: two similar sets share one.

    A set's main homes hold all but fewer than half of the shingles that it must share with a similar
    set, so the shared shingles of two similar sets cannot all be outside the main homes of one or the other.
    The home's document holds all shingles counted for it: where they suffice, the set is ``near``, which is a link.
    """
    shingles = sets.select("id", F.explode("shingles").alias("shingle"))
    home = shingles.groupBy("shingle").agg(F.min("id").alias("home"), F.max("id").alias("last")).where("home != last")
    own = shingles.join(home.drop("last"), "shingle").groupBy("id", "home").agg(F.count("*").alias("n"))
    smaller = Window.partitionBy("id").orderBy("n", F.desc("home"))
    main = own.withColumn("left_out", F.sum("n").over(smaller))
    size = sets.select("id", F.size("shingles").alias("size"))
    main = main.join(size, "id").where(2 * F.col("left_out") >= F.ceil(F.col("size") * percent / 100))
    main = main.join(size.toDF("home", "home_size"), "home")
    near = (F.col("id") == F.col("home")) | (100 * F.col("n") >= percent * (F.col("size") + F.col("home_size") - F.col("n")))
    return main.select("id", "home", "size", near.alias("near"))


def similar_groups(
    documents: DataFrame, percent: int = 75, shingle: int = 5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` (smallest id reachable by links, itself included) per document.

    Texts without words have no shingles and link with nothing. Rows that share an id count as one
    document for links but are all returned; a row without an id has no group (null).
    """
    documents = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sizes = saved(shingle_sizes(documents, shingle), "shingle-sizes")
    equal = sizes.where("n_shingles > 0 and id is not null").groupBy("set_key").agg(F.min("id").alias("first"))

    lonely = first_shingles(documents.where("id is not null"), shingle, percent).groupBy("shingle")
    lonely = lonely.agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1").groupBy("id").agg(F.count("*").alias("lonely"))
    size = F.col("n_shingles")
    need = F.ceil(size * percent / 100)
    first = size - need + F.floor(size * 15 / 100) + 1
    enough = F.floor(need * 15 / 100) + 1
    candidates = sizes.join(equal, (sizes.set_key == equal.set_key) & (sizes.id == equal["first"]), "left_semi")
    candidates = candidates.join(lonely, "id", "left").where(first - F.coalesce("lonely", F.lit(0)) >= enough)
    sets = documents.join(candidates.select("id").distinct(), "id").dropDuplicates(["id"])
    sets = saved(full_sets(sets, shingle), "shingle-sets")

    block = saved(blocks(sets, percent), "blocks")
    chunks = lambda rows: F.ceil(F.coalesce(F.sum(F.when(rows, F.col("size"))), F.lit(0)) / CHUNK)
    open_blocks = block.groupBy("home").agg(F.count("*").alias("sets"), chunks(~F.col("near")).alias("far_chunks"), chunks(F.col("near")).alias("near_chunks"))
    parts = block.join(open_blocks.where("sets > 1 and far_chunks > 0"), "home")
    # Chunks of other sets come first and meet every chunk; chunks of near sets meet only those.
    own = F.when(F.col("near"), F.col("far_chunks") + F.expr("pmod(xxhash64(id), near_chunks)")).otherwise(F.expr("pmod(xxhash64(id), far_chunks)"))
    last = F.col("far_chunks") + F.when(F.col("near"), 0).otherwise(F.col("near_chunks")) - 1
    others = F.filter(F.sequence(F.lit(0).cast("long"), last), lambda i: i != F.col("own"))
    other = F.explode(F.when(F.col("far_chunks") + F.col("near_chunks") == 1, F.array(F.lit(0).cast("long"))).otherwise(others))
    parts = parts.withColumn("own", own).withColumn("other", other).join(sets, "id")
    parts = parts.select("id", "shingles", "near", "home", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def join(part: pd.DataFrame) -> pd.DataFrame:
        low = linked(part["id"].to_numpy(), part["shingles"].tolist(), percent, part["near"].to_numpy())
        return pd.DataFrame({"id": part["id"], "component": low})

    found = parts.groupBy("home", "i", "j").applyInPandas(join, "id long, component long")
    found = components(found.union(block.where("near").select("id", "home")), "id", "component")
    classes = equal.join(found, equal["first"] == found["id"], "left")
    classes = classes.select("set_key", F.coalesce("component", "first").alias("component_id"))
    return sizes.join(classes, "set_key", "left").select(
        F.col("id").alias(key), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")
    )


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with at least 75 % of their five-word shingles in common."""
    return similar_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
