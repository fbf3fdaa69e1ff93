"""Toxicity scores: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A feature is an n-gram of the lower-cased text that occurs at all. Its naive Bayes ratio says how much
likelier it is in toxic than in other labelled texts. Features whose ratio is clear of chance enter a logistic
regression with their ratios as values, so common letter patterns do not add up to a verdict on long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.encoding import rest, slices

ORDERS = (4, 5, 6)
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32
_BUCKETS = 1 << 22
#: Bytes of text hashed at once; bounds memory only.
AT_ONCE = 1 << 20


def _hashed(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each order in turn, with the byte bounds of the texts and the 32-bit hash of the n-gram at every byte."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    data = _LOWER[data] + np.uint32(1)
    running = np.zeros(len(data), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        running = running[: len(data) - order + 1] * np.uint32(0x01000193) + data[order - 1 :]
        if order in ORDERS:
            mixed = (running ^ (running >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * order)
            yield order, at - at[0], mixed ^ (mixed >> np.uint32(13))


def present(texts: pa.Array, bucket: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct pairs of text and n-gram whose n-gram falls in a marked bucket, a slice of the texts and an order at a time."""
    for a, b in slices(texts, AT_ONCE):
        for order, at, own in _hashed(texts.slice(a, b - a)):
            place = np.flatnonzero(bucket[own >> np.uint32(10)])
            text = np.searchsorted(at, place, "right") - 1
            inside = place + order <= at[text + 1]
            pairs = np.unique((text[inside].astype(np.uint64) << np.uint64(32)) | own[place[inside]])
            yield (pairs >> np.uint64(32)).astype(np.int64) + a, (pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _known(features: np.ndarray, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """As ``present``, for the n-grams in ``features`` (in order), each named by its place there."""
    bucket = np.zeros(_BUCKETS, dtype=bool)
    bucket[features >> np.uint32(10)] = True
    for text, gram in present(texts, bucket) if len(features) else ():
        at = np.minimum(np.searchsorted(features, gram), len(features) - 1)
        known = features[at] == gram
        yield text[known], at[known]


@dataclass
class Model:
    """Known n-gram hashes in order, the weight of each (ratio included), and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of each text to be toxic; a text without known n-grams gets the intercept's."""
        total = np.full(len(texts), self.intercept)
        for text, at in _known(self.features, texts):
            total += np.bincount(text, self.weights[at], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _clear(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Naive Bayes log-count ratios, and which shares differ between the classes by ``least`` standard errors."""
    ratio = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    share = (toxic + clean) / (n_toxic + n_clean)
    error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean))
    return ratio, (np.abs(toxic / n_toxic - clean / n_clean) >= least * error) & (error > 0)


def fit(texts: pa.Array, labels: np.ndarray, least: float = 5.0, penalty: float = 1e-3, steps: int = 300) -> Model:
    """Fit the classifier to texts labelled 0 or 1; with one class only, every score is that class's share."""
    labels = labels.astype(bool)
    n_toxic, n_clean = int(labels.sum()), int((~labels).sum())
    intercept = float(np.log((n_toxic + 0.5) / (n_clean + 0.5)))
    if not n_toxic or not n_clean:
        return Model(np.zeros(0, np.uint32), np.zeros(0), intercept)
    counts = np.zeros((2, _BUCKETS), dtype=np.int64)
    # All occurrences, by bucket, tell which n-grams are worth an exact count of the texts that have them.
    for a, b in slices(texts, AT_ONCE):
        for _, at, own in _hashed(texts.slice(a, b - a)):
            toxic = np.repeat(labels[a:b], np.diff(at))[: len(own)]
            for k in (0, 1):
                np.add.at(counts[k], own[toxic == k] >> np.uint32(10), 1)
    bucket = _clear(counts[1], counts[0], int(counts[1].sum()), int(counts[0].sum()), 0.75 * least)[1]
    features, toxic, total = np.zeros(0, np.uint32), np.zeros(0), np.zeros(0)
    for text, gram in present(texts, bucket):
        features, at = np.unique(np.concatenate([features, gram]), return_inverse=True)
        toxic = np.bincount(at, np.concatenate([toxic, labels[text]]), len(features))
        total = np.bincount(at, np.concatenate([total, np.ones(len(text))]), len(features))
    ratio, clear = _clear(toxic, total - toxic, n_toxic, n_clean, least)
    features, ratio = features[clear], ratio[clear]
    pairs = [(text.astype(np.int32), at.astype(np.int32)) for text, at in _known(features, texts)]
    text, at = (np.concatenate([np.zeros(0, np.int32), *own]) for own in (zip(*pairs, strict=True) if pairs else ((), ())))
    value, weight = ratio[at], np.zeros(len(features))
    # Accelerated gradient steps; the step size follows from the largest squared length of a text's values.
    rate = 4 / (np.bincount(text, value**2, len(texts)).max(initial=0) + 1)
    ahead, ahead_intercept = weight, intercept
    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(text, value * ahead[at], len(texts)) + ahead_intercept, -30, 30))) - labels
        new = ahead - rate * (np.bincount(at, error[text] * value, len(features)) / len(texts) + penalty / len(texts) * ahead)
        new_intercept = ahead_intercept - rate * error.mean()
        push = step / (step + 3)
        ahead, ahead_intercept = new + push * (new - weight), new_intercept + push * (new_intercept - intercept)
        weight, intercept = new, new_intercept
    return Model(features, weight * ratio, float(intercept))


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 10_000, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Fit the classifier to at most ``max_rows`` labelled documents, those with the smallest hashes of their keys.

    Rows of ``labels`` without a label are ignored; of several labels of one document the largest counts.
    """
    chosen = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("y"))
    chosen = chosen.orderBy(F.xxhash64(key), key).limit(max_rows)
    rows = documents.select(key, F.col(text).alias("x")).join(F.broadcast(chosen), key).select("x", "y")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("x", pa.string()), ("y", pa.int64())]))
        texts = pa.concat_arrays([c.cast(pa.large_string()) for c in table["x"].chunks] or [pa.array([], pa.large_string())])
        model = fit(texts, table["y"].to_numpy())
        grams = [*model.features.tolist(), None]
        yield pa.RecordBatch.from_arrays([pa.array(grams, pa.int64()), pa.array([*model.weights, model.intercept])], ["gram", "weight"])

    fitted = rows.select("x", F.col("y").cast("long").alias("y")).repartition(1).mapInArrow(run, "gram long, weight double").collect()
    known = sorted((r.gram, r.weight) for r in fitted if r.gram is not None)
    intercept = next((r.weight for r in fitted if r.gram is None), 0.0)
    return Model(np.array([g for g, _ in known], np.uint32), np.array([w for _, w in known], float), intercept)


def toxicity(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """All rows of ``documents`` with ``score``, the probability of the whole text to be toxic (null text: empty)."""
    documents = documents.drop("score")
    at, names = documents.columns.index(text), [*documents.columns, "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch.column(at)))], names)
        rest()

    return documents.mapInArrow(run, T.StructType([*documents.schema.fields, T.StructField("score", T.DoubleType())]))


def in_fold(key: Column | str, fold: int) -> Column:
    """Whether the crc32 of the key's text leaves ``fold`` when divided by 5; false for a missing key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == fold, F.lit(False))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside one fold of five, which is held out."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~in_fold("doc_id", 0))
    scored = toxicity(documents, train(documents, labels))
    return scored.select("doc_id", in_fold("doc_id", 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
