"""A hidden Markov language model: corpus-wide counts, Baum-Welch training and exact text likelihoods.

Words that training texts use more than once belong to classes by their last letters; rarer words and
unknown ones share one class, and the end of a text is a class of its own. Hidden states emit classes; a
class emits its words by their corpus counts. The unknown word takes the share of the rare class that
Good-Turing counts give to unseen words, so the probabilities of all words, the unknown one and the end sum to 1.

Texts are read once into *shelves*: documents of some megabytes with their distinct words and the
place of each token among them. These long arrays are files of their own, opened one shelf at a time, so a task's
memory holds one shelf however many it reads. Counts travel by distinct word and shelf, not by token. Expected counts of
a training round are summed across partitions; only the model, whose size is fixed, reaches the driver.

Training takes texts in segments of 512 tokens, each a sequence of its own: transitions across a cut are not
counted and every segment counts as a start. Likelihoods are computed over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.encoding import slices
from ledgerloom.llm.files import create, flat, read_packed, saved, shared_folder, write_packed
from ledgerloom.llm.toxicity import in_fold
from ledgerloom.llm.words import run_hashes, words_of

KINDS = 2048
RARE, END = KINDS, KINDS + 1
#: The end of a text as a word, and the tokens of a training sequence: longer texts are cut, which keeps the numpy loops short.
END_WORD, SEGMENT = 0, 512
SHELF = "shelf long, ids array<long>, held array<boolean>, lengths array<int>, words string, kinds string, codes string"
#: Columns that name a file, and what it holds.
FILES = {"words": np.dtype("<i8"), "kinds": np.dtype("<i4"), "codes": np.dtype("<i4")}


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every token and the number of tokens of each text, read a few megabytes at a time."""
    tokens, kinds, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for a, b in slices(texts, 2 << 20):
        words = words_of(texts.slice(a, b - a), lower=True)
        kind = run_hashes(words.data.astype(np.uint64) + np.uint64(1), np.maximum(words.starts, words.ends - 3), words.ends)
        tokens.append(np.insert(words.hashes.view(np.int64), words.bounds[1:], END_WORD))
        kinds.append(np.insert((kind % np.uint64(KINDS)).astype(np.int32), words.bounds[1:], END))
        lengths.append(np.diff(words.bounds).astype(np.int32) + 1)
    return np.concatenate(tokens), np.concatenate(kinds), np.concatenate(lengths)


def shelve(documents: DataFrame) -> DataFrame:
    """``documents`` (id, held, text) as shelves of about 16 MB of text; each text's tokens end with the end word."""
    folder = shared_folder(documents.sparkSession, "shelf-files")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shelf = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in slices(batch.column(2), 16 << 20):
                tokens, kinds, lengths = _tokens(batch.column(2).slice(a, b - a))
                distinct, first, code, count = np.unique(tokens, return_index=True, return_inverse=True, return_counts=True)
                order = np.argsort(-count, kind="stable")
                place = np.empty(len(order), np.int32)
                place[order] = np.arange(len(order))
                lists = [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), lengths]
                name = f"{folder}/{shelf}-{TaskContext.get().taskAttemptId()}"
                for column, values in zip(FILES, (distinct[order], kinds[first[order]], place[code]), strict=True):
                    write_packed(f"{name}-{column}", values.astype(FILES[column]))
                columns = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x if isinstance(x, pa.Array) else pa.array(x)) for x in lists]
                yield pa.RecordBatch.from_arrays([pa.array([shelf]), *columns, *(pa.array([f"{name}-{c}"]) for c in FILES)], ["shelf", "ids", "held", "lengths", "words", "kinds", "codes"])
                shelf += 1

    return documents.mapInArrow(run, SHELF)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Each shelf's columns as arrays."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {n: c[i] for n, c in zip(batch.schema.names, batch.columns, strict=True)}
            row = {n: read_packed(c.as_py(), FILES[n]) if n in FILES else c.as_py() if n == "shelf" else c.values for n, c in row.items()}
            yield {n: c.to_numpy(zero_copy_only=False) if n in ("held", "lengths") else c for n, c in row.items()}


def _uses(shelves: DataFrame) -> DataFrame:
    """``shelf``, ``place``, ``word``, ``kind`` and ``n``, the word's uses in the shelf's training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in _rows(batches):
            train = np.repeat(~s["held"].astype(bool), s["lengths"])
            count = np.bincount(s["codes"][train], minlength=len(s["words"]))
            for a in range(0, len(count), 50_000):
                part = slice(a, a + 50_000)
                n = len(count[part])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, s["shelf"])), pa.array(np.arange(a, a + n, dtype=np.int32)), *(pa.array(s[c][part]) for c in ("words", "kinds")), pa.array(count[part])],
                    ["shelf", "place", "word", "kind", "n"],
                )

    return shelves.mapInArrow(run, "shelf long, place int, word long, kind int, n long")


def _totals(uses: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``shelf``, ``place`` and ``total``: how often all training texts use the word there.

    Spark sizes the uses by the few rows that name the shelves' files, so without a hint it would broadcast them all.
    """
    words = uses.select("shelf", "place", "word").hint("merge")
    return words.join(vocabulary.select("word", "total"), "word").select("shelf", "place", "total")


@dataclass
class Corpus:
    """Training totals: tokens, distinct tokens, uses of each class's words, and words used once and twice."""

    tokens: int
    distinct: int
    kinds: np.ndarray
    once: int
    twice: int

    def classes(self, count: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and log10 share within its class of words with these training counts."""
        rare = (count < 2) & (kind != END)
        unknown = self.once / (self.once + 2 * self.twice) if self.once and self.twice else 0.5 if self.once else 1.0
        share = np.where(count == 0, unknown, (1 - unknown) / max(self.once, 1))
        share = np.where(rare, share, np.maximum(count, 1) / np.maximum(self.kinds[np.minimum(kind, END)], 1))
        return np.where(rare, RARE, kind), np.log10(np.where(kind == END, 1.0, share))


@dataclass
class Hidden:
    """Start, transition and class emission (class by state) probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @staticmethod
    def first(corpus: Corpus, states: int) -> Hidden:
        """Corpus-wide class shares, tilted by chance with a fixed seed so that the states can part."""
        emit = (corpus.kinds[:, None] + 0.5) * np.exp(np.random.default_rng(1).normal(0, 0.7, (KINDS + 2, states)))
        return Hidden(np.full(states, 1 / states), np.full((states, states), 0.02 / states) + 0.98 * np.eye(states), emit / emit.sum(0))

    def expected(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expected uses of starts, transitions and emissions over the sequences, as one flat array."""
        states = len(self.start)
        pieces = -(-lengths // SEGMENT)
        number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.repeat(np.cumsum(lengths) - lengths, pieces) + number * SEGMENT
        size = np.minimum(np.repeat(lengths, pieces) - number * SEGMENT, SEGMENT)
        order = np.argsort(-size, kind="stable")
        total = [np.zeros(states), np.zeros((states, states)), np.zeros((KINDS + 2, states))]
        for a in range(0, len(order), 1000):
            at, own = begin[order[a : a + 1000]], size[order[a : a + 1000]]
            active = np.searchsorted(-own, -np.arange(own[0]), "left")
            ahead, seen, scales = [], [], []
            for t, n in enumerate(active):
                see = classes[at[:n] + t]
                now = (ahead[-1][:n] @ self.move if t else self.start) * self.emit[see]
                scale = now.sum(1, keepdims=True)
                ahead.append(now / scale)
                seen.append(see)
                scales.append(scale)
            back = np.ones((active[-1], states))
            for t in range(len(active) - 1, -1, -1):
                back = np.concatenate([back, np.ones((active[t] - len(back), states))])
                ahead[t], weighed = ahead[t] * back, self.emit[seen[t]] * back / scales[t]
                if t:
                    total[1] += (ahead[t - 1][: active[t]].T @ weighed) * self.move
                    back = weighed @ self.move.T
            total[0] += ahead[0].sum(0)
            see, posterior = np.concatenate(seen), np.concatenate(ahead)
            for k in range(states):
                total[2][:, k] += np.bincount(see, posterior[:, k], KINDS + 2)
        return np.concatenate([x.ravel() for x in total])

    def update(self, expected: np.ndarray, corpus: Corpus) -> Hidden:
        """The model that the expected uses make likeliest, smoothed by the corpus-wide class shares."""
        states = len(self.start)
        start, move, emit = np.split(expected, [states, states + states**2])
        start, move, emit = start + 1, move.reshape(states, states) + 0.1, emit.reshape(-1, states)
        emit = emit + 200 * ((corpus.kinds + 0.5) / (corpus.kinds + 0.5).sum())[:, None]
        return Hidden(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def likelihood(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """log10 probability of each whole class sequence, by the forward recursion with a scale per step."""
        order = np.argsort(-lengths, kind="stable")
        begin, own = (np.cumsum(lengths) - lengths)[order], lengths[order]
        active = np.searchsorted(-own, -np.arange(own[0] if len(own) else 0), "left")
        total = np.zeros(len(own))
        for t, n in enumerate(active):
            now = (now[:n] @ self.move if t else self.start) * self.emit[classes[begin[:n] + t]]
            scale = now.sum(1)
            now /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(own))
        out[order] = total
        return out


def score_texts(documents: DataFrame, held_out: str, states: int = 6, rounds: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text by a model trained on the rows where the boolean column ``held_out`` is false.

    Returns the key, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-half unigram, log10) and ``score`` (this model, log10). A null text is
    an end alone; without training texts every token is unknown; repeated rows count and return as they occur.
    """
    spark = documents.sparkSession
    work = documents.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(held_out), F.lit(False)).alias("held"), F.col(text).alias("text"))
    shelves = saved(shelve(work), "shelves")
    uses = _uses(shelves.select("shelf", "held", "lengths", "words", "kinds", "codes"))
    vocabulary = saved(uses.groupBy("word", "kind").agg(F.sum("n").alias("total")), "vocabulary")
    known = vocabulary.where("total > 0")
    t = known.agg(F.sum("total"), F.count("*"), F.count_if(F.expr("total = 1 and kind < 2048")), F.count_if(F.expr("total = 2 and kind < 2048"))).first()
    by_class = F.when((F.col("total") == 1) & (F.col("kind") != END), RARE).otherwise(F.col("kind")).alias("kind")
    kinds = np.zeros(KINDS + 2)
    for row in known.groupBy(by_class).agg(F.sum("total").alias("n")).collect():
        kinds[row.kind] = row.n
    corpus = Corpus(t[0] or 0, t[1], kinds, t[2], t[3])

    folder = shared_folder(spark, "word-counts")

    def keep(part: pd.DataFrame) -> pd.DataFrame:
        name = f"{folder}/{part['shelf'].iloc[0]}"
        unfinished = f"{name}-{TaskContext.get().taskAttemptId()}"
        with create(unfinished) as out:
            out.write(part.sort_values("place")["total"].to_numpy().astype("<i8").tobytes())
        system, local = fs.FileSystem.from_uri(name)
        system.move(fs.FileSystem.from_uri(unfinished)[1], local)
        return part[["shelf"]].head(1)

    _totals(uses, vocabulary).groupBy("shelf").applyInPandas(keep, "shelf long").count()

    def read(s: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        count = np.asarray(flat(f"{folder}/{s['shelf']}", np.dtype("<i8")))
        return count, *corpus.classes(count, s["kinds"])

    model = Hidden.first(corpus, states)
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], model: Hidden = model) -> Iterator[pa.RecordBatch]:
            total = 0
            for s in _rows(batches):
                train = ~s["held"].astype(bool)
                if train.any():
                    total = total + model.expected(read(s)[1][s["codes"][np.repeat(train, s["lengths"])]], s["lengths"][train])
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "n"])

        sums = shelves.select("shelf", "held", "lengths", "kinds", "codes").mapInArrow(expect, "i long, n double")
        summed = sums.groupBy("i").agg(F.sum("n").alias("n")).toPandas()
        expected = np.zeros(states + states**2 + states * (KINDS + 2))
        expected[summed["i"].to_numpy(np.int64)] = summed["n"]
        model = model.update(expected, corpus)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in _rows(batches):
            count, kind, share = read(s)
            codes, lengths = s["codes"], s["lengths"].astype(np.int64)
            starts = np.cumsum(lengths) - lengths
            base = np.log10((count + 0.5) / (corpus.tokens + 0.5 * (corpus.distinct + 1)))
            total = lambda value: np.add.reduceat(value[codes], starts)
            columns = [lengths, total((count > 0).astype(np.int64)), np.full(len(lengths), corpus.tokens), total(base), model.likelihood(kind[codes], lengths) + total(share)]
            yield pa.RecordBatch.from_arrays([s["ids"], pa.array(s["held"].astype(bool)), *map(pa.array, columns)], [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = f"`{key}` long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return shelves.select("shelf", "ids", "held", "lengths", "kinds", "codes").mapInArrow(score, schema)


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Likelihood of every document under a model learned outside one fold of five, which is held out."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return score_texts(documents.select("doc_id", "text", in_fold("doc_id", 1).alias("held_out")), "held_out")
