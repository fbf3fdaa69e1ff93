"""Removal of long passages that earlier documents already have, over a compacted de Bruijn graph.

The graph spells the corpus: its nodes are 25-word runs and its edges the text between them. Every
50-word window has the 25-word run with the smallest hash as its node; consecutive windows with the same
node form one edge, a nonbranching path of windows that is stored once as (node, hash of its words). Equal
passages are cut into equal edges wherever they stand, except at their two ends. Paths are thus cut by the smallest
hashes within each text, not compacted by joins over all 25-word runs: no row for every word has to be shuffled.

* An edge that an earlier document has too is repeated as a whole: one join finds all of its windows.
* A node with several different edges is a branch: passages begin, end or differ there. Only the first
  document of each such edge is read again at the edge's source coordinates, and its windows are compared
  one by one, because a window may be repeated where its edge is not.

Nodes in one document only, which most are, leave after the first aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.encoding import slices
from ledgerloom.llm.files import saved
from ledgerloom.llm.words import Words, joined, run_hashes, words_of


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _edges(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Text number, node, edge hash, first window and number of windows of every edge of a batch."""
    size = window // 2
    n = len(words.hashes) - window + 1
    if n < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    starts = np.arange(len(words.hashes) - size + 1)
    node = _sliding_least(run_hashes(words.hashes, starts, starts + size), window - size + 1)[:n]
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    whole = text[:n] == text[window - 1 :]
    opens = whole.copy()
    opens[1:] &= ~whole[:-1] | (node[1:] != node[:-1]) | (text[1:n] != text[: n - 1])
    first = np.flatnonzero(opens)
    count = np.add.reduceat(whole.astype(np.int64), first) if len(first) else first
    edge = run_hashes(words.hashes, first, first + count + window - 1)
    return text[first], node[first].view(np.int64), edge.view(np.int64), first - words.bounds[text[first]], count


def _edge_table(documents: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(2), 1 << 20):
                text, node, edge, start, count = _edges(words_of(batch.column(2).slice(a, b - a), lower=False), window)
                rows = pa.array(text + a)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), *map(pa.array, (node, edge, start.astype(np.int32), count.astype(np.int32)))],
                    ["id", "row", "node", "edge", "start", "n"],
                )

    return documents.select("id", "row", "text").mapInArrow(run, "id long, row long, node long, edge long, start int, n int")


def _windows(places: DataFrame, window: int) -> DataFrame:
    """The single windows of the edges at ``places`` (arrays ``start`` and ``n`` beside each text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(2), 1 << 20):
                words = words_of(batch.column(2).slice(a, b - a), lower=False)
                at = []
                for i, edges in enumerate(batch.column(3).slice(a, b - a).to_pylist()):
                    own = np.concatenate([np.arange(e["start"], e["start"] + e["n"]) for e in edges])
                    at.append(np.stack([np.full(len(own), i), own]))
                text, start = np.concatenate(at, axis=1)
                first = words.bounds[text] + start
                rows = pa.array(text + a)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(run_hashes(words.hashes, first, first + window).view(np.int64)), pa.array(start.astype(np.int32))],
                    ["id", "row", "words", "start"],
                )

    return places.select("id", "row", "text", "edges").mapInArrow(run, "id long, row long, words long, start int")


def repeated_spans(documents: DataFrame, window: int) -> DataFrame:
    """``row`` and its ``spans``: runs of windows (``start``, ``n``) that a document with a smaller id has too."""
    edges = saved(_edge_table(documents.where("id is not null"), window), "edges")
    nodes = edges.groupBy("node").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high").select("node")
    edges = saved(edges.join(nodes, "node"), "repeated-nodes")
    owners = edges.groupBy("node", "edge").agg(F.min("id").alias("owner"))
    branches = owners.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node", F.lit(True).alias("branch"))
    edges = saved(edges.join(owners, ["node", "edge"]).join(branches, "node", "left"), "edge-owners")

    place = F.collect_set(F.struct("start", "n"))
    partial = edges.where("branch and id = owner").groupBy("row").agg(place.alias("edges"))
    windows = saved(_windows(documents.join(partial, "row"), window), "branch-windows")
    first = windows.groupBy("words").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner != last")
    single = windows.join(first, "words").where("owner < id").select("row", "start", F.lit(1).alias("n"))
    return edges.where("owner < id").select("row", "start", "n").union(single).groupBy("row").agg(place.alias("spans"))


def remove_repeats(documents: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows of ``documents`` with ``n_words``, ``n_removed`` and ``kept_text``, the words that stay.

    A window is ``window`` consecutive words of one document. A word goes if any window over it also starts
    in a document with a smaller key; all windows are judged on the input. Kept words are joined by one
    space. Null and empty texts have no words; a row without a key is neither changed nor compared; input
    columns with the names of new ones are replaced. Rows that share a key are one document.
    """
    documents = documents.drop("n_words", "n_removed", "kept_text")
    work = documents.select(F.col(key).cast("long").alias("id"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    spans = repeated_spans(work, window)
    names = documents.columns
    marked = documents.join(spans, F.xxhash64(documents[key], documents[text]) == spans["row"], "left")
    marked = marked.select(*[documents[c] for c in names], spans["spans"])
    schema = T.StructType([*documents.schema.fields, *T._parse_datatype_string("n_words long, n_removed long, kept_text string").fields])
    at = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for a, b in slices(batch.column(at)):
                words = words_of(batch.column(at).slice(a, b - a), lower=False)
                for i, own in enumerate(batch.column(len(names)).slice(a, b - a).to_pylist()):
                    first, end = words.bounds[i], words.bounds[i + 1]
                    starts, ends = words.starts[first:end], words.ends[first:end]
                    if own:
                        cover = np.zeros(end - first + 1, dtype=np.int64)
                        np.add.at(cover, [s["start"] for s in own], 1)
                        np.add.at(cover, [s["start"] + s["n"] + window - 1 for s in own], -1)
                        stay = np.cumsum(cover[:-1]) == 0
                        starts, ends = starts[stay], ends[stay]
                    n_words.append(end - first)
                    n_removed.append(end - first - len(starts))
                    kept.append(joined(words.data, starts, ends))
            columns = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], schema.names)

    return marked.mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word counts and a checksum of what stays of each document once passages of earlier documents are removed."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
