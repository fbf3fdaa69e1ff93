"""Periodic runs of words: stretches that repeat one phrase several times over, found in a suffix array.

The suffixes of a text are sorted by prefix doubling, all texts of a batch at once. Each interval of the sorted
suffixes that share ``d`` words splits into two sides; for the suffixes of the smaller side, the inverse array tells
whether the suffix ``d`` words before or after stands on the other side. If so, the two are a phrase written twice in
a row that does not go on, the last square of exactly one run. Turning the square back word by word gives the run's
start. No suffix tree is built, and the smaller sides hold at most n log n suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.encoding import slices
from ledgerloom.llm.words import joined, words_of

RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed_text string"


def _group_starts(same: np.ndarray) -> np.ndarray:
    """For each place of a sorted list, the place where its group starts; ``same`` says that it equals the one before."""
    return np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))


def _sorted_suffixes(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Suffixes in order, the words that each shares with the one before, and ranks by the first 1, 2, 4, ... words.

    Suffixes of different texts share nothing: their ranks differ from the first word on.
    """
    n = len(words)
    order = np.lexsort((words, text))
    same = np.zeros(n, dtype=bool)
    same[1:] = (words[order[1:]] == words[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    rank, shared = np.empty(n, np.int64), np.zeros(n, np.int64)
    rank[order] = _group_starts(same)
    ranks, size = [rank], 1
    while same.any():
        tied = same.copy()
        tied[:-1] |= same[1:]
        place = np.flatnonzero(tied)
        suffix = order[place]
        ahead = suffix + size
        inside = ahead < n
        inside[inside] = text[ahead[inside]] == text[suffix[inside]]
        key = rank[suffix] * (n + 1)
        key[inside] += rank[ahead[inside]] + 1
        turn = np.argsort(key, kind="stable")
        order[place], key = suffix[turn], key[turn]
        still = np.zeros(len(place), dtype=bool)
        still[1:] = key[1:] == key[:-1]
        # Neighbours parted here share at least ``size`` words and fewer than twice as many.
        shared[place[same[place] & ~still]] = size
        same[place] = still
        rank = rank.copy()
        rank[order[place]] = place[_group_starts(still)]
        ranks.append(rank)
        size *= 2
    for level in range(len(ranks) - 2, -1, -1):
        place = np.flatnonzero(shared >= 2 << level)
        a, b = order[place - 1] + shared[place], order[place] + shared[place]
        fits = np.maximum(a, b) < n
        place, a, b = place[fits], a[fits], b[fits]
        shared[place[ranks[level][a] == ranks[level][b]]] += 1 << level
    return order, shared, ranks


def _sides(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border between sorted suffixes, where the interval that it splits begins and ends."""
    left, right, open_ = np.zeros(len(shared), np.int64), np.full(len(shared), len(shared)), [0]
    depth = shared.tolist()
    begins, ends = [0] * len(depth), [len(depth)] * len(depth)
    for place, own in enumerate(depth):
        while depth[open_[-1]] > own:
            ends[open_.pop()] = place
        begins[place] = open_[-1]
        open_.append(place)
    left[:], right[:] = begins, ends
    return left, right


def word_runs(words: np.ndarray, text: np.ndarray, copies: int, least: int) -> np.ndarray:
    """Columns start, length and period of all runs in ``words``, by start and period; ``text`` numbers each word's text."""
    if not len(words):
        return np.zeros((0, 3), np.int64)
    order, shared, ranks = _sorted_suffixes(words, text)
    place_of = ranks[-1]
    left, right = _sides(shared)
    border = np.flatnonzero(shared)
    left, right = left[border], right[border]
    low_side = border - left <= right - border
    begin = np.where(low_side, left, border)
    size = np.where(low_side, border, right) - begin
    which = np.repeat(np.arange(len(border)), size)
    suffix = order[np.arange(len(which)) + np.repeat(begin - (np.cumsum(size) - size), size)]
    depth = shared[border][which]
    begin, end = np.where(low_side, border, left)[which], np.where(low_side, right, border)[which]
    found = []
    for step in (depth, -depth):
        other = suffix + step
        inside = (other >= 0) & (other < len(words))
        at = place_of[np.where(inside, other, 0)]
        square = inside & (at >= begin) & (at < end)
        found.append(np.stack([np.minimum(suffix, other)[square], depth[square]]))
    start, period = np.concatenate(found, axis=1)
    end = start + 2 * period
    for level in range(len(ranks) - 1, -1, -1):
        back = start - (1 << level)
        turns = back >= 0
        turns[turns] = ranks[level][back[turns]] == ranks[level][back[turns] + period[turns]]
        start = np.where(turns, back, start)
    # A stretch has one run, with its smallest period; multiples of that period end at the same two words.
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    first = np.ones(len(start), dtype=bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    long = first & (end - start >= np.maximum(least, copies * period))
    runs = np.stack([start, end - start, period], axis=1)[long]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(documents: DataFrame, copies: int = 4, least: int = 6, text: str = "text") -> DataFrame:
    """All rows of ``documents`` with ``n_words``, ``runs`` and ``collapsed_text``, where each run keeps its first phrase only.

    A run is a longest stretch of consecutive words with smallest period ``q`` (words ``q`` apart are equal) of at
    least ``least`` words and ``copies`` times ``q``. Runs may overlap; they are listed by start, then period, and a
    word goes if it stands behind the first ``q`` words of any run over it. Kept words are joined by one space. Null
    and empty texts have no words, no runs and an empty collapsed text. Each row is judged by itself, so repeated rows
    and missing keys change nothing; input columns with the names of new ones are replaced.
    """
    documents = documents.drop("n_words", "runs", "collapsed_text")
    at, names = documents.columns.index(text), documents.columns
    added = T._parse_datatype_string(f"n_words long, {RUNS}")
    schema = T.StructType([*documents.schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(at), 1 << 20):
                words = words_of(batch.column(at).slice(a, b - a), lower=False)
                n_words = np.diff(words.bounds)
                number = np.repeat(np.arange(b - a), n_words)
                runs = word_runs(words.hashes, number, copies, least)
                start, length, period = runs.T
                gone = np.zeros(len(number) + 1, np.int64)
                np.add.at(gone, start + period, 1)
                np.add.at(gone, start + length, -1)
                kept = np.cumsum(gone[:-1]) == 0
                texts = []
                for first, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
                    own = kept[first:end]
                    texts.append(joined(words.data, words.starts[first:end][own], words.ends[first:end][own]))
                row = number[start]
                offsets = pa.array(np.searchsorted(row, np.arange(b - a + 1)).astype(np.int32))
                parts = [pa.array(x) for x in (start - words.bounds[row], length, period)]
                listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
                columns = [pa.array(n_words), listed, pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, *columns], [*names, *added.names])

    return documents.mapInArrow(run, schema)


def run_digests(collapsed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document the number of runs, the longest one (then the first, then the shortest period), and checksums."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    digests = collapsed.select(key, "runs", "collapsed_text", longest.alias("top"))
    start, length, period = (-F.col("top")["col2"], F.col("top")["length"], -F.col("top")["col3"])
    return digests.select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
    )
