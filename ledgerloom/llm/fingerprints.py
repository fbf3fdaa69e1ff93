"""Fingerprints of documents from the phrases that a Lempel-Ziv parser learns while it reads them.

The parser cuts a text into phrases, each the shortest that it has not met before, as a compressor does. Texts that would
help to compress each other share many phrases. The smallest hashes of a text's phrase set under many hash functions are
its signature; the share of places where two signatures agree estimates how much of their phrase sets is common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.encoding import slices
from ledgerloom.llm.words import byte_hashes

#: Places of a signature; each keeps one byte of its smallest hash.
PLACES = 128
_FACTORS, _MASKS = np.random.default_rng(20240601).integers(0, 1 << 32, (2, PLACES), dtype=np.uint64).astype(np.uint32)
_FACTORS |= np.uint32(1)


def phrase_ends(text: bytes) -> list[int]:
    """Where the phrases of ``text`` end: each is the shortest new one; the last may be known already."""
    known, ends, start = set(), [], 0
    add, end_at = known.add, ends.append
    for end in range(1, len(text) + 1):
        phrase = text[start:end]
        if phrase not in known:
            add(phrase)
            end_at(end)
            start = end
    if start < len(text):
        end_at(len(text))
    return ends


def signatures(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text (null: empty) in hexadecimal digits; an empty text has an empty one."""
    values = pc.fill_null(texts.cast(pa.large_binary()), b"").to_pylist()
    ends = [phrase_ends(v) for v in values]
    count = np.fromiter(map(len, ends), np.int64, len(ends))
    full = np.flatnonzero(count)
    if not len(full):
        return pa.array([""] * len(values), pa.string())
    base = np.repeat(np.cumsum([0, *map(len, values)])[:-1], count)
    ends = np.fromiter((e for own in ends for e in own), np.int64, len(base)) + base
    starts = np.concatenate([[0], ends[:-1]])
    hashed = (byte_hashes(b"".join(values), starts, ends) >> np.uint64(32)).astype(np.uint32)
    first = (np.cumsum(count) - count)[full]
    least = np.empty((len(full), PLACES), np.uint8)
    for i in range(PLACES):
        least[:, i] = np.minimum.reduceat((hashed ^ _MASKS[i]) * _FACTORS[i], first) & np.uint32(255)
    out = [""] * len(values)
    for row, own in zip(full.tolist(), least, strict=True):
        out[row] = own.tobytes().hex()
    return pa.array(out, pa.string())


def fingerprints(documents: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """All rows of ``documents`` with column ``name``, the fingerprint of the whole text.

    Equal texts have equal fingerprints wherever they stand; null and empty texts have the empty one. A row's own text
    is all that counts, so repeated rows and missing keys change nothing. An input column ``name`` is replaced.
    """
    documents = documents.drop(name)
    at = documents.columns.index(text)
    schema = T.StructType([*documents.schema.fields, T.StructField(name, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(at), 1 << 20):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, signatures(part.column(at))], schema.names)

    return documents.mapInArrow(run, schema)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How much of two texts' phrase sets is common, 0 to 1, estimated from their fingerprints.

    Equal fingerprints give 1, an empty and another one 0. One place in 256 agrees by chance, which is taken off.
    """
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    places = [F.split(c, r"(?<=\G..)").alias(n) for c, n in ((a, "x"), (b, "y"))]
    equal = F.size(F.filter(F.arrays_zip(*places), lambda p: (p.x == p.y) & (p.x != ""))) / PLACES
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.greatest(F.lit(0.0), (equal * 256 - 1) / 255))
