"""Fill-in-the-middle: texts cut in three and put in another order, so that a model learns to write the middle.

A text is cut at two line ends into prefix, middle and suffix. Each byte of a batch moves by the displacement of its
part. The displacements stand as differences at the cuts; their running sum gives every byte's new place, one scatter
writes all outputs, and the markers fill the gaps. Going back, the markers in an output tell the displacements, and a
gather fetches every byte from where it went.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.encoding import slices

#: Marks before prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PSM, SPM = "plain", "psm", "spm"


def _bytes(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts (null: empty), their bytes and the bounds of each text."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    return texts, data, at - at[0]


def _places(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Each of ``size`` places moved by the shift of its part; parts begin at ``starts``, in order, and may be empty."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, np.diff(shifts, prepend=0))
    return np.arange(size) + np.cumsum(change[:-1])


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _checked(markers: Sequence[str]) -> list[np.ndarray]:
    """The markers as bytes. None may end as another begins: text beside a marker could then look like one."""
    for one in markers:
        for other in markers:
            if not one or any(other.startswith(one[i:]) for i in range(1, len(one))) or (one in other and one is not other):
                raise ValueError(f"markers must not be empty, overlap or hold each other: {list(markers)}")
    return [np.frombuffer(m.encode(), np.uint8) for m in markers]


def draws(keys: Sequence, seed: int) -> np.ndarray:
    """Four 32-bit numbers for each key, the same on every machine (null: as an empty key)."""
    text = (f"{seed}:{'' if k is None else k}".encode() for k in keys)
    return np.array([np.frombuffer(sha256(t).digest()[:16], ">u4") for t in text], np.int64).reshape(-1, 4)


def transform(texts: pa.Array, keys: Sequence, seed: int, percent: int, spm_percent: int, markers: Sequence[str]) -> list[pa.Array]:
    """Number of lines, form, code points of prefix and middle (null if plain), and output of each text."""
    marks = _checked(markers)
    texts, data, at = _bytes(texts)
    begin, end = at[:-1], at[1:]
    breaks = np.flatnonzero(data == 10) + 1
    before = np.searchsorted(breaks, at, "right")
    # A break that ends the text before is no break of this one; a last line may lack its break.
    full = before[1:] - before[:-1]
    open_end = (end > begin) & ((before[1:] == 0) | (breaks[np.maximum(before[1:] - 1, 0)] != end) if len(breaks) else True)
    lines = full + open_end
    first, second, change, order = draws(keys, seed).T
    cuts = np.sort(np.stack([first % (lines + 1), second % (lines + 1)]), axis=0)
    stops = np.append(breaks, 0)
    cut, cut_end = (np.where(c == 0, begin, np.where(c == lines, end, stops[np.minimum(before[:-1] + c - 1, len(breaks))])) for c in cuts)
    marked = pc.match_substring(texts, markers[0])
    for m in markers[1:]:
        marked = pc.or_(marked, pc.match_substring(texts, m))
    plain = (end == begin) | marked.to_numpy(zero_copy_only=False) | (change % 100 >= percent)
    spm = order % 100 < spm_percent

    p, s, m = (len(x) for x in marks)
    size = np.where(plain, end - begin, end - begin + p + s + m)
    out_at = np.concatenate([[0], np.cumsum(size)])
    out = out_at[:-1]
    before_p = np.where(spm, out + s + end - cut_end, out)
    before_s = np.where(spm, out, out + p + cut - begin)
    before_m = out + p + s + (cut - begin) + (end - cut_end)
    shifts = np.stack([before_p + p - begin, before_m + m - cut, before_s + s - cut_end], axis=1)
    shifts[plain] = (out - begin)[plain, None]
    places = _places(np.stack([begin, cut, cut_end], axis=1).ravel(), shifts.ravel(), len(data))
    result = np.empty(out_at[-1], np.uint8)
    result[places] = data
    for mark, where in zip(marks, (before_p, before_s, before_m), strict=True):
        result[where[~plain, None] + np.arange(len(mark))] = mark
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    length = lambda a, b: pa.array(points[b] - points[a], mask=plain)
    form = np.where(plain, PLAIN, np.where(spm, SPM, PSM))
    return [pa.array(lines), pa.array(form, pa.string()), length(begin, cut), length(cut, cut_end), _strings(result, out_at)]


def restore(outputs: pa.Array, forms: pa.Array, markers: Sequence[str]) -> pa.Array:
    """The texts that outputs of the given forms were made from."""
    p, s, m = (len(x) for x in _checked(markers))
    outputs, data, at = _bytes(outputs)
    begin, end = at[:-1], at[1:]
    plain, spm = (pc.fill_null(pc.equal(forms, x), x == PLAIN).to_numpy(zero_copy_only=False) for x in (PLAIN, SPM))
    at_p, at_s, at_m = (begin + pc.find_substring(outputs, x).to_numpy() for x in markers)
    prefix = np.where(spm, at_m, at_s) - at_p - p
    suffix = np.where(spm, at_p, at_m) - at_s - s
    size = np.where(plain, end - begin, end - begin - p - s - m)
    text_at = np.concatenate([[0], np.cumsum(size)])
    text = text_at[:-1]
    middle_at, suffix_at = text + np.where(plain, 0, prefix), text + np.where(plain, size, size - suffix)
    shifts = np.stack([at_p + p - text, at_m + m - middle_at, at_s + s - suffix_at], axis=1)
    shifts[plain] = (begin - text)[plain, None]
    places = _places(np.stack([text, middle_at, suffix_at], axis=1).ravel(), shifts.ravel(), text_at[-1])
    return _strings(data[places], text_at)


def _mapped(rows: DataFrame, at: int, added: str, make) -> DataFrame:
    """``rows`` with the columns that ``make`` returns for slices of a batch."""
    added = T._parse_datatype_string(added)
    schema = T.StructType([*rows.schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(at), 1 << 20):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, *make(part)], schema.names)

    return rows.mapInArrow(run, schema)


def fill_in_middle(
    documents: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50,
    markers: Sequence[str] = MARKERS, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """All rows of ``documents`` with ``n_lines``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are cut at two line ends drawn from ``seed`` and the key, so that a repeated run gives the
    same cuts. Of those, ``spm_percent`` take the form ``spm`` (suffix, prefix, middle), the others ``psm`` (prefix,
    suffix, middle), each part behind its marker. The rest stay as they are, form ``plain``, and so do empty and null
    texts (output: empty) and texts that hold a marker. Rows that share a key are cut by the same draws; a missing key
    counts as an empty one. Input columns with the names of new ones are replaced.
    """
    _checked(markers)
    documents = documents.drop("n_lines", "form", "prefix_chars", "middle_chars", "output")
    at_key, at = documents.columns.index(key), documents.columns.index(text)
    make = lambda part: transform(part.column(at), part.column(at_key).to_pylist(), seed, percent, spm_percent, markers)
    return _mapped(documents, at, "n_lines long, form string, prefix_chars long, middle_chars long, output string", make)


def restore_text(outputs: DataFrame, markers: Sequence[str] = MARKERS) -> DataFrame:
    """All rows of ``outputs`` with ``restored``, the exact text rebuilt from ``output`` and ``form`` alone."""
    outputs = outputs.drop("restored")
    at, at_form = outputs.columns.index("output"), outputs.columns.index("form")
    return _mapped(outputs, at, "restored string", lambda part: [restore(part.column(at), part.column(at_form), markers)])


def documents_with_middles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form, cut lengths and checksums of every document's output and of the text restored from it."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    digest = lambda c: F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256")
    return restore_text(fill_in_middle(documents).drop("text")).select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", digest("output"), digest("restored")
    )
