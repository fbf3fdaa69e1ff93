"""Token files: the ids of a corpus as flat unsigned integers with 64-bit document offsets.

A corpus is a folder of parts in ascending key order. Part ``<stem>`` has three files: ``<stem>.ids``
(the ids, as 16-bit unsigned integers if the vocabulary fits, else 32-bit), ``<stem>.offsets`` (where
each document starts in the part and where the last one ends, 64-bit) and ``<stem>.keys`` (the
documents' keys, an Arrow file). The table ``index`` names the parts; the number of ids before each
part is a prefix sum over it, so that no part waits for another while the files are written.

A repeated task writes its part again under a new name, and the index names only finished parts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.encoding import checksums, encoder, slices
from ledgerloom.llm.files import create, flat, shared_folder

INDEX = "part long, stem string, id_bytes int, n_documents long, n_ids long"


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text and write the corpus to ``folder`` in ascending order of ``key``.

    ``end_id`` follows each document's ids. A null text has no ids of its own; rows without a key come
    first; rows that share a key are ordered by text. An empty table gives an index without parts.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        kind = np.dtype("<u2" if max(encode.vocabulary_size - 1, end_id) < 1 << 16 else "<u4")
        part = TaskContext.get().partitionId()
        stem = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        keys, offsets = [], [np.zeros(1, np.int64)]
        with create(f"{folder}/{stem}.ids") as out:
            for batch in batches:
                keys.append(batch.column(0))
                for a, b in slices(batch.column(1)):
                    ids, bounds = encode.encode(batch.column(1).slice(a, b - a))
                    out.write(np.insert(ids.astype(kind), bounds[1:], end_id).tobytes())
                    offsets.append(offsets[-1][-1] + bounds[1:] + np.arange(1, b - a + 1))
        if not keys:
            return
        with create(f"{folder}/{stem}.offsets") as out:
            out.write(np.concatenate(offsets).astype("<i8").tobytes())
        table = pa.Table.from_arrays([pa.chunked_array(keys)], [key])
        with create(f"{folder}/{stem}.keys") as out, pa.ipc.new_file(out, table.schema) as keys_out:
            keys_out.write_table(table)
        row = [part, stem, kind.itemsize, len(table), int(offsets[-1][-1])]
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(row, (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
            ["part", "stem", "id_bytes", "n_documents", "n_ids"],
        )

    ordered = documents.select(F.col(key), F.col(text)).repartitionByRange(key).sortWithinPartitions(key, text)
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id", key_type: str = "long") -> DataFrame:
    """One row per document of a corpus: key, ``start``, ``n_tokens`` and ``ids_crc32`` of the ids in the files.

    ``start`` is the number of ids before the document in the whole corpus.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = index.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            stem = f"{folder}/{part['stem']}"
            ids = flat(f"{stem}.ids", np.dtype(f"<u{part['id_bytes']}"))
            offsets = flat(f"{stem}.offsets", np.dtype("<i8"))
            keys = pa.ipc.open_file(pa.py_buffer(flat(f"{stem}.keys", np.dtype("u1")))).read_all().column(0)
            for a in range(0, len(keys), 2_000):
                bounds = np.asarray(offsets[a : a + 2_001])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.concat_arrays(keys.slice(a, len(bounds) - 1).chunks),
                        pa.array(bounds[:-1] + part["base"]),
                        pa.array(np.diff(bounds)),
                        pa.array(checksums(ids[bounds[0] : bounds[-1]], bounds - bounds[0])),
                    ],
                    [key, "start", "n_tokens", "ids_crc32"],
                )

    spread = parts.repartition(max(1, index.count()))
    return spread.mapInArrow(read, f"`{key}` {key_type}, start long, n_tokens long, ids_crc32 long")


def corpus_token_files(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents table as token files in the shared folder and list what the files hold.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``; every document ends with id 2.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = shared_folder(spark, "token-files")
    write_token_files(documents, folder, tokenizer_file, end_id=2)
    return read_token_files(spark, folder, key_type=documents.schema["doc_id"].dataType.simpleString())
