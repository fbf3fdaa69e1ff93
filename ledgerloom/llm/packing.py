"""Best-fit packing of documents into training sequences of a fixed length.

Each task packs the documents of its own partition, so nothing is shuffled. A fixed number of
sequences stay open; a bitset has one bit for each free space that an open sequence has, and its
lowest bit at or above a piece's length names the fullest sequence that takes the piece. When too many
are open, the fullest closes first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.encoding import checksums, encoder, rest, slices

PIECES = "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class OpenSequences:
    """Bounded-space best fit: at most ``most`` sequences of ``capacity`` tokens are open at a time."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.open, self.made, self.spaces = 0, 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length`` tokens, and the piece's offset there."""
        fits = self.spaces >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.made
            self.made += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
            if self.open > self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return sequence, self.capacity - space


def pack(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    open_sequences: int = 4096,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece: key, piece, start in its document, length, checksum of its ids, sequence and offset there.

    Every document ends with ``end_id``, so a null or empty text is a piece of one token. Only a document
    longer than ``capacity`` is cut; its first piece takes the remainder and the others are full. The
    pieces of a batch are placed longest first. Repeated rows are packed as often as they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, bins = encoder(tokenizer_file), OpenSequences(capacity, open_sequences)
        first_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            document, start, length, piece, crc = [], [], [], [], []
            for a, b in slices(batch.column(1)):
                ids, bounds = encode.encode(batch.column(1).slice(a, b - a))
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                size = np.diff(bounds)
                count = -(-size // capacity)
                number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                head = np.repeat(size - (count - 1) * capacity, count)
                at = np.where(number == 0, 0, head + (number - 1) * capacity)
                document.append(np.repeat(np.arange(a, b), count))
                piece.append(number)
                start.append(at)
                length.append(np.where(number == 0, head, capacity))
                crc.append(checksums(ids, np.append(np.repeat(bounds[:-1], count) + at, bounds[-1])))
            if not document:
                continue
            document, start, length, piece, crc = map(np.concatenate, (document, start, length, piece, crc))
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            order = np.argsort(-length, kind="stable")
            for i, n in zip(order.tolist(), length[order].tolist(), strict=True):
                sequence[i], offset[i] = bins.place(n)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(document)),
                    *map(pa.array, (piece.astype(np.int32), start, length, crc, sequence + first_id, offset)),
                ],
                [key, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )
        rest()

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key), F.col(text)).mapInArrow(run, f"`{key}` {kind}, {PIECES}")


def packed_corpus(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents table into sequences of at most 2048 tokens.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``; every document ends with id 0.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_file)
