"""Exact, fast encoding of whole texts with a tokenizer file.

Tokenizers first split a text at white space and between letters and punctuation and never merge
across those cuts, so a text's ids are the ids of its pieces in order. Prose repeats its words: each
distinct piece is encoded once and the ids of a batch are gathered with array operations.
"""

from __future__ import annotations

import os
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space before a space belongs to a longer run, whose ids depend on the run's length.
SPACE_RUN = (
    r"[\t-\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] "
)
#: Pieces remembered per worker process, and texts encoded at once; both bound memory only.
REMEMBERED, AT_ONCE = 1_000_000, 2_000

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[33:127] = True


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``flat[start : start + length]``, one after another."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    return flat[np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)]


def cuts(data: np.ndarray) -> np.ndarray:
    """Whether a tokenizer surely splits before each byte of UTF-8 text that has no runs of white space."""
    before = np.concatenate([[np.uint8(0)], data[:-1]])
    earlier = np.concatenate([[np.uint8(0)], before[:-1]])
    after = np.concatenate([data[1:], [np.uint8(0)]])
    accented = (earlier == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7)
    ends_word = _LETTER[before] | accented
    line = (data == 10) & (ends_word | _VISIBLE[before]) & (_VISIBLE[after] | (after == 0xC3))
    cut = (data == 32) | (((data == 46) | (data == 44)) & ends_word) | line
    cut[1:] |= line[:-1]
    return cut


class TextEncoder:
    """Encodes Arrow arrays of texts; special-token strings inside a text are ordinary text."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.vocabulary_size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._flat, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        out = []
        for i in range(0, len(texts), AT_ONCE):
            out += [e.ids for e in self.tokenizer.encode_batch_fast(texts[i : i + AT_ONCE], add_special_tokens=False)]
        return out

    def _places(self, pieces: list[str]) -> np.ndarray:
        """The place of each piece's ids among the remembered ones; unknown pieces are encoded and kept."""
        if len(self._known) > REMEMBERED:
            self._forget()
        missing = [p for p in pieces if p not in self._known]
        if missing:
            ids = self._encode_whole(missing)
            self._known.update(zip(missing, range(len(self._known), len(self._known) + len(missing)), strict=True))
            self._flat = np.concatenate([self._flat, np.fromiter((i for x in ids for i in x), np.uint32)])
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(sizes)])
        return np.fromiter((self._known[p] for p in pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order (null: no ids), and the ``len(texts) + 1`` bounds of each text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = pc.match_substring_regex(texts, SPACE_RUN)
        plain = pc.if_else(odd, "", texts) if pc.any(odd).as_py() else pa.concat_arrays([texts])
        ends = np.frombuffer(plain.buffers()[1], np.int64)[plain.offset : plain.offset + len(plain) + 1]
        if not len(plain) or ends[-1] == ends[0]:
            flat, bounds = np.zeros(0, np.uint32), np.zeros(len(plain) + 1, np.int64)
        else:
            data = np.frombuffer(plain.buffers()[2], np.uint8)[: ends[-1]]
            cut = cuts(data)
            cut[ends[:-1][ends[:-1] < ends[-1]]] = True
            starts = np.flatnonzero(cut[ends[0] :]) + ends[0]
            pieces = pa.LargeStringArray.from_buffers(
                len(starts), pa.py_buffer(np.append(starts, ends[-1])), plain.buffers()[2]
            ).dictionary_encode()
            place = self._places(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
            lengths = self._bounds[place + 1] - self._bounds[place]
            flat = gather(self._flat, self._bounds[place], lengths)
            bounds = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, ends)]
        if not pc.any(odd).as_py():
            return flat, bounds
        whole = iter(self._encode_whole(texts.filter(odd).to_pylist()))
        parts = [
            np.array(next(whole), np.uint32) if o else flat[a:b]
            for o, a, b in zip(odd.to_pylist(), bounds[:-1], bounds[1:], strict=True)
        ]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per worker process and file, so that its remembered pieces serve later tasks too."""
    return TextEncoder(tokenizer_file)


def rest() -> None:
    """Return the memory that Arrow keeps for later batches: an idle worker process stays beside those of the next step."""
    pa.default_memory_pool().release_unused()


def slices(texts: pa.Array, most: int = 4 << 20) -> list[tuple[int, int]]:
    """Row ranges of about ``most`` bytes of text each, so that work arrays stay small; a longer text stands alone."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = (np.cumsum(size) - 1) // most
    starts = np.flatnonzero(np.diff(group, prepend=-2)) if len(size) else np.zeros(0, np.int64)
    return list(zip(starts.tolist(), [*starts[1:].tolist(), len(size)], strict=True))


def checksums(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Unsigned crc32 of each run of ids as little-endian unsigned 32-bit integers."""
    data = memoryview(np.ascontiguousarray(ids, dtype="<u4")).cast("B")
    at = (bounds * 4).tolist()
    return np.fromiter((crc32(data[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)), np.int64, len(at) - 1)
