"""Token files and packing: exact round trips against the tokenizers library on texts made up for the test."""

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm.encoding import encoder
from ledgerloom.llm.files import shared_folder
from ledgerloom.llm.packing import OpenSequences, pack
from ledgerloom.llm.token_files import read_token_files, write_token_files

TEXTS = [
    "a  b", "a   b c", " x y ", "", "  ", None, "a\n b \n\n c", "<|endoftext|> it's x<|endoftext|>", "É é a  b", "　 x",
    "Tab\t x 12 3,4", "ΑΣ ΑΣ. x", "a.\nB.\n\nc, d.. é. é.. 5. it's. x\n.y", "× . ÷. ×, a b á. b .́",
    "don't they'll, we've. 'quoted.' he's.\nIt's", "word " * 3000, "nospaces" * 800, "a\r\nb\u0085 c\x1c d",
]
FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def expected(name, text, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def checksum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", FILES)
def test_encoding_by_pieces_equals_encoding_whole_texts(name):
    ids, bounds = encoder(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode(pa.array(TEXTS))
    for text, a, b in zip(TEXTS, bounds[:-1], bounds[1:], strict=True):
        assert ids[a:b].tolist() == expected(name, text, 0)[:-1], text


def test_token_files_hold_all_ids_in_key_order(spark):
    rows = [(len(TEXTS) - i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no key", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    folder = shared_folder(spark, "case")
    write_token_files(documents, folder, os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]), 2)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    start = 0
    for row, (key, text, _) in zip(got, sorted(rows, key=lambda r: r[0] or 0), strict=True):
        ids = expected(FILES[0], text, 2)
        assert tuple(row) == (key, start, len(ids), checksum(ids))
        start += len(ids)


def test_token_files_of_an_empty_table(spark):
    folder = shared_folder(spark, "case")
    write_token_files(
        spark.createDataFrame([], "doc_id long, text string"), folder, os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]), 2
    )
    assert read_token_files(spark, folder).count() == 0


def test_packing_keeps_every_token_once_and_leaves_no_gaps(spark):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS * 3)] + [(0, TEXTS[0], 7), (None, None, 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, piece int")
    got = pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], FILES[1]), capacity=256, open_sequences=4).collect()
    ids = {key: expected(FILES[1], text, 0) for key, text, _ in rows}
    pieces, places = defaultdict(list), defaultdict(list)
    for r in got:
        assert r.ids_crc32 == checksum(ids[r.doc_id][r.start : r.start + r.length])
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        places[r.sequence_id].append((r.offset, r.length))
    assert len(pieces[0]) == 2 and pieces[None] == [(0, 0, 1)]
    for key, own in pieces.items():
        if key != 0:
            own.sort()
            assert [p for p, _, _ in own] == list(range(-(-len(ids[key]) // 256)))
            assert [s for _, s, _ in own] == [0, *np.cumsum([n for _, _, n in own])[:-1]]
            assert sum(n for _, _, n in own) == len(ids[key]) and all(n == 256 for _, _, n in own[1:])
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) <= 256


def test_the_fullest_open_sequence_takes_a_piece_and_closes_first():
    bins = OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [bins.place(n) for n in (6, 7, 8, 2, 3, 4)] == [(2, 0), (3, 0), (4, 0), (3, 7), (2, 6), (5, 0)]
