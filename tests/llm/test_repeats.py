"""Removal of repeated passages against a window-by-window version, on texts made up for the test."""

import random
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parent))
from brute import words

from ledgerloom.llm.repeats import remove_repeats


def plain(rows, window):
    first = {}
    for i, text, *_ in rows:
        own = words(text, lower=False)
        for k in range(len(own) - window + 1 if i is not None else 0):
            w = tuple(own[k : k + window])
            first[w] = min(i, first.get(w, i))
    for i, text, *_ in rows:
        own = words(text, lower=False)
        gone = set()
        for k in range(len(own) - window + 1 if i is not None else 0):
            if first[tuple(own[k : k + window])] < i:
                gone.update(range(k, k + window))
        yield i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    passages = [[word() for _ in range(rng.choice([49, 50, 51, 90, 300]))] for _ in range(12)] + [["same"] * 130]
    rows = []
    for i in range(150):
        own = []
        for _ in range(rng.randint(0, 5)):
            p = rng.choice(passages)
            a = rng.choice([0, 0, rng.randrange(len(p))])
            own += p[a : rng.choice([len(p), a + 50, a + 70])] + [word() for _ in range(rng.choice([0, 1, 30]))]
        rows.append((i * 7 % 1009, rng.choice([" ", "\n", " \t"]).join(own), i))
    return rows + [(2000, None, 0), (2001, "", 0), (2002, " \n ", 0), (None, " ".join(passages[3]), 0), rows[5], (rows[9][0], rows[8][1], 1)]


def test_equals_the_window_by_window_version(spark):
    for seed in (1, 2):
        rows = corpus(seed)
        got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_words int").repartition(3))
        got = [tuple(r) for r in got.select("doc_id", "n_words", "n_removed", "kept_text").collect()]
        assert sorted(got, key=str) == sorted(plain(rows, 50), key=str)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
