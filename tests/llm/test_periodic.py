"""Periodic runs against a version that tries every start and period, on texts made up for the test."""

import random
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parent))
from brute import words

from ledgerloom.llm.periodic import collapse_runs


def plain_runs(own, copies, least):
    found = {}
    for q in range(1, len(own) // 2 + 1):
        s = 0
        while s + q < len(own):
            e = s
            while e + q < len(own) and own[e] == own[e + q]:
                e += 1
            if e - s >= q:
                found.setdefault((s, e + q), q)
            s = max(e, s + 1)
    return sorted((s, e - s, q) for (s, e), q in found.items() if e - s >= max(least, copies * q))


def plain(text, copies, least):
    own = words(text, lower=False)
    runs = plain_runs(own, copies, least)
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return len(own), runs, " ".join(w for i, w in enumerate(own) if i not in gone)


def made_up(seed):
    rng = random.Random(seed)
    texts = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "a\vb a b\x1ca b", "é " * 40, "ab " * 7 + "b a " * 9]
    for _ in range(250):
        own = []
        for _ in range(rng.randint(0, 5)):
            phrase = [rng.choice("abcé") * rng.randint(1, 2) for _ in range(rng.randint(1, 9))]
            own += phrase * rng.randint(1, 7) + phrase[: rng.randint(0, len(phrase))]
        texts.append(rng.choice([" ", "\n", "  "]).join(own))
    return texts


def test_equals_the_version_that_tries_all(spark):
    for copies, least in ((4, 6), (2, 1)):
        texts = made_up(copies)
        rows = [(i // 2, t, "old") for i, t in enumerate(texts)]
        got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3), copies, least)
        got = [(r.text, r.n_words, [tuple(x) for x in r.runs], r.collapsed_text) for r in got.collect()]
        assert sorted(got, key=str) == sorted(((t, *plain(t, copies, least)) for t in texts), key=str)


def test_long_periodic_text_and_empty_table(spark):
    phrase = [f"w{i}" for i in range(3_000)]
    text = " ".join(["start", *phrase * 9, "end", *["x"] * 30_000])
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = collapse_runs(table).first()
    assert [tuple(r) for r in row.runs] == [(1, 27_000, 3_000), (27_002, 30_000, 1)]
    assert row.collapsed_text.split() == ["start", *phrase, "end", "x"]
    assert collapse_runs(table.limit(0)).count() == 0
