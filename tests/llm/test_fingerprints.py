"""Phrase fingerprints against whole phrase sets, on texts made up for the test."""

import random

from pyspark.sql import functions as F

from ledgerloom.llm.fingerprints import fingerprints, likeness


def phrases(text):
    """The parser's phrases, by adding one letter at a time."""
    known, phrase = set(), b""
    for i in (text or "").encode():
        phrase += bytes([i])
        if phrase not in known:
            known.add(phrase)
            phrase = b""
    return known


def made_up():
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choice("abcdefé  ") for _ in range(n))
    pairs = [(None, ""), ("", "a"), ("a", "a"), ("ab", "ab"), ("same " * 400, "same " * 400), ("x" * 5000, "y" * 5000)]
    for _ in range(60):
        text = letters(rng.choice([30, 400, 6000]))
        cut = int(len(text) * rng.choice([0.3, 0.7, 0.95]))
        pairs.append((text, text[:cut] + letters(len(text) - cut)))
    return pairs


def test_likeness_follows_the_phrase_sets(spark):
    pairs = made_up()
    rows = fingerprints(spark.createDataFrame([(a, b, "old") for a, b in pairs], "a string, b string, f string").repartition(3), "a", "f")
    rows = fingerprints(rows, "b", "g").withColumn("near", likeness("f", "g")).collect()
    assert len(rows) == len(pairs)
    off = []
    for r in rows:
        x, y = phrases(r.a), phrases(r.b)
        off.append(r.near - (len(x & y) / len(x | y) if x | y else 1.0))
        assert 0 <= r.near <= 1
        assert (r.f == r.g) == ((r.a or "") == (r.b or ""))
    assert max(map(abs, off)) < 0.2
    assert abs(sum(off) / len(off)) < 0.03


def test_equal_texts_in_any_place_and_empty_table(spark):
    rows = [(i, t) for i in range(40) for t in ("one and the same", None, "é" * i)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = fingerprints(table.repartition(7)).groupBy("text").agg(F.count_distinct("fingerprint").alias("n"))
    assert {r.n for r in found.collect()} == {1}
    assert fingerprints(table.limit(0)).count() == 0
