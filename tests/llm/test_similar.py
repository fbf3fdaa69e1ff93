"""The Jaccard join against all pairs, on texts made up for the test."""

import random
import sys
from itertools import combinations
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from brute import groups, shingles

from ledgerloom.llm import similar
from ledgerloom.llm.components import components


def corpus(seed, n=160):
    """Copies edited to many degrees, shared passages, chains of versions, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 4)))
    passage = [word() for _ in range(60)]
    texts = []
    for i in range(n):
        kind = i % 5
        if kind < 3 and texts:
            own = list(texts[rng.randrange(len(texts))] if kind else texts[-1])
            for _ in range(rng.randint(0, 6)):
                if own:
                    own[rng.randrange(len(own))] = word()
            if kind == 2:
                own += [word() for _ in range(rng.randint(0, 20))]
        else:
            own = [word() for _ in range(rng.choice([1, 3, 4, 5, 6, 12, 80, 200]))]
            if kind == 3:
                own += passage
        texts.append(own)
    rows = [(i + 10, rng.choice([" ", "\n"]).join(t), "x") for i, t in enumerate(texts)]
    rows += [(i + 1000, rows[3][1].upper(), "x") for i in range(30)]
    return rows + [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, "one", "x"), (5, "ONE", "x"), (6, "É à b", "x")]


def test_groups_equal_those_of_all_pairs(spark):
    for seed in range(3):
        rows = corpus(seed)
        sets = {i: shingles(t) for i, t, _ in rows}
        links = [(a, b) for a, b in combinations(sets, 2) if (both := len(sets[a] & sets[b])) and 100 * both >= 75 * len(sets[a] | sets[b])]
        root = groups(sets, links)
        got = similar.similar_groups(spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(4))
        assert {tuple(r) for r in got.collect()} == {(i, len(s), root[i]) for i, s in sets.items()}


def test_large_blocks_are_joined_in_chunks(spark, monkeypatch):
    rows = corpus(5)
    documents = spark.createDataFrame(rows, "doc_id long, text string, x string")
    whole = similar.similar_groups(documents).collect()
    monkeypatch.setattr(similar, "CHUNK", 500)
    assert sorted(similar.similar_groups(documents).collect()) == sorted(whole)


def test_empty_tables_missing_ids_and_repeated_rows(spark):
    assert similar.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = "a b c d e f g h"
    got = similar.similar_groups(spark.createDataFrame([(None, text), (7, text), (7, text), (9, text)], "doc_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(None, 4, None), (7, 4, 7), (7, 4, 7), (9, 4, 7)], key=str)


def test_components_of_chains_cycles_and_self_links(spark):
    chain = [(i, i + 1) for i in range(20, 60)] + [(5, 3), (3, 4), (4, 5), (9, 9), (None, 3), (70, 65)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(20, 61), 20), 3: 3, 4: 3, 5: 3, 70: 65, 65: 65}
    assert components(spark.range(0).select(F.col("id").alias("a"), F.col("id").alias("b"))).count() == 0


def test_copies_of_one_document_are_not_compared_with_each_other(spark, monkeypatch):
    rng = random.Random(3)
    first = [f"w{rng.randrange(10**6)}" for _ in range(100)]
    texts = [first] + [[*first[:i], "new", *first[i + 1 :]] for i in range(5, 95)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    sets = similar.full_sets(spark.createDataFrame(rows, "id long, text string"), 5)
    found = similar.blocks(sets, 75).toPandas()
    assert set(found["id"]) == set(range(91)) and found["near"].all()

    probes = []
    walk = similar.Trie.similar
    monkeypatch.setattr(similar.Trie, "similar", lambda self, *a: probes.append(1) or walk(self, *a))
    own = sets.orderBy("id").toPandas()
    near = own["id"].to_numpy() != 7
    assert similar.linked(own["id"].to_numpy(), own["shingles"].tolist(), 75, near) == [0] * 91
    assert len(probes) == 1


def test_texts_that_share_only_a_common_passage_are_not_compared(monkeypatch):
    rng = np.random.default_rng(4)
    passage = np.arange(20)
    sets = [np.concatenate([passage, 100 + rng.integers(0, 2**40, 15)]) for _ in range(300)]
    sets.append(np.append(sets[7][:-1], 99))
    walk, compared = similar.Trie.similar, []
    monkeypatch.setattr(similar.Trie, "similar", lambda self, *a: compared.append(len(self.sizes)) or walk(self, *a))
    got = similar.linked(np.arange(301), sets, 75, np.zeros(301, dtype=bool))
    assert got == [*range(300), 7]
    assert sum(compared) < 1000
