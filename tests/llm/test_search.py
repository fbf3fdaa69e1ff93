"""Benchmark search and near vectors against brute force, on rows made up for the test."""

import random
import sys
from collections import Counter
from pathlib import Path

import numpy as np

sys.path.insert(0, str(Path(__file__).parent))
from brute import groups, words

from corpus_pipeline import drop_contaminated
from ledgerloom.llm.decontamination import contaminated
from ledgerloom.llm.embeddings import near_vectors


def test_copied_benchmark_passages_are_found_and_others_are_not(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    items = [[word() for _ in range(n)] for n in (5, 14, 20, 37, 37, 59)]
    documents, similar = [(900, None, 1), (901, "", 1), (902, "one two", 1)], {}
    for i in range(120):
        own, item = [word() for _ in range(rng.choice([0, 3, 200]))], items[i % 6]
        copy = list(item)
        for _ in range(rng.choice([0, 0, 1, 8])):
            copy[rng.randrange(len(copy))] = word()
        text = own + copy + own[::-1] if i % 3 else own
        documents.append((i, " ".join(text).upper(), 1))
        for k, item in enumerate(items):
            grams = lambda t: Counter(tuple(t[j : j + 5]) for j in range(len(t) - 4))
            full, best = grams(item), 0
            for a in range(max(1, len(text) - len(item) + 1)):
                near = grams(words(" ".join(text[a : a + len(item)])))
                best = max(best, sum((full & near).values()) / sum((full | near).values()))
            if best >= 0.75:
                similar[i, k] = best
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)] + [(50, "one two"), (51, None)], "item_id long, text string")
    got = contaminated(spark.createDataFrame(documents, "doc_id long, text string, item_id int"), benchmark).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in got} == {k: round(v, 9) for k, v in similar.items()}
    assert contaminated(spark.createDataFrame(documents, "doc_id long, text string, x int"), benchmark.limit(0)).count() == 0


def test_benchmark_passages_with_moved_parts_are_found(spark):
    first, second, other = ([f"{name}{i}" for i in range(30)] for name in "abx")
    texts = [other + second + first + other, second + first, other * 2 + second + first, other + ["new"] + first[1:] + second + other, other + first + other + second]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = contaminated(documents, spark.createDataFrame([(7, " ".join(first + second))], "item_id long, text string")).collect()
    assert {r.doc_id: (r.start, round(r.similarity, 9)) for r in got} == {0: (30, round(52 / 60, 9)), 1: (0, round(52 / 60, 9)), 2: (60, round(52 / 60, 9)), 3: (30, round(55 / 57, 9))}


def test_documents_without_an_id_are_searched_for_benchmark_passages(spark, scratch):
    item, clean = (" ".join(f"{name}{i}" for i in range(20)) for name in "ab")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    documents = spark.createDataFrame([(None, item), (None, clean), (None, None), (1, item), (2, clean)], "doc_id long, text string")
    kept = {tuple(r) for r in drop_contaminated(spark, documents, scratch).collect()}
    assert kept == {(None, clean), (None, None), (2, clean)}


def test_near_vectors_recall_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 64))
    near = base[rng.integers(0, 60, 700)] + rng.normal(size=(700, 64)) * rng.uniform(0.02, 0.3, (700, 1))
    vectors = np.concatenate([base, near, near[:20], 3 * near[20:40]]).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5001, [0.0] * 64, 1), (5002, [None] + [1.0] * 63, 1), (5003, [float("nan")] * 64, 1), (5004, [1.0, 2.0], 1), (5005, [], 1)]
    short = [(6000, [4.0, 3.0], 1), (6001, [4.01, 3.0], 1), (6002, [-3.0, 4.0], 1)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows + odd + short, "vec_id long, embedding array<float>, n int")).collect()}
    assert [(got[i].n_links, got[i].component_id) for i, *_ in short] == [(1, 6000), (1, 6000), (0, 6002)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = np.triu(unit @ unit.T >= 0.95, 1)
    expected = linked.sum(0) + linked.sum(1)
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= expected).all() and found.sum() >= 0.98 * expected.sum()
    root = groups(range(len(vectors)), np.argwhere(linked).tolist())
    assert np.mean([got[i].component_id == root[i] for i in root]) > 0.98
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _, _ in odd)
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_long_keys_find_near_vectors_around_a_common_mean(spark):
    rng = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    own = unit(unit(rng.normal(size=(1, 64))) + unit(rng.normal(size=(1000, 64))))
    away = rng.normal(size=own.shape)
    away = unit(away - (away * own).sum(1, keepdims=True) * own)
    vectors = np.concatenate([own, 0.952 * own + np.sqrt(1 - 0.952**2) * away])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in near_vectors(table, bits=20).collect()}
    assert sum(got.values()) >= 0.97 * 2000
