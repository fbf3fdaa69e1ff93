"""Toxicity and likelihood models: held-out accuracy and direct recomputation on texts made up for the test."""

import math
import random
import sys
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from brute import words

from ledgerloom.llm import language_model
from ledgerloom.llm.language_model import KINDS, Corpus, Hidden, score_texts
from ledgerloom.llm.toxicity import toxicity, train


def test_toxicity_is_learned_from_letters_and_holds_on_new_texts(spark):
    rng = random.Random(3)
    text = lambda bad: " ".join(["".join(rng.choice("aeiourstln") for _ in range(5)) for _ in range(rng.randint(3, 60))] + ["zgrumpf"] * bad)
    rows = [(i, text(i % 7 == 0), 1) for i in range(900)] + [(1000, None, 1), (1001, "", 1), (None, "zgrumpf", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(600)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity(documents, train(documents, labels)).collect()}
    assert len(got) == len(rows) and all((got[i] >= 0.5) == (i % 7 == 0) for i in range(600, 900))
    assert got[1000] == got[1001] < 0.5 <= got[None]
    neutral = toxicity(documents, train(documents, labels.limit(0))).collect()
    assert {r.score for r in neutral} == {0.5}


def test_likelihoods_and_counts(spark):
    rng = random.Random(4)
    vocabularies = [[f"{''.join(rng.choice(s) for _ in range(4))}{e}" for _ in range(80)] for s, e in (("abcde", "ing"), ("xyzuv", "eau"))]
    rows = [(i, " ".join(rng.choices(vocabularies[i % 2], k=rng.randint(1, 90))), i % 5 == 1) for i in range(300)]
    rows += [(900, None, False), (901, "", True), (None, "Never seen", True), (902, "word " * 3000, False)]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, held boolean"), "held").collect()}
    count = Counter(w for _, t, held in rows if not held for w in [*words(t), None])
    n, v = sum(count.values()), len(count)
    for i, text, held in rows:
        own, r = [*words(text), None], got[i]
        base = sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held, len(own), sum(count[w] > 0 for w in own), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_forward_recursion_equals_the_sum_over_all_state_paths():
    corpus = Corpus(100, 10, np.random.default_rng(0).integers(0, 50, KINDS + 2).astype(float), 3, 2)
    model, seen = Hidden.first(corpus, 3), np.array([5, 9, 5, KINDS + 1])
    total = 0
    for path in product(range(3), repeat=4):
        p = model.start[path[0]] * model.emit[seen[0], path[0]]
        for a, b, o in zip(path, path[1:], seen[1:]):
            p *= model.move[a, b] * model.emit[o, b]
        total += p
    assert np.isclose(model.likelihood(np.append(seen, seen[:2]), np.array([4, 2]))[0], math.log10(total))
    count, kind = np.array([0, 1, 1, 1, 2, 2, 7]), np.array([1, 1, 2, 3, 4, 4, 4])
    sizes = np.zeros(KINDS + 2)
    sizes[4] = 11
    classes, share = Corpus(14, 6, sizes, 3, 2).classes(count, kind)
    assert np.isclose((10**share)[classes == KINDS].sum(), 1) and np.isclose((10**share)[classes == 4].sum(), 1)


def test_shelves_hold_file_names_and_not_the_tokens(spark):
    text = " ".join(f"w{i % 5000}" for i in range(50_000))
    shelves = language_model.shelve(spark.createDataFrame([(1, False, text)], "id long, held boolean, text string")).toArrow()
    assert shelves.num_rows == 1 and shelves.nbytes < 2_000
    row = next(language_model._rows(shelves.to_batches()))
    assert len(row["codes"]) == 50_001 and len(row["words"]) == len(row["kinds"]) == 5001


def test_uses_of_words_are_not_broadcast(spark):
    shelves = language_model.shelve(spark.createDataFrame([(1, False, "a b a"), (2, True, "b c")], "id long, held boolean, text string"))
    uses = language_model._uses(shelves.select("shelf", "held", "lengths", "words", "kinds", "codes"))
    vocabulary = spark.range(1_000_000).select(F.col("id").alias("word"), F.lit(1).alias("total"))
    plan = language_model._totals(uses, vocabulary)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
