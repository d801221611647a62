"""Held-out accuracy of the classifiers, and vector groups against brute force."""

import random

import numpy as np
import pytest

from tillwise.llm import embeddings, toxicity
from tillwise.llm.additive_model import fit
from tillwise.llm.quality_model import learn_quality, score_quality
from tillwise.llm.toxicity import learn_toxicity, score_toxicity


def made_up_texts(n, seed):
    """Made up for the test: plain texts, shouted ones (label 0) and insulting ones (toxic)."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("ta", "re", "mo", "li", "san") for b in ("ka", "lo", "ne", "tir", "o", "es")]
    rows = []
    for i in range(n):
        w = rng.choices(words, k=rng.randint(60, 200))
        bad, toxic = i % 4 == 0, i % 5 == 0
        if toxic:
            for k in range(0, len(w), 20):
                w[k] = rng.choice(["grobbel", "snarf"])
        text = " ".join(w)
        rows.append((i, text.upper().replace(" ", "!! ") if bad else text, int(not bad), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(made_up_texts(400, 1), "doc_id long, text string, quality int, toxic int")


def accuracy(scored, label, limit):
    rows = scored.collect()
    return np.mean([(r["score"] >= limit) == (r[label] == 1) for r in rows])


def test_quality_on_held_out_texts(spark, labelled):
    model = learn_quality(labelled, labelled.where("doc_id % 3 <> 1").selectExpr("doc_id", "quality AS label"))
    assert accuracy(score_quality(labelled.where("doc_id % 3 = 1"), model), "quality", 0.5) > 0.97
    odd = spark.createDataFrame([(1, None, 3), (2, "", 4), (3, "x" * 100000, 5)], "doc_id long, text string, score int")
    assert all(0 <= r["score"] <= 1 for r in score_quality(odd, model).collect())


def test_interactions_are_learned():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(int)
    model = fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert set(model.pairs[0]) == {0, 1}
    assert np.isfinite(fit(x[:5], np.ones(5, int)).score(x)).all()
    assert np.isfinite(fit(x[:0], y[:0]).score(x)).all()


def test_toxicity_on_held_out_texts(spark, labelled):
    learn = labelled.where("doc_id % 4 <> 2")
    model = learn_toxicity(learn, learn.selectExpr("doc_id", "toxic AS label"))
    assert accuracy(score_toxicity(labelled.where("doc_id % 4 = 2"), model), "toxic", 0.3) > 0.95
    clean = learn_toxicity(learn, learn.selectExpr("doc_id", "0 AS label"))
    assert all(r["score"] < 0.01 for r in score_toxicity(learn, clean).collect())


def test_rare_insults_outside_the_fitted_sample_are_found(spark, monkeypatch):
    """Made up for the test: one insult in most toxic texts, and rare ones in four texts each."""
    monkeypatch.setattr(toxicity, "TOXIC_DOCUMENTS", 60)
    monkeypatch.setattr(toxicity, "UNLABELLED_DOCUMENTS", 200)
    rare = [f"{a}{b}" for a in ("quib", "vorz", "jask", "wump", "zilf") for b in ("ax", "uk")]
    rows = []
    for i, text, _, _ in made_up_texts(2400, 3):
        words = text.lower().replace("!!", "").replace("grobbel", "taka").replace("snarf", "taka").split()
        if i % 5 == 0:
            words[::20] = [rare[i // 5 % 10] if i // 5 < 40 else "grobbel"] * len(words[::20])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    learn = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = learn_toxicity(learn.select("doc_id", "text"), learn.select("doc_id", "label"))
    plain = rows[1][1].split()
    new = spark.createDataFrame([(k, " ".join(plain[:30] + [w] * 4 + plain[30:])) for k, w in enumerate(rare)] + [(99, rows[1][1])],
                                "doc_id long, text string")
    found = {r["doc_id"]: r["score"] >= 0.3 for r in score_toxicity(new, model).collect()}
    assert found == {k: k < 99 for k in found}


@pytest.mark.parametrize("cell,block", [(2000, 4096), (30, 20)])
def test_similar_vectors_equal_brute_force(spark, monkeypatch, cell, block):
    monkeypatch.setattr(embeddings, "CELL_VECTORS", cell)
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * 0.25).astype(np.float32).tolist() for i in range(240)] + [[0.0] * 8]
    rows = [(i, v, int(i % 12 % 3)) for i, v in enumerate(vectors)]
    rows += [(300 + i, vectors[5], 2) for i in range(20)]  # many copies
    rows += [(400, None, 1), (401, [1.0] * 7 + [None], 1), (402, [float("nan")] * 8, 1), (403, vectors[1], None), (404, [], 1)]
    got = {r["vec_id"]: r for r in embeddings.similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    usable = [r for r in rows if r[0] not in (240, 400, 401, 402, 403, 404)]
    unit = embeddings.unit(np.array([r[1] for r in usable]))
    labels = np.array([r[2] for r in usable])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    a, b = np.nonzero(near)
    roots = embeddings.local_roots(a, b, len(usable))
    assert len(got) == len(rows)
    for k, row in enumerate(usable):
        found = got[row[0]]
        assert (found["n_links"], found["component_id"]) == (near[k].sum(), usable[roots[k]][0])
        assert found["kept"] == (found["component_id"] == row[0])
    for odd in (240, 400, 401, 402, 403, 404):
        assert (got[odd]["n_links"], got[odd]["component_id"], got[odd]["kept"]) == (0, odd, True)


def test_different_vectors_of_one_id_keep_their_links(spark):
    near = lambda k, turn: [float(k == j) + turn * (j == 5) for j in range(6)]
    rows = [(7, near(0, 0.0)), (7, near(0, 0.1)), (7, near(1, 0.0)), (8, near(1, 0.1)), (None, near(2, 0.0)), (None, near(2, 0.1)),
            (None, near(3, 0.0)), (9, near(3, 0.1)), (None, near(4, 0.0))]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, label int")
    got = [tuple(r) for r in embeddings.similar_vectors(table).collect()]
    expected = [(7, 1, 7, True)] * 3 + [(8, 1, 7, False)] + [(None, 1, None, True)] * 2 + [
        (None, 1, 9, False), (9, 1, 9, True), (None, 0, None, True)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_few_visits_find_nearly_all_links_and_count_them_on_both_sides(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 150)
    monkeypatch.setattr(embeddings, "BLOCK", 100)
    rng = np.random.default_rng(6)
    first = embeddings.unit(rng.normal(size=(1500, 64)))
    across = rng.normal(size=first.shape)
    across = embeddings.unit(across - (across * first).sum(1, keepdims=True) * first)
    second = 0.931 * first + np.sqrt(1 - 0.931**2) * across
    rows = [(2 * i + side, v.tolist(), 1) for i, pair in enumerate(zip(first, second)) for side, v in enumerate(pair)]
    got = {r["vec_id"]: r for r in embeddings.similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long"), visits=3).collect()}
    pairs = [(got[2 * i], got[2 * i + 1]) for i in range(1500)]
    assert all(a["n_links"] == b["n_links"] <= 1 and (a["component_id"] == b["component_id"]) == (a["n_links"] == 1) for a, b in pairs)
    assert sum(a["n_links"] for a, _ in pairs) >= 0.95 * 1500
