"""Periodic runs against a search of all periods, on texts made up for the test."""

import random
import re

import pytest

from tillwise.llm.periodic_runs import periodic_runs, with_periodic_runs
from tillwise.llm.textbytes import lay_out

WORD = r"[^\x20\x09-\x0D]+"


def brute_runs(words, least):
    """Every maximal stretch with its smallest period, from all periods tried in turn."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 3 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_texts(seed, n):
    """Made up: units repeated whole, nested or broken by a stray word, between random words."""
    rng = random.Random(seed)
    for _ in range(n):
        words = []
        for _ in range(rng.randint(1, 4)):
            words += [rng.choice("abcdé") for _ in range(rng.randint(0, 9))]
            unit = [rng.choice("ab" if rng.random() < 0.5 else "abcdefghi") for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 15, 17, 33, 40]))]
            if rng.random() < 0.3:
                unit = unit * 3 + ["x"]
            words += (unit * 9)[:rng.randint(1, 6 * len(unit))]
        if rng.random() < 0.5 and words:
            words[rng.randrange(len(words))] = "z"
        yield " ".join(words)


@pytest.mark.parametrize("least", [3, 8, 24, 50])
def test_runs_equal_a_search_of_all_periods(least):
    texts = list(repetitive_texts(least, 300)) + ["", "a", "a " * 500]
    words = lay_out(texts)
    got = [[] for _ in texts]
    for start, length, period in periodic_runs(words, least):
        text = next(t for t in range(len(texts)) if words.first[t] <= start < words.first[t + 1])
        got[text].append((start - words.first[text], length, period))
    want = [brute_runs(t.split(), least) for t in texts]
    assert got == want
    assert sum(map(len, want)) > 100


def test_runs_and_collapsed_texts_of_a_table(documents):
    texts = [*repetitive_texts(1, 60), None, "", " \n", "one", "go on now\t" * 30, "stop. " * 20_000]
    texts += texts[:3]
    got = sorted(with_periodic_runs(documents(texts).withColumnRenamed("source", "runs")).collect(), key=lambda r: r["doc_id"])
    assert len(got) == len(texts)
    for text, row in zip(texts, got):
        words = re.findall(WORD, text or "")
        runs = brute_runs(words, 24) if len(words) < 5000 else [(0, len(words), 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed_text"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (row["n_words"], row["score"]) == (len(words), 7)


def test_an_empty_table_has_no_runs(documents, spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert with_periodic_runs(empty).collect() == []
