"""Passages, rules, fingerprints and urls against brute force on small and odd texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tillwise.llm import passages, simhash
from tillwise.llm.quality_rules import judge_hosts, with_text_counts
from tillwise.llm.url_rules import UrlRule, judge_urls

WORD = r"[^\x20\x09-\x0D]+"


def odd_texts(seed=3, n=60):
    """Made up for the test: random words with shared passages, copies, blanks and odd characters."""
    rng = random.Random(seed)
    vocabulary = ["a", "bé", "c,", "日本", "#x", "D", "\x1c", "e|f", "+", "\xa0"] + [f"w{i}" for i in range(200)]
    text = lambda k: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(k))
    shared = text(60)
    made = [text(rng.randint(0, 150)) + (shared if rng.random() < 0.4 else "") + text(rng.randint(0, 40)) for _ in range(n)]
    return made + made[:8] + [None, "", " \n\t", "one", "ab " * 400, text(5000)]


@pytest.mark.parametrize("bucket_bytes", [passages.BUCKET_BYTES, 500])
def test_repeated_passages_equal_brute_force(documents, monkeypatch, bucket_bytes):
    monkeypatch.setattr(passages, "BUCKET_BYTES", bucket_bytes)
    texts = odd_texts()
    words = [re.findall(WORD, t or "") for t in texts]
    windows = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    got = {r["doc_id"]: r for r in passages.remove_repeated_passages(documents(texts)).collect()}
    assert len(got) == len(texts)
    for i, w in enumerate(words):
        gone = set()
        for k in range(len(w) - 34):
            if windows[tuple(w[k:k + 35])] > 1:
                gone.update(range(k, k + 35))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_text"], got[i]["score"]) == (len(w), len(gone), kept, 7)


def test_a_line_shared_by_many_texts_is_split_and_loses_no_window(documents, monkeypatch):
    """Made up for the test: one line between random words, in texts of which some are copies."""
    rng = random.Random(8)
    text = lambda k: " ".join(f"w{rng.randrange(10**6)}" for _ in range(k))
    line = text(16)
    texts = [f"{text(40)} {line} {text(40)}" for _ in range(400)]
    texts += [t.split(" ", 9)[9] for t in texts[:20]]
    words = passages.lay_out(texts)
    hashes = passages.RunningHash(passages.word_hashes(words))
    most = lambda crowded: max(Counter(passages.window_runs(words, hashes, 35, 5, crowded)[2].tolist()).values())
    assert most(np.zeros(1, bool)) >= 400 and most(np.ones(1, bool)) <= 10

    monkeypatch.setattr(passages, "BUCKET_BYTES", 2_000)
    docs = documents(texts)
    marked = passages.crowded_buckets(docs, 35, 5, 150)
    assert 0 < marked.sum() < 30
    windows = Counter(tuple(w[i:i + 35]) for w in map(str.split, texts) for i in range(len(w) - 34))
    for row in passages.remove_repeated_passages(docs).collect():
        w = texts[row["doc_id"]].split()
        gone = {k + j for k in range(len(w) - 34) if windows[tuple(w[k:k + 35])] > 1 for j in range(35)}
        assert row["n_removed"] == len(gone) == (0 if 20 <= row["doc_id"] < 400 else 87)


def test_windows_with_one_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(passages.RunningHash, "of", lambda self, starts, ends: np.zeros(len(starts), np.uint64))
    strings = [b"a b c", b"d e f", b"a b c", b"g h i"]
    string, _ = passages.repeated_windows(strings, np.array([False, False, False, True]), 3)
    assert string.tolist() == [0, 2, 3]


def test_text_counts_equal_brute_force(documents):
    texts = odd_texts(5)
    got = {r["doc_id"]: r for r in judge_hosts(with_text_counts(documents(texts))).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        w = re.findall(WORD, text)
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        counts = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) if counts[tuple(w[k:k + 3])] > 1 for j in range(3)}
        row = got[i]
        assert [row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]
        assert row["base_failed"] == (len(w) < 50 or 2 * len(repeated) > len(w))
        assert not (row["base_failed"] and row["kept"])


def test_one_text_is_kept_at_a_clean_host_and_dropped_at_a_poor_one(spark):
    rows = spark.range(9000).selectExpr(
        "id AS doc_id", "100L AS n_words", "500L AS word_chars", "0L AS n_dup_lines", "0L AS n_repeat_words",
        "CASE WHEN id < 4000 THEN 'clean' WHEN id < 8000 THEN 'poor' ELSE concat('small', id div 4) END AS source",
        "CASE WHEN id % 4000 < if(id < 4000, 8, 200) AND id < 8000 OR id BETWEEN 8000 AND 8003 THEN 50L ELSE 0L END AS n_symbols")
    got = {r["doc_id"]: r for r in judge_hosts(rows).collect()}
    assert got[0]["rule_failed"] and got[0]["kept"] and got[4000]["rule_failed"] and not got[4000]["kept"]
    assert all(r["kept"] for r in got.values() if not r["rule_failed"])
    assert got[8000]["host_failure_rate"] < 0.5  # four failures of four documents may be chance
    assert got[0]["host_failure_rate"] == pytest.approx(0.002, rel=0.2) and got[4000]["host_failure_rate"] == pytest.approx(0.05, rel=0.2)


def test_a_failing_host_takes_its_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(i, good if i % 20 == 0 else "short", "bad") for i in range(100)]
    rows += [(100 + i, good, f"host{i % 9}") for i in range(90)] + [(500, good, None), (501, "short", "tiny")]
    got = {r["doc_id"]: r["kept"] for r in judge_hosts(with_text_counts(
        spark.createDataFrame(rows, "doc_id long, text string, source string"))).collect()}
    assert not any(got[i] for i in range(100))
    assert all(got[100 + i] for i in range(90)) and got[500]


def test_a_failing_document_of_an_ordinary_host_is_dropped(spark):
    """Made up for the test: junk of symbols or repeated lines among plain texts."""
    good = " ".join(f"word{i}" for i in range(80))
    symbols, lines = good.replace(" ", " # "), good + "\nsame line" * 5
    rows = [(i, (symbols, lines, "short")[i // 10 % 3] if i % 10 == 0 else good, f"host{i % 3}") for i in range(300)]
    got = judge_hosts(with_text_counts(spark.createDataFrame(rows, "doc_id long, text string, source string"))).collect()
    assert any(r["rule_failed"] and not r["base_failed"] for r in got)
    assert all(r["kept"] == (r["doc_id"] % 10 > 0) for r in got)


def brute_fingerprint(text, shingle=3):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(WORD, folded)
    parts = [" ".join(w[i:i + shingle]) for i in range(max(1, len(w) - shingle + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block", [simhash.BLOCK, 5])
def test_near_duplicates_equal_brute_force(documents, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    base = " ".join(f"t{i}" for i in range(900))
    texts = odd_texts(7) + [base.replace(f"t{k} ", "zz ", 1) for k in range(5, 60, 3)]
    prints = [brute_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2 and component[j] < component[i]:
                    component[i], changed = component[j], True
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(texts)).collect()}
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == component


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_any_plan_finds_every_close_pair(distance):
    rng = np.random.default_rng(distance)
    sample = rng.integers(0, 2**64, 300, dtype=np.uint64)
    for total in (300, 10**6, 10**10):
        groups = simhash.plan_groups(sample, total, distance)
        masks = [m for g in groups for m in g.masks()]
        for _ in range(200):
            flipped = sum(1 << int(b) for b in rng.choice(64, distance, replace=False))
            assert any(not flipped & m for m in masks)


def test_url_rules(spark):
    rules = [UrlRule("com", "/", "allow"), UrlRule("example.com", "/en", "block"), UrlRule("a.example.com", "/en/x+", "allow")]
    cases = {
        "http://Example.COM/en/1": ("example.com", "/en/1", "example.com/en", "block"),
        "https://a.example.com/en/x+y?q=/": ("a.example.com", "/en/x+y", "a.example.com/en/x+", "allow"),
        "https://a.example.com/en/xx": ("a.example.com", "/en/xx", "example.com/en", "block"),
        "http://notexample.com/en": ("notexample.com", "/en", "com/", "allow"),
        "http://example.com#/en/": ("example.com", "", None, "block"),
        "http://x.net/en/": ("x.net", "/en/", None, "block"),
        "example.com/en/": ("", "", None, "block"), "": ("", "", None, "block"), None: ("", "", None, "block"),
    }
    pages = spark.createDataFrame([(u, 1) for u in [*cases, "http://Example.COM/en/1"]], "url string, rule int")
    got = judge_urls(pages, rules, default="block").collect()
    assert len(got) == len(cases) + 1
    for r in got:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == cases[r["url"]]
    assert judge_urls(pages, []).where("verdict = 'allow'").count() == len(got)


def test_empty_tables_give_empty_results(spark, documents):
    empty = documents([])
    assert passages.remove_repeated_passages(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert judge_hosts(with_text_counts(empty)).count() == 0
    assert judge_urls(spark.createDataFrame([], "url string"), [UrlRule("com", "/", "allow")]).count() == 0
