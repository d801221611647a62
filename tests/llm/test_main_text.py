"""Main text of web pages: labels on held-out layouts, exact texts of pages made up for the test."""

import os
import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from tillwise.llm.html_blocks import FEATURES, MARKED, read_blocks
from tillwise.llm.main_text import BlockField, default_field, extract_main_text, labelled_pages, learn_main_text
from tillwise.llm.queries import main_texts

PAGES = {
    '<nav><a href="/">Home</a></nav><article><h1>Fish &amp; chips</h1><p>Fry  the\nfish.<p>Eat <b>it</b> hot&hellip;<ul><li>Salt<li>Vinegar</ul>'
    '</article><footer>&copy; Us</footer>': "Fish & chips\nFry the fish.\nEat it hot…\nSalt\nVinegar",
    '<title>Skip</title><style>p{}</style><script>var a="<p>no</p>";</script><!-- <p>no</p> --><article>Bare text<br>and <i>more</i>'
    "<div>A block.</div>A tail.</article>": "Bare text and more\nA block.\nA tail.",
    "<article><p>Cut off in the mid": "Cut off in the mid",
    "": "", None: "", " \n": "", "<p></p><div>": "",
    "<article>" + "<div>" * 5_000 + "Deep down." + "</p>" * 5_000: "Deep down.",
    "<article><p>" + "A long page. " * 50_000: ("A long page. " * 50_000).strip(),
}


def test_pages_made_for_the_test(spark):
    rows = [(i, html, "old") for i, html in enumerate([*PAGES, *list(PAGES)[:2]])]
    pages = spark.createDataFrame(rows, "page_id long, html string, main_text string")
    got = {r["page_id"]: r["main_text"] for r in extract_main_text(pages).collect()}
    assert got == dict(enumerate([*PAGES.values(), *list(PAGES.values())[:2]]))
    assert extract_main_text(pages.limit(0)).collect() == []


def test_blocks_of_new_pages_are_labelled_right():
    right = total = 0
    for page in labelled_pages(200, seed=77):
        bits = np.array(read_blocks(page)[1])
        labels = default_field().label(bits, np.array([0, len(bits)]))
        right += (labels == (bits & MARKED > 0)).sum()
        total += len(bits)
    assert right > 0.99 * total


def test_training_follows_its_labels():
    """Where only comments are marked, comments are found."""
    pages = [f'<div class="comment" data-main>Word {i}.</div><article><p>Word {i}.</p></article>' * (1 + i % 3) for i in range(30)]
    bits = np.array(read_blocks(pages[2])[1])
    assert learn_main_text(pages, steps=80).label(bits, np.array([0, 6])).tolist() == [True, False] * 3


def test_labels_are_the_most_likely_ones():
    rng = np.random.default_rng(4)
    for _ in range(20):
        field = BlockField(rng.normal(size=len(FEATURES)), rng.normal(size=(2, 2)))
        sizes = rng.integers(0, 7, 4)
        first = np.concatenate(([0], np.cumsum(sizes)))
        bits = rng.integers(0, 1 << len(FEATURES), first[-1])
        score = (bits[:, None] >> np.arange(len(FEATURES)) & 1) @ field.weights
        want = []
        for a, b in zip(first, first[1:]):
            value = lambda labels: score[a:b] @ np.array(labels, float) + sum(field.change[x, y] for x, y in zip(labels, labels[1:]))
            want += max(product((0, 1), repeat=b - a), key=value) if b > a else ()
        assert field.label(bits, first).tolist() == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_crawled_page(spark, data_dir, folder):
    """In these pages the article's tags are known, so plain patterns find its text."""
    base = os.path.join(data_dir, folder)
    got = {r["page_id"]: r for r in main_texts(spark, base).collect()}
    pages = spark.read.parquet(f"{base}/pages.parquet").collect()
    assert len(got) == len(pages)
    for page in pages:
        article = re.search("<article>(.*)</article>", page["html"] or "", re.S)
        blocks = re.split("</?(?:p|h1)>", article[1]) if article else []
        texts = [" ".join(unescape(re.sub("<br>", " ", re.sub("</?b>", "", b))).split()) for b in blocks]
        want = "\n".join(t for t in texts if t)
        assert tuple(got[page["page_id"]]) == (page["page_id"], page["url"], want, len(want))
