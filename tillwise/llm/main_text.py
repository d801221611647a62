"""Extracting the main text of web pages with a linear-chain conditional random field.

A page is a chain of text blocks, each main text or not. The field weighs the features of each
block (see ``html_blocks``) and the change from one block to the next. It is trained on labelled
pages by maximising their likelihood, and the most likely labels of a page are found with the
Viterbi recursion. Many pages are worked on at once, block by block.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillwise.llm.common import text_chunks
from tillwise.llm.html_blocks import FEATURES, MARK, MARKED, read_blocks

RESULTS = ("main_text",)


@dataclass
class BlockField:
    """``weights`` of the features for main text; ``change[a, b]`` of label b after label a."""

    weights: np.ndarray
    change: np.ndarray

    def label(self, bits: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Most likely labels of the blocks of pages; page p has blocks ``first[p]`` to ``first[p + 1]``."""
        score = features(bits) @ self.weights
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        best = np.zeros((len(size), 2))
        came = np.zeros((len(bits), 2), np.int8)
        for k in range(size.max(initial=0)):
            pages = order[:np.searchsorted(-size[order], -k)]
            block = first[pages] + k
            if k:
                options = best[pages][:, :, None] + self.change
                came[block] = options.argmax(1)
                best[pages] = options.max(1)
            best[pages, 1] += score[block]
        labels = np.zeros(len(bits), np.int8)
        label = best.argmax(1)
        for k in range(size.max(initial=0)):
            pages = order[:np.searchsorted(-size[order], -k)]
            block = first[pages + 1] - 1 - k
            labels[block] = label[pages]
            label[pages] = came[block, label[pages]]
        return labels == 1


def features(bits: np.ndarray) -> np.ndarray:
    return (bits[:, None] >> np.arange(len(FEATURES)) & 1).astype(float)


def learn_main_text(pages: list[str], steps: int = 300, rate: float = 0.1, penalty: float = 1e-3) -> BlockField:
    """Train on pages in which the elements that hold main text carry the attribute ``data-main``."""
    read = [np.array(bits, np.int64) for _, bits in map(read_blocks, pages) if bits]
    longest = max(map(len, read))
    bits = np.zeros((longest, len(read)), np.int64)
    for page, row in enumerate(read):
        bits[:len(row), page] = row
    there, truth = bits > 0, (bits & MARKED > 0).astype(int)
    x = features(bits.ravel()).reshape(longest, len(read), -1)
    following = there[1:]
    seen_change = np.array([[(following & (truth[:-1] == a) & (truth[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    params = np.zeros(len(FEATURES) + 4)
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, change = params[:-4], params[-4:].reshape(2, 2)
        score = np.stack([np.zeros(bits.shape), x @ weights], -1)
        ahead, behind = score.copy(), np.zeros_like(score)
        for k in range(1, longest):
            ahead[k] = np.where(there[k, :, None], score[k] + np.logaddexp.reduce(ahead[k - 1][:, :, None] + change, 1), ahead[k - 1])
        for k in range(longest - 2, -1, -1):
            onward = np.logaddexp.reduce(change + (score[k + 1] + behind[k + 1])[:, None, :], 2)
            behind[k] = np.where(there[k + 1, :, None], onward, behind[k + 1])
        total = np.logaddexp.reduce(ahead[-1], 1)
        main = np.exp(ahead[..., 1] + behind[..., 1] - total)
        pairs = np.exp(ahead[:-1, :, :, None] + change + (score[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
        gradient = np.concatenate((np.einsum("kp,kpf->f", (truth - main) * there, x),
                                   (seen_change - (pairs * following[..., None, None]).sum((0, 1))).ravel())) / len(read)
        gradient -= penalty * params
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        params = params + rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return BlockField(params[:-4], params[-4:].reshape(2, 2))


#: Page layouts to learn from. {story} is main text; {menu}, {line}, {text} and {comments} are not.
LAYOUTS = [
    '<nav><ul>{menu}</ul></nav><div class="ad">{text}</div><article>{story}</article><footer>&copy; {line} &middot; {text}</footer>',
    '<header><a href="/">{line}</a><nav>{menu}</nav></header><main><article>{story}</article><section class="comments"><h2>{line}</h2>'
    '{comments}</section></main><aside><h3>{line}</h3><ul>{menu}</ul><p>{text}</p></aside><footer><p>{text}</p></footer>',
    '<div id="header"><h2>{line}</h2></div><div class="menu"><ul>{menu}</ul></div><div id="content">{story}</div><div class="sidebar">'
    '<h3>{line}</h3><p>{text}</p><ul>{menu}</ul></div><div id="footer">{text}</div>',
    '<div class="cookie-notice"><p>{text}</p><a href="#">{line}</a></div><div class="navbar">{menu}</div><div class="post">{story}'
    '<div class="share">{menu}</div></div><div id="comments">{comments}</div><div class="footer">&copy; {text}</div>',
    '<div class="breadcrumbs">{menu}</div><main>{story}<form class="newsletter"><p>{text}</p><label>{line}</label></form></main>'
    '<div class="related"><h2>{line}</h2><ul>{menu}</ul></div><footer>{menu}<p>{text}</p></footer>',
    '<header><h1>{line}</h1></header><article><header>{story}</header><aside class="promo"><p>{text}</p></aside>{story}<footer>{line}</footer>'
    '<section class="discussion">{comments}</section></article><footer>{text}</footer>',
    '<table><tr><td>{menu}</td><td class="text">{story}</td><td class="banner">{text}</td></tr></table><p>&copy; {text}</p>',
    '<ul>{menu}</ul><div>{story}</div><p>{line} | {line} | {line}</p><p>&copy; {line}</p>',
]


def labelled_pages(count: int = 480, seed: int = 11) -> list[str]:
    """Pages of the layouts above, filled with random words."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abdeéilmnorstuvß") for _ in range(rng.randint(2, 9)))
    words = lambda low, high: " ".join(word() for _ in range(rng.randint(low, high))).capitalize()
    sentences = lambda high: " ".join(words(1, 14) + rng.choice("...!?") for _ in range(rng.randint(1, high)))

    def odd_line():
        """What an article may hold although it looks like page furniture."""
        return rng.choice([lambda: " | ".join(words(1, 2) for _ in range(9)), lambda: f"&copy; {words(1, 8)}", lambda: words(1, 3),
                           lambda: f'<a href="/">{words(1, 9)}</a>', lambda: str(rng.randint(0, 9999)), lambda: f"{words(1, 4)} &middot; {word()}"])()

    def story():
        tags = rng.choices(["p", "p", "p", "p", "h2", "blockquote", "li", "pre"], k=rng.randint(0, 12))
        blocks = [("h1", words(1, 12) + rng.choice(["", "."]))]
        blocks += [(t, words(1, 8) if t == "h2" else odd_line() if rng.random() < 0.2 else sentences(6)) for t in tags]
        return "".join(f"<{t} {MARK}>{text}</{t}>" for t, text in blocks)

    parts = {
        "{story}": story, "{line}": lambda: words(1, 5), "{text}": lambda: sentences(3),
        "{menu}": lambda: "".join(f'<li><a href="/">{words(1, 3)}</a></li>' for _ in range(rng.randint(2, 8))),
        "{comments}": lambda: "".join(f'<div class="comment"><b>{word()}</b><p>{sentences(4)}</p></div>' for _ in range(rng.randint(1, 4))),
    }
    pages = []
    for i in range(count):
        page = LAYOUTS[i % len(LAYOUTS)]
        for name, make in parts.items():
            while name in page:
                page = page.replace(name, make(), 1)
        pages.append(f"<html><body>{page}</body></html>")
    return pages


@lru_cache(maxsize=1)
def default_field() -> BlockField:
    return learn_main_text(labelled_pages())


def extract_main_text(pages: DataFrame, field: BlockField | None = None) -> DataFrame:
    """Add to ``pages`` (with ``html``) the ``main_text`` of each page.

    It holds the blocks labelled as main text in page order, joined by line breaks: character
    references are decoded and white space within a block is one space. Null and empty pages,
    and pages without main text, give an empty text; an empty table gives an empty result. Each
    row is read by itself. A column named ``main_text`` is replaced; all others travel along.
    ``field`` is a model from :func:`learn_main_text`; without one, common layouts are learned.
    """
    field = field or default_field()
    pages = pages.drop(*RESULTS)
    schema = T.StructType([*pages.schema.fields, T.StructField("main_text", T.StringType())])
    names = schema.names

    def extract(batches):
        for batch in batches:
            own = batch.select(names[:-1])
            for start, part in text_chunks(batch.column("html").to_pylist()):
                read = [read_blocks(html) for html in part]
                first = np.cumsum([0] + [len(texts) for texts, _ in read])
                main = field.label(np.array([b for _, bits in read for b in bits], np.int64), first)
                texts = ["\n".join(t for t, is_main in zip(texts, main[a:].tolist()) if is_main) for (texts, _), a in zip(read, first)]
                yield pa.RecordBatch.from_arrays([*own.slice(start, len(part)).columns, pa.array(texts, pa.string())], names)

    return pages.mapInArrow(extract, schema)
