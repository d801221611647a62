"""Web pages as the blocks of text that stand directly in their elements, each with yes-no features.

All features of a block are bits of one integer: the kinds of elements around it, what their
classes and ids say, and the shape of its text. Elements hand their bits on to what they hold,
so a block costs the same at any depth.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

#: Elements whose text never shows, or only as part of a control.
HIDDEN = "script style noscript template title svg iframe object select textarea button"
VOID = "area base br col embed hr img input link meta source track wbr"
INLINE = ("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
          "sub sup time tt u var wbr")
#: Elements that tell areas of a page apart; headings and cells have a feature per group.
TELLING = "article main section nav header footer aside form ul ol table blockquote pre figure figcaption p a div h1".split()
GROUPS = {"heading": "h2 h3 h4 h5 h6", "item": "li dt dd", "cell": "td th"}
#: What the words in classes, ids and roles say about an area.
NAMED = {
    "comments": "comment|discuss|repl(y|ies)|review",
    "aside": "side|related|recommend|widget|popular|trending",
    "advert": r"\bads?\b|\bad[-_]|advert|sponsor|promo|banner",
    "notice": "cookie|consent|notice|alert|modal|popup|privacy",
    "menu": "nav|menu|crumb|pag(er|ination)|tabs|toc",
    "frame": "foot|header|masthead|copyright|legal|logo|brand",
    "action": "share|social|subscri|newsletter|login|sign-?up|search|form|follow",
    "body": "article|content|post|story|entry|main|text|body",
}
TEXT = ["under 3 words", "under 8 words", "under 20 words", "under 60 words", "ends a sentence", "mostly links", "copyright",
        "separators", "no letters"]
#: The element or one around it is marked as main text, as in pages to learn from.
MARK = "data-main"
FEATURES = ["always", *TELLING, *GROUPS, *(f"named {n}" for n in NAMED), *TEXT]
BIT = {name: 1 << i for i, name in enumerate(FEATURES)}
MARKED, UNSEEN = 1 << len(FEATURES), 1 << (len(FEATURES) + 1)

OF_TAG = {t: BIT[t] for t in TELLING} | {t: BIT[g] for g, tags in GROUPS.items() for t in tags.split()} | dict.fromkeys(HIDDEN.split(), UNSEEN)
VOID, INLINE = frozenset(VOID.split()), frozenset(INLINE.split())
#: An element that starts ends an open one of its own kind, unless one of these lies between them.
CLOSES_ITSELF = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table", "tr"), "th": ("table", "tr"), "option": ("select",)}
NAMES = [(re.compile(pattern), BIT[f"named {name}"]) for name, pattern in NAMED.items()]
COPYRIGHT = re.compile("©|copyright|all rights reserved", re.I)


@lru_cache(maxsize=10_000)
def named(words: str) -> int:
    return sum(bit for pattern, bit in NAMES if pattern.search(words))


def shape(text: str, linked: int) -> int:
    """Features of a block's text, ``linked`` characters of which lie in links."""
    words = text.count(" ") + 1
    bits = 0
    for name, limit in (("under 3 words", 3), ("under 8 words", 8), ("under 20 words", 20), ("under 60 words", 60)):
        if words < limit:
            bits |= BIT[name]
    if text[-1] in ".!?…:\"'”»)":
        bits |= BIT["ends a sentence"]
    if 2 * linked > len(text):
        bits |= BIT["mostly links"]
    if COPYRIGHT.search(text):
        bits |= BIT["copyright"]
    if "|" in text or "·" in text or "»" in text[:-1]:
        bits |= BIT["separators"]
    if words < 8 and not any(map(str.isalpha, text)):
        bits |= BIT["no letters"]
    return bits


class BlockReader(HTMLParser):
    """Collects ``texts`` and their features ``bits`` in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.texts, self.bits = [], []
        self.open = [("", BIT["always"])]
        self.counts = {}
        self.parts, self.around, self.linked = [], 0, 0

    def end_block(self):
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.texts.append(text)
                self.bits.append(self.around & ~BIT["a"] | shape(text, self.linked))
            self.parts, self.linked = [], 0

    def leave(self, tag: str, within: tuple = ()):
        """Close the innermost open ``tag`` with all that it holds, unless one of ``within`` lies inside it."""
        if not self.counts.get(tag):
            return
        at = len(self.open) - 1
        while self.open[at][0] != tag:
            if self.open[at][0] in within:
                return
            at -= 1
        for name, _ in self.open[at:]:
            self.counts[name] -= 1
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
            self.leave("p", ("table", "button", "object"))
            if tag in CLOSES_ITSELF:
                self.leave(tag, CLOSES_ITSELF[tag])
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        bits = self.open[-1][1] | OF_TAG.get(tag, 0)
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                bits |= named(value.lower())
            elif name == MARK:
                bits |= MARKED
        self.open.append((tag, bits))
        self.counts[tag] = self.counts.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        self.leave(tag)

    def handle_data(self, data):
        bits = self.open[-1][1]
        if not bits & UNSEEN:
            if not self.parts:
                self.around = bits
            self.parts.append(data)
            if bits & BIT["a"]:
                self.linked += len(data)


def read_blocks(html: str | None) -> tuple[list[str], list[int]]:
    """Texts of a page's blocks, white space turned into single spaces, and their features."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.texts, reader.bits
