"""Tokenization through a table of distinct chunks.

Both tokenizer kinds used here never let a token cross the place where a word meets
the single space before the next one. So a text falls into chunks (a word with the
space before it), each distinct chunk is tokenized once by its library, and the ids
of a text are those of its chunks, joined by position. The table lives as long as
the Python worker and is emptied when it reaches its bound, so memory stays flat on
any corpus; a chunk met again after that is simply tokenized again.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CHUNKS = 800_000
MAX_KEPT_CHARS = 64


class ChunkTable:
    """Packed ids (little-endian uint32) of chunks; ``encode_many`` tokenizes unseen ones."""

    def __init__(self, encode_many: Callable[[list[str]], Iterable[bytes]]):
        self.encode_many = encode_many
        self.known: dict[str, bytes] = {}

    def ids(self, chunks: list[str]) -> list[bytes]:
        """The packed ids of each of some distinct chunks."""
        known = self.known
        if len(known) > MAX_CHUNKS:
            known.clear()
        found = list(map(known.get, chunks))
        unseen = [c for c, ids in zip(chunks, found) if ids is None]
        new = list(self.encode_many(unseen))
        known.update(zip(unseen, new))
        for chunk in [c for c in unseen if len(c) > MAX_KEPT_CHARS]:
            del known[chunk]
        following = iter(new)
        return [next(following) if ids is None else ids for ids in found]

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """The packed ids of each text, given as its list of chunks."""
        distinct = list(set().union(*texts))
        ids = dict(zip(distinct, self.ids(distinct)))
        return [b"".join(map(ids.__getitem__, chunks)) for chunks in texts]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


ODD_SPACING = re.compile(r" (?:\s|(?<=\s ))")
BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")
# Letters of every Unicode version, so that all regex libraries agree on them.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ一-龥"
# Byte-level models write each byte as a visible character: itself in Latin-1, or else one from 256 on.
WRITTEN = np.arange(256, dtype="<u2")
WRITTEN[[*range(33), *range(127, 161), 173]] = np.arange(256, 324)
WRITTEN[ord("\n")] = ord("\n")  # stays between words


class ByteEncoder:
    """A byte-level BPE file of the tokenizers library, applied without special tokens.

    Marks after a word and single line breaks are tokens of their own, so ``word,``, ``word.``
    and ``word`` share their ids. An unseen word of letters is never split before the merges, so it
    goes to the library's model straight away, together with the others; each id stands for a
    known number of bytes, which tells where a word's ids end. Other chunks take the library's whole way.
    Arrow finds the distinct chunks of many texts, and only those meet the table.
    """

    CUTS = [*range(10), *range(11, 32), *range(0xE000, 0x110000)]  # control characters, then private and rare ones
    WORD = f"^ ?[{LETTERS}]+$"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = Tokenizer(self.tokenizer.model)
        size = self.tokenizer.get_vocab_size()
        self.bytes_of = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)])
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words_hold_added = any(re.fullmatch(f"[ {LETTERS}]+", a) for a in added)
        # An apostrophe may belong to the letters after it, as in "it's"; an added token stays whole.
        marks = "".join(re.escape(c) for c in string.punctuation if c not in "'" + "".join(added))
        self.mark_after_word = f"([{LETTERS}0-9])([{marks}])"
        self.line_break = f"([{LETTERS}0-9{marks}])\n([{LETTERS}])"
        self.table = ChunkTable(self._encode_chunks)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        if not texts:
            return []
        cut, start = islice((c for c in map(chr, self.CUTS) if not any(c in t for t in texts)), 2)
        marked = pa.array(["".join([start + cut + self._with_cuts(t, cut) + cut for t in texts])], pa.large_string())
        marked = pc.replace_substring_regex(marked, self.mark_after_word, rf"\1{cut}\2")
        marked = pc.replace_substring_regex(marked, self.line_break, f"\\1{cut}\n{cut}\\2")
        chunks = pc.split_pattern(marked, cut).values.dictionary_encode()
        at = chunks.indices.to_numpy()  # 0 where a text starts
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = [b"", *self.table.ids(distinct[1:])]
        found = pa.array(ids, pa.large_binary()).take(chunks.indices)
        _, ends, data = found.buffers()
        ends = np.frombuffer(ends, np.int64, len(found) + 1)
        edges = [*ends[:-1][at == 0].tolist(), int(ends[-1])]
        return [data[a:b].to_pybytes() for a, b in zip(edges, edges[1:])]

    def _with_cuts(self, text: str, cut: str) -> str:
        """``text`` with ``cut`` between its chunks."""
        if ODD_SPACING.search(text) or text[:1] == " " or text[-1:] == " ":
            return BETWEEN_WORDS.sub(cut, text)
        return text.replace(" ", cut + " ")

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The packed ids of distinct chunks."""
        is_word = pc.match_substring_regex(pa.array(chunks, pa.string()), self.WORD).to_numpy(zero_copy_only=False)
        is_word &= not self.words_hold_added
        others = list(compress(chunks, ~is_word))
        out = np.empty(len(chunks), object)
        out[is_word] = self._encode_words(list(compress(chunks, is_word)))
        out[~is_word] = [packed(e.ids) for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        return out.tolist()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if not words:
            return []
        written = WRITTEN[np.frombuffer("\n".join(words).encode(), np.uint8)].tobytes().decode("utf-16-le").split("\n")
        ids = self.merges.encode_batch_fast([written], is_pretokenized=True, add_special_tokens=False)[0].ids
        ends = np.searchsorted(np.cumsum(self.bytes_of[ids]), np.cumsum(list(map(len, written)))) + 1
        data, edges = packed(ids), [0, *(4 * ends).tolist()]
        return list(map(data.__getitem__, map(slice, edges, edges[1:])))


@lru_cache(maxsize=4)
def byte_bpe(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def encode_byte_bpe(path: str, texts: list[str]) -> list[bytes]:
    return byte_bpe(path).encode(texts)


MARK = "▁"
MARKED_WORDS = re.compile(r" +[^ ]*")


class PieceEncoder:
    """A sentencepiece model applied to one marked word at a time.

    The library writes each space, and one before the text, as a marker. When no
    piece has a marker after another character, no piece crosses from one marked word
    to the next. ``separable`` says whether the model has that property and leaves
    the characters as they are; otherwise whole texts go to the library.
    """

    PROBES = ("a  b c ", " x\ty\n z", "Ａ½ ① é　f", "  ")

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.mark = [self.model.piece_to_id(MARK)]
        self.table = ChunkTable(self._encode_chunks)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.separable = not any(MARK in p.lstrip(MARK) for p in pieces) and all(
            np.frombuffer(ids, "<u4").tolist() == self.model.encode(probe)
            for probe, ids in zip(self.PROBES, self._by_words(list(self.PROBES))))

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        # The library itself adds the first marker; a lone one it would drop.
        found = self.model.encode([c[1:] for c in chunks], num_threads=1) if chunks else []
        return [packed(self.mark if c == " " else ids) for c, ids in zip(chunks, found)]

    def _by_words(self, texts: list[str]) -> list[bytes]:
        marked = [" " + t.replace(MARK, " ") if t else "" for t in texts]
        return self.table.encode([MARKED_WORDS.findall(t) for t in marked])

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.separable:
            return self._by_words(texts)
        return [packed(ids) for ids in self.model.encode(texts, num_threads=1)]


@lru_cache(maxsize=4)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)
