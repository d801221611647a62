"""Finding stretches of text that repeat themselves with a fixed period.

A run is a maximal stretch of words in which words ``period`` apart are equal, with the
smallest such period, at least ``least`` words and at least three periods long. A text is
read once from left to right. Each word looks back at earlier occurrences; every distance
(lag) at which the stretches agree is a diagonal whose match grows by a word, and a
diagonal that the next word does not extend emits its run at once.

Frequent words would open very many diagonals that end after a word or two. So an earlier
occurrence counts only if it opens the same window of words. Lags up to 16 words use
windows of 16, lags up to 32 windows of 32, and so on. A run of three periods holds such a
window after its first period, and in a window no shorter than the period the nearest
earlier occurrence lies exactly one period back. So each word has at most one lag per
window size, no run is missed, and a text of one word repeated costs no more than others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillwise.llm.common import text_chunks
from tillwise.llm.passages import without_spans
from tillwise.llm.textbytes import RunningHash, Words, lay_out, mix, word_hashes

LEAST_WORDS = 24
PERIODS = 3
RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
RESULTS = ("n_words", "runs", "collapsed_text")


def shortest_window(least: int) -> int:
    """The longest window that every run has room for after its first period."""
    return min(max(least - period, (PERIODS - 1) * period) for period in range(1, least + 1))


def links(words: Words, least: int) -> list[np.ndarray]:
    """Word numbers, lags and window sizes of the earlier occurrences that count, by word number."""
    text = np.repeat(np.arange(len(words.first) - 1), words.counts())
    ends = words.first[1:][text]
    hashes = RunningHash(word_hashes(words))
    salt = mix(np.arange(len(words.first), dtype=np.uint64))
    at, window, low = np.arange(len(text)), shortest_window(least), 0
    found = []
    while True:
        at = at[at + window <= ends[at]]
        if len(at) < 2:
            break
        keys = hashes.of(at, at + window) ^ salt[text[at]]
        order = np.argsort(keys, kind="stable")
        at, keys = at[order], keys[order]
        again = (keys[1:] == keys[:-1]) & (text[at[1:]] == text[at[:-1]])
        lag = np.diff(at)
        near = np.flatnonzero(again & (lag > low) & (lag <= window))
        found.append((at[near + 1], lag[near], np.full(len(near), window)))
        # A longer window can only recur where this one does.
        at = np.sort(at[np.append(again, False) | np.append(False, again)])
        low, window = window, 2 * window
    if not found:
        return [np.zeros(0, np.int64)] * 3
    columns = [np.concatenate(c) for c in zip(*found)]
    order = np.argsort(columns[0], kind="stable")
    return [c[order] for c in columns]


def periodic_runs(words: Words, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(first word, length, period) of every run, with words numbered through all texts."""
    runs = []

    def emit(diagonals: dict, last: int) -> None:
        for lag, (matched, window) in diagonals.items():
            length = matched + lag
            if length >= max(least, PERIODS * lag):
                runs.append((last + window - length, length, lag))

    waiting, grown, word = {}, {}, -2
    for position, lag, window in zip(*(c.tolist() for c in links(words, least))):
        if position != word:
            emit(waiting, word - 1)
            waiting, grown = grown, {}
            if position != word + 1:
                emit(waiting, word)
                waiting = {}
            word = position
        matched, _ = waiting.pop(lag, (window - 1, window))
        grown[lag] = matched + 1, window
    emit(waiting, word - 1)
    emit(grown, word)
    return sorted(runs)


def with_periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Add to ``docs`` (with ``text``) ``n_words``, ``runs`` and ``collapsed_text``.

    ``runs`` lists start (word number from 0), length and period of each run by start, then
    period. ``collapsed_text`` has the words joined by one space, without those that some run
    contains after its first period. Words are what stands between spaces, tabs and line
    breaks. Null and empty texts have no words and no runs; an empty table gives an empty
    result. Every row is judged by itself, so repeated rows give equal results. Columns named
    like the results are replaced; all others travel along.
    """
    docs = docs.drop(*RESULTS)
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed_text", T.StringType())])

    names = schema.names

    def find(batches):
        for batch in batches:
            own = batch.select(names[:-len(RESULTS)])
            for first, texts in text_chunks(batch.column("text").to_pylist()):
                words = lay_out(texts)
                runs = np.array(periodic_runs(words, least), np.int64).reshape(-1, 3)
                text = np.searchsorted(words.first, runs[:, 0], side="right") - 1
                runs[:, 0] -= words.first[text]
                edges = np.searchsorted(text, np.arange(len(texts) + 1))
                repeated, after = (runs[:, 0] + runs[:, 2]).tolist(), (runs[:, 0] + runs[:, 1]).tolist()
                cuts = [slice(a, b) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                _, _, collapsed = without_spans(texts, [repeated[c] for c in cuts], [after[c] for c in cuts])
                listed = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], RUN.names)
                yield pa.RecordBatch.from_arrays(
                    [*own.slice(first, len(texts)).columns, pa.array(words.counts()),
                     pa.ListArray.from_arrays(pa.array(edges, pa.int32()), listed), pa.array(collapsed, pa.string())],
                    names)

    return docs.mapInArrow(find, schema)
