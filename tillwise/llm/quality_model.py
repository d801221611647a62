"""Scoring documents for quality with an additive model learned from labelled ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.additive_model import AdditiveModel, fit
from tillwise.llm.common import text_chunks
from tillwise.llm.textbytes import lay_out, word_hashes

TRAINING_DOCUMENTS = 20_000

FEATURES = ("log_words", "word_bytes", "upper", "digits", "punctuation", "symbols", "exclamation", "other_scripts",
            "same_as_last_word", "distinct_words", "words_end_in_mark", "long_words", "sentence_words")
CLASSES = np.zeros(256, np.int64)
CLASSES[65:91] = 1
CLASSES[48:58] = 2
CLASSES[[ord(c) for c in ",.;:?'\"()-"]] = 3
CLASSES[[ord(c) for c in "#*$%&|<>=~^_{}[]\\/@+`"]] = 4
CLASSES[ord("!")] = 5
CLASSES[128:] = 6


def text_features(texts: list[str]) -> np.ndarray:
    """One row of ``FEATURES`` per whole text; a text without words has zeros."""
    words = lay_out(texts)
    counts = words.counts()
    n = np.maximum(counts, 1)
    text = np.repeat(np.arange(len(texts)), counts)
    size = words.ends - words.starts
    letters = np.bincount(text, size, len(texts))
    of_byte = np.repeat(text, size + 1)
    kinds = np.bincount(of_byte * 7 + CLASSES[words.data], minlength=7 * len(texts)).reshape(-1, 7)
    shares = kinds[:, 1:] / np.maximum(letters, 1)[:, None]
    hashes = word_hashes(words)
    repeats = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))) if len(text) else text
    ordered = np.sort((hashes >> np.uint64(24)) + (text.astype(np.uint64) << np.uint64(40)))
    new = np.concatenate(([True], ordered[1:] != ordered[:-1])) if len(text) else ordered
    distinct = np.bincount((ordered >> np.uint64(40)).astype(np.int64)[new.astype(bool)], minlength=len(texts))
    last = CLASSES[words.data[words.ends - 1]] if len(text) else text
    per_word = lambda flag: np.bincount(text[flag], minlength=len(texts)) / n
    stops = np.bincount(text[last == 3], minlength=len(texts)) if len(text) else counts
    return np.column_stack((
        np.log1p(counts), letters / n, shares, per_word(repeats.astype(bool)),
        distinct / n ** 0.8, per_word((last == 4) | (last == 5)), per_word(size > 16), counts / (stops + 1.0)))


def with_features(docs: DataFrame) -> DataFrame:
    """``doc_id, label, features`` for ``doc_id, label, text``."""
    schema = T.StructType([docs.schema["doc_id"], docs.schema["label"], T.StructField("features", T.ArrayType(T.DoubleType()))])

    def measure(batches):
        for batch in batches:
            for first, texts in text_chunks(batch.column("text").to_pylist()):
                x = text_features(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), batch.column("label").slice(first, len(texts)),
                     pa.array(list(x), pa.list_(pa.float64()))], schema.names)

    return docs.select("doc_id", "label", "text").mapInArrow(measure, schema)


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> AdditiveModel:
    """Fit to ``labels(doc_id, label)`` of 0 and 1 and the texts of ``docs(doc_id, text)``.

    At most ``most`` labelled documents are used, chosen by a hash of their id, so the fit needs the
    same memory on any corpus. Null labels and labels without a document are left out.
    """
    chosen = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = with_features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).collect()
    x = np.array([r["features"] for r in rows]).reshape(-1, len(FEATURES))
    return fit(x, np.array([r["label"] for r in rows], np.int64))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, from 0 to 1 and higher for better texts, to every row of ``docs`` with a ``text``.

    Whole texts are scored; null and empty ones get the score of a text without words. A column named
    ``score`` is replaced, all others travel along.
    """
    docs = docs.drop("score")
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])

    def score(batches):
        for batch in batches:
            for first, texts in text_chunks(batch.column("text").to_pylist()):
                own = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(model.score(text_features(texts)))], schema.names)

    return docs.mapInArrow(score, schema)
