"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Most text carries no label, and absence of a toxic label proves nothing. So the classifiers
minimise the non-negative positive-unlabelled risk: with the share p of toxic
documents known, the loss of calling unlabelled text clean is corrected by the part that
its hidden toxic documents contribute, and the corrected part is kept from
falling below zero. Inputs are words and word beginnings that mark toxic documents,
chosen by counts over the whole corpus. The most telling ones have a weight each; all
share one for how much their counts say, so rare ones need not be in the fitted sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.common import stored, text_chunks
from tillwise.llm.textbytes import RunningHash, lay_out_bytes

TOXIC_DOCUMENTS = 4_000
UNLABELLED_DOCUMENTS = 8_000
OWN_WEIGHTS = 512    # markers with a weight of their own
LEAST_TOXIC = 3      # toxic documents that a marker must occur in
LEAST_EVIDENCE = 8   # log of how much likelier its count is in toxic documents than by chance
SHORT_WORDS = 50   # shorter texts count as this long
MOST_DENSE = 3.0   # per hundred words; more makes no difference
BEGINNINGS = (4, 5, 6, 7)  # bytes
CLASSIFIERS = 5

FOLD = np.full(256, 32, np.uint8)
FOLD[97:123] = FOLD[65:91] = np.arange(97, 123)
FOLD[128:] = np.arange(128, 256)
FILTER_BITS = 20


def marker_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every word of letters and of its beginnings, A-Z folded."""
    words = lay_out_bytes([FOLD[np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8)].tobytes() for t in texts])
    if not len(words.ends):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(texts)), words.counts())
    running = RunningHash(words.data)
    found = [(text, ~running.of(words.starts, words.ends))]
    for n in BEGINNINGS:
        long = np.flatnonzero(words.ends - words.starts >= n)
        found.append((text[long], running.of(words.starts[long], words.starts[long] + n)))
    return tuple(np.concatenate(side) for side in zip(*found))


@dataclass
class ToxicityModel:
    markers: np.ndarray   # sorted hashes
    weights: np.ndarray   # one row per classifier
    biases: np.ndarray

    def densities(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text number, marker number, occurrences per hundred words), for the markers found.

        A long clean text holds a marker now and then; in toxic ones they are dense.
        """
        text, hashes = marker_hashes(texts)
        if not len(self.markers):
            return text[:0], text[:0], np.zeros(0)
        low = np.uint64((1 << FILTER_BITS) - 1)
        maybe = np.zeros(1 << FILTER_BITS, bool)
        maybe[self.markers & low] = True
        at = np.flatnonzero(maybe[hashes & low])
        marker = np.minimum(np.searchsorted(self.markers, hashes[at]), len(self.markers) - 1)
        hit = self.markers[marker] == hashes[at]
        pairs, found = np.unique(text[at][hit] * len(self.markers) + marker[hit], return_counts=True)
        words = np.maximum([t.count(" ") + t.count("\n") + 1 for t in texts], SHORT_WORDS)
        density = np.minimum(100 * found / words[pairs // len(self.markers)], MOST_DENSE)
        return pairs // len(self.markers), pairs % len(self.markers), density

    def score(self, texts: list[str]) -> np.ndarray:
        """Mean probability of the classifiers that each text is toxic."""
        text, marker, density = self.densities(texts)
        margins = [np.bincount(text, w[marker] * density, len(texts)) + b for w, b in zip(self.weights, self.biases)]
        return np.mean([1 / (1 + np.exp(-np.clip(m, -30, 30))) for m in margins], axis=0)


def fit_unlabelled(x: np.ndarray, toxic: np.ndarray, prior: float, seed: int, steps: int = 400,
                   rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier under the non-negative risk.

    ``x`` has a row per document and ``toxic`` is true for confirmed ones; the others are
    unlabelled. Each classifier sees its own bootstrap of both.
    """
    rng = np.random.default_rng(seed)
    draw = lambda rows: x[rng.choice(rows, len(rows))]
    known, other = draw(np.flatnonzero(toxic)), draw(np.flatnonzero(~toxic))
    parameters = np.zeros(x.shape[1] + 1, np.float32)
    parameters[-1] = np.log(prior / (1 - prior))
    momentum, square = np.zeros_like(parameters), np.zeros_like(parameters)
    softplus = lambda z: np.logaddexp(0, z)
    for step in range(1, steps + 1):
        w, b = parameters[:-1], parameters[-1]
        of_known, of_other = known @ w + b, other @ w + b
        sure_known, sure_other = 1 / (1 + np.exp(-of_known)), 1 / (1 + np.exp(-of_other))
        clean_risk = softplus(of_other).mean() - prior * softplus(of_known).mean()
        slope_known, slope_other = -prior * sure_known / len(known), sure_other / len(other)
        if clean_risk < 0:  # step back from the overfitted part
            slope_known, slope_other = -slope_known, -slope_other
        else:
            slope_known = slope_known - prior * (1 - sure_known) / len(known)
        gradient = np.append(known.T @ slope_known + other.T @ slope_other + decay * w, slope_known.sum() + slope_other.sum())
        momentum += 0.1 * (gradient - momentum)
        square += 0.01 * (gradient ** 2 - square)
        parameters = parameters - rate * (momentum / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return parameters[:-1], float(parameters[-1])


def choose_markers(counts: DataFrame, toxic: int, other: int, prior: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and beginnings that toxic documents hold more often than chance explains.

    Returns their sorted hashes, the log of how much likelier toxic documents hold each, and
    the positions of the ``OWN_WEIGHTS`` most telling ones. Their rate in clean text is the
    rate in unlabelled text less what hidden toxic documents add to it.
    """
    rate, mixed = F.col("toxic") / toxic, F.col("other") / other
    clean = F.greatest((mixed - prior * rate) / (1 - prior), F.lit(0.0)) + 0.5 / other
    telling = counts.where(F.col("toxic") >= LEAST_TOXIC).select("hash", "toxic", rate.alias("rate"), clean.alias("clean")).where("rate > 3 * clean")
    telling = telling.select("hash", F.log(F.col("rate") / F.col("clean")).alias("strength"), "toxic", (toxic * F.col("clean")).alias("chance"))
    telling = telling.withColumn("gain", F.col("toxic") * F.col("strength") - F.col("toxic") + F.col("chance"))
    rows = telling.where(F.col("gain") >= LEAST_EVIDENCE).select("hash", "strength", "gain").toPandas()
    hashes = rows["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    gain = rows["gain"].to_numpy(np.float64)[order]
    return hashes[order], rows["strength"].to_numpy(np.float64)[order], np.sort(np.argsort(-gain, kind="stable")[:OWN_WEIGHTS])


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit to ``docs(doc_id, text)``, taking from ``labels(doc_id, label)`` which ones are toxic (1).

    All of ``docs`` may serve as unlabelled text, so pass only what may be learned from. The
    share of toxic documents is that among the labels. Markers are counted over all documents.
    Their weights are fitted to at most ``TOXIC_DOCUMENTS`` and ``UNLABELLED_DOCUMENTS``,
    chosen by a hash of their id, so the fit needs the same memory on any corpus. Without a
    toxic document every text scores 0.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    prior = labels.agg(F.avg("label")).first()[0] or 0.0
    pick = lambda ids, most: ids.where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    toxic = pick(labels.where("label = 1").select("doc_id"), TOXIC_DOCUMENTS).withColumn("toxic", F.lit(True))
    other = pick(docs.select("doc_id"), UNLABELLED_DOCUMENTS).withColumn("toxic", F.lit(False))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(toxic.union(other)), "doc_id").select("toxic", "text"))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(True):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros((1, 0)), np.array([-30.0]))
    prior = min(max(prior, 0.001), 0.9)

    # Stored, so that the join knows how few the ids are and does not shuffle the texts.
    confirmed = stored(labels.where("label = 1").select("doc_id").distinct()).withColumn("toxic", F.lit(True))
    flagged = docs.select("doc_id", "text").join(confirmed, "doc_id", "left").select(F.coalesce("toxic", F.lit(False)).alias("toxic"), "text")

    def tally(batches):
        """Documents per hash: confirmed toxic ones, and all of them as unlabelled text."""
        for batch in batches:
            flags = batch.column("toxic").to_numpy(zero_copy_only=False)
            for first, texts in text_chunks(batch.column("text").to_pylist()):
                text, hashes = marker_hashes(texts)
                order = np.lexsort((text, hashes))
                text, hashes = text[order], hashes[order]
                once = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])))[:len(text)]
                text, hashes = text[once], hashes[once]
                start = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))[:len(text)])
                if len(start):
                    marked = np.add.reduceat(flags[first + text].astype(np.int64), start)
                    total = np.diff(np.append(start, len(text)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[start].view(np.int64)), pa.array(marked), pa.array(total)], ["hash", "toxic", "other"])

    counts = flagged.mapInArrow(tally, "hash long, toxic long, other long").groupBy("hash").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    totals = flagged.agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("other")).first()
    markers, strength, own = choose_markers(counts, totals["toxic"], totals["other"], prior)
    model = ToxicityModel(markers, np.zeros((1, 0)), np.zeros(1))

    def locate(batches):
        for batch in batches:
            for first, texts in text_chunks(batch.column("text").to_pylist()):
                text, marker, density = model.densities(texts)
                edges = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(first, len(texts)), pa.ListArray.from_arrays(edges, pa.array(marker, pa.int32())),
                     pa.ListArray.from_arrays(edges, pa.array(density))], ["toxic", "markers", "densities"])

    rows = sample.mapInArrow(locate, "toxic boolean, markers array<int>, densities array<double>").collect()
    x = np.zeros((len(rows), len(own) + 1), np.float32)
    column = np.full(len(markers), -1)
    column[own] = np.arange(len(own))
    share = strength / max(strength.max(initial=0), 1)
    for i, row in enumerate(rows):
        marker, density = np.array(row["markers"], np.int64), np.array(row["densities"])
        single = column[marker] >= 0
        x[i, column[marker[single]]] = density[single]
        x[i, -1] = share[marker] @ density
    fitted = [fit_unlabelled(x, np.array([r["toxic"] for r in rows]), prior, seed) for seed in range(CLASSIFIERS)]
    model.weights, model.biases = np.stack([w[-1] * share for w, _ in fitted]), np.array([b for _, b in fitted])
    model.weights[:, own] += np.stack([w[:-1] for w, _ in fitted])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1 and higher for toxic texts, to every row of ``docs`` with a ``text``.

    Whole texts are scored; null and empty ones get the score of a text without any marker. A column
    named ``score`` is replaced, all others travel along.
    """
    docs = docs.drop("score")
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])

    def score(batches):
        for batch in batches:
            for first, texts in text_chunks(batch.column("text").to_pylist()):
                own = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(model.score(texts))], schema.names)

    return docs.mapInArrow(score, schema)
