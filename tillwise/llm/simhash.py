"""Near-duplicate documents by SimHash fingerprints within a small Hamming distance.

Documents with equal fingerprints are collapsed first. Then the generalised pigeonhole
principle finds the pairs: the 64 bits are split into m groups of correlated bits, and
thresholds t_1 ... t_m that sum to d - m + 1 are chosen so that any two fingerprints
within d bits are within t_i bits on some group i. A threshold of -1 skips a group.
Candidates share a bucket, are compared on all 64 bits, and only a spanning forest
of the links leaves a bucket.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.common import group_positions, stored, text_chunks
from tillwise.llm.components import connected_components, local_roots
from tillwise.llm.textbytes import lay_out

BITS = 64
SAMPLE = 4096       # distinct fingerprints that the partitioning is fitted on
BLOCK = 4096        # rows of a bucket that one comparison takes from each side
PENDING_LINKS = 1_000_000


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """SimHash of each whole text of ``doc_id, text``: ``doc_id, fingerprint`` as a long.

    A-Z are lower-cased. Shingles are runs of ``shingle`` words joined by one space,
    repeats included; a text with fewer words is one shingle. A bit is 1 if it is set in
    over half of their XXH64 hashes. Texts without a word, null ones too, give zero.
    """
    def hash_all(batches):
        for batch in batches:
            keys = batch.column("doc_id")
            for first, texts in text_chunks(batch.column("text").to_pylist()):
                words = lay_out(texts, lower=True)
                counts = words.counts()
                per_text = np.where(counts >= shingle, counts - shingle + 1, np.minimum(counts, 1))
                edges = np.cumsum(per_text) - per_text
                word = np.repeat(words.first[:-1] - edges, per_text) + np.arange(per_text.sum())
                last = np.minimum(word + shingle, np.repeat(words.first[1:], per_text)) - 1
                data, digest = words.data.tobytes(), xxhash.xxh64_intdigest
                hashes = np.fromiter(
                    (digest(data[a:b], seed) for a, b in zip(words.starts[word].tolist(), words.ends[last].tolist())),
                    np.uint64, len(word))
                result = np.zeros(len(texts), np.uint64)
                filled = np.flatnonzero(per_text)
                if len(filled):
                    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                    ones = np.add.reduceat(bits, edges[filled], axis=0, dtype=np.int32)
                    majority = np.packbits(2 * ones > per_text[filled, None], axis=1, bitorder="little")
                    result[filled] = majority.view("<u8")[:, 0]
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(first, len(texts)), pa.array(result.view(np.int64))], ["doc_id", "fingerprint"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(hash_all, schema)


@dataclass
class BitGroup:
    bits: list[int]
    threshold: int

    def masks(self) -> list[int]:
        """One mask per way to ignore ``threshold`` bits: equal under one of them means close enough."""
        every = sum(1 << b for b in self.bits)
        return [every - sum(1 << b for b in ignored) for ignored in combinations(self.bits, self.threshold)]


def correlated_groups(bits: np.ndarray, m: int) -> list[list[int]]:
    """Split the bit positions into m groups, each gathering bits that go together."""
    centred = bits - bits.mean(0)
    norm = np.sqrt((centred ** 2).sum(0)) + 1e-9
    alike = np.abs(centred.T @ centred / norm / norm[:, None])
    left, groups = list(range(BITS)), []
    for k in range(m):
        group = [left.pop(0)]
        while len(group) < (BITS + k) // m:
            group.append(left.pop(int(np.argmax(alike[np.ix_(left, group)].sum(1)))))
        groups.append(group)
    return groups


def plan_groups(sample: np.ndarray, total: int, distance: int) -> list[BitGroup]:
    """Choose the number of groups and their thresholds with the least estimated work.

    Work is the bucket rows written plus the candidate pairs, estimated from pairs of
    the sample and carried to ``total`` fingerprints. For each number of groups, dynamic
    programming over the groups spends the threshold budget at least cost. Any choice
    finds every pair; the estimate decides only how fast.
    """
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
    best = (np.inf, [])
    sample = sample if len(sample) else np.zeros(1, np.uint64)
    for m in range(1, distance + 3):
        groups = correlated_groups(bits, m)
        plans = {0: (0.0, [])}  # by sum of (threshold + 1) so far
        for group in groups:
            own = bits[:1500, group]
            apart = own.sum(1)[:, None] + own.sum(1) - 2 * own @ own.T
            apart = apart[np.triu_indices(len(own), 1)]
            price = {-1: 0.0}
            for t in range(min(distance, len(group)) + 1):
                uniform = sum(comb(len(group), k) for k in range(t + 1)) / 2.0 ** len(group)
                close = max((apart <= t).mean() if len(apart) else 0.0, uniform)
                price[t] = comb(len(group), t) * 20.0 * total + close * total * total / 2
            following = {}
            for spent, (cost, thresholds) in plans.items():
                for t, more in price.items():
                    if spent + t + 1 <= distance + 1 and cost + more < following.get(spent + t + 1, (np.inf,))[0]:
                        following[spent + t + 1] = (cost + more, thresholds + [t])
            plans = following
        cost, thresholds = plans.get(distance + 1, (np.inf, []))
        if cost < best[0]:
            best = (cost, [BitGroup(g, t) for g, t in zip(groups, thresholds) if t >= 0])
    return best[1]


def whole_buckets(batches, key: str):
    """Sorted batches, cut again so that each holds whole buckets."""
    held = []
    for batch in batches:
        keys = batch.column(key)
        last = np.flatnonzero(keys.to_numpy() != keys[-1].as_py()) if len(batch) else []
        if len(last):
            cut = int(last[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        elif held and len(batch) and held[-1].column(key)[-1].as_py() != keys[0].as_py():
            yield pa.Table.from_batches(held)
            held = []
        if len(batch):
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def close_within(keys: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """Root position of each row after linking close fingerprints of equal keys."""
    starts, group = group_positions(keys)
    sizes = np.diff(np.append(starts, len(keys)))
    after = sizes[group] - (np.arange(len(keys)) - starts[group])  # rows from here to the bucket's end
    roots, pending, waiting = np.arange(len(keys)), [], 0
    rows, step = np.flatnonzero(after > 1), 1
    while len(rows):
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= distance]
        near = near[roots[near] != roots[near + step]]
        pending.append((near, near + step))
        waiting += len(near)
        step += 1
        rows = rows[after[rows] > step]
        if waiting > PENDING_LINKS or step % 64 == 0 or not len(rows):
            left, right = (np.concatenate(side) for side in zip(*pending))
            roots, pending, waiting = local_roots(left, right, len(keys), roots), [], 0
    return roots


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Edges ``a, b`` that connect all distinct ``fingerprint`` values within ``distance`` bits."""
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE).toPandas()
    groups = plan_groups(sample["fingerprint"].to_numpy().astype(np.int64).view(np.uint64), total, distance)
    signed = lambda v: v - (1 << BITS) if v >> (BITS - 1) else v
    masks = F.array(*[F.lit(signed(m)).cast("long") for g in groups for m in g.masks()])
    rows = distinct.select("fingerprint", F.posexplode(masks).alias("mask_no", "mask")).select(
        "fingerprint", F.xxhash64("mask_no", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket"))
    # A large bucket is dealt into blocks, and every pair of its blocks is compared somewhere.
    crowded = rows.groupBy("bucket").count().where(F.col("count") > BLOCK).select(
        "bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    dealt = rows.join(crowded, "bucket", "left").select("bucket", "fingerprint", own.alias("own"), F.explode(
        F.sequence(F.lit(0), blocks - 1)).alias("other"))
    dealt = dealt.select("fingerprint", F.when(F.col("own") + F.col("other") == 0, F.col("bucket")).otherwise(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))).alias("bucket"))

    def link(batches):
        for table in whole_buckets(batches, "bucket"):
            prints = table.column("fingerprint").to_numpy()
            roots = close_within(table.column("bucket").to_numpy(), prints.view(np.uint64), distance)
            linked = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[roots[linked]])], ["a", "b"])

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``distance``
    bits, the document itself included; fingerprints are 16 hexadecimal digits. Texts
    without words all have fingerprint zero and are linked like any other. Rows that
    repeat a ``doc_id`` stay separate rows.
    """
    prints = stored(fingerprints(docs, shingle))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    found = connected_components(fingerprint_links(distinct.select("fingerprint"), distance))
    member = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    named = member.groupBy("component").agg(F.min("least_id").alias("component_id"))
    of_print = stored(member.join(named, "component").select("fingerprint", "component_id"))
    return prints.join(of_print, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
