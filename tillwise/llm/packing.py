"""Packing tokenized documents into training sequences of a fixed capacity.

Documents are cut only when they exceed the capacity. Pieces are dealt at random
into groups of bounded size, and each group is packed by itself: a best-fit start,
then a local search that keeps exchanging documents between underfull sequences.
Each exchange makes the fuller sequence fuller, so the sum of squared fills rises
until sequences run empty and drop out. A group leaves at most a few sequences
underfull among thousands, whatever the size of the corpus.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.chunk_table import encode_byte_bpe
from tillwise.llm.common import split_counts, stored, text_chunks

CAPACITY = 2048
GROUP_PIECES = 20_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``doc_id, text`` and cut what exceeds ``capacity``.

    Returns ``doc_id, piece, start, length, ids``; ids are little-endian uint32
    bytes. All pieces of a cut document are full except possibly the first. Null and
    empty texts are a piece that holds the end id alone; repeated ids stay apart rows.
    """
    def cut(batches):
        for batch in batches:
            keys = batch.column("doc_id")
            for first, texts in text_chunks(batch.column("text").to_pylist()):
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for i, packed in enumerate(encode_byte_bpe(tokenizer, texts)):
                    packed += int(end_id).to_bytes(4, "little")
                    total = len(packed) // 4
                    edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:])):
                        rows.append(first + i)
                        pieces.append(k)
                        starts.append(a)
                        lengths.append(b - a)
                        ids.append(packed[4 * a:4 * b])
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Place items, longest first, each into the sequence that it fills best."""
    bins: list[list[int]] = []
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_sizes = 0  # bit f is set while a sequence has f places free
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[item]
        fitting = open_sizes >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            at = by_free[free].pop()
            if not by_free[free]:
                open_sizes ^= 1 << free
            bins[at].append(item)
        else:
            free, at = capacity, len(bins)
            bins.append([item])
        left = free - size
        if not by_free[left]:
            open_sizes |= 1 << left
        by_free[left].append(at)
    return bins


def best_exchange(giver: list[int], taker: list[int], free: int, lengths: list[int]):
    """The exchange that adds most to ``taker`` within ``free``: (gain, items given, items returned)."""
    best = (0, (), ())
    single = [((x,), lengths[x]) for x in giver]
    double = [((x, y), lengths[x] + lengths[y]) for x, y in combinations(giver, 2)]
    back = [((), 0)] + [((y,), lengths[y]) for y in taker]
    back_double = [((x, y), lengths[x] + lengths[y]) for x, y in combinations(taker, 2)]
    for given, returned in ((single, back), (double, back[1:]), (single, back_double)):
        for out, size in given:
            for into, less in returned:
                if best[0] < size - less <= free:
                    best = (size - less, out, into)
                    if best[0] == free:
                        return best
    return best


def least_sequences(lengths: list[int], capacity: int) -> int:
    """A number of sequences that no packing can go below.

    Besides the total length, it counts items that only so many of fit together: those over
    a half, a third and so on, by dual feasible functions.
    """
    sizes = np.array(lengths, np.int64)
    least = -(-int(sizes.sum()) // capacity)
    for k in range(1, 21):
        parts, rest = np.divmod((k + 1) * sizes, capacity)
        total = int(np.where(rest == 0, parts * k, parts * (k + 1)).sum())
        least = max(least, -(-total // (k * (k + 1))))
    return least


def empty_underfull(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty the least filled sequences into the free places of the others while that works.

    One that cannot be emptied is set aside until another one was; the search ends when
    none of the underfull sequences can be, or no packing could have fewer.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    least = least_sequences(lengths, capacity)
    underfull = sorted((i for i, f in enumerate(fill) if f < capacity), key=fill.__getitem__, reverse=True)
    alive, stuck = len(bins), set()
    while alive > least and len(underfull) > 1:
        giver = next((i for i in reversed(underfull) if i not in stuck), None)
        if giver is None:
            break
        moved = True
        while bins[giver] and moved:
            moved = False
            for taker in underfull:
                free = capacity - fill[taker]
                if taker == giver or not free or fill[taker] < fill[giver]:
                    continue
                gain, out, into = best_exchange(bins[giver], bins[taker], free, lengths)
                if gain:
                    bins[giver] = [i for i in bins[giver] if i not in out] + list(into)
                    bins[taker] = [i for i in bins[taker] if i not in into] + list(out)
                    fill[giver] -= gain
                    fill[taker] += gain
                    moved = True
                    if not bins[giver]:
                        break
        if bins[giver]:
            stuck.add(giver)
        else:
            alive -= 1
            stuck.clear()
        underfull = [i for i in underfull if bins[i] and fill[i] < capacity]
        underfull.sort(key=fill.__getitem__, reverse=True)
    return [b for b in bins if b]


def pack_group(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each item of one group."""
    sizes = lengths.tolist()
    bins = empty_underfull(best_fit(sizes, capacity), sizes, capacity)
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for number, items in enumerate(bins):
        at = 0
        for item in items:
            sequence[item], offset[item] = number, at
            at += sizes[item]
    return sequence, offset


def pack_sequences(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    Every row is placed exactly once, and offsets of a sequence leave no gap. Other
    columns travel along; columns named like the two results are replaced. An empty
    input gives an empty result.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    groups = split_counts(pieces.count(), group_pieces)

    def place(rows):
        group = int(rows.pop("packing_group").iloc[0])
        sequence, offset = pack_group(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=(group << 32) + sequence, offset=offset)

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInPandas(place, schema)
