"""Removing passages that occur more than once in a corpus.

A window is a run of 35 words. Windows are counted without writing each one out:
every window has a minimiser, the smallest hash among its 5-word runs, and
consecutive windows with the same minimiser travel as one packed string (a
super-k-mer) to the bucket of that minimiser. Equal windows have equal minimisers, so
a bucket holds all occurrences of its windows and counts them by sorting. Buckets are
weighed first, and the windows of crowded ones are dealt again by a longer minimiser.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.common import split_counts, text_chunks
from tillwise.llm.textbytes import RunningHash, Words, lay_out, lay_out_bytes, word_hashes

WINDOW = 35
MINIMISER = 5
BUCKET_BYTES = 2_000_000  # text per bucket; its packed strings are some three times as long
CROWDED = 8               # a bucket whose strings take this many times BUCKET_BYTES is split
PACK_CHARS = 8_000_000    # text whose strings are packed together
FILTER_BITS = 22
RESULTS = ("n_words", "n_removed", "kept_text")


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, by doubling."""
    least, reach = values, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(least[:len(least) - rest], least[rest:])


def minimisers(hashes: RunningHash, words: int, window: int, length: int) -> np.ndarray:
    """For each window start: the smallest hash among the runs of ``length`` words in the window."""
    starts = np.arange(words - length + 1)
    return sliding_minimum(hashes.of(starts, starts + length), window - length + 1)


def window_runs(words: Words, hashes: RunningHash, window: int, minimiser: int, crowded: np.ndarray):
    """First start, last start and key of runs of neighbouring windows that share their key.

    The key is the minimiser, and its remainder by ``len(crowded)`` names the bucket. Where that bucket
    is marked in ``crowded``, a second minimiser of nearly the window's length takes its place. A
    line shared by very many texts has one minimiser everywhere, but the second one also
    depends on what surrounds the line. Both follow from the window's words alone.
    """
    spare = words.counts() - window + 1
    has = np.flatnonzero(spare > 0)
    if not len(has):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    spare = spare[has]
    edges = np.cumsum(spare) - spare
    at = np.repeat(words.first[has] - edges, spare) + np.arange(spare.sum())
    keys = minimisers(hashes, len(words.ends), window, minimiser)[at]
    split = crowded[keys % np.uint64(len(crowded))]
    if split.any():
        keys[split] = minimisers(hashes, len(words.ends), window, max(minimiser, window - minimiser))[at[split]]
    new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (np.diff(at) != 1)))
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(at)) - 1
    return at[begin], at[end], keys[begin]


def super_kmers(texts: list[str], window: int, minimiser: int, crowded: np.ndarray):
    """Yield (text number, first word, key, packed words) for runs of windows."""
    words = lay_out(texts)
    begin, end, keys = window_runs(words, RunningHash(word_hashes(words)), window, minimiser, crowded)
    if not len(begin):
        return
    text = np.searchsorted(words.first, begin, side="right") - 1
    data = words.data.tobytes()
    first_byte, last_byte = words.starts[begin], words.ends[end + window - 1]
    for t, word, key, a, b in zip(text.tolist(), (begin - words.first[text]).tolist(), keys.tolist(),
                                  first_byte.tolist(), last_byte.tolist()):
        yield t, word, key, data[a:b]


def crowded_buckets(docs: DataFrame, window: int, minimiser: int, buckets: int) -> np.ndarray:
    """Mark the buckets whose strings take over ``CROWDED`` times the text meant for one; equal strings of a chunk count once."""
    def weigh(batches):
        for batch in batches:
            for _, texts in text_chunks(batch.column("text").to_pylist()):
                words = lay_out(texts)
                hashes = RunningHash(word_hashes(words))
                begin, end, keys = window_runs(words, hashes, window, minimiser, np.zeros(buckets, bool))
                _, once = np.unique(hashes.of(begin, end + window), return_index=True)
                bucket, place = np.unique(keys[once] % np.uint64(buckets), return_inverse=True)
                size = np.bincount(place, words.ends[end[once] + window - 1] - words.starts[begin[once]], len(bucket))
                yield pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int64)), pa.array(size.astype(np.int64))], ["bucket", "bytes"])

    sizes = docs.select("text").mapInArrow(weigh, "bucket long, bytes long").groupBy("bucket").agg(F.sum("bytes").alias("bytes"))
    marked = np.zeros(buckets, bool)
    marked[[r["bucket"] for r in sizes.where(F.col("bytes") > CROWDED * BUCKET_BYTES).select("bucket").collect()]] = True
    return marked


def repeated_windows(strings: list[bytes], twice: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(string, position) of each window that occurs more than once in a bucket.

    Strings marked ``twice`` stand for two or more occurrences. Windows are sorted by
    hash, and windows of equal hash are compared word for word.
    """
    words = lay_out_bytes(strings)
    spare = words.counts() - window + 1
    edges = np.cumsum(spare) - spare
    string = np.repeat(np.arange(len(strings)), spare)
    position = np.arange(spare.sum()) - edges[string]
    at = words.first[string] + position
    hashes = RunningHash(word_hashes(words)).of(at, at + window)
    ordered = np.sort(np.concatenate((hashes, hashes[twice[string]])))
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    # Most windows occur once: a bit table passes over them before the exact look-up.
    low = np.uint64((1 << FILTER_BITS) - 1)
    maybe = np.zeros(1 << FILTER_BITS, bool)
    maybe[again & low] = True
    found = np.flatnonzero(maybe[hashes & low])
    again = np.unique(again)
    found = found[again[np.minimum(np.searchsorted(again, hashes[found]), len(again) - 1)] == hashes[found]] if len(again) else found
    found = found[np.argsort(hashes[found], kind="stable")]
    data = words.data.tobytes()
    contents = [data[a:b] for a, b in zip(words.starts[at[found]].tolist(), words.ends[at[found] + window - 1].tolist())]
    sorted_hashes = hashes[found]
    clash = [h for h, g, a, b in zip(sorted_hashes[1:].tolist(), sorted_hashes[:-1].tolist(), contents[1:], contents) if h == g and a != b]
    if clash:  # different windows with one hash: count their contents
        counts, marked = defaultdict(int), twice[string[found]]
        for content, double in zip(contents, marked.tolist()):
            counts[content] += 1 + double
        found = found[np.array([counts[c] > 1 for c in contents])]
    found.sort()
    return string[found], position[found]


def repeated_spans(docs: DataFrame, window: int, minimiser: int) -> DataFrame:
    """Word spans ``doc_id, key, begin, end`` covered by repeated windows; spans may overlap.

    ``docs`` has ``doc_id, text`` and a ``key`` that tells apart different texts of equal id.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = split_counts(size, BUCKET_BYTES)
    marked = np.packbits(crowded_buckets(docs, window, minimiser, buckets))  # a bit for each BUCKET_BYTES of text
    id_field = T.StructField("doc_id", docs.schema["doc_id"].dataType)
    listed = lambda kind: T.ArrayType(kind)
    schema = T.StructType([
        T.StructField("bucket", T.LongType()), T.StructField("strings", T.BinaryType()),
        T.StructField("doc_ids", listed(id_field.dataType)), T.StructField("keys", listed(T.LongType())),
        T.StructField("begins", listed(T.IntegerType())), T.StructField("ends", listed(T.IntegerType()))])

    def pack(batches):
        """One row per bucket and pack of texts; ``ends`` of 0 marks an occurrence still to be judged.

        A string met twice within the pack is repeated for certain: its spans are final,
        and a single copy without an owner tells the bucket about it. So a passage copied
        into very many documents reaches its bucket once per pack.
        """
        squeeze = zstandard.ZstdCompressor(level=3).compress
        crowded = np.unpackbits(marked, count=buckets).astype(bool)
        for batch in batches:
            ids, keys = batch.column("doc_id"), batch.column("key")
            for first, texts in text_chunks(batch.column("text").to_pylist(), PACK_CHARS):
                where = defaultdict(list)
                least = {}
                for offset, part in text_chunks(texts):
                    for text, word, key, string in super_kmers(part, window, minimiser, crowded):
                        where[string].append((first + offset + text, word))
                        least[string] = key
                by_bucket = defaultdict(lambda: ([], [], [], []))
                for string, places in where.items():
                    strings, rows, begins, ends = by_bucket[least[string] % buckets]
                    final = string.count(b" ") + 1 if len(places) > 1 else 0
                    strings.append(b" " + string if final else string)
                    for row, word in places:
                        rows.append(row)
                        begins.append(word)
                        ends.append(word + final if final else 0)
                del where, least
                for bucket, (strings, rows, begins, ends) in by_bucket.items():
                    taken = pa.array(rows, pa.int64())
                    row = [pa.array([bucket]), pa.array([squeeze(b"\n".join(strings))], pa.binary())]
                    for values in (ids.take(taken), keys.take(taken), pa.array(begins, pa.int32()), pa.array(ends, pa.int32())):
                        row.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
                    yield pa.RecordBatch.from_arrays(row, schema.names)

    def count(table):
        """Final spans of a bucket: those known before, and those of windows that repeat in it."""
        expand = zstandard.ZstdDecompressor().decompress
        strings = [s for packed in table.column("strings").to_pylist() for s in expand(packed).split(b"\n")]
        twice = np.array([s.startswith(b" ") for s in strings])
        strings = [s.lstrip(b" ") for s in strings]
        owner_ids, owner_keys, begins, ends = (
            pa.chunked_array([c.flatten() for c in table.column(n).chunks]) for n in ("doc_ids", "keys", "begins", "ends"))
        begins, ends = begins.to_numpy(), ends.to_numpy()
        string, position = repeated_windows(strings, twice, window)
        own = ~twice[string]
        string, position = string[own], position[own]
        new = np.concatenate(([True], (string[1:] != string[:-1]) | (np.diff(position) != 1))) if len(string) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(string)) - 1 if len(first) else first
        open_rows = np.flatnonzero(ends == 0)          # in the order of the strings with one owner
        owner = open_rows[(np.cumsum(~twice) - 1)[string[first]]]
        known = np.flatnonzero(ends > 0)
        rows = pa.array(np.concatenate((known, owner)))
        begin = np.concatenate((begins[known], begins[owner] + position[first])).astype(np.int32)
        end = np.concatenate((ends[known], begins[owner] + position[last] + window)).astype(np.int32)
        return pa.table([owner_ids.take(rows), owner_keys.take(rows), pa.array(begin), pa.array(end)],
                        ["doc_id", "key", "begin", "end"])

    out = T.StructType([id_field, T.StructField("key", T.LongType()), T.StructField("begin", T.IntegerType()),
                        T.StructField("end", T.IntegerType())])
    return docs.select("doc_id", "key", "text").mapInArrow(pack, schema).groupBy("bucket").applyInArrow(count, out)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, minimiser: int = MINIMISER) -> DataFrame:
    """Add to ``docs`` (with ``doc_id, text``) ``n_words``, ``n_removed`` and ``kept_text``.

    A word is removed if a window of ``window`` words that covers it also starts anywhere
    else in the input, in the same document or another; all windows are judged on the
    input. ``kept_text`` has the other words joined by one space. Null texts have no words, and
    texts shorter than a window keep all. Rows that repeat count as further occurrences.
    Columns named like the three results are replaced; all others travel along.
    """
    docs = docs.drop(*RESULTS)
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    spans = repeated_spans(keyed.select("doc_id", "text", F.col("_text_key").alias("key")), window, minimiser)
    spans = spans.groupBy(F.col("doc_id").alias("_span_id"), F.col("key").alias("_span_key")).agg(
        F.collect_set(F.struct("begin", "end")).alias("_spans"))  # rows that repeat have equal spans
    same = F.col("doc_id").eqNullSafe(F.col("_span_id")) & (F.col("_text_key") == F.col("_span_key"))
    joined = keyed.join(spans, same, "left").select(
        *docs.columns, F.col("_spans.begin").alias("_begins"), F.col("_spans.end").alias("_ends"))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])
    names = schema.names

    def cut(batches):
        for batch in batches:
            own = batch.select(names[:-3])
            begins, ends = batch.column("_begins").to_pylist(), batch.column("_ends").to_pylist()
            for first, texts in text_chunks(batch.column("text").to_pylist()):
                rows = slice(first, first + len(texts))
                counts, removed, kept = without_spans(texts, begins[rows], ends[rows])
                yield pa.RecordBatch.from_arrays(
                    [*own.slice(first, len(texts)).columns, pa.array(counts), pa.array(removed), pa.array(kept, pa.string())], names)

    return joined.mapInArrow(cut, schema)


def without_spans(texts: list[str], begins: list, ends: list) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Words, removed words and the text that is left, for word spans listed per text."""
    words = lay_out(texts)
    covered = np.zeros(len(words.ends) + 1, np.int64)
    for text, (starts, stops) in enumerate(zip(begins, ends)):
        if starts:
            np.add.at(covered, words.first[text] + np.array(starts), 1)
            np.add.at(covered, words.first[text] + np.array(stops), -1)
    gone = np.cumsum(covered)[:-1] > 0
    removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[words.first])
    size = words.ends - words.starts + 1
    data = words.data[np.repeat(~gone, size)].tobytes()
    edges = np.concatenate(([0], np.cumsum(np.where(gone, 0, size))))[words.first].tolist()
    return words.counts(), removed, [data[a:max(a, b - 1)].decode("utf-8", "surrogatepass") for a, b in zip(edges, edges[1:])]
