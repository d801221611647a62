"""Token ids on disk: compressed shards with random access to single documents.

Documents are range-partitioned and sorted by id, tokenized, and written in shards of
about two million characters. A shard is one row of a Parquet table: its document ids
and token counts, a Re-Pair grammar (rules and their expansion lengths) and the
compressed symbols. Spark writes the table, so a failed task leaves no partial file
and any store that Spark reaches will do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.chunk_table import encode_byte_bpe
from tillwise.llm.common import text_chunks
from tillwise.llm.repair import Grammar, compress, expand

SHARD_FIELDS = [
    T.StructField("part", T.IntegerType()), T.StructField("number", T.IntegerType()),
    T.StructField("tokens_before", T.LongType()),  # within the part
    T.StructField("n_tokens", T.LongType()),
    T.StructField("lengths", T.BinaryType()), T.StructField("symbol_counts", T.BinaryType()),
    T.StructField("symbols", T.BinaryType()),
    T.StructField("rules", T.BinaryType()), T.StructField("rule_lengths", T.BinaryType()),
]


def packed(values: np.ndarray) -> bytes:
    return values.astype("<u4").tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenize ``doc_id, text`` and write the shards to the new folder ``path``.

    Documents follow each other in ascending ``doc_id`` order (null first, equal ids in
    order of their text). Null and empty texts hold the end id alone. An existing
    ``path`` is an error; an empty table gives a table without shards.
    """
    def shards(batches):
        part, number, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            keys = batch.column("doc_id")
            for first, texts in text_chunks(batch.column("text").to_pylist()):
                end = int(end_id).to_bytes(4, "little")
                encoded = [ids + end for ids in encode_byte_bpe(tokenizer, texts)]
                lengths = np.array([len(e) // 4 for e in encoded])
                grammar, symbols, counts = compress(unpacked(b"".join(encoded)), lengths)
                total = int(lengths.sum())
                row = [part, number, before, total, packed(lengths), packed(counts), packed(symbols),
                       packed(grammar.rules), packed(grammar.lengths), keys.slice(first, len(texts)).to_pylist()]
                kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 5, pa.list_(keys.type)]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)], names)
                number, before = number + 1, before + total

    schema = T.StructType([*SHARD_FIELDS, T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType))])
    names = schema.names
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, schema).write.parquet(path)


def grammar_of(shard: dict) -> Grammar:
    return Grammar(unpacked(shard["rules"]).reshape(-1, 2), unpacked(shard["rule_lengths"]))


def document_ids(shard: dict, position: int) -> np.ndarray:
    """The ids of one document of a shard; only its own symbols are decoded."""
    ends = np.cumsum(unpacked(shard["symbol_counts"]).astype(np.int64))
    start = ends[position - 1] if position else 0
    return expand(grammar_of(shard), unpacked(shard["symbols"])[start:ends[position]])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the shards of ``path``: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian uint32 bytes.
    """
    shards = spark.read.parquet(path)
    kind = shards.schema["doc_ids"].dataType.elementType
    # One row per partition of the writing job, whatever the number of documents.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_start"))

    def decode(batches):
        for batch in batches:
            key_type = batch.column("doc_ids").type.value_type
            for shard in batch.to_pylist():
                data = expand(grammar_of(shard), unpacked(shard["symbols"])).astype("<u4").tobytes()
                lengths = unpacked(shard["lengths"]).astype(np.int64)
                ends = np.cumsum(lengths)
                start = shard["part_start"] + shard["tokens_before"] + ends - lengths
                ids = [data[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard["doc_ids"], key_type), pa.array(start), pa.array(lengths), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    schema = T.StructType([T.StructField("doc_id", kind), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    return shards.join(F.broadcast(starts), "part").mapInArrow(decode, schema)
