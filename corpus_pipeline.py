"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, source)`` and works on all that the stage before kept;
all but the last return the columns of ``docs``. Extra columns travel along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.common import scan, stored
from tillwise.llm.packing import pack_sequences, token_pieces
from tillwise.llm.passages import remove_repeated_passages
from tillwise.llm.quality_model import learn_quality, score_quality
from tillwise.llm.quality_rules import judge_hosts, with_text_counts
from tillwise.llm.queries import tokenizer_file
from tillwise.llm.simhash import near_duplicates


def classify_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labels, scores below one half."""
    labels = scan(spark, source, "labels").select("doc_id", F.col("quality").alias("label"))
    model = learn_quality(docs, labels)
    # Under a name of its own, so that a column of the documents is not replaced.
    scored = score_quality(docs.select(F.struct(*docs.columns).alias("document"), "text"), model)
    return scored.where("score >= 0.5").select("document.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that fail the text rules or whose host mostly fails them."""
    # Equal texts of one host share their verdict, so the texts need not be kept beside it.
    keyed = docs.withColumn("_rule_key", F.xxhash64("text", "source"))
    judged = judge_hosts(with_text_counts(keyed.select("doc_id", "source", "text", "_rule_key")).drop("text"))
    failed = judged.where("NOT kept").select(F.col("doc_id").alias("_failed_id"), F.col("_rule_key").alias("_failed_key")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_failed_id")) & (F.col("_rule_key") == F.col("_failed_key"))
    return keyed.join(failed, same, "left_anti").drop("_rule_key")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group.

    Rows that repeat an id and its text are one document; different texts under one id are
    judged apart. Documents without an id cannot be named as copies and stay.
    """
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    name = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "_text_key"))
    groups = near_duplicates(keyed.select(name.alias("doc_id"), "text"), shingle=3, distance=2)
    first = groups.where("doc_id = component_id").select("doc_id.*").distinct()
    kept = keyed.join(first, ["doc_id", "_text_key"], "left_semi").dropDuplicates(["doc_id", "_text_key"])
    return kept.drop("_text_key").union(docs.where("doc_id IS NULL"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Take passages that occur elsewhere out of the texts; untouched texts stay as they are."""
    inner = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    changed = remove_repeated_passages(inner).withColumn("text", text)
    fresh = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return changed.select(*[fresh.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Place all documents in training sequences of 2048 tokens."""
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pack_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents of ``source``; each result is written before the next reads it."""
    docs = scan(spark, source, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source))
    return STAGES[-1][1](spark, docs, source)
