"""Ready-made corpus jobs of (spark, source folder) with production parameters."""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.common import scan
from tillwise.llm.embeddings import similar_vectors
from tillwise.llm.main_text import extract_main_text
from tillwise.llm.packing import pack_sequences, token_pieces
from tillwise.llm.passages import remove_repeated_passages
from tillwise.llm.pieces import encode_pieces
from tillwise.llm.quality_model import learn_quality, score_quality
from tillwise.llm.quality_rules import judge_hosts, with_text_counts
from tillwise.llm.simhash import near_duplicates
from tillwise.llm.token_files import read_token_files, write_token_files
from tillwise.llm.toxicity import learn_toxicity, score_toxicity
from tillwise.llm.url_rules import UrlRule, judge_urls
from tillwise.sources.storage import ensure_checkpoint_dir

URL_RULES = [
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(modulus: int) -> Column:
    """A stable split of documents into ``modulus`` parts by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from learning."""
    docs = scan(spark, source, "documents", "doc_id", "text")
    labels = scan(spark, source, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, learn_quality(docs, labels.where(fold(3) != 1)))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each crawled page by the rules for its host and path."""
    return judge_urls(scan(spark, source, "pages", "page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    pieces = token_pieces(scan(spark, source, "documents", "doc_id", "text"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pack_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def quality_rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Rule counts of every document and whether it and its host pass."""
    counted = with_text_counts(scan(spark, source, "documents", "doc_id", "source", "text")).drop("text")
    return judge_hosts(counted)


def similar_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return similar_vectors(scan(spark, source, "embeddings"), 0.93, visits=3)


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in at most two bits."""
    return near_duplicates(scan(spark, source, "documents", "doc_id", "text"), shingle=3, distance=2)


def piece_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Digests of every document's sentencepiece ids and of the text they decode to."""
    docs = scan(spark, source, "documents", "doc_id", "text")
    encoded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), end_id=2, decode=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents as compressed token files, read them back and return digests of the ids."""
    path = posixpath.join(ensure_checkpoint_dir(spark), f"tokens-{uuid.uuid4().hex}")
    write_token_files(scan(spark, source, "documents", "doc_id", "text"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out from learning."""
    docs = scan(spark, source, "documents", "doc_id", "text")
    labels = scan(spark, source, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = learn_toxicity(docs.where(fold(4) != 2), labels.where(fold(4) != 2))
    return score_toxicity(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document once passages of 35 words that occur elsewhere are removed."""
    cleaned = remove_repeated_passages(scan(spark, source, "documents", "doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Main text of every crawled page and its length in code points."""
    found = extract_main_text(scan(spark, source, "pages", "page_id", "url", "html")).withColumnRenamed("main_text", "text")
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
