"""Scans, stored intermediate tables and batch helpers shared by the corpus operators."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.storage import ensure_checkpoint_dir
from tillwise.sources.tables import table_path

# Text handled at once inside a task; the working arrays are some 20 times as large.
CHUNK_CHARS = 2_000_000


def scan(spark: SparkSession, source: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(source, name))
    return df.select(*columns) if columns else df


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared checkpoint folder and return its scan.

    Later steps read the files, so a lost executor never replays what came before.
    """
    spark = df.sparkSession
    path = posixpath.join(ensure_checkpoint_dir(spark), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_chunks(texts: list[str | None], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Split a batch into runs of about ``limit`` characters: (position of the first text, texts).

    Nulls become empty texts. A longer text is a run of its own and stays whole.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or ""
        if held and size + len(text) > limit:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def group_positions(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted ``keys``: the start of each run of equal keys, and each row's run number."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    return np.flatnonzero(new), np.cumsum(new) - 1


def split_counts(total: int, largest: int) -> int:
    return max(1, -(-total // largest))


def column_values(batches: Iterable, name: str) -> Iterator[list]:
    for batch in batches:
        yield batch.column(name).to_pylist()
