"""Streaming reads of till export files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.schemas import POS_LINES
from tillwise.sources.tables import table_path


def pos_export_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Export files arriving in ``folder`` as a stream, under the declared schema.

    Files are taken oldest first, so rows arrive in export order when each file
    holds one export window.
    """
    reader = (spark.readStream.schema(POS_LINES).option("pathGlobFilter", file_glob)
              .option("latestFirst", False))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def pos_table_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored table ``pos_lines`` as a stream, whether it is one file or a folder of part files."""
    folder, name = posixpath.split(table_path(base_dir, "pos_lines"))
    # A pattern may match a file or a folder; a plain path must be a folder.
    return pos_export_stream(spark, posixpath.join(folder, f"{{{name}}}"), file_glob="*")
