"""Ingesting uploaded CSV files as they land in a folder."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.sources.uploads import ingest_uploads


def _without_first_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drops the line with which each file begins; a task reads parts of files one after another."""
    before = pd.DataFrame({"file": [0], "part_start": [-1]})
    for batch in batches:
        part = pd.concat([before, batch[["file", "part_start"]]], ignore_index=True)
        begins = (part["part_start"] == 0) & part.ne(part.shift()).any(axis=1)
        before = part.tail(1)
        yield batch.loc[~begins[1:].to_numpy(), ["file_id", "line"]]


def upload_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Typed readings from CSV files landing under ``landing_dir/file_id=<id>/``.

    The lines are parsed by the rules of ``ingest_uploads``, so a file gives the same
    readings whether it is streamed or read from a table of lines.  Several tasks share a
    large file, and none holds more than some thousand lines of it at once.  A file is
    parsed by itself: ``files_per_batch`` may limit a micro-batch without changing any row.
    """
    reader = spark.readStream if files_per_batch is None else spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.schema("line string, file_id long").text(landing_dir, lineSep="\n")
    placed = lines.select("file_id", "line", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part_start"))
    after_header = placed.mapInPandas(_without_first_lines, "file_id long, line string")
    return ingest_uploads(after_header.withColumn("line_no", F.lit(2)))
