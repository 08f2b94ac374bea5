"""Typed CSV scan and CSV sink.

The scan binds fields by position to a fixed schema and skips the header;
header names are ignored unless ``check_header`` is set, which rejects a file
whose header lists the columns in another order.  A malformed number nulls
only its own field (``mode`` may be set to ``FAILFAST`` or ``DROPMALFORMED``).

The sink writes a folder of part files with a header line.  It refuses an
existing path unless ``mode="overwrite"`` is asked for, and writes in
parallel; one part file is opt-in because it funnels the whole table through
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    check_header: bool = False,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", not check_header)
        .option("mode", mode)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, *, mode: str = "errorifexists", single_file: bool = False) -> None:
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).option("header", True).csv(path)
