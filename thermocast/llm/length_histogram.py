"""Exact token counts from a histogram of document lengths.

Documents are counted by encoded length once.  Sums over the longer and the
shorter lengths then answer, for every context limit, how many documents exceed
it, how many tokens are left after truncation, and where each quantile lies.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.llm.tables import written
from thermocast.llm.wordbpe import word_ids

#: Lengths are summed in ranges of this width, then the ranges themselves.
RANGE = 1024


def document_lengths(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``n_tokens`` of each whole text; a null or empty text has none."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = word_ids(tokenizer_path)
        for batch in batches:
            yield pd.DataFrame({"n_tokens": [len(table.encode(text)) // 4 for text in batch["text"]]})
        table.clear()

    return docs.select("text").mapInPandas(run, "n_tokens long")


def length_histogram(lengths: DataFrame, limits: Sequence[int] = ()) -> DataFrame:
    """One row for each length that occurs, and for each of ``limits``, with sums over all documents.

    ``lengths`` needs n_tokens; other columns are ignored, and so are null lengths.
    Returns n_tokens (the context limit), documents of exactly that length,
    documents_longer, tokens_within (of all documents up to this length),
    tokens_truncated (all tokens left if each document is cut at this length),
    tokens_total, and quantile (the share of documents up to this length).  No
    documents give no rows.
    """
    counts = lengths.where("n_tokens is not null").groupBy("n_tokens").agg(F.count("*").alias("documents"))
    if limits:
        asked = lengths.sparkSession.createDataFrame([(limit, 0) for limit in limits], "n_tokens long, documents long")
        counts = counts.union(asked).groupBy("n_tokens").agg(F.sum("documents").alias("documents"))
    counts = written(counts, "length-histogram")
    counts = counts.withColumns({"range": F.floor(F.col("n_tokens") / RANGE), "tokens": F.col("n_tokens") * F.col("documents")})
    sums = counts.groupBy("range").agg(F.sum("documents").alias("range_documents"), F.sum("tokens").alias("range_tokens"))
    # One row for each RANGE lengths: a few thousand even for texts of millions of tokens.
    shorter = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    sums = sums.select(
        "range",
        F.coalesce(F.sum("range_documents").over(shorter), F.lit(0)).alias("documents_before"),
        F.coalesce(F.sum("range_tokens").over(shorter), F.lit(0)).alias("tokens_before"),
        F.sum("range_documents").over(every).alias("documents_total"),
        F.sum("range_tokens").over(every).alias("tokens_total"),
    )
    within = Window.partitionBy("range").orderBy("n_tokens")
    up_to = F.col("documents_before") + F.sum("documents").over(within)
    tokens = F.col("tokens_before") + F.sum("tokens").over(within)
    return (
        counts.join(sums.where("documents_total > 0"), "range")
        .withColumns({"documents_up_to": up_to, "tokens_within": tokens})
        .select(
            "n_tokens",
            "documents",
            (F.col("documents_total") - F.col("documents_up_to")).alias("documents_longer"),
            "tokens_within",
            (F.col("tokens_within") + F.col("n_tokens") * (F.col("documents_total") - F.col("documents_up_to"))).alias("tokens_truncated"),
            "tokens_total",
            (F.col("documents_up_to") / F.col("documents_total")).alias("quantile"),
        )
    )
