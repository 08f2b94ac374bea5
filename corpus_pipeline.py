"""From raw documents to packed training sequences, in stages that each write a table.

Each stage takes (spark, docs, sf_dir), where docs is what the stage before it kept,
and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocast.llm import language_id, packing, simhash, substring_dedup, wordbpe
from thermocast.llm.tables import table, written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: A text whose likeliest language is less probable than this is in none of them.
LEAST_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps texts in one of the labelled languages; rows without a label get the one found.

    A text whose n-grams would be likelier by chance than in its best language is in none.
    A corpus without any label teaches no language, so there all documents stay.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.select(COLUMNS)
    found = language_id.identify(docs.select(COLUMNS), model)
    known = (F.col("language.score") >= LEAST_LANGUAGE_SCORE) & (F.col("language.ngram_log_prob") >= language_id.CHANCE)
    kept = found.where((F.col("language.lang") != language_id.UNDETERMINED) & known)
    return kept.withColumn("lang", F.coalesce("lang", "language.lang")).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, and one of each set of repeated rows."""
    # A hash of id and text tells rows apart even where ids are null or repeat.
    docs = docs.select(COLUMNS).withColumn("row", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(docs.select(F.col("row").alias("doc_id"), "text"))
    chosen = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row")).distinct()
    same = Window.partitionBy("row").orderBy("source")
    return docs.join(chosen, "row", "left_semi").withColumn("nth", F.row_number().over(same)).where("nth = 1").select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes passages out that occur in an earlier document; a text without any stays as it is."""
    kept = substring_dedup.remove_repeats(docs.select(COLUMNS), keep_layout=True)
    return kept.where("text <> ''").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fills training sequences of 2048 tokens at the corpus's own mixture of sources."""
    return packing.pack(docs, wordbpe.default_path())


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each stage reads what the last one wrote."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
