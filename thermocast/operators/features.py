"""Model features: selection, vector assembly and category indexing.

Every column except the label and declared key columns is a feature, in
schema order.  Feature slots with at most ``max_categories`` distinct
training values are categorical; their values are recoded to category
indexes, numbered in ascending value order except that 0.0, when present,
takes index 0.  This is Spark ML's ``VectorIndexer``, whose learned maps are
tiny (at most ``max_categories`` values per slot) and are saved with the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler, VectorIndexer, VectorIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermocast.session import join_path
from thermocast.settings import DEFAULT_SETTINGS, ModelSettings

RAW_FEATURES = "raw_features"
INDEXED_FEATURES = "features"

DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("category_index", T.IntegerType()),
    ]
)


def feature_columns(df: DataFrame, label: str, keys: Sequence[str] = ()) -> list[str]:
    """All columns except the label and the keys, in schema order."""
    skip = {label, *keys}
    return [c for c in df.columns if c not in skip]


def complete_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def assembler(features: Sequence[str], handle_invalid: str = "error") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=RAW_FEATURES, handleInvalid=handle_invalid)


def indexer(settings: ModelSettings = DEFAULT_SETTINGS, handle_invalid: str = "error") -> VectorIndexer:
    return VectorIndexer(
        inputCol=RAW_FEATURES,
        outputCol=INDEXED_FEATURES,
        maxCategories=settings.max_categories,
        handleInvalid=handle_invalid,
    )


def flatten_vector(column: str, names: Sequence[str]) -> list:
    arr = vector_to_array(F.col(column))
    return [arr[i].alias(n) for i, n in enumerate(names)]


def assemble_features(
    df: DataFrame,
    label: str,
    keys: Sequence[str],
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> tuple[DataFrame, list[str]]:
    """Rows with all features present, their keys, ``f0..fn`` as doubles and ``label``.

    Returns the assembled rows and the feature column names used.
    """
    features = feature_columns(df, label, keys)
    rows = complete_features(df, features)
    vec = assembler(features).transform(rows)
    out = vec.select(
        *keys,
        *flatten_vector(RAW_FEATURES, [f"f{i}" for i in range(len(features))]),
        F.col(label).cast("double").alias("label"),
    )
    return out, features


def count_incomplete(df: DataFrame, features: Sequence[str]) -> int:
    """Number of rows left out because a feature is null (one aggregation pass)."""
    missing = F.lit(False)
    for c in features:
        missing = missing | F.col(c).isNull()
    return int(df.agg(F.count(F.when(missing, F.lit(1))).alias("n")).first()["n"])


def fit_category_indexer(
    train: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS, handle_invalid: str = "error"
) -> VectorIndexerModel:
    """Learn the category maps on complete training rows (assembled in feature order)."""
    rows = complete_features(train, settings.features)
    return indexer(settings, handle_invalid).fit(assembler(settings.features).transform(rows))


def category_dictionary_frame(spark: SparkSession, model: VectorIndexerModel) -> DataFrame:
    """The learned maps as rows (slot, value, category_index); continuous slots give none."""
    rows = [
        (int(slot), float(value), int(index))
        for slot, mapping in sorted(model.categoryMaps.items())
        for value, index in sorted(mapping.items(), key=lambda kv: kv[1])
    ]
    return spark.createDataFrame(rows, DICTIONARY_SCHEMA)


def save_category_indexer(spark: SparkSession, model: VectorIndexerModel, path: str) -> DataFrame:
    """Save the indexer under ``path`` with its dictionary beside it, and read the dictionary back."""
    model.save(join_path(path, "model"))
    dictionary = join_path(path, "dictionary")
    category_dictionary_frame(spark, model).coalesce(1).write.parquet(dictionary)
    return spark.read.schema(DICTIONARY_SCHEMA).parquet(dictionary)


def index_categories(
    df: DataFrame, model: VectorIndexerModel, settings: ModelSettings = DEFAULT_SETTINGS, keep: Sequence[str] = ()
) -> DataFrame:
    """Recode categorical slots of complete rows to their indexes: ``i0..in`` as doubles."""
    rows = complete_features(df, settings.features)
    assembled = assembler(settings.features).transform(rows)
    indexed = model.transform(assembled)
    names = [f"i{i}" for i in range(len(settings.features))]
    return indexed.select(*keep, *flatten_vector(INDEXED_FEATURES, names))


# DuckDB: the category dictionary of the keyed training rows (at most 7 distinct values per slot).
CATEGORY_DICTIONARY_SQL = """
WITH t AS (
  SELECT week_day, day_period, norm_outdoor FROM feature_archive
  WHERE week_day IS NOT NULL AND day_period IS NOT NULL AND norm_outdoor IS NOT NULL
    AND CAST('0x' || substr(md5(concat_ws('|', '42', site_id, bucket_date, day_period)), 1, 8) AS BIGINT) % 100 < 70),
v AS (SELECT DISTINCT 0 AS slot, CAST(week_day AS DOUBLE) AS value FROM t
      UNION ALL SELECT DISTINCT 1, CAST(day_period AS DOUBLE) FROM t
      UNION ALL SELECT DISTINCT 2, norm_outdoor FROM t),
c AS (SELECT slot FROM v GROUP BY slot HAVING count(*) <= 7)
SELECT slot, value,
       CAST(row_number() OVER (PARTITION BY slot ORDER BY CASE WHEN value = 0 THEN 0 ELSE 1 END, value) - 1 AS INTEGER)
         AS category_index
FROM v WHERE slot IN (SELECT slot FROM c)
"""

ASSEMBLE_FEATURES_SQL = """
SELECT site_id, bucket_date, CAST(week_day AS DOUBLE) AS f0, CAST(day_period AS DOUBLE) AS f1,
       norm_outdoor AS f2, norm_indoor AS label
FROM feature_archive
WHERE week_day IS NOT NULL AND day_period IS NOT NULL AND norm_outdoor IS NOT NULL
"""

INDEX_CATEGORIES_SQL = f"""
WITH d AS ({CATEGORY_DICTIONARY_SQL}),
r AS (
  SELECT site_id, bucket_date, week_day, day_period, norm_outdoor,
         CAST('0x' || substr(md5(concat_ws('|', '42', site_id, bucket_date, day_period)), 1, 8) AS BIGINT) % 100 < 70
           AS is_train
  FROM feature_archive
  WHERE week_day IS NOT NULL AND day_period IS NOT NULL AND norm_outdoor IS NOT NULL)
SELECT r.site_id, r.bucket_date, r.is_train,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM d WHERE slot = 0)
                 THEN (SELECT category_index FROM d WHERE slot = 0 AND value = r.week_day) ELSE r.week_day END AS DOUBLE) AS i0,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM d WHERE slot = 1)
                 THEN (SELECT category_index FROM d WHERE slot = 1 AND value = r.day_period) ELSE r.day_period END AS DOUBLE) AS i1,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM d WHERE slot = 2)
                 THEN (SELECT category_index FROM d WHERE slot = 2 AND value = r.norm_outdoor) ELSE r.norm_outdoor END AS DOUBLE) AS i2
FROM r
"""
