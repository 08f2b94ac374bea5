"""The training job: keyed split, tuned boosted trees, saved model, hold-out predictions."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermocast.operators.split import keyed_split, with_folds
from thermocast.plans.model import FittedModel, fit_model, load_model, predict, save_model
from thermocast.session import join_path, path_exists
from thermocast.settings import DEFAULT_SETTINGS, ModelSettings
from thermocast.sources.csv import read_typed_csv, write_csv

log = logging.getLogger(__name__)

REPORT_DIR = "training_report"


@dataclass
class TrainingRun:
    fitted: FittedModel
    holdout: DataFrame
    rows_left_out: int
    model_path: str
    predictions_path: str

    def record(self) -> dict:
        """What it takes to find this run again: paths, counts and the hold-out schema."""
        return {
            "model_path": self.model_path,
            "predictions_path": self.predictions_path,
            "rows_left_out": self.rows_left_out,
            "holdout_schema": self.holdout.schema.json(),
        }

    @classmethod
    def from_record(cls, spark: SparkSession, record: dict) -> "TrainingRun":
        schema = T.StructType.fromJson(json.loads(record["holdout_schema"]))
        return cls(
            load_model(spark, record["model_path"]),
            read_typed_csv(spark, record["predictions_path"], schema),
            int(record["rows_left_out"]),
            record["model_path"],
            record["predictions_path"],
        )


def split_rows(
    features: DataFrame, keys: Sequence[str], settings: ModelSettings = DEFAULT_SETTINGS
) -> tuple[DataFrame, int]:
    """Complete rows with ``is_train`` and ``fold``, and the number of rows left out for nulls."""
    needed = [settings.label, *settings.features]
    incomplete = F.lit(False)
    for c in needed:
        incomplete = incomplete | F.col(c).isNull()
    left_out = int(features.agg(F.count(F.when(incomplete, F.lit(1))).alias("n")).first()["n"])
    complete = features.where(~incomplete)
    return with_folds(keyed_split(complete, keys, settings), keys, settings), left_out


def train_and_score(
    spark: SparkSession,
    features: DataFrame,
    keys: Sequence[str],
    model_path: str,
    predictions_path: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    overwrite: bool = False,
    parallelism: int | None = None,
) -> TrainingRun:
    """Train and tune on the keyed training side, save the model, score the held-out rows.

    ``features`` holds the key columns, the model features and the label.  The
    model folder is checked before the fit, so an existing path fails fast.
    Hold-out predictions (input columns plus the scaled ``prediction``) are
    written as headed CSV and returned as read back from it.  The number of
    rows left out for missing values is logged and stored beside the model.
    """
    _refuse_existing(spark, model_path, overwrite)
    rows, left_out = split_rows(features, keys, settings)
    return _train_split(spark, rows, features.columns, left_out, model_path, predictions_path, settings, overwrite, parallelism)


def train_on_random_split(
    spark: SparkSession,
    features: DataFrame,
    split_path: str,
    model_path: str,
    predictions_path: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    overwrite: bool = False,
    parallelism: int | None = None,
) -> TrainingRun:
    """Like ``train_and_score``, for features without keys: sides and folds are drawn at random by the seed.

    Rows with a null or not-a-number in a feature or the label are left out.  The
    split is written to ``split_path`` first, so every fit sees the same draw.
    """
    _refuse_existing(spark, model_path, overwrite)
    usable = F.lit(True)
    for c in (settings.label, *settings.features):
        usable = usable & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    drawn = features.where(usable).select(
        "*",
        (F.rand(settings.split_seed) < settings.train_fraction).alias("is_train"),
        F.floor(F.rand(settings.split_seed + 1) * settings.num_folds).cast("int").alias("fold"),
    )
    drawn.write.mode("overwrite" if overwrite else "errorifexists").parquet(split_path)
    rows = spark.read.parquet(split_path)
    left_out = features.count() - rows.count()
    return _train_split(spark, rows, features.columns, left_out, model_path, predictions_path, settings, overwrite, parallelism)


def _refuse_existing(spark: SparkSession, model_path: str, overwrite: bool) -> None:
    if not overwrite and path_exists(spark, model_path):
        raise FileExistsError(f"model path already exists: {model_path}")


def _train_split(
    spark: SparkSession,
    rows: DataFrame,
    columns: Sequence[str],
    left_out: int,
    model_path: str,
    predictions_path: str,
    settings: ModelSettings,
    overwrite: bool,
    parallelism: int | None,
) -> TrainingRun:
    """Fits on the rows with ``is_train``, saves the model and its report, and scores the other rows."""
    log.info("training rows left out for missing values: %d", left_out)
    fitted = fit_model(rows.where("is_train"), settings, "fold", parallelism)
    save_model(spark, fitted, model_path, overwrite=overwrite)
    report = spark.createDataFrame([(left_out,)], "rows_left_out_for_nulls long")
    report.write.mode("overwrite" if overwrite else "errorifexists").parquet(join_path(model_path, REPORT_DIR))
    holdout = predict(fitted, rows.where(~F.col("is_train"))).select(*columns, "prediction")
    write_csv(holdout, predictions_path, mode="overwrite" if overwrite else "errorifexists")
    written = read_typed_csv(spark, predictions_path, holdout.schema)
    return TrainingRun(fitted, written, left_out, model_path, predictions_path)
