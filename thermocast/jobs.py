"""Runnable jobs over a folder of the project's Parquet tables.

Each function takes a session and the folder holding ``readings``, ``sites``,
``upload_lines``, ``scoring_requests`` and ``feature_archive`` (as
``<name>.parquet``) and returns the job's result as a DataFrame.  Jobs that
write files (feature files, quarantines, models, answers) write into a fresh
folder under the session's checkpoint folder and return what they wrote.

Jobs that train or tune always fit; the jobs that only score reuse the latest
run of the same training code on the same input, found in this session or in
the published index under the checkpoint folder.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.functions.scaling import unscale
from thermocast.functions.sql import register_sql_functions
from thermocast.operators import archive, baselines, buckets, features, history, lateness, outages, profiles, readings, request_context as context, requests, site_behaviour, split, stumps, temperature_quantiles, time_weighted
from thermocast.plans import model as model_plan
from thermocast.plans import incremental, intervals, prepare, published, retraining, scoring, site_series, training
from thermocast.session import join_path, new_run_dir
from thermocast.settings import DEFAULT_SETTINGS
from thermocast.sources import uploads
from thermocast.sources.csv import read_typed_csv, write_csv
from thermocast.sources.tables import FEATURE_FILE_SCHEMA, read_table, table_path

S = DEFAULT_SETTINGS
log = logging.getLogger(__name__)
ARCHIVE_KEYS = split.ARCHIVE_KEYS


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_archive")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scoring_requests")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "upload_lines")


# ---------------------------------------------------------------- readings


def reading_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement time, date, ISO weekday and part of day of every reading."""
    return readings.reading_calendar(_readings(spark, tables_dir))


def validate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose measurement time is missing or malformed, with the reason."""
    return readings.quarantine_readings(_readings(spark, tables_dir))


def scale_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading's temperatures on the fixed -40..44 scale."""
    return readings.scale_temperatures(_readings(spark, tables_dir))


def out_of_range_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a temperature outside the scaling range (sensor faults)."""
    return readings.out_of_range_readings(_readings(spark, tables_dir))


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per measurement: its earliest delivery."""
    return readings.dedupe_readings(_readings(spark, tables_dir))


def bucket_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean outdoor, indoor and energy per date and part of day, all sites pooled."""
    return buckets.bucket_means(_readings(spark, tables_dir))


def scaled_bucket_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled mean indoor and outdoor temperature per date and part of day, keys kept."""
    return buckets.scaled_bucket_means(_readings(spark, tables_dir))


def site_bucket_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site bucket means in degrees with row counts."""
    return buckets.site_bucket_means(_readings(spark, tables_dir))


def site_energy_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean energy per site, weekday and part of day."""
    return profiles.site_energy_profile(_readings(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that arrived more than a day after they were measured."""
    return lateness.late_readings(_readings(spark, tables_dir))


def restated_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day, the earlier site buckets that late rows change."""
    return lateness.restated_buckets(_readings(spark, tables_dir))


def sensor_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times in which a site measured nothing for more than a day, lasting ones included."""
    return outages.sensor_outages(_readings(spark, tables_dir))


def reading_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site delivery and data-quality counts, sites without readings included."""
    return profiles.reading_quality_report(_readings(spark, tables_dir), read_table(spark, tables_dir, "sites"))


def sql_calendar_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar and scaling rules registered as SQL functions and called from SQL text."""
    register_sql_functions(spark)
    view = f"readings_{uuid.uuid4().hex}"
    _readings(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT reading_id,
               reading_date(ts_text) AS date,
               reading_week_day(ts_text) AS week_day,
               reading_day_period(ts_text) AS day_period,
               scale_indoor(indoor_temp) AS norm_indoor,
               unscale_temperature(scale_indoor(indoor_temp)) AS back_indoor
        FROM {view}
        """
    )


def prepare_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The preparation program: readings to the feature file, with quarantine, as headed CSV."""
    run = new_run_dir(spark, "prepare_features")
    return prepare.prepare_feature_file(
        spark, _readings(spark, tables_dir), join_path(run, "features.csv"), join_path(run, "quarantine")
    ).features


def site_prepare_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table per site and date, keys kept, with quarantine."""
    run = new_run_dir(spark, "site_prepare_features")
    return prepare.prepare_site_features(
        spark, _readings(spark, tables_dir), join_path(run, "features"), join_path(run, "quarantine")
    ).features


def clean_site_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site features where each measurement counts once, however often delivered."""
    run = new_run_dir(spark, "clean_site_features")
    # Written once: the quarantine and the features both read it.
    readings.dedupe_readings(_readings(spark, tables_dir)).write.parquet(join_path(run, "readings"))
    deduped = spark.read.parquet(join_path(run, "readings"))
    return prepare.prepare_site_features(
        spark, deduped, join_path(run, "features"), join_path(run, "quarantine")
    ).features


def time_weighted_bucket_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-site feature table with each value weighted by the time it stood."""
    run = new_run_dir(spark, "time_weighted_bucket_means")
    measured, path = join_path(run, "measurements"), join_path(run, "features")
    time_weighted.distinct_measurements(_readings(spark, tables_dir)).write.parquet(measured)
    time_weighted.means_of_held_values(spark.read.parquet(measured)).write.parquet(path)
    return spark.read.parquet(path)


def level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day that best divides each site's indoor temperatures into two levels."""
    return site_behaviour.level_shifts(_readings(spark, tables_dir))


def site_thermal_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each site's indoor temperature follows the outdoor one."""
    return site_behaviour.site_thermal_response(_readings(spark, tables_dir))


def site_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low, median and high indoor temperature of each site and month, from sketches kept for each day."""
    path = join_path(new_run_dir(spark, "site_temperature_quantiles"), "daily_sketches")
    temperature_quantiles.daily_sketches(_readings(spark, tables_dir)).write.parquet(path)
    return temperature_quantiles.temperature_quantiles(spark.read.parquet(path), F.date_format("day", "yyyy-MM"))


# ---------------------------------------------------------------- uploads


def site_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history per site from live readings and uploaded files; lines without a valid time go to quarantine."""
    run = new_run_dir(spark, "site_history")
    found = history.measurements(_readings(spark, tables_dir), _lines(spark, tables_dir))
    history.unusable_measurements(found).write.parquet(join_path(run, "quarantine"))
    history.site_history(found).write.parquet(join_path(run, "history"))
    return spark.read.parquet(join_path(run, "history"))


def ingest_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded CSV lines as a typed readings table, fields bound by position."""
    run = new_run_dir(spark, "ingest_uploads")
    path = join_path(run, "readings")
    uploads.ingest_uploads(_lines(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def validate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header status, data lines and malformed lines of each uploaded file."""
    return uploads.validate_uploads(_lines(spark, tables_dir))


def ingest_uploads_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings from uploaded files whose header is right; other files are listed as rejected."""
    run = new_run_dir(spark, "ingest_uploads_checked")
    rows, rejected = uploads.ingest_checked(_lines(spark, tables_dir))
    rejected.write.parquet(join_path(run, "rejected_files"))
    rows.write.parquet(join_path(run, "readings"))
    return spark.read.parquet(join_path(run, "readings"))


def duplicate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that repeat an earlier file line for line, with the original's id."""
    return uploads.duplicate_uploads(_lines(spark, tables_dir))


def prepare_features_from_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The preparation job run from raw uploaded CSV files."""
    run = new_run_dir(spark, "prepare_features_from_uploads")
    rows = uploads.ingest_uploads(_lines(spark, tables_dir))
    return prepare.prepare_feature_file(
        spark, rows, join_path(run, "features.csv"), join_path(run, "quarantine"), quarantine_keep=("file_id",)
    ).features


# ---------------------------------------------------------------- requests


def request_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input of every request: the outdoor temperature scaled."""
    return requests.request_features(_requests(spark, tables_dir))


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that cannot be scored, with the first reason."""
    return requests.validate_requests(_requests(spark, tables_dir))


def request_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known of its site when each request was asked."""
    return context.request_context(_requests(spark, tables_dir), _readings(spark, tables_dir))


# ---------------------------------------------------------------- feature archive


def unscale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive features turned back into degrees."""
    return archive.unscale_features(_archive(spark, tables_dir))


def keyed_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive row with ``is_train`` from the seeded hash of its keys."""
    return split.keyed_split(_archive(spark, tables_dir), ARCHIVE_KEYS)


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete archive rows split 70/30 at random under seed 42."""
    return split.random_split(split.complete_rows(_archive(spark, tables_dir)), seed=42, train_fraction=0.7)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, the three features packed in schema order (``f0..f2``) and the label.

    The number of rows left out for a null feature is stored in the run's ``report`` folder.
    """
    a = _archive(spark, tables_dir)
    assembled, cols = features.assemble_features(a, S.label, ("site_id", "bucket_date"))
    left_out = features.count_incomplete(a, cols)
    log.info("archive rows left out for a missing feature: %d", left_out)
    run = new_run_dir(spark, "assemble_features")
    spark.createDataFrame([(left_out,)], "rows_left_out_for_nulls long").write.parquet(join_path(run, "report"))
    return assembled


def category_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical slots and value indexes learned from the keyed training rows, as stored with the indexer."""
    train = split.keyed_split(_archive(spark, tables_dir), ARCHIVE_KEYS).where("is_train")
    path = join_path(new_run_dir(spark, "category_dictionary"), "indexer")
    return features.save_category_indexer(spark, features.fit_category_indexer(train), path)


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows with categorical slots recoded to their learned indexes."""
    a = split.keyed_split(_archive(spark, tables_dir), ARCHIVE_KEYS)
    model = features.fit_category_indexer(a.where("is_train"))
    return features.index_categories(a, model, keep=("site_id", "bucket_date", "is_train"))


def weekday_period_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean scaled indoor temperature per weekday and part of day: the group-mean predictor."""
    return profiles.weekday_period_profile(_archive(spark, tables_dir))


def baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out RMSE of the training mean, overall and per part of day."""
    return baselines.baseline_rmse(_archive(spark, tables_dir))


def cv_period_mean_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated RMSE of the global and the per-part-of-day mean."""
    return baselines.cv_mean_baselines(_archive(spark, tables_dir))


def gbt_stumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two boosted one-split trees on weekday and part of day, exactly computed."""
    train = split.training_rows(_archive(spark, tables_dir))
    return stumps.boosted_stumps(train, ["week_day", "day_period"], S.label, rounds=2, step_size=S.step_size)


def unseen_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday and part-of-day values in held-out rows or requests that training never saw."""
    return archive.unseen_categories(_archive(spark, tables_dir), _requests(spark, tables_dir))


def csv_features_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive's model columns written as headed CSV and read back by position."""
    run = new_run_dir(spark, "csv_features_roundtrip")
    path = join_path(run, "features.csv")
    cols = [f.name for f in FEATURE_FILE_SCHEMA.fields]
    write_csv(_archive(spark, tables_dir).select(*cols), path)
    return read_typed_csv(spark, path, FEATURE_FILE_SCHEMA)


# ---------------------------------------------------------------- model

_TRAINED: dict[tuple[str, str], training.TrainingRun] = {}


def _train_archive_model(spark: SparkSession, tables_dir: str) -> training.TrainingRun:
    run = new_run_dir(spark, "train_and_score")
    result = training.train_and_score(
        spark, _archive(spark, tables_dir), ARCHIVE_KEYS, join_path(run, "model"), join_path(run, "holdout.csv")
    )
    key = _training_key(spark, tables_dir)
    published.publish(spark, key, result.record())
    _TRAINED[(spark.sparkContext.applicationId, key)] = result
    return result


def _training_key(spark: SparkSession, tables_dir: str) -> str:
    """Changes with the archive's content, the settings and the code that trains."""
    job = f"train_and_score-{published.code_version(model_plan, training, features, split)}"
    return published.index_key(spark, job, table_path(tables_dir, "feature_archive"), S)


def trained_archive_model(spark: SparkSession, tables_dir: str) -> training.TrainingRun:
    """The model ``train_and_score`` saved for this folder's archive, trained only if none exists.

    Looks in this session first, then in the published index under the
    checkpoint folder (another process may have trained it).
    """
    key = _training_key(spark, tables_dir)
    memo = (spark.sparkContext.applicationId, key)
    if memo in _TRAINED:
        return _TRAINED[memo]
    record = published.lookup(spark, key)
    if record is not None:
        _TRAINED[memo] = training.TrainingRun.from_record(spark, record)
        return _TRAINED[memo]
    return _train_archive_model(spark, tables_dir)


def train_and_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed split, tuned boosted trees, saved model and hold-out predictions.

    Always trains into a new folder; the run is then published for the jobs
    that score with it.
    """
    return _train_archive_model(spark, tables_dir).holdout


def model_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The settings stored beside the trained model, read back from storage."""
    path = trained_archive_model(spark, tables_dir).model_path
    return model_plan.load_settings(spark, path).to_frame(spark)


def cross_validate_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 3-fold RMSE of each depth and rounds candidate; the best one is refitted."""
    return model_plan.candidates_frame(spark, _train_archive_model(spark, tables_dir).fitted)


def model_tuning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSE of each depth and rounds candidate on each fold, with its mean and spread.

    Read back from beside the saved model.  A candidate that wins on the mean
    but varies widely between folds is a fragile choice; this shows it.
    """
    path = trained_archive_model(spark, tables_dir).model_path
    folds = spark.read.parquet(join_path(path, model_plan.FOLDS_DIR))
    summary = folds.groupBy("max_depth", "max_iter").agg(
        F.avg("rmse").alias("mean_rmse"), F.stddev_pop("rmse").alias("rmse_spread")
    )
    return folds.join(summary, ["max_depth", "max_iter"]).select(
        "max_depth", "max_iter", "fold", "rmse", "mean_rmse", "rmse_spread"
    )


def holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out RMSE of the trained model in scaled units and degrees."""
    run = trained_archive_model(spark, tables_dir)
    h, used = run.holdout, model_plan.load_settings(spark, run.model_path)
    rmse = F.sqrt(F.avg((F.col("prediction") - F.col("norm_indoor")) ** 2))
    return h.agg(F.count(F.lit(1)).alias("rows"), rmse.alias("rmse_scaled")).withColumn(
        "rmse_degrees", F.col("rmse_scaled") * F.lit(used.span)
    )


def holdout_in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out labels and predictions back in degrees."""
    run = trained_archive_model(spark, tables_dir)
    h, used = run.holdout, model_plan.load_settings(spark, run.model_path)
    return h.select(
        "site_id",
        "bucket_date",
        "day_period",
        unscale("norm_indoor", used.lower_bound, used.upper_bound).alias("indoor_temp"),
        unscale("prediction", used.lower_bound, used.upper_bound).alias("predicted_indoor_temp"),
    )


def batch_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted indoor temperature in degrees for every valid request, from the saved model."""
    model_path = trained_archive_model(spark, tables_dir).model_path
    run = new_run_dir(spark, "batch_predict")
    return scoring.score_requests(
        spark, _requests(spark, tables_dir), model_path, join_path(run, "answers"), join_path(run, "rejected")
    ).answers


def prediction_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows with ranges that hold nine in ten of them; every valid request is answered with its range."""
    run = new_run_dir(spark, "prediction_intervals")
    model_path = join_path(run, "model")
    tested = intervals.train_with_ranges(spark, _archive(spark, tables_dir), model_path, join_path(run, "holdout.csv"))
    intervals.answer_with_ranges(spark, _requests(spark, tables_dir), model_path).write.parquet(join_path(run, "answers"))
    return tested


def fill_missing_indoor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's indoor temperatures, with the saved model's estimate where only outdoor was measured."""
    fitted = model_plan.load_model(spark, trained_archive_model(spark, tables_dir).model_path)
    path = join_path(new_run_dir(spark, "fill_missing_indoor"), "series")
    site_series.complete_indoor_series(fitted, buckets.site_features(_readings(spark, tables_dir))).write.parquet(path)
    return spark.read.parquet(path)


def model_monitoring_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the saved model's predictions lie from each site's measurements, month by month."""
    fitted = model_plan.load_model(spark, trained_archive_model(spark, tables_dir).model_path)
    return site_series.monthly_model_errors(fitted, buckets.site_features(_readings(spark, tables_dir)))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each half-year of the archive is predicted by a model of the earlier ones."""
    return retraining.forecast_backtest(spark, _archive(spark, tables_dir))


def retrain_and_promote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A model of newly measured readings against the current one; the better goes into service.

    Both are judged on readings buckets that neither learned from.  The promoted model
    is published for ``model_in_service``.
    """
    run, keys = new_run_dir(spark, "retrain_and_promote"), ("site_id", "date", "day_period")
    # Boosting waits for one short Spark job after another, so both models are trained at the same time.
    with ThreadPoolExecutor(max_workers=1) as pool:
        in_training = pool.submit(inheritable_thread_target(spark)(trained_archive_model), spark, tables_dir)
        measured = buckets.site_features(_readings(spark, tables_dir))
        for column in ("norm_indoor", "norm_outdoor"):
            measured = measured.where(F.col(column).isNotNull() & ~F.isnan(column))
        measured.write.parquet(join_path(run, "buckets"))
        measured = spark.read.parquet(join_path(run, "buckets"))
        retrained = training.train_and_score(spark, measured, keys, join_path(run, "model"), join_path(run, "holdout.csv"))
        current = in_training.result()
    train_rows = split.training_rows(_archive(spark, tables_dir)).count(), split.training_rows(measured, keys).count()
    held_out = split.keyed_split(measured, keys).where("not is_train")
    report = retraining.compare_with_current(spark, current.fitted, retrained.fitted, train_rows, held_out)
    promoted = retrained if report.where("promoted").first()["model"] == "retrained" else current
    published.publish(spark, published.service_key(tables_dir), promoted.record())
    return report


def model_in_service(spark: SparkSession, tables_dir: str) -> training.TrainingRun:
    """The model last promoted for this folder, or the archive's model if none was."""
    record = published.lookup(spark, published.service_key(tables_dir))
    return trained_archive_model(spark, tables_dir) if record is None else training.TrainingRun.from_record(spark, record)


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled predictions of the fitted model and of its saved-and-reloaded copy."""
    fitted = _train_archive_model(spark, tables_dir).fitted
    path = join_path(new_run_dir(spark, "model_save_load"), "model")
    model_plan.save_model(spark, fitted, path)
    loaded = model_plan.load_model(spark, path)
    return scoring.compare_saved_model(spark, fitted, loaded, _requests(spark, tables_dir))


def gbt_training_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training RMSE after each of 100 rounds of depth-5 boosted trees."""
    train = split.training_rows(_archive(spark, tables_dir))
    return model_plan.training_curve(spark, train, max_depth=5, rounds=100)


def prepare_and_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings to dated buckets, keyed split on (date, part of day), tuned trees, hold-out predictions."""
    run = new_run_dir(spark, "prepare_and_train")
    rd = _readings(spark, tables_dir)
    prepare.write_quarantine(rd, ("reading_id", "received_at"), join_path(run, "quarantine"))
    buckets_path = join_path(run, "buckets")
    buckets.scaled_bucket_means(rd).write.parquet(buckets_path)
    dated = spark.read.parquet(buckets_path)
    dated = dated.where(F.col("norm_indoor").isNotNull() & F.col("norm_outdoor").isNotNull())
    result = training.train_and_score(
        spark, dated, ("date", "day_period"), join_path(run, "model"), join_path(run, "holdout.csv")
    )
    return result.holdout


def train_from_feature_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings to the feature file, and a model from that file alone: random split, tuning, hold-out predictions."""
    run = new_run_dir(spark, "train_from_feature_file")
    prepared = prepare.prepare_feature_file(
        spark, _readings(spark, tables_dir), join_path(run, "features.csv"), join_path(run, "quarantine")
    )
    result = training.train_on_random_split(
        spark, prepared.features, join_path(run, "split"), join_path(run, "model"), join_path(run, "holdout.csv")
    )
    return result.holdout


# ---------------------------------------------------------------- incremental tables


def monthly_feature_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-site feature table built one measurement month at a time, resumable."""
    run = new_run_dir(spark, "monthly_feature_backfill")
    table, quarantine = join_path(run, "features"), join_path(run, "quarantine")
    rows = _readings(spark, tables_dir)
    # Stop after a year of months, then resume: the second call starts at the first unfinished month.
    incremental.monthly_backfill(spark, rows, table, quarantine, max_months=12)
    return incremental.monthly_backfill(spark, rows, table, quarantine)


def incremental_feature_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily arrival batches merged into the per-site feature table, late buckets restated.

    The history is caught up in commits of a year of arrival days; each day is
    still merged as its own batch, and all of them are complete (see ``thermocast.plans.incremental``).
    """
    run = new_run_dir(spark, "incremental_feature_upsert")
    log = incremental.apply_daily_batches(
        spark,
        _readings(spark, tables_dir),
        join_path(run, "features"),
        join_path(run, "quarantine"),
        days_per_commit=366,
        closed_through=incremental.ALL_DAYS,
    )
    return incremental.feature_table(log)
