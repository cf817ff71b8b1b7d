"""Forecasting jobs: cleaning, fitting, in-sample and out-of-sample
predictions, order tuning, back-testing and persisted results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import decompose as dec
from ..operators import evaluate as ev
from ..operators import forecast as fc
from ..operators import prepare as prep
from ..operators import series as ser
from ..operators.history import valid
from ..session import materialize, ship_package
from ..sources.sinks import job_dir, write_parquet
from .analysis import analyze_series
from .history import collected_table, history_table
from .series import dense, dense_rows

MODEL_COLUMNS = ["station", "status", "nobs", *fc.ORDER_COLS, "aic", "bic", "coefficients", "sigma2"]
TUNING_COLUMNS = ["station", "candidate", *fc.ORDER_COLS, "status", "rmse", "best"]


def prepare_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each upload station's daily rows for forecasting and write them."""
    ship_package(spark)
    prepared = prep.prepare_series(dense_rows(spark, data_dir))
    out = job_dir(spark, "prepare_series")
    return prepared if out is None else write_parquet(prepared, out)


def prepare_series_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alternative cleaning of each upload station's daily rows."""
    ship_package(spark)
    return prep.prepare_series_seasonal(dense_rows(spark, data_dir))


def _decomposed(spark: SparkSession, data_dir: str, target: str = "temp_day") -> DataFrame:
    ship_package(spark)
    return fc.decompose(dec.gap_filled(dense(spark, data_dir, target)))


def models(spark: SparkSession, data_dir: str, order: tuple[int, ...] = fc.DEFAULT_ORDER,
           target: str = "temp_day") -> DataFrame:
    """The full model table (one row per station) for one order."""
    return fc.fit_models(_decomposed(spark, data_dir, target), [order])


def sarima_fit(spark: SparkSession, data_dir: str, order: tuple[int, ...] = fc.DEFAULT_ORDER) -> DataFrame:
    """Fit a seasonal ARIMA model per station to the decomposed, standardized
    daily series; the full model rows are written when a shared folder is set."""
    table = models(spark, data_dir, order)
    out = job_dir(spark, "sarima_fit")
    if out is not None:
        table = write_parquet(table, out)
    return table.select(*MODEL_COLUMNS)


def fitted_values(spark: SparkSession, data_dir: str, order: tuple[int, ...] = fc.DEFAULT_ORDER) -> DataFrame:
    """One-step in-sample predictions of each station's model, in °C."""
    decomposed = _decomposed(spark, data_dir)
    fitted = fc.fitted_values(fc.fit_models(decomposed, [order]), decomposed)
    return fitted.select("station", "date", "actual", "fitted", "residual_fitted")


def forecast(spark: SparkSession, data_dir: str, steps: int = 30,
             order: tuple[int, ...] = fc.DEFAULT_ORDER) -> DataFrame:
    """Forecasts 1..steps days past each station's last day, in °C."""
    return fc.forecast(models(spark, data_dir, order), steps).select(
        "station", "h", "date", "predicted", "residual_forecast")


def _scored(models_df: DataFrame, score: DataFrame | None) -> DataFrame:
    base = models_df.select("station", "candidate", *fc.ORDER_COLS,
                            F.when(F.col("status") == "ok", "ok").otherwise("failed").alias("status"),
                            "train_rmse")
    if score is not None:
        base = base.join(score, ["station", "candidate"], "left")
    return base


def holdout_scores(days: DataFrame, test_size: float = 0.2) -> DataFrame:
    """The candidate orders of each station of a daily series, with the error of
    their forecasts over the last ``test_size`` of the days."""
    split = ser.split_chronological(days, test_size)
    train = split.where(F.col("split") == "train").select("station", "date", "value")
    test = split.where(F.col("split") == "test").select("station", "date", F.col("value").alias("actual"))
    n_test = test.groupBy("station").agg(F.count(F.lit(1)).alias("n_test"))
    decomposed = fc.decompose(dec.gap_filled(ser.densify_daily(train, present=False)))
    table = materialize(fc.fit_models(decomposed, fc.HOLDOUT_CANDIDATES).join(n_test, "station", "left"))
    predicted = fc.forecast(table.withColumn("n_test", F.coalesce("n_test", F.lit(0))), "n_test")
    errors = predicted.join(test, ["station", "date"]).where(F.col("actual").isNotNull())
    rmse = errors.groupBy("station", "candidate").agg(
        F.sqrt(F.avg((F.col("actual") - F.col("predicted")) ** 2)).alias("rmse"))
    scored = _scored(table, rmse).withColumn("rmse", F.when(F.col("status") == "ok", F.col("rmse")))
    return fc.pick_best(scored).select(*TUNING_COLUMNS)


def tune_holdout(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """Per station, the candidate order with the lowest test RMSE: each
    station is decomposed once, every candidate is fitted on the train rows
    and forecast over the test days."""
    ship_package(spark)
    return holdout_scores(dense(spark, data_dir), test_size)


LEAST_DAYS = 14  # from first to last, for a forecast
COLLECTED_COLUMNS = ["station", "h", "status", "date", "predicted", *fc.ORDER_COLS]


def forecast_stored(models_table: DataFrame, steps: int = 30) -> DataFrame:
    """Forecasts of stored models, without fitting them again; models whose
    forecast is not finite give none."""
    predicted = fc.forecast(models_table, steps).join(models_table.select("station", *fc.ORDER_COLS), "station")
    lost = predicted.filter(F.isnan("predicted") | (F.abs("predicted") == float("inf"))).select("station").distinct()
    return predicted.join(lost, "station", "left_anti").select(
        "station", "h", F.lit("ok").alias("status"), "date", "predicted", *fc.ORDER_COLS)


def forecast_series(series: DataFrame, steps: int = 30, models_path: str | None = None) -> DataFrame:
    """Clean each station's series, choose its orders, fit and forecast it.

    Stations that cannot be forecast give one row that says why. The models are
    kept at ``models_path``, if given, for later forecasts."""
    span = series.groupBy("station").agg((F.datediff(F.max("date"), F.min("date")) + 1).alias("days"), F.count("value").alias("known"))
    long = span.filter((F.col("days") >= LEAST_DAYS) & (F.col("known") > 0)).select("station")
    days = ser.densify_daily(series.join(long, "station", "left_semi"), present=False)
    cleaned = materialize(prep.clean_target(days).select("station", "date", "value"))
    best = holdout_scores(cleaned).filter("best").select("station", "candidate")
    chosen = long.join(best, "station", "left").select("station", F.coalesce("candidate", F.lit(1)).alias("candidate"))
    table = fc.fit_models(fc.decompose(dec.gap_filled(cleaned)), fc.HOLDOUT_CANDIDATES, chosen)
    table = write_parquet(table, models_path) if models_path else materialize(table)
    done = materialize(forecast_stored(table, steps))
    rest = span.join(done.select("station").distinct(), "station", "left_anti").join(
        long.withColumn("status", F.lit("failed")), "station", "left")
    return done.unionByName(rest.select("station", F.lit(0).alias("h"), F.coalesce("status", F.lit("too_short")).alias("status")),
                            allowMissingColumns=True).select(*COLLECTED_COLUMNS)


def forecast_collected(spark: SparkSession, data_dir: str, target: str = "temp_day", steps: int = 30) -> DataFrame:
    """Forecasts for every station that has exports or pages, each with its own orders.

    The models are stored; ``forecast_stored`` forecasts from them again."""
    series = materialize(collected_table(spark, data_dir).select("station", "date", F.col(target).alias("value")))
    out = job_dir(spark, "forecast_collected")
    if out is None:
        return forecast_series(series, steps)
    return write_parquet(forecast_series(series, steps, f"{out}/models"), f"{out}/forecasts")


CUTOFFS = (90, 180, 270, 360)  # days before a station's last day
LEAST_HISTORY = 365            # days before a cut-off


def score_ahead(days: DataFrame, steps: int = 30) -> DataFrame:
    """What was known at several cut-offs of each station, against what came.

    ``days`` holds station, date and value. For each station, ``cutoff`` and day
    ``h`` after it with a known value: that value (``actual``), the forecast of a
    model that saw only the days up to the cut-off (``model``), the last known value
    (``last``) and the mean of the calendar month so far (``normal``), which also
    stands in for a model that fails. Days without such a mean are left out."""
    span = days.groupBy("station").agg(F.min("date").alias("first"), F.max("date").alias("end"))
    cuts = (span.select("station", "first", F.explode(F.array(*[F.date_sub("end", d) for d in CUTOFFS])).alias("cutoff"))
            .filter(F.datediff("cutoff", "first") >= LEAST_HISTORY)
            .select("station", "cutoff", F.concat_ws("|", "station", "cutoff").alias("series")))
    seen = materialize(days.join(cuts, "station").filter("date <= cutoff").select("series", "date", "value"))
    known = seen.filter("value IS NOT NULL")
    ends = cuts.select("series", F.col("cutoff").alias("date")).join(seen, ["series", "date"], "left_anti")
    past = (seen.unionByName(ends, allowMissingColumns=True).join(known.select("series").distinct(), "series", "left_semi")
            .withColumnRenamed("series", "station"))
    cleaned = prep.clean_target(ser.densify_daily(past, present=False)).select("station", "date", "value")
    table = fc.fit_models(fc.decompose(dec.gap_filled(cleaned)), [fc.DEFAULT_ORDER])
    predicted = fc.forecast(table, steps).select(F.col("station").alias("series"), "h", "predicted")
    usual = known.groupBy("series", F.month("date").alias("moy")).agg(F.avg("value").alias("normal"))
    last = known.groupBy("series").agg(F.max_by("value", "date").alias("last"))
    ahead = cuts.select("*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("h")).withColumn("date", F.expr("date_add(cutoff, h)"))
    actual = days.filter("value IS NOT NULL").select("station", "date", F.col("value").alias("actual"))
    finite = F.when(~F.isnan("predicted") & (F.abs("predicted") < float("inf")), F.col("predicted"))
    return (ahead.join(actual, ["station", "date"]).withColumn("moy", F.month("date")).join(usual, ["series", "moy"])
            .join(last, "series").join(predicted, ["series", "h"], "left")
            .select("station", "cutoff", "h", "date", "actual", F.coalesce(finite, "normal").alias("model"), "last", "normal"))


def skill_by_day(scored: DataFrame, steps: int = 30) -> DataFrame:
    """The errors of ``score_ahead`` for each day ahead; ``skill`` is the share of the
    monthly mean's squared error that the model saves."""
    error = lambda c: F.sqrt(F.avg((F.col(c) - F.col("actual")) ** 2)).alias(f"rmse_{c}")
    errors = scored.groupBy("h").agg(F.count("*").alias("n"), *map(error, ("model", "last", "normal")))
    every = scored.sparkSession.range(1, steps + 1).select(F.col("id").cast("int").alias("h"))
    ratio = F.try_divide(F.col("rmse_model"), F.col("rmse_normal"))
    return every.join(errors, "h", "left").select(
        "h", F.coalesce("n", F.lit(0)).alias("n"), "rmse_model", "rmse_last", "rmse_normal", (1 - ratio * ratio).alias("skill"))


def forecast_skill(spark: SparkSession, data_dir: str, target: str = "temp_day", steps: int = 30) -> DataFrame:
    """How many days ahead the forecasts beat the last value and the monthly mean;
    writes the scored daily forecasts by station and cut-off."""
    days = materialize(history_table(spark, data_dir).select("station", "date", valid(target).alias("value")))
    scored, out = score_ahead(days, steps), job_dir(spark, "forecast_skill")
    return skill_by_day(materialize(scored) if out is None else write_parquet(scored, out), steps)


def candidate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full model table for every candidate order that is compared in sample;
    the first candidate is the default order."""
    return fc.fit_models(_decomposed(spark, data_dir), fc.IN_SAMPLE_CANDIDATES)


def in_sample_scores(table: DataFrame) -> DataFrame:
    """The candidates of each station with their training errors, the best one marked."""
    scored = _scored(table, None).withColumn(
        "rmse", F.when(F.col("status") == "ok", F.col("train_rmse")))
    return fc.pick_best(scored).select(*TUNING_COLUMNS)


def tune_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the candidate order with the lowest training RMSE of its
    one-step in-sample predictions; the station is decomposed once."""
    return in_sample_scores(candidate_models(spark, data_dir))


BACKTEST_COLUMNS = ["station", "status", "n_train", "n_test", "mse", "rmse", "mae", "mape", "mean_error",
                    "error_std", "max_over_prediction", "max_under_prediction", "worst_date",
                    "actual_slope", "predicted_slope"]


def backtest_tables(spark: SparkSession, data_dir: str, target: str = "temp_day", test_size: float = 0.2,
                    order: tuple[int, ...] = fc.DEFAULT_ORDER) -> tuple[DataFrame, DataFrame]:
    """(per-station metrics, per-day predictions) of a chronological back-test."""
    ship_package(spark)
    split = ser.split_chronological(dense(spark, data_dir, target), test_size)
    train = split.where(F.col("split") == "train").select("station", "date", "value")
    test = split.where(F.col("split") == "test").select("station", "date", F.col("value").alias("actual"))
    sizes = split.groupBy("station").agg(F.count_if(F.col("split") == "train").cast("int").alias("n_train"),
                                         F.count_if(F.col("split") == "test").cast("int").alias("n_test"))
    cleaned = prep.clean_target(train)
    decomposed = fc.decompose(dec.gap_filled(cleaned))
    table = materialize(fc.fit_models(decomposed, [order]).join(sizes, "station"))
    predicted = fc.forecast(table, "n_test")
    days = materialize(test.join(predicted.select("station", "date", "predicted"), ["station", "date"], "left"))
    metrics = ev.forecast_metrics(days).join(ev.error_extremes(days).drop("error_std"), "station", "left")
    metrics = metrics.join(ev.trend_comparison(days).drop("difference"), "station", "left")
    report = (table.select("station", "status", "n_train", "n_test").join(metrics, "station", "left"))
    ok = F.col("status") == "ok"
    report = report.select("station", F.when(ok, "ok").otherwise("failed").alias("status"), "n_train",
                           "n_test", *[F.when(ok, F.col(c)).alias(c) for c in BACKTEST_COLUMNS[4:]])
    return report.select(*BACKTEST_COLUMNS), days


def backtest(spark: SparkSession, data_dir: str, target: str = "temp_day", test_size: float = 0.2,
             order: tuple[int, ...] = fc.DEFAULT_ORDER) -> DataFrame:
    """Split, clean and fit the train part, forecast the test period and score
    it; writes the per-station metrics and the per-day predictions."""
    report, days = backtest_tables(spark, data_dir, target, test_size, order)
    out = job_dir(spark, "backtest")
    if out is None:
        return report
    write_parquet(days, f"{out}/predictions")
    return write_parquet(report, f"{out}/metrics")


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the analysis report, model table, forecasts and tuning under one
    run identifier, then forecast again from the reloaded model table.

    The models of the default order are those that the tuning compares with the
    other orders, so each station is decomposed, and each order fitted, once.
    Returns the forecasts made from the reloaded models, which equal those
    made before saving.
    """
    from ..sources.sinks import new_run_id, shared_root

    root = shared_root(spark)
    if root is None:
        raise RuntimeError("write_results needs spark.checkpoint.dir (a shared folder)")
    run_id = new_run_id()
    base = f"{root}/stationseries/results/{run_id}"
    ship_package(spark)
    fitted = materialize(candidate_models(spark, data_dir))
    default = fc.IN_SAMPLE_CANDIDATES.index(fc.DEFAULT_ORDER) + 1
    models_table = fitted.where(F.col("candidate") == default).withColumn("candidate", F.lit(1))
    write_parquet(models_table.withColumn("run_id", F.lit(run_id)), f"{base}/models")
    write_parquet(analyze_series(spark, data_dir).withColumn("run_id", F.lit(run_id)),
                  f"{base}/analysis")
    write_parquet(in_sample_scores(fitted).withColumn("run_id", F.lit(run_id)), f"{base}/tuning")
    reloaded = spark.read.parquet(f"{base}/models")
    predicted = fc.forecast(reloaded, 30).withColumn("run_id", F.lit(run_id))
    write_parquet(predicted, f"{base}/forecasts")
    return spark.read.parquet(f"{base}/forecasts")
