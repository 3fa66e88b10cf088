"""Jobs that prepare features and train, tune and evaluate power models.

The *calendar model* is an elastic net regression of power on five standardised features: hour,
weekday, month, year and peak flag (see `loadlens.models.elastic_net`). Saving it as ``model`` assigns
a new id and makes it the active model for the scoring jobs and dashboard using the same ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofyear, isnotnull, lit, when

from loadlens.columns import FEATURES, MEASURES, POWER
from loadlens.concurrency import run_concurrently
from loadlens.models import (
    curves,
    elastic_net,
    feature_sets,
    grouped,
    hourly,
    scoring,
    selection,
    shapes,
    spark_ml,
)
from loadlens.models.linear import save_model, build_term_table
from loadlens.models.robust import fit_huber
from loadlens.models.store import ModelStore
from loadlens.operators.features import (
    CALENDAR_COLUMNS,
    LABEL_COLUMNS,
    with_calendar,
    with_labels,
)
from loadlens.operators.moments import compute_correlations
from loadlens.operators.profiles import compute_profile
from loadlens.operators.readings import READING_KEY, complete, compute_hourly_loads
from loadlens.operators.sampling import Holdout
from loadlens.plans.batch import export_evaluation
from loadlens.plans.inputs import (
    load_unique_readings_by_id,
    load_unique_readings_by_time,
    load_readings_with_duplicates,
)
from loadlens.sources.outputs import OutputPaths
from loadlens.sources.sinks import write_json, write_parquet
from loadlens.sources.tables import read_table

_HOLDOUT_COLUMNS = ("reading_id", POWER, "is_test", "prediction")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date parts, peak flag, season and display labels for every timestamped feed row.

    This exposes the profiles' grouping columns and the models' features for use in other tools.
    Rows keep their ``reading_id`` and are included regardless of their measure values. Duplicates
    are preserved.
    """
    timestamped_df = read_table(spark, data_dir, "meter_feed").filter(
        isnotnull("read_at")
    )
    return with_labels(with_calendar(timestamped_df)).select(
        "reading_id", *CALENDAR_COLUMNS, *LABEL_COLUMNS
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign readings to an 80/20 train/test split that is stable as rows are reordered or added.

    The split is determined by a hash of the meter and timestamp. Models trained on different days
    can therefore be tested on the same readings, and a reading resent under a new id cannot leak
    between the train and test sets. Returns one row per usable reading id.
    """
    split_label = when(Holdout().is_test(), "test").otherwise("train")
    return load_unique_readings_by_id(spark, data_dir).select(
        "reading_id", *READING_KEY, split_label.alias("split")
    )


def standardize_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return power and the five standardised features, and save the scaling parameters for reuse.

    This is the input for models that need features on a common scale. ``z_<feature>`` is the z-score,
    or 0 for a constant feature. Uses all usable rows and fails if there are none. The means and
    sample standard deviations are written to ``scaling``.
    """
    outputs = OutputPaths.of(spark, "standardize_features", out_dir)
    readings = load_readings_with_duplicates(spark, data_dir)
    scaling = elastic_net.fit_scaling(compute_profile(readings, *FEATURES))
    save_model(spark, scaling, outputs.path("scaling"))
    scaled_columns = [f"z_{name}" for name in FEATURES]
    return elastic_net.standardize(readings, scaling).select(
        "reading_id", POWER, *scaled_columns
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the five features and four measures.

    This shows which variables are predictive of power and which are redundant. Returns the Pearson
    coefficient for each of the 36 pairs, computed over rows where all four measures are finite. The
    coefficient is null if either variable is constant.
    """
    readings = complete(load_readings_with_duplicates(spark, data_dir), MEASURES)
    return compute_correlations(readings, FEATURES, MEASURES)


def elastic_net_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the calendar model on all readings, save it, and return its scaling and weights.

    Use this for the final fit once the hyperparameters have been validated. Uses all usable rows and
    fails if there are none. Returns the reloaded ``model``: one row per feature, with its weight in
    kW per standard deviation, and one for the intercept.
    """
    store = ModelStore.of(spark, "elastic_net_fit", data_dir, out_dir)
    aggregates = elastic_net.training_cells(
        load_readings_with_duplicates(spark, data_dir)
    )
    return build_term_table(spark, store.add(elastic_net.fit(aggregates)))


def _split_readings(
    spark: SparkSession, data_dir: str, outputs: OutputPaths
) -> DataFrame:
    """Add ``is_test`` and materialise the readings so fitting and scoring deduplicate only once."""
    is_test = Holdout().is_test().alias("is_test")
    split_df = load_unique_readings_by_time(spark, data_dir).select(
        "reading_id", *FEATURES, POWER, is_test
    )
    return write_parquet(split_df, outputs.path("model_frame"))


def train_and_score_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the calendar model on 80% of the readings, save it, and evaluate it on the rest.

    The holdout set is not used to fit the scaling or the weights, so it estimates the error on new
    readings. The evaluation is written to ``metrics`` and ``predictions`` alongside ``model``.
    Returns all readings, deduplicated by meter and timestamp, with the ``is_test`` flag and the
    reloaded model's prediction.
    """
    store = ModelStore.of(spark, "train_and_score_holdout", data_dir, out_dir)
    readings = _split_readings(spark, data_dir, store.outputs)
    model = store.add(
        elastic_net.fit(elastic_net.training_cells(readings.filter(~col("is_test"))))
    )
    predictions = scoring.scored(readings, model)
    store.record_metrics(
        model.model_id, export_evaluation(predictions.filter("is_test"), store.outputs)
    )
    return predictions.select(*_HOLDOUT_COLUMNS)


def challenge_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain the calendar model and promote it only if it outperforms the active model.

    This makes retraining safe to schedule. Both models are evaluated on the challenger's holdout
    set. A challenger with a lower RMSE is saved as ``model`` under a new id; otherwise the incumbent
    is unchanged. The result, also written to ``model_verdict``, contains the metrics of the
    ``incumbent``, if any, and of the ``challenger``.
    """
    store = ModelStore.of(spark, "challenge_saved_model", data_dir, out_dir)
    readings = _split_readings(spark, data_dir, store.outputs)
    result = selection.evaluate_challenger(
        readings.filter(~col("is_test")), readings.filter("is_test"), store.newest()
    )
    selected_model = (
        store.add(result.model) if result.is_new else store.keep(result.model)
    )
    store.record_metrics(selected_model.model_id, result.metrics)
    return write_json(result.rows, store.outputs.path("model_verdict"))


def spark_ml_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the calendar model in Spark ML format, then reload and evaluate it.

    This is `train_and_score_holdout` for applications that load a ``PipelineModel``. It returns the
    same columns and writes its model, metrics and predictions to the ``spark_ml`` directory.
    """
    outputs = OutputPaths.of(spark, "spark_ml_holdout", out_dir).within("spark_ml")
    readings = _split_readings(spark, data_dir, outputs)
    spark_ml.save(spark_ml.fit(readings.filter(~col("is_test"))), outputs.model)
    model = spark_ml.read_linear_model(spark, outputs.model)
    predictions = scoring.scored(readings, model)
    export_evaluation(predictions.filter("is_test"), outputs)
    return predictions.select(*_HOLDOUT_COLUMNS)


def nonlinear_power_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and evaluate a nonlinear model of daily and seasonal patterns on the same five features.

    A linear hour term cannot capture both morning and evening peaks, but per-hour effects can. The
    split and output columns match `train_and_score_holdout`, so the results are comparable. The
    model, metrics and predictions are written to the ``curves`` directory.
    """
    outputs = OutputPaths.of(spark, "nonlinear_power_model", out_dir).within("curves")
    readings = _split_readings(spark, data_dir, outputs)
    aggregates = elastic_net.training_cells(readings, "is_test")
    model = curves.fit_curves(aggregates.filter(~col("is_test")))
    predictions = curves.predict(readings, model, aggregates)
    run_concurrently(
        spark,
        lambda: spark_ml.save(model, outputs.model),
        lambda: export_evaluation(predictions.filter("is_test"), outputs),
    )
    return predictions.select(*_HOLDOUT_COLUMNS)


def robust_power_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the calendar model with Huber loss to limit the influence of surges and faults.

    The loss is linear rather than quadratic for errors above 1 kW, with no regularisation. Weights
    far from those of `elastic_net_fit` suggest that outliers drive that fit. Uses all usable rows.
    Returns each term with the final mean loss.
    """
    model, loss = fit_huber(load_readings_with_duplicates(spark, data_dir)) or (
        None,
        None,
    )
    mean_loss = lit(loss).cast("double").alias("loss")
    return build_term_table(spark, model).select(
        "term", "weight", mean_loss, "readings"
    )


def tune_elastic_net(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune the regularisation strength and L1 ratio by cross-validation and save the best model.

    Evaluates nine parameter combinations on five folds, grouped by day to avoid leakage between
    correlated adjacent readings. Uses all usable rows. Returns the validation RMSE and MAE of each
    combination; the best is refitted on all rows and saved as ``model``.
    """
    scores, best_model = selection.tune_hyperparameters(
        load_readings_with_duplicates(spark, data_dir)
    )
    if best_model is not None:
        ModelStore.of(spark, "tune_elastic_net", data_dir, out_dir).add(best_model)
    return scores


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a feature ablation and evaluate candidate features on held-out days.

    Every fifth day of the year is held out. Nine models are fitted on the other days: the calendar
    model, five that each drop one feature, and three that add the day of the month, the season or the
    other electrical measures. Only rows with all four measures finite are used, so all models see the
    same data. Returns RMSE, MAE and R² per model, or no rows if the train or test set is empty.
    """
    readings = complete(load_readings_with_duplicates(spark, data_dir), MEASURES)
    is_test = dayofyear("read_at") % 5 == 0
    return feature_sets.score_feature_sets(
        readings.filter(~is_test), readings.filter(is_test)
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest by year, with the mean of prior years as the baseline.

    Unlike a random split, this keeps the test period out of the training data. Uses all usable
    rows. For each year except the first, returns the model's RMSE and MAE, and the
    ``baseline_rmse`` that the model must beat to be useful.
    """
    return selection.backtest(load_readings_with_duplicates(spark, data_dir))


def meter_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a separate calendar model per household and save all models in one table.

    Usage varies more between households than a global model can capture. Each meter with at least
    50 readings, deduplicated by timestamp, gets a row in ``meter_models`` with its own scaling.
    Returns the intercept, the standardised weights and the training RMSE.
    """
    outputs = OutputPaths.of(spark, "meter_models", out_dir)
    models = grouped.fit_households(load_unique_readings_by_time(spark, data_dir))
    weights = [
        col("terms.weight")[i].alias(f"w_{name}") for i, name in enumerate(FEATURES)
    ]
    stored_df = write_parquet(models, outputs.path("meter_models"))
    return stored_df.select("meter_id", "readings", "intercept", *weights, "rmse")


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each household's last 24 hours from its prior daily pattern.

    This backtests a day-ahead forecast on the most recent day of data. Meters need 48 earlier hours
    with readings. Returns each held-out hour with its actual mean power, the forecast, and the
    meter's historical mean as a baseline.
    """
    return hourly.forecast_last_day(
        compute_hourly_loads(load_unique_readings_by_time(spark, data_dir))
    )


def lagged_hourly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress hourly load on its 1-hour and 24-hour lags and evaluate on the latest year.

    This measures what lagged load adds to the calendar features. One least-squares model, which also
    includes the peak flag, is fitted across all households. Returns one row with its coefficients,
    its test RMSE and that of a previous-hour baseline, or no rows if the solution is not unique.
    """
    return hourly.fit_lagged_regression(
        compute_hourly_loads(load_unique_readings_by_time(spark, data_dir))
    )


def load_shape_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group households into four clusters by daily load curve and save the centroids.

    Each curve is normalised by its mean, ``level_kw``, so clusters reflect when households use power,
    not how much. Only meters with readings in all 24 hours of the day and a positive mean are
    included. Returns each meter with its cluster and its squared distance from that cluster's
    centroid in ``cluster_shapes``.
    """
    outputs = OutputPaths.of(spark, "load_shape_clusters", out_dir)
    assignments, centroids = shapes.cluster_shapes(
        shapes.compute_daily_shapes(load_unique_readings_by_time(spark, data_dir))
    )
    write_parquet(centroids, outputs.path("cluster_shapes"))
    return assignments
