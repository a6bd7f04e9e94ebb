"""Jobs that prepare training data, train autoencoders and calibrate their thresholds.

The training history covers every minute more than one day before ``as_of`` (default: now).
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamewatch.errors import EmptyHistoryError
from gamewatch.functions.time import timestamp_literal, utc_midnight, utc_date
from gamewatch.operators import scaling
from gamewatch.operators.features import player_minute_stats
from gamewatch.operators.history import (
    training_cutoff,
    deterministic_sample,
    training_history,
)
from gamewatch.operators.reconstruction import (
    recalibrate,
    add_reconstruction_error,
    build_weight_table,
)
from gamewatch.operators.training import (
    EPOCHS,
    fine_tune,
    fit_autoencoder,
    build_loss_table,
)
from gamewatch.operators.verdicts import add_verdicts
from gamewatch.plans.inputs import NETWORK, GameData, Source
from gamewatch.plans.workspace import Workspace
from gamewatch.schema import FEATURES, ITEM_MINUTE, PLAYER_MINUTE
from gamewatch.sources.literals import create_local_df
from gamewatch.sources.scratch import materialize
from gamewatch.stores.nightly import NightlyRuns

ITEM_AUTOENCODER = "item_autoencoder"

_RUNS_AT_ONCE = 4
_RUN_COLUMNS = (
    "history_rows bigint, threshold double, scored_rows bigint, mean_mse double, "
    "anomaly_rows bigint, folder string"
)


def feature_scaler(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save per-feature means and standard deviations. Empty history yields no rows."""
    scaler = scaling.fit_scaler(
        scaling.build_feature_matrix(_load_history(spark, source, as_of))
    )
    if not scaler.training_rows:
        return scaling.build_scaler_table(spark, scaler).limit(0)
    saved_scaler = Workspace(spark, output_dir).save_model(scaler, "feature_scaler")
    return scaling.build_scaler_table(spark, saved_scaler)


def training_matrix(
    spark: SparkSession, source: Source, *, as_of: datetime | None = None
) -> DataFrame:
    """Build the training matrix by filling missing values with 0, then standardising."""
    matrix_df = materialize(
        scaling.build_feature_matrix(_load_history(spark, source, as_of))
    )
    return scaling.standardize(matrix_df, scaling.fit_scaler(matrix_df)).drop(*FEATURES)


def training_history_sample(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime | None = None,
    size: int = 100_000,
    seed: int = 42,
) -> DataFrame:
    """Draw a deterministic, uniform sample of the training history for quick experiments."""
    return deterministic_sample(
        _load_history(spark, source, as_of), ITEM_MINUTE, size, seed
    )


def autoencoder_training(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime | None = None,
    epochs: int = EPOCHS,
    seed: int = 42,
    name: str = ITEM_AUTOENCODER,
    output_dir: str | None = None,
) -> DataFrame:
    """Train an autoencoder on all item history and save it with its scaler and threshold.

    Returns one row per weight and bias of the saved model, along with its training metrics.
    """
    history_df = _load_history(spark, source, as_of)
    run = fit_autoencoder(history_df, name, ITEM_MINUTE, epochs=epochs, seed=seed)
    model = Workspace(spark, output_dir).save_training_run(run)
    return build_weight_table(spark, model).withColumns(
        {
            "training_rows": F.lit(run.calibration.history_rows).cast("long"),
            "training_mse": F.lit(run.calibration.mean_mse),
            "threshold": F.lit(model.threshold),
        }
    )


def autoencoder_fine_tuning(
    spark: SparkSession,
    source: Source,
    *,
    model: str = NETWORK,
    as_of: datetime | None = None,
    updates: int = EPOCHS,
    output_dir: str | None = None,
) -> DataFrame:
    """Fine-tune a saved autoencoder on the full training history and publish a new version.

    Returns the loss before and after each update, or no rows if the history is empty.
    """
    base_model = GameData(spark, source).network(model)
    try:
        run = fine_tune(
            _load_history(spark, source, as_of),
            base_model,
            f"{base_model.name}_tuned",
            updates,
        )
    except EmptyHistoryError:
        return build_loss_table(spark, {})
    workspace = Workspace(spark, output_dir)
    workspace.registry.publish(workspace.save_training_run(run))
    return build_loss_table(spark, run.losses)


def error_threshold(
    spark: SparkSession,
    source: Source,
    *,
    model: str = NETWORK,
    as_of: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Recalibrate an autoencoder's scaler and threshold on history and save the updated model."""
    autoencoder = GameData(spark, source).network(model)
    calibrated_model, error_stats = recalibrate(
        _load_history(spark, source, as_of), autoencoder
    )
    if error_stats.history_rows:
        Workspace(spark, output_dir).save_model(calibrated_model, calibrated_model.name)
    schema = "history_rows bigint, mean_mse double, max_mse double, threshold double"
    return create_local_df(spark, [error_stats], schema)


def holdout_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    model: str = NETWORK,
    as_of: datetime | None = None,
) -> DataFrame:
    """Flag holdout item-minutes whose MSE exceeds a threshold calibrated only on history."""
    data = GameData(spark, source)
    as_of = as_of or datetime.now(UTC)
    calibrated_model, error_stats = recalibrate(
        _load_history(spark, source, as_of), data.network(model)
    )
    holdout_df = data.item_minutes(start=training_cutoff(as_of))
    scored_df = add_reconstruction_error(holdout_df, calibrated_model).select(
        *ITEM_MINUTE,
        "mse",
        F.lit(calibrated_model.threshold).alias("threshold"),
        (F.col("mse") > calibrated_model.threshold).alias("is_anomaly"),
    )
    return scored_df if error_stats.history_rows else scored_df.limit(0)


def recalibration_run(
    spark: SparkSession,
    source: Source,
    *,
    model: str = NETWORK,
    as_of: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run or rerun one nightly job: calibrate on history and save the last day's anomalies."""
    data = GameData(spark, source)
    as_of = as_of or datetime.now(UTC)
    nightly_runs = NightlyRuns(spark, Workspace(spark, output_dir).path("nightly"))
    features_df = materialize(
        data.item_minutes(end=training_cutoff(as_of, timedelta(0)))
    )
    run_summary = nightly_runs.run(features_df, data.network(model), as_of)
    return create_local_df(spark, [run_summary] if run_summary else [], _RUN_COLUMNS)


def nightly_recalibration(
    spark: SparkSession,
    source: Source,
    *,
    model: str = NETWORK,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the end-of-day recalibration for each day in the log without a completed run."""
    data = GameData(spark, source)
    autoencoder = data.network(model)
    nightly_runs = NightlyRuns(spark, Workspace(spark, output_dir).path("nightly"))
    features_df = materialize(data.item_minutes().dropna(subset="minute_window"))
    days = sorted(
        day
        for (day,) in features_df.select(utc_date("minute_window")).distinct().collect()
    )

    def backfill_day(day: date) -> tuple:
        as_of = utc_midnight(day) + timedelta(days=1)
        return day, *(
            nightly_runs.finished(as_of)
            or nightly_runs.run(features_df, autoencoder, as_of)
        )

    # Skip the first day, which has no history. Runs are independent and a single run often leaves
    # the cluster idle, so execute them concurrently.
    with ThreadPoolExecutor(_RUNS_AT_ONCE) as pool:
        rows = list(pool.map(backfill_day, days[1:]))
    return create_local_df(spark, rows, f"run_day date, {_RUN_COLUMNS}").drop("folder")


def player_autoencoder_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime | None = None,
    epochs: int = EPOCHS,
    seed: int = 42,
    output_dir: str | None = None,
) -> DataFrame:
    """Train an autoencoder on historical player-minutes and use it to score every player-minute.

    This way, training and scoring use the same row granularity, scaler and threshold.
    """
    events_df = GameData(spark, source).events().filter(F.isnotnull("event_timestamp"))
    as_of = as_of or datetime.now(UTC)
    is_history = F.col("minute_window") < timestamp_literal(training_cutoff(as_of))
    features_df = materialize(player_minute_stats(events_df)).withColumn(
        "is_history", is_history
    )
    history_df = training_history(features_df, as_of)
    run = fit_autoencoder(
        history_df, "player_autoencoder", PLAYER_MINUTE, epochs=epochs, seed=seed
    )
    scored_df = add_verdicts(
        features_df, Workspace(spark, output_dir).save_training_run(run)
    )
    return scored_df.select(*PLAYER_MINUTE, "is_history", "mse", "threshold", "verdict")


def _load_history(spark: SparkSession, source: Source, as_of: datetime) -> DataFrame:
    return GameData(spark, source).item_history(as_of)
