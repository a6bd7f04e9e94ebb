"""Imputation and standardisation of features, which differ in scale by many orders of magnitude."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamewatch.functions.numeric import population_std, stable_mean
from gamewatch.functions.sql_text import sql_double, sql_name
from gamewatch.functions.structs import explode_rows
from gamewatch.functions.time import utc_date
from gamewatch.models import SERVING_SCALER, Scaler
from gamewatch.schema import FEATURES
from gamewatch.sources.literals import create_local_df


def build_feature_matrix(
    df: DataFrame, features: Sequence[str] = FEATURES, fill_value: float = 0.0
) -> DataFrame:
    """Cast the feature columns to double and replace null and NaN with ``fill_value``."""
    cast_df = df.withColumns(
        {feature: F.col(feature).cast("double") for feature in features}
    )
    return cast_df.fillna(fill_value, list(features))


def impute_features(scaler: Scaler) -> list[Column]:
    """Return the unscaled feature columns with missing values mean-imputed, as in clustering."""
    return [
        F.expr(f"coalesce(nanvl(double({sql_name(feature)}), {mean}), {mean})")
        for feature, mean in zip(scaler.features, map(sql_double, scaler.means))
    ]


def fit_scaler(df: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
    """Compute each feature's mean and population standard deviation in one pass.

    Null and NaN are skipped. A constant feature gets a standard deviation of 1, and a feature
    with no values also gets a mean of 0, so that both standardise to 0.
    """
    values = df.select(
        *[F.nanvl(F.col(f).cast("double"), F.lit(None)).alias(f) for f in features]
    )
    row_count, means, stds = values.agg(
        F.count("*"),
        F.array(*[F.coalesce(stable_mean(f), F.lit(0.0)) for f in features]),
        F.array(
            *[
                F.coalesce(population_std(f, if_constant=1.0), F.lit(1.0))
                for f in features
            ]
        ),
    ).first()
    return Scaler(tuple(features), tuple(means), tuple(stds), training_rows=row_count)


def standardize(
    df: DataFrame, scaler: Scaler = SERVING_SCALER, prefix: str = "z_"
) -> DataFrame:
    """Add ``z_<feature>`` for each feature of ``scaler``, imputing missing values with the mean."""
    z_score_exprs = [
        f"coalesce(nanvl(({sql_name(feature)} - {sql_double(mean)}) / {sql_double(scale)}, 0D), 0D)"
        f" AS {sql_name(prefix + feature)}"
        for feature, mean, scale in zip(scaler.features, scaler.means, scaler.scales)
    ]
    return df.selectExpr("*", *z_score_exprs)


def build_scaler_table(spark: SparkSession, scaler: Scaler) -> DataFrame:
    """Return one row per feature of ``scaler``, with its 1-based position in the vector."""
    stats = enumerate(zip(scaler.features, scaler.means, scaler.stds), start=1)
    rows = [
        (f, ordinal, mean, std, scaler.training_rows)
        for ordinal, (f, mean, std) in stats
    ]
    schema = (
        "feature string, ordinal int, mean double, std double, training_rows bigint"
    )
    return create_local_df(spark, rows, schema)


def compute_scaler_drift(
    vectors: DataFrame, scaler: Scaler = SERVING_SCALER
) -> DataFrame:
    """Measure drift from the statistics in ``scaler``, per UTC day and feature.

    Without drift, ``mean_shift`` is near 0 and ``std_ratio`` is near 1.
    """
    daily_stats = (
        build_feature_matrix(vectors.dropna(subset="minute_window"), scaler.features)
        .groupBy(utc_date("minute_window").alias("event_day"))
        .agg(
            F.count("*").alias("row_count"),
            *[
                stable_mean(feature).alias(f"{feature}_mean")
                for feature in scaler.features
            ],
            *[
                population_std(feature).alias(f"{feature}_std")
                for feature in scaler.features
            ],
        )
    )
    feature_drift = explode_rows(
        {
            "feature": F.lit(feature),
            "mean": F.col(f"{feature}_mean"),
            "std": F.col(f"{feature}_std"),
            "mean_shift": (F.col(f"{feature}_mean") - mean) / std,
            "std_ratio": F.col(f"{feature}_std") / std,
        }
        for feature, mean, std in zip(scaler.features, scaler.means, scaler.stds)
    )
    return daily_stats.select("event_day", "row_count", feature_drift)
