"""Rate rule jobs that build the ban list, collect evidence and evaluate the rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamewatch.operators import rates
from gamewatch.operators.ranking import descending_order, repartition_and_sort
from gamewatch.operators.rates import BAN_THRESHOLD, HIGH_SKILL_RATE, RATE_COLUMN
from gamewatch.operators.rolling import find_rolling_rate_peaks
from gamewatch.plans.inputs import EVENT_LOG, LATE_DELIVERY, GameData, Source
from gamewatch.plans.workspace import Workspace
from gamewatch.schema import RATE_KEY
from gamewatch.stores.incremental import BanListStore


def ban_list(
    spark: SparkSession, source: Source, *, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """List each (player, item, minute) whose action rate exceeds the threshold, highest first."""
    violations_df = rates.find_rate_violations(
        GameData(spark, source).events(), threshold
    )
    return repartition_and_sort(violations_df, descending_order(RATE_COLUMN, RATE_KEY))


def ban_list_late_upsert(
    spark: SparkSession,
    source: Source,
    *,
    threshold: int = BAN_THRESHOLD,
    deliveries: tuple[str, ...] = (EVENT_LOG, LATE_DELIVERY),
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert violations from event batches into the ban list, including those caused by late data.

    Returns the full ban list with each row's merge status from the last batch.
    """
    data = GameData(spark, source)
    store = BanListStore(
        spark, Workspace(spark, output_dir).path("ban_list"), threshold
    )
    for batch_name in deliveries:
        store.apply(batch_name, data.delivery(batch_name))
    return store.read()


def rate_bands(
    spark: SparkSession,
    source: Source,
    *,
    high_skill: int = HIGH_SKILL_RATE,
    threshold: int = BAN_THRESHOLD,
) -> DataFrame:
    """Classify each action rate as ``normal``, ``high_skill`` (still allowed) or ``ban``."""
    band = rates.classify_rate(F.col(RATE_COLUMN), high_skill, threshold)
    return _load_action_rates(spark, source).withColumn("band", band)


def ban_evidence_events(
    spark: SparkSession,
    source: Source,
    *,
    threshold: int = BAN_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the raw events for each ban list entry as evidence for appeals."""
    evidence_df = rates.get_violation_events(
        GameData(spark, source).events(), threshold
    )
    return Workspace(spark, output_dir).save_table(evidence_df, "ban_evidence")


def banned_player_summary(
    spark: SparkSession, source: Source, *, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Aggregate the ban list to one row per player."""
    return rates.summarize_offenders(_load_action_rates(spark, source), threshold)


def ban_duplicate_audit(
    spark: SparkSession, source: Source, *, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Check whether each violation still exceeds the threshold after deduplicating events."""
    return rates.audit_duplicate_events(GameData(spark, source).events(), threshold)


def rate_threshold_sweep(
    spark: SparkSession, source: Source, *, step: int = 100, steps: int = 50
) -> DataFrame:
    """Count the rates, players and events that each candidate threshold would flag."""
    return rates.sweep_thresholds(_load_action_rates(spark, source), step, steps)


def rolling_rate_evasion(
    spark: SparkSession, source: Source, *, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Find players who exceed the threshold in any rolling 60-second window.

    Also reports whether the fixed-window rate rule misses them.
    """
    return find_rolling_rate_peaks(GameData(spark, source).events(), threshold)


def daily_detection_report(
    spark: SparkSession,
    source: Source,
    *,
    high_skill: int = HIGH_SKILL_RATE,
    threshold: int = BAN_THRESHOLD,
) -> DataFrame:
    """Report rate rule detections and overall activity for each day."""
    return rates.summarize_daily_detections(
        _load_action_rates(spark, source), high_skill, threshold
    )


def _load_action_rates(spark: SparkSession, source: Source) -> DataFrame:
    return rates.compute_action_rates(GameData(spark, source).events())
