"""Detection jobs for known exploit patterns."""

from pyspark.sql import DataFrame, SparkSession

from gamewatch.operators import exploits
from gamewatch.operators.exploits import (
    CREATING_ACTIONS,
    DESTROYING_ACTIONS,
    DUMP_PRICE,
    MAX_BOT_DISPERSION,
    MIN_RUN_MINUTES,
    NORMAL_RATE,
    SPIKE_FACTOR,
)
from gamewatch.plans.inputs import GameData, Source


def bot_farm_runs(
    spark: SparkSession,
    source: Source,
    *,
    normal_rate: float = NORMAL_RATE,
    min_minutes: int = MIN_RUN_MINUTES,
) -> DataFrame:
    """Detect bot farms: consecutive high-rate minutes by a single player per item and location."""
    return exploits.detect_solo_runs(
        GameData(spark, source).events(), normal_rate, min_minutes
    )


def steady_cadence_players(
    spark: SparkSession,
    source: Source,
    *,
    normal_rate: float = NORMAL_RATE,
    min_minutes: int = MIN_RUN_MINUTES,
    max_dispersion: float = MAX_BOT_DISPERSION,
) -> DataFrame:
    """Detect bots that stay under the rate limit but have unusually regular event timing."""
    events_df = GameData(spark, source).events()
    return exploits.detect_low_dispersion_players(
        events_df, normal_rate, min_minutes, max_dispersion
    )


def volume_spikes(
    spark: SparkSession, source: Source, *, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Detect per-minute volume spikes that suggest item duplication, with each one's top player."""
    return exploits.detect_quantity_spikes(GameData(spark, source).events(), factor)


def duplication_damage(
    spark: SparkSession, source: Source, *, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Estimate the value of each player's suspected item duplication to prioritise confiscation."""
    return exploits.estimate_spike_impact(GameData(spark, source).events(), factor)


def item_supply_balance(
    spark: SparkSession,
    source: Source,
    *,
    creating: tuple[str, ...] = CREATING_ACTIONS,
    destroying: tuple[str, ...] = DESTROYING_ACTIONS,
) -> DataFrame:
    """Compute daily supply per item, which exposes duplication spread across many accounts."""
    return exploits.compute_daily_supply(
        GameData(spark, source).events(), creating, destroying
    )


def price_dumps(
    spark: SparkSession, source: Source, *, dump_price: float = DUMP_PRICE
) -> DataFrame:
    """Detect transfers of valuable items at near-zero prices, a sign of real-money trading."""
    return exploits.detect_underpriced_transfers(
        GameData(spark, source).events(), dump_price
    )


def market_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Measure concentration per item and location to find markets dominated by one player."""
    return exploits.compute_market_shares(GameData(spark, source).events())
