"""Stateful streaming aggregations over watermarked one-minute tumbling windows.

A window is finalized when the latest event time is ``lateness_seconds`` past its end. Events that
arrive for it in a later micro-batch are dropped, and state is kept only for open windows.
To count every event regardless of lateness, use ``gamewatch.stores.incremental`` instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamewatch.models import Autoencoder
from gamewatch.operators.features import (
    market_features,
    player_features,
    aggregate_events,
)
from gamewatch.operators.messages import LATENESS_SECONDS
from gamewatch.operators.rates import BAN_THRESHOLD, RATE_COLUMN
from gamewatch.operators.verdicts import add_verdicts
from gamewatch.schema import FEATURES, ITEM_MINUTE, PLAYER_MINUTE, RATE_KEY


def stream_item_stats(
    events: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Compute a feature vector per item and location for each finalized window.

    Streaming queries do not support distinct counts. Pre-aggregating by player gives an exact
    count without collecting all of a busy market's players in one state entry.
    """
    market_key = ["item_id", "location_id"]
    partials = _aggregate_by_minute(
        events, [*market_key, "player_id"], lateness_seconds
    )
    features = market_features(partials, ["window", *market_key])
    return _with_minute_window(features).select(*ITEM_MINUTE, *FEATURES)


def stream_player_stats(
    events: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Compute a feature vector per non-null player for each finalized window."""
    # Events with a null player id must still advance the watermark. Spark would push a filter on
    # the id below the watermark, so filter on an aggregate instead.
    is_known = (F.count("player_id") > 0).alias("is_known")
    totals = _aggregate_by_minute(
        events, ["player_id"], lateness_seconds, is_known
    ).filter("is_known")
    return _with_minute_window(player_features(totals)).select(
        *PLAYER_MINUTE, *FEATURES
    )


def stream_verdicts(
    events: DataFrame, model: Autoencoder, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Compute a verdict per non-null player for each finalized window."""
    return add_verdicts(stream_player_stats(events, lateness_seconds), model)


def stream_violations(
    events: DataFrame,
    threshold: int = BAN_THRESHOLD,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Return action rates above ``threshold``.

    In update mode, each violation is emitted immediately and again whenever its rate increases.
    """
    rates = _with_minute_window(
        _aggregate_by_minute(events, ["player_id", "item_id"], lateness_seconds)
    )
    rate = F.col("transaction_count")
    return rates.filter(rate > threshold).select(*RATE_KEY, rate.alias(RATE_COLUMN))


def _with_minute_window(df: DataFrame) -> DataFrame:
    return df.withColumn("minute_window", F.col("window.start"))


def _aggregate_by_minute(
    events: DataFrame, keys: list[str], lateness_seconds: int, *extra_aggs: Column
) -> DataFrame:
    watermarked = events.withWatermark("event_timestamp", f"{lateness_seconds} seconds")
    return aggregate_events(
        watermarked, [F.window("event_timestamp", "1 minute"), *keys], *extra_aggs
    )
