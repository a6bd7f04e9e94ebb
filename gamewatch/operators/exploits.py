"""Rule-based detection of known exploits: bot farms, item duplication, dumping, market cornering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamewatch.functions.time import seconds_between, utc_date
from gamewatch.models import SERVING_SCALER
from gamewatch.operators.features import (
    item_player_aggregates,
    market_features,
    aggregate_events,
    with_minute_window,
)
from gamewatch.operators.joins import join_lookup, bloom_prefilter
from gamewatch.operators.quantiles import compute_grouped_quantiles
from gamewatch.operators.ranking import max_by_struct
from gamewatch.schema import ITEM_MINUTE, PLAYER_MINUTE
from gamewatch.sources.scratch import materialize

NORMAL_RATE = SERVING_SCALER.mean_of("transaction_count")
MIN_RUN_MINUTES = 3
SPIKE_FACTOR = 100.0
DUMP_PRICE = 1.0

# Random timing has a dispersion index of 1. Over three minutes, the probability of falling below
# this threshold by chance is less than 0.1%.
MAX_BOT_DISPERSION = 0.3
_SLOT_SECONDS = 5

# A full minute has nine degrees of freedom; a run starting mid-minute has at least this many.
_DEGREES_OF_FREEDOM_PER_MINUTE = 7

# Event types that add units to, or remove units from, the in-game supply.
CREATING_ACTIONS = ("mine", "loot", "craft")
DESTROYING_ACTIONS = ("destroy",)

_MARKET_KEYS = ("item_id", "location_id")


def detect_solo_runs(
    events: DataFrame,
    normal_rate: float = NORMAL_RATE,
    min_minutes: int = MIN_RUN_MINUTES,
) -> DataFrame:
    """Find runs of consecutive minutes in which a market's only player exceeds ``normal_rate``.

    Events with a null ``player_id`` count towards a minute's events but not its distinct players.
    """
    solo_player_id = F.max("player_id").alias("player_id")
    solo_minutes_df = market_features(
        item_player_aggregates(
            events.dropna(subset=[*_MARKET_KEYS, "event_timestamp"])
        ),
        ITEM_MINUTE,
        solo_player_id,
    ).filter(
        (F.col("unique_players") == 1) & (F.col("transaction_count") > normal_rate)
    )

    # Gaps and islands: each window partition has at most one row per minute. Within a run, the
    # minute and the row number increase together, so their difference identifies the run.
    window = Window.partitionBy(*_MARKET_KEYS, "player_id").orderBy("minute_window")
    run_id = (
        F.unix_seconds("minute_window") - F.row_number().over(window).cast("long") * 60
    )
    return (
        solo_minutes_df.withColumn("run", run_id)
        .groupBy(*_MARKET_KEYS, "player_id", "run")
        .agg(
            F.min("minute_window").alias("first_minute"),
            F.max("minute_window").alias("last_minute"),
            F.count("*").alias("run_minutes"),
            F.sum("transaction_count").alias("event_count"),
            F.sum("total_quantity").alias("total_quantity"),
            F.max("transaction_count").alias("peak_apm"),
        )
        .filter(F.col("run_minutes") >= min_minutes)
        .select(
            *_MARKET_KEYS,
            "first_minute",
            "last_minute",
            "player_id",
            "run_minutes",
            "event_count",
            "total_quantity",
            "peak_apm",
        )
    )


def detect_low_dispersion_players(
    events: DataFrame,
    normal_rate: float = NORMAL_RATE,
    min_minutes: int = MIN_RUN_MINUTES,
    max_dispersion: float = MAX_BOT_DISPERSION,
) -> DataFrame:
    """Find players whose timing in minutes above ``normal_rate`` is too regular to be human.

    Each such minute is bucketed into five-second slots. Only slots strictly between the first and
    last active slot are used, so a run's start and end times do not matter. ``dispersion`` is the
    variance-to-mean ratio of the slot counts, pooled across minutes: near 0 for a timer, 1 for
    random clicks and higher for bursts. Unlike inter-arrival times, it requires no sort.
    """
    slots = range(60 // _SLOT_SECONDS)
    action_count = F.col("actions")
    inner_counts = F.col("inner")
    slot = F.floor(
        seconds_between("minute_window", "event_timestamp") / _SLOT_SECONDS
    ).cast("int")
    slot_counts = F.array(*[F.count_if(F.col("slot") == index) for index in slots])
    num_inner_slots = F.greatest(F.max("slot") - F.min("slot") - 1, F.lit(0))
    busy_minutes_df = (
        with_minute_window(events.dropna(subset=["player_id", "event_timestamp"]))
        .withColumn("slot", slot)
        .groupBy(*PLAYER_MINUTE)
        .agg(
            F.count("*").alias("actions"),
            F.slice(slot_counts, F.min("slot") + 2, num_inner_slots).alias("inner"),
        )
        .filter(action_count > normal_rate)
    )
    total = F.aggregate(inner_counts, F.lit(0.0), lambda acc, count: acc + count)
    sum_squares = F.aggregate(
        inner_counts, F.lit(0.0), lambda acc, count: acc + count**2
    )
    chi_square = F.sum(F.try_divide(F.size(inner_counts) * sum_squares, total) - total)
    degrees_of_freedom = F.sum(F.when(total > 0, F.size(inner_counts) - 1))
    has_enough_data = degrees_of_freedom >= _DEGREES_OF_FREEDOM_PER_MINUTE * max(
        min_minutes, 1
    )
    return (
        busy_minutes_df.groupBy("player_id")
        .agg(
            F.count("*").alias("busy_minutes"),
            F.sum(action_count).alias("event_count"),
            F.max(action_count).alias("peak_apm"),
            F.when(has_enough_data, chi_square / degrees_of_freedom).alias(
                "dispersion"
            ),
        )
        .filter(
            (F.col("busy_minutes") >= min_minutes)
            & (F.col("dispersion") < max_dispersion)
        )
    )


def detect_quantity_spikes(
    events: DataFrame, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Find item-minutes above ``factor`` times the item's median volume, with the top contributor.

    The median is the baseline because the spikes themselves would inflate a mean. Players are
    looked up only for the spikes, which keeps player IDs out of the large shuffle.
    """
    valid_df = with_minute_window(
        events.dropna(subset=["item_id", "event_timestamp", "quantity"])
    )
    volumes_df = materialize(
        aggregate_events(valid_df, ITEM_MINUTE).select(
            *ITEM_MINUTE, "transaction_count", "total_quantity"
        )
    )
    volume = F.col("total_quantity")
    median = F.col("median_quantity")
    medians_df = compute_grouped_quantiles(
        volumes_df, ["item_id"], "total_quantity", {"median_quantity": 0.5}
    )
    baseline_df = materialize(medians_df.filter(median > 0))
    joined_df = join_lookup(volumes_df, baseline_df, ["item_id"])
    spikes_df = materialize(joined_df.filter(volume > factor * median))

    group_keys = [*ITEM_MINUTE, "total_quantity", "median_quantity"]
    top_player = max_by_struct(
        "moved", "player_id", ["player_id", "moved"], F.isnotnull("player_id")
    )
    return (
        join_lookup(valid_df, spikes_df, ITEM_MINUTE)
        .groupBy(*group_keys, "player_id")
        .agg(F.sum("quantity").alias("moved"))
        .groupBy(*group_keys)
        .agg(
            (volume / median).alias("volume_ratio"),
            top_player["player_id"].alias("top_player_id"),
            top_player["moved"].alias("top_player_quantity"),
        )
    )


def estimate_spike_impact(events: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Estimate the excess quantity and value of spikes, grouped by top player and item.

    A spike's excess is its volume above the item's median, capped at the top player's quantity.
    It is valued at the median price; the value is null if the item has no recorded price.
    """
    excess = F.least(
        F.col("total_quantity") - F.col("median_quantity"), "top_player_quantity"
    )
    excess_df = materialize(
        detect_quantity_spikes(events, factor)
        .filter(F.col("top_player_quantity") > 0)
        .groupBy(F.col("top_player_id").alias("player_id"), "item_id")
        .agg(
            F.count("*").alias("spike_count"),
            F.min("minute_window").alias("first_minute"),
            F.max("minute_window").alias("last_minute"),
            F.sum(excess).alias("excess_quantity"),
        )
    )
    prices_df = materialize(
        _median_prices(bloom_prefilter(events, excess_df, ["item_id"]))
    )
    joined_df = join_lookup(
        excess_df, prices_df.drop("value_count"), ["item_id"], "left"
    )
    return joined_df.withColumn(
        "excess_value", F.col("excess_quantity") * F.col("median_price")
    )


def compute_daily_supply(
    events: DataFrame,
    creating_actions: Sequence[str] = CREATING_ACTIONS,
    destroying_actions: Sequence[str] = DESTROYING_ACTIONS,
) -> DataFrame:
    """Compute units created, units destroyed and running supply per item and active UTC day.

    ``supply`` is cumulative from the start of the log. ``supply_growth`` is the day's net change
    divided by the previous supply, or null if the previous supply is not positive.
    """

    def sum_quantity(event_types: Sequence[str]) -> Column:
        quantity = F.when(F.col("event_type").isin(*event_types), F.col("quantity"))
        return F.coalesce(F.sum(quantity), F.lit(0))

    daily_df = (
        events.dropna(subset=["item_id", "event_timestamp", "quantity"])
        .filter(F.col("event_type").isin(*creating_actions, *destroying_actions))
        .groupBy("item_id", utc_date("event_timestamp").alias("event_day"))
        .agg(
            sum_quantity(creating_actions).alias("created"),
            sum_quantity(destroying_actions).alias("destroyed"),
        )
    )
    net_change = F.col("created") - F.col("destroyed")
    supply = F.sum(net_change).over(Window.partitionBy("item_id").orderBy("event_day"))
    previous_supply = F.col("supply") - net_change
    growth = F.when(previous_supply > 0, net_change / previous_supply)
    return daily_df.withColumn("supply", supply).withColumn("supply_growth", growth)


def detect_underpriced_transfers(
    events: DataFrame, dump_price: float = DUMP_PRICE
) -> DataFrame:
    """Aggregate transfers priced at or below ``dump_price`` per player and item.

    Only items with a higher median price count. ``value_given`` is the total discount from it.
    """
    price = F.col("price_per_item")
    quantity = F.coalesce("quantity", F.lit(0))
    valuable_items_df = materialize(
        _median_prices(events).filter(F.col("median_price") > dump_price)
    )

    # Split the discount at the dump price so events can be aggregated before joining the medians.
    dumps_df = (
        events.filter(
            (price <= dump_price) & F.isnotnull("player_id") & F.isnotnull("item_id")
        )
        .groupBy("player_id", "item_id")
        .agg(
            F.count("*").alias("dump_events"),
            F.sum(quantity).alias("dumped_quantity"),
            F.sum(quantity * (dump_price - price)).alias("below_dump_price"),
        )
    )
    above_dump_price = F.col("dumped_quantity") * (F.col("median_price") - dump_price)
    return join_lookup(dumps_df, valuable_items_df, ["item_id"]).select(
        "player_id",
        "item_id",
        "dump_events",
        "dumped_quantity",
        "median_price",
        (above_dump_price + F.col("below_dump_price")).alias("value_given"),
    )


def compute_market_shares(events: DataFrame) -> DataFrame:
    """Compute single-player minutes and the top player's event share per item and location."""
    aggregates_df = item_player_aggregates(
        events.dropna(subset=[*_MARKET_KEYS, "player_id"])
    )
    # Grouping sets compute both breakdowns in one scan: each row has either a player or a minute.
    breakdowns_df = aggregates_df.groupingSets(
        [[*_MARKET_KEYS, "player_id"], ITEM_MINUTE], *ITEM_MINUTE, "player_id"
    ).agg(F.sum("transaction_count").alias("events"), F.count("*").alias("tallies"))

    is_player = F.isnotnull("player_id")
    is_minute = F.isnotnull("minute_window")
    event_count = F.sum(F.when(is_player, F.col("events")))
    top_player = max_by_struct(
        "events", "player_id", ["player_id", "events"], where=is_player
    )
    return breakdowns_df.groupBy(*_MARKET_KEYS).agg(
        event_count.alias("event_count"),
        F.count_if(is_player).alias("unique_players"),
        F.count_if(is_minute).alias("active_minutes"),
        F.count_if(is_minute & (F.col("tallies") == 1)).alias("solo_minutes"),
        top_player["player_id"].alias("top_player_id"),
        (top_player["events"] / event_count).alias("top_player_share"),
    )


def _median_prices(events: DataFrame) -> DataFrame:
    valid_df = events.filter(F.isnotnull("item_id"))
    return compute_grouped_quantiles(
        valid_df, ["item_id"], "price_per_item", {"median_price": 0.5}
    )
