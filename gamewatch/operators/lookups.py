"""Player verdict lookups for game masters.

User-entered IDs are only ever compared as values. Each player or player-minute is scored once,
however often it is requested, and most other players' events are dropped before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamewatch.functions.time import utc_floor
from gamewatch.models import Autoencoder
from gamewatch.operators.features import player_minute_stats
from gamewatch.operators.joins import join_lookup, bloom_prefilter
from gamewatch.operators.verdicts import investigate_players, add_verdicts
from gamewatch.schema import FEATURES
from gamewatch.sources.scratch import materialize

NOT_FOUND = "NOT_FOUND"


def get_peak_minute_verdicts(
    lookups: DataFrame, events: DataFrame, model: Autoencoder
) -> DataFrame:
    """Return each lookup with its player's all-time peak-minute verdict, or ``NOT_FOUND``."""
    join_keys = ["player_id"]
    verdicts = investigate_players(bloom_prefilter(events, lookups, join_keys), model)
    return _join_verdicts_to_lookups(lookups, verdicts, join_keys)


def get_as_of_verdicts(
    lookups: DataFrame, events: DataFrame, model: Autoencoder
) -> DataFrame:
    """Return each lookup with the verdict for its player's last completed minute at request time.

    Events after ``requested_at`` are not used, so the result is point-in-time correct. A player
    with no earlier activity is ``NOT_FOUND``.
    """
    join_keys = ["player_id", "asked_in"]
    lookups = lookups.withColumn("asked_in", utc_floor("requested_at"))
    candidate_events = bloom_prefilter(
        events.dropna(subset="event_timestamp"), lookups, ["player_id"]
    )
    player_minutes = player_minute_stats(candidate_events).select(
        "player_id", F.struct("minute_window", *FEATURES).alias("vector")
    )

    # As-of join: union both sides into one timeline per player, with at most two rows per clock
    # minute. A lookup sorts before the same minute's features, which were still incomplete.
    timeline = (
        lookups.select(*join_keys)
        .distinct()
        .unionByName(player_minutes, allowMissingColumns=True)
    )
    player_window = Window.partitionBy("player_id").orderBy(
        F.coalesce("asked_in", "vector.minute_window"), F.isnull("asked_in")
    )
    latest_features = (
        timeline.withColumn(
            "vector", F.last("vector", ignorenulls=True).over(player_window)
        )
        .filter(F.isnotnull("asked_in") & F.isnotnull("vector"))
        .select(*join_keys, "vector.*")
    )
    return _join_verdicts_to_lookups(
        lookups, add_verdicts(latest_features, model), join_keys
    ).drop("asked_in")


def _join_verdicts_to_lookups(
    lookups: DataFrame, verdicts: DataFrame, join_keys: list[str]
) -> DataFrame:
    joined = join_lookup(lookups, materialize(verdicts), join_keys, "left")
    return joined.fillna({"verdict": NOT_FOUND})
