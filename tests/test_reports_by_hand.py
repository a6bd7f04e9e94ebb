"""Report tests with hand-computed results, covering ties, null keys and empty groups.

The cluster model uses only the unscaled ``transaction_count``, with centroids at 1, 5 and 1000.
Both autoencoders ignore their input: v1 outputs 0 for the standardised count and v2 outputs 4.
"""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gamewatch.plans import behavior_clusters, network_scoring, rate_rule
from gamewatch.schema import FEATURES
from tests import odd_data
from tests.helpers import (
    DAY,
    assert_same_rows,
    timestamp_at,
    make_event_burst,
    event,
    to_tuples,
)

NORMAL, BOTS, CROWDS = 3, 7, 9
MONDAY = timestamp_at(0).date()
TUESDAY = timestamp_at(DAY).date()
TYPICAL_FIELDS = {"quantity": 50_000, "price": 100_000.0}
NULL_FIELDS = {
    "item": None,
    "place": None,
    "kind": None,
    "quantity": None,
    "price": None,
}

# Item-minutes with 1, 1 and 3 events are NORMAL (3 is a distance tie); 4 and 7 are BOTS.
# The radii are sqrt(4 / 3) and sqrt(5 / 2), so 3 has the largest normalised distance, sqrt(3).
EVENTS = [
    event(0, "ann", **TYPICAL_FIELDS),
    event(DAY, "ann", **TYPICAL_FIELDS),
    *make_event_burst(2, 60, player="Ann", **NULL_FIELDS),
    event(60, None, **NULL_FIELDS),
    *make_event_burst(
        4, 120, player="bot", kind="mine", quantity=50_000, price=100_000.0
    ),
    *[event(None, "ghost", kind="mine ", quantity=None, price=None)] * 7,
]

# Feature vectors of the five player-minutes, standardised with the preset serving scaler.
Z_SCORES = {
    "ann": (-2.68, 0, 0, 0),
    "Ann": (-2.58, -2.5, 0, -2),
    "bot": (-2.38, 7.5, 0, 0),
    "ghost": (-2.08, -2.5, 0, -2),
}


def error(player: str, reconstructed_count: float) -> float:
    count, *other_features = Z_SCORES[player]
    return ((count - reconstructed_count) ** 2 + sum(z**2 for z in other_features)) / 4


def assert_close(actual, expected: list[tuple]) -> None:
    """Compare rows, allowing for the epsilon the serving scaler adds to each standard deviation."""
    for actual_row, expected_row in zip(
        sorted(to_tuples(actual)), sorted(expected), strict=True
    ):
        assert actual_row == pytest.approx(expected_row)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, small_dir) -> str:
    requests = [(1, timestamp_at(0), 37.8, None, 1.0, math.nan)] * 2
    folder = tmp_path_factory.mktemp("by_hand")
    odd_data.write_tables(
        folder, small_dir, game_events=EVENTS, score_requests=requests
    )

    def overwrite_table(name: str, rows: list[dict]) -> None:
        schema = pq.read_schema(Path(small_dir, f"{name}.parquet"))
        records = [{column: row[column] for column in schema.names} for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )

    centroids = {NORMAL: (1, 0, 1, 0), BOTS: (5, 0, 1.5, 0), CROWDS: (1000, 0, 50, 0)}
    coordinates = [
        {"model_name": "item_behavior", "feature": feature, "mean": 0.0, "std": std}
        | {"centroid_id": centroid_id, "numerical_value": value}
        for centroid_id, centroid in centroids.items()
        for feature, value, std in zip(FEATURES, centroid, (1.0, 1e30, 1e30, 1e30))
    ]
    overwrite_table("model_scalers", coordinates[:4])
    overwrite_table("model_centroids", coordinates)
    layers = pq.read_table(folder / "model_layers.parquet").to_pylist()
    for layer in layers:
        if layer["layer"] == 6:
            count_bias = 4.0 * (layer["model_name"] == "autoencoder_v2")
            layer.update(weights=[[0.0] * 4] * 8, bias=[count_bias, 0.0, 0.0, 0.0])
    overwrite_table("model_layers", layers)
    return str(folder)


def test_anomaly_is_attributed_to_its_only_non_null_player(spark, data_dir):
    result = behavior_clusters.anomaly_player_attribution(spark, data_dir)
    assert_same_rows(result, [("Ann", 1, 1, 2, math.sqrt(3))])


def test_bot_cluster_has_highest_rate_among_low_player_count_clusters(spark, data_dir):
    result = behavior_clusters.bot_cluster_players(spark, data_dir)
    assert_same_rows(result, [("bot", 1, 4, 200_000), ("ghost", 1, 7, 0)])


def test_null_and_padded_event_types_are_grouped_separately(spark, data_dir):
    assert_same_rows(
        behavior_clusters.cluster_event_type_mix(spark, data_dir),
        [
            (NORMAL, "buy", 2, 100_000, 2 / 5),
            (NORMAL, None, 3, None, 3 / 5),
            (BOTS, "mine", 4, 200_000, 4 / 11),
            (BOTS, "mine ", 7, None, 7 / 11),
        ],
    )


def test_drift_includes_empty_clusters_and_excludes_null_minutes(spark, data_dir):
    assert_same_rows(
        behavior_clusters.daily_cluster_drift(spark, data_dir),
        [
            (MONDAY, NORMAL, 2, 2 / 3, 3 / 4, 2.0),
            (MONDAY, BOTS, 1, 1 / 3, 1 / 4, 1.0),
            (MONDAY, CROWDS, 0, 0.0, 0.0, None),
            (TUESDAY, NORMAL, 1, 1.0, 3 / 4, 0.0),
            (TUESDAY, BOTS, 0, 0.0, 1 / 4, None),
            (TUESDAY, CROWDS, 0, 0.0, 0.0, None),
        ],
    )


def test_baseline_fills_nulls_with_zero_and_uses_unit_std_for_constants(
    spark, data_dir
):
    assert_same_rows(
        behavior_clusters.normal_cluster_baseline(spark, data_dir),
        [
            ("transaction_count", NORMAL, 3, 5 / 3, 2 * math.sqrt(2) / 3),
            ("total_quantity", NORMAL, 3, 100_000 / 3, 50_000 * math.sqrt(2) / 3),
            ("unique_players", NORMAL, 3, 1.0, 1.0),
            ("avg_price", NORMAL, 3, 200_000 / 3, 100_000 * math.sqrt(2) / 3),
        ],
    )


def test_banned_player_summary_handles_null_item_or_minute(spark, data_dir):
    assert_same_rows(
        rate_rule.banned_player_summary(spark, data_dir, threshold=1),
        [
            ("Ann", 1, 0, timestamp_at(60), timestamp_at(60), 2, 2, 2, 1.0),
            ("bot", 1, 1, timestamp_at(120), timestamp_at(120), 4, 4, 4, 1.0),
            ("ghost", 1, 1, None, None, 7, 7, 7, 1.0),
        ],
    )


def test_risk_board_includes_all_players_and_allows_rate_at_threshold(spark, data_dir):
    assert_same_rows(
        network_scoring.player_risk_board(spark, data_dir, threshold=4),
        [
            ("ann", 2, False, False, False, 0),
            ("Ann", 2, False, False, False, 0),
            ("bot", 4, False, True, True, 2),
            ("ghost", 7, True, True, False, 2),
        ],
    )


def test_scaler_drift_preserves_zero_std(spark, data_dir):
    count_std = math.sqrt(14) / 3
    volume_std = 50_000 * math.sqrt(26) / 3
    price_std = 100_000 * math.sqrt(2) / 3
    assert_same_rows(
        network_scoring.serving_scaler_drift(spark, data_dir),
        [
            (
                MONDAY,
                FEATURES[0],
                3,
                7 / 3,
                count_std,
                (7 / 3 - 27.8) / 10,
                count_std / 10,
            ),
            (
                MONDAY,
                FEATURES[1],
                3,
                250_000 / 3,
                volume_std,
                5 / 3,
                volume_std / 20_000,
            ),
            (MONDAY, FEATURES[2], 3, 1.0, 0.0, 0.0, 0.0),
            (
                MONDAY,
                FEATURES[3],
                3,
                200_000 / 3,
                price_std,
                -2 / 3,
                price_std / 50_000,
            ),
            (TUESDAY, FEATURES[0], 1, 1.0, 0.0, -2.68, 0.0),
            (TUESDAY, FEATURES[1], 1, 50_000.0, 0.0, 0.0, 0.0),
            (TUESDAY, FEATURES[2], 1, 1.0, 0.0, 0.0, 0.0),
            (TUESDAY, FEATURES[3], 1, 100_000.0, 0.0, 0.0, 0.0),
        ],
    )


def test_version_comparison_includes_unobserved_verdict_pairs(spark, data_dir):
    newly_flagged = ["ann", "ann", "Ann", "ghost"]
    mean_errors = [
        sum(error(player, output) for player in newly_flagged) / 4 for output in (0, 4)
    ]
    assert_close(
        network_scoring.model_version_comparison(spark, data_dir),
        [
            ("ANOMALY", "ANOMALY", 1, 1, error("bot", 0), error("bot", 4)),
            ("ANOMALY", "NORMAL", 0, 0, None, None),
            ("NORMAL", "ANOMALY", 4, 3, *mean_errors),
            ("NORMAL", "NORMAL", 0, 0, None, None),
        ],
    )


def test_empty_rate_bands_have_zero_counts(spark, data_dir):
    empty = [
        (band, v, 0, 0) for band in ("high_skill", "ban") for v in ("ANOMALY", "NORMAL")
    ]
    assert_same_rows(
        network_scoring.rule_model_agreement(spark, data_dir),
        [("normal", "ANOMALY", 1, 1), ("normal", "NORMAL", 4, 3), *empty],
    )


def test_cluster_model_and_autoencoder_flag_different_item_minutes(spark, data_dir):
    # Squared z-scores sum to 49/27 + 25/9 + 1/3 for the bot and 1/3 + 1 + 3 for the 3-event row.
    assert_same_rows(
        network_scoring.cluster_network_agreement(
            spark, data_dir, as_of=timestamp_at(3 * DAY)
        ),
        [(NORMAL, 3, 1, 0, 0), (BOTS, 1, 0, 1, 0)],
    )


@pytest.mark.parametrize(("options", "z"), [({}, 0), ({"model": "autoencoder_v2"}, 4)])
def test_reconstruction_deduplicates_retries_and_zero_fills_missing(
    spark, data_dir, options, z
):
    assert_close(
        network_scoring.request_reconstruction(spark, data_dir, **options),
        [
            (1, "transaction_count", 37.8, 1, z, 27.8 + 10 * z),
            (1, "total_quantity", 0, -2.5, 0, 50_000),
            (1, "unique_players", 1, 0, 0, 1),
            (1, "avg_price", 0, -2, 0, 100_000),
        ],
    )
