"""Test ML models for holdout performance against baselines, data leakage and reproducibility."""

import random
from datetime import date, timedelta
from unittest import mock
from urllib.parse import urlparse

import numpy as np
import pyarrow.dataset
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import avg, col, lit

from crosstally import tables
from crosstally.operators import bridge_choice, farms, segments, trends
from crosstally.plans.learning import jobs
from crosstally.plans.modelling.jobs import valued_transfers
from crosstally.plans.models import Models
from tests.builders import NOON, make_df, write_input_tables
from tests.comparing import assert_same_rows, query_reference_sql


@pytest.fixture(scope="module")
def valued_dir(spark, sample_dir, tmp_path_factory):
    """Write the sample's valued fact table once for all model tests and return the directory."""
    output_dir = str(tmp_path_factory.mktemp("valued"))
    valued_transfers(spark, sample_dir, output_dir)
    return output_dir


def test_sentiment_effects_match_numpy_least_squares(spark, sample_dir, valued_dir):
    chain_observations = query_reference_sql(
        sample_dir,
        "valued_transfers",
        """SELECT source_chain, list(observation) FROM (
               SELECT source_chain, [1, max(fear_greed_score), (isodow(block_date) > 5)::INT,
                      block_date - DATE '2025-11-01', ln(sum(volume_usd))] AS observation
               FROM result WHERE volume_usd > 0 AND fear_greed_score IS NOT NULL
               GROUP BY source_chain, block_date)
           GROUP BY 1""",
    )

    def fit_ols(observations):
        if len(observations) < 10:
            return [None] * 5
        coefficients, (rss,), *_ = np.linalg.lstsq(
            observations[:, :4], observations[:, 4]
        )
        return [*coefficients, 1 - rss / (len(observations) * observations[:, 4].var())]

    assert_same_rows(
        jobs.sentiment_effect_model(spark, valued_dir),
        [
            (chain, len(rows), *fit_ols(np.array(rows)))
            for chain, rows in chain_observations
        ],
    )


def test_forecast_error_is_within_baseline_tolerance_without_data_leakage(
    spark, sample_dir
):
    start = date(2026, 1, 25)
    forecast_df = jobs.forecast_chain_activity(spark, sample_dir)
    errors = trends.forecast_errors(forecast_df).first()
    assert errors.forecast_error <= 1.25 * errors.baseline_error

    daily_counts_sql = "SELECT (chain, evt_block_date), count(*) FROM result GROUP BY 1"
    daily_counts = dict(
        query_reference_sql(sample_dir, "dedup_transfers", daily_counts_sql)
    )
    chains = {chain for chain, day in daily_counts if chain and day and day < start}

    def get_count(chain, days_after_start):
        return daily_counts.get((chain, start + timedelta(days_after_start)), 0)

    def compute_baseline(chain, days_after_start):
        return (
            sum(
                get_count(chain, days_after_start - 7 * weeks) for weeks in (1, 2, 3, 4)
            )
            / 4
        )

    assert_same_rows(
        forecast_df.drop("predicted_count"),
        [
            (c, start + timedelta(n), get_count(c, n), compute_baseline(c, n))
            for c in chains
            for n in range(7)
        ],
    )
    history_df = Models.over(spark, sample_dir).events.filter(
        col("evt_block_date") < start
    )
    history_only_forecast_df = trends.forecast_chain_activity(history_df, start)
    assert_same_rows(
        history_only_forecast_df.drop("actual_count"), forecast_df.drop("actual_count")
    )


def test_forecast_learns_weekly_seasonality_and_ignores_an_outlier(spark):
    start = date(2026, 2, 2)
    days = [start - timedelta(n) for n in range(1, 57)]
    daily_counts = {day: 5 if day.weekday() > 4 else 20 for day in days} | {
        days[3]: 300
    }
    rows = [("north", day) for day, count in daily_counts.items() for _ in range(count)]
    forecast_df = trends.forecast_chain_activity(
        make_df(spark, "chain string, evt_block_date date", rows), start
    )
    predicted = [
        row.predicted_count for row in forecast_df.orderBy("block_date").collect()
    ]
    assert predicted == pytest.approx([20] * 5 + [5] * 2)


def test_bridge_choice_beats_majority_class_baseline_without_label_leakage(
    spark, valued_dir
):
    predictions_df = jobs.predict_bridge_choice(spark, valued_dir)
    valued_df = Models.over(spark, valued_dir).valued()
    train_df, holdout_df = bridge_choice.split_examples(valued_df, date(2026, 1, 18))
    model = bridge_choice.train(train_df.repartition(3))
    metrics = bridge_choice.evaluate_accuracy(model, predictions_df).first()
    assert metrics.scored_transfers == holdout_df.count()
    assert metrics.model_accuracy >= metrics.baseline_accuracy + 0.1
    mean_confidence = predictions_df.agg(avg("confidence")).first()[0]
    assert mean_confidence == pytest.approx(metrics.model_accuracy, abs=0.1)

    masked_predictions_df = bridge_choice.predict(
        model, holdout_df.withColumn("bridge_name", lit("hidden"))
    )
    assert_same_rows(
        masked_predictions_df.drop("actual_bridge"),
        predictions_df.drop("actual_bridge"),
    )


def test_bridge_choice_falls_back_to_majority_class_for_unseen_features(spark):
    base_row = {
        "block_date": date(2026, 1, 1),
        "source_chain": "north",
        "volume_usd": 5.0,
    }
    rows = [base_row | {"bridge_name": name, "fear_greed_score": 9} for name in "aaab"]
    rows.append({"tx_hash": "new", "block_date": date(2026, 2, 1), "bridge_name": "c"})
    train_df, holdout_df = bridge_choice.split_examples(
        make_df(spark, tables.VALUED_FACT, rows), date(2026, 2, 1)
    )
    predictions_df = bridge_choice.predict(bridge_choice.train(train_df), holdout_df)
    assert_same_rows(predictions_df, [("new", None, "c", "a", 0.75)])


def test_wallet_segments_are_compact_and_reproducible(spark, sample_dir, valued_dir):
    segments_df = jobs.wallet_segments(spark, valued_dir)
    features_sql = """SELECT sender, ln(count(*)), ln(1 + avg(volume_usd)),
                         count(*) FILTER (has_source_swaps) / count(*)
                  FROM result WHERE sender IS NOT NULL AND volume_usd >= 0.01 GROUP BY 1"""
    assert_same_rows(
        segments_df.drop("segment"),
        query_reference_sql(sample_dir, "valued_transfers", features_sql),
    )

    matrix = np.array(segments_df.drop("sender").collect())
    points = matrix[:, :3] / matrix[:, :3].std(axis=0)
    labels = matrix[:, 3].astype(int)
    assert set(labels) == set(range(6))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(6)]
    )
    nearest_centroid = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_centroid == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * points.size
    assert_same_rows(jobs.wallet_segments(spark, sample_dir), segments_df)


@pytest.mark.parametrize(
    "sizes",
    [
        [1.0],
        [1.0, 1.0, 2.0],
        [0.0] * 200 + [1e-5, 2e-5, 1e-3, 1.0, 90.0],
        list(range(7)),
    ],
)
def test_segment_count_is_min_of_k_and_distinct_feature_vectors(spark, sizes):
    schema = "sender string, log_transfers double, log_size double, swap_share double"
    features_df = make_df(
        spark, schema, [(str(n), 0.1, size, 0.0) for n, size in enumerate(sizes)]
    )
    assignments = {
        (r.log_size, r.segment)
        for r in segments.assign_segments(features_df, 6).collect()
    }
    assert len(assignments) == len(set(sizes))
    assert {segment for _, segment in assignments} == set(
        range(min(6, len(assignments)))
    )


def test_detects_injected_farms_among_traffic_spikes_and_a_relayer(spark):
    rng = random.Random(11)
    rows = []

    def add_transfer(wallet, minute, destination, usd):
        block_time = NOON + timedelta(minutes=minute)
        route = {
            "source_chain": "north",
            "destination_chain_id": destination,
            "integrator": None,
        }
        rows.append(
            {"sender": wallet, "block_time": block_time, "volume_usd": usd} | route
        )

    # Synthetic data: two farms, one-off spikes from unrelated wallets, and background transfers.
    uniform_farm = [f"tidy {n}" for n in range(8)]
    noisy_farm = [f"sloppy {n:02}" for n in range(12)]
    background_wallets = [f"public {n}" for n in range(400)]
    for wave in range(6):
        for wallet in [*uniform_farm, "relayer"]:
            add_transfer(wallet, 2_000 * wave + 6 + rng.uniform(0, 8), wave % 3, 10.0)
        for wallet in rng.sample(noisy_farm, 11):
            add_transfer(
                wallet, 2_000 * wave + 700 + rng.uniform(0, 8), 1, rng.uniform(1, 99)
            )
        for wallet in rng.sample(background_wallets, 15):
            add_transfer(wallet, 2_000 * wave + 1_400 + rng.uniform(0, 8), 2, None)
    for wallet in [*uniform_farm, *noisy_farm, *background_wallets, None] * 4 + [
        "relayer"
    ] * 1_000:
        add_transfer(
            wallet, rng.uniform(0, 12_000), rng.randrange(9), rng.uniform(1, 999)
        )

    detected = farms.coordinated_wallets(
        make_df(spark, tables.VALUED_FACT, rows)
    ).collect()
    assert_same_rows(
        [(row.group_id, row.wallet) for row in detected],
        [(farm[0], wallet) for farm in (uniform_farm, noisy_farm) for wallet in farm],
    )
    scores = {row.group_id: row.score for row in detected}
    assert 1 >= scores[uniform_farm[0]] > scores[noisy_farm[0]] > 0


@pytest.mark.parametrize("others_per_period", [0.2, 20, 2_000])
def test_detects_farm_regardless_of_route_traffic(spark, others_per_period):
    # Synthetic data on one route, where background wallets also average three transfers each.
    periods = 60
    farm = [f"farm {n:02}" for n in range(20)]
    background_count = int(others_per_period * periods)
    rng = random.Random(12)
    wave_starts = range(9, 10 * periods - 95, 95)
    transfers = [
        (wallet, start + rng.uniform(0, 2), 50.0)
        for wallet in farm
        for start in wave_starts
    ]
    for _ in range(background_count):
        sender, minute = f"public {rng.randrange(background_count // 3)}", rng.uniform(
            0, 10 * periods
        )
        transfers.append((sender, minute, rng.lognormvariate(4, 2)))
    rows = [
        {
            "sender": wallet,
            "block_time": NOON + timedelta(minutes=minute),
            "volume_usd": usd,
        }
        for wallet, minute, usd in transfers
    ]
    valued_df = make_df(spark, tables.VALUED_FACT, rows).withColumn(
        "source_chain", lit("north")
    )
    detected = {row.wallet for row in farms.coordinated_wallets(valued_df).collect()}
    assert detected >= set(farm)
    assert len(farm) / len(detected) >= 0.9


def detect_farm_members(spark, transfers):
    """Run farm detection on equal-value transfers given as (wallet, minute, destination) tuples."""
    rows = [
        {
            "sender": wallet,
            "block_time": NOON + timedelta(minutes=minute),
            "volume_usd": 50.0,
        }
        | {"source_chain": "north", "destination_chain_id": destination}
        for wallet, minute, destination in transfers
    ]
    detected_df = farms.coordinated_wallets(make_df(spark, tables.VALUED_FACT, rows))
    return detected_df.select("group_id", "wallet", "waves_joined")


def test_detects_farm_despite_uncoordinated_transfers_between_waves(spark):
    # Synthetic data: after each wave, each wallet sends 3 to 18 solo transfers on the same route.
    farm = [f"farm {n}" for n in range(6)]
    transfers = []
    for wave in range(4):
        solo_senders = [
            wallet for n, wallet in enumerate(farm) for _ in range(3 + 3 * n)
        ]
        random.Random(wave).shuffle(solo_senders)
        transfers += [(wallet, 3_000 * wave, 1) for wallet in farm]
        transfers += [
            (wallet, 3_000 * wave + 40 * i, 1)
            for i, wallet in enumerate(solo_senders, 1)
        ]
    assert_same_rows(
        detect_farm_members(spark, transfers), [(farm[0], wallet, 4) for wallet in farm]
    )


def test_detects_member_sharing_at_most_one_wave_with_any_other_wallet(spark):
    # Synthetic data: five cohorts join three consecutive waves each; one wallet joins every third.
    wallet_waves = {
        f"farm {cohort} {n}": range(cohort, cohort + 3)
        for cohort in range(5)
        for n in range(4)
    }
    wallet_waves["straggler"] = (0, 3, 6)
    transfers = [
        (wallet, 2_000 * wave, 1)
        for wallet in wallet_waves
        for wave in wallet_waves[wallet]
    ]
    assert_same_rows(
        detect_farm_members(spark, transfers),
        [("farm 0 0", wallet, 3) for wallet in wallet_waves],
    )


def test_service_wallets_are_identified_by_traffic_share_not_daily_peak(spark):
    # Synthetic data: a member sends 120 transfers in one day; a relayer is in both farms' waves.
    early_farm, late_farm = (
        [f"{name} {n}" for n in range(5)] for name in ("early", "late")
    )
    transfers = [(early_farm[0], n, 10 + n) for n in range(120)]
    transfers += [("relayer", n, 1_000 + n) for n in range(900)]
    for wave in range(4):
        transfers += [(wallet, 2_000 * wave, 1) for wallet in [*early_farm, "relayer"]]
        transfers += [
            (wallet, 2_000 * wave + 900, 2) for wallet in [*late_farm, "relayer"]
        ]
    expected = [
        (farm[0], wallet, 4) for farm in (early_farm, late_farm) for wallet in farm
    ]
    assert_same_rows(detect_farm_members(spark, transfers), expected)


def test_relayer_on_a_busy_route_does_not_cause_join_explosion(spark):
    # Synthetic data: a relayer and two background wallets per period, and a farm on the same route.
    periods = 600
    farm = [f"farm {n:02}" for n in range(12)]
    background_wallets = [f"public {n}" for n in range(2 * periods // 3)] * 3
    random.Random(13).shuffle(background_wallets)
    transfers = [(wallet, 5 * i, 1) for i, wallet in enumerate(background_wallets)]
    transfers += [("relayer", 10 * period, 1) for period in range(periods)]
    transfers += [
        (wallet, minute, 1) for wallet in farm for minute in (700, 2_000, 3_900)
    ]
    written_row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        written_row_counts.append(
            pyarrow.dataset.dataset(urlparse(path).path).count_rows()
        )

    with mock.patch.object(DataFrameWriter, "parquet", write_and_count):
        assert_same_rows(
            detect_farm_members(spark, transfers),
            [(farm[0], wallet, 3) for wallet in farm],
        )
    assert sum(written_row_counts) < 50 * len(transfers)


def test_assign_segments_raises_on_an_empty_cluster(spark):
    schema = "sender string, log_transfers double, log_size double, swap_share double"
    features_df = make_df(
        spark, schema, [(str(n), 0.1, float(n), 0.0) for n in range(9)]
    )
    with mock.patch.object(segments.KMeans, "fit") as mock_fit:
        mock_fit.return_value.summary.clusterSizes = [9, 0]
        with pytest.raises(RuntimeError, match="left a segment empty"):
            segments.assign_segments(features_df, 2)


@pytest.mark.parametrize(
    "job",
    [
        jobs.sentiment_effect_model,
        jobs.forecast_chain_activity,
        jobs.predict_bridge_choice,
        jobs.wallet_segments,
        jobs.detect_coordinated_wallets,
    ],
)
def test_empty_input_returns_no_rows(spark, data_dir, job):
    write_input_tables(data_dir, {})
    assert job(spark, data_dir).collect() == []
