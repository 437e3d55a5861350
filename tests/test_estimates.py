"""Tests that estimates stay within their error bounds on inputs that exceed sketch capacity."""

import math

import pytest

from crosstally import tables
from crosstally.operators import estimates
from crosstally.plans.reports.jobs import approx_bridge_quantiles
from crosstally.plans.wallets import jobs
from tests.builders import FRIDAY, make_df, make_transfer
from tests.comparing import assert_same_rows, connect, query_reference_sql

# Skewed synthetic traffic: a third from one relayer, several bots near 1% each, and a long tail.
_SYNTHETIC_TRANSFERS_SQL = """
    SELECT 'chain ' || i % 2 AS chain,
           DATE '2026-01-01' + (hash(i, 1) % 40)::INT * 3 // 2 AS evt_block_date,
           '{"integrator": "app ' || hash(i * 7) % 3 || '"}' AS bridgedata,
           CASE WHEN i % 3 = 0 THEN 'Relayer'
                WHEN i % 7 = 0 THEN 'bot ' || floor(sqrt(hash(i * 3) % 144))
                ELSE if(i % 5 = 0, 'W', 'w') || hash(i * 5) % 900000 END AS evt_tx_from
    FROM range(1000000) numbers(i)
"""


@pytest.fixture(scope="module", params=["sample", "crowd"])
def folder(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    path = str(tmp_path_factory.mktemp("crowd"))
    run_query(
        path,
        f"COPY ({_SYNTHETIC_TRANSFERS_SQL}) TO '{path}/raw_transfers.parquet' (ROW_GROUP_SIZE 50000)",
    )
    return path


@pytest.fixture(autouse=True)
def more_tasks_than_shards(configure, monkeypatch):
    """Use more tasks than shards so both merge levels combine several sketches, as on a cluster."""
    configure({"spark.sql.files.maxPartitionBytes": "500k"})
    monkeypatch.setattr(estimates, "_MERGE_SHARDS", 3)


def run_query(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def test_active_wallets(spark, folder):
    exact = run_query(
        folder,
        """WITH seen AS (SELECT DISTINCT chain, evt_block_date AS day, lower(evt_tx_from) AS wallet
                         FROM raw_transfers WHERE wallet IS NOT NULL)
           SELECT d.chain, d.day, count(DISTINCT wallet) FILTER (d.day = s.day),
                  count(DISTINCT wallet) FILTER (d.day - s.day < 7), count(DISTINCT wallet)
           FROM (SELECT DISTINCT chain, day FROM seen) d
           JOIN seen s ON s.chain = d.chain AND d.day - s.day BETWEEN 0 AND 29
           GROUP BY ALL""",
    )
    estimated = {
        row[:2]: row[2:] for row in jobs.approx_active_wallets(spark, folder).collect()
    }
    assert estimated == {
        row[:2]: pytest.approx(row[2:], rel=0.04, abs=1) for row in exact
    }


def test_heavy_senders(spark, folder):
    counts = run_query(
        folder,
        """SELECT chain, lower(evt_tx_from), count(*) AS n,
                  sum(n) OVER (PARTITION BY chain) AS total
           FROM raw_transfers WHERE chain IS NOT NULL AND evt_tx_from IS NOT NULL
           GROUP BY 1, 2 QUALIFY n >= 0.005 * total""",
    )
    exact = {row[:2]: row[2:] for row in counts}
    estimated = {
        row[:2]: row[2:] for row in jobs.approx_heavy_senders(spark, folder).collect()
    }
    assert {
        key for key, (n, total) in exact.items() if n >= 0.01 * total
    } <= estimated.keys()
    for key, (estimate, total) in estimated.items():
        assert exact[key] == (pytest.approx(estimate, abs=0.001 * total), total)


def test_integrator_overlap(spark, folder):
    top_integrators = {
        name for name, _ in query_reference_sql(folder, "top_integrators")
    } - {None}
    senders = query_reference_sql(
        folder,
        "transfer_payloads",
        "SELECT payload ->> 'integrator', list(DISTINCT lower(evt_tx_from)) FROM result GROUP BY 1",
    )
    wallets_by_integrator = {name: set(wallets) - {None} for name, wallets in senders}
    pairs = jobs.approx_integrator_overlap(spark, folder).collect()
    assert sorted(pair[:2] for pair in pairs) == sorted(
        (a, b) for a in top_integrators for b in top_integrators if a < b
    )
    for pair in pairs:
        a, b = (
            wallets_by_integrator[pair.integrator_a],
            wallets_by_integrator[pair.integrator_b],
        )
        assert (pair.wallets_a, pair.wallets_b) == pytest.approx(
            (len(a), len(b)), rel=0.02
        )
        assert pair.overlap == pytest.approx(len(a & b) / len(a | b), abs=0.01)


def test_counts_empty_addresses_and_ignores_nulls(spark):
    senders = {"a": None, "b": None, "c": ""}
    rows = [
        make_transfer("x", integrator=name, evt_tx_from=sender)
        for name, sender in senders.items()
    ]
    raw_transfers = make_df(spark, tables.RAW_TRANSFERS, rows)
    assert_same_rows(
        estimates.active_wallets(raw_transfers), [("north", FRIDAY, 1, 1, 1)]
    )
    assert_same_rows(
        estimates.find_frequent_senders(raw_transfers, 0.01), [("north", "", 1, 1)]
    )
    assert_same_rows(
        estimates.estimate_integrator_overlap(raw_transfers, 15),
        [("a", "b", 0, 0, 0.0), ("a", "c", 0, 1, 0.0), ("b", "c", 0, 1, 0.0)],
    )


def test_bridge_quantiles_on_sample_data(spark, sample_dir):
    groups = query_reference_sql(
        sample_dir,
        "valued_transfers",
        """SELECT bridge_name, date_trunc('month', block_date)::DATE, list_sort(list(volume_usd))
           FROM result WHERE volume_usd IS NOT NULL GROUP BY 1, 2""",
    )
    estimated = {
        row[:2]: row[2:] for row in approx_bridge_quantiles(spark, sample_dir).collect()
    }
    assert len(estimated) == len(groups)
    for bridge, month, volumes in groups:
        count, *quantiles = estimated[bridge, month]
        assert count == len(volumes)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            lower_bound = volumes[max(math.floor((probability - 0.001) * count) - 1, 0)]
            upper_bound = volumes[
                min(math.ceil((probability + 0.001) * count), count - 1)
            ]
            assert lower_bound * (1 - 1e-9) <= estimate <= upper_bound * (1 + 1e-9)


def test_bridge_quantiles_on_large_group(spark):
    valued_transfers = spark.range(200_000).selectExpr(
        "string(NULL) AS bridge_name",
        "DATE '2026-02-06' AS block_date",
        "double(id * 7919 % 200000) AS volume_usd",
    )
    quantiles = estimates.estimate_bridge_quantiles(valued_transfers).first()[3:]
    assert quantiles == pytest.approx((100_000, 180_000, 198_000), abs=200)
