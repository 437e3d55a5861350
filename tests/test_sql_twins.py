"""Check that every job with an exact result matches its equivalent SQL query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from crosstally import sql_twins
from crosstally.catalog import get_all_jobs
from tests.awkward_inputs import EDGE_CASE_TABLES
from tests.builders import INPUT_TABLES, write_input_tables
from tests.comparing import assert_matches_sql

JOBS = get_all_jobs()


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since each is mostly idle on small tables."""
    input_dirs = {"sample": sample_dir}
    for name, rows_by_table in {
        "awkward": EDGE_CASE_TABLES,
        "empty": dict.fromkeys(INPUT_TABLES, []),
    }.items():
        input_dirs[name] = str(tmp_path_factory.mktemp(name))
        write_input_tables(input_dirs[name], rows_by_table)

    def compare_with_sql(job_name: str, dataset: str) -> None:
        assert_matches_sql(
            JOBS[job_name](spark, input_dirs[dataset]),
            sql_twins.twin(job_name),
            input_dirs[dataset],
        )

    pool = ThreadPoolExecutor(6)
    futures: dict[tuple[str, str], Future] = {}
    for item in request.session.items:
        if "comparisons" in item.fixturenames:
            case = item.callspec.params["job"], item.callspec.params["inputs"]
            futures[case] = pool.submit(compare_with_sql, *case)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(
    "job", [name for name in JOBS if sql_twins.has_sql_equivalent(name)]
)
def test_job_matches_sql_equivalent(comparisons, job, inputs):
    comparisons[job, inputs].result()


def test_only_approximate_ml_and_csv_load_jobs_lack_sql_equivalent():
    assert {name for name in JOBS if not sql_twins.has_sql_equivalent(name)} == {
        "approx_active_wallets",
        "approx_bridge_quantiles",
        "approx_heavy_senders",
        "approx_integrator_overlap",
        "backfill_export_archive",
        "detect_coordinated_wallets",
        "forecast_chain_activity",
        "load_lookup_tables",
        "predict_bridge_choice",
        "sentiment_effect_model",
        "wallet_segments",
    }
