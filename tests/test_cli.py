"""Tests for the CLI and the shared scratch directory."""

from datetime import datetime
from unittest import mock

import pytest

from crosstally import cli, files, tables
from crosstally.scratch import new_scratch_dir, snapshot, temporary_snapshots
from tests.builders import write_input_tables, make_transfer
from tests.comparing import assert_same_rows


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(command.split())


def test_options_are_parsed_as_job_parameter_types():
    def parse(command):
        return cli.build_parser().parse_args([*command.split(), "--data-dir", "here"])

    refresh_args = parse("incremental_fact_refresh --cutoff 2026-02-01T06")
    assert refresh_args.cutoff == datetime(2026, 2, 1, 6)
    assert parse("ingest_all_sources --sources rates prices").sources == [
        "rates",
        "prices",
    ]
    assert parse("stream_latest_prices --files-per-batch 3").files_per_batch == 3
    assert parse("quality_report").strict is False


def test_result_is_written_to_output_path_or_printed(
    spark, main, data_dir, tmp_path, capsys
):
    write_input_tables(
        data_dir,
        {
            tables.RAW_TRANSFERS: [
                make_transfer("a"),
                make_transfer("b", integrator="zoo"),
            ]
        },
    )
    assert (
        main(f"top_integrators --data-dir {data_dir} --k 1 --output {tmp_path}/top")
        == 0
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/top"), [("app", 1)])
    assert main(f"transfers_per_chain --data-dir {data_dir}") == 0
    assert "north" in capsys.readouterr().out


def test_failed_quality_checks_return_nonzero_exit_code(main, data_dir):
    write_input_tables(data_dir, {tables.RAW_TRANSFERS: [make_transfer(None)]})
    assert main(f"quality_report --data-dir {data_dir} --strict") == 1


def test_cleanup_removes_only_snapshots_created_inside_context(spark):
    (existing_file,) = snapshot(spark.range(1, numPartitions=1)).inputFiles()
    with temporary_snapshots(spark):
        (temp_file,) = snapshot(spark.range(1, numPartitions=1)).inputFiles()
    assert files.exists(spark, existing_file)
    assert not files.exists(spark, temp_file)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = "hdfs:///shared/"
    assert new_scratch_dir(session, "test").startswith("hdfs:///shared/crosstally-")
    session.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_dir(session, "test")
