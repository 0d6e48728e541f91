"""End-to-end CLI tests, from raw feed ingestion to monitoring and diagnosis."""

from pathlib import Path

import pytest

from galeworks.cli import main
from galeworks.sources.landed import table_path
from galeworks.sources.stored import StoredTable


@pytest.fixture
def run(spark, capsys):
    def run_job(command):
        assert main(command.split(), spark) == 0
        return capsys.readouterr().out.strip().rpartition("\n")[2]

    return run_job


def test_window_is_ingested_monitored_and_diagnosed(spark, run, small_data, tmp_path):
    data_arg = f"--data {small_data}"
    history_path = table_path(small_data, "hourly_history")
    date_args = "--first-day 2026-10-01 --last-day 2026-10-04"
    window_path = run(
        f"ingest-window {data_arg} {date_args} --context {history_path} --lake {tmp_path}"
    )
    window_args = (
        f"--reference {history_path} --reference-month 2026-08 --current {window_path}"
    )
    execution_path = run(f"monitor {data_arg} {window_args} --output {tmp_path}/runs")
    run(
        f"diagnose {data_arg} --execution {execution_path} --output {tmp_path}/diagnosis"
    )
    errors_df = spark.read.csv(f"{tmp_path}/diagnosis/current_days.csv", header=True)
    assert errors_df.select("local_day").distinct().count() == 4
    assert Path(execution_path, "report/index.html").exists()
    run(
        f"export-evidence --reports {tmp_path}/runs --output {tmp_path}/out --day 2026-10-02"
    )
    assert Path(
        tmp_path, "out", Path(execution_path).name, "report/index.html"
    ).exists()


def test_consolidating_an_ingested_month_is_idempotent(
    spark, run, small_data, tmp_path
):
    snapshot_path = run(
        f"ingest-month --data {small_data} --month 2026-11 --lake {tmp_path}"
    )
    for _ in range(2):
        run(f"consolidate --snapshot {snapshot_path} --table {tmp_path}/all")
    row_count = StoredTable(spark, snapshot_path).read().count()
    assert StoredTable(spark, f"{tmp_path}/all").read().count() == row_count > 0


def test_query_result_is_written_as_parquet(spark, run, small_data, tmp_path):
    run(f"query lake_inventory --data {small_data} --output {tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 4


def test_failed_command_logs_error_and_exits_nonzero(spark, tmp_path, caplog):
    assert (
        main(["restore", "--backup", str(tmp_path), "--output", str(tmp_path)], spark)
        == 1
    )
    assert "incomplete" in caplog.text
