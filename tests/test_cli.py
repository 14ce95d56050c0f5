import json

import pyarrow.parquet as pq
import pytest

from martwright import cli
from martwright.plans.activity.sql import DAILY_ORDERS, HISTORY_WITH_DELETES
from martwright.plans.marketing.sql import REVENUE_BY_SEGMENT
from martwright.streaming.sql import SEGMENT_REVENUE
from tests.support import to_multiset, sql_rows


@pytest.fixture
def run(spark, warehouse, odd_folder):
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]

    def run_cli(*args, source_args=("--input", odd_folder)):
        return cli.main([*warehouse_args, *source_args, *map(str, args)], spark)

    return run_cli


def test_freshness_fails_only_on_error_status(run, capsys):
    assert run("freshness", "--as-of", "2025-05-01T12:00") == 0
    assert "warn" in capsys.readouterr().out
    assert (
        run(
            "freshness",
            "--as-of",
            "2025-05-01T12:00",
            "--warn-after",
            1,
            "--error-after",
            23.5,
        )
        == 1
    )


def test_in_place_daily_run_respects_per_feed_freshness_thresholds(
    run, warehouse, odd_folder
):
    options = [
        "--as-of",
        "2025-05-02",
        "--error-after",
        36,
        "--on-bad-rows",
        "quarantine",
        "--publish-failing",
    ]
    feed_limit_args = ["--feed-limits", "raw_customer_extracts"]
    in_place_args = ("--input", odd_folder, "--in-place")
    assert (
        run("daily", *options, *feed_limit_args, 1, 2, source_args=in_place_args) == 1
    )
    assert not warehouse.table("activity.customer_history").exists()
    assert (
        run("daily", *options, *feed_limit_args, 300, 340, source_args=in_place_args)
        == 0
    )
    assert warehouse.table("activity.customer_history").exists()
    assert not warehouse.table("raw.raw_transactions").exists()


def test_target_is_loaded_once_and_marts_are_built_from_raw_layer(
    run, warehouse, odd_folder, tmp_path
):
    targets_path = tmp_path / "targets.json"
    targets_path.write_text(
        json.dumps({"dev": {"kind": "folder", "folder": odd_folder}})
    )
    tables = ["raw_transactions", "raw_segments", "raw_legacy_revenue"]
    assert (
        run(
            "load",
            *tables,
            source_args=("--targets", str(targets_path), "--target", "dev"),
        )
        == 0
    )
    assert run("marketing", source_args=()) == 1
    assert [
        run(command, source_args=())
        for command in ("finance", "marketing", "reconcile")
    ] == [0, 0, 0]
    assert to_multiset(warehouse.read("marketing.revenue_by_segment")) == to_multiset(
        sql_rows(odd_folder, REVENUE_BY_SEGMENT)
    )


def test_order_fact_and_customer_history_are_updated_incrementally(
    run, warehouse, odd_folder
):
    assert run("orders", "--loaded-before", "2025-04-11") == 0
    assert run("recompute-days", "--start", "2025-03-01", "--end", "2025-03-10") == 0
    audit_args = ["audit-orders", "--start", "2025-03-01", "--end", "2025-05-01"]
    assert [
        run(*audit_args),
        run("refresh-changed", "--loaded-since", "2025-04-11"),
        run(*audit_args),
    ] == [1, 0, 0]
    assert run("set-aside") == 0
    assert to_multiset(warehouse.read("activity.daily_orders")) == to_multiset(
        sql_rows(odd_folder, DAILY_ORDERS)
    )
    assert [run("snapshot", "--up-to", "2025-03-10"), run("snapshot")] == [0, 0]
    assert warehouse.read("activity.customer_history").count() == len(
        sql_rows(odd_folder, HISTORY_WITH_DELETES)
    )


def test_csv_reload_shows_rows_and_lists_superseded_folder(run, tmp_path, capsys):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.csv").write_text("id,cents\nfirst,1\nsecond,x\n")
    load_args = [
        "load-csv",
        tmp_path / "files",
        "--schema",
        "id string, cents int",
        "--table",
        "raw.a",
    ]
    assert [
        run(*load_args),
        run(*load_args),
        run("show", "raw.a"),
        run("unused", "raw.a"),
    ] == [0, 0, 0, 0]
    stdout = capsys.readouterr().out
    assert (
        "bad_value" in stdout
        and "first" in stdout
        and stdout.count("raw/a/_writes/") == 1
    )


def test_model_change_is_built_in_trial_warehouse_and_compared_with_baseline(
    run, tmp_path
):
    modified_model = "martwright.plans.sales.models:stg_orders_with_card_flag"
    compare_args = [
        "compare",
        "sales.daily_sales",
        "--legacy-warehouse",
        tmp_path / "trial",
    ]
    assert run("sales", "--run-id", "monday", "--on-bad-rows", "keep") == 0
    assert (
        run("try-change", "stg_orders", modified_model, "--trial", tmp_path / "trial")
        == 0
    )
    assert run(*compare_args) == 0
    assert run("sales", "--run-id", "tuesday") == 1
    assert run("sales", "--run-id", "tuesday", "--on-bad-rows", "quarantine") == 0
    assert run(*compare_args) == 1


def test_published_layers_can_be_queried_with_sql(run, warehouse, capsys):
    assert [
        run("load-new"),
        run("publish-layers", "--retire", "revenue_v1"),
        run("shop", "--strict"),
    ] == [0, 0, 1]
    assert (
        run("sql", f"SELECT 'rows: ' || count(*) FROM {warehouse.prefix}marts.revenue")
        == 0
    )
    assert f"rows: {warehouse.read('marts.revenue').count()}" in capsys.readouterr().out


def test_query_command_lists_queries_and_stores_results(run, warehouse, capsys):
    assert run("query") == 0
    assert (
        "activity.lookback_sizing: How many late order versions"
        in capsys.readouterr().out
    )
    assert run("query", "activity.lookback_sizing") == 0
    assert warehouse.read("reports.activity.lookback_sizing").count() == 31


def test_stream_processes_available_data_and_terminates(
    run, warehouse, odd_folder, tmp_path
):
    pq.write_to_dataset(
        pq.read_table(f"{odd_folder}/raw_transactions.parquet"), tmp_path / "landing"
    )
    assert run("stream", "segment-revenue", tmp_path / "landing") == 0
    assert to_multiset(
        warehouse.read("live.segment_revenue").drop("batch_id")
    ) == to_multiset(sql_rows(odd_folder, SEGMENT_REVENUE))
