"""Each stream against its batch result, with rows in random order, stops inside a batch and a replayed batch."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from martwright.plans.activity.sql import DAILY_ORDERS
from martwright.plans.ingest import queries as ingest
from martwright.sources import csv_files
from martwright.sources.raw import FolderSource
from martwright.streaming import jobs, replay, sql
from martwright.streaming.sinks import ChangeLog
from tests.support import (
    Stopped,
    to_multiset,
    files_below,
    frame,
    get_physical_plan,
    sql_rows,
    stop_before_publishing,
)

# Each job, its final table in SQL, and tables that it writes.
STREAMS = [
    (
        jobs.DailyOrders,
        DAILY_ORDERS,
        ["live.daily_orders_changes", "live.orders_changes"],
    ),
    (
        jobs.DailyRevenue,
        sql.REVENUE_OF_LATEST_PAYMENTS,
        ["live.revenue_changes", "live.revenue_quarantine"],
    ),
    (jobs.SegmentRevenue, sql.SEGMENT_REVENUE, ["live.segment_revenue"]),
    (jobs.CustomerTiers, sql.CUSTOMER_TIERS, ["live.customer_tiers_changes"]),
    (
        jobs.CustomerHistory,
        sql.CUSTOMER_HISTORY,
        ["live.customer_versions_changes", "live.customer_changes_set_aside"],
    ),
    (
        jobs.QualityMonitor,
        sql.HOURLY_QUALITY,
        ["live.order_quality", "live.order_deliveries"],
    ),
]
QUARANTINE_CASES = {
    jobs.DailyRevenue: (
        "live.revenue_quarantine",
        "FROM raw_transactions WHERE customer_id IS NULL OR transaction_date IS NULL OR amount_cents IS NULL",
    ),
    jobs.CustomerHistory: (
        "live.customer_changes_set_aside",
        "FROM raw_customer_extracts WHERE updated_at IS NULL",
    ),
}


def process_available_files(job, landing, files_per_batch=1):
    job.start(job.watch(str(landing), files_per_batch)).awaitTermination()


def apply_and_stop(job, batch, batch_id):
    """The batch is stored whole, but Spark does not learn of it, and so replays it."""
    type(job).apply(job, batch, batch_id)
    raise Stopped(batch_id)


@pytest.mark.parametrize(
    ("kind", "expected", "tables"), STREAMS, ids=[kind.__name__ for kind, *_ in STREAMS]
)
def test_stream_equals_batch(
    spark, warehouse, odd_folder, tmp_path, monkeypatch, kind, expected, tables
):
    fixed_tables = (
        [FolderSource(spark, odd_folder).read("raw_segments")]
        if kind is jobs.SegmentRevenue
        else []
    )
    rows = pq.read_table(f"{odd_folder}/{kind.feed}.parquet")
    order = random.Random(4).sample(range(len(rows)), len(rows))
    landing = tmp_path / "landing"
    landing.mkdir()

    def deliver(number):
        pq.write_table(rows.take(order[number::3]), landing / f"{number}.parquet")

    deliver(0)
    process_available_files(kind(warehouse, *fixed_tables), landing)
    deliver(1)
    for table in tables:
        with stop_before_publishing(monkeypatch, table), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            process_available_files(kind(warehouse, *fixed_tables), landing)
    job = kind(warehouse, *fixed_tables)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(job, "apply", partial(apply_and_stop, job))
        process_available_files(job, landing)
    job.fold()
    deliver(2)
    process_available_files(job, landing)
    assert to_multiset(job.read()) == to_multiset(sql_rows(odd_folder, expected))
    job.fold()
    assert to_multiset(job.read()) == to_multiset(sql_rows(odd_folder, expected))
    if kind in QUARANTINE_CASES:
        table, faulty_rows = QUARANTINE_CASES[kind]
        assert (
            warehouse.read(table).count() == len(sql_rows(odd_folder, faulty_rows)) > 0
        )


def test_a_correction_empties_its_former_day_and_an_older_version_changes_nothing(
    spark, warehouse
):
    def version(order, day, updated_at):
        return order, "c", f"2025-01-0{day}", "pending", 5, updated_at, updated_at

    job = jobs.DailyOrders(warehouse)
    first = [version("stays", 1, "2025-01-01"), version("moves", 2, "2025-01-02")]
    second = [version("moves", 3, "2025-02-01"), version("stays", 4, "2024-12-31")]
    fact = replay.replay(
        job,
        [frame(spark, job.feed, rows) for rows in (first, second)],
        warehouse.path("landing"),
    )
    assert to_multiset(fact.selectExpr("day(order_date)")) == to_multiset([(1,), (3,)])
    orders = spark.table(warehouse.sql_name("live.orders")).selectExpr(
        "order_id", "day(order_date)"
    )
    assert to_multiset(orders) == to_multiset([("stays", 1), ("moves", 3)])


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    ("kind", "expected"), [STREAMS[number][:2] for number in (0, 1, 3, 4)], ids=range(4)
)
def test_a_small_scattered_batch_writes_only_what_it_changes(
    warehouse, large_sample_folder, tmp_path, kind, expected
):
    rows = pq.read_table(f"{large_sample_folder}/{kind.feed}.parquet")
    job = kind(warehouse)
    order = random.Random(4).sample(range(len(rows)), len(rows))
    landing = tmp_path / "landing"
    for delivery in (order[40:], order[:40]):
        before = files_below(warehouse.root)
        pq.write_to_dataset(rows.take(delivery), landing)
        process_available_files(job, landing, files_per_batch=None)
    written = [
        path
        for path in files_below(warehouse.root).keys() - before
        if path.suffix == ".parquet"
    ]
    assert (
        0
        < sum(pq.read_metadata(path).num_rows for path in written)
        <= 3 * 40
        < len(rows) / 100
    )
    assert to_multiset(job.read()) == to_multiset(
        sql_rows(large_sample_folder, expected)
    )


def test_folded_changes_are_clustered_by_day_and_other_days_are_skipped(
    spark, warehouse
):
    log = ChangeLog(warehouse, "live.items", ["id"], "day")
    rows = spark.range(900).selectExpr(
        "id", "date_add('2025-01-01', int(id * 37 % 90)) AS day"
    )
    log.add(rows, 0)
    log.fold()
    assert log.table.read().select("day", F.input_file_name()).distinct().count() == 90
    one_day = log.on_days(rows.where("id = 1"))
    assert one_day.count() == 10
    assert "(month = 2025-02-01)" in get_physical_plan(
        one_day
    ) and "EqualTo(day,2025-02-07)" in get_physical_plan(one_day)


def test_each_csv_file_is_loaded_exactly_once_despite_a_stop(
    warehouse, tmp_path, monkeypatch
):
    job = jobs.CsvIngest(warehouse, "raw.orders", "id string, cents int")
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.csv").write_text("id,cents\na,1\na,1\nbad,x\n")
    process_available_files(job, landing)
    (landing / "b.csv").write_text("id,cents\nb,2\nshort\n")
    with stop_before_publishing(monkeypatch, "raw.orders"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        process_available_files(job, landing)
    (landing / "c.csv").write_text("id,cents\nc,3\n")
    process_available_files(job, landing)
    process_available_files(job, landing)
    assert to_multiset(job.read().drop("file_name")) == to_multiset(
        [("a", 1), ("a", 1), ("b", 2), ("c", 3)]
    )
    assert to_multiset(
        warehouse.read("raw.orders_rejects").select("line", "reason")
    ) == to_multiset([("bad,x", "bad_value"), ("short", "bad_field_count")])


@pytest.mark.parametrize("part_lines", [7, csv_files.LINES_PER_PART])
def test_streamed_rejects_name_their_file_and_line_however_many_parts_it_has(
    spark, warehouse, odd_folder, part_lines
):
    odd_name = [
        ("orders/é *~+%2F=.csv", number, "not,the,header") for number in (1, 2, 12, 30)
    ]
    lines = ingest.order_lines(spark, odd_folder).union(
        frame(spark, "raw_csv_lines", odd_name)
    )
    job = jobs.CsvIngest(warehouse, "raw.orders", ingest.ORDER_SCHEMA)
    land = partial(csv_files.write_lines, part_lines=part_lines)
    loaded = replay.replay(job, [lines], warehouse.path("landing"), land)
    parsed = csv_files.parse_with_schema(lines, ingest.ORDER_SCHEMA)
    assert to_multiset(loaded) == to_multiset(csv_files.get_accepted_records(parsed))
    assert to_multiset(
        warehouse.read("raw.orders_rejects").drop("batch_id")
    ) == to_multiset(csv_files.get_rejected_records(parsed))
