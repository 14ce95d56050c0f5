"""Build, test and maintain the marts. The exit status is 1 when data held a job back."""

import argparse
import json
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.checks import ChecksFailed
from martwright.operators.contracts import ContractBreach
from martwright.operators.freshness import Thresholds
from martwright.operators.publishing import assert_all_published
from martwright.operators.reconcile import ONE_CENT, compare_rows
from martwright.plans.activity import jobs as activity
from martwright.plans.activity.models import LOOKBACK_DAYS
from martwright.plans.catalogue import QUERIES
from martwright.plans.company import layers
from martwright.plans.company.jobs import DailyRun
from martwright.plans.finance import jobs as finance
from martwright.plans.finance import ledger
from martwright.plans.ingest import jobs as ingest
from martwright.plans.marketing import jobs as marketing
from martwright.plans.monitoring import feeds
from martwright.plans.runs import Attempt
from martwright.plans.sales import jobs as sales
from martwright.plans.sales.models import stg_orders
from martwright.plans.shop import jobs as shop
from martwright.session import create_session, materialize
from martwright.sources.raw import (
    LOAD_TIME_COLUMNS,
    SCHEMAS,
    FolderSource,
    RawLayer,
    Source,
    land,
    land_new_loads,
)
from martwright.sources.remote import source_for_target
from martwright.sources.warehouse import TableNotFound, Warehouse
from martwright.streaming import jobs as streams
from martwright.streaming.runner import StreamJob

MAX_DISPLAY_ROWS = 100

# The streams evict nothing, so their state is kept on disk rather than in the executors' memory.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_CSV_LOADERS = {
    "typed": ingest.load_typed,
    "strict": ingest.load_strict,
    "evolving": ingest.load_evolving,
}
_STREAMS = {
    "daily-orders": streams.DailyOrders,
    "daily-revenue": streams.DailyRevenue,
    "segment-revenue": streams.SegmentRevenue,
    "customer-tiers": streams.CustomerTiers,
    "customer-history": streams.CustomerHistory,
    "order-quality": streams.QualityMonitor,
}


@dataclass(frozen=True)
class Commands:
    """One method per command. Its docstring is the command's help, and its parameters are the command's options."""

    source: Source
    warehouse: Warehouse

    def daily(
        self,
        as_of: datetime,
        warn_after: float,
        error_after: float,
        feed_limits: list[list[str]],
        on_bad_rows: str,
        publish_failing: bool,
    ) -> None:
        """Run all domains. Repeat with the same --as-of to retry only what is unfinished."""
        own_thresholds = {
            feed: Thresholds(float(warn), float(error))
            for feed, warn, error in feed_limits
        }
        limits = (
            Thresholds(warn_after, error_after),
            feeds.FRESHNESS_THRESHOLD_OVERRIDES | own_thresholds,
        )
        run = DailyRun(self.source, self.warehouse, as_of, *limits)
        _raise_if_unfinished(
            run.attempt(sales.OnBadRows(on_bad_rows), strict=not publish_failing)
        )

    def freshness(self, as_of: datetime, warn_after: float, error_after: float) -> None:
        """Tell whether each feed is still loading."""
        ages = feeds.build_freshness_report(
            self.source, as_of, Thresholds(warn_after, error_after)
        )
        report = self.warehouse.store("monitoring.freshness", ages)
        _show(report)
        if not report.where("status = 'error'").isEmpty():
            raise ChecksFailed("A feed is stale.")

    def load(self, tables: list[str]) -> None:
        """Land source tables in the raw layer with their declared types."""
        land(self.source, self.warehouse, tables or SCHEMAS)

    def load_new(self, before: datetime | None) -> None:
        """Add to the raw layer only the new loads of the feeds that have a load time."""
        land_new_loads(self.source, self.warehouse, LOAD_TIME_COLUMNS, before)

    def load_csv(self, folder: str, schema: str | None, table: str, mode: str) -> None:
        """Load a folder of CSV files into a table, setting bad records aside. Without --schema, infer one."""
        ingest.load_folder(folder, schema, self.warehouse, table, _CSV_LOADERS[mode])
        _show(self.warehouse.read(f"{table}_rejects").groupBy("reason").count())

    def shop(self, strict: bool) -> None:
        """Build and test the shop's marts. With --strict, publish only those that pass."""
        _show(shop.build(self.source, self.warehouse, strict))
        if strict:
            assert_all_published(self.warehouse.read(shop.PUBLISH_AUDIT))

    def orders(
        self, lookback_days: int, full_refresh: bool, loaded_before: datetime | None
    ) -> None:
        """Run the incremental load of the customer-day order fact."""
        versions = activity.read_order_versions(self.source, loaded_before)
        activity.refresh(versions, self.warehouse, lookback_days, full_refresh)

    def recompute_days(self, start: date, end: date) -> None:
        """Replace the order fact's days from --start up to but excluding --end."""
        activity.recompute_days(
            activity.read_order_versions(self.source), self.warehouse, start, end
        )

    def refresh_changed(self, loaded_since: datetime) -> None:
        """Regroup every day of the order fact that orders loaded since a time have changed."""
        changes = activity.refresh_changed(
            activity.read_order_versions(self.source), self.warehouse, loaded_since
        )
        _show(changes.groupBy("row_action").count())

    def audit_orders(self, start: date, end: date, table: str) -> None:
        """Compare the stored order fact with a rebuild, from --start up to but excluding --end."""
        findings = activity.audit(
            activity.read_order_versions(self.source), self.warehouse, start, end, table
        )
        if not findings.isEmpty():
            _show(findings)
            raise ChecksFailed(
                f"{findings.count()} customer-days of {table} have drifted."
            )

    def set_aside(self) -> None:
        """Set aside the newly loaded orders that lack a customer or a date, and release the corrected ones."""
        activity.update_set_aside(
            activity.read_order_versions(self.source), self.warehouse
        )
        _show(self.warehouse.read(activity.QUARANTINE_TABLE).groupBy("reason").count())

    def snapshot(self, up_to: datetime | None) -> None:
        """Apply new subscriber extracts to the stored history."""
        for too_late in activity.snapshot(self.source, self.warehouse, up_to):
            print(f"The extract of {too_late} came too late to be applied.")

    def sales(self, run_id: str, on_bad_rows: str) -> None:
        """Build and test the sales models. Repeat with the same --run-id to restart."""
        _raise_if_unfinished(
            sales.build(
                self.source, self.warehouse, run_id, sales.OnBadRows(on_bad_rows)
            )
        )

    def try_change(
        self,
        model: str,
        function: Callable[..., DataFrame],
        trial: str,
        trial_prefix: str,
    ) -> None:
        """Rebuild one changed sales model and its dependents in a trial folder, and count the rows that differ."""
        target = Warehouse(self.warehouse.spark, trial, trial_prefix)
        _show(sales.try_change({model: function}, self.source, self.warehouse, target))

    def publish_orders(self) -> None:
        """Publish the days of web orders that pass their tests, and hold back the others."""
        audit = sales.publish_audited_days(
            stg_orders(self.source.read("raw_sales_orders")), self.warehouse
        )
        _show(audit.groupBy("status").count())

    def finance(self, negate_refunds: bool) -> None:
        """Build the revenue fact and publish it and its versions under their contracts."""
        finance.build(self.source, self.warehouse, negate_refunds)
        _show(self.warehouse.read(finance.TEST_RESULTS))

    def reconcile(self, tolerance: Decimal) -> None:
        """Compare the legacy ledger with the published revenue fact."""
        _show(ledger.reconcile_published(self.source, self.warehouse, tolerance))

    def marketing(self, revenue_table: str, strict: bool) -> None:
        """Build revenue by segment from the published revenue fact. With --strict, publish it only if it passes."""
        marketing.build(self.source, self.warehouse, revenue_table, strict)
        _show(self.warehouse.read(marketing.TEST_RESULTS))
        if strict:
            assert_all_published(self.warehouse.read(marketing.PUBLISH_AUDIT_TABLE))

    def publish_layers(self, retire: list[str]) -> None:
        """Publish finance and marketing for SQL users, as raw, staging, intermediate and marts schemas."""
        layers.publish(self.source, self.warehouse, retire=retire)
        _show(layers.build_catalog_inventory(self.warehouse))

    def stream(
        self, job: str, folder: str, every: str | None, files_per_batch: int | None
    ) -> None:
        """Keep a table current from the Parquet files that land in a folder."""
        _run_stream(self._stream_job(job), folder, every, files_per_batch)

    def fold(self, job: str) -> None:
        """Merge the changes that a stopped stream has stored batch by batch."""
        self._stream_job(job).fold()

    def stream_csv(
        self,
        folder: str,
        schema: str,
        table: str,
        every: str | None,
        files_per_batch: int | None,
    ) -> None:
        """Add each CSV file that lands in a folder to a table, exactly once."""
        _run_stream(
            streams.CsvIngest(self.warehouse, table, schema),
            folder,
            every,
            files_per_batch,
        )

    def query(self, name: str | None) -> None:
        """Answer a query from the --input folder and store the result as reports.<name>. Without a name, list all."""
        if name is None:
            for known, function in QUERIES.items():
                print(f"{known}: {function.__doc__.splitlines()[0]}")
        elif isinstance(self.source, FolderSource):
            _show(
                self.warehouse.store(
                    f"reports.{name}",
                    QUERIES[name](self.source.spark, self.source.folder),
                )
            )
        else:
            sys.exit("A query needs a folder of raw tables; pass --input.")

    def show(self, table: str) -> None:
        """Print the first rows of a table."""
        _show(self.warehouse.read(table))

    def sql(self, statement: str) -> None:
        """Run a SQL statement over the warehouse's tables and views, and print its first rows."""
        self.warehouse.attach()
        _show(self.warehouse.spark.sql(statement))

    def compare(self, table: str, legacy_warehouse: str, legacy_prefix: str) -> None:
        """Check that a table equals its namesake in another warehouse row for row."""
        legacy = Warehouse(self.warehouse.spark, legacy_warehouse, legacy_prefix).read(
            table
        )
        differing = materialize(compare_rows(legacy, self.warehouse.read(table)))
        if not differing.isEmpty():
            _show(differing)
            raise ChecksFailed(f"{differing.count()} distinct rows of {table} differ.")

    def unused(self, table: str) -> None:
        """List the folders that a table no longer uses. Nothing is removed."""
        for folder in self.warehouse.table(table).unused_folders():
            print(folder)

    def _stream_job(self, job: str) -> StreamJob:
        fixed_tables = (
            [self.source.read("raw_segments")] if job == "segment-revenue" else []
        )
        return _STREAMS[job](self.warehouse, *fixed_tables)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _raise_if_unfinished(attempt: Attempt) -> None:
    _show(attempt.statuses().orderBy("attempt", "step"))
    if attempt.unfinished:
        raise ChecksFailed(f"Unfinished: {', '.join(attempt.unfinished)}.")


def _run_stream(
    job: StreamJob, folder: str, every: str | None, files_per_batch: int | None
) -> None:
    job.start(job.watch(folder, files_per_batch), every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder of stored tables"
    )
    parser.add_argument(
        "--prefix",
        default="",
        help="goes before the names of the warehouse's schemas in the catalog",
    )
    origin = parser.add_mutually_exclusive_group()
    origin.add_argument(
        "--input",
        help="a folder of raw Parquet tables (default: the warehouse's raw layer)",
    )
    origin.add_argument(
        "--target", help="the name of a source in the file given by --targets"
    )
    parser.add_argument(
        "--in-place",
        action="store_true",
        help="the input never changes, so do not copy it first",
    )
    parser.add_argument(
        "--targets",
        type=Path,
        default="targets.json",
        help="sources by name (default: %(default)s)",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        action: Callable[..., None], options: dict[str, dict] | None = None
    ) -> None:
        name = action.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for flag, settings in (options or {}).items():
            command.add_argument(flag, **settings)

    required = {"required": True}
    switch = {"action": "store_true"}
    day = {"type": date.fromisoformat, "metavar": "DATE"}
    time = {"type": datetime.fromisoformat, "metavar": "TIME"}
    ages = {
        "--as-of": time | required,
        "--warn-after": {
            "type": float,
            "default": Thresholds.warn_after_hours,
            "metavar": "HOURS",
        },
        "--error-after": {
            "type": float,
            "default": Thresholds.error_after_hours,
            "metavar": "HOURS",
        },
    }
    bad_rows = {
        "--on-bad-rows": {
            "choices": [policy.value for policy in sales.OnBadRows],
            "default": "stop",
        }
    }
    daily = {
        "--feed-limits": {
            "nargs": 3,
            "action": "append",
            "default": [],
            "metavar": ("FEED", "WARN", "ERROR"),
        },
        "--publish-failing": switch
        | {
            "help": "publish shop and marketing marts that fail tests, and record those"
        },
    }
    csv = {"folder": {}, "--table": required}
    schema = {"help": "such as 'id string, amount int'"}
    pace = {
        "--every": {
            "help": "a batch interval such as '1 minute' (default: catch up, then stop)"
        },
        "--files-per-batch": {"type": int},
    }
    change = {
        "model": {"choices": [model.name for model in sales.MODELS]},
        "function": {
            "type": pkgutil.resolve_name,
            "help": "the model's new function, as package.module:name",
        },
    }
    period = {"--start": day | required, "--end": day | required}
    lookback = {"--lookback-days": {"type": int, "default": LOOKBACK_DAYS}}

    add(Commands.daily, ages | bad_rows | daily)
    add(Commands.freshness, ages)
    add(
        Commands.load,
        {"tables": {"nargs": "*", "help": "default: all declared tables"}},
    )
    add(Commands.load_new, {"--before": time})
    add(
        Commands.load_csv,
        csv
        | {"--schema": schema, "--mode": {"choices": _CSV_LOADERS, "default": "typed"}},
    )
    add(Commands.shop, {"--strict": switch})
    add(Commands.orders, lookback | {"--full-refresh": switch, "--loaded-before": time})
    add(Commands.recompute_days, period)
    add(Commands.audit_orders, period | {"--table": {"default": activity.FACT_TABLE}})
    add(Commands.set_aside)
    add(Commands.refresh_changed, {"--loaded-since": time | required})
    add(Commands.snapshot, {"--up-to": time})
    add(Commands.sales, {"--run-id": required} | bad_rows)
    add(
        Commands.try_change,
        change | {"--trial": required, "--trial-prefix": {"default": "trial_"}},
    )
    add(Commands.publish_orders)
    add(Commands.finance, {"--negate-refunds": switch})
    add(Commands.reconcile, {"--tolerance": {"type": Decimal, "default": ONE_CENT}})
    add(
        Commands.marketing,
        {"--revenue-table": {"default": finance.REVENUE_TABLE}, "--strict": switch},
    )
    add(
        Commands.publish_layers,
        {"--retire": {"nargs": "+", "choices": layers.REVENUE_VERSIONS, "default": []}},
    )
    add(Commands.stream, {"job": {"choices": _STREAMS}, "folder": {}} | pace)
    add(Commands.fold, {"job": {"choices": _STREAMS}})
    add(Commands.stream_csv, csv | {"--schema": schema | required} | pace)
    add(Commands.query, {"name": {"nargs": "?", "choices": QUERIES, "metavar": "NAME"}})
    add(Commands.show, {"table": {}})
    add(Commands.sql, {"statement": {}})
    add(
        Commands.compare,
        {
            "table": {},
            "--legacy-warehouse": required,
            "--legacy-prefix": {"default": "legacy_"},
        },
    )
    add(Commands.unused, {"table": {}})
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(arguments))
    spark = spark or create_session(settings=_ROCKSDB_STATE_CONFIG)
    warehouse = Warehouse(spark, options.pop("warehouse"), options.pop("prefix"))
    folder, in_place, target, targets = map(
        options.pop, ["input", "in_place", "target", "targets"]
    )
    if target:
        source = source_for_target(spark, json.loads(targets.read_text()), target)
    else:
        source = (
            FolderSource(spark, folder, in_place) if folder else RawLayer(warehouse)
        )
    try:
        options.pop("action")(Commands(source, warehouse), **options)
    except (ChecksFailed, ContractBreach, TableNotFound) as refusal:
        print(refusal, file=sys.stderr)
        return 1
    return 0
