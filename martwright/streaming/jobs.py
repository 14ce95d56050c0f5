"""Streaming jobs whose results are independent of arrival order, batch boundaries and restarts."""

from abc import abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from martwright.functions.money import total, sum_or_zero
from martwright.functions.times import start_of_hour
from martwright.operators import checks
from martwright.operators.relations import get_earliest_records
from martwright.operators.skew import semi_join
from martwright.plans.activity import models as activity
from martwright.plans.activity import subscribers
from martwright.plans.finance import jobs as finance_jobs
from martwright.plans.finance import models as finance
from martwright.plans.sales import models as sales
from martwright.session import cached, create_literal_df
from martwright.sources import csv_files
from martwright.sources.warehouse import StagedWrite, Warehouse
from martwright.streaming import sinks
from martwright.streaming.runner import StreamJob
from martwright.streaming.sinks import IS_CURRENT, ChangeLog


class CustomerDayFactJob(StreamJob):
    """Base job for a fact table at customer-day grain, where a correction may move an item to another customer-day.

    The state holds each item's latest version and every customer-day it has belonged to. Each batch upserts its
    changed items and re-aggregates only their current and previous customer-days.
    """

    items_name: str
    item_id: str
    day: str
    recency: Sequence[str]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.group = ["customer_id", self.day]
        self.items = ChangeLog(
            warehouse, self.items_name, [self.item_id, *self.group], self.day
        )
        self.fact = ChangeLog(warehouse, self.name, self.group)
        self.logs = [self.items, self.fact]

    @abstractmethod
    def totals(self, items_df: DataFrame) -> DataFrame:
        """Aggregate items into fact rows. `items_df` holds all current items of the affected customer-days."""

    def audit(self, staged_write: StagedWrite) -> None:
        """Validate the staged fact changes, raising if they must not be published."""

    def newest_items(self, versions_df: DataFrame) -> DataFrame:
        """Return one row per changed item and customer-day it has belonged to, flagging the latest as current."""
        latest = F.max_by(
            F.struct(*versions_df.drop(self.item_id).columns), F.struct(*self.recency)
        ).alias("newest")
        state_df = versions_df.groupBy(self.item_id).agg(
            latest, F.collect_set(F.struct(*self.group)).alias("places")
        )
        exploded_df = state_df.select(
            self.item_id, "newest.*", F.explode("places").alias("place")
        )
        column_updates = {IS_CURRENT: F.struct(*self.group) == F.col("place")} | {
            key: exploded_df.place[key] for key in self.group
        }
        return exploded_df.withColumns(column_updates).drop("place")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        staged_items = self.items.draft(batch_df, batch_id)
        self.items.publish(staged_items)
        affected_keys_df = staged_items.read().select(*self.group).dropna()
        distinct_keys_df = affected_keys_df.distinct()
        totals_df = self.totals(
            self.items.resolve(
                semi_join(self.items.on_days(affected_keys_df), distinct_keys_df)
            )
        )
        updates_df = distinct_keys_df.join(
            totals_df.withColumn(IS_CURRENT, F.lit(True)), self.group, "left"
        )
        staged_fact = self.fact.draft(
            updates_df.select(
                *totals_df.columns, F.isnotnull(IS_CURRENT).alias(IS_CURRENT)
            ),
            batch_id,
        )
        self.audit(staged_fact)
        self.fact.publish(staged_fact)


class DailyOrders(CustomerDayFactJob):
    """Maintains the customer-day order fact, keeping it exact after corrections. `live.orders` holds current orders."""

    name, feed = "live.daily_orders", "raw_order_versions"
    items_name, item_id, day, recency = (
        "live.orders",
        "order_id",
        "order_date",
        activity.VERSION_ORDER,
    )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return self.newest_items(activity.stg_order_versions(stream_df))

    def totals(self, items_df: DataFrame) -> DataFrame:
        return activity.daily_orders(items_df)


class DailyRevenue(CustomerDayFactJob):
    """Maintains the revenue fact and enforces its data contract, counting only the latest version of each payment.

    Rows that fail the required-column checks are also appended to `live.revenue_quarantine`.
    """

    name, feed = "live.revenue", "raw_transactions"
    items_name, item_id, day, recency = (
        "live.payments",
        "transaction_id",
        "transaction_date",
        ["updated_at"],
    )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        staged_df = finance.stg_transactions(stream_df)
        versions_df = staged_df.select(
            "transaction_id", *finance.REQUIRED_COLUMNS, "is_refund", "updated_at"
        )
        return _multiplex_streams(
            self.newest_items(versions_df),
            checks.quarantine(staged_df, finance_jobs.REQUIRED_COLUMN_TESTS)[1],
        )

    def totals(self, items_df: DataFrame) -> DataFrame:
        return finance.revenue(
            finance.daily_revenue(finance.filter_valid_transactions(items_df))
        )

    def audit(self, staged_write: StagedWrite) -> None:
        current_df = (
            staged_write.read().where(IS_CURRENT).drop(IS_CURRENT, sinks.BATCH_ID)
        )
        finance.REVENUE_CONTRACT.require_schema(current_df, self.name)
        checks.enforce_suite(
            {self.name: (current_df, finance.REVENUE_CONTRACT.constraints())}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as batch_df:
            super().apply(_demultiplex_batch(batch_df, "change"), batch_id)
            sinks.append_idempotent(
                self.warehouse,
                "live.revenue_quarantine",
                _demultiplex_batch(batch_df, "set_aside"),
                batch_id,
            )


class SegmentRevenue(StreamJob):
    """Maintains daily net revenue per marketing segment. A payment counts once for each segment row of its customer."""

    name, feed = "live.segment_revenue", "raw_transactions"

    def __init__(self, warehouse: Warehouse, segments: DataFrame):
        super().__init__(warehouse)
        self._segments = segments

    @cached_property
    def _memberships(self) -> DataFrame:
        """Row counts per customer and segment, materialized once and then filtered to each batch's customers."""
        counts_df = self._segments.groupBy("customer_id", "segment").agg(
            F.count("*").alias("copies")
        )
        return self.warehouse.store("live.segment_memberships", counts_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate both sides so that high-volume customers and duplicate segment rows do not skew the join.
        revenue_df = finance.daily_revenue(
            finance.filter_valid_transactions(finance.stg_transactions(batch_df))
        )
        memberships_df = semi_join(
            self._memberships, batch_df.select("customer_id").distinct()
        )
        weight = F.coalesce("copies", F.lit(1))
        increments_df = revenue_df.join(
            memberships_df, "customer_id", "left"
        ).withColumns(
            {
                name: F.col(name) * weight
                for name in ("transaction_count", "refund_count", "net_revenue_usd")
            }
        )
        sinks.accumulate_idempotent(
            self.warehouse.table(self.name), increments_df, self._combine, batch_id
        )

    @staticmethod
    def _combine(totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy("transaction_date", "segment").agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("refund_count").alias("refund_count"),
            total("net_revenue_usd").alias("net_revenue_usd"),
        )


class CustomerTiers(StreamJob):
    """Maintains each customer's lifetime spend and loyalty tier, deduplicating redelivered rows."""

    name, feed = "live.customer_tiers", "raw_sales_orders"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.logs = [ChangeLog(warehouse, self.name, ["customer_id"])]

    def changes(self, stream_df: DataFrame) -> DataFrame:
        orders_df = sales.stg_orders(
            stream_df.dropna(subset=["customer_id"]).distinct()
        )
        is_completed = sales.is_completed()
        spend = sum_or_zero(F.when(is_completed, F.col("order_amount_usd")))
        return orders_df.groupBy("customer_id").agg(
            F.count_if(is_completed & F.isnotnull("order_id")).alias(
                "total_completed_orders"
            ),
            spend.alias("lifetime_spend_usd"),
            F.max(F.when(is_completed, F.col("order_date"))).alias(
                "most_recent_order_date"
            ),
            sales.DEFAULT_LOYALTY_THRESHOLDS.tier(spend).alias("customer_tier"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.logs[0].add(batch_df, batch_id)


class CustomerHistory(StreamJob):
    """Maintains SCD Type 2 subscriber history from a change stream, including late-arriving changes.

    Each version is stored once in `live.customer_versions`, and the history is a view that derives `valid_to` from the
    next version. Deletes are not inferred, since a batch is not a full extract. Changes with a null `updated_at` are
    quarantined in `live.customer_changes_set_aside`.
    """

    name, feed = "live.customer_history", "raw_customer_extracts"

    _VERSION = ("customer_id", "valid_from")
    _CHAINED = """
        SELECT * EXCEPT (extracted_at), lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
        FROM {versions}
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.logs = [ChangeLog(warehouse, "live.customer_versions", self._VERSION)]

    def changes(self, stream_df: DataFrame) -> DataFrame:
        valid_df, quarantined_df = checks.quarantine(
            subscribers.stg_extracts(stream_df), [checks.NotNull("updated_at")]
        )
        versions_df = get_earliest_records(
            valid_df.withColumnRenamed("updated_at", "valid_from"),
            self._VERSION,
            ["extracted_at"],
        )
        return _multiplex_streams(versions_df, quarantined_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as batch_df:
            self.logs[0].add(_demultiplex_batch(batch_df, "change"), batch_id)
            sinks.append_idempotent(
                self.warehouse,
                "live.customer_changes_set_aside",
                _demultiplex_batch(batch_df, "set_aside"),
                batch_id,
            )
        if not self.warehouse.has(self.name):
            self.warehouse.view(self.name, self._CHAINED, versions=self.logs[0].name)


class QualityMonitor(StreamJob):
    """Runs the order staging checks per load hour: duplicates and nulls fail the hour, late rows cause a warning."""

    name, feed = "live.order_quality", "raw_order_versions"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # A load holds one version of an order, so (id, loaded_at) is enough to deduplicate on.
        deliveries_df = batch_df.selectExpr(
            "id", "loaded_at", "date(loaded_at) AS load_date"
        )
        new_df = sinks.append_deduplicated(
            self.warehouse,
            "live.order_deliveries",
            deliveries_df,
            "load_date",
            batch_id,
        )

        # Count every row as a duplicate, then subtract one for each new distinct row.
        load_hour = start_of_hour(F.col("loaded_at")).alias("load_hour")
        days_late = F.datediff(F.col("loaded_at").cast("date"), "order_date")
        counts_df = batch_df.groupBy(load_hour).agg(
            F.count("*").alias("row_count"),
            F.count("*").alias("repeated_rows"),
            F.count_if(F.isnull("customer_id")).alias("null_customers"),
            F.count_if(F.isnull("order_date")).alias("null_dates"),
            F.count_if(days_late > activity.LOOKBACK_DAYS).alias("late_rows"),
        )
        adjustments_df = new_df.select(load_hour, F.lit(-1).alias("repeated_rows"))
        increments_df = counts_df.unionByName(adjustments_df, allowMissingColumns=True)
        sinks.accumulate_idempotent(
            self.warehouse.table(self.name), increments_df, self._combine, batch_id
        )

    @staticmethod
    def _combine(counts_df: DataFrame) -> DataFrame:
        measures = (
            "row_count",
            "repeated_rows",
            "null_customers",
            "null_dates",
            "late_rows",
        )
        hourly_df = counts_df.groupBy("load_hour").agg(
            *[F.sum(name).alias(name) for name in measures]
        )
        has_failures = F.expr("repeated_rows + null_customers + null_dates > 0")
        status = (
            F.when(has_failures, "fail")
            .when(F.col("late_rows") > 0, "warn")
            .otherwise("pass")
        )
        return hourly_df.withColumn("status", status)


class CsvIngest(StreamJob):
    """Loads the parsed records of each incoming CSV file into a raw table once; invalid ones go to `<table>_rejects`.

    A file must be complete when it appears in the watched folder. This also applies to multipart files, whose parts
    must not be split across batches by a files-per-batch limit.
    """

    def __init__(self, warehouse: Warehouse, table: str, schema: str):
        self.name, self.schema = table, schema
        super().__init__(warehouse)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(csv_files.with_positions(batch_df)) as lines_df,
            cached(
                csv_files.parse_with_schema(
                    csv_files.number_lines(lines_df), self.schema
                )
            ) as parsed_df,
        ):
            sinks.append_idempotent(
                self.warehouse,
                f"{self.name}_rejects",
                csv_files.get_rejected_records(parsed_df),
                batch_id,
            )
            sinks.append_idempotent(
                self.warehouse,
                self.name,
                csv_files.get_accepted_records(parsed_df),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Return the records loaded so far, or an empty DataFrame if no file has arrived yet."""
        empty_df = create_literal_df(
            self.warehouse.spark, [], f"file_name string, {self.schema}"
        )
        return super().read() if self.warehouse.has(self.name) else empty_df

    def _scan(self, reader: DataStreamReader, folder: str) -> DataFrame:
        return csv_files.scan_text(reader, folder)


def _multiplex_streams(changes_df: DataFrame, quarantined_df: DataFrame) -> DataFrame:
    """Union two streams as separate struct columns so that they share micro-batches and a checkpoint."""
    struct_dfs = changes_df.select(
        F.struct("*").alias("change")
    ), quarantined_df.select(F.struct("*").alias("set_aside"))
    return struct_dfs[0].unionByName(struct_dfs[1], allowMissingColumns=True)


def _demultiplex_batch(batch_df: DataFrame, name: str) -> DataFrame:
    return batch_df.where(F.isnotnull(name)).select(f"{name}.*")
