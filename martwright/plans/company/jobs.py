"""Orchestration of the daily run across all five domains."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from martwright.operators import checks
from martwright.operators.freshness import Thresholds
from martwright.operators.publishing import assert_all_published
from martwright.plans.activity import jobs as activity
from martwright.plans.finance import jobs as finance
from martwright.plans.finance import ledger
from martwright.plans.marketing import jobs as marketing
from martwright.plans.monitoring import feeds
from martwright.plans.runs import BUILT, FAILED, Attempt, StepResult
from martwright.plans.sales import jobs as sales
from martwright.plans.shop import jobs as shop
from martwright.session import run_concurrently
from martwright.sources.raw import (
    LOAD_TIME_COLUMNS,
    SCHEMAS,
    Source,
    land,
    land_new_loads,
    get_landed_source,
)
from martwright.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DailyRun:
    """A daily pipeline run, identified by its `as_of` timestamp.

    Sources are loaded once, then the domains run concurrently, each gated by its feed's freshness check.
    A stale feed or a failed step blocks only its downstream steps. `feed_thresholds` overrides the freshness
    thresholds for feeds that do not arrive daily.
    """

    source: Source
    warehouse: Warehouse
    as_of: datetime
    thresholds: Thresholds = field(default_factory=Thresholds)
    feed_thresholds: Mapping[str, Thresholds] = field(
        default_factory=feeds.FRESHNESS_THRESHOLD_OVERRIDES.copy
    )

    def attempt(
        self, on_bad_rows: sales.OnBadRows = sales.OnBadRows.STOP, strict: bool = True
    ) -> Attempt:
        """Run every step that no previous attempt completed.

        Every domain follows write-audit-publish. `on_bad_rows` applies to the sales build. If `strict`, a failed test
        blocks publishing of the shop and marketing marts; otherwise they are published and the failure is recorded.
        Stale feeds, key violations in the order fact table or an extract, and contract violations always block.
        """
        attempt = Attempt(self.warehouse.table(f"runs.{self._run_id}"))
        attempt.step("load", self._load)

        def run_freshness_check(feed: str) -> list[str]:
            step_name = f"freshness.{feed}"
            action = partial(self._check_feed, feed, attempt.number > 1)
            attempt.step(step_name, action, after=["load"])
            return [step_name]

        def run_activity_steps() -> None:
            order_checks = run_freshness_check("raw_order_versions")
            extract_checks = run_freshness_check("raw_customer_extracts")
            attempt.step("activity_sources", self._activity_sources, after=["load"])
            attempt.step(
                "activity", self._activity, after=[*order_checks, "activity_sources"]
            )
            attempt.step(
                "snapshot", self._snapshot, after=[*extract_checks, "activity_sources"]
            )

        def run_revenue_steps() -> None:
            attempt.step(
                "finance", self._finance, after=run_freshness_check("raw_transactions")
            )
            attempt.step("reconciliation", self._reconciliation, after=["finance"])
            attempt.step(
                "marketing", partial(self._marketing, strict), after=["finance"]
            )

        run_concurrently(
            self.warehouse.spark,
            [
                lambda: attempt.step(
                    "shop",
                    partial(self._shop, strict),
                    after=run_freshness_check("raw_shop_orders"),
                ),
                run_activity_steps,
                lambda: attempt.step(
                    "sales", partial(self._sales, on_bad_rows), after=["load"]
                ),
                run_revenue_steps,
            ],
        )
        attempt.raise_errors()
        return attempt

    @property
    def _run_id(self) -> str:
        return f"{self.as_of:%Y%m%dT%H%M%S}"

    @property
    def _raw(self) -> Source:
        return get_landed_source(self.source, self.warehouse)

    def _load(self, table_names: Collection[str] = tuple(SCHEMAS)) -> StepResult:
        """Load feeds with a load timestamp incrementally. Copy other tables in full, since any row may change."""
        incremental_feeds = {
            name: LOAD_TIME_COLUMNS[name]
            for name in table_names
            if name in LOAD_TIME_COLUMNS
        }
        full_load = partial(
            land,
            self.source,
            self.warehouse,
            [name for name in table_names if name not in incremental_feeds],
        )
        run_concurrently(
            self.warehouse.spark,
            [
                full_load,
                partial(land_new_loads, self.source, self.warehouse, incremental_feeds),
            ],
        )
        return StepResult()

    def _check_feed(self, feed: str, is_retry: bool) -> StepResult:
        if is_retry:
            # Nothing has been built from this feed yet, so it is safe to pick up rows that arrived since the last load.
            self._load([feed])
        thresholds = self.feed_thresholds.get(feed, self.thresholds)
        return StepResult(
            detail=feeds.assert_fresh(self._raw, feed, self.as_of, thresholds)
        )

    def _shop(self, strict: bool) -> StepResult:
        shop.build(self._raw, self.warehouse, strict, self._run_id)
        if strict:
            assert_all_published(self.warehouse.read(shop.PUBLISH_AUDIT))
        return StepResult(
            BUILT,
            self._rows("shop.orders"),
            detail=self._failed_tests(shop.TEST_RESULTS),
        )

    def _activity_sources(self) -> StepResult:
        """Record non-blocking source tests. Staging drops the duplicates they find, and later steps test the rest."""
        self.warehouse.store(
            activity.SOURCE_TEST_RESULTS_TABLE,
            checks.run_suite(activity.build_source_test_suite(self._raw)),
        )
        return StepResult(detail=self._failed_tests(activity.SOURCE_TEST_RESULTS_TABLE))

    def _activity(self) -> StepResult:
        activity.refresh(activity.read_order_versions(self._raw), self.warehouse)
        row_count = self._rows(activity.FACT_TABLE)
        quarantined_count = self._rows(activity.QUARANTINE_TABLE)
        return StepResult(
            BUILT,
            row_count,
            quarantined_count,
            self._failed_tests(activity.TEST_RESULTS_TABLE),
        )

    def _snapshot(self) -> StepResult:
        late_extracts = activity.snapshot(self._raw, self.warehouse)
        detail = (
            f"extracts too late to apply: {', '.join(late_extracts)}"
            if late_extracts
            else None
        )
        return StepResult(
            BUILT,
            activity.get_subscriber_history(self.warehouse).read().count(),
            detail=detail,
        )

    def _sales(self, on_bad_rows: sales.OnBadRows) -> StepResult:
        attempt = sales.build(self._raw, self.warehouse, self._run_id, on_bad_rows)
        bad_row_count = sum(
            outcome.bad_rows or 0 for outcome in attempt.outcomes.values()
        )
        if attempt.unfinished:
            return StepResult(
                FAILED,
                bad_rows=bad_row_count,
                detail=f"unfinished: {', '.join(attempt.unfinished)}",
            )
        return StepResult(BUILT, self._rows("sales.stg_orders"), bad_row_count)

    def _finance(self) -> StepResult:
        row_count = finance.build(self._raw, self.warehouse).count()
        return StepResult(
            BUILT,
            row_count,
            self._rows(finance.QUARANTINE),
            self._failed_tests(finance.TEST_RESULTS),
        )

    def _reconciliation(self) -> StepResult:
        counts = dict(ledger.reconcile_published(self._raw, self.warehouse).collect())
        mismatch_count = (
            counts["in_legacy_only"]
            + counts["in_new_only"]
            + counts["value_discrepancies"]
        )
        return StepResult(
            BUILT, counts["in_both"] - counts["value_discrepancies"], mismatch_count
        )

    def _marketing(self, strict: bool) -> StepResult:
        row_count = marketing.build(
            self._raw, self.warehouse, strict=strict, run_id=self._run_id
        ).count()
        if strict:
            assert_all_published(self.warehouse.read(marketing.PUBLISH_AUDIT_TABLE))
        return StepResult(
            BUILT, row_count, detail=self._failed_tests(marketing.TEST_RESULTS)
        )

    def _rows(self, table: str) -> int:
        return self.warehouse.read(table).count()

    def _failed_tests(self, results_table: str) -> str:
        failed_count, total_count = (
            self.warehouse.read(results_table)
            .selectExpr("count_if(failures > 0)", "count(*)")
            .head()
        )
        return f"{failed_count} of {total_count} tests failed"
