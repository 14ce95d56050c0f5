"""The marketing build, a consumer of finance's published revenue fact."""

from pyspark.sql import DataFrame

from martwright.operators import checks, contracts
from martwright.operators.checks import AcceptedValues, NotNull, Unique
from martwright.operators.publishing import (
    PublishCandidate,
    StagedWriteLog,
    audit_and_publish,
)
from martwright.plans.finance import jobs as finance
from martwright.plans.finance.models import REVENUE_CONTRACT
from martwright.plans.marketing import models
from martwright.sources.raw import Source, land
from martwright.sources.warehouse import Warehouse, register_view

MART_TABLE = "marketing.revenue_by_segment"
SEGMENTS_TABLE = "marketing.stg_segments"
TEST_RESULTS = "marketing.test_results"
PUBLISH_AUDIT_TABLE = "marketing.publish_audit"


def build(
    source: Source,
    warehouse: Warehouse,
    revenue_table: str = finance.REVENUE_TABLE,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Stage the revenue-by-segment mart, store the results of its 10 tests, publish, and return the staged rows.

    Revenue is read only from the published `revenue_table`; nothing is written if it violates its contract. In
    `strict` mode, `stg_segments` is also published, each table is published only if it has no failing rows, and
    `PUBLISH_AUDIT_TABLE` records the outcome.

    A non-strict retry with the same `run_id` publishes the staged write that the run has already tested, unless
    revenue or segments have been rewritten since.
    """
    revenue = contracts.read_published(warehouse, revenue_table, REVENUE_CONTRACT)
    raw_segments = land(source, warehouse, ["raw_segments"]).read("raw_segments")
    segments = register_view(
        models.stg_segments(raw_segments), "marketing_stg_segments"
    )
    write_log = StagedWriteLog(
        warehouse.table(TEST_RESULTS), run_id, [revenue, raw_segments]
    )
    tested_write = None if strict else write_log.drafts().get(MART_TABLE)
    staged_write = tested_write or warehouse.table(MART_TABLE).draft(
        models.revenue_by_segment(revenue, segments)
    )
    mart = staged_write.read()
    segment_test = AcceptedValues("segment", models.SEGMENTS)
    key_tests = [NotNull("customer_id"), Unique("customer_id")]
    suite = {
        "source": (raw_segments, [*key_tests, segment_test]),
        "stg_segments": (
            segments,
            [*key_tests, NotNull("segment"), NotNull("acquisition_channel")],
        ),
        "revenue_by_segment": (
            mart,
            [*map(NotNull, ["customer_id", "transaction_date", "net_revenue_usd"])],
        ),
    }
    if not tested_write:
        write_log.store(checks.run_suite(suite), {MART_TABLE: staged_write})
    if strict:
        candidates = {
            "stg_segments": PublishCandidate(
                warehouse.table(SEGMENTS_TABLE).draft(segments),
                [*suite["stg_segments"][1], segment_test],
            ),
            "revenue_by_segment": PublishCandidate(
                staged_write, suite["revenue_by_segment"][1], needs=["stg_segments"]
            ),
        }
        audit_and_publish(candidates, warehouse, PUBLISH_AUDIT_TABLE)
    else:
        staged_write.publish()
    return mart


def build_after_finance(source: Source, warehouse: Warehouse) -> DataFrame:
    """Publish the revenue fact, then build the mart from it. If publishing fails, the marketing build does not run."""
    finance.build(source, warehouse)
    return build(source, warehouse)
