"""Jobs for the sales build, trial builds of model changes, and per-day publishing of staged orders."""

import dataclasses
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators import checks, reconcile
from martwright.operators.checks import (
    AcceptedValues,
    ExpressionIsTrue,
    NotNull,
    Unique,
)
from martwright.operators.relations import union_with_label
from martwright.plans.runs import BUILT, FAILED, Attempt, StepResult
from martwright.plans.sales import models
from martwright.session import run_concurrently
from martwright.sources.raw import Source, land, get_landed_source
from martwright.sources.warehouse import Warehouse

PUBLISHED_ORDERS_TABLE = "sales.published_orders"

SOURCE_TESTS = {
    "raw_customers": [NotNull("id"), Unique("id"), NotNull("email")],
    "raw_sales_orders": [NotNull("id"), Unique("id"), NotNull("customer_id")],
}
SOURCES = tuple(SOURCE_TESTS)

ORDER_TESTS = [
    *map(
        NotNull,
        ["order_id", "customer_id", "order_date", "order_status", "order_amount_usd"],
    ),
    Unique("order_id"),
    AcceptedValues("order_status", models.ORDER_STATUSES),
]
REVENUE_NON_NEGATIVE_TEST = ExpressionIsTrue(
    "gross_revenue_usd >= 0", "non_negative", "gross_revenue_usd"
)


@dataclass(frozen=True)
class Model:
    """A table in the build, defined by its transformation, input tables and data quality tests."""

    name: str
    compute: Callable[..., DataFrame]
    reads: Sequence[str]
    tests: Sequence[checks.Check]


_STG_CUSTOMERS = Model(
    "stg_customers",
    models.stg_customers,
    reads=["raw_customers"],
    tests=[
        *map(NotNull, ["customer_id", "email", "country_code"]),
        Unique("customer_id"),
    ],
)
_STG_ORDERS = Model(
    "stg_orders", models.stg_orders, reads=["raw_sales_orders"], tests=ORDER_TESTS
)
_CUSTOMER_SUMMARY = Model(
    "customer_summary",
    models.customer_summary,
    reads=["stg_orders"],
    tests=[
        *map(NotNull, ["customer_id", "total_completed_orders", "lifetime_spend_usd"]),
        Unique("customer_id"),
    ],
)
_DAILY_SALES = Model(
    "daily_sales",
    models.daily_sales,
    reads=["stg_orders"],
    tests=[
        *map(NotNull, ["order_date", "total_orders", "gross_revenue_usd"]),
        Unique("order_date"),
        REVENUE_NON_NEGATIVE_TEST,
    ],
)
_DIM_CUSTOMERS = Model(
    "dim_customers",
    models.dim_customers,
    reads=["stg_customers", "customer_summary"],
    tests=[
        *map(NotNull, ["customer_id", "email", "customer_tier"]),
        Unique("customer_id"),
        AcceptedValues("customer_tier", models.TIERS),
    ],
)

# Models depend only on earlier layers, so those in the same layer are built concurrently.
_LAYERS = (
    (_STG_CUSTOMERS, _STG_ORDERS),
    (_CUSTOMER_SUMMARY, _DAILY_SALES),
    (_DIM_CUSTOMERS,),
)
MODELS = [model for layer in _LAYERS for model in layer]


class OnBadRows(Enum):
    """How a build handles a model with rows that fail its tests."""

    STOP = "stop"
    QUARANTINE = "quarantine"
    KEEP = "keep"


def build(
    source: Source,
    warehouse: Warehouse,
    run_id: str,
    on_bad_rows: OnBadRows = OnBadRows.STOP,
) -> Attempt:
    """Load the sources and build the five `sales` models, testing each before it is published.

    By default, a model with invalid rows fails and its downstream models are skipped. Calling again with the same
    `run_id` resumes the run, building only the models that have not completed. Source test failures are recorded
    but do not block the build, because the staging models repeat those tests.
    """
    attempt = Attempt(warehouse.table(f"sales.runs.{run_id}"))
    attempt.step("load", partial(_load, source, warehouse))
    read = partial(_read_table, get_landed_source(source, warehouse), warehouse)

    def run_model(model: Model) -> None:
        action = partial(_build_model, model, read, warehouse, on_bad_rows)
        attempt.step(model.name, action, after=["load", *model.reads])

    for layer in _LAYERS:
        run_concurrently(
            warehouse.spark, [partial(run_model, model) for model in layer]
        )
    attempt.raise_errors()
    return attempt


def try_change(
    model_overrides: Mapping[str, Callable[..., DataFrame]],
    source: Source,
    baseline: Warehouse,
    trial: Warehouse,
) -> DataFrame:
    """Build changed models and their downstream models in `trial`, reading all other tables from `baseline`.

    `model_overrides` maps each changed model to its new transformation. `source` is the source the baseline was built
    from; it is not reloaded. Test results are stored in `trial`, and the baseline is never modified. Returns the
    number of distinct rows that differ for each rebuilt model, comparing only the columns common to both versions.
    """
    unknown_models = set(model_overrides) - {model.name for model in MODELS}
    if unknown_models or not model_overrides:
        raise ValueError(f"Name the changed models; unknown: {sorted(unknown_models)}.")
    if trial.path("sales") == baseline.path("sales"):
        raise ValueError("A trial needs a folder of its own.")
    rebuilt: list[str] = []

    def read_input(name: str) -> DataFrame:
        return _read_table(
            get_landed_source(source, baseline),
            trial if name in rebuilt else baseline,
            name,
        )

    def rebuild_model(model: Model) -> None:
        trial_model = dataclasses.replace(
            model, compute=model_overrides.get(model.name, model.compute)
        )
        _build_model(trial_model, read_input, trial, OnBadRows.KEEP)

    for layer in _LAYERS:
        affected_models = [
            model
            for model in layer
            if model.name in model_overrides or set(model.reads) & set(rebuilt)
        ]
        run_concurrently(
            trial.spark, [partial(rebuild_model, model) for model in affected_models]
        )
        rebuilt += [model.name for model in affected_models]
    diff_counts = {
        name: _count_differing_rows(f"sales.{name}", baseline, trial)
        for name in rebuilt
    }
    return trial.store(
        "sales.baseline_differences", union_with_label(diff_counts, "model_name")
    )


def publish_audited_days(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish each date partition of staged orders only if all its rows pass their tests.

    Uses write-audit-publish: the orders are written once to an unpublished draft, which is then tested. A held
    partition keeps its previously published data. Returns the stored audit, with `row_count`, `bad_rows` and
    `status` for each date.
    """
    target = warehouse.table(PUBLISHED_ORDERS_TABLE, partition_by="order_date")
    draft = target.draft(orders)
    invalid_count = F.count_if(~F.col("is_sound"))
    daily_stats = (
        checks.flag_invalid_rows(draft.read(), ORDER_TESTS)
        .groupBy("order_date")
        .agg(
            F.count("*").alias("row_count"),
            invalid_count.alias("bad_rows"),
            F.when(invalid_count == 0, "published").otherwise("held").alias("status"),
        )
    )
    audit = warehouse.store("sales.publish_audit", daily_stats)
    draft.only(
        target.partitions_of(audit.where(F.col("status") == "published"))
    ).publish()
    return audit


def _read_table(raw: Source, warehouse: Warehouse, name: str) -> DataFrame:
    return raw.read(name) if name in SOURCES else warehouse.read(f"sales.{name}")


def _count_differing_rows(
    table_name: str, baseline: Warehouse, trial: Warehouse
) -> DataFrame:
    baseline_df = baseline.read(table_name)
    trial_df = trial.read(table_name)
    common_columns = [name for name in baseline_df.columns if name in trial_df.columns]
    diff_df = reconcile.compare_rows(
        baseline_df.select(*common_columns), trial_df.select(*common_columns)
    )
    return diff_df.agg(F.count("*").alias("differing_rows"))


def _load(source: Source, warehouse: Warehouse) -> StepResult:
    raw = land(source, warehouse, SOURCES)
    suite = {name: (raw.read(name), tests) for name, tests in SOURCE_TESTS.items()}
    warehouse.store("sales.test_results.sources", checks.run_suite(suite))
    return StepResult()


def _build_model(
    model: Model,
    read: Callable[[str], DataFrame],
    warehouse: Warehouse,
    on_bad_rows: OnBadRows,
) -> StepResult:
    """Write the model to an unpublished draft, test the written data, and publish according to `on_bad_rows`."""
    table, quarantine = (
        warehouse.table(f"{namespace}.{model.name}")
        for namespace in ("sales", "sales.quarantine")
    )
    draft = table.draft(model.compute(*map(read, model.reads)))
    df = draft.read()
    with checks.sharing_repeated_keys(df, model.tests):
        failed_tests, row_count = run_concurrently(
            warehouse.spark, [partial(_failed_tests, model, df, warehouse), df.count]
        )
        if not failed_tests or on_bad_rows is OnBadRows.KEEP:
            if quarantine.exists():
                quarantine.write(quarantine.read().limit(0))
            draft.publish()
            return (
                StepResult(BUILT, detail="published with its bad rows")
                if failed_tests
                else StepResult(BUILT, row_count, 0)
            )

        valid_df, invalid_df = checks.quarantine(df, failed_tests)
        write_tasks = [lambda: warehouse.store(quarantine.name, invalid_df).count()]
        if on_bad_rows is OnBadRows.QUARANTINE:
            write_tasks.append(partial(table.write, valid_df))
        invalid_count, *_ = run_concurrently(warehouse.spark, write_tasks)
    return StepResult(
        FAILED if on_bad_rows is OnBadRows.STOP else BUILT,
        row_count - invalid_count,
        invalid_count,
    )


def _failed_tests(
    model: Model, rows: DataFrame, warehouse: Warehouse
) -> list[checks.Check]:
    """Run the model's tests, store the results, and return the tests that failed."""
    results = warehouse.store(
        f"sales.test_results.{model.name}",
        checks.run_suite({model.name: (rows, model.tests)}),
    )
    failed_test_keys = {
        (row.test_name, row.column_name) for row in results.collect() if row.failures
    }
    return [
        check for check in model.tests if (check.name, check.column) in failed_test_keys
    ]
