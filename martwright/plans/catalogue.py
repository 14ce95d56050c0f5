"""Registry of every domain's queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.activity import queries as activity
from martwright.plans.company import queries as company
from martwright.plans.finance import queries as finance
from martwright.plans.ingest import queries as ingest
from martwright.plans.marketing import queries as marketing
from martwright.plans.monitoring import queries as monitoring
from martwright.plans.sales import queries as sales
from martwright.plans.shop import queries as shop

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    f"{module.__name__.split('.')[-2]}.{name}": function
    for module in (
        shop,
        activity,
        sales,
        finance,
        marketing,
        ingest,
        monitoring,
        company,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
"""The public functions of each domain's `queries` module, keyed by `domain.function`."""
