"""Marketing queries over a folder of raw tables. All writes go to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.finance import jobs as finance_jobs
from martwright.plans.finance import models as finance_models
from martwright.plans.finance import queries as finance
from martwright.plans.marketing import jobs, models, prediction
from martwright.sources.raw import FolderSource
from martwright.sources.warehouse import Warehouse, register_view


def stg_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the customer segments staging view, with `cohort_month` parsed as a date."""
    return register_view(
        models.stg_segments(FolderSource(spark, folder).read("raw_segments")),
        "marketing_stg_segments",
    )


def _built(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.store(
        finance_jobs.REVENUE_TABLE,
        finance_models.revenue(finance.daily_revenue(spark, folder)),
    )
    jobs.build(FolderSource(spark, folder), warehouse, finance_jobs.REVENUE_TABLE)
    return warehouse


def build(spark: SparkSession, folder: str) -> DataFrame:
    """Store the revenue fact under its public name, run the marketing build on it, and return the mart."""
    return _built(spark, folder).read(jobs.MART_TABLE)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart and return the failure count for each marketing data quality test."""
    return _built(spark, folder).read(jobs.TEST_RESULTS)


def segment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Run the finance and marketing builds, then rank segments and acquisition channels by net revenue."""
    return models.segment_totals(
        jobs.build_after_finance(FolderSource(spark, folder), Warehouse.scratch(spark))
    )


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return paying customers and cumulative net revenue by cohort and months since acquisition."""
    return models.cohort_revenue(
        finance.daily_revenue(spark, folder), stg_segments(spark, folder)
    )


def segment_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a segment for every paying customer, training on the payments of labelled customers."""
    return prediction.predict_segments(
        finance.stg_transactions(spark, folder), stg_segments(spark, folder)
    )
