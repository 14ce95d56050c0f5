"""Reconciliation of a legacy table against its replacement."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.relations import union_with_label
from martwright.operators.skew import skew_join

ONE_CENT = Decimal("0.01")


def join_for_comparison(
    legacy_df: DataFrame, new_df: DataFrame, keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join on `keys`, packing the other columns into `legacy` and `new` structs so comparisons can share one join.

    A struct is null when that side has no matching row. Null keys never match, and duplicate keys fan out.
    """

    def pack_columns(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *keys,
            F.struct(*[name for name in df.columns if name not in keys]).alias(side),
        )

    return skew_join(
        pack_columns(legacy_df, "legacy"), pack_columns(new_df, "new"), keys, how
    )


def exceeds_tolerance(
    legacy: Column, new: Column, tolerance: Decimal = ONE_CENT
) -> Column:
    """Return whether two amounts differ by more than `tolerance`, or null if either is null. Exact for decimals."""
    return F.abs(legacy - new) > F.lit(tolerance)


def build_match_count_aggs(measure: str, tolerance: Decimal = ONE_CENT) -> list[Column]:
    """Build counts over `join_for_comparison`: legacy-only, new-only and matched rows, and `measure` mismatches."""
    is_mismatch = exceeds_tolerance(
        F.col("legacy")[measure], F.col("new")[measure], tolerance
    )
    return [
        F.count_if(F.isnull("new")).alias("in_legacy_only"),
        F.count_if(F.isnull("legacy")).alias("in_new_only"),
        F.count_if(F.isnotnull("legacy") & F.isnotnull("new")).alias("in_both"),
        F.count_if(is_mismatch).alias("value_discrepancies"),
    ]


def summarize_matches(
    joined_df: DataFrame, measure: str, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Return the four `build_match_count_aggs` counts, unpivoted to `match_status` and `row_count`."""
    return joined_df.agg(*build_match_count_aggs(measure, tolerance)).unpivot(
        [], None, "match_status", "row_count"
    )


def get_unmatched_rows(joined_df: DataFrame) -> DataFrame:
    """Return rows found on only one side, with a leading `match_status`. Both sides must have the same columns."""
    keys = joined_df.drop("legacy", "new").columns
    status = F.when(F.isnull("new"), "in_legacy_only").when(
        F.isnull("legacy"), "in_new_only"
    )
    labeled_df = joined_df.select(
        status.alias("match_status"), *keys, F.coalesce("legacy", "new").alias("row")
    )
    return labeled_df.where(F.isnotnull("match_status")).select(
        "match_status", *keys, "row.*"
    )


def compare_rows(legacy_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts, `legacy_rows` and `new_rows`, differ between the tables.

    The comparison is null-safe. An empty result means the tables are equal as multisets.
    """
    is_legacy = F.col("_is_legacy")
    return (
        union_with_label({True: legacy_df, False: new_df}, "_is_legacy")
        .groupBy(*legacy_df.columns)
        .agg(
            F.count_if(is_legacy).alias("legacy_rows"),
            F.count_if(~is_legacy).alias("new_rows"),
        )
        .where(F.col("legacy_rows") != F.col("new_rows"))
    )


def compare_totals(
    tables: Mapping[str, DataFrame], group_col: str, amount_col: str
) -> DataFrame:
    """Compare row counts and sums across the named tables, grouped by `group_col`.

    Returns `<name>_rows` and `<name>_<amount_col>` for each table, and a `matches` flag that is true when all tables
    agree. Null amounts and missing groups count as 0.
    """
    combined_df = union_with_label(
        {name: df.select(group_col, amount_col) for name, df in tables.items()},
        "_table",
    )
    amount_type = combined_df.schema[amount_col].dataType
    counts, sums = {}, {}
    for name in tables:
        is_from_table = F.col("_table") == name
        counts[f"{name}_rows"] = F.count_if(is_from_table)
        sums[f"{name}_{amount_col}"] = F.zeroifnull(
            F.sum(F.when(is_from_table, F.col(amount_col)))
        ).cast(amount_type)
    totals_df = combined_df.groupBy(group_col).agg(
        *[expr.alias(name) for name, expr in (counts | sums).items()]
    )
    matches = (F.least(*counts) == F.greatest(*counts)) & (
        F.least(*sums) == F.greatest(*sums)
    )
    return totals_df.withColumn("matches", matches)
