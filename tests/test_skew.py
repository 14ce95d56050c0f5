import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martwright.operators.skew import add_row_number, skew_join
from tests.support import to_multiset, frame, get_physical_plan, setting

ROW_COUNT = 24_000


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame: 1/3 of rows are hot-key duplicates, 1/6 have a null key and 1/6 an unmatched key."""
    key_expr = "CASE WHEN id % 6 < 2 THEN 'hot' WHEN id % 6 = 2 THEN NULL WHEN id % 6 = 3 THEN 'alone' ELSE string(id) END"
    return spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        f"{key_expr} AS k", "if(id % 6 < 2, 0, id) AS n"
    )


@pytest.fixture(scope="module")
def partners(spark):
    rows = [
        ("hot", 0),
        ("hot", 1),
        (None, 2),
        ("4", 3),
        ("5", 9),
        ("unused", 5),
        ("unused", 5),
    ]
    return frame(spark, "k string, v int", rows)


def largest_task_share(df):
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        partition_sizes = (
            df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), *map(F.max, df.columns))
            .collect()
        )
    return max(row[1] for row in partition_sizes) / sum(
        row[1] for row in partition_sizes
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("input_partitions", [1, 16])
@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "semi", "anti"])
def test_salted_join_matches_unsalted_join(lopsided, partners, how, input_partitions):
    salted = skew_join(lopsided.coalesce(input_partitions), partners, ["k"], how)
    unsalted = lopsided.join(partners, "k", how)
    assert "_salt" in get_physical_plan(salted)
    assert salted.columns == unsalted.columns
    assert to_multiset(salted) == to_multiset(unsalted)


@pytest.mark.usefixtures("nothing_is_small")
def test_salted_join_applies_extra_join_condition(lopsided, partners):
    salted = skew_join(lopsided, partners, ["k"], also=F.col("n") >= F.col("v"))
    unsalted = lopsided.join(
        partners, (lopsided.k == partners.k) & (lopsided.n >= partners.v), "left"
    )
    assert to_multiset(salted) == to_multiset(unsalted.select(lopsided.k, "n", "v"))


@pytest.mark.usefixtures("nothing_is_small")
def test_salted_join_distributes_hot_key_duplicates(lopsided, partners):
    assert largest_task_share(lopsided.join(partners, "k", "left")) >= 0.5
    assert largest_task_share(skew_join(lopsided, partners, ["k"])) < 0.3


@pytest.mark.usefixtures("nothing_is_small")
def test_salted_join_distributes_hot_key_from_single_input_partition(spark, partners):
    df = spark.range(ROW_COUNT, numPartitions=1).withColumn(
        "k", F.when(F.col("id") >= 0, "hot")
    )
    assert largest_task_share(skew_join(df, partners, ["k"])) < 0.3


@pytest.mark.usefixtures("nothing_is_small")
def test_fan_out_join_distributes_rows_from_single_input_partition(lopsided, partners):
    joined = skew_join(lopsided.coalesce(1), partners, ["k"], "right", fans_out=True)
    assert to_multiset(joined) == to_multiset(lopsided.join(partners, "k", "right"))
    assert largest_task_share(joined) < 0.4


def test_small_table_is_broadcast_without_salting(lopsided, partners):
    plan = get_physical_plan(skew_join(lopsided, partners, ["k"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_add_row_number_matches_window_function(lopsided):
    df = lopsided.withColumn("day", F.nullif(F.col("n") % 5, F.lit(3)))
    order_by = [F.desc_nulls_last("day"), "n"]
    expected = df.withColumn(
        "place", F.row_number().over(Window.partitionBy("k").orderBy(*order_by))
    )
    assert to_multiset(add_row_number(df, ["k"], order_by, "place")) == to_multiset(
        expected
    )


def test_add_row_number_distributes_single_group_across_partitions(spark):
    df = spark.range(ROW_COUNT).withColumn("k", F.lit(None).cast("string"))
    numbered = add_row_number(df, ["k"], ["id"], "place")
    assert numbered.where("place <> id + 1").isEmpty()
    assert largest_task_share(numbered) < 0.3
