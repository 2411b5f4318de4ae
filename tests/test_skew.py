"""Tests that skew-resistant operators match their standard equivalents and spread hot keys across partitions."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyweir.errors import SizeLimitError
from tallyweir.operators import skew
from tallyweir.operators.categories import with_category_codes
from tallyweir.operators.labels import drop_rare_categories
from tests.comparing import assert_same_rows
from tests.costs import cost_of


def make_skewed_df(spark, num_rows=6_000):
    """Build a DataFrame in which one account has half the rows and entry IDs span many buckets."""
    return spark.range(0, num_rows, 1, 8).select(
        F.when(F.col("id") % 2 == 0, 0)
        .otherwise(F.col("id") % 101)
        .alias("account_id"),
        ((F.col("id") - 500) * 9973).alias("entry_id"),
        F.date_from_unix_date(F.pmod(F.hash("id"), F.lit(5))).alias("day"),
        (F.hash("id", F.lit(1)) % 1_000_000).alias("value"),
    )


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_sums_match_window_function(spark):
    df = make_skewed_df(spark)
    account_window = Window.partitionBy("account_id")
    expected_df = df.select(
        "entry_id",
        F.sum("value").over(account_window.orderBy("day", "entry_id")).alias("sum"),
        F.sum("value").over(account_window).alias("sum_total"),
    )
    ordering = skew.order_by_date_and_id("day", "entry_id")
    result_df = skew.with_running_sums(
        df, ["account_id"], ordering, {"sum": F.col("value")}
    )
    assert_same_rows(result_df.select(*expected_df.columns), expected_df)


def test_serial_numbers_have_no_gaps_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = skew.with_serial_number(
        make_skewed_df(session), ["account_id", "entry_id"], "number", start=5
    )
    assert [row["number"] for row in sorted(numbered_df.collect())] == list(
        range(5, 6_005)
    )


def test_group_quantiles_are_exact(spark):
    df = make_skewed_df(spark)
    expected_df = df.groupBy("account_id").agg(
        F.percentile("value", 0.5).alias("quantile")
    )
    assert_same_rows(
        skew.compute_group_quantile(
            df, ["account_id"], "value", skew.order_by_cents("value"), 0.5
        ),
        expected_df,
    )


@pytest.mark.parametrize(("count", "fraction"), [(1, 0.95), (7, 0.05), (6_000, 0.95)])
def test_table_quantile_is_exact(spark, count, fraction):
    df = make_skewed_df(spark, count).select((F.col("value") / 7).alias("value"))
    expected = np.quantile([row[0] for row in df.collect()], fraction)
    assert skew.compute_table_quantile(df, "value", fraction) == pytest.approx(
        expected, rel=1e-12
    )


def test_skew_join_triggers_aqe_skew_handling_unlike_plain_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    df = make_skewed_df(session, 20_000)
    account_max_df = df.groupBy("account_id").agg(F.max("value").alias("highest"))

    def get_aggregation_plan(joined_df):
        return get_executed_plan(
            joined_df.groupBy("account_id", "day").agg(
                F.sum(F.col("highest") - F.col("value"))
            )
        )

    assert "skew=true" not in get_aggregation_plan(
        df.join(account_max_df, "account_id")
    )
    assert "skew=true" in get_aggregation_plan(
        skew.skew_join(df, account_max_df, ["account_id"])
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = skew.top_n_per_group(make_skewed_df(spark), ["account_id"], ["value"], 3)
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_executed_plan(top_df).splitlines()
    )


def test_tiled_cogroup_shuffles_rows_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sides = [
        skew.CogroupSide(make_skewed_df(session, num_rows), "entry_id", 1000)
        for num_rows in (300, 6_000)
    ]
    with cost_of(spark) as cost:
        cogrouped = skew.cogroup_in_tiles(*sides, key="account_id")
        result = cogrouped.applyInArrow(
            lambda _, right: right.select(["entry_id"]), "entry_id long"
        ).collect()
    assert len(set(result)) == len(result) == 6_000 and cost.shuffled_rows < 10_000


def test_collect_at_most_raises_above_limit(spark):
    assert len(skew.collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(SizeLimitError, match="more than 2 things"):
        skew.collect_at_most(spark.range(3), 2, "things")


def test_category_codes_from_join_match_inline_lookup(books):
    df = books.stored_categorized
    assert_same_rows(with_category_codes(df, inline_limit=3), with_category_codes(df))


def test_drop_rare_categories_does_not_shuffle_ledger(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(9).selectExpr("if(id < 5, 'common', 'rare') as category")
    filtered_df = drop_rare_categories(df, df)
    assert (
        "Exchange hashpartitioning" not in get_executed_plan(filtered_df)
        and filtered_df.count() == 5
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(books):
    scan_metadata = (
        books.cleaned_amounts._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .metadata()
    )
    assert "GreaterThanOrEqual(date_operation,2020-01-01)" in scan_metadata.apply(
        "PushedFilters"
    )
    assert "source_file" not in scan_metadata.apply("ReadSchema")
