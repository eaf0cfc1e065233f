"""Test that skew-resistant operators match native Spark results and distribute hot keys across partitions."""

import re
from datetime import datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    expr,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
)

from listenlake.operators import grouping, ordering
from listenlake.operators.hierarchy import resolve_roots
from listenlake.operators.joins import (
    absent_from,
    join_lookups,
    optional,
    present_in,
    required,
)
from listenlake.operators.merge import select_new_records
from listenlake.operators.ordering import nulls_last, with_window_measures
from listenlake.operators.subqueries import above_all, above_any
from listenlake.operators.timeseries import centered_mean
from tests.support import (
    assert_rows_match,
    create_df,
    get_formatted_plan,
    settings,
    to_sorted_tuples,
)

ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the keys are 1 and a sixth are null. Shuffle partitions are fixed at 32."""
    df = spark.range(ROWS, numPartitions=32).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 6 <> 1 THEN id % 997 END AS key",
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 5 <> 0 THEN hash(id) % 200 END AS value",
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        yield df


def get_largest_partition_share(df):
    partition_counts = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].value_counts()
    )
    return max(partition_counts.field("counts").to_pylist()) / ROWS


@pytest.mark.parametrize("lookup", [optional, required, present_in, absent_from])
def test_salted_lookup_matches_native_join_and_balances_partitions(
    spark, skewed, as_if_large, lookup
):
    lookup_spec = lookup(
        spark.range(900).selectExpr("int(id) AS key", "-id AS found"), "key"
    )
    joined_df = join_lookups(skewed, lookup_spec)
    assert_rows_match(joined_df, skewed.join(lookup_spec.table, "key", lookup_spec.how))
    assert "Broadcast" not in get_formatted_plan(joined_df)
    assert get_largest_partition_share(joined_df) < 0.1


@pytest.mark.parametrize(
    "lookup, shuffles",
    [(optional, 3), (required, 3), (present_in, 4), (absent_from, 4)],
)
def test_lookups_with_nested_keys_share_a_shuffle_unless_one_filters(
    spark, skewed, as_if_large, lookup, shuffles
):
    single_key_lookup = optional(
        spark.range(900).selectExpr("int(id) AS key", "-id AS found"), "key"
    )
    pairs_df = spark.range(50_000).selectExpr(
        "id DIV 500 AS value", "int(id % 500) AS key", "id AS pair"
    )
    composite_key_lookup = lookup(pairs_df, "value", "key")
    joined_df = join_lookups(skewed, single_key_lookup, composite_key_lookup)
    assert_rows_match(
        joined_df,
        skewed.join(single_key_lookup.table, "key", "left").join(
            composite_key_lookup.table, ["value", "key"], composite_key_lookup.how
        ),
    )
    assert (
        len(re.findall(r"\(\d+\) Exchange", get_formatted_plan(joined_df))) == shuffles
    )
    assert get_largest_partition_share(joined_df) < 0.1


def test_lookup_table_is_broadcast_only_within_threshold(spark, skewed):
    def get_join_plan(num_rows):
        return get_formatted_plan(
            join_lookups(skewed, optional(spark.range(num_rows).toDF("key"), "key"))
        )

    assert "BroadcastHashJoin" in get_join_plan(1000)
    assert "Broadcast" not in get_join_plan(10**10)


@pytest.mark.parametrize("by", [[], ["key"], ["id"]])
def test_window_measures_match_native_windows_and_balance_partitions(skewed, by):
    actual_df = with_window_measures(
        skewed,
        by=by,
        order=[*nulls_last("value"), "id"],
        number=ordering.row_number(),
        rank=ordering.dense_rank("value"),
        so_far=ordering.running_sum("value"),
        before=ordering.lag("value"),
        after=ordering.lead("value"),
        size=ordering.group_size(),
        total=ordering.group_sum("value"),
        largest=ordering.group_max("value"),
    )
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy(asc_nulls_last("value"), "id")
    expected_df = skewed.select(
        "*",
        row_number().over(ordered_window),
        dense_rank().over(group_window.orderBy(asc_nulls_last("value"))),
        coalesce(F.sum("value").over(ordered_window), lit(0)),
        lag("value").over(ordered_window),
        lead("value").over(ordered_window),
        *[
            aggregate.over(group_window)
            for aggregate in (count("*"), F.sum("value"), F.max("value"))
        ],
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)
    assert get_largest_partition_share(actual_df) < 0.12


def test_window_measures_support_large_shuffle_partition_counts(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        numbered_df = with_window_measures(
            spark.range(ROWS),
            order=[ordering.descending("id")],
            number=ordering.row_number(),
        )
    assert_rows_match(numbered_df, [(key, ROWS - key) for key in range(ROWS)])


def test_centered_mean_splits_hot_timestamp_across_partitions(skewed):
    timestamped_df = skewed.withColumn(
        "at",
        expr(
            "timestamp_ntz'2024-01-01 00:00:00.000001' + make_dt_interval(0, int(key))"
        ),
    )
    means_df = centered_mean(
        timestamped_df,
        row_id="id",
        time="at",
        value="value",
        reach=timedelta(hours=2),
        name="mean",
    )
    (expected,) = timestamped_df.filter("key <= 3").agg(avg("value")).first()
    hot_timestamp_means = {
        row.mean
        for row in means_df.collect()
        if row.at == datetime(2024, 1, 1, 1, 0, 0, 1)
    }
    assert hot_timestamp_means == {expected}
    assert get_largest_partition_share(means_df) < 0.2


def test_sorted_concat_preserves_order_across_chunks(skewed):
    strings_df = skewed.select(
        col("key").isNull().alias("key"), col("value").cast("string")
    )
    with mock.patch.object(grouping, "_VALUES_PER_PIECE", 7):
        actual_df = grouping.sorted_concat(
            strings_df, key="key", value="value", separator="|", name="line"
        )
    expected_df = strings_df.groupBy("key").agg(
        array_join(sort_array(collect_list("value")), "|").alias("line")
    )
    assert_rows_match(actual_df, expected_df)


def test_top_k_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = get_formatted_plan(ordering.top_k_per_group(skewed, "key", 3, desc("id")))
    assert re.search(r"row_number\(\), 3, Partial", plan)


def test_resolve_roots_handles_deep_chains_cycles_and_orphans(spark):
    chain = [(i, i - 1 if i else None) for i in range(300)]
    unrooted_nodes = [
        (-1, -1),
        (-2, -3),
        (-3, -4),
        (-4, -2),
        (-5, -2),
        (-6, 777),
        (-7, -6),
    ]
    roots_df = resolve_roots(
        create_df(spark, "id bigint, parent_id bigint", chain + unrooted_nodes)
    )
    assert_rows_match(
        roots_df,
        [(i, 0, i) for i, _ in chain] + [(i, None, None) for i, _ in unrooted_nodes],
    )


@pytest.mark.parametrize(
    ("values", "beat_all", "beat_any"),
    [
        ([], [None, 1, 3], []),
        ([1, 2], [3], [3]),
        ([0, None], [], [1, 3]),
        ([None], [], []),
    ],
)
def test_all_and_any_follow_sql_semantics_for_empty_sets_and_nulls(
    spark, values, beat_all, beat_any
):
    subquery_df = create_df(spark, "n int", [(value,) for value in values])
    df = create_df(spark, "x int", [(None,), (1,), (3,)])
    assert_rows_match(
        df.filter(above_all(col("x"), subquery_df, "n")), [(x,) for x in beat_all]
    )
    assert_rows_match(
        df.filter(above_any(col("x"), subquery_df, "n")), [(x,) for x in beat_any]
    )


def test_select_new_records_supports_nullable_non_unique_keys(spark):
    genres_df = create_df(
        spark, "id bigint, name string", [(1, "Rock"), (2, "Rock"), (3, None)]
    )
    incoming_rows = [
        (1, "Rock"),
        (2, "Folk"),
        (3, "Folk"),
        (4, None),
        (4, None),
        (5, None),
        (6, "rock"),
    ]
    new_records_df = select_new_records(
        genres_df,
        create_df(spark, "seq int, name string", incoming_rows),
        ["name"],
        position="seq",
    )
    assert to_sorted_tuples(new_records_df) == [
        (2, "Folk"),
        (4, None),
        (5, None),
        (6, "rock"),
    ]
