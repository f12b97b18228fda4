import pytest
from pyspark.sql.functions import col, count_if, expr, spark_partition_id, when

from shelfmark.operators.joins import (
    HotKeyDetector,
    KeySalter,
    fits_broadcast,
    flag_orphans,
    lookup_join,
    chained_lookup_join,
    filter_by_batch_keys,
    repeated_lookup,
)
from tests.support import collect_multiset, make_df

NUM_ROWS = 30_000


def skewed(spark):
    """Return a skewed child DataFrame and its parent.

    A third of the child rows have key 7 and a ninth have a null key. Keys of 900 and above have no parent row.
    """
    key = when(col("id") % 3 == 0, 7).when(col("id") % 9 != 1, col("id") % 1000)
    return spark.range(NUM_ROWS).withColumn("key", key), spark.range(900).selectExpr(
        "id AS key", "id * 2 AS detail"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(split_spark, how):
    df, parent_df = skewed(split_spark)
    assert collect_multiset(
        lookup_join(df, parent_df, "key", how, spread_by="id")
    ) == collect_multiset(df.join(parent_df, "key", how))


def test_detects_only_keys_that_would_skew_a_partition(split_spark):
    df, _ = skewed(split_spark)
    assert len(HotKeyDetector(df, "key").hashes("key")) == 2
    assert not HotKeyDetector(df.where("key <> 7"), "key").hashes("key")


def test_detects_all_hot_keys_above_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    df = session.range(6_000_000, numPartitions=2).selectExpr("id % 1500 AS key")
    assert len(HotKeyDetector(df, "key").hashes("key")) == 1500


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_small_input_filters_parent_with_broadcast_join_before_shuffle(spark, how):
    df = make_df(spark, [(1, 5), (2, -1), (3, None)], "id long, key long")
    parent_df = spark.range(10**7).toDF("key")
    joined_df = lookup_join(df, parent_df, "key", how, spread_by="id")
    assert (
        sorted(row.id for row in joined_df.collect())
        == {"left": [1, 2, 3], "left_semi": [1], "left_anti": [2, 3]}[how]
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString().splitlines()
    lines_above_scans = [
        plan[index - 2 : index]
        for index, line in enumerate(plan)
        if "Range (0, 10000000" in line
    ]
    assert lines_above_scans and all(
        "BroadcastHashJoin" in "".join(lines) for lines in lines_above_scans
    )


def test_hot_key_is_distributed_across_all_partitions(split_spark):
    joined_df = lookup_join(
        *skewed(split_spark), "key", "left", spread_by="id"
    ).withColumn("task", spark_partition_id())
    hot_key_counts = [
        row[1]
        for row in joined_df.groupBy("task").agg(count_if(col("key") == 7)).collect()
    ]
    assert (
        len(hot_key_counts) == 4
        and 0 < min(hot_key_counts)
        and max(hot_key_counts) < sum(hot_key_counts) / 2
    )


def test_salt_count_scales_with_key_frequency(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "100")
    df = session.range(300_000).selectExpr("id", "if(id % 3 = 0, -1, id % 100) AS key")
    num_salts = KeySalter(["key"], "id", HotKeyDetector(df, "key"))._salts()
    salt_counts = dict(
        session.range(-1, 101).toDF("key").select("key", num_salts).collect()
    )
    assert (
        salt_counts.pop(-1) == 1024
        and salt_counts.pop(100) == 1
        and set(salt_counts.values()) <= {4, 16, 64}
    )


def test_fits_broadcast_respects_session_threshold(spark, split_spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(split_spark.range(1))


def test_repeated_lookup_supports_multiple_parent_tables(split_spark):
    df, parent_df = skewed(split_spark)
    with repeated_lookup(df, "key", spread_by="id") as join:
        for lookup_df in (parent_df, parent_df.where("key < 10")):
            assert collect_multiset(join(lookup_df)) == collect_multiset(
                df.join(lookup_df, "key")
            )


@pytest.mark.parametrize("session", ["spark", "split_spark"])
def test_flags_unmatched_non_null_keys_as_orphans(request, session):
    df, parent_df = skewed(request.getfixturevalue(session))
    expected_df = df.withColumn("flag", expr("key >= 900 AND key IS NOT NULL"))
    assert collect_multiset(
        flag_orphans(df, parent_df, "key", "flag", spread_by="id")
    ) == collect_multiset(expected_df)


def test_filter_by_batch_keys_keeps_only_matching_rows(spark):
    table_df = spark.range(100)
    batch_df = make_df(spark, [(3,), (50,), (400,)], "id long")
    assert sorted(collect_multiset(filter_by_batch_keys(table_df, batch_df, "id"))) == [
        (3,),
        (50,),
    ]
    assert filter_by_batch_keys(table_df, batch_df.limit(0), "id").isEmpty()


def test_chained_lookup_matches_two_plain_joins(split_spark):
    df, first_lookup_df = skewed(split_spark)
    df = df.withColumn("other", expr("nullif(id % 37, 5)"))
    second_lookup_df = split_spark.range(32).selectExpr(
        "id % 30 AS other", "string(id) AS text"
    )
    expected_df = df.join(first_lookup_df, "key", "left").join(
        second_lookup_df, "other", "left"
    )
    joined_df = chained_lookup_join(
        df, first_lookup_df, "key", second_lookup_df, "other", spread_by="id"
    )
    assert collect_multiset(joined_df.select(*expected_df.columns)) == collect_multiset(
        expected_df
    )
