from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, length, row_number

from shelfmark.functions.draws import RandomColumnGenerator
from shelfmark.operators.sampling import sample_parent_keys, stratified_sample
from tests.support import collect_multiset, make_df, rows

DRAWS = RandomColumnGenerator("id", 42)


def test_sparse_parent_keys_are_sampled_uniformly(split_spark):
    keys = [-(2**62), 1, 2, 2**62]
    parent_df = make_df(split_spark, [(key,) for key in keys], "key long")
    key_counts = Counter(
        row.key
        for row in sample_parent_keys(
            split_spark.range(10_000), parent_df, "key", DRAWS
        ).collect()
    )
    assert sorted(key_counts) == keys and key_counts.total() == 10_000
    assert all(abs(count - 2500) < 200 for count in key_counts.values())


def test_sampling_depends_on_seed_and_not_on_partitioning(split_spark):
    child_df = split_spark.range(500)
    parent_df = split_spark.range(0, 90, 3).toDF("key")
    baseline = collect_multiset(sample_parent_keys(child_df, parent_df, "key", DRAWS))
    assert baseline == collect_multiset(
        sample_parent_keys(
            child_df.repartition(3), parent_df.repartition(5), "key", DRAWS
        )
    )
    assert baseline != collect_multiset(
        sample_parent_keys(child_df, parent_df, "key", RandomColumnGenerator("id", 43))
    )


def test_sampled_key_is_null_when_parent_is_empty(spark):
    assert rows(
        sample_parent_keys(spark.range(1), spark.range(0).toDF("key"), "key", DRAWS)
    ) == [(0, None)]


def test_stratified_sample_matches_window_based_reference(split_spark):
    population_df = split_spark.range(50_000).withColumn(
        "stratum", length(col("id").cast("string"))
    )
    stratum_window = Window.partitionBy("stratum")
    stratum_size = F.count("*").over(stratum_window)
    expected_df = (
        population_df.withColumn(
            "place", row_number().over(stratum_window.orderBy(DRAWS.bits("sample")))
        )
        .withColumns(
            {
                "quota": ceil(stratum_size / 100),
                "weight": stratum_size / ceil(stratum_size / 100),
            }
        )
        .where("place <= quota")
        .select("id", "stratum", "weight")
    )
    assert collect_multiset(
        stratified_sample(population_df.repartition(5), "stratum", 100, DRAWS)
    ) == collect_multiset(expected_df)
