"""Test the row numbering, lead and ranking operators against the single-task window functions they replace."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lead, rank, row_number, struct

from shelfmark.operators.numbering import (
    get_max_key,
    number_rows,
    with_next_row,
    with_running_total,
)
from shelfmark.operators.ranking import top_per_group, with_rank
from tests.support import collect_multiset


@pytest.fixture
def values(split_spark):
    return split_spark.range(10_000).selectExpr(
        "id",
        "least(id % 5, 2) AS team",
        "cast((hash(id) % 700) * 12.34 AS decimal(18,2)) AS value",
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(values, partitions):
    order_by = [desc("value"), "id"]
    expected_df = values.withColumn(
        "n", row_number().over(Window.orderBy(*order_by)) + 2**40 - 1
    )
    assert collect_multiset(
        number_rows(values.repartition(partitions), "n", order_by, start=2**40)
    ) == collect_multiset(expected_df)


def test_numbering_handles_empty_input(values):
    empty_df = values.limit(0)
    assert number_rows(empty_df, "n", ["id"]).isEmpty()
    assert get_max_key(empty_df, "id") == 0


def test_running_total_accumulates_across_range_partitions(values):
    expected_df = values.withColumn(
        "total", F.sum("id").over(Window.orderBy("team", "value", "id"))
    )
    assert collect_multiset(
        with_running_total(values, "total", "id", ["team", "value", "id"])
    ) == collect_multiset(expected_df)
    assert with_running_total(values.limit(0), "total", "id", ["id"]).isEmpty()


def test_next_row_matches_lead_across_blocks_and_partitions(values):
    expected_df = values.withColumn(
        "next", lead(struct("id")).over(Window.orderBy("team", "value", "id"))
    )
    assert collect_multiset(
        with_next_row(values, ["team", "value", "id"], ["id"])
    ) == collect_multiset(expected_df.where("next IS NOT NULL"))


@pytest.mark.parametrize("within", [[], ["team"]])
@pytest.mark.parametrize("band_width", [None, 1000])
def test_ties_share_a_rank_and_leave_a_gap(values, within, band_width):
    expected_df = values.withColumn(
        "rank", rank().over(Window.partitionBy(*within).orderBy(desc("value")))
    )
    assert collect_multiset(
        with_rank(
            values, "rank", "value", within, spread_by="id", band_width=band_width
        )
    ) == collect_multiset(expected_df)


def test_top_per_group_applies_partial_limit_before_shuffle(values, capsys):
    top_df = top_per_group(values, ["team"], [desc("value"), "id"], 3)
    top_df.explain()
    assert "3, Partial" in capsys.readouterr().out
    assert sorted(row.position for row in top_df.collect()) == [
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        3,
    ]
