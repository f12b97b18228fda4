from collections import Counter

import pytest
from pyspark.sql.functions import col

from shelfmark.llm import queries
from shelfmark.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.support import collect_by_doc_id, read_sample_texts
from tests.support import make_df, rows

SOURCED = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def corpus(spark):
    """Return ten-word documents and source weights. "big" and null have 1,000 words each, "small" and "unwanted" 100."""
    sources = ["big"] * 100 + [None] * 100 + ["small"] * 10 + ["unwanted"] * 10
    docs = [
        (doc_id, "a\tb\x0bc\xa0c d e f g h i\r\nj ", source)
        for doc_id, source in enumerate(sources)
    ]
    weights = [("big", 2.0), (None, 1.0), ("small", 5.0), ("absent", 9.0)]
    return make_df(
        spark, [*docs, (220, None, "big"), (221, " ", "blank")], SOURCED
    ), make_df(spark, weights, WEIGHTS)


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = make_df(
        spark, [(name,) for name in ("b", None, "🙂", "B", "￿", "b")], "source string"
    )
    assert dict(rows(assign_cyclic_weights(docs, (5, 2, 1)))) == {
        "B": 5,
        "b": 2,
        "￿": 1,
        "🙂": 5,
        None: 2,
    }


def test_plan_redistributes_capped_source_budget_and_is_deterministic(
    spark, split_spark
):
    columns = "source", "size", "target", "taken", "positions"
    docs, weights = corpus(split_spark)
    plan = collect_by_doc_id(
        plan_mix(docs.repartition(5), weights, 1.0, max_passes=2), *columns
    )
    assert plan == collect_by_doc_id(
        plan_mix(*corpus(spark), 1.0, max_passes=2), *columns
    )

    targets = {"big": 4000 / 3, None: 2000 / 3, "small": 200, "unwanted": 0, "blank": 0}
    assert {source: target for source, _, target, _, _ in plan} == pytest.approx(
        targets
    )
    for name, target in targets.items():
        assert (
            abs(
                sum(taken for source, _, _, taken, _ in plan if source == name) - target
            )
            < 10
        )
    assert {
        taken for source, size, _, taken, _ in plan if source == "big" and size
    } == {10, 20}
    assert sorted(position for *_, positions in plan for position in positions) == list(
        range(0, 2200, 10)
    )


def test_mix_matches_target_proportions_in_every_window(spark):
    mixed_rows = mix_sources(*corpus(spark), 1.0, max_passes=2).collect()
    assert len(mixed_rows) == 220 and [
        row.doc_id for row in mixed_rows if row.source == "big"
    ][:5] != list(range(5))
    for start in range(0, 220 - 33):
        source_counts = Counter(row.source for row in mixed_rows[start : start + 33])
        assert source_counts == pytest.approx({"big": 20, None: 10, "small": 3}, abs=1)


def test_oversized_budget_uses_max_passes_for_every_document(spark):
    docs, weights = corpus(spark)
    plan = plan_mix(
        docs.where("source = 'small'"), weights, 9.0, max_passes=3, size=col("doc_id")
    )
    assert collect_by_doc_id(plan, "taken") == [
        3 * doc_id for doc_id in range(200, 210)
    ]


def test_sample_mix_is_within_one_document_of_targets(spark, larger_sample):
    plan = queries.source_mix(spark, larger_sample).toPandas().sort_values("doc_id")
    assert list(plan["size"]) == [
        len(text.encode().split()) for text in read_sample_texts(larger_sample)
    ]
    assert (plan["taken"] <= 2 * plan["size"]).all()
    by_source = plan.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (by_source["size"] == by_source["source_size"]).all() and (
        by_source["target"] <= 2 * by_source["size"]
    ).all()
    assert by_source["target"].sum() == pytest.approx(1.5 * plan["size"].sum())
    assert (
        abs(by_source["taken"] - by_source["target"])
        <= plan.groupby("source")["size"].max()
    ).all()
