"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, randomly reordered on every pass. A document's virtual finish time is the
queue's cumulative token count, including that document, divided by the source's target. The queues are merged
by finish time and truncated at the token budget, so the target proportions hold throughout the mix.

Only sizes are sorted, never texts. Both running totals use range partitioning, which splits up large sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfmark.defaults import SEED
from shelfmark.functions.arithmetic import literal_array_element, coalesce_zero
from shelfmark.llm.documents import (
    join_doc_results,
    document_key,
    temp_column_name,
    text_or_empty,
)
from shelfmark.operators.frames import materialize, settled
from shelfmark.operators.joins import HotKeyDetector, lookup_join
from shelfmark.operators.numbering import number_rows, with_running_total


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"))


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    numbered = number_rows(
        materialize(docs.select("source").distinct()),
        "place",
        [asc_nulls_last("source")],
        0,
    )
    weight = literal_array_element(
        weight_cycle, "double", (col("place") % len(weight_cycle)).cast("int")
    )
    return numbered.select("source", weight.alias("weight"))


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("queue")


def _with_targets(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any shortfall among sources with spare capacity."""
    capacity = col("source_size") * max_passes
    weight = col("weight")
    tokens_per_weight = 0.0
    prev_saturated_count = None
    while True:
        is_saturated = capacity <= weight * tokens_per_weight
        saturated_count, allocated, remaining_weight = sources.agg(
            count_if(is_saturated),
            coalesce_zero(F.sum(when(is_saturated, capacity))),
            F.sum(when(~is_saturated, weight)),
        ).first()
        if saturated_count == prev_saturated_count or not remaining_weight:
            return sources.select(
                "queue",
                "source_size",
                least(capacity, weight * tokens_per_weight).alias("target"),
            )
        tokens_per_weight = max(
            tokens_per_weight, (budget - allocated) / remaining_weight
        )
        prev_saturated_count = saturated_count


def _schedule_samples(
    doc_sizes: DataFrame, sources: DataFrame, budget: float, max_passes: int, seed: int
) -> DataFrame:
    """Return one row per sampled ``doc`` and pass, with the ``position`` of its first token in the mix."""
    samples = (
        doc_sizes.where(col("tokens") > 0)
        .select(
            "doc",
            "queue",
            "tokens",
            explode(sequence(lit(1), lit(max_passes))).alias("pass"),
        )
        .withColumn("draw", xxhash64(lit(seed), "pass", "doc"))
    )
    samples = materialize(
        with_running_total(
            samples, "through", "tokens", ["queue", "pass", "draw", "doc"]
        )
    )
    queue_offsets = samples.groupBy("queue").agg(
        F.min(col("through") - col("tokens")).alias("start")
    )
    queue_targets = materialize(
        queue_offsets.join(sources.where(col("target") > 0), "queue")
    )
    finish_times = lookup_join(
        samples, queue_targets, "queue", spread_by="draw"
    ).select(
        "doc",
        "pass",
        "tokens",
        ((col("through") - col("start")) / col("target")).alias("finish"),
    )
    merged = with_running_total(
        finish_times, "spent", "tokens", ["finish", "doc", "pass"]
    )
    return merged.where(col("spent") <= budget).select(
        "doc", (col("spent") - col("tokens")).alias("position")
    )


@settled
def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_passes: int,
    size: Column | None,
    seed: int,
) -> DataFrame:
    if budget_share < 0 or max_passes < 1:
        raise ValueError(
            "The budget cannot be negative, and a source is passed over at least once."
        )
    size = greatest(word_count() if size is None else size, lit(0)).cast("long")
    doc_sizes = materialize(
        docs.groupBy(document_key("source"), _null_safe_source_key()).agg(
            F.max(size).alias("size"), (F.max(size) * count("*")).alias("tokens")
        )
    )
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("queue").agg(F.sum("tokens").alias("source_size"))
    sources = materialize(
        source_sizes.join(source_weights, "queue", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    budget = budget_share * sources.agg(coalesce_zero(F.sum("source_size"))).first()[0]
    sources = _with_targets(sources, budget, max_passes)

    schedule = _schedule_samples(doc_sizes, sources, budget, max_passes, seed)
    doc_positions = schedule.groupBy("doc").agg(
        sort_array(collect_list("position")).alias("positions")
    )
    plan = lookup_join(
        doc_sizes.join(doc_positions, "doc", "left"),
        sources,
        "queue",
        spread_by="doc",
        hot=HotKeyDetector(doc_sizes, "queue"),
    )
    positions = coalesce("positions", array().cast("array<long>"))
    sampled_tokens = col("size") * F.size(positions)
    return plan.select(
        "doc",
        "size",
        "source_size",
        "target",
        sampled_tokens.alias("taken"),
        positions.alias("positions"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_passes: int = 1,
    size: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Annotate each row with its sampling plan for a budget of ``budget_share`` times the total token count.

    ``weights`` has a ``weight`` per ``source``, and each document is sampled at most ``max_passes`` times.
    Adds ``size`` (token count, in words by default), the source's ``source_size`` and ``target``, ``taken``
    (tokens sampled, including repeats) and ``positions`` (the start offset of each sample in the mix).

    Null is a valid source. A source with a missing, null or non-positive weight has target 0. Documents with
    no tokens are never sampled. Documents are never truncated, so a source falls short of its target by less
    than one document. Duplicate rows each count and are sampled together. Ties in finish time are broken by id.
    If all sources are exhausted, the mix is smaller than the budget. The result is deterministic regardless
    of partitioning.
    """
    return join_doc_results(
        docs,
        _build_mix_plan(docs, weights, budget_share, max_passes, size, seed),
        document_key("source"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_passes: int = 1,
    size: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Return the rows of ``docs`` sampled by ``plan_mix``, once per sample and ordered by position in the mix."""
    position_col = temp_column_name()
    plan = _build_mix_plan(docs, weights, budget_share, max_passes, size, seed).select(
        "doc", col("positions").alias(position_col)
    )
    samples = join_doc_results(docs, plan, document_key("source")).withColumn(
        position_col, explode(position_col)
    )
    return samples.orderBy(position_col).drop(position_col)
