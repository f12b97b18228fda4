"""Candidate pairs of set classes (``kind``) that share several frequent members, without a full self-join per member.

Every class sorts its members in the same order, rarest first. Two classes that share members a, b and c both
appear in groups (a), (a, b) and (a, b, c). A small group is self-joined directly. An oversized group is split
by the next member, and emits only the pairs for which its prefix already meets the minimum overlap. A class is
pruned from a group once it has too few remaining members to qualify. This applies prefix filtering (Chaudhuri,
Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning", 2006) at every depth.

Splitting stops when it no longer reduces the pair count, or would generate more rows than it saves, and the
remaining groups are self-joined as they are. The settings therefore affect only the cost, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    least,
    lit,
    row_number,
    stack,
    struct,
    xxhash64,
)

from shelfmark.functions.arithmetic import coalesce_zero
from shelfmark.operators.frames import materialize, union_by_name
from shelfmark.operators.joins import lookup_join, with_group_aggregates
from shelfmark.operators.ranking import top_per_group


def _pair_within_groups(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair distinct classes within each ``group`` and add ``most``, an upper bound on their overlap.

    Relies on Spark to split the skewed partitions of a large group.
    """
    candidates = right.select(
        "group",
        *(col(name).alias(f"other_{name}") for name in ("kind", "size", "left")),
    )
    pairs = left.join(candidates, "group").where(col("kind") != col("other_kind"))
    return pairs.withColumn("most", col("depth") + least("left", "other_left"))


def _estimate_costs(oversized_groups: DataFrame) -> tuple[float, float]:
    """Estimate the number of pairs in these groups, and the number of rows that splitting them would generate."""
    child_rows = col("left") + least(lit(0), col("depth") + 1 - col("needed"))
    return tuple(
        oversized_groups.agg(
            *(
                coalesce_zero(F.sum(cost.cast("double")))
                for cost in (col("crowd"), child_rows)
            )
        ).first()
    )


def _generate_pruned_pairs(
    leaf_entries: DataFrame, qualified_entries: DataFrame, top_k: int
) -> DataFrame:
    """Generate pairs using only the smallest classes of each split group, and prune those that cannot reach the top k.

    A group with more than ``top_k`` classes guarantees each of them that many matches of a known minimum similarity.
    """
    smallest = materialize(
        top_per_group(qualified_entries, ["group"], ["size", "set_id"], top_k + 1)
    )
    cutoff_sizes = smallest.where(col("position") == top_k + 1).select(
        "group", col("size").alias("other_size")
    )

    def similarity(overlap_col: str) -> Column:
        return col(overlap_col) / (col("size") + col("other_size"))

    lower_bound = F.max(struct(similarity("depth").alias("likeness"), "depth")).alias(
        "sure"
    )
    lower_bounds = materialize(
        lookup_join(qualified_entries, cutoff_sizes, "group", spread_by="kind")
        .groupBy("kind")
        .agg(lower_bound)
    )
    probes = lookup_join(
        union_by_name([leaf_entries, qualified_entries]),
        lower_bounds,
        "kind",
        "left",
        spread_by="group",
    )
    is_dominated = (similarity("most") < col("sure.likeness")) & (
        col("most") <= col("sure.depth")
    )
    return _pair_within_groups(probes, union_by_name([leaf_entries, smallest])).where(
        ~is_dominated.eqNullSafe(True)
    )


@dataclass(frozen=True)
class CombinationSearch:
    """Candidate search that splits groups larger than ``small_group``, unless they total at most ``few_pairs`` pairs."""

    small_group: int = 8
    few_pairs: int = 200_000

    def pairs(
        self,
        memberships: DataFrame,
        min_overlap: Callable[[str], Column],
        top_k: int | None,
    ) -> DataFrame:
        """Return candidate pairs (``kind``, ``other_kind``), including all with enough overlap. May contain duplicates.

        ``memberships`` has one row per ``kind`` and member ``rarity``, with the ``size`` and ``set_id`` of the
        class's smallest set and the minimum overlap ``needed`` for any match. ``min_overlap`` returns the
        required overlap for a match whose size is in the named column. With ``top_k``, a pair is only
        guaranteed to be included if it can be among the top k matches of one of the class's sets.
        """
        entries = self._groups(memberships)
        leaf_entries = entries.where(~col("is_split"))
        # Classes that share more than a split group's prefix are paired again at a deeper level.
        qualified_entries = entries.where(
            col("is_split") & (col("needed") <= col("depth"))
        ).withColumn("left", lit(0))
        qualifies = col("most") >= min_overlap("other_size")
        if top_k is not None:
            return (
                _generate_pruned_pairs(leaf_entries, qualified_entries, top_k)
                .where(qualifies)
                .select("kind", "other_kind")
            )
        # In any qualifying pair, the smaller class also meets the minimum overlap for its own size.
        pairs = _pair_within_groups(
            union_by_name(
                [
                    leaf_entries,
                    qualified_entries.where(min_overlap("size") <= col("depth")),
                ]
            ),
            union_by_name([leaf_entries, qualified_entries]),
        )
        smaller_first = array("size", "kind") < array("other_size", "other_kind")
        both_directions = stack(
            lit(2), "kind", "other_kind", "other_kind", "kind"
        ).alias("kind", "other_kind")
        return pairs.where(qualifies & smaller_first).select(both_directions)

    def _groups(self, memberships: DataFrame) -> DataFrame:
        """Return a row per class and prefix ``group`` of length ``depth``. ``left`` counts the members after the prefix."""
        reverse_window = Window.partitionBy("kind").orderBy(desc("rarity"))
        memberships = materialize(
            memberships.withColumn("left", row_number().over(reverse_window) - 1)
        )
        next_members = memberships.select(
            "kind", "rarity", col("left").alias("then_left")
        )
        entries = memberships.withColumn("group", xxhash64("rarity")).drop("rarity")
        levels = []
        group_size = F.count("*").alias("crowd")
        is_oversized = col("crowd") > self.small_group
        prev_pair_count = math.inf
        for depth in count(1):
            candidates = entries.where(depth + col("left") >= col("needed")).withColumn(
                "depth", lit(depth)
            )
            entries = materialize(
                with_group_aggregates(
                    candidates, ["group"], group_size, spread_by="kind"
                )
            )
            pair_count, split_row_count = _estimate_costs(entries.where(is_oversized))
            if pair_count < prev_pair_count:
                levels.append(entries)
            if (
                not max(self.few_pairs, split_row_count * self.small_group)
                < pair_count
                < prev_pair_count
            ):
                return union_by_name(levels).withColumn(
                    "is_split", is_oversized & (col("depth") < len(levels))
                )
            prev_pair_count = pair_count
            entries = (
                lookup_join(
                    entries.where(is_oversized), next_members, "kind", spread_by="group"
                )
                .where(col("then_left") < col("left"))
                .withColumns(
                    {"group": xxhash64("group", "rarity"), "left": col("then_left")}
                )
                .drop("crowd", "rarity", "then_left")
            )
