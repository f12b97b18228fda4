"""Exact set similarity joins over rows of ``set_id`` and ``member``.

A self-join on a member is quadratic in its frequency, so members are split into two classes. A *rare* member
appears in a bounded number of sets, so counting overlaps on rare members is linear in the input. *Common*
members are only looked up for existing candidate pairs. Sets with identical common members form an
equivalence class, called a *kind*, and share that work.

Candidate pairs far outnumber result pairs, so as few as possible take part in joins. During the search, each set is
identified by ``place``, a surrogate key that encodes its size and which of the most frequent members it contains. When
that determines a pair's overlap, the counting task has the exact value. Original ids are resolved only for the result.

The remaining pairs share only common members. They are found at the kind level, by recursively partitioning the
kinds that contain a member by their next shared member; see ``combinations.py``. There are no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from shelfmark.functions.arithmetic import ceil_divide, coalesce_zero
from shelfmark.operators.combinations import CombinationSearch
from shelfmark.operators.frames import (
    COMPACT_CODEC,
    materialize,
    union_by_name,
    partition_count_by_rows,
)
from shelfmark.operators.joins import HotKeyDetector, lookup_join, with_group_aggregates
from shelfmark.operators.meetings import SizeIndex, count_meetings, list_larger_holders
from shelfmark.operators.numbering import number_rows
from shelfmark.operators.ranking import top_per_group

# The columns that describe a set, in comparison order, and their aliases for the other side of a pair.
_SET_COLUMNS = ("size", "set_id", "common", "kind")
_OTHER_SET_ALIASES = dict(
    zip(
        _SET_COLUMNS,
        ("other_size", "other_id", "other_common", "other_kind"),
        strict=True,
    )
)
_KIND_COLUMNS = ("kind", "other_kind")
_LARGER_SETS_SCHEMA = "place long, lane long, larger binary"

# Common members are detected in a sample sized to contain about this many rows of the least frequent one.
SAMPLED_SETS_PER_MEMBER = 50

# Maximum number of common members encoded in ``place``. With the flag bit, this adds at most a byte per encoded delta.
MAX_MASK_MEMBERS = 6


@dataclass(frozen=True)
class _MemberBitmask:
    """Bitmask in the low bits of ``place``, with one bit for each of the most frequent of the ``common_members``.

    An extra bit flags sets that contain other common members, or enough to qualify on common members alone.
    """

    common_members: int
    min_shared: int

    @property
    def _marked(self) -> int:
        return min(self.common_members, MAX_MASK_MEMBERS)

    @property
    def _width(self) -> int:
        return self._marked + (
            self.common_members > min(MAX_MASK_MEMBERS, self.min_shared - 1)
        )

    def of_member(self) -> Column:
        bit_index = (col("rarity") - (self.common_members - self._marked)).cast("int")
        return when(
            bit_index >= 0, call_function("shiftleft", lit(1), bit_index)
        ).otherwise(0)

    def added_to(self, row_number: Column) -> Column:
        is_flagged = (col("common") > bit_count("marks")) | (
            col("common") >= self.min_shared
        )
        bits = col("marks") + is_flagged.cast("int") * 2**self._marked
        return row_number * 2**self._width + bits % 2**self._width

    def shared(self, place: str, other_place: str) -> Column:
        """Return the number of common members that two sets share, or null if both are flagged."""
        shared_bits = col(place).bitwiseAND(col(other_place)) % 2**self._width
        return when(shared_bits < 2**self._marked, bit_count(shared_bits))


@dataclass(frozen=True)
class OverlapSearch:
    """Finds set pairs with at least ``min_shared`` shared members and a Jaccard index of at least ``min_similarity``.

    The other settings only affect performance: a member of more than ``max_rare`` sets is common, each set is
    counted in shards (lanes) of about ``lane_members`` members, and ``combinations`` generates pairs of kinds.
    """

    min_shared: int
    min_similarity: float = 0.0
    max_rare: int = 500
    lane_members: int = 2000
    combinations: CombinationSearch = CombinationSearch()

    def pairs(self, df: DataFrame) -> DataFrame:
        """Return each qualifying pair once: ``set_id``, the larger ``other_id``, ``shared`` and ``similarity``."""
        pairs, ids = self._search(df)
        id_cols = ("set_id", "other_id")
        pairs = _resolve_set_ids(
            _resolve_set_ids(pairs, ids, *id_cols), ids, *reversed(id_cols)
        )
        return pairs.withColumns(
            {"set_id": least(*id_cols), "other_id": greatest(*id_cols)}
        )

    def nearest(self, df: DataFrame, n: int) -> DataFrame:
        """Return each set's ``n`` nearest neighbours, ranked in ``position`` by similarity, then overlap, then id."""
        both_directions = stack(
            lit(2), "set_id", "other_id", "other_id", "set_id"
        ).alias("set_id", "other_id")
        pairs, ids = self._search(df, n)
        # Neighbours tied on both metrics have the same size, so their surrogate keys sort in id order.
        order_by = [desc("similarity"), desc("shared"), "other_id"]
        top_pairs = top_per_group(
            pairs.select(both_directions, "shared", "similarity"),
            ["set_id"],
            order_by,
            n,
        )
        top_pairs = (
            top_pairs.join(ids.toDF("set_id", "id"), "set_id")
            .withColumn("set_id", col("id"))
            .drop("id")
        )
        return _resolve_set_ids(top_pairs, ids, "other_id", "set_id")

    @property
    def _threshold(self) -> Fraction:
        return Fraction(self.min_similarity).limit_denominator()

    def _needed(self, other_size: str = "other_size") -> Column:
        """Return the minimum overlap required to match a set of size ``other_size``."""
        overlap_ratio = self._threshold / (1 + self._threshold)
        jaccard_bound = ceil_divide(
            (col("size") + col(other_size)) * overlap_ratio.numerator,
            overlap_ratio.denominator,
        )
        return greatest(jaccard_bound, lit(self.min_shared))

    def _search(
        self, df: DataFrame, top_n: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the qualifying pairs, identified by surrogate key, and the mapping from ``place`` to ``set_id``.

        With ``top_n``, only pairs among the top ``top_n`` of either set are guaranteed to be included.
        """
        df = _deduplicate_memberships(df)
        num_partitions = partition_count_by_rows(df)
        hot_sets = HotKeyDetector(df, "set_id")
        common_members = self._common_members(df)
        bitmask = _MemberBitmask(common_members.count(), self.min_shared)
        df = lookup_join(df, common_members, "member", "left", spread_by="set_id")
        set_stats = _compute_set_stats(df, self.min_shared, bitmask)
        sets = set_stats.withColumn("set_id", col("place")).select(*_SET_COLUMNS)
        ids = set_stats.select("place", "set_id")
        is_rare = isnull("frequency")
        kinds = set_stats.where(col("set_id") == col("kind")).select("set_id", "kind")
        common = lookup_join(
            df.where(~is_rare), kinds, "set_id", spread_by="member", hot=hot_sets
        )
        common = materialize(common.select("kind", "rarity"))

        rare = lookup_join(
            df.where(is_rare), set_stats, "set_id", spread_by="member", hot=hot_sets
        )
        overlap = when(
            col("size") <= self.lane_members,
            col("shared_rare") + bitmask.shared("set_id", "other_id"),
        )
        rare_overlaps = self._meetings_through_rare(rare, sets, num_partitions)
        rare_overlaps = materialize(
            rare_overlaps.where(overlap.isNull() | (overlap >= self._needed())),
            COMPACT_CODEC,
        )
        remaining_pairs = self._complete(
            rare_overlaps.where(overlap.isNull()), sets, common, top_n
        )
        pairs = union_by_name(
            [rare_overlaps.withColumn("shared", overlap), remaining_pairs]
        ).where(col("shared") >= self._needed())
        union_size = col("size") + col("other_size") - col("shared")
        return (
            pairs.select(
                "set_id",
                "other_id",
                "shared",
                (col("shared") / union_size).alias("similarity"),
            ),
            ids,
        )

    def _common_members(self, df: DataFrame) -> DataFrame:
        """Return the common members with their ``frequency``, indexed by ascending frequency in ``rarity``.

        Only members that are frequent in a sample are counted. Any that the sample misses are treated as rare.
        """
        fraction = SAMPLED_SETS_PER_MEMBER / max(self.max_rare, SAMPLED_SETS_PER_MEMBER)
        sample_counts = df.sample(fraction, seed=0).groupBy("member").count()
        candidates = materialize(
            sample_counts.where(col("count") > self.max_rare * fraction / 2).select(
                "member"
            )
        )
        memberships = lookup_join(
            df, candidates, "member", "left_semi", spread_by="set_id"
        )
        frequencies = memberships.groupBy("member").agg(count("*").alias("frequency"))
        common_members = frequencies.where(col("frequency") > self.max_rare)
        return number_rows(common_members, "rarity", ["frequency", "member"], start=0)

    def _complete(
        self,
        rare_overlaps: DataFrame,
        sets: DataFrame,
        common: DataFrame,
        top_n: int | None,
    ) -> DataFrame:
        """Compute ``shared`` for pairs not resolved by their surrogate keys and for pairs that share no rare member."""
        other_sets = sets.withColumnsRenamed(_OTHER_SET_ALIASES)
        is_sharded = col("size") > self.lane_members
        merged_counts = (
            rare_overlaps.where(is_sharded)
            .groupBy(*_SET_COLUMNS, "other_id")
            .agg(F.sum("shared_rare").alias("shared_rare"))
        )
        candidates = union_by_name(
            [rare_overlaps.where(~is_sharded).drop("other_size"), merged_counts]
        )
        candidates = lookup_join(
            candidates,
            other_sets,
            "other_id",
            spread_by="set_id",
            hot=HotKeyDetector(rare_overlaps, "other_id"),
        )
        pairs = materialize(
            candidates.where(
                col("shared_rare") + least("common", "other_common") >= self._needed()
            )
        )

        if (
            candidates := self._meetings_through_common(sets, common, top_n)
        ) is not None:
            known_pairs = pairs.where(least("common", "other_common") >= self._needed())
            candidates = materialize(
                candidates.distinct().join(
                    known_pairs, ["set_id", "other_id"], "left_anti"
                )
            )
            candidates = lookup_join(
                candidates, other_sets, "other_id", spread_by="set_id"
            )
            pairs = union_by_name(
                [pairs, materialize(candidates.withColumn("shared_rare", lit(0)))]
            )
        pairs = lookup_join(
            pairs,
            _count_shared_common(pairs, common),
            _KIND_COLUMNS,
            "left",
            spread_by="set_id",
        )
        return pairs.withColumn(
            "shared", col("shared_rare") + coalesce_zero("shared_common")
        )

    def _meetings_through_rare(
        self, rare: DataFrame, sets: DataFrame, num_partitions: int
    ) -> DataFrame:
        """Count the rare members (``shared_rare``) that each lane of a set shares with ``other_id`` of ``other_size``.

        Each set collects the larger sets containing its rare members, at about two bytes each, skipping any too large
        to qualify. They are counted in the receiving task, so the many incidental co-occurrences never become rows.
        """
        num_lanes = ceil_divide(col("size"), self.lane_members)
        min_shared_rare = when(
            num_lanes == 1, self._needed(other_size="size") - col("common")
        ).otherwise(1)
        size_index = SizeIndex(
            *np.array(sorted(sets.groupBy("size").min("set_id").collect()), np.int64)
            .reshape(-1, 2)
            .T
        )
        list_candidates = partial(
            list_larger_holders,
            steps=size_index,
            threshold=self._threshold,
            lane_members=self.lane_members,
        )
        sets = sets.withColumnRenamed("set_id", "place")
        output_schema = sets.withColumns(
            dict.fromkeys(["other_place", "other_size", "shared_rare"], col("size"))
        ).schema
        return (
            rare.select("member", "place")
            .repartition(num_partitions, "member")
            .groupBy("member")
            .agg(sort_array(collect_list("place")).alias("holders"))
            .select(xxhash64("member").alias("draw"), "holders")
            .mapInArrow(list_candidates, _LARGER_SETS_SCHEMA)
            .repartition(num_partitions, "place", "lane")
            .groupBy("place", "lane")
            .agg(collect_list("larger").alias("larger"))
            .join(
                sets.withColumn("lane", explode(sequence(lit(0), num_lanes - 1))),
                ["place", "lane"],
            )
            .select(*sets.columns, min_shared_rare.alias("least"), "larger")
            .mapInArrow(partial(count_meetings, steps=size_index), output_schema)
            .withColumnsRenamed({"place": "set_id", "other_place": "other_id"})
        )

    def _meetings_through_common(
        self, sets: DataFrame, common: DataFrame, top_n: int | None
    ) -> DataFrame | None:
        """Return the pairs that qualify on common members alone, smaller set first, or None if no set is eligible.

        Among neighbours with the same overlap with a kind, only the smallest can be in a set's ``top_n``.
        """

        def meets_thresholds(overlap_col: str, size_col: str) -> Column:
            return (col(overlap_col) >= self.min_shared) & (
                col(overlap_col) / col(size_col) >= self.min_similarity
            )

        def keep_smallest(df: DataFrame, *group_cols: str) -> DataFrame:
            if top_n is None:
                return df
            # Keep one extra row, since the candidates include the set itself.
            return top_per_group(
                df, group_cols, ["other_size", "other_id"], top_n + 1
            ).drop("position")

        min_size = (
            sets.where(meets_thresholds("common", "size")).agg(F.min("size")).first()[0]
        )
        subset_bound = ceil_divide(
            col("size") * self._threshold.numerator, self._threshold.denominator
        )
        min_overlap = greatest(self._needed("least_size"), subset_bound)
        eligible_sets = sets.withColumn(
            "least_size", lit(min_size).cast("long")
        ).withColumn("needed", min_overlap)
        eligible_sets = eligible_sets.where(col("common") >= col("needed"))
        if eligible_sets.isEmpty():
            return None
        overlaps = self._overlapping_kinds(eligible_sets, common, top_n)
        eligible_sets = eligible_sets.select(*_SET_COLUMNS)
        other_sets = keep_smallest(
            eligible_sets.withColumnsRenamed(_OTHER_SET_ALIASES), "other_kind"
        )
        candidates = lookup_join(
            other_sets, overlaps, "other_kind", spread_by="other_id"
        )
        candidates = materialize(
            keep_smallest(
                candidates.where(meets_thresholds("shared_common", "other_size")),
                "kind",
                "shared_common",
            )
        )

        this_set = struct(*_SET_COLUMNS)
        other_set = struct(
            *(
                col(other_name).alias(name)
                for name, other_name in _OTHER_SET_ALIASES.items()
            )
        )
        return (
            lookup_join(eligible_sets, candidates, "kind", spread_by="set_id")
            .where((this_set != other_set) & (col("shared_common") >= self._needed()))
            .select(
                least(this_set, other_set).alias("smaller"),
                greatest(this_set, other_set)["set_id"].alias("other_id"),
            )
            .select("smaller.*", "other_id")
        )

    def _overlapping_kinds(
        self, eligible_sets: DataFrame, common: DataFrame, top_n: int | None
    ) -> DataFrame:
        """Compute ``shared_common`` for each kind with itself and for at least the kind pairs the result needs."""
        kinds = eligible_sets.groupBy("kind").agg(
            F.min("needed").alias("needed"),
            F.min(struct("size", "set_id")).alias("smallest"),
        )
        memberships = lookup_join(
            common, materialize(kinds), "kind", spread_by="rarity"
        )
        kind_pairs = self.combinations.pairs(
            memberships.select("kind", "rarity", "needed", "smallest.*"),
            self._needed,
            top_n,
        )
        return _count_shared_common(
            union_by_name(
                [kind_pairs, kinds.select("kind", col("kind").alias("other_kind"))]
            ),
            common,
        )


def _deduplicate_memberships(df: DataFrame) -> DataFrame:
    """Deduplicate memberships and sort them by set, for better compression and map-side aggregation."""
    key_cols = ["set_id", "member"]
    df, is_hot = df.select(*key_cols), HotKeyDetector(df, key_cols).is_hot(key_cols)
    hot_deduped_df = union_by_name([df.where(~is_hot), df.where(is_hot).distinct()])
    return materialize(
        hot_deduped_df.repartitionByRange(*key_cols)
        .distinct()
        .sortWithinPartitions(*key_cols),
        COMPACT_CODEC,
    )


def _resolve_set_ids(
    pairs: DataFrame, ids: DataFrame, id_col: str, other_id_col: str
) -> DataFrame:
    """Replace the surrogate key in ``id_col`` with the original set id."""
    joined_df = lookup_join(
        materialize(pairs, COMPACT_CODEC),
        ids.toDF(id_col, "id"),
        id_col,
        spread_by=other_id_col,
    )
    return joined_df.withColumn(id_col, col("id")).select(*pairs.columns)


def _compute_set_stats(
    df: DataFrame, min_size: int, marks: _MemberBitmask
) -> DataFrame:
    """Compute each set's ``size``, ``common`` member count and ``kind`` (lowest set id with the same common members).

    Common members are compared by a 128-bit digest to avoid collecting a set's members in one task.
    ``place`` numbers the sets by size, then id, with the ``marks`` bitmask in its low bits.
    """
    digest = [
        bit_xor(
            when(isnotnull("frequency"), xxhash64(lit(half), "member")).otherwise(0)
        ).alias(half)
        for half in ("low", "high")
    ]
    member_mask = bit_or(marks.of_member()).alias("marks")
    sets = (
        df.groupBy("set_id")
        .agg(
            count("*").alias("size"),
            count("frequency").alias("common"),
            member_mask,
            *digest,
        )
        .where(col("size") >= min_size)
    )
    sets_with_kind = with_group_aggregates(
        sets, ["low", "high"], F.min("set_id").alias("kind"), spread_by="set_id"
    )
    numbered_sets = number_rows(
        sets_with_kind.select(*_SET_COLUMNS, "marks"), "place", ["size", "set_id"]
    )
    return materialize(
        numbered_sets.select(
            *_SET_COLUMNS, marks.added_to(col("place")).alias("place")
        ),
        COMPACT_CODEC,
    )


def _count_shared_common(pairs: DataFrame, common: DataFrame) -> DataFrame:
    """Count shared common members as ``shared_common``, for at least the kind pairs in ``pairs`` that share any.

    Each kind's members are stored as a bitmap of 64-bit words, so the few found in most sets take one row per kind.
    """
    bit = call_function(
        "shiftleft", lit(1).cast("long"), (col("rarity") % 64).cast("int")
    )
    word_index = shiftright("rarity", 6).alias("word")
    bitmaps = materialize(
        common.groupBy("kind", word_index).agg(bit_or(bit).alias("bits"))
    )
    probes = lookup_join(
        materialize(pairs.select(*_KIND_COLUMNS).distinct()),
        bitmaps,
        "kind",
        spread_by="other_kind",
    )
    joined_df = lookup_join(
        probes,
        bitmaps.toDF("other_kind", "word", "other_bits"),
        ["other_kind", "word"],
        spread_by="kind",
    )
    overlap = F.sum(bit_count(col("bits").bitwiseAND(col("other_bits"))))
    return materialize(
        joined_df.groupBy(*_KIND_COLUMNS).agg(overlap.alias("shared_common"))
    )
