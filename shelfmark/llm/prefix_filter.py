"""Exact prefix filtering for pairs of sets in different components that may meet a Jaccard threshold.

Each set is ordered rarest shingle first, and a candidate pair is generated at its first common shingle (Xiao, Wang,
Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008). Variants of one template all share
the same few shingles, so three techniques avoid enumerating every pair for these hot keys:

- Parity bitmaps bound a pair's overlap in a few instructions (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
  The bound is tight while two sets differ in fewer shared shingles than about a third of the bitmap's bits.
- Each pass compares a set with only ``reach`` others per shingle. The caller merges connected components, then
  reruns the output of ``filter_pending_entries`` with a larger ``reach``, skipping pairs within a component.
- The sets containing a shingle are joined in tiles of bounded size, so no task processes an entire hot key.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnull,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from shelfmark.operators.frames import materialize, settled
from shelfmark.operators.joins import lookup_join

BITMAP_WORDS = 8
TILE_SIDE = 2048

_PREFIX_COLUMNS = (
    "shingle",
    "node",
    "component",
    "size",
    "ahead",
    "previous",
    "n_shared",
    "bitmap",
)


def meets_similarity_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Check whether sets with these sizes and overlap meet the Jaccard threshold, using integer arithmetic."""
    return (
        overlap.cast("long") * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _bit_in_word(word_index: int) -> Column:
    """Return the shingle's bit mask for the given bitmap word, or 0 if its bit is in another word."""
    bit = pmod("shingle", lit(64 * BITMAP_WORDS)).cast("int") - 64 * word_index
    return when(
        bit.between(0, 63), call_function("shiftleft", lit(1).cast("long"), bit)
    ).otherwise(0)


def _overlap_upper_bound(entry: Column, other: Column) -> Column:
    """Bound the overlap of two sets at their first common shingle. Each differing bit implies a shingle one lacks."""
    hamming = sum(
        bit_count(entry["bitmap"][word].bitwiseXOR(other["bitmap"][word]))
        for word in range(BITMAP_WORDS)
    )
    return least(
        entry["ahead"],
        other["ahead"],
        shiftright(entry["n_shared"] + other["n_shared"] - hamming, 1),
    )


@settled
def prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the prefix of each set (``node``, ``size``, ``shingles``): its possible first matches with a similar set.

    ``ahead`` counts the set's remaining shingles, including the current one, and ``previous`` is the preceding one.
    Shingles unique to a set sort first and are omitted, so a set with enough unique text produces no rows. The
    other ``n_shared`` shingles are encoded in its ``bitmap``.
    """
    postings = materialize(sets).select(
        "node", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        postings.groupBy("shingle").count().where(col("count") > 1)
    )
    desc_window = Window.partitionBy("node").orderBy(desc("count"), desc("shingle"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = lookup_join(postings, shared_shingles, "shingle", spread_by="node").select(
        *postings.columns,
        row_number().over(desc_window).alias("ahead"),
        lead("shingle").over(desc_window).alias("previous"),
        F.count("*").over(full_window).alias("n_shared"),
        array(
            *(
                bit_xor(_bit_in_word(word)).over(full_window)
                for word in range(BITMAP_WORDS)
            )
        ).alias("bitmap"),
    )
    return ranked.where(
        meets_similarity_threshold(col("ahead"), col("size"), col("ahead"), threshold)
    )


@settled
def contested(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Filter ``prefixes`` rows, labelled with their ``component``, to possible first matches across components.

    Adds per-shingle statistics: ``holders`` (the number of sets with that shingle), ``largest`` (the component
    with the most of those sets) and ``seekers`` (the number of those sets outside that component).
    """
    entries = entries.select(*_PREFIX_COLUMNS)
    # Sets with the same previous shingle were already paired on it. A set with none uses its node as a unique key.
    predecessor = struct(
        "previous", when(isnull("previous"), col("node")).alias("node")
    )
    by_component = entries.groupBy("shingle", "component").agg(
        F.count("*").alias("count"),
        F.min("size").alias("size"),
        F.min(predecessor).alias("low"),
        F.max(predecessor).alias("high"),
    )
    by_shingle = by_component.groupBy("shingle").agg(
        F.sum("count").alias("holders"),
        (F.sum("count") - F.max("count")).alias("seekers"),
        F.max(struct("count", "component"))["component"].alias("largest"),
        F.min("size").alias("least"),
        (F.min("low") != F.max("high")).alias("first_meeting"),
    )
    candidate_shingles = materialize(
        by_shingle.where(col("first_meeting") & (col("seekers") > 0))
    )
    return (
        lookup_join(entries, candidate_shingles, "shingle", spread_by="node")
        .where(
            meets_similarity_threshold(
                col("ahead"), col("size"), col("least"), threshold
            )
        )
        .drop("least", "first_meeting")
    )


def _block_join_entries(entries: DataFrame, reach: int) -> DataFrame:
    """Join each ``holder`` of a shingle to about ``reach`` of its ``seeker`` rows, or to all if there are fewer.

    Seekers are hashed into blocks, and each holder is replicated to as many blocks as ``reach`` allows. A block's
    holders are salted by ``lane``, and each (``block``, ``lane``) pair forms one tile.
    """
    block_size = min(reach, TILE_SIDE)
    num_blocks = ceil(col("seekers") / block_size)
    num_probes = least(num_blocks, lit(-(-reach // block_size)))
    num_salts = ceil(col("holders") * (num_probes / num_blocks) / TILE_SIDE)
    block_hash, salt_hash = (
        xxhash64("node", "shingle", lit(seed)) for seed in ("block", "lane")
    )

    def explode_range(count: Column) -> Column:
        return explode(sequence(lit(0), count - 1))

    left_df = entries.withColumn("step", explode_range(num_probes)).select(
        "shingle",
        pmod(pmod(block_hash, num_blocks) + col("step"), num_blocks).alias("block"),
        pmod(salt_hash, num_salts).alias("lane"),
        struct(*_PREFIX_COLUMNS, "largest").alias("holder"),
    )
    right_df = entries.where(col("component") != col("largest")).select(
        "shingle",
        pmod(block_hash, num_blocks).alias("block"),
        explode_range(num_salts).alias("lane"),
        struct(*_PREFIX_COLUMNS).alias("seeker"),
    )
    # Force a sort-merge join: a broadcast join would concentrate the work in the few tasks that scan a small table.
    return left_df.join(right_df.hint("merge"), ["shingle", "block", "lane"])


@settled
def pairs(entries: DataFrame, reach: int, threshold: Fraction) -> DataFrame:
    """Return cross-component pairs (``node``, ``other``) from ``contested`` entries that may meet the threshold.

    The result is complete except for the shingles retained by ``filter_pending_entries``.
    """
    left, right = col("holder"), col("seeker")
    is_cross_component = left["component"] != right["component"]
    is_canonical_order = (left["component"] == left["largest"]) | (
        left["node"] < right["node"]
    )
    already_paired = coalesce(left["previous"] == right["previous"], lit(False))
    may_match = meets_similarity_threshold(
        _overlap_upper_bound(left, right), left["size"], right["size"], threshold
    )
    nodes = left["node"], right["node"]
    return (
        _block_join_entries(entries, reach)
        .where(is_cross_component & is_canonical_order & ~already_paired & may_match)
        .select(least(*nodes).alias("node"), greatest(*nodes).alias("other"))
        .distinct()
    )


def filter_pending_entries(entries: DataFrame, reach: int) -> DataFrame:
    """Return the ``contested`` entries that need another pass because ``seekers`` exceeds ``reach``."""
    return entries.where(col("seekers") > reach)
