"""Exact deduplication with deterministic block ids, using only DataFrame operations.

Texts are split into fixed-size blocks, and sorting assigns identical blocks the same integer content id
(``name``). Adjacent ids are then paired and assigned new ids in the same way, level by level, until each document
has a single id (based on Karp, Miller and Rosenberg, 1972). Ids come from comparing actual content and hashes are
used only for partitioning, so two documents end with the same level and id if and only if their bytes are equal.

Text is shuffled once. Each later level shuffles at most half as many integer pairs as the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from shelfmark.functions.arithmetic import ceil_divide
from shelfmark.llm.documents import (
    join_doc_results,
    document_key,
    select_unique_docs,
    text_bytes,
)
from shelfmark.operators.frames import materialize, settled, union_by_name
from shelfmark.operators.joins import HotKeyDetector, lookup_join

BLOCK_BYTES = 1024

# Number of shards used to sort content. A content id holds the shard in its low bits and the rank in its high bits.
SHARDS = 2**24

# Long texts are first split into chunks of this many blocks, so extracting a block never copies the whole text.
BLOCKS_PER_CHUNK = 256


def _split_content(df: DataFrame, chunk_bytes: int, stride: int) -> DataFrame:
    """Split ``content`` into one or more chunks of ``chunk_bytes`` bytes, each advancing ``place`` by ``stride``."""
    last_index = greatest(ceil_divide(length("content"), chunk_bytes) - 1, lit(0)).cast(
        "int"
    )
    chunk_index = col("piece")
    return df.withColumn("piece", explode(sequence(lit(0), last_index))).select(
        "doc",
        "width",
        (col("place") + chunk_index * stride).alias("place"),
        col("content")
        .substr(chunk_index * chunk_bytes + 1, lit(chunk_bytes))
        .alias("content"),
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split each ``doc`` into ``width`` blocks of ``content``, indexed by ``place``. An empty text has one block."""
    texts = docs.select(
        document_key(), lit(0).alias("place"), text_bytes().alias("content")
    )
    texts = texts.withColumn(
        "width", greatest(ceil_divide(length("content"), block_bytes), lit(1))
    )
    return _split_content(
        _split_content(texts, block_bytes * BLOCKS_PER_CHUNK, BLOCKS_PER_CHUNK),
        block_bytes,
        1,
    )


def _pair_adjacent_blocks(blocks: DataFrame) -> DataFrame:
    """Build the next level by pairing adjacent content ids. If the count is odd, the last id is paired with null."""
    is_left = col("place") % 2 == 0
    id_pair = F.max(when(is_left, col("name"))).alias("left"), F.max(
        when(~is_left, col("name"))
    ).alias("right")
    width = ceil_divide(col("width"), 2).alias("width")
    position = shiftright("place", 1).alias("place")
    return blocks.groupBy("doc", width, position).agg(struct(*id_pair).alias("content"))


def _rank_within_shards(df: DataFrame) -> DataFrame:
    """Add the content id ``name``, derived from the hash shard of ``content`` and its dense rank in that shard."""
    rank = (
        dense_rank().over(Window.partitionBy("shard").orderBy("content")).cast("long")
    )
    sharded = df.withColumn("shard", pmod(xxhash64("content"), lit(SHARDS)))
    return sharded.withColumn("name", rank * SHARDS + col("shard")).drop("shard")


def _assign_content_ids(df: DataFrame) -> DataFrame:
    """Replace ``content`` with its integer id, ``name``.

    Hot values that would skew a shard are deduplicated, assigned negative ids and broadcast joined back, so their
    rows are not shuffled. There are at most four hot values per shuffle partition, which bounds the broadcast size.
    """
    hot_keys = HotKeyDetector(df, "content")
    is_hot = hot_keys.is_hot("content")
    ranked_df = _rank_within_shards(df.where(~is_hot))
    if hot_keys.hashes("content"):
        hot_ids = _rank_within_shards(
            df.where(is_hot).select("content").distinct()
        ).withColumn("name", -col("name"))
        ranked_df = ranked_df.unionByName(
            df.where(is_hot).join(broadcast(hot_ids), "content")
        )
    return materialize(ranked_df.drop("content"))


@settled
def _groups(docs: DataFrame, block_bytes: int) -> DataFrame:
    levels = [_assign_content_ids(_split_into_blocks(docs, block_bytes))]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        levels.append(
            _assign_content_ids(
                materialize(_pair_adjacent_blocks(levels[-1].where(col("width") > 1)))
            )
        )
    content_ids = materialize(
        union_by_name(
            blocks.where(col("width") == 1).select(
                "doc", lit(level).alias("level"), "name"
            )
            for level, blocks in enumerate(levels)
        ).distinct()
    )
    groups = content_ids.groupBy("level", "name").agg(
        F.max("doc").alias("keeper"), count("*").alias("group_size")
    )
    return lookup_join(content_ids, groups, ["level", "name"], spread_by="doc").select(
        "doc",
        col("keeper.id").alias("keep_id"),
        "group_size",
        (col("doc") == col("keeper")).alias("kept"),
    )


def mark_exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``keep_id`` (the largest id among byte-identical documents), ``group_size`` and ``kept``.

    Null and empty texts are duplicates of each other. Texts are compared in full, regardless of length. Rows with
    the same id and text are one document: they count once in ``group_size`` and get the same result.
    """
    return join_doc_results(docs, _groups(docs, block_bytes))


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one row per distinct text, for the document that ``mark_exact_copies`` flags as ``kept``."""
    return select_unique_docs(docs, _groups(docs, block_bytes).where("kept"))
