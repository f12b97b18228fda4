import random

from pyspark.sql.functions import col, concat, lit, when

from shelfmark.llm import queries
from shelfmark.llm.exact_copies import mark_exact_copies
from tests.llm.support import (
    assert_matches_reference_sql,
    collect_by_doc_id,
    make_documents,
    generate_text,
)


def reference_exact_duplicates(texts):
    ids_by_text = {}
    for doc_id, text in enumerate(texts):
        ids_by_text.setdefault(text or "", []).append(doc_id)
    return [
        ((ids := ids_by_text[text or ""])[-1], len(ids), doc_id == ids[-1])
        for doc_id, text in enumerate(texts)
    ]


def collect_exact_duplicates(docs, **options):
    return collect_by_doc_id(
        mark_exact_copies(docs, **options), "keep_id", "group_size", "kept"
    )


def test_small_blocks_distinguish_prefixes_and_permutations(split_spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aé", k=rng.randint(0, 9))) for _ in range(600)] + [
        None,
        "A",
        "a ",
        "a\0",
        "é",
    ]
    assert collect_exact_duplicates(
        make_documents(split_spark, texts), block_bytes=3
    ) == reference_exact_duplicates(texts)


def test_long_texts_differing_by_one_character_are_not_duplicates(spark):
    long_text = generate_text(40_000, 1)
    texts = [
        long_text,
        long_text + ".",
        long_text[:270_000] + "#" + long_text[270_001:],
        long_text,
        long_text[:1024],
    ]
    assert collect_exact_duplicates(
        make_documents(spark, texts)
    ) == reference_exact_duplicates(texts)


def test_handles_skewed_duplicate_groups(split_spark):
    text = when(col("id") % 3 == 0, "the same for many").otherwise(
        concat(lit("the same "), col("id") % 5000)
    )
    docs = split_spark.range(9000).select(col("id").alias("doc_id"), text.alias("text"))
    assert collect_exact_duplicates(docs, block_bytes=8) == reference_exact_duplicates(
        collect_by_doc_id(docs, "text")
    )


def test_sample_matches_reference_sql(spark, larger_sample):
    assert_matches_reference_sql(queries.exact_copy_groups, spark, larger_sample)
