"""Queries that run the corpus operators with production settings on a directory of ``NAME.parquet`` tables.

Each query reports on every document. Transformed texts are summarised as sizes and SHA-256 digests, which are
cheap to store and can be compared across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, length, size, transform

from shelfmark.llm import (
    bpe,
    chat,
    exact_copies,
    fingerprints,
    lines,
    mixing,
    near_copies,
    passages,
    recipe,
    secrets,
    toxicity,
)
from shelfmark.llm.documents import read_table, sha256, text_bytes, text_or_empty


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents")


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def token_digests(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenized = bpe.round_trip(
        _read_documents(spark, source),
        bpe.load_vocabulary(spark, tokenizer or recipe.get_tokenizer_path()),
    )
    return tokenized.select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        sha256(concat_ws(",", col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        sha256("decoded").alias("decoded_sha256"),
    )


def formatted_chats(spark: SparkSession, source: str) -> DataFrame:
    """Format each conversation as training text, with the spans that contribute to the loss."""
    return chat.format_chats(read_table(spark, source, "conversations"))


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute the similarity digest of each document."""
    docs = _read_documents(spark, source)
    return docs.select(
        "doc_id",
        fingerprints.fingerprint("text", fingerprints.rank_entropy_classes(docs)).alias(
            "digest"
        ),
    )


def toxicity_grades(
    spark: SparkSession, source: str, max_examples: int = toxicity.MAX_EXAMPLES
) -> DataFrame:
    """Fit a model on ``labels`` and return each document's expected severity and toxicity flag."""
    docs = _read_documents(spark, source)
    model = toxicity.fit_from_flags(
        docs, read_table(spark, source, "labels"), max_examples=max_examples
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "severity", "grade", "toxic_chance", "toxic"
    )


def repeated_passages(
    spark: SparkSession, source: str, min_bytes: int = passages.MIN_BYTES
) -> DataFrame:
    """Report how many bytes of each document are in long duplicate substrings, with a digest of the remainder."""
    return passages.drop_repeated_passages(
        _read_documents(spark, source), min_bytes
    ).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        (length(text_bytes()) - length("kept_bytes")).cast("long").alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha256("kept_bytes").alias("kept_sha256"),
    )


def shared_lines(spark: SparkSession, source: str) -> DataFrame:
    """Drop lines found in three or more documents and report per-document counts and a digest of the remainder."""
    cleaned = lines.drop_shared_lines(_read_documents(spark, source))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha256("kept_text").alias("kept_sha256")
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, along with its source's target."""
    docs = _read_documents(spark, source)
    weights = mixing.assign_cyclic_weights(docs, recipe.WEIGHT_CYCLE)
    plan = mixing.plan_mix(docs, weights, recipe.BUDGET_SHARE, recipe.MAX_PASSES)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of the rule-based matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    kinds = [rule.kind for rule in secrets.RULES]
    return secrets.find_secrets(_read_documents(spark, source)).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in kinds),
        sha256(format_spans(filter_by_kind(*kinds))).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        _array_size(filter_by_kind(secrets.ENTROPY_KIND)).alias("n_entropy"),
    )


def exact_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Report the size of each document's exact-duplicate group and which document is retained."""
    marked = exact_copies.mark_exact_copies(
        _read_documents(spark, source).withColumn(
            "text_sha256", sha256(text_or_empty())
        )
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copy_groups(
    spark: SparkSession, source: str, threshold: float = 0.85
) -> DataFrame:
    """Report each document's near-duplicate cluster and whether the document is retained."""
    marked = near_copies.mark_near_copies(_read_documents(spark, source), threshold)
    return marked.select("doc_id", "n_shingles", "component_id", "kept")
