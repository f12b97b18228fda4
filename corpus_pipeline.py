"""Pipeline that converts raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Every stage except the
last preserves its input columns. Nulls, empty texts and duplicate rows are handled as described in
``shelfmark.llm.documents``, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from shelfmark import build_session
from shelfmark.llm import bpe, lines, mixing, near_copies, recipe, toxicity
from shelfmark.llm.documents import read_table
from shelfmark.operators.frames import ScratchTable, temporary_tables


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, packing other columns into a ``rest`` struct so operators can't overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        struct("*").withField("text", lit(None).cast("string")).alias("rest"),
    )


def _unpack_passthrough_columns(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        col("rest").withField("text", col("text")).alias("row")
    ).select("row.*")


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Keep all if there are no toxic examples."""
    model = toxicity.fit_from_flags(docs, read_table(spark, sf_dir, "labels"))
    return _unpack_passthrough_columns(
        toxicity.score_toxicity(_pack_passthrough_columns(docs), model).where(
            ~col("toxic")
        )
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in many documents and recompute ``n_chars``.

    Documents containing only boilerplate are dropped. Those with no lines removed are kept, even if null or empty.
    """
    is_unchanged = col("n_dropped") == 0
    filtered_df = lines.drop_shared_lines(_pack_passthrough_columns(docs)).where(
        is_unchanged | col("kept_text").rlike(r"\S")
    )
    cleaned_df = _unpack_passthrough_columns(
        filtered_df.withColumn(
            "text", when(is_unchanged, col("text")).otherwise(col("kept_text"))
        )
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group. Documents with no words are always kept."""
    return near_copies.drop_near_copies(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source weights, in training order. Documents with no words are excluded."""
    weights = mixing.assign_cyclic_weights(docs, recipe.WEIGHT_CYCLE)
    return mixing.mix_sources(docs, weights, recipe.BUDGET_SHARE, recipe.MAX_PASSES)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, a token count, and a flag for whether they decode to the original text."""
    tokenized_df = bpe.round_trip(
        docs, bpe.load_vocabulary(spark, recipe.get_tokenizer_path())
    )
    metric_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trips": col("decoded") == coalesce("text", lit("")),
    }
    return tokenized_df.withColumns(metric_columns).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Intermediate results are written as Parquet to shared storage and read by the next stage, so losing an executor
    only recomputes part of one stage. A stage's scratch input and temporary tables are deleted once its output is
    written.
    """
    docs = read_table(spark, sf_dir, "documents")
    current_table = None
    for _, stage in STAGES[:-1]:
        previous_table = current_table
        current_table = ScratchTable(spark)
        with temporary_tables():
            docs = current_table.write(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.remove()
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    folders = parser.parse_args()
    run(build_session("corpus pipeline"), folders.corpus).write.parquet(folders.output)
