from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from shelfmark.llm import recipe
from shelfmark.operators.frames import materialize
from tests.llm.support import generate_text
from tests.support import make_df, list_scratch_tables

FOOTER = "Subscribe to the newsletter today"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input rows and each stage's output. Texts are synthetic; "grob snerk" stands in for toxic language."""
    texts = {
        doc_id: generate_text(40, doc_id) + " grob snerk" * (doc_id < 10)
        for doc_id in range(60)
    }
    texts |= {
        60: "unlabelled grob snerk",
        61: texts[20] + " again",
        None: generate_text(40, 64),
    }
    texts |= {62: None, 63: "", 64: f"{FOOTER}\n"}
    texts |= {
        doc_id: f"{generate_text(num_words, doc_id)}\n{FOOTER}"
        for doc_id, num_words in ((70, 40), (71, 40), (72, 50_000))
    }
    records = [
        (doc_id, text, (None, "a", "b")[(doc_id or 0) % 3])
        for doc_id, text in texts.items()
    ]
    docs = make_df(
        spark, [*records, records[30]], "doc_id long, text string, source string"
    )
    colliding_columns = {
        name: lit("mine")
        for name in ("toxic", "rest", "row", "kept_text", "kept", "size", "decoded")
    }
    docs = docs.withColumns(
        {"n_chars": length("text").cast("long"), **colliding_columns}
    )

    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"doc_id": range(60), "toxic": [1] * 10 + [0] * 50}),
        data_dir / "labels.parquet",
    )
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(data_dir)))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_toxicity_stage_drops_labelled_and_unlabelled_toxic_documents(stages):
    assert ids(stages["input"]) - ids(stages["toxicity"]) == Counter([*range(10), 60])


def test_line_dedup_removes_boilerplate_and_updates_lengths(stages):
    cleaned_rows = stages["line_dedup"]
    assert ids(cleaned_rows) == ids(stages["toxicity"]) - Counter([64])
    assert [row.doc_id for row in cleaned_rows if FOOTER in (row.text or "")] == [72]
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in cleaned_rows
    )


def test_near_dedup_keeps_one_row_per_group(stages):
    assert ids(stages["line_dedup"]) - ids(stages["near_dedup"]) == Counter([30, 61])


def test_mixing_samples_documents_at_most_twice_and_skips_empty_texts(stages):
    id_counts = ids(stages["mixing"])
    assert (
        max(id_counts.values()) == 2
        and not id_counts.keys() & {62, 63}
        and set(stages["mixing"]) <= set(stages["near_dedup"])
    )


def test_bpe_stage_tokenizes_every_mixed_row(stages):
    tokenizer = Tokenizer.from_file(recipe.get_tokenizer_path())
    expected = Counter(
        (row.doc_id, tuple(tokenizer.encode(row.text).ids)) for row in stages["mixing"]
    )
    assert (
        Counter((row.doc_id, tuple(row.token_ids)) for row in stages["bpe"]) == expected
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in stages["bpe"]
    )


def test_stages_before_bpe_preserve_input_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert {(tuple(row.asDict()), row[4:]) for row in stages[name]} == {
            (tuple(stages["input"][0].asDict()), ("mine",) * 7)
        }


def test_empty_corpus_returns_no_rows_and_leaves_one_scratch_table(
    spark, sample, tmp_path
):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_schema(f"{sample}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    tables_before = list_scratch_tables(spark)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and {"doc_id", "token_ids"} <= set(result.columns)
    assert len(list_scratch_tables(spark) - tables_before) == 1
