"""Shared helpers for building small synthetic test corpora and checking results."""

import hashlib
import random

import duckdb
import pyarrow.parquet as pq

from shelfmark.expected import load_expected_sql
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"


def generate_text(num_words, seed):
    """Generate synthetic text that shares no word 5-grams with text from another seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo é ßa ñu ще".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_documents(spark, texts):
    """Create a multi-partition DataFrame of the texts with sequential IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA).repartition(3)


def collect_by_doc_id(df, *columns):
    """Collect the columns ordered by ``doc_id``, as tuples or as scalars for a single column."""
    sorted_rows = sorted(df.collect(), key=lambda row: row.doc_id)
    return [
        (
            tuple(row[column] for column in columns)
            if len(columns) > 1
            else row[columns[0]]
        )
        for row in sorted_rows
    ]


def read_sample_texts(data_dir):
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def assert_matches_reference_sql(job, spark, data_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = (
            conn.sql(load_expected_sql(job.__name__)).to_arrow_table().sort_by("doc_id")
        )
    actual = job(spark, data_dir).toArrow().sort_by("doc_id")
    assert actual.schema.types == expected.schema.types
    assert actual.to_pylist() == expected.to_pylist()


def uses_python_workers(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
