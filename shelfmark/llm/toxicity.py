"""Toxicity severity scoring using ordinal regression on bag-of-words features.

Spark draws a bounded sample of labelled documents and selects the words most predictive of the grade. The
resulting small sparse problem is fitted on the driver, and the model then scores every text on the executors.
Features are binary and not normalized by text length, so surrounding benign text does not dilute abuse.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    xxhash64,
)

from shelfmark.defaults import SEED
from shelfmark.llm import ordinal
from shelfmark.llm.arrays import chunk_by_size, values
from shelfmark.llm.documents import text_bytes, text_or_empty, with_udf_fields
from shelfmark.operators.frames import (
    materialize,
    repartition_if_small,
    temporary_tables,
)

MAX_EXAMPLES, MAX_WORDS = 40_000, 20_000

# Minimum z-score for feature selection: standard errors between a word's mean grade and the overall mean.
MIN_EVIDENCE = 3.0

# L1 and L2 penalties for a word at the minimum z-score. They scale inversely with the squared z-score.
LASSO, RIDGE = 0.5, 0.25

# A word is abusive if at least this fraction of its documents are flagged, smoothed by adding one clean document.
ABUSIVE_SHARE = 0.8

# Minimum numbers of distinct abusive words for a flagged document to get grade 2 and grade 3, respectively.
WORDS_FOR_GRADE = (3, 6)

WORDS_PER_CHUNK = 2**17

_WORD = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with per-word ``weights`` shared across the ascending ``thresholds`` between ascending ``grades``."""

    weights: Mapping[str, float]
    thresholds: Sequence[float]
    grades: Sequence[int]


def distinct_words(text: bytes) -> set[str]:
    return set(_WORD.findall(text.decode(errors="replace").lower()))


def labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    max_examples: int = MAX_EXAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return the ``words`` and ``grade`` of each distinct text in a sample of up to ``max_examples`` labelled documents.

    ``labels`` has an integer grade in ``grade_col`` for some ``doc_id``s, where 0 means non-toxic. Labels with
    nulls are dropped, and each text keeps its highest grade. Sampling is hash-based, so it is deterministic.
    """

    @arrow_udf("array<string>")
    def extract_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        word_lists = (list(distinct_words(text)) for text in values(batches))
        return (
            pa.array(chunk, pa.list_(pa.string()))
            for chunk in chunk_by_size(word_lists, WORDS_PER_CHUNK)
        )

    doc_grades = labels.select(
        "doc_id", col(grade_col).cast("int").alias("grade")
    ).dropna()
    doc_grades = doc_grades.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    matched_grades = doc_grades.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = matched_grades.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    distinct_texts = texts.groupBy("text").agg(
        F.max("grade").alias("grade"), F.min("doc_id").alias("example")
    )
    # Several texts may share an id. Keep one per id so that the result stays within max_examples.
    deduplicated = distinct_texts.groupBy("example").agg(
        F.max(struct("grade", "text")).alias("chosen")
    )
    return materialize(
        deduplicated.select(
            "example",
            "chosen.grade",
            extract_words(text_bytes("chosen.text")).alias("words"),
        )
    )


def _compute_word_stats(examples: DataFrame) -> DataFrame:
    """Return the document frequency (``holders``) and grade sum (``total``) of each ``word`` in two or more examples."""
    occurrences = repartition_if_small(examples, "example").select(
        "grade", explode("words").alias("word")
    )
    word_stats = occurrences.groupBy("word").agg(
        count("*").alias("holders"), F.sum("grade").alias("total")
    )
    return word_stats.where(col("holders") > 1)


def _with_features(examples: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Add ``features``: the sorted ``vocabulary`` indices of each example's words."""

    @arrow_udf("array<int>")
    def lookup_indices(words: pa.Array) -> pa.Array:
        indices = pc.index_in(words.flatten(), pa.array(vocabulary, pa.string()))
        lengths = np.bincount(
            pc.list_parent_indices(words).filter(indices.is_valid()).to_numpy(),
            minlength=len(words),
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *lengths], dtype=np.int32), indices.drop_null()
        )

    return examples.withColumn("features", sort_array(lookup_indices("words")))


def grade_flagged(examples: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Convert binary labels (1 if flagged, otherwise 0) into grades from 0 to 3.

    A flagged text's grade increases with its number of distinct words that occur almost only in flagged texts.
    """
    abusive_words = _compute_word_stats(examples).where(
        col("total") >= ABUSIVE_SHARE * (col("holders") + 1)
    )
    vocabulary = [
        row.word for row in abusive_words.orderBy(desc("total"), "word").take(max_words)
    ]
    grade = col("grade") * (
        1
        + sum(
            (size("features") >= min_words).cast("int") for min_words in WORDS_FOR_GRADE
        )
    )
    return materialize(
        _with_features(examples, vocabulary).select(
            "example", grade.alias("grade"), "words"
        )
    )


def fit_severity(examples: DataFrame, max_words: int = MAX_WORDS) -> SeverityModel:
    """Fit a model with at most ``max_words`` weights to the output of ``labelled_examples``.

    If all examples have the same grade, the model always predicts that grade. With no examples, it predicts 0.
    """
    mean, stddev = examples.agg(avg("grade"), stddev_pop("grade")).first()
    if not stddev:
        return SeverityModel({}, (), (round(mean or 0),))
    z_score = F.round(
        F.abs(col("total") - mean * col("holders")) / (stddev * sqrt("holders")), 6
    )
    word_scores = _compute_word_stats(examples).select(
        "word", z_score.alias("evidence")
    )
    selected = dict(
        word_scores.where(col("evidence") >= MIN_EVIDENCE)
        .orderBy(desc("evidence"), "word")
        .take(max_words)
    )
    vocabulary = list(selected)
    penalty_scale = (MIN_EVIDENCE / np.array(list(selected.values()))) ** 2

    table = (
        _with_features(examples, vocabulary).drop("words").toArrow().sort_by("example")
    )
    features = table["features"].combine_chunks()
    grades, ranks = np.unique(table["grade"].to_numpy(), return_inverse=True)
    row_indices = pc.list_parent_indices(features).to_numpy()
    weights, thresholds = ordinal.fit(
        row_indices,
        features.flatten().to_numpy(),
        ranks,
        LASSO * penalty_scale,
        RIDGE * penalty_scale,
    )
    nonzero_weights = {
        word: weight for word, weight in zip(vocabulary, weights.tolist()) if weight
    }
    return SeverityModel(nonzero_weights, thresholds.tolist(), grades.tolist())


def fit_from_flags(
    docs: DataFrame,
    labels: DataFrame,
    flag_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> SeverityModel:
    """Fit a four-grade severity model from binary toxicity labels."""
    with temporary_tables():
        flags = labels.select(
            "doc_id", (col(flag_col).cast("int") > 0).alias("flagged")
        )
        return fit_severity(
            grade_flagged(labelled_examples(docs, flags, "flagged", max_examples))
        )


def score_toxicity(
    docs: DataFrame, model: SeverityModel, min_toxic_grade: int = 1
) -> DataFrame:
    """Add ``severity`` (the expected grade), ``grade`` (the median grade), ``toxic_chance`` and ``toxic``.

    ``toxic_chance`` is the probability of a grade of at least ``min_toxic_grade``, and a text is ``toxic`` if it
    exceeds 0.5. Null and empty texts are scored as having no in-vocabulary words. Texts are never
    truncated. Rows are scored independently, so duplicate rows get identical scores.
    """

    @arrow_udf("severity double, grade int, toxic_chance double, toxic boolean")
    def score_batch(texts: pa.Array) -> pa.Array:
        vocabulary = set(model.weights)
        grades = np.array(model.grades, np.int32)
        scores = [
            math.fsum(map(model.weights.get, distinct_words(text) & vocabulary))
            for text in values([texts])
        ]
        exceedance = ordinal.exceedance_probabilities(
            np.array(scores), np.array(model.thresholds)
        )
        grade_probs = -np.diff(exceedance, axis=1, prepend=1.0, append=0.0)
        toxic_prob = grade_probs[:, grades >= min_toxic_grade].sum(axis=1)
        columns = (
            (grade_probs * grades).sum(axis=1),
            grades[(exceedance > 0.5).sum(axis=1)],
            toxic_prob,
            toxic_prob > 0.5,
        )
        return pa.StructArray.from_arrays(
            columns, ["severity", "grade", "toxic_chance", "toxic"]
        )

    return with_udf_fields(docs, score_batch, text_bytes())
