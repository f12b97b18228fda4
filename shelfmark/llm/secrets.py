"""Credential detection in text using only DataFrame operations.

Regex rules detect secrets with known formats. Other secrets are detected by their high entropy: a window slides
over each long run of one character class, and its Shannon entropy is updated incrementally from the counts of
the incoming and outgoing characters. Runs that match the allow list are skipped.

Texts are scanned map-side; only the matches are shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    inline,
    least,
    lit,
    log2,
    position,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from shelfmark.llm.documents import join_doc_results, document_key, text_or_empty
from shelfmark.operators.ranking import running_sum

SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"
ENTROPY_KIND = "entropy"


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports leftmost, non-overlapping matches of a Java regex ``pattern``.

    The capture ``group`` must have at least ``min_length`` characters. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule that flags a run of ``letters`` if any ``window`` has at least ``min_bits`` per character."""

    letters: str
    window: int
    min_bits: float

    @property
    def candidates(self) -> SecretRule:
        return SecretRule(
            ENTROPY_KIND,
            f"[{''.join(_escape_regex_char(char) for char in self.letters)}]{{{self.window},}}",
        )


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    SecretRule("assign", _ASSIGNMENT, group=2, min_length=6),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Hexadecimal digits, and both base64 alphabets. Random windows of these sizes average 3.4 and 4.25 bits.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=24, min_bits=4.0
    ),
)

# High-entropy false positives: placeholders, UUIDs, plain numbers, the alphabet, and multi-word identifiers or paths.
ALLOW_LIST = (
    "(?i:example|sample|placeholder|changeme|dummy|redacted)",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    "^[0-9/_+-]+$",
    "(?i:abcdefgh|01234567)",
    "^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9])|[/_+-]++(?:[0-9]++|[A-Za-z](?![A-Za-z0-9]))?+)++[0-9]{0,4}$",
)


def _escape_regex_char(char: str) -> str:
    return char if char.isalnum() else f"\\{char}"


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum window entropy of a character run, in bits per character, or 0 if no full window fits.

    If ``n`` is the count of a character in a window of size ``w``, the entropy is ``log2(w) - sum(n * log2(n)) / w``.
    Each step changes two counts, so only two terms of the sum need updating.
    """
    size = char_class.window

    def n_log_n(count: Column) -> Column:
        return when(count > 1, count * log2(count)).otherwise(0.0)

    def get_count(state: Column, char_id: Column) -> Column:
        return coalesce(get(state["counts"], char_id), lit(0))

    def slide_window(state: Column, step: Column) -> Column:
        entering = step["entering"]
        leaving = step["leaving"]
        n_in = get_count(state, entering)
        n_out = get_count(state, leaving)
        delta = when(
            entering != leaving,
            n_log_n(n_in + 1) - n_log_n(n_in) + n_log_n(n_out - 1) - n_log_n(n_out),
        )
        total = state["total"] + coalesce(delta, lit(0.0))
        seen = state["seen"] + 1
        counts = transform(
            state["counts"],
            lambda n, char_id: n
            + (char_id == entering).cast("int")
            - (char_id == leaving).cast("int"),
        )
        min_total = least(state["lowest"], when(seen >= size, total))
        return struct(
            counts.alias("counts"),
            total.alias("total"),
            seen.alias("seen"),
            min_total.alias("lowest"),
        )

    char_ids = transform(
        split(run, ""), lambda char: position(char, lit(char_class.letters)) - 1
    )
    lagged_ids = F.slice(
        concat(array_repeat(lit(-1), size), char_ids), 1, F.length(run)
    )
    steps = zip_with(
        char_ids,
        lagged_ids,
        lambda new, old: struct(new.alias("entering"), old.alias("leaving")),
    )
    initial = struct(
        array_repeat(lit(0), len(char_class.letters)).alias("counts"),
        lit(0.0).alias("total"),
        lit(0).alias("seen"),
        lit(size * math.log2(size)).alias("lowest"),
    )
    return aggregate(
        steps,
        initial,
        slide_window,
        lambda state: F.round(math.log2(size) - state["lowest"] / size, 9),
    )


def _extract_rule_matches(rule_id: int, rule: SecretRule) -> Column:
    """Return each match in ``text`` with its ``length``, ``gap`` from the previous match and captured ``value``."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", rule.pattern),
        regexp_extract_all("text", pattern, 0),
        regexp_extract_all("text", pattern, rule.group),
    )

    def to_match_struct(part: Column, index: Column) -> Column:
        gap = F.length(part["0"])
        length = F.length(part["1"])
        value = part["2"]
        fields = {
            "rule": lit(rule_id),
            "place": index,
            "gap": gap,
            "length": length,
            "value": value,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    matches = F.filter(
        transform(parts, to_match_struct), lambda match: match["length"].isNotNull()
    )
    return when(col("text").rlike(rule.pattern), matches).otherwise(array())


def _locate_matches(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return one row per rule match, with ``start`` and ``end`` offsets from a running sum of gaps and lengths."""
    matches = concat(
        *(_extract_rule_matches(rule_id, rule) for rule_id, rule in enumerate(rules))
    )
    end = running_sum(
        col("gap") + col("length"), Window.partitionBy("doc", "rule").orderBy("place")
    )
    return (
        docs.select(document_key(), text_or_empty().alias("text"))
        .select("doc", inline(matches))
        .distinct()
        .withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: spans (``kind``, ``start``, ``end``) with zero-based, end-exclusive code point offsets.

    A rule's span covers its full match. A high-entropy run produces a span of kind ``entropy`` unless it contains
    an ``allow_list`` pattern; the allow list never suppresses rule matches. Spans of different kinds may
    overlap. They are sorted by start, then by rule order with ``entropy`` last, then by end.

    Null, empty and secret-free texts get an empty array. Texts are scanned without truncation, in linear time.
    Duplicate rows get the same spans.
    """
    all_rules = [*rules, *(char_class.candidates for char_class in classes)]
    rule_col, value = col("rule"), col("value")
    is_allowed = (
        value.rlike("|".join(f"(?:{pattern})" for pattern in allow_list))
        if allow_list
        else lit(False)
    )
    meets_min_length = (
        F.length(value) >= lit([rule.min_length for rule in all_rules])[rule_col]
    )
    is_secret = when(rule_col < len(rules), meets_min_length).when(is_allowed, False)
    for rule_id, char_class in enumerate(classes, start=len(rules)):
        is_secret = is_secret.when(
            rule_col == rule_id,
            max_window_entropy(value, char_class) >= char_class.min_bits,
        )

    def with_kind(span: Column) -> Column:
        kind = lit([rule.kind for rule in all_rules])[span["order"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = sort_array(
        collect_set(
            struct("start", least(rule_col, lit(len(rules))).alias("order"), "end")
        )
    )
    secrets_df = (
        _locate_matches(docs, all_rules)
        .where(is_secret)
        .groupBy("doc")
        .agg(transform(spans, with_kind).alias("secrets"))
    )
    return join_doc_results(docs, secrets_df).withColumn(
        "secrets", coalesce("secrets", array().cast(SPANS_TYPE))
    )
