"""Render conversations as training text that is verified to parse back into the same turns.

    text := BEGIN turn*
    turn := OPEN(role) content CLOSE(role)  |  ROLE content SAYS content END

The second form is the fallback for roles with no markers in the template. Content cannot contain markers, and
``&#N;`` encodes code point N. Each turn is rendered, reparsed and compared with its source, with stricter escaping
on each attempt until it round-trips. This leaves ordinary text unchanged and prevents content from injecting turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, lit, make_valid_utf8

from shelfmark.llm.arrays import chunk_by_size, values
from shelfmark.llm.documents import text_or_empty

TURNS_PER_SECTION = 1024
CHARACTERS_PER_PIECE = 2**22

_CHAR_REFERENCE = re.compile(r"&#([0-9]{1,7});")


class Turn(NamedTuple):
    """A parsed turn. ``start`` and ``end`` are the offsets of its escaped content in the rendered text."""

    role: str
    text: str
    start: int
    end: int


def _to_char_reference(match: re.Match) -> str:
    return f"&#{ord(match[0])};"


@dataclass(frozen=True)
class ChatTemplate:
    """The markers used to render and parse conversations.

    ``roles`` maps each known role to its opening and closing markers; ``other_role`` holds ROLE, SAYS and END.
    Markers must be unique, and none may consist solely of characters used in character references.
    """

    begin: str
    roles: Mapping[str, tuple[str, str]]
    other_role: tuple[str, str, str]
    trained_role: str = "assistant"

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns, returning the text and the spans included in the training loss."""
        turns = list(turns)
        rendered = self.begin + "".join(
            self._render_turn(role, text) for role, text in turns
        )
        parsed_turns = self.parse(rendered)
        if [turn[:2] for turn in parsed_turns] != turns:
            raise ValueError(
                "The template's markers run into one another between turns."
            )
        return rendered, [
            (turn.start, turn.end)
            for turn in parsed_turns
            if turn.role == self.trained_role
        ]

    def parse(self, rendered: str) -> list[Turn]:
        """Parse rendered text into turns in a single pass. Raises ``ValueError`` if it violates the grammar."""
        markers = self._any_marker.finditer(rendered)
        turns = []

        def expect(marker: str) -> re.Match:
            if (match := next(markers, None)) is None or match[0] != marker:
                raise ValueError(f"Expected {marker} after {len(turns)} turns.")
            return match

        last = expect(self.begin)
        for opening in markers:
            if opening.start() != last.end() or opening[0] not in (
                *self._role_of,
                self.other_role[0],
            ):
                raise ValueError(f"Expected a turn at character {last.end()}.")
            if opening[0] in self._role_of:
                role = self._role_of[opening[0]]
                start = opening.end()
                last = expect(self.roles[role][1])
            else:
                separator = expect(self.other_role[1])
                last = expect(self.other_role[2])
                role = self.unescape(rendered[opening.end() : separator.start()])
                start = separator.end()
            turns.append(
                Turn(
                    role,
                    self.unescape(rendered[start : last.start()]),
                    start,
                    last.start(),
                )
            )
        if not rendered.startswith(self.begin) or last.end() != len(rendered):
            raise ValueError("There is text outside the turns.")
        return turns

    def unescape(self, content: str) -> str:
        """Decode the character references that escaping can produce, leaving all others unchanged."""
        return _CHAR_REFERENCE.sub(
            lambda match: self._escapable.get(match[1], match[0]), content
        )

    def _render_turn(self, role: str, text: str) -> str:
        for pattern in (None, *self._conflicts):
            role_name, content = (
                pattern.sub(_to_char_reference, part) if pattern else part
                for part in (role, text)
            )
            prefix, separator, suffix = self.other_role
            opening, closing = self.roles.get(role) or (
                prefix + role_name + separator,
                suffix,
            )
            if self._reads_back(opening + content + closing, role, text):
                return opening + content + closing
        raise ValueError(
            "No escaping makes this turn readable; the template's markers are ambiguous."
        )

    def _reads_back(self, rendered_turn: str, role: str, text: str) -> bool:
        try:
            return [
                parsed[:2] for parsed in self.parse(self.begin + rendered_turn)
            ] == [(role, text)]
        except ValueError:
            return False

    @cached_property
    def _markers(self) -> list[str]:
        role_markers = (marker for pair in self.roles.values() for marker in pair)
        return sorted(
            {self.begin, *role_markers, *self.other_role},
            key=lambda marker: (-len(marker), marker),
        )

    @cached_property
    def _any_marker(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._markers)))

    @cached_property
    def _role_of(self) -> dict[str, str]:
        return {opening: role for role, (opening, _) in self.roles.items()}

    @cached_property
    def _escapable(self) -> dict[str, str]:
        return {str(ord(char)): char for char in "&" + "".join(self._markers)}

    @cached_property
    def _conflicts(self) -> list[re.Pattern]:
        """Escape patterns, least strict first: marker starts, marker and reference starts, all escapable characters."""
        markers = self._any_marker.pattern
        chars = re.escape("".join(self._escapable.values()))
        patterns = (
            f"(?={markers}).",
            f"(?={markers}|{_CHAR_REFERENCE.pattern}).",
            f"[{chars}]",
        )
        return [re.compile(pattern, re.DOTALL) for pattern in patterns]


INSTRUCT = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other_role=("[ROLE]", "[SAYS]", "[/ROLE]"),
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    turns_per_section: int = TURNS_PER_SECTION,
    characters_per_piece: int = CHARACTERS_PER_PIECE,
) -> DataFrame:
    """Render rows (``conv_id``, ``turn``, ``role``, ``text``) into ``formatted`` texts with their ``loss_spans``.

    Spans (``start``, ``end``) are code point offsets and cover only the assistant's content.
    A typical conversation produces one row. Very long ones are partitioned into sections of ``turns_per_section``
    turn numbers, and each section is split into pieces that end with the turn reaching ``characters_per_piece``.
    Turns are never split and each row parses independently. Ordering by ``section`` (nulls last) and ``piece``
    recovers the full conversation.

    Null texts and roles are treated as empty strings. Turns with a null number come last, and ties are broken by
    role and then text. Duplicate rows are kept as duplicate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no rows.
    """

    def render_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*(values([column]) for column in batch.columns))
        )
        for (conv_id, section), group in groupby(rows, itemgetter(0, 1)):
            pieces = chunk_by_size(
                (row[2:] for row in group),
                characters_per_piece,
                lambda turn: sum(map(len, turn)),
            )
            yield from (
                (conv_id, section, index, *template.render(piece))
                for index, piece in enumerate(pieces)
            )

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        int64 = pa.int64()
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        fields = {
            "conv_id": int64,
            "section": int64,
            "piece": int64,
            "formatted": pa.string(),
            "loss_spans": spans_type,
        }
        for chunk in chunk_by_size(
            render_rows(batches), CHARACTERS_PER_PIECE, lambda row: len(row[3])
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(fields)))

    section = call_function(
        "div", col("turn").cast("long"), lit(turns_per_section)
    ).alias("section")
    message_cols = [
        make_valid_utf8(text_or_empty(column)).alias(column)
        for column in ("role", "text")
    ]
    sorted_turns = (
        turns.select(col("conv_id").cast("long"), section, "turn", *message_cols)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
    )
    schema = "conv_id long, section long, piece long, formatted string, loss_spans array<struct<start:long,end:long>>"
    return sorted_turns.drop("turn").mapInArrow(render_partition, schema)
