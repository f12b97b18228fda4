"""Table definitions for the library. Schemas, defaults and all data quality checks derive from them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ACTIVE, RETURNED, OVERDUE = STATUSES = ("active", "returned", "overdue")
CHECKOUT, RETURN, PAYMENT = EVENT_KINDS = ("checkout", "return", "payment")

TODAY = "today"
AMOUNT = DecimalType(8, 2)
MONEY = DecimalType(18, 2)


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``default`` is given in the raw string format of an incoming batch. ``parent`` names the table that a
    foreign key references. A field with ``as_text`` arrives as a string and must be cast to ``type``.
    """

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    default: str | None = None
    parent: str | None = None
    allowed: tuple[str, ...] = ()
    as_text: bool = False
    unique: bool = False

    def default_on(self, day: date) -> str | None:
        return day.isoformat() if self.default == TODAY else self.default


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key. For an incoming table, ``feeds`` is its target table.

    Stores and databases are optimized for lookups on the columns in ``looked_up_by``.
    """

    name: str
    fields: tuple[Field, ...]
    feeds: Table | None = None
    looked_up_by: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(f.name, StringType() if f.as_text else f.type)
                for f in self.fields
            ]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _id(name: str, **constraints) -> Field:
    return Field(name, LongType(), **constraints)


def _text_field(name: str, max_length: int, **constraints) -> Field:
    return Field(name, StringType(), max_length=max_length, **constraints)


AUTHORS = Table(
    "authors",
    (
        _id("author_id"),
        _text_field("first_name", 50),
        _text_field("last_name", 50),
        _text_field("country", 50, required=False),
        Field("birth_year", IntegerType(), required=False),
    ),
)
GENRES = Table("genres", (_id("genre_id"), _text_field("genre_name", 50, unique=True)))
PUBLISHERS = Table(
    "publishers",
    (
        _id("publisher_id"),
        _text_field("publisher_name", 100),
        _text_field("country", 50, required=False),
    ),
)
BOOKS = Table(
    "books",
    (
        _id("book_id"),
        _text_field("title", 200),
        _id("author_id", parent="authors"),
        _id("genre_id", parent="genres"),
        _id("publisher_id", parent="publishers"),
        Field("publish_year", IntegerType(), required=False),
        _text_field("isbn", 20, required=False),
        Field("total_copies", IntegerType(), default="1"),
    ),
    looked_up_by=("genre_id",),
)
READERS = Table(
    "readers",
    (
        _id("reader_id"),
        _text_field("first_name", 50),
        _text_field("last_name", 50),
        _text_field("email", 100, required=False),
        _text_field("phone", 20, required=False),
        Field("registration_date", DateType(), default=TODAY),
    ),
)
LOANS = Table(
    "loans",
    (
        _id("loan_id"),
        _id("book_id", parent="books"),
        _id("reader_id", parent="readers"),
        Field("loan_date", DateType()),
        Field("due_date", DateType()),
        Field("return_date", DateType(), required=False),
        _text_field("status", 20, default=ACTIVE, allowed=STATUSES),
    ),
    looked_up_by=("reader_id", "book_id"),
)
FINES = Table(
    "fines",
    (
        _id("fine_id"),
        _id("loan_id", parent="loans"),
        Field("amount", AMOUNT),
        Field("issued_date", DateType(), default=TODAY),
        Field("paid", BooleanType(), default="0"),
    ),
)

# Listed in load order: parent tables before their children.
STORED_TABLES = (AUTHORS, GENRES, PUBLISHERS, BOOKS, READERS, LOANS, FINES)

# Tables in the same stage can load concurrently because their parents are in earlier stages.
LOAD_STAGES = ((AUTHORS, GENRES, PUBLISHERS, READERS), (BOOKS,), (LOANS,), (FINES,))


def _raw_fields(table: Table, *names: str) -> list[Field]:
    """Return the named fields in raw batch format: numeric ids, strings otherwise, and a nullable primary key."""
    return [
        replace(
            field,
            as_text=field.type != LongType(),
            required=field.required and field.name != table.key,
        )
        for field in map(table.field, names)
    ]


def _incoming_table(table: Table, *fields: Field) -> Table:
    return Table(f"incoming_{table.name}", (_id("line_id"), *fields), feeds=table)


INCOMING_READERS = _incoming_table(READERS, *_raw_fields(READERS, *READERS.columns))
INCOMING_BOOKS = _incoming_table(BOOKS, *_raw_fields(BOOKS, *BOOKS.columns))
INCOMING_LOANS = _incoming_table(
    LOANS,
    *_raw_fields(LOANS, "book_id", "reader_id", "loan_date"),
    Field("delay_days", ShortType(), required=False),
    *_raw_fields(LOANS, "status"),
)
INCOMING_FINES = _incoming_table(
    FINES, *_raw_fields(FINES, "loan_id", "amount", "issued_date", "paid")
)
INCOMING_TABLES = (INCOMING_READERS, INCOMING_BOOKS, INCOMING_LOANS, INCOMING_FINES)

DESK_EVENTS = Table(
    "desk_events",
    (
        _id("event_id"),
        Field("kind", StringType(), allowed=EVENT_KINDS),
        Field("event_time", TimestampNTZType()),
        Field("received_at", TimestampNTZType()),
        *(
            _id(name, required=False)
            for name in ("loan_id", "book_id", "reader_id", "fine_id")
        ),
    ),
)

TABLES = {
    table.name: table for table in (*STORED_TABLES, *INCOMING_TABLES, DESK_EVENTS)
}


class Library:
    """A snapshot of the library's tables, accessed as ``lib.loans`` or ``lib["loans"]``.

    Tables are opened lazily, so a job needs only the tables it reads.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Library:
        return cls(tables.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def with_tables(self, **tables: DataFrame) -> Library:
        """Return a copy of this library with the given tables replaced."""
        return Library(lambda name: tables[name] if name in tables else self[name])

    def register_views(self, prefix: str = "") -> None:
        """Register the seven stored tables as temporary views for ``spark.sql``."""
        for table in STORED_TABLES:
            self[table.name].createOrReplaceTempView(prefix + table.name)
