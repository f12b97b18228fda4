"""Two library datasets for tests. All names, contact details and invalid values are fictional."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

day = date.fromisoformat


def make_loan(
    loan_id, book_id, reader_id, loan_date="2025-01-10", return_date=None, status=None
):
    status = status or ("returned" if return_date else "overdue")
    return (
        loan_id,
        book_id,
        reader_id,
        day(loan_date),
        day(loan_date) + timedelta(14),
        return_date and day(return_date),
        status,
    )


def make_book(
    book_id,
    title,
    author_id=1,
    genre_id=1,
    publisher_id=1,
    year=None,
    isbn=None,
    copies=1,
):
    return book_id, title, author_id, genre_id, publisher_id, year, isbn, copies


def make_reader(
    reader_id,
    first_name="Иван",
    last_name="Петров",
    registration_date="2023-01-01",
    email=None,
    phone=None,
):
    return reader_id, first_name, last_name, email, phone, day(registration_date)


def make_fine(fine_id, loan_id, amount, issue_date="2025-02-01", paid=False):
    return fine_id, loan_id, Decimal(amount), day(issue_date), paid


def make_event(
    event_id, kind, event_time, loan_id=None, book_id=None, reader_id=None, fine_id=None
):
    timestamp = datetime.fromisoformat(event_time)
    return event_id, kind, timestamp, timestamp, loan_id, book_id, reader_id, fine_id


# Small enough to verify by hand. Covers duplicate names, ties, duplicate titles and boundary dates.
SMALL_LIBRARY_DAY = date(2025, 6, 30)
SMALL_LIBRARY = {
    "authors": [(1, "Нина", "Озерова", None, None)],
    "genres": [(1, "Роман"), (2, "Детектив"), (3, "Поэзия")],
    "publishers": [
        (1, "Север", None),
        (2, "Север", None),
        (3, "Юг", None),
        (4, "Запад", None),
    ],
    "books": [
        make_book(1, "Река", year=2001),
        make_book(2, "Река", genre_id=2, publisher_id=2, year=2010),
        make_book(3, 'Дом, "сад"', publisher_id=3, year=1999),
        make_book(4, "Тишина", genre_id=3, publisher_id=3),
    ],
    "readers": [
        make_reader(1, "Иван", "Петров", "2025-01-02"),
        make_reader(2, "Иван", "Петров", "2025-01-01"),
        make_reader(3, "Анна Мария", "Ли", "2024-07-01"),
        make_reader(4, "Анна", "Мария Ли", "2024-06-30"),
        make_reader(5, "Олег", "Сомов", "2023-07-02"),
        make_reader(6, "Вера", "Юдина", "2023-07-01"),
    ],
    "loans": [
        make_loan(1, 1, 1, "2025-01-10", "2025-01-25"),
        make_loan(2, 1, 1, "2025-01-31", "2025-02-14"),
        make_loan(3, 3, 2, "2025-01-15", "2025-01-31"),
        make_loan(4, 2, 2, "2025-01-20"),
        make_loan(5, 1, 3, "2025-01-05", "2025-01-21"),
        make_loan(6, 2, 4, "2025-03-01", "2025-03-27"),
        make_loan(7, 3, 5, "2025-03-02", "2025-03-15"),
        make_loan(8, 1, 5, "2025-06-15"),
        make_loan(9, 2, 1, "2025-06-16", status="active"),
        make_loan(10, 2, 3, "2025-03-10", "2025-03-27"),
    ],
    "fines": [
        make_fine(1, 1, "10", "2025-01-25"),
        make_fine(2, 3, "20", "2025-01-31"),
        make_fine(3, 5, "20", "2025-01-21"),
        make_fine(4, 6, "120", "2025-03-27"),
        make_fine(5, 10, "30", "2025-03-27", paid=True),
    ],
}

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "Ли",
        "ли",
        " Ли ",
        "Ли Ли",
        "NULL",
        "null",
        "#1;\t",
        "й",
        "и\N{COMBINING BREVE}",
        "📘",
        "ﬁ",
    ),
    *(
        'a,"b"',
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "\N{ZERO WIDTH NO-BREAK SPACE}x",
    ),
]
EDGE_CASE_DATES = [
    *(
        "2024-02-29",
        "2025-02-29",
        "2025-13-01",
        "0000-01-01",
        "1582-10-10",
        "2025-1-5",
        "2025-12",
        "31.12.2025",
    ),
    *(
        " 2025-12-01",
        "2025-12-01\n",
        "2025-12-01T00:00",
        "２０２５-12-01",
        "вчера",
        "",
        None,
    ),
]
EDGE_CASE_INTEGERS = [
    "0",
    "-0",
    "007",
    "-2147483648",
    "2147483647",
    "2147483648",
    "+1",
    " 1",
    "1.0",
    "1\n",
    "٣",
    "",
    None,
]
EDGE_CASE_AMOUNTS = [
    *(
        "0.005",
        "-0.005",
        "-0.004",
        "999999.994",
        "999999.995",
        "-1000000",
        "9" * 50,
        "0" * 50 + "1",
        "0." + "4" * 60,
    ),
    *("1,50", "1e2", ".5", "5.", " 5", "10 руб", "NaN", "", None),
]
EDGE_CASE_FLAGS = ["0", "1", "TRUE", "False", "t", "yes", " 1", "", None]
EDGE_CASE_STATUSES = ["Active", "returned ", "lost", "x" * 21, "", None]
EMAILS = [
    "a@example.org",
    " A@EXAMPLE.org ",
    "\ta@example.org",
    "я@example.org",
    "Я@example.org",
    "-",
    "",
    None,
]
PHONES = [
    "+999 000-11-22",
    "9990001122",
    "999 00 0",
    "999000",
    "٩٩٩٠٠٠١١٢٢",
    "-",
    "",
    None,
]
STATUSES = ["returned", "returned", "active", "overdue"]


def make_edge_case_library(seed=1):
    """Generate all twelve tables, filled with edge-case values that their schemas allow.

    Foreign keys are skewed: about a third reference one parent, and some are orphaned. IDs include
    negative values and values above 2**53. One reader has borrowed nearly every book.
    """
    rng = Random(seed)
    choice = rng.choice

    def make_ids(size):
        return [2**60 + 1, -3, 0, *rng.sample(range(1, 3 * size), size - 3)]

    def maybe_edge_case(default, edge_cases):
        return default if rng.random() < 0.8 else choice(edge_cases)

    def sample_fk(keys):
        return choice([keys[0]] * 7 + [-99] + rng.choices(keys, k=12))

    def sample_nullable_fk(keys):
        return None if rng.random() < 0.05 else sample_fk(keys)

    def sample_text(max_length):
        return maybe_edge_case(
            choice(EDGE_CASE_TEXTS), ["📘" * max_length, "я" * (max_length + 1), None]
        )

    def sample_date():
        days_ago = [
            rng.randrange(740),
            rng.randrange(40),
            choice([-20, 0, 14, 15, 30, 31, 90, 91, 180, 365, 730]),
        ]
        return date(2025, 12, 31) - timedelta(choice(days_ago))

    def sample_date_string():
        return maybe_edge_case(sample_date().isoformat(), EDGE_CASE_DATES)

    def make_loan_details():
        loan_date = sample_date()
        due_date = loan_date + timedelta(maybe_edge_case(14, [-2, 0, 7, 28]))
        return_date = maybe_edge_case(
            due_date + timedelta(choice([-30, -14, -1, 0, 0, 1, 3, 40])),
            [None] * 12 + [date(2400, 1, 1)],
        )
        return (
            sample_fk(book_ids),
            sample_fk(reader_ids),
            loan_date,
            due_date,
            return_date,
            maybe_edge_case(choice(STATUSES), ["Returned", ""]),
        )

    def make_desk_event(event_id):
        timestamp = datetime(2026, 1, 1) + timedelta(
            days=choice([0, 1, 15, 16, 40, 75, 89]), minutes=choice([0, 59, 1439])
        )
        received_at = timestamp + timedelta(
            days=choice([-3, 0, 1]), microseconds=choice([0, 1])
        )
        kind = maybe_edge_case(
            choice(["checkout", "return", "payment"]), ["Return", "checkout", None]
        )
        loan_id = sample_nullable_fk(choice([loan_ids, range(5000, 5080)]))
        event_time = maybe_edge_case(timestamp, [timestamp, None])
        return (
            event_id,
            kind,
            event_time,
            received_at,
            loan_id,
            sample_nullable_fk(book_ids),
            sample_nullable_fk(reader_ids),
            sample_nullable_fk(fine_ids),
        )

    def make_incoming_book(line_id):
        foreign_keys = (
            sample_nullable_fk(author_ids),
            sample_nullable_fk(genre_ids),
            sample_nullable_fk(publisher_ids),
        )
        year = maybe_edge_case("1999", EDGE_CASE_INTEGERS)
        copies = maybe_edge_case(choice(["2", ""]), EDGE_CASE_INTEGERS)
        return (
            line_id,
            choice([None, sample_nullable_fk(book_ids)]),
            sample_text(200),
            *foreign_keys,
            year,
            sample_text(20),
            copies,
        )

    def make_incoming_reader(line_id):
        return (
            line_id,
            choice([None, sample_nullable_fk(reader_ids)]),
            sample_text(50),
            sample_text(50),
            sample_text(100),
            sample_text(20),
            maybe_edge_case(sample_date_string(), [""]),
        )

    def make_incoming_loan(line_id):
        delay = choice([None, -32768, -15, -14, 0, 1, 5, 32767])
        return (
            line_id,
            sample_nullable_fk(book_ids),
            sample_nullable_fk(reader_ids),
            sample_date_string(),
            delay,
            maybe_edge_case(choice(STATUSES), EDGE_CASE_STATUSES),
        )

    def make_stored_book(book_id):
        foreign_keys = (
            sample_fk(author_ids),
            sample_fk(genre_ids[:-1]),
            sample_fk(publisher_ids),
        )
        return (
            book_id,
            choice(EDGE_CASE_TEXTS),
            *foreign_keys,
            choice([None, 1999]),
            choice([None, "", "б/н"]),
            choice([-1, 0, 1, 2, 9]),
        )

    def make_stored_reader(reader_id):
        email = f"{rng.randrange(70)}@example.org"
        phone = f"+999 111 {rng.randrange(70)}"
        return (
            reader_id,
            choice(EDGE_CASE_TEXTS[:6]),
            choice(EDGE_CASE_TEXTS),
            maybe_edge_case(email, EMAILS),
            maybe_edge_case(phone, PHONES),
            sample_date(),
        )

    author_ids, genre_ids, publisher_ids, book_ids, reader_ids, loan_ids, fine_ids = (
        map(make_ids, (8, 6, 5, 40, 60, 600, 200))
    )
    loan_details = [make_loan_details() for _ in range(500)]
    amounts = [
        Decimal(amount) for amount in ("10", "30", "0.01", "0", "-10", "999999.99")
    ]
    events = [make_desk_event(key) for key in make_ids(900)]
    return {
        "authors": [
            (
                key,
                choice(EDGE_CASE_TEXTS),
                choice(EDGE_CASE_TEXTS),
                None,
                choice([None, 1950]),
            )
            for key in author_ids
        ],
        "genres": list(
            zip(
                genre_ids,
                [
                    "Морские хроники",
                    "",
                    "Звёздные саги",
                    "морские хроники",
                    'a,"b"\n',
                    "Ноты",
                ],
            )
        ),
        "publishers": [
            (key, choice(EDGE_CASE_TEXTS[:4]), choice([None, ""]))
            for key in publisher_ids
        ],
        "books": [make_stored_book(key) for key in [*book_ids, 900, 901]],
        "readers": [make_stored_reader(key) for key in [*reader_ids, 900, 901]],
        "loans": [(key, *choice(loan_details)) for key in loan_ids]
        + [make_loan(3000 + key, key, 900) for key in book_ids[4:]],
        "fines": [
            (
                key,
                sample_fk(loan_ids),
                choice(amounts),
                sample_date(),
                choice([True, False]),
            )
            for key in fine_ids
        ],
        "incoming_readers": [
            make_incoming_reader(line_id) for line_id in make_ids(200)
        ],
        "incoming_books": [make_incoming_book(line_id) for line_id in make_ids(300)],
        "incoming_loans": [make_incoming_loan(line_id) for line_id in make_ids(300)],
        "incoming_fines": [
            (
                line_id,
                sample_nullable_fk(loan_ids),
                choice(EDGE_CASE_AMOUNTS),
                sample_date_string(),
                choice(EDGE_CASE_FLAGS),
            )
            for line_id in make_ids(200)
        ],
        "desk_events": events + rng.choices(events, k=100),
    }
