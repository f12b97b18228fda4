"""Column expressions that generate synthetic names, titles and contact details."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    concat,
    concat_ws,
    format_string,
    get,
    initcap,
    lit,
    lpad,
    pmod,
    regexp_replace,
    substring,
    when,
)

from shelfmark.functions.draws import RandomColumnGenerator

# The standard genres. Additional genres reuse these names with a numeric suffix.
GENRE_NAMES = (
    "Фантастика",
    "Детектив",
    "Роман",
    "Классика",
    "Фэнтези",
    "Триллер",
    "Нон-фикшн",
    "Поэзия",
    "Ужасы",
    "Биография",
)

# Each word is a sequence of consonant-vowel syllables followed by a field-specific suffix.
CONSONANTS = "бвгдзклмнпрст"
VOWELS = "аеиоу"
FIRST_NAME_ENDINGS = ("мир", "слав", "на", "рий", "лия", "нт")
LAST_NAME_ENDINGS = ("нов", "лев", "рин", "вский", "нко", "вич")
COUNTRY_ENDINGS = ("ния", "ландия", "стан")
TITLE_ENDINGS = ("ние", "сть", "ный", "рь", "тель", "ва")
PUBLISHER_ENDINGS = ("-пресс", "-книга", "издат")

# Reserved or unassigned values, so synthetic contact details can never reach a real person.
EMAIL_DOMAINS = ("example.com", "example.net", "example.org")
PHONE_COUNTRY_CODE = "+999"
ISBN_PREFIX = "9785"


def word(
    rng: RandomColumnGenerator, salt: str, suffixes: tuple[str, ...], syllables: int = 2
) -> Column:
    letters = [
        substring(
            lit(alphabet),
            rng.integer(f"{salt} {position}", 1, len(alphabet)).cast("int"),
            1,
        )
        for position, alphabet in enumerate([CONSONANTS, VOWELS] * syllables)
    ]
    return concat(*letters, rng.choice(f"{salt} ending", suffixes))


def generate_proper_name(
    rng: RandomColumnGenerator, salt: str, suffixes: tuple[str, ...], syllables: int = 2
) -> Column:
    return initcap(word(rng, salt, suffixes, syllables))


def generate_person_name(rng: RandomColumnGenerator) -> list[Column]:
    return [
        generate_proper_name(rng, "first name", FIRST_NAME_ENDINGS, syllables=1).alias(
            "first_name"
        ),
        generate_proper_name(rng, "last name", LAST_NAME_ENDINGS).alias("last_name"),
    ]


def generate_country(rng: RandomColumnGenerator) -> Column:
    return generate_proper_name(rng, "country", COUNTRY_ENDINGS, syllables=1)


def generate_title(rng: RandomColumnGenerator) -> Column:
    """Generate a title of two to four words, with the first word capitalised."""
    num_words = rng.integer("title length", 2, 4)
    remaining_words = [
        when(num_words >= position, word(rng, f"title {position}", TITLE_ENDINGS))
        for position in (2, 3, 4)
    ]
    return concat_ws(
        " ", generate_proper_name(rng, "title 1", TITLE_ENDINGS), *remaining_words
    )


def genre_name(genre_id: Column) -> Column:
    base_name = get(
        lit(list(GENRE_NAMES)), ((genre_id - 1) % len(GENRE_NAMES)).cast("int")
    )
    suffix_number = ceil(genre_id / len(GENRE_NAMES))
    return concat_ws(
        " ", base_name, when(suffix_number > 1, suffix_number.cast("string"))
    )


def _generate_digits(rng: RandomColumnGenerator, salt: str, num_digits: int) -> Column:
    return lpad(
        rng.integer(salt, 0, 10**num_digits - 1).cast("string"), num_digits, "0"
    )


def generate_isbn(rng: RandomColumnGenerator) -> Column:
    """Generate a hyphenated ISBN-13 with a valid check digit."""
    digits = concat(lit(ISBN_PREFIX), _generate_digits(rng, "isbn", 8))
    weighted_sum = sum(
        substring(digits, position + 1, 1).cast("int") * (3 if position % 2 else 1)
        for position in range(12)
    )
    isbn = concat(digits, pmod(-weighted_sum, lit(10)).cast("string"))
    return regexp_replace(isbn, "(...)(.)(...)(.....)(.)", "$1-$2-$3-$4-$5")


def generate_email(rng: RandomColumnGenerator) -> Column:
    """Generate an email address that includes the row's key to guarantee uniqueness."""
    return format_string("reader%s@%s", rng.row_id, rng.choice("mail", EMAIL_DOMAINS))


def generate_phone(rng: RandomColumnGenerator) -> Column:
    return concat_ws(
        " ",
        lit(PHONE_COUNTRY_CODE),
        _generate_digits(rng, "area", 3),
        _generate_digits(rng, "line", 7),
    )
