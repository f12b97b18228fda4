"""Dashboard datasets: KPI cards, the genre filter, the genre-month cube and the panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
)

from shelfmark.functions.arithmetic import (
    from_cents,
    sum_money,
    coalesce_zero,
    to_cents,
)
from shelfmark.functions.lending import is_late_return, is_returned, is_unpaid
from shelfmark.functions.periods import ALL_LABEL, month_label, label_or_all
from shelfmark.model import BOOKS, FINES, GENRES, LOANS, TABLES, Library
from shelfmark.operators.frames import materialize, union_by_name
from shelfmark.operators.joins import HotKeyDetector, lookup_join
from shelfmark.operators.ranking import top_per_group
from shelfmark.reports.relations import fines_per_loan, loan_month, with_genre_name

RANKED_PANELS = ("top_books", "top_readers")
PANEL_VALUE_TYPE = "decimal(20,2)"


def dashboard_kpis(lib: Library) -> DataFrame:
    """Return the loan count and unpaid total. Each table is aggregated separately to avoid join fan-out."""
    unpaid = lib.fines.where(is_unpaid()).agg(sum_money())
    return lib.loans.agg(count("*").alias("total_loans")).withColumn(
        "unpaid_amount", unpaid.scalar()
    )


def _tag_with_genre(lib: Library, genres: Sequence[str]) -> dict[str, DataFrame]:
    """Return each table's rows that belong to one of ``genres``, tagged with their ``genre_name``."""
    filtered = {GENRES.name: lib.genres.where(col("genre_name").isin(list(genres)))}
    for parent, child in ((GENRES, BOOKS), (BOOKS, LOANS), (LOANS, FINES)):
        parent_df = filtered[parent.name].select(parent.key, "genre_name")
        filtered[child.name] = lookup_join(
            lib[child.name], parent_df, parent.key, spread_by=child.key
        )
    return filtered


def filter_to_genres(lib: Library, genres: Sequence[str]) -> Library:
    """Filter the library to ``genres`` and their books, loans and fines. The result can be passed to any report."""
    filtered = _tag_with_genre(lib, genres)
    return lib.with_tables(
        **{name: df.select(*TABLES[name].columns) for name, df in filtered.items()}
    )


def rows_in_genres(lib: Library, genres: Sequence[str]) -> DataFrame:
    """Return the table name, key and genre of every row matched by ``filter_to_genres``."""
    return union_by_name(
        df.select(
            lit(name).alias("table_name"),
            col(TABLES[name].key).alias("row_key"),
            "genre_name",
        )
        for name, df in _tag_with_genre(lib, genres).items()
    )


def genre_month_cube(lib: Library) -> DataFrame:
    """Aggregate the key metrics by genre and month with all subtotals; ``active_readers`` is exact at every level.

    Reader ids are encoded as a bitmap split into 64-bit words. Words can be merged with bitwise OR, so loans
    are pre-aggregated per cell and word. Only those rows are expanded to the grouping sets, partitioned by word.
    """
    flags = is_returned().alias("returned"), is_late_return().alias("late")
    loans = lib.loans.select("loan_id", "book_id", "reader_id", loan_month(), *flags)
    amount_columns = ("accrued_amount", "unpaid_amount")
    fines = fines_per_loan(lib.fines).select(
        "loan_id", *(to_cents(name).alias(name) for name in amount_columns)
    )
    book_genres = lib.books.select("book_id", "genre_id")
    hot_keys = HotKeyDetector(lib.loans, "book_id")
    loans = lookup_join(
        loans.join(fines, "loan_id", "left"),
        book_genres,
        "book_id",
        spread_by="loan_id",
        hot=hot_keys,
    )
    metrics = {
        "loans_count": count("*"),
        "returned_total": count_if("returned"),
        "overdue_count": count_if("late"),
        **{name: F.sum(name) for name in amount_columns},
    }
    reader_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod("reader_id", lit(64)).cast("int")
    )
    grouping_sets = [
        struct(genre.alias("genre_name"), month.alias("month"))
        for genre in (col("genre_name"), lit(None).cast("string"))
        for month in (col("month"), lit(None).cast("date"))
    ]
    return (
        with_genre_name(loans, lib, spread_by="loan_id")
        .groupBy("genre_name", "month", shiftright("reader_id", 6).alias("word"))
        .agg(
            bit_or(reader_bit).alias("readers"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .repartition("word")
        .select("word", "readers", *metrics, inline(array(*grouping_sets)))
        .groupBy("word", "genre_name", "month")
        .agg(
            bit_or("readers").alias("readers"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .groupBy("genre_name", "month")
        .agg(
            F.sum("loans_count").alias("loans_count"),
            F.sum(bit_count("readers")).alias("active_readers"),
            F.sum("returned_total").alias("returned_total"),
            F.sum("overdue_count").alias("overdue_count"),
            *(
                from_cents(coalesce_zero(F.sum(name))).alias(name)
                for name in amount_columns
            ),
        )
        .transform(label_cells)
    )


def label_cells(cube: DataFrame) -> DataFrame:
    """Format a cube's ``genre_name`` and ``month`` as labels, using ``*`` for subtotals."""
    labels = {
        "genre_name": label_or_all("genre_name"),
        "month": label_or_all(month_label("month")),
    }
    return cube.withColumns(labels).withColumnRenamed("month", "loan_month")


def _panel_key(panel: str, label: Column) -> Column:
    return struct(lit(panel).alias("panel"), label.alias("label"))


def build_panels(
    loans: DataFrame, fines: DataFrame, genres: DataFrame, n: int = 10
) -> DataFrame:
    """Build every panel and KPI card, once unfiltered (``*``) and once for each genre.

    ``loans`` must have ``loan_month``, ``title``, ``genre_name`` and ``reader_name``; ``fines`` must have
    ``amount``, ``paid`` and ``genre_name``. Each is scanned once for all panels and filter values.
    """
    loans_kpi = _panel_key("kpi", lit("total_loans"))
    unpaid_kpi = _panel_key("kpi", lit("unpaid_amount"))
    loan_panel_keys = array(
        _panel_key("top_books", col("title")),
        _panel_key("top_readers", col("reader_name")),
        _panel_key("genre_popularity", col("genre_name")),
        _panel_key("monthly_loans", col("loan_month")),
        loans_kpi,
    )
    loan_counts = (
        loans.select("genre_name", inline(loan_panel_keys))
        .where(col("label").isNotNull())
        .groupBy("genre_name", "panel", "label")
        .agg(count("*").alias("value"))
    )
    unpaid_totals = (
        fines.where(is_unpaid())
        .groupBy("genre_name")
        .agg(sum_money().alias("value"))
        .select("*", inline(array(unpaid_kpi)))
    )
    null_genre = genres.sparkSession.range(1).select(
        lit(None).cast("string").alias("genre_name")
    )
    default_kpis = union_by_name([genres.select("genre_name"), null_genre]).select(
        "genre_name", inline(array(loans_kpi, unpaid_kpi)), lit(0).alias("value")
    )
    panel_values = materialize(
        union_by_name([loan_counts, unpaid_totals, default_kpis])
        .withColumn(
            "genre_filter",
            explode(array_distinct(array(lit(ALL_LABEL), label_or_all("genre_name")))),
        )
        .groupBy("genre_filter", "panel", "label")
        .agg(F.sum("value").cast(PANEL_VALUE_TYPE).alias("value"))
    )
    is_ranked = col("panel").isin(*RANKED_PANELS)
    top_rows = top_per_group(
        panel_values.where(is_ranked),
        ["genre_filter", "panel"],
        [desc("value"), "label"],
        n,
    )
    return union_by_name([top_rows.drop("position"), panel_values.where(~is_ranked)])
