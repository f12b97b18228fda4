from datetime import date

import pytest

from shelfmark import Store
from shelfmark.catalog import JOBS
from shelfmark.cli import build_parser, main


def test_help_lists_every_job_with_a_description():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_options_are_parsed_as_job_parameter_types():
    options = build_parser().parse_args(
        ["seed_test_library", "in", "--sizes", '{"loans": 5}', "--day", "2026-02-01"]
    )
    assert (options.sizes, options.day, options.seed, options.store) == (
        {"loans": 5},
        date(2026, 2, 1),
        42,
        None,
    )


def test_parameter_without_default_is_required():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["copy_to_database", "in"])


def test_report_is_printed_to_stdout(spark, village, capsys):
    main(["top_books", village, "--n", "1"])
    output = capsys.readouterr().out
    assert "Река" in output and "сад" not in output


def test_job_updates_store_and_writes_result_to_parquet(
    spark, village, store, tmp_path
):
    main(
        [
            "refresh_loan_status",
            village,
            "--store",
            store,
            "--to-parquet",
            str(tmp_path / "changed"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "changed")).collect() == [
        (9, "active", "overdue")
    ]
    assert Store(spark, store).read("loans").where("status = 'active'").isEmpty()
