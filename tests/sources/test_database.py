import pytest
from pyspark.sql.functions import spark_partition_id

from shelfmark import read_library
from shelfmark.model import LOANS, STORED_TABLES
from shelfmark.reports.queries import unpaid_fines
from shelfmark.sources import database as database_module
from shelfmark.sources.database import Database, create_embedded_database
from shelfmark.sources.extracts import read_snapshot
from tests.support import collect_multiset


def test_a_snapshot_of_a_database_does_not_see_later_rows(spark, village):
    database = create_embedded_database(spark)
    lib = read_library(spark, village)
    database.create_library(STORED_TABLES)
    snapshot = read_snapshot(spark, database.url)
    database.append(STORED_TABLES[1], lib.genres)
    assert (
        snapshot.genres.isEmpty()
        and read_library(spark, database.url).genres.count() == 3
    )


def test_credentials_and_connections_come_from_the_session_unless_given(spark):
    # The password is made up for the test.
    session = spark.newSession()
    session.conf.set("spark.shelfmark.jdbc.properties.password", "opensesame")
    session.conf.set("spark.shelfmark.jdbc.connections", "64")
    database = Database.at(session, "jdbc:x://host", {"user": "desk"})
    assert (database.properties, database.connections) == (
        {"user": "desk", "password": "opensesame"},
        64,
    )
    assert Database.at(session, "jdbc:x://host", connections=3).connections == 3


def test_an_append_that_stopped_halfway_is_completed_without_doubles(spark, village):
    database = create_embedded_database(spark)
    loans = read_library(spark, village).loans
    database.append(LOANS, loans.where("loan_id IN (2, 3, 9)"))
    database.append(LOANS, loans)
    assert collect_multiset(database.read(LOANS)) == collect_multiset(loans)


def test_a_far_off_key_does_not_leave_one_connection_with_all_rows(spark, awkward):
    database = create_embedded_database(spark)
    loans = read_library(spark, awkward).loans
    database.append(LOANS, loans)
    shares = [
        count
        for _, count in database.read(LOANS)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(shares) == loans.count() and max(shares) < sum(shares) / 3


def test_the_stand_in_is_refused_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(database_module, "runs_in_one_process", lambda _: False)
    with pytest.raises(RuntimeError, match="Only one process"):
        create_embedded_database(spark)


def test_credentials_stay_out_of_logs(spark):
    # The password is made up for the test.
    assert "opensesame" not in repr(
        Database(spark, "jdbc:x://host;password=opensesame", {"password": "opensesame"})
    )
