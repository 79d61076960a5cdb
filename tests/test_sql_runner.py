"""The ad-hoc SQL guard: queries pass, statements that write are refused before anything runs."""

from __future__ import annotations

import pytest

from revcycle.operators.sql import SqlRejected, checked_query, run_sql, run_sql_result


@pytest.fixture(scope="module")
def views(spark):
    spark.range(250).selectExpr("id", "id % 7 AS k", "CAST('NaN' AS DOUBLE) AS ratio").createOrReplaceTempView(
        "numbers")
    return spark


@pytest.mark.parametrize("text", [
    "SELECT * FROM numbers", "select k from numbers", "  SELECT 1", "(SELECT 1)", "WITH x AS (SELECT 1 AS a) "
    "SELECT * FROM x", "-- comment\nSELECT 1;", "/* note */ select count(*) from numbers"])
def test_queries_are_accepted(views, text):
    assert checked_query(views, text) is not None


@pytest.mark.parametrize("text", [
    "INSERT INTO numbers VALUES (1, 1, 1.0)", "UPDATE numbers SET k = 1", "DELETE FROM numbers",
    "DROP TABLE numbers", "", "   ", "WITH x AS (SELECT 1 AS a) INSERT INTO numbers SELECT a, a, 1.0 FROM x",
    "SELECT 1; DROP TABLE numbers"])
def test_writes_and_empty_text_are_refused(views, text):
    with pytest.raises(SqlRejected):
        checked_query(views, text)


def test_rows_are_capped_and_reported(views):
    assert run_sql(views, "SELECT * FROM numbers", row_cap=100).count() == 100
    assert run_sql(views, "SELECT * FROM numbers", row_cap=3).count() == 10
    result = run_sql_result(views, "SELECT id, ratio FROM numbers WHERE id = 0")
    assert result["rows"] == [[0, None]] and result["truncated"] is False
    big = run_sql_result(views, "SELECT * FROM numbers")
    assert (big["row_count"], big["total_rows"], big["truncated"]) == (100, 250, True)


def test_bound_parameters_and_errors(views):
    assert run_sql(views, "SELECT * FROM numbers WHERE k = :k", {"k": 3}).count() == 36
    assert "error" in run_sql_result(views, "SELECT no_such_column FROM numbers")
