"""Read-only ad-hoc SQL over the bronze, silver and gold layers.

The text is checked in two steps. First its leading keyword (after comments,
spaces and opening parentheses) must be ``SELECT`` or ``WITH``. Then Spark's
own parser sees it wrapped as a subquery, ``SELECT * FROM (<text>) q``, which
only a query can satisfy: ``WITH ... INSERT`` and other statements fail
there, before anything runs. This is a guard against accidental writes, not
a sandbox: a query can still read any table or file the session can.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

DEFAULT_ROW_CAP = 100
MIN_ROW_CAP = 10

_COMMENTS = re.compile(r"(--[^\n]*)|(/\*.*?\*/)", re.DOTALL)


class SqlRejected(ValueError):
    """The text is not a single read-only query."""


def leading_keyword(text: str) -> str:
    stripped = _COMMENTS.sub(" ", text).strip().lstrip("(").strip()
    match = re.match(r"[A-Za-z]+", stripped)
    return match.group(0).upper() if match else ""


def checked_query(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """The query as a lazy DataFrame, or :class:`SqlRejected` if it is not a read-only query."""
    body = (text or "").strip()
    while body.endswith(";"):
        body = body[:-1].rstrip()
    if not body:
        raise SqlRejected("empty query")
    if leading_keyword(body) not in ("SELECT", "WITH"):
        raise SqlRejected("only SELECT or WITH queries are allowed")
    wrapped = f"SELECT * FROM (\n{body}\n) q"
    try:
        return spark.sql(wrapped, args=args or None)
    except Exception as err:
        raise SqlRejected(str(err).splitlines()[0]) from err


def run_sql(spark: SparkSession, text: str, args: dict | None = None, row_cap: int = DEFAULT_ROW_CAP) -> DataFrame:
    """The first ``row_cap`` rows of a read-only query (the cap is at least 10)."""
    cap = max(int(row_cap), MIN_ROW_CAP)
    return checked_query(spark, text, args).limit(cap)


def run_sql_result(spark: SparkSession, text: str, args: dict | None = None,
                   row_cap: int = DEFAULT_ROW_CAP) -> dict:
    """Preview for an interactive caller: capped rows plus the full row count, or an error.

    NaN values are returned as None.
    """
    cap = max(int(row_cap), MIN_ROW_CAP)
    try:
        df = checked_query(spark, text, args)
        total = df.count()
        rows = [[None if isinstance(v, float) and v != v else v for v in r] for r in df.limit(cap).collect()]
    except SqlRejected as err:
        return {"error": str(err)}
    except Exception as err:
        return {"error": str(err).splitlines()[0]}
    return {"columns": df.columns, "rows": rows, "row_count": len(rows), "total_rows": total,
            "truncated": total > len(rows)}
