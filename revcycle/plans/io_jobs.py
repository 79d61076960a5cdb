"""Jobs that move data in and out: landing feeds, exporting bundles, ad-hoc SQL, streams."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from revcycle.operators import kpis as K
from revcycle.operators.filters import DEFAULT_FILTER, ClaimFilter
from revcycle.operators.gold import publish_views
from revcycle.operators.silver import SilverLayer
from revcycle.operators.sql import run_sql as _run_sql
from revcycle.plans.common import open_kpis, open_silver
from revcycle.plans.silver_sql import SILVER_CTES
from revcycle.schema import FEED_TABLES
from revcycle.session import run_folder
from revcycle.sources.export import export_bundle
from revcycle.sources.feeds import FeedSet
from revcycle.sources.landing import land_feeds
from revcycle.streaming.claim_status import read_current_status, run_claim_status_stream
from revcycle.streaming.daily_cash import read_daily_cash, run_daily_cash_stream
from revcycle.streaming.newest import stream_path


def land_feed_files(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Land every feed file into bronze and return the load log (one row per domain and file).

    Without ``warehouse_dir`` the bronze tables and log go to a new folder
    below the session's shared folder.
    """
    target = warehouse_dir or run_folder(spark, "landing")
    return land_feeds(FeedSet(spark, data_dir), os.path.join(target, "bronze"), os.path.join(target, "load_log"))


LAND_FEED_FILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS domain, _source_file AS source_file, COUNT(*) AS row_count, MAX(_loaded_at) AS last_loaded_at "
    f"FROM {t} GROUP BY _source_file" for t in FEED_TABLES)

DEFAULT_BUNDLE = ("claims", "payer_mix", "denial_reasons", "ar_aging")

_BUNDLE_MEMBERS = {
    "claims": lambda k: k.fc,
    "payer_mix": K.payer_mix,
    "denial_reasons": K.denial_reasons,
    "ar_aging": K.ar_aging,
    "denial_rate_by_payer": K.denial_rate_by_payer,
    "clean_claim_breakdown": K.clean_claim_breakdown,
    "cpt_analysis": K.cpt_analysis,
    "underpayment_analysis": K.underpayment_analysis,
    "claim_ledger": lambda k: k.ledger,
}


def export_report_bundle(spark: SparkSession, data_dir: str, flt: ClaimFilter = DEFAULT_FILTER,
                         members=DEFAULT_BUNDLE, out_dir: str | None = None,
                         bundle: str = "revenue_cycle") -> DataFrame:
    """Write a bundle of reports and filtered rows as CSV folders and return its manifest."""
    k = open_kpis(spark, data_dir, flt)
    frames = {name: _BUNDLE_MEMBERS[name](k) for name in members}
    target = out_dir or run_folder(spark, "exports")
    return export_bundle(spark, frames, target, bundle).select("member", "row_count", "columns")


EXPORT_REPORT_BUNDLE_SQL = SILVER_CTES + """
SELECT 'claims' AS member, (SELECT COUNT(*) FROM fc) AS row_count, 12 AS columns
UNION ALL SELECT 'payer_mix', (SELECT COUNT(DISTINCT payer_id) FROM fc), 7
UNION ALL SELECT 'denial_reasons',
  (SELECT COUNT(*) FROM (SELECT DISTINCT denial_reason_code, denial_reason_description FROM s_denials
                         WHERE claim_id IN (SELECT claim_id FROM fc))), 6
UNION ALL SELECT 'ar_aging', 5, 4
"""


DEFAULT_QUERY_TEXT = """
SELECT c.payer_id, p.payer_name, COUNT(*) AS claims, SUM(c.total_charge_amount) AS charges
FROM silver_claims c JOIN silver_payers p ON p.payer_id = c.payer_id
WHERE c.date_of_service BETWEEN :start_date AND :end_date
GROUP BY c.payer_id, p.payer_name
ORDER BY charges DESC
"""


def run_sql(spark: SparkSession, data_dir: str, text: str = DEFAULT_QUERY_TEXT, args: dict | None = None,
            row_cap: int = 100) -> DataFrame:
    """Run a read-only query over the published bronze, silver and gold views; capped rows."""
    silver = open_silver(spark, data_dir)
    publish_views(silver, {t: silver.raw(t) for t in FEED_TABLES})
    params = args if args is not None else {"start_date": dt.date(2023, 1, 1), "end_date": dt.date(2025, 12, 31)}
    return _run_sql(spark, text, params, row_cap)


RUN_SQL_SQL = SILVER_CTES + """
SELECT c.payer_id, p.payer_name, COUNT(*) AS claims, SUM(c.total_charge_amount) AS charges
FROM s_claims c JOIN s_payers p ON p.payer_id = c.payer_id
WHERE c.date_of_service BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
GROUP BY c.payer_id, p.payer_name
"""


def _stream_folder(silver: SilverLayer, name: str) -> str:
    """Where a stream over the files of a stored silver layer keeps its progress.

    It lives with the store: new files continue the stream, replaced files start a new store and a new stream.
    """
    return os.path.join(silver.folder, "streams", name)


def streaming_claim_status(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the claim-status stream until it has read every claim file, from where it last stopped; return the status."""
    silver = open_silver(spark, data_dir)
    target = state_dir or _stream_folder(silver, "claim_status")
    run_claim_status_stream(spark, stream_path(data_dir, "claims"), silver, target).awaitTermination()
    return read_current_status(spark, target, silver)


STREAMING_CLAIM_STATUS_SQL = SILVER_CTES + "SELECT claim_id, claim_status, is_clean_claim, loaded_at FROM s_claims"


def streaming_daily_cash(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the daily-cash stream until it has read every payment file, from where it last stopped; return the cash."""
    silver = open_silver(spark, data_dir)
    target = state_dir or _stream_folder(silver, "daily_cash")
    run_daily_cash_stream(spark, stream_path(data_dir, "payments"), silver, target).awaitTermination()
    return read_daily_cash(spark, target, silver)


STREAMING_DAILY_CASH_SQL = SILVER_CTES + """
SELECT payment_date, payer_id, COUNT(*) AS payment_count, SUM(payment_amount) AS cash FROM s_payments GROUP BY 1, 2
"""
