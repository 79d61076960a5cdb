"""Claim filters: the date range and optional payer, department and encounter type."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.operators.ledger import claim_book
from revcycle.operators.silver import SilverLayer

DEFAULT_START = dt.date(2023, 1, 1)
DEFAULT_END = dt.date(2025, 12, 31)


def _as_date(value) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _text(value) -> str | None:
    return None if value is None or value == "" else str(value)


@dataclass(frozen=True)
class ClaimFilter:
    """Which claims a figure covers. ``None`` or ``''`` means no filter.

    The date range is on the claim's service date, inclusive at both ends.
    Department and encounter type are those of the claim's encounter,
    compared exactly (case and spaces count).
    """

    start_date: dt.date | str | None = DEFAULT_START
    end_date: dt.date | str | None = DEFAULT_END
    payer_id: str | None = None
    department: str | None = None
    encounter_type: str | None = None

    def normalized(self) -> ClaimFilter:
        return ClaimFilter(_as_date(self.start_date), _as_date(self.end_date), _text(self.payer_id),
                           _text(self.department), _text(self.encounter_type))

    def with_segment(self, **changes) -> ClaimFilter:
        return replace(self, **changes)


DEFAULT_FILTER = ClaimFilter()


def in_date_range(column: str, flt: ClaimFilter):
    f = flt.normalized()
    cond = F.lit(True)
    if f.start_date is not None:
        cond = cond & (F.col(column) >= F.lit(f.start_date))
    if f.end_date is not None:
        cond = cond & (F.col(column) <= F.lit(f.end_date))
    return cond


def filter_book(silver: SilverLayer, flt: ClaimFilter = DEFAULT_FILTER) -> DataFrame:
    """The rows of the claim book in the service-date range that match the set filters.

    The range is also put on the service month, by which the stored book is laid out, so files of other months
    are not opened.
    """
    f = flt.normalized()
    rows = claim_book(silver).filter(in_date_range("date_of_service", f))
    if f.start_date is not None:
        rows = rows.filter(F.col("period") >= f.start_date.isoformat()[:7])
    if f.end_date is not None:
        rows = rows.filter(F.col("period") <= f.end_date.isoformat()[:7])
    for column in ("payer_id", "department", "encounter_type"):
        if (value := getattr(f, column)) is not None:
            rows = rows.filter(F.col(column) == F.lit(value))
    return rows


def filter_claims(silver: SilverLayer, flt: ClaimFilter = DEFAULT_FILTER) -> DataFrame:
    """The filtered claims: silver claims in the range, matching the set filters."""
    return filter_book(silver, flt).select(*silver.table("claims").columns)


def cascade_filter(silver: SilverLayer, start_date=DEFAULT_START, end_date=DEFAULT_END,
                   payer_name: str | None = None, department: str | None = None,
                   encounter_type: str | None = None) -> dict[str, DataFrame]:
    """Slice six tables together for one dashboard view.

    Claims and encounters each use their own service date. Payments, denials
    and adjustments follow the claims; charges follow the encounters. The
    payer (chosen by name) narrows claims only. With a department or
    encounter type set, claims must also have an in-range encounter with
    those values.
    """
    rng = ClaimFilter(start_date, end_date)
    enc = silver.table("encounters").filter(in_date_range("date_of_service", rng))
    claims = silver.table("claims").filter(in_date_range("date_of_service", rng))
    payer_name = _text(payer_name)
    department = _text(department)
    encounter_type = _text(encounter_type)
    if payer_name is not None:
        payers = silver.table("payers").filter(F.col("payer_name") == F.lit(payer_name))
        claims = claims.join(payers.select("payer_id"), "payer_id", "left_semi")
    if department is not None:
        enc = enc.filter(F.col("department") == F.lit(department))
    if encounter_type is not None:
        enc = enc.filter(F.col("encounter_type") == F.lit(encounter_type))
    if department is not None or encounter_type is not None:
        claims = claims.join(enc.select("encounter_id"), "encounter_id", "left_semi")
    claim_ids = claims.select("claim_id")
    return {
        "claims": claims,
        "encounters": enc,
        "charges": silver.table("charges").join(enc.select("encounter_id"), "encounter_id", "left_semi"),
        "payments": silver.table("payments").join(claim_ids, "claim_id", "left_semi"),
        "denials": silver.table("denials").join(claim_ids, "claim_id", "left_semi"),
        "adjustments": silver.table("adjustments").join(claim_ids, "claim_id", "left_semi"),
    }


def cascade_row_counts(slices: dict[str, DataFrame]) -> DataFrame:
    """Row count of each slice of :func:`cascade_filter`, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"),
                                                                  "row_count")
             for name, df in slices.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def filter_domains(silver: SilverLayer) -> DataFrame:
    """Values a user can filter on, one row per (kind, value)."""
    claims = silver.table("claims")
    bounds = claims.agg(F.min("date_of_service").alias("lo"), F.max("date_of_service").alias("hi"))
    dates = bounds.select(
        F.explode(F.array(
            F.struct(F.lit("min_service_date").alias("kind"),
                     F.date_format("lo", "yyyy-MM-dd").alias("value")),
            F.struct(F.lit("max_service_date").alias("kind"),
                     F.date_format("hi", "yyyy-MM-dd").alias("value")))).alias("d")
    ).select("d.kind", "d.value").filter(F.col("value").isNotNull())
    payers = (silver.table("payers").select(F.lit("payer_name").alias("kind"),
                                            F.col("payer_name").alias("value")))
    enc = silver.table("encounters").select("department", "encounter_type").distinct()
    enc_values = enc.unpivot([], ["department", "encounter_type"], "kind", "value")
    out = dates.unionByName(payers).unionByName(enc_values)
    return out.filter(F.col("value").isNotNull()).distinct()
