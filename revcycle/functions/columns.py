"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money sums are exact decimals; a sum of decimal(18,2) values is widened to
# this type so totals never overflow at large volume.
MONEY_TOTAL = "decimal(38,2)"

# Claim statuses that count as denied in the KPIs.
DENIED_STATUSES = ("Denied", "Appealed")

# The five valid claim statuses.
VALID_CLAIM_STATUSES = ("Paid", "Denied", "Appealed", "Pending", "Partially Paid")

# Raw flag texts that mean "true" after trimming and upper-casing.
TRUE_FLAG_TEXTS = ("TRUE", "1", "YES")

# Aging buckets by days since service: label and inclusive upper bound.
AGING_BUCKETS = (("0-30", 30), ("31-60", 60), ("61-90", 90), ("91-120", 120), ("120+", None))


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum that is 0, not null, over no rows or only nulls."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(MONEY_TOTAL)


def as_double(c: str | Column) -> Column:
    return col(c).cast("double")


def pct(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * a / b when b > 0, else 0; computed in doubles."""
    num = as_double(numerator)
    den = as_double(denominator)
    return F.when(den > 0, F.lit(100.0) * num / den).otherwise(F.lit(0.0))


def pct_or_null(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * a / b when b > 0, else null."""
    num = as_double(numerator)
    den = as_double(denominator)
    return F.when(den > 0, F.lit(100.0) * num / den)


def ratio_or_null(numerator: str | Column, denominator: str | Column) -> Column:
    """a / b as a fraction; null when b is 0 or null."""
    num = as_double(numerator)
    den = as_double(denominator)
    return F.when(den != 0, num / den)


def div_or_zero(numerator: str | Column, denominator: str | Column) -> Column:
    """a / b when b > 0, else 0."""
    num = as_double(numerator)
    den = as_double(denominator)
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round half up on the double value: floor(x * 10^k + 0.5) / 10^k.

    This is stated arithmetically so any engine gives the same digits; the
    decimal-string rounding of ``round`` differs between engines on values
    such as 1.005.
    """
    scale = float(10 ** digits)
    return (F.floor(as_double(c) * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale))


def month_label(c: str | Column) -> Column:
    """Month of a date as ``yyyy-MM`` text."""
    return F.date_format(col(c), "yyyy-MM")


def normalize_flag(c: str | Column) -> Column:
    """1 when the trimmed, upper-cased text is TRUE, 1 or YES; else 0 (nulls too)."""
    return F.when(F.upper(F.trim(col(c))).isin(*TRUE_FLAG_TEXTS), F.lit(1)).otherwise(F.lit(0))


def blank_to_null(c: str | Column) -> Column:
    """Trim the text and turn an empty result into null."""
    trimmed = F.trim(col(c))
    return F.when(trimmed != "", trimmed)


def is_blank(c: str | Column) -> Column:
    """True for a null or empty key (keys are not trimmed)."""
    return col(c).isNull() | (col(c) == "")


def is_denied(status: str | Column = "claim_status") -> Column:
    return col(status).isin(*DENIED_STATUSES)


def count_if(condition: Column) -> Column:
    """Number of rows where the condition holds, 0 over no rows."""
    return F.coalesce(F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def underpayment_gap(allowed: str | Column = "allowed_amount",
                     paid: str | Column = "payment_amount") -> Column:
    """max(allowed - paid, 0) per payment; overpayments do not offset."""
    diff = col(allowed) - col(paid)
    return F.when(diff > 0, diff).otherwise(F.lit(0).cast("decimal(18,2)"))


def aging_bucket(age_days: str | Column, suffix: str = "") -> Column:
    """Bucket label for an age in days; upper bounds inclusive, negatives in the first."""
    age = col(age_days)
    expr = None
    for label, upper in AGING_BUCKETS:
        if upper is None:
            expr = expr.otherwise(F.lit(label + suffix))
        elif expr is None:
            expr = F.when(age <= upper, F.lit(label + suffix))
        else:
            expr = expr.when(age <= upper, F.lit(label + suffix))
    return expr


def days_between(end: str | Column, start: str | Column) -> Column:
    """Whole days from start to end (negative when end is earlier)."""
    return F.datediff(col(end), col(start))
