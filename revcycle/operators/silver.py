"""Silver layer: one current, valid row per record, and the rows kept out of it.

Each feed line is a version of a record. A version is valid when its key is
present, its required columns are filled and every non-null parent key exists
in the parent's silver table. The silver row of a key is its newest valid
version by ``(_loaded_at, _source_file, _line)``, so an invalid newer version
never replaces a valid older one, and exact repeats of a line count once.

The newest version is taken with ``max(struct(version..., payload...))`` in a
grouped aggregation rather than a ``row_number`` window: the aggregation is
computed partially on each map task before the shuffle, so a key with a huge
number of versions is reduced to one row per task instead of being sorted in
a single task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcycle.functions.columns import blank_to_null, is_blank, normalize_flag
from revcycle.schema import SILVER_ORDER, SPECS, VERSION_COLUMNS
from revcycle.sources.feeds import FeedSet

REASON_BLANK_KEY = "blank_key"
REASON_MISSING_REQUIRED = "missing_required"
REASON_ORPHAN = "orphan"
REASON_SUPERSEDED = "superseded"


def prepare_columns(name: str, df: DataFrame) -> DataFrame:
    """Normalize a raw table to silver values: flags, trimmed reasons, defaults."""
    if name == "claims":
        df = (df.withColumn("is_clean_claim", normalize_flag("is_clean_claim"))
                .withColumn("fail_reason", blank_to_null("fail_reason")))
    elif name == "payments":
        df = df.withColumn("is_accurate_payment", normalize_flag("is_accurate_payment"))
    elif name == "denials":
        df = df.withColumn("recovered_amount",
                           F.coalesce(F.col("recovered_amount"), F.lit(0).cast("decimal(18,2)")))
    elif name == "operating_costs":
        month_ok = F.col("period").rlike("^[0-9]{4}-(0[1-9]|1[0-2])$")
        df = df.withColumn(
            "period_start",
            F.when(month_ok, F.to_date(F.concat(F.col("period"), F.lit("-01")), "yyyy-MM-dd")))
    if SPECS[name].is_feed:
        df = df.withColumn("loaded_at", F.col("_loaded_at"))
    return df


def newest_per_key(df: DataFrame, key: str, columns: list[str], versioned: bool) -> DataFrame:
    """One row per key: the greatest ``(version, payload)`` struct, aggregated map-side first."""
    payload = [c for c in columns if c != key]
    order = list(VERSION_COLUMNS) if versioned else []
    fields = order + [c for c in payload if c not in order]
    best = df.groupBy(key).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(key, *[F.col("_best." + c).alias(c) for c in fields])


class SilverLayer:
    """Builds the silver tables of a feed set lazily, parents before children.

    Every method returns a lazy DataFrame; calling the same method twice
    returns the same object. Tables can be attached from a written silver
    layer (see :mod:`revcycle.sources.silver_store`), in which case jobs read
    them instead of deriving them from the feeds again.
    """

    def __init__(self, feeds: FeedSet, stored: dict[str, DataFrame] | None = None,
                 stored_quarantine: dict[str, DataFrame] | None = None):
        self.feeds = feeds
        self._annotated: dict[str, DataFrame] = {}
        self._versions: dict[str, DataFrame] = dict(stored or {})
        self._quarantine: dict[str, DataFrame] = dict(stored_quarantine or {})
        self._staged: dict[str, DataFrame] = {}
        self._derived: dict[str, DataFrame] = {}
        # keys without a parent, by table and column, where they are known already; looked up instead of all parent keys
        self.absent_parents: dict[tuple[str, str], DataFrame] = {}
        self.folder: str | None = None  # of the store, for a stored layer
        self.keep_derived: Callable[[str, DataFrame, str], DataFrame] | None = None

    def derived(self, name: str, build: Callable[[], DataFrame], by: str) -> DataFrame:
        """A table computed from silver; a stored layer writes it once per load, in folders by the column ``by``."""
        if name not in self._derived:
            frame = build()
            self._derived[name] = frame if self.keep_derived is None else self.keep_derived(name, frame, by)
        return self._derived[name]

    def attach(self, name: str, versions: DataFrame) -> None:
        """Use an already written silver table (with its version columns) from now on.

        Children built afterwards check their parent keys against it instead of
        deriving the parent again from its feed.
        """
        self._versions[name] = versions

    def stored_tables(self) -> dict[str, DataFrame]:
        """The silver tables attached or derived so far, by name."""
        return dict(self._versions)

    # -- building blocks -------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return self.feeds[name]

    def keys(self, name: str) -> DataFrame:
        """Distinct silver keys of a table (silver is unique per key)."""
        spec = SPECS[name]
        return self.versions(name).select(spec.key)

    def annotated(self, name: str) -> DataFrame:
        """Raw rows with silver values and ``reason``: null when valid, else why not."""
        if name in self._annotated:
            return self._annotated[name]
        spec = SPECS[name]
        raw = self.raw(name)
        needed = [c for c in (spec.key, *spec.required) if c not in raw.columns]
        if needed:
            raise ValueError(f"{name} is missing required columns {needed}")
        df = prepare_columns(name, raw)
        reason = F.when(is_blank(spec.key), F.lit(REASON_BLANK_KEY))
        if spec.required:
            missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.required])
            reason = reason.when(missing, F.lit(REASON_MISSING_REQUIRED))
        orphan_tests: list[Column] = []
        for i, (child_col, parent) in enumerate(spec.parents):
            absent = self.absent_parents.get((name, child_col))
            keys, flag = self.keys(parent) if absent is None else absent, f"_found_{i}"
            keys = keys.toDF(f"_parent_key_{i}").withColumn(flag, F.lit(True))
            df = df.join(keys, F.col(child_col) == F.col(f"_parent_key_{i}"), "left")
            unknown = F.col(flag).isNull() if absent is None else F.col(flag).isNotNull()
            orphan_tests.append(F.col(child_col).isNotNull() & unknown)
        if orphan_tests:
            reason = reason.when(reduce(lambda a, b: a | b, orphan_tests), F.lit(REASON_ORPHAN))
        df = df.withColumn("reason", reason)
        keep = list(spec.silver_columns)
        if spec.is_feed:
            keep += [c for c in VERSION_COLUMNS if c not in keep]
        df = df.select(*keep, "reason")
        self._annotated[name] = df
        return df

    def versions(self, name: str) -> DataFrame:
        """Silver rows plus the version columns of the chosen line (feeds only)."""
        if name in self._versions:
            return self._versions[name]
        spec = SPECS[name]
        valid = self.annotated(name).filter(F.col("reason").isNull()).drop("reason")
        out = newest_per_key(valid, spec.key, valid.columns, spec.is_feed)
        self._versions[name] = out
        return out

    # -- public tables ---------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """The silver table with exactly its published columns."""
        return self.versions(name).select(*SPECS[name].silver_columns)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SPECS:
            return self.table(name)
        raise AttributeError(name)

    def all_tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in SILVER_ORDER}

    # -- rows kept out ----------------------------------------------------
    def distinct_rows(self, name: str) -> DataFrame:
        """Annotated input with exact repeats counted once.

        For feeds the rows are narrowed to key, reason and load stamps first:
        copies of a landed line are equal in every column, so a plain
        ``distinct`` (a hash aggregation on fixed columns) removes them. The
        full row stays reachable through ``(_source_file, _line)``.
        """
        spec = SPECS[name]
        df = self.annotated(name)
        if spec.is_feed:
            return df.select(spec.key, "reason", *VERSION_COLUMNS).distinct()
        return df.distinct()

    def attach_quarantine(self, name: str, rows: DataFrame) -> None:
        """Use already written quarantine rows of a table from now on."""
        self._quarantine[name] = rows

    def quarantine(self, name: str) -> DataFrame:
        """Every distinct input row not chosen for silver, with its first failing reason.

        Feed rows carry their key and load stamps; fixed-table rows all their columns.
        """
        if name in self._quarantine:
            return self._quarantine[name]
        spec = SPECS[name]
        rows = self.distinct_rows(name)
        rejected = rows.filter(F.col("reason").isNotNull())
        valid = rows.filter(F.col("reason").isNull()).drop("reason")
        if spec.is_feed:
            chosen = self.versions(name).select(spec.key, "_source_file", "_line")
            superseded = valid.join(chosen, [spec.key, "_source_file", "_line"], "left_anti")
            superseded = superseded.select(spec.key, *VERSION_COLUMNS)
        else:
            chosen = self.versions(name).select(
                *[F.col(c).alias("_chosen_" + c) for c in valid.columns])
            cond = reduce(lambda a, b: a & b,
                          [F.col(c).eqNullSafe(F.col("_chosen_" + c)) for c in valid.columns])
            superseded = valid.join(chosen, cond, "left_anti")
        superseded = superseded.withColumn("reason", F.lit(REASON_SUPERSEDED))
        out = rejected.unionByName(superseded)
        return out.withColumn("table_name", F.lit(name))

    def staged(self, name: str) -> DataFrame:
        """Newest raw row of each non-blank key before validity checks; fixed tables as given."""
        if name in self._staged:
            return self._staged[name]
        spec = SPECS[name]
        raw = self.raw(name)
        if spec.is_feed:
            out = newest_per_key(raw.filter(~is_blank(spec.key)), spec.key, raw.columns, True)
        else:
            out = raw
        self._staged[name] = out
        return out


def quarantine_summary(silver: SilverLayer, tables=SILVER_ORDER) -> DataFrame:
    """Rows kept out of silver, counted by table and reason."""
    parts = [silver.quarantine(t).groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))
             for t in tables]
    return reduce(DataFrame.unionByName, parts)


def layer_row_counts(silver: SilverLayer, tables=SILVER_ORDER) -> DataFrame:
    """Input rows, silver rows and rejected keys of each table.

    Each table contributes one row; its silver and rejected counts are scalar
    subqueries, so no join is planned. The union is ten rows.
    """
    parts = []
    for name in tables:
        spec = SPECS[name]
        raw = silver.raw(name)
        silver_rows = silver.versions(name).agg(F.count(F.lit(1)))
        # every non-blank input key is in silver or has rows in quarantine, so the
        # rejected keys are the quarantined keys that silver does not hold
        quarantined = (silver.quarantine(name).filter(F.col("reason") != REASON_BLANK_KEY)
                       .select(spec.key).distinct())
        rejected = quarantined.join(silver.keys(name), spec.key, "left_anti").agg(F.count(F.lit(1)))
        parts.append(raw.agg(F.count(F.lit(1)).alias("bronze_rows")).select(
            F.lit(name).alias("table_name"), "bronze_rows", silver_rows.scalar().alias("silver_rows"),
            rejected.scalar().alias("rejected_rows")))
    return reduce(DataFrame.unionByName, parts)