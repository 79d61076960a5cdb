"""The stored silver layer: each load merges its new rows into the tables of earlier loads.

A silver table is a folder of key buckets. A load reads only rows that were not loaded
before, takes the newest valid version per key, and rewrites only the buckets that hold
those keys; keys that a load does not mention stay as they are. Because a silver row is
the greatest valid version of its key, loads give the same tables in any grouping, and a
load that is repeated changes nothing.

Rows whose parent is unknown wait in full. When a load adds keys to a parent table, the
rows waiting for those keys are checked again with the new ones, so they enter silver
without another look at old feeds. All other rejected rows are kept with their reason.

A load first writes everything it will change to a folder of its own and then puts it in
place. A load that was stopped before that point left the tables alone; one that was
stopped later is finished by the next, which also knows from the log which files it can
skip. One load runs at a time, and frames opened before a load must be opened again.
"""

from __future__ import annotations

import hashlib
import os
import threading
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from revcycle.functions.columns import is_blank
from revcycle.operators.silver import REASON_ORPHAN, REASON_SUPERSEDED, SilverLayer
from revcycle.schema import ALL_TABLES, SILVER_ORDER, SPECS, VERSION_COLUMNS
from revcycle.session import shared_dir
from revcycle.sources.feeds import FeedSet, table_path
from revcycle.sources.files import (exists, list_files, matches, new_run_id, read_if_written, remove_own,
                                    rename, top_level_state)

# Version of the stored layout; a store of another layout is never read.
LAYOUT_VERSION = "layout5"
BYTES_PER_BUCKET = 64 << 20
BUCKET_RANGE = (4, 10_000)
ROWS_PER_TASK = 250_000
MANY_KEYS = 200_000  # more parent keys are not sent to every task

# Sort order inside written files, so Parquet row-group statistics let date
# filters skip row groups.
SORT_WITHIN_FILES = {
    "claims": "date_of_service",
    "encounters": "date_of_service",
    "charges": "service_date",
    "payments": "payment_date",
}

# Tables whose parents are all in earlier levels; tables of one level are merged concurrently.
BUILD_LEVELS = (
    ("payers", "providers", "operating_costs"),
    ("patients",),
    ("encounters",),
    ("charges", "claims"),
    ("payments", "denials", "adjustments"),
)


def _order(name: str) -> tuple[str, ...]:
    """Columns by which the newest version of a key is chosen: load stamps, or the load for fixed tables."""
    return VERSION_COLUMNS if SPECS[name].is_feed else ("_load",)


def _identity(name: str) -> tuple[str, ...]:
    """Columns that tell the versions of one key apart."""
    spec = SPECS[name]
    return VERSION_COLUMNS if spec.is_feed else tuple(c for c in spec.silver_columns if c != spec.key)


class SilverStore:
    """Silver tables, waiting rows, quarantine and load log below one folder."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark = spark
        self.folder = folder
        self.buckets = buckets

    def path(self, *parts: str) -> str:
        return os.path.join(self.folder, *parts)

    # -- reading -----------------------------------------------------------
    def stored(self, name: str) -> DataFrame | None:
        """The silver rows of a table with version columns and ``_bucket``, or None before its first row."""
        folder = self.path("silver", name)
        return self.spark.read.parquet(folder) if matches(self.spark, folder + "/_bucket=*") else None

    def _keys(self, name: str) -> DataFrame:
        stored = self.stored(name)
        key = SPECS[name].key
        return self.spark.sql(f"SELECT '' AS {key} LIMIT 0") if stored is None else stored.select(key)

    def layer(self, feeds: FeedSet) -> SilverLayer:
        """The stored tables and the rows kept out of them; ``feeds`` serves jobs that look at raw rows."""
        tables = {name: frame for name in SILVER_ORDER if (frame := self.stored(name)) is not None}
        layer = SilverLayer(feeds, tables)
        layer.folder = self.folder
        for name in tables:
            layer.attach_quarantine(name, self._kept_out(name, layer))
        loads = matches(self.spark, self.path("log", "load=*"))
        if loads:
            layer.keep_derived = partial(self._keep_derived, os.path.basename(loads[-1]))
        return layer

    def _keep_derived(self, load: str, name: str, frame: DataFrame, by: str) -> DataFrame:
        """The derived table ``name`` as of ``load``, written by the first job that asks for it.

        Rows are spread by ``by``, and a value with very many rows is split over several tasks and files.
        """
        folder = self.path("derived", name, load)
        ready = matches(self.spark, os.path.join(folder, "*", "_SUCCESS"))
        target = os.path.dirname(ready[0]) if ready else os.path.join(folder, new_run_id())
        if not ready:
            frame.hint("rebalance", by).write.partitionBy(by).parquet(target)
        return self.spark.read.schema(frame.schema).parquet(target)

    def _kept_out(self, name: str, layer: SilverLayer) -> DataFrame:
        """Rejected and superseded rows of all loads, each once, and the rows that wait for a parent now."""
        rejected = self.spark.read.parquet(self.path("quarantine", name)).drop("load")
        waiting = read_if_written(self.spark, self.path("waiting", name))
        several = len(matches(self.spark, self.path("log", "load=*"))) > 1
        if waiting is not None:
            # after a single load no parent can have come later
            orphans = waiting.withColumn("reason", F.lit(REASON_ORPHAN)) if not several else SilverLayer(
                FeedSet.from_frames(self.spark, {name: waiting.drop("load")}), layer.stored_tables()).annotated(name)
            orphans = orphans.where(F.col("reason") == REASON_ORPHAN).withColumn("table_name", F.lit(name))
            rejected = rejected.unionByName(orphans.select(*rejected.columns))
        return rejected.distinct() if several else rejected

    def log(self) -> DataFrame | None:
        """One row per file loaded: ``table_name``, ``file``, ``bytes``, ``modified`` and its ``load``."""
        return read_if_written(self.spark, self.path("log"))

    def changes(self) -> DataFrame:
        """What each load did to each table: ``lines`` read, keys ``added`` and ``replaced``, and its ``label``."""
        return self.spark.read.parquet(self.path("changes"))

    def not_loaded(self, files: DataFrame) -> DataFrame:
        """The listed files that no finished load has read in this state."""
        log = self.log()
        return files if log is None else files.join(log, ["table_name", "file", "bytes", "modified"], "left_anti")

    def _fix_buckets(self, files: DataFrame) -> None:
        """Take the number of key buckets from the store; a new store gets it by the size of its first files."""
        known = read_if_written(self.spark, self.path("buckets"))
        if known is None:
            if self.buckets is None:
                size = files.agg(F.sum("bytes")).first()[0] or 0
                self.buckets = min(max(size // BYTES_PER_BUCKET, BUCKET_RANGE[0]), BUCKET_RANGE[1])
            known = self.spark.range(self.buckets, self.buckets + 1).coalesce(1)
            known.write.parquet(self.path("buckets"))
        self.buckets = known.first()[0]

    # -- loading -----------------------------------------------------------
    def load(self, rows: dict[str, DataFrame], files: DataFrame | None = None, label: str = "") -> None:
        """Merge typed feed rows of any tables into silver and log the files that they came from."""
        self.finish_stopped_loads()
        if files is None:
            files = self.spark.createDataFrame([], "table_name string, file string, bytes long, modified timestamp")
        self._fix_buckets(files)
        load = new_run_id()
        stage = self.path("loads", load)
        layer = SilverLayer(FeedSet.from_frames(self.spark, {}), {name: self._keys(name) for name in SILVER_ORDER})
        added: dict[str, DataFrame] = {}
        counts = []
        with ThreadPoolExecutor(max_workers=max(len(level) for level in BUILD_LEVELS)) as pool:
            for level in BUILD_LEVELS:
                for name, result in zip(level, pool.map(lambda n: self._stage(n, rows.get(n), layer, added, load), level)):
                    if result is not None:
                        staged, count = result
                        added[name] = staged.where("_change = 'added'").select(SPECS[name].key)
                        counts.append(count)
                        layer.attach(name, layer.keys(name).unionByName(added[name]))
        if not counts:
            return
        self.spark.createDataFrame(counts, "table_name string, lines long, added long, replaced long").select(
            "*", F.lit(label).alias("label")).coalesce(1).write.parquet(os.path.join(stage, "changes"))
        files.coalesce(1).write.parquet(os.path.join(stage, "files"))  # written last: the load is ready to be put in place
        self._put_in_place(load)
        remove_own(self.spark, stage)

    def _waiting_for(self, name: str, added: dict[str, DataFrame]) -> DataFrame | None:
        """Rows that waited for one of the keys just added to a parent table."""
        waiting = read_if_written(self.spark, self.path("waiting", name))
        if waiting is None:
            return None
        found = [waiting.join(added[parent].toDF(column), column, "left_semi")
                 for column, parent in SPECS[name].parents if parent in added]
        return reduce(DataFrame.unionByName, found).drop("load") if found else None

    def _stage(self, name: str, rows: DataFrame | None, layer: SilverLayer, added: dict[str, DataFrame],
               load: str) -> tuple[DataFrame, tuple] | None:
        """Write the merged buckets of one table, its waiting rows and its quarantine; return buckets and counts."""
        spec = SPECS[name]
        released = self._waiting_for(name, added)
        if rows is None and released is None:
            return None
        raw = released if rows is None else rows
        if rows is not None and released is not None:
            shared = [c for c in rows.columns if c in released.columns]
            raw = rows.select(shared).unionByName(released.select(*[F.col(c).cast(rows.schema[c].dataType) for c in shared]))
        parents = {parent: layer.keys(parent) for _, parent in spec.parents}
        batch = SilverLayer(FeedSet.from_frames(self.spark, {name: raw}), parents)
        for column, parent in spec.parents:
            if SPECS[parent].is_feed and parents[parent].count() > MANY_KEYS:
                batch.absent_parents[name, column] = self._absent(name, raw.select(column), parents[parent], load)
        has_key = ~is_blank(spec.key)
        seen = raw.agg(F.count("*").alias("rows"), F.collect_set(F.when(has_key, self._bucket(name))).alias("touched")).first()
        annotated = batch.annotated(name)
        merged = self._merged(name, annotated, seen, load)
        path = self.path("loads", load, "silver", name)
        in_bucket = [c for c in ("_bucket", SORT_WITHIN_FILES.get(name)) if c]
        merged.sortWithinPartitions("_current", *in_bucket).write.partitionBy("_current", "_bucket").parquet(path)
        written = self.spark.read.schema(merged.schema).parquet(path)
        current, kept_out = written.where("_current").drop("_current"), written.where("NOT _current")
        count = {row["_change"]: row["count"] for row in written.groupBy("_change").count().collect()}
        added, replaced, orphans = (count.pop(what, 0) for what in ("added", "replaced", REASON_ORPHAN))
        count.pop(None, None)  # keys left as they were
        if orphans:
            waiting = kept_out.where(F.col("_change") == REASON_ORPHAN).select(annotated.drop("reason").columns)
            waiting.dropDuplicates(["_source_file", "_line"]).write.parquet(self.path("waiting", name, f"load={load}"))
        if count or not exists(self.spark, self.path("quarantine", name)):
            rejected = kept_out.where(F.col("_change") != REASON_ORPHAN).select(
                spec.key, *_identity(name), F.col("_change").alias("reason"), F.lit(name).alias("table_name"))
            rejected.distinct().write.parquet(self.path("quarantine", name, f"load={load}"))
        lines = seen["rows"] if released is None else 0 if rows is None else rows.count()
        return current, (name, lines, added, replaced)

    def _absent(self, name: str, references: DataFrame, parent_keys: DataFrame, load: str) -> DataFrame:
        """The parent keys that a table refers to and that do not exist, stored for the time of the load.

        They are few as a rule, so whole rows need not be moved to their parent's key to be checked.
        """
        column = references.columns[0]
        absent = references.dropna().distinct().join(parent_keys.toDF(column), column, "left_anti")
        path = self.path("loads", load, "absent", name, column)
        absent.write.parquet(path)
        return self.spark.read.schema(absent.schema).parquet(path)

    def _bucket(self, name: str) -> Column:
        return F.pmod(F.xxhash64(SPECS[name].key), F.lit(self.buckets)).cast("int")

    def _merged(self, name: str, annotated: DataFrame, seen: Row, load: str) -> DataFrame:
        """All keys of the buckets that the load touches with their newest version, and the lines kept out of silver.

        ``_current`` tells the two apart. ``_change`` is 'added' or 'replaced' for a key (null if left as it was) and
        the reason for a line kept out; only orphans keep all their values, of others what identifies them is kept.
        All lines and stored rows move once, to the task that keeps their key; a bucket that has outgrown
        ``ROWS_PER_TASK`` is dealt over several tasks.
        """
        spec = SPECS[name]
        rows = annotated
        if not spec.is_feed:
            rows = rows.withColumn("_load", F.lit(load))
        names, identity = [c for c in rows.columns if c != "reason"], F.struct(*_identity(name))
        columns = [c for c in names if c not in (spec.key, *_order(name))]
        # lines without a key are many at times, so they are spread by what identifies them
        lines = F.pmod(F.xxhash64(*_identity(name)), F.lit(self.buckets)).cast("int")
        rows = rows.withColumn("_bucket", F.when(is_blank(spec.key), lines).otherwise(self._bucket(name)))
        stored, total = self.stored(name), seen["rows"]
        if stored is not None:
            stored = stored.where(F.col("_bucket").isin(seen["touched"])).select(
                *names, F.lit(None).cast("string").alias("reason"), "_bucket", F.lit(True).alias("_is_stored"))
            total += stored.count()
            rows = stored.unionByName(rows.withColumn("_is_stored", F.lit(False)))
        parts = -(-total // (ROWS_PER_TASK * max(1, len(seen["touched"]))))
        place = ["_bucket"]
        if parts > 1:
            place.append("_part")
            rows = rows.withColumn("_part", F.pmod(F.hash(spec.key, F.when(is_blank(spec.key), identity)), F.lit(parts)))
        valid = F.col("reason").isNull()
        versions = Window.partitionBy(*place, spec.key, valid).orderBy(*[F.desc(c) for c in (*_order(name), *columns)])
        so_far = versions.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranks = {"_rank": F.row_number().over(versions), "_newer": F.lag(identity).over(versions),
                 "_newest": F.first(identity).over(so_far)}
        change = F.lit("added")
        if stored is not None:
            all_versions = versions.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ranks["_before"] = F.max(F.when(F.col("_is_stored"), identity)).over(all_versions)
            change = F.when(F.col("_before").isNull(), "added").when(~F.col("_before").eqNullSafe(F.col("_newest")), "replaced")
        rows = rows.repartition(*place).select("*", *[column.alias(c) for c, column in ranks.items()])
        current = valid & (F.col("_rank") == 1)
        line = [c for c in _identity(name) if c != "_loaded_at"]
        repeated = identity.eqNullSafe(F.col("_newer")) | reduce(
            Column.__and__, [F.col(c).eqNullSafe(F.col("_newest." + c)) for c in line])
        kept, whole = {spec.key, *_identity(name)}, current | (F.col("reason") == REASON_ORPHAN)
        return rows.where(current | ~valid | ~repeated).select(
            *[F.col(c) if c in kept else F.when(whole, F.col(c)).alias(c) for c in names], "_bucket",
            F.when(current, change).otherwise(F.coalesce("reason", F.lit(REASON_SUPERSEDED))).alias("_change"),
            current.alias("_current"))

    def _put_in_place(self, load: str) -> None:
        """Move staged buckets into the tables and log the load; can be repeated after a stop."""
        stage = self.path("loads", load)

        def move(name: str) -> None:
            source, target = os.path.join(stage, "silver", name, "_current=true"), self.path("silver", name)
            if not matches(self.spark, source + "/_bucket=*"):
                return  # no row of the table is valid, or its buckets were moved before a stop
            if not exists(self.spark, target):
                rename(self.spark, source, target)
                return
            in_bucket = [c for c in ("_bucket", SORT_WITHIN_FILES.get(name)) if c]
            # a staged file holds rows of one bucket, so reading it as it lies keeps the number of files
            (self.spark.read.parquet(source).sortWithinPartitions(*in_bucket).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(target))

        with ThreadPoolExecutor(max_workers=len(SILVER_ORDER)) as pool:
            list(pool.map(move, SILVER_ORDER))
        # the list of files moves last: from then on the load is done
        for kind, target in (("changes", "changes"), ("files", "log")):
            if exists(self.spark, os.path.join(stage, kind)):
                rename(self.spark, os.path.join(stage, kind), self.path(target, f"load={load}"))

    def finish_stopped_loads(self) -> None:
        """Put in place what an earlier load had ready when it was stopped."""
        for ready in matches(self.spark, self.path("loads", "*", "files", "_SUCCESS")):
            self._put_in_place(ready.split("/")[-3])


def write_silver(silver: SilverLayer, out_dir: str) -> SilverLayer:
    """Merge all rows of a layer's feeds into the store in ``out_dir`` and return the stored layer."""
    store = SilverStore(silver.feeds.spark, out_dir)
    store.load({name: silver.raw(name) for name in SILVER_ORDER})
    return store.layer(silver.feeds)


_lock = threading.Lock()
_opened: dict[tuple[str, str], tuple[str, SilverLayer]] = {}


def load_new_files(store: SilverStore, data_dir: str, tables=ALL_TABLES) -> int:
    """Load the feed files below ``data_dir`` that the store has not read yet; return their number."""
    spark = store.spark
    store.finish_stopped_loads()
    files = list_files(spark, {name: table_path(data_dir, name) for name in tables})
    fresh = store.not_loaded(files)
    paths: dict[str, list[str]] = {}
    for row in fresh.collect():
        paths.setdefault(row["table_name"], []).append(row["file"])
    if paths:
        store.load({name: spark.read.parquet(*found) for name, found in paths.items()}, fresh)
    return sum(map(len, paths.values()))


def _store_for(spark: SparkSession, data_dir: str) -> SilverStore:
    """The store that holds exactly files still in ``data_dir``: the newest one, or a new one if files were replaced.

    A store whose first load never got ready is left alone, as another session may still be at it.
    """
    name = hashlib.sha256(data_dir.encode()).hexdigest()[:32]
    folder = os.path.join(shared_dir(spark), "silver", LAYOUT_VERSION, name)
    stores = matches(spark, folder + "/*")
    if stores:
        store = SilverStore(spark, stores[-1])
        store.finish_stopped_loads()
        log = store.log()
        listed = list_files(spark, {name: table_path(data_dir, name) for name in ALL_TABLES})
        if log is not None and log.join(listed, ["table_name", "file", "bytes", "modified"], "left_anti").isEmpty():
            return store
    return SilverStore(spark, os.path.join(folder, new_run_id()))


def stored_silver(spark: SparkSession, data_dir: str) -> SilverLayer:
    """The silver layer of ``data_dir``, after loading the files that arrived since it was last opened.

    Where loaded files were replaced or removed, the layer is built anew, so it always equals one full run over
    the folder. Within a session the files are listed again only when a table's own folder or file has changed.
    """
    key = (spark.sparkContext.applicationId, data_dir)
    state = top_level_state(spark, [table_path(data_dir, name) for name in ALL_TABLES])
    with _lock:
        known = _opened.get(key)
        if known is None or known[0] != state:
            store = _store_for(spark, data_dir)
            load_new_files(store, data_dir)
            known = _opened[key] = (state, store.layer(FeedSet(spark, data_dir)))
    return known[1]
