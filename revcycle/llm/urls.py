"""Judging URLs by lists of hosts and path prefixes of any length.

A listed entry such as ``example.com/en/`` fits its host with all subdomains
and every path that starts with its path. For each URL the entries that could fit
are few: one per host suffix and path prefix. A blocked Bloom filter over the
listed entries drops nearly all of them where the URL is read; an exact hash join
with the list then removes what the filter let through by chance. Everything runs
in built-in Spark functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BLOCKS = 2**14
BITS_PER_ENTRY = 4


def url_host(url: Column) -> Column:
    """Host with A-Z in lower case: from the first ``://`` to the next ``/``, ``?`` or ``#``; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Path: what follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(entry: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(blocks)).cast("int")


def _bits(entry: Column) -> Column:
    """The few bits of its 64-bit block that an entry sets."""
    code = F.xxhash64(entry, F.lit("bits"))
    bits = F.lit(0).cast("long")
    for k in range(BITS_PER_ENTRY):
        bit = F.shiftrightunsigned(code, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return bits


def bloom_filter(entries: DataFrame, entry: str, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """One row with ``blocks`` longs. Its size is fixed; a longer list only lets more chance hits through."""
    filled = entries.groupBy(_block(F.col(entry), blocks).alias("id")).agg(F.bit_or(_bits(F.col(entry))).alias("bits"))
    every = entries.sparkSession.range(blocks).join(filled, "id", "left")
    ordered = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return every.agg(ordered["bits"].alias("blocks"))


def _candidates(host: Column, path: Column, most_labels: int, most_slashes: int) -> Column:
    """Every entry that could fit: host suffixes times path prefixes, no deeper than the list goes."""
    labels, parts = F.split(host, r"\."), F.split(path, "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))),
                           lambda n: F.array_join(F.slice(labels, -n, n), "."))
    prefixes = F.transform(F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(most_slashes))),
                           lambda n: F.when(n == 0, "").otherwise(
                               F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))
    prefixes = F.array_distinct(F.concat(prefixes, F.array(path)))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, listed: DataFrame, url: str = "url", unlisted: str = "allow",
               blocks: int = FILTER_BLOCKS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``listed`` has distinct ``rule`` (a host, then nothing, a path that ends in
    ``/`` or a whole path) and ``verdict``. Of all that fit a URL the longest wins;
    without any, ``rule`` is null and the verdict is ``unlisted``. Null URLs and those
    without ``://`` have an empty host and path. Columns of ``pages`` named like a
    result are replaced.
    """
    depth = listed.agg(F.max(F.size(F.split("rule", r"\."))), F.max(F.size(F.split("rule", "/"))).alias("s")).first()
    passing = bloom_filter(listed, "rule", blocks).scalar()

    def may_be_listed(entry: Column) -> Column:
        bits = _bits(entry)
        return F.get(passing, _block(entry, blocks)).bitwiseAND(bits) == bits

    others = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(*others, F.monotonically_increasing_id().alias("_row"),
                          url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    # the first candidate's row stays in any case, so that no URL is lost
    possible = parsed.select("*", F.posexplode(_candidates(F.col("host"), F.col("path"), depth[0] or 1,
                                                           (depth[1] or 1) - 1)).alias("_at", "_candidate"))
    possible = (possible.withColumn("_entry", F.when(may_be_listed(F.col("_candidate")), F.col("_candidate")))
                .where("_at = 0 OR _entry IS NOT NULL").drop("_at", "_candidate"))
    found = possible.join(listed.select(F.col("rule").alias("_entry"), F.col("verdict").alias("_verdict")),
                          "_entry", "left")
    fits = F.when(F.col("_verdict").isNotNull(), F.struct(F.length("_entry"), "_entry", "_verdict"))
    best = found.groupBy("_row").agg(F.first(F.struct(*others, "host", "path")).alias("page"),
                                     F.max(fits).alias("best"))
    return best.select("page.*", F.col("best._entry").alias("rule"),
                       F.coalesce("best._verdict", F.lit(unlisted)).alias("verdict"))
