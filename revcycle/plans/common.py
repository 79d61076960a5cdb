"""Shared entry points for jobs: open a folder of billing tables as a silver layer."""

from __future__ import annotations

from pyspark.sql import SparkSession

from revcycle.operators.filters import DEFAULT_FILTER, ClaimFilter
from revcycle.operators.kpis import KpiInputs
from revcycle.operators.silver import SilverLayer
from revcycle.sources.feeds import FeedSet
from revcycle.sources.silver_store import stored_silver


def open_silver(spark: SparkSession, data_dir: str, written: bool = True) -> SilverLayer:
    """The silver layer of the billing tables in ``data_dir``.

    By default the layer is written once for these inputs (see
    :mod:`revcycle.sources.silver_store`) and jobs read the written tables;
    ``written=False`` derives every table inside the job's own plan instead.
    """
    if written:
        return stored_silver(spark, data_dir)
    return SilverLayer(FeedSet(spark, data_dir))


def open_kpis(spark: SparkSession, data_dir: str, flt: ClaimFilter = DEFAULT_FILTER) -> KpiInputs:
    return KpiInputs(open_silver(spark, data_dir), flt)
