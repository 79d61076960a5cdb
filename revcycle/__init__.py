"""Revenue-cycle analytics for medical billing feeds, built on Spark DataFrames.

The library lands raw billing feeds, merges them into one current, valid row
per record (the silver layer), and computes collection, denial, receivables
and underpayment figures, gold aggregates, reports, time-series jobs and a
small measure model on top. Every operator returns a lazy DataFrame; only
sinks and the pipeline run actions.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
