"""Mergeable distinct-count sketches.

``approx_distinct`` builds an Apache DataSketches HLL sketch per group. The
sketch is a compact binary buffer: exact-valued coupon lists while a group is
small, a fixed array of ``2**lg_k`` registers once it grows. Partial sketches
are combined map-side and merged after the shuffle, so a group of any size
never gathers its values in one task. With ``lg_k = 14`` the relative
standard error of large groups is about 0.8 percent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(col: Column, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-null values of ``col`` in a group."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("long")
