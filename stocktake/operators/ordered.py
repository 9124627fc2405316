"""Order-dependent per-group computations that stay balanced on hot groups.

A plain ``Window.partitionBy(group)`` puts a whole group in one task, so a
group holding a large share of the rows becomes a straggler. These helpers
range-partition the rows on (group, order) instead: Spark samples the keys, so
a hot group is cut into several contiguous slices in different tasks. Each
slice is processed locally with a window over (group, slice), and a small
table carries what crosses slice borders (row counts, the last row, the next
value).

The slice-local result is written to a table in the shared checkpoint
folder before it is read twice (for the rows and for the per-slice
summaries). Both reads then see the same slice numbers, even though the range boundaries come from a
sample whose input order can differ between two computations of the same
shuffle; the written table also cuts the lineage, so a lost executor never
re-samples. Range partitioning keeps equal sort keys in one slice and adaptive
execution only merges neighbouring partitions, so slice numbers follow the
global order.

The border table is broadcast because its size has a proof: slices are
contiguous ranges of the global (group, order) order, so in each slice at most
its first group also has rows in an earlier slice, and at most its last group
has rows in a later one. It never holds more than one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktake.session import fresh_dir

_SLICE = "_slice"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _sliced(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    return df.repartitionByRange(*_cols(group), *order).withColumn(_SLICE, F.spark_partition_id())


def _materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder under the session's
    checkpoint folder and read it back: one columnar pass, and the lineage
    ends there."""
    spark = df.sparkSession
    path = fresh_dir(spark, "slices")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _join_border(local: DataFrame, border: DataFrame, group: Sequence[str]) -> DataFrame:
    """Left-join the border table (at most one row per slice) on (group,
    slice), null groups matching null groups."""
    keys = [*group, _SLICE]
    renamed = border.select(*[F.col(k).alias(f"_r{i}") for i, k in enumerate(keys)], *[c for c in border.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [local[k].eqNullSafe(renamed[f"_r{i}"]) for i, k in enumerate(keys)])
    return local.join(F.broadcast(renamed), cond, "left").drop(*[f"_r{i}" for i in range(len(keys))])


def group_row_number(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "rn", kind: str = "int") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group, as
    ``kind`` (``long`` where a group can pass two billion rows).

    ``order`` must make the order total within a group (add a unique
    tie-break), as with ``row_number``.
    """
    order = _cols(order)
    local = _materialize(
        _sliced(df, group, order).withColumn("_local", F.row_number().over(Window.partitionBy(*group, _SLICE).orderBy(*order)))
    )
    sizes = local.groupBy(*group, _SLICE).agg(F.max("_local").alias("_n"))
    before = Window.partitionBy(*group).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, _SLICE, F.sum("_n").over(before).alias("_off")).filter(F.col("_off").isNotNull())
    out = _join_border(local, offsets, group)
    return out.withColumn(name, (F.col("_local") + F.coalesce(F.col("_off"), F.lit(0))).cast(kind)).drop("_local", "_off", _SLICE)


def group_previous(
    df: DataFrame, group: Sequence[str], order: Sequence[str], cols: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value on the previous row
    of the group in ascending ``order`` (null on the first row), like ``lag``."""
    order_c = [F.col(c).asc() for c in order]
    w = Window.partitionBy(*group, _SLICE).orderBy(*order_c)
    local = _sliced(df, group, order_c).withColumn("_local", F.row_number().over(w))
    for c in cols:
        local = local.withColumn(prefix + c, F.lag(c).over(w))
    local = _materialize(local)
    last_row = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *cols)
    last = local.groupBy(*group, _SLICE).agg(F.max(last_row).alias("_last"))
    prev_slice = Window.partitionBy(*group).orderBy(_SLICE)
    carried = last.select(*group, _SLICE, F.lag("_last").over(prev_slice).alias("_carry")).filter(F.col("_carry").isNotNull())
    out = _join_border(local, carried, group)
    for c in cols:
        out = out.withColumn(
            prefix + c, F.when(F.col("_local") == 1, F.col("_carry")[c]).otherwise(F.col(prefix + c))
        )
    return out.drop("_local", "_carry", _SLICE)


def group_next_value(
    df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add ``name``: the first non-null ``value`` at or after each row of its
    group in ascending ``order`` (a forward as-of lookup)."""
    asc = [F.col(c).asc() for c in order]
    desc = [F.col(c).desc() for c in order]
    local = _materialize(
        _sliced(df, group, asc).withColumn(
            "_here",
            F.last(value, ignorenulls=True).over(
                Window.partitionBy(*group, _SLICE).orderBy(*desc).rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    firsts = local.groupBy(*group, _SLICE).agg(
        F.min(
            F.when(F.col(value).isNotNull(), F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], value))
        ).alias("_first")
    )
    later = Window.partitionBy(*group).orderBy(F.col(_SLICE).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = firsts.select(*group, _SLICE, F.last(F.col("_first")[value], ignorenulls=True).over(later).alias("_later")).filter(
        F.col("_later").isNotNull()
    )
    out = _join_border(local, carried, group)
    return out.withColumn(name, F.coalesce("_here", "_later")).drop("_here", "_later", _SLICE)
