"""Consecutive surrogate keys without funnelling all rows through one task.

``row_number()`` over an unpartitioned window moves every row to a single task.
Here rows are grouped into buckets that respect the key order (for a string
key, its first few characters), each bucket counts its rows, the running total
of those counts (one small row per bucket) gives every bucket its first key,
and rows are numbered within their bucket.  Buckets of a unique string key cut
to a fixed prefix hold a bounded number of rows, every step is deterministic,
so a recomputed task produces the very same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def key_bucket(key: str, chars: int) -> Column:
    """Order-preserving bucket of a string key: its first ``chars`` characters."""
    return F.substring(F.col(key), 1, chars)


def consecutive_ids(df: DataFrame, order: list[Column], bucket: list[Column], name: str,
                    offset: int | Column = 0, coarse: int = 4) -> DataFrame:
    """Add ``name`` = offset + 1, 2, 3 ... in the given total order.

    ``bucket`` must be a prefix of the order: sorting by bucket and then by
    ``order`` must equal sorting by ``order`` alone.  Its last column is text;
    buckets that agree in all others and in its first ``coarse`` characters
    form a section, and only one row per section is ordered in a single task.
    """
    bcols = [b.alias(f"_b{i}") for i, b in enumerate(bucket)]
    bnames = [f"_b{i}" for i in range(len(bucket))]
    tagged = df.select("*", *bcols)
    sizes = tagged.groupBy(*bnames).agg(F.count(F.lit(1)).alias("_n"))
    section = [*bnames[:-1], "_section"]
    sizes = sizes.withColumn("_section", F.substring(bnames[-1], 1, coarse))

    def earlier(n: str, within: WindowSpec) -> Column:
        return F.coalesce(F.sum(n).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    sections = sizes.groupBy(*section).agg(F.sum("_n").alias("_all"))
    sections = sections.select(*section, earlier("_all", Window.orderBy(*section)).alias("_first"))
    inside = sizes.select(*section, bnames[-1], earlier("_n", Window.partitionBy(*section).orderBy(bnames[-1])).alias("_in"))
    starts = inside.join(sections, section).select(*bnames, (F.col("_first") + F.col("_in")).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*bnames).orderBy(*order))
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return (
        tagged.join(starts, bnames)
        .withColumn(name, (off + F.col("_start") + within).cast("long"))
        .drop(*bnames, "_start")
    )


def number_within(df: DataFrame, group: list[str], bucket: Column, order: list[Column], name: str) -> DataFrame:
    """Number rows 1, 2, 3 ... within each group, in the given order.

    A group (say, one busy customer) is never sorted as a whole in one task:
    rows are numbered inside ``(group, bucket)`` slices, and each slice starts
    after the running total of the slices before it.  ``bucket`` must be
    non-NULL and ascending in the same sense as ``order``; the per-slice counts
    hold one row per slice, so their window stays small per group.
    """
    tagged = df.withColumn("_bk", bucket)
    sizes = tagged.groupBy(*group, "_bk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, "_bk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*group, "_bk").orderBy(*order))
    return (
        tagged.join(starts, [*group, "_bk"])
        .withColumn(name, (F.col("_start") + within).cast("long"))
        .drop("_bk", "_start")
    )
