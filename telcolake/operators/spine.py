"""Union-based spines: combine measures of several sources under one grouping.

Instead of aggregating each source, building a key spine and left-joining
every aggregate back (one shuffle per source plus one per join), each source
is projected to the common keys and its own measure columns, the projections
are stacked with ``unionByName(allowMissingColumns=True)``, and one
``groupBy`` aggregates everything.  That is one shuffle in total, partial
aggregation happens map-side (so a hot key is pre-combined before the
exchange), and NULL keys group together naturally.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def stack(parts: list[DataFrame]) -> DataFrame:
    """Stack narrow projections by name, padding missing columns with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def union_keys(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    """Distinct union of the key columns of several frames."""
    return stack([p.select(*keys) for p in parts]).distinct()
