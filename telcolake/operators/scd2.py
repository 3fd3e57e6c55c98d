"""Type-2 change tracking for snapshot-fed dimensions.

Two entry points share one definition of a version:

* ``scd2_history`` folds a whole series of snapshots in one pass: a window per
  natural key compares each snapshot row with the key's previous row, and a
  version opens wherever the tracked values change or the key first appears.
* ``scd2_merge`` applies one new snapshot to an existing dimension, for daily
  loads; merging the same snapshot twice changes nothing.

Versions are half-open date ranges ``[effective_from, effective_to)``; the open
one ends on 9999-12-31.  Surrogate keys continue from the current maximum:
changed keys first, then new keys, each in natural-key order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcolake.operators.numbering import consecutive_ids, key_bucket

OPEN_END = "9999-12-31"


@dataclass(frozen=True)
class Scd2Spec:
    natural_key: str
    source_key: str
    tracked: tuple[str, ...]
    version_key: str = "version_sk"
    bucket_chars: int = 7  # key prefix that bounds each numbering bucket

    @property
    def columns(self) -> list[str]:
        """Keys and tracked values; a source without a key of its own may name the natural key twice."""
        return list(dict.fromkeys((self.source_key, self.natural_key, *self.tracked)))


DEVICE_SPEC = Scd2Spec("imei", "device_sk", ("tac", "brand", "model", "os", "is_smartphone"))
CELL_SITE_SPEC = Scd2Spec("cell_id", "cell_id", ("city", "site_name", "latitude", "longitude"))
AGENT_SPEC = Scd2Spec("agent_id", "record_sk", ("name", "department", "city", "status"))
USER_SPEC = Scd2Spec(
    natural_key="msisdn",
    source_key="user_sk",
    tracked=("customer_type", "gender", "age_group", "city", "activation_date", "status"),
)


def row_fingerprint(attrs: list[str]) -> Column:
    """MD5 of the attributes as strings, NULL as '', joined by '|'."""
    return F.md5(F.concat_ws("|", *[F.coalesce(F.col(a).cast("string"), F.lit("")) for a in attrs]))


def _same(attrs: list[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for a in attrs:
        cond = cond & F.col(f"{left}.{a}").eqNullSafe(F.col(f"{right}.{a}"))
    return cond


def _one_row_per_key(snap: DataFrame, spec: Scd2Spec, by: list[str]) -> DataFrame:
    """Exact repeats count once; differing rows for one key fail the job."""
    snap = snap.distinct()
    n = F.count(F.lit(1)).over(Window.partitionBy(*by))
    return snap.withColumn(
        spec.natural_key,
        F.when(n > 1, F.raise_error(F.lit("snapshot holds differing rows for one key"))).otherwise(
            F.col(spec.natural_key)
        ),
    )


def _layout(df: DataFrame, spec: Scd2Spec) -> DataFrame:
    return df.select(
        spec.version_key, *spec.columns,
        "effective_from", "effective_to", "is_current", "row_hash",
    )


def scd2_versions(snapshots: DataFrame, spec: Scd2Spec = USER_SPEC, date_col: str = "snapshot_date") -> DataFrame:
    """Versions of a series of snapshots, without surrogate keys.

    A window per natural key compares each snapshot row with the key's previous
    row (absent snapshots are skipped, so an absent key keeps its version); a
    version opens where the key first appears or its tracked values change.
    """
    cols = [date_col, *spec.columns]
    snap = _one_row_per_key(snapshots.select(*cols), spec, [date_col, spec.natural_key])
    by_key = Window.partitionBy(spec.natural_key).orderBy(date_col)
    prev = F.struct(*[F.lag(a).over(by_key).alias(a) for a in spec.tracked])
    first = F.lag(date_col).over(by_key).isNull()
    same = F.lit(True)
    for a in spec.tracked:
        same = same & F.col(a).eqNullSafe(F.col("_prev").getField(a))
    starts = (
        snap.withColumn("_prev", prev)
        .withColumn("_first", first)
        .where(F.col("_first") | ~same)
        .withColumn("_kind", F.when(F.col("_first"), 1).otherwise(0))
    )
    next_start = F.lead(date_col).over(Window.partitionBy(spec.natural_key).orderBy(date_col))
    return (
        starts.withColumn("effective_from", F.col(date_col))
        .withColumn("effective_to", F.coalesce(next_start, F.lit(OPEN_END).cast("date")))
        .withColumn("is_current", F.col("effective_to") == F.lit(OPEN_END).cast("date"))
        .withColumn("row_hash", row_fingerprint(list(spec.tracked)))
    )


def scd2_history(snapshots: DataFrame, spec: Scd2Spec = USER_SPEC, date_col: str = "snapshot_date") -> DataFrame:
    """The full type-2 history of a series of snapshots, applied in date order, with surrogate keys.

    Keys follow the load order: the first snapshot numbers its keys in
    natural-key order, and each later snapshot continues from the maximum with
    its changed keys first, then its new keys.
    """
    versions = scd2_versions(snapshots, spec, date_col)
    numbered = consecutive_ids(
        versions,
        [F.col(spec.natural_key)],
        [F.col(date_col), F.col("_kind"), key_bucket(spec.natural_key, spec.bucket_chars)],
        spec.version_key,
    )
    return _layout(numbered, spec)


def scd2_initial(snapshot: DataFrame, as_of, spec: Scd2Spec = USER_SPEC) -> DataFrame:
    """First load: one open version per key, numbered 1.. in natural-key order."""
    snap = _one_row_per_key(snapshot.select(*spec.columns), spec, [spec.natural_key])
    opened = (
        snap.withColumn("effective_from", F.lit(as_of).cast("date"))
        .withColumn("effective_to", F.lit(OPEN_END).cast("date"))
        .withColumn("is_current", F.lit(True))
        .withColumn("row_hash", row_fingerprint(list(spec.tracked)))
    )
    numbered = consecutive_ids(opened, [F.col(spec.natural_key)], [key_bucket(spec.natural_key, spec.bucket_chars)],
                               spec.version_key)
    return _layout(numbered, spec)


def scd2_classify(snapshot: DataFrame, dim: DataFrame, spec: Scd2Spec = USER_SPEC) -> DataFrame:
    """Label each snapshot key 'new', 'changed' or 'unchanged' against the current versions."""
    current = dim.where(F.col("is_current")).alias("d")
    s = snapshot.alias("s")
    joined = s.join(current, F.col(f"s.{spec.natural_key}") == F.col(f"d.{spec.natural_key}"), "left")
    kind = (
        F.when(F.col(f"d.{spec.natural_key}").isNull(), "new")
        .when(_same(list(spec.tracked), "s", "d"), "unchanged")
        .otherwise("changed")
    )
    return joined.select("s.*", kind.alias("change"))


def scd2_merge(dim: DataFrame, snapshot: DataFrame, as_of, spec: Scd2Spec = USER_SPEC) -> DataFrame:
    """Apply one snapshot: close changed versions at ``as_of`` and open new ones.

    Absent keys keep their versions and history is never dropped.
    """
    snap = _one_row_per_key(snapshot.select(*spec.columns), spec, [spec.natural_key])
    classified = scd2_classify(snap, dim, spec).where(F.col("change") != "unchanged")
    changed_keys = classified.where(F.col("change") == "changed").select(
        spec.natural_key, F.lit(True).alias("_closes")
    )
    as_of_date = F.lit(as_of).cast("date")
    kept = (
        dim.join(changed_keys, spec.natural_key, "left")
        .withColumn("_close", F.col("is_current") & F.coalesce(F.col("_closes"), F.lit(False)))
        .withColumn("effective_to", F.when(F.col("_close"), as_of_date).otherwise(F.col("effective_to")))
        .withColumn("is_current", F.col("is_current") & ~F.col("_close"))
    )
    top = dim.agg(F.coalesce(F.max(spec.version_key), F.lit(0)).alias("_top")).first()["_top"]
    opened = (
        classified.withColumn("_kind", F.when(F.col("change") == "changed", 0).otherwise(1))
        .withColumn("effective_from", as_of_date)
        .withColumn("effective_to", F.lit(OPEN_END).cast("date"))
        .withColumn("is_current", F.lit(True))
        .withColumn("row_hash", row_fingerprint(list(spec.tracked)))
    )
    opened = consecutive_ids(opened, [F.col(spec.natural_key)],
                             [F.col("_kind"), key_bucket(spec.natural_key, spec.bucket_chars)],
                             spec.version_key, int(top))
    return _layout(kept, spec).unionByName(_layout(opened, spec))
