"""Jobs that write tables: Gold marts, type-2 dimensions, and checked copies."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.operators.scd2 import CELL_SITE_SPEC, DEVICE_SPEC, USER_SPEC, Scd2Spec, scd2_classify, scd2_initial, scd2_merge
from telcolake.operators.spine import stack
from telcolake.plans import dims
from telcolake.plans.metrics import MART_DAY, MARTS
from telcolake.plans.publish import gold_tables, scratch_path
from telcolake.sources import sinks
from telcolake.sources.tables import read_feed

#: The column by whose values each mart is stored.
STORED_BY = {**MART_DAY, "customer_360": "region"}
LOAD_LOG = (
    "entity STRING, load_no INT, pipeline_stage STRING, action STRING, new_keys BIGINT, changed_keys BIGINT, unchanged_keys BIGINT, "
    "row_count BIGINT, total_rows BIGINT, status STRING, as_of DATE, snapshot_rows BIGINT, open_versions BIGINT, logged_at TIMESTAMP"
)


def build_gold(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write every Gold table under ``root`` and return the rows and partitioning of each written version.

    Marts are stored by day or region.  Each table gets a new version and its
    readers move there at once; if a table fails, they keep the old one.
    """
    root, written = root or scratch_path(spark, "gold"), []
    for name, table in gold_tables(spark, base).items():
        key = STORED_BY.get(name)
        write = sinks.write_version_by_value if key else sinks.write_version
        sinks.publish_version(spark, f"{root}/{name}", write(table, f"{root}/{name}", *([key] if key else [])))
        rows = sinks.read_current(spark, f"{root}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
        written.append(rows.select(F.lit(name).alias("table_name"), F.lit(key).cast("string").alias("partitioned_by"), "row_count"))
    return stack(written)


def build_gold_marts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Publish the nine Gold marts as partitioned tables and report the rows of each partition, read back from them.

    NULL and empty text are partitions of their own.  All marts are written
    before any reader moves, so a failed build leaves every old version.
    """
    root, held = root or scratch_path(spark, "marts"), []
    versions = {name: sinks.write_version_by_value(mart(spark, base), f"{root}/{name}", STORED_BY[name]) for name, mart in MARTS.items()}
    for name, version in versions.items():
        sinks.publish_version(spark, f"{root}/{name}", version)
        key = F.col(STORED_BY[name]).cast("string").alias("partition_value")
        counts = sinks.read_current(spark, f"{root}/{name}").groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
        held.append(counts.select(F.lit(name).alias("mart"), "partition_value", "row_count"))
    return stack(held)


def load_snapshot(snapshot: DataFrame, as_of: dt.date, root: str, entity: str, spec: Scd2Spec) -> DataFrame:
    """Merge one snapshot into the dimension ``entity`` under ``root`` and return its current version.

    Keys are classified first: a snapshot that brings nothing new writes and
    logs nothing.  Otherwise the result is written beside the version it was
    made from, mirrored as plain Parquet and logged.
    """
    spark, table = snapshot.sparkSession, f"{root}/{entity}"
    first = not sinks.path_exists(spark, f"{table}/{sinks.POINTER}")
    keys = snapshot.select(*spec.columns).distinct()
    if first:
        found = {"new": keys.count()}
    else:
        current = sinks.read_current(spark, table)
        found = {r.change: r["count"] for r in scd2_classify(keys, current, spec).groupBy("change").count().collect()}
    new, changed, unchanged = (found.get(kind, 0) for kind in ("new", "changed", "unchanged"))
    if not new + changed:
        return snapshot.limit(0) if first else current
    sinks.replace_table(scd2_initial(snapshot, as_of, spec) if first else scd2_merge(current, snapshot, as_of, spec), table)
    current = sinks.read_current(spark, table)
    sinks.parquet_mirror(current, f"{root}/{entity}_mirror/{as_of}-{uuid.uuid4().hex}")
    versions, still_open = current.agg(F.count(F.lit(1)), F.count_if("is_current")).first()
    number = 1 if first else load_log(spark, root).where(F.col("entity") == entity).count() + 1
    entry = (entity, number, "dim_load", "initial_load" if first else "incremental_load", new, changed, unchanged, new + changed, versions,
             "success", as_of, snapshot.count(), still_open, dt.datetime.now(dt.timezone.utc))
    spark.createDataFrame([entry], LOAD_LOG).write.mode("append").parquet(f"{root}/load_log")
    return current


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """All logged dimension loads under ``root``."""
    return spark.read.schema(LOAD_LOG).parquet(f"{root}/load_log")


def load_user_snapshots(spark: SparkSession, base: str, root: str) -> None:
    """Load every user snapshot under ``base``, in date order."""
    snapshots = read_feed(spark, base, "user_snapshots")
    for (as_of,) in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect():
        load_snapshot(snapshots.where(F.col("snapshot_date") == F.lit(as_of)), as_of, root, "dim_user", USER_SPEC)


def load_users(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Load every user snapshot into a written type-2 dimension; returns what each load did."""
    root = root or scratch_path(spark, "users")
    load_user_snapshots(spark, base, root)
    return load_log(spark, root).select(
        F.col("as_of").alias("snapshot_date"), "action", "snapshot_rows", F.col("total_rows").alias("versions"), "open_versions", "logged_at")


def load_dimensions(spark: SparkSession, base: str, root: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Load users, devices and cell sites into written type-2 dimensions; returns the log of loads that changed something.

    The device and cell-site catalogues carry no date; changes in them count
    from ``as_of`` (today, if not given).
    """
    root, as_of = root or scratch_path(spark, "dimensions"), as_of or dt.datetime.now(dt.timezone.utc).date()
    load_user_snapshots(spark, base, root)
    load_snapshot(dims.conform_devices(spark, base), as_of, root, "dim_device", DEVICE_SPEC)
    load_snapshot(read_feed(spark, base, "cell_sites"), as_of, root, "dim_cell_site", CELL_SITE_SPEC)
    return load_log(spark, root).select(*load_log(spark, root).columns[:10])


def create_namespace(spark: SparkSession, name: str, root: str) -> None:
    """Create the catalog namespace ``name`` under ``root``, unless it exists."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}` LOCATION '{root}/{name}'")


def migrate_tables(spark: SparkSession, names: list[str], source: str, target: str) -> DataFrame:
    """Copy catalog tables whole from namespace ``source`` to ``target``, replacing those of the same name, and report each.

    A table that ``source`` lacks is skipped.  Rows are counted in the copy.
    """
    report = []
    for name in names:
        if not spark.catalog.tableExists(f"`{source}`.`{name}`"):
            report.append((name, "skipped", None))
            continue
        spark.table(f"`{source}`.`{name}`").write.mode("overwrite").saveAsTable(f"`{target}`.`{name}`")
        report.append((name, "migrated", spark.table(f"`{target}`.`{name}`").count()))
    return spark.createDataFrame(report, "table_name STRING, status STRING, row_count BIGINT")


def migrate_gold_tables(spark: SparkSession, base: str, working: str = "working", root: str | None = None) -> DataFrame:
    """Build every Gold table in the namespace ``working``, copy each to the namespace ``gold``, and report what was copied.

    Namespaces that do not exist yet are created under ``root``.
    """
    root, tables = root or scratch_path(spark, "namespaces"), gold_tables(spark, base)
    for namespace in (working, "gold"):
        create_namespace(spark, namespace, root)
    for name, table in tables.items():
        table.write.mode("overwrite").saveAsTable(f"`{working}`.`{name}`")
    return migrate_tables(spark, list(tables), working, "gold")


def copy_table(spark: SparkSession, source: str, target: str) -> int:
    """Copy the current version of a table to a new place; raises if the copy has another number of rows."""
    table = sinks.read_current(spark, source)
    sinks.replace_table(table, target)
    rows, copied = table.count(), sinks.read_current(spark, target).count()
    if rows != copied:
        raise RuntimeError(f"{target} has {copied} rows, {source} has {rows}")
    return copied
