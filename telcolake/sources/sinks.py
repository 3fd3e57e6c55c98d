"""Writers: append with schema evolution, versioned replacement, quarantine, CSV, compaction.

Plain Parquet has no transactions, so a replacement is published as a new
version folder plus a small pointer file that is swapped by a file-system
rename; readers resolve the pointer and never see a half-written table.
Appends that must survive retries are keyed by a batch id and written with
dynamic partition overwrite, so replaying a batch rewrites only its own slice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

POINTER = "_CURRENT"
#: Column that names the folder of a row in a table written by value.
PART = "part"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(jpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; only for those that the caller made itself in the same run."""
    jpath, fs = _fs(spark, path)
    fs.delete(jpath, True)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jpath, fs = _fs(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    jpath, fs = _fs(spark, path)
    stream = fs.open(jpath)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a version of the table at ``root`` that no reader sees yet; returns its path."""
    version = f"{root}/version={uuid.uuid4().hex}"
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def publish_version(spark: SparkSession, root: str, version: str) -> None:
    """Move all readers of the table at ``root`` to a written version, by one overwriting rename."""
    tmp = f"{root}/{POINTER}.{uuid.uuid4().hex}"
    _write_text(spark, tmp, version)
    src, fs = _fs(spark, tmp)
    dst, _ = _fs(spark, f"{root}/{POINTER}")
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration()).rename(src, dst, how)


def replace_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Publish ``df`` as the new version of the table at ``root``; returns the version path.

    The previous version stays readable until the pointer is swapped.
    """
    version = write_version(df, root, partition_by)
    publish_version(df.sparkSession, root, version)
    return version


def part_of(value: Column) -> Column:
    """Folder name of a value that tells NULL from empty text, which plain partition columns merge."""
    text = value.cast("string")
    named = F.when(F.length(text) > 80, F.concat(F.lit("hash-"), F.sha2(text, 256))).otherwise(F.concat(F.lit("is-"), text))
    return F.coalesce(named, F.lit("null"))


def write_version_by_value(df: DataFrame, root: str, key: str) -> str:
    """Write a version with one folder per value of ``key``; files keep every column of ``df``.

    Rows are dealt by value first, so that a folder gets few files; values
    with very many rows are split over tasks.
    """
    return write_version(df.withColumn(PART, part_of(F.col(key))).hint("rebalance", PART), root, [PART])


def read_by_value(spark: SparkSession, root: str, key: str, *values: object) -> DataFrame:
    """The current version of a table written by ``write_version_by_value``; with ``values``, only their folders are read."""
    table = read_current(spark, root)
    if values:
        kind = table.schema[key].dataType
        wanted = [part_of(F.lit(v).cast(kind)) for v in values]
        table = table.where(F.col(PART).isin(*wanted))
    return table.drop(PART)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """Read the current version of a table published with ``replace_table``."""
    return spark.read.parquet(_read_text(spark, f"{root}/{POINTER}"))


def append_batch(df: DataFrame, path: str, batch_id: str, partition_by: list[str] | None = None) -> None:
    """Append rows under ``batch_id``; a retry of the same batch replaces only its own rows."""
    parts = ["batch_id", *(partition_by or [])]
    (
        df.withColumn("batch_id", F.lit(str(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def parquet_mirror(df: DataFrame, path: str) -> None:
    """Write a plain Parquet copy to a new folder (for tools that read files, not tables)."""
    df.write.mode("error").parquet(path)


def plain_number(value: Column) -> Column:
    """A double as its shortest decimal text, never with an exponent."""
    text = value.cast("string")
    digits = F.regexp_replace(text.cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(digits, text)).otherwise(text)


def csv_export(df: DataFrame, path: str) -> None:
    """Write CSV with a header; NULL as an empty field, quotes doubled, dates as yyyy-MM-dd, numbers without exponents."""
    text = [plain_number(F.col(f"`{c}`")).alias(c) if kind == "double" else F.col(f"`{c}`") for c, kind in df.dtypes]
    (
        df.select(*text).write.mode("error")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def append_evolving(df: DataFrame, path: str) -> DataFrame:
    """Append to a Parquet table, adding columns that the batch brings.

    Top-level names compare without case; a column the table has but the
    batch lacks is filled with NULL, and a new column is added to the table's
    schema.  Earlier files are not rewritten: Parquet schema merging reads them
    with NULL in the added columns.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        existing = spark.read.option("mergeSchema", True).parquet(path)
        have = {c.lower(): c for c in existing.columns}
        renamed = df
        for c in df.columns:
            if c.lower() in have and have[c.lower()] != c:
                renamed = renamed.withColumnRenamed(c, have[c.lower()])
        missing = [f for f in existing.schema.fields if f.name not in renamed.columns]
        for f in missing:
            renamed = renamed.withColumn(f.name, F.lit(None).cast(f.dataType))
        order = list(existing.columns) + [c for c in renamed.columns if c not in existing.columns]
        renamed.select(*order).write.mode("append").parquet(path)
    else:
        df.write.mode("error").parquet(path)
    return spark.read.option("mergeSchema", True).parquet(path)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under a folder."""
    jpath, fs = _fs(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


def compact(df: DataFrame, path: str, row_bytes: float, target_bytes: int = 110 * 1024 * 1024) -> None:
    """Rewrite rows as large Parquet files under year=/month=/day= folders of ``landed_at``.

    Each day is cut into equal files of at most ``target_bytes`` and, if it
    needs more than one, at least half of that; ``row_bytes`` is what a row
    takes in the files it comes from.  One task writes one file, so a busy day
    is spread over many.
    """
    day = F.coalesce(F.to_date("landed_at"), F.lit("0001-01-01").cast("date"))
    dated = df.select("*", F.year("landed_at").alias("year"), F.month("landed_at").alias("month"),
                      F.dayofmonth("landed_at").alias("day"), day.alias("_day"))
    sizes = dated.groupBy("_day").agg(F.ceil(F.count(F.lit(1)) * row_bytes / target_bytes).cast("int").alias("_files"))
    # One row per day: small enough for one ordered window.
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    slots = sizes.withColumn("_first", F.coalesce(F.sum("_files").over(before), F.lit(0)))
    files = sizes.agg(F.sum("_files")).first()[0] or 1
    slot = F.col("_first") + F.pmod(F.xxhash64("sid", "timestamp", "landed_at"), F.col("_files"))
    placed = dated.join(slots, "_day").withColumn("_slot", slot.cast("int"))
    (
        placed.repartitionById(files, "_slot")
        .sortWithinPartitions("year", "month", "day", "landed_at")
        .drop("_day", "_files", "_first", "_slot")
        .write.mode("error")
        .partitionBy("year", "month", "day")
        .parquet(path)
    )
