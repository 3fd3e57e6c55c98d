"""Dimensions: the type-2 user dimension, Gold dimensions, calendar and clock.

Gold dimensions are distinct projections with an MD5 key; the calendar and the
clock are generated.  All of them are small compared to the event feeds, so
joins against them are left to Catalyst's size-checked broadcast choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.operators.scd2 import OPEN_END, USER_SPEC, scd2_history, scd2_versions

USER_SPEC_COLUMNS = ["user_sk", "msisdn", "customer_type", "gender", "age_group", "city", "activation_date",
                     "status", "effective_from", "effective_to", "is_current"]
from telcolake.sources.tables import read_feed


def dim_user_scd2_frame(snapshots: DataFrame) -> DataFrame:
    """Type-2 user dimension with full history from a series of snapshots."""
    return scd2_history(snapshots, USER_SPEC)


def dim_user_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Merge every user snapshot, in date order, into the type-2 user dimension."""
    return dim_user_scd2_frame(read_feed(spark, base, "user_snapshots"))


def current_users(spark: SparkSession, base: str) -> DataFrame:
    """Current versions (at most one per msisdn), without numbering the history."""
    versions = scd2_versions(read_feed(spark, base, "user_snapshots"), USER_SPEC)
    return versions.where(F.col("is_current")).select(*USER_SPEC_COLUMNS)


def dim_user_frame(scd2: DataFrame) -> DataFrame:
    return scd2.select(
        F.md5(F.concat(F.col("version_sk").cast("string"), F.col("msisdn"))).alias("user_sk"),
        F.col("version_sk").alias("user_id"),
        F.col("msisdn").alias("phone_number"),
        F.col("customer_type").alias("plan_type"),
        "gender", "age_group", "city", "activation_date", "status",
        "effective_from", "effective_to", "is_current",
    ).distinct()


def dim_user(spark: SparkSession, base: str) -> DataFrame:
    """Gold user dimension: one row per version of the type-2 user dimension."""
    return dim_user_frame(dim_user_scd2(spark, base))


def dim_device_frame(devices: DataFrame) -> DataFrame:
    d = devices.select("tac", "brand", "model").distinct()
    return d.select(F.md5(F.concat("tac", "brand")).alias("device_sk"), "tac", "brand", "model")


def dim_device(spark: SparkSession, base: str) -> DataFrame:
    """Gold device dimension: distinct TAC, brand and model with a hashed key."""
    return dim_device_frame(read_feed(spark, base, "devices"))


def dim_cell_site_frame(cells: DataFrame) -> DataFrame:
    d = cells.select("cell_id", "city", "site_name", "latitude", "longitude").distinct()
    return d.select(F.md5(F.concat("cell_id", "city")).alias("cell_sk"), *d.columns)


def dim_cell_site(spark: SparkSession, base: str) -> DataFrame:
    """Gold cell-site dimension with a hashed key."""
    return dim_cell_site_frame(read_feed(spark, base, "cell_sites"))


def dim_date_frame(spark: SparkSession, start: str = "2026-01-01", end: str = "2026-12-31") -> DataFrame:
    """Calendar rows from ``start`` to ``end``; year, month and day are strings (month, day padded)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("interval 1 day"))).alias("d")
    )
    return days.select(
        F.md5(F.date_format("d", "yyyy-MM-dd")).alias("date_sk"),
        F.col("d").alias("full_date"),
        F.date_format("d", "yyyy-MM-dd").alias("date"),
        F.date_format("d", "EEEE").alias("day_name"),
        F.dayofweek("d").alias("day_of_week"),
        F.when(F.dayofweek("d").isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        F.date_format("d", "D").alias("day_of_year"),
        F.quarter("d").alias("quarter"),
        F.date_format("d", "yyyy").alias("year"),
        F.date_format("d", "MM").alias("month"),
        F.date_format("d", "dd").alias("day"),
    )


def dim_time_frame(spark: SparkSession) -> DataFrame:
    """1,440 minutes of the day with unpadded hour and minute text and AM/PM."""
    m = spark.range(1440).select(F.col("id").cast("int").alias("time_key"))
    hour = F.floor(F.col("time_key") / 60).cast("int")
    minute = F.pmod(F.col("time_key"), F.lit(60))
    return m.select(
        "time_key",
        F.concat_ws(":", hour.cast("string"), minute.cast("string")).alias("time_value"),
        hour.cast("string").alias("hour"),
        minute.cast("string").alias("minute"),
        F.when(hour < 12, "AM").otherwise("PM").alias("am_pm"),
    )


def _parse_date_any(c) -> F.Column:
    return F.coalesce(F.try_to_date(c, "yyyy-MM-dd"), F.try_to_date(c, "dd/MM/yyyy"))


def _blank_to(c, default: str, trim: bool = True) -> F.Column:
    v = F.trim(F.col(c)) if trim else F.col(c)
    return F.when(F.col(c).isNull() | (F.trim(F.col(c)) == ""), F.lit(default)).otherwise(v)


def conform_users_frame(snapshots: DataFrame) -> DataFrame:
    """Latest snapshot as dimension-ready users with defaults and parsed dates."""
    latest = snapshots.agg(F.max("snapshot_date").alias("_as_of"))
    snap = snapshots.join(F.broadcast(latest), F.col("snapshot_date") == F.col("_as_of")).distinct()
    activation = F.coalesce(_parse_date_any(F.col("activation_date")), F.col("_as_of"))
    conformed = snap.select(
        "user_sk",
        F.trim("msisdn").alias("msisdn"),
        _blank_to("customer_type", "Prepaid").alias("customer_type"),
        F.col("gender"),
        _blank_to("age_group", "unknown", trim=False).alias("age_group"),
        _blank_to("city", "Unknown").alias("city"),
        activation.alias("activation_date"),
        _blank_to("status", "Active").alias("status"),
    )
    one = conformed.groupBy("user_sk").agg(
        F.min_by(F.struct(*[c for c in conformed.columns if c != "user_sk"]), F.col("msisdn")).alias("r")
    )
    return one.select(
        "user_sk", "r.msisdn", "r.customer_type", "r.gender", "r.age_group", "r.city", "r.activation_date",
        "r.status",
        F.col("r.activation_date").alias("effective_from"),
        F.lit(OPEN_END).cast("date").alias("effective_to"),
        F.lit(True).alias("is_current"),
    )


def conform_users(spark: SparkSession, base: str) -> DataFrame:
    """Latest user snapshot conformed: trimmed phones, defaults, parsed activation dates."""
    return conform_users_frame(read_feed(spark, base, "user_snapshots"))


def conform_devices_frame(devices: DataFrame) -> DataFrame:
    """One clean row per trimmed TAC (the smallest device_sk wins), with defaults."""
    d = devices.withColumn("tac", F.trim("tac")).where(F.col("tac") != "")
    one = d.groupBy("tac").agg(F.min_by(F.struct(*[c for c in d.columns if c != "tac"]), F.col("device_sk")).alias("r"))
    return one.select(
        "tac",
        "r.device_sk",
        F.concat(F.col("tac"), F.lit("0000000")).alias("imei"),
        F.when(F.col("r.brand").isNull() | (F.trim("r.brand") == ""), "Unknown").otherwise(F.col("r.brand")).alias("brand"),
        F.when(F.col("r.model").isNull() | (F.trim("r.model") == ""), "Generic").otherwise(F.col("r.model")).alias("model"),
        F.when(F.col("r.os").isNull() | (F.trim("r.os") == ""), "Unknown").otherwise(F.col("r.os")).alias("os"),
        F.coalesce(F.col("r.is_smartphone"), F.lit(True)).alias("is_smartphone"),
    )


def conform_devices(spark: SparkSession, base: str) -> DataFrame:
    """Device catalogue conformed to one row per TAC."""
    return conform_devices_frame(read_feed(spark, base, "devices"))
