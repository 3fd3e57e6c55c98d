"""Publishing and serving jobs: exports, row counts, ad-hoc SQL, compaction, evolving appends."""

from __future__ import annotations

import re
import uuid

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.operators.spine import stack
from telcolake.plans import dims, gold
from telcolake.session import checkpoint_dir
from telcolake.sources import sinks
from telcolake.sources.tables import feed_path, read_feed


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def csv_export_frame(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a CSV folder with a header and read the records back as text."""
    sinks.csv_export(df, path)
    schema = ", ".join(f"`{c}` STRING" for c in df.columns)
    back = df.sparkSession.read.schema(schema).option("header", True).option("escape", '"').csv(path)
    return back.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


def csv_export(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Export the daily revenue mart as a CSV folder with a header line."""
    return csv_export_frame(gold.daily_revenue(spark, base), path or scratch_path(spark, "daily_revenue_csv"))


def gold_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Every Gold table of a build, by name."""
    return {
        "customer_360": gold.customer_360(spark, base),
        "customer_usage_daily": gold.customer_usage_daily(spark, base),
        "daily_revenue": gold.daily_revenue(spark, base),
        "payment_analytics": gold.payment_analytics(spark, base),
        "recharge_analytics": gold.recharge_analytics(spark, base),
        "roaming_analytics": gold.roaming_analytics(spark, base),
        "network_performance": gold.network_performance(spark, base),
        "support_analytics": gold.support_analytics(spark, base),
        "fraud_monitoring": gold.fraud_monitoring(spark, base),
        "dim_date": dims.dim_date_frame(spark),
        "dim_time": dims.dim_time_frame(spark),
        "dim_user": dims.dim_user(spark, base),
        "dim_device": dims.dim_device(spark, base),
        "dim_cell_site": dims.dim_cell_site(spark, base),
    }


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count of every Gold table, one global aggregate per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in gold_tables(spark, base).items()
    ]
    return stack(parts)


#: Functions that call any Java method.
_ANY_CODE = re.compile(r"\b(java_method|reflect|try_reflect)\(", re.IGNORECASE)
_SOURCE = re.compile(r"UnresolvedRelation \[([^\]]*)\]")
_COMMON_TABLE = re.compile(r"CTE \[([^\]]*)\]")
_READ_ONLY = re.compile(r"^\s*(select|with)\b", re.IGNORECASE)

DEFAULT_GOLD_SQL = """
SELECT p.payment_date, p.payment_method, p.transaction_count, p.success_rate,
       r.total_call_charges, r.total_revenue
FROM payment_analytics p
LEFT JOIN daily_revenue r ON r.date = p.payment_date
"""


def gold_sql(spark: SparkSession, base: str, query: str = DEFAULT_GOLD_SQL) -> DataFrame:
    """Run a user's read-only SELECT or WITH query over the Gold tables (as temp views).

    Other tables, files and functions that run any Java method are refused.
    """
    if not _READ_ONLY.match(query):
        raise ValueError("only SELECT or WITH queries are served")
    query = query.strip().rstrip(";")
    tables = gold_tables(spark, base)
    try:
        # Only a query may stand in brackets, so an INSERT after WITH does not parse here.
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(f"SELECT * FROM (\n{query}\n)").toString()
    except ParseException as error:
        raise ValueError("only SELECT or WITH queries are served") from error
    named = {name.strip().lower() for names in _COMMON_TABLE.findall(plan) for name in names.split(",")}
    other = {name.lower() for name in _SOURCE.findall(plan)} - named - set(tables)
    if other or _ANY_CODE.search(plan):
        raise ValueError(f"only Gold tables and plain functions may be used, not {', '.join(sorted(other)) or 'Java methods'}")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def compact_landing_frame(calls: DataFrame, path: str, row_bytes: float) -> DataFrame:
    """Rewrite landing rows as large Parquet files under year=/month=/day= and read them back."""
    sinks.compact(calls, path, row_bytes)
    back = calls.sparkSession.read.parquet(path)
    return back.select(*calls.columns, F.col("year").cast("int"), F.col("month").cast("int"),
                       F.col("day").cast("int"))


def compact_landing(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Compact the call landing feed into day folders of large files."""
    calls = read_feed(spark, base, "call_records")
    row_bytes = sinks.folder_bytes(spark, feed_path(base, "call_records")) / max(1, calls.count())
    return compact_landing_frame(calls, path or scratch_path(spark, "compact"), row_bytes)


def schema_evolving_append(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Append two data-session batches with different schemas to one table.

    The first batch (arrivals before 2026-03-16) lacks the fraud columns and
    creates the table; the second brings them and the table gains them.
    """
    target = path or scratch_path(spark, "evolving")
    sessions = read_feed(spark, base, "data_sessions")
    cut = F.lit("2026-03-16 00:00:00").cast("timestamp_ntz")
    first = sessions.where(F.col("landed_at") < cut).drop("fraud_indicator", "risk_score")
    second = sessions.where(~(F.col("landed_at") < cut) | F.col("landed_at").isNull())
    sinks.append_evolving(first, target)
    table = sinks.append_evolving(second, target)
    return table.select(*sessions.columns)


def dedup_payments_frame(payments: DataFrame) -> DataFrame:
    """One payment per transaction id: the earliest arrival; NULL ids all kept."""
    keyed = payments.where(F.col("transaction_id").isNotNull())
    order = F.struct(F.col("landed_at"), F.col("source_file"), F.col("sid").isNull().alias("n"), F.col("sid"))
    one = keyed.groupBy("transaction_id").agg(F.min_by(F.struct(*payments.columns), order).alias("r"))
    return one.select("r.*").unionByName(payments.where(F.col("transaction_id").isNull()))


def dedup_payments(spark: SparkSession, base: str) -> DataFrame:
    """Payments without repeats and redeliveries, one per transaction id."""
    return dedup_payments_frame(read_feed(spark, base, "payment_events"))
