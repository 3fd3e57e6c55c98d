"""Retrieval corpus: narrative documents, chunks, vectors, similarity search and audits.

Documents are generated from tables with fixed templates, and their ids come
from their grain, so a rerun gives the same rows.  Chunking is array slicing
on whole texts; vectors use feature hashing on the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolake.functions.core import customer_id, event_time, risk_band
from telcolake.operators.nearest import nearest_in_group
from telcolake.operators.spine import stack
from telcolake.plans import conform, gold, incidents, silver, star
from telcolake.session import reliable_checkpoint
from telcolake.sources.schemas import CUSTOMER_FEEDS, EVENT_FEEDS
from telcolake.sources.tables import read_feed

CHUNK_SIZE = 500
CHUNK_STRIDE = 450
CHUNK_MIN_TAIL = 50
WHITESPACE = r"(?U)\s+"


def no_day() -> Column:
    """Stands for a missing day in joins."""
    return F.lit("0001-01-01").cast("date")


def no_sids() -> Column:
    return F.array().cast("array<string>")


def tokens(text: Column) -> Column:
    """Maximal runs of non-whitespace characters (Unicode whitespace separates)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITESPACE), "")


def chunk_documents_frame(docs: DataFrame, size: int = CHUNK_SIZE, stride: int = CHUNK_STRIDE,
                          tail: int = CHUNK_MIN_TAIL) -> DataFrame:
    """Overlapping token windows of whole documents, each with a context header."""
    t = docs.withColumn("_tok", tokens(F.col("text"))).withColumn("_n", F.size("_tok")).where(F.col("_n") > 0)
    last = F.greatest(F.lit(0), F.ceil((F.col("_n") - tail) / F.lit(float(stride))).cast("int") - 1)
    # Cut before exploding: each chunk row then carries its own tokens, not the whole text's.
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        i.alias("chunk_index"), F.slice("_tok", i * stride + 1, size).alias("piece")))
    exploded = t.select("doc_id", "lang", "source", F.explode(cut).alias("c")).select("doc_id", "lang", "source", "c.*")
    start, piece = F.col("chunk_index") * stride, F.col("piece")
    header = F.concat(F.lit("doc "), F.col("doc_id").cast("string"), F.lit(" | "), F.coalesce("lang", F.lit("")),
                      F.lit(" | "), F.coalesce("source", F.lit("")), F.lit("\n"))
    return exploded.select(
        F.concat(F.col("doc_id").cast("string"), F.lit("_chunk_"), F.col("chunk_index").cast("string")).alias("chunk_id"),
        "doc_id",
        F.col("chunk_index").cast("int").alias("chunk_index"),
        start.cast("long").alias("token_start"),
        F.size(piece).cast("long").alias("token_count"),
        F.concat(header, F.array_join(piece, " ")).alias("chunk_text"),
    )


def chunk_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents split into overlapping token windows with a context header."""
    return chunk_documents_frame(read_feed(spark, base, "documents"))


def vector_table_frame(chunks: DataFrame, dimension: int = 256, model: str = "hashing-tf") -> DataFrame:
    """Encode chunks by feature hashing of lower-cased tokens, L2-normalised."""
    tok = chunks.withColumn("_tok", tokens(F.lower(F.col("chunk_text"))))
    tf = HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=dimension).transform(tok)
    return Normalizer(inputCol="_tf", outputCol="_unit").transform(tf).select(
        F.col("chunk_id").alias("vector_id"), "doc_id", "chunk_index",
        F.lit(f"{model}-{dimension}").alias("model"), F.lit(dimension).alias("dimension"),
        vector_to_array("_unit", "float32").alias("vector"), "token_count",
    )


def encode_chunks(chunks: DataFrame, load: Callable[[], Callable[[list[str]], np.ndarray]], dimension: int, model: str) -> DataFrame:
    """Encode chunks by an encoder of the caller's; columns as ``vector_table_frame``.

    ``load`` runs once in each task and returns a function from texts to one
    vector of ``dimension`` numbers each; it gets one Arrow batch at a time.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load()
        for rows in batches:
            if len(rows):
                vectors = np.asarray(encode(rows.pop("chunk_text").tolist()), np.float32)
                if vectors.shape != (len(rows), dimension):
                    raise ValueError(f"{model} gave vectors of shape {vectors.shape}, not {(len(rows), dimension)}")
                yield rows.assign(vector=list(vectors))

    ids = chunks.select("chunk_id", "doc_id", "chunk_index", "token_count", F.coalesce("chunk_text", F.lit("")).alias("chunk_text"))
    made = ids.mapInPandas(run, ", ".join(f"{c} {t}" for c, t in ids.dtypes[:4]) + ", vector array<float>")
    return made.select(F.col("chunk_id").alias("vector_id"), "doc_id", "chunk_index", F.lit(model).alias("model"),
                       F.lit(dimension).alias("dimension"), "vector", "token_count")


def vector_table(spark: SparkSession, base: str) -> DataFrame:
    """One hashed vector per document chunk, with model name, dimension and chunk metadata."""
    docs = read_feed(spark, base, "documents")
    vt = vector_table_frame(chunk_documents_frame(docs))
    return vt.join(docs.select("doc_id", "lang", "source"), "doc_id", "left")


# --------------------------------------------------------------------------- exact top-k

def usable_vectors(emb: DataFrame) -> DataFrame:
    """Vectors of the most common length, finite, non-NULL elements, non-zero norm."""
    sized = emb.where(F.col("embedding").isNotNull()).withColumn("_len", F.size("embedding"))
    common = sized.groupBy("_len").agg(F.count(F.lit(1)).alias("_c")).agg(
        F.max_by("_len", F.struct("_c", "_len")).alias("_len"))
    ok = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    usable = sized.join(F.broadcast(common), "_len").where(ok & (norm > 0)).withColumn("_v", array_to_vector(F.col("embedding").cast("array<double>")))
    return Normalizer(inputCol="_v", outputCol="_unit").transform(usable).select("vec_id", "label", vector_to_array("_unit").alias("v"))


def filtered_top_k_frame(emb: DataFrame, k: int = 10, **sizes: int) -> DataFrame:
    """For each usable vector, the k most similar other vectors with the same label (cosine); see ``nearest_in_group`` for ``sizes``."""
    group = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("no label"))
    return nearest_in_group(usable_vectors(emb).select("vec_id", group.alias("grp"), "v"), k, **sizes)


def filtered_top_k(spark: SparkSession, base: str) -> DataFrame:
    """The ten most similar stored vectors with the same label, for every stored vector."""
    return filtered_top_k_frame(read_feed(spark, base, "embeddings"))


# --------------------------------------------------------------------------- customer documents

def _amount_text(c: Column) -> Column:
    return F.format_number(F.coalesce(c, F.lit(0.0)), 2)


def sids_in_parts(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """All sids of each value of ``keys`` in sorted lists of about ``size``, numbered from 0 as ``part``."""
    sids = rows.where(F.col("sid").isNotNull()).select(*keys, "sid").distinct()
    parts = sids.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / size).alias("_parts"))
    part = F.pmod(F.xxhash64("sid"), F.col("_parts")).cast("int").alias("part")
    return sids.join(parts, keys).groupBy(*keys, part).agg(F.array_sort(F.collect_list("sid")).alias("evidence_sids"))


def evidence_parts(rows: DataFrame, size: int) -> DataFrame:
    """The sids of each customer and day in parts of about ``size``."""
    return sids_in_parts(rows.withColumn("_day", F.coalesce("day", no_day())), ["customer_id", "_day"], size)


def part_suffix() -> Column:
    """What tells the ids of a document's further parts from that of the first."""
    return F.when(F.col("part") > 0, F.concat(F.lit("_part"), F.col("part"))).otherwise("")


def dated_events(spark: SparkSession, base: str) -> DataFrame:
    """The valid events of all customers with their day.

    Documents read them several times, and validating the feeds is most of the
    work, so they are kept after the first time.
    """
    rows = conform.customer_timeline_rows(spark, base)
    return reliable_checkpoint(rows.select("customer_id", F.to_date("event_time").alias("day"), "domain", "sid", "amount"))


def doc_customer_daily(spark: SparkSession, base: str, size: int = 1000, events: DataFrame | None = None) -> DataFrame:
    """One narrative document per customer and day: a paragraph per domain, every sid as evidence.

    A customer with more than ``size`` events in a day gets several rows with
    the same text, each with its ``part`` of the sids.  ``events`` are the
    ``dated_events``, if they are at hand.
    """
    rows = events or dated_events(spark, base)
    per_dom = rows.groupBy("customer_id", "day", "domain").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("decimal(18,2)")).cast("double").alias("amt"),
    )
    para = F.format_string("%s: %d events, amount %s.", F.initcap("domain"), F.col("n"), _amount_text(F.col("amt")))
    risk = star.fact_risk_daily(spark, base).select("customer_id", "day", "max_risk_score")
    docs = per_dom.groupBy("customer_id", "day").agg(
        F.array_sort(F.collect_list(F.struct("domain", para.alias("p"), "n", "amt"))).alias("_parts"),
    ).join(risk, ["customer_id", "day"], "left")
    docs = docs.withColumn("_day", F.coalesce("day", no_day())).join(evidence_parts(rows, size), ["customer_id", "_day"], "left")
    metrics = F.to_json(F.map_from_entries(F.transform("_parts", lambda p: F.struct(p["domain"], F.struct(
        p["n"].alias("events"), p["amt"].alias("amount"))))))
    text = F.concat(
        F.format_string("Customer %s on %s.\n", F.col("customer_id"),
                        F.coalesce(F.date_format("day", "yyyy-MM-dd"), F.lit("an undated day"))),
        F.array_join(F.transform("_parts", lambda p: p["p"]), "\n"),
    )
    return docs.select(
        F.concat(F.lit("cust_daily_"), F.col("customer_id"), F.lit("_"), F.coalesce(
            F.date_format("day", "yyyy-MM-dd"), F.lit("undated")),
            part_suffix()).alias("doc_id"),
        F.lit("customer_daily").alias("doc_type"), "customer_id", "day", text.alias("text"),
        F.coalesce("evidence_sids", no_sids()).alias("evidence_sids"), metrics.alias("metrics_json"), risk_band(F.col("max_risk_score")).alias("risk_band"),
    )


def doc_customer_30d(spark: SparkSession, base: str) -> DataFrame:
    """One rolling 30-day document per customer, ending on their last active day, citing one event of each day."""
    sids = stack([star.customer_rows(spark, base, f).select("customer_id", "day", "sid") for f in CUSTOMER_FEEDS])
    daily = star.customer_360_daily(spark, base).join(
        sids.groupBy("customer_id", "day").agg(F.min("sid").alias("sid")), ["customer_id", "day"], "left")
    day_n = F.datediff("day", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("customer_id").orderBy(day_n)
    enriched = daily.withColumn("_rev7", F.sum("net_revenue").over(w.rangeBetween(-6, 0))).withColumn(
        "_rev_prev7", F.sum("net_revenue").over(w.rangeBetween(-13, -7)))
    last = enriched.groupBy("customer_id").agg(F.max_by(F.struct(*enriched.columns), F.col("day")).alias("r"),
                                             F.array_sort(F.collect_list(F.struct("day", "sid"))).alias("_days"))
    cited = F.filter("_days", lambda d: d["sid"].isNotNull() & (d["day"] > F.date_sub(F.col("r.day"), 30)))

    def r(c: str) -> Column:
        return F.col(f"r.{c}")

    wow = F.when(F.coalesce(r("_rev_prev7"), F.lit(0.0)) != 0,
                 (F.coalesce(r("_rev7"), F.lit(0.0)) - r("_rev_prev7")) * 100.0 / r("_rev_prev7"))
    text = F.format_string(
        "Customer %s, 30 days to %s: revenue %s over %d active days, %d support cases; "
        "week-on-week revenue change %s; churn risk %s.",
        F.col("customer_id"), F.date_format(r("day"), "yyyy-MM-dd"), _amount_text(r("total_revenue_30d")),
        r("active_days_30d"), r("cases_30d"), F.coalesce(F.format_number(wow, 1), F.lit("n/a")), r("churn_flag"),
    )
    return last.select(
        F.concat(F.lit("cust_30d_"), F.col("customer_id"), F.lit("_"), F.date_format(r("day"), "yyyy-MM-dd"))
        .alias("doc_id"),
        F.lit("customer_30d").alias("doc_type"), "customer_id", r("day").alias("day"), text.alias("text"),
        r("total_revenue_30d").alias("total_revenue_30d"), r("active_days_30d").alias("active_days_30d"),
        wow.alias("week_on_week_change_pct"), r("churn_flag").alias("churn_flag"),
        F.transform(cited, lambda d: d["sid"]).alias("evidence_sids"),
    )


def doc_domain_daily(spark: SparkSession, base: str, top: int = 5, salt: int = 64, events: DataFrame | None = None) -> DataFrame:
    """One document per domain and day: totals, customer segments, top regions and the top records by amount.

    The top records are found in two steps (per salted slice, then per day), so
    a busy day is never sorted as a whole in one task.  ``events`` are the
    ``dated_events``, if they are at hand.
    """
    rows = events or dated_events(spark, base)
    profile = gold.latest_registrations(silver.valid(spark, base, "silver_crm_registrations")).select(
        customer_id(F.col("phone_number")).alias("customer_id"), "region", "behavior_profile")
    profile = profile.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("region").alias("region"), F.min("behavior_profile").alias("segment"))
    # Summed per customer before the join, so a busy customer is one row a day there.
    daily = rows.groupBy("customer_id", "domain", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("decimal(18,2)")).alias("amount")).join(profile, "customer_id", "left")
    totals = daily.groupBy("domain", "day").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("customers"), F.sum("amount").cast("double").alias("amount"))

    def leaders(column: str, name: str, k: int) -> DataFrame:
        """The ``k`` values of ``column`` with most events per domain and day, with their events and customers."""
        per = daily.groupBy("domain", "day", column).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("customers"))
        w = Window.partitionBy("domain", "day").orderBy(F.desc("n"), F.asc_nulls_last(column))
        best = per.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
        return best.groupBy("domain", "day").agg(F.array_sort(F.collect_list(F.struct("_r", column, "n", "customers"))).alias(name))

    order = [F.desc_nulls_last("amount"), F.asc_nulls_last("sid")]
    records = rows.where(F.col("sid").isNotNull()).groupBy("domain", "day", "sid").agg(F.max("amount").alias("amount"))
    salted = records.withColumn("_s", F.pmod(F.xxhash64("sid"), F.lit(salt)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy("domain", "day", "_s").orderBy(*order)))
    first = first.where(F.col("_r") <= top)
    second = first.withColumn("_r", F.row_number().over(Window.partitionBy("domain", "day").orderBy(*order)))
    top_sids = second.where(F.col("_r") <= top).groupBy("domain", "day").agg(
        F.array_sort(F.collect_list(F.struct("_r", "sid"))).alias("_ts"))
    tables = [t.withColumn("day", F.coalesce("day", no_day())) for t in (
        totals, leaders("region", "_tr", 3), leaders("segment", "_sg", 10), top_sids)]
    j = reduce(lambda a, b: a.join(b, ["domain", "day"], "left"), tables).withColumn("day", F.nullif("day", no_day()))
    segments = F.transform("_sg", lambda x: F.struct(
        F.coalesce(x["segment"], F.lit("unknown")).alias("segment"), x["n"].alias("events"), x["customers"].alias("customers")))
    sids = F.transform(F.coalesce("_ts", F.array()), lambda x: x["sid"])
    regions = F.transform(F.coalesce("_tr", F.array()), lambda x: F.coalesce(x["region"], F.lit("unknown")))
    text = F.format_string(
        "%s on %s: %d events from %d customers, amount %s. Segments: %s. Top regions: %s. Top records: %s.",
        F.initcap("domain"), F.coalesce(F.date_format("day", "yyyy-MM-dd"), F.lit("an undated day")), F.col("events"), F.col("customers"),
        _amount_text(F.col("amount")),
        F.array_join(F.transform(segments, lambda s: F.format_string("%s %d", s["segment"], s["events"])), ", "),
        F.array_join(regions, ", "), F.array_join(sids, ", "),
    )
    return j.select(
        F.concat(F.lit("domain_daily_"), F.col("domain"), F.lit("_"),
                 F.coalesce(F.date_format("day", "yyyy-MM-dd"), F.lit("undated"))).alias("doc_id"),
        F.lit("domain_daily").alias("doc_type"), "domain", "day", text.alias("text"),
        sids.alias("evidence_sids"), "events", "customers", "amount", segments.alias("segments"),
    )


def cite(found: DataFrame, rows: DataFrame, keys: list[str], size: int = 1000) -> DataFrame:
    """Add ``evidence_sids``, all sids of its rows, to each finding; over ``size`` of them make several rows, told apart by ``part``."""
    named = {f"_{k}": F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys}
    lists = sids_in_parts(rows.withColumns(named), list(named), size)
    return found.withColumns(named).join(lists, list(named), "left").drop(*named).withColumn(
        "evidence_sids", F.coalesce("evidence_sids", no_sids()))


def doc_incident(spark: SparkSession, base: str) -> DataFrame:
    """One document per detected incident with type, severity and every event as evidence.

    A billing, support or outage incident with very many events gets several
    rows with the same text, each with its part of the sids.
    """

    def day() -> Column:
        return F.date_format("day", "yyyy-MM-dd")

    failures = incidents.billing_attempts(spark, base).where("_f")
    low = F.col("mos_score") < 2.0
    poor = incidents.cell_samples(spark, base).where(~F.col("handover_success") | low)
    parts = [
        incidents.incident_fraud(spark, base).select(
            F.concat(F.lit("incident_fraud_"), F.col("fraud_indicator"), F.lit("_"), day()).alias("doc_id"),
            F.lit("fraud").alias("incident_type"), "day", "severity",
            F.format_string("%d %s events from %d customers, max risk %d.", F.col("events"),
                            F.col("fraud_indicator"), F.col("customers"), F.col("max_risk_score")).alias("text"),
            F.col("evidence_sids")),
        cite(incidents.incident_billing(spark, base), failures, ["domain", "payment_method", "day"]).select(
            F.concat(F.lit("incident_billing_"), F.col("domain"), F.lit("_"),
                     F.coalesce(F.col("payment_method"), F.lit("unknown")), F.lit("_"), day(), part_suffix()).alias("doc_id"),
            F.lit("billing").alias("incident_type"), "day",
            F.when(F.col("failure_rate") > 0.5, "critical").otherwise("high").alias("severity"),
            F.format_string("%s via %s failed %d of %d times.", F.col("domain"),
                            F.coalesce(F.col("payment_method"), F.lit("unknown")), F.col("failures"),
                            F.col("attempts")).alias("text"), "evidence_sids"),
        cite(incidents.incident_support_spike(spark, base), incidents.new_tickets(spark, base), ["day"]).select(
            F.concat(F.lit("incident_support_spike_"), day(), part_suffix()).alias("doc_id"),
            F.lit("support_spike").alias("incident_type"), "day", F.lit("medium").alias("severity"),
            F.format_string("%d new tickets against a baseline of %.1f.", F.col("volume"), F.col("baseline"))
            .alias("text"), "evidence_sids"),
        cite(incidents.incident_outage(spark, base), poor, ["cell_site_id", "day"]).select(
            F.concat(F.lit("incident_outage_"), F.coalesce("cell_site_id", F.lit("unknown")), F.lit("_"),
                     F.coalesce(day(), F.lit("undated")), part_suffix()).alias("doc_id"),
            F.lit("outage").alias("incident_type"), "day", F.lit("high").alias("severity"),
            F.format_string("Cell %s: %d samples, handover failures %s, low MOS share %s.",
                            F.coalesce("cell_site_id", F.lit("unknown")), F.col("samples"),
                            F.coalesce(F.format_number("handover_failure_rate", 2), F.lit("n/a")),
                            F.coalesce(F.format_number("low_mos_share", 2), F.lit("n/a"))).alias("text"),
            "evidence_sids"),
        incidents.incident_security(spark, base).select(
            F.concat(F.lit("incident_security_"), F.col("customer_id"), F.lit("_"), day()).alias("doc_id"),
            F.lit("security").alias("incident_type"), "day", "severity",
            F.concat(F.format_string("Customer %s: %d security events", F.col("customer_id"), F.col("events")),
                     F.when(F.col("has_sim_swap"), ", with a SIM swap").otherwise(""),
                     F.when(F.col("has_porting_request"), ", with a porting request").otherwise(""), F.lit(".")).alias("text"),
            "evidence_sids"),
    ]
    return stack(parts).withColumn("doc_type", F.lit("incident"))


# Registered KPIs, explained once per definition version in the corpus.
KPI_DEFINITIONS = [
    ("net_revenue", "v1", "Payments plus recharges minus refunds, successful transactions only."),
    ("payment_success_rate", "v1", "Successful payments as a percentage of all payment attempts."),
    ("recharge_success_rate", "v1", "Successful recharges as a percentage of all recharge attempts."),
    ("arpu_proxy", "v1", "Net revenue divided by the customers active that day."),
    ("mb_per_data_customer", "v1", "Megabytes used divided by customers with a data session."),
    ("avg_call_duration", "v1", "Mean duration of calls with a valid duration."),
    ("sms_delivery_rate", "v1", "Delivered messages as a share of messages sent."),
    ("case_volume", "v1", "New support tickets opened."),
    ("avg_wait_seconds", "v1", "Mean wait before a support agent answered, over resolutions."),
    ("avg_resolution_seconds", "v1", "Mean time to resolve a support case, over resolutions."),
    ("satisfaction_avg", "v1", "Mean satisfaction score of resolved cases that were rated."),
    ("escalation_rate", "v1", "Escalated resolutions as a share of all resolutions."),
    ("high_risk_event_rate", "v1", "Events with risk score 71 or more as a share of risk events."),
]


def doc_corpus(spark: SparkSession, base: str) -> DataFrame:
    """All retrieval documents under common filter columns, plus one explainer per KPI version."""
    common = ["doc_id", "doc_type", "customer_id", "domain", "day", "text", "evidence_sids"]
    kpis = spark.createDataFrame(KPI_DEFINITIONS, "kpi STRING, version STRING, definition STRING").select(
        F.concat(F.lit("kpi_"), F.col("kpi"), F.lit("_"), F.col("version")).alias("doc_id"),
        F.lit("kpi_explainer").alias("doc_type"),
        F.concat(F.col("kpi"), F.lit(" ("), F.col("version"), F.lit("): "), F.col("definition")).alias("text"),
    )
    events = dated_events(spark, base)
    parts = [
        doc_customer_daily(spark, base, events=events), doc_customer_30d(spark, base), doc_domain_daily(spark, base, events=events),
        doc_incident(spark, base), kpis,
    ]
    out = stack([p.select(*[c for c in common if c in p.columns]) for p in parts])
    return out.select(*common).withColumn("evidence_sids", F.coalesce("evidence_sids", no_sids()))


def evidence_audit(spark: SparkSession, base: str, threshold: float = 0.95) -> DataFrame:
    """Per document type: documents citing at least one sid, and the share whose sids all exist."""
    corpus = doc_corpus(spark, base).where(F.col("doc_type") != "kpi_explainer")
    known = stack([read_feed(spark, base, f).select("sid") for f in (*EVENT_FEEDS, "security_events")]).where(
        F.col("sid").isNotNull()).distinct().withColumn("_known", F.lit(1))
    cited = corpus.select("doc_id", "doc_type", F.explode_outer("evidence_sids").alias("sid"))
    checked = cited.join(known, "sid", "left").groupBy("doc_id", "doc_type").agg(
        F.count("sid").alias("_cites"), F.count(F.when(F.col("sid").isNotNull() & F.col("_known").isNull(), 1))
        .alias("_missing"))
    per = checked.groupBy("doc_type").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("_cites") > 0).alias("documents_with_evidence"),
        F.count_if((F.col("_cites") > 0) & (F.col("_missing") == 0)).alias("documents_with_valid_references"),
    )
    share = F.col("documents_with_valid_references") / F.col("documents")
    return per.select(
        "*", share.alias("valid_reference_share"),
        ((F.col("documents_with_evidence") == F.col("documents")) & (share >= threshold)).alias("passes"),
    )


def doc_quality_gate(spark: SparkSession, base: str) -> DataFrame:
    """Per customer-day document: share of source records passing every check, and the decision."""
    judged = []
    for name in ("silver_calls", "silver_sms", "silver_data_usage", "silver_payments", "silver_recharges",
                 "silver_roaming"):
        phone = "from_phone_number" if name in ("silver_calls", "silver_sms") else "phone_number"
        judged.append(silver.validated(spark, base, name).select(
            customer_id(F.col(phone)).alias("customer_id"), F.to_date(event_time()).alias("day"), "is_rejected"))
    judged.append(silver.split_support(spark, base).select(
        customer_id(F.col("phone_number")).alias("customer_id"), F.to_date(event_time()).alias("day"),
        "is_rejected"))
    rows = stack(judged).where(F.col("customer_id").isNotNull() & F.col("day").isNotNull())
    agg = rows.groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).alias("source_records"), F.count_if(~F.col("is_rejected")).alias("passing_records"))
    score = F.col("passing_records") / F.col("source_records")
    return agg.select(
        F.concat(F.lit("cust_daily_"), F.col("customer_id"), F.lit("_"), F.date_format("day", "yyyy-MM-dd"))
        .alias("doc_id"),
        "customer_id", "day", "source_records", "passing_records", score.alias("quality_score"),
        F.when(score >= 0.8, "index").when(score >= 0.5, "down_rank").otherwise("hold").alias("decision"),
    )


# --------------------------------------------------------------------------- reranking

def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"(?U)[^\w]+"), "")


def _top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, salt: int = 64) -> DataFrame:
    """Exact top-k rows per group in two steps (per salted slice, then per group)."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
    first = first.where(F.col("_r") <= k).drop("_r", "_salt")
    second = first.withColumn("_r", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return second.where(F.col("_r") <= k).withColumnRenamed("_r", "rank")


#: What a document's labels multiply its relevance by: toxic, good, poor, and the greatest of all.
TOXIC_BOOST, GOOD_BOOST, POOR_BOOST, MOST_BOOST = 0.5, 1.2, 0.8, 1.2


def _agreement(terms: Column) -> Column:
    """What the number of matched terms multiplies relevance by."""
    return 1 + 0.1 * terms


def term_weights(qterms: DataFrame, chunks: DataFrame, k1: float, b: float) -> DataFrame:
    """BM25 ``weight`` of every queried term in every chunk that has it."""
    postings = chunks.select("chunk_id", "doc_id", "token_count", F.explode(_terms(F.col("chunk_text"))).alias("term"))
    # Read twice below, and splitting the texts is most of the work.
    tf = reliable_checkpoint(postings.join(qterms.select("term").distinct(), "term", "left_semi").groupBy(
        "chunk_id", "doc_id", "token_count", "term").agg(F.count(F.lit(1)).alias("tf")))
    n, mean = chunks.agg(F.count(F.lit(1)), F.coalesce(F.avg("token_count"), F.lit(1.0))).first()
    held = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(1 + (F.lit(float(n)) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = k1 * (1 - b + b * F.col("token_count") / mean)
    return tf.join(held, "term").withColumn("weight", idf * F.col("tf") * (k1 + 1) / (F.col("tf") + norm))


def hopeful_chunks(qterms: DataFrame, weights: DataFrame, quality: DataFrame, budget: int) -> DataFrame:
    """The chunks that each query can still take.

    A chunk weighs at most the greatest weights of the terms it matches.  The
    chunks of each query's strongest terms are scored first.  Once those fill
    the budget, a chunk that matches only terms too weak to reach them is never
    looked up, and others go if the weak terms could not lift them that far.
    """
    strongest = weights.groupBy("term").agg(F.max("weight").alias("most"), F.first("df").alias("df"))
    order = Window.partitionBy("query_id").orderBy("most", "term")
    below, above = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(1, Window.unboundedFollowing)
    bound = F.sum("most").over(below) * _agreement(F.count(F.lit(1)).over(below)) * MOST_BOOST
    ranked = qterms.join(strongest, "term").select("query_id", "term", "most", bound.alias("bound"), F.coalesce(F.sum("df").over(above), F.lit(0)).alias("ahead"))
    first = ranked.where(F.col("ahead") < 20).join(weights, "term").select("query_id", "chunk_id").distinct()
    first = score_chunks(first, qterms, weights, quality)
    filled = within_budget(first, budget).where(F.col("tokens_so_far") > budget).groupBy("query_id").agg(F.max("score").alias("reach"))
    reach = F.coalesce("reach", F.lit(0.0)) * (1 - 1e-9)  # less what rounding may add
    weak, each = F.col("bound") < F.col("reach"), Window.partitionBy("query_id")
    terms = ranked.join(filled, "query_id", "left").withColumn("reach", reach).select(
        "query_id", "term", "reach", weak.alias("weak"), F.coalesce(F.sum(F.when(weak, F.col("most"))).over(each), F.lit(0.0)).alias("rest"),
        F.count(F.when(weak, 1)).over(each).alias("rest_terms"))
    found = terms.where(~F.col("weak")).join(weights, "term").groupBy("query_id", "chunk_id", "reach", "rest", "rest_terms").agg(
        F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("terms"))
    most = (F.col("weight") + F.col("rest")) * _agreement(F.col("terms") + F.col("rest_terms")) * MOST_BOOST
    return found.where(most >= F.col("reach")).select("query_id", "chunk_id")


def score_chunks(pairs: DataFrame, qterms: DataFrame, weights: DataFrame, quality: DataFrame) -> DataFrame:
    """Full scores of the given ``pairs`` of a query and a chunk."""
    scored = pairs.join(qterms, "query_id").join(weights, ["chunk_id", "term"]).groupBy("query_id", "chunk_id", "doc_id", "token_count").agg(
        F.sum("weight").alias("bm25"), F.count(F.lit(1)).alias("matched_terms"))
    boost = F.coalesce("quality_boost", F.lit(1.0))
    return scored.join(quality, "doc_id", "left").select(
        "query_id", "chunk_id", "doc_id", "token_count", "bm25", "matched_terms", boost.alias("quality_boost"),
        (F.col("bm25") * _agreement(F.col("matched_terms")) * boost).alias("score"))


def within_budget(scored: DataFrame, budget: int) -> DataFrame:
    """The best chunks per query with the tokens up to each; those beyond the ``budget``-th cannot fit, as each has a token."""
    top = _top_per_group(scored, ["query_id"], [F.desc("score"), F.asc("chunk_id")], budget)
    so_far = Window.partitionBy("query_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return top.withColumn("tokens_so_far", F.sum("token_count").over(so_far))


def rerank_context_frame(queries: DataFrame, chunks: DataFrame, labels: DataFrame, budget: int = 1500,
                         k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """BM25 relevance of chunks to each query, boosted by matched-term evidence and document quality.

    Per query, chunks are taken best first while their tokens fit in ``budget``
    (the best one always).  Every shared term counts, but only chunks that can
    still be taken are scored; see ``hopeful_chunks``.
    """
    qterms = queries.select(F.col("item_id").alias("query_id"), F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
    quality = labels.select("doc_id", F.when(F.col("toxic") == 1, TOXIC_BOOST).when(F.col("quality") == 1, GOOD_BOOST)
                            .when(F.col("quality") == 0, POOR_BOOST).otherwise(1.0).alias("quality_boost"))
    weights = reliable_checkpoint(term_weights(qterms, chunks, k1, b))
    scored = score_chunks(hopeful_chunks(qterms, weights, quality, budget), qterms, weights, quality)
    return within_budget(scored, budget).where((F.col("rank") == 1) | (F.col("tokens_so_far") <= budget)).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "chunk_id", "doc_id", "score", "bm25", "matched_terms",
        "quality_boost", "token_count", "tokens_so_far")


def rerank_context(spark: SparkSession, base: str, budget: int = 1500) -> DataFrame:
    """Rerank document chunks for each benchmark question and cut them at a token budget."""
    return rerank_context_frame(read_feed(spark, base, "benchmark"),
                                chunk_documents_frame(read_feed(spark, base, "documents")),
                                read_feed(spark, base, "labels"), budget)
