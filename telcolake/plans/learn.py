"""Learning jobs: classifiers, clustering, anomaly flags and a revenue forecast.

Training and scoring run as Spark ML pipelines (distributed fitting, JVM-side
feature transforms).  The clustering keeps only the k centres on the driver;
every assignment and every mean is a distributed pass over the rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.functions.core import event_time
from telcolake.plans import gold
from telcolake.session import reliable_checkpoint
from telcolake.sources.tables import read_feed

HOLDOUT_FROM = "2026-03-24 00:00:00"


def _held_out(df: DataFrame) -> Column:
    return F.col("landed_at") >= F.lit(HOLDOUT_FROM).cast("timestamp_ntz")


# --------------------------------------------------------------------------- botnet sessions

# Numeric session features: name and the column expression that feeds it.
SESSION_NUMERIC = {
    "data_used_mb": "data_used_mb",
    "session_duration_seconds": "session_duration_seconds",
    "seasonal_multiplier": "seasonal_multiplier",
    "billed_amount": "billing_info.amount",
    "signal_strength_dbm": "network_metrics.signal_strength_dbm",
    "latency_ms": "network_metrics.latency_ms",
    "packet_loss_percent": "network_metrics.packet_loss_percent",
    "mos_score": "network_metrics.mos_score",
    "jitter_ms": "network_metrics.jitter_ms",
    "throughput_mbps": "network_metrics.throughput_mbps",
    "handover_success": "network_metrics.handover_success",
}
SESSION_CATEGORIES = ["data_type", "network_type", "status", "behavior_profile"]


def session_features(sessions: DataFrame) -> DataFrame:
    t = event_time()
    feats = {k: F.coalesce(F.col(v).cast("double"), F.lit(-1.0)) for k, v in SESSION_NUMERIC.items()}
    feats["hour"] = F.coalesce(F.hour(t).cast("double"), F.lit(-1.0))
    feats["mb_per_second"] = F.coalesce(
        F.col("data_used_mb") / F.nullif(F.col("session_duration_seconds"), F.lit(0)), F.lit(-1.0))
    return sessions.select(
        "sid", "source_file", "landed_at",
        F.col("fraud_indicator").isNotNull().cast("int").alias("label"),
        *[v.alias(k) for k, v in feats.items()],
        *[F.coalesce(F.col(c), F.lit("NULL")).alias(c) for c in SESSION_CATEGORIES],
    )


def fraud_session_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Flag botnet data sessions: gradient-boosted trees trained on earlier arrivals, scoring later ones."""
    rows = session_features(read_feed(spark, base, "data_sessions"))
    train = rows.where(~_held_out(rows))
    test = rows.where(_held_out(rows))
    numeric = list(SESSION_NUMERIC) + ["hour", "mb_per_second"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in SESSION_CATEGORIES]
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_ix" for c in SESSION_CATEGORIES], outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=7, maxBins=64)
    model = Pipeline(stages=[*indexers, assembler, gbt]).fit(train)
    scored = model.transform(test)
    return scored.select("sid", "source_file", "landed_at", "label",
                         vector_to_array("probability")[1].alias("fraud_probability"))


# --------------------------------------------------------------------------- complaint text

def ticket_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Classify complaints into categories from their description (TF-IDF and multinomial logistic regression)."""
    sup = read_feed(spark, base, "support_events").where(
        (F.col("event_type") == "complaint_filed") & F.col("description").isNotNull()
        & F.col("complaint_category").isNotNull()
    )
    train = sup.where(~_held_out(sup))
    test = sup.where(_held_out(sup))
    stages = [
        StringIndexer(inputCol="complaint_category", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="description", outputCol="_tok", pattern=r"(?U)[^\w]+", toLowercase=True),
        HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=1 << 14),
        IDF(inputCol="_tf", outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=100, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(train)
    labels = model.stages[0].labels
    names = F.array(*[F.lit(x) for x in labels])
    scored = model.stages[1].transform(test)
    for st in model.stages[2:]:
        scored = st.transform(scored)
    return scored.select("sid", "source_file", "complaint_category",
                         F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_category"))


# --------------------------------------------------------------------------- segmentation

SEGMENT_FEATURES = ["total_revenue", "total_calls", "total_sms", "total_data_usage_mb", "total_tickets"]


def _nearest(features: list[str], centres: list[list[float]]) -> tuple[Column, Column]:
    dists = [
        F.sqrt(sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(features)))
        for c in centres
    ]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, dists[j]).otherwise(best_d)
    return best, best_d


def customer_segmentation_frame(profile: DataFrame, k: int = 4, max_rounds: int = 100) -> DataFrame:
    """Lloyd's k-means on standardised features, seeded by the top-k customers by revenue."""
    stats = profile.agg(*[F.avg(f).alias(f"m_{f}") for f in SEGMENT_FEATURES],
                        *[F.stddev_pop(f).alias(f"s_{f}") for f in SEGMENT_FEATURES]).first()
    z = [
        (F.when(F.lit(stats[f"s_{f}"] or 0.0) > 0, (F.col(f) - stats[f"m_{f}"]) / F.lit(stats[f"s_{f}"] or 1.0))
         .otherwise(F.lit(0.0))).alias(f"z_{f}")
        for f in SEGMENT_FEATURES
    ]
    zf = [f"z_{f}" for f in SEGMENT_FEATURES]
    points = reliable_checkpoint(profile.select("phone_number", F.col("total_revenue").alias("_rev"), *z))
    seeds = points.orderBy(F.desc("_rev"), F.asc("phone_number")).limit(k).collect()
    centres = [[float(r[f]) for f in zf] for r in seeds]
    assigned = None
    for _ in range(max_rounds):
        seg, _d = _nearest(zf, centres)
        current = points.withColumn("segment", seg)
        if assigned is not None:
            changed = current.select("phone_number", F.col("segment").alias("_new")).join(
                assigned.select("phone_number", F.col("segment").alias("_old")), "phone_number"
            ).where(F.col("_new") != F.col("_old")).limit(1).count()
            if changed == 0:
                break
        assigned = reliable_checkpoint(current.select("phone_number", "segment", *zf))
        means = assigned.groupBy("segment").agg(*[F.avg(f).alias(f) for f in zf]).collect()
        for row in means:
            centres[row["segment"]] = [float(row[f]) for f in zf]
    seg, dist = _nearest(zf, centres)
    return points.select("phone_number", seg.cast("int").alias("segment"), dist.alias("distance"))


def customer_segmentation(spark: SparkSession, base: str) -> DataFrame:
    """Four behavioural customer segments by k-means over standardised usage and revenue."""
    return customer_segmentation_frame(gold.customer_360(spark, base))


# --------------------------------------------------------------------------- anomalies

def network_anomaly_detection(spark: SparkSession, base: str) -> DataFrame:
    """Cell-days whose mean CPU lies more than three standard deviations above the cell's norm."""
    perf = gold.network_performance(spark, base).where(F.col("avg_cpu_utilization_pct").isNotNull())
    norms = perf.groupBy("cell_site_id").agg(F.avg("avg_cpu_utilization_pct").alias("cell_mean"),
                                             F.stddev_pop("avg_cpu_utilization_pct").alias("cell_stddev"))
    j = perf.join(norms, perf["cell_site_id"].eqNullSafe(norms["cell_site_id"])).drop(norms["cell_site_id"])
    out = j.where((F.col("cell_stddev") > 0)
                  & (F.col("avg_cpu_utilization_pct") > F.col("cell_mean") + 3 * F.col("cell_stddev")))
    return out.select("cell_site_id", "performance_date", "network_type", "avg_cpu_utilization_pct", "cell_mean",
                      "cell_stddev",
                      ((F.col("avg_cpu_utilization_pct") - F.col("cell_mean")) / F.col("cell_stddev")).alias("z"))


# --------------------------------------------------------------------------- churn and forecast

def churn_prediction(spark: SparkSession, base: str, cutoff: str = "2026-03-21") -> DataFrame:
    """Probability that a registered customer goes quiet after ``cutoff``.

    Features describe the profile, calls and payments before the cutoff; the
    label is "no call and no payment after the cutoff".  Customers are halved by
    a hash of their number, and a logistic regression of each half scores the
    other, so nobody is scored by a model that knows how they went on.
    """
    cut = F.lit(cutoff).cast("timestamp")
    reg = read_feed(spark, base, "crm_events").where(F.col("event_type") == "customer_registration")
    prof = gold.latest_registrations(reg.where((event_time() < cut) & F.col("phone_number").isNotNull()))
    calls = read_feed(spark, base, "call_records").select(F.col("from.phone_number").alias("phone_number"),
                                                          event_time().alias("t"), F.lit(1).alias("_c"))
    pays = read_feed(spark, base, "payment_events").select("phone_number", event_time().alias("t"),
                                                           F.col("payment_amount").alias("_p"))
    acts = calls.unionByName(pays, allowMissingColumns=True).where(F.col("t").isNotNull())
    feats = acts.groupBy("phone_number").agg(
        F.count_if((F.col("t") < cut) & F.col("_c").isNotNull()).alias("calls_before"),
        F.coalesce(F.sum(F.when(F.col("t") < cut, F.col("_p"))), F.lit(0.0)).alias("paid_before"),
        F.max(F.when(F.col("t") < cut, F.col("t"))).alias("_last"),
        F.count_if(F.col("t") >= cut).alias("_after"),
    )
    data = reliable_checkpoint(prof.join(feats, "phone_number", "left").select(
        "phone_number", "plan_type", F.pmod(F.crc32(F.col("phone_number").cast("binary")), F.lit(2)).alias("half"),
        F.coalesce("calls_before", F.lit(0)).cast("double").alias("calls_before"),
        F.coalesce("paid_before", F.lit(0.0)).alias("paid_before"),
        F.coalesce(F.datediff(F.to_date(cut), F.to_date("_last")), F.lit(60)).cast("double").alias("days_idle"),
        (F.coalesce("_after", F.lit(0)) == 0).cast("double").alias("label"),
    ))
    stages = [
        StringIndexer(inputCol="plan_type", outputCol="plan_ix", handleInvalid="keep"),
        VectorAssembler(inputCols=["calls_before", "paid_before", "days_idle", "plan_ix"], outputCol="features"),
        LogisticRegression(maxIter=50),
    ]
    scored = [Pipeline(stages=stages).fit(data.where(F.col("half") != half)).transform(data.where(F.col("half") == half)) for half in (0, 1)]
    return scored[0].unionByName(scored[1]).select(
        "phone_number", F.col("label").cast("int").alias("churned"),
        vector_to_array("probability")[1].alias("churn_probability"),
    )


def revenue_forecasting(spark: SparkSession, base: str, horizon: int = 7) -> DataFrame:
    """Forecast daily revenue for the next ``horizon`` days from trend and weekday effects.

    Days before the first arrival hold only back-dated rows and are left out of the fit.
    """
    begin = read_feed(spark, base, "payment_events").agg(F.to_date(F.min("landed_at")).alias("begin"))
    dr = gold.daily_revenue(spark, base).join(F.broadcast(begin), F.col("date") >= F.col("begin")).drop("begin")
    origin = F.lit("2026-01-01").cast("date")

    def design(df: DataFrame) -> DataFrame:
        out = df.withColumn("t", F.datediff("date", origin).cast("double"))
        for d in range(2, 8):
            out = out.withColumn(f"dow{d}", (F.dayofweek("date") == d).cast("double"))
        return out

    cols = ["t"] + [f"dow{d}" for d in range(2, 8)]
    train = VectorAssembler(inputCols=cols, outputCol="features").transform(design(dr))
    model = LinearRegression(labelCol="total_revenue", regParam=0.1).fit(train)
    last = dr.agg(F.max("date").alias("d"))
    future = last.select(F.explode(F.sequence(F.date_add("d", 1), F.date_add("d", horizon))).alias("date"))
    fut = VectorAssembler(inputCols=cols, outputCol="features").transform(design(future))
    return model.transform(fut).select("date", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_revenue"))
