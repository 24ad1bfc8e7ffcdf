"""Models that plan enrichment: expected call latency and failure probability.

Both learn from the call log joined to what was known before each call
started: the request (method, payload size, URL shape, priority, budget),
its endpoint, the run's settings (mode, workers, tasks, batch size), the
attempt number and the start time (hour, weekday). Outcome columns
(finished_at, status, error, response, logged_at) are never features.

Calls of requests with ``request_id mod 10 = 0`` are held out: the models
train on the rest and predict the held-out calls, so the output can be
scored against what actually happened. Training is Spark ML on the
executors; feature assembly stays in built-in expressions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflight.functions.calls import is_success, millis_between
from inflight.plans.common import distinct_calls, distinct_requests, endpoints_table
from inflight.session import ensure_workspace
from inflight.sources.tables import read_table

# Estimates when there is no call to learn from.
UNKNOWN_LATENCY_MS = 1000.0
UNKNOWN_FAILURE = 0.5

_NUMERIC = [
    "attempt",
    "hour",
    "weekday",
    "is_post",
    "payload_len",
    "url_len",
    "has_ctx",
    "priority_f",
    "budget_f",
    "max_workers_f",
    "n_partitions_f",
    "batch_rows_f",
    "ep_timeout",
    "ep_max_in_flight",
    "ep_rate",
]


def call_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct call with its pre-call features and outcome columns.

    Checkpointed, so that training and scoring read the joined table instead
    of joining the call log, requests, runs and endpoints again.
    """
    ensure_workspace(spark)
    calls = distinct_calls(
        spark, base_dir, "request_id", "run_id", "endpoint_id", "url", "attempt",
        "started_at", "finished_at", "status",
    )
    requests = distinct_requests(spark, base_dir, "method", "payload", "priority", "budget_s").select(
        "request_id",
        (F.upper(F.trim("method")) == "POST").cast("double").alias("is_post"),
        F.log1p(F.coalesce(F.length("payload"), F.lit(0))).alias("payload_len"),
        F.coalesce(F.col("priority").cast("double"), F.lit(-1.0)).alias("priority_f"),
        F.coalesce(F.col("budget_s"), F.lit(-1.0)).alias("budget_f"),
    )
    runs = read_table(spark, base_dir, "runs").select(
        "run_id",
        F.coalesce("mode", F.lit("unknown")).alias("mode"),
        F.coalesce(F.col("max_workers").cast("double"), F.lit(1.0)).alias("max_workers_f"),
        F.col("n_partitions").cast("double").alias("n_partitions_f"),
        F.col("batch_rows").cast("double").alias("batch_rows_f"),
    )
    endpoints = endpoints_table(spark, base_dir, "endpoint_id", "timeout_ms", "max_in_flight", "rate_limit_per_s")
    return (
        calls.join(requests, "request_id", "left")
        .join(runs, "run_id", "left")
        .join(endpoints, "endpoint_id", "left")
        .select(
            "call_id",
            "request_id",
            F.coalesce(F.col("endpoint_id").cast("string"), F.lit("none")).alias("endpoint"),
            F.coalesce("mode", F.lit("unknown")).alias("mode"),
            F.col("attempt").cast("double").alias("attempt"),
            F.hour(F.to_utc_timestamp("started_at", F.current_timezone())).cast("double").alias("hour"),
            F.dayofweek(F.to_utc_timestamp("started_at", F.current_timezone())).cast("double").alias("weekday"),
            F.coalesce("is_post", F.lit(0.0)).alias("is_post"),
            F.coalesce("payload_len", F.lit(0.0)).alias("payload_len"),
            F.length("url").cast("double").alias("url_len"),
            F.col("url").contains("ctx=").cast("double").alias("has_ctx"),
            F.coalesce("priority_f", F.lit(-1.0)).alias("priority_f"),
            F.coalesce("budget_f", F.lit(-1.0)).alias("budget_f"),
            F.coalesce("max_workers_f", F.lit(1.0)).alias("max_workers_f"),
            F.coalesce("n_partitions_f", F.lit(0.0)).alias("n_partitions_f"),
            F.coalesce("batch_rows_f", F.lit(0.0)).alias("batch_rows_f"),
            F.coalesce(F.col("timeout_ms").cast("double"), F.lit(0.0)).alias("ep_timeout"),
            F.coalesce(F.col("max_in_flight").cast("double"), F.lit(0.0)).alias("ep_max_in_flight"),
            F.coalesce(F.col("rate_limit_per_s").cast("double"), F.lit(0.0)).alias("ep_rate"),
            "started_at",
            "finished_at",
            "status",
        )
        .withColumn("is_test", F.pmod(F.col("request_id"), F.lit(10)) == 0)
        .checkpoint()
    )


def _indexers() -> list:
    return [
        StringIndexer(inputCol="endpoint", outputCol="endpoint_ix", handleInvalid="keep"),
        StringIndexer(inputCol="mode", outputCol="mode_ix", handleInvalid="keep"),
    ]


def latency_model(spark: SparkSession, base_dir: str, max_iter: int = 40) -> DataFrame:
    """Predicted latency (ms) of every held-out successful call.

    Gradient-boosted trees fit ``ln(latency_ms)`` with absolute loss, which
    targets the conditional median, the right estimate for an error measured
    as ``|ln predicted - ln actual|``.
    """
    data = (
        call_features(spark, base_dir)
        .filter(is_success())
        .withColumn("label", F.log(F.greatest(millis_between("started_at", "finished_at"), F.lit(1.0))))
    )
    assembler = VectorAssembler(
        inputCols=["endpoint_ix", "mode_ix"] + _NUMERIC, outputCol="features", handleInvalid="keep"
    )
    gbt = GBTRegressor(
        labelCol="label", featuresCol="features", lossType="absolute",
        maxIter=max_iter, maxDepth=5, stepSize=0.2, maxBins=64, seed=7,
    )
    known = data.filter(~F.col("is_test"))
    if known.isEmpty():
        return data.select("call_id", F.lit(UNKNOWN_LATENCY_MS).alias("predicted_ms"))
    model = Pipeline(stages=_indexers() + [assembler, gbt]).fit(known)
    return model.transform(data.filter(F.col("is_test"))).select(
        "call_id", F.exp("prediction").alias("predicted_ms")
    )


def failure_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each held-out finished call fails (no status, or not 2xx).

    Logistic regression on one-hot endpoint, mode and hour plus numeric
    features: its probabilities are calibrated for the log loss.
    """
    data = (
        call_features(spark, base_dir)
        .filter(F.col("finished_at").isNotNull())
        .withColumn("label", (~is_success()).cast("double"))
        .withColumn("hour_s", F.col("hour").cast("string"))
        .withColumn("attempt_s", F.col("attempt").cast("string"))
    )
    stages = _indexers() + [
        StringIndexer(inputCol="hour_s", outputCol="hour_ix", handleInvalid="keep"),
        StringIndexer(inputCol="attempt_s", outputCol="attempt_ix", handleInvalid="keep"),
        OneHotEncoder(
            inputCols=["endpoint_ix", "mode_ix", "hour_ix", "attempt_ix"],
            outputCols=["endpoint_oh", "mode_oh", "hour_oh", "attempt_oh"],
            handleInvalid="keep",
        ),
        VectorAssembler(
            inputCols=["endpoint_oh", "mode_oh", "hour_oh", "attempt_oh", "is_post", "payload_len", "has_ctx"],
            outputCol="features",
            handleInvalid="keep",
        ),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=0.001, maxIter=100),
    ]
    known = data.filter(~F.col("is_test"))
    if known.isEmpty():
        return data.select("call_id", F.lit(UNKNOWN_FAILURE).alias("p_fail"))
    model = Pipeline(stages=stages).fit(known)
    return model.transform(data.filter(F.col("is_test"))).select(
        "call_id", vector_to_array("probability")[1].alias("p_fail")
    )
