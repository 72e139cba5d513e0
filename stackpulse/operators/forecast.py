"""Outage forecast: how likely a host's HDFS or Kafka is not accessible at its next check.

Each (host, service) run becomes one training example whose label is whether
the *next* run of the same host and service found the service not accessible.
Features describe the run and what was known at its time: its status, the
previous status, the host's share of down runs so far, the gap since the
previous check, the host's role, and how much of its cluster was down in the
hour before (cluster-wide incidents are common). A logistic regression is fitted
with Spark ML, which trains by distributed passes over the examples; the latest
run of every host and service is then scored.

All features come from one ordered scan per (host, service) that stays parallel
for a very busy host (see :mod:`stackpulse.plans.ordered`), one aggregate per
(cluster, service, hour) and joins. The example table is checkpointed before
fitting: the optimizer makes many passes over it, and the checkpoint both keeps
those passes from recomputing the scan and survives the loss of an executor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackpulse.functions.times import ts_lit
from stackpulse.functions import checks as C
from stackpulse.plans.fleet import Fleet
from stackpulse.plans.ordered import by_day, ordered_scan

ROLES = ("master", "worker", "broker", "edge", "single")
DOWN_STATUSES = ("not_found", "not_running", "not_accessible")

FEATURES = (
    "down_now",
    *[f"is_{s}" for s in DOWN_STATUSES],
    "prev_down",
    "down_share",
    "log_runs_so_far",
    "log_gap_hours",
    "is_kafka",
    *[f"role_{r}" for r in ROLES],
    "cluster_down_share_prev_hour",
)

FORECAST_COLUMNS = (
    "host_id",
    "cluster_id",
    "service",
    "last_run_id",
    "last_run_ts",
    "status",
    "p_not_accessible",
)


def _flag(cond) -> F.Column:
    return F.when(cond, 1.0).otherwise(0.0)


def forecast_examples(fleet: Fleet) -> DataFrame:
    """One row per located (host, service) run with features and, where a next
    run exists, the label ``next_down`` (1.0 when the next run is not accessible)."""
    facts = (
        fleet.service_facts.where(F.col("host_id").isNotNull())
        .select("host_id", "cluster_id", "service", "run_id", "run_ts", "status")
        .withColumn("_one", F.lit(1))
        .withColumn("_down", F.when(F.col("status") != C.ACCESSIBLE, 1).otherwise(0))
    )
    seq = ordered_scan(
        facts,
        ["host_id", "service"],
        ["run_ts", "run_id"],
        by_day(),
        lags=["status", "run_ts"],
        leads=["status"],
        running_sums={"runs_so_far": "_one", "down_so_far": "_down"},
    )

    # Share of the cluster's runs of a service that were down, per hour; each
    # run looks at the hour before its own, so no example sees its future.
    hour = F.date_trunc("hour", F.col("run_ts"))
    hourly = (
        facts.where(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id", "service", hour.alias("_hour"))
        .agg((F.sum("_down") / F.count("*")).alias("cluster_down_share_prev_hour"))
        .withColumn("_hour", F.col("_hour") + F.expr("INTERVAL 1 HOUR"))
    )
    roles = fleet.hosts.select("host_id", "role")

    down = F.col("status") != C.ACCESSIBLE
    gap = (F.unix_micros(F.col("run_ts").cast("timestamp")) - F.unix_micros(F.col("prev_run_ts").cast("timestamp"))) / 3.6e9
    feats = (
        seq.withColumn("_hour", hour)
        .join(hourly, ["cluster_id", "service", "_hour"], "left")
        .join(roles, "host_id", "left")
        .select(
            "host_id",
            "cluster_id",
            "service",
            "run_id",
            "run_ts",
            "status",
            _flag(down).alias("down_now"),
            *[_flag(F.col("status") == s).alias(f"is_{s}") for s in DOWN_STATUSES],
            _flag(F.coalesce(F.col("prev_status") != C.ACCESSIBLE, down)).alias("prev_down"),
            (F.col("down_so_far") / F.col("runs_so_far")).alias("down_share"),
            F.log1p(F.col("runs_so_far").cast("double")).alias("log_runs_so_far"),
            F.log1p(F.greatest(F.coalesce(gap, F.lit(0.0)), F.lit(0.0))).alias("log_gap_hours"),
            _flag(F.col("service") == "kafka").alias("is_kafka"),
            *[_flag(F.col("role") == r).alias(f"role_{r}") for r in ROLES],
            F.coalesce(F.col("cluster_down_share_prev_hour"), F.lit(0.0)).alias(
                "cluster_down_share_prev_hour"
            ),
            F.when(F.col("next_status").isNotNull(), _flag(F.col("next_status") != C.ACCESSIBLE)).alias(
                "next_down"
            ),
        )
    )
    return feats


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(
                featuresCol="features", labelCol="next_down", maxIter=100, regParam=0.001
            ),
        ]
    )


def _probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn(
        "p_not_accessible", vector_to_array(F.col("probability")).getItem(1)
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def outage_forecast(fleet: Fleet) -> DataFrame:
    """Per host and service, the latest run and the learned probability that the
    next check finds the service not accessible."""
    examples = _checkpointed(forecast_examples(fleet))
    model = _pipeline().fit(examples.where(F.col("next_down").isNotNull()))
    latest = examples.where(F.col("next_down").isNull())
    return _probability(model, latest).select(
        "host_id",
        "cluster_id",
        "service",
        F.col("run_id").alias("last_run_id"),
        F.col("run_ts").alias("last_run_ts"),
        "status",
        "p_not_accessible",
    )


@dataclass
class ForecastQuality:
    """Held-out quality of the forecast on the latest part of the history."""

    train_examples: int
    test_examples: int
    auc: float
    persistence_auc: float
    log_loss: float
    prior_log_loss: float


def evaluate_forecast(fleet: Fleet, holdout: float = 0.2) -> ForecastQuality:
    """Fit on the earlier ``1 - holdout`` of the period, score the rest.

    ``persistence_auc`` ranks by the current status alone (a down service stays
    down); ``prior_log_loss`` is the log loss of always predicting the training
    rate. A useful model beats both.
    """
    examples = _checkpointed(forecast_examples(fleet).where(F.col("next_down").isNotNull()))
    lo, hi = examples.agg(F.min("run_ts"), F.max("run_ts")).first()
    cutoff = lo + (hi - lo) * (1 - holdout)
    train = examples.where(F.col("run_ts") < ts_lit(cutoff))
    test = examples.where(F.col("run_ts") >= ts_lit(cutoff))
    model = _pipeline().fit(train)
    scored = _probability(model, test)
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="next_down", metricName="areaUnderROC"
    ).evaluate(scored)
    persistence = BinaryClassificationEvaluator(
        rawPredictionCol="down_now", labelCol="next_down", metricName="areaUnderROC"
    ).evaluate(test)
    rate, n_train = train.agg(F.avg("next_down"), F.count("*")).first()
    eps = 1e-12
    p = F.least(F.greatest(F.col("p_not_accessible"), F.lit(eps)), F.lit(1 - eps))
    q = min(max(rate, eps), 1 - eps)
    y = F.col("next_down")
    losses = scored.agg(
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("ll"),
        F.avg(-(y * F.log(F.lit(q)) + (1 - y) * F.log(F.lit(1 - q)))).alias("prior"),
        F.count("*").alias("n"),
    ).first()
    return ForecastQuality(
        train_examples=n_train,
        test_examples=losses["n"],
        auc=auc,
        persistence_auc=persistence,
        log_loss=losses["ll"],
        prior_log_loss=losses["prior"],
    )
