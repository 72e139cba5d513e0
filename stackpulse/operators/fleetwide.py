"""Fleet-wide reports: availability, status cube, worst hosts, cluster summary,
silent hosts, check cadence and active hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackpulse.functions import checks as C
from stackpulse.plans.fleet import FLEET_SQL, Fleet
from stackpulse.plans.ordered import exact_median, ordered_scan, by_day


def service_availability_daily(fleet: Fleet) -> DataFrame:
    """Per cluster, service and day: runs, runs with the tool installed, runs that
    found the service accessible, and their ratio."""
    facts = fleet.service_facts.where(F.col("cluster_id").isNotNull())
    return (
        facts.groupBy("cluster_id", "service", F.to_date("run_ts").alias("day"))
        .agg(
            F.count("*").alias("runs"),
            F.count(F.when(F.col("status") != C.NOT_FOUND, 1)).alias("installed_runs"),
            F.count(F.when(F.col("status") == C.ACCESSIBLE, 1)).alias("accessible_runs"),
        )
        .withColumn(
            "availability",
            F.when(
                F.col("installed_runs") > 0, F.col("accessible_runs") / F.col("installed_runs")
            ),
        )
    )


def fleet_status_cube(fleet: Fleet) -> DataFrame:
    """Run counts by (cluster, role, service, status), with cluster-level (role
    rolled up) and fleet-level (cluster and role rolled up) subtotals, in one
    grouping-sets aggregate."""
    roles = fleet.hosts.select("host_id", "role")
    facts = fleet.service_facts.join(roles, "host_id", "left")
    cube = facts.groupingSets(
        [
            ["cluster_id", "role", "service", "status"],
            ["cluster_id", "service", "status"],
            ["service", "status"],
        ],
        "cluster_id",
        "role",
        "service",
        "status",
    ).agg(
        F.count("*").alias("runs"),
        (F.grouping("cluster_id") + F.grouping("role")).cast("int").alias("level"),
    )
    return cube.select("level", "cluster_id", "role", "service", "status", "runs")


TOP_HOSTS = 10
# Hash spread of hosts for the first round of the two-stage top-k.
_TOPK_SPREAD = 64


def top_failing_hosts(fleet: Fleet, k: int = TOP_HOSTS) -> DataFrame:
    """Per cluster, the ``k`` hosts with the most failed verdicts (ties: smaller
    host_id first), with their run counts.

    Two-stage top-k: the best ``k`` of each hash slice of a cluster's hosts, then
    the best ``k`` of those candidates, so no task ranks all hosts of a large
    cluster.
    """
    per_host = (
        fleet.located_runs.groupBy("host_id")
        .agg(
            F.max("cluster_id").alias("cluster_id"),
            F.sum("failed_items").cast("bigint").alias("failed"),
            F.count("*").alias("runs"),
        )
        .where(F.col("cluster_id").isNotNull())
    )
    order = [F.col("failed").desc(), F.col("host_id").asc()]
    slice_ = F.pmod(F.xxhash64("host_id"), F.lit(_TOPK_SPREAD))
    w1 = Window.partitionBy("cluster_id", "_slice").orderBy(*order)
    candidates = (
        per_host.withColumn("_slice", slice_)
        .withColumn("_r", F.row_number().over(w1))
        .where(F.col("_r") <= k)
    )
    w2 = Window.partitionBy("cluster_id").orderBy(*order)
    return (
        candidates.withColumn("host_rank", F.row_number().over(w2).cast("int"))
        .where(F.col("host_rank") <= k)
        .select("cluster_id", "host_rank", "host_id", "failed", "runs")
    )


def cluster_health_summary(fleet: Fleet) -> DataFrame:
    """Per cluster: hosts, healthy hosts (no failed verdict in the latest run),
    hosts with HDFS or Kafka accessible, and hosts carrying a start-script hint."""
    latest = fleet.latest_runs.where(F.col("cluster_id").isNotNull())
    names = fleet.clusters.select("cluster_id", "cluster_name")
    return (
        latest.groupBy("cluster_id")
        .agg(
            F.count("*").alias("hosts"),
            F.count(F.when(F.col("failed_items") == 0, 1)).alias("healthy_hosts"),
            F.count(F.when(F.col("hdfs_status") == C.ACCESSIBLE, 1)).alias("hdfs_accessible"),
            F.count(F.when(F.col("kafka_status") == C.ACCESSIBLE, 1)).alias("kafka_accessible"),
            F.count(F.when(F.col("hint_items") > 0, 1)).alias("hint_hosts"),
        )
        .join(names, "cluster_id", "left")
        .select(
            "cluster_id",
            "cluster_name",
            "hosts",
            "healthy_hosts",
            "hdfs_accessible",
            "kafka_accessible",
            "hint_hosts",
        )
    )


STALE_HOURS = 6


def stale_hosts(fleet: Fleet, hours: int = STALE_HOURS) -> DataFrame:
    """In-service hosts silent for ``hours`` before the newest check in the data,
    or never heard from."""
    newest = fleet.runs.agg(F.max("run_ts").alias("_newest"))
    ref_col = F.col("_newest")
    last = fleet.located_runs.groupBy("host_id").agg(F.max("run_ts").alias("last_run_ts"))
    hosts = fleet.hosts.where(F.col("retired_ts").isNull()).select("host_id", "cluster_id")
    silent = F.timestamp_diff("MICROSECOND", F.col("last_run_ts"), ref_col) / F.lit(3_600_000_000.0)
    return (
        hosts.join(last, "host_id", "left")
        .crossJoin(F.broadcast(newest))
        .where(
            F.col("last_run_ts").isNull()
            | (F.col("last_run_ts") < ref_col - F.expr(f"INTERVAL {int(hours)} HOURS"))
        )
        .select("host_id", "cluster_id", "last_run_ts", silent.alias("hours_silent"))
    )


def check_cadence(fleet: Fleet) -> DataFrame:
    """Per host: runs, first and last run time, exact median and max gap in
    minutes between consecutive runs."""
    runs = fleet.located_runs.select("host_id", "run_id", "run_ts")
    seq = ordered_scan(runs, ["host_id"], ["run_ts", "run_id"], by_day(), lags=["run_ts"])
    gaps = seq.where(F.col("prev_run_ts").isNotNull()).select(
        "host_id",
        (
            F.timestamp_diff("MICROSECOND", F.col("prev_run_ts"), F.col("run_ts"))
            / F.lit(60_000_000.0)
        ).alias("gap"),
    )
    summary = runs.groupBy("host_id").agg(
        F.count("*").alias("runs"),
        F.min("run_ts").alias("first_run_ts"),
        F.max("run_ts").alias("last_run_ts"),
    )
    max_gap = gaps.groupBy("host_id").agg(F.max("gap").alias("max_gap_minutes"))
    # Buckets of one second keep equal-looking gaps of a busy host spread out.
    median = exact_median(gaps, ["host_id"], "gap", F.floor(F.col("gap") * 60))
    return (
        summary.join(median, "host_id", "left")
        .join(max_gap, "host_id", "left")
        .select(
            "host_id",
            "runs",
            "first_run_ts",
            "last_run_ts",
            F.col("median").alias("median_gap_minutes"),
            "max_gap_minutes",
        )
    )


# Relative standard deviation asked of the distinct-count sketches.
SKETCH_RSD = 0.01


def approx_active_hosts_daily(fleet: Fleet) -> DataFrame:
    """Per cluster and day, a HyperLogLog++ estimate of distinct reporting hosts."""
    return fleet.located_runs.groupBy("cluster_id", F.to_date("run_ts").alias("day")).agg(
        F.approx_count_distinct("host_id", SKETCH_RSD).cast("double").alias("hosts_estimate")
    )


# Reference SQL (DuckDB) for the operators above, built on the fleet model's CTEs.
SERVICE_AVAILABILITY_DAILY_SQL = FLEET_SQL + """
SELECT cluster_id, service, CAST(run_ts AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE status <> 'not_found') AS installed_runs,
       count(*) FILTER (WHERE status = 'accessible') AS accessible_runs,
       CASE WHEN count(*) FILTER (WHERE status <> 'not_found') > 0 THEN
         count(*) FILTER (WHERE status = 'accessible') / count(*) FILTER (WHERE status <> 'not_found') END
         AS availability
FROM facts WHERE cluster_id IS NOT NULL GROUP BY 1, 2, 3
"""

FLEET_STATUS_CUBE_SQL = FLEET_SQL + """
SELECT 0 AS level, f.cluster_id, h.role, f.service, f.status, count(*) AS runs
FROM facts f LEFT JOIN hosts h ON f.host_id = h.host_id GROUP BY 2, 3, 4, 5
UNION ALL
SELECT 1, cluster_id, NULL, service, status, count(*) FROM facts GROUP BY 2, 4, 5
UNION ALL
SELECT 2, NULL, NULL, service, status, count(*) FROM facts GROUP BY 4, 5
"""

TOP_FAILING_HOSTS_SQL = FLEET_SQL + """,
per_host AS (
  SELECT r.host_id, max(r.cluster_id) AS cluster_id,
         (SELECT count(*) FROM report p WHERE p.host_id = r.host_id AND NOT p.ok) AS failed,
         count(*) AS runs
  FROM runs r WHERE r.host_id IS NOT NULL GROUP BY r.host_id
)
SELECT cluster_id, host_rank::INTEGER AS host_rank, host_id, failed, runs FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY failed DESC, host_id) AS host_rank
  FROM per_host WHERE cluster_id IS NOT NULL
) WHERE host_rank <= 10
"""

STALE_HOSTS_SQL = FLEET_SQL + """,
ref AS (SELECT max(run_ts) AS ref FROM runs),
last AS (SELECT host_id, max(run_ts) AS last_run_ts FROM runs WHERE host_id IS NOT NULL GROUP BY 1)
SELECT h.host_id, h.cluster_id, l.last_run_ts,
       (epoch_us(ref.ref) - epoch_us(l.last_run_ts)) / 3600000000.0 AS hours_silent
FROM hosts h LEFT JOIN last l ON h.host_id = l.host_id, ref
WHERE h.retired_ts IS NULL AND (l.last_run_ts IS NULL OR l.last_run_ts < ref.ref - INTERVAL 6 HOUR)
"""

CHECK_CADENCE_SQL = FLEET_SQL + """,
g AS (
  SELECT host_id, run_ts,
         (epoch_us(run_ts) - epoch_us(lag(run_ts) OVER (PARTITION BY host_id ORDER BY run_ts, run_id)))
           / 60000000.0 AS gap
  FROM runs WHERE host_id IS NOT NULL
)
SELECT host_id, count(*) AS runs, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts,
       median(gap) AS median_gap_minutes, max(gap) AS max_gap_minutes
FROM g GROUP BY 1
"""

CLUSTER_HEALTH_SUMMARY_SQL = FLEET_SQL + """,
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY run_ts DESC, run_id DESC) AS rn
                 FROM runs WHERE host_id IS NOT NULL) WHERE rn = 1
),
lc AS (
  SELECT l.*, (SELECT count(*) FROM report p WHERE p.run_id = l.run_id AND NOT p.ok) AS failed_items,
         (SELECT count(*) FROM report p WHERE p.run_id = l.run_id AND p.hint IS NOT NULL) AS hint_items
  FROM latest l
)
SELECT l.cluster_id, c.cluster_name, count(*) AS hosts,
       count(*) FILTER (WHERE failed_items = 0) AS healthy_hosts,
       count(*) FILTER (WHERE hdfs_status = 'accessible') AS hdfs_accessible,
       count(*) FILTER (WHERE kafka_status = 'accessible') AS kafka_accessible,
       count(*) FILTER (WHERE hint_items > 0) AS hint_hosts
FROM lc l LEFT JOIN clusters c ON l.cluster_id = c.cluster_id
WHERE l.cluster_id IS NOT NULL GROUP BY 1, 2
"""

# Exact distinct counts that the sketch-based operators estimate.
APPROX_ACTIVE_HOSTS_DAILY_SQL = FLEET_SQL + """
SELECT cluster_id, CAST(run_ts AS DATE) AS day, count(DISTINCT host_id)::DOUBLE AS hosts_estimate
FROM runs WHERE host_id IS NOT NULL GROUP BY 1, 2
"""
