"""Delivery and probe-quality reports: completeness, lateness, repeats, error
messages, quarantine and probe durations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackpulse.functions import checks as C
from stackpulse.functions.text import error_template, output_lines, process_name, strip_space
from stackpulse.plans.fleet import FLEET_SQL, Fleet


def run_completeness(fleet: Fleet) -> DataFrame:
    """Per run: whether its header arrived and whether every announced probe did
    (distinct normalized probe names, known or not, against probe_count)."""
    received = (
        fleet.named_probes.select("run_id", "probe")
        .distinct()
        .groupBy("run_id")
        .agg(F.count("*").cast("int").alias("received"))
    )
    return (
        fleet.runs.select("run_id", "host_id", "probe_count", "has_header")
        .join(received, "run_id", "left")
        .select(
            "run_id",
            "host_id",
            "probe_count",
            F.coalesce(F.col("received"), F.lit(0)).alias("received"),
            "has_header",
            F.coalesce(
                F.col("has_header") & (F.coalesce(F.col("received"), F.lit(0)) == F.col("probe_count")), F.lit(False)
            ).alias("complete"),
        )
    )


def delivery_lateness(fleet: Fleet) -> DataFrame:
    """Runs per agent version and lateness bucket (received_ts - run_ts)."""
    late = F.timestamp_diff("MICROSECOND", F.col("run_ts"), F.col("received_ts"))
    minute, hour, day = 60_000_000, 3_600_000_000, 86_400_000_000
    bucket = (
        F.when(late < 0, "negative")
        .when(late < minute, "under_1m")
        .when(late < hour, "under_1h")
        .when(late < day, "under_1d")
        .otherwise("over_1d")
    )
    return fleet.headers.groupBy("agent_version", bucket.alias("bucket")).agg(
        F.count("*").alias("runs")
    )


def duplicate_deliveries(fleet: Fleet) -> DataFrame:
    """Per receive day: raw and distinct header and probe rows, and the share of
    rows that repeated an earlier delivery."""

    def per_day(df: DataFrame, rows: str, distinct: str) -> DataFrame:
        day = F.to_date("received_ts").alias("day")
        raw = df.groupBy(day).agg(F.count("*").alias(rows))
        # Rows are compared by hashes of their texts, so that no text is shuffled.
        hashes = {c: F.unhex(F.sha2(c, 256)) for c, kind in df.dtypes if kind == "string"}
        uniq = df.withColumns(hashes).distinct().groupBy(day).agg(F.count("*").alias(distinct))
        return raw.join(uniq, "day")

    h = per_day(fleet.check_runs, "header_rows", "header_distinct")
    p = per_day(fleet.probe_results, "probe_rows", "probe_distinct")
    z = F.lit(0).cast("bigint")
    both = h.join(p, "day", "full_outer").select(
        "day",
        *[
            F.coalesce(F.col(c), z).alias(c)
            for c in ("header_rows", "header_distinct", "probe_rows", "probe_distinct")
        ],
    )
    return both.withColumn(
        "repeated_share",
        1
        - (F.col("header_distinct") + F.col("probe_distinct"))
        / (F.col("header_rows") + F.col("probe_rows")),
    )


def error_message_catalog(fleet: Fleet) -> DataFrame:
    """Error messages of probes, with names and numbers masked into templates, and
    how often, on how many hosts and when each template occurred."""
    runs = fleet.runs.select("run_id", "run_ts")
    errors = fleet.probes_with("host_id", "error_text").where(
        F.col("error_text").isNotNull() & (strip_space(F.col("error_text")) != "")
    ).select("run_id", "probe", "host_id", error_template(F.col("error_text")).alias("template"))
    return (
        errors.join(runs, "run_id", "left")
        .groupBy("probe", "template")
        .agg(
            F.count("*").alias("observations"),
            F.countDistinct("host_id").alias("hosts"),
            F.min("run_ts").alias("first_seen"),
            F.max("run_ts").alias("last_seen"),
        )
    )


def quarantine_summary(fleet: Fleet) -> DataFrame:
    """Per unknown probe name: distinct rows, runs, and the agent versions sending it."""
    q = fleet.quarantined_probes
    counts = q.groupBy("probe").agg(
        F.count("*").alias("probe_rows"), F.countDistinct("run_id").alias("runs")
    )
    versions = (
        q.select("probe", "run_id")
        .distinct()
        .join(fleet.headers.select("run_id", "agent_version"), "run_id")
        .groupBy("probe")
        .agg(F.collect_set("agent_version").alias("_v"))
    )
    return counts.join(versions, "probe", "left").select(
        "probe",
        "probe_rows",
        "runs",
        F.array_sort(F.coalesce(F.col("_v"), F.array().cast("array<string>"))).alias(
            "agent_versions"
        ),
    )


def probe_latency_stats(fleet: Fleet) -> DataFrame:
    """Exact duration statistics per probe over the clean probes."""
    return fleet.probes_with("elapsed_ms").groupBy("probe").agg(
        F.count("*").alias("observations"),
        F.count("elapsed_ms").alias("timed"),
        F.min("elapsed_ms").alias("min_ms"),
        F.max("elapsed_ms").alias("max_ms"),
        F.avg("elapsed_ms").alias("mean_ms"),
    )


# Exit status the check's shell gives a probe killed by its time limit.
TIMEOUT_EXIT = 124


def probe_timeout_hotspots(fleet: Fleet) -> DataFrame:
    """Per cluster, probe and hour of the run: how many probes ran, how many
    reported a status, how many timed out, and the timed-out share of those
    with a status.

    A cluster whose probes all time out in an hour points at the cluster's
    services; one host or one probe timing out everywhere points at the host or
    the probe. Probes join their runs on run_id, which both sides are already
    partitioned on, and the counts combine map-side, so a busy host adds rows to
    its groups' partial sums rather than to one task's buffer. Runs whose host
    is unknown count under a null cluster.
    """
    probes = fleet.probes_with("exit_code")
    runs = fleet.runs.select("run_id", "cluster_id", "run_ts")
    timed_out = (F.col("exit_code") == TIMEOUT_EXIT).cast("int")
    return (
        probes.join(runs, "run_id")
        .groupBy("cluster_id", "probe", F.date_trunc("hour", "run_ts").cast("timestamp_ntz").alias("hour"))
        .agg(
            F.count("*").alias("probes"),
            F.count("exit_code").alias("with_status"),
            F.coalesce(F.sum(timed_out), F.lit(0)).cast("bigint").alias("timeouts"),
        )
        .withColumn(
            "timeout_share",
            F.when(F.col("with_status") > 0, F.col("timeouts") / F.col("with_status")),
        )
    )


# Exit status the shell gives a command it cannot find.
NOT_FOUND_EXIT = 127


def hdfs_guard_gaps(fleet: Fleet) -> DataFrame:
    """Hosts whose check could not see its own daemons, by cause.

    Every daemon verdict reads the process listing. A run is blind when that probe never
    arrived or failed and its text names no process, so each daemon read as stopped and
    HDFS and Kafka were never tried. Counting blind runs by cause (``not_received``,
    ``not_found`` for exit 127, ``failed``) tells hosts to repair from hosts whose daemons
    are down. ``still_blind`` marks hosts whose latest run is blind with that cause.
    """
    listing = fleet.probes_with("exit_code", "output").where("probe = 'jps'")
    readable = F.exists(output_lines(F.col("output")), lambda line: process_name(strip_space(line)).isNotNull())
    for mark in (C.NAMENODE_MARK, C.KAFKA_MARK, C.ZOOKEEPER_MARK):
        readable = readable | F.coalesce(F.col("output").contains(mark), F.lit(False))
    listing = listing.select("run_id", F.col("exit_code").alias("_exit"), readable.alias("_readable"), F.lit(True).alias("_sent"))
    cause = (
        F.when(F.col("_sent").isNull(), "not_received")
        .when((F.col("_exit") == 0) | F.col("_readable"), None)
        .when(F.col("_exit") == NOT_FOUND_EXIT, "not_found")
        .otherwise("failed")
    )
    runs = fleet.located_runs.select("run_id", "host_id", "run_ts", "hdfs_status", "kafka_status")
    runs = runs.join(listing, "run_id", "left").withColumn("cause", cause)
    latest = runs.groupBy("host_id").agg(F.max(F.struct("run_ts", "run_id", "cause"))["cause"].alias("_now"))
    untried = {f"{s}_untried": F.count_if(F.col(f"{s}_status") == C.NOT_RUNNING) for s in ("hdfs", "kafka")}
    return (
        runs.where("cause is not null")
        .groupBy("host_id", "cause")
        .agg(
            F.count("*").alias("blind_runs"),
            *[count.alias(name) for name, count in untried.items()],
            F.min("run_ts").alias("first_ts"),
            F.max("run_ts").alias("last_ts"),
        )
        .join(latest, "host_id")
        .withColumn("still_blind", F.coalesce(F.col("_now") == F.col("cause"), F.lit(False)))
        .drop("_now")
    )


# Rank accuracy of the quantile sketch: relative error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def probe_latency_quantiles(fleet: Fleet) -> DataFrame:
    """Approximate p50, p95 and p99 of probe durations (a mergeable sketch per
    probe, so a probe with most of the rows is still combined map-side)."""
    timed = fleet.probes_with("elapsed_ms").where(F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return timed.groupBy("probe").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "probe",
        "n",
        *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p95", "p99"))],
    )


# A duration is anomalous when its robust z-score exceeds this.
ANOMALY_Z = 8.0
# Timed runs from which a host's own history is a baseline of its own; below that, the
# probe's history on all hosts of the same role is used.
OWN_BASELINE = 20
# Scale that makes the median absolute deviation estimate a standard deviation.
MAD_SCALE = 1.4826


def probe_latency_anomalies(fleet: Fleet, z: float = ANOMALY_Z) -> DataFrame:
    """Probe runs whose duration is far from the usual one for that host and probe.

    Durations vary by factors, not by sums, so they are compared as logarithms. The
    baseline of a (host, probe) is the median and the median absolute deviation from it,
    both from quantile sketches over its whole history, or over that of the probe on hosts
    of the same role while the host has few timed runs. A run is flagged when its robust
    z-score, |log elapsed - log median| / (1.4826 * MAD), exceeds ``z``; the MAD is at
    least 0.05 (5%), so constant baselines still flag jumps.
    """
    roles = fleet.hosts.select("host_id", F.coalesce("role", F.lit("")).alias("_role"))
    timed = fleet.probes_with("host_id", "started_ts", "elapsed_ms").where(
        F.col("elapsed_ms").isNotNull() & F.col("host_id").isNotNull()
    )
    timed = timed.join(roles, "host_id", "left").withColumn("_role", F.coalesce("_role", F.lit("")))
    timed = timed.withColumn("_log", F.log1p(F.greatest("elapsed_ms", F.lit(0)).cast("double")))

    def baseline(keys: list[str], name: str) -> DataFrame:
        middle = timed.groupBy(*keys).agg(
            F.count("*").alias(f"{name}_runs"), F.percentile_approx("_log", 0.5, QUANTILE_ACCURACY).alias(f"{name}_log")
        )
        apart = F.abs(F.col("_log") - F.col(f"{name}_log"))
        spread = timed.join(middle, keys).groupBy(*keys).agg(
            F.percentile_approx(apart, 0.5, QUANTILE_ACCURACY).alias(f"{name}_mad")
        )
        return middle.join(spread, keys)

    own = F.col("own_runs") >= OWN_BASELINE
    usual = F.when(own, F.col("own_log")).otherwise(F.col("role_log"))
    scale = F.greatest(F.when(own, F.col("own_mad")).otherwise(F.col("role_mad")), F.lit(0.05)) * MAD_SCALE
    scored = (
        timed.join(baseline(["host_id", "probe"], "own"), ["host_id", "probe"])
        .join(baseline(["_role", "probe"], "role"), ["_role", "probe"])
        .withColumn("robust_z", F.abs(F.col("_log") - usual) / scale)
    )
    return scored.where(F.col("robust_z") > z).select(
        "run_id",
        "host_id",
        "probe",
        "started_ts",
        "elapsed_ms",
        F.expm1(usual).alias("baseline_ms"),
        F.when(own, F.col("own_runs")).otherwise(F.col("role_runs")).alias("baseline_runs"),
        "robust_z",
        F.when(F.col("_log") > usual, "slow").otherwise("fast").alias("direction"),
    )


# Reference SQL (DuckDB) for the operators above, built on the fleet model's CTEs.
RUN_COMPLETENESS_SQL = FLEET_SQL + """,
rec AS (SELECT run_id, count(DISTINCT probe) AS received FROM named GROUP BY 1)
SELECT r.run_id, r.host_id, r.probe_count, coalesce(rec.received, 0)::INTEGER AS received, r.has_header,
       coalesce(r.has_header AND coalesce(rec.received, 0) = r.probe_count, false) AS complete
FROM runs r LEFT JOIN rec ON r.run_id = rec.run_id
"""

DELIVERY_LATENESS_SQL = """
SELECT agent_version,
       CASE WHEN l < 0 THEN 'negative' WHEN l < 60000000 THEN 'under_1m'
            WHEN l < 3600000000 THEN 'under_1h' WHEN l < 86400000000 THEN 'under_1d'
            ELSE 'over_1d' END AS bucket,
       count(*) AS runs
FROM (SELECT DISTINCT * FROM check_runs),
     LATERAL (SELECT epoch_us(received_ts) - epoch_us(run_ts) AS l)
GROUP BY 1, 2
"""

DUPLICATE_DELIVERIES_SQL = """
WITH h AS (
  SELECT CAST(received_ts AS DATE) AS day, count(*) AS header_rows FROM check_runs GROUP BY 1
), hd AS (
  SELECT CAST(received_ts AS DATE) AS day, count(*) AS header_distinct
  FROM (SELECT DISTINCT * FROM check_runs) GROUP BY 1
), p AS (
  SELECT CAST(received_ts AS DATE) AS day, count(*) AS probe_rows FROM probe_results GROUP BY 1
), pd AS (
  SELECT CAST(received_ts AS DATE) AS day, count(*) AS probe_distinct
  FROM (SELECT DISTINCT * FROM probe_results) GROUP BY 1
), days AS (SELECT day FROM h UNION SELECT day FROM p)
SELECT d.day, coalesce(header_rows, 0) AS header_rows, coalesce(header_distinct, 0) AS header_distinct,
       coalesce(probe_rows, 0) AS probe_rows, coalesce(probe_distinct, 0) AS probe_distinct,
       1 - (coalesce(header_distinct, 0) + coalesce(probe_distinct, 0))
           / (coalesce(header_rows, 0) + coalesce(probe_rows, 0)) AS repeated_share
FROM days d LEFT JOIN h USING (day) LEFT JOIN hd USING (day) LEFT JOIN p USING (day) LEFT JOIN pd USING (day)
"""

ERROR_MESSAGE_CATALOG_SQL = FLEET_SQL + """,
e AS (
  SELECT c.probe, c.host_id, r.run_ts,
         regexp_replace(
           array_to_string(list_transform(string_split(
             regexp_replace(regexp_replace(c.error_text, '\\s+', ' ', 'g'), '^ +| +$', '', 'g'), ' '),
             lambda t: CASE WHEN contains(t, '.') THEN '<name>' ELSE t END), ' '),
           '[0-9]+', '#', 'g') AS template
  FROM clean c LEFT JOIN runs r ON c.run_id = r.run_id
  WHERE c.error_text IS NOT NULL AND regexp_replace(c.error_text, '^\\s+|\\s+$', '', 'g') <> ''
)
SELECT probe, template, count(*) AS observations, count(DISTINCT host_id) AS hosts,
       min(run_ts) AS first_seen, max(run_ts) AS last_seen
FROM e GROUP BY 1, 2
"""

QUARANTINE_SUMMARY_SQL = FLEET_SQL + """,
q AS (
  SELECT DISTINCT * FROM named
  WHERE probe NOT IN ('java_version', 'hadoop_path', 'hadoop_version', 'jps', 'hdfs_ls',
                      'sqoop_path', 'sqoop_version', 'flume_path', 'flume_version',
                      'kafka_path', 'kafka_topics')
)
SELECT q.probe, count(*) AS probe_rows, count(DISTINCT q.run_id) AS runs,
       coalesce((SELECT list_sort(list(DISTINCT h.agent_version)) FROM headers h
                 WHERE h.agent_version IS NOT NULL
                   AND h.run_id IN (SELECT run_id FROM q q2 WHERE q2.probe = q.probe)), []) AS agent_versions
FROM q GROUP BY q.probe
"""

PROBE_LATENCY_STATS_SQL = FLEET_SQL + """
SELECT probe, count(*) AS observations, count(elapsed_ms) AS timed, min(elapsed_ms) AS min_ms,
       max(elapsed_ms) AS max_ms, avg(elapsed_ms) AS mean_ms
FROM clean GROUP BY 1
"""


HDFS_GUARD_GAPS_SQL = FLEET_SQL + """,
g AS (
  SELECT r.*, CASE WHEN j.run_id IS NULL THEN 'not_received'
    WHEN j.exit_code = 0 OR regexp_matches(coalesce(j.output, ''), '(^|\\n)\\s*[0-9]+ +\\S+\\s*(\\n|$)|NameNode|Kafka|QuorumPeerMain') THEN NULL
    WHEN j.exit_code = 127 THEN 'not_found' ELSE 'failed' END AS cause
  FROM runs r LEFT JOIN (SELECT * FROM clean WHERE probe = 'jps') j ON r.run_id = j.run_id
  WHERE r.host_id IS NOT NULL
), latest AS (
  SELECT host_id, cause FROM (SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY run_ts DESC, run_id DESC) AS n FROM g) WHERE n = 1
)
SELECT g.host_id, g.cause, count(*) AS blind_runs, count(*) FILTER (WHERE hdfs_status = 'not_running') AS hdfs_untried,
       count(*) FILTER (WHERE kafka_status = 'not_running') AS kafka_untried, min(run_ts) AS first_ts, max(run_ts) AS last_ts,
       coalesce(any_value(l.cause) = g.cause, false) AS still_blind
FROM g LEFT JOIN latest l ON g.host_id = l.host_id WHERE g.cause IS NOT NULL GROUP BY 1, 2
"""


PROBE_TIMEOUT_HOTSPOTS_SQL = FLEET_SQL + """
SELECT r.cluster_id, c.probe, date_trunc('hour', r.run_ts) AS hour, count(*) AS probes,
       count(c.exit_code) AS with_status,
       count(*) FILTER (WHERE c.exit_code = 124) AS timeouts,
       CASE WHEN count(c.exit_code) > 0
            THEN (count(*) FILTER (WHERE c.exit_code = 124)) / count(c.exit_code) END AS timeout_share
FROM clean c JOIN runs r ON c.run_id = r.run_id
GROUP BY 1, 2, 3
"""
