"""Tool version reports: inventory, drift inside clusters, changes, Java policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackpulse.functions.text import java_major, version_of
from stackpulse.plans.fleet import FLEET_SQL, Fleet, latest_per_key
from stackpulse.plans.ordered import by_day, ordered_scan


def versioned_lines(fleet: Fleet) -> DataFrame:
    """Banner lines of located runs that carry a version token."""
    return (
        fleet.version_lines.where(F.col("host_id").isNotNull())
        .withColumn("version", version_of(F.col("version_line")))
        .where(F.col("version").isNotNull())
        .select("run_id", "host_id", "cluster_id", "run_ts", "tool", "version")
    )


def current_versions(fleet: Fleet) -> DataFrame:
    """Each host's current version of each tool: that of its latest run whose
    banner for the tool carries a version."""
    return latest_per_key(versioned_lines(fleet), ["host_id", "tool"], ["version"])


def version_inventory(fleet: Fleet) -> DataFrame:
    """How many hosts currently run each version of each tool."""
    return current_versions(fleet).groupBy("tool", "version").agg(F.count("*").alias("hosts"))


def version_drift(fleet: Fleet) -> DataFrame:
    """Hosts whose current version differs from the one most hosts of their
    cluster run (ties: the smallest version string)."""
    clusters = fleet.hosts.select("host_id", "cluster_id")
    current = current_versions(fleet).join(clusters, "host_id")
    counts = current.groupBy("cluster_id", "tool", "version").agg(F.count("*").alias("_n"))
    majority = counts.groupBy("cluster_id", "tool").agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("version"))).alias("_m")
    ).select("cluster_id", "tool", F.col("_m.version").alias("cluster_version"))
    return (
        current.join(majority, ["cluster_id", "tool"])
        .where(F.col("version") != F.col("cluster_version"))
        .select("cluster_id", "tool", "host_id", "version", "cluster_version")
    )


def version_changes(fleet: Fleet) -> DataFrame:
    """Every change of a tool's version between consecutive versioned runs of a host."""
    seq = ordered_scan(
        versioned_lines(fleet), ["host_id", "tool"], ["run_ts", "run_id"], by_day(), lags=["version"]
    )
    return seq.where(F.col("prev_version") != F.col("version")).select(
        "host_id",
        "tool",
        "run_id",
        "run_ts",
        F.col("prev_version").alias("old_version"),
        F.col("version").alias("new_version"),
    )


MIN_JAVA_MAJOR = 11


def java_version_compliance(fleet: Fleet, min_major: int = MIN_JAVA_MAJOR) -> DataFrame:
    """Per host: the Java version of its latest run and whether its major version
    meets ``min_major`` (no working Java is not compliant)."""
    java = fleet.version_lines.where(F.col("tool") == "java").select(
        "run_id", version_of(F.col("version_line")).alias("java_version")
    )
    latest = fleet.latest_runs.select("host_id", "cluster_id", "run_id")
    major = java_major(F.col("java_version"))
    return latest.join(java, "run_id", "left").select(
        "host_id",
        "cluster_id",
        "run_id",
        "java_version",
        major.alias("major"),
        F.coalesce(major >= min_major, F.lit(False)).alias("compliant"),
    )


def agent_upgrade_rollout(fleet: Fleet) -> DataFrame:
    """Share of each cluster's hosts on each agent version, by day: how far a rollout has
    come, and which agents are stuck on an old version.

    A host counts once a day, with the version of its latest run that day that names one.
    """
    runs = fleet.located_runs.where(F.col("cluster_id").isNotNull())
    named = F.when(F.col("agent_version").isNotNull(), F.struct("run_ts", "run_id", "agent_version"))
    hosts = runs.groupBy("cluster_id", F.to_date("run_ts").alias("day"), "host_id").agg(F.max(named)["agent_version"].alias("agent_version"))
    shares = hosts.groupBy("cluster_id", "day", "agent_version").agg(F.count("*").alias("hosts"))
    reporting = F.sum("hosts").over(Window.partitionBy("cluster_id", "day"))
    return shares.withColumn("reporting_hosts", reporting).withColumn("share", F.col("hosts") / F.col("reporting_hosts"))


# Reference SQL (DuckDB) for the operators above, built on the fleet model's CTEs.
_VERSIONS_SQL = """
banner AS (
  SELECT run_id, split_part(probe, '_', 1) AS tool, coalesce(exit_code = 0, false) AS probe_ok,
         CASE WHEN probe = 'sqoop_version' THEN list_filter(ls, lambda x: contains(x, 'Sqoop'))[1]
              ELSE ls[1] END AS version_line
  FROM (SELECT *, list_transform(string_split(coalesce(output, ''), chr(10)),
                    lambda x: CASE WHEN suffix(x, chr(13)) THEN left(x, length(x) - 1) ELSE x END) AS ls
        FROM clean
        WHERE probe IN ('java_version', 'hadoop_version', 'sqoop_version', 'flume_version'))
),
tv AS (
  SELECT r.run_id, r.host_id, r.cluster_id, r.run_ts, b.tool, b.version_line,
         list_filter(list_transform(string_split(b.version_line, ' '), lambda t: replace(t, '"', '')),
                     lambda t: regexp_full_match(t, '[0-9._]*\\.[0-9._]*'))[1] AS version
  FROM banner b JOIN runs r ON b.run_id = r.run_id
  WHERE coalesce(b.version_line, '') <> ''
    AND CASE b.tool WHEN 'java' THEN b.probe_ok WHEN 'hadoop' THEN r.hadoop_found
                    WHEN 'sqoop' THEN r.sqoop_found ELSE r.flume_found END
),
cur AS (
  SELECT host_id, tool, arg_max(version, (run_ts, run_id)) AS version
  FROM tv WHERE host_id IS NOT NULL AND version IS NOT NULL GROUP BY 1, 2
)"""

VERSION_INVENTORY_SQL = FLEET_SQL + "," + _VERSIONS_SQL + """
SELECT tool, version, count(*) AS hosts FROM cur GROUP BY 1, 2
"""

VERSION_DRIFT_SQL = FLEET_SQL + "," + _VERSIONS_SQL + """,
c AS (SELECT h.cluster_id, cur.* FROM cur JOIN hosts h ON cur.host_id = h.host_id),
n AS (SELECT cluster_id, tool, version, count(*) AS k FROM c GROUP BY 1, 2, 3),
m AS (
  SELECT cluster_id, tool, version AS cluster_version FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, tool ORDER BY k DESC, version) AS rn FROM n
  ) WHERE rn = 1
)
SELECT c.cluster_id, c.tool, c.host_id, c.version, m.cluster_version
FROM c JOIN m ON c.cluster_id = m.cluster_id AND c.tool = m.tool WHERE c.version <> m.cluster_version
"""

VERSION_CHANGES_SQL = FLEET_SQL + "," + _VERSIONS_SQL + """,
s AS (
  SELECT host_id, tool, run_id, run_ts, version,
         lag(version) OVER (PARTITION BY host_id, tool ORDER BY run_ts, run_id) AS old_version
  FROM tv WHERE host_id IS NOT NULL AND version IS NOT NULL
)
SELECT host_id, tool, run_id, run_ts, old_version, version AS new_version FROM s
WHERE old_version <> version
"""

JAVA_VERSION_COMPLIANCE_SQL = FLEET_SQL + "," + _VERSIONS_SQL + """,
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY run_ts DESC, run_id DESC) AS rn
                 FROM runs WHERE host_id IS NOT NULL) WHERE rn = 1
),
j AS (
  SELECT l.host_id, l.cluster_id, l.run_id, tv.version AS java_version
  FROM latest l LEFT JOIN tv ON tv.run_id = l.run_id AND tv.tool = 'java'
),
m AS (
  SELECT *, TRY_CAST(CASE WHEN starts_with(java_version, '1.') THEN split_part(java_version, '.', 2)
                          ELSE split_part(java_version, '.', 1) END AS INTEGER) AS major
  FROM j
)
SELECT host_id, cluster_id, run_id, java_version, major, coalesce(major >= 11, false) AS compliant FROM m
"""

AGENT_UPGRADE_ROLLOUT_SQL = FLEET_SQL + """,
h AS (
  SELECT cluster_id, CAST(run_ts AS DATE) AS day, host_id,
         max_by(agent_version, (run_ts, run_id)) FILTER (WHERE agent_version IS NOT NULL) AS agent_version
  FROM runs WHERE host_id IS NOT NULL AND cluster_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT cluster_id, day, agent_version, count(*) AS hosts,
       CAST(sum(count(*)) OVER (PARTITION BY cluster_id, day) AS BIGINT) AS reporting_hosts,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster_id, day) AS share
FROM h GROUP BY 1, 2, 3
"""
