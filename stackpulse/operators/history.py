"""Service history per host: snapshots, transitions, outages, stretches, incidents.

Per-host sequences (previous run, running totals) go through ``ordered_scan``,
which windows by host and day and stitches day edges, so the host that carries a
large share of all runs is still scanned by many tasks. "Latest run" questions
are max-over-struct aggregates, which combine map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackpulse.functions import checks as C
from stackpulse.functions.text import normalize_hostname
from stackpulse.functions.times import ts_lit
from stackpulse.plans.fleet import FLEET_SQL, Fleet, latest_per_key, verdict_rows
from stackpulse.plans.ordered import by_day, exact_median, ordered_scan

SEQ_ORDER = ["run_ts", "run_id"]
DOWN = (C.NOT_RUNNING, C.NOT_ACCESSIBLE)


def latest_host_status(fleet: Fleet) -> DataFrame:
    """Per host: its latest run's service statuses and failed and hinted verdicts."""
    roles = fleet.hosts.select("host_id", "role")
    return fleet.latest_runs.join(roles, "host_id", "left").select(
        "host_id",
        "cluster_id",
        "role",
        F.col("run_id").alias("last_run_id"),
        F.col("run_ts").alias("last_run_ts"),
        "hdfs_status",
        "kafka_status",
        F.col("failed_items").cast("int").alias("failed_items"),
        F.col("hint_items").cast("int").alias("hint_items"),
    )


DEFAULT_HOSTNAME = "sandbox.alder.corp.invalid"


def host_health_lookup(fleet: Fleet, hostname: str = DEFAULT_HOSTNAME) -> DataFrame:
    """The verdict rows of the latest check of every host_id registered under
    ``hostname`` (compared trimmed, lower-cased, without one trailing dot)."""
    key = normalize_hostname(F.lit(hostname))
    ids = fleet.hosts.where(normalize_hostname(F.col("hostname")) == key).select("host_id")
    runs = fleet.located_runs.join(ids, "host_id", "left_semi")
    latest = runs.agg(F.max(F.struct(*SEQ_ORDER)).alias("_l")).select(
        F.col("_l.run_id").alias("run_id")
    )
    chosen = runs.join(latest, "run_id", "left_semi")
    return verdict_rows(chosen, ["run_id", "host_id", "run_ts"]).select(
        "run_id", "host_id", "run_ts", "seq", "item", "ok", "hint"
    )


DEFAULT_AS_OF = dt.datetime(2026, 11, 9)


def status_as_of(fleet: Fleet, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each host's service status at ``as_of``: that of its latest run no later."""
    facts = fleet.service_facts.where(
        F.col("host_id").isNotNull() & (F.col("run_ts") <= ts_lit(as_of))
    )
    return latest_per_key(facts, ["host_id", "service"], ["status"]).select(
        "host_id", "service", "status", "run_id", "run_ts"
    )


def located_facts(fleet: Fleet) -> DataFrame:
    return fleet.service_facts.where(F.col("host_id").isNotNull()).select(
        "host_id", "service", "run_id", "run_ts", "status"
    )


def service_transitions(fleet: Fleet) -> DataFrame:
    """Every run whose service status differs from the host's run just before it."""
    seq = ordered_scan(
        located_facts(fleet), ["host_id", "service"], SEQ_ORDER, by_day(), lags=["status"]
    )
    return seq.where(F.col("prev_status") != F.col("status")).select(
        "host_id",
        "service",
        "run_id",
        "run_ts",
        F.col("prev_status").alias("previous_status"),
        "status",
    )


def outage_intervals(fleet: Fleet) -> DataFrame:
    """Maximal stretches of down runs (not_running or not_accessible) that directly
    follow an accessible run, per host and service.

    A stretch is labelled by the running count of non-down runs up to it, so one
    ordered scan gives both the label and the neighbours (previous status at the
    stretch's first run, next run time at its last); one aggregate folds each
    stretch.
    """
    facts = located_facts(fleet).withColumn(
        "_up", F.when(F.col("status").isin(*DOWN), 0).otherwise(1)
    )
    seq = ordered_scan(
        facts,
        ["host_id", "service"],
        SEQ_ORDER,
        by_day(),
        lags=["status"],
        leads=["run_ts"],
        running_sums={"_stretch": "_up"},
    )
    down = seq.where(F.col("_up") == 0)
    stretches = down.groupBy("host_id", "service", "_stretch").agg(
        F.min(F.struct("run_ts", "run_id", "prev_status")).alias("_first"),
        F.max(F.struct("run_ts", "run_id", "next_run_ts")).alias("_last"),
        F.count("*").alias("runs"),
        F.max(F.col("status") == C.NOT_RUNNING).alias("_any_not_running"),
    )
    return stretches.where(F.col("_first.prev_status") == C.ACCESSIBLE).select(
        "host_id",
        "service",
        F.col("_first.run_id").alias("start_run_id"),
        F.col("_first.run_ts").alias("start_ts"),
        F.col("_last.next_run_ts").alias("end_ts"),
        "runs",
        F.when(F.col("_any_not_running"), F.lit(C.NOT_RUNNING))
        .otherwise(F.lit(C.NOT_ACCESSIBLE))
        .alias("worst_status"),
    )


def _minutes(later: str, earlier: str) -> F.Column:
    micros = F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later))
    return micros / F.lit(60_000_000.0)


def recovery_times(fleet: Fleet) -> DataFrame:
    """Per cluster and service: outages, closed outages, and mean, exact median and
    max recovery minutes of the closed ones."""
    clusters = fleet.hosts.select("host_id", "cluster_id")
    outages = outage_intervals(fleet).join(clusters, "host_id").withColumn(
        "_minutes", _minutes("end_ts", "start_ts")
    )
    keys = ["cluster_id", "service"]
    summary = outages.groupBy(*keys).agg(
        F.count("*").alias("outages"),
        F.count("end_ts").alias("closed"),
        F.avg("_minutes").alias("mean_minutes"),
        F.max("_minutes").alias("max_minutes"),
    )
    medians = exact_median(outages, keys, "_minutes", F.floor(F.col("_minutes") / 60))
    return summary.join(medians, keys, "left").select(
        *keys,
        "outages",
        "closed",
        "mean_minutes",
        F.col("median").alias("median_minutes"),
        "max_minutes",
    )


def flapping_hosts(fleet: Fleet) -> DataFrame:
    """Hosts and services with at least four status changes inside some 24-hour
    span ``[t, t + 24h)``.

    The busiest span starts at a change. For each change, a marker row at its
    time plus 24 hours is merged into the host's sequence of changes; the running
    count of changes at the marker, minus the count before the change, is the
    number of changes in its span. This keeps the scan ordered and partitioned
    like the others, instead of a range window over all of a host's rows.
    """
    keys = ["host_id", "service"]
    changes = service_transitions(fleet).select(*keys, "run_id", "run_ts")
    real = changes.select(*keys, "run_id", "run_ts", F.lit(1).alias("_kind"), F.lit(1).alias("_one"))
    marks = changes.select(
        *keys,
        "run_id",
        (F.col("run_ts") + F.expr("INTERVAL 24 HOURS")).alias("run_ts"),
        F.lit(0).alias("_kind"),
        F.lit(0).alias("_one"),
    )
    seq = ordered_scan(
        real.unionByName(marks),
        keys,
        ["run_ts", "_kind", "run_id"],
        by_day(),
        running_sums={"_cum": "_one"},
    )
    starts = seq.where(F.col("_kind") == 1).select(
        *keys, "run_id", (F.col("_cum") - 1).alias("_before")
    )
    ends = seq.where(F.col("_kind") == 0).select(*keys, "run_id", F.col("_cum").alias("_upto"))
    spans = starts.join(ends, [*keys, "run_id"]).groupBy(*keys).agg(
        F.count("*").alias("changes"),
        F.max(F.col("_upto") - F.col("_before")).alias("max_changes_24h"),
    )
    return spans.where(F.col("max_changes_24h") >= 4).select(
        *keys, "changes", F.col("max_changes_24h").cast("bigint").alias("max_changes_24h")
    )


def stretches(facts: DataFrame) -> DataFrame:
    """Per host and service, stretches of consecutive runs with equal status.

    ``facts`` holds one row per (host_id, service, run_id) with run_ts and status.
    """
    keys = ["host_id", "service"]
    first = ordered_scan(facts, keys, SEQ_ORDER, by_day(), lags=["status"], leads=["run_ts"])
    flagged = first.withColumn(
        "_starts",
        F.when(F.col("prev_status").isNull() | (F.col("prev_status") != F.col("status")), 1).otherwise(0),
    )
    labelled = ordered_scan(
        flagged, keys, SEQ_ORDER, by_day(), running_sums={"_stretch": "_starts"}
    )
    return labelled.groupBy(*keys, "_stretch").agg(
        F.min(F.struct("run_ts", "run_id", "status")).alias("_first"),
        F.max(F.struct("run_ts", "run_id", "next_run_ts")).alias("_last"),
        F.count("*").alias("runs"),
    ).select(
        *keys,
        F.col("_first.run_id").alias("first_run_id"),
        F.col("_first.run_ts").alias("valid_from"),
        F.col("_last.next_run_ts").alias("valid_to"),
        F.col("_first.status").alias("status"),
        "runs",
        F.col("_last.next_run_ts").isNull().alias("is_current"),
    )


def status_history(fleet: Fleet) -> DataFrame:
    """Change-only status history: one row per stretch of equal status."""
    return stretches(located_facts(fleet))


def _hinted_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """Per run, the two verdicts that carry a hint, and whether each failed."""
    hinted = (
        ("namenode", C.HDFS_START_HINT, F.col("hadoop_found") & ~F.col("jps_namenode")),
        ("kafka_server", C.KAFKA_START_HINT, F.col("kafka_found") & ~F.col("jps_kafka")),
    )
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("item"), F.lit(h).alias("hint"), fail.alias("failing"))
            for i, h, fail in hinted
        ]
    )
    return df.select(*keep, F.inline(rows))


def hint_worklist(fleet: Fleet) -> DataFrame:
    """Hosts whose latest check carries a start-script hint, with since when and
    for how many consecutive runs that verdict has failed.

    The stretch is everything after the host's last run where the verdict did
    not fail, found with two aggregates and no per-host window.
    """
    latest = _hinted_rows(
        fleet.latest_runs, ["host_id", "cluster_id", "run_id"]
    ).where(F.col("failing"))
    todo = latest.select("host_id", "item")
    history = _hinted_rows(fleet.located_runs, ["host_id", "run_id", "run_ts"]).join(
        todo, ["host_id", "item"], "left_semi"
    )
    last_ok = history.groupBy("host_id", "item").agg(
        F.max(F.when(~F.col("failing"), F.struct(*SEQ_ORDER))).alias("_ok")
    )
    stretch = (
        history.join(last_ok, ["host_id", "item"])
        .where(F.col("_ok").isNull() | (F.struct(*SEQ_ORDER) > F.col("_ok")))
        .groupBy("host_id", "item")
        .agg(F.min("run_ts").alias("since_ts"), F.count("*").alias("failing_runs"))
    )
    return latest.join(stretch, ["host_id", "item"]).select(
        "host_id",
        "cluster_id",
        "item",
        "hint",
        F.col("run_id").alias("last_run_id"),
        "since_ts",
        "failing_runs",
    )


def incident_grouping(fleet: Fleet) -> DataFrame:
    """Outages of one cluster whose intervals overlap, directly or in a chain,
    grouped into incidents.

    Intervals sorted by start form one group while each start lies before the
    greatest end seen so far (the prior running max); an empty interval is a
    group of its own. Two ordered scans over (cluster, day) give the group
    labels, one aggregate the group extents.
    """
    newest = fleet.runs.agg(F.max("run_ts").alias("_newest"))
    clusters = fleet.hosts.select("host_id", "cluster_id")
    outages = outage_intervals(fleet).join(clusters, "host_id").crossJoin(F.broadcast(newest)).select(
        "host_id",
        "service",
        "start_run_id",
        "cluster_id",
        "start_ts",
        F.coalesce("end_ts", "_newest").alias("_end"),
    )
    empty = F.col("_end") <= F.col("start_ts")
    order = ["start_ts", "start_run_id", "service"]
    spans = outages.where(~empty)
    first = ordered_scan(
        spans, ["cluster_id"], order, by_day("start_ts"), prior_maxes={"_prior_end": "_end"}
    )
    flagged = first.withColumn(
        "_opens",
        F.when(F.col("_prior_end").isNull() | (F.col("start_ts") >= F.col("_prior_end")), 1).otherwise(0),
    )
    labelled = ordered_scan(
        flagged, ["cluster_id"], order, by_day("start_ts"), running_sums={"_group": "_opens"}
    )
    groups = labelled.groupBy("cluster_id", "_group").agg(
        F.min(F.struct("start_ts", "start_run_id")).alias("_first"),
        F.min("start_ts").alias("incident_start"),
        F.max("_end").alias("incident_end"),
        F.countDistinct("host_id").alias("incident_hosts"),
    )
    cols = ["host_id", "service", "start_run_id", "cluster_id"]
    grouped = labelled.join(groups, ["cluster_id", "_group"]).select(
        *cols,
        F.col("_first.start_run_id").alias("incident_id"),
        "incident_start",
        "incident_end",
        "incident_hosts",
    )
    # An empty interval overlaps nothing, so it is an incident of its own.
    alone = outages.where(empty).select(
        *cols,
        F.col("start_run_id").alias("incident_id"),
        F.col("start_ts").alias("incident_start"),
        F.col("_end").alias("incident_end"),
        F.lit(1).cast("bigint").alias("incident_hosts"),
    )
    return grouped.unionByName(alone)


# Reference SQL (DuckDB) for the operators above, built on the fleet model's CTEs.
_LATEST_SQL = """
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY run_ts DESC, run_id DESC) AS rn
                 FROM runs WHERE host_id IS NOT NULL) WHERE rn = 1
),
latest_counts AS (
  SELECT l.*, (SELECT count(*) FROM report p WHERE p.run_id = l.run_id AND NOT p.ok) AS failed_items,
         (SELECT count(*) FROM report p WHERE p.run_id = l.run_id AND p.hint IS NOT NULL) AS hint_items
  FROM latest l
)"""

_SEQ_SQL = """
seq AS (
  SELECT host_id, service, run_id, run_ts, status,
         lag(status) OVER w AS prev_status, lead(run_ts) OVER w AS next_ts,
         row_number() OVER w AS rn
  FROM facts WHERE host_id IS NOT NULL
  WINDOW w AS (PARTITION BY host_id, service ORDER BY run_ts, run_id)
)"""

_OUTAGES_SQL = _SEQ_SQL + """,
isl AS (
  SELECT *, sum(CASE WHEN status IN ('not_running', 'not_accessible') THEN 0 ELSE 1 END)
            OVER (PARTITION BY host_id, service ORDER BY run_ts, run_id) AS grp
  FROM seq
),
outages AS (
  SELECT host_id, service, arg_min(run_id, (run_ts, run_id)) AS start_run_id, min(run_ts) AS start_ts,
         arg_max_null(next_ts, (run_ts, run_id)) AS end_ts, count(*) AS runs,
         CASE WHEN bool_or(status = 'not_running') THEN 'not_running' ELSE 'not_accessible' END AS worst_status,
         arg_min_null(prev_status, (run_ts, run_id)) AS before
  FROM isl WHERE status IN ('not_running', 'not_accessible')
  GROUP BY host_id, service, grp
  HAVING arg_min_null(prev_status, (run_ts, run_id)) = 'accessible'
)"""

LATEST_HOST_STATUS_SQL = FLEET_SQL + "," + _LATEST_SQL + """
SELECT l.host_id, l.cluster_id, h.role, l.run_id AS last_run_id, l.run_ts AS last_run_ts,
       l.hdfs_status, l.kafka_status, l.failed_items::INTEGER AS failed_items,
       l.hint_items::INTEGER AS hint_items
FROM latest_counts l LEFT JOIN hosts h ON l.host_id = h.host_id
"""

HOST_HEALTH_LOOKUP_SQL = FLEET_SQL + """,
ids AS (
  SELECT host_id FROM (SELECT host_id, lower(regexp_replace(hostname, '^\\s+|\\s+$', '', 'g')) AS k FROM hosts)
  WHERE (CASE WHEN suffix(k, '.') THEN left(k, length(k) - 1) ELSE k END) = 'sandbox.alder.corp.invalid'
),
pick AS (
  SELECT run_id FROM runs WHERE host_id IN (SELECT host_id FROM ids)
  ORDER BY run_ts DESC, run_id DESC LIMIT 1
)
SELECT run_id, host_id, run_ts, seq, item, ok, hint FROM report WHERE run_id IN (SELECT run_id FROM pick)
"""

STATUS_AS_OF_SQL = FLEET_SQL + """
SELECT host_id, service, arg_max(status, (run_ts, run_id)) AS status,
       arg_max(run_id, (run_ts, run_id)) AS run_id, max(run_ts) AS run_ts
FROM facts WHERE host_id IS NOT NULL AND run_ts <= TIMESTAMP '2026-11-09 00:00:00'
GROUP BY 1, 2
"""

SERVICE_TRANSITIONS_SQL = FLEET_SQL + "," + _SEQ_SQL + """
SELECT host_id, service, run_id, run_ts, prev_status AS previous_status, status
FROM seq WHERE prev_status <> status
"""

OUTAGE_INTERVALS_SQL = FLEET_SQL + "," + _OUTAGES_SQL + """
SELECT host_id, service, start_run_id, start_ts, end_ts, runs, worst_status FROM outages
"""

RECOVERY_TIMES_SQL = FLEET_SQL + "," + _OUTAGES_SQL + """,
o AS (
  SELECT h.cluster_id, o.service, o.end_ts,
         epoch_us(o.end_ts) / 60000000.0 - epoch_us(o.start_ts) / 60000000.0 AS minutes
  FROM outages o JOIN hosts h ON o.host_id = h.host_id
)
SELECT cluster_id, service, count(*) AS outages, count(end_ts) AS closed,
       avg(minutes) AS mean_minutes, median(minutes) AS median_minutes, max(minutes) AS max_minutes
FROM o GROUP BY 1, 2
"""

FLAPPING_HOSTS_SQL = FLEET_SQL + "," + _SEQ_SQL + """,
t AS (SELECT host_id, service, run_id, run_ts FROM seq WHERE prev_status <> status),
w AS (
  SELECT a.host_id, a.service, a.run_id,
         (SELECT count(*) FROM t b WHERE b.host_id = a.host_id AND b.service = a.service
            AND b.run_ts >= a.run_ts AND b.run_ts < a.run_ts + INTERVAL 24 HOUR) AS c
  FROM t a
)
SELECT host_id, service, count(*) AS changes, max(c) AS max_changes_24h
FROM w GROUP BY 1, 2 HAVING max(c) >= 4
"""

STATUS_HISTORY_SQL = FLEET_SQL + "," + _SEQ_SQL + """,
isl AS (
  SELECT *, sum(CASE WHEN prev_status IS NULL OR prev_status <> status THEN 1 ELSE 0 END)
            OVER (PARTITION BY host_id, service ORDER BY run_ts, run_id) AS grp
  FROM seq
)
SELECT host_id, service, arg_min(run_id, (run_ts, run_id)) AS first_run_id, min(run_ts) AS valid_from,
       arg_max_null(next_ts, (run_ts, run_id)) AS valid_to, any_value(status) AS status, count(*) AS runs,
       arg_max_null(next_ts, (run_ts, run_id)) IS NULL AS is_current
FROM isl GROUP BY host_id, service, grp
"""

HINT_WORKLIST_SQL = FLEET_SQL + "," + _LATEST_SQL + """,
hinted AS (
  SELECT run_id, host_id, run_ts, 'namenode' AS item, 'start-dfs.sh' AS hint,
         hadoop_found AND NOT jps_namenode AS failing FROM runs WHERE host_id IS NOT NULL
  UNION ALL
  SELECT run_id, host_id, run_ts, 'kafka_server', '~/start-kafka.sh',
         kafka_found AND NOT jps_kafka FROM runs WHERE host_id IS NOT NULL
),
todo AS (
  SELECT l.host_id, l.cluster_id, l.run_id, h.item, h.hint
  FROM latest l JOIN hinted h ON h.run_id = l.run_id AND h.failing
),
brk AS (
  SELECT t.host_id, t.item,
         (SELECT max((x.run_ts, x.run_id)) FROM hinted x
          WHERE x.host_id = t.host_id AND x.item = t.item AND NOT x.failing) AS ok_key
  FROM todo t
)
SELECT t.host_id, t.cluster_id, t.item, t.hint, t.run_id AS last_run_id,
       min(x.run_ts) AS since_ts, count(*) AS failing_runs
FROM todo t JOIN brk b ON b.host_id = t.host_id AND b.item = t.item
JOIN hinted x ON x.host_id = t.host_id AND x.item = t.item
 AND (b.ok_key IS NULL OR (x.run_ts, x.run_id) > b.ok_key)
GROUP BY 1, 2, 3, 4, 5
"""

INCIDENT_GROUPING_SQL = FLEET_SQL + "," + _OUTAGES_SQL + """,
o AS (
  SELECT o.host_id, o.service, o.start_run_id, h.cluster_id, o.start_ts,
         coalesce(o.end_ts, (SELECT max(run_ts) FROM runs)) AS end_ts
  FROM outages o JOIN hosts h ON o.host_id = h.host_id
),
ne AS (
  SELECT *, max(end_ts) OVER (PARTITION BY cluster_id ORDER BY start_ts, start_run_id, service
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end
  FROM o WHERE end_ts > start_ts
),
g AS (
  SELECT *, sum(CASE WHEN prior_end IS NULL OR start_ts >= prior_end THEN 1 ELSE 0 END)
            OVER (PARTITION BY cluster_id ORDER BY start_ts, start_run_id, service) AS grp
  FROM ne
),
inc AS (
  SELECT cluster_id, grp, arg_min(start_run_id, (start_ts, start_run_id)) AS incident_id,
         min(start_ts) AS incident_start, max(end_ts) AS incident_end,
         count(DISTINCT host_id) AS incident_hosts
  FROM g GROUP BY 1, 2
)
SELECT g.host_id, g.service, g.start_run_id, g.cluster_id, i.incident_id, i.incident_start,
       i.incident_end, i.incident_hosts
FROM g JOIN inc i ON g.cluster_id = i.cluster_id AND g.grp = i.grp
UNION ALL
SELECT host_id, service, start_run_id, cluster_id, start_run_id, start_ts, end_ts, 1
FROM o WHERE end_ts <= start_ts
"""
