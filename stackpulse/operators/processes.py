"""Process-listing reports: inventory, missing and unexpected JVMs, restarts,
daemon placement, role checks and ZooKeeper quorum."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackpulse.functions import checks as C
from stackpulse.plans.fleet import FLEET_SQL, Fleet
from stackpulse.plans.ordered import by_day, ordered_scan

RUN_KEYS = ["run_id", "host_id", "run_ts"]


def process_inventory(fleet: Fleet) -> DataFrame:
    """One row per non-blank line of each run's process listing, split into pid
    and main class; lines of another shape keep a row with null pid and process."""
    return fleet.process_lines.select(*RUN_KEYS, "line_no", "pid", "process")


def _expected() -> F.Column:
    return F.array(
        *[
            F.struct(F.lit(comp).alias("component"), F.lit(proc).alias("process"))
            for comp, proc in C.EXPECTED_PROCESSES
        ]
    )


def _present_daemons(fleet: Fleet) -> DataFrame:
    """Distinct (run_id, process) of stack daemons listed by exact name."""
    return (
        fleet.process_lines.where(F.col("process").isin(*C.STACK_DAEMONS))
        .select("run_id", "process")
        .distinct()
    )


def missing_processes(fleet: Fleet) -> DataFrame:
    """For every run, the expected stack daemons absent from its listing by exact
    name. No guards apply: a run without a listing misses all five."""
    expected = fleet.runs.select(*RUN_KEYS, F.inline(_expected()))
    return expected.join(_present_daemons(fleet), ["run_id", "process"], "left_anti").select(
        *RUN_KEYS, "component", "process"
    )


def false_daemon_pass(fleet: Fleet) -> DataFrame:
    """Runs where the substring test called a daemon running although no process
    of exactly that name is listed (e.g. SecondaryNameNode passing as NameNode)."""
    from stackpulse.operators.verdicts import daemon_liveness

    live = daemon_liveness(fleet).where(F.col("running"))
    exact = _present_daemons(fleet).withColumnRenamed("process", "daemon")
    return live.join(exact, ["run_id", "daemon"], "left_anti").select(*RUN_KEYS, "daemon")


def unexpected_jvms(fleet: Fleet) -> DataFrame:
    """JVMs other than the stack daemons and the listing tool, per cluster, with
    how many hosts and runs list them."""
    known = (*C.STACK_DAEMONS, C.LISTING_TOOL)
    rows = fleet.process_lines.where(
        F.col("process").isNotNull()
        & ~F.col("process").isin(*known)
        & F.col("cluster_id").isNotNull()
    )
    return rows.groupBy("cluster_id", "process").agg(
        F.countDistinct("host_id").alias("hosts"),
        F.countDistinct("run_id").alias("runs"),
        F.count("*").alias("lines"),
    )


def daemon_sightings(fleet: Fleet) -> DataFrame:
    """``host_id, process, run_id, run_ts, pid`` of each run that lists a stack daemon
    (the smallest pid, if it lists several)."""
    return (
        fleet.process_lines.where(
            F.col("process").isin(*C.STACK_DAEMONS)
            & F.col("pid").isNotNull()
            & F.col("host_id").isNotNull()
        )
        .groupBy("host_id", "process", "run_id", "run_ts")
        .agg(F.min("pid").alias("pid"))
    )


def daemon_restarts(fleet: Fleet) -> DataFrame:
    """A daemon restart is a change of pid between consecutive runs of a host that
    list the daemon; runs without it are skipped, so downtime counts once."""
    seq = ordered_scan(
        daemon_sightings(fleet), ["host_id", "process"], ["run_ts", "run_id"], by_day(), lags=["pid"]
    )
    return seq.where(F.col("prev_pid").isNotNull() & (F.col("prev_pid") != F.col("pid"))).select(
        "host_id",
        "process",
        "run_id",
        "run_ts",
        F.col("prev_pid").alias("old_pid"),
        F.col("pid").alias("new_pid"),
    )


def _latest_presence(fleet: Fleet) -> DataFrame:
    """Each host's latest run with the stack daemons it lists by exact name."""
    latest = fleet.latest_runs.select("host_id", "cluster_id", "run_id")
    present = _present_daemons(fleet)
    return latest.join(present, "run_id", "left")


def daemon_placement(fleet: Fleet) -> DataFrame:
    """Per cluster, how many hosts' latest runs list each stack daemon (0 if none),
    exposing clusters with no NameNode or several."""
    latest = fleet.latest_runs.select("host_id", "cluster_id", "run_id")
    clusters = latest.where(F.col("cluster_id").isNotNull()).select("cluster_id").distinct()
    grid = clusters.select("cluster_id", F.explode(F.array(*[F.lit(p) for p in C.STACK_DAEMONS])).alias("process"))
    counts = (
        latest.join(_present_daemons(fleet), "run_id")
        .groupBy("cluster_id", "process")
        .agg(F.countDistinct("host_id").alias("hosts"))
    )
    return grid.join(counts, ["cluster_id", "process"], "left").select(
        "cluster_id", "process", F.coalesce(F.col("hosts"), F.lit(0)).cast("bigint").alias("hosts")
    )


def role_mismatch(fleet: Fleet) -> DataFrame:
    """Hosts whose latest listing lacks a daemon their role requires ('missing') or
    runs a stack daemon their role neither requires nor allows ('unexpected')."""
    latest = fleet.latest_runs.select("host_id", "run_id").join(
        fleet.hosts.select("host_id", "role"), "host_id"
    )
    present = _present_daemons(fleet)
    required = F.create_map(
        *[x for role, ds in C.ROLE_REQUIRED.items() for x in (F.lit(role), F.array(*[F.lit(d) for d in ds]).cast("array<string>"))]
    )
    allowed = F.create_map(
        *[x for role, ds in C.ROLE_ALLOWED.items() for x in (F.lit(role), F.array(*[F.lit(d) for d in ds]))]
    )
    req = F.coalesce(required[F.col("role")], F.array().cast("array<string>"))
    ok = F.concat(req, F.coalesce(allowed[F.col("role")], F.array().cast("array<string>")))
    needed = latest.select("host_id", "role", "run_id", F.explode(req).alias("process"))
    missing = needed.join(present, ["run_id", "process"], "left_anti").withColumn(
        "kind", F.lit("missing")
    )
    extra = (
        latest.withColumn("_ok", ok)
        .join(present, "run_id")
        .where(~F.array_contains(F.col("_ok"), F.col("process")))
        .withColumn("kind", F.lit("unexpected"))
    )
    cols = ["host_id", "role", "run_id", "process", "kind"]
    return missing.select(*cols).unionByName(extra.select(*cols))


def reimage_regressions(fleet: Fleet) -> DataFrame:
    """What a machine lost when it was re-imaged: tools and stack daemons in the latest run
    of its old installation that the latest run of the new one lacks.

    Installations of one machine share its hostname; a retired one was replaced by the next.
    """
    order = Window.partitionBy("hostname").orderBy("registered_ts", "host_id")
    machines = fleet.hosts.select("hostname", F.col("host_id").alias("old_host_id"), "retired_ts", F.lead("host_id").over(order).alias("new_host_id"))
    reimaged = machines.where("retired_ts is not null and new_host_id is not null").drop("retired_ts")
    flags = {"java": "java_ok", **{t: f"{t}_found" for t in C.TOOLS if t != "java"}}
    tools = F.array_compact(F.array(*[F.when(F.col(flag), F.lit(tool)) for tool, flag in flags.items()]))
    listed = _present_daemons(fleet).groupBy("run_id").agg(F.collect_set("process").alias("_daemons"))
    latest = fleet.latest_runs.select("host_id", "run_id", "run_ts", tools.alias("tool")).join(listed, "run_id", "left")
    latest = latest.withColumn("process", F.coalesce("_daemons", F.array().cast("array<string>")))

    def run_of(side: str) -> DataFrame:
        return latest.select(*[F.col(c).alias(f"{side}_{c}") for c in ("host_id", "run_ts", "tool", "process")])

    both = reimaged.join(run_of("old"), "old_host_id").join(run_of("new"), "new_host_id")

    def lost(kind: str) -> F.Column:
        gone = F.array_except(f"old_{kind}", f"new_{kind}")
        return F.transform(gone, lambda name: F.struct(F.lit(kind).alias("kind"), name.alias("name")))

    return both.select("old_host_id", "new_host_id", F.inline(F.concat(lost("tool"), lost("process"))), "hostname", F.col("old_run_ts").alias("last_seen_ts"))


def zookeeper_quorum(fleet: Fleet) -> DataFrame:
    """Per cluster and hour: ensemble size, ensemble members seen, members whose
    latest run in the hour lists QuorumPeerMain, and whether a majority held."""
    zk_runs = (
        fleet.process_lines.where(F.col("process") == C.ZOOKEEPER_MARK)
        .select("run_id", F.lit(True).alias("zk"))
        .distinct()
    )
    host_cluster = fleet.hosts.select("host_id", "cluster_id")
    members = (
        fleet.process_lines.where(
            (F.col("process") == C.ZOOKEEPER_MARK) & F.col("host_id").isNotNull()
        )
        .select("host_id")
        .distinct()
        .join(host_cluster, "host_id")
    )
    ensemble = members.groupBy("cluster_id").agg(F.count("*").cast("int").alias("ensemble"))
    runs = (
        fleet.located_runs.select("run_id", "host_id", "run_ts")
        .join(members, "host_id")
        .join(zk_runs, "run_id", "left")
        .withColumn("hour_start", F.date_trunc("hour", "run_ts"))
    )
    per_host = runs.groupBy("cluster_id", "host_id", "hour_start").agg(
        F.max(F.struct("run_ts", "run_id", F.coalesce(F.col("zk"), F.lit(False)).alias("zk"))).alias("_l")
    )
    hours = per_host.groupBy("cluster_id", "hour_start").agg(
        F.count("*").cast("int").alias("seen"),
        F.count(F.when(F.col("_l.zk"), 1)).cast("int").alias("up"),
    )
    return hours.join(ensemble, "cluster_id").select(
        "cluster_id",
        F.col("hour_start").cast("timestamp_ntz").alias("hour_start"),
        "ensemble",
        "seen",
        "up",
        (2 * F.col("up") > F.col("ensemble")).alias("quorum"),
    )


# Reference SQL (DuckDB) for the operators above, built on the fleet model's CTEs.
_EXPECTED_SQL = """
expected(component, process) AS (VALUES ('hadoop', 'NameNode'), ('hadoop', 'DataNode'),
  ('hadoop', 'SecondaryNameNode'), ('zookeeper', 'QuorumPeerMain'), ('kafka', 'Kafka'))"""

_LATEST_SQL = """
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY run_ts DESC, run_id DESC) AS rn
                 FROM runs WHERE host_id IS NOT NULL) WHERE rn = 1
)"""

PROCESS_INVENTORY_SQL = FLEET_SQL + """
SELECT run_id, host_id, run_ts, line_no, pid, process FROM procs
"""

MISSING_PROCESSES_SQL = FLEET_SQL + "," + _EXPECTED_SQL + """
SELECT r.run_id, r.host_id, r.run_ts, e.component, e.process
FROM runs r, expected e
WHERE NOT EXISTS (SELECT 1 FROM procs p WHERE p.run_id = r.run_id AND p.process = e.process)
"""

FALSE_DAEMON_PASS_SQL = FLEET_SQL + """,
live AS (
  SELECT run_id, host_id, run_ts, 'NameNode' AS daemon FROM runs WHERE hadoop_found AND jps_namenode
  UNION ALL SELECT run_id, host_id, run_ts, 'Kafka' FROM runs WHERE kafka_found AND jps_kafka
  UNION ALL SELECT run_id, host_id, run_ts, 'QuorumPeerMain' FROM runs WHERE kafka_found AND jps_zookeeper
)
SELECT * FROM live l
WHERE NOT EXISTS (SELECT 1 FROM procs p WHERE p.run_id = l.run_id AND p.process = l.daemon)
"""

UNEXPECTED_JVMS_SQL = FLEET_SQL + """
SELECT cluster_id, process, count(DISTINCT host_id) AS hosts, count(DISTINCT run_id) AS runs,
       count(*) AS lines
FROM procs
WHERE process IS NOT NULL AND cluster_id IS NOT NULL
  AND process NOT IN ('Jps', 'NameNode', 'DataNode', 'SecondaryNameNode', 'QuorumPeerMain', 'Kafka')
GROUP BY 1, 2
"""

DAEMON_RESTARTS_SQL = FLEET_SQL + """,
seen AS (
  SELECT host_id, process, run_id, run_ts, min(pid) AS pid FROM procs
  WHERE process IN ('NameNode', 'DataNode', 'SecondaryNameNode', 'QuorumPeerMain', 'Kafka')
    AND pid IS NOT NULL AND host_id IS NOT NULL
  GROUP BY 1, 2, 3, 4
),
seq AS (
  SELECT *, lag(pid) OVER (PARTITION BY host_id, process ORDER BY run_ts, run_id) AS old_pid FROM seen
)
SELECT host_id, process, run_id, run_ts, old_pid, pid AS new_pid FROM seq
WHERE old_pid IS NOT NULL AND old_pid <> pid
"""

DAEMON_PLACEMENT_SQL = FLEET_SQL + "," + _EXPECTED_SQL + "," + _LATEST_SQL + """
SELECT c.cluster_id, e.process,
       (SELECT count(DISTINCT l.host_id) FROM latest l JOIN procs p ON p.run_id = l.run_id
        WHERE l.cluster_id = c.cluster_id AND p.process = e.process) AS hosts
FROM (SELECT DISTINCT cluster_id FROM latest WHERE cluster_id IS NOT NULL) c, expected e
"""

ROLE_MISMATCH_SQL = FLEET_SQL + "," + _LATEST_SQL + """,
rules(role, process, kind) AS (VALUES
  ('master', 'NameNode', 'required'), ('worker', 'DataNode', 'required'),
  ('broker', 'Kafka', 'required'), ('single', 'NameNode', 'required'),
  ('single', 'DataNode', 'required'), ('single', 'SecondaryNameNode', 'required'),
  ('single', 'QuorumPeerMain', 'required'), ('single', 'Kafka', 'required'),
  ('master', 'SecondaryNameNode', 'allowed'), ('master', 'QuorumPeerMain', 'allowed'),
  ('broker', 'QuorumPeerMain', 'allowed')),
lr AS (SELECT l.host_id, h.role, l.run_id FROM latest l JOIN hosts h ON l.host_id = h.host_id),
present AS (
  SELECT DISTINCT run_id, process FROM procs
  WHERE process IN ('NameNode', 'DataNode', 'SecondaryNameNode', 'QuorumPeerMain', 'Kafka')
)
SELECT lr.host_id, lr.role, lr.run_id, ru.process, 'missing' AS kind
FROM lr JOIN rules ru ON ru.role = lr.role AND ru.kind = 'required'
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.run_id = lr.run_id AND p.process = ru.process)
UNION ALL
SELECT lr.host_id, lr.role, lr.run_id, p.process, 'unexpected'
FROM lr JOIN present p ON p.run_id = lr.run_id
WHERE NOT EXISTS (SELECT 1 FROM rules ru WHERE ru.role = lr.role AND ru.process = p.process)
"""

ZOOKEEPER_QUORUM_SQL = FLEET_SQL + """,
members AS (
  SELECT DISTINCT h.host_id, h.cluster_id FROM procs p JOIN hosts h ON p.host_id = h.host_id
  WHERE p.process = 'QuorumPeerMain'
),
ensemble AS (SELECT cluster_id, count(*) AS ensemble FROM members GROUP BY 1),
zk_runs AS (SELECT DISTINCT run_id FROM procs WHERE process = 'QuorumPeerMain'),
hourly AS (
  SELECT m.cluster_id, r.host_id, date_trunc('hour', r.run_ts) AS hour_start,
         arg_max(z.run_id IS NOT NULL, (r.run_ts, r.run_id)) AS up
  FROM runs r JOIN members m ON r.host_id = m.host_id LEFT JOIN zk_runs z ON z.run_id = r.run_id
  GROUP BY 1, 2, 3
)
SELECT h.cluster_id, h.hour_start, max(e.ensemble)::INTEGER AS ensemble, count(*)::INTEGER AS seen,
       count(*) FILTER (WHERE up)::INTEGER AS up, 2 * count(*) FILTER (WHERE up) > max(e.ensemble) AS quorum
FROM hourly h JOIN ensemble e ON h.cluster_id = e.cluster_id
GROUP BY 1, 2
"""

REIMAGE_REGRESSIONS_SQL = FLEET_SQL + "," + _LATEST_SQL + """,
pair AS (
  SELECT * FROM (SELECT hostname, host_id AS old_host_id, retired_ts,
                        lead(host_id) OVER (PARTITION BY hostname ORDER BY registered_ts, host_id) AS new_host_id FROM hosts)
  WHERE retired_ts IS NOT NULL AND new_host_id IS NOT NULL
),
thing AS (
  SELECT host_id, 'tool' AS kind, unnest(['java', 'hadoop', 'sqoop', 'flume', 'kafka']) AS name,
         unnest([java_ok, hadoop_found, sqoop_found, flume_found, kafka_found]) AS there FROM latest
  UNION ALL
  SELECT DISTINCT l.host_id, 'process', p.process, true FROM latest l JOIN procs p ON p.run_id = l.run_id
  WHERE p.process IN ('NameNode', 'DataNode', 'SecondaryNameNode', 'QuorumPeerMain', 'Kafka')
)
SELECT p.old_host_id, p.new_host_id, t.kind, t.name, p.hostname, o.run_ts AS last_seen_ts
FROM pair p JOIN latest o ON o.host_id = p.old_host_id JOIN latest n ON n.host_id = p.new_host_id
JOIN thing t ON t.host_id = p.old_host_id AND t.there
WHERE NOT EXISTS (SELECT 1 FROM thing x WHERE x.host_id = p.new_host_id AND x.kind = t.kind AND x.name = t.name AND x.there)
"""
