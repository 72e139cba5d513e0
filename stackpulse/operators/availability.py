"""What outages have to do with clusters, upgrades and versions.

All three reports turn time spans into running totals over one ordered scan per cluster or
host (see ``ordered_scan``), instead of joining every span with every run in it. Their cost
grows with the number of runs and spans, not with their product, and a host or cluster with
a large share of all runs is scanned by many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackpulse.functions import checks as C
from stackpulse.functions.times import ts_lit
from stackpulse.operators.history import DOWN, OUTAGE_INTERVALS_SQL, SEQ_ORDER, located_facts, outage_intervals
from stackpulse.operators.versions import VERSION_CHANGES_SQL, _VERSIONS_SQL, version_changes, versioned_lines
from stackpulse.plans.fleet import FLEET_SQL, Fleet
from stackpulse.plans.ordered import by_day, ordered_scan


def cluster_outages(fleet: Fleet) -> DataFrame:
    """When a service was out for a cluster as a whole: more than half of its watched hosts
    down at once.

    A host is watched for a service from its first run that had it accessible until the
    newest run of the fleet, or until it retired. Every border of a watched or down span
    changes two running totals, watched and down hosts; the cluster is out from the border
    where the majority is lost to the one where it is back.
    """
    keys = ["cluster_id", "service"]
    newest = fleet.runs.agg(F.max("run_ts")).first()[0]
    newest = ts_lit(newest) if newest else F.lit(None).cast("timestamp_ntz")
    hosts = fleet.hosts.where(F.col("cluster_id").isNotNull()).select("host_id", "cluster_id", "retired_ts")
    first_up = located_facts(fleet).where(F.col("status") == C.ACCESSIBLE).groupBy("host_id", "service").agg(F.min("run_ts").alias("start"))
    watched = first_up.join(hosts, "host_id").select(*keys, "host_id", "start", F.least(newest, "retired_ts").alias("end"))
    outages = outage_intervals(fleet).select("host_id", "service", "start_ts", "end_ts")
    # An outage that is still open lasts as long as its host is watched.
    down = watched.join(outages, ["host_id", "service"]).select(
        *keys, "host_id", F.col("start_ts").alias("start"), F.least("end_ts", "end").alias("end"), F.lit(1).alias("is_down")
    )
    # A few rows per host, read several times below.
    spans = watched.withColumn("is_down", F.lit(0)).unionByName(down).where("start < end").checkpoint()
    down = spans.where("is_down = 1")

    borders = [F.struct(F.col(c).alias("at"), F.lit(sign).alias("_sign")) for c, sign in (("start", 1), ("end", -1))]
    changes = spans.select(*keys, "is_down", F.inline(F.array(*borders))).groupBy(*keys, "at").agg(
        F.sum(F.col("_sign") * (1 - F.col("is_down"))).alias("_w"), F.sum(F.col("_sign") * F.col("is_down")).alias("_d")
    )
    minute = F.date_trunc("minute", "at")
    totals = ordered_scan(changes, keys, ["at"], minute, leads=["at"], running_sums={"watched": "_w", "down": "_d"})
    # Neighbouring stretches that are out share the number of stretches before them that are not.
    held = totals.withColumn("_held", F.when(2 * F.col("down") > F.col("watched"), 0).otherwise(1))
    labelled = ordered_scan(held, keys, ["at"], minute, running_sums={"_stretch": "_held"}).where("_held = 0")
    out = labelled.groupBy(*keys, "_stretch").agg(
        F.min("at").alias("start_ts"), F.max("next_at").alias("_until"), F.max("down").alias("peak_down"), F.max("watched").alias("peak_watched")
    )

    def days(start: str, end: str) -> F.Column:
        return F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("_day")

    hit = (
        out.select(*keys, "start_ts", "_until", days("start_ts", "_until"))
        .join(down.select(*keys, "host_id", "start", "end", days("start", "end")), [*keys, "_day"])
        .where("start < _until and end > start_ts")
        .groupBy(*keys, "start_ts")
        .agg(F.countDistinct("host_id").alias("affected_hosts"))
    )
    return out.join(hit, [*keys, "start_ts"]).select(
        *keys, "start_ts", F.when(F.col("_until") < newest, F.col("_until")).alias("end_ts"), "peak_down", "peak_watched", "affected_hosts"
    )


UPGRADE_WINDOW = dt.timedelta(hours=24)


def upgrade_impact(fleet: Fleet, window: dt.timedelta = UPGRADE_WINDOW) -> DataFrame:
    """HDFS and Kafka availability on hosts that changed a tool's version, in the time
    ``window`` before and after the change, by version pair.

    Runs that lack the service's tool don't count, nor do hosts that never had the service
    accessible. Each change puts three marks into its host's runs: where its window starts,
    the change itself, and where the window ends. Differences of the running totals at the
    marks are the runs in between.
    """
    counts = {f"{s}_{kind}": F.col(f"{s}_status") for s in C.SERVICES for kind in ("runs", "up")}
    counted = [
        F.when(status == C.ACCESSIBLE if name.endswith("_up") else status != C.NOT_FOUND, 1).otherwise(0).alias(name)
        for name, status in counts.items()
    ]
    runs = fleet.located_runs.select("host_id", "run_ts", F.lit(1).alias("_kind"), "run_id", *counted)
    pair = ["tool", "old_version", "new_version"]
    # A mark comes before a run of the same time, so that it counts earlier runs only.
    marks = version_changes(fleet).select(
        "host_id",
        F.lit(0).alias("_kind"),
        "run_id",
        *pair,
        F.inline(
            F.array(
                *[
                    F.struct((F.col("run_ts") + F.lit(shift * window)).alias("run_ts"), F.lit(b).alias("_before"), F.lit(a).alias("_after"))
                    for shift, b, a in ((-1, -1, 0), (0, 1, -1), (1, 0, 1))
                ]
            )
        ),
        *[F.lit(0).alias(name) for name in counts],
    )
    order = ["run_ts", "_kind", "run_id", "tool"]
    seq = ordered_scan(
        runs.unionByName(marks, allowMissingColumns=True), ["host_id"], order, by_day(), running_sums={f"_sum_{name}": name for name in counts}
    )
    changes = seq.where("_kind = 0").groupBy("host_id", "run_id", *pair).agg(
        *[F.sum(F.col(side) * F.col(f"_sum_{name}")).alias(f"{name}{side}") for name in counts for side in ("_before", "_after")]
    )
    had = fleet.located_runs.groupBy("host_id").agg(*[F.bool_or(F.col(f"{s}_status") == C.ACCESSIBLE).alias(f"_had_{s}") for s in C.SERVICES])

    def of_service(service: str) -> F.Column:
        kinds = {"runs_before": "runs_before", "accessible_before": "up_before", "runs_after": "runs_after", "accessible_after": "up_after"}
        values = [F.when(F.col(f"_had_{service}"), F.col(f"{service}_{c}")).otherwise(0).alias(name) for name, c in kinds.items()]
        return F.struct(F.lit(service).alias("service"), *values)

    by_change = changes.join(had, "host_id").select("host_id", *pair, F.inline(F.array(*map(of_service, C.SERVICES))))
    numbers = ["runs_before", "accessible_before", "runs_after", "accessible_after"]
    impact = by_change.groupBy(*pair, "service").agg(
        F.count("*").alias("changes"), F.countDistinct("host_id").alias("hosts"), *[F.sum(c).alias(c) for c in numbers]
    )
    return impact.select(
        *pair, "service", "changes", "hosts",
        "runs_before", "accessible_before", F.try_divide("accessible_before", "runs_before").alias("availability_before"),
        "runs_after", "accessible_after", F.try_divide("accessible_after", "runs_after").alias("availability_after"),
    )


def outages_by_version(fleet: Fleet) -> DataFrame:
    """How often HDFS and Kafka outages began under each tool version.

    A run is exposed when the host's run before it had the service accessible; an outage
    begins at an exposed run that finds it down. A tool's version is carried forward from
    the host's latest run that told it, as the greatest (time, run, version) so far.
    """
    told = versioned_lines(fleet).groupBy("run_id").agg(*[F.max(F.when(F.col("tool") == t, F.col("version"))).alias(t) for t in C.VERSIONED_TOOLS])
    runs = fleet.located_runs.select("host_id", *SEQ_ORDER, *[f"{s}_status" for s in C.SERVICES]).join(told, "run_id", "left")
    for tool in C.VERSIONED_TOOLS:
        runs = runs.withColumn(f"_{tool}", F.when(F.col(tool).isNotNull(), F.struct(*SEQ_ORDER, F.col(tool).alias("version"))))
    seq = ordered_scan(
        runs, ["host_id"], SEQ_ORDER, by_day(), lags=[f"{s}_status" for s in C.SERVICES], prior_maxes={f"_last_{t}": f"_{t}" for t in C.VERSIONED_TOOLS}
    )
    services = [F.struct(F.lit(s).alias("service"), F.col(f"prev_{s}_status").alias("_prev"), F.col(f"{s}_status").alias("_now")) for s in C.SERVICES]
    tools = [F.struct(F.lit(t).alias("tool"), F.coalesce(F.col(t), F.col(f"_last_{t}.version")).alias("version")) for t in C.VERSIONED_TOOLS]
    exposed = seq.select("host_id", *C.VERSIONED_TOOLS, *[f"_last_{t}" for t in C.VERSIONED_TOOLS], F.inline(F.array(*services))).where(F.col("_prev") == C.ACCESSIBLE)
    keys = ["service", "tool", "version"]
    by_host = exposed.select("host_id", "service", "_now", F.inline(F.array(*tools))).groupBy("host_id", *keys).agg(
        F.count("*").alias("exposed_runs"), F.count_if(F.col("_now").isin(*DOWN)).alias("outages")
    )
    return by_host.groupBy(*keys).agg(
        F.count("*").alias("hosts"),
        F.sum("exposed_runs").alias("exposed_runs"),
        F.sum("outages").alias("outages"),
        (F.sum("outages") / F.sum("exposed_runs")).alias("outage_rate"),
    )


# Reference SQL (DuckDB) for the operators above.

CLUSTER_OUTAGES_SQL = f"""
WITH o AS ({OUTAGE_INTERVALS_SQL}),
f AS ({FLEET_SQL} SELECT * FROM facts WHERE host_id IS NOT NULL),
newest AS ({FLEET_SQL} SELECT max(run_ts) AS t FROM runs),
w AS (
  SELECT h.cluster_id, f.service, f.host_id, min(f.run_ts) AS s,
         least(any_value(newest.t), any_value(h.retired_ts)) AS e
  FROM f JOIN hosts h ON h.host_id = f.host_id AND h.cluster_id IS NOT NULL, newest
  WHERE f.status = 'accessible' GROUP BY 1, 2, 3
),
d AS (
  SELECT w.cluster_id, w.service, w.host_id, greatest(o.start_ts, w.s) AS s, least(coalesce(o.end_ts, w.e), w.e) AS e
  FROM o JOIN w ON w.host_id = o.host_id AND w.service = o.service
),
border AS (
  SELECT cluster_id, service, s AS t FROM w UNION SELECT cluster_id, service, e FROM w
  UNION SELECT cluster_id, service, s FROM d WHERE s < e UNION SELECT cluster_id, service, e FROM d WHERE s < e
),
state AS (
  SELECT *, lead(t) OVER (PARTITION BY cluster_id, service ORDER BY t) AS next_t,
         (SELECT count(*) FROM w WHERE w.cluster_id = b.cluster_id AND w.service = b.service AND w.s <= b.t AND b.t < w.e) AS watched,
         (SELECT count(*) FROM d WHERE d.cluster_id = b.cluster_id AND d.service = b.service AND d.s <= b.t AND b.t < d.e) AS down
  FROM border b
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY cluster_id, service ORDER BY t)
          - row_number() OVER (PARTITION BY cluster_id, service, 2 * down > watched ORDER BY t) AS g
  FROM state
),
stretch AS (
  SELECT cluster_id, service, min(t) AS start_ts, max(next_t) AS until, max(down) AS peak_down, max(watched) AS peak_watched
  FROM numbered WHERE 2 * down > watched GROUP BY cluster_id, service, g
)
SELECT cluster_id, service, start_ts, CASE WHEN until < newest.t THEN until END AS end_ts, peak_down, peak_watched,
       (SELECT count(DISTINCT host_id) FROM d WHERE d.cluster_id = x.cluster_id AND d.service = x.service
        AND d.s < d.e AND d.s < x.until AND d.e > x.start_ts) AS affected_hosts
FROM stretch x, newest
"""

UPGRADE_IMPACT_SQL = f"""
WITH c AS ({VERSION_CHANGES_SQL}),
f AS ({FLEET_SQL} SELECT * FROM facts WHERE host_id IS NOT NULL),
had AS (SELECT DISTINCT host_id, service FROM f WHERE status = 'accessible'),
counted AS (SELECT f.* FROM f JOIN had USING (host_id, service) WHERE status <> 'not_found'),
near AS (
  SELECT c.tool, c.old_version, c.new_version, k.service, k.status = 'accessible' AS up, k.run_ts < c.run_ts AS before
  FROM c JOIN counted k ON k.host_id = c.host_id
   AND k.run_ts >= c.run_ts - INTERVAL 24 HOUR AND k.run_ts < c.run_ts + INTERVAL 24 HOUR
),
n AS (
  SELECT tool, old_version, new_version, service,
         count(*) FILTER (WHERE before) AS rb, count(*) FILTER (WHERE before AND up) AS ab,
         count(*) FILTER (WHERE NOT before) AS ra, count(*) FILTER (WHERE NOT before AND up) AS aa
  FROM near GROUP BY ALL
),
p AS (
  SELECT tool, old_version, new_version, s.service, count(*) AS changes, count(DISTINCT host_id) AS hosts
  FROM c, (VALUES ('hdfs'), ('kafka')) s(service) GROUP BY ALL
)
SELECT p.tool, p.old_version, p.new_version, p.service, p.changes, p.hosts,
       coalesce(rb, 0) AS runs_before, coalesce(ab, 0) AS accessible_before, ab / nullif(rb, 0) AS availability_before,
       coalesce(ra, 0) AS runs_after, coalesce(aa, 0) AS accessible_after, aa / nullif(ra, 0) AS availability_after
FROM p LEFT JOIN n USING (tool, old_version, new_version, service)
"""

OUTAGES_BY_VERSION_SQL = FLEET_SQL + "," + _VERSIONS_SQL + """,
s AS (
  SELECT *, lag(status) OVER (PARTITION BY host_id, service ORDER BY run_ts, run_id) AS prev
  FROM facts WHERE host_id IS NOT NULL
),
e AS (
  SELECT s.*, t.tool,
         (SELECT arg_max(tv.version, (tv.run_ts, tv.run_id)) FROM tv
          WHERE tv.host_id = s.host_id AND tv.tool = t.tool AND tv.version IS NOT NULL
            AND (tv.run_ts, tv.run_id) <= (s.run_ts, s.run_id)) AS version
  FROM s, (VALUES ('java'), ('hadoop'), ('sqoop'), ('flume')) t(tool) WHERE s.prev = 'accessible'
)
SELECT service, tool, version, count(DISTINCT host_id) AS hosts, count(*) AS exposed_runs,
       count(*) FILTER (WHERE status IN ('not_running', 'not_accessible')) AS outages,
       count(*) FILTER (WHERE status IN ('not_running', 'not_accessible')) / count(*) AS outage_rate
FROM e GROUP BY 1, 2, 3
"""
