"""What changes over time on a host: daemon lifetimes, failures that follow one another,
and probes that became slower for good."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackpulse.operators.history import SEQ_ORDER
from stackpulse.operators.processes import DAEMON_RESTARTS_SQL, daemon_restarts, daemon_sightings
from stackpulse.plans.fleet import FLEET_SQL, Fleet, verdicts
from stackpulse.plans.ordered import by_day, exact_median, ordered_scan


def daemon_survival(fleet: Fleet) -> DataFrame:
    """How long daemons run before a restart: a survival curve per daemon, in whole hours.

    A life begins with a restart (a daemon's first life on a host is left out, as its
    beginning wasn't seen) and ends with the next one. Daemons still running count as
    survivors up to their last sighting, so that long lives aren't underrated.
    """
    keys = ["host_id", "process"]
    last = daemon_sightings(fleet).groupBy(*keys).agg(F.max("run_ts").alias("_last"))
    starts = daemon_restarts(fleet).select(*keys, *SEQ_ORDER)
    lives = ordered_scan(starts, keys, SEQ_ORDER, by_day(), leads=["run_ts"]).join(last, keys)
    hours = F.timestamp_diff("HOUR", F.col("run_ts"), F.coalesce("next_run_ts", "_last"))
    by_hours = lives.groupBy("process", hours.alias("hours")).agg(F.count("*").alias("_lives"), F.count("next_run_ts").alias("restarts"))
    # One row per daemon and number of hours: five daemons, and hours as far as records go.
    order = Window.partitionBy("process").orderBy("hours")
    at_risk = F.sum("_lives").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ended = by_hours.withColumn("at_risk", at_risk).where("restarts > 0")
    kept = F.product(1 - F.col("restarts") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ended.select("process", "hours", "at_risk", "restarts", kept.alias("survival"))


#: Patterns must occur in one of so many host-days, and on so many hosts.
RAREST_SHARE = 100
FEWEST_HOSTS = 3


def _starts_from(fleet: Fleet) -> DataFrame:
    """``host_day, left, starts``: for the last ``left`` runs of a host's day in which items
    start to fail, those items, each with the number of such runs after its first start."""
    failing = [(item, emitted & ~ok) for _, item, emitted, ok, _ in verdicts()]
    mask = reduce(Column.__add__, [F.when(fails, 1 << i).otherwise(0) for i, (_, fails) in enumerate(failing)])
    runs = fleet.located_runs.select("host_id", *SEQ_ORDER, mask.alias("failing"))
    seq = ordered_scan(runs, ["host_id"], SEQ_ORDER, by_day(), lags=["failing"])
    new = seq.withColumn("new", F.col("failing").bitwiseAND(F.bitwise_not("prev_failing"))).where("new > 0")
    backwards = Window.partitionBy("host_day").orderBy(*map(F.desc, SEQ_ORDER))
    numbered = new.withColumn("host_day", F.struct("host_id", F.to_date("run_ts").alias("day"))).withColumn("left", F.row_number().over(backwards))

    def first_start(i: int, item: str) -> Column:
        left = F.max(F.when(F.col("new").bitwiseAND(1 << i) > 0, F.col("left") - 1))
        return F.struct(F.lit(item).alias("item"), left.over(backwards.rowsBetween(Window.unboundedPreceding, 0)).alias("left"))

    starts = F.array(*[first_start(i, item) for i, (item, _) in enumerate(failing)])
    return numbered.select("host_day", "left", starts.alias("starts")).withColumn("starts", F.filter("starts", lambda s: s["left"].isNotNull()))


def failure_precursors(fleet: Fleet) -> DataFrame:
    """Failures that tend to come before others on the same host and day, as patterns
    ``a>b>...`` of items that start to fail one after the other.

    Patterns grow item by item. For each pattern that a host-day contains, only the number of
    runs left after its earliest occurrence is kept; the next item is looked up there, so days
    with many runs cost no more than others. A pattern can't be more frequent than its
    beginning, so rare ones aren't followed up.
    """
    starts = _starts_from(fleet).checkpoint()
    grown = starts.groupBy("host_day").agg(F.max("left").alias("left")).withColumn("pattern", F.lit(""))
    least = grown.count() / RAREST_SHARE
    levels: list[DataFrame] = []
    while True:
        items = grown.join(starts, ["host_day", "left"]).select("host_day", F.col("pattern").alias("start"), F.inline("starts"))
        pattern = F.concat_ws(">", F.nullif("start", F.lit("")), "item")
        grown = items.select("host_day", "start", pattern.alias("pattern"), "left").checkpoint()
        by_host = grown.groupBy("start", "pattern", "host_day.host_id").agg(F.count("*").alias("n"))
        counts = by_host.groupBy("start", "pattern").agg(F.sum("n").alias("host_days"), F.count("*").alias("hosts"))
        frequent = counts.where((F.col("host_days") >= least) & (F.col("hosts") >= FEWEST_HOSTS)).checkpoint()
        levels.append(frequent)
        if frequent.isEmpty():
            break
        grown = grown.join(frequent.select("pattern"), "pattern", "left_semi")
    found = reduce(DataFrame.unionByName, levels)
    starts = found.select(F.col("pattern").alias("start"), F.col("host_days").alias("_before"))
    return found.join(starts, "start").select("pattern", "host_days", "hosts", (F.col("host_days") / F.col("_before")).alias("confidence"))


#: A shift is held for real when chance would give one as clear less often than this.
ALPHA = 0.001


def latency_shift_points(fleet: Fleet, alpha: float = ALPHA) -> DataFrame:
    """For every host and probe, the run after which its durations most likely became longer
    for good, by Pettitt's rank test.

    The test statistic after k runs counts pairs of a run up to k and a later one: those
    where the later one took longer, less those where it took shorter. It is a running sum,
    over time, of how many of all runs took longer than each run less how many took shorter,
    and those numbers are running totals over the values. So no run meets another one.
    """
    keys = ["host_id", "probe"]
    hosts = fleet.located_runs.select("run_id", "host_id")
    timed = fleet.probes_with("started_ts", "elapsed_ms").where("elapsed_ms is not null").join(hosts, "run_id")
    timed = timed.select(*keys, "run_id", "started_ts", "elapsed_ms").checkpoint()
    values = timed.groupBy(*keys, "elapsed_ms").agg(F.count("*").alias("_same"))
    ranked = ordered_scan(values, keys, ["elapsed_ms"], F.floor(F.col("elapsed_ms") / 100), running_sums={"_upto": "_same"})
    points = values.groupBy(*keys).agg(F.sum("_same").alias("points"))
    longer_less_shorter = F.col("points") - F.col("_upto") - (F.col("_upto") - F.col("_same"))
    ranked = ranked.join(points, keys).select(*keys, "elapsed_ms", "points", longer_less_shorter.alias("_step"), F.lit(1).alias("_one"))
    seq = ordered_scan(
        timed.join(ranked, [*keys, "elapsed_ms"]),
        keys,
        ["started_ts", "run_id"],
        by_day("started_ts"),
        leads=["started_ts"],
        running_sums={"_u": "_step", "_k": "_one"},
    ).select(*keys, "elapsed_ms", "points", "next_started_ts", "_u", "_k").checkpoint()
    last = F.max(F.struct("_u", (-F.col("_k")).alias("_minus_k"), F.col("next_started_ts").alias("shift_ts"), "points"))
    shifts = seq.where("next_started_ts is not null").groupBy(*keys).agg(last.alias("s")).select(*keys, "s.*")
    halves = seq.join(shifts.select(*keys, "_minus_k"), keys).withColumn("_after", F.col("_k") + F.col("_minus_k") > 0)
    medians = exact_median(halves, [*keys, "_after"], "elapsed_ms", F.floor(F.col("elapsed_ms") / 100)).groupBy(*keys).agg(
        F.max(F.when(~F.col("_after"), F.col("median"))).alias("median_before"), F.max(F.when(F.col("_after"), F.col("median"))).alias("median_after")
    )
    n, u = F.col("points").cast("double"), F.col("_u").cast("double")
    chance = F.when(u <= 0, 1.0).otherwise(F.exp(-6 * u * u / (n * n * n + n * n)))
    return shifts.join(medians, keys).select(
        *keys, "points", "shift_ts", "median_before", "median_after", chance.alias("p_value"), (chance < alpha).alias("slower")
    )


# Reference SQL (DuckDB) for the operators above.

DAEMON_SURVIVAL_SQL = f"""
WITH r AS ({DAEMON_RESTARTS_SQL}),
seen AS ({FLEET_SQL}
  SELECT host_id, process, max(run_ts) AS last_ts FROM procs WHERE pid IS NOT NULL AND host_id IS NOT NULL GROUP BY 1, 2
),
life AS (
  SELECT r.host_id, r.process, r.run_ts, lead(r.run_ts) OVER (PARTITION BY r.host_id, r.process ORDER BY r.run_ts, r.run_id) AS next_ts, last_ts
  FROM r JOIN seen ON seen.host_id = r.host_id AND seen.process = r.process
),
h AS (SELECT process, next_ts IS NOT NULL AS ended, datesub('hour', run_ts, coalesce(next_ts, last_ts)) AS hours FROM life),
t AS (SELECT process, hours, count(*) AS restarts FROM h WHERE ended GROUP BY 1, 2),
a AS (SELECT t.*, (SELECT count(*) FROM h WHERE h.process = t.process AND h.hours >= t.hours) AS at_risk FROM t)
SELECT process, hours, at_risk, restarts,
       product(1 - restarts / at_risk) OVER (PARTITION BY process ORDER BY hours) AS survival
FROM a
"""

FAILURE_PRECURSORS_SQL = FLEET_SQL.replace("WITH named", "WITH RECURSIVE named", 1) + """,
ordered AS (
  SELECT run_id, host_id, CAST(run_ts AS DATE) AS day, row_number() OVER (PARTITION BY host_id ORDER BY run_ts, run_id) AS n
  FROM runs WHERE host_id IS NOT NULL
),
fails AS (SELECT o.*, r.item FROM ordered o JOIN report r ON r.run_id = o.run_id WHERE NOT r.ok),
starts AS MATERIALIZED (
  SELECT f.host_id, f.day, f.n, f.item FROM fails f ANTI JOIN fails b ON b.host_id = f.host_id AND b.n = f.n - 1 AND b.item = f.item
  WHERE f.n > 1
),
contained AS (
  SELECT host_id, day, item AS pattern, '' AS start, min(n) AS n FROM starts GROUP BY 1, 2, 3
  UNION
  SELECT c.host_id, c.day, c.pattern || '>' || s.item, c.pattern, min(s.n)
  FROM contained c JOIN starts s ON s.host_id = c.host_id AND s.day = c.day AND s.n > c.n
  GROUP BY 1, 2, 3, 4
),
counts AS (SELECT pattern, start, count(*) AS host_days, count(DISTINCT host_id) AS hosts FROM contained GROUP BY 1, 2)
SELECT c.pattern, c.host_days, c.hosts, c.host_days / b.host_days AS confidence
FROM counts c JOIN counts b ON b.pattern = c.start
WHERE c.hosts >= 3 AND 100 * c.host_days >= (SELECT count(DISTINCT (host_id, day)) FROM starts)
"""

LATENCY_SHIFT_POINTS_SQL = FLEET_SQL + """,
x AS (
  SELECT r.host_id, c.probe, c.started_ts, c.elapsed_ms,
         row_number() OVER (PARTITION BY r.host_id, c.probe ORDER BY c.started_ts, c.run_id) AS k,
         count(*) OVER (PARTITION BY r.host_id, c.probe) AS n
  FROM clean c JOIN runs r ON r.run_id = c.run_id WHERE c.elapsed_ms IS NOT NULL AND r.host_id IS NOT NULL
),
step AS (
  SELECT a.host_id, a.probe, a.k, a.n, sum(sign(b.elapsed_ms - a.elapsed_ms)) AS d
  FROM x a JOIN x b ON b.host_id = a.host_id AND b.probe = a.probe GROUP BY 1, 2, 3, 4
),
u AS (SELECT *, sum(d) OVER (PARTITION BY host_id, probe ORDER BY k) AS u FROM step),
best AS (SELECT host_id, probe, n, arg_max(k, (u, -k)) AS k, max(u) AS u FROM u WHERE k < n GROUP BY 1, 2, 3)
SELECT b.host_id, b.probe, b.n AS points, max(x.started_ts) FILTER (WHERE x.k = b.k + 1) AS shift_ts,
       median(x.elapsed_ms) FILTER (WHERE x.k <= b.k) AS median_before, median(x.elapsed_ms) FILTER (WHERE x.k > b.k) AS median_after,
       CASE WHEN b.u <= 0 THEN 1.0 ELSE exp(-6.0 * b.u * b.u / (b.n::DOUBLE ** 3 + b.n::DOUBLE ** 2)) END::DOUBLE AS p_value,
       p_value < 0.001 AS slower
FROM best b JOIN x ON x.host_id = b.host_id AND x.probe = b.probe GROUP BY b.host_id, b.probe, b.n, b.k, b.u
"""
