"""The daily failure digest: a table by day of what newly fails, still fails or was fixed.

A host's *state* on a day is the verdicts of its latest run that day. Beside the digest, the
store keeps ``host_states``: for each day, the newest state of every host seen so far, with
the day since when each item has been failing. One day's partition therefore says all that
the following days need to know about the past.

A batch of runs can change the states of its own days and, through "since when", the digest
of every later day. So both tables are recomputed from the earliest of its days on, starting
from the states of the day before; earlier days are not read. Runs are only read for the
days of the batch, later states come from the stored ones. Doing it again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackpulse.plans.fleet import FACT_COLUMNS, FLEET_SQL, latest_per_key, verdicts
from stackpulse.plans.store import CLOCK_SLACK, RECEIVED_DATE, FleetStore, overwrite_days

DIGEST_COLUMNS = ("day", "host_id", "item", "cluster_id", "change", "failing_since")

#: These two items are only printed when they fail; without them all is well.
PRINTED_ON_FAILURE = ("hadoop", "kafka")

_FAILING = "array<struct<item: string, since: date>>"


def _items(holds: list[tuple[str, Column]]) -> Column:
    """The names whose condition holds."""
    return F.array_compact(F.array(*[F.when(condition, F.lit(item)) for item, condition in holds]))


def _day_states(runs: DataFrame) -> DataFrame:
    """``host_id, day, shown, failing``: the verdicts of each host's latest run of each day."""
    latest = latest_per_key(runs.withColumn("day", F.to_date("run_ts")), ["host_id", "day"], list(FACT_COLUMNS))
    failing = _items([(item, emitted & ~ok) for _, item, emitted, ok, _ in verdicts()])
    return latest.select(
        "host_id",
        "day",
        _items([(item, emitted) for _, item, emitted, _, _ in verdicts()]).alias("shown"),
        F.transform(failing, lambda item: F.struct(item.alias("item"), F.col("day").alias("since"))).cast(_FAILING).alias("failing"),
    )


def _with_since(states: DataFrame) -> DataFrame:
    """Set the day since when each item fails to the first of its unbroken series.

    A host has one state a day, so its states fit one window.
    """
    by_host = Window.partitionBy("host_id").orderBy("day")
    numbered = states.withColumn("_n", F.row_number().over(by_host))
    items = numbered.select("host_id", "day", "_n", F.inline("failing"))
    series = F.col("_n") - F.row_number().over(Window.partitionBy("host_id", "item").orderBy("_n"))
    since = F.min("since").over(Window.partitionBy("host_id", "item", "_series"))
    dated = items.withColumn("_series", series).withColumn("since", since)
    failing = dated.groupBy("host_id", "day").agg(F.collect_list(F.struct("item", "since")).alias("_failing"))
    joined = numbered.drop("_n").join(failing, ["host_id", "day"], "left")
    return joined.withColumn("failing", F.coalesce("_failing", F.array().cast(_FAILING))).drop("_failing")


def _changes(states: DataFrame) -> DataFrame:
    """``day, host_id, item, change, failing_since`` of each state against the one before."""
    before = F.coalesce(F.lag("failing").over(Window.partitionBy("host_id").orderBy("day")), F.array().cast(_FAILING))
    pairs = states.withColumn("_before", before)

    def item_in(items: str, item: Column) -> Column:
        return F.exists(items, lambda other: other["item"] == item)

    def row(f: Column, change: Column) -> Column:
        return F.struct(f["item"].alias("item"), change.alias("change"), f["since"].alias("failing_since"))

    now = F.transform("failing", lambda f: row(f, F.when(item_in("_before", f["item"]), "ongoing").otherwise("new")))
    gone = F.filter("_before", lambda f: ~item_in("failing", f["item"]))
    well = F.array_union("shown", F.array(*map(F.lit, PRINTED_ON_FAILURE)))
    over = F.transform(gone, lambda f: row(f, F.when(F.array_contains(well, f["item"]), "fixed").otherwise("hidden")))
    return pairs.select("day", "host_id", F.inline(F.concat(now, over)))


def _stored(store: FleetStore, table: str) -> DataFrame | None:
    rows = store._read(table)
    return None if rows is None else rows.where(F.col("host_id").isNotNull())


def merge_failure_digest(store: FleetStore, received_dates: list[dt.date]) -> None:
    """Bring the digest up to date with the runs received on ``received_dates``."""
    near = store.days_near(received_dates)
    if not near:
        return
    first = near[0]
    runs = store.read("runs").where(
        (F.col(RECEIVED_DATE) >= F.lit(first - CLOCK_SLACK)) & F.to_date("run_ts").isin(near) & F.col("host_id").isNotNull()
    )
    states = _day_states(runs)
    last = first
    stored = _stored(store, "host_states")
    if stored is not None:
        later = stored.where((F.col("day") > F.lit(first)) & ~F.col("day").isin(near) & (F.col("state_day") == F.col("day")))
        own_day = F.transform("failing", lambda f: F.struct(f["item"].alias("item"), F.col("day").alias("since")))
        states = states.unionByName(later.select("host_id", "day", "shown", own_day.cast(_FAILING).alias("failing")))
        bounds = stored.agg(F.max(F.when(F.col("day") < F.lit(first), F.col("day"))).alias("before"), F.max("day").alias("last")).first()
        carried = stored.where(F.col("day") == F.lit(bounds.before))
        states = states.unionByName(carried.select("host_id", F.col("state_day").alias("day"), "shown", "failing"))
        last = max(last, bounds.last or last)
    states = _with_since(states).checkpoint()
    last = max(last, states.agg(F.max("day")).first()[0] or last)

    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.partitionBy("host_id").orderBy("day")), 1), F.lit(last))
    start = F.greatest("day", F.lit(first))
    spans = states.withColumn("_until", until).where(F.col("_until") >= start)
    held = spans.select("host_id", F.col("day").alias("state_day"), "shown", "failing", F.explode(F.sequence(start, "_until")).alias("day"))
    overwrite_days(store, held, "host_states", days)

    clusters = store.hosts.select("host_id", "cluster_id")
    digest = _changes(states).where(F.col("day") >= F.lit(first)).join(clusters, "host_id", "left")
    overwrite_days(store, digest, "failure_digest", days)


def failure_digest(store: FleetStore) -> DataFrame:
    """The digest table."""
    return store.read("failure_digest").where(F.col("host_id").isNotNull()).select(*DIGEST_COLUMNS)


# Reference SQL (DuckDB) of the digest once all runs are merged.
FAILURE_DIGEST_SQL = FLEET_SQL + """,
state AS (
  SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY day) AS n FROM (
    SELECT host_id, run_id, CAST(run_ts AS DATE) AS day,
           row_number() OVER (PARTITION BY host_id, CAST(run_ts AS DATE) ORDER BY run_ts DESC, run_id DESC) AS rn
    FROM runs WHERE host_id IS NOT NULL
  ) WHERE rn = 1
),
shown AS (SELECT s.host_id, s.day, s.n, r.item, r.ok FROM state s JOIN report r ON r.run_id = s.run_id),
series AS (
  SELECT *, min(day) OVER (PARTITION BY host_id, item, g) AS since FROM (
    SELECT *, n - row_number() OVER (PARTITION BY host_id, item ORDER BY n) AS g FROM shown WHERE NOT ok
  )
),
pairs AS (
  SELECT s.day, s.host_id, i.item, now.since AS now_since, old.since AS old_since, w.item IS NOT NULL AS printed
  FROM state s
  JOIN (SELECT DISTINCT host_id, item FROM series) i ON i.host_id = s.host_id
  LEFT JOIN series now ON now.host_id = s.host_id AND now.n = s.n AND now.item = i.item
  LEFT JOIN series old ON old.host_id = s.host_id AND old.n = s.n - 1 AND old.item = i.item
  LEFT JOIN shown w ON w.host_id = s.host_id AND w.n = s.n AND w.item = i.item
)
SELECT p.day, p.host_id, p.item, h.cluster_id,
       CASE WHEN now_since IS NOT NULL AND old_since IS NULL THEN 'new' WHEN now_since IS NOT NULL THEN 'ongoing'
            WHEN printed OR item IN ('hadoop', 'kafka') THEN 'fixed' ELSE 'hidden' END AS change,
       coalesce(now_since, old_since) AS failing_since
FROM pairs p LEFT JOIN hosts h ON h.host_id = p.host_id
WHERE now_since IS NOT NULL OR old_since IS NOT NULL
"""
