"""Exact counts of distinct active hosts over any span of days, from bitmaps.

The store keeps ``active_hosts``: for each day and cluster, one bit for every host that
reported, in bitmaps of 32,768 neighbouring host ids. Bitmaps of several days or clusters
are merged by OR, which counts a host once however often it reported. So a week, a month or
a group of clusters is counted from this table alone, without going back to the runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackpulse.plans.fleet import FLEET_SQL
from stackpulse.plans.store import CLOCK_SLACK, RECEIVED_DATE, FleetStore, overwrite_days

ROLLUP_COLUMNS = ("cluster_id", "period", "period_start", "hosts")


def merge_active_hosts(store: FleetStore, received_dates: list[dt.date]) -> None:
    """Recompute the bitmaps of every day that runs received on ``received_dates`` belong to.

    A header that comes after its probes can move a run to another host or past midnight, so
    the days beside them are recomputed too. Doing it again changes nothing.
    """
    days = store.days_near(received_dates)
    if not days:
        return
    runs = store.read("runs").where((F.col(RECEIVED_DATE) >= F.lit(days[0] - CLOCK_SLACK)) & F.col("host_id").isNotNull())
    active = runs.select("cluster_id", "host_id", F.to_date("run_ts").alias("day")).where(F.col("day").isin(days))
    bitmaps = active.groupBy("day", "cluster_id", F.bitmap_bucket_number("host_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("host_id")).alias("hosts")
    )
    overwrite_days(store, bitmaps, "active_hosts", days)


def active_hosts(store: FleetStore) -> DataFrame:
    """The bitmaps: ``day, cluster_id`` (null for hosts without a cluster), ``bucket, hosts``."""
    return store.read("active_hosts").where(F.col("bucket").isNotNull())


def count_hosts(bitmaps: DataFrame, *groups: Column | str) -> DataFrame:
    """Distinct hosts per group of ``bitmaps`` (any choice of days and clusters), as ``hosts``."""
    keys = [F.col(g) if isinstance(g, str) else g for g in groups]
    merged = bitmaps.groupBy(*keys, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("hosts")).alias("_n"))
    return merged.groupBy(*[c for c in merged.columns if c not in ("bucket", "_n")]).agg(F.sum("_n").alias("hosts"))


def rollup(store: FleetStore) -> DataFrame:
    """Active hosts by day, week (from Monday) and month, for each cluster and, with a null
    ``cluster_id``, for the whole fleet."""
    starts = [F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "day")).alias("period_start")) for p in ("day", "week", "month")]
    spread = active_hosts(store).select("cluster_id", "bucket", "hosts", F.inline(F.array(*starts)))
    period = ["period", "period_start"]
    clusters = count_hosts(spread.where("cluster_id is not null"), "cluster_id", *period)
    fleet = count_hosts(spread, *period).withColumn("cluster_id", F.lit(None).cast("bigint"))
    return clusters.unionByName(fleet).select(*ROLLUP_COLUMNS)


# Reference SQL (DuckDB) of the rollup once all runs are merged.
ACTIVE_HOSTS_ROLLUP_SQL = FLEET_SQL + """,
p AS (
  SELECT host_id, cluster_id, unnest(['day', 'week', 'month']) AS period,
         unnest([date_trunc('day', run_ts), date_trunc('week', run_ts), date_trunc('month', run_ts)])::DATE AS period_start
  FROM runs WHERE host_id IS NOT NULL
)
SELECT cluster_id, period, period_start, count(DISTINCT host_id) AS hosts FROM p WHERE cluster_id IS NOT NULL GROUP BY 1, 2, 3
UNION ALL SELECT NULL, period, period_start, count(DISTINCT host_id) FROM p GROUP BY 2, 3
"""
