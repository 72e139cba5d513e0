"""Kafka topic reports from the topic listings of accessible brokers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackpulse.functions import checks as C
from stackpulse.functions.text import output_lines
from stackpulse.operators.fleetwide import SKETCH_RSD
from stackpulse.plans.fleet import FLEET_SQL, Fleet, latest_per_key
from stackpulse.plans.ordered import by_day, ordered_scan


def topic_inventory(fleet: Fleet) -> DataFrame:
    """One row per non-empty topic line of every run whose Kafka was accessible."""
    return fleet.topic_lines.select("run_id", "host_id", "run_ts", "line_no", "topic")


def _listings(fleet: Fleet) -> DataFrame:
    """Runs of known hosts whose Kafka was accessible, with the hash of their listing."""
    runs = fleet.located_runs.where(F.col("kafka_status") == C.ACCESSIBLE)
    return runs.select("host_id", "cluster_id", "run_id", "run_ts").join(fleet.listing_ids, "run_id")


def topic_catalog(fleet: Fleet) -> DataFrame:
    """Per cluster and topic: first and last listing time, hosts and listings.

    A host's runs with the same listing are counted before its topics are looked up.
    """
    span = [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    listed = (
        _listings(fleet)
        .where(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id", "host_id", "listing")
        .agg(F.min("run_ts").alias("first_seen"), F.max("run_ts").alias("last_seen"), F.count("*").alias("listings"))
    )
    topics = listed.join(fleet.listed_topics, "listing").withColumn("topic", F.explode("topics"))
    by_host = topics.groupBy("cluster_id", "topic", "host_id").agg(*span, F.sum("listings").alias("listings"))
    return by_host.groupBy("cluster_id", "topic").agg(*span, F.count("*").alias("hosts"), F.sum("listings").alias("listings"))


def topic_changes(fleet: Fleet) -> DataFrame:
    """Topics added or removed between consecutive accessible listings of a host.

    Each listing is paired with the host's previous one by hash. Only different ones are
    compared, each pair of texts once.
    """
    changed = ordered_scan(
        _listings(fleet).drop("cluster_id"), ["host_id"], ["run_ts", "run_id"], by_day(), lags=["listing"]
    ).where(F.col("listing") != F.col("prev_listing"))
    pair = ["listing", "prev_listing"]
    before = fleet.listed_topics.select(F.col("listing").alias("prev_listing"), F.col("topics").alias("before"))
    texts = changed.select(*pair).distinct().join(fleet.listed_topics, "listing").join(before, "prev_listing")

    def rows(topics: Column, change: str) -> Column:
        return F.transform(topics, lambda topic: F.struct(topic.alias("topic"), F.lit(change).alias("change")))

    added, removed = F.array_except("topics", "before"), F.array_except("before", "topics")
    changes = texts.select(*pair, F.inline(F.concat(rows(added, "added"), rows(removed, "removed"))))
    return changed.join(changes, pair).select("host_id", "run_id", "run_ts", "topic", "change")


def topic_divergence(fleet: Fleet) -> DataFrame:
    """Topics that some but not all brokers of a cluster list, comparing each
    host's latest accessible listing."""
    accessible = fleet.located_runs.where(
        (F.col("kafka_status") == C.ACCESSIBLE) & F.col("cluster_id").isNotNull()
    )
    latest = latest_per_key(accessible, ["host_id"], ["cluster_id"])
    totals = latest.groupBy("cluster_id").agg(F.count("*").alias("hosts_total"))
    listings = latest.join(fleet.listing_ids, "run_id").groupBy("cluster_id", "listing").agg(F.count("*").alias("hosts"))
    topics = listings.join(fleet.listed_topics, "listing").select("cluster_id", "hosts", F.explode("topics").alias("topic"))
    listed = topics.groupBy("cluster_id", "topic").agg(F.sum("hosts").alias("hosts_listing"))
    return (
        listed.join(totals, "cluster_id")
        .where(F.col("hosts_listing") < F.col("hosts_total"))
        .select("cluster_id", "topic", "hosts_listing", "hosts_total")
    )


def approx_distinct_topics(fleet: Fleet) -> DataFrame:
    """Per cluster and day, a HyperLogLog++ estimate of distinct listed topics."""
    return (
        fleet.topic_lines.where(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id", F.to_date("run_ts").alias("day"))
        .agg(F.approx_count_distinct("topic", SKETCH_RSD).cast("double").alias("topics_estimate"))
    )


def topic_listing_agreement(fleet: Fleet) -> DataFrame:
    """How many hosts of a cluster list the same topics, by hour.

    Each host's latest listing of an hour in which Kafka was accessible is reduced to a hash
    of its set of topics before anything is shuffled by cluster.
    """
    topics = F.array_sort(F.array_distinct(F.filter(output_lines(F.col("output")), lambda line: line != "")))
    listed = fleet.probes_with("output").where("probe = 'kafka_topics'")
    listed = listed.select("run_id", F.sha2(F.array_join(topics, "\n"), 256).alias("listing"))
    runs = fleet.located_runs.where(F.col("cluster_id").isNotNull() & (F.col("kafka_status") == C.ACCESSIBLE))
    hour = F.date_trunc("hour", "run_ts").cast("timestamp_ntz").alias("hour_start")
    latest = runs.join(listed, "run_id", "left").groupBy("cluster_id", hour, "host_id")
    latest = latest.agg(F.max(F.struct("run_ts", "run_id", "listing"))["listing"].alias("listing"))
    return (
        latest.groupBy("cluster_id", "hour_start", "listing")
        .agg(F.count("*").alias("n"))
        .groupBy("cluster_id", "hour_start")
        .agg(F.sum("n").alias("hosts"), F.count("*").alias("listings"), F.max("n").alias("agreeing_hosts"))
        .withColumn("agreement", F.col("agreeing_hosts") / F.col("hosts"))
    )


# Reference SQL (DuckDB) for the operators above, built on the fleet model's CTEs.
TOPIC_INVENTORY_SQL = FLEET_SQL + """
SELECT run_id, host_id, run_ts, line_no, topic FROM topic_rows
"""

TOPIC_CATALOG_SQL = FLEET_SQL + """
SELECT cluster_id, topic, min(run_ts) AS first_seen, max(run_ts) AS last_seen,
       count(DISTINCT host_id) AS hosts, count(DISTINCT run_id) AS listings
FROM topic_rows WHERE cluster_id IS NOT NULL GROUP BY 1, 2
"""

TOPIC_CHANGES_SQL = FLEET_SQL + """,
acc AS (
  SELECT host_id, run_id, run_ts,
         lag(run_id) OVER (PARTITION BY host_id ORDER BY run_ts, run_id) AS prev_run_id
  FROM runs WHERE host_id IS NOT NULL AND kafka_status = 'accessible'
),
sets AS (SELECT DISTINCT run_id, topic FROM topic_rows)
SELECT a.host_id, a.run_id, a.run_ts, s.topic, 'added' AS change
FROM acc a JOIN sets s ON s.run_id = a.run_id
WHERE a.prev_run_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sets p WHERE p.run_id = a.prev_run_id AND p.topic = s.topic)
UNION ALL
SELECT a.host_id, a.run_id, a.run_ts, p.topic, 'removed'
FROM acc a JOIN sets p ON p.run_id = a.prev_run_id
WHERE NOT EXISTS (SELECT 1 FROM sets s WHERE s.run_id = a.run_id AND s.topic = p.topic)
"""

TOPIC_DIVERGENCE_SQL = FLEET_SQL + """,
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY run_ts DESC, run_id DESC) AS rn
                 FROM runs WHERE host_id IS NOT NULL AND cluster_id IS NOT NULL
                   AND kafka_status = 'accessible') WHERE rn = 1
),
tot AS (SELECT cluster_id, count(*) AS hosts_total FROM latest GROUP BY 1),
lst AS (
  SELECT l.cluster_id, t.topic, count(DISTINCT l.host_id) AS hosts_listing
  FROM latest l JOIN (SELECT DISTINCT run_id, topic FROM topic_rows) t ON t.run_id = l.run_id
  GROUP BY 1, 2
)
SELECT lst.cluster_id, topic, hosts_listing, hosts_total
FROM lst JOIN tot ON lst.cluster_id = tot.cluster_id WHERE hosts_listing < hosts_total
"""

# Exact distinct counts that the sketch-based operator estimates.
APPROX_DISTINCT_TOPICS_SQL = FLEET_SQL + """
SELECT cluster_id, CAST(run_ts AS DATE) AS day, count(DISTINCT topic)::DOUBLE AS topics_estimate
FROM topic_rows WHERE cluster_id IS NOT NULL GROUP BY 1, 2
"""

TOPIC_LISTING_AGREEMENT_SQL = FLEET_SQL + """,
h AS (
  SELECT cluster_id, date_trunc('hour', run_ts) AS hour_start, host_id, max_by(run_id, (run_ts, run_id)) AS run_id
  FROM runs WHERE host_id IS NOT NULL AND cluster_id IS NOT NULL AND kafka_status = 'accessible' GROUP BY 1, 2, 3
), l AS (
  SELECT h.cluster_id, h.hour_start, h.host_id,
         list_sort(list_distinct(list_filter(string_split(replace(coalesce(c.output, ''), chr(13) || chr(10), chr(10)), chr(10)),
                                             lambda x: x <> ''))) AS listing
  FROM h LEFT JOIN (SELECT * FROM clean WHERE probe = 'kafka_topics') c ON h.run_id = c.run_id
), n AS (SELECT cluster_id, hour_start, listing, count(*) AS n FROM l GROUP BY 1, 2, 3)
SELECT cluster_id, hour_start, CAST(sum(n) AS BIGINT) AS hosts, count(*) AS listings, max(n) AS agreeing_hosts, max(n) / sum(n) AS agreement
FROM n GROUP BY 1, 2
"""
