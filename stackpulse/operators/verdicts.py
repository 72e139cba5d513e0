"""Per-run decisions of the stack check: tools, versions, daemons, services, verdicts.

All of these are column expressions and generators over one row per run, so they
add no shuffle beyond the fold that builds ``Fleet.runs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackpulse.functions import checks as C
from stackpulse.plans.fleet import FLEET_SQL, Fleet, verdicts

RUN_KEYS = ["run_id", "host_id", "run_ts"]


def tool_presence(fleet: Fleet) -> DataFrame:
    """Five rows per run: whether Java works and whether the Hadoop, Sqoop, Flume
    and Kafka command-line tools are found. A Java that exits non-zero counts as
    not installed; version probes play no part."""
    facts = {
        "java": "java_ok",
        "hadoop": "hadoop_found",
        "sqoop": "sqoop_found",
        "flume": "flume_found",
        "kafka": "kafka_found",
    }
    rows = F.array(
        *[
            F.struct(F.lit(t).alias("tool"), F.col(c).alias("installed"))
            for t, c in facts.items()
        ]
    )
    return fleet.runs.select(*RUN_KEYS, F.inline(rows))


def tool_versions(fleet: Fleet) -> DataFrame:
    """The banner line the check prints for each installed tool of each run."""
    return fleet.version_lines.select(*RUN_KEYS, "tool", "version_line")


def daemon_liveness(fleet: Fleet) -> DataFrame:
    """Whether NameNode (when Hadoop is found), Kafka and QuorumPeerMain (when the
    Kafka CLI is found) count as running under the check's substring match."""
    entries = [
        (C.NAMENODE_MARK, "hadoop_found", "jps_namenode"),
        (C.KAFKA_MARK, "kafka_found", "jps_kafka"),
        (C.ZOOKEEPER_MARK, "kafka_found", "jps_zookeeper"),
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(d).alias("daemon"), F.col(g).alias("_guard"), F.col(r).alias("running")
            )
            for d, g, r in entries
        ]
    )
    return fleet.runs.select(
        *RUN_KEYS, F.inline(F.filter(rows, lambda e: e["_guard"]))
    ).drop("_guard")


def service_status(fleet: Fleet) -> DataFrame:
    """Two rows per run: HDFS and Kafka status, named by the first failing step
    (not_found, not_running, not_accessible) or accessible."""
    return fleet.service_facts.select(*RUN_KEYS, "service", "status")


def health_report(fleet: Fleet) -> DataFrame:
    """The verdicts the check prints for each run, in print order, with ok and
    the suggested start script on a down NameNode or broker."""
    return fleet.health_report.select(*RUN_KEYS, "seq", "item", "ok", "hint")


def verdict_sequence() -> F.Column:
    """A run's verdicts as text, e.g. '1+,3+,4-,5+,6-,8-,10+'."""
    parts = [
        F.when(emitted, F.concat(F.lit(str(seq)), F.when(ok, F.lit("+")).otherwise(F.lit("-"))))
        for seq, _, emitted, ok, _ in verdicts()
    ]
    return F.concat_ws(",", *parts)


def verdict_sequences(fleet: Fleet) -> DataFrame:
    """How many runs produced each distinct verdict sequence (at most 224)."""
    return (
        fleet.runs.select(verdict_sequence().alias("sequence"))
        .groupBy("sequence")
        .agg(F.count("*").alias("runs"))
    )


def failure_cooccurrence(fleet: Fleet) -> DataFrame:
    """Pairs of verdicts that fail in the same run, with counts and lift.

    Runs are first reduced to their set of failed verdicts (at most 2^10 distinct
    sets, counted with a map-side combined aggregate); pairs and the run total
    come only from that small table, never per run.
    """
    items = verdicts()
    failed = F.filter(
        F.array(*[F.when(e & ~ok, F.lit(item)) for _, item, e, ok, _ in items]),
        lambda x: x.isNotNull(),
    )
    sets = fleet.runs.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    total = sets.agg(F.sum("n").alias("total"))  # one row
    singles = (
        sets.select(F.explode("failed").alias("item"), "n")
        .groupBy("item")
        .agg(F.sum("n").alias("fails"))
    )
    pairs = (
        sets.select(F.explode("failed").alias("item_a"), "failed", "n")
        .select("item_a", F.explode("failed").alias("item_b"), "n")
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("n").alias("both"))
        .crossJoin(F.broadcast(total))
    )
    a = singles.select(F.col("item").alias("item_a"), F.col("fails").alias("fails_a"))
    # As doubles: the products of two counts outgrow a bigint.
    both, runs, fails_a, fails_b = (F.col(c).cast("double") for c in ("both", "total", "fails_a", "fails_b"))
    lift = both * runs / (fails_a * fails_b)
    b = singles.select(F.col("item").alias("item_b"), F.col("fails").alias("fails_b"))
    return (
        pairs.join(a, "item_a")
        .join(b, "item_b")
        .select(
            "item_a",
            "item_b",
            F.col("both").cast("bigint").alias("both"),
            F.col("fails_a").cast("bigint").alias("fails_a"),
            F.col("fails_b").cast("bigint").alias("fails_b"),
            lift.alias("lift"),
        )
    )


def verdict_daily_rates(fleet: Fleet) -> DataFrame:
    """Per day and verdict: how often it was printed and how often it failed."""
    return (
        fleet.health_report.groupBy(F.to_date("run_ts").alias("day"), "item")
        .agg(
            F.count("*").alias("emitted"),
            F.count(F.when(~F.col("ok"), 1)).alias("failed"),
        )
        .withColumn("fail_rate", F.col("failed") / F.col("emitted"))
    )


# Reference SQL (DuckDB) for the operators above, built on the fleet model's CTEs.
TOOL_PRESENCE_SQL = FLEET_SQL + """
SELECT run_id, host_id, run_ts, 'java' AS tool, java_ok AS installed FROM runs
UNION ALL SELECT run_id, host_id, run_ts, 'hadoop', hadoop_found FROM runs
UNION ALL SELECT run_id, host_id, run_ts, 'sqoop', sqoop_found FROM runs
UNION ALL SELECT run_id, host_id, run_ts, 'flume', flume_found FROM runs
UNION ALL SELECT run_id, host_id, run_ts, 'kafka', kafka_found FROM runs
"""

TOOL_VERSIONS_SQL = FLEET_SQL + """,
banner AS (
  SELECT run_id, split_part(probe, '_', 1) AS tool, coalesce(exit_code = 0, false) AS probe_ok,
         CASE WHEN probe = 'sqoop_version' THEN list_filter(ls, lambda x: contains(x, 'Sqoop'))[1]
              ELSE ls[1] END AS version_line
  FROM (SELECT *, list_transform(string_split(coalesce(output, ''), chr(10)),
                    lambda x: CASE WHEN suffix(x, chr(13)) THEN left(x, length(x) - 1) ELSE x END) AS ls
        FROM clean
        WHERE probe IN ('java_version', 'hadoop_version', 'sqoop_version', 'flume_version'))
)
SELECT r.run_id, r.host_id, r.run_ts, b.tool, b.version_line
FROM banner b JOIN runs r ON b.run_id = r.run_id
WHERE coalesce(b.version_line, '') <> ''
  AND CASE b.tool WHEN 'java' THEN b.probe_ok WHEN 'hadoop' THEN r.hadoop_found
                  WHEN 'sqoop' THEN r.sqoop_found ELSE r.flume_found END
"""

DAEMON_LIVENESS_SQL = FLEET_SQL + """
SELECT run_id, host_id, run_ts, 'NameNode' AS daemon, jps_namenode AS running FROM runs WHERE hadoop_found
UNION ALL SELECT run_id, host_id, run_ts, 'Kafka', jps_kafka FROM runs WHERE kafka_found
UNION ALL SELECT run_id, host_id, run_ts, 'QuorumPeerMain', jps_zookeeper FROM runs WHERE kafka_found
"""

SERVICE_STATUS_SQL = FLEET_SQL + """
SELECT run_id, host_id, run_ts, service, status FROM facts
"""

HEALTH_REPORT_SQL = FLEET_SQL + """
SELECT run_id, host_id, run_ts, seq, item, ok, hint FROM report
"""

VERDICT_SEQUENCES_SQL = FLEET_SQL + """
SELECT sequence, count(*) AS runs FROM (
  SELECT run_id, string_agg(seq::VARCHAR || CASE WHEN ok THEN '+' ELSE '-' END, ',' ORDER BY seq) AS sequence
  FROM report GROUP BY run_id
) GROUP BY sequence
"""

FAILURE_COOCCURRENCE_SQL = FLEET_SQL + """,
failed AS (SELECT run_id, item FROM report WHERE NOT ok),
fails AS (SELECT item, count(*) AS n FROM failed GROUP BY item),
total AS (SELECT count(*) AS total FROM runs)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS both,
       max(fa.n) AS fails_a, max(fb.n) AS fails_b,
       count(*) * max(t.total) / (max(fa.n) * max(fb.n)) AS lift
FROM failed a JOIN failed b ON a.run_id = b.run_id AND a.item < b.item
JOIN fails fa ON fa.item = a.item JOIN fails fb ON fb.item = b.item, total t
GROUP BY a.item, b.item
"""

VERDICT_DAILY_RATES_SQL = FLEET_SQL + """
SELECT CAST(run_ts AS DATE) AS day, item, count(*) AS emitted,
       count(*) FILTER (WHERE NOT ok) AS failed,
       count(*) FILTER (WHERE NOT ok) / count(*) AS fail_rate
FROM report GROUP BY 1, 2
"""
