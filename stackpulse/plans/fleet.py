"""The fleet model: clean probes, resolved runs and the per-run check fold.

Every report in this library starts from the same three derived tables:

* ``clean_probes`` - one row per (run_id, probe): names normalized, unknown probes
  set aside, repeated deliveries removed.
* ``runs`` - one row per run found in the headers or in the clean probes, resolved
  to a host and cluster, carrying the check's decisions as boolean columns.
* the text streams (process lines, topic lines, version banners) that need the
  probe output itself.

Plan shape. All three are keyed by ``run_id`` and hash-partitioned on it, so the
joins between them are co-partitioned and need no further exchange. The fold that
turns up to eleven probe rows into one row per run uses only boolean, numeric and
timestamp aggregates, which Spark runs as a hash aggregate with map-side partial
aggregation; text never goes through an aggregate buffer (a string buffer would
force a sort-based aggregate over the largest table). The aggregates are
idempotent, so repeated deliveries need no separate dedup pass before the fold.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackpulse.functions import checks as C
from stackpulse.functions.text import (
    first_line,
    first_line_containing,
    normalize_hostname,
    normalize_probe,
    output_lines,
    process_name,
    process_pid,
    strip_space,
)
from stackpulse.sources.tables import read_table

CLEAN_PROBE_COLUMNS = (
    "run_id",
    "probe",
    "host_id",
    "exit_code",
    "output",
    "error_text",
    "started_ts",
    "elapsed_ms",
    "received_ts",
)

RUN_COLUMNS = (
    "run_id",
    "host_id",
    "cluster_id",
    "run_ts",
    "received_ts",
    "agent_version",
    "probe_count",
    "has_header",
)

# Boolean facts folded per run: (column, probe, whether the probe must exit 0,
# substring the probe output must contain).
_FOLD_FACTS = (
    ("java_ok", "java_version", True, None),
    ("hadoop_found", "hadoop_path", True, None),
    ("hdfs_listed", "hdfs_ls", True, None),
    ("sqoop_found", "sqoop_path", True, None),
    ("flume_found", "flume_path", True, None),
    ("kafka_found", "kafka_path", True, None),
    ("topics_listed", "kafka_topics", True, None),
    ("jps_namenode", "jps", False, C.NAMENODE_MARK),
    ("jps_kafka", "jps", False, C.KAFKA_MARK),
    ("jps_zookeeper", "jps", False, C.ZOOKEEPER_MARK),
)
FACT_COLUMNS = tuple(f[0] for f in _FOLD_FACTS)


def succeeded(exit_code: Column) -> Column:
    """A probe succeeds only on exit code 0; a null status is a failure."""
    return F.coalesce(exit_code == 0, F.lit(False))


def hdfs_status() -> Column:
    """The check's HDFS decision: the first failing step names the status."""
    return (
        F.when(~F.col("hadoop_found"), F.lit(C.NOT_FOUND))
        .when(~F.col("jps_namenode"), F.lit(C.NOT_RUNNING))
        .when(~F.col("hdfs_listed"), F.lit(C.NOT_ACCESSIBLE))
        .otherwise(F.lit(C.ACCESSIBLE))
    )


def kafka_status() -> Column:
    """The check's Kafka decision: CLI found, broker listed, topics listable."""
    return (
        F.when(~F.col("kafka_found"), F.lit(C.NOT_FOUND))
        .when(~F.col("jps_kafka"), F.lit(C.NOT_RUNNING))
        .when(~F.col("topics_listed"), F.lit(C.NOT_ACCESSIBLE))
        .otherwise(F.lit(C.ACCESSIBLE))
    )


def verdicts() -> list[tuple[int, str, Column, Column, Column]]:
    """The check's verdicts as (seq, item, emitted, ok, hint) column expressions
    over a row of ``Fleet.runs``, in print order."""
    java, hadoop = F.col("java_ok"), F.col("hadoop_found")
    nn, kafka = F.col("jps_namenode"), F.col("kafka_found")
    broker, zk = F.col("jps_kafka"), F.col("jps_zookeeper")
    no_hint = F.lit(None).cast("string")
    return [
        (1, "java", F.lit(True), java, no_hint),
        (2, "hadoop", ~hadoop, F.lit(False), no_hint),
        (3, "namenode", hadoop, nn, F.when(~nn, F.lit(C.HDFS_START_HINT))),
        (4, "hdfs_access", hadoop & nn, F.col("hdfs_listed"), no_hint),
        (5, "sqoop", F.lit(True), F.col("sqoop_found"), no_hint),
        (6, "flume", F.lit(True), F.col("flume_found"), no_hint),
        (7, "kafka", ~kafka, F.lit(False), no_hint),
        (8, "kafka_server", kafka, broker, F.when(~broker, F.lit(C.KAFKA_START_HINT))),
        (9, "kafka_access", kafka & broker, F.col("topics_listed"), no_hint),
        (10, "zookeeper", kafka, zk, no_hint),
    ]


def failed_items() -> Column:
    """Number of verdicts the run prints as failed."""
    return sum(F.when(e & ~ok, 1).otherwise(0) for _, _, e, ok, _ in verdicts())


def hint_items() -> Column:
    """Number of verdicts the run prints with a start-script hint."""
    return sum(F.when(e & h.isNotNull(), 1).otherwise(0) for _, _, e, _, h in verdicts())


def verdict_rows(runs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per emitted verdict of each run: ``keep`` + seq, item, ok, hint."""
    entries = [
        F.struct(
            F.lit(seq).cast("int").alias("seq"),
            F.lit(item).alias("item"),
            emitted.alias("emitted"),
            ok.alias("ok"),
            hint.cast("string").alias("hint"),
        )
        for seq, item, emitted, ok, hint in verdicts()
    ]
    emitted = F.filter(F.array(*entries), lambda v: v["emitted"])
    return runs.select(*keep, F.inline(emitted)).drop("emitted")


def latest_per_key(df: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """The latest row per key, by greatest run_ts then greatest run_id.

    An aggregate (max over a struct led by the ordering), not a window: partial
    aggregation runs map-side, so a key holding a large share of rows does not
    end up in one task.
    """
    best = F.max(F.struct("run_ts", "run_id", *carry)).alias("_latest")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in ("run_ts", "run_id", *carry)]
    )


class Fleet:
    """Lazily derived DataFrames over one snapshot of the raw fleet tables.

    Construct from DataFrames (any source) or with :meth:`load` from a folder of
    Parquet tables. Nothing is computed until an action runs on a result.

    ``probe_window``: judge runs only by probe rows received within that time after
    the first received probe row of their run.
    """

    def __init__(
        self,
        probe_results: DataFrame,
        check_runs: DataFrame,
        hosts: DataFrame,
        clusters: DataFrame | None = None,
        probe_window: dt.timedelta | None = None,
    ):
        self.probe_results = probe_results
        self.check_runs = check_runs
        self.hosts = hosts
        self.clusters = clusters
        self.probe_window = probe_window

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Fleet":
        """Read probe_results, check_runs, hosts and clusters under ``root``."""
        return cls(
            read_table(spark, root, "probe_results"),
            read_table(spark, root, "check_runs"),
            read_table(spark, root, "hosts"),
            read_table(spark, root, "clusters"),
        )

    # ---------------------------------------------------------------- probes

    @cached_property
    def named_probes(self) -> DataFrame:
        """Raw probe rows with the probe name normalized (trimmed, lower-cased)."""
        return self.probe_results.withColumn("probe", normalize_probe(F.col("probe")))

    @cached_property
    def known_probes(self) -> DataFrame:
        """Raw probe rows of the eleven known probes, repeats still present."""
        return self.named_probes.where(F.col("probe").isin(*C.KNOWN_PROBES))

    @cached_property
    def clean_probes(self) -> DataFrame:
        """One row per (run_id, probe) of a known probe; repeated deliveries once.

        Copies of a delivery are identical, so a distinct over the row removes them.
        Partitioning on run_id first lets the distinct run without a second
        exchange and leaves the result co-partitioned with ``runs``.
        """
        return (
            self.known_probes.select(*CLEAN_PROBE_COLUMNS)
            .repartition("run_id")
            .distinct()
        )

    def probes_with(self, *columns: str) -> DataFrame:
        """``run_id, probe`` and ``columns`` of the clean probes. Copies of a row agree in
        every column, so the others, the long texts above all, never leave the scan."""
        return self.known_probes.select("run_id", "probe", *columns).repartition("run_id").distinct()

    @cached_property
    def quarantined_probes(self) -> DataFrame:
        """Distinct raw rows whose normalized probe name the check does not know."""
        return self.named_probes.where(~F.col("probe").isin(*C.KNOWN_PROBES)).distinct()

    @cached_property
    def probe_fold(self) -> DataFrame:
        """One row per run with clean probes: the check's boolean facts plus what
        a run without a header takes from its probe rows."""
        probe, code = F.col("probe"), F.col("exit_code")
        out = F.coalesce(F.col("output"), F.lit(""))
        aggs = []
        for name, p, needs_ok, mark in _FOLD_FACTS:
            cond = probe == p
            if needs_ok:
                cond = cond & succeeded(code)
            if mark:
                cond = cond & out.contains(mark)
            aggs.append(F.bool_or(cond).alias(name))
        keys = ["run_id"] if self.probe_window is None else ["run_id", "received_ts"]
        fold = self.known_probes.groupBy(*keys).agg(
            F.max("host_id").alias("probe_host_id"),
            F.min("started_ts").alias("probe_run_ts"),
            F.min("received_ts").alias("probe_received_ts"),
            *aggs,
        )
        if self.probe_window is None:
            return fold
        # Rows received together are folded before late ones are left out, so that no text
        # has to meet its run's first receive time.
        first = F.min("received_ts").over(Window.partitionBy("run_id"))
        in_time = fold.withColumn("_first", first).where(F.col("received_ts") <= F.col("_first") + F.lit(self.probe_window))
        return in_time.groupBy("run_id").agg(
            F.max("probe_host_id").alias("probe_host_id"),
            F.min("probe_run_ts").alias("probe_run_ts"),
            F.min("probe_received_ts").alias("probe_received_ts"),
            *[F.bool_or(name).alias(name) for name in FACT_COLUMNS],
        )

    # ------------------------------------------------------------------ runs

    @cached_property
    def headers(self) -> DataFrame:
        """Run headers, one per run_id (repeated headers are identical copies)."""
        return self.check_runs.repartition("run_id").distinct()

    @cached_property
    def host_names(self) -> DataFrame:
        """Hosts with a normalized hostname, for resolving unenrolled agents."""
        return self.hosts.select(
            "host_id",
            normalize_hostname(F.col("hostname")).alias("hostname_key"),
            "registered_ts",
            "retired_ts",
        )

    @cached_property
    def resolved_hosts(self) -> DataFrame:
        """host_id for headers without one: the single host whose normalized
        hostname equals the reported one and that was in service at run time."""
        unresolved = self.headers.where(F.col("host_id").isNull()).select(
            "run_id",
            normalize_hostname(F.col("reported_hostname")).alias("hostname_key"),
            "run_ts",
        )
        matches = unresolved.join(self.host_names, "hostname_key").where(
            (F.col("registered_ts") <= F.col("run_ts"))
            & (F.col("retired_ts").isNull() | (F.col("run_ts") < F.col("retired_ts")))
        )
        return (
            matches.groupBy("run_id")
            .agg(F.count("*").alias("_n"), F.max("host_id").alias("resolved_host_id"))
            .where(F.col("_n") == 1)
            .select("run_id", "resolved_host_id")
        )

    @cached_property
    def runs(self) -> DataFrame:
        """One row per run in the headers or the clean probes, resolved to a host
        and cluster, with the check's facts, service statuses and verdict counts.

        Columns: RUN_COLUMNS, the fold facts, hdfs_status, kafka_status,
        failed_items, hint_items.
        """
        # Resolve before the full outer join: headers and resolutions share the
        # run_id partitioning, so neither join needs another exchange.
        h = self.headers.join(self.resolved_hosts, "run_id", "left").alias("h")
        f = self.probe_fold.alias("f")
        joined = h.join(f, "run_id", "full_outer")
        has_header = F.col("h.run_ts").isNotNull()
        runs = joined.select(
            "run_id",
            F.when(
                has_header, F.coalesce(F.col("h.host_id"), F.col("h.resolved_host_id"))
            )
            .otherwise(F.col("probe_host_id"))
            .alias("host_id"),
            F.when(has_header, F.col("h.run_ts")).otherwise(F.col("probe_run_ts")).alias("run_ts"),
            F.when(has_header, F.col("h.received_ts"))
            .otherwise(F.col("probe_received_ts"))
            .alias("received_ts"),
            F.col("h.agent_version").alias("agent_version"),
            F.col("h.probe_count").alias("probe_count"),
            has_header.alias("has_header"),
            *[F.coalesce(F.col(f"f.{c}"), F.lit(False)).alias(c) for c in FACT_COLUMNS],
        )
        # One row per host by construction: the optimizer then drops this join from every
        # report that doesn't ask for the cluster.
        clusters = self.hosts.groupBy("host_id").agg(F.max("cluster_id").alias("cluster_id"))
        runs = runs.join(clusters, "host_id", "left")
        return runs.select(
            *RUN_COLUMNS,
            *FACT_COLUMNS,
            hdfs_status().alias("hdfs_status"),
            kafka_status().alias("kafka_status"),
            failed_items().alias("failed_items"),
            hint_items().alias("hint_items"),
        )

    @cached_property
    def located_runs(self) -> DataFrame:
        """Runs with a known host_id (most host-level reports skip the rest)."""
        return self.runs.where(F.col("host_id").isNotNull())

    @cached_property
    def service_facts(self) -> DataFrame:
        """Two rows per run, one per service, with the run's service status."""
        return self.runs.select(
            "run_id",
            "host_id",
            "cluster_id",
            "run_ts",
            "received_ts",
            F.inline(
                F.array(
                    F.struct(F.lit("hdfs").alias("service"), F.col("hdfs_status").alias("status")),
                    F.struct(F.lit("kafka").alias("service"), F.col("kafka_status").alias("status")),
                )
            ),
        )

    @cached_property
    def health_report(self) -> DataFrame:
        """Verdict rows of every run (the printed health report, as rows)."""
        return verdict_rows(self.runs, ["run_id", "host_id", "cluster_id", "run_ts"])

    @cached_property
    def latest_runs(self) -> DataFrame:
        """Each host's latest run (greatest run_ts, then run_id) with its facts."""
        carry = [
            "cluster_id",
            "hdfs_status",
            "kafka_status",
            "failed_items",
            "hint_items",
            *FACT_COLUMNS,
        ]
        return latest_per_key(self.located_runs, ["host_id"], carry)

    # ------------------------------------------------------------ text streams

    def _probe_text(self, probe: str) -> DataFrame:
        return self.clean_probes.where(F.col("probe") == probe).select(
            "run_id", "exit_code", "output"
        )

    @cached_property
    def process_lines(self) -> DataFrame:
        """One row per non-blank line of each run's process listing, parsed into
        pid and main class (both null for lines of another shape)."""
        lines = self._probe_text("jps").select(
            "run_id", F.posexplode(output_lines(F.col("output"))).alias("pos", "line")
        )
        trimmed = strip_space(F.col("line"))
        parsed = lines.select(
            "run_id",
            (F.col("pos") + 1).cast("int").alias("line_no"),
            process_pid(trimmed).alias("pid"),
            process_name(trimmed).alias("process"),
            trimmed.alias("_trimmed"),
        ).where(F.col("_trimmed") != "")
        keys = self.runs.select("run_id", "host_id", "cluster_id", "run_ts")
        return parsed.join(keys, "run_id").select(
            "run_id", "host_id", "cluster_id", "run_ts", "line_no", "pid", "process"
        )

    @cached_property
    def topic_lines(self) -> DataFrame:
        """One row per non-empty topic line of each run whose Kafka service was
        accessible, with its 1-based position in the listing."""
        accessible = self.runs.where(F.col("kafka_status") == C.ACCESSIBLE).select(
            "run_id", "host_id", "cluster_id", "run_ts"
        )
        # Listings can be tens of KB each and have no size bound, so they are
        # never broadcast: both sides are already partitioned by run_id, and a
        # shuffled hash join builds its table from the runs side only.
        listing = self._probe_text("kafka_topics").join(accessible.hint("shuffle_hash"), "run_id")
        lines = listing.select(
            "run_id",
            "host_id",
            "cluster_id",
            "run_ts",
            F.posexplode(output_lines(F.col("output"))).alias("pos", "topic"),
        )
        return lines.where(F.col("topic") != "").select(
            "run_id",
            "host_id",
            "cluster_id",
            "run_ts",
            (F.col("pos") + 1).cast("int").alias("line_no"),
            "topic",
        )

    @cached_property
    def listing_ids(self) -> DataFrame:
        """``run_id, listing``: a hash of each run's topic listing, taken where it is read."""
        listed = self.known_probes.where("probe = 'kafka_topics'")
        return listed.select("run_id", F.sha2(F.coalesce("output", F.lit("")), 256).alias("listing")).distinct()

    @cached_property
    def listed_topics(self) -> DataFrame:
        """``listing, topics``: the distinct topics of every distinct topic listing. Hosts list
        the same topics time and again, so reports look them up here by ``listing``."""
        text = F.coalesce("output", F.lit("")).alias("text")
        texts = self.known_probes.where("probe = 'kafka_topics'").select(text).distinct()
        topics = F.array_distinct(F.filter(output_lines(F.col("text")), lambda line: line != ""))
        return texts.select(F.sha2("text", 256).alias("listing"), topics.alias("topics"))

    @cached_property
    def version_lines(self) -> DataFrame:
        """The banner line the check prints for each installed tool of each run."""
        probes = self.clean_probes.where(
            F.col("probe").isin("java_version", "hadoop_version", "sqoop_version", "flume_version")
        )
        out = F.col("output")
        banners = probes.select(
            "run_id",
            F.substring_index(F.col("probe"), "_", 1).alias("tool"),
            succeeded(F.col("exit_code")).alias("probe_ok"),
            F.when(F.col("probe") == "sqoop_version", first_line_containing(out, "Sqoop"))
            .otherwise(first_line(out))
            .alias("version_line"),
        )
        keys = self.runs.select(
            "run_id", "host_id", "cluster_id", "run_ts", "hadoop_found", "sqoop_found", "flume_found"
        )
        tool = F.col("tool")
        installed = (
            F.when(tool == "java", F.col("probe_ok"))
            .when(tool == "hadoop", F.col("hadoop_found"))
            .when(tool == "sqoop", F.col("sqoop_found"))
            .when(tool == "flume", F.col("flume_found"))
        )
        return (
            banners.join(keys, "run_id")
            .where(installed & (F.col("version_line") != ""))
            .select("run_id", "host_id", "cluster_id", "run_ts", "tool", "version_line")
        )


# Reference SQL (DuckDB dialect) for the fleet model, over views named after the
# raw tables. It states the same rules without any of the plan choices above and
# is the common prefix of the operators' reference queries: CTEs ``clean``
# (clean probes), ``runs`` (resolved runs with facts and statuses) and
# ``report`` (verdict rows).
FLEET_SQL = r"""
WITH named AS (
  SELECT run_id, lower(regexp_replace(probe, '^\s+|\s+$', '', 'g')) AS probe, host_id,
         exit_code, output, error_text, started_ts, elapsed_ms, received_ts
  FROM probe_results
),
clean AS (
  SELECT DISTINCT * FROM named
  WHERE probe IN ('java_version', 'hadoop_path', 'hadoop_version', 'jps', 'hdfs_ls',
                  'sqoop_path', 'sqoop_version', 'flume_path', 'flume_version',
                  'kafka_path', 'kafka_topics')
),
fold AS (
  SELECT run_id,
         max(host_id) AS probe_host_id,
         min(started_ts) AS probe_run_ts,
         min(received_ts) AS probe_received_ts,
         bool_or(probe = 'java_version' AND exit_code = 0) AS java_ok,
         bool_or(probe = 'hadoop_path' AND exit_code = 0) AS hadoop_found,
         bool_or(probe = 'hdfs_ls' AND exit_code = 0) AS hdfs_listed,
         bool_or(probe = 'sqoop_path' AND exit_code = 0) AS sqoop_found,
         bool_or(probe = 'flume_path' AND exit_code = 0) AS flume_found,
         bool_or(probe = 'kafka_path' AND exit_code = 0) AS kafka_found,
         bool_or(probe = 'kafka_topics' AND exit_code = 0) AS topics_listed,
         bool_or(probe = 'jps' AND contains(coalesce(output, ''), 'NameNode')) AS jps_namenode,
         bool_or(probe = 'jps' AND contains(coalesce(output, ''), 'Kafka')) AS jps_kafka,
         bool_or(probe = 'jps' AND contains(coalesce(output, ''), 'QuorumPeerMain')) AS jps_zookeeper
  FROM clean GROUP BY run_id
),
headers AS (SELECT DISTINCT * FROM check_runs),
host_keys AS (
  SELECT host_id, registered_ts, retired_ts,
         CASE WHEN suffix(k, '.') THEN left(k, length(k) - 1) ELSE k END AS hk
  FROM (SELECT *, lower(regexp_replace(hostname, '^\s+|\s+$', '', 'g')) AS k FROM hosts)
),
header_keys AS (
  SELECT run_id, run_ts,
         CASE WHEN suffix(k, '.') THEN left(k, length(k) - 1) ELSE k END AS hk
  FROM (SELECT *, lower(regexp_replace(reported_hostname, '^\s+|\s+$', '', 'g')) AS k
        FROM headers WHERE host_id IS NULL)
),
resolved AS (
  SELECT u.run_id, CASE WHEN count(*) = 1 THEN max(k.host_id) END AS rid
  FROM header_keys u JOIN host_keys k
    ON u.hk = k.hk AND k.registered_ts <= u.run_ts
   AND (k.retired_ts IS NULL OR u.run_ts < k.retired_ts)
  GROUP BY u.run_id
),
joined AS (
  SELECT coalesce(h.run_id, f.run_id) AS run_id,
         CASE WHEN h.run_id IS NOT NULL THEN coalesce(h.host_id, r.rid) ELSE f.probe_host_id END AS host_id,
         CASE WHEN h.run_id IS NOT NULL THEN h.run_ts ELSE f.probe_run_ts END AS run_ts,
         CASE WHEN h.run_id IS NOT NULL THEN h.received_ts ELSE f.probe_received_ts END AS received_ts,
         h.agent_version, h.probe_count, h.run_id IS NOT NULL AS has_header,
         coalesce(f.java_ok, false) AS java_ok,
         coalesce(f.hadoop_found, false) AS hadoop_found,
         coalesce(f.hdfs_listed, false) AS hdfs_listed,
         coalesce(f.sqoop_found, false) AS sqoop_found,
         coalesce(f.flume_found, false) AS flume_found,
         coalesce(f.kafka_found, false) AS kafka_found,
         coalesce(f.topics_listed, false) AS topics_listed,
         coalesce(f.jps_namenode, false) AS jps_namenode,
         coalesce(f.jps_kafka, false) AS jps_kafka,
         coalesce(f.jps_zookeeper, false) AS jps_zookeeper
  FROM headers h LEFT JOIN resolved r ON h.run_id = r.run_id
  FULL OUTER JOIN fold f ON h.run_id = f.run_id
),
runs AS (
  SELECT j.*, hs.cluster_id,
         CASE WHEN NOT hadoop_found THEN 'not_found' WHEN NOT jps_namenode THEN 'not_running'
              WHEN NOT hdfs_listed THEN 'not_accessible' ELSE 'accessible' END AS hdfs_status,
         CASE WHEN NOT kafka_found THEN 'not_found' WHEN NOT jps_kafka THEN 'not_running'
              WHEN NOT topics_listed THEN 'not_accessible' ELSE 'accessible' END AS kafka_status
  FROM joined j LEFT JOIN hosts hs ON j.host_id = hs.host_id
),
report AS (
  SELECT run_id, host_id, cluster_id, run_ts, 1 AS seq, 'java' AS item, java_ok AS ok, NULL AS hint FROM runs
  UNION ALL SELECT run_id, host_id, cluster_id, run_ts, 2, 'hadoop', false, NULL FROM runs WHERE NOT hadoop_found
  UNION ALL SELECT run_id, host_id, cluster_id, run_ts, 3, 'namenode', jps_namenode,
         CASE WHEN NOT jps_namenode THEN 'start-dfs.sh' END FROM runs WHERE hadoop_found
  UNION ALL SELECT run_id, host_id, cluster_id, run_ts, 4, 'hdfs_access', hdfs_listed, NULL
         FROM runs WHERE hadoop_found AND jps_namenode
  UNION ALL SELECT run_id, host_id, cluster_id, run_ts, 5, 'sqoop', sqoop_found, NULL FROM runs
  UNION ALL SELECT run_id, host_id, cluster_id, run_ts, 6, 'flume', flume_found, NULL FROM runs
  UNION ALL SELECT run_id, host_id, cluster_id, run_ts, 7, 'kafka', false, NULL FROM runs WHERE NOT kafka_found
  UNION ALL SELECT run_id, host_id, cluster_id, run_ts, 8, 'kafka_server', jps_kafka,
         CASE WHEN NOT jps_kafka THEN '~/start-kafka.sh' END FROM runs WHERE kafka_found
  UNION ALL SELECT run_id, host_id, cluster_id, run_ts, 9, 'kafka_access', topics_listed, NULL
         FROM runs WHERE kafka_found AND jps_kafka
  UNION ALL SELECT run_id, host_id, cluster_id, run_ts, 10, 'zookeeper', jps_zookeeper, NULL
         FROM runs WHERE kafka_found
),
facts AS (
  SELECT run_id, host_id, cluster_id, run_ts, received_ts, 'hdfs' AS service, hdfs_status AS status FROM runs
  UNION ALL
  SELECT run_id, host_id, cluster_id, run_ts, received_ts, 'kafka', kafka_status FROM runs
),
lines AS (
  SELECT c.run_id, c.probe, c.exit_code, u.pos::INTEGER AS line_no,
         CASE WHEN suffix(u.line, chr(13)) THEN left(u.line, length(u.line) - 1) ELSE u.line END AS line
  FROM clean c,
       LATERAL (SELECT unnest(string_split(coalesce(c.output, ''), chr(10))) AS line,
                       generate_subscripts(string_split(coalesce(c.output, ''), chr(10)), 1) AS pos) u
  WHERE c.probe IN ('jps', 'kafka_topics')
),
procs AS (
  SELECT l.run_id, r.host_id, r.cluster_id, r.run_ts, l.line_no,
         CASE WHEN regexp_full_match(t, '[0-9]+ +[^ ]+') THEN TRY_CAST(regexp_extract(t, '^([0-9]+)', 1) AS BIGINT) END AS pid,
         CASE WHEN regexp_full_match(t, '[0-9]+ +[^ ]+') THEN regexp_extract(t, ' +([^ ]+)$', 1) END AS process
  FROM (SELECT *, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM lines WHERE probe = 'jps') l
  JOIN runs r ON l.run_id = r.run_id
  WHERE l.t <> ''
),
topic_rows AS (
  SELECT l.run_id, r.host_id, r.cluster_id, r.run_ts, l.line_no, l.line AS topic
  FROM lines l JOIN runs r ON l.run_id = r.run_id
  WHERE l.probe = 'kafka_topics' AND r.kafka_status = 'accessible' AND l.line <> ''
)
"""
