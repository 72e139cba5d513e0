"""The check's own rules on small hand-built runs, including odd rows.

All host names, outputs and versions below are made up for the test.
"""

import datetime as dt

import pytest

from stackpulse.operators import processes, topics, verdicts
from stackpulse.plans.fleet import Fleet
from stackpulse.sources.schemas import CHECK_RUNS, HOSTS, PROBE_RESULTS

T0 = dt.datetime(2026, 11, 3, 10, 0, 0)


def _probe(run, name, code, output=None, host=1):
    return (run, host, name, code, output, None, T0, 5, T0 + dt.timedelta(seconds=3))


@pytest.fixture(scope="module")
def fleet(spark):
    probes = [
        # run 1: full stack up, Windows line ends, listing with a junk line.
        _probe(1, "java_version", 0, 'openjdk version "17.0.9" 2023-10-17\r\nOpenJDK Runtime'),
        _probe(1, "hadoop_path", 0, "/opt/hadoop/bin/hadoop"),
        _probe(1, "hadoop_version", 0, "Hadoop 3.3.6\nSource code repository x"),
        _probe(1, "jps", 0, "101 NameNode\r\n102 DataNode\n-- process information unavailable\n103 Kafka\n104 QuorumPeerMain\n105 Jps\n"),
        _probe(1, "hdfs_ls", 0, "Found 3 items"),
        _probe(1, "sqoop_path", 0, "/opt/sqoop/bin/sqoop"),
        _probe(1, "sqoop_version", 0, "Warning: HBASE_HOME not set\nSqoop 1.4.7\ngit commit id"),
        _probe(1, "flume_path", 0, "/opt/flume/bin/flume-ng"),
        _probe(1, "flume_version", 0, "Flume 1.11.0"),
        _probe(1, "kafka_path", 0, "/opt/kafka/bin/kafka-topics.sh"),
        _probe(1, "kafka_topics", 0, "alpha\nbeta\n\ngamma\n"),
        # A repeated delivery of one row, and an unknown probe name.
        _probe(1, "kafka_topics", 0, "alpha\nbeta\n\ngamma\n"),
        _probe(1, "zk_ruok", 0, "imok"),
        # run 2: Java present but exits non-zero; only SecondaryNameNode listed;
        # Sqoop found although its version command fails; name case and spaces vary.
        _probe(2, " Java_Version ", 1, "Error: could not create the VM"),
        _probe(2, "HADOOP_PATH", 0, "/opt/hadoop/bin/hadoop"),
        _probe(2, "jps", 0, "201 SecondaryNameNode\n202 Jps"),
        _probe(2, "hdfs_ls", 1, None),
        _probe(2, "sqoop_path", 0, "/opt/sqoop/bin/sqoop"),
        _probe(2, "sqoop_version", 1, "Error: JAVA_HOME is not set"),
        _probe(2, "flume_path", 1, None),
        _probe(2, "kafka_path", None, None),
        # run 3: no jps at all (exit 127), tools found: every daemon reads as stopped.
        _probe(3, "java_version", 0, 'openjdk version "11.0.2"'),
        _probe(3, "hadoop_path", 0, "/opt/hadoop/bin/hadoop"),
        _probe(3, "jps", 127, None),
        _probe(3, "sqoop_path", 1, None),
        _probe(3, "flume_path", 1, None),
        _probe(3, "kafka_path", 0, "/opt/kafka/bin/kafka-topics.sh"),
        # run 4: broker up, topic listing fails; probes only, header lost.
        _probe(4, "java_version", 0, 'openjdk version "17.0.1"'),
        _probe(4, "hadoop_path", 1, None),
        _probe(4, "jps", 0, "401 Kafka\n402 Jps"),
        _probe(4, "sqoop_path", 1, None),
        _probe(4, "flume_path", 1, None),
        _probe(4, "kafka_path", 0, "/opt/kafka/bin/kafka-topics.sh"),
        _probe(4, "kafka_topics", 124, "partial\n"),
    ]
    headers = [
        (r, None, "Node-A.example.invalid. ", T0, T0 + dt.timedelta(seconds=3), "2.4.0", 11)
        for r in (1, 2, 3)
    ]
    hosts = [(1, "node-a.example.invalid", 7, "single", None, None, "10.0.0.1", T0 - dt.timedelta(days=30), None)]
    return Fleet(
        spark.createDataFrame(probes, PROBE_RESULTS),
        spark.createDataFrame(headers, CHECK_RUNS),
        spark.createDataFrame(hosts, HOSTS),
    )


def test_service_status_takes_the_first_failing_step(fleet):
    got = {(r.run_id, r.service): r.status for r in verdicts.service_status(fleet).collect()}
    assert got == {
        (1, "hdfs"): "accessible",
        (1, "kafka"): "accessible",
        # SecondaryNameNode contains "NameNode": the loose test passes, the listing fails.
        (2, "hdfs"): "not_accessible",
        (2, "kafka"): "not_found",
        (3, "hdfs"): "not_running",
        (3, "kafka"): "not_running",
        (4, "hdfs"): "not_found",
        (4, "kafka"): "not_accessible",
    }


def test_health_report_rows_follow_the_guards(fleet):
    rows = {}
    for r in verdicts.health_report(fleet).collect():
        rows.setdefault(r.run_id, []).append((r.seq, r.item, r.ok, r.hint))
    assert sorted(rows[1]) == [
        (1, "java", True, None),
        (3, "namenode", True, None),
        (4, "hdfs_access", True, None),
        (5, "sqoop", True, None),
        (6, "flume", True, None),
        (8, "kafka_server", True, None),
        (9, "kafka_access", True, None),
        (10, "zookeeper", True, None),
    ]
    # Java exits non-zero: reported as not working; no Kafka CLI: no ZooKeeper row.
    assert sorted(rows[2]) == [
        (1, "java", False, None),
        (3, "namenode", True, None),
        (4, "hdfs_access", False, None),
        (5, "sqoop", True, None),
        (6, "flume", False, None),
        (7, "kafka", False, None),
    ]
    # Without jps every daemon reads as stopped; hints name the start scripts.
    assert sorted(rows[3]) == [
        (1, "java", True, None),
        (3, "namenode", False, "start-dfs.sh"),
        (5, "sqoop", False, None),
        (6, "flume", False, None),
        (8, "kafka_server", False, "~/start-kafka.sh"),
        (10, "zookeeper", False, None),
    ]
    assert all(5 <= len(v) <= 8 for v in rows.values())


def test_tool_presence_and_banner_lines(fleet):
    present = {(r.run_id, r.tool): r.installed for r in verdicts.tool_presence(fleet).collect()}
    assert present[(2, "java")] is False and present[(2, "sqoop")] is True
    assert present[(2, "kafka")] is False and present[(4, "kafka")] is True
    assert sum(1 for (run, _) in present if run == 1) == 5
    banners = {(r.run_id, r.tool): r.version_line for r in verdicts.tool_versions(fleet).collect()}
    assert banners[(1, "java")] == 'openjdk version "17.0.9" 2023-10-17'
    assert banners[(1, "sqoop")] == "Sqoop 1.4.7"
    assert banners[(1, "hadoop")] == "Hadoop 3.3.6"
    assert (1, "kafka") not in banners
    # Sqoop is installed but its version output has no line mentioning Sqoop.
    assert (2, "sqoop") not in banners


def test_exact_names_expose_the_loose_pass(fleet):
    missing = {(r.run_id, r.process) for r in processes.missing_processes(fleet).collect()}
    assert (2, "NameNode") in missing and (2, "SecondaryNameNode") not in missing
    assert {p for run, p in missing if run == 3} == {
        "NameNode", "DataNode", "SecondaryNameNode", "QuorumPeerMain", "Kafka"
    }
    assert not {p for run, p in missing if run == 1} - {"SecondaryNameNode"}
    loose = {(r.run_id, r.daemon) for r in processes.false_daemon_pass(fleet).collect()}
    assert loose == {(2, "NameNode")}


def test_process_lines_keep_odd_lines_without_pid(fleet):
    rows = sorted(
        (r.line_no, r.pid, r.process)
        for r in processes.process_inventory(fleet).collect()
        if r.run_id == 1
    )
    assert rows == [
        (1, 101, "NameNode"),
        (2, 102, "DataNode"),
        (3, None, None),
        (4, 103, "Kafka"),
        (5, 104, "QuorumPeerMain"),
        (6, 105, "Jps"),
    ]


def test_topics_only_from_accessible_listings_once_per_line(fleet):
    rows = sorted((r.run_id, r.line_no, r.topic) for r in topics.topic_inventory(fleet).collect())
    assert rows == [(1, 1, "alpha"), (1, 2, "beta"), (1, 4, "gamma")]


def test_headerless_run_and_hostname_resolution(fleet):
    runs = {r.run_id: r for r in fleet.runs.collect()}
    assert set(runs) == {1, 2, 3, 4}
    # Headers carry no host_id; the reported name resolves after trim, case and trailing dot.
    assert all(runs[r].host_id == 1 and runs[r].cluster_id == 7 and runs[r].has_header for r in (1, 2, 3))
    assert runs[4].has_header is False and runs[4].host_id == 1 and runs[4].run_ts == T0
    quarantined = fleet.quarantined_probes.collect()
    assert [r.probe for r in quarantined] == ["zk_ruok"]
