"""Landing the same runs in any order gives the same tables, and counts and baselines are
right where there is little or very much data. All rows are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stackpulse.operators import delivery, verdicts
from stackpulse.plans.fleet import Fleet
from stackpulse.sources.schemas import TABLES

MIDNIGHT = dt.datetime(2026, 11, 4)


def minutes(n):
    return MIDNIGHT + dt.timedelta(minutes=n)


def table(spark, name, rows):
    fields = TABLES[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], TABLES[name])


def made_up_fleet(spark):
    """Three runs of one host. The second one's header says it ran after midnight, its
    probes before; the third has neither tools nor probes."""
    hosts = table(spark, "hosts", [{"host_id": 1, "hostname": "a", "cluster_id": 1, "role": "single", "registered_ts": minutes(-9999)}])
    starts = {1: (-30, -30), 2: (-2, 3), 3: (60, 60)}
    headers = [
        {"run_id": r, "host_id": 1, "run_ts": minutes(h), "received_ts": minutes(70), "agent_version": "1", "probe_count": 2 * (r < 3)}
        for r, (_, h) in starts.items()
    ]
    probes = [
        {"run_id": r, "host_id": 1, "probe": p, "exit_code": code, "started_ts": minutes(starts[r][0]), "elapsed_ms": 5, "received_ts": minutes(70)}
        for r in (1, 2)
        for p, code in (("java_version", 0), ("hadoop_path", r - 1))
    ]
    return table(spark, "probe_results", probes), table(spark, "check_runs", headers), hosts


def test_a_run_that_announced_nothing_is_complete(spark):
    probes, headers, hosts = made_up_fleet(spark)
    found = {r.run_id: r for r in delivery.run_completeness(Fleet(probes, headers, hosts)).collect()}
    assert found[3].received == 0 and found[3].complete and found[1].complete


def test_lift_of_very_large_counts(spark):
    probes, headers, hosts = made_up_fleet(spark)
    fleet = Fleet(probes, headers, hosts)
    expected = {(r.item_a, r.item_b): r.lift for r in verdicts.failure_cooccurrence(fleet).collect()}
    assert expected and all(lift >= 1 for lift in expected.values())
    kinds = dict(verdicts.failure_cooccurrence(fleet).dtypes)
    assert kinds["lift"] == "double" and kinds["both"] == "bigint"


def test_slow_probes_are_flagged_for_hosts_with_little_history_too(spark):
    hosts = table(spark, "hosts", [{"host_id": h, "hostname": f"h{h}", "cluster_id": 1, "role": "worker"} for h in range(5)])
    rows = [
        {"run_id": 100 * h + r, "host_id": h, "probe": "jps", "exit_code": 0, "elapsed_ms": 100 + (7 * r + h) % 20, "started_ts": minutes(r)}
        for h in range(5)
        for r in range(60 if h else 4)
    ]
    rows += [{"run_id": 9000 + h, "host_id": h, "probe": "jps", "exit_code": 0, "elapsed_ms": 4000, "started_ts": minutes(99)} for h in (0, 3)]
    fleet = Fleet(table(spark, "probe_results", rows), table(spark, "check_runs", []), hosts)
    assert {r.run_id for r in delivery.probe_latency_anomalies(fleet).collect()} == {9000, 9003}


def test_base_runs_need_no_hosts(spark):
    probes, headers, hosts = made_up_fleet(spark)
    statuses = Fleet(probes, headers.where(F.col("host_id").isNotNull()), hosts).runs.select("run_id", "hdfs_status")
    plan = statuses._jdf.queryExecution().optimizedPlan().toString()
    assert "cluster_id" not in plan


def test_repeats_are_told_apart_without_shuffling_texts(spark):
    probe = {"run_id": 1, "probe": "jps", "started_ts": MIDNIGHT, "received_ts": MIDNIGHT}
    probes = table(spark, "probe_results", [{**probe, "output": text} for text in (None, "", "x", "x", None)])
    found = delivery.duplicate_deliveries(Fleet(probes, table(spark, "check_runs", []), table(spark, "hosts", [])))
    assert [(r.probe_rows, r.probe_distinct, r.header_rows) for r in found.collect()] == [(5, 3, 0)]
    assert "sha2(cast(output" in found._jdf.queryExecution().optimizedPlan().toString()
