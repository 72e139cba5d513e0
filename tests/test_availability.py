"""Cluster outages, upgrades and versions on small fleets made up for these tests."""

import datetime as dt

import pytest

from stackpulse.operators import availability
from stackpulse.plans.fleet import Fleet
from stackpulse.sources.schemas import CHECK_RUNS, HOSTS, PROBE_RESULTS

T0 = dt.datetime(2026, 11, 3)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def made_up_fleet(spark, runs, hosts):
    """runs: (host_id, hour, what works, Java version if told), where "t" is the Hadoop tool,
    "h" the NameNode and "H" the HDFS listing. hosts: host_id -> (cluster_id, hour it retired)."""
    probes, headers = [], []
    for run_id, (host, hour, works, *java) in enumerate(runs):
        found = {"hadoop_path": "t" in works, "jps": "h" in works, "hdfs_ls": "H" in works, "kafka_path": False}
        outputs = {"jps": "1 NameNode" if "h" in works else "2 Jps"}
        if java:
            found["java_version"], outputs["java_version"] = True, f'openjdk version "{java[0]}"'
        headers.append((run_id, host, "x", at(hour), at(hour), "1", len(found)))
        probes += [(run_id, host, name, 0 if ok else 1, outputs.get(name), None, at(hour), 1, at(hour)) for name, ok in found.items()]
    rows = [(h, f"h{h}", c, "single", None, None, "10.0.0.1", T0, None if gone is None else at(gone)) for h, (c, gone) in hosts.items()]
    return Fleet(*(spark.createDataFrame(*t) for t in ((probes, PROBE_RESULTS), (headers, CHECK_RUNS), (rows, HOSTS))))


UP, STOPPED, NO_TOOL = "thH", "t", ""


def test_a_cluster_is_out_while_most_watched_hosts_are_down(spark):
    hosts = {1: (7, None), 2: (7, None), 3: (7, 30), 4: (7, None), 5: (None, None), 6: (8, None)}
    runs = [(1, 0, UP), (1, 10, STOPPED), (1, 20, UP)]
    runs += [(2, 0, UP), (2, 12, STOPPED), (2, 14, "th"), (2, 16, UP), (2, 39, STOPPED), (2, 40, STOPPED)]
    runs += [(3, 0, UP), (3, 18, STOPPED)]  # down until it retires
    runs += [(4, 0, STOPPED), (4, 11, STOPPED)]  # never up, so never watched
    runs += [(1, 39, STOPPED), (5, 0, UP), (5, 1, STOPPED), (6, 5, UP), (6, 6, STOPPED), (6, 6, UP)]
    found = availability.cluster_outages(made_up_fleet(spark, runs, hosts)).orderBy("start_ts").collect()
    assert [tuple(r) for r in found] == [
        (7, "hdfs", at(12), at(16), 2, 3, 2),  # hosts 1 and 2
        (7, "hdfs", at(18), at(20), 2, 3, 2),  # hosts 1 and 3; half of two hosts is no majority later
        (7, "hdfs", at(39), None, 2, 2, 2),  # until the newest run
    ]


def test_no_runs_no_outages(spark):
    assert availability.cluster_outages(made_up_fleet(spark, [], {})).count() == 0


def test_upgrades_are_judged_by_the_day_before_and_after(spark):
    runs = [(1, -1, UP, "11.0.1"), (1, 0, UP, "11.0.1"), (1, 5, STOPPED), (1, 24, UP, "17.0.1"), (1, 30, UP), (1, 47.9, STOPPED), (1, 48, UP)]
    runs += [(2, 0, STOPPED, "11.0.1"), (2, 1, STOPPED, "17.0.1")]  # never accessible: not counted
    runs += [(3, 0, UP, "11.0.1"), (3, 1, NO_TOOL, "17.0.1"), (3, 2, UP, "11.0.1")]  # near two changes
    found = availability.upgrade_impact(made_up_fleet(spark, runs, {h: (7, None) for h in (1, 2, 3)}))
    rows = {(r.old_version, r.new_version, r.service): tuple(r)[4:] for r in found.collect()}
    assert rows == {
        ("11.0.1", "17.0.1", "hdfs"): (3, 3, 3, 2, pytest.approx(2 / 3), 4, 3, 0.75),
        ("11.0.1", "17.0.1", "kafka"): (3, 3, 0, 0, None, 0, 0, None),
        ("17.0.1", "11.0.1", "hdfs"): (1, 1, 1, 1, 1.0, 1, 1, 1.0),
        ("17.0.1", "11.0.1", "kafka"): (1, 1, 0, 0, None, 0, 0, None),
    }


def test_outages_count_for_the_version_in_force(spark):
    runs = [(1, 0, UP), (1, 1, UP, "11.0.1"), (1, 30, STOPPED), (1, 31, STOPPED, "17.0.1"), (1, 55, UP), (1, 56, "th", "17.0.1"), (1, 57, UP), (1, 58, NO_TOOL)]
    runs += [(2, 0, UP), (2, 1, STOPPED)]  # no version known
    found = availability.outages_by_version(made_up_fleet(spark, runs, {1: (7, None), 2: (7, None)})).where("tool = 'java'")
    assert {tuple(r) for r in found.collect()} == {
        ("hdfs", "java", "11.0.1", 1, 2, 1, 0.5),
        ("hdfs", "java", "17.0.1", 1, 2, 1, 0.5),
        ("hdfs", "java", None, 1, 1, 1, 1.0),
    }
