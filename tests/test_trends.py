"""Lifetimes, precursors, shifts and re-images on small made-up fleets."""

import itertools
import math
import random
from statistics import median

import pytest

from stackpulse.operators import processes, trends
from tests.small_fleet import at, fleet_of


def test_survival_counts_daemons_still_running(spark):
    def seen(host, *pids):
        return [(host, hour, {"jps": f"{pid} Kafka\n9 Jps" if pid else "9 Jps"}) for hour, pid in pids]

    runs = seen(1, (0, 11), (1, 11), (2, 12), (4.5, 12), (5, 13), (6, None), (9, 13))  # lives: 3 h, then 4 h and running
    runs += seen(2, (0, 21), (1, 22), (3.9, 23), (5.9, 24), (6, 24))  # 2 h (rounded down), 2 h, 0 h and running
    runs += seen(3, (0, 31), (50, 31))  # never restarted: its beginning wasn't seen
    found = trends.daemon_survival(fleet_of(spark, runs)).orderBy("hours").collect()
    assert [tuple(r) for r in found] == [("Kafka", 2, 4, 2, 0.5), ("Kafka", 3, 2, 1, 0.25)]


def test_precursors_equal_a_plain_count(spark):
    rng = random.Random(4)
    tools = {"sqoop_path": "sqoop", "flume_path": "flume", "java_version": "java"}
    always = {"hadoop_path": "x", "jps": "1 NameNode\n2 Kafka\n3 QuorumPeerMain", "hdfs_ls": "", "kafka_path": "x", "kafka_topics": ""}
    runs = [(host, day * 24 + hour, always | {t: None if rng.random() < 0.5 else "x" for t in tools}) for host in range(5) for day in range(5) for hour in range(7)]
    days, before = {}, {}
    for host, hour, results in runs:
        failing = {item for t, item in tools.items() if results[t] is None}
        if host in before and failing - before[host]:
            days.setdefault((host, hour // 24), []).append(failing - before[host])
        before[host] = failing
    containing = {}
    for (host, _), starts in days.items():
        chosen = (c for n in range(1, len(starts) + 1) for c in itertools.combinations(starts, n))
        for pattern in {p for c in chosen for p in itertools.product(*c)}:
            containing.setdefault(pattern, []).append(host)
    expected = {
        (">".join(p), len(hosts), len(set(hosts)), len(hosts) / len(containing[p[:-1]]))
        for p, hosts in containing.items()
        if len(p) > 1 and len(set(hosts)) >= 3 and 100 * len(hosts) >= len(days)
    }
    assert {tuple(r) for r in trends.failure_precursors(fleet_of(spark, runs)).collect()} == expected
    assert any(p.count(">") > 1 for p, *_ in expected)


def test_a_day_with_many_runs_is_not_held_in_one_row(spark):
    always = {"hadoop_path": "x", "jps": "1 NameNode", "hdfs_ls": "", "java_version": "x", "flume_path": "x", "kafka_path": "x"}
    runs = [(1, i / 10, always | {"sqoop_path": None if i % 2 else "x"}) for i in range(201)]
    found = trends._starts_from(fleet_of(spark, runs)).orderBy("left").collect()
    assert [(r.left, [tuple(s) for s in r.starts]) for r in found] == [(n, [("sqoop", n - 1)]) for n in range(1, 101)]


def test_shifts_equal_a_count_of_all_pairs(spark):
    rng = random.Random(9)
    series = {
        1: [rng.randint(80, 120) for _ in range(30)] + [rng.randint(100, 260) for _ in range(25)],
        2: [5, 5, 5, 5],
        3: [9, 7, 3],
        4: [1],
        5: [100, 900],
    }
    runs = [(host, 7 * i, {"jps": ("", took)}) for host, values in series.items() for i, took in enumerate(values)]
    found = {r.host_id: tuple(r)[2:] for r in trends.latency_shift_points(fleet_of(spark, runs)).collect()}
    assert set(found) == {1, 2, 3, 5}
    for host, row in found.items():
        x = series[host]
        u, k = max((sum((b > a) - (b < a) for a in x[:k] for b in x[k:]), -k) for k in range(1, len(x)))
        p = math.exp(-6 * u * u / (len(x) ** 3 + len(x) ** 2)) if u > 0 else 1.0
        assert row == (len(x), at(-7 * k), median(x[:-k]), median(x[-k:]), pytest.approx(p), p < 0.001)
    assert found[1][-1] and not found[5][-1]


def test_a_reimaged_machine_is_compared_with_its_old_installation(spark):
    full = {"java_version": "x", "sqoop_path": "x", "flume_path": "x", "kafka_path": "x", "jps": "1 NameNode\n2 DataNode\n3 Kafka\n4 Other"}
    runs = [(1, 0, full), (1, 5, full | {"flume_path": None}), (2, 20, full), (2, 30, {"java_version": "x", "jps": "1 SecondaryNameNode\n2 DataNode"})]
    runs += [(3, 40, {}), (4, 1, full), (6, 1, full)]
    hosts = [(1, "a", 0, 10), (2, "a", 11, 35), (3, "a", 36, None), (4, "b", 0, 10), (5, "b", 11, None), (6, "c", 0, None), (7, "c", 5, None)]
    found = processes.reimage_regressions(fleet_of(spark, runs, hosts)).collect()
    lost = {("tool", "sqoop"), ("tool", "kafka"), ("process", "NameNode"), ("process", "Kafka")}
    expected = {(1, 2, *what, "a", at(5)) for what in lost} | {(2, 3, "tool", "java", "a", at(30))}
    expected |= {(2, 3, "process", name, "a", at(30)) for name in ("SecondaryNameNode", "DataNode")}
    assert {tuple(r) for r in found} == expected
