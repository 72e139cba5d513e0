"""Small fleets made up for tests, from a few words per run."""

import datetime as dt

from stackpulse.plans.fleet import Fleet
from stackpulse.sources.schemas import CHECK_RUNS, HOSTS, PROBE_RESULTS

T0 = dt.datetime(2026, 11, 3)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def fleet_of(spark, runs, hosts=None):
    """runs: (host_id, hour, probes), where probes maps a name to its output, or to None if
    it failed, or to (output, milliseconds). Runs are numbered from 0. hosts: rows of hosts
    as (host_id, hostname, registered hour, retired hour)."""
    probes, headers = [], []
    for run_id, (host, hour, results) in enumerate(runs):
        headers.append((run_id, host, f"h{host}", at(hour), at(hour), "1", len(results)))
        for name, result in results.items():
            output, took = result if isinstance(result, tuple) else (result, 1)
            probes.append((run_id, host, name, 1 if output is None else 0, output, None, at(hour), took, at(hour)))
    hosts = hosts or [(h, f"h{h}", 0, None) for h in {run[0] for run in runs}]
    rows = [(h, name, 7, "single", None, None, "10.0.0.1", at(new), None if gone is None else at(gone)) for h, name, new, gone in hosts]
    return Fleet(*(spark.createDataFrame(*t) for t in ((probes, PROBE_RESULTS), (headers, CHECK_RUNS), (rows, HOSTS))))
