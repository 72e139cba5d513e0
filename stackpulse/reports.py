"""Reports over a folder of raw fleet tables, one function per report.

Each function takes a Spark session and the folder holding ``probe_results``,
``check_runs``, ``hosts`` and ``clusters`` as Parquet, and returns a lazy
DataFrame. The operators themselves take a :class:`~stackpulse.Fleet`, so they
run as well over tables read from any other source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stackpulse.operators import availability, delivery, fleetwide, history, processes, topics, trends, verdicts, versions
from stackpulse.plans.fleet import Fleet


def _fleet(spark: SparkSession, root: str) -> Fleet:
    return Fleet.load(spark, root)


def clean_probes(spark: SparkSession, root: str) -> DataFrame:
    """One row per (run_id, probe) of the known probes, repeats removed."""
    return _fleet(spark, root).clean_probes


def runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per run, resolved to host and cluster (the run table's columns)."""
    from stackpulse.plans.fleet import RUN_COLUMNS

    return _fleet(spark, root).runs.select(*RUN_COLUMNS)


def tool_presence(spark: SparkSession, root: str) -> DataFrame:
    return verdicts.tool_presence(_fleet(spark, root))


def tool_versions(spark: SparkSession, root: str) -> DataFrame:
    return verdicts.tool_versions(_fleet(spark, root))


def daemon_liveness(spark: SparkSession, root: str) -> DataFrame:
    return verdicts.daemon_liveness(_fleet(spark, root))


def service_status(spark: SparkSession, root: str) -> DataFrame:
    return verdicts.service_status(_fleet(spark, root))


def health_report(spark: SparkSession, root: str) -> DataFrame:
    return verdicts.health_report(_fleet(spark, root))


def verdict_sequences(spark: SparkSession, root: str) -> DataFrame:
    return verdicts.verdict_sequences(_fleet(spark, root))


def failure_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return verdicts.failure_cooccurrence(_fleet(spark, root))


def verdict_daily_rates(spark: SparkSession, root: str) -> DataFrame:
    return verdicts.verdict_daily_rates(_fleet(spark, root))


def process_inventory(spark: SparkSession, root: str) -> DataFrame:
    return processes.process_inventory(_fleet(spark, root))


def missing_processes(spark: SparkSession, root: str) -> DataFrame:
    return processes.missing_processes(_fleet(spark, root))


def false_daemon_pass(spark: SparkSession, root: str) -> DataFrame:
    return processes.false_daemon_pass(_fleet(spark, root))


def unexpected_jvms(spark: SparkSession, root: str) -> DataFrame:
    return processes.unexpected_jvms(_fleet(spark, root))


def daemon_restarts(spark: SparkSession, root: str) -> DataFrame:
    return processes.daemon_restarts(_fleet(spark, root))


def daemon_placement(spark: SparkSession, root: str) -> DataFrame:
    return processes.daemon_placement(_fleet(spark, root))


def role_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return processes.role_mismatch(_fleet(spark, root))


def zookeeper_quorum(spark: SparkSession, root: str) -> DataFrame:
    return processes.zookeeper_quorum(_fleet(spark, root))


def topic_inventory(spark: SparkSession, root: str) -> DataFrame:
    return topics.topic_inventory(_fleet(spark, root))


def topic_catalog(spark: SparkSession, root: str) -> DataFrame:
    return topics.topic_catalog(_fleet(spark, root))


def topic_changes(spark: SparkSession, root: str) -> DataFrame:
    return topics.topic_changes(_fleet(spark, root))


def topic_divergence(spark: SparkSession, root: str) -> DataFrame:
    return topics.topic_divergence(_fleet(spark, root))


def approx_distinct_topics(spark: SparkSession, root: str) -> DataFrame:
    return topics.approx_distinct_topics(_fleet(spark, root))


def version_inventory(spark: SparkSession, root: str) -> DataFrame:
    return versions.version_inventory(_fleet(spark, root))


def version_drift(spark: SparkSession, root: str) -> DataFrame:
    return versions.version_drift(_fleet(spark, root))


def version_changes(spark: SparkSession, root: str) -> DataFrame:
    return versions.version_changes(_fleet(spark, root))


def java_version_compliance(
    spark: SparkSession, root: str, min_major: int = versions.MIN_JAVA_MAJOR
) -> DataFrame:
    return versions.java_version_compliance(_fleet(spark, root), min_major)


def latest_host_status(spark: SparkSession, root: str) -> DataFrame:
    return history.latest_host_status(_fleet(spark, root))


def host_health_lookup(
    spark: SparkSession, root: str, hostname: str = history.DEFAULT_HOSTNAME
) -> DataFrame:
    return history.host_health_lookup(_fleet(spark, root), hostname)


def status_as_of(
    spark: SparkSession, root: str, as_of: dt.datetime = history.DEFAULT_AS_OF
) -> DataFrame:
    return history.status_as_of(_fleet(spark, root), as_of)


def service_transitions(spark: SparkSession, root: str) -> DataFrame:
    return history.service_transitions(_fleet(spark, root))


def outage_intervals(spark: SparkSession, root: str) -> DataFrame:
    return history.outage_intervals(_fleet(spark, root))


def recovery_times(spark: SparkSession, root: str) -> DataFrame:
    return history.recovery_times(_fleet(spark, root))


def flapping_hosts(spark: SparkSession, root: str) -> DataFrame:
    return history.flapping_hosts(_fleet(spark, root))


def status_history(spark: SparkSession, root: str) -> DataFrame:
    return history.status_history(_fleet(spark, root))


def hint_worklist(spark: SparkSession, root: str) -> DataFrame:
    return history.hint_worklist(_fleet(spark, root))


def incident_grouping(spark: SparkSession, root: str) -> DataFrame:
    return history.incident_grouping(_fleet(spark, root))


def service_availability_daily(spark: SparkSession, root: str) -> DataFrame:
    return fleetwide.service_availability_daily(_fleet(spark, root))


def fleet_status_cube(spark: SparkSession, root: str) -> DataFrame:
    return fleetwide.fleet_status_cube(_fleet(spark, root))


def top_failing_hosts(spark: SparkSession, root: str) -> DataFrame:
    return fleetwide.top_failing_hosts(_fleet(spark, root))


def cluster_health_summary(spark: SparkSession, root: str) -> DataFrame:
    return fleetwide.cluster_health_summary(_fleet(spark, root))


def stale_hosts(spark: SparkSession, root: str) -> DataFrame:
    return fleetwide.stale_hosts(_fleet(spark, root))


def check_cadence(spark: SparkSession, root: str) -> DataFrame:
    return fleetwide.check_cadence(_fleet(spark, root))


def approx_active_hosts_daily(spark: SparkSession, root: str) -> DataFrame:
    return fleetwide.approx_active_hosts_daily(_fleet(spark, root))


def run_completeness(spark: SparkSession, root: str) -> DataFrame:
    return delivery.run_completeness(_fleet(spark, root))


def delivery_lateness(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_lateness(_fleet(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return delivery.duplicate_deliveries(_fleet(spark, root))


def error_message_catalog(spark: SparkSession, root: str) -> DataFrame:
    return delivery.error_message_catalog(_fleet(spark, root))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    return delivery.quarantine_summary(_fleet(spark, root))


def probe_latency_stats(spark: SparkSession, root: str) -> DataFrame:
    return delivery.probe_latency_stats(_fleet(spark, root))


def probe_timeout_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return delivery.probe_timeout_hotspots(_fleet(spark, root))


def hdfs_guard_gaps(spark: SparkSession, root: str) -> DataFrame:
    return delivery.hdfs_guard_gaps(_fleet(spark, root))


def agent_upgrade_rollout(spark: SparkSession, root: str) -> DataFrame:
    return versions.agent_upgrade_rollout(_fleet(spark, root))


def topic_listing_agreement(spark: SparkSession, root: str) -> DataFrame:
    return topics.topic_listing_agreement(_fleet(spark, root))


def cluster_outages(spark: SparkSession, root: str) -> DataFrame:
    return availability.cluster_outages(_fleet(spark, root))


def upgrade_impact(spark: SparkSession, root: str) -> DataFrame:
    return availability.upgrade_impact(_fleet(spark, root))


def outages_by_version(spark: SparkSession, root: str) -> DataFrame:
    return availability.outages_by_version(_fleet(spark, root))


def daemon_survival(spark: SparkSession, root: str) -> DataFrame:
    return trends.daemon_survival(_fleet(spark, root))


def failure_precursors(spark: SparkSession, root: str) -> DataFrame:
    return trends.failure_precursors(_fleet(spark, root))


def latency_shift_points(spark: SparkSession, root: str) -> DataFrame:
    return trends.latency_shift_points(_fleet(spark, root))


def reimage_regressions(spark: SparkSession, root: str) -> DataFrame:
    return processes.reimage_regressions(_fleet(spark, root))


def probe_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return delivery.probe_latency_quantiles(_fleet(spark, root))


def probe_latency_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return delivery.probe_latency_anomalies(_fleet(spark, root))


def outage_forecast(spark: SparkSession, root: str) -> DataFrame:
    from stackpulse.operators import forecast

    return forecast.outage_forecast(_fleet(spark, root))


def host_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    from stackpulse.operators import profiles

    return profiles.host_profile_clusters(_fleet(spark, root))


# ------------------------------------------------------------------ landing jobs
#
# These run a job that writes tables into a new folder under the session's
# ``spark.checkpoint.dir`` and return the resulting table.


def _store(spark: SparkSession, root: str, label: str):
    from stackpulse import jobs
    from stackpulse.session import fresh_dir

    return jobs.open_store(spark, root, fresh_dir(spark, label))


def _raw(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    from stackpulse.sources.tables import read_table

    return read_table(spark, root, "probe_results"), read_table(spark, root, "check_runs")


def probe_ingest(spark: SparkSession, root: str) -> DataFrame:
    from stackpulse import jobs

    probes, _ = _raw(spark, root)
    return jobs.ingest_probes(_store(spark, root, "probe-ingest"), probes)


def run_ingest(spark: SparkSession, root: str) -> DataFrame:
    from stackpulse import jobs

    return jobs.ingest_runs(_store(spark, root, "run-ingest"), *_raw(spark, root))


def stack_health_check(spark: SparkSession, root: str) -> DataFrame:
    from stackpulse import jobs

    return jobs.health_check(_store(spark, root, "stack-health-check"), *_raw(spark, root))


def host_status_merge(spark: SparkSession, root: str) -> DataFrame:
    from stackpulse import jobs

    return jobs.merge_host_status(_store(spark, root, "host-status"), *_raw(spark, root))


def status_history_scd(spark: SparkSession, root: str) -> DataFrame:
    from stackpulse import jobs

    return jobs.merge_status_history(_store(spark, root, "status-history"), *_raw(spark, root))


def daily_failure_digest(spark: SparkSession, root: str) -> DataFrame:
    from stackpulse import jobs

    return jobs.daily_failure_digest(_store(spark, root, "failure-digest"), *_raw(spark, root))


def active_hosts_rollup(spark: SparkSession, root: str) -> DataFrame:
    from stackpulse import jobs

    return jobs.active_hosts_rollup(_store(spark, root, "active-hosts"), *_raw(spark, root))
