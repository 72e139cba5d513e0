"""Every report with an exact definition equals its reference SQL on real tables."""

import pytest

from stackpulse import reports
from stackpulse.operators import availability, delivery, fleetwide, history, processes, topics, trends, verdicts, versions
from tests.reference import assert_same

CASES = {
    "tool_presence": verdicts.TOOL_PRESENCE_SQL,
    "tool_versions": verdicts.TOOL_VERSIONS_SQL,
    "daemon_liveness": verdicts.DAEMON_LIVENESS_SQL,
    "service_status": verdicts.SERVICE_STATUS_SQL,
    "health_report": verdicts.HEALTH_REPORT_SQL,
    "verdict_sequences": verdicts.VERDICT_SEQUENCES_SQL,
    "failure_cooccurrence": verdicts.FAILURE_COOCCURRENCE_SQL,
    "verdict_daily_rates": verdicts.VERDICT_DAILY_RATES_SQL,
    "process_inventory": processes.PROCESS_INVENTORY_SQL,
    "missing_processes": processes.MISSING_PROCESSES_SQL,
    "false_daemon_pass": processes.FALSE_DAEMON_PASS_SQL,
    "unexpected_jvms": processes.UNEXPECTED_JVMS_SQL,
    "daemon_restarts": processes.DAEMON_RESTARTS_SQL,
    "daemon_placement": processes.DAEMON_PLACEMENT_SQL,
    "role_mismatch": processes.ROLE_MISMATCH_SQL,
    "zookeeper_quorum": processes.ZOOKEEPER_QUORUM_SQL,
    "latest_host_status": history.LATEST_HOST_STATUS_SQL,
    "host_health_lookup": history.HOST_HEALTH_LOOKUP_SQL,
    "status_as_of": history.STATUS_AS_OF_SQL,
    "service_transitions": history.SERVICE_TRANSITIONS_SQL,
    "outage_intervals": history.OUTAGE_INTERVALS_SQL,
    "recovery_times": history.RECOVERY_TIMES_SQL,
    "flapping_hosts": history.FLAPPING_HOSTS_SQL,
    "status_history": history.STATUS_HISTORY_SQL,
    "hint_worklist": history.HINT_WORKLIST_SQL,
    "incident_grouping": history.INCIDENT_GROUPING_SQL,
    "service_availability_daily": fleetwide.SERVICE_AVAILABILITY_DAILY_SQL,
    "fleet_status_cube": fleetwide.FLEET_STATUS_CUBE_SQL,
    "top_failing_hosts": fleetwide.TOP_FAILING_HOSTS_SQL,
    "cluster_health_summary": fleetwide.CLUSTER_HEALTH_SUMMARY_SQL,
    "stale_hosts": fleetwide.STALE_HOSTS_SQL,
    "check_cadence": fleetwide.CHECK_CADENCE_SQL,
    "run_completeness": delivery.RUN_COMPLETENESS_SQL,
    "delivery_lateness": delivery.DELIVERY_LATENESS_SQL,
    "duplicate_deliveries": delivery.DUPLICATE_DELIVERIES_SQL,
    "error_message_catalog": delivery.ERROR_MESSAGE_CATALOG_SQL,
    "quarantine_summary": delivery.QUARANTINE_SUMMARY_SQL,
    "probe_latency_stats": delivery.PROBE_LATENCY_STATS_SQL,
    "probe_timeout_hotspots": delivery.PROBE_TIMEOUT_HOTSPOTS_SQL,
    "hdfs_guard_gaps": delivery.HDFS_GUARD_GAPS_SQL,
    "agent_upgrade_rollout": versions.AGENT_UPGRADE_ROLLOUT_SQL,
    "topic_listing_agreement": topics.TOPIC_LISTING_AGREEMENT_SQL,
    "topic_inventory": topics.TOPIC_INVENTORY_SQL,
    "topic_catalog": topics.TOPIC_CATALOG_SQL,
    "topic_changes": topics.TOPIC_CHANGES_SQL,
    "topic_divergence": topics.TOPIC_DIVERGENCE_SQL,
    "cluster_outages": availability.CLUSTER_OUTAGES_SQL,
    "upgrade_impact": availability.UPGRADE_IMPACT_SQL,
    "outages_by_version": availability.OUTAGES_BY_VERSION_SQL,
    "daemon_survival": trends.DAEMON_SURVIVAL_SQL,
    "failure_precursors": trends.FAILURE_PRECURSORS_SQL,
    "latency_shift_points": trends.LATENCY_SHIFT_POINTS_SQL,
    "reimage_regressions": processes.REIMAGE_REGRESSIONS_SQL,
    "version_inventory": versions.VERSION_INVENTORY_SQL,
    "version_drift": versions.VERSION_DRIFT_SQL,
    "version_changes": versions.VERSION_CHANGES_SQL,
    "java_version_compliance": versions.JAVA_VERSION_COMPLIANCE_SQL,
}

SCALES = ("sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, scale, name):
    import os

    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    df = getattr(reports, name)(spark, folder)
    assert_same(df, folder, CASES[name])
