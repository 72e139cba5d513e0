"""Declared schemas of the raw tables an agent fleet lands.

Raw files are never schema-inferred: a declared schema keeps the scan cheap (no
footer sampling), makes streaming sources possible and fails loudly on drift.
Timestamps carry no time zone (agent and collector clocks are wall-clock values).
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PROBE_RESULTS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("host_id", LongType()),
        StructField("probe", StringType()),
        StructField("exit_code", IntegerType()),
        StructField("output", StringType()),
        StructField("error_text", StringType()),
        StructField("started_ts", TimestampNTZType()),
        StructField("elapsed_ms", IntegerType()),
        StructField("received_ts", TimestampNTZType()),
    ]
)

CHECK_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("host_id", LongType()),
        StructField("reported_hostname", StringType()),
        StructField("run_ts", TimestampNTZType()),
        StructField("received_ts", TimestampNTZType()),
        StructField("agent_version", StringType()),
        StructField("probe_count", IntegerType()),
    ]
)

HOSTS = StructType(
    [
        StructField("host_id", LongType()),
        StructField("hostname", StringType()),
        StructField("cluster_id", LongType()),
        StructField("role", StringType()),
        StructField("rack", StringType()),
        StructField("os_release", StringType()),
        StructField("ip_address", StringType()),
        StructField("registered_ts", TimestampNTZType()),
        StructField("retired_ts", TimestampNTZType()),
    ]
)

CLUSTERS = StructType(
    [
        StructField("cluster_id", LongType()),
        StructField("cluster_name", StringType()),
        StructField("site", StringType()),
        StructField("environment", StringType()),
        StructField("kafka_bootstrap", StringType()),
        StructField("created_ts", TimestampNTZType()),
    ]
)

TABLES = {
    "probe_results": PROBE_RESULTS,
    "check_runs": CHECK_RUNS,
    "hosts": HOSTS,
    "clusters": CLUSTERS,
}
