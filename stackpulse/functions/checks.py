"""Names and fixed values of the stack check itself.

These values mirror what the host-side check script runs and prints: its probe
commands, the daemons it looks for, its verdicts and its start-script hints.
"""

# The eleven probe commands the check knows, by their landed names.
KNOWN_PROBES = (
    "java_version",
    "hadoop_path",
    "hadoop_version",
    "jps",
    "hdfs_ls",
    "sqoop_path",
    "sqoop_version",
    "flume_path",
    "flume_version",
    "kafka_path",
    "kafka_topics",
)

# The processes the check calls expected on a full stack, by component.
EXPECTED_PROCESSES = (
    ("hadoop", "NameNode"),
    ("hadoop", "DataNode"),
    ("hadoop", "SecondaryNameNode"),
    ("zookeeper", "QuorumPeerMain"),
    ("kafka", "Kafka"),
)
STACK_DAEMONS = tuple(p for _, p in EXPECTED_PROCESSES)

# The listing tool's own JVM, which every process listing shows.
LISTING_TOOL = "Jps"

# Substrings the check searches the process listing for (case-sensitive).
NAMENODE_MARK = "NameNode"
KAFKA_MARK = "Kafka"
ZOOKEEPER_MARK = "QuorumPeerMain"

# Start scripts the check suggests when a daemon is down.
HDFS_START_HINT = "start-dfs.sh"
KAFKA_START_HINT = "~/start-kafka.sh"

# Verdicts in print order: (seq, item).
VERDICT_ITEMS = (
    (1, "java"),
    (2, "hadoop"),
    (3, "namenode"),
    (4, "hdfs_access"),
    (5, "sqoop"),
    (6, "flume"),
    (7, "kafka"),
    (8, "kafka_server"),
    (9, "kafka_access"),
    (10, "zookeeper"),
)

TOOLS = ("java", "hadoop", "sqoop", "flume", "kafka")
VERSIONED_TOOLS = ("java", "hadoop", "sqoop", "flume")
SERVICES = ("hdfs", "kafka")

# Service status values, in the order the check decides them.
NOT_FOUND = "not_found"
NOT_RUNNING = "not_running"
NOT_ACCESSIBLE = "not_accessible"
ACCESSIBLE = "accessible"

# Which daemons each host role must run, and which others it may run.
ROLE_REQUIRED = {
    "master": ("NameNode",),
    "worker": ("DataNode",),
    "broker": ("Kafka",),
    "single": STACK_DAEMONS,
    "edge": (),
}
ROLE_ALLOWED = {
    "master": ("SecondaryNameNode", "QuorumPeerMain"),
    "broker": ("QuorumPeerMain",),
}
