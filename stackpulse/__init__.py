"""stackpulse: fleet-wide health analytics for a Hadoop/Kafka big-data stack on Spark.

Each machine in a fleet runs a periodic stack check (Java, Hadoop/HDFS, Sqoop, Flume,
Kafka, ZooKeeper). An agent ships one header row per check *run* and one row per
*probe* (command) inside it. This library lands those raw records and turns them into
verdicts, inventories, histories and fleet reports, all as Spark DataFrame jobs.
"""

from stackpulse.plans.fleet import Fleet

__all__ = ["Fleet"]
