"""Topic reports look up each distinct listing once. All rows are made up for these tests."""

from stackpulse.operators import topics
from tests.small_fleet import at, fleet_of


def listing_fleet(spark):
    up = {"kafka_path": "/bin", "jps": "1 Kafka"}
    texts = {1: ["a\nb\n", "b\na\na", "b\na\na", "b\r\nc", "", "c"], 2: ["a\nb\n", "a\nb\n"]}
    runs = [(host, hour, {**up, "kafka_topics": text}) for host, listed in texts.items() for hour, text in enumerate(listed)]
    return fleet_of(spark, [*runs, (2, 9, {**up, "kafka_topics": None})])


def test_topic_changes_of_equal_reordered_and_empty_listings(spark):
    found = {(r.host_id, r.run_id, r.topic, r.change) for r in topics.topic_changes(listing_fleet(spark)).collect()}
    assert found == {(1, 3, "a", "removed"), (1, 3, "c", "added"), (1, 4, "b", "removed"), (1, 4, "c", "removed"), (1, 5, "c", "added")}


def test_topic_catalog_counts_hosts_and_listings(spark):
    fleet = listing_fleet(spark)
    found = {r.topic: (r.first_seen, r.last_seen, r.hosts, r.listings) for r in topics.topic_catalog(fleet).collect()}
    assert found == {"a": (at(0), at(2), 2, 5), "b": (at(0), at(3), 2, 6), "c": (at(3), at(5), 1, 2)}
    assert fleet.listed_topics.count() == 5  # of nine that were read
