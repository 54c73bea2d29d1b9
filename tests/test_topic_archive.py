"""The topic archive over several runs. All records here are made up for the tests."""

from __future__ import annotations

import json
import tempfile

import pytest

from shopflow.streaming.archive import archive_records, archive_summary, archived_records, next_offsets, starting_offsets

DAY_MS = 86_400_000


def _click(day):
    return json.dumps({"message": json.dumps({"channelID": 1, "userID": 2}), "timestamp": 1_704_067_200_000 + day * DAY_MS})


# Three partitions with repeating offsets; a record that doesn't decode and one sent twice are kept.
TOPIC = [(p, offset, _click(offset // 4)) for p in range(3) for offset in range(10)] + [(1, 10, "{"), (2, 10, _click(0)), (2, 11, None)]


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="archive-")


def _records(spark, rows):
    return spark.createDataFrame(rows, "topic_partition int, topic_offset long, value string")


def _archived(spark, root):
    return sorted(((r.topic_partition, r.topic_offset, r.value) for r in archived_records(spark, root).collect()), key=str)


def test_uneven_and_repeated_runs_archive_each_record_once(spark, root):
    # Partition 2 is silent at first, partition 0 far ahead of partition 1.
    for reach in [{0: 8, 1: 2, 2: 0}, {0: 9, 1: 2, 2: 5}, {0: 20, 1: 20, 2: 20}, {0: 20, 1: 20, 2: 20}]:
        archive_records(_records(spark, [row for row in TOPIC if row[1] < reach[row[0]]]), root)
    assert _archived(spark, root) == sorted(TOPIC, key=str)
    assert {r.topic_partition: r.next_offset for r in next_offsets(spark, root).collect()} == {0: 10, 1: 11, 2: 12}
    assert json.loads(starting_offsets(spark, root, "clicks")) == {"clicks": {"0": 10, "1": 11, "2": 12}}
    days = {(r.topic_partition, r.day): (r.records, r.first_offset, r.last_offset) for r in archive_summary(spark, root).collect()}
    assert days[0, "20240101"] == (4, 0, 3) and days[2, "20240101"] == (5, 0, 10)
    assert days[1, None] == (1, 10, 10) and days[2, None] == (1, 11, 11)


def test_a_run_that_died_before_its_offsets_is_done_again(spark, root):
    archive_records(_records(spark, TOPIC[:5]), root)
    before = _archived(spark, root)
    _records(spark, [(0, 5, "half"), (0, 99, "written")]).selectExpr("*", "'20240101' AS day").write.partitionBy("day").parquet(
        f"{root}/records/batch_id=1")
    assert _archived(spark, root) == before
    archive_records(_records(spark, TOPIC), root)
    assert _archived(spark, root) == sorted(TOPIC, key=str)


def test_empty_topic(spark, root):
    archive_records(_records(spark, []), root)
    assert archive_summary(spark, root).count() == 0 and starting_offsets(spark, root, "clicks") == "earliest"
