"""Tests for directory layouts, topics and keyed tables."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reeltally import scratch
from reeltally.jobs.topic import (
    archive_messages,
    archive_snapshots,
    read_archive,
    replay_topic,
    republish_snapshots,
    route_messages,
)
from reeltally.schemas import STORED_VIDEO
from reeltally.sources.folders import exists, list_folder
from reeltally.sources.stores import BatchTable, VersionedTable
from reeltally.sources.topics import FolderTopic, KafkaTopic
from tests.builders import (
    at,
    day,
    frame,
    make_message,
    make_messages_df,
    make_snapshot,
    make_snapshots_df,
)
from tests.comparing import assert_rows_equal

KEY_VALUE_SCHEMA = "key string, value bigint"


def inject_write_failure(df):
    return df.filter(F.raise_error("disk full").isNull())


def test_folder_topic_assigns_ordered_offsets_and_deduplicates_deliveries(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for delivery_id, count in [("z", 20), ("empty", 0), ("a", 20), ("z", 20)]:
        snapshots_df = make_snapshots_df(
            spark, [make_snapshot(offset, delivery_id) for offset in range(count)]
        )
        republish_snapshots(snapshots_df, topic, delivery_id)
    replayed_rows = replay_topic(topic).orderBy("msg_offset").collect()
    assert [row.video_id for row in replayed_rows] == ["z"] * 20 + ["a"] * 20
    assert len({row.msg_offset for row in replayed_rows}) == 40


def test_kafka_options_and_offsets(spark):
    # The broker address and password are dummy values.
    topic = KafkaTopic(
        spark, "broker.invalid:9092", "counters", 2, {"kafka.password": "made-up"}
    )
    assert topic.reader_options()["startingOffsets"] == "earliest"
    assert int(topic.reader_options()["maxOffsetsPerTrigger"]) > 0
    assert topic.reader_options(from_latest=True)["startingOffsets"] == "latest"
    assert topic.writer_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "topic": "counters",
        "kafka.password": "made-up",
    }
    assert "made-up" not in repr(topic)

    def make_kafka_df(*partition_offsets):
        schema = (
            "partition int, offset bigint, key binary, value binary, topic string, "
            "timestamp timestamp, timestampType int"
        )
        rows = [
            (*partition_offset, None, b"{}", "counters", at(), 0)
            for partition_offset in partition_offsets
        ]
        return frame(spark, rows, schema)

    messages_df = topic.as_messages(make_kafka_df((0, 5), (1, 5), (0, 6)))
    assert messages_df.dtypes == make_messages_df(spark).dtypes
    assert_rows_equal(messages_df.select("msg_offset"), [(10,), (11,), (12,)])
    with pytest.raises(PySparkException, match="more than 2 partition"):
        topic.as_messages(make_kafka_df((2, 0))).collect()


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    batch_df = frame(spark, [("a", 1)], KEY_VALUE_SCHEMA).repartition(2)
    with pytest.raises(Exception, match="disk full"):
        table.append(inject_write_failure(batch_df), 0)
    assert_rows_equal(table.read(), [])
    assert not list(tmp_path.rglob("_pending-*"))
    for batch_id in (0, 0, 1):
        table.append(batch_df, batch_id)
    assert_rows_equal(table.read(), [("a", 1, 0), ("a", 1, 1)])


def test_upserts_are_compacted_and_earlier_versions_stay_readable(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, keys=["key"], max_changes=2
    )
    for version, key in enumerate("abaca"):
        table.upsert(frame(spark, [(key, -version)], KEY_VALUE_SCHEMA), version)
    table.upsert(frame(spark, [("repeated", 0)], KEY_VALUE_SCHEMA), 4)

    version_types = [name.partition("-")[2] for name in list_folder(spark, table.path)]
    assert version_types == ["full", "changes", "changes", "full", "changes"]
    assert_rows_equal(table.read(), [("a", -4), ("b", -1), ("c", -3)])
    assert_rows_equal(table.read(before=3), [("a", -2), ("b", -1)])
    assert_rows_equal(table.read(before=0), [])


def test_archive_merge_is_idempotent(spark, tmp_path):
    archive_path = str(tmp_path / "archive")
    retained_df = make_messages_df(
        spark, make_message("changed"), make_message("late", time=at(days=-3)), b"oops"
    )
    for _ in range(2):
        archive_snapshots(
            make_snapshots_df(spark, [make_snapshot(0, "archived")] * 2), archive_path
        )
        archive_messages(retained_df, archive_path)
    assert_rows_equal(
        read_archive(spark, archive_path).select("msg_offset", "video_id", "poll_date"),
        [(0, "archived", day(0)), (1, "late", day(-3)), (2, None, None)],
    )


def test_each_message_is_either_accepted_or_quarantined(spark, tmp_path):
    accepted_path = str(tmp_path / "accepted")
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        route_messages(
            make_messages_df(spark, make_message(), None, make_message()),
            accepted_path,
            quarantine_path,
        )
    assert_rows_equal(
        spark.read.parquet(accepted_path).select("msg_offset"), [(0,), (2,)]
    )
    assert_rows_equal(spark.read.parquet(quarantine_path).select("msg_offset"), [(1,)])


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    first_path, second_path = (scratch.new_scratch_path(spark, "job") for _ in range(2))
    assert first_path.startswith(checkpoint_dir) and first_path != second_path


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(3))
    first_files = first_df.inputFiles()
    assert_rows_equal(checkpointer.advance(first_df.filter("id > 1")), [(2,)])
    assert not any(exists(spark, file) for file in first_files)


def test_shared_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda _conf, _name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(spark)
