"""Tests for table sinks: atomic commits, idempotent batch writes and file retention."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from sealbook.model import ALL_SLOTS, LONG, TEXT, SlotRange, struct_of
from sealbook.sinks.batches import Batch, BatchedTables
from sealbook.sinks.folders import materialize, scratch, work_folder
from sealbook.sinks.merged_table import MergedTable, max_per_key
from sealbook.sinks.text import format_text_table

SLOT_SCHEMA = struct_of(slot=LONG)


@pytest.fixture
def tables(spark, tmp_path):
    batched_tables = BatchedTables(spark, str(tmp_path / "with space"))
    batched_tables.create({"a": SLOT_SCHEMA, "b": SLOT_SCHEMA})
    return batched_tables


def create_slots_df(spark, *bounds):
    return spark.range(*bounds, numPartitions=1).toDF("slot")


def read_stored_slots(tables, table_name, batches=None):
    return sorted(row.slot for row in tables.read(table_name, batches).collect())


@pytest.mark.parametrize("replaces", [None, ALL_SLOTS, SlotRange(0), SlotRange(-5, 0)])
def test_batch_name_round_trips(replaces):
    batch = Batch(12, "some_label-3", replaces)
    assert Batch.named(batch.name) == batch
    assert Batch.named("00000012.merge.fold_3") == Batch(
        12, "merge", None, folds_from=3
    )


def test_slot_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="lies after"):
        SlotRange(2, 1)


def test_failed_batch_leaves_all_tables_unchanged(spark, tables):
    tables.publish("first", {"a": create_slots_df(spark, 2)})
    failing_df = create_slots_df(spark, 2).selectExpr(
        "bigint(raise_error('made-up failure')) AS slot"
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        tables.publish("second", {"a": create_slots_df(spark, 2, 4)}, {"b": failing_df})
    assert (read_stored_slots(tables, "a"), read_stored_slots(tables, "b")) == (
        [0, 1],
        [],
    )
    assert not tables.has("second")


def test_commit_fails_on_concurrent_write(spark, tables):
    class ConcurrentWriteDict(dict):
        def items(self):
            BatchedTables(spark, tables.folder.path).publish(
                "faster", {"a": create_slots_df(spark, 1)}
            )
            return super().items()

    with pytest.raises(RuntimeError, match="another job"):
        tables.publish(
            "slower",
            ConcurrentWriteDict(a=create_slots_df(spark, 5, 6)),
            replaces=ALL_SLOTS,
        )
    assert read_stored_slots(tables, "a") == [0]


def test_replacement_hides_only_earlier_rows_in_its_slot_range(spark, tables):
    tables.publish(
        "first", {"a": create_slots_df(spark, 6), "b": create_slots_df(spark, 6)}
    )
    snapshot = tables.current()
    tables.publish(
        "second", {"a": create_slots_df(spark, 3, 4)}, replaces=SlotRange(2, 4)
    )
    tables.publish("third", {"a": create_slots_df(spark, 2, 3)})
    tables.publish("fourth", {}, replaces=SlotRange(5))
    assert (read_stored_slots(tables, "a"), read_stored_slots(tables, "b")) == (
        [0, 1, 2, 3],
        [0, 1],
    )
    assert read_stored_slots(tables, "a", snapshot) == list(range(6))


def test_extend_adds_table_alongside_existing_tables(spark, tables):
    tables.publish("first", {"a": create_slots_df(spark, 2)})
    BatchedTables(spark, tables.folder.path).extend(
        {"a": SLOT_SCHEMA, "c": SLOT_SCHEMA}
    )
    tables.publish("second", {"c": create_slots_df(spark, 1)})
    assert [read_stored_slots(tables, name) for name in "abc"] == [[0, 1], [], [0]]
    with pytest.raises(ValueError, match="holds other tables"):
        tables.extend({"unrelated": SLOT_SCHEMA})


def test_rejects_schema_mismatch_and_unsafe_batch_label(spark, tables):
    with pytest.raises(ValueError, match="holds other tables"):
        BatchedTables(spark, tables.folder.path).create(
            {"a": struct_of(slot=TEXT), "b": SLOT_SCHEMA}
        )
    with pytest.raises(ValueError, match="batch label"):
        tables.publish("../elsewhere", {})


@pytest.mark.parametrize(
    ("small_bytes", "sizes", "parts"),
    [
        (1 << 20, [50_000, 1, 2, 3], [1, 1, 1, 1]),
        (0, [50_000, 1, 2, 3, 4], [1, 2, 3, 2, 3]),
        (0, [1, 50_000, 2, 3], [1, 2, 1, 2]),
    ],
    ids=["small table", "too many pending", "pending outgrows the table"],
)
def test_merge_compacts_batches_at_thresholds(
    spark, tmp_path, small_bytes, sizes, parts
):
    def sum_by_slot(df):
        return df.groupBy("slot").sum("n").toDF("slot", "n")

    table = MergedTable(spark, str(tmp_path), sum_by_slot, small_bytes, max_pending=2)
    expected_counts = Counter()
    for size, expected_batch_count in zip(sizes, parts, strict=True):
        for _ in range(2):
            table.merge(
                create_slots_df(spark, size).selectExpr("slot", "1L AS n"),
                f"first-{size}",
            )
        expected_counts.update(range(size))
        assert dict(table.read().collect()) == expected_counts
        assert (
            len(BatchedTables(spark, str(tmp_path)).current()) == expected_batch_count
        )


def test_deleted_keys_stay_reset_after_compaction(spark, tmp_path):
    table = MergedTable(
        spark, str(tmp_path), max_per_key("slot"), 0, max_pending=2, key="slot"
    )
    table.merge(create_slots_df(spark, 50_000).selectExpr("slot", "9 AS n"))
    steps = [
        ((0, 2), {0: 1, 2: 9}),
        (None, {0: 2, 2: 9}),
        ((2, 3), {0: 3}),
        (None, {0: 4}),
    ]
    for n, (delete_range, expected) in enumerate(steps, start=1):
        updates_df = create_slots_df(spark, 1).selectExpr("slot", f"{n} AS n")
        for _ in range(2):
            table.merge(
                updates_df,
                f"step-{n}",
                voids=delete_range and create_slots_df(spark, *delete_range),
            )
        assert dict(table.read().filter("slot < 3").collect()) == expected
    assert BatchedTables(spark, str(tmp_path)).current()[0].number == 1


def test_scratch_cleans_up_only_its_own_files(spark):
    materialized_df = materialize(create_slots_df(spark, 3))
    with scratch(spark) as materialize_temp:
        (file,) = materialize_temp(create_slots_df(spark, 3)).inputFiles()
        assert Path(urlparse(file).path).exists()
    assert not Path(urlparse(file).path).exists()
    assert materialized_df.count() == 3


def test_work_folder_requires_shared_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf=conf)
    assert work_folder(cluster_session, "step").startswith(
        "hdfs:///shared/sealbook/app/step-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "step")


def test_text_table_does_not_truncate_values(spark):
    df = spark.sql(r"VALUES (1, 'two\nlines'), (200, NULL), (3, '') AS t(n, text)")
    assert list(format_text_table(df, 2)) == [
        "n    text",
        r"1    two\nlines",
        "200  NULL",
    ]
