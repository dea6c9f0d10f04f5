"""Snapshot tables that are published atomically and rewritten only when their inputs change."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame

from sealbook.operators.distinct import contents_of
from sealbook.session import run_concurrently
from sealbook.sinks.folders import Folder


def publish_snapshot(
    output_path: str,
    schema: str,
    inputs: Sequence[DataFrame],
    write_fn: Callable[[str], None],
    like: DataFrame,
) -> DataFrame:
    """Return the latest snapshot, first publishing a new one if it is missing or stale.

    Each snapshot is a directory ``<version>.<input digest>`` under ``output_path``; the highest
    version is current. ``write_fn`` is called with a staging path, and its output is committed only
    if the row count matches that of ``like``.
    """
    spark = like.sparkSession
    folder = Folder(spark, output_path)
    digest = sha256(
        str(run_concurrently(spark, contents_of, inputs)).encode()
    ).hexdigest()[:16]

    def read_snapshot(snapshot_dir: str) -> DataFrame:
        columns = (column.split()[0] for column in schema.split(", "))
        return spark.read.schema(schema).parquet(folder / snapshot_dir).select(*columns)

    snapshots = [name for name in folder.names() if name[0].isdigit()]
    if not snapshots or not snapshots[-1].endswith(digest):
        write_fn(folder / (staging_dir := f"staging/{uuid4().hex}"))
        if (actual := read_snapshot(staging_dir).count()) != (expected := like.count()):
            raise RuntimeError(
                f"{folder / staging_dir} has {actual} rows instead of {expected}"
            )
        snapshots.append(f"{len(snapshots) + 1:08}.{digest}")
        folder.rename(staging_dir, snapshots[-1])
    return read_snapshot(snapshots[-1])
