"""Helpers for building a follower's change batches and recomputing its expected results."""

from __future__ import annotations

from sealbook.catalog import JOBS, defining_sql
from sealbook.model import TABLES
from sealbook.session import local_frame
from sealbook.sources.ledger import Ledger, change_schema
from tests.support.compare import run_sql


def make_change_batch(spark, added=(), removed=()):
    changes = [(row, 1) for row in added] + [(row, -1) for row in removed]

    def make_changes_df(table):
        rows = [
            (*row.values(), weight)
            for row, weight in changes
            if set(row) == set(table.columns)
        ]
        return local_frame(spark, rows, change_schema(table))

    return Ledger.of({table: make_changes_df(table) for table in TABLES})


def compute_expected_rows(job_name, data_dir):
    return run_sql(data_dir, defining_sql(JOBS[job_name])).to_pylist()
