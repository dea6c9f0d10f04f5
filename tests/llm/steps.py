"""Helpers for inspecting the intermediate DataFrames that an operator materializes."""

from __future__ import annotations

from contextlib import contextmanager
from types import ModuleType

import pytest

from sealbook.llm.corpus import workspace


def capture_materialized_steps(
    monkeypatch: pytest.MonkeyPatch, operator: ModuleType
) -> list[tuple[int, str]]:
    """Return a list that collects the row count and physical plan of each materialized step."""
    steps = []

    @contextmanager
    def recording_workspace(spark):
        with workspace(spark) as materialize:

            def materialize_and_record(df):
                plan = df._jdf.queryExecution().executedPlan().toString()
                steps.append(((materialized_df := materialize(df)).count(), plan))
                return materialized_df

            yield materialize_and_record

    monkeypatch.setattr(operator, "workspace", recording_workspace)
    return steps
