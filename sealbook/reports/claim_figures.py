"""Additive claim metrics shared by the content reports.

Claim data is by far the widest column, and five reports read it. A standalone report aggregates
per-issuance metrics, and Spark prunes the unused ones. A report bundle pre-aggregates the metrics
instead and each report rolls up that result, so claims are scanned once rather than five times.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealbook.functions import claims
from sealbook.sinks.folders import materialize
from sealbook.sources.ledger import Ledger

# Keys to search for in JSON claims.
COMMON_KEYS = ("address", "name", "date", "id", "company", "verification")

# Claim size classes as (inclusive lower bound in bytes, label).
SIZE_CLASSES = (
    (0, "Small (< 100 chars)"),
    (100, "Medium (100-500 chars)"),
    (500, "Large (500-1000 chars)"),
    (1000, "Very Large (1000+ chars)"),
)

JSON_SAMPLE_LENGTH = 300

_GRAIN = ("schema_pda", "size_class", "instruction_type", "token_name", "token_symbol")

# Metric name -> (aggregate function, per-issuance SQL expression). Truncation preserves byte
# order, so the max of the truncated samples equals the truncated max claim.
_METRICS = {
    "issues": ("sum", "1"),
    "tokenized": ("sum", "int(is_tokenized = 1)"),
    "first": ("min", "timestamp"),
    "last": ("max", "timestamp"),
    "bytes": ("sum", "size"),
    "min_size": ("min", "size"),
    "max_size": ("max", "size"),
    "json_claims": ("sum", "int(is_json)"),
    "hex_claims": ("sum", "int(is_hex)"),
    "token_sample": (
        "max",
        f"if(token_name = '', NULL, left(claim_data, {claims.SAMPLE_LENGTH}))",
    ),
    "json_sample": (
        "max",
        f"if(is_json, left(claim_data, {JSON_SAMPLE_LENGTH}), NULL)",
    ),
    **{
        f"with_{key}": ("sum", f"""int(is_json AND contains(claim_data, '"{key}"'))""")
        for key in COMMON_KEYS
    },
}


class SummedClaims(Ledger):
    """A ledger with claim metrics pre-aggregated and materialized for reuse across reports."""

    def __init__(self, ledger: Ledger) -> None:
        super().__init__(ledger.__getitem__)
        self.sums = materialize(aggregate_claim_metrics(ledger, _GRAIN, _METRICS))


def aggregate_claim_metrics(
    ledger: Ledger,
    group_cols: Sequence[str],
    metrics: Iterable[str],
    where: Column | str = "true",
) -> DataFrame:
    """Aggregate issuance ``metrics`` by ``group_cols`` (schema, size class, type or token).

    ``where`` may filter on those dimensions, or drop rows that do not contribute to the metrics.
    """
    df = (
        ledger.sums
        if isinstance(ledger, SummedClaims)
        else _per_issue_metrics(ledger.issues)
    )
    agg_exprs = (F.expr(f"{_METRICS[name][0]}({name}) AS {name}") for name in metrics)
    return df.filter(where).groupBy(*group_cols).agg(*agg_exprs)


def _per_issue_metrics(issues_df: DataFrame) -> DataFrame:
    cases = (
        f"WHEN size >= {min_size} THEN '{label}'"
        for min_size, label in reversed(SIZE_CLASSES)
    )
    derived_cols = {
        "size": claims.claim_size(),
        "is_json": claims.looks_like_json(),
        "is_hex": claims.is_hex("claim_data"),
    }
    return (
        issues_df.withColumns(derived_cols)
        .withColumn("size_class", F.expr(f"CASE {' '.join(cases)} END"))
        .selectExpr(
            *_GRAIN, *(f"{expr} AS {name}" for name, (_, expr) in _METRICS.items())
        )
    )
