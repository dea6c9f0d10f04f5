"""Format a DataFrame as a human-readable text table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def format_text_table(df: DataFrame, limit: int) -> list[str]:
    """Return the header and first ``limit`` rows as aligned lines, without truncating values."""
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    text_df = renamed_df.selectExpr(
        *(f"coalesce(string({c}), 'NULL')" for c in renamed_df.columns)
    )
    body = ([cell.replace("\n", "\\n") for cell in row] for row in text_df.take(limit))
    table = [df.columns, *body]
    widths = [max(map(len, column)) for column in zip(*table, strict=True)]
    return ["  ".join(map(str.ljust, line, widths)).rstrip() for line in table]
