"""Schema evolution: field-level changes between versions that affect consumers of claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_union,
    col,
    explode,
    expr,
    length,
    substring,
    when,
)

from sealbook.model import CHANGE_VERSION, has_type_column
from sealbook.operators.joins import salted_join
from sealbook.sinks.folders import materialize
from sealbook.sources.ledger import LedgerSource, open_ledger


def schema_field_changes(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Compare each schema version with its parent, returning one row per field.

    Fields are classified as added, removed, retyped, moved or kept. The comparison uses the first
    definition of each schema and the first position of a duplicate field name. Versions whose
    parent is not stored produce no rows.
    """
    columns = (
        "instruction_type",
        "layout_buffer",
        "field_names",
        "existing_schema_pda",
    )
    schemas = materialize(
        open_ledger(spark, source)
        .first_definitions(*columns)
        .filter("schema_pda != ''")
    )
    layout_sql = "struct(field_names AS names, layout_buffer AS types)"
    parents = schemas.selectExpr(
        "schema_pda AS parent_schema_pda", f"{layout_sql} AS old"
    )
    versions = schemas.filter(has_type_column(CHANGE_VERSION)).selectExpr(
        "schema_pda", "existing_schema_pda AS parent_schema_pda", f"{layout_sql} AS new"
    )
    fields = salted_join(
        versions, parents, "parent_schema_pda", "schema_pda"
    ).withColumn("field_name", explode(array_union("old.names", "new.names")))
    for side in ("old", "new"):
        index_sql = f"nullif(int(array_position({side}.names, field_name)), 0) - 1"
        type_code = substring(f"{side}.types", 2 * col(f"{side}_index") + 1, 2)
        fields = fields.withColumn(f"{side}_index", expr(index_sql))
        fields = fields.withColumn(
            f"{side}_type", when(length(type_code) == 2, type_code)
        )
    return fields.selectExpr(
        "schema_pda",
        "parent_schema_pda",
        "field_name",
        """CASE
            WHEN old_index IS NULL THEN 'added'
            WHEN new_index IS NULL THEN 'removed'
            WHEN old_type IS DISTINCT FROM new_type THEN 'retyped'
            WHEN old_index != new_index THEN 'moved'
            ELSE 'kept'
        END AS change""",
        "old_index",
        "new_index",
        "old_type",
        "new_type",
    )
