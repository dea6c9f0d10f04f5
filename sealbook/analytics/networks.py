"""Graph analytics: schema version lineage, shared-key networks and issuer-recipient PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    coalesce,
    col,
    count,
    explode_outer,
    when,
)

from sealbook.functions.measures import null_if_empty
from sealbook.model import CHANGE_VERSION, has_type_column
from sealbook.operators.graphs import connected_components, find_roots, page_rank
from sealbook.operators.joins import salted_join
from sealbook.sinks.folders import materialize
from sealbook.sources.ledger import LedgerSource, open_ledger


def schema_version_lineage(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return the root schema and lineage depth of every schema and schema version.

    Root, depth and name are null where versions form a cycle. ``is_latest`` is true for schemas
    with no successor version.
    """
    definitions = open_ledger(spark, source).first_definitions(
        "instruction_type", "name", "existing_schema_pda"
    )
    parent = when(has_type_column(CHANGE_VERSION), null_if_empty("existing_schema_pda"))
    nodes = definitions.select(
        col("schema_pda").alias("node"), parent.alias("parent"), "name"
    )
    schemas = materialize(nodes.filter("node != ''"))
    root_names = schemas.selectExpr("node AS root", "name AS root_name")
    superseded = schemas.selectExpr(
        "parent AS node", "true AS has_successor"
    ).distinct()
    # Nodes in a cycle use their own address as the join key to avoid skew on null keys.
    with_roots = find_roots(schemas).withColumn("root", coalesce("root", "node"))
    return (
        salted_join(with_roots, root_names, "root", spread_by="node", how="left")
        .join(superseded, "node", "left")
        .selectExpr(
            "node AS schema_pda",
            "if(depth IS NULL, NULL, root) AS root_schema_pda",
            "int(depth) AS depth",
            "if(depth IS NULL, NULL, root_name) AS root_name",
            "has_successor IS NULL AS is_latest",
        )
    )


def credential_networks(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Find connected components of credentials linked by a shared owner or signer.

    A network's ID is its minimum credential address. Credentials that share a key are linked to
    the minimum among them instead of pairwise, so a key shared by n credentials produces n edges.
    """
    credentials = open_ledger(spark, source).credentials.filter("credential_pda != ''")
    keys = explode_outer(array_remove(array_append("signers", col("authority")), ""))
    credential_keys = materialize(
        credentials.select("credential_pda", keys.alias("key")).distinct()
    )
    with_key = credential_keys.filter("key IS NOT NULL")
    min_per_key = materialize(
        with_key.groupBy("key").agg(F.min("credential_pda").alias("least"))
    )
    edges = salted_join(with_key, min_per_key, "key", spread_by="credential_pda")
    components = connected_components(
        edges.selectExpr("credential_pda AS src", "least AS dst")
    )

    # Attribute each key to its minimum credential so it is counted only once per network.
    key_counts = (
        credential_keys.selectExpr("credential_pda AS node", "0 AS keys")
        .unionByName(min_per_key.selectExpr("least AS node", "1 AS keys"))
        .groupBy("node")
        .agg(F.sum("keys").alias("keys"))
    )
    members = materialize(
        key_counts.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    networks = members.groupBy("component").agg(
        F.min("node").alias("network_id"),
        count("*").alias("network_credentials"),
        F.sum("keys").alias("network_keys"),
    )
    return salted_join(members, networks, "component", spread_by="node").selectExpr(
        "node AS credential_pda", "network_id", "network_credentials", "network_keys"
    )


def authority_trust_rank(
    spark: SparkSession,
    source: LedgerSource,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the PageRank of every address in the issuer-to-recipient token graph."""
    tokens = open_ledger(spark, source).token_issues
    edges = tokens.filter(
        "authority != recipient AND authority != '' AND recipient != ''"
    )
    ranks = page_rank(
        edges.selectExpr("authority AS src", "recipient AS dst"), iterations, damping
    )
    return ranks.toDF("address", "trust_score", "in_degree", "out_degree")
