"""History of authorized signers for each credential."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col

from sealbook.model import CREDENTIALS
from sealbook.operators.sequences import add_previous_values, to_intervals
from sealbook.sinks.folders import materialize
from sealbook.sources.ledger import Ledger, LedgerSource, open_ledger


def get_signer_history(ledger: Ledger) -> DataFrame:
    """Return the ``signers`` of each ``credential_pda``, effective from each ``slot``."""
    return (
        ledger.credentials.filter("credential_pda != ''")
        .groupBy("credential_pda", "slot")
        .agg(
            array_distinct(F.max(CREDENTIALS.order("signers"))["signers"]).alias(
                "signers"
            )
        )
    )


def signer_intervals(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return each contiguous slot interval in which a signer was authorized for a credential.

    ``to_slot`` is exclusive, and is null if the signer is still authorized.
    """
    history = get_signer_history(open_ledger(spark, source))
    with_previous = add_previous_values(
        history, ["credential_pda"], col("slot"), {"before": col("signers")}
    )
    signer_changes = with_previous.selectExpr(
        "credential_pda",
        "slot",
        """stack(2,
            true, array_except(signers, coalesce(before, array())),
            false, array_except(before, signers)) AS (joins, movers)""",
    ).selectExpr("credential_pda", "slot", "joins", "explode(movers) AS signer")
    return to_intervals(
        materialize(signer_changes), ["credential_pda", "signer"], is_on="joins"
    )
