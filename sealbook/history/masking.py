"""Mask issue events for sharing: pseudonymize addresses and keep only the structure of claims."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, octet_length, sha2

from sealbook.functions.measures import null_if_empty
from sealbook.functions.strict_json import typed_keys
from sealbook.functions.times import utc_date
from sealbook.operators.distinct import FINGERPRINT, distinct_rows
from sealbook.sinks.editions import publish_snapshot
from sealbook.sinks.folders import work_folder
from sealbook.sources.ledger import LedgerSource, open_ledger

log = logging.getLogger(__name__)

TRIAL_SECRET = "trial-secret"

_ALIASES = {
    "attestation_alias": "attestation_pda",
    "issuer_alias": "authority",
    "recipient_alias": "recipient",
}
_MASKED_SCHEMA = (
    "issue_date date, schema_pda string, is_tokenized int, attestation_alias string, "
    "issuer_alias string, recipient_alias string, claim_bytes int, claim_fields array<string>"
)


def publish_masked_issues(
    spark: SparkSession,
    source: LedgerSource,
    output: str | None = None,
    secret: str = TRIAL_SECRET,
) -> DataFrame:
    """Publish each distinct issue event with pseudonymized addresses and only its claim's structure.

    Each pseudonym is the SHA-256 of ``secret`` followed by the address, so an address has the same
    pseudonym in every column. Anyone with the secret can reverse the mapping by hashing on-chain
    addresses. The secret is not stored with the table, but it appears in Spark's query plans and
    therefore in the event log.

    Reruns write nothing if the issue events and the secret are unchanged.
    """
    if secret == TRIAL_SECRET:
        log.warning(
            "the trial secret is public; give your own before you share the table"
        )

    def pseudonymize(address: Column) -> Column:
        return sha2(concat(lit(secret), address), 256)

    issues = open_ledger(spark, source).issues
    masked_issues = distinct_rows(
        issues,
        utc_date().alias("issue_date"),
        "schema_pda",
        "is_tokenized",
        *(
            pseudonymize(null_if_empty(address)).alias(name)
            for name, address in _ALIASES.items()
        ),
        octet_length("claim_data").alias("claim_bytes"),
        typed_keys(col("claim_data")).alias("claim_fields"),
    )
    # Re-sort so that row order cannot be used to match rows to on-chain records.
    sorted_issues = masked_issues.drop(FINGERPRINT).sortWithinPartitions(
        "issue_date", *_ALIASES
    )
    inputs = [issues.withColumn("key", pseudonymize(lit("edition")))]
    output_dir = output or work_folder(spark, "masked-issues")
    return publish_snapshot(
        output_dir,
        _MASKED_SCHEMA,
        inputs,
        sorted_issues.write.parquet,
        distinct_rows(issues),
    )
