"""Tests that masking issues preserves their structure and removes PII. Secrets are dummy values."""

from __future__ import annotations

from hashlib import sha256

from sealbook.history.masking import TRIAL_SECRET, publish_masked_issues
from sealbook.model import ISSUE_TYPES
from tests.support import made_up
from tests.support.compare import assert_same_rows, read_table
from tests.support.plain_chain import parse_strict_json

JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
JSON_TYPE_NAMES |= {list: "array", dict: "object"}


def masked(row):
    def pseudonymize(address):
        return (
            sha256((TRIAL_SECRET + address).encode()).hexdigest() if address else None
        )

    claim, fields = row["claim_data"], None
    try:
        if claim.startswith("{"):
            fields = sorted(
                f"{key}:{JSON_TYPE_NAMES[type(v)]}"
                for key, v in parse_strict_json(claim).items()
            )
    except ValueError:
        pass
    return {
        "issue_date": row["timestamp"].date(),
        "schema_pda": row["schema_pda"],
        "is_tokenized": row["is_tokenized"],
        "attestation_alias": pseudonymize(row["attestation_pda"]),
        "issuer_alias": pseudonymize(row["authority"]),
        "recipient_alias": pseudonymize(row["recipient"]),
        "claim_bytes": len(claim.encode()),
        "claim_fields": fields,
    }


def test_every_distinct_issue_is_masked(spark, source):
    rows = read_table(source, "attestations_raw")
    issues = {str(row): row for row in rows if row["instruction_type"] in ISSUE_TYPES}
    assert_same_rows(publish_masked_issues(spark, source), map(masked, issues.values()))


def test_republishes_only_on_secret_rotation_and_never_stores_secrets(spark, tmp_path):
    # Synthetic edge case that exceeds the nesting limit of Python's JSON parser.
    claim = (
        '{"deep":'
        + "[" * 20_000
        + "]" * 20_000
        + r',"\ud800":"1","n":'
        + "9" * 5_000
        + "}"
    )
    issues = [made_up.issue(0, "A", claim_data=claim)]
    source = made_up.write_tables(tmp_path, attestations_raw=issues)
    output = tmp_path / "output"
    secrets = ("first-secret", "first-secret", "second-secret")
    first, rerun, rotated = (
        publish_masked_issues(spark, source, output, s).first() for s in secrets
    )
    assert first == rerun and first.attestation_alias != rotated.attestation_alias
    assert first.claim_fields == [r"\ud800:string", "deep:array", "n:number"]
    assert len(list(output.glob("0*"))) == 2
    assert not any(
        b"-secret" in file.read_bytes() for file in output.glob("*/*.parquet")
    )
