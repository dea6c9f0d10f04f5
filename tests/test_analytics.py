"""Test analytics jobs with no SQL equivalent against brute-force results or accuracy bounds."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import timedelta
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest

from sealbook.analytics import claims, networks
from sealbook.analytics.closure_risk import closure_risk_model
from sealbook.analytics.estimates import (
    approx_claim_size_quantiles,
    frequent_recipients,
)
from sealbook.analytics.segments import (
    authority_segments,
    cluster_schemas_by_text,
    schema_use_cases,
)
from sealbook.model import (
    ATTESTATIONS,
    CLOSE_TYPES,
    SCHEMA_DEFINITION_TYPES,
    ISSUE_TOKEN,
    ISSUE_TYPES,
    SCHEMAS,
    TEXT,
    TEXT_ARRAY,
    struct_of,
)
from sealbook.session import local_frame
from sealbook.sources.ledger import Ledger, open_ledger
from sealbook.summaries.reach import DailyReach, approx_monthly_reach
from tests.support import made_up, plain_chain
from tests.support.compare import (
    assert_same_rows,
    group_rows,
    select_columns,
    read_table,
    collect_rows,
)


def read_issuances(source_dir):
    return [
        r
        for r in read_table(source_dir, ATTESTATIONS.name)
        if r["instruction_type"] in ISSUE_TYPES
    ]


def read_distinct_issuances(source_dir):
    return list(
        {tuple(row.values()): row for row in read_issuances(source_dir)}.values()
    )


def first_definitions(source_dir):
    rows = (
        r
        for r in read_table(source_dir, SCHEMAS.name)
        if r["instruction_type"] in SCHEMA_DEFINITION_TYPES
    )
    rows_desc = sorted(rows, key=lambda row: list(row.values()), reverse=True)
    return {row["schema_pda"]: row for row in rows_desc}


def test_claim_json_fields(spark, source):
    def parse_claim(issuance):
        try:
            return [
                issuance
                | {"members": plain_chain.parse_strict_json(issuance["claim_data"])}
            ]
        except ValueError:
            return []

    json_claims = [
        c
        for i in read_distinct_issuances(source)
        if i["claim_data"][:1] == "{"
        for c in parse_claim(i)
    ]
    definitions = first_definitions(source)
    expected = []
    for key, rows in group_rows(json_claims, "schema_pda"):
        declared = set(definitions.get(key["schema_pda"], {}).get("field_names", []))
        for name in declared.union(*(row["members"] for row in rows)):
            values = [row["members"][name] for row in rows if name in row["members"]]
            counts = {"present_claims": len(values), "null_claims": values.count(None)}
            field = {
                "field_name": name,
                "declared": name in declared,
                "json_claims": len(rows),
            }
            expected.append(key | field | counts)
    assert_same_rows(claims.claim_json_fields(spark, source), expected)


def test_claim_binary_fields(spark, source):
    decoders = {
        0x00: lambda reader: reader.number(1),
        0x01: lambda reader: reader.number(2),
        0x02: lambda reader: reader.number(4),
        0x08: lambda reader: reader.i64(),
        0x0A: lambda reader: "true" if reader.flag() else "false",
        0x0C: lambda reader: reader.octets().decode(),
    }
    definitions = first_definitions(source)

    def parse_lowercase_hex(text):
        return bytes.fromhex(text if re.fullmatch("[0-9a-f]+", text) else "not hex")

    def decode_fields(issuance):
        try:
            schema = definitions[issuance["schema_pda"]]
            reader = plain_chain.ByteReader(parse_lowercase_hex(issuance["claim_data"]))
            layout = zip(
                schema["field_names"],
                parse_lowercase_hex(schema["layout_buffer"]),
                strict=True,
            )
            values = [
                (name, str(decoders[type_code](reader))) for name, type_code in layout
            ]
        except (KeyError, ValueError, EOFError):
            return []
        return [] if reader.read() else values

    expected = [
        {
            column: issuance[column]
            for column in ("attestation_pda", "slot", "schema_pda")
        }
        | {"field_index": index, "field_name": name, "field_value": value}
        for issuance in read_distinct_issuances(source)
        for index, (name, value) in enumerate(decode_fields(issuance))
    ]
    assert_same_rows(claims.claim_binary_fields(spark, source), expected)


def test_samples_are_drawn_without_replacement(spark, source):
    issuances = [
        i | {"claim_sample": i["claim_data"][:200]}
        for i in read_distinct_issuances(source)
    ]
    sampled_rows = collect_rows(claims.sample_claims_by_schema(spark, source))
    expected_numbering = [
        key | {"sample_number": index + 1, "population": len(rows)}
        for key, rows in group_rows(issuances, "schema_pda")
        for index in range(min(5, len(rows)))
    ]
    assert_same_rows(
        select_columns(sampled_rows, ["schema_pda", "sample_number", "population"]),
        expected_numbering,
    )

    def to_multiset(rows):
        projected = select_columns(
            rows, ["schema_pda", "attestation_pda", "slot", "claim_sample"]
        )
        return Counter(map(str, projected))

    assert to_multiset(sampled_rows) <= to_multiset(issuances)


def test_samples_depend_on_seed_but_not_row_order(spark, sample):
    attestations_df = open_ledger(spark, sample).attestations
    shuffled_ledger = Ledger.of(
        {ATTESTATIONS: attestations_df.union(attestations_df).repartition(3)}
    )
    baseline_df = claims.sample_claims_by_schema(spark, sample, seed=1)
    assert_same_rows(
        claims.sample_claims_by_schema(spark, shuffled_ledger, seed=1), baseline_df
    )
    assert (
        not claims.sample_claims_by_schema(spark, sample, seed=2)
        .exceptAll(baseline_df)
        .isEmpty()
    )


def test_credential_networks(spark, source):
    components = []
    for row in read_table(source, "credentials_raw"):
        if row["credential_pda"]:
            members, keys = {row["credential_pda"]}, {
                row["authority"],
                *row["signers"],
            } - {""}
            connected = [
                other for other in components if other[0] & members or other[1] & keys
            ]
            components = [other for other in components if other not in connected]
            for other_members, other_keys in connected:
                members, keys = members | other_members, keys | other_keys
            components.append((members, keys))
    expected = [
        {
            "credential_pda": member,
            "network_id": min(members),
            "network_credentials": len(members),
            "network_keys": len(keys),
        }
        for members, keys in components
        for member in members
    ]
    assert_same_rows(networks.credential_networks(spark, source), expected)


def test_authority_trust_rank(spark, source):
    tokens = (
        row for row in read_issuances(source) if row["instruction_type"] == ISSUE_TOKEN
    )
    pairs = {(row["authority"], row["recipient"]) for row in tokens}
    edges = [pair for pair in pairs if len(set(pair) - {""}) == 2]
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    nodes = out_degree.keys() | in_degree.keys()
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        next_scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(nodes) for node in nodes
        }
        for src, dst in edges:
            next_scores[dst] += 0.85 * scores[src] / out_degree[src]
        scores = next_scores
    expected = [
        {
            "address": n,
            "trust_score": score,
            "in_degree": in_degree[n],
            "out_degree": out_degree[n],
        }
        for n, score in scores.items()
    ]
    assert_same_rows(networks.authority_trust_rank(spark, source), expected)


def test_claim_size_quantile_rank_error_is_within_half_a_percent(spark, source):
    estimates = {
        r["schema_pda"]: r
        for r in collect_rows(approx_claim_size_quantiles(spark, source))
    }
    schema_groups = group_rows(read_issuances(source), "schema_pda")
    assert len(estimates) == len(schema_groups)
    for key, rows in schema_groups:
        sizes = np.array([len(issuance["claim_data"].encode()) for issuance in rows])
        row = estimates[key["schema_pda"]]
        assert (row["issues"], row["max_claim_size"]) == (len(sizes), sizes.max())
        for percentile in (50, 90, 99):
            size = row[f"p{percentile}"]
            assert size in sizes
            assert (
                np.mean(sizes < size) - 0.005
                <= percentile / 100
                <= np.mean(sizes <= size) + 0.005
            )


def assert_reach_estimates(estimates_df, issuances):
    period_rows = [
        i | {"period": p} for i in issuances for p in (f"{i['timestamp']:%Y-%m}", "all")
    ]
    by_period = {row["period"]: row for row in collect_rows(estimates_df)}
    assert by_period.keys() == {"all", *(row["period"] for row in period_rows)}
    metric_columns = {
        "addresses": "attestation_pda",
        "issuers": "authority",
        "recipients": "recipient",
    }
    for key, rows in group_rows(period_rows, "period"):
        assert by_period[key["period"]]["issues"] == len(rows)
        for metric, column in metric_columns.items():
            exact_count = len({row[column] for row in rows} - {""})
            assert by_period[key["period"]][f"approx_{metric}"] == pytest.approx(
                exact_count, rel=0.05
            )


def test_monthly_reach_is_within_five_percent(spark, source):
    assert_reach_estimates(approx_monthly_reach(spark, source), read_issuances(source))


def test_reach_counts_distinct_values_across_batches(spark, sample, tmp_path):
    reach = DailyReach(spark, str(tmp_path))
    for batch_label in ("first", "second", "second"):
        reach.add(open_ledger(spark, sample).issues, batch_label)
    assert_reach_estimates(reach.by_month(), read_issuances(sample) * 2)


def test_frequent_recipients_finds_heavy_hitter_in_high_cardinality_data(spark):
    tokens_df = spark.range(100_000, numPartitions=7).selectExpr(
        f"'{ISSUE_TOKEN}' AS instruction_type",
        "if(id < 500, 'enough', if(id < 999, 'one short', string(id))) AS recipient",
    )
    recipients_df = frequent_recipients(spark, Ledger.of({ATTESTATIONS: tokens_df}))
    assert [tuple(row) for row in recipients_df.collect()] == [("enough", 500, 100_000)]


def test_closure_risk_scores_every_recent_attestation(spark, source):
    rows = read_table(source, ATTESTATIONS.name)
    as_of = max((r["timestamp"] for r in rows), default=None)
    horizon = timedelta(30)
    expected = []
    for key, history in group_rows(rows, "attestation_pda"):
        issue_times = [
            row["timestamp"]
            for row in history
            if row["instruction_type"] in ISSUE_TYPES
        ]
        if (
            key["attestation_pda"]
            and issue_times
            and as_of - (issued_at := min(issue_times)) < 2 * horizon
        ):
            close_times = (
                row["timestamp"]
                for row in history
                if row["instruction_type"] in CLOSE_TYPES
            )
            closed = any(
                issued_at <= closed_at <= issued_at + horizon
                for closed_at in close_times
            )
            label = closed if as_of - issued_at >= horizon else None
            expected.append(key | {"issued_at": issued_at, "closed_within_30d": label})
    scored_df = closure_risk_model(spark, source)
    assert_same_rows(scored_df.drop("risk"), expected)
    assert all(0 <= row["risk"] <= 1 for row in collect_rows(scored_df))


def test_closure_risk_predicts_holdout_without_label_leakage(spark, sample, tmp_path):
    scored_rows = collect_rows(
        closure_risk_model(spark, sample, str(tmp_path / "quality"))
    )
    positive_scores, negative_scores = (
        np.array(
            [row["risk"] for row in scored_rows if row["closed_within_30d"] is label]
        )
        for label in (True, False)
    )
    roc_auc = np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
    assert roc_auc >= 0.65
    (metrics,) = (
        json.loads(part.read_text()) for part in (tmp_path / "quality").glob("*.json")
    )
    assert metrics["roc_area"] == pytest.approx(roc_auc, abs=0.01)

    # Check for label leakage: unlinking close events from scored attestations must not change scores.
    scored_addresses = {row["attestation_pda"] for row in scored_rows}
    masked_rows = [
        (
            row | {"attestation_pda": ""}
            if row["instruction_type"] in CLOSE_TYPES
            and row["attestation_pda"] in scored_addresses
            else row
        )
        for row in read_table(sample, ATTESTATIONS.name)
    ]
    schemas = read_table(sample, SCHEMAS.name)
    masked_source = made_up.write_tables(
        tmp_path / "blind", attestations_raw=masked_rows, schemas_raw=schemas
    )
    masked_scores = dict(
        closure_risk_model(spark, masked_source)
        .select("attestation_pda", "risk")
        .collect()
    )
    assert masked_scores == pytest.approx(
        {row["attestation_pda"]: row["risk"] for row in scored_rows}
    )


def test_authority_segments(spark, source):
    expected = [
        key
        | {
            "issues": len(rows),
            "schemas": len({row["schema_pda"] for row in rows}),
            "tokenized_share": float(
                np.mean([row["is_tokenized"] == 1 for row in rows])
            ),
            "permanent_share": float(np.mean([row["expiry"] == 0 for row in rows])),
        }
        for key, rows in group_rows(read_distinct_issuances(source), "authority")
        if key["authority"]
    ]
    segments_df = authority_segments(spark, source)
    assert_same_rows(segments_df.drop("segment"), expected)
    if not expected:
        return

    segments_pdf = segments_df.toPandas()
    features = np.log1p(segments_pdf[["issues", "schemas"]]).join(
        segments_pdf.filter(like="_share")
    )
    features = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    residuals = features - features.groupby(segments_pdf["segment"]).transform("mean")
    assert set(segments_pdf["segment"]) <= set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.55 * (features**2).to_numpy().sum()


def test_authorities_with_identical_features_share_a_segment(spark, tmp_path):
    issuances = [made_up.issue(n, f"A{n}", authority=f"K{n}") for n in range(3)]
    segments_df = authority_segments(
        spark, made_up.write_tables(tmp_path, attestations_raw=issuances)
    )
    assert [row["segment"] for row in collect_rows(segments_df)] == [0, 0, 0]


def test_use_cases_cover_every_defined_schema_and_its_issuances(spark, source):
    defined_schemas = first_definitions(source).keys() - {""}
    clusters = collect_rows(schema_use_cases(spark, source))
    assert sum(cluster["schemas"] for cluster in clusters) == len(defined_schemas)
    issuance_count = sum(
        row["schema_pda"] in defined_schemas for row in read_distinct_issuances(source)
    )
    assert sum(cluster["issues"] for cluster in clusters) == issuance_count


def test_use_cases_recover_held_out_topics(spark, sample):
    """Sample schemas are named after their topic, so names are held out as ground truth."""
    schemas_df = open_ledger(spark, sample).first_definitions(
        "description", "field_names"
    )
    assignments = collect_rows(
        cluster_schemas_by_text(schemas_df.selectExpr("*", "'' AS name"), groups=8)
    )
    topics = {
        pda: row["name"].partition(" ")[2]
        for pda, row in first_definitions(sample).items()
    }
    common_topics = {
        topic
        for topic, count in Counter(topics.values()).items()
        if topic and count >= 10
    }
    labelled = [
        row | {"topic": t}
        for row in assignments
        if (t := topics[row["schema_pda"]]) in common_topics
    ]
    topic_counts = (
        Counter(r["topic"] for r in rows)
        for _, rows in group_rows(labelled, "use_case")
    )
    assert len(common_topics) >= 4
    assert sum(max(counts.values()) for counts in topic_counts) >= 0.8 * len(labelled)


def test_rare_terms_in_large_vocabulary_form_a_cluster(spark):
    common_terms = " ".join(map("".join, product(ascii_lowercase, repeat=3)))
    rows = [(pda, "", common_terms, []) for pda in "ABC"] + [
        (pda, "rarity", "", []) for pda in "XY"
    ]
    input_schema = struct_of(
        schema_pda=TEXT, name=TEXT, description=TEXT, field_names=TEXT_ARRAY
    )
    schemas_df = local_frame(spark, rows, input_schema)
    rare_cluster_df = cluster_schemas_by_text(schemas_df, groups=2).where(
        "keywords = 'rarity'"
    )
    assert {row.schema_pda for row in rare_cluster_df.collect()} == {"X", "Y"}
