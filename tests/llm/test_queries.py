"""Tests for the built-in jobs and the full pipeline, on sample tables and synthetic cases."""

from __future__ import annotations

import re
from html import unescape
from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sealbook.catalog import defining_sql
from sealbook.llm import queries
from tests.llm.corpora import as_rows, random_words
from tests.llm.test_quality import reference_text_stats
from tests.llm.test_tokens import reference_token_ids
from tests.support.compare import (
    assert_same_rows,
    group_rows,
    select_columns,
    read_table,
    collect_rows,
)

QUESTION = random_words(1, 30)

# Maps each job to the leading columns of its output schema.
JOB_SCHEMAS = {
    queries.substring_dedup: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.html_extraction: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.line_dedup: "doc_id:bigint,text:string,n_lines:bigint,n_removed:bigint",
    queries.sequence_packing: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,"
    "doc_tokens:bigint,sequence_id:bigint,offset:bigint",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.jaccard_join: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    queries.token_shards: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.quality_rules: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.slot_sharding: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
    "slot:bigint,grown_shard:int",
    queries.benchmark_decontamination: "doc_id:bigint,contaminated:boolean,item_ids:array<bigint>",
    queries.infilling_examples: "doc_id:bigint,n:bigint,form:string,prefix_chars:bigint,"
    "middle_chars:bigint,output_sha256:string,restored_sha256:string",
    queries.importance_resampling: "doc_id:bigint,n_features:bigint,weight:bigint,score:bigint,"
    "rank:bigint",
    queries.simhash_dedup: "doc_id:bigint,fingerprint:string,component_id:bigint",
}


def write_folder(folder, docs, toxic_ids):
    rows = [
        row | {"n_chars": len(row["text"] or ""), "score": "mine"}
        for row in as_rows(docs)
    ]
    tables = {
        "documents": pa.Table.from_pylist(rows),
        "labels": pa.table(
            {"doc_id": range(200), "toxic": [int(n in toxic_ids) for n in range(200)]}
        ),
        "benchmark": pa.table({"item_id": [1], "text": [" ".join(QUESTION)]}),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job", [*filter(defining_sql, JOB_SCHEMAS)], ids=lambda job: job.__name__
)
def test_job_matches_reference_sql(spark, sample, job):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = conn.sql(defining_sql(job)).to_arrow_table()
    assert_same_rows(job(spark, sample), expected.to_pylist())


@pytest.fixture(scope="module")
def small(sample):
    """Return the path of the smallest sample dataset."""
    return str(Path(sample).with_name("sf0.001"))


@pytest.fixture(scope="module")
def texts(small):
    return {row["doc_id"]: row["text"] or "" for row in read_table(small, "documents")}


def checksum(ids):
    return crc32(np.array(ids, "<u4"))


def test_html_extraction_returns_article_text(spark, small):
    actual = {
        row.page_id: row.text for row in queries.html_extraction(spark, small).collect()
    }
    for page in read_table(small, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        assert (
            actual[page["page_id"]].split()
            == unescape(re.sub("<.*?>", " ", article)).split()
        )


def test_sequence_packing_includes_each_token_once(spark, small, texts):
    chunks = collect_rows(queries.sequence_packing(spark, small))
    expected = []
    for doc_id, text in texts.items():
        for start in range(0, len(ids := reference_token_ids(text, 1)), 2_048):
            chunk = ids[start : start + 2_048]
            stats = {
                "length": len(chunk),
                "ids_crc32": checksum(chunk),
                "doc_tokens": len(ids),
            }
            expected.append({"doc_id": doc_id, "start": start} | stats)
    assert_same_rows(select_columns(chunks, expected[0]), expected)
    assert all(chunk["offset"] + chunk["length"] <= 2_048 for chunk in chunks)


def test_token_shards_match_reference_tokenizer(spark, small, texts):
    expected, start = [], 0
    for doc_id, text in sorted(texts.items()):
        stats = {
            "n_tokens": len(ids := reference_token_ids(text, 2)),
            "ids_crc32": checksum(ids),
        }
        expected.append({"doc_id": doc_id, "start": start} | stats)
        start += len(ids)
    assert_same_rows(queries.token_shards(spark, small), expected)


def test_quality_stats_match_reference(spark, small, texts):
    expected = [reference_text_stats(*doc) for doc in texts.items()]
    assert_same_rows(queries.quality_rules(spark, small).select(*expected[0]), expected)


def test_slot_sharding_assigns_every_document_to_one_of_24_shards(spark, small, texts):
    rows = collect_rows(queries.slot_sharding(spark, small))
    expected = {
        n: (len(text.encode()) + 8, crc32(text.encode())) for n, text in texts.items()
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == expected
    assert {row["shard"] for row in rows} == set(range(24))
    for _, shard_rows in group_rows(rows, "shard"):
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))


def test_decontamination_flags_documents_with_benchmark_ngram_overlap(spark, sample):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[n:] for n in range(13)), strict=False))

    benchmark_ngrams = set().union(
        *(extract_ngrams(row["text"]) for row in read_table(sample, "benchmark"))
    )
    docs = read_table(sample, "documents")
    expected = [
        {"doc_id": doc["doc_id"]}
        for doc in docs
        if benchmark_ngrams & extract_ngrams(doc["text"])
    ]
    flagged_df = queries.benchmark_decontamination(spark, sample).filter("contaminated")
    assert expected
    assert_same_rows(flagged_df.select("doc_id"), expected)


def test_toxicity_f1_on_held_out_labels_exceeds_threshold(spark, sample):
    labels = {row["doc_id"]: row["toxic"] for row in read_table(sample, "labels")}
    scored = collect_rows(queries.toxicity_scores(spark, sample).filter("held_out"))
    outcomes = [
        (labels[r["doc_id"]], r["predicted"]) for r in scored if r["doc_id"] in labels
    ]
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((0, 1)) + outcomes.count((1, 0))
    assert 2 * true_positives / (2 * true_positives + errors) > 0.7
