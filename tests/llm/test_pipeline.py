"""End-to-end pipeline tests on the sample tables, plus edge cases and injected test documents."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from eventlake.llm.queries import read_table
from eventlake.session import materialize
from tests.llm.brute_force import WORDS, library
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_docs,
    records,
    load_sample_table,
)
from tests.support import get_sample_dir


def run_stages(spark, docs_df) -> dict[str, list[dict]]:
    input_dtypes, results = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, get_sample_dir("sf0.01")), name)
        results[name] = records(docs_df)
    return results


def test_each_stage_handles_injected_case_and_preserves_clean_documents(spark):
    high_quality_ids = {
        row["doc_id"] for row in load_sample_table("labels") if row["quality"]
    }
    texts = [
        d["text"]
        for d in load_sample_table("documents")
        if d["doc_id"] in high_quality_ids
    ]
    # Reverse the word order of high-quality texts so they match nothing in the sample tables.
    reversed_texts = [
        " ".join(t.split()[::-1]) for t in dict.fromkeys(texts) if len(t) > 4000
    ]
    reversed_texts = [
        text for text in reversed_texts if not any(map(str.isdigit, text))
    ]
    benchmark_text = load_sample_table("benchmark")[0]["text"]
    # The corrupted text and the email address are synthetic.
    injected_docs = {
        5001: reversed_texts[0],
        5002: reversed_texts[1].replace(" ", "### "),
        5003: reversed_texts[0].replace(" ", "  "),
        5004: f"{reversed_texts[2]}\n{benchmark_text}",
        5005: f"{reversed_texts[3]} ann@example.com",
    }
    extra_df = make_docs_df(spark, [*injected_docs.items(), *make_edge_case_docs()])
    sample_df = read_table(spark, get_sample_dir("sf0.001"), "documents")
    results = run_stages(
        spark, sample_df.unionByName(extra_df, allowMissingColumns=True)
    )

    filtered, deduplicated, decontaminated, redacted = (
        {row["doc_id"]: row["text"] for row in rows if row["doc_id"] in injected_docs}
        for rows in list(results.values())[:4]
    )
    assert set(filtered) == set(injected_docs) - {5002}
    assert set(deduplicated) == set(filtered) - {5003}
    assert benchmark_text not in decontaminated[5004] and decontaminated[
        5004
    ].startswith(reversed_texts[2])
    assert redacted == {
        **decontaminated,
        5001: reversed_texts[0],
        5005: f"{reversed_texts[3]} [EMAIL]",
    }
    first_chunks = [row for row in results["best_fit_packing"] if row["piece"] == 0]
    assert len(first_chunks) == len(results["pii_redaction"]) > 140
    (token_ids,) = [
        np.frombuffer(row["ids"], "<u2")
        for row in first_chunks
        if row["doc_id"] == 5005
    ]
    assert token_ids.tolist() == [*library(WORDS)(redacted[5005]), 1][:4096]


def test_handles_empty_input(spark):
    assert not any(run_stages(spark, make_docs_df(spark, [])).values())
