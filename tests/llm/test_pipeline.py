"""Tests for each corpus pipeline stage, using synthetic documents with injected data quality issues."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from skyledger.operators.reuse import materialise
from tests.llm.corpus import SYLLABLES, frame, generate_text
from tests.support import sorted_rows


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (n, generate_text(n, 1000, language), language, "ab"[n % 2])
        for n, language in enumerate(list(SYLLABLES) * 8)
    ]
    no_language_rows = [(50, None), (51, ""), (52, "404 --- 500", "ka", "a")]
    duplicate_rows = [
        clean_rows[0],
        (60, clean_rows[1][1]),
        (61, f"{clean_rows[3][1].upper()} ka", None, "b"),
        (None, clean_rows[2][1]),
    ]
    results = [
        frame(spark, "documents", clean_rows + no_language_rows + duplicate_rows)
    ]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], "unused"), name))
    input_df, identified_df, deduplicated_df, mixed_df, encoded_df = results

    assert (
        input_df.columns
        == identified_df.columns
        == deduplicated_df.columns
        == mixed_df.columns
    )
    assert sorted_rows(identified_df, "doc_id") == [
        (id_,) for id_ in (None, 0, *range(24), 60, 61)
    ]
    assert (
        sorted_rows(deduplicated_df, "doc_id", "text", "lang", "source") == clean_rows
    )
    assert Counter(sorted_rows(mixed_df, "source")) == {("a",): 8, ("b",): 16}
    digests = [
        (id_, hashlib.sha256(text.encode()).hexdigest())
        for id_, text in sorted_rows(mixed_df, "doc_id", "text")
    ]
    assert sorted_rows(encoded_df, "doc_id", "decoded_sha256") == digests


@pytest.mark.parametrize(
    "folder, has_rows", [("awkward_corpus", True), ("empty_corpus", False)]
)
def test_pipeline_handles_edge_case_and_empty_inputs(
    spark, request, scratch_labels, folder, has_rows
):
    result_df = corpus_pipeline.run(spark, request.getfixturevalue(folder))
    assert result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
    assert (
        result_df.isEmpty() != has_rows and result_df.filter("n_tokens = 0").isEmpty()
    )
    assert scratch_labels() == sorted(name for name, _ in corpus_pipeline.STAGES)
