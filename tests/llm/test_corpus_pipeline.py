"""All documents in this file, including the low-quality ones, are synthetic test data."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from playhead.runtime import materialize_and_reset_stats
from tests.comparison import collect_rows
from tests.llm.corpus import generate_text, table, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    languages = ["north"] * 240 + ["south"] * 60
    clean_rows = [
        (doc_id, generate_text(rng, rng.randint(80, 150), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    clean_rows += [
        (300, generate_text(rng, 120), None),
        (None, generate_text(rng, 120), "north"),
        clean_rows[-1],
    ]
    bad_rows_by_stage = {
        "language_id": [
            (400, None, "north"),
            (401, "", None),
            (402, "12 34 !", "south"),
        ],
        "quality": [
            (doc_id, generate_text(rng, 100).replace(" ", "### "), "north")
            for doc_id in range(500, 540)
        ],
        "near_duplicates": [
            (600, *clean_rows[0][1:]),
            (601, f"{clean_rows[1][1]} kalo.", "north"),
        ],
    }
    labels = [(doc_id, 1) for doc_id in range(0, 300, 2)] + [
        (doc_id, 0) for doc_id in range(500, 520)
    ]
    table(spark, labels, LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    remaining = Counter(
        [*clean_rows, *(row for rows in bad_rows_by_stage.values() for row in rows)]
    )
    docs_df = with_conflicting_columns(
        table(spark, list(remaining.elements()), DOCUMENT_SCHEMA),
        "score",
        "row",
        "copies",
        "component_id",
    )

    stages = dict(corpus_pipeline.STAGES)
    input_dtypes = docs_df.dtypes
    for stage_name, bad_rows in bad_rows_by_stage.items():
        docs_df, remaining = materialize_and_reset_stats(
            stages[stage_name](spark, docs_df, tmp_path)
        ), remaining - Counter(bad_rows)
        assert (
            docs_df.dtypes == input_dtypes
            and Counter(collect_rows(docs_df, "doc_id", "text", "lang")) == remaining
        )

    docs_df = materialize_and_reset_stats(stages["mixing"](spark, docs_df, tmp_path))
    mixed_counts = Counter(collect_rows(docs_df, "doc_id", "text", "lang"))
    lang_counts = Counter(lang for *_, lang in mixed_counts.elements())
    assert docs_df.dtypes == input_dtypes and mixed_counts.keys() <= remaining.keys()
    assert all(
        mixed_counts[row] in ((1, 2) if row[2] == "south" else (0, 1))
        for row in remaining
    )
    assert mixed_counts.total() == pytest.approx(remaining.total(), rel=0.05)
    assert lang_counts["south"] > 55 and lang_counts["north"] / lang_counts[
        "south"
    ] == pytest.approx(2, abs=0.4)

    encoded_rows = collect_rows(
        stages["sentencepiece"](spark, docs_df, tmp_path), "n_pieces", "round_trip"
    )
    assert len(encoded_rows) == mixed_counts.total() and all(
        n_pieces > 80 and round_trip for n_pieces, round_trip in encoded_rows
    )


def test_single_rare_language_document_barely_affects_sampling_of_other_languages(
    spark, tmp_path
):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, 60, lang), lang)
        for doc_id, lang in enumerate(["north"] * 800 + ["south"] * 200)
    ]
    rare_row = (1000, generate_text(rng, 60, "east"), "east")

    def count_sampled_ids(input_rows):
        mixed_df = corpus_pipeline.balance_languages(
            spark, table(spark, input_rows, DOCUMENT_SCHEMA), tmp_path
        )
        return Counter(doc_id for (doc_id,) in collect_rows(mixed_df, "doc_id"))

    without_rare = count_sampled_ids(rows)
    with_rare = count_sampled_ids([*rows, rare_row])
    assert with_rare.pop(1000) >= 1
    assert (without_rare - with_rare).total() + (
        with_rare - without_rare
    ).total() <= 0.02 * len(rows)
    assert with_rare.total() == pytest.approx(len(rows), rel=0.03)


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    result_df = corpus_pipeline.run(spark, tmp_path)
    assert result_df.collect() == [] and "ids" in result_df.columns
