import random

import pytest
from pyspark.sql.functions import col, inline

from playhead.llm import winnowing
from playhead.llm.winnowing import WinnowingSettings, fingerprint_texts, marks
from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)


@pytest.mark.parametrize("gram, window", [(1, 1), (2, 5), (3, 8), (16, 35)])
def test_selects_rightmost_minimum_hash_in_every_window(gram, window, monkeypatch):
    monkeypatch.setattr(winnowing, "_WINDOWS_AT_ONCE", 64)
    rng = random.Random(gram)
    for text in [
        "a" * 150,
        "ab" * 90,
        *("".join(rng.choices("ab🎧", k=size)) for size in (60, 113, 114, 400)),
    ]:
        hashes = [
            int(WinnowingSettings(gram, 1).select(text[i : i + gram])[0][0])
            for i in range(len(text) - gram + 1)
        ]
        windows = (
            range(start, start + window) for start in range(len(hashes) - window + 1)
        )
        expected_positions = sorted(
            {min(indices, key=lambda i: (hashes[i], -i)) for indices in windows}
        )
        selected_hashes, positions = WinnowingSettings(gram, window).select(text)
        assert (positions.tolist(), selected_hashes.tolist()) == (
            expected_positions,
            [hashes[i] for i in expected_positions],
        )


def test_always_locates_shared_substring_of_guarantee_threshold_length(spark):
    rng = random.Random(1)
    source_text = generate_text(rng, 200)
    starts = range(0, 1000, 25)
    texts = [
        source_text,
        *(
            generate_text(rng, 30, "east")[:77]
            + source_text[start : start + 50]
            + "ж" * 40
            for start in starts
        ),
    ]
    hashes_df = fingerprint_texts(make_documents_df(spark, texts)).select(
        "doc_id", inline(marks("fingerprint"))
    )
    matches_df = (
        hashes_df.filter("doc_id = 0")
        .toDF("source", "hash", "origin")
        .join(hashes_df.filter("doc_id > 0"), "hash")
    )
    offsets = set(
        collect_rows(matches_df.select("doc_id", col("origin") - col("position")))
    )
    assert offsets == {(doc_id, start - 77) for doc_id, start in enumerate(starts, 1)}


def test_similarity_decreases_with_fraction_of_text_changed(spark):
    rng = random.Random(2)
    text = generate_text(rng, 2000)[:8000]
    other_text = generate_text(rng, 2000)[:8000]
    rows = [
        (prefix_length, text, text[:prefix_length] + other_text[prefix_length:])
        for prefix_length in (0, 4000, 6000, 8000)
    ]
    similarity_df = fingerprint_texts(
        table(spark, rows, "kept int, text string, copy string"), ["copy"]
    )
    similarities = [
        value for _, value in sorted(collect_rows(similarity_df, "kept", "near_copy"))
    ]
    assert similarities == pytest.approx([0, 1 / 3, 0.6, 1], abs=0.05)


def test_handles_edge_case_and_duplicate_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(3), 30_000)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts * 2), "fingerprint", "near_same"
    ).withColumn("same", col("text"))
    rows = sorted(
        collect_rows(
            fingerprint_texts(docs_df, ["same"]), "doc_id", "fingerprint", "near_same"
        )
    )
    fingerprints = [fingerprint for _, fingerprint, _ in rows]
    assert fingerprints[: len(texts)] == fingerprints[len(texts) :] and {
        similarity for *_, similarity in rows
    } == {1.0}
    assert (
        fingerprints[:2] == ["", ""]
        and len(fingerprints[2]) == 12
        and len(set(fingerprints)) == len(texts) - 1
    )
    assert fingerprint_texts(make_documents_df(spark, [])).collect() == []
