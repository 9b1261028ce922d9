import random

import numpy as np
import pyarrow as pa
import pytest

from playhead.llm.language import SpectrumFeaturizer, fit_languages, identify_languages
from playhead.llm.queries import document_languages, read_table
from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    languages = ["north"] * 400 + ["south"] * 40 + ["east"] * 5
    rows = [
        (doc_id, generate_text(rng, rng.randint(3, 80), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    rows += [
        rows[0],
        (500, None, "north"),
        (501, "kalo", None),
        (None, "kalo", "south"),
        (502, "", "west"),
    ]
    return fit_languages(
        with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA), "grams"),
        max_examples=400,
        landmarks=30,
    )


def test_kernel_counts_shared_ngrams_of_every_length():
    featurizer = SpectrumFeaturizer(longest=3, bits=22)
    texts = ["Banana, band", "", "nab a ÄNN"]
    (passages,), _ = featurizer.passages(pa.array(texts, pa.binary()))
    features = featurizer.presence(passages).astype(np.int64)
    padded_texts = [f"  {text.lower().replace(',', ' ')}   " for text in texts]
    ngram_sets = [
        {text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}
        for text in padded_texts
    ]
    assert (features @ features.T).tolist() == [
        [len(left & right) for right in ngram_sets] for left in ngram_sets
    ]


def test_identifies_unseen_texts_of_any_length_including_rare_languages(spark, model):
    rng = random.Random(1)
    cases = [
        (lang, num_words) for lang in SYLLABLES for num_words in (4, 10, 100, 40_000)
    ]
    docs_df = make_documents_df(
        spark, [generate_text(rng, num_words, lang) for lang, num_words in cases]
    )
    predictions = sorted(
        collect_rows(identify_languages(docs_df, model), "doc_id", "lang_pred", "score")
    )
    assert [lang for _, lang, _ in predictions] == [lang for lang, _ in cases] and min(
        score for *_, score in predictions
    ) > 0.5


@pytest.mark.parametrize("length", [0, 1, 49, 50, 51, 9000])
def test_splitting_into_passages_preserves_all_ngrams(length):
    texts = pa.array([generate_text(random.Random(length), 2000)[:length]], pa.binary())

    def compute_ngram_presence(passage_length):
        featurizer = SpectrumFeaturizer(bits=18, passage_length=passage_length)
        return np.any(
            [
                featurizer.presence(block).any(axis=0)
                for block in featurizer.passages(texts)[0]
            ],
            axis=0,
        )

    assert (compute_ngram_presence(50) >= compute_ngram_presence(10_000)).all()


def test_identifies_long_document_despite_foreign_quotations_and_trailing_noise(model):
    rng = random.Random(2)
    noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=50_000))
    quotations = " ".join(generate_text(rng, 1000, lang) for lang in SYLLABLES)
    long_texts = [
        f"{quotations} {generate_text(rng, 60_000, lang)} {noise}" for lang in SYLLABLES
    ]
    predictions = model(pa.array(long_texts, pa.binary())).to_pylist()
    assert [row["lang_pred"] for row in predictions] == list(SYLLABLES) and min(
        row["score"] for row in predictions
    ) > 0.7


def test_unknown_script_gets_low_score(model):
    assert (
        model(pa.array(["αυτό είναι ένα μικρό κείμενο σε άλλη γλώσσα"], pa.binary()))[
            0
        ]["score"].as_py()
        < 0.25
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2), "lang_pred", "score"
    )
    predictions = collect_rows(
        identify_languages(docs_df, model), "text", "lang_pred", "score"
    )
    assert model.languages == ["east", "north", "south"] and len(
        predictions
    ) == 2 * len(EDGE_CASE_TEXTS)
    for text, lang, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert 0 < score <= 1 and lang in SYLLABLES
        else:
            assert (lang, score) == ("und", 0)
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    predictions_df = identify_languages(
        make_documents_df(spark, ["kalo"]),
        fit_languages(table(spark, [], DOCUMENT_SCHEMA)),
    )
    assert collect_rows(predictions_df, "lang_pred", "score") == [("und", 0)]


def test_query_is_accurate_on_held_out_documents(spark, sample_tables):
    labels_df = read_table(spark, sample_tables("0.01"), "documents").select(
        "doc_id", "lang"
    )
    result_pdf = (
        document_languages(spark, sample_tables("0.01"))
        .join(labels_df, "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert (
        len(result_pdf) == 1000
        and (result_pdf.lang == result_pdf.lang_pred)[result_pdf.held_out].mean() > 0.97
    )
