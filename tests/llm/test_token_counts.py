import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playhead.llm import merging
from playhead.llm.queries import read_table, token_counts, tokenizer_file
from playhead.llm.token_counts import TokenCounter, count_tokens
from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\xa0 　\x85'.a1é€語՘",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|endof",
]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter(vocabulary):
    return TokenCounter(vocabulary)


@pytest.fixture(scope="module")
def by_library(vocabulary):
    reference_tokenizer = Tokenizer.from_file(vocabulary)
    return lambda texts: [
        len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        for text in texts
    ]


def test_heap_based_merge_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        pairs = [(rng.randrange(6), rng.randrange(6)) for _ in range(15)]
        merge_rules = {pair: (rng.randrange(5), rng.randrange(6)) for pair in pairs}
        symbols = rng.choices(range(4), k=rng.randrange(30))
        expected = list(symbols)
        while candidates := [
            (merge_rules[p][0], i, merge_rules[p][1])
            for i, p in enumerate(pairwise(expected))
            if p in merge_rules
        ]:
            _, i, merged = min(candidates)
            expected[i : i + 2] = [merged]
        assert len(symbols) - merging.merge_pairs(symbols, merge_rules) == len(expected)
        assert [symbol for symbol in symbols if symbol is not None] == expected


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_counts_match_reference_tokenizer_on_arbitrary_text(counter, by_library, texts):
    assert counter(pa.array(texts, pa.binary())).to_pylist() == by_library(texts)


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(merging, "REMEMBERED_WORDS", 3)
    cache = merging.WordCache(len, longest=6)
    assert [cache[bytes(size)] for size in range(10)] == list(range(10)) and len(
        cache
    ) <= 3


def test_handles_edge_case_and_duplicate_texts(spark, vocabulary, by_library):
    texts = [*EDGE_CASE_TEXTS, "ab" * 100_000] * 2
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, texts), "n_tokens"),
        vocabulary,
    )
    assert sorted(collect_rows(counts_df, "doc_id", "n_tokens")) == list(
        enumerate(by_library(texts))
    )
    assert count_tokens(make_documents_df(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(tokenizer_file("word_bpe_49k.json"))


def test_query_counts_tokens_for_every_document(spark, sample_tables, by_library):
    doc_ids, texts = zip(
        *sorted(
            collect_rows(
                read_table(spark, sample_tables("0.001"), "documents"), "doc_id", "text"
            )
        )
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 1024)
        for doc_id, text, n in zip(doc_ids, texts, by_library(texts))
    ]
    assert sorted(collect_rows(token_counts(spark, sample_tables("0.001")))) == expected
