import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from playhead.llm import lattice, pieces
from playhead.llm.piece_vocabulary import PieceVocabulary
from playhead.llm.pieces import (
    Segmenter,
    decode_pieces,
    encode_pieces,
    nth_best_segmentation,
)
from playhead.llm.queries import piece_encodings, read_table, tokenizer_file
from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Synthetic unigram vocabulary. Its scores are exactly representable as floats, and one piece spans a word boundary.
PIECES = [
    "▁",
    "a",
    "b",
    "c",
    "ab",
    "bc",
    "abc",
    "▁a",
    "▁ab",
    "ca",
    "aa",
    "aaa",
    "c▁b",
    "bcab",
]
SCORES = {
    piece: -random.Random(piece).randrange(2**10, 2**13) / 2**10 for piece in PIECES
}
FRAGMENTS = [*" \n\t.aé語🎧𝔘▁0", "  ", "the", "ing", "<s>", "<0x41>", "=" * 9]


@pytest.fixture(scope="module")
def bpe_model():
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def bpe_segmenter(bpe_model):
    return Segmenter(PieceVocabulary(bpe_model), 3)


@pytest.fixture(scope="module")
def unigram_model(tmp_path_factory):
    """Write ``SCORES`` to a SentencePiece protobuf model file and return its path."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [("<unk>", 0, 2), *((piece, score, 1) for piece, score in SCORES.items())]
    serialized_pieces = (
        encode_field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, piece_type)
        for text, score, piece_type in entries
    )
    path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    path.write_bytes(b"".join(encode_field(1, piece) for piece in serialized_pieces))
    return str(path)


def all_segmentations(text: str) -> list[list[str]]:
    prefixes = [piece for piece in PIECES if text.startswith(piece)]
    return (
        [
            [piece, *rest]
            for piece in prefixes
            for rest in all_segmentations(text[len(piece) :])
        ]
        if text
        else [[]]
    )


def test_n_best_segmentations_of_full_texts_match_brute_force(spark, unigram_model):
    rng, n_best = random.Random(0), 6
    words = ("".join(rng.choices("aabc", k=rng.randint(1, 5))) for _ in range(10_000))
    texts = [
        " ".join(next(words) for _ in range(rng.randint(1, 4))) for _ in range(150)
    ] + ["a ab a ab a ab a b"]
    encoded_df = encode_pieces(make_documents_df(spark, texts), unigram_model, n_best)
    segmentation_cols = [
        nth_best_segmentation(rank).alias(f"rank_{rank}")
        for rank in range(1, n_best + 1)
    ]
    for text, best_score, alternative_scores, *paths in collect_rows(
        encoded_df.select("text", "score", "alternatives.score", *segmentation_cols)
    ):
        candidates = all_segmentations(f" {text}".replace(" ", "▁"))
        score_by_path = {
            tuple(PIECES.index(p) + 1 for p in path): sum(map(SCORES.get, path))
            for path in candidates
        }
        paths = [tuple(path) for path in paths if path is not None]
        assert (
            [best_score, *alternative_scores]
            == sorted(score_by_path.values(), reverse=True)[:n_best]
            == [score_by_path[path] for path in paths]
        )
        assert len(set(paths)) == len(paths)


def test_unigram_encoding_matches_sentencepiece(unigram_model):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaabbc  ?", k=size)) for size in range(200)]
    vocabulary = PieceVocabulary(unigram_model)
    ids = Segmenter(vocabulary, 1)(pa.array(texts, pa.binary())).field("ids")
    assert ids.to_pylist() == vocabulary.model.encode(texts, num_threads=1)
    assert vocabulary.decode(ids).to_pylist() == [
        vocabulary.model.decode(row_ids) for row_ids in ids.to_pylist()
    ]


@settings(deadline=None, max_examples=100, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_bpe_encoding_matches_sentencepiece_on_arbitrary_text(bpe_segmenter, texts):
    encoded = bpe_segmenter(pa.array(texts, pa.binary()))
    assert encoded.field("ids").to_pylist() == bpe_segmenter.vocabulary.model.encode(
        texts, num_threads=1
    )
    assert encoded.field("round_trip").to_pylist() == [
        "▁" not in text for text in texts
    ]


def test_batched_and_per_word_scoring_give_same_segmentations(
    unigram_model, bpe_segmenter, monkeypatch
):
    rng = random.Random(3)
    texts = pa.array(
        ["".join(rng.choices("aaaabbc ", k=size)) for size in range(80)] + ["a" * 300],
        pa.binary(),
    )
    for vocabulary in (PieceVocabulary(unigram_model), bpe_segmenter.vocabulary):
        results = []
        for batch_threshold in (1, 8, 10**6):
            monkeypatch.setattr(lattice, "_FEW_WORDS", batch_threshold)
            results.append(Segmenter(vocabulary, 5)(texts).to_pylist())
        assert results[0] == results[1] == results[2]


def test_long_runs_without_word_boundary_match_sentencepiece(bpe_segmenter):
    texts = ["=" * 50_001, " " * 20_000, "la" * 10_000]
    encoded = bpe_segmenter(pa.array(texts, pa.binary()))
    assert encoded.field("ids").to_pylist() == bpe_segmenter.vocabulary.model.encode(
        texts, num_threads=1
    )


def test_cache_distinguishes_words_with_same_slot_or_key_prefix(
    bpe_segmenter, monkeypatch
):
    monkeypatch.setattr(pieces, "_SLOTS", 3)
    segmenter = Segmenter(bpe_segmenter.vocabulary, 2)
    rng = random.Random(2)
    for text in [
        "la" * 8,
        "la" * 9,
        "la" * 8,
        "",
        *(generate_text(rng, 30) for _ in range(20)),
    ]:
        ids = segmenter(pa.array([text], pa.binary())).field("ids")
        assert ids.to_pylist() == [segmenter.vocabulary.model.encode(text)]


def test_segmentations_of_edge_case_texts_round_trip(spark, bpe_model):
    encoded_df = encode_pieces(
        with_conflicting_columns(
            make_documents_df(spark, EDGE_CASE_TEXTS * 2), "ids", "score", "decoded"
        ),
        bpe_model,
    )
    decoded_df = decode_pieces(
        encoded_df.withColumn("third", nth_best_segmentation(3)), bpe_model, "third"
    )
    rows = collect_rows(decoded_df, "text", "ids", "third", "decoded", "round_trip")
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for text, ids, third_best_ids, decoded_text, round_trip in rows:
        assert round_trip and bool(ids) == bool(text) and third_best_ids != ids
        assert decoded_text == (None if third_best_ids is None else text)
    assert sum(third_best_ids is not None for _, _, third_best_ids, *_ in rows) >= 10
    assert encode_pieces(make_documents_df(spark, []), bpe_model).collect() == []


def test_decode_handles_null_special_and_invalid_ids(bpe_segmenter):
    vocabulary = bpe_segmenter.vocabulary
    ids = pa.array(
        [
            None,
            [],
            [1, *vocabulary.model.encode("hi"), 2],
            [-1, None, 10**6],
            [vocabulary.byte_ids[255]],
        ]
    )
    assert vocabulary.decode(ids).to_pylist() == [None, "", "hi", "⁇  ⁇  ⁇ ", "�"]


def test_query_encodes_every_document(spark, sample_tables, bpe_model):
    reference_tokenizer = SentencePieceProcessor(model_file=bpe_model)
    documents = sorted(
        collect_rows(
            read_table(spark, sample_tables("0.001"), "documents"), "doc_id", "text"
        )
    )
    actual = collect_rows(
        piece_encodings(spark, sample_tables("0.001")), "doc_id", "ids", "round_trip"
    )
    assert sorted(actual) == [
        (doc_id, reference_tokenizer.encode(text), True) for doc_id, text in documents
    ]
