"""Token counting for byte-level BPE vocabularies, without materializing the tokens."""

import json
import sys
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from playhead.llm.arrays import (
    binary_array,
    flatten_binary,
    lengths_to_offsets,
    find_true_runs,
)
from playhead.llm.merging import WordCache, merge_pairs
from playhead.llm.tasks import make_text_udf

# The pre-tokenization regex that byte-level BPE uses to split text into words.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_MAY_BE_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))
_BLOCK_BYTES = 2**23


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in ``text`` according to a ``tokenizer.json`` file.

    BOS and EOS tokens are not added, and a special token that appears in the text counts as one token.
    Null or empty text has 0 tokens. Does not shuffle.
    """
    count_udf = make_text_udf(
        docs.sparkSession, TokenCounter(vocabulary_file), "long", _BLOCK_BYTES
    )
    return docs.withColumn("n_tokens", count_udf("text"))


class TokenCounter:
    """Counts a word's tokens as its byte length minus its number of merges, cached per distinct word."""

    def __init__(self, vocabulary_file: str) -> None:
        config = json.loads(Path(vocabulary_file).read_text(encoding="utf-8"))
        _require_plain_byte_bpe(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self.rules = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self.byte_symbols = [vocab[character] for character in _byte_alphabet()]
        special_tokens = sorted(
            (token["content"].encode() for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.word = _word_pattern()
        self.special = regex.compile(
            b"|".join(map(regex.escape, special_tokens)) or b"(?!)"
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        split_texts = [self.special.split(text) for text in texts.to_pylist()]
        n_parts = np.array([len(parts) for parts in split_texts])
        counts = self._count_ordinary(
            pa.array(
                [part for parts in split_texts for part in parts], pa.large_binary()
            )
        )
        return pa.array(
            np.add.reduceat(counts, lengths_to_offsets(n_parts)[:-1]) + n_parts - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in texts that contain no special tokens.

        A space followed by a non-whitespace character always starts a word, so texts are split there in bulk.
        """
        data, offsets = flatten_binary(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        split_points = np.sort(
            np.concatenate([spaces[~_MAY_BE_SPACE[data[spaces + 1]]], offsets]),
            kind="stable",
        )
        segments = binary_array(data, split_points).dictionary_encode()
        counts = np.fromiter(
            map(self._memo.__getitem__, segments.dictionary.to_numpy(False)), np.int64
        )
        return np.diff(
            lengths_to_offsets(counts[segments.indices.to_numpy()])[
                np.searchsorted(split_points, offsets)
            ]
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._count_stretch)

    def _count_stretch(self, segment: bytes) -> int:
        text = segment.decode(errors="replace")
        words = [text] if text.removeprefix(" ").isalpha() else self.word.findall(text)
        if len(words) != 1:
            return sum([self._memo[word.encode()] for word in words])
        symbols = [self.byte_symbols[byte] for byte in words[0].encode()]
        return len(symbols) - merge_pairs(symbols, self.rules)


@cache
def _word_pattern() -> regex.Pattern:
    """Compile ``WORD_PATTERN``, excluding letters and numbers newer than the tokenizer library's Unicode version."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    candidate_runs = (
        run for run in regex.findall(r"[\p{L}\p{N}]+", all_chars) if not run.isalnum()
    )
    unknown_chars = {
        c
        for run in candidate_runs
        for c in run
        if not c.isalnum() and len(pre_tokenizer.pre_tokenize_str(f"!{c}")) == 1
    }
    starts, ends = find_true_runs(
        np.isin(np.arange(sys.maxunicode + 1), [0, *map(ord, unknown_chars)])
    )
    ranges = "".join(
        rf"\U{start:08x}-\U{end - 1:08x}" for start, end in zip(starts, ends)
    )
    return regex.compile(
        regex.sub(r"\\p\{.\}", lambda match: f"[{match[0]}--[{ranges}]]", WORD_PATTERN),
        regex.V1,
    )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: printable non-space bytes map to themselves, the rest to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE vocabularies can be counted")
