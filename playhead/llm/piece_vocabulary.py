"""Lookup tables for a SentencePiece model, used to build segmentation lattices for batches of words."""

import sys
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from playhead.llm.arrays import binary_array, flatten_binary, lengths_to_offsets
from playhead.llm.lattice import Lattice
from playhead.llm.merging import merge_pairs

SPACE_SYMBOL = "▁"


class PieceVocabulary:
    """A vocabulary that represents texts and pieces as sequences of *symbols* (single-character ids).

    Unigram scores are log probabilities and are used directly as lattice weights. BPE scores only
    rank the merges, so pieces produced by the merges get weight 0 and all others get their log
    frequency under Zipf's law. For both model types, the best path matches the model's own encoding.
    User-defined symbols are treated as ordinary pieces.
    """

    def __init__(self, model_file: str) -> None:
        self.model = model = SentencePieceProcessor(
            model_proto=Path(model_file).read_bytes()
        )
        self.size = len(model)
        self.unknown = model.unk_id()
        self.symbol_type = np.min_scalar_type(self.size)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = {
            model.id_to_piece(i): i
            for i in range(self.size)
            if not any(check(i) for check in special_checks)
        }
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.has_bytes = self.unknown not in self.byte_ids
        self.adds_blank = model.normalize("a").startswith(SPACE_SYMBOL)

        self.symbol_of = np.full(sys.maxunicode + 1, self.unknown, self.symbol_type)
        self.symbol_of[:128] = self.byte_ids[:128]
        for piece in (piece for piece in piece_ids if len(piece) == 1):
            self.symbol_of[ord(piece)] = piece_ids[piece]
        self._index_pieces(
            {
                piece: i
                for piece, i in piece_ids.items()
                if len(piece) > 1 and set(piece) <= piece_ids.keys()
            },
            piece_ids,
        )

        self.scores = np.array(
            [model.get_score(i) for i in range(self.size)], np.float32
        )
        self.rules = None
        if not _is_unigram(model):
            ranks = np.unique(-self.scores, return_inverse=True)[1].tolist()
            splits = (
                (piece[:pos], piece[pos:], i)
                for piece, i in piece_ids.items()
                for pos in range(1, len(piece))
            )
            self.rules = {
                (piece_ids[a], piece_ids[b]): (ranks[i], i)
                for a, b, i in splits
                if a in piece_ids and b in piece_ids
            }
            self.scores = -np.log(
                np.arange(1, self.size + 1) * np.log(self.size)
            ).astype(np.float32)

        id_to_bytes = {
            i: piece.replace(SPACE_SYMBOL, " ").encode()
            for piece, i in piece_ids.items()
        }
        id_to_bytes |= {
            i: bytes([byte]) for byte, i in enumerate(self.byte_ids.tolist())
        }
        id_to_bytes[self.unknown] = model.decode([self.unknown]).encode()
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self.size)], pa.large_binary()
        )

    def symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Normalize the texts and return their symbols and offsets. Unknown characters use byte fallback if available."""
        texts = [self.model.normalize(text) for text in texts]
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        symbols = self.symbol_of[code_points]
        offsets = lengths_to_offsets(list(map(len, texts)))
        is_unknown = symbols == self.unknown
        if not is_unknown.any():
            return symbols, offsets
        if self.has_bytes:
            widths = np.where(
                is_unknown,
                np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right"),
                1,
            )
            symbols = np.repeat(symbols, widths)
            fallback_bytes = (
                code_points[is_unknown].tobytes().decode("utf-32-le").encode()
            )
            symbols[symbols == self.unknown] = self.byte_ids[
                np.frombuffer(fallback_bytes, np.uint8)
            ]
            return symbols, lengths_to_offsets(widths)[offsets]
        keep_mask = ~(is_unknown & np.roll(is_unknown, 1))
        keep_mask[offsets[offsets < len(keep_mask)]] = True
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def word_bounds(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return word offsets, splitting between texts and between symbols that are not adjacent in any piece."""
        alphabet_ids = self._alphabet[symbols]
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = self._apart.ravel()[
            alphabet_ids[:-1] * np.uint32(len(self._apart)) + alphabet_ids[1:]
        ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def unpack(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack a binary array with one symbol sequence per word into flat symbols and offsets."""
        data, offsets = flatten_binary(words)
        return data.view(self.symbol_type), offsets // self.symbol_type.itemsize

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the segmentation lattice for words in the format accepted by :meth:`unpack`."""
        symbols, offsets = self.unpack(words)
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[offsets] = True
        pieces_by_length = [symbols]
        ends = np.arange(len(symbols))
        states = symbols.astype(np.int64)
        while len(ends):
            can_extend = ~is_boundary[ends + 1]
            ends = ends[can_extend] + 1
            transitions = self._steps.get_indexer(
                states[can_extend] * self.size + symbols[ends]
            )
            ends = ends[transitions >= 0]
            states = self.size + transitions[transitions >= 0]
            pieces_by_length.append(np.full(len(symbols), -1, np.int32))
            pieces_by_length[-1][ends] = self._reached[states - self.size]
        pieces = np.stack(pieces_by_length, axis=1, dtype=np.int32)
        weights = np.append(self.scores, np.float32(-np.inf))[pieces]
        if self.rules is not None:
            piece_offsets = self._merged_bounds(symbols.tolist(), offsets.tolist())
            weights[piece_offsets[1:] - 1, np.diff(piece_offsets) - 1] = 0
        return Lattice(pieces, weights, offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null lists stay null, and invalid ids decode to the unknown token."""
        flat_ids = ids.flatten().fill_null(self.unknown).to_numpy()
        data, offsets = flatten_binary(
            self.spellings.take(
                np.where(
                    (flat_ids >= 0) & (flat_ids < self.size), flat_ids, self.unknown
                )
            )
        )
        texts = binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        ).to_pylist()
        texts = [
            text.decode(errors="replace").removeprefix(" " * self.adds_blank)
            for text in texts
        ]
        return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(False))

    def _index_pieces(
        self, multi_char_ids: dict[str, int], piece_ids: dict[str, int]
    ) -> None:
        """Build a trie as a hash table of transitions. A state is a symbol, or ``size`` plus a transition index."""
        prefixes = sorted(
            {
                piece[:end]
                for piece in multi_char_ids
                for end in range(2, len(piece) + 1)
            }
        )
        states = piece_ids | {
            prefix: self.size + index for index, prefix in enumerate(prefixes)
        }
        self._steps = pd.Index(
            [
                states[prefix[:-1]] * self.size + piece_ids[prefix[-1]]
                for prefix in prefixes
            ],
            np.int64,
        )
        self._reached = np.array(
            [multi_char_ids.get(prefix, -1) for prefix in prefixes], np.int32
        )

        bigrams = np.array(
            [(piece_ids[prefix[-2]], piece_ids[prefix[-1]]) for prefix in prefixes], int
        ).reshape(-1, 2)
        alphabet = np.unique(bigrams)
        self._alphabet = np.zeros(self.size, np.uint32)
        self._alphabet[alphabet] = np.arange(1, len(alphabet) + 1)
        self._apart = np.ones((len(alphabet) + 1, len(alphabet) + 1), bool)
        self._apart[tuple(self._alphabet[bigrams].T)] = False

    def _merged_bounds(self, symbols: list[int], offsets: list[int]) -> np.ndarray:
        for start, end in pairwise(offsets):
            merge_pairs(word := symbols[start:end], self.rules)
            symbols[start:end] = word
        return np.flatnonzero([symbol is not None for symbol in symbols] + [True])


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which SentencePiece rejects for models without probabilities."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False
