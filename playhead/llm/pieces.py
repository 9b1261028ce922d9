"""SentencePiece encoding and decoding, with n-best segmentations for each full text."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, concat, get, reverse, size

from playhead.functions.columns import ColumnOrName
from playhead.llm import arrays
from playhead.llm.lattice import Path
from playhead.llm.piece_vocabulary import PieceVocabulary
from playhead.llm.tasks import make_array_udf, make_text_udf, expand_struct

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODING_SCHEMA = (
    "ids array<int>, score double, round_trip boolean, "
    "alternatives array<struct<score: double, edits: array<struct<start: int, end: int, ids: array<int>>>>>"
)
_BLOCK_BYTES, _LATTICE_SYMBOLS = 2**20, 2**15
# Word segmentation cache: number of slots, and maximum symbols and pieces per cached word.
_SLOTS, _SLOT_SYMBOLS, _SLOT_PIECES = 2**19, 16, 8


def encode_pieces(docs: DataFrame, model_file: str, n_best: int = 4) -> DataFrame:
    """Add the best segmentation of ``text`` as ``ids``, along with its ``score`` and the next-best alternatives.

    ``alternatives`` holds up to ``n_best - 1`` segmentations, best first, each stored as a score and
    a list of edits to ``ids``; use :func:`nth_best_segmentation` to reconstruct one. Ties are ordered
    deterministically. ``round_trip`` indicates whether ``ids`` decode to exactly the input text, which
    normalization or a literal U+2581 can prevent. Null or empty texts have no ids. No shuffle is needed.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    segmenter = Segmenter(PieceVocabulary(model_file), n_best)
    return expand_struct(
        docs,
        make_text_udf(docs.sparkSession, segmenter, _ENCODING_SCHEMA, _BLOCK_BYTES)(
            "text"
        ),
    )


def decode_pieces(
    rows: DataFrame, model_file: str, ids: ColumnOrName = "ids"
) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Nulls stay null, and invalid ids decode to the unknown token."""
    decode_udf = make_array_udf(
        rows.sparkSession, PieceVocabulary(model_file).decode, "string"
    )
    return rows.withColumn("decoded", decode_udf(ids))


def nth_best_segmentation(rank: int) -> Column:
    """Return the ids of an encoded row's ``rank``-th best segmentation (1-based), or null if there is none."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["end"] + 1, size(ids) - edit["end"])
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    if rank == 1:
        return col("ids")
    return aggregate(reverse(get("alternatives", rank - 2)["edits"]), "ids", apply_edit)


@dataclass
class Segmenter:
    """Compute the n-best segmentations for a batch of texts.

    A text's lattice decomposes into independent words, so each distinct word is segmented once and
    cached. An n-best segmentation can differ from the best only in the n - 1 words with the smallest
    margin between their best and second-best paths, so the backward search runs only on those words.
    """

    vocabulary: PieceVocabulary
    n_best: int

    def __call__(self, texts: pa.Array) -> pa.Array:
        symbols, text_offsets = self.vocabulary.symbols(arrays.decode_utf8(texts))
        word_offsets = self.vocabulary.word_bounds(symbols, text_offsets)
        encoded = arrays.binary_array(symbols, word_offsets).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        text_word_offsets = np.searchsorted(word_offsets, text_offsets)
        paths, word_stats = self._solve(encoded.dictionary)
        pieces, word_piece_offsets = arrays.flatten_lists(paths.take(encoded.indices))
        ids = arrays.list_array(pieces, word_piece_offsets[text_word_offsets])
        scores = np.bincount(
            arrays.parent_indices(text_word_offsets),
            word_stats["score"][word_ids],
            len(texts),
        ).astype(np.float64)

        margins = word_stats["margin"][word_ids]
        n_alternatives = self.n_best - 1
        candidate_positions = [
            np.sort(a + np.argsort(margins[a:b], kind="stable")[:n_alternatives])
            for a, b in pairwise(text_word_offsets)
        ]
        candidate_ids = np.unique(word_ids[np.concatenate(candidate_positions)])
        lattice = self.vocabulary.lattice(encoded.dictionary.take(candidate_ids))
        n_best_paths = {
            word_id: lattice.n_best(index, self.n_best)
            for index, word_id in enumerate(candidate_ids.tolist())
        }
        alternatives = [
            self._combine(
                score,
                [
                    (
                        int(word_piece_offsets[pos] - text_start),
                        n_best_paths[word_ids[pos]],
                    )
                    for pos in positions
                ],
            )
            for score, positions, text_start in zip(
                scores.tolist(),
                candidate_positions,
                word_piece_offsets[text_word_offsets],
            )
        ]
        return arrays.struct_array(
            ids=ids,
            score=scores,
            round_trip=pc.equal(self.vocabulary.decode(ids).cast(texts.type), texts),
            alternatives=pa.array(alternatives, _ALTERNATIVES_TYPE),
        )

    @cached_property
    def _cache(self) -> np.ndarray:
        """Direct-mapped word cache; collisions overwrite the slot. Ids are stored plus one to reserve 0 for padding."""
        id_dtype = self.vocabulary.symbol_type
        slot_dtype = [
            ("word", id_dtype, _SLOT_SYMBOLS),
            ("path", id_dtype, _SLOT_PIECES),
            ("score", "f8"),
            ("margin", "f4"),
        ]
        return np.zeros(_SLOTS, slot_dtype)

    def _solve(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each word's best path and a record with its ``score`` and ``margin``."""
        symbols, offsets = self.vocabulary.unpack(words)
        keys = arrays.pad_lists(symbols + 1, offsets, _SLOT_SYMBOLS)
        lengths = np.diff(offsets)
        slots = (arrays.span_hashes(symbols, offsets[:-1], offsets[1:]) % _SLOTS).view(
            np.int64
        )
        records = self._cache.take(slots)
        cache_misses = np.flatnonzero(
            (records["word"] != keys).any(axis=1) | (lengths > _SLOT_SYMBOLS)
        )
        path_mask = records["path"] > 0
        paths = [
            arrays.list_array(
                records["path"][path_mask].astype(np.int32) - 1,
                arrays.lengths_to_offsets(path_mask.sum(axis=1)),
            )
        ]
        for indices in (
            cache_misses[chunk]
            for chunk in arrays.slice_by_size(lengths[cache_misses], _LATTICE_SYMBOLS)
        ):
            lattice = self.vocabulary.lattice(words.take(indices))
            pieces, path_offsets = lattice.best_paths()
            paths.append(arrays.list_array(pieces, path_offsets))
            records["word"][indices], records["path"][indices] = keys[
                indices
            ], arrays.pad_lists(pieces + 1, path_offsets, _SLOT_PIECES)
            records["score"][indices], records["margin"][indices] = (
                lattice.score,
                lattice.margin,
            )
            cacheable = indices[
                (lengths[indices] <= _SLOT_SYMBOLS)
                & (np.diff(path_offsets) <= _SLOT_PIECES)
            ]
            self._cache[slots[cacheable]] = records[cacheable]
        path_indices = np.arange(len(words))
        path_indices[cache_misses] = len(words) + np.arange(len(cache_misses))
        return pa.concat_arrays(paths).take(path_indices), records

    def _combine(
        self, score: float, word_paths: list[tuple[int, list[Path]]]
    ) -> list[tuple]:
        """Combine per-word paths into the n-best segmentations and return all but the best as (score, edits)."""
        beam = [(score, ())]
        for start, ((best_score, best_pieces), *other_paths) in word_paths:
            scored_edits = [
                (path_score - best_score, (start, start + len(best_pieces), pieces))
                for path_score, pieces in other_paths
            ]
            beam += [
                (total + delta, (*edits, edit))
                for (total, edits), (delta, edit) in product(beam, scored_edits)
            ]
            beam = sorted(beam, key=lambda candidate: -candidate[0])[: self.n_best]
        return beam[1:]
