"""Subword segmentation lattice with Viterbi decoding and n-best search (Nagata, 1994)."""

from collections import deque
from math import inf

import numpy as np

from playhead.llm.arrays import lengths_to_offsets

Path = tuple[float, tuple[int, ...]]

# With fewer active words than this, a vectorized step is slower than a scalar loop per word.
_FEW_WORDS = 8


class Lattice:
    """Lattices for a batch of words delimited by ``bounds``, with forward Viterbi scores at every position.

    ``pieces[end, length - 1]`` is the piece of that length whose last symbol is at ``end``, and
    ``weights`` holds its score at the same index, or negative infinity if there is no such piece.
    A word's ``margin`` is its best path ``score`` minus the score of its second-best path.
    """

    def __init__(
        self, pieces: np.ndarray, weights: np.ndarray, bounds: np.ndarray
    ) -> None:
        self.pieces = pieces
        self.weights = weights
        self.bounds = bounds
        self.forward = np.zeros(len(pieces))
        second_best = np.zeros(len(pieces))
        self._last_length = np.zeros(len(pieces), np.int64)
        lengths = np.diff(bounds)
        starts_longest_first = bounds[:-1][np.argsort(-lengths, kind="stable")]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
        batch_sizes = active_counts[active_counts >= _FEW_WORDS]
        for depth, n_active in enumerate(batch_sizes):
            ends = starts_longest_first[:n_active] + depth
            rows = np.arange(n_active)
            edge_weights = weights[ends, : depth + 1].astype(np.float64)
            path_scores = edge_weights.copy()
            lookback = min(depth, edge_weights.shape[1])
            path_scores[:, :lookback] += self.forward[
                ends[:, None] - np.arange(1, lookback + 1)
            ]
            best_edge = path_scores.shape[1] - 1 - path_scores[:, ::-1].argmax(axis=1)
            self.forward[ends], self._last_length[ends] = (
                path_scores[rows, best_edge],
                best_edge + 1,
            )
            path_scores[rows, best_edge] = np.where(
                best_edge < depth,
                second_best[ends - best_edge - 1] + edge_weights[rows, best_edge],
                -np.inf,
            )
            second_best[ends] = path_scores.max(axis=1)
        for word_idx in np.flatnonzero(lengths > len(batch_sizes)):
            self._finish_alone(
                bounds[word_idx],
                bounds[word_idx] + len(batch_sizes),
                bounds[word_idx + 1],
                second_best,
            )
        self.score = self.forward[bounds[1:] - 1]
        self.margin = self.score - second_best[bounds[1:] - 1]

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces on each word's best path and their offsets. Ties prefer the longer last piece."""
        on_path = np.zeros(len(self.pieces), bool)
        starts = self.bounds[:-1]
        ends = self.bounds[1:] - 1
        while len(ends):
            on_path[ends] = True
            ends = ends - self._last_length[ends]
            starts, ends = starts[ends >= starts], ends[ends >= starts]
        return (
            self.pieces[on_path, self._last_length[on_path] - 1],
            lengths_to_offsets(on_path)[self.bounds],
        )

    def n_best(self, word_idx: int, n: int) -> list[Path]:
        """Return the ``n`` best paths of one word, best first, using backward A* search.

        The forward score is an exact heuristic for the rest of a path, so complete paths are
        dequeued in score order and no other path is ever expanded. The queue can therefore be
        truncated to the number of paths left to find.
        """
        span = slice(self.bounds[word_idx], self.bounds[word_idx + 1])
        pieces = self.pieces[span]
        weights = self.weights[span]
        forward = np.append(0.0, self.forward[span]).data
        # Queue entries: (score gap to the best path, position, tie-break counter, linked list of pieces).
        queue = [(0.0, len(pieces), 0, None)]
        paths = []
        counter = 0
        while queue and len(paths) < n:
            score_gap, position, _, tail = queue.pop(0)
            if position == 0:
                paths.append(
                    (forward[-1] - score_gap, tuple(_linked_list_to_pieces(tail)))
                )
                continue
            edges = zip(
                pieces[position - 1, :position].tolist(),
                weights[position - 1, :position].tolist(),
            )
            for length, (piece, weight) in enumerate(edges, 1):
                if piece >= 0:
                    start, counter = position - length, counter + 1
                    edge_cost = forward[position] - (forward[start] + weight)
                    queue.append((score_gap + edge_cost, start, counter, (piece, tail)))
            queue = sorted(queue)[: n - len(paths)]
        return paths

    def _finish_alone(
        self, start: int, resume_at: int, stop: int, second_best: np.ndarray
    ) -> None:
        """Finish the forward pass for one long word with a scalar loop, starting from ``resume_at``."""
        scores = zip(
            self.forward[start:resume_at].tolist(),
            second_best[start:resume_at].tolist(),
        )
        recent_scores = deque([(0.0, -inf), *scores], maxlen=self.weights.shape[1])
        for end in range(resume_at, stop):
            best, second, best_length = -inf, -inf, 0
            for length, (weight, (prev_best, prev_second)) in enumerate(
                zip(self.weights[end].tolist(), reversed(recent_scores)), 1
            ):
                if (path_score := prev_best + weight) >= best:
                    best, second, best_length = (
                        path_score,
                        max(best, prev_second + weight),
                        length,
                    )
                elif path_score > second:
                    second = path_score
            recent_scores.append((best, second))
            self.forward[end], second_best[end], self._last_length[end] = (
                best,
                second,
                best_length,
            )


def _linked_list_to_pieces(node: tuple | None) -> list[int]:
    pieces = []
    while node:
        piece, node = node
        pieces.append(piece)
    return pieces
