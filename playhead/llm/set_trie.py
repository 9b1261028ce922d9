"""A prefix tree of ordered sets for batched Jaccard similarity search."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from playhead.llm.arrays import parent_indices


@dataclass(frozen=True)
class OrderedSets:
    """Non-empty sets stored as flat ``tokens``, sorted within each set and delimited by the offsets in ``bounds``.

    ``sizes`` also count tokens that were dropped because they appear in no other set.
    """

    tokens: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray


@dataclass
class _Node:
    """A path-compressed trie node: its token label, the sets that end here, and pruning bounds for its subtree."""

    label: np.ndarray
    ending: list[int]
    longest_rest: int
    smallest_size: int
    children: list["_Node"]


class SetTrie:
    """A trie in which sets with a common prefix share a path, so the prefix's overlap with a probe is computed once."""

    def __init__(self, sets: OrderedSets) -> None:
        self.sizes = sets.sizes
        self.vocabulary, ranks = np.unique(sets.tokens, return_inverse=True)
        paths = [ranks[start:end] for start, end in pairwise(sets.bounds)]
        order = sorted(
            range(len(paths)), key=lambda set_id: paths[set_id].astype(">u4").tobytes()
        )
        prefix_lengths = [
            _common_prefix_length(paths[left], paths[right])
            for left, right in pairwise(order)
        ]

        self.roots: list[_Node] = []
        stack = [(0, len(order), 0, self.roots)]
        while stack:
            low, high, depth, siblings = stack.pop()
            set_ids, path = order[low:high], paths[order[low]]
            end = min(prefix_lengths[low : high - 1], default=len(path))
            terminal_ids = [set_id for set_id in set_ids if len(paths[set_id]) == end]
            max_length = max(len(paths[set_id]) for set_id in set_ids)
            siblings.append(
                node := _Node(
                    path[depth:end],
                    terminal_ids,
                    max_length - end,
                    self.sizes[set_ids].min(),
                    [],
                )
            )
            child_starts = [
                i
                for i in range(low + len(terminal_ids), high)
                if i == low or prefix_lengths[i - 1] == end
            ]
            stack += [
                (start, stop, end, node.children)
                for start, stop in pairwise([*child_starts, high])
            ]

    def matches(
        self, probes: OrderedSets, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield stored set indices with the probes whose Jaccard similarity is at least ``percent`` / 100.

        A probe is pruned from a subtree when its maximum possible overlap is too low even for the
        subtree's smallest set. That upper bound is the current overlap plus the smaller of the
        remaining token counts of the probe and of the subtree's longest set.
        """
        n_probes = len(probes.sizes)
        vocab_size = len(self.vocabulary)
        ranks = np.minimum(
            np.searchsorted(self.vocabulary, probes.tokens), vocab_size - 1
        )
        in_vocab = self.vocabulary[ranks] == probes.tokens
        ranks = ranks[in_vocab]
        probe_ids = parent_indices(probes.bounds)[in_vocab]
        has_token = np.zeros((vocab_size, n_probes), bool)
        has_token[ranks, probe_ids] = True
        keys = probe_ids * vocab_size + ranks
        probe_ends = np.cumsum(np.bincount(probe_ids, minlength=n_probes))

        def meets_threshold(
            overlap: np.ndarray, candidates: np.ndarray, set_size: int
        ) -> np.ndarray:
            return (100 + percent) * overlap >= percent * (
                probes.sizes[candidates] + set_size
            )

        stack = [
            (root, np.arange(n_probes), np.zeros(n_probes, np.int64))
            for root in self.roots
        ]
        while stack:
            node, candidates, overlap = stack.pop()
            overlap = (
                overlap + has_token[node.label].sum(axis=0, dtype=np.int32)[candidates]
            )
            n_remaining = probe_ends[candidates] - np.searchsorted(
                keys, candidates * vocab_size + node.label.max(initial=-1), "right"
            )
            can_match = meets_threshold(
                overlap + np.minimum(n_remaining, node.longest_rest),
                candidates,
                node.smallest_size,
            )
            candidates, overlap = candidates[can_match], overlap[can_match]
            if len(candidates):
                for set_id in node.ending:
                    yield set_id, candidates[
                        meets_threshold(overlap, candidates, self.sizes[set_id])
                    ]
                stack += [(child, candidates, overlap) for child in node.children]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
