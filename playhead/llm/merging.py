"""Byte-pair encoding (BPE) merges for one word, using a heap of candidate pairs over a linked list of symbols."""

from collections.abc import Callable, Hashable, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

# Maps a pair of adjacent symbols to (merge rank, merged symbol).
MergeRules = Mapping[tuple[int, int], tuple[int, int]]

REMEMBERED_WORDS = 1_000_000


def merge_pairs(symbols: list[int | None], rules: MergeRules) -> int:
    """Apply merges in place, lowest rank first and then leftmost, and return the number of merges.

    The merged symbol replaces the left element of its pair in ``symbols``, and the right becomes None.
    Stale heap entries are skipped when popped (lazy deletion), so a word takes O(n log n).
    """
    size, get_rule = len(symbols), rules.get
    heap = [
        (rule[0], i, rule)
        for i, pair in enumerate(pairwise(symbols))
        if (rule := get_rule(pair))
    ]
    heapify(heap)
    prev_index = list(range(-1, size))
    next_index = list(range(1, size + 1))
    n_merges = 0
    while heap:
        _, left, rule = heappop(heap)
        right = next_index[left]
        if right == size or get_rule((symbols[left], symbols[right])) is not rule:
            continue
        n_merges += 1
        symbols[left], symbols[right] = rule[1], None
        previous = prev_index[left]
        following = next_index[right]
        next_index[left], prev_index[following] = following, left
        if previous >= 0 and (new_rule := get_rule((symbols[previous], rule[1]))):
            heappush(heap, (new_rule[0], previous, new_rule))
        if following < size and (new_rule := get_rule((rule[1], symbols[following]))):
            heappush(heap, (new_rule[0], left, new_rule))
    return n_merges


class WordCache(dict):
    """Memoize ``compute`` for words of length up to ``longest``, clearing the whole cache when it is full."""

    def __init__(
        self, compute: Callable[[Hashable], object], longest: int = 128
    ) -> None:
        self.compute, self.longest = compute, longest

    def __missing__(self, word: bytes) -> object:
        result = self.compute(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= self.longest:
            self[word] = result
        return result
