"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_RADIX = 1_000_000_007


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


class _Tokens:
    """A token sequence with marks for tiled tokens and prefix hashes for hashing any window."""

    def __init__(self, tokens: Sequence[int]):
        self.tokens = tokens
        self.marks = bytearray(len(tokens)) + b"\1"
        self._prefixes = list(
            accumulate(
                tokens, lambda acc, token: (acc * _RADIX + token) % _MODULUS, initial=0
            )
        )

    def windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield ``(start, hash)`` for each unmarked window, checking the marks lazily."""
        radix_power = pow(_RADIX, length, _MODULUS)
        prefixes = self._prefixes
        for start in range(len(self.tokens) - length + 1):
            if self.is_free(start, length):
                yield start, (
                    prefixes[start + length] - prefixes[start] * radix_power
                ) % _MODULUS

    def is_free(self, start: int, length: int) -> bool:
        return self.marks.find(1, start, start + length) < 0

    def mark(self, start: int, length: int) -> None:
        self.marks[start : start + length] = b"\1" * length


def tile(
    item_tokens: Sequence[int], doc_tokens: Sequence[int], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common substring of unmarked tokens, down to ``min_match``.

    Tiles never overlap and may occur in any order. Ties on length are broken by the earliest
    position in the document, then by the earliest position in the item.
    """
    item = _Tokens(item_tokens)
    doc = _Tokens(doc_tokens)
    tiles: list[Tile] = []
    lengths = range(min_match, min(len(item_tokens), len(doc_tokens)) + 1)
    while n_feasible := bisect_left(
        lengths, True, key=lambda n: not any(_find_matches(item, doc, n))
    ):
        for match in _find_matches(item, doc, lengths[n_feasible - 1]):
            item.mark(match.item_start, match.length)
            doc.mark(match.doc_start, match.length)
            tiles.append(match)
        lengths = lengths[: n_feasible - 1]
    return tiles


def _find_matches(item: _Tokens, doc: _Tokens, length: int) -> Iterator[Tile]:
    starts_by_hash = defaultdict(list)
    for start, window_hash in item.windows(length):
        starts_by_hash[window_hash].append(start)
    for doc_start, window_hash in doc.windows(length) if starts_by_hash else ():
        for start in starts_by_hash.get(window_hash, ()):
            is_match = (
                item.tokens[start : start + length]
                == doc.tokens[doc_start : doc_start + length]
            )
            if is_match and item.is_free(start, length):
                yield Tile(start, doc_start, length)
                break
