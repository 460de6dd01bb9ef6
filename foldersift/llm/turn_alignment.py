"""Find the minimum-cost edits that make a conversation's role initials match ``(s?(ua)+)?``.

Each turn is encoded as one character: its role's initial (``o`` for any other role), uppercased
if the turn is truncated, or ``x`` if it must be deleted. An *audit* is the edit script, with one
letter per operation: Delete, Insert, Keep and Rerole. Ties on cost are broken by ASCII order.

Turns are aligned to the grammar string of each feasible length (Wagner and Fischer, 1974), within
the band of diagonals that can still match the best cost so far (Ukkonen, 1985). The grammar's only
state is the last initial, so a long conversation is aligned in segments, for each pair of entry
and exit states, and the segments are chained without losing optimality.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, partial
from math import inf
from typing import NamedTuple

DISCARD = "x"

# The states before the first turn and after the last. Every other state is the latest initial.
START, END = "^", "$"

_TURNS_PER_SEGMENT = 32
_MISSING_AT_END = {START: "", "s": "ua", "u": "a", "a": ""}


class EditCosts(NamedTuple):
    """Cost of each edit. Keeping a turn is free; each retained truncated turn adds ``truncated``."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class EditPath(NamedTuple):
    """An edit sequence ending in state ``exit``, with the ``initials`` of the resulting turns."""

    exit: str
    cost: int
    audit: str = ""
    initials: str = ""


# Maps an entry state to its outgoing edit paths, sorted by audit.
Segment = Callable[[str], Sequence[EditPath]]


@lru_cache(maxsize=1 << 14)
def ways_through(
    codes: str, entry: str, is_last: bool, costs: EditCosts
) -> list[EditPath]:
    """Return the cheapest path from ``entry`` to each exit state, sorted by audit.

    If ``is_last``, the only exit state is ``END``.
    """
    starts = range(0, len(codes), _TURNS_PER_SEGMENT)
    segments = [
        partial(_segment_paths, codes[i : i + _TURNS_PER_SEGMENT], costs)
        for i in starts
    ]
    paths = []
    for route in find_cheapest_routes(
        segments + [partial(_closing_paths, costs)] * is_last, entry
    ):
        exits, path_costs, audits, initials = zip(
            EditPath(entry, 0), *route, strict=True
        )
        paths.append(
            EditPath(exits[-1], sum(path_costs), "".join(audits), "".join(initials))
        )
    return paths


def find_cheapest_routes(
    segments: Iterable[Segment], entry: str
) -> list[list[EditPath]]:
    """Return the cheapest route to each reachable final state, as one edit path per segment.

    A segment's audits are prefix-free, so routes stay sorted by audit as they are extended.
    """
    routes = [(entry, 0, None)]
    for segment in segments:
        candidates = [
            (path.exit, cost + path.cost, (backpointer, path))
            for state, cost, backpointer in routes
            for path in segment(state)
        ]
        by_cost_desc = sorted(
            range(len(candidates)), key=lambda i: (candidates[i][1], i), reverse=True
        )
        best_by_state = {candidates[i][0]: i for i in by_cost_desc}
        routes = [candidates[i] for i in sorted(best_by_state.values())]
    return [_backtrack(backpointer) for _, _, backpointer in routes]


def align(
    codes: str, target: str, costs: EditCosts, incumbent: int
) -> tuple[int, str] | None:
    """Return the cost and audit of the best alignment of ``codes`` to ``target``.

    Return None if the cost exceeds ``incumbent``. Insertions after the last turn are left to the
    next segment.
    """
    length_diff = len(codes) - len(target)
    max_inserts = (incumbent - costs.delete * length_diff) // (
        costs.insert + costs.delete
    )
    max_deletes = max_inserts + length_diff
    if max_inserts < 0 or max_deletes < codes.count(DISCARD):
        return None

    # DP cells hold suffix costs, so the traceback runs forward and can break ties alphabetically.
    insert_costs = [
        costs.insert if initial in "ua" else inf for initial in target + END
    ]
    next_row = [inf] * len(target) + [0, inf]
    edits = {}
    for turn in reversed(range(len(codes))):
        substitutions = _substitution_options(codes[turn], costs)
        row = [inf] * len(next_row)
        band = range(
            max(turn - max_deletes, 0), min(turn + max_inserts, len(target)) + 1
        )
        for pos in reversed(band):
            sub_cost, sub_op = substitutions.get(target[pos : pos + 1], (inf, "R"))
            row[pos], edits[turn, pos] = min(
                (next_row[pos] + costs.delete, "D"),
                (row[pos + 1] + insert_costs[pos], "I"),
                (next_row[pos + 1] + sub_cost, sub_op),
            )
        next_row = row
    if next_row[0] > incumbent:
        return None

    audit, turn, pos = [], 0, 0
    while turn < len(codes):
        audit.append(edits[turn, pos])
        turn = turn + (audit[-1] != "I")
        pos = pos + (audit[-1] != "D")
    return next_row[0], "".join(audit)


@lru_cache(maxsize=1 << 12)
def _segment_paths(codes: str, costs: EditCosts, entry: str) -> list[EditPath]:
    """Return the cheapest path through one segment to each exit state, sorted by audit.

    The most likely target lengths are tried first, since their costs narrow the band for the rest.
    """
    n_usable = len(codes) - codes.count(DISCARD)
    alternating = ("au" if entry == "u" else "ua") * len(codes)
    allow_system = entry == START and "s" in codes.lower()
    best: dict[str, EditPath] = {}
    for length in sorted(
        range(2 * n_usable + 1), key=lambda length: abs(length - n_usable)
    ):
        for target in {
            (prefix + alternating)[:length] for prefix in ("", "s" * allow_system)
        }:
            state = target[-1:] or entry
            incumbent = (
                best[state].cost
                if state in best
                else sum(costs) * (len(codes) + length)
            )
            if alignment := align(codes, target, costs, incumbent):
                path = EditPath(state, *alignment, target)
                best[state] = min(path, best.get(state, path))
    return sorted(best.values(), key=lambda path: path.audit)


@lru_cache(maxsize=64)
def _substitution_options(code: str, costs: EditCosts) -> dict[str, tuple[int, str]]:
    """Map each role initial that a turn can be aligned to onto its cost and edit operation."""
    if code == DISCARD:
        return {}
    penalty = costs.truncated * code.isupper()
    return dict.fromkeys("ua", (penalty + costs.rerole, "R")) | {
        code.lower(): (penalty, "K")
    }


def _closing_paths(costs: EditCosts, state: str) -> list[EditPath]:
    missing = _MISSING_AT_END[state]
    return [EditPath(END, costs.insert * len(missing), "I" * len(missing), missing)]


def _backtrack(backpointer: tuple | None) -> list[EditPath]:
    paths = []
    while backpointer:
        backpointer, path = backpointer
        paths.append(path)
    return paths[::-1]
