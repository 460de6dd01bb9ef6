"""Tests for conversation repair. All turns are synthetic, and many are deliberately malformed."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from foldersift.llm.conversation_repair import ConversationRepair
from foldersift.llm.queries import conversation_repairs
from foldersift.llm.turn_alignment import START, EditCosts, align, ways_through
from tests.llm.support import read_table_rows
from tests.support.tables import collect_sorted_rows, df_from_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WHITESPACE = " \t\n\v\f\r"
COSTS = [
    EditCosts(),
    EditCosts(3, 4, 1, 2),
    EditCosts(1, 1, 1, 1),
    EditCosts(0, 2, 2, 0),
]
ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}


def enumerate_repairs(codes, costs):
    """Return ``(cost, audit)`` for every valid repair with at most two consecutive insertions."""
    repairs = [(0, "", "")]
    for code in [*codes, None]:
        insertions = ["", "u", "a", "ua", "au"]
        repairs = [
            (
                cost + costs.insert * len(inserted),
                audit + "I" * len(inserted),
                roles + inserted,
            )
            for (cost, audit, roles), inserted in product(repairs, insertions)
        ]
        if code:
            penalty = costs.truncated * code.isupper()
            edits = [(costs.delete, "D", "")]
            if code != "x":
                edits += [(penalty, "K", code.lower())]
                edits += [(penalty + costs.rerole, "R", role) for role in "ua"]
            repairs = [
                tuple(a + b for a, b in zip(*pair)) for pair in product(repairs, edits)
            ]
        repairs = [repair for repair in repairs if re.fullmatch("s?(ua)*u?", repair[2])]
    return [repair[:2] for repair in repairs if re.fullmatch("(s?(ua)+)?", repair[2])]


def find_best_repair(codes, costs):
    """Return the optimal ``(cost, audit, roles)`` by dynamic programming on the last role."""

    def keep_best_per_role(candidates):
        return {
            candidate[2][-1:]: candidate
            for candidate in sorted(candidates, reverse=True)
        }.values()

    def expand(candidates, edits):
        return [
            (cost + edit_cost, audit + op, roles + role)
            for (cost, audit, roles), (edit_cost, op, role) in product(
                candidates, edits
            )
            if role in ROLE_TRANSITIONS[roles[-1:]]
        ]

    candidates, inserts = [(0, "", "")], [(costs.insert, "I", role) for role in "ua"]
    for code in codes:
        penalty = costs.truncated * code.isupper()
        retain_edits = [
            (penalty, "K", code.lower()),
            *((penalty + costs.rerole, "R", r) for r in "ua"),
        ]
        edits = [(costs.delete, "D", ""), *(retain_edits if code != "x" else [])]
        candidates = keep_best_per_role(
            expand([*candidates, *expand(candidates, inserts)], edits)
        )
    final_candidates = [
        *candidates,
        *expand(candidates, inserts),
        *expand(expand(candidates, inserts), inserts),
    ]
    return min(
        candidate for candidate in final_candidates if candidate[2][-1:] in ("", "a")
    )


def reference_repair(rows, costs):
    """Return the report and repaired turns for one conversation's ``(turn, role, text)`` rows."""
    rows = [
        (turn, *(" " if value is None else value for value in fields))
        for turn, *fields in rows
    ]
    rows.sort(key=lambda row: (row[0] is not None, *row))
    defects, codes, seen = [], "", set()
    for _, role, text in rows:
        last_char = text.rstrip(WHITESPACE)[-1:]
        role_code = role[:1] if role[:1] in [*"sua"] else "o"
        defect = (
            "blank" if not last_char else "duplicate" if (role, text) in seen else None
        )
        codes += (
            "x" if defect else role_code if last_char in ".!?" else role_code.upper()
        )
        defects.append(defect or codes[-1].isupper() and "truncated")
        seen.add((role, text))
    cost, audit, role_codes = find_best_repair(codes, costs)
    repaired = []
    row_iter = iter(rows)
    role_names = {"u": "user", "a": "assistant"}
    for edit in audit:
        turn, role, text = (None, None, "") if edit == "I" else next(row_iter)
        if edit != "D":
            repaired.append(
                (
                    turn,
                    role if edit == "K" else role_names[role_codes[len(repaired)]],
                    text,
                )
            )
    turn_numbers = {turn for turn, *_ in rows} - {None}
    report = (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(defects.count, ["blank", "duplicate", "truncated"]),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{r}:{text}" for _, r, text in repaired).encode()
        ).hexdigest(),
    )
    return report, repaired


def reference_repairs(rows, costs=EditCosts()):
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    return {
        conv_id: reference_repair(conversations[conv_id], costs)
        for conv_id in sorted(conversations.keys() - {None})
    }


def assert_repair_matches_reference(repair, rows, costs=EditCosts()):
    expected = reference_repairs(rows, costs)
    assert collect_sorted_rows(repair.report()) == [
        (conv_id, *report) for conv_id, (report, _) in expected.items()
    ]
    turns = [(row[0], *row[3:]) for row in collect_sorted_rows(repair.turns())]
    assert turns == [
        (conv_id, *turn)
        for conv_id, (_, repaired) in expected.items()
        for turn in repaired
    ]


@pytest.fixture(scope="module")
def messy_rows():
    rng = random.Random(0)
    roles = ["user", "assistant"] * 5 + [
        "system",
        "system",
        "tool",
        "admin",
        "User",
        "",
        None,
    ]
    texts = ["", " \t\v\f\r\n", None, "\xa0", "Again.", "Again.", "ok? \n", "😀"]

    def random_text():
        return rng.choice([rng.choice(texts), f"{rng.random()}{rng.choice('..!?,')}"])

    def random_turn_number(n_turns):
        return None if rng.random() < 0.1 else rng.randrange(-2, 2 * n_turns)

    return [
        (conv_id, random_turn_number(n_turns), rng.choice(roles), random_text())
        for conv_id, n_turns in enumerate(
            [1, 1, 2, 2, 3, 3, 4, 5, 6, 8, 12, 40, 150] * 3
        )
        for _ in range(n_turns)
    ] + [
        (None, 0, "user", "Whose?"),
        (99, None, None, None),
        *[(98, 1, "user", "Same.")] * 9,
    ]


@pytest.mark.parametrize("costs", COSTS, ids=str)
def test_alignment_matches_brute_force_minimum(costs):
    rng = random.Random(1)
    short_sequences = [
        "".join(codes) for n in range(4) for codes in product("suaoxSU", repeat=n)
    ]
    for codes in short_sequences + [
        "".join(rng.choices("suuaaoxSUAO", k=5)) for _ in range(20)
    ]:
        (alignment,) = ways_through(codes, START, True, costs)
        assert (alignment.cost, alignment.audit) == min(
            enumerate_repairs(codes, costs)
        ), codes


@pytest.mark.parametrize("costs", COSTS, ids=str)
def test_segmented_alignment_matches_reference(costs):
    rng = random.Random(2)
    for _ in range(40):
        segments = rng.choices(
            ["ua", "ua", "ua", "x" * 40, *"suaoxSUA"], k=rng.randrange(60)
        )
        (alignment,) = ways_through("".join(segments), START, True, costs)
        assert alignment[1:] == find_best_repair("".join(segments), costs)


def test_banded_alignment_allows_ties_with_incumbent_and_prunes_higher_costs():
    assert align("uuaxa", "ua", EditCosts(), incumbent=6) == (6, "DKDDK")
    assert align("uuaxa", "ua", EditCosts(), incumbent=5) is None


@pytest.mark.parametrize(
    ("costs", "part_bytes"),
    [(COSTS[0], 4 << 20), (COSTS[0], 13_000), (COSTS[1], 30_000)],
)
def test_repairs_malformed_conversations_regardless_of_part_size(
    spark, many_partitions, messy_rows, costs, part_bytes
):
    turns_df = df_from_tuples(spark, TURNS_SCHEMA, messy_rows).selectExpr(
        "*", "1 AS turns", "2 AS part", "3 AS cost"
    )
    repair = ConversationRepair(turns_df.repartition(3), costs, part_bytes)
    assert_repair_matches_reference(repair, messy_rows, costs)


def test_splits_oversized_conversations_without_data_loss(spark):
    roles = ["user", "assistant", "assistant"]
    rows = [(0, n, roles[n % 3], f"Turn {n % 4000}.") for n in range(6000)]
    rows += [(1, 0, "user", "word " * 4_000_000 + "end."), (1, 1, "assistant", "Yes.")]
    repair = ConversationRepair(df_from_tuples(spark, TURNS_SCHEMA, rows))
    assert_repair_matches_reference(repair, rows)
    assert repair.turns().selectExpr("max(place)").first()[0] < 1024


def test_expected_conversation_without_turns_gets_empty_report(spark):
    repair = ConversationRepair(df_from_tuples(spark, TURNS_SCHEMA, []))
    assert repair.report().collect() == repair.turns().collect() == []
    report_df = repair.report(
        expected=df_from_tuples(spark, "conv_id bigint", [(7,), (7,), (None,)])
    )
    assert collect_sorted_rows(report_df) == [
        (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    ]


def test_rejects_zero_delete_cost(spark):
    with pytest.raises(ValueError, match="can't be free"):
        ConversationRepair(df_from_tuples(spark, TURNS_SCHEMA, []), EditCosts(delete=0))


def test_sample_conversation_repairs_match_reference(spark, sample_export):
    rows = read_table_rows(
        sample_export, "conversations", "conv_id", "turn", "role", "text"
    )
    expected = [
        (conv_id, *report) for conv_id, (report, _) in reference_repairs(rows).items()
    ]
    assert collect_sorted_rows(conversation_repairs(spark, sample_export)) == expected
