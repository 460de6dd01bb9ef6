"""Repairing conversations, so that user and assistant alternate after an optional system turn.

Faults are marked and texts are rebuilt by built-in functions; only a letter per turn goes to the
alignment. An ordinary conversation is shuffled once, as one *part*. A conversation too large for
that is cut into parts by range partitioning, and the parts are aligned side by side.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.llm.tasks import Batches, map_batches, add_library_to_worker_path
from foldersift.llm.turn_alignment import (
    DISCARD,
    START,
    EditCosts,
    Segment,
    EditPath,
    find_cheapest_routes,
    ways_through,
)
from foldersift.operators.joins import skew_join, union_by_name
from foldersift.operators.ordered import running
from foldersift.sources.scratch import save_with_metrics, stage

PART_BYTES = 4 << 20

# What a turn weighs besides its text, so that a part also has few turns.
_TURN_BYTES = 4096

FAULTS = ("blank", "duplicate", "truncated")

_REPAIR_PATHS_DDL = """array<struct<
    exit: string, cost: long, audit: string, initials: string, sources: array<int>>>"""
_REPAIR_PATH_TYPE = pa.struct(
    {
        "exit": pa.string(),
        "cost": pa.int64(),
        "audit": pa.string(),
        "initials": pa.string(),
        "sources": pa.list_(pa.int32()),
    }
)

_TURN_CODES_SQL = f"""array_join(transform(turns, each -> CASE
    WHEN each.fault IN ('blank', 'duplicate') THEN '{DISCARD}'
    WHEN left(each.role, 1) NOT IN ('s', 'u', 'a') THEN IF(each.fault IS NULL, 'o', 'O')
    ELSE IF(each.fault IS NULL, left(each.role, 1), upper(left(each.role, 1)))
END), '')"""

_REPAIRED_TURNS_SQL = """transform(way.sources, (source, at) -> struct(
    get(turns, source).turn AS turn,
    CASE substr(way.initials, at + 1, 1)
        WHEN left(get(turns, source).role, 1) THEN get(turns, source).role
        WHEN 'u' THEN 'user' ELSE 'assistant'
    END AS role,
    coalesce(get(turns, source).text, '') AS text
))"""

_SUMMARY_EXPRS = (
    "array_min(turns.turn) AS first_turn",
    "array_max(turns.turn) AS last_turn",
    "bigint(size(array_distinct(array_compact(turns.turn)))) AS n_numbers",
    *(
        f"bigint(size(filter(turns.fault, each -> each = '{name}'))) AS {name}"
        for name in FAULTS
    ),
    "way.cost",
    "way.audit",
    "array_join(transform(turns.role, role -> rpad(role, 1, ' ')), '') AS initials",
    f"transform({_REPAIRED_TURNS_SQL}, each -> concat(each.role, ':', each.text)) AS lines",
)


class ConversationRepair:
    """The cheapest repair of each conversation in ``(conv_id, turn, role, text)`` rows.

    A turn is *blank* if it has only ASCII white space, else a *duplicate* if its role and text came
    earlier, else *truncated* if it doesn't end in ``.``, ``!`` or ``?``. Blank and duplicate turns
    go. Others are kept, deleted or given to the user or the assistant, and empty turns may be
    inserted, at the given ``costs``. No task holds more of a conversation's texts than
    ``part_bytes`` and one text, however long; that size changes the plan, and never the result.

    Turns are taken by ``turn``, nulls first, and ties by role and text. A null role or text is one
    space, a repeated row is a duplicate, and rows without a ``conv_id`` are left out. Other columns
    are ignored, and the table may be empty.
    """

    def __init__(
        self,
        turns: DataFrame,
        costs: EditCosts = EditCosts(),
        part_bytes: int = PART_BYTES,
    ):
        if min(costs) < 0 or min(costs.delete, costs.insert) < 1:
            raise ValueError(
                "No cost may be negative, and deleting and inserting can't be free"
            )
        add_library_to_worker_path(turns.sparkSession)
        rows = turns.where("conv_id IS NOT NULL").selectExpr(
            "conv_id",
            "bigint(turn) AS turn",
            "make_valid_utf8(coalesce(string(role), ' ')) AS role",
            "make_valid_utf8(coalesce(string(text), ' ')) AS text",
        )
        weight = F.octet_length("text").cast("long") + _TURN_BYTES
        weights = rows.groupBy("conv_id").agg(F.sum(weight).alias("weight"))
        large, seen = save_with_metrics(
            weights.where(F.col("weight") > part_bytes).select("conv_id"),
            stage,
            count="count(*)",
        )
        self._split = None
        if seen["count"]:
            weighed = skew_join(rows, large, "conv_id", "left_semi").withColumn(
                "weight", weight
            )
            self._split = _select_cheapest_paths(
                _split_into_parts(weighed, part_bytes), costs
            )
            rows = skew_join(rows, large, "conv_id", "left_anti")
        whole = _collect_turns(rows).withColumns(
            {"entry": F.lit(START), "is_last": F.lit(True)}
        )
        aligned = _with_repair_paths(whole, costs)
        self._whole = aligned.selectExpr(
            "conv_id", "0L AS part", "turns", "ways[0] AS way"
        )

    def turns(self) -> DataFrame:
        """``(conv_id, part, place, turn, role, text)``: the repaired turns.

        They follow each other by ``part`` and ``place``. An inserted turn has no ``turn`` number.
        """
        parts = union_by_name(
            parts for parts in (self._whole, self._split) if parts is not None
        )
        placed = parts.selectExpr(
            "conv_id", "part", f"posexplode({_REPAIRED_TURNS_SQL}) AS (place, each)"
        )
        return placed.select("conv_id", "part", "place", "each.*")

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)``.

        ``gaps`` counts the missing turn numbers, and ``illegal`` the neighbours whose roles don't
        alternate before the repair. The digest is that of the repaired ``role:text`` lines; it
        can't be split, so the parts of a large conversation stream through it in turn.

        With ``expected``, there is a row for each ``conv_id`` of that table, even without turns.
        """
        summaries = self._whole.selectExpr("conv_id", *_SUMMARY_EXPRS).selectExpr(
            "* EXCEPT (lines)", r"sha2(array_join(lines, '\n'), 256) AS repaired_sha256"
        )
        if self._split is not None:
            parts = _partition_and_sort(
                self._split.selectExpr("conv_id", "part", *_SUMMARY_EXPRS)
            )
            summaries = summaries.union(
                map_batches(parts, _summarize_conversations, summaries.schema.toDDL())
            )
        if expected is not None:
            ids = expected.select("conv_id").dropna().distinct()
            nothing = {
                "audit": "",
                "initials": "",
                "repaired_sha256": hashlib.sha256().hexdigest(),
            }
            summaries = ids.join(summaries, "conv_id", "left")
            summaries = summaries.fillna(nothing | dict.fromkeys([*FAULTS, "cost"], 0))
        missing = "try_add(try_subtract(last_turn, first_turn), 1 - n_numbers)"
        legal = "regexp_count(initials, '[sa](?=u)|u(?=a)')"
        return summaries.selectExpr(
            "conv_id",
            f"IF(first_turn IS NULL, 0, {missing}) AS gaps",
            *FAULTS,
            f"bigint(greatest(length(initials) - 1, 0) - {legal}) AS illegal",
            "cost",
            "audit",
            "repaired_sha256",
        )


def _turn_with_fault_sql(turn: str, is_repeated: str) -> str:
    """SQL for a turn's struct with its first fault added."""
    ending = rf"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM {turn}.text), 1)"
    return f"""struct({turn}.turn AS turn, {turn}.role AS role, {turn}.text AS text, CASE
        WHEN {turn}.text NOT RLIKE r'[^\\x20\\x09-\\x0D]' THEN 'blank'
        WHEN {is_repeated} THEN 'duplicate'
        WHEN {ending} NOT IN ('.', '!', '?') THEN 'truncated'
    END AS fault)"""


def _collect_turns(rows: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` for conversations that are known to fit into one part."""
    said_before = (
        "exists(slice(turns, 1, at), it -> it.text = each.text AND it.role = each.role)"
    )
    marked = _turn_with_fault_sql("each", said_before)
    return (
        rows.groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
                "turns"
            )
        )
        .selectExpr("conv_id", f"transform(turns, (each, at) -> {marked}) AS turns")
    )


def _split_into_parts(rows: DataFrame, part_bytes: int) -> DataFrame:
    """``(conv_id, part, turns, is_last)``. A turn's part follows from the weight before it."""
    told_apart = stage(rows.withColumn("serial", F.monotonically_increasing_id()))
    order = ["turn", "role", "text", "serial"]
    placed = stage(
        running(
            told_apart, ["conv_id"], order, {"position": F.col("weight")}
        ).selectExpr(
            "conv_id",
            f"(position - weight) DIV {part_bytes} AS part",
            "position",
            "struct(turn, role, text) AS each",
            "struct(role, unhex(sha2(text, 256)) AS digest) AS saying",
        )
    )
    firsts = placed.groupBy("conv_id", "saying").agg(
        F.min("position").alias("first_said")
    )
    lasts = placed.groupBy("conv_id").agg(F.max("part").alias("last_part"))
    marked = F.struct(
        "position",
        F.expr(_turn_with_fault_sql("each", "position > first_said")).alias("it"),
    )
    parts = (
        skew_join(placed, firsts, ["conv_id", "saying"])
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(marked))["it"].alias("turns"))
    )
    flagged = skew_join(parts, lasts, "conv_id").withColumn(
        "is_last", F.expr("part = last_part")
    )
    return stage(flagged.drop("last_part"))


def _with_repair_paths(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Add the ``ways`` through each part's ``turns`` from its ``entry`` state."""

    @F.arrow_udf(_REPAIR_PATHS_DDL)
    def ways(codes: pa.Array, entries: pa.Array, are_last: pa.Array) -> pa.Array:
        cases = list(
            zip(*(column.to_pylist() for column in (codes, entries, are_last)))
        )
        numbers = {case: number for number, case in enumerate(dict.fromkeys(cases))}
        found = [
            [
                (*way, _get_source_indices(way.audit))
                for way in ways_through(*case, costs)
            ]
            for case in numbers
        ]
        return pa.array(found, pa.list_(_REPAIR_PATH_TYPE)).take(
            pa.array(map(numbers.get, cases), "int32")
        )

    return parts.withColumn("ways", ways(F.expr(_TURN_CODES_SQL), "entry", "is_last"))


def _get_source_indices(audit: str) -> list[int]:
    """For each repaired turn, the place of the turn that it comes from; -1 if it is inserted."""
    places = iter(range(len(audit)))
    steps = [(edit, -1 if edit == "I" else next(places)) for edit in audit]
    return [place for edit, place in steps if edit != "D"]


def _select_cheapest_paths(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """``(conv_id, part, turns, way)``. Only the ways' costs meet to choose among them."""
    entered = parts.withColumn("entry", F.explode(F.lit([START, *"sua"])))
    options = stage(
        _with_repair_paths(entered, costs).select("conv_id", "part", "entry", "ways")
    )
    prices = options.selectExpr(
        "conv_id", "part", "entry", "ways.exit exits", "ways.cost costs"
    )
    schema = options.selectExpr(
        "conv_id", "part", "entry", "entry AS exit"
    ).schema.toDDL()
    route = map_batches(_partition_and_sort(prices), _route_batches, schema)
    chosen = options.join(route, ["conv_id", "part", "entry"])
    ways = chosen.selectExpr(
        "conv_id", "part", "filter(ways, way -> way.exit = exit)[0] AS way"
    )
    return parts.join(ways, ["conv_id", "part"]).drop("is_last")


def _partition_and_sort(parts: DataFrame) -> DataFrame:
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")


def _iter_conversations(
    batches: Batches,
) -> Iterator[tuple[pa.Schema, object, Iterator[dict]]]:
    """Each conversation's id and rows, one row at a time, after the schema of those rows."""
    rows = (
        (batch.schema, batch.slice(at, 1).to_pylist()[0])
        for batch in batches
        for at in range(len(batch))
    )
    for (schema, conv_id), pairs in groupby(
        rows, lambda pair: (pair[0], pair[1]["conv_id"])
    ):
        yield schema, conv_id, map(itemgetter(1), pairs)


def _route_batches(batches: Batches) -> Batches:
    for schema, conv_id, rows in _iter_conversations(batches):
        numbers = []
        (route,) = find_cheapest_routes(_iter_legs(rows, numbers), START)
        exits = [way.exit for way in route]
        ids = pa.repeat(pa.scalar(conv_id, schema.field("conv_id").type), len(route))
        yield pa.record_batch(
            {
                "conv_id": ids,
                "part": numbers,
                "entry": [START, *exits[:-1]],
                "exit": exits,
            }
        )


def _iter_legs(rows: Iterable[dict], numbers: list[int]) -> Iterator[Segment]:
    """A leg for each part, whose number is noted in ``numbers``."""
    for part, entries in groupby(rows, itemgetter("part")):
        numbers.append(part)
        yield {
            row["entry"]: list(map(EditPath, row["exits"], row["costs"]))
            for row in entries
        }.get


def _summarize_conversations(batches: Batches) -> Batches:
    for schema, conv_id, parts in _iter_conversations(batches):
        total = dict.fromkeys([*FAULTS, "cost", "n_numbers"], 0)
        audits, initials, numbers = [], [], []
        digest, separator = hashlib.sha256(), ""
        for part in parts:
            total = {name: amount + part[name] for name, amount in total.items()}
            if part["n_numbers"]:
                total["n_numbers"] -= numbers[-1:] == [part["first_turn"]]
                numbers = [(numbers or [part["first_turn"]])[0], part["last_turn"]]
            audits.append(part["audit"])
            initials.append(part["initials"])
            for line in part["lines"]:
                digest.update((separator + line).encode())
                separator = "\n"
        total |= dict(zip(("first_turn", "last_turn"), numbers))
        total |= {
            "audit": "".join(audits),
            "initials": "".join(initials),
            "conv_id": conv_id,
        }
        row = pa.RecordBatch.from_pylist([total], schema).drop_columns(
            ["part", "lines"]
        )
        yield row.append_column("repaired_sha256", pa.array([digest.hexdigest()]))
