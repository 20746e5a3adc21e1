"""Chat transcripts as training text: the cheapest repair of each conversation's roles, then rendering.

A legal conversation is a path through a small automaton of roles. Where the turns don't follow it, dynamic programming over its
states picks the cheapest mix of merging turns, relabelling them and inserting empty ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfunnel.llm.common import column, read_table
from skyfunnel.session import checkpointed

START = "start"
TOOL = "tool"
ROLES = ("system", "user", "assistant", TOOL)
#: The roles that may follow each state.
NEXT = {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", TOOL), TOOL: ("assistant", TOOL)}
ALIASES = {"human": "user", "prompter": "user", "bot": "assistant", "model": "assistant", "gpt": "assistant", "developer": "system", "function": TOOL}
NAME_UNKNOWN, MERGE, RELABEL, INSERT = 1, 2, 3, 4
END_OF_TURN = "<|end|>\n"
#: What opens a mark of the format, with the backslashes by which texts that hold it are told from real marks.
MARK = re.compile(r"<(\\*)\|")
SCHEMA = "conv_id long, place long, turn long, role string, repair string, rendered string"


@lru_cache(maxsize=16)
def moves(role: str | None) -> dict[tuple[str, str], tuple[int, str]]:
    """The cheapest way to take a turn of ``role`` (None: unknown) from one state to another, as cost and name."""
    found = {}
    for before in NEXT:
        for after in ROLES:
            if after == TOOL and role != TOOL:
                continue  # other turns are never taken for a tool's output
            named = 0 if after == role else RELABEL if role else NAME_UNKNOWN
            options = []
            if after in NEXT[before]:
                options.append((named, "relabel" if named else "keep"))
            if after == before:
                options.append((MERGE + named, "merge"))
            options += [(INSERT + named, f"insert {between}") for between in NEXT[before] if after in NEXT[between]]
            if options:
                found[before, after] = min(options)
    return found


def _advance(costs: dict[str, int], role: str | None) -> dict[str, tuple[int, str, str]]:
    """For each state after a turn: total cost, state before and repair."""
    best: dict[str, tuple[int, str, str]] = {}
    for (before, after), (price, repair) in moves(role).items():
        if before in costs:
            step = (costs[before] + price, before, repair)
            best[after] = min(best.get(after, step), step)
    return best


def path_costs(roles: Iterable[str | None], start: str) -> dict[str, int]:
    """The least cost of repairing ``roles`` from state ``start``, for each state they can end in."""
    costs = {start: 0}
    for role in roles:
        costs = {state: step[0] for state, step in _advance(costs, role).items()}
    return costs


def repaired(roles: list[str | None], start: str = START, end: str | None = None) -> list[tuple[str, str, str]]:
    """State before, state after and repair of each turn on the cheapest path (to ``end``, if given)."""
    costs, steps = {start: 0}, []
    for role in roles:
        steps.append(_advance(costs, role))
        costs = {state: step[0] for state, step in steps[-1].items()}
    state, path = end or min(costs, key=lambda s: (costs[s], s)), []
    for step in reversed(steps):
        _, before, repair = step[state]
        path.append((before, state, repair))
        state = before
    return path[::-1]


def escaped(text: str) -> str:
    """``text`` with a backslash more in all that would read as a mark of the format, so that it can't forge turns."""
    return MARK.sub(r"<\1\\|", text)


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def rendered(text: str, before: str, after: str, repair: str, last: bool) -> str:
    """A turn's part of the rendered conversation; the parts in order make up the whole."""
    text = escaped(text)
    if repair == "merge":
        piece = "\n" + text
    else:
        piece = "" if before == START else END_OF_TURN
        if repair.startswith("insert "):
            piece += f"<|{repair.removeprefix('insert ')}|>\n{END_OF_TURN}"
        piece += f"<|{after}|>\n{text}"
    return piece + END_OF_TURN * last


def _sections(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """The neighbouring rows of each conversation."""
    return groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv_id"])


def _joined_sections(sections: list) -> dict[tuple[int, int | None], tuple[str, str | None, int]]:
    """For conversations that lie in several partitions: state before, state after (None: free) and turns before each section."""
    plan = {}
    for conv_id, found in groupby(sections, key=lambda s: s["conv_id"]):
        parts = list(found)
        if len(parts) == 1:
            continue
        costs, steps = {START: 0}, []
        for part in parts:
            step: dict[str, tuple[int, str]] = {}
            for start, end, price in part["costs"]:
                if start in costs:
                    step[end] = min(step.get(end, (costs[start] + price, start)), (costs[start] + price, start))
            steps.append(step)
            costs = {end: price for end, (price, _) in step.items()}
        end, turns = min(costs, key=lambda s: (costs[s], s)), sum(part["turns"] for part in parts)
        for i, part in reversed(list(enumerate(parts))):
            start, turns = steps[i][end][1], turns - part["turns"]
            plan[part["partition"], conv_id] = (start, end if i < len(parts) - 1 else None, turns)
            end = start
    return plan


def formatted_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, ``turn``, ``role``, ``repair`` and ``rendered`` of each turn.

    ``conversations`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. Turns stand by number, those without one last, and
    equal numbers in the order of the table; repeated rows are turns of their own. A null text counts as empty, a null or
    unknown role takes whichever of the others than ``tool`` is cheapest. Marks of the format inside texts are escaped. The ``rendered`` parts of a conversation, joined by ``place``, are its training text.

    The turns are range-partitioned, so a very long conversation is spread over tasks. Its sections are first summarised by
    the costs between their end states, which settles where each section starts and ends; at most two sections a partition
    reach the driver.
    """
    role = F.lower(F.trim(column("role")))
    for other, name in ALIASES.items():
        role = F.when(role == other, name).otherwise(role)
    turns = conversations.select(
        column("conv_id").cast("long").alias("conv_id"),
        column("turn").cast("long").alias("turn"),
        F.when(role.isin(*ROLES), role).alias("role"),
        F.coalesce(column("text").cast("string"), F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    order = [F.col("conv_id").asc(), F.col("turn").asc_nulls_last(), F.col("row").asc()]
    ordered = checkpointed(turns.repartitionByRange(*order).sortWithinPartitions(*order))

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = []
        for conv_id, rows in _sections(batches):
            roles = [row["role"] for row in rows]
            del ends[1:]
            ends.append((conv_id, roles))
        found = [
            {"partition": TaskContext.get().partitionId(), "conv_id": conv_id, "turns": len(roles), "costs": [(a, b, c) for a in NEXT for b, c in path_costs(roles, a).items()]}
            for conv_id, roles in ends
        ]
        if found:
            kind = pa.struct([("start", pa.string()), ("end", pa.string()), ("cost", pa.int64())])
            costs = pa.array([[dict(zip(("start", "end", "cost"), c, strict=True)) for c in f["costs"]] for f in found], pa.list_(kind))
            ids = [pa.array([f[name] for f in found], pa.int64()) for name in ("partition", "conv_id", "turns")]
            yield pa.RecordBatch.from_arrays([*ids, costs], names=["partition", "conv_id", "turns", "costs"])

    summary = "partition long, conv_id long, turns long, costs array<struct<start:string,end:string,cost:long>>"
    plan = _joined_sections(ordered.select("conv_id", "role").mapInArrow(summarise, summary).orderBy("partition", F.col("conv_id").asc()).collect())

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for conv_id, section in _sections(batches):
            rows = list(section)
            start, end, before = plan.get((TaskContext.get().partitionId(), conv_id), (START, None, 0))
            for i, (row, step) in enumerate(zip(rows, repaired([row["role"] for row in rows], start, end), strict=True)):
                last = end is None and i == len(rows) - 1
                found.append((conv_id, before + i, row["turn"], step[1], step[2], rendered(row["text"], *step, last)))
            if len(found) >= 4096:
                yield _batch(found)
                found = []
        if found:
            yield _batch(found)

    return ordered.select("conv_id", "turn", "role", "text").mapInArrow(render, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 3 + [pa.string()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["conv_id", "place", "turn", "role", "repair", "rendered"])


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn of the conversations, repaired and rendered."""
    return formatted_turns(read_table(spark, folder, "conversations"))
