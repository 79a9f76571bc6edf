"""Repair the structure of conversations at the least cost, by a two-sided search over possible edits.

A repaired conversation is an optional system turn followed by pairs of a user and an assistant turn,
or nothing. The search runs from both ends of the conversation over (turns read, last role written).
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice

from pyspark.sql import DataFrame, functions as F

from contrail.llm.common import map_partitions

# Costs of the edits; a turn that is cut off costs extra unless it is deleted.
REROLE, INSERT, DELETE, CUT_OFF = 3, 3, 4, 3
# Roles by their initials, and those that may follow each; a conversation may end after "" (nothing) or "a".
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
LAST = ("", "a")
NAMES = {"u": "user", "a": "assistant"}

Node = tuple[int, str]
Edit = tuple[str, int, Node]

PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
# Most conversations are short and share few patterns.
REMEMBERED_TURNS = 50


def edits(turns: str, node: Node) -> Iterator[Edit]:
    """Edits possible at ``node``: letter, cost and the node they lead to.

    ``turns`` has a letter for each turn: its role's initial or ``x`` for other roles, in upper case if
    the turn is cut off, or ``-`` if it must go.
    """
    at, last = node
    new = "u" if "u" in FOLLOWING[last] else "a"
    if at < len(turns):
        yield "D", DELETE, (at + 1, last)
        role = turns[at].lower()
        extra = CUT_OFF if turns[at] != role else 0
        if role in FOLLOWING[last]:
            yield "K", extra, (at + 1, role)
        if role != "-":
            yield "R", REROLE + extra, (at + 1, new)
    yield "I", INSERT, (at, new)


def edits_into(turns: str, node: Node) -> Iterator[Edit]:
    """The same edits seen from where they lead to."""
    at, last = node
    for before in FOLLOWING:
        for start in ((at, before), (at - 1, before)):
            if start[0] >= 0:
                yield from ((letter, cost, start) for letter, cost, end in edits(turns, start) if end == node)


class Side:
    """One of the two searches: it settles nodes by cost, and equally cheap ones in the order of the turns."""

    def __init__(self, turns: str, step, starts: Iterable[Node], direction: int):
        self.turns, self.step, self.direction = turns, step, direction
        self.cost: dict[Node, int] = {}
        self.heap = [(0, direction * at, last) for at, last in starts]
        heapq.heapify(self.heap)

    def next_cost(self) -> float:
        while self.heap and (self.direction * self.heap[0][1], self.heap[0][2]) in self.cost:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self, other: Side) -> float:
        """Settle the cheapest open node; gives the least cost of the ways that cross to the ``other`` side here."""
        cost, at, last = heapq.heappop(self.heap)
        node = self.direction * at, last
        self.cost[node] = cost
        crossings = [cost + other.cost[node]] if node in other.cost else []
        for _, more, (to, role) in self.step(self.turns, node):
            if (to, role) in other.cost:
                crossings.append(cost + more + other.cost[to, role])
            if (to, role) not in self.cost:
                heapq.heappush(self.heap, (cost + more, self.direction * to, role))
        return min(crossings, default=float("inf"))


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost, and of the edits with that cost the alphabetically first, a letter each:
    (D)elete, (I)nsert, (K)eep and give another (R)ole."""
    ahead = Side(turns, edits, [(0, "")], 1)
    back = Side(turns, edits_into, [(len(turns), last) for last in LAST], -1)
    least = float("inf")
    # Beyond the first meeting, go on until no crossing with the same cost can be left.
    while ahead.next_cost() + back.next_cost() <= least:
        side, other = (ahead, back) if ahead.next_cost() <= back.next_cost() else (back, ahead)
        least = min(least, side.settle(other))

    # What is left to pay at each node on a cheapest way, from the crossings back to the start.
    left = {node: cost for node, cost in back.cost.items()}
    for node, paid in reversed(ahead.cost.items()):
        if node not in left and any(left.get(to) == least - paid - cost for _, cost, to in edits(turns, node)):
            left[node] = least - paid
    node, audit = (0, ""), []
    while left[node] or node[0] < len(turns):
        letter, cost, to = min(edit for edit in edits(turns, node) if left.get(edit[2]) == left[node] - edit[1])
        audit.append(letter)
        node = to
    return int(least), "".join(audit)


remembered_edits = lru_cache(maxsize=10_000)(cheapest_edits)


def plan_repair(rows: Iterable[tuple]) -> tuple:
    """Faults, cost and edits of one conversation, whose rows are (turn, role, digest of the text, blank, cut off).

    Only the letters and digests are held, never the texts. A row without a digest stands for no turn.
    """
    letters, seen, numbers, faults, illegal, before = [], set(), set(), [0, 0, 0], 0, None
    for turn, role, digest, blank, cut_off in rows:
        if digest is None:
            continue
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        repeated = (role, digest) in seen
        seen.add((role, digest))
        if turn is not None:
            numbers.add(turn)
        for fault, found in enumerate((blank, repeated, cut_off)):
            if found:
                faults[fault] += 1
                break
        letters.append("-" if blank or repeated else initial.upper() if cut_off else initial)
    turns = "".join(letters)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *faults, illegal, *(remembered_edits if len(turns) <= REMEMBERED_TURNS else cheapest_edits)(turns)


def repaired_lines(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[str]:
    """The repaired conversation as ``role:text`` lines; ``audit`` has the edits of its ``turns``."""
    turns, last = iter(turns), ""
    for letter in audit:
        role, text = next(turns) if letter != "I" else ("", "")
        if letter in "RI":
            role = NAMES["u" if "u" in FOLLOWING[last] else "a"]
        if letter != "D":
            last = role[0]
            yield f"{role}:{text}"


def by_conversation(batches: Iterator[tuple]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Sorted rows, read one by one, as (conversation, its rows without the id)."""
    rows = (row for columns in batches for row in zip(*columns))
    return ((key, (row[1:] for row in found)) for key, found in groupby(rows, key=lambda row: row[0]))


def in_lists(rows: Iterator[tuple], size: int = 1_000) -> Iterator[list[tuple]]:
    while some := list(islice(rows, size)):
        yield some


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its faults, the cheapest edits that repair it, and a digest of the result.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns count by number, missing ones first; equal
    numbers by role, then by a digest of the text. Missing roles and texts are read as one space. A turn's
    first fault counts: blank, a duplicate of an earlier role and text, or truncated (its last character is no
    ``.``, ``!`` or ``?``). ``gaps`` are missing numbers, ``illegal`` neighbours whose roles do not follow each other.

    Keeping a turn is free; the other edits cost what the constants say, and blank and duplicate turns must go.
    ``audit`` has a letter for each edit, the alphabetically first of the cheapest ways. ``repaired_sha256`` is
    that of the ``role:text`` lines. Ids in ``conversations`` without turns get zeros and an empty audit; an
    empty table gives no rows. Other columns are not read.

    Texts are only streamed, sorted by conversation; of the longest conversation a task holds some bytes a turn.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"),
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))
    marked = rows.select(
        "conv_id", "turn", "role", "digest", (~F.col("text").rlike("[^ \\t-\\r]")).alias("blank"),
        (~F.col("text").rlike("[.!?][ \\t-\\r]*\\z")).alias("cut_off"),
    )
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        marked = marked.unionByName(ids, allowMissingColumns=True)
    order = ["turn", "role", "digest"]

    def plan(batches: Iterator[tuple]) -> Iterator[list]:
        return in_lists((key, *plan_repair(found)) for key, found in by_conversation(batches))

    plans = map_partitions(marked.repartition("conv_id").sortWithinPartitions("conv_id", *order), plan, PLAN, rows=10_000)

    def write(batches: Iterator[tuple]) -> Iterator[list]:
        def finished() -> Iterator[tuple]:
            for key, found in by_conversation(batches):
                *counts, audit = next(found)[:7]  # the plan comes before the turns
                digest, first = hashlib.sha256(), True
                for line in repaired_lines(audit, (row[-2:] for row in found)):
                    digest.update(("" if first else "\n").encode() + line.encode("utf-8", "surrogatepass"))
                    first = False
                yield key, *counts, audit, digest.hexdigest()

        return in_lists(finished())

    both = plans.withColumn("is_turn", F.lit(False)).unionByName(
        rows.withColumn("is_turn", F.lit(True)), allowMissingColumns=True
    ).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *order)
    return map_partitions(both.select(*plans.columns, "role", "text"), write, PLAN + ", repaired_sha256 string")
