"""Faults of chat conversations, and the cheapest edits that mend their structure.

A well-formed conversation is empty, or an optional system turn followed by
pairs of user and assistant turns.  Turns can be kept, given the role user or
assistant, or deleted, and empty user or assistant turns can be inserted.  Blank
and repeated turns must be deleted; one that ends without ``.``, ``!`` or ``?``
costs extra if it stays.  The audit of a conversation is the cheapest sequence
of edits, the first in alphabetical order where several cost the same.

Each turn leaves Spark's tasks as one character, and a dynamic programme runs
over these characters.  Its partial audits are persistent: linked nodes share
their beginnings.  Every node knows the ancestors 1, 2, 4, ... edits back and a
rolling hash of all letters up to it, so two audits of equal cost are compared
by a binary search for their longest common beginning.  Equal hashes are
verified letter by letter back to the node that both share.

Turns are ordered by ``turn``, nulls first, then role and text, so repeated turn
numbers keep a fixed order.  Null roles and texts count as one space.  Rows
without ``conv_id`` belong to no conversation and are left out.  Repeated rows
count as repeated turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLES = {"u": "user", "a": "assistant"}
#: Role initials that may follow each last one; "" is the beginning.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: What a turn that must go looks like to the dynamic programme.
FAULTY = "d"
WHITE_SPACE = " \t\n\x0b\f\r"
BASE, MODULUS = 1_000_003, 2**61 - 1


class Edit:
    """The last edit of a partial audit; its ancestors are the edits before it."""

    __slots__ = ("letter", "role", "size", "digest", "back")

    def __init__(self, letter: str = "", role: str = "", before: Edit | None = None):
        self.letter, self.role = letter, role
        self.size = before.size + 1 if before else 0
        self.digest = (before.digest * BASE + ord(letter)) % MODULUS if before else 0
        self.back = [before] if before else []
        while self.back and len(self.back[-1].back) >= len(self.back):
            self.back.append(self.back[-1].back[len(self.back) - 1])

    def ancestor(self, size: int) -> Edit:
        """The edit that ends the first ``size`` letters."""
        node = self
        while node.size > size:
            node = node.back[(node.size - size).bit_length() - 1]
        return node


def same_letters(a: Edit, b: Edit) -> bool:
    """Whether two audits of equal length have the same letters."""
    if a.digest != b.digest:
        return False
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.back[0], b.back[0]
    return True


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the letters of ``a`` stand before those of ``b`` in alphabetical order."""
    size = min(a.size, b.size)
    x, y = a.ancestor(size), b.ancestor(size)
    if same_letters(x, y):
        return a.size < b.size
    step = len(x.back) - 1
    while step >= 0:
        if step < len(x.back) and not same_letters(x.back[step], y.back[step]):
            x, y = x.back[step], y.back[step]
        else:
            step -= 1
    return x.letter < y.letter


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: str) -> tuple[int, list[tuple[str, str]]]:
    """The cost, and the letter and new role initial of each edit, for one character a turn.

    A character is the role's initial, in upper case if the text is truncated,
    or ``FAULTY``.
    """
    best: dict[str, tuple[int, Edit]] = {"": (0, Edit())}

    def offer(table: dict[str, tuple[int, Edit]], last: str, cost: int, letter: str, role: str, before: Edit) -> bool:
        if last in table and cost > table[last][0]:
            return False
        node = Edit(letter, role, before)
        if last in table and cost == table[last][0] and not comes_first(node, table[last][1]):
            return False
        table[last] = cost, node
        return True

    def insert(table: dict[str, tuple[int, Edit]]) -> None:
        changed = True
        while changed:
            changed = False
            for last, (cost, node) in list(table.items()):
                for role in ROLES:
                    if role in FOLLOWS[last]:
                        changed |= offer(table, role, cost + INSERT, "I", role, node)

    insert(best)
    for turn in turns:
        after: dict[str, tuple[int, Edit]] = {}
        for last, (cost, node) in best.items():
            offer(after, last, cost + DELETE, "D", "", node)
            if turn == FAULTY:
                continue
            stays = cost + (TRUNCATED if turn.isupper() else 0)
            for role in FOLLOWS[last]:
                if role == turn.lower():
                    offer(after, role, stays, "K", role, node)
                if role in ROLES:
                    offer(after, role, stays + RELABEL, "R", role, node)
        insert(after)
        best = after
    cost, node = best[COMPLETE[0]]
    for last in COMPLETE[1:]:
        if last in best and (best[last][0] < cost or best[last][0] == cost and comes_first(best[last][1], node)):
            cost, node = best[last]
    edits = []
    while node.size:
        edits.append((node.letter, node.role))
        node = node.back[0]
    return cost, edits[::-1]


def _placed_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their place in the conversation and the first fault of each."""
    text = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", text("role"), text("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    place = turns.withColumn("place", F.row_number().over(in_order))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(seen, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return place.withColumn("fault", fault)


def _edits(placed: DataFrame) -> DataFrame:
    """Fault counts of each conversation, with the cost and the list of its edits."""
    before = Window.partitionBy("conv_id").orderBy("place")
    initial = F.left("role", F.lit(1))
    pair = F.concat(F.lag(initial).over(before), initial)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), FAULTY).otherwise(
        F.when(initial.isin("s", "u", "a"), F.when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))
        .otherwise(F.when(F.col("fault") == "truncated", "X").otherwise("x"))
    )
    turns = placed.select(
        "conv_id", "turn", "place", "fault", symbol.alias("symbol"),
        (~pair.isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(before))).alias("new_turn"),
    )
    faults = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", "symbol"))).alias("symbols"),
    )
    kind = pa.struct([("cost", pa.int64()), ("edits", pa.list_(pa.struct([("letter", pa.string()), ("role", pa.string())])))])

    @F.arrow_udf("struct<cost bigint, edits array<struct<letter string, role string>>>")
    def mended(turns: pa.Array) -> pa.Array:
        found = [cheapest_edits(t) for t in turns.to_pylist()]
        return pa.array([(c, [dict(zip(("letter", "role"), e)) for e in edits]) for c, edits in found], kind)

    text = F.array_join(F.transform("symbols", lambda s: s["symbol"]), "")
    return faults.withColumn("mended", mended(text)).select("*", "mended.*").drop("symbols", "mended")


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest audit of each conversation of ``conv_id, turn, role, text``.

    Returns ``conv_id, gaps`` (missing turn numbers), ``blank, duplicate,
    truncated`` (turns by their first fault), ``illegal`` (neighbours whose roles
    don't fit), ``cost`` and ``audit``: K, R, D and I for turns kept, given
    another role, deleted and inserted.
    """
    edits = _edits(_placed_turns(conversations))
    return edits.withColumn("audit", F.array_join(F.transform("edits", lambda e: e["letter"]), "")).drop("edits")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The turns of ``conv_id, turn, role, text`` after their cheapest edits.

    Returns ``conv_id, place`` (order within the conversation, with gaps where
    turns were deleted), ``edit, role, text``.  A conversation that loses all its
    turns has no rows.
    """
    placed = _placed_turns(conversations)
    # An edit other than an insertion belongs to the next turn in order.
    taken = F.transform("edits", lambda e: F.when(e["letter"] == "I", 0).otherwise(1))
    steps = _edits(placed).select("conv_id", F.posexplode(F.arrays_zip("edits", taken.alias("taken"))).alias("place", "step"))
    upto = F.sum("step.taken").over(Window.partitionBy("conv_id").orderBy("place"))
    steps = steps.select(
        "conv_id", "place", F.col("step.edits.letter").alias("edit"), F.col("step.edits.role").alias("initial"),
        F.when(F.col("step.taken") == 1, upto).alias("source"),
    )
    own = placed.select("conv_id", F.col("place").alias("source"), "role", "text")
    new_role = F.when(F.col("initial") == "u", ROLES["u"]).otherwise(ROLES["a"])
    return steps.where("edit != 'D'").join(own, ["conv_id", "source"], "left").select(
        "conv_id", "place", "edit",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(new_role).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def digest_conversations(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines: ``conv_id, sha256``.

    Lines are hashed as they stream by, so a conversation never has to fit into
    memory.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        row = lambda: pa.record_batch([pa.array([current]), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])
        for batch in batches:
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != current or digest is None:
                    if digest:
                        yield row()
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
        if digest:
            yield row()

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", "role", "text").mapInArrow(hashed, "conv_id long, sha256 string")
