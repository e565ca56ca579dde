"""Repairs the turn order of conversations with as little editing as possible.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn. Turns can be kept, given another role, deleted or added, each at a cost. The cheapest
repair is a shortest path through four states, found backwards from the end:

1. Conversations are cut into chunks of turns. A chunk doesn't wait for what follows it: it starts
   from a guessed vector of costs, one for each state. Other vectors that can arise at its end
   are then run only until they differ from the first run by a constant; from there on both agree.
2. The chunks' results are stitched together from the end, which gives each chunk its true costs.
3. Following those costs forwards gives the edits, again in all chunks at once.

Only a summary of each chunk is brought together for a conversation, so one that holds a large share
of all turns is still repaired in parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.llm.tables import small_side, texts_of
from placetrail.session import keep

# Turns, and characters of text, in a chunk.
CHUNK, CHUNK_CHARS = 256, 4 << 20

WHITE = " \t\n\x0b\f\r"

# Costs of the edits; a turn that breaks off costs more unless it is deleted.
DELETE, ADD, RENAME, BROKEN = 4, 3, 3, 3

# States: 0 nothing yet, 1 after a system turn, 2 after a user turn, 3 after an assistant turn.
# Initials of roles: 0 system, 1 user, 2 assistant, 3 any other.
ROLES = {2: "user", 3: "assistant"}
# The state that an added or renamed turn leads to, and those that kept turns lead to.
NEXT = (2, 2, 3, 2)
KEPT = {(0, 0): 1, (1, 0): 2, (1, 1): 2, (1, 3): 2, (2, 2): 3}
LEGAL = {(0, 1), (1, 2), (2, 1)}
# Costs of ending a conversation in each state: what is missing is added.
END = (0, 2 * ADD, ADD, 0)

# A turn's code is its role's initial, and four times its fault: 0 none, 1 broken off, 2 has to go.
CODES = range(12)

Costs = tuple[int, int, int, int]


def _steps(after: Costs, code: int, state: int) -> dict[str, tuple[int, int]]:
    """What can be done with a turn: the state each edit leads to, and its cost with all that follows."""
    initial, fault = code % 4, code // 4
    found = {"D": (state, DELETE + after[state])}
    if fault < 2:
        if (kept := KEPT.get((initial, state))) is not None:
            found["K"] = kept, BROKEN * fault + after[kept]
        found["R"] = NEXT[state], RENAME + BROKEN * fault + after[NEXT[state]]
    return found


@lru_cache(maxsize=None)
def _exact_before(after: Costs, code: int) -> Costs:
    """Costs from before a turn on, turns added in front of it included."""
    at = [min(cost for _, cost in _steps(after, code, state).values()) for state in range(4)]
    return tuple(min(at[s], ADD + at[NEXT[s]], 2 * ADD + at[NEXT[NEXT[s]]]) for s in range(4))


@lru_cache(maxsize=None)
def costs_before(after: Costs, code: int) -> Costs:
    """Costs from before a turn on, less their common part."""
    exact = _exact_before(after, code)
    return tuple(c - min(exact) for c in exact)


@lru_cache(maxsize=None)
def edits_at(after: Costs, code: int, state: int) -> tuple[str, int]:
    """The cheapest edits up to and with a turn, first in the alphabet among equals, and the state after it."""
    exact, edits = _exact_before(after, code), ""
    while True:
        found = {edit: to for edit, (to, cost) in _steps(after, code, state).items() if cost == exact[state]}
        if "D" not in found and ADD + exact[NEXT[state]] == exact[state]:
            edits, state = edits + "I", NEXT[state]
        else:
            edit = min(found)
            return edits + edit, found[edit]


@lru_cache(maxsize=None)
def boundaries() -> list[Costs]:
    """All cost vectors that can arise between two turns; the end of a conversation comes first."""
    found = [END]
    for costs in found:
        found += dict.fromkeys(c for code in CODES if (c := costs_before(costs, code)) not in found)
    return found


def costs_within(codes: bytes, after: Costs) -> list[Costs]:
    """The costs before each turn of a chunk and after its last."""
    found = [after]
    for code in reversed(codes):
        found.append(costs_before(found[-1], code))
    return found[::-1]


def costs_at_start(codes: bytes) -> list[int]:
    """For each vector that can stand at the chunk's end, the one at its start (places in ``boundaries``)."""
    guessed, place = costs_within(codes, END), {c: i for i, c in enumerate(boundaries())}
    out = []
    for costs in boundaries():
        at = len(codes)
        while at and costs != guessed[at]:
            at -= 1
            costs = costs_before(costs, codes[at])
        out.append(place[guessed[0] if at else costs])
    return out


def _trace(codes: bytes, after: Costs, state: int) -> tuple[list[str], int]:
    """The edits at each turn of a chunk, and the state at its end."""
    costs, edits = costs_within(codes, after), []
    for i, code in enumerate(codes):
        own, state = edits_at(costs[i + 1], code, state)
        edits.append(own)
    return edits, state


def checked_turns(turns: DataFrame) -> DataFrame:
    """The turns with ``fault``: the first that holds of blank, duplicate and truncated, or null.

    A turn is a duplicate if its conversation has an earlier one with the same role and text, and
    truncated if it doesn't end in a full stop, exclamation or question mark. Turns are ordered by
    ``turn``, nulls first, then by role and text. Null roles and texts are empty.
    """
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    # Rows are stored with their numbers, as a second reading could number them differently.
    rows = keep(rows.withColumns({"same": F.xxhash64("role", "text"), "row": F.monotonically_increasing_id()}))
    repeated = rows.groupBy("conv_id", "same").agg(F.min(F.struct("turn", "row")).alias("first"), F.count("*").alias("n")) \
        .where("n > 1").select(F.col("conv_id").alias("of"), "same", F.col("first.row").alias("first"))
    repeated = small_side(keep(repeated), 32)
    both = rows.join(repeated, rows["conv_id"].eqNullSafe(repeated["of"]) & (rows["same"] == repeated["same"]), "left")
    ends = F.rtrim("text", F.lit(WHITE))
    fault = F.when(ends == "", "blank").when(F.col("row") != F.col("first"), "duplicate") \
        .when(~F.right(ends, F.lit(1)).isin(".", "!", "?"), "truncated")
    return both.select("conv_id", "turn", "role", "text", rows["same"], "row", fault.alias("fault"))


CHUNKS = "conv_id bigint, place bigint, codes binary, roles array<string>, texts array<string>"
CHUNK_ROWS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("codes", pa.binary()), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))])


def _chunks(turns: DataFrame, size: int) -> DataFrame:
    """Consecutive turns of one conversation, in order by ``place``."""
    order = ["conv_id", "turn", "role", "same", "row"]
    coded = turns.select(*order, "text", (
        F.when(F.col("fault").isin("blank", "duplicate"), 8).when(F.col("fault") == "truncated", 4).otherwise(0)
        + F.when(F.startswith("role", F.lit("s")), 0).when(F.startswith("role", F.lit("u")), 1)
        .when(F.startswith("role", F.lit("a")), 2).otherwise(3)).alias("code"))
    dealt = coded.repartitionByRange(*order).sortWithinPartitions(*order)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, current, codes, roles, texts, chars = TaskContext.get().partitionId() << 32, None, bytearray(), [], [], 0

        for batch in batches:
            done = []
            for conv_id, code, role, text in zip(batch.column("conv_id").to_pylist(), batch.column("code").to_pylist(), texts_of(batch, "role"), texts_of(batch)):
                if codes and (conv_id != current or len(codes) >= size or chars > CHUNK_CHARS):
                    done.append(dict(conv_id=current, place=place, codes=bytes(codes), roles=roles, texts=texts))
                    place, codes, roles, texts, chars = place + 1, bytearray(), [], [], 0
                current = conv_id
                codes.append(code)
                roles.append(role)
                texts.append(text)
                chars += len(text)
            if done:
                yield pa.RecordBatch.from_pylist(done, CHUNK_ROWS)
        if codes:
            yield pa.RecordBatch.from_pylist([dict(conv_id=current, place=place, codes=bytes(codes), roles=roles, texts=texts)], CHUNK_ROWS)

    return dealt.select(F.col("conv_id").cast("bigint").alias("conv_id"), "code", "role", "text").mapInArrow(cut, CHUNKS)


def _stitched(chunks: DataFrame) -> DataFrame:
    """``place``, ``after`` (the costs at the chunk's end, a place in ``boundaries``), ``state`` (at its
    start) and ``last``, for the chunks of conversations with several; one row for each chunk."""
    several = small_side(chunks.groupBy(F.col("conv_id").alias("of")).agg(F.count("*").alias("n")).where("n > 1"), 16)
    long = keep(chunks.select("conv_id", "place", "codes").join(several, F.col("conv_id").eqNullSafe(F.col("of")), "left_semi"))

    def backwards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows[["conv_id", "place"]].assign(starts=[costs_at_start(c) for c in rows["codes"]])

    def from_end(rows: pd.DataFrame) -> pd.DataFrame:
        rows, after, at = rows.sort_values("place", ascending=False), [], 0
        for starts in rows["starts"]:
            after.append(at)
            at = int(starts[at])
        return rows[["conv_id", "place"]].assign(after=after)

    starts = long.mapInPandas(backwards, "conv_id bigint, place bigint, starts array<int>")
    ends = keep(starts.groupBy("conv_id").applyInPandas(from_end, "conv_id bigint, place bigint, after int"))

    def forwards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            states = [[_trace(c, boundaries()[a], s)[1] for s in range(4)] for c, a in zip(rows["codes"], rows["after"])]
            yield rows[["conv_id", "place", "after"]].assign(states=states)

    def from_start(rows: pd.DataFrame) -> pd.DataFrame:
        rows, before, state = rows.sort_values("place"), [], 0
        for states in rows["states"]:
            before.append(state)
            state = int(states[state])
        return rows[["place", "after"]].assign(state=before, last=rows["place"] == rows["place"].max())

    traced = long.join(small_side(ends.select("place", "after"), 12), "place") \
        .mapInPandas(forwards, "conv_id bigint, place bigint, after int, states array<int>")
    return keep(traced.groupBy("conv_id").applyInPandas(from_start, "place bigint, after int, state int, last boolean"))


def _repaired(turns: DataFrame, size: int) -> DataFrame:
    """The chunks with ``edits``, one letter for each turn that stays, goes or is added, and the ``roles``
    and ``texts`` that belong to them."""
    chunks = keep(_chunks(turns, size))
    placed = chunks.join(small_side(_stitched(chunks), 17), "place", "left").select(
        "conv_id", "place", "codes", "roles", "texts", F.coalesce("after", F.lit(0)).alias("after"),
        F.coalesce("state", F.lit(0)).alias("state"), F.coalesce("last", F.lit(True)).alias("last"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                found, end = _trace(row["codes"], boundaries()[row["after"]], row["state"])
                state, edits, roles, texts = row["state"], "", [], []
                # Turns that are missing at the end are added behind the last one.
                found.append("I" * (END[end] // ADD) if row["last"] else "")
                for i, own in enumerate(found):
                    for edit in own:
                        if edit in "IR":
                            state = NEXT[state]
                        elif edit == "K":
                            state = KEPT[row["codes"][i] % 4, state]
                        roles.append(ROLES[state] if edit in "IR" else row["roles"][i])
                        texts.append("" if edit == "I" else row["texts"][i])
                    edits += own
                done.append({"conv_id": row["conv_id"], "place": row["place"], "codes": row["codes"], "roles": roles, "texts": texts, "edits": edits})
            yield pa.RecordBatch.from_pylist(done, CHUNK_ROWS.append(pa.field("edits", pa.string())))

    return placed.mapInArrow(repair, f"{CHUNKS}, edits string")


def repair_turns(turns: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The turns of repaired conversations, with what was done to each.

    Takes ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; see ``checked_turns`` for faults and
    order. Blank and duplicate turns are always deleted. Returns ``conv_id``, ``place`` and ``at``,
    which together give the order, ``edit`` (K kept, R other role, D deleted, I added), ``role`` and
    ``text``; deleted turns are listed as they were. Null ids are one conversation.
    """
    found = _repaired(checked_turns(turns), chunk)
    each = F.posexplode(F.arrays_zip(F.split("edits", "").alias("edit"), F.col("roles").alias("role"), F.col("texts").alias("text")))
    return found.select("conv_id", "place", each.alias("at", "one")).select("conv_id", "place", "at", "one.edit", "one.role", "one.text")


REPORT = pa.schema([("conv_id", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])


class _Report:
    """Running totals of one conversation, chunk by chunk."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.illegal, self.cost, self.audit = conv_id, 0, 0, []
        self.before, self.text, self.empty = None, hashlib.sha256(), True

    def add(self, row: dict) -> None:
        codes, at = row["codes"], 0
        for code in codes:
            initial = code % 4
            self.illegal += self.before is not None and (self.before, initial) not in LEGAL
            self.before = initial
        for edit, role, text in zip(row["edits"], row["roles"], row["texts"]):
            self.cost += {"D": DELETE, "I": ADD, "R": RENAME, "K": 0}[edit]
            if edit != "I":
                self.cost += BROKEN * (edit != "D" and codes[at] // 4)
                at += 1
            if edit != "D":
                self.text.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
                self.empty = False
        self.audit.append(row["edits"])

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.text.hexdigest()}


def repair_report(turns: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Faults, cost and edits of each conversation, and a digest of its repaired text.

    One row for each ``conv_id``: ``gaps`` (numbers missing between its first and last turn), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles may not follow each other),
    ``cost``, ``audit`` (see ``repair_turns``; the first in the alphabet of the cheapest) and
    ``repaired_sha256`` of the lines ``role:text``. A digest needs the text in order, so chunks
    stream through one task for each conversation, which holds one chunk at a time.
    """
    checked = keep(checked_turns(turns))
    by_turn = checked.groupBy("conv_id", "turn").agg(
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    faults = by_turn.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: _Report | None = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or row["conv_id"] != current.conv_id:
                    done += [current.row()] if current else []
                    current = _Report(row["conv_id"])
                current.add(row)
            if done:
                yield pa.RecordBatch.from_pylist(done, REPORT)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], REPORT)

    edited = _repaired(checked, chunk).repartition("conv_id").sortWithinPartitions("conv_id", "place") \
        .mapInArrow(report, "conv_id bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string")
    faults = faults.withColumnRenamed("conv_id", "of")
    return edited.join(faults, edited["conv_id"].eqNullSafe(faults["of"])).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
