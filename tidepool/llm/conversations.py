"""Repair of damaged conversations by the cheapest edits.

A conversation in order holds, after an optional system turn, pairs of a user's and an
assistant's turn. Turns can be kept, deleted or given another role, and turns without text
can be inserted. The cheapest costs from every point on come from products of small cost
matrices over spans of 1, 2, 4, ... turns. The edits on cheapest ways form a graph; its
nodes are ranked by the 1, 2, 4, ... letters that follow them, and pointers doubled in the
same steps then lead along the alphabetically least way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.store import saved

#: Delete, insert, keep, change the role.
EDITS = b"DIKR"
DELETE, INSERT, KEEP, CHANGE = range(4)
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, CHANGE: 2}
#: What was written last: nothing yet, a system, user or assistant turn; and what must follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = np.array([USER, USER, ASSISTANT, USER])
#: A turn's symbol is its role (other, system, user, assistant) and four times its fault; one more symbol ends a conversation.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
END = 16
#: Turns whose costs are worked out at once, and the cost of what cannot be done.
BLOCK, NEVER = 1 << 16, 1 << 28
SPACES = " \t\n\v\f\r"
COLUMNS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _edit_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each symbol, state and edit its cost and next state; and for each symbol the cost of each change of state."""
    cost, to = np.full((END + 1, 4, 4), NEVER), np.zeros((END + 1, 4, 4), int)
    cost[:, :, INSERT], to[:, :, INSERT] = COSTS[INSERT], NEXT
    for symbol in range(END):
        role, fault = symbol % 4, symbol // 4
        for state in range(4):
            cost[symbol, state, DELETE], to[symbol, state, DELETE] = COSTS[DELETE], state
            if fault in (SOUND, TRUNCATED):
                cost[symbol, state, CHANGE], to[symbol, state, CHANGE] = COSTS[CHANGE] + fault, NEXT[state]
                if role == NEXT[state] or (role == SYSTEM and state == START):
                    cost[symbol, state, KEEP], to[symbol, state, KEEP] = fault, role
    cost[END, [START, ASSISTANT], DELETE] = 0
    change = np.full((END + 1, 4, 4), NEVER)
    for edit in (DELETE, KEEP, CHANGE):
        for state in range(4):
            np.minimum.at(change, (np.arange(END + 1), state, to[:, state, edit]), cost[:, state, edit])
    for _ in range(2):
        change = np.minimum(change, COSTS[INSERT] + change[:, NEXT])
    return cost, to, np.minimum(change, NEVER)


EDIT_COST, EDIT_TO, STATE_COST = _edit_tables()


def _costs(symbols: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The least cost from before each symbol, and from the end, by state; ``after`` is that at the end."""
    spans = STATE_COST[symbols]
    length = 1
    while length < len(symbols):
        spans[:-length] = np.minimum((spans[:-length, :, :, None] + spans[length:, None, :, :]).min(axis=2), NEVER)
        length *= 2
    return np.concatenate((np.minimum((spans + after).min(axis=2), NEVER), after[None]))


def _least_way(symbols: np.ndarray, costs: np.ndarray, state: int) -> tuple[np.ndarray, int]:
    """The letters of the least cheapest edits from ``state`` on, a line feed ending each conversation; and the last state."""
    at = np.arange(len(symbols))[:, None]
    to = np.stack([(at + (edit != INSERT)) * 4 + EDIT_TO[symbols, :, edit] for edit in range(4)], axis=2)
    cheapest = EDIT_COST[symbols] + costs.ravel()[to] == costs[:-1, :, None]
    cheapest &= costs[:-1, :, None] < NEVER
    last = np.arange(4 * len(symbols), 4 * len(symbols) + 4)
    letter = np.where(cheapest.any(axis=2), cheapest.argmax(axis=2), 4)
    rank = np.concatenate((np.where(symbols[:, None] == END, letter - 5, letter).ravel() + 6, np.zeros(4, int)))
    target = np.take_along_axis(to, np.minimum(letter, 3)[:, :, None], axis=2).ravel()
    pointer, length = np.concatenate((target, last)), 1
    longest = int(np.diff(np.flatnonzero(symbols == END), prepend=-1, append=len(symbols)).max())
    while length < 3 * longest + 3:
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        pointer, length = pointer[pointer], 2 * length
    # Of a node's cheapest edits the least letter comes first, then the rank of what follows it.
    order = np.where(cheapest, np.arange(4) * (rank.max() + 1) + rank[to], 5 * (rank.max() + 1)).argmin(axis=2)
    pointer = np.concatenate((np.take_along_axis(to, order[:, :, None], axis=2).ravel(), last))
    way = np.array([state])
    while way[-1] < last[0]:
        way, pointer = np.concatenate((way, pointer[way])), pointer[pointer]
    end = way[-1] % 4
    way = way[way < last[0]]
    letters = np.frombuffer(EDITS, np.uint8)[order.ravel()[way]]
    return np.where((symbols[way // 4] == END) & (letters == EDITS[DELETE]), ord("\n"), letters).astype(np.uint8), int(end)


def cheapest_edits(symbols: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The least of the cheapest audits of consecutive conversations, each closed by :data:`END`, and their costs."""
    cuts = range(0, len(symbols), BLOCK)
    after = [np.array([0, NEVER, NEVER, NEVER])]
    for cut in reversed(cuts):
        after.append(_costs(symbols[cut : cut + BLOCK], after[-1])[0])
        # Differences alone count, so that sums over many turns stay small.
        after[-1] = np.where(after[-1] < NEVER, after[-1] - after[-1].min(), NEVER)
    after.reverse()
    state, letters = START, []
    for cut, then in zip(cuts, after[1:]):
        part = symbols[cut : cut + BLOCK]
        found, state = _least_way(part, _costs(part, then), state)
        letters.append(found)
    letters = np.concatenate(letters) if letters else np.empty(0, np.uint8)
    # A deleted turn is never charged for being truncated.
    taken = np.flatnonzero(letters != EDITS[INSERT])
    price = np.zeros(256, int)
    price[list(EDITS)] = [COSTS[edit] for edit in range(4)]
    cost = price[letters]
    cost[taken] += (symbols // 4 == TRUNCATED) & (letters[taken] != EDITS[DELETE])
    starts = np.concatenate(([0], np.flatnonzero(letters == ord("\n")) + 1))[:-1]
    return letters.tobytes().decode().split("\n")[:-1], np.add.reduceat(cost, starts) if len(starts) else cost


def _diagnose(rows: pa.Table) -> pa.RecordBatch:
    """Counts and audits of whole conversations, given as sorted rows ``conv_id``, ``turn``, ``copies``, ``symbol``."""
    first = np.flatnonzero(_starts(rows.column("conv_id")))
    copies, symbol = rows.column("copies").to_numpy(), rows.column("symbol").to_numpy()
    symbols, place = np.repeat(symbol, copies), np.cumsum(copies) - copies
    again = np.ones(len(symbols), bool)
    again[place] = False
    again &= symbols // 4 != BLANK
    symbols[again] = symbols[again] % 4 + 4 * DUPLICATE
    at = place[first]
    faults, roles = symbols // 4, symbols % 4
    fits = ((roles[:-1] == SYSTEM) & (roles[1:] == USER)) | ((roles[:-1] == USER) & (roles[1:] == ASSISTANT)) | ((roles[:-1] == ASSISTANT) & (roles[1:] == USER))
    illegal = np.concatenate(([0], ~fits)).astype(int)
    illegal[at] = 0
    turns = rows.column("turn").combine_chunks()
    known = turns.is_valid().to_numpy(zero_copy_only=False)
    turn = turns.fill_null(0).to_numpy()
    new = known.copy()
    new[1:] &= (turn[1:] != turn[:-1]) | ~known[:-1]
    new[first] = known[first]
    span = np.maximum.reduceat(np.where(known, turn, np.iinfo(np.int64).min), first) - np.minimum.reduceat(np.where(known, turn, np.iinfo(np.int64).max), first)
    distinct = np.add.reduceat(new.astype(int), first)
    audits, cost = cheapest_edits(np.insert(symbols, np.append(at[1:], len(symbols)), END))
    counts = [np.add.reduceat((faults == fault).astype(int), at) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    columns = [np.where(distinct > 0, span + 1 - distinct, 0), *counts, np.add.reduceat(illegal, at), cost]
    names = ["conv_id", *(c.split()[0] for c in COLUMNS.split(", "))]
    return pa.RecordBatch.from_arrays([rows.column("conv_id").take(pa.array(first)).combine_chunks(), *(pa.array(c, pa.int64()) for c in columns), pa.array(audits)], names)


def _starts(ids: pa.ChunkedArray) -> np.ndarray:
    """Which rows have another ``conv_id`` than the row before them."""
    valid, value = ids.is_valid().to_numpy(), ids.fill_null(0).to_numpy()
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (valid[1:] != valid[:-1])
    return new


def _ordered(turns: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The rows with nulls in role and text as empty text, and their order within a conversation."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    same = F.md5(F.concat(F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.lit(":"), F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"), F.left(text, F.lit(32)).alias("opening"), F.unhex(same).alias("same"))
    return rows, ["turn", "role", "opening", "same"]


def diagnose(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation (see :func:`repair`), one row per ``conv_id``."""
    rows, order = _ordered(turns)
    end = F.right(F.rtrim(F.col("text"), F.lit(SPACES)), F.lit(1))
    fault = F.when(end == "", BLANK).when(end.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    role = F.coalesce(F.element_at(F.create_map(*(F.lit(x) for x in ("s", SYSTEM, "u", USER, "a", ASSISTANT))), F.left("role", F.lit(1))), F.lit(0))
    # Equal rows come as one with their number.
    rows = rows.select("conv_id", *order, fault.alias("fault"), role.alias("initial")).groupBy("conv_id", *order, "fault", "initial").agg(F.count("*").alias("copies"))
    turn = F.struct(F.col("turn").isNotNull(), "turn")
    rows = saved(rows, "turn-faults")
    earliest = rows.groupBy("same").agg(F.min(turn).alias("earliest"))
    fault = F.when((turn > F.col("earliest")) & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    rows = rows.join(earliest, "same").withColumn("symbol", (F.col("initial") + 4 * fault).cast("long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= BLOCK:
                table = pa.Table.from_batches(held)
                last = int(np.flatnonzero(_starts(table.column("conv_id")))[-1])
                if last:
                    yield _diagnose(table.slice(0, last))
                held = table.slice(last).to_batches()
                # Look again only when as much has come as is held: a long conversation is then scanned a few times.
                size = min(0, BLOCK - (len(table) - last))
        if held:
            yield _diagnose(pa.Table.from_batches(held))

    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", *order).select("conv_id", "turn", "copies", "symbol")
    return rows.mapInArrow(run, f"conv_id long, {COLUMNS}")


class _Writer:
    """Applies the audit of one conversation to its turns as they come, and hashes the result."""

    def __init__(self, facts: dict) -> None:
        self.facts, self.hash, self.at, self.state, self.empty = facts, hashlib.sha256(), 0, START, True

    def _write(self, role: str, text: str) -> None:
        self.hash.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def _write_next(self, text: str) -> None:
        self.state = int(NEXT[self.state])
        self._write("user" if self.state == USER else "assistant", text)

    def _insert(self) -> None:
        while self.facts["audit"][self.at : self.at + 1] == "I":
            self._write_next("")
            self.at += 1

    def add(self, role: str, text: str) -> None:
        self._insert()
        edit = self.facts["audit"][self.at]
        self.at += 1
        if edit == "K":
            self._write(role, text)
            self.state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
        elif edit == "R":
            self._write_next(text)

    def result(self) -> dict:
        self._insert()
        return {**self.facts, "repaired_sha256": self.hash.hexdigest()}


def repair(turns: DataFrame) -> DataFrame:
    """Faults of each conversation, and its cheapest edits into a well-formed one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows of a conversation are taken by turn, nulls
    first, then by role, text opening and a hash. A null role or text counts as empty. Returns per
    ``conv_id`` (null is one as well): ``gaps``, missing turn numbers; how many turns are ``blank``, ``duplicate``
    or ``truncated`` (the first that applies); ``illegal``, neighbours whose roles do not follow each
    other; ``cost`` and ``audit`` of the edits (D delete, I insert, K keep, R change the role; the least in the
    alphabet among equals); and ``repaired_sha256``, the hash of the repaired ``role:text`` lines.

    A conversation of any length is read as a stream, once without its texts and once with them; a task
    holds some tens of bytes for each of its turns. No rows, no result.
    """
    rows, order = _ordered(turns)
    audits = saved(diagnose(turns), "audits")
    names = audits.columns
    both = rows.unionByName(audits, allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order).select(*names, "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["audit"] is None:
                    writer.add(row["role"], row["text"])
                else:
                    if writer:
                        done.append(writer.result())
                    writer = _Writer({name: row[name] for name in names})
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if writer:
            yield pa.RecordBatch.from_pylist([writer.result()])

    return both.mapInArrow(run, f"conv_id long, {COLUMNS}, repaired_sha256 string")
