"""Repairs the structure of conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant in turn, ending with the assistant.
Turns are kept, given another role, deleted or put in. What a turn does to a conversation depends only on its role
and its faults, so conversations become short strings over nine symbols. A grammar (pairs of symbols that
recur become one new symbol, the most frequent first) writes these strings compactly. Every symbol has one
table: the cheapest edits that lead from each state of the conversation to each other one. A
rule's table is the min-plus product of its two parts, worked out once for all conversations that share it. The edits
themselves stay ropes: a table remembers the state between its parts, and only the edits wanted are written out.

Conversations are cut wherever a range partition ends, so one with very many turns is solved by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapidary.llm.joins import if_small, stored
from lapidary.session import ensure_checkpoint_dir

#: States: nothing yet, after the system's turn, after a user's, after an assistant's. FOLLOWS: state after the turn that may come next.
STATES, FOLLOWS = 4, [2, 2, 3, 2]
#: State that a kept turn leads to, by its role's initial and the state before.
KEEPS = {"s": [1, None, None, None], "u": [2, 2, None, 2], "a": [None, None, 3, None], "": [None] * 4}
#: Turns to put in at the end, by state, before the conversation is sound.
MISSING = [0, 2, 1, 0]
#: Symbols: initial by place in INITIALS, 4 more if truncated; LOST must be deleted.
INITIALS, LOST = "sua", 8
#: Costs of putting a turn in, of another role, of deletion, of keeping a truncated turn; and more than any repair costs.
INSERT, REROLE, DELETE, TRUNCATED, FAR = 2, 2, 3, 1, 1 << 40
#: Symbols that are solved with one grammar, and rounds that look for pairs that recur.
SOLVED_TOGETHER, PAIRING_ROUNDS = 1 << 18, 64
#: Characters that aren't text, and the ends of a whole sentence.
SPACE, SENTENCE_ENDS = " \t\n\x0b\x0c\r", [".", "!", "?"]


def symbol_edits(symbol: int) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest edits of one turn, by state before and after it: turns put in before it, then what becomes of it."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    extra = TRUNCATED if 4 <= symbol < LOST else 0
    for start in range(STATES):
        state = start
        for added in range(3):
            after = {"D": (state, DELETE)}
            if symbol != LOST:
                after["R"] = FOLLOWS[state], REROLE + extra
                after["K"] = KEEPS[INITIALS[symbol % 4 : symbol % 4 + 1]][state], extra
            for letter, (end, cost) in after.items():
                if end is not None:
                    edit = added * INSERT + cost, "I" * added + letter
                    best[start, end] = min(best.get((start, end), edit), edit)
            state = FOLLOWS[state]
    return best


class Grammar:
    """Symbols with their tables; all after the first nine stand for two earlier ones.

    Strings of edits end with the edit of a turn, so none is the start of another, and their ASCII
    order is settled part by part: ``order`` holds it for the edits that leave one state.
    """

    def __init__(self):
        self.letters: dict[tuple[int, int, int], str] = {}
        self.cost, self.order = (np.full((LOST + 1, STATES, STATES), fill, np.int64) for fill in (FAR, STATES))
        for symbol in range(LOST + 1):
            edits = symbol_edits(symbol)
            for (start, end), (cost, letters) in edits.items():
                self.letters[symbol, start, end] = letters
                self.cost[symbol, start, end] = cost
                self.order[symbol, start, end] = sum(other < letters for (s, _), (_, other) in edits.items() if s == start)
        self.parts, self.via = np.zeros((LOST + 1, 2), np.int64), np.zeros((LOST + 1, STATES, STATES), np.int64)

    def _add(self, left: np.ndarray, right: np.ndarray) -> None:
        """One symbol for each pair, with the min-plus product of the parts' tables."""
        costs = self.cost[left][:, :, :, None] + self.cost[right][:, None, :, :]  # by rule and state before, between, after
        ranked = np.minimum(costs, FAR) * (STATES + 1) + self.order[left][:, :, :, None]
        via = ranked.argmin(axis=2)
        cost = np.minimum(np.take_along_axis(costs, via[:, :, None], 2)[:, :, 0], FAR)
        place = np.take_along_axis(self.order[left], via, 2) * (STATES + 1) + np.take_along_axis(self.order[right], via, 1)
        place[cost >= FAR] = (STATES + 1) ** 2
        order = place.argsort(axis=2, kind="stable").argsort(axis=2, kind="stable")
        for name, new in (("cost", cost), ("order", order), ("via", via), ("parts", np.stack([left, right], axis=1))):
            setattr(self, name, np.concatenate([getattr(self, name), new]))

    def compress(self, strings: list[bytes]) -> list[int]:
        """One symbol for each string (none is empty)."""
        row = np.frombuffer(b"\xff".join(strings), np.uint8).astype(np.int64)
        row[row == 255] = -1
        for turn in range(1 << 62):
            at = np.flatnonzero((row[:-1] >= 0) & (row[1:] >= 0))
            if not len(at):
                return row[row >= 0].tolist()
            pairs = row[at] << 32 | row[at + 1]
            recurring = self._recurring(pairs) if turn < PAIRING_ROUNDS else np.zeros(0, np.int64)
            if len(recurring):
                at = at[np.isin(pairs, recurring)]
            first = np.concatenate([[True], np.diff(at) > 1])  # pairs in a row overlap: every other one is taken
            at = at[(at - at[first][np.cumsum(first) - 1]) % 2 == 0]
            pairs, new = np.unique(row[at] << 32 | row[at + 1], return_inverse=True)
            row[at] = len(self.parts) + new
            self._add(pairs >> 32, pairs & 0xFFFFFFFF)
            row = np.delete(row, at + 1)

    @staticmethod
    def _recurring(pairs: np.ndarray) -> np.ndarray:
        """Pairs that occur again, the most frequent first, without those that would overlap with one chosen before."""
        found, counts = np.unique(pairs, return_counts=True)
        lefts, rights, chosen = set(), set(), []
        for pair in found[np.argsort(-counts, kind="stable")[: int((counts > 1).sum())]].tolist():
            left, right = pair >> 32, pair & 0xFFFFFFFF
            if left not in rights and right not in lefts and (left != right or left not in lefts and right not in rights):
                lefts.add(left)
                rights.add(right)
                chosen.append(pair)
        return np.array(chosen, np.int64)

    def edits(self, symbol: int, start: int, end: int) -> str:
        """The rope between two states, written out."""
        key = symbol, start, end
        if key not in self.letters:
            left, right = self.parts[symbol].tolist()
            between = int(self.via[key])
            self.letters[key] = self.edits(left, start, between) + self.edits(right, between, end)
        return self.letters[key]


#: Part of a conversation: its costs and edits between states, counts of faults, and what its neighbours must know.
COUNTS = ["blank", "duplicate", "truncated", "illegal", "first_turn", "last_turn", "turns"]
PIECE = T.StructType(
    [T.StructField("part", T.IntegerType()), T.StructField("costs", T.ArrayType(T.LongType())), T.StructField("edits", T.ArrayType(T.StringType()))]
    + [T.StructField(name, T.StringType()) for name in ("first_initial", "last_initial")]
    + [T.StructField(name, T.LongType()) for name in COUNTS]
)


def solved(pieces: list[dict]) -> list[dict]:
    """Pieces with ``costs`` and ``edits`` from each state to each other one, null where not possible or not needed.

    ``symbols`` go. Only a piece that is ``cut`` off at its start may begin in any state.
    """
    grammar = Grammar()
    strings = sorted({bytes(piece["symbols"]) for piece in pieces})
    tops = dict(zip(strings, grammar.compress(strings))) if strings else {}
    for piece in pieces:
        top, starts = tops[bytes(piece.pop("symbols"))], STATES if piece.pop("cut") else 1
        cost = grammar.cost[top].ravel().tolist()
        wanted = [i < starts * STATES and c < FAR for i, c in enumerate(cost)]
        piece["costs"] = [c if want else None for c, want in zip(cost, wanted)]
        piece["edits"] = [grammar.edits(top, *divmod(i, STATES)) if want else None for i, want in enumerate(wanted)]
    return pieces


def _pieces(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Of sorted rows, the part of each conversation that lies in this partition, solved."""
    part, pieces, held, last = TaskContext.get().partitionId(), [], 0, None

    def packed(done: list[dict]) -> pa.RecordBatch:
        done = solved(done)
        return pa.RecordBatch.from_arrays([pa.array([p.pop("conv") for p in done], schema.field(0).type), pa.array(done, schema.field(1).type)], schema=schema)

    for batch in batches:
        for conv, turn, initial, blank, truncated, repeated, copies in zip(*(c.to_pylist() for c in batch.columns)):
            if last is None or conv != last["conv"]:
                if held > SOLVED_TOGETHER:
                    yield packed(pieces)
                    pieces, held = [], 0
                last = dict.fromkeys(COUNTS, 0) | {"conv": conv, "part": part, "symbols": bytearray(), "cut": last is None}
                last |= {"first_initial": initial, "first_turn": None, "last_turn": None}
                pieces.append(last)
            elif last["last_initial"] + initial not in {"su", "ua", "au"}:
                last["illegal"] += 1
            faults = [blank, repeated, truncated]
            last["symbols"].append(LOST if blank or repeated else (INITIALS.find(initial) % 4 if initial else 3) + 4 * truncated)
            last["symbols"] += bytes([LOST]) * (copies - 1)
            if True in faults:
                last[("blank", "duplicate", "truncated")[faults.index(True)]] += 1
            last["blank" if blank else "duplicate"] += copies - 1
            last["illegal"] += copies - 1  # a role after itself
            last["last_initial"] = initial
            if turn is not None and turn != last["last_turn"]:
                last["first_turn"] = turn if last["first_turn"] is None else last["first_turn"]
                last["last_turn"], last["turns"] = turn, last["turns"] + 1
            held += copies
    if pieces:
        yield packed(pieces)


def joined(pieces: list[dict]) -> dict:
    """Counts, ``cost`` and ``audit`` (the cheapest edits; of equally cheap ones the first in ASCII order) of a whole conversation."""
    total = {name: sum(piece[name] for piece in pieces) for name in ("blank", "duplicate", "truncated", "illegal", "turns")}
    for before, after in zip(pieces, pieces[1:]):
        total["illegal"] += before["last_initial"] + after["first_initial"] not in {"su", "ua", "au"}
        total["turns"] -= before["last_turn"] is not None and before["last_turn"] == after["first_turn"]
    turns = [turn for piece in pieces for turn in (piece["first_turn"], piece["last_turn"]) if turn is not None]
    distinct = total.pop("turns")
    total["gaps"] = max(turns) - min(turns) + 1 - distinct if turns else 0
    ways = {0: (0, "")}
    for piece in pieces:
        new: dict[int, tuple[int, str]] = {}
        for start, (cost, letters) in ways.items():
            for end in range(STATES):
                more = piece["costs"][start * STATES + end]
                if more is not None:
                    way = cost + more, letters + piece["edits"][start * STATES + end]
                    new[end] = min(new.get(end, way), way)
        ways = new
    total["cost"], total["audit"] = min((cost + INSERT * MISSING[end], letters + "I" * MISSING[end]) for end, (cost, letters) in ways.items())
    return total


def repaired(rows: Iterator[tuple]) -> Iterator[tuple[str, object, object]]:
    """Of rows (conversation, piece, role, text), pieces before turns: what becomes of each conversation.

    Yields ``("", conversation, totals)``, then ``(edit, role, text)`` for each of its turns, deleted ones included.
    """
    conv, pieces, edits, role = None, [], iter(""), ""

    def put_in(letter: str | None) -> Iterator[tuple[str, str, str]]:
        nonlocal role
        while letter == "I":
            role = "assistant" if role[:1] == "u" else "user"
            yield letter, role, ""
            letter = next(edits, None)
        return letter

    for of, piece, own, text in rows:
        if piece is not None:
            if not pieces:
                yield from put_in(next(edits, None))
            pieces.append(piece)
            continue
        if pieces:
            totals = joined(pieces)
            conv, pieces, edits, role = of, [], iter(totals["audit"]), ""
            yield "", conv, totals
        letter = yield from put_in(next(edits, None))
        if letter == "R":
            own = "assistant" if role[:1] == "u" else "user"
        if letter != "D":
            role = own
        yield letter, own, text
    yield from put_in(next(edits, None))


def _with_edits(df: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv``, ``piece``, ``role``, ``text``: each conversation in one partition, its solved pieces before its turns in order."""
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.select(F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    # turns with one number are ordered by role and text; copies of a text are told by two hashes
    rows = rows.withColumns({"head": F.left("text", F.lit(64)), "hash_1": F.xxhash64("text"), "hash_2": F.hash("text")})
    order, same = ["conv", "turn", "role", "head", "hash_1", "hash_2"], ["conv", "role", "hash_1", "hash_2"]
    ending = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    turns = rows.select(*order, (ending == "").alias("blank"), (~ending.isin(SENTENCE_ENDS)).alias("truncated"))
    turns = stored(turns.groupBy(turns.columns).agg(F.count(F.lit(1)).alias("copies")))
    said = turns.groupBy(same).agg(F.min(F.struct(F.col("turn").isNotNull().alias("later"), "turn")).alias("first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    said = said.select(*(F.col(c).alias(f"_{c}") for c in same), "first").checkpoint()
    again = turns.join(if_small(said), [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same], "left")
    initial, truncated = F.left("role", F.lit(1)), F.col("truncated") & ~F.col("blank")
    repeated = F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))
    again = again.repartitionByRange(*order).sortWithinPartitions(*order).select("conv", "turn", initial.alias("initial"), "blank", truncated.alias("truncated"), repeated.alias("repeated"), "copies")
    schema = T.StructType([T.StructField("conv", rows.schema["conv"].dataType), T.StructField("piece", PIECE)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        yield from _pieces(batches, to_arrow_schema(schema))

    pieces = stored(again.mapInArrow(run, schema))
    both = pieces.unionByName(rows, allowMissingColumns=True).repartition("conv")
    return both.sortWithinPartitions("conv", F.col("piece").isNull(), "piece.part", *order[1:]).select("conv", "piece", "role", "text")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _framed(rows: Iterator[tuple], schema: T.StructType, size: int = 10_000, most: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded length and text."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow, held, letters = to_arrow_schema(schema), [], 0
    for row in rows:
        held.append(row)
        letters += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == size or letters > most:
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, r)) for r in held], schema=arrow)
            held, letters = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, r)) for r in held], schema=arrow)


def repaired_turns(df: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of every conversation after its repair: conversation, ``place`` (from 0), ``role``, ``text`` and ``edit``.

    ``edit`` is K for a turn kept, R for one with a new role, I for one put in (its text is empty); deleted
    ones are absent. See ``repair_report`` for the rules.
    """
    schema = T.StructType([T.StructField(conv, df.schema[conv].dataType)]).add("place", "long").add("role", "string").add("text", "string").add("edit", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            of, place = None, 0
            for edit, *what in repaired(_rows(batches)):
                if not edit:
                    of, place = what[0], 0
                elif edit != "D":
                    yield of, place, *what, edit
                    place += 1

        return _framed(rows(), schema)

    return _with_edits(df, conv, turn, role, text).mapInArrow(run, schema)


def repair_report(df: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: faults found, and the cheapest repair.

    Turns are read in order of their number, nulls first; equal numbers by role and text. A null role or text counts as one space.
    ``gaps`` are numbers missing between the first and last turn. Of each turn the first fault counts:
    ``blank``, ``duplicate`` (role and text were there before) or ``truncated`` (doesn't end a sentence).
    ``illegal`` counts neighbours whose roles may not follow each other.

    Keeping a turn costs nothing, another role 2, deletion 3, a new turn 2, and a truncated turn that stays 1 more.
    Blank and repeated turns must go. Roles are told by their first letter. ``audit`` names the edits in order (K, R, D, I),
    ``cost`` is their sum, and ``repaired_sha256`` is the digest of the repaired turns as ``role:text`` lines.
    A digest runs over a conversation from start to end, so one task reads it; it holds one batch at a time.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([T.StructField(conv, df.schema[conv].dataType), *(T.StructField(name, T.LongType()) for name in names)])
    schema = schema.add("audit", "string").add("repaired_sha256", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            row, digest, between = None, hashlib.sha256(), ""
            for edit, one, other in repaired(_rows(batches)):
                if not edit:
                    if row:
                        yield *row, digest.hexdigest()
                    row, digest, between = (one, *(other[name] for name in names), other["audit"]), hashlib.sha256(), ""
                elif edit != "D":
                    digest.update(f"{between}{one}:{other}".encode())
                    between = "\n"
            if row:
                yield *row, digest.hexdigest()

        return _framed(rows(), schema)

    return _with_edits(df, conv, turn, role, text).mapInArrow(run, schema)
