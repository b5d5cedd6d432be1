"""The cheapest repair of conversations whose turns are out of order, empty, repeated or cut off.

A repaired conversation has at most one system turn, at its start, and then
pairs of user and assistant turns. Each row of a conversation is one symbol: its
role and its fault. What a symbol can do to the state of a conversation is a
small matrix of costs, and two matrices in a row combine into one (least sum
instead of sum, sum instead of product). Pairs of symbols that occur often are
replaced by rules, again and again, as Re-Pair does. So the matrix of a common
stretch is worked out once and serves all conversations with it. Each entry also
holds the edits that lead to its cost, as a rope: a tree whose parts are shared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.llm.batches import slices, stored

SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
SYMBOLS = "xsuaoSUAO"  # to be deleted; role system, user, assistant or other; the same, cut off

Rope = tuple | str
Entry = tuple[int, Rope] | None
Matrix = list[list[Entry]]


def size(rope: Rope) -> int:
    return rope[2] if isinstance(rope, tuple) else len(rope)


def join(a: Rope, b: Rope) -> Rope:
    return (a, b, size(a) + size(b)) if size(a) and size(b) else a if size(a) else b


def spell(*ropes: Rope) -> Iterator[str]:
    """The parts of ropes from left to right."""
    left = list(reversed(ropes))
    while left:
        rope = left.pop()
        if isinstance(rope, tuple):
            left += (rope[1], rope[0])
        else:
            yield rope


def less(a: Rope, b: Rope) -> bool:
    """Whether ``a`` comes before ``b``. A beginning that both share is not spelled out."""
    after_a, after_b = [], []
    while a is not b and (isinstance(a, tuple) or isinstance(b, tuple)):
        if size(a) >= size(b) and isinstance(a, tuple) or not isinstance(b, tuple):
            after_a.append(a[1])
            a = a[0]
        else:
            after_b.append(b[1])
            b = b[0]
    one, two = ((c for part in spell(x, *reversed(after)) for c in part) for x, after in ((a, after_a), (b, after_b)))
    for x in one:
        if x != (y := next(two, "")):
            return x < y
    return next(two, None) is not None


def better(a: Entry, b: Entry) -> Entry:
    """The cheaper entry, or of equal ones that whose edits come first in ASCII order."""
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return a if a[0] < b[0] else b
    return b if less(b[1], a[1]) else a


def combine(a: Matrix, b: Matrix) -> Matrix:
    """The matrix of two stretches in a row."""
    out: Matrix = [[None] * 4 for _ in a]
    for i, row in enumerate(a):
        for k, first in enumerate(row):
            for j, second in enumerate(b[k]) if first else ():
                if second and (out[i][j] is None or first[0] + second[0] <= out[i][j][0]):
                    out[i][j] = better(out[i][j], (first[0] + second[0], join(first[1], second[1])))
    return out


def _steps(entries: dict[tuple[int, int], tuple[int, str]]) -> Matrix:
    return [[entries.get((i, j)) for j in range(4)] for i in range(4)]


# Turns put in before a row: never more than two, as each costs more than leaving the rest alone.
ONE = {(i, j): (INSERT, "I") for r in "ua" for i, j in NEXT[r].items()}
INSERTS = _steps({(i, k): (2 * INSERT, "II") for i, j in ONE for x, k in ONE if x == j and i != k} | ONE | {(i, i): (0, "") for i in range(4)})


def symbol_matrix(symbol: str) -> Matrix:
    """What may be done to one row, after any turns put in before it."""
    entries = {(i, i): (DELETE, "D") for i in range(4)}
    if symbol != "x":
        more = CUT_OFF * symbol.isupper()
        entries |= {(i, j): (REROLE + more, "R") for r in "ua" for i, j in NEXT[r].items()}
        entries |= {(i, j): (more, "K") for i, j in NEXT.get(symbol.lower(), {}).items()}
    return combine(INSERTS, _steps(entries))


def build_rules(sequences: np.ndarray, first: int, least: int = 4) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Re-Pair: replace the commonest pair of neighbours by a new symbol while one occurs ``least`` times.

    Sequences are joined with a 0 between them, which is in no pair. New
    symbols count up from ``first``; the pairs they stand for are returned too.
    """
    rules, text = [], sequences.astype("i8")
    while len(text) > 1:
        pairs = (text[:-1] << 32 | text[1:])[(text[:-1] > 0) & (text[1:] > 0)]
        kinds, counts = np.unique(pairs, return_counts=True)
        if not len(kinds) or counts.max() < least:
            break
        a, b = divmod(int(kinds[counts.argmax()]), 1 << 32)
        at = np.flatnonzero((text[:-1] == a) & (text[1:] == b))
        if a == b:  # in a row of equal symbols every second pair
            starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))) % 2 == 0]
        text[at] = first + len(rules)
        text = np.delete(text, at + 1)
        rules.append((a, b))
    return text, rules


def cheapest_repairs(sequences: list[bytes]) -> list[tuple[int, str]]:
    """Cost and edits (keep ``K``, change the role ``R``, delete ``D``, insert ``I``) for each sequence of ``SYMBOLS``."""
    codes = np.zeros(256, "u1")
    codes[np.frombuffer(SYMBOLS.encode(), "u1")] = np.arange(1, len(SYMBOLS) + 1)
    text, rules = build_rules(codes[np.frombuffer(b"\0".join(sequences), "u1")], len(SYMBOLS) + 1)
    matrices = [None, *map(symbol_matrix, SYMBOLS)]
    for a, b in rules:
        matrices.append(combine(matrices[a], matrices[b]))
    out = []
    for part in np.split(text, np.flatnonzero(text == 0)):
        state: Matrix = [[(0, ""), None, None, None]]
        for symbol in part[part > 0].tolist():
            state = combine(state, matrices[symbol])
        cost, edits = better(*(combine(state, INSERTS)[0][i] for i in (EMPTY, ASSISTANT)))
        out.append((cost, "".join(spell(edits))))
    return out


ORDER = ["turn", "role", "digest"]  # nulls first; rows that are equal in these are copies
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]
FOUND = pa.schema([("conv_id", pa.int64()), ("symbols", pa.binary()), *((c, pa.int64()) for c in COUNTS)])


def _sequences(turns: DataFrame) -> DataFrame:
    """The symbols of each conversation in order, and its counts. Rows pass in order, and only their symbols are kept."""

    def run(batches):
        held, symbols, counts, turn, last = None, bytearray(), {}, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if symbols and row["conv_id"] != held:
                    yield pa.RecordBatch.from_pylist([{"conv_id": held, "symbols": bytes(symbols), **counts}], FOUND)
                    symbols = bytearray()
                if not symbols:
                    held, counts, turn, last = row["conv_id"], dict.fromkeys(COUNTS, 0), None, None
                if row["fault"]:
                    counts[row["fault"]] += 1
                if row["turn"] is not None:
                    counts["gaps"] += max(0, row["turn"] - turn - 1) if turn is not None else 0
                    turn = row["turn"]
                counts["illegal"] += last is not None and last + row["initial"] not in ("su", "ua", "au")
                last = row["initial"]
                symbols += row["symbol"].encode()
        if symbols:
            yield pa.RecordBatch.from_pylist([{"conv_id": held, "symbols": bytes(symbols), **counts}], FOUND)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    return ordered.select("conv_id", "turn", "fault", "initial", "symbol").mapInArrow(run, "conv_id long, symbols binary, " + ", ".join(f"{c} long" for c in COUNTS))


class Repair:
    """The digest of a repaired conversation, whose rows are added in order."""

    def __init__(self, edits: str):
        self.edits, self.digest, self.place, self.count, self.shift = edits, hashlib.sha256(), 0, 0, 0

    def _put(self, role: str | None, text: str) -> None:
        """Add a turn, with the role that the order asks for if none is given."""
        if role is None:
            role = ("user", "assistant")[(self.count - self.shift) % 2]
        elif self.count == 0 and role[:1] == "s":
            self.shift = 1
        self.digest.update(("\n" * (self.count > 0) + f"{role}:{text}").encode())
        self.count += 1

    def _insert(self) -> None:
        while self.edits[self.place : self.place + 1] == "I":
            self._put(None, "")
            self.place += 1

    def add(self, role: str, text: str) -> None:
        self._insert()
        if (edit := self.edits[self.place]) != "D":
            self._put(role if edit == "K" else None, text)
        self.place += 1

    def finish(self) -> str:
        self._insert()
        return self.digest.hexdigest()


def _repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Add the digest of each repaired conversation.

    Its row of ``audits`` comes first, then its turns pass in order, so no
    conversation is held whole.
    """
    names = audits.columns

    def run(batches):
        held, repair = None, None
        for batch in slices(batches, "text"):
            for i, (edits, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("audit", "role", "text")), strict=True)):
                if edits is None:
                    repair.add(role, text)
                    continue
                if repair:
                    yield pa.RecordBatch.from_arrays([*held.columns, pa.array([repair.finish()])], names=[*names, "repaired_sha256"])
                held, repair = batch.select(names).slice(i, 1), Repair(edits)
        if repair:
            yield pa.RecordBatch.from_arrays([*held.columns, pa.array([repair.finish()])], names=[*names, "repaired_sha256"])

    both = turns.select("conv_id", *ORDER, "text").unionByName(audits, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    return ordered.select(*names, "role", "text").mapInArrow(run, T.StructType([*audits.schema, T.StructField("repaired_sha256", T.StringType())]))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Count the faults of each conversation and repair it at the least cost.

    ``conversations`` has ``conv_id`` (integer), ``turn`` (integer), ``role`` and
    ``text``; other columns are not read. A null role or text is an empty string,
    a null turn comes first, and rows of one turn are ordered by role and text
    digest. The first fault of a row counts: ``blank`` (white space only),
    ``duplicate`` (role and text seen earlier) or ``truncated`` (no ``.``, ``!`` or
    ``?`` at the end). ``gaps`` are turns missing between the first and last,
    ``illegal`` neighbours out of order. ``audit`` spells the edits of ``cost``:
    keep (0), change to another role (1), delete (2, a must for blank and
    duplicate rows), insert an empty turn (5); a cut-off row that stays costs 5
    more. ``repaired_sha256`` is the digest of the result, as ``role:text`` lines.
    No rows give no result.
    """
    digest = "md5(concat(length(role), ':', role, text))"
    turns = conversations.selectExpr("cast(conv_id as bigint) conv_id", "turn", "coalesce(role, '') role", "coalesce(text, '') text").selectExpr("*", f"{digest} digest")
    facts = turns.selectExpr("conv_id", "turn", "role", "digest", f"right(rtrim('{SPACE}', text), 1) last").selectExpr(
        "conv_id", "turn", "role", "digest", "last = '' blank", "last not in ('.', '!', '?') cut",
        "row_number() over (partition by conv_id, digest order by turn) > 1 again")
    faults = facts.selectExpr("conv_id", "turn", "role", "digest", "left(role, 1) initial", "case when blank then 'blank' when again then 'duplicate' when cut then 'truncated' end fault")
    symbol = "if(initial in ('s', 'u', 'a'), initial, 'o')"
    faults = faults.selectExpr("*", f"case when fault in ('blank', 'duplicate') then 'x' when fault = 'truncated' then upper({symbol}) else {symbol} end symbol")
    found = stored(_sequences(faults), "conversation-symbols")

    def repair(batches):
        for batch in slices(batches, "symbols", 1 << 20):
            costs, audits = zip(*cheapest_repairs(batch.column("symbols").to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("symbols"), pa.array(costs, pa.int64()), pa.array(audits)], names=["symbols", "cost", "audit"])

    kinds = found.select("symbols").distinct().mapInArrow(repair, "symbols binary, cost long, audit string")
    audits = stored(found.join(kinds, "symbols").drop("symbols"), "conversation-edits")
    return _repaired(turns, audits)
