"""Cheapest repair of conversations whose turns are missing, repeated, cut off or out of turn.

Each turn becomes a symbol: its role's initial and whether it is cut off, or a mark for turns that
must go.  A conversation is a string of runs of equal symbols, and a well-formed one is accepted by a
machine of four states.  The least cost of a repair from any state to any other over one symbol is a
4 x 4 table; tables are multiplied with (min, +), so a run of n symbols costs log n steps through the
cached tables of 1, 2, 4, ... symbols.  Costs are added up from the end, then edits are read off from
the start, taking the first letter of equally cheap ones.

As the tables can be multiplied in any grouping, a long conversation may lie in several range
partitions.  Only its table for each partition is put together, on the driver: at most two such pieces
per partition.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewire.session import cut_lineage

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What an undeleted turn that is cut off adds.
CUT_OFF = 5

#: States: nothing said yet; after the system turn; after a user turn; after an assistant turn.
STATES = range(4)
SAID = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: A conversation may end before it starts or after an assistant turn.
ENDS = (0, 10, 5, 0)
NEVER = 1 << 60
GONE = "-"  # the symbol of a turn that must be deleted
ROLES = {"u": "user", "a": "assistant"}


def _next_turn(state: int) -> str:
    """The initial of the role, other than system, that may speak in a state."""
    return "a" if state == 2 else "u"


def _edits(symbol: str, state: int) -> list[tuple[str, int, int, str]]:
    """(edit, cost, next state, initial of the new role) for a turn met in a state, by edit."""
    edits = [(DELETE, COST[DELETE], state, "")]
    if symbol != GONE:
        extra = CUT_OFF if symbol.isupper() else 0
        if symbol.lower() in SAID[state]:
            edits.append((KEEP, COST[KEEP] + extra, SAID[state][symbol.lower()], ""))
        role = _next_turn(state)
        edits.append((REROLE, COST[REROLE] + extra, SAID[state][role], role))
    return edits


@lru_cache(maxsize=None)  # nine symbols, and as many powers as a run's length has bits
def _table(symbol: str, power: int) -> tuple[tuple[int, ...], ...]:
    """The least cost from each state to each over 2**power equal turns, with inserts before them."""
    if power:
        half = _table(symbol, power - 1)
        return tuple(tuple(min(NEVER, *(half[i][k] + half[k][j] for k in STATES)) for j in STATES) for i in STATES)
    table = [[NEVER] * 4 for _ in STATES]
    for start in STATES:
        state, spent = start, 0
        for _ in range(3):  # two inserts reach every state that inserts can reach
            for _, cost, after, _ in _edits(symbol, state):
                table[start][after] = min(table[start][after], spent + cost)
            state, spent = SAID[state][_next_turn(state)], spent + COST[INSERT]
    return tuple(map(tuple, table))


def _before(symbol: str, count: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs to the end from each state before a run, given those after it."""
    power = 0
    while count:
        if count & 1:
            after = tuple(min(NEVER, *(a + b for a, b in zip(row, after, strict=True))) for row in _table(symbol, power))
        count, power = count >> 1, power + 1
    return after


def piece_table(runs: tuple[tuple[str, int], ...]) -> list[int]:
    """The least cost from each state to each over all runs, row by row."""
    columns = []
    for end in STATES:
        costs = tuple(0 if state == end else NEVER for state in STATES)
        for symbol, count in reversed(runs):
            costs = _before(symbol, count, costs)
        columns.append(costs)
    return [columns[j][i] for i in STATES for j in STATES]


@lru_cache(maxsize=4096)
def cheapest_edits(runs: tuple[tuple[str, int], ...], after: tuple[int, ...] = ENDS, state: int = 0,
                   last: bool = True) -> tuple[str, str, int, int]:
    """(edits, roles, cost, end state) of the cheapest repair of runs of symbols.

    ``after`` holds the least costs from each state once the runs are over.  ``roles`` has one
    character for each edit: the initial of a new role, or a space.
    """
    costs = [after]
    for symbol, count in reversed(runs):
        costs.append(_before(symbol, count, costs[-1]))
    costs.reverse()
    edits, roles, total = [], [], 0

    def insert() -> None:
        nonlocal state, total
        role = _next_turn(state)
        edits.append(INSERT)
        roles.append(role)
        state, total = SAID[state][role], total + COST[INSERT]

    for (symbol, count), behind in zip(runs, costs[1:], strict=True):
        inside = [behind]
        for _ in range(count):
            inside.append(_before(symbol, 1, inside[-1]))
        for here in range(count, 0, -1):
            while True:
                choices = [(edit, then, role, cost) for edit, cost, then, role in _edits(symbol, state)
                           if cost + inside[here - 1][then] == inside[here][state]]
                if choices and choices[0][0] == DELETE:
                    break
                if COST[INSERT] + inside[here][SAID[state][_next_turn(state)]] != inside[here][state]:
                    break
                insert()
            edit, state, role, cost = choices[0]
            edits.append(edit)
            roles.append(role or " ")
            total += cost
    while last and after[state]:
        insert()
    return "".join(edits), "".join(roles), total, state


def _pieces(batches):
    """The turns of each conversation in a sorted partition as one row, without their texts."""
    part, current, turns = TaskContext.get().partitionId(), None, []

    def piece():
        symbols, lines, initials, odd = [], [], [], 0
        for role, digest, fault, repeated, copies in turns:
            initial = role[:1]
            if fault == "blank" or repeated:
                symbols.append((GONE, copies))
            else:
                known = initial if initial in ("s", "u", "a") else "o"
                symbols += [(known.upper() if fault else known, 1), (GONE, copies - 1)]
                lines.append({"role": role, "digest": digest})
            odd += copies - 1 + (bool(initials) and initials[-1] + initial not in ("su", "ua", "au"))
            initials = initials[:1] + [initial]
        runs = [(symbol, sum(n for _, n in run)) for symbol, run in groupby((s for s in symbols if s[1]), lambda s: s[0])]
        return {"conv_id": current, "part": part, "symbols": [s for s, _ in runs], "lengths": [n for _, n in runs],
                "lines": lines, "illegal": odd, "opens": initials[0], "closes": initials[-1]}

    names = ("role", "digest", "fault", "repeated", "copies")
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", *names)), strict=True):
            if turns and conv_id != current:
                done.append(piece())
                turns = []
            current = conv_id
            turns.append(turn)
        if done:
            yield pa.RecordBatch.from_pylist(done, _PIECE)
    if turns:
        yield pa.RecordBatch.from_pylist([piece()], _PIECE)


_LINE = pa.struct([("role", pa.string()), ("digest", pa.string())])
_PIECE = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("symbols", pa.list_(pa.string())),
                    ("lengths", pa.list_(pa.int64())), ("lines", pa.list_(_LINE)), ("illegal", pa.int64()),
                    ("opens", pa.string()), ("closes", pa.string())])
_PIECE_SQL = ("conv_id long, part int, symbols array<string>, lengths array<long>, "
              "lines array<struct<role: string, digest: string>>, illegal long, opens string, closes string")
_REPAIR = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("enters", pa.int32()), ("leaves", pa.int32()),
                     ("cost", pa.int64()), ("audit", pa.string()), ("lines", pa.list_(_LINE))])
_REPAIR_SQL = ("conv_id long, part int, enters int, leaves int, cost long, audit string, "
               "lines array<struct<role: string, digest: string>>")


def _runs(row: dict) -> tuple[tuple[str, int], ...]:
    return tuple(zip(row["symbols"], row["lengths"], strict=True))


def _tables(batches):
    for batch in batches:
        rows = batch.to_pylist()
        yield pa.RecordBatch.from_pydict({
            "conv_id": batch.column("conv_id"), "part": batch.column("part"),
            "costs": pa.array([piece_table(_runs(row)) for row in rows], pa.list_(pa.int64()))})


def _repairs(batches):
    """Repairs of each piece: one, or one for each state that an earlier piece may end in."""
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            after = tuple(row["after"] or ENDS)
            for state in STATES if row["inner"] else (0,):
                edits, roles, cost, end = cheapest_edits(_runs(row), after, state, row["last"] is not False)
                symbols = iter("".join(s * n for s, n in _runs(row)))
                turns, lines = iter(row["lines"]), []
                for edit, role in zip(edits, roles, strict=True):
                    turn = next(turns) if edit != INSERT and next(symbols) != GONE else {"role": "", "digest": None}
                    if edit != DELETE:
                        lines.append({"role": ROLES.get(role, turn["role"]), "digest": turn["digest"]})
                done.append({"conv_id": row["conv_id"], "part": row["part"], "enters": state, "leaves": end,
                             "cost": cost, "audit": edits, "lines": lines})
        if done:
            yield pa.RecordBatch.from_pylist(done, _REPAIR)


def _costs_behind(tables: list) -> list[tuple]:
    """(conv_id, part, after, inner, last) for pieces of conversations that lie in several parts."""
    out = []
    for conv_id, rows in groupby(sorted(tables, key=lambda r: (r["conv_id"], -r["part"])), lambda r: r["conv_id"]):
        after, rows = ENDS, list(rows)
        for row in rows:
            out.append((conv_id, row["part"], list(after), row is not rows[-1], row is rows[0]))
            after = tuple(min(row["costs"][4 * i + j] + after[j] for j in STATES) for i in STATES)
    return out


def _path(steps: list) -> list[tuple]:
    """(conv_id, part, state) in which each piece is entered, following the repairs from the start."""
    leaves = {(r["conv_id"], r["part"], r["enters"]): r["leaves"] for r in steps}
    out = []
    for conv_id, parts in groupby(sorted({(c, p) for c, p, _ in leaves}), lambda x: x[0]):
        state = 0
        for _, part in parts:
            out.append((conv_id, part, state))
            state = leaves[conv_id, part, state]
    return out


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report and repaired turns of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are taken by ``turn``, nulls first, and equal ones by role, the text's first 100
    characters and its digest.  A null role or text counts as one space; rows without a conv_id are
    left out.  A turn's first fault counts: blank text, a duplicate of an earlier turn's role and
    text, or a text cut off before a full stop, question or exclamation mark.

    A repaired conversation is empty, or an optional system turn followed by pairs of a user's and an
    assistant's turn.  Turns are kept, given the user's or assistant's role, deleted (as blank and
    duplicate ones must be), or inserted without text, as cheaply as ``COST`` and ``CUT_OFF`` allow;
    of equally cheap repairs the one whose edits come first in the alphabet is taken.

    The report has one row per conversation: conv_id; gaps (turn numbers missing between the first
    and last); blank, duplicate and truncated turns; illegal (neighbours whose roles cannot follow one
    another); cost; audit (the edits' initials in order).  Repaired turns have conv_id, position
    (ascending, with jumps), role and text.  Other columns are ignored; empty tables give none.
    """
    space = r"[\x20\x09-\x0D]"
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    digest = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank") \
        .when(~F.col("text").rlike(rf"[.!?]{space}*\z"), "truncated")
    # Copies of a turn are one row with a count, and texts stay behind until the edits are known.
    kinds = cut_lineage(rows.select("conv_id", "turn", "role", F.substring("text", 1, 100).alias("lead"),
                                    digest.alias("digest"), fault.alias("fault"))
                        .groupBy("conv_id", "turn", "role", "lead", "digest", "fault").agg(F.count("*").alias("copies")))
    earliest = kinds.groupBy("conv_id", "digest").agg(
        F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("_first"), F.count("*").alias("_n")).filter("_n > 1")
    kinds = cut_lineage(kinds.join(earliest, ["conv_id", "digest"], "left").withColumn(
        "repeated", F.col("_first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_first.turn"))).drop("_first", "_n"))

    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("lead"), F.col("digest")]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = cut_lineage(kinds.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                         .select("conv_id", "role", "digest", "fault", "repeated", "copies").mapInArrow(_pieces, _PIECE_SQL))
    split = pieces.groupBy("conv_id").agg(F.count("*").alias("_n")).filter("_n > 1").select("conv_id")
    tables = pieces.join(split, "conv_id").select("conv_id", "part", "symbols", "lengths").mapInArrow(
        _tables, "conv_id long, part int, costs array<long>").collect()  # two pieces per partition at most
    session = turns.sparkSession
    behind = session.createDataFrame(_costs_behind(tables), "conv_id long, part int, after array<long>, inner boolean, last boolean")
    repairs = cut_lineage(pieces.join(F.broadcast(behind), ["conv_id", "part"], "left").select(
        "conv_id", "part", "symbols", "lengths", "lines", "after", "inner", "last").mapInArrow(_repairs, _REPAIR_SQL))
    if tables:
        steps = repairs.join(F.broadcast(behind.select("conv_id", "part")), ["conv_id", "part"]) \
            .select("conv_id", "part", "enters", "leaves").collect()  # at most four for each piece
        path = session.createDataFrame(_path(steps), "conv_id long, part int, _enters int")
        repairs = repairs.join(F.broadcast(path), ["conv_id", "part"], "left") \
            .filter("enters = coalesce(_enters, 0)").drop("_enters")

    own = F.when(F.col("fault").eqNullSafe("blank") | F.col("repeated"), 0).otherwise(1)
    blank = F.col("fault").eqNullSafe("blank")
    counts = kinds.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(blank, F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(blank, 0).otherwise(F.col("copies") - own)).alias("duplicate"),
        F.sum(F.when(F.col("fault") == "truncated", own).otherwise(0)).alias("truncated"))
    joint = F.concat(F.lag("closes").over(Window.partitionBy("conv_id").orderBy("part")), "opens")
    illegal = pieces.withColumn("_joint", joint).groupBy("conv_id").agg(
        F.sum(F.col("illegal") + F.when(~F.col("_joint").isin("su", "ua", "au"), 1).otherwise(0)).alias("illegal"))
    audits = repairs.groupBy("conv_id").agg(F.sum("cost").alias("cost"), F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("part", "audit"))), lambda x: x["audit"]), "").alias("audit"))
    report = counts.join(illegal, "conv_id").join(audits, "conv_id")

    lines = repairs.select("conv_id", "part", F.posexplode("lines")).select(
        "conv_id", (F.shiftleft(F.col("part").cast("long"), 32) + F.col("pos")).alias("position"), "col.role", "col.digest")
    texts = rows.select("conv_id", digest.alias("digest"), "text").dropDuplicates(["conv_id", "digest"])
    repaired = lines.join(texts, ["conv_id", "digest"], "left").select(
        "conv_id", "position", "role", F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def _digests(batches):
    current, state = None, None
    for batch in batches:
        ids, digests = [], []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if state is None or conv_id != current:
                if state is not None:
                    ids.append(current)
                    digests.append(state.hexdigest())
                current, state = conv_id, hashlib.sha256()
            else:
                state.update(b"\n")
            state.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array(ids, pa.int64()), "sha256": pa.array(digests, pa.string())})
    if state is not None:
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array([current], pa.int64()),
                                          "sha256": pa.array([state.hexdigest()], pa.string())})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text`` by position, joined by newlines.

    A digest reads its lines one after another, so one task reads a whole conversation; it holds
    only one batch of turns at a time.
    """
    return (turns.select("conv_id", "position", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "position").mapInArrow(_digests, "conv_id long, sha256 string"))
