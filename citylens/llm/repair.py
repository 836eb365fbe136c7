"""Repair the structure of conversations at the least cost.

A sound conversation is a system turn, if any, then pairs of a user and an
assistant turn.  An LR automaton reads the roles; where a turn does not fit,
turns may be deleted, given another role or inserted.  All ways are followed at
once on a graph-structured stack: stacks share their lower parts, and those with
equal tops merge into the one with the least (cost, audit), where the audit is
the edits' initials.

Spark puts the turns in order, finds repeated ones and hands the automaton one
letter for each turn, so texts never meet in one task, however long a
conversation is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.sources.sinks import materialise

#: What an edit costs.  A truncated turn that stays costs REROLE more.
REROLE, DELETE, INSERT = 3, 4, 3
ROLES = {"u": "user", "a": "assistant"}

# The grammar: C -> (nothing) | s T | T;  T -> T P | P;  P -> u a.
# Each state's shifts, the state after a reduced T or P, and what a full right side reduces to.
_SHIFT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 6}, 3: {"u": 2}, 5: {"u": 2}}
_AFTER = {(0, "P"): 4, (1, "P"): 4, (3, "P"): 7, (5, "P"): 7, (0, "T"): 3, (1, "T"): 5}
_REDUCE = {6: ("P", 2), 4: ("T", 1), 7: ("T", 2)}
_ACCEPT = {0, 3, 5}

#: Letters of a turn: its role's initial or - for any other role, upper case if it is
#: truncated (= for -), and x if it is blank or a duplicate and has to go.
_TRUNCATED = {"S": "s", "U": "u", "A": "a", "=": "-"}

#: Edits that are returned together.
_BATCH = 1 << 16
_EDITS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("at", pa.int64()), ("edit", pa.string()),
                    ("new_role", pa.string()), ("cost", pa.int64())])


def _shift(stack: tuple, initial: str) -> tuple | None:
    """The stack (state, stack below) after a role and all reductions that follow; None if it does not fit."""
    state = _SHIFT.get(stack[0], {}).get(initial)
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in _REDUCE:
        symbol, size = _REDUCE[stack[0]]
        for _ in range(size):
            stack = stack[1]
        stack = (_AFTER[stack[0], symbol], stack)
    return stack


def _merge(tops: dict, stack: tuple | None, way: tuple[int, str]) -> bool:
    if stack is None or stack in tops and tops[stack] <= way:
        return False
    tops[stack] = way
    return True


def _with_inserts(tops: dict) -> dict:
    """Also the stacks that inserted turns lead to."""
    new = list(tops)
    while new:
        stack = new.pop()
        cost, audit = tops[stack]
        for initial in ROLES:
            after = _shift(stack, initial)
            if _merge(tops, after, (cost + INSERT, audit + "I")):
                new.append(after)
    return tops


def cheapest_edits(turns: str) -> str:
    """The audit of the cheapest repair: K(eep), R(erole), D(elete) for each turn, I(nsert) between.

    Of equally cheap ones, the least in ASCII order.  Equally cheap audits of one
    stack top never begin with one another, so later edits cannot change their order.
    """
    done, tops = [], {(0, None): (0, "")}
    for number, letter in enumerate(turns):
        before, tops = _with_inserts(tops), {}
        initial = _TRUNCATED.get(letter, letter)
        extra = REROLE if letter in _TRUNCATED else 0
        for stack, (cost, audit) in before.items():
            _merge(tops, stack, (cost + DELETE, audit + "D"))
            if letter != "x":
                _merge(tops, _shift(stack, initial), (cost + extra, audit + "K"))
                for role in ROLES:
                    _merge(tops, _shift(stack, role), (cost + extra + REROLE, audit + "R"))
        if number % 64 == 63:  # what all ways share is settled
            shared = commonprefix([audit for _, audit in tops.values()])
            done.append(shared)
            tops = {stack: (cost, audit[len(shared):]) for stack, (cost, audit) in tops.items()}
    ends = [way for stack, way in _with_inserts(tops).items() if stack[0] in _ACCEPT]
    return "".join(done) + min(ends)[1]


_known_edits = lru_cache(maxsize=4096)(cheapest_edits)


def _edits(turns: str, audit: str) -> Iterator[tuple[int | None, str, str | None, int]]:
    """(turn's number, edit, new role, cost) of each edit; inserted turns have no number."""
    number, following = 0, "u"
    for edit in audit:
        letter = None if edit == "I" else turns[number]
        cost = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit in "KR" and letter in _TRUNCATED:
            cost += REROLE
        yield None if edit == "I" else number, edit, ROLES[following] if edit in "RI" else None, cost
        if edit != "D" and not (edit == "K" and letter in "sS"):
            following = "a" if following == "u" else "u"
        number += edit != "I"


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv, parts in zip(batch["conv_id"].to_pylist(), batch["parts"]):
            parts = parts.as_py()
            turns = "".join(part["turns"] for part in parts)
            ids = (at for part in parts for at in range(part["first"], part["first"] + len(part["turns"])))
            audit = _known_edits(turns) if len(turns) <= 64 else cheapest_edits(turns)
            for place, (number, *edit) in enumerate(_edits(turns, audit)):
                rows.append((conv, place, None if number is None else next(ids), *edit))
                if len(rows) == _BATCH:
                    yield _batch(rows)
                    rows = []
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_EDITS)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _EDITS)], schema=_EDITS)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair of each conversation.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Turns stand in the order of turn (null first), role and text.  Null roles and
    texts are empty.  A turn's first fault counts: blank (only white space),
    duplicate (role and text as in an earlier turn), truncated (last character
    other than white space is none of ``.!?``).  Blank and duplicate turns are
    deleted.  Rows without a conversation id form one conversation.  An empty
    table gives an empty result.

    Returns conv_id, place (order of the edits), edit (keep, rerole, delete or
    insert, by initial), cost, turn, old_role, fault, and the repaired turn's
    role and text.  Inserted turns have no turn, old_role or fault and an empty
    text.  The repaired conversation is what is not deleted.
    """
    # Ranges of turns keep their order, so rows get ascending, gapless numbers within each.
    rows = materialise(turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("at", F.monotonically_increasing_id()))
    firsts = rows.groupBy("conv_id", "role", "text").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("_new"))
    said = F.regexp_extract("text", "([^\\x20\\x09-\\x0D])[\\x20\\x09-\\x0D]*\\z", 1)
    fault = (F.when(said == "", "blank").when(F.col("_new").isNull(), "duplicate")
             .when(~said.isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "x")
              .when(F.col("fault") == "truncated", F.translate(F.upper(known), "-", "=")).otherwise(known))
    marked = materialise(rows.join(firsts, "at", "left").withColumn("fault", fault)
                         .select("at", "conv_id", "fault", letter.alias("letter")))
    parts = marked.groupBy("conv_id", F.shiftright("at", 33).alias("_range")).agg(
        F.min("at").alias("first"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "letter"))),
                                                             lambda x: x["letter"]), "").alias("turns"))
    edits = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "turns"))).alias("parts")).mapInArrow(
        _repair, "conv_id long, place long, at long, edit string, new_role string, cost long")
    old = rows.select("at", "turn", F.col("role").alias("old_role"), "text").join(marked.select("at", "fault"), "at")
    return edits.join(old, "at", "left").select(
        "conv_id", "place", "edit", "cost", "turn", "old_role", "fault",
        F.coalesce("new_role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair_conversations`` has repaired.

    Returns conv_id; gaps, the turn numbers missing between the first and the
    last; the turns with each fault; illegal, the neighbours whose roles don't
    follow one another; cost; audit; and repaired_sha256, the digest of the
    repaired conversation's ``role:text`` lines.
    """
    in_order = F.array_sort(F.collect_list(F.struct("place", "edit", "old_role", "role", "text")))
    found = edits.groupBy("conv_id").agg(
        F.max("turn").alias("_last"), F.min("turn").alias("_first"), F.count_distinct("turn").alias("_turns"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.sum("cost").alias("cost"), in_order.alias("_edits"))
    given = F.transform(F.filter("_edits", lambda x: x["edit"] != "I"), lambda x: F.substring(x["old_role"], 1, 1))
    pairs = F.zip_with(F.slice("_given", F.lit(1), F.size("_given") - 1),
                       F.slice("_given", F.lit(2), F.size("_given")), lambda a, b: F.concat(a, b))
    kept = F.transform(F.filter("_edits", lambda x: x["edit"] != "D"), lambda x: F.concat_ws(":", x["role"], x["text"]))
    return found.withColumn("_given", given).select(
        "conv_id", F.coalesce(F.col("_last") - F.col("_first") + 1 - F.col("_turns"), F.lit(0)).alias("gaps"),
        "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda x: ~x.isin("su", "ua", "au"))).cast("long").alias("illegal"), "cost",
        F.array_join(F.transform("_edits", lambda x: x["edit"]), "").alias("audit"),
        F.sha2(F.array_join(kept, "\n"), 256).alias("repaired_sha256"))
