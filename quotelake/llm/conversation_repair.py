"""Repair of conversation structure at the least cost, with an audit trail.

A sound conversation is an optional system row, then user and assistant rows in
turn.  Rows are kept, given another role, deleted or inserted, each at a price.

Each row becomes one letter that says whose turn it is and what is wrong with it.
Most conversations repeat the same few patterns, so Re-Pair compresses all of them
with one grammar: the most frequent pair of neighbouring letters becomes a new
letter, again and again.  Every letter has a min-plus transfer matrix: the least
cost of passing its rows from one state of the pattern to another, and the edits
that do so, as a string.  A rule's matrix is the product of its two halves, made
once and used wherever the pattern occurs.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelake.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
#: What an undeleted row with an unfinished text costs more.
UNFINISHED = 1
#: Rounds in which the grammar grows, and new rules a round.
ROUNDS = 5
RULES = 8

#: Letters of rows: system, user, assistant and other roles; sound, truncated, blank and duplicate.
_SOUND, _TRUNCATED, _BLANK, _DUPLICATE = "sua-", "SUA_", "0123", "4567"
_LETTERS = _SOUND + _TRUNCATED + _BLANK + _DUPLICATE
_INITIALS = str.maketrans(_LETTERS, _SOUND * 4)
_SPACE = " \t\n\x0b\f\r"

# States of the pattern: nothing yet, or after a row with this role.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ROLES = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}

#: From a state to another one: the cost and the initials of the edits.
Transfer = dict[tuple[int, int], tuple[int, str]]


def _next(state: int) -> int:
    """Who speaks after a state, the system row aside."""
    return _ASSISTANT if state == _USER else _USER


def _least(found: Iterable[tuple[tuple[int, int], tuple[int, str]]]) -> Transfer:
    """The cheapest way between each two states; among equal costs the least initials.

    Two ways past the same rows never have one's initials begin the other's at equal
    cost, as only insertions could follow.  So the choice holds whatever comes next.
    """
    out: Transfer = {}
    for between, way in found:
        if between not in out or way < out[between]:
            out[between] = way
    return out


def _insertions() -> Transfer:
    """No, one or two insertions; a third would come back to where one leads."""
    none = {(s, s): (0, "") for s in range(4)}
    one = {(s, _next(s)): (INSERT, "I") for s in range(4)}
    return _least([*none.items(), *one.items(), *_product(one, one).items()])


def _product(left: Transfer, right: Transfer) -> Transfer:
    return _least(((a, d), (x + y, s + t)) for (a, b), (x, s) in left.items() for (c, d), (y, t) in right.items() if b == c)


def _edits(letter: str) -> Transfer:
    """Insertions before a row and what can be done with the row itself."""
    found = {(s, s): (DELETE, "D") for s in range(4)}
    if letter in _SOUND + _TRUNCATED:
        more = UNFINISHED if letter in _TRUNCATED else 0
        found |= {(s, _next(s)): (REROLE + more, "R") for s in range(4)}
        role = _ROLES.get(letter.lower())
        found |= {(s, role): (KEEP + more, "K") for s in range(4) if (s == _START if role == _SYSTEM else role == _next(s))}
    return _product(_insertions(), found)


def _evaluated(rules: list[tuple[str, str]]) -> dict[str, Transfer]:
    """The transfer matrix of every letter, each rule's from those of its halves."""
    out = {x: _edits(x) for x in _LETTERS}
    for pair, letter in rules:
        out[letter] = _product(out[pair[0]], out[pair[1]])
    return out


def _cheapest(sequence: str, transfers: dict[str, Transfer]) -> tuple[int, str]:
    """Cost and initials of the edits that make a compressed sequence sound.

    Neighbours are multiplied pair by pair, so that strings stay short up to the end.
    """
    found = [transfers[x] for x in sequence]
    while len(found) > 1:
        found = [_product(*found[i : i + 2]) if i + 1 < len(found) else found[i] for i in range(0, len(found), 2)]
    ways = _product(found[0], _insertions()) if found else _insertions()
    return min(way for (start, end), way in ways.items() if start == _START and end in (_START, _ASSISTANT))


def _rewritten(sequence: Column, rules: list[tuple[str, str]]) -> Column:
    return reduce(lambda s, rule: F.replace(s, F.lit(rule[0]), F.lit(rule[1])), rules, sequence)


def grammar(sequences: DataFrame, rounds: int = ROUNDS, rules: int = RULES) -> list[tuple[str, str]]:
    """Pairs of letters and the letter that replaces each, in order, from all sequences.

    Pairs are counted by Spark, and only the most frequent ones reach the driver.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for s in batch.column(0).to_pylist():
                counts.update(map(str.__add__, s, s[1:]))
        yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["pair", "n"])

    found: list[tuple[str, str]] = []
    for _ in range(rounds):
        counted = sequences.select(_rewritten(F.col("sequence"), found)).mapInArrow(pairs, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        used: set[str] = set()
        for pair in [r["pair"] for r in counted.filter("n > 1").orderBy(F.desc("n"), "pair").limit(rules).collect()]:
            # Pairs of one round share no letter, so each finds all its places.
            if not used & set(pair):
                used |= set(pair)
                found.append((pair, chr(0x100 + len(found))))
        if not used:
            break
    return found


def _marked(rows: DataFrame) -> DataFrame:
    """conv_id, turn, what orders rows of equal turn, and role and text without NULLs."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.md5(F.concat(F.length(role), F.lit(":"), role, text))
    return rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), F.substring(text, 1, 64).alias("head"), content.alias("content"), text.alias("text"))


_ORDER = ["turn", "role", "head", "content"]


def _sequences(rows: DataFrame) -> DataFrame:
    """conv_id, sequence (a letter for each row, in order) and gaps of each conversation."""
    body, first = F.rtrim("text", F.lit(_SPACE)), F.substring("role", 1, 1)
    initial = F.when(first == "s", 1).when(first == "u", 2).when(first == "a", 3).otherwise(4)
    repeat = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy("turn"))
    fault = F.when(F.col("ending") == "", 2).when(F.col("repeat") > 1, 3).when(~F.col("ending").isin(*".!?"), 1).otherwise(0)
    # Texts stay behind: what is wrong with a row takes a letter.
    marked = _marked(rows).withColumn("ending", F.right(body, F.lit(1))).drop("text").withColumn("repeat", repeat)
    marked = marked.withColumn("letter", F.substring(F.lit(_LETTERS), 4 * fault + initial, F.lit(1)))
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER, "repeat").select("conv_id", "turn", "letter")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple[int, str, int]]:
            for conv_id, group in groupby(_rows(batches), itemgetter(0)):
                letters, first, last, turns = [], None, None, 0
                for _, turn, letter in group:
                    letters.append(letter)
                    if turn is not None and turn != last:
                        first, last, turns = turn if first is None else first, turn, turns + 1
                yield conv_id, "".join(letters), last - first + 1 - turns if turns else 0

        yield from _batches(conversations(), [("conv_id", pa.int64()), ("sequence", pa.string()), ("gaps", pa.int64())])

    return ordered.mapInArrow(spell, "conv_id long, sequence string, gaps long")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], fields: list[tuple[str, pa.DataType]], most: int = 2_000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, most)):
        yield pa.record_batch([pa.array(c, t) for c, (_, t) in zip(zip(*part, strict=True), fields, strict=True)], schema=pa.schema(fields))


def conversation_faults(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation (conv_id, turn, role, text) and its cheapest repair.

    conv_id; gaps (turns missing between the first and the last one); blank,
    duplicate and truncated (rows by their first fault: no text, role and text seen
    earlier, no full stop, question or exclamation mark at the end); illegal
    (neighbouring rows whose roles can't follow each other); cost; and audit, the
    edits in order: K keeps a row, R gives it the role due, D deletes it, I inserts
    an empty row.  Of equally cheap repairs the one with the least audit is taken.

    Rows go by turn, those without one first; equal turns by role and text.  NULL role
    and text count as empty; rows without a conv_id are one conversation.  A repeated
    row is a duplicate.  Other columns are ignored.  No rows give no rows.
    """
    sequences = stored(_sequences(rows), "conversations")
    rules = grammar(sequences)
    shared = rows.sparkSession.sparkContext.broadcast(_evaluated(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transfers = shared.value
        known = lru_cache(100_000)(lambda s: _cheapest(s, transfers))

        def judged() -> Iterator[tuple]:
            for conv_id, gaps, s, short in _rows(batches):
                cost, audit = known(short) if len(short) <= 50 else _cheapest(short, transfers)
                blank, duplicate, truncated = (sum(map(s.count, x)) for x in (_BLANK, _DUPLICATE, _TRUNCATED))
                roles = s.translate(_INITIALS)
                legal = sum(map(roles.count, ("su", "ua", "au")))
                yield conv_id, gaps, blank, duplicate, truncated, max(0, len(s) - 1) - legal, cost, audit

        whole = [(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        yield from _batches(judged(), [*whole, ("audit", pa.string())])

    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return sequences.select("conv_id", "gaps", "sequence", _rewritten(F.col("sequence"), rules)).mapInArrow(judge, schema)


def repaired_rows(rows: DataFrame, faults: DataFrame) -> DataFrame:
    """The rows of each conversation after its repair: conv_id, position, edit, role and text.

    ``faults`` comes from :func:`conversation_faults` on the same rows.  Rows of a
    conversation lie together and in order.  They are edited one after another as they
    come, so a conversation of any length needs no more memory than its audit.
    """
    plan = faults.select("conv_id", "audit")
    both = _marked(rows).withColumn("audit", F.lit(None).cast("string")).unionByName(plan, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER).select("conv_id", "audit", "role", "text")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edited() -> Iterator[tuple]:
            for conv_id, group in groupby(_rows(batches), itemgetter(0)):
                position, state = 0, _START
                for how in next(group)[1]:
                    _, _, role, text = (None, None, "", "") if how == "I" else next(group)
                    if how == "D":
                        continue
                    state = _SYSTEM if how == "K" and role[:1] == "s" else _next(state)
                    yield conv_id, position, how, role if how == "K" else _NAMES[state], text
                    position += 1

        yield from _batches(edited(), [("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    return ordered.mapInArrow(edit, "conv_id long, position long, edit string, role string, text string")


def repair_report(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``known`` (conv_id), with a digest of the result.

    repaired_sha256 is taken over ``role:text`` of the repaired rows, joined by line
    feeds.  A conversation of which no row is left has no faults and an empty result.
    """
    faults = stored(conversation_faults(rows), "conversation-faults")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, group in groupby(_rows(batches), itemgetter(0)):
                done = hashlib.sha256()
                for _, position, role, text in group:
                    done.update(f"{chr(10) if position else ''}{role}:{text}".encode())
                yield conv_id, done.hexdigest()

        yield from _batches(digests(), [("digest_id", pa.int64()), ("repaired_sha256", pa.string())])

    digests = repaired_rows(rows, faults).select("conv_id", "position", "role", "text").mapInArrow(digest, "digest_id long, repaired_sha256 string")
    found = faults.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_id")), "left").withColumnRenamed("conv_id", "fault_id")
    every = known.select(F.col("conv_id").cast("long")).distinct().join(found, F.col("conv_id").eqNullSafe(F.col("fault_id")), "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    nothing = hashlib.sha256().hexdigest()
    return every.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"))
