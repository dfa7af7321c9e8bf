"""Packing of token sequences into as few training sequences as can be.

Only the lengths matter for the packing, and there are no more of them than a
sequence has places.  So Spark counts the pieces of each length, the bins are
planned once from these counts, and Spark deals the pieces to their places.

Bins are planned by bin completion.  The largest piece left opens a bin, and its
room is completed by fillings, least waste first; a filling is skipped if another
one can take its pieces into the place of one of its own or has room for one more.
A filling is used for as many bins as the counts allow.  The search gives a branch
up when it wastes more than a better plan than the incumbent could, and the first
incumbent is the best-fit plan.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelake.llm.storage import read_corpus, stored
from quotelake.llm.tokens import shared_encoder

CAPACITY = 2048
END_ID = 0
#: Steps of a search for a plan with a given number of bins before it gives up.
STEPS = 100_000
#: Pieces of one length that a task puts in order, on average at most.
GROUP = 100_000

#: Lengths in a bin, each with its number of pieces.
Filling = tuple[tuple[int, int], ...]


def best_fit(counts: dict[int, int], capacity: int) -> Counter[Filling]:
    """Bins by best fit, longest pieces first; bins filled alike move together."""
    open_: dict[int, dict[Filling, int]] = {}
    rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            filling, bins = open_[room].popitem() if at < len(rooms) else ((), left)
            each = min(room // length, left)
            moved = min(bins, left // each)
            if filling and bins > moved:
                open_[room][filling] = bins - moved
            if at < len(rooms) and not open_[room]:
                del open_[room], rooms[at]
            rest = room - each * length
            if rest not in open_:
                open_[rest] = {}
                insort(rooms, rest)
            open_[rest][(*filling, (length, each))] = moved
            left -= each * moved
    return Counter({filling: n for bins in open_.values() for filling, n in bins.items()})


class _Search:
    """Depth-first search for a plan that wastes no more than ``waste`` places.

    It tries long pieces first in fillings, or short ones: which end goes better
    depends on which pieces are hard to combine among themselves.
    """

    def __init__(self, counts: dict[int, int], capacity: int, waste: int, steps: int, short_first: bool):
        self.counts, self.capacity, self.waste, self.steps, self.short_first = dict(counts), capacity, waste, steps, short_first
        self.lengths: list[int] = []

    def _reachable(self, total: int, first: int, end: int) -> bool:
        """Whether ``lengths[first:end]`` may sum up to ``total``, as if there were all lengths in between."""
        end = min(end, bisect_right(self.lengths, total))
        return first < end and -(-total // self.lengths[end - 1]) * self.lengths[first] <= total

    def _sums(self, total: int, first: int, end: int) -> Iterator[Filling]:
        """Fillings of exactly ``total`` places from ``lengths[first:end]``."""
        places = range(first, min(end, bisect_right(self.lengths, total)))
        for i in places if self.short_first else reversed(places):
            length = self.lengths[i]
            rest_of = (i + 1, end) if self.short_first else (first, i)
            for n in range(min(self.counts[length], total // length), 0, -1):
                self.steps -= 1
                if self.steps <= 0:
                    return
                rest = total - n * length
                if not rest:
                    yield ((length, n),)
                elif self._reachable(rest, *rest_of):
                    yield from (((length, n), *more) for more in self._sums(rest, *rest_of))

    def _fillings(self, room: int) -> Iterator[tuple[int, Filling]]:
        """waste and pieces of the fillings for ``room`` places that no other one dominates."""
        lengths = sorted(x for x, n in self.counts.items() if n and x <= room)
        for waste in range(min(room, self.waste) + 1):
            total = room - waste
            if self.counts.get(total):
                # All other fillings from here on fit into the place of this piece.
                yield waste, ((total, 1),)
                return
            if not total and not lengths:
                yield waste, ()
            # The search below a filling has lengths of its own.
            self.lengths = lengths
            for filling in self._sums(total, 0, len(lengths)) if self._reachable(total, 0, len(lengths)) else ():
                used = dict(filling)
                if not any(x <= waste and self.counts[x] > used.get(x, 0) for x in lengths[: bisect_right(lengths, waste)]):
                    yield waste, filling
                    self.lengths = lengths

    def _choices(self) -> Iterator[tuple[Filling, int, int]]:
        """Bins for the longest piece left: filling, number of bins, waste of each."""
        longest = max(x for x, n in self.counts.items() if n)
        self.counts[longest] -= 1
        found = self._fillings(self.capacity - longest)
        while True:
            filling = next(found, None)
            self.counts[longest] += 1
            if filling is None:
                return
            waste, rest = filling
            used = Counter({longest: 1}) + Counter(dict(rest))
            most = min(self.counts[x] // n for x, n in used.items())
            most = min(most, self.waste // waste) if waste else most
            for bins in dict.fromkeys((most, 1)) if most else ():
                yield tuple(used.items()), bins, waste
            self.counts[longest] -= 1

    def _use(self, filling: Filling, bins: int, waste: int) -> None:
        self.waste -= bins * waste
        for length, n in filling:
            self.counts[length] -= bins * n

    def plan(self) -> Counter[Filling] | None:
        taken: list[tuple[Filling, int, int]] = []
        open_ = [self._choices()]
        while open_ and self.steps > 0:
            self.steps -= 1
            choice = next(open_[-1], None)
            if choice is None:
                open_.pop()
                if taken:
                    filling, bins, waste = taken.pop()
                    self._use(filling, -bins, waste)
                continue
            taken.append(choice)
            self._use(*choice)
            if not any(self.counts.values()):
                out: Counter[Filling] = Counter()
                for filling, bins, _ in taken:
                    out[filling] += bins
                return out
            open_.append(self._choices())
        return None


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY, steps: int = STEPS) -> Counter[Filling]:
    """How many bins to fill in which way, given how many pieces have each length (1 to ``capacity``).

    With few pieces the number of bins is the least possible; else it is the best that
    ``steps`` steps of the search find, never more than best fit needs.
    """
    counts = {x: n for x, n in counts.items() if n}
    best = best_fit(counts, capacity)
    total = sum(x * n for x, n in counts.items())
    least = bins = -(-total // capacity)
    while least < best.total():
        plans = (_Search(counts, capacity, bins * capacity - total, steps, short_first).plan() for short_first in (False, True))
        if found := next(filter(None, plans), None):
            best = found
        else:
            least = bins + 1
        bins = (least + best.total()) // 2
    return best


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset: the sequence that holds each and its place there.

    ``length`` says how many of the ``capacity`` places a piece takes, at least one.  In
    each sequence the pieces follow one another without gaps from place 0.  The other
    columns are kept and, with a hash, put pieces of equal length in order: write
    ``pieces`` to storage first if making them again could change them.  Repeated rows
    are pieces of their own.  No rows give no rows.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    firsts, places, number = [], defaultdict(int), 0
    for filling, bins in plan_bins(counts, capacity).items():
        offset = 0
        for length, n in filling:
            firsts.append((length, places[length], n, number, offset))
            places[length] += n * bins
            offset += n * length
        number += bins
    # A row for each length of each filling: at most a few for each place of a sequence.
    slots = np.array(sorted(firsts), np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(slots)

    group = F.pmod(F.xxhash64(*pieces.columns), F.lit(max(counts.values(), default=0) // GROUP + 1))
    rows = pieces.select(F.struct("*").alias("piece"), "length", group.alias("group"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("length", "group").count().select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("piece")) - 1
    ranked = rows.withColumn("within", within).join(starts, ["length", "group"]).select("piece", F.col("length").cast("long"), (F.col("start") + F.col("within")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = shared.value
        keys = slots[:, 0] << 48 | slots[:, 1]
        for batch in batches:
            length, rank = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            _, first, each, number, offset = slots[np.searchsorted(keys, length << 48 | rank, side="right") - 1].T
            yield pa.record_batch([batch.column(0), number + (rank - first) // each, offset + (rank - first) % each * length], ["piece", "sequence_id", "offset"])

    schema = f"piece {rows.schema['piece'].dataType.simpleString()}, sequence_id long, offset long"
    return ranked.mapInArrow(place, schema).select("piece.*", "sequence_id", "offset")


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of each document (doc_id, text) and an end id, cut where a sequence can't hold them.

    doc_id, piece (from 0), start (ids before it in its document), length and ids
    (binary: little-endian unsigned 32-bit integers).  Only documents of more than
    ``capacity`` ids are cut; all their pieces but the first are full.

    A NULL or empty text holds the end id alone.  Every row is a document of its own,
    whatever its doc_id, NULL included.  Other columns are ignored.  No rows give no
    rows.  The tokenizer file is read here, not on executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_json)
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(a, 500).columns), strict=True):
                    ids = np.append(np.frombuffer(encoder.encode(text or ""), encoder.dtype), end_id).astype("<u4")
                    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                    rows += [(doc_id, i, max(0, e - capacity), e - max(0, e - capacity), ids[max(0, e - capacity) : e].tobytes()) for i, e in enumerate(ends)]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences, the ids as a checksum."""
    pieces = token_pieces(read_corpus(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "token-pieces"))
