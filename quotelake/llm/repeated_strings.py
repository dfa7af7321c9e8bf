"""Removal of long byte strings that repeat, within a document or across documents.

A string repeats if the suffixes that begin with it meet when all suffixes are
sorted.  Suffixes are compared by prefix polynomial hashes.  As only common
extensions of at least ``length`` bytes count, one comparison of the hash of
that many bytes decides, and a stable mergesort of these hashes puts equal
strings side by side with the earliest first.  A second, independent hash
verifies each match.

Only suffixes that can repeat are sorted.  Each string of ``length`` bytes has a
marker, the smallest hash of the shorter strings in it, and equal strings have
equal markers.  Neighbouring strings with one marker are one piece.  Where a
marker occurs twice, a digest of each piece goes first: a piece that is equal to an
earlier one repeats as a whole, and needs no bytes.  Only the first copies of
different pieces with one marker then travel with their bytes to the task that
sorts them.  Where too many different pieces have one marker, each string goes by
its own hash instead, once for each chunk of texts, and equal strings are told in a
single pass over sorted rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelake.llm.hashing import BASE, EXACT, PrefixHash, flat_texts, mix, sliding_min
from quotelake.llm.storage import read_corpus, stored

LENGTH = 100
MARKER = 32
#: Bits of each map of markers or places, as a power of two: 16 MB whatever the corpus.
MAP_BITS = 27
#: Different pieces from which on a marker is too common to compare them in one task.
COMMON = 10_000
_CHUNK = 1 << 24
#: Bytes of text that a task hashes at once; its arrays take some 100 times as much.
_TEXT = 1 << 20


def _markers(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all short strings, the marker of the string from each byte, and whether it ends in its document."""
    at = np.arange(max(0, len(data) - MARKER + 1))
    hashes = mix(PrefixHash(data)(at, at + MARKER))
    markers = sliding_min(hashes, length - MARKER + 1)
    inside = np.zeros(len(data) + 1, np.int32)
    long = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, (offsets[1:] - length + 1)[long], -1)
    return hashes, markers, np.cumsum(inside)[: len(markers)] > 0


def _marker_places(hashes: np.ndarray, markers: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Where the marker of any string is: two places if they tie in one string."""
    if not len(markers):
        return np.zeros(0, np.int64)
    width = length - MARKER + 1
    edge = np.full(width - 1, 2**64 - 1, np.uint64)
    # A short string is a marker if it equals the largest marker of the strings that hold it.
    largest = ~sliding_min(np.concatenate([edge, np.where(valid, ~markers, edge[:1]), edge]), width)
    return np.flatnonzero(hashes == largest)


def _marked(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """A marker for each place where one is."""
    found = _markers(data, offsets, length)
    return found[0][_marker_places(*found, length)]


def _ties(hashes: np.ndarray, markers: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Where a marker follows soon after an equal one; a string repeats inside a piece only around such a place."""
    places = _marker_places(hashes, markers, valid, length)
    values = hashes[places]
    return places[1:][(values[1:] == values[:-1]) & (np.diff(places) <= length)]


def _hits(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the map has each key's bit."""
    place = keys >> np.uint64(64 - MAP_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _bit_map(keys: DataFrame) -> np.ndarray:
    """A map with a bit for the upper bits of each number in the column ``key``."""
    bit = F.shiftrightunsigned("key", 64 - MAP_BITS) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    for part in parts.toLocalIterator():
        at = (part["part"] - 1) * len(part["bits"])
        bits[at : at + len(part["bits"])] = np.frombuffer(part["bits"], np.uint8)
    return bits


def _place_keys(docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return mix(docs.astype(np.uint64) * np.uint64(BASE) + starts.astype(np.uint64))


def _pieces(markers: np.ndarray, valid: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """marker, document, first start and number of starts of each run of strings with one marker."""
    long = np.diff(offsets) >= length
    if not len(markers):
        none = np.zeros(0, np.int64)
        return markers, none, none, none
    new = np.ones(len(markers) + 1, bool)
    new[1:-1] = (markers[1:] != markers[:-1]) | (valid[1:] != valid[:-1])
    new[offsets[:-1][long]] = True
    starts = np.flatnonzero(new)
    counts, starts = np.diff(starts), starts[:-1]
    keep = valid[starts]
    starts, counts = starts[keep], counts[keep]
    doc = np.searchsorted(offsets, starts, side="right") - 1
    return markers[starts], doc, starts, counts


def _repeats(markers: np.ndarray, docs: np.ndarray, starts: np.ndarray, texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """document, start and end of bytes in strings that start earlier elsewhere."""
    order = np.lexsort((starts, docs, markers))
    docs, starts, texts = docs[order], starts[order], texts.take(pa.array(order))
    _, places, data = texts.buffers()
    places, data = np.frombuffer(places, np.int64)[: len(texts) + 1], np.frombuffer(data, np.uint8)
    counts = np.diff(places) - length + 1
    piece = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = places[piece] + within
    first, second = PrefixHash(data)(at, at + length), PrefixHash(data, mix(EXACT))(at, at + length)
    rank = np.argsort(first, kind="stable")
    one = first[rank]
    head = np.ones(len(rank), bool)
    head[1:] = one[1:] != one[:-1]
    leader = rank[np.maximum.accumulate(np.where(head, np.arange(len(rank)), 0))]
    again = np.zeros(len(rank), bool)
    again[rank] = ~head & (second[rank] == second[leader])
    # Neighbouring repeats of a piece are one span.
    edge = np.diff(np.concatenate([[0], again.view(np.int8), [0]]))
    cut = np.flatnonzero((piece[1:] != piece[:-1]) & again[1:] & again[:-1]) + 1
    begin = np.sort(np.concatenate([np.flatnonzero(edge == 1), cut]))
    end = np.sort(np.concatenate([np.flatnonzero(edge == -1), cut])) - 1
    base = starts[piece[begin]]
    return docs[piece[begin]], base + within[begin], base + within[end] + length


def _seen(keys: np.ndarray, checks: np.ndarray, leader: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Which strings, sorted by key and place, equal their key's first one, and the last key's first one.

    ``leader`` is what the call on the rows before returned, so that no key has to
    fit into memory; empty arrays at first.
    """
    one, two = np.concatenate([leader[0], keys]), np.concatenate([leader[1], checks])
    head = np.ones(len(one), bool)
    head[1:] = one[1:] != one[:-1]
    first = np.maximum.accumulate(np.where(head, np.arange(len(one)), 0))
    again = ~head & (two == two[first])
    return again[len(leader[0]) :], (one[-1:], two[first[-1:]])


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH, common: int = COMMON) -> DataFrame:
    """Each text (doc_id, text) without bytes in strings of ``length`` bytes seen before.

    doc_id, n_bytes, n_removed, spans (start and end of each removed run) and kept
    (the remaining bytes, joined).  A string was seen before if it also starts in a
    document of smaller doc_id, or earlier in the same one; overlaps count.

    NULL is an empty text; texts shorter than ``length`` stay whole.  Rows must have
    different doc_ids to count as different documents; a row without one stays
    whole.  Other columns are ignored.  No rows give no rows.  ``common`` changes how
    the work is dealt to tasks, not the result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = texts.filter("doc_id is not null")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in flat_texts(batch.column(1), _TEXT):
                yield pa.record_batch([_marked(data, offsets, length).view(np.int64)], ["key"])

    context = texts.sparkSession.sparkContext
    repeated = context.broadcast(_bit_map(known.mapInArrow(mark, "key long").groupBy("key").count().filter("count > 1")))

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ["marker", "ties", "digest", "check", "doc_id", "start", "end"]
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, _, data, offsets in flat_texts(batch.column(1), _TEXT):
                found = _markers(data, offsets, length)
                pieces, again = _pieces(*found[1:], offsets, length), _ties(*found, length)
                # These arrays are many times as large as the text.
                del found
                seen = _hits(repeated.value, pieces[0])
                markers, doc, starts, counts = (x[seen] for x in pieces)
                ends, owner = starts + counts + length - 1, ids[first + doc]
                ties = np.searchsorted(again, ends + 1) > np.searchsorted(again, starts)
                key, check = (PrefixHash(data, values)(starts, ends).view(np.int64) for values in (EXACT, mix(EXACT)))
                order = np.lexsort((starts - offsets[doc], owner, key))
                again, _ = _seen(key[order], check[order], (key[:0], check[:0]))
                one, copies = order[~again], np.sort(order[again])
                start, end = starts - offsets[doc], ends - offsets[doc]
                yield pa.record_batch([markers[one].view(np.int64), pa.array(ties[one]), key[one], check[one], owner[one], start[one], end[one]], columns)
                # Copies within the chunk are settled: runs of them go along as spans, dealt by document.
                new = np.ones(len(copies), bool)
                new[1:] = (doc[copies[1:]] != doc[copies[:-1]]) | (starts[copies[1:]] > ends[copies[:-1]])
                begin, last = copies[new], copies[np.roll(new, -1)]
                none = pa.nulls(len(begin), pa.int64())
                yield pa.record_batch([none, none.cast(pa.bool_()), owner[begin], none, owner[begin], start[begin], end[last]], columns)

    # The first of equal pieces keeps its marker; the others repeat as a whole.
    outlines = known.mapInArrow(outline, "marker long, ties boolean, digest long, check long, doc_id long, start long, end long")
    turn = F.row_number().over(Window.partitionBy("digest", "check").orderBy("doc_id", "start"))
    outlines = stored(outlines.select(F.when(turn == 1, F.col("marker")).alias("marker"), "ties", "doc_id", "start", "end"), "repeated-pieces")
    firsts = outlines.filter("marker is not null")
    unsettled = firsts.groupBy("marker").agg(F.count("*").alias("pieces"), F.max("ties").alias("ties")).filter("pieces > 1 or ties")
    unsettled = stored(unsettled.select(F.col("marker").alias("key"), "pieces"), "unsettled-markers")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([_place_keys(batch.column(0).to_numpy(), batch.column(1).to_numpy()).view(np.int64)], ["key"])

    places = firsts.select("doc_id", "start").mapInArrow(place, "key long")
    often = unsettled.filter(F.col("pieces") > common).select("key").toArrow()["key"].to_numpy().view(np.uint64)
    shared = context.broadcast((_bit_map(unsettled), _bit_map(places), often))

    names = ["marker", "doc_id", "start", "piece", "check", "end"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_markers, first_places, often = shared.value
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, _, data, offsets in flat_texts(batch.column(1), _TEXT):
                markers, doc, starts, counts = _pieces(*_markers(data, offsets, length)[1:], offsets, length)
                # A bit that another key set lets a piece through that is settled already, which does no harm.
                seen = np.flatnonzero(_hits(open_markers, markers))
                seen = seen[_hits(first_places, _place_keys(ids[first + doc[seen]], starts[seen] - offsets[doc[seen]]))]
                split = np.isin(markers[seen], often)
                if split.any():
                    many, seen = seen[split], seen[~split]
                    n = counts[many]
                    at = np.repeat(starts[many] - np.cumsum(n) + n, n) + np.arange(n.sum())
                    key, check = (PrefixHash(data, values)(at, at + length).view(np.int64) for values in (EXACT, mix(EXACT)))
                    of = np.repeat(doc[many], n)
                    owner, start = ids[first + of], at - offsets[of]
                    order = np.lexsort((start, owner, key))
                    again, _ = _seen(key[order], check[order], (key[:0], check[:0]))
                    one, copies = order[~again], np.sort(order[again])
                    yield pa.record_batch([key[one], owner[one], start[one], pa.nulls(len(one), pa.binary()), check[one], pa.nulls(len(one), pa.int64())], names)
                    # Copies within the chunk are settled: runs of them go along as spans, dealt by document.
                    new = np.diff(at[copies], prepend=-2) != 1
                    begin, last = copies[new], copies[np.roll(new, -1)]
                    yield pa.record_batch([owner[begin], owner[begin], start[begin], pa.nulls(len(begin), pa.binary()), pa.nulls(len(begin), pa.int64()), start[last] + length], names)
                ends = starts + counts + length - 1
                rows = pa.array([data[a:b].tobytes() for a, b in zip(starts[seen].tolist(), ends[seen].tolist(), strict=True)], pa.binary())
                yield pa.record_batch([markers[seen].view(np.int64), ids[first + doc[seen]], starts[seen] - offsets[doc[seen]], rows, pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.int64())], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        leader = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def found(table: pa.Table) -> pa.RecordBatch:
            marker, doc, start = (table.column(i).to_numpy() for i in range(3))
            pieces = pa.concat_arrays(table.column(3).cast(pa.large_binary()).chunks)
            return pa.record_batch(list(_repeats(marker, doc, start, pieces, length)), ["doc_id", "start", "end"])

        for batch in batches:
            settled = batch.filter(batch.column(5).is_valid())
            if settled.num_rows:
                yield pa.record_batch([settled.column(i) for i in (1, 2, 5)], ["doc_id", "start", "end"])
            strings = batch.filter(batch.column(4).is_valid())
            if strings.num_rows:
                again, leader = _seen(strings.column(0).to_numpy(), strings.column(4).to_numpy(), leader)
                start = strings.column(2).to_numpy()[again]
                yield pa.record_batch([strings.column(1).to_numpy()[again], start, start + length], ["doc_id", "start", "end"])
            batch = batch.filter(batch.column(3).is_valid())
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.nbytes for b in held) > _CHUNK:
                # Pieces come sorted by marker: what precedes the last marker is complete.
                table = pa.Table.from_batches(held)
                marker = table.column(0).to_numpy()
                last = int(np.searchsorted(marker, marker[-1]))
                if last:
                    yield found(table.slice(0, last))
                    held = table.slice(last).combine_chunks().to_batches()
        if sum(b.num_rows for b in held):
            yield found(pa.Table.from_batches(held))

    pieces = known.mapInArrow(cut, "marker long, doc_id long, start long, piece binary, check long, end long")
    spans = pieces.repartition("marker").sortWithinPartitions("marker", "doc_id", "start").mapInArrow(compare, "doc_id long, start long, end long")
    spans = spans.union(outlines.filter("marker is null").select("doc_id", "start", "end"))
    spans = stored(spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("found")), "repeated-strings")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, kept = [], [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                data, merged, rest, at = (text or "").encode(), [], [], 0
                for span in found or []:
                    if merged and span["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(span)
                for span in merged:
                    rest.append(data[at : span["start"]])
                    at = span["end"]
                rest.append(data[at:])
                kept.append(b"".join(rest))
                sizes.append((len(data), len(data) - len(kept[-1])))
                runs.append(merged)
            n_bytes, n_removed = np.array(sizes, np.int64).reshape(-1, 2).T
            span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([batch.column(0), n_bytes, n_removed, pa.array(runs, span_type), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    return texts.join(spans, "doc_id", "left").mapInArrow(keep, schema)


def deduplicated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated strings, the remaining bytes as a digest."""
    kept = drop_repeated_strings(read_corpus(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
