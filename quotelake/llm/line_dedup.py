"""Removal of lines that repeat across documents.

Two Bloom filters of a fixed size hold the lines seen once and those seen
twice.  Only lines that the second filter knows are shuffled, to confirm the
repeat by a 128-bit digest and to find the first document that holds it.  The
filters never lose a repeat.  With more lines than they were sized for, more
unique lines are shuffled too, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.storage import read_corpus, stored

LEAST_LENGTH = 10
#: Bits of each filter as a power of two: 8 MB each.
FILTER_BITS = 26
_PART = 1 << 16
_BLANKS = b" \t\n\v\f\r"


def _keys(text: str | None, least: int) -> tuple[list[str], list[bytes | None]]:
    """The lines of a text and their digests; lines with a shorter key have none."""
    lines = (text or "").split("\n")
    digests = []
    for line in lines:
        # Of bytes, only A-Z are lower-cased and only ASCII blanks stripped.
        key = line.encode().lower().strip(_BLANKS) if len(line) >= least else b""
        digests.append(xxhash.xxh3_128_digest(key) if len(key) >= least and (key.isascii() or len(key.decode()) >= least) else None)
    return lines, digests


def _places(digests: np.ndarray) -> np.ndarray:
    """Three filter positions of each digest, given as two 64-bit numbers."""
    a, b = digests.view("<u8").reshape(-1, 2).T
    return np.stack([a, b, a + np.uint64(3) * b]) >> np.uint64(64 - FILTER_BITS)


def _numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8)


def _seen_twice(lines: DataFrame) -> np.ndarray:
    """The filter of digests that more than one row of ``lines`` holds, as bits."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(1 << FILTER_BITS, bool), np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            if batch.num_rows:
                digests, counts = np.unique(_numbers(batch.column(0)).view("V16"), return_counts=True)
                places = _places(digests)
                twice[places[:, once[places].all(axis=0) | (counts > 1)]] = True
                once[places] = True
        yield from _parts(once, twice)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Streams over the tasks' filters: what two tasks have seen once was seen twice.
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for part, once, twice in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                a, b = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
                have = held.setdefault(part, [np.zeros_like(a), np.zeros_like(b)])
                have[1] |= b | (have[0] & a)
                have[0] |= a
        for part, (once, twice) in held.items():
            if twice.any():
                yield pa.record_batch([[part], [once.tobytes()], [twice.tobytes()]], ["part", "once", "twice"])

    schema = "part long, once binary, twice binary"
    filters = lines.select("line").mapInArrow(build, schema).repartition("part").mapInArrow(merge, schema)
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in filters.select("part", "twice").toLocalIterator():
        at = row["part"] * _PART // 8
        bits[at : at + _PART // 8] = np.frombuffer(row["twice"], np.uint8)
    return bits


def _parts(once: np.ndarray, twice: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The parts of a task's filters that hold anything."""
    for part in range(len(once) // _PART):
        at = slice(part * _PART, (part + 1) * _PART)
        if once[at].any():
            yield pa.record_batch([[part], [np.packbits(once[at]).tobytes()], [np.packbits(twice[at]).tobytes()]], ["part", "once", "twice"])


def drop_repeated_lines(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Each document (doc_id, text) without lines that an earlier document holds.

    doc_id, n_lines, n_dropped and text (the other lines, joined again).  Lines are
    compared without blanks at their ends and with A-Z lower-cased; shorter ones
    than ``least_length`` characters always stay.  A line found in several documents
    stays in the one with the smallest doc_id, there as often as it occurs.

    A NULL or empty text is one empty line.  Rows that share a doc_id are one
    document.  A row without a doc_id keeps its lines and takes none from others.
    Other columns are ignored.  No rows give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lines = [], []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = {*_keys(text, least_length)[1]} - {None}
                ids += [doc_id] * len(found)
                lines += found
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(lines, pa.binary())], ["doc_id", "line"])

    lines = stored(texts.filter("doc_id is not null").mapInArrow(split, "doc_id long, line binary"), "lines")
    known = lines.sparkSession.sparkContext.broadcast(_seen_twice(lines))

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _places(_numbers(batch.column(1)))
            hit = (known.value[places >> np.uint64(3)] >> (7 - (places & np.uint64(7)))) & 1
            yield batch.filter(pa.array(hit.all(axis=0)))

    suspects = lines.mapInArrow(suspected, "doc_id long, line binary")
    repeated = suspects.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    later = suspects.join(repeated, "line").filter("doc_id > first")
    dropped = stored(later.groupBy("doc_id").agg(F.collect_set("line").alias("dropped")), "dropped-lines")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, kept = [], []
            for text, gone in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                rows, n = (text or "").split("\n"), 0
                if gone:
                    gone, all_rows = set(gone), len(rows)
                    rows = [x for x, key in zip(*_keys(text, least_length), strict=True) if key not in gone]
                    n = all_rows - len(rows)
                counts.append((len(rows) + n, n))
                kept.append("\n".join(rows))
            n_lines, n_dropped = np.array(counts, np.int64).reshape(-1, 2).T
            yield pa.record_batch([batch.column(0), n_lines, n_dropped, pa.array(kept, pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])

    return texts.join(dropped, "doc_id", "left").mapInArrow(keep, "doc_id long, n_lines long, n_dropped long, text string")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated lines, the remaining text as a digest."""
    kept = drop_repeated_lines(read_corpus(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
