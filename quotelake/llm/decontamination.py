"""Benchmark decontamination by winnowing.

The text is a sequence of lower-cased words.  Of the k-gram hashes in each
window of ``window`` words the smallest is the window's fingerprint, so equal
windows have equal fingerprints and every shared span of at least a window is
found.  Documents and test items are joined on fingerprints, and each hit is
extended to the whole window, compared word for word.

A test item shorter than a window is one window of its own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.hashing import ALPHANUMERIC, FOLDED, PrefixHash, flat_texts, mix, sequence_hashes, sliding_min, word_spans
from quotelake.llm.storage import read_corpus, stored

WINDOW = 13
GRAM = 5
#: Size of the bit map of test fingerprints that documents are tried on first.
MAP_BITS = 22

_WINDOWS = "array<struct<fingerprint: long, start: int, size: int, words: string>>"
_WINDOW_TYPE = pa.list_(pa.struct([("fingerprint", pa.int64()), ("start", pa.int32()), ("size", pa.int32()), ("words", pa.string())]))


def _fingerprinted(rows: DataFrame, key: str, sizes: list[int], window: int, gram: int, seen: bytes | None) -> DataFrame:
    """key, n_words and windows of each text: the windows whose fingerprint is in the bit map ``seen``.

    Without a map all windows count, and a text shorter than a window is one.
    """
    known = None if seen is None else np.unpackbits(np.frombuffer(seen, np.uint8), bitorder="little").view(bool)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in flat_texts(batch.column(1)):
                starts, ends, words = word_spans(data, offsets, ALPHANUMERIC)
                hashes = mix(PrefixHash(data, FOLDED)(starts, ends))
                found = [[] for _ in range(end - first)]
                lengths = np.diff(words)
                for size in sizes:
                    width = min(size, gram) if size == window else size
                    prints = sliding_min(sequence_hashes(hashes, width), size - width + 1)
                    if known is None:
                        at = np.arange(len(prints))
                    else:
                        at = np.flatnonzero(known[prints >> np.uint64(64 - MAP_BITS)])
                    doc = np.searchsorted(words, at, side="right") - 1
                    fits = at + size <= words[doc + 1]
                    if known is None and size < window:
                        fits &= lengths[doc] == size
                    for i, d in zip(at[fits].tolist(), doc[fits].tolist(), strict=True):
                        text = b" ".join(data[a:b].tobytes() for a, b in zip(starts[i : i + size], ends[i : i + size], strict=True))
                        found[d].append({"fingerprint": int(prints[i].view(np.int64)), "start": i - int(words[d]), "size": size, "words": text.lower().decode()})
                yield pa.record_batch([batch.column(0)[first:end], lengths.astype(np.int64), pa.array(found, _WINDOW_TYPE)], [key, "n_words", "windows"])

    return rows.select(F.col(key), F.col("text").cast("string")).mapInArrow(scan, f"{key} {rows.schema[key].dataType.simpleString()}, n_words long, windows {_WINDOWS}")


def contamination(docs: DataFrame, tests: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """How much of each document (doc_id, text) occurs in test items (item_id, text).

    doc_id, n_words, n_hit (words inside an occurrence of a window), item_ids
    (items with occurring windows, as sorted strings) and contaminated: at least
    one word in twenty is hit.

    NULL and empty texts have no words and hit nothing.  Rows that share a doc_id
    are one document; repeated rows count once.  A test item without an id makes
    hits but is not listed.  Other columns are ignored.  No rows give no rows.
    """
    sizes = list(range(1, window + 1))
    items = stored(_fingerprinted(tests, "item_id", sizes, window, gram, None).select("item_id", F.explode("windows").alias("w")).select("item_id", "w.*"), "test-windows")
    # Equal windows of many items are one row with a list of items.
    windows = items.groupBy("fingerprint", "words").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    # The map has a fixed size, whatever the number of items.
    bit = F.shiftrightunsigned("fingerprint", 64 - MAP_BITS) + 1
    parts = items.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    seen = bytearray(1 << (MAP_BITS - 3))
    for part in parts.collect():
        at = (part["part"] - 1) * len(part["bits"])
        seen[at : at + len(part["bits"])] = part["bits"]
    used = [r["size"] for r in items.select("size").distinct().collect()]

    suspects = _fingerprinted(docs, "doc_id", used, window, gram, bytes(seen)).select("doc_id", "n_words", F.explode_outer("windows").alias("w"))
    hits = suspects.select("doc_id", "n_words", "w.*").join(windows, ["fingerprint", "words"], "left")
    span = F.when(F.col("items").isNotNull(), F.struct("start", (F.col("start") + F.col("size")).alias("end")))
    each = hits.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_set(span)).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids")
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach")),
        lambda s, x: F.struct((s["n"] + F.greatest(x["end"] - F.greatest(x["start"], s["reach"]), F.lit(0))).alias("n"), F.greatest(x["end"], s["reach"]).alias("reach")),
        lambda s: s["n"],
    )
    n_hit = F.col("n_hit")
    return each.select("doc_id", "n_words", covered.alias("n_hit"), "item_ids").withColumn("contaminated", (n_hit > 0) & (20 * n_hit >= F.col("n_words")))


def decontaminate(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents, all columns kept."""
    bad = stored(contamination(docs, tests).filter("contaminated").select("doc_id"), "contaminated")
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["doc_id"]), "left_anti")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark, its item list as a digest."""
    found = contamination(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
    ids = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), ids.alias("items_sha256"), "contaminated")
