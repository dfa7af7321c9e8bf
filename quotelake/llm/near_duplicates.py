"""Near-duplicate documents by MinHash with tensored banding.

A hash table for candidates needs a key of several minhashes, and a high recall
needs many tables.  Instead of fresh minhashes for each table, two small
collections of ``SIDE`` keys are made, each key from two minhashes, and table
(i, j) uses key i of the first with key j of the second: 64 tables from 32
minhashes rather than 256.  Two documents of similarity 0.8 share a table with
probability 0.9994, and more if they are closer.

Candidates are confirmed on their full shingle sets.  Documents with equal sets
are first folded into one representative.  Within a table key, documents are
tried against one leader at a time, and only pairs that are not yet connected
are tried further, so a large group of copies costs about one pair a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.components import connected_components
from quotelake.llm.hashing import BASE, FOLDED, SPACED, PrefixHash, flat_texts, mix, sequence_hashes, word_spans
from quotelake.llm.storage import read_corpus, stored

SHINGLE = 5
PERCENT = 80
SIDE = 8
LEADER_ROUNDS = 2
SKETCH = 256


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each document, sorted, and where each document's begin."""
    starts, ends, words = word_spans(data, offsets, SPACED)
    hashes, lengths = mix(PrefixHash(data, FOLDED)(starts, ends)), np.diff(words)
    prints = np.zeros(len(hashes), np.uint64)
    runs = sequence_hashes(hashes, size)
    prints[: len(runs)] = runs
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    for d in np.flatnonzero((lengths > 0) & (lengths < size)):
        prints[words[d]] = sequence_hashes(hashes[words[d] : words[d + 1]], lengths[d])[0] ^ np.uint64(lengths[d])
    new = np.zeros(len(prints), bool)
    for a, n in zip(words[:-1].tolist(), counts.tolist(), strict=True):
        if n:
            part = prints[a : a + n]
            part.sort()
            new[a] = True
            new[a + 1 : a + n] = part[1:] != part[:-1]
    before = np.concatenate([[0], np.cumsum(new)])
    return prints[new], before[words]


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the set, and the two collections of keys."""
    seeds = mix(np.arange(1, 4 * SIDE + 1, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in flat_texts(batch.column(1)):
                prints, places = _shingles(data, offsets, size)
                counts = np.diff(places)
                full = np.flatnonzero(counts)
                at = places[full]
                least = np.zeros((len(counts), 4 * SIDE), np.uint64)
                digest = np.zeros((2, len(counts)), np.uint64)
                if len(full):
                    for i, seed in enumerate(seeds):
                        least[full, i] = np.minimum.reduceat((prints ^ seed) * (seed | np.uint64(1)), at)
                    digest[0, full], digest[1, full] = np.add.reduceat(prints, at), np.add.reduceat(mix(prints), at)
                keys = mix(least[:, ::2] * np.uint64(BASE) + least[:, 1::2]).view(np.int64)
                sides = [pa.FixedSizeListArray.from_arrays(np.ascontiguousarray(k).ravel(), SIDE).cast(pa.list_(pa.int64())) for k in (keys[:, :SIDE], keys[:, SIDE:])]
                yield pa.record_batch([batch.column(0)[first:end], counts.astype(np.int64), *digest.view(np.int64), *sides], ["doc_id", "n", "d1", "d2", "left", "right"])

    schema = "doc_id long, n long, d1 long, d2 long, left array<long>, right array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, schema)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id and its set of shingle hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in flat_texts(batch.column(1)):
                prints, places = _shingles(data, offsets, size)
                sets = pa.ListArray.from_arrays(places.astype(np.int32), prints.view(np.int64))
                yield pa.record_batch([batch.column(0)[first:end], sets], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(collect, "doc_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are alike enough."""
    one, other = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    joined = pairs.join(one, "a").join(other, "b")
    return joined.filter(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b")


def _near_size(n: Column, m: Column, percent: int) -> Column:
    """Sets of more different sizes can't be alike enough."""
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _near_sketch(percent: int) -> Column:
    """Whether two sets can be alike enough by their ``SKETCH`` smallest hashes.

    What two sets share is in both sketches, or among the hashes that one of them
    doesn't tell: so the sum of both is never too small, and no link is lost.
    """
    common = F.size(F.array_intersect("sketch", "sketch_1")) + F.greatest("untold", "untold_1")
    return (100 + percent) * common >= percent * (F.col("n") + F.col("n_1"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Components of documents (doc_id, text) linked by similar shingle sets.

    doc_id, n_shingles (distinct runs of ``shingle`` lower-cased words; a shorter
    text is one), component_id (smallest doc_id reachable over links) and kept
    (the document is that one).  A link is a Jaccard similarity of at least
    ``percent`` hundredths.

    NULL and empty texts have no shingles and no links.  Rows that share a doc_id
    are one document, and repeated rows stay repeated.  A row without a doc_id is
    linked with nothing; its component_id is NULL and it is kept.  Other columns
    are ignored.  No rows give no rows.
    """
    signed = stored(_signed(docs, shingle), "minhash")
    alike = signed.filter("n > 0 and doc_id is not null").groupBy("n", "d1", "d2").agg(F.min("doc_id").alias("doc"), F.first("left").alias("left"), F.first("right").alias("right"))
    folded = stored(alike, "distinct-sets")

    tables = folded.select("doc", "right", F.posexplode("left").alias("i", "u")).select("*", F.posexplode("right").alias("j", "v"))
    tables = tables.select("doc", "i", "j", F.xxhash64("i", "u", "j", "v").alias("key"))
    shared = tables.groupBy("key").agg(F.min("doc").alias("lo"), F.max("doc").alias("hi")).filter("lo < hi").select("key")
    # Documents with a table key that another one has too.
    members = stored(tables.join(shared, "key"), "shared-keys")
    suspects = members.select(F.col("doc").alias("doc_id")).distinct()
    sets = stored(_sets(docs.join(stored(suspects, "suspects"), "doc_id", "left_semi"), shingle).dropDuplicates(["doc_id"]), "shingle-sets")

    links: DataFrame | None = None
    members = members.join(folded.select("doc", "n"), "doc")
    joined = members.withColumn("component", F.col("doc"))
    for turn in range(LEADER_ROUNDS):
        # Each key's documents against one leader, another one each turn.
        leader = F.min(F.struct(F.xxhash64("doc", F.lit(turn)) if turn else F.lit(0).cast("long"), "doc", "n", "component"))
        heads = joined.groupBy("key").agg(leader.alias("l"), F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi").select("key", "l.doc", "l.n", "l.component")
        heads = heads.toDF("key", "b", "m", "other")
        pairs = joined.join(heads, "key").filter((F.col("component") != F.col("other")) & _near_size(F.col("n"), F.col("m"), percent))
        pairs = pairs.select(F.least("doc", "b").alias("a"), F.greatest("doc", "b").alias("b")).distinct()
        links = _relinked(links, _confirmed(pairs, sets, percent))
        joined = members.join(links, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    # What is left: keys that still hold several components.  Documents outside the
    # key's largest component are tried against all others.
    open_keys = joined.groupBy("key").agg(F.mode("component", True).alias("main"), F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi").select("key", "main")
    sketches = sets.select(F.col("doc_id").alias("doc"), F.transform(F.slice("shingles", 1, SKETCH), lambda x: x.bitwiseAND(0x7FFFFFFF).cast("int")).alias("sketch"), F.size("shingles").alias("untold"))
    sketches = sketches.withColumn("untold", F.col("untold") - F.size(F.array_distinct("sketch")))
    # Two documents share several tables (i, j).  The pair counts in the first one only:
    # where none of their earlier keys of either collection agree.
    earlier = folded.select("doc", "left", "right")
    rest = joined.join(open_keys, "key").join(earlier, "doc").join(sketches, "doc")
    rest = rest.withColumn("left", F.slice("left", F.lit(1), F.col("i"))).withColumn("right", F.slice("right", F.lit(1), F.col("j")))
    rest = stored(rest, "open-keys")
    one = rest.filter("component != main").select("key", *[F.col(c).alias(f"{c}_1") for c in ("doc", "n", "component", "left", "right", "sketch", "untold")])
    apart = (F.col("component") != F.col("component_1")) & ((F.col("component") == F.col("main")) | (F.col("doc_1") < F.col("doc")))
    once = ~F.arrays_overlap("left", "left_1") & ~F.arrays_overlap("right", "right_1")
    near = one.join(rest, (one["key"] == rest["key"]) & apart & _near_size(F.col("n"), F.col("n_1"), percent) & once & _near_sketch(percent))
    pairs = near.select(F.least("doc", "doc_1").alias("a"), F.greatest("doc", "doc_1").alias("b")).distinct()
    links = _relinked(links, _confirmed(pairs, sets, percent))

    found = folded.select("n", "d1", "d2", "doc").join(links, "doc", "left").select("n", "d1", "d2", F.coalesce("component", "doc").alias("component"))
    out = signed.select("doc_id", "n", "d1", "d2").join(found, ["n", "d1", "d2"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def _relinked(links: DataFrame | None, pairs: DataFrame) -> DataFrame:
    """doc and component after more pairs (a, b) were linked."""
    edges = pairs if links is None else pairs.union(links.select("component", "doc"))
    return connected_components(edges)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept."""
    gone = stored(near_duplicates(docs).filter("not kept").select("doc_id"), "near-duplicates")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents on four-word shingles."""
    return near_duplicates(read_corpus(spark, tables_dir, "documents"), shingle=4)
