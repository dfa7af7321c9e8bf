"""Mixing sources to target weights with exact quotas per output shard.

The documents of a source are permuted and laid out end to end, word by word,
and the source repeats as often as its target asks.  The row of words is cut
into blocks.  A splitting tree deals the blocks of all sources to the output
shards: at each node a multivariate-hypergeometric draw divides the node's
quotas between its two halves, so that every shard gets a random mix and the
quotas stay exact.  Each shard takes its own, disjoint blocks of each source and
shuffles them locally.

Only one row a source and constants reach the Spark driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelake.llm.storage import read_corpus, stored

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2.0
SHARDS = 16
SEED = 20
#: Documents to a bucket, on average: the unit in which a source is permuted.
BUCKET = 512
#: Blocks that a shard gets, on average.
SHARD_BLOCKS = 256


def target_sizes(sizes: list[int], weights: list[float], share: float = SHARE, most: float = MOST_REPEATS) -> list[float]:
    """Words to take from each source: ``share`` times all words, divided by weight.

    No source gives more than ``most`` times its size; what it can't give is
    shared again by weight among the others.
    """
    targets, rest, open_ = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while open_:
        each = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if each * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else each * weights[i]
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def split_quotas(quotas: list[int], shards: int, seed: int = SEED) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); the columns sum up to ``quotas``."""
    rng = np.random.default_rng(seed)
    nodes = [(np.array(quotas, np.int64), shards)]
    while any(n > 1 for _, n in nodes):
        halves = []
        for have, n in nodes:
            if n == 1:
                halves.append((have, 1))
                continue
            left = np.zeros_like(have)
            draws, rest = int(have.sum()) * (n // 2) // n, int(have.sum())
            for i, k in enumerate(have.tolist()):
                # One colour after another: a hypergeometric draw against all that follow.
                rest -= k
                left[i] = rng.hypergeometric(k, rest, draws) if k + rest and max(k, rest) < 10**9 else min(k, round(draws * k / max(1, k + rest)))
                draws -= int(left[i])
            halves += [(left, n // 2), (have - left, n - n // 2)]
        nodes = halves
    return np.array([have for have, _ in nodes])


def _fill(items: Column, room: Column) -> Column:
    """Documents of a bucket that fit into ``room`` words, tried from the largest down."""
    start = F.struct(room.cast("long").alias("room"), F.array().cast("array<long>").alias("rows"))

    def add(s: Column, x: Column) -> Column:
        taken = F.struct((s["room"] - x["size"]).alias("room"), F.concat(s["rows"], F.array(x["row"])).alias("rows"))
        return F.when(x["size"] <= s["room"], taken).otherwise(s)

    return F.aggregate(items, start, add, lambda s: s["rows"])


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document (doc_id, text, source), and into which shards.

    doc_id, source, size (words), source_size, target (words to take from the
    source), copies and shards (one number for each copy).  ``weights`` go round
    the sources in code-point order, a NULL source last.

    NULL and empty texts have no words and are taken as often as their source is
    taken whole.  Rows that share a doc_id are documents of their own.  Sources
    without words have target 0.  Other columns are ignored.  No rows give no rows.
    The same rows give the same mix, however they are stored.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", words.alias("size")).groupBy("doc_id", "source", "size").count()
    # Equal rows are numbered, so that the mix doesn't depend on how the rows are stored.
    sized = sized.select("doc_id", "source", "size", F.explode(F.sequence(F.lit(1).cast("long"), "count")).alias("nth"))
    sized = stored(sized.withColumn("row", F.monotonically_increasing_id()), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = target_sizes([r["words"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))])
    block = max(1, int(sum(targets)) // (shards * SHARD_BLOCKS))
    quotas = split_quotas([int(t) // block + 1 for t in targets], shards, seed) if totals else np.zeros((shards, 0), int)
    plan = [(r["source"], r["words"], t, max(1, r["docs"] // BUCKET), np.cumsum(q).tolist()) for r, t, q in zip(totals, targets, quotas.T, strict=True)]
    sources = docs.sparkSession.createDataFrame(plan, "name string, source_size long, target double, buckets long, ends array<long>")

    placed = sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    order = F.xxhash64(F.lit(seed), "doc_id", "size", "nth")
    placed = placed.withColumn("order", order).withColumn("bucket", F.pmod("order", F.col("buckets")))
    # Where each bucket begins in its source's row of words, from the buckets' totals.
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("source", "bucket", "source_size", "target").agg(F.sum("size").alias("held"))
    starts = starts.withColumn("start", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
    # Whole rounds take every document; the rest of the target ends within one bucket.
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    starts = starts.withColumn("rounds", rounds).withColumn("rest", F.round(F.col("target") - F.col("rounds") * F.col("source_size")).cast("long"))
    starts = stored(starts.drop("source_size", "target"), "buckets")
    ending = starts.filter("start < rest and rest < start + held").select(F.col("source").alias("s"), F.col("bucket").alias("b"), (F.col("rest") - F.col("start")).alias("room"))
    in_last = placed.join(ending, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    in_last = in_last.groupBy("s", "b", "room").agg(F.sort_array(F.collect_list(F.struct("size", "order", "row")), False).alias("items"))
    chosen = in_last.select(F.explode(_fill(F.col("items"), F.col("room"))).alias("row"), F.lit(1).alias("last"))

    starts = starts.select(F.col("source").alias("s"), F.col("bucket").alias("b"), "start", "held", "rounds", "rest")
    out = placed.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))).join(chosen, "row", "left")
    whole = (F.col("start") + F.col("held") <= F.col("rest")) & (F.col("rest") > 0)
    copies = (F.col("rounds") + F.when(whole | F.col("last").isNotNull(), 1).otherwise(0)).cast("int")
    # A copy lies behind those before it in its bucket; the last round may use only some of them.
    before = Window.partitionBy("s", "b").orderBy("order", "size", "nth").rowsBetween(Window.unboundedPreceding, -1)
    out = out.withColumn("copies", copies).withColumn("ahead", F.coalesce(F.sum("size").over(before), F.lit(0)))
    out = out.withColumn("ahead_last", F.coalesce(F.sum(F.when(F.col("copies") > F.col("rounds"), F.col("size"))).over(before), F.lit(0)))

    def shard(copy: Column) -> Column:
        at = copy * F.col("source_size") + F.col("start") + F.when(copy < F.col("rounds"), F.col("ahead")).otherwise(F.col("ahead_last"))
        return F.least(F.size(F.filter("ends", lambda end: end <= F.floor(at / block))), F.lit(shards - 1))

    dealt = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), shard)).otherwise(F.array().cast("array<int>"))
    return out.select("doc_id", "source", "size", "source_size", "target", "copies", dealt.alias("shards"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as they are taken, all columns kept.

    Each output shard is a partition of its own, shuffled.  Rows that share a
    doc_id are taken together, as often as the most taken one of them.
    """
    taken = mixed_documents(docs, weights, shards, seed).filter("copies > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(F.max(F.struct("copies", "shards"))["shards"].alias("taken_shards"))
    rows = docs.join(stored(taken, "mix"), docs["doc_id"].eqNullSafe(F.col("taken_id")))
    rows = rows.select(docs["*"], F.posexplode("taken_shards").alias("taken_copy", "taken_shard"))
    dealt = rows.repartition("taken_shard").sortWithinPartitions("taken_shard", F.xxhash64(F.lit(seed), "doc_id", "taken_copy"))
    return dealt.select(*docs.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    mix = mixed_documents(read_corpus(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies", "shards")
