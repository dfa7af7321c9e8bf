"""Exact order statistics without sorting or collecting a column.

An exact median over a whole table cannot use Spark's ``percentile``, which
buffers every value of a group in one task.  Radix selection narrows the
value range instead: each pass counts the values of the current range in a
fixed number of equal-width buckets (a small distributed aggregate), keeps
the bucket that holds the wanted rank and repeats until the range is one
value.  Values are whole numbers (decimals are taken in units of their last
place), so a range of width w needs about log(w) / log(buckets) passes; the
driver only sees bucket counts, never table data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


@dataclass
class _Target:
    key: str
    tid: int
    want: int
    rank: int
    lo: int
    hi: int

    @property
    def done(self) -> bool:
        return self.lo == self.hi


def select_ranks(values: DataFrame, ranks: dict[str, list[int]], bounds: dict[str, tuple[int, int]],
                 buckets: int = BUCKETS, hints: dict[tuple[str, int], tuple[int, int]] | None = None
                 ) -> dict[tuple[str, int], int]:
    """Values at 1-based ``ranks`` (ascending) of each key.

    ``values`` has columns ``key`` (string) and ``u`` (long, non-NULL).
    ``bounds`` gives each key's (min, max).  ``hints`` may give, per
    (key, rank), a narrower range believed to hold the value (for instance
    from an approximate quantile); the first pass counts the values below it
    and falls back to the full range if the value is not inside.
    Returns {(key, rank): value}.
    """
    spark = values.sparkSession
    hints = hints or {}
    targets, below = [], {}
    for key, wanted in ranks.items():
        lo, hi = bounds[key]
        for r in wanted:
            t = _Target(key, len(targets), r, r, int(lo), int(hi))
            if (key, r) in hints:
                t.lo, t.hi = max(t.lo, int(hints[(key, r)][0])), min(t.hi, int(hints[(key, r)][1]))
                below[t.tid] = (int(lo), int(hi))
            targets.append(t)
    while True:
        active = [t for t in targets if not t.done]
        if not active:
            break
        spec = spark.createDataFrame(
            [(t.key, t.tid, t.lo, t.hi, max(1, -(-(t.hi - t.lo + 1) // buckets)), t.tid in below) for t in active],
            "key string, tid int, lo long, hi long, width long, count_below boolean",
        )
        in_range = (F.col("u") >= F.col("lo")) & (F.col("u") <= F.col("hi"))
        hist = (
            values.join(F.broadcast(spec), "key")
            .filter(in_range | (F.col("count_below") & (F.col("u") < F.col("lo"))))
            .groupBy("tid", F.when(F.col("u") < F.col("lo"), F.lit(-1)).otherwise(F.expr("(u - lo) div width")).alias("b"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        counts: dict[int, list[tuple[int, int]]] = {}
        for row in hist.collect():
            counts.setdefault(row["tid"], []).append((row["b"], row["n"]))
        for t in active:
            width = max(1, -(-(t.hi - t.lo + 1) // buckets))
            found = counts.get(t.tid, [])
            if t.tid in below:
                full = below.pop(t.tid)
                t.rank -= sum(n for b, n in found if b == -1)
                inside = sum(n for b, n in found if b >= 0)
                if t.rank < 1 or t.rank > inside:
                    # The hint missed: search the whole range instead.
                    t.rank, (t.lo, t.hi) = t.want, full
                    continue
            seen = 0
            for b, n in sorted(x for x in found if x[0] >= 0):
                if seen + n >= t.rank:
                    t.rank -= seen
                    t.lo, t.hi = t.lo + b * width, min(t.hi, t.lo + (b + 1) * width - 1)
                    break
                seen += n
            else:
                raise ValueError(f"rank {t.rank} out of range for {t.key}")
    return {(t.key, t.want): t.lo for t in targets}


def median_ranks(m: int) -> list[int]:
    """1-based ranks whose mean is the median of m values."""
    if m <= 0:
        return []
    return [(m + 1) // 2] if m % 2 else [m // 2, m // 2 + 1]
