"""Document fingerprints by I-Match over several randomised lexicons.

The lexicon holds the terms whose inverse document frequency lies in a band:
neither so common that all texts share them nor so rare that one typing error
counts.  A fingerprint is a list of hashes over the sorted distinct terms of a
text: first all that lie in the lexicon, then those in each of several random
parts of it.  Small edits leave most parts untouched, so the share of equal hashes
tells how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shares of the documents that a term of the lexicon occurs in.
LEAST_SHARE = 0.001
MOST_SHARE = 0.2
#: Each part of the lexicon holds one in so many of its terms: large parts tell
#: small edits apart, small ones still agree when half of a text was replaced.
PARTS = (4, 16, 32, 64, 64, 64, 64, 128, 128, 128, 128, 128, 128, 128, 128, 128)
#: Size of the lexicon's bit map, as a power of two.  A lexicon has at most
#: 1 / LEAST_SHARE times as many terms as a text has different words on average: for
#: 300 of them, fewer than one in fifty other words passes as a term.
MAP_BITS = 22


def _terms(text: Column) -> Column:
    """Hashes of the distinct words of a text."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def _places(term: Column) -> list[Column]:
    """The two bits of the map that a term of the lexicon sets."""
    return [F.shiftrightunsigned(term, 64 - i * MAP_BITS).bitwiseAND((1 << MAP_BITS) - 1).cast("int") for i in (1, 2)]


def lexicon(docs: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> list[int]:
    """The terms of ``docs`` (text) within the band, as a bit map of a fixed size."""
    rows = docs.count()
    counts = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").count()
    band = counts.filter((F.col("count") >= max(2, least * rows)) & (F.col("count") <= max(2, most * rows)))
    places = band.select(F.explode(F.array(*_places(F.col("term")))).alias("place"))
    bits = places.select(F.shiftright("place", 6).alias("at"), F.expr("shiftleft(1L, place & 63)").alias("bit"))
    found = {r["at"]: r["bits"] for r in bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).collect()}
    return [found.get(i, 0) for i in range(1 << (MAP_BITS - 6))]


def fingerprint(text: Column, terms: list[int]) -> Column:
    """The fingerprint of a text: a hash for the lexicon and for each part, ``-`` where the text has no term.

    Equal texts have equal fingerprints.  A text without any term of the lexicon is
    hashed over all its words.  Where no part has a term, the first hash is over all
    words.  Only texts without words, NULL included, have ``-`` everywhere.
    """
    # One string, as a list would become an expression for each number.
    known = F.split(F.lit(",".join(map(str, terms))), ",").cast("array<long>")

    def in_lexicon(term: Column) -> Column:
        one, two = (F.getbit(F.get(known, F.shiftright(place, 6)), place.bitwiseAND(63)) == 1 for place in _places(term))
        return one & two

    def hashes(distinct: Column) -> Column:
        # An inner transform names each step, so that it is computed once.
        held = F.transform(F.array(distinct), lambda all_: F.struct(F.filter(all_, in_lexicon).alias("band"), all_.alias("all")))
        chosen = F.transform(held, lambda h: F.struct(F.array_sort(F.when(F.size(h["band"]) > 0, h["band"]).otherwise(h["all"])).alias("terms"), h["all"].alias("all")))
        split = F.transform(chosen, lambda c: F.struct(c["terms"].alias("terms"), c["all"].alias("all"), F.array(*[_part(c["terms"], i, n) for i, n in enumerate(PARTS)]).alias("parts")))
        return F.transform(split, lambda s: F.concat_ws(":", _whole(s), s["parts"]))[0]

    return hashes(_terms(text))


def _whole(split: Column) -> Column:
    """Hash of all terms of the lexicon, or of all words where no part has a term."""
    empty = F.forall(split["parts"], lambda p: p == "-")
    terms = F.when(empty, F.array_sort(split["all"])).otherwise(split["terms"])
    return F.when(F.size(split["all"]) > 0, F.hex(F.xxhash64(terms))).otherwise("-")


def _part(terms: Column, number: int, parts: int) -> Column:
    """Hash of the terms in one random part of the lexicon."""
    mine = F.filter(terms, lambda t: F.pmod(F.xxhash64(t, F.lit(number)), F.lit(parts)) == 0)
    return F.transform(F.array(mine), lambda m: F.when(F.size(m) > 0, F.hex(F.xxhash64(m))).otherwise("-"))[0]


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes of two fingerprints among the parts in which either has terms.

    1 for equal fingerprints, those without terms included; NULL only if one is NULL.
    """
    pairs = F.filter(F.arrays_zip(F.split(one, ":").alias("a"), F.split(other, ":").alias("b")), lambda p: (p["a"] != "-") | (p["b"] != "-"))
    equal = F.filter(pairs, lambda p: p["a"] == p["b"])
    return F.when(one == other, 1.0).when(one.isNotNull() & other.isNotNull(), F.size(equal) / F.size(pairs))
