"""Alignment of two tokenizers' tokens on the same text.

Both tokenizers cut a text into tokens, and where a token of each ends at the same
byte, the text can be cut for both.  Common ends are found by galloping: each end in
the shorter list is searched in the longer one from where it should be, first in
doubling steps, then by halving.  Their places in both lists slice the tokens into
groups that cover the same bytes.  Many texts are searched at once, end to end.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.storage import read_corpus, stored
from quotelake.llm.tokens import Encoder, Lent

#: Characters of texts that are aligned at once, or one text if that is longer.
_CHUNK = 1 << 17
#: Words that the first tokenizer remembers in each half of its memory; the second model needs room too.
_CACHED_WORDS = 100_000


def common_ends(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the numbers that are in both rising lists stand in the one and in the other."""
    if len(one) > len(other):
        return common_ends(other, one)[::-1]
    if not len(one):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Each number is searched between low and high: other[low] <= number < other[high].
    n = len(other)
    low = np.arange(len(one)) * n // len(one)
    high = low + 1
    step, far = 1, np.flatnonzero(other[low] > one)
    while len(far):
        high[far] = low[far]
        low[far] = np.maximum(low[far] - step, 0)
        far = far[(other[low[far]] > one[far]) & (low[far] > 0)]
        step *= 2
    step, far = 1, np.flatnonzero((high < n) & (other[np.minimum(high, n - 1)] <= one))
    while len(far):
        low[far] = high[far]
        high[far] = np.minimum(high[far] + step, n)
        far = far[high[far] < n]
        far = far[other[high[far]] <= one[far]]
        step *= 2
    wide = np.flatnonzero(high - low > 1)
    while len(wide):
        middle = (low[wide] + high[wide]) // 2
        above = other[middle] > one[wide]
        high[wide[above]], low[wide[~above]] = middle[above], middle[~above]
        wide = wide[high[wide] - low[wide] > 1]
    found = np.flatnonzero(other[low] == one)
    return found, low[found]


class Aligner:
    """Aligns the tokens of a byte-level BPE vocabulary with those of a SentencePiece model."""

    def __init__(self, tokenizer_json: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.first, self.second = Encoder(tokenizer_json, special_as_text=True, most=_CACHED_WORDS), SentencePieceProcessor(model_proto=model)
        vocabulary = self.first.tokenizer.get_vocab()
        # A character of a byte-level token is a byte.
        self.first_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.first_sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.second_sizes = np.array(list(map(len, self.second_bytes)))
        # How each id is written inside a side of a group and at its end.
        n, m = len(self.first_sizes), len(pieces)
        self.written = [f"{i}{end}" for size, ends in ((n, ",|"), (m, ",;")) for end in ends for i in range(size)]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str], pa.Array]:
        """Numbers of first and second tokens, groups and links of each text."""
        firsts, seconds = [], []
        for text, ids in zip(texts, self.second.encode([t or "" for t in texts], num_threads=1), strict=True):
            a = np.frombuffer(self.first.encode(f" {text}") if text else b"", self.first.dtype)
            data = f" {text}".encode() if text else b""
            # Byte-level tokens always spell the text; the model can change it.
            same = b"".join(map(self.second_bytes.__getitem__, ids)) == data and self.first_sizes[a].sum() == len(data)
            firsts.append(a if same else a[:0])
            seconds.append(ids if same else [])
        n_a, n_b = (np.array(list(map(len, x)), np.int64) for x in (firsts, seconds))
        a, b = np.concatenate(firsts).astype(np.int64), np.fromiter(chain.from_iterable(seconds), np.int64, n_b.sum())
        i, j = common_ends(np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b]))
        # A group's second tokens follow its first ones.
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[i] = last_b[j] = 1
        before_a = np.cumsum(last_a) - last_a
        before_b = np.cumsum(last_b) - last_b
        codes = np.zeros(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.concatenate([[0], j + 1])[before_a]] = a + last_a * len(self.first_sizes)
        codes[np.arange(len(b)) + (i + 1)[before_b]] = b + last_b * len(self.second_sizes) + 2 * len(self.first_sizes)
        written = list(map(self.written.__getitem__, codes.tolist()))
        ends = np.cumsum([0, *(n_a + n_b)]).tolist()
        groups = ["".join(written[x:y])[:-1] for x, y in zip(ends, ends[1:], strict=False)]
        places = np.searchsorted(i, np.cumsum([0, *n_a])).astype(np.int32)
        return n_a, n_b, groups, pa.ListArray.from_arrays(places, a[i] << 32 | b[j])


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, model: bytes) -> Aligner:
    return Aligner(tokenizer_json, model)


def aligned_tokens(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Groups of tokens of two tokenizers that cover the same bytes of each text (doc_id, text).

    doc_id; n_a and n_b (tokens of the byte-level BPE tokenizer and of the SentencePiece
    model); groups (ids as ``a1,a2|b1;a3|b2,b3``); links (for each group the two tokens
    that end together, the first one's id times 2^32 plus the second one's).  Both read
    a space and the text; strings of special tokens are plain text.

    NULL and empty texts have no tokens, nor has a text that one of the tokenizers
    changes.  Every row gets a row, repeated ones too; other columns are ignored.  No
    rows give no rows.  The tokenizer files are read here, not on executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f, open(model_file, "rb") as g:
        files = f.read(), g.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files)
        with Lent(aligner.first):
            yield from align_with(aligner, batches)

    def align_with(aligner: Aligner, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A batch's rows are cut where so many characters have come together.
            sizes = np.cumsum(pc.utf8_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False)) // _CHUNK
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
            for first, end in zip(cuts, cuts[1:], strict=False):
                if first < end:
                    part = batch.slice(first, end - first)
                    n_a, n_b, groups, links = aligner.align(part.column(1).to_pylist())
                    yield pa.record_batch([part.column(0), n_a, n_b, pa.array(groups, pa.string()), links], ["doc_id", "n_a", "n_b", "groups", "links"])

    schema = "doc_id long, n_a long, n_b long, groups string, links array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, schema)


def link_scores(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_best and count_sum, which say how usual its links are in all texts.

    A link counts as often as its two ids are linked anywhere.  n_best is the number of
    links that no other partner of the second id beats; count_sum adds up all counts.
    ``links`` goes.  Write ``aligned`` to storage first, as it is read twice.
    """
    counted = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count()
    # Of two tokens that end together one ends with the other: the vocabularies bound
    # the number of such pairs, whatever the corpus.
    table = counted.orderBy("pair").toArrow()
    pairs, counts = (table.column(i).to_numpy() for i in range(2))
    most = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, pairs & 0xFFFFFFFF, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, counts, counts == most[pairs & 0xFFFFFFFF]))
    at = aligned.columns.index("links")
    kept = [f for f in aligned.schema if f.name != "links"]
    names = [*(f.name for f in kept), "n_best", "count_sum"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for batch in batches:
            links = batch.column(at)
            which = np.searchsorted(pairs, links.flatten().to_numpy())
            ends = np.cumsum(np.concatenate([[0], links.value_lengths().to_numpy()]))
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[which], dtype=np.int64)])[ends]) for x in (best, counts)]
            yield pa.record_batch([*(c for i, c in enumerate(batch.columns) if i != at), *sums], names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return aligned.mapInArrow(score, f"{schema}, n_best long, count_sum long")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of all documents' tokens, the groups as a digest."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = aligned_tokens(read_corpus(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    scored = link_scores(stored(aligned.select("doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links"), "aligned-tokens").withColumn("n_links", F.size("links").cast("long")))
    return scored.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
