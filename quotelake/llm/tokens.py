"""Token-id files: flat unsigned integers with 64-bit document offsets.

One file holds the documents of one range of ids, in ascending order:

    ids      little-endian uint16 (uint32 for vocabularies beyond 65,536), one document after another
    doc_ids  int64 per document; the smallest int64 stands for a NULL id
    offsets  uint64 per document and one more: where its ids begin in this file, in tokens
    count    uint64: the number of documents

A file can be memory-mapped and any document sliced out of it.  Positions in
the whole corpus are a file's base, the prefix sum of the token counts of the
files before it, plus the offset in the file.

The files are written by Spark's text writer, so that any store it can write
to will do and a lost or repeated task never leaves half a file.  That writer
ends each row with a separator of at least one byte.  Every row here ends with
a little-endian number whose highest byte is zero, so the row is passed on
without that byte and the separator, a zero byte, restores it.
"""

from __future__ import annotations

import os
import re
import threading
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelake.llm.storage import read_corpus, stored
from quotelake.session import scratch_path

NULL_ID = np.iinfo(np.int64).min
END_ID = 2

# A word of Latin letters is one piece for the tokenizer, and so are a line feed before
# it and the ASCII punctuation behind it (an apostrophe can start a contraction and stays out).
_WORD = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")
_SPACES = re.compile(r"\s\s")
#: Words in each of the two halves of a memory, some 250 bytes a word with its ids.
_CACHED_WORDS = 400_000
#: After so many seconds without a task, a Python worker forgets its words.
_IDLE_SECONDS = 5.0


def byte_characters() -> dict[int, str]:
    """The character by which byte-level vocabularies spell each byte: printable
    Latin-1 characters stand for themselves, the rest for 256, 257, ..."""
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in kept]
    return {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordMemory(dict):
    """What ``make`` returns for each word, remembered for the words met most.

    When the newer half of the memory is full it becomes the older one; words that
    are met again move on to the new half, so that only rare ones are forgotten.
    """

    def __init__(self, make: Callable[[str], object], most: int = _CACHED_WORDS):
        self.make, self.most = make, most
        self.older: dict[str, object] = {}

    def __missing__(self, word: str) -> object:
        found = self.older.get(word)
        if found is None:
            found = self.make(word)
        if len(word) <= 40:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found

    def forget(self) -> None:
        """Free all words; safe while another thread looks words up."""
        self.older = {}
        self.clear()


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering the ids of words.

    The tokenizer splits a text before a white-space character that follows
    another character, and encodes the parts on their own, so equal words have
    equal ids wherever they stand.  Words are named without the space before them.
    With ``special_as_text`` the strings of special tokens are ordinary text.
    ``most`` words stay in each half of the memory.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False, most: int = _CACHED_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = special_as_text
        self.split = self.tokenizer.model.tokenize
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.spelling = byte_characters()
        self.pieces: dict[str, bytes] = {"": b""}
        self.words = WordMemory(self.word, most)

    def plain(self, text: str) -> bytes:
        """The ids of ``text``, straight from the tokenizer."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _piece(self, text: str) -> bytes:
        """The ids of a line feed or of punctuation, of which there are few."""
        if text not in self.pieces:
            if len(self.pieces) > 10_000:
                self.pieces = {"": b""}
            self.pieces[text] = self.plain(text)
        return self.pieces[text]

    def word(self, word: str) -> bytes:
        """The ids of a word and the space before it, or of one that starts with a line feed."""
        if m := _WORD.fullmatch(word):
            line, letters, tail = m.groups()
            spelt = (letters if line else f" {letters}").encode().decode("latin-1").translate(self.spelling)
            return self._piece(line) + array(self.code, [t.id for t in self.split(spelt)]).tobytes() + self._piece(tail)
        return self.plain(word if word[:1] == "\n" else " " + word)

    def encode(self, text: str) -> bytes:
        if _SPACES.search(text):
            return self.plain(text)
        first, *words = text.replace("\n", " \n").split(" ")
        return self.plain(first) + b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def shared_encoder(tokenizer_json: str, special_as_text: bool = False) -> Encoder:
    """An encoder that the tasks of one Python worker share, with its memory of words."""
    return Encoder(tokenizer_json, special_as_text)


class Lent:
    """An encoder for one task.  Its words stay for the next task if that comes soon;
    else they would take the memory of whatever the executor does next."""

    timers: dict[int, threading.Timer] = {}

    def __init__(self, encoder: Encoder):
        self.encoder = encoder

    def __enter__(self) -> Encoder:
        if timer := self.timers.pop(id(self.encoder), None):
            timer.cancel()
        return self.encoder

    def __exit__(self, *error: object) -> None:
        timer = self.timers[id(self.encoder)] = threading.Timer(_IDLE_SECONDS, self.encoder.words.forget)
        timer.daemon = True
        timer.start()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text; other columns are ignored) into token files below ``folder``.

    ``folder`` must not exist.  A NULL text counts as empty: it holds the end id
    alone.  NULL ids come first; rows with equal ids stay separate documents.  No
    rows give no documents.  The tokenizer file is read here, not on executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def encode_with(encoder: Encoder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], encoder.dtype).tobytes()
        if end[-1]:
            raise ValueError("the end id's highest byte must be zero")
        doc_ids, sizes = [], [0]
        for batch in batches:
            rows, held = [], 0
            doc_ids += [NULL_ID if i is None else i for i in batch.column(0).to_pylist()]
            for text in batch.column(1):
                ids = encoder.encode(text.as_py() or "") + end
                sizes.append(len(ids) // encoder.dtype.itemsize)
                rows.append(ids[:-1])
                held += len(ids)
                if held > 1 << 23:
                    yield pa.record_batch([pa.array(rows, pa.binary())], ["row"])
                    rows, held = [], 0
            yield pa.record_batch([pa.array(rows, pa.binary())], ["row"])
        if doc_ids:
            offsets = np.cumsum(sizes, dtype="<u8").tobytes()
            footer = np.array(doc_ids, "<i8").tobytes() + offsets + np.array([len(doc_ids)], "<u8").tobytes()
            yield pa.record_batch([pa.array([footer[:-1]], pa.binary())], ["row"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with Lent(shared_encoder(tokenizer_json)) as encoder:
            yield from encode_with(encoder, batches)

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    rows = ordered.sortWithinPartitions("doc_id").mapInArrow(encode, "row binary")
    rows.select(F.col("row").cast("string")).write.option("lineSep", "\0").text(folder)


class TokenFile:
    """One token file, memory-mapped from a path or viewed in a buffer already read."""

    def __init__(self, source: str | bytes):
        data = np.memmap(source, np.uint8, "r") if isinstance(source, str) else np.frombuffer(source, np.uint8)
        n = int(data[-8:].view("<u8")[0])
        tail = len(data) - 8 - 8 * (n + 1) - 8 * n
        self.doc_ids = data[tail : tail + 8 * n].view("<i8")
        self.offsets = data[tail + 8 * n : -8].view("<u8").astype(np.int64)
        self.ids = data[:tail].view("<u2" if tail == 2 * self.offsets[-1] else "<u4")

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.offsets[i] : self.offsets[i + 1]]


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """path and, for stores that can't be mapped, content of each token file."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).filter("length > 0")
    return files.select("path", F.lit(None).cast("binary") if urlparse(folder).scheme in ("", "file") else "content")


def _open(path: str, content: bytes | None) -> TokenFile:
    return TokenFile(unquote(urlparse(path).path) if content is None else content)


def file_bases(spark: SparkSession, folder: str) -> DataFrame:
    """path and base of each token file: how many ids the files before it hold."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                f = _open(path, content)
                yield pa.record_batch([[path], [int(f.doc_ids[0])], [int(f.offsets[-1])]], ["path", "first_id", "n_ids"])

    files = _files(spark, folder).mapInArrow(totals, "path string, first_id long, n_ids long")
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of each document.

    ``ids`` is binary: little-endian unsigned 32-bit integers, whatever the
    width in the file.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                f = _open(path, content)
                for a in range(0, len(f), 1000):
                    part = range(a, min(a + 1000, len(f)))
                    ids = [f[i].astype("<u4").tobytes() for i in part]
                    doc_ids = [None if f.doc_ids[i] == NULL_ID else int(f.doc_ids[i]) for i in part]
                    columns = [[path] * len(part), pa.array(doc_ids, pa.int64()), f.offsets[a : a + len(part)], pa.array(ids, pa.binary())]
                    yield pa.record_batch(columns, ["path", "doc_id", "start", "ids"])

    found = _files(spark, folder).mapInArrow(documents, "path string, doc_id long, start long, ids binary")
    placed = found.join(stored(file_bases(spark, folder), "token-bases"), "path")
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return placed.select("doc_id", (F.col("start") + F.col("base")).alias("start"), n_tokens, "ids")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and describe each from the files read back."""
    return tokenize_documents(spark, read_corpus(spark, tables_dir, "documents"))


def tokenize_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Token files of ``docs`` in a new folder: doc_id, start, n_tokens and CRC-32 of the ids."""
    folder = scratch_path(spark, "tokens")
    write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
