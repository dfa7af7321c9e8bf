"""Personal data by patterns and a skip-chain conditional random field.

Patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers.  The field labels tokens that hold a digit or an at sign: each has
potentials for its shape and neighbouring words, adjacent ones share transition
potentials, and distant tokens with the same digits or letters share a skip
potential.  Loopy message passing makes labels agree across a document, so that
a number written once as a phone number is also found where its plus sign is
missing.  Weights are estimated piece by piece, each kind of potential on its
own, from texts that the patterns have labelled.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.storage import read_corpus

KINDS = ("email", "ip", "card", "phone")
#: Documents that weights are estimated from, at most.
SAMPLE = 4_000
ROUNDS = 8
#: Marginal probability from which a token is personal data.
SURE = 0.9

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ENTITY = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"[^\s]*[0-9@][^\s]*")

Span = tuple[int, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """start, kind and end of each well-formed span, in order; kinds are numbered as in KINDS."""
    if not _ENTITY.search(text):
        return []
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        # The name before the sign reaches back over its characters, or to the last match.
        head = text[done:at]
        start = done + len(head.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _tokens(text: str) -> list[tuple[int, int]]:
    """Tokens with a digit or an at sign; runs of number groups such as ``(017) 555-7713`` are one."""
    out: list[tuple[int, int]] = []
    for m in _TOKEN.finditer(text):
        start, end = m.span()
        if end - start > 80:
            continue
        numeric = not any(c.isalpha() for c in m[0])
        if out and numeric and start - out[-1][1] == 1 and text[out[-1][1]] == " " and end - out[-1][0] <= 40 and not any(c.isalpha() for c in text[out[-1][0] : out[-1][1]]):
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return [(a + len(t) - len(t.lstrip("\"'([<{,;:")), b - len(t) + len(t.rstrip(".,;:!?\"')]>}|"))) for a, b in out if (t := text[a:b])]


def _shape(token: str) -> list[str]:
    """Features of a token: its shape with runs folded, its number of digits, its first character."""
    shape = re.sub(r"(.)\1+", r"\1", re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "0", token)))
    return [f"s{shape[:12]}", f"n{min(len(_digits(token)), 20)}", f"f{token[:1] if not token[:1].isalnum() else ''}"]


def _likeness(token: str) -> str | None:
    """Tokens with the same key are similar: the same digits, or the same letters around an at sign."""
    if "@" in token:
        return token.lower()
    digits = _digits(token)
    return digits[-10:] if len(digits) >= 7 and not any(c.isalpha() for c in token) else None


def _labels(tokens: list[tuple[int, int]], spans: list[Span]) -> list[int]:
    """0 for other tokens, else one more than the kind of a span that overlaps the token."""
    out, i = [], 0
    for a, b in tokens:
        while i < len(spans) and spans[i][2] <= a:
            i += 1
        out.append(spans[i][1] + 1 if i < len(spans) and spans[i][0] < b else 0)
    return out


@dataclass
class SkipChain:
    """Log potentials of features, of adjacent labels and of similar tokens' labels."""

    features: dict[str, np.ndarray]
    prior: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, tokens: list[str], known: list[int]) -> np.ndarray:
        """Label probabilities of a document's tokens after loopy message passing.

        ``known`` has the labels that the patterns gave, which are certain, and 0 elsewhere.
        """
        unary = np.array([self.prior + sum(self.features.get(f, 0) for f in _shape(t)) for t in tokens])
        for i, y in enumerate(known):
            if y:
                unary[i] = np.where(np.arange(5) == y, 0.0, -50.0)
        groups: dict[str, list[int]] = defaultdict(list)
        for i, t in enumerate(tokens):
            if key := _likeness(t):
                groups[key].append(i)
        # A group of similar tokens is linked in order: its messages reach all of them.
        skips = np.array([(a, b) for g in groups.values() for a, b in zip(g, g[1:], strict=False)], int).reshape(-1, 2)
        pairs = np.concatenate([np.stack([np.arange(len(tokens) - 1), np.arange(1, len(tokens))], 1), skips])
        tables = np.concatenate([np.broadcast_to(self.chain, (len(tokens) - 1, 5, 5)), np.broadcast_to(self.skip, (len(skips), 5, 5))])
        source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(pairs))
        messages = np.zeros((len(source), 5))
        for _ in range(ROUNDS):
            belief = unary.copy()
            np.add.at(belief, target, messages)
            scores = (belief[source] - messages[back])[:, :, None] + tables
            top = scores.max(axis=1)
            new = top + np.log(np.exp(scores - top[:, None, :]).sum(axis=1))
            messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
        belief = unary.copy()
        np.add.at(belief, target, messages)
        weights = np.exp(belief - belief.max(axis=1, keepdims=True))
        return weights / weights.sum(axis=1, keepdims=True)


def fit_skip_chain(texts: list[str]) -> SkipChain:
    """Estimate each kind of potential on its own from texts labelled by the patterns."""
    seen: dict[str, np.ndarray] = defaultdict(lambda: np.full(5, 0.5))
    prior, chain, alike = np.ones(5), np.full((5, 5), 0.5), Counter()
    for text in texts:
        tokens = _tokens(text)
        labels = _labels(tokens, pattern_spans(text))
        last: dict[str, int] = {}
        for i, ((a, b), y) in enumerate(zip(tokens, labels, strict=True)):
            prior[y] += 1
            for f in _shape(text[a:b]):
                seen[f][y] += 1
            if i:
                chain[labels[i - 1], y] += 1
            if key := _likeness(text[a:b]):
                if key in last:
                    alike[last[key] == y] += 1
                last[key] = y
    share = prior / prior.sum()
    features = {f: np.log(n / n.sum() / share) for f, n in seen.items() if n.sum() > 5}
    agree = np.log((alike[True] + 10) / (alike[False] + 1))
    # How much likelier a pair of adjacent labels is than by chance.
    expected = chain.sum(axis=1, keepdims=True) * chain.sum(axis=0) / chain.sum()
    return SkipChain(features, np.log(share), np.log((chain + 5) / (expected + 5)), agree * np.eye(5))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_data(docs: DataFrame, model: SkipChain) -> DataFrame:
    """Spans of personal data in each text (doc_id, text).

    doc_id, one count for each kind, base_spans (found by patterns) and spans (with
    those that the field adds), written as kind:start:end in code points and in order.

    NULL and empty texts have none.  Every row gets a row, repeated ones too; other
    columns are ignored.  No rows give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, base, every = [], [], []
            for text in batch.column(1).to_pylist():
                spans = pattern_spans(text or "")
                counts.append([sum(s[1] == k for s in spans) for k in range(4)])
                base.append(_written(spans))
                every.append(_written(sorted(spans + _added(text, spans, shared.value))) if spans else "")
            columns = [batch.column(0), *np.array(counts, np.int64).reshape(-1, 4).T, pa.array(base, pa.string()), pa.array(every, pa.string())]
            yield pa.record_batch(columns, ["doc_id", *(f"n_{k}" for k in KINDS), "base_spans", "spans"])

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, schema)


def _added(text: str, spans: list[Span], model: SkipChain) -> list[Span]:
    """Tokens outside ``spans`` that the field is sure of.

    A token needs a similar one among the spans: shape alone is no evidence.
    """
    tokens = _tokens(text)
    labels = _labels(tokens, spans)
    if all(labels):
        return []
    words = [text[a:b] for a, b in tokens]
    known = {_likeness(w) for w, y in zip(words, labels, strict=True) if y} - {None}
    if not any(not y and _likeness(w) in known for w, y in zip(words, labels, strict=True)):
        return []
    sure = model.marginals(words, labels)
    return [(a, int(p[1:].argmax()), b) for (a, b), w, y, p in zip(tokens, words, labels, sure, strict=True) if not y and _likeness(w) in known and p[1:].max() >= SURE]


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents, the pattern spans as a digest."""
    docs = read_corpus(spark, tables_dir, "documents")
    sample = docs.filter("text rlike '[0-9@]'").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).select("text")
    found = personal_data(docs, fit_skip_chain([r["text"] for r in sample.collect()]))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")
