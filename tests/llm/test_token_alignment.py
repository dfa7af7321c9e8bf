"""Token alignment against sets of ends, computed on whole texts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quotelake.llm.token_alignment import aligned_tokens, common_ends, link_scores

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_galloping_finds_all_common_numbers():
    rng = np.random.default_rng(1)
    for n, m in [(0, 5), (1, 200), (50, 60), (300, 9), (80, 80)] * 9:
        one, other = (sorted(rng.choice(400, k, replace=False).tolist()) for k in (n, m))
        found = common_ends(np.array(one, int), np.array(other, int))
        assert list(zip(*(x.tolist() for x in found), strict=True)) == [(one.index(x), other.index(x)) for x in sorted({*one} & {*other})]


def _spelling():
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in kept]
    return {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(rest)}


def test_whole_texts(spark):
    words = ["tokenizer", "Übermaß", "naïve,", "3.14", "don't", "<|endoftext|>", "x\ty", "日本語", "<s>", "é", "a b", "🙂", "<0x41>", "undeintzberber."]
    rng = np.random.default_rng(2)
    texts = [None, "", " ", "\n", "a", "a  b", " a", "a ", "a\nb", "a\n\nb\n", "ﬁn", "x ▁y", "▁", *words]
    texts += [" ".join(rng.choice(words, 12)) for _ in range(10)] + ["\n".join(rng.choice(words, 12)) for _ in range(10)]
    tokenizer, model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    tokenizer.encode_special_tokens = True
    spelling, expected = _spelling(), {}
    for i, text in enumerate(texts):
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        sides = [[bytes(spelling[c] for c in tokenizer.id_to_token(x)) for x in a]]
        sides.append([bytes([int(p[3:5], 16)]) if model.is_byte(x) else p.replace("▁", " ").encode() for x in b for p in [model.id_to_piece(x)]])
        if not text or any(b"".join(s) != f" {text}".encode() for s in sides):
            expected[i] = (0, 0, "", [])
            continue
        groups, links, one, other, done = [], [], [], [], [0, 0]
        ends = [dict(zip(np.cumsum([len(x) for x in s]).tolist(), ids, strict=True)) for s, ids in zip(sides, (a, b), strict=True)]
        for end in sorted({*ends[0]} | {*ends[1]}):
            one += [ends[0][end]] if end in ends[0] else []
            other += [ends[1][end]] if end in ends[1] else []
            if end in ends[0] and end in ends[1]:
                groups.append(f"{','.join(map(str, one))}|{','.join(map(str, other))}")
                links.append((one[-1], other[-1]))
                one, other = [], []
        expected[i] = (len(a), len(b), ";".join(groups), links)
    assert sum(bool(x[0]) for x in expected.values()) > 25 and not expected[11][0]

    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, links string, n_a string").repartition(3)
    aligned = aligned_tokens(docs, *FILES)
    found = {r.doc_id: (r.n_a, r.n_b, r.groups, [(x >> 32, x & 0xFFFFFFFF) for x in r.links]) for r in aligned.collect()}
    assert found == expected

    counts = Counter(x for e in expected.values() for x in e[3])
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for r in link_scores(aligned).collect():
        own = expected[r.doc_id][3]
        assert (r.count_sum, r.n_best) == (sum(counts[x] for x in own), sum(counts[x] == most[x[1]] for x in own))
    none = docs.filter("doc_id < 0")
    assert aligned_tokens(none, *FILES).count() == link_scores(aligned_tokens(none, *FILES)).count() == 0
