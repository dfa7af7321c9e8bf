"""Packing against the least number of bins of small cases, and round trips of token ids."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotelake.llm.packing import best_fit, packed, plan_bins, token_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _least_bins(pieces: tuple[int, ...], capacity: int) -> int:
    @lru_cache(None)
    def least(left: tuple[int, ...], rooms: tuple[int, ...]) -> int:
        if not left:
            return 0
        own = 1 + least(left[1:], tuple(sorted((*rooms, capacity - left[0]))))
        return min([own, *(least(left[1:], tuple(sorted((*rooms[:i], r - left[0], *rooms[i + 1 :])))) for i, r in enumerate(rooms) if r >= left[0])])

    return least(tuple(sorted(pieces, reverse=True)), ())


@pytest.mark.parametrize("seed", range(60))
def test_few_pieces_take_the_least_bins(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 20, 31])
    pieces = [rng.randint(1, capacity) if seed % 2 else rng.randint(capacity // 5, capacity // 2) for _ in range(rng.randint(0, 9))]
    plan = plan_bins(Counter(pieces), capacity)
    assert sum((Counter({x: k * n for x, k in f}) for f, n in plan.items()), Counter()) == Counter(pieces)
    assert all(sum(x * k for x, k in f) <= capacity for f in plan)
    assert plan.total() == _least_bins(tuple(pieces), capacity)


def test_search_improves_on_best_fit():
    counts = {6: 2, 5: 2, 4: 2, 3: 2, 2: 2}
    assert best_fit(counts, 10).total() >= plan_bins(counts, 10).total() == 4
    rng = random.Random(1)
    many = Counter(rng.randint(185, 400) for _ in range(20_000))
    bound = -(-sum(x * n for x, n in many.items()) // 2048)
    assert plan_bins(many).total() <= 1.01 * bound < best_fit(many, 2048).total()


def test_round_trip(spark):
    rng = np.random.default_rng(4)
    texts = [None, "", "a", "<|endoftext|>", "É" * 40, *(" ".join(rng.choice(["one", "two,", "three\n"], int(n))) for n in rng.integers(1, 90, 60))]
    rows = [(i if i != 7 else None, t, 1, 2) for i, t in enumerate(texts)] + [(8, texts[8], 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, sequence_id int").repartition(3)
    found = packed(token_pieces(docs, TOKENIZER, capacity=32), capacity=32).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(found, key=lambda r: r.start):
        ids[r.doc_id].append(np.frombuffer(r.ids, "<u4"))
        assert len(ids[r.doc_id][-1]) == r.length == 32 or r.piece == 0
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, *_ in rows[:8] + rows[9:-1]:
        assert np.concatenate(ids[doc_id]).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert len(ids[8]) % 2 == 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 32
    assert len(sequences) <= -(-sum(r.length for r in found) // 32) + 1
    assert packed(token_pieces(docs.filter(F.lit(False)), TOKENIZER)).count() == 0
