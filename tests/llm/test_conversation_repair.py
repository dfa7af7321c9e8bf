"""Conversation repair against all possible edits of small conversations (all chat turns are made up)."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from quotelake.llm.conversation_repair import conversation_faults, grammar, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, audit string, letter string"
SPACE = " \t\n\x0b\f\r"


def _faults(rows):
    out = []
    for i, (_, role, text) in enumerate(rows):
        body = text.strip(SPACE)
        out.append("blank" if not body else "duplicate" if (role, text) in [r[1:] for r in rows[:i]] else "truncated" if body[-1] not in ".!?" else "")
    return out


def _best(rows):
    """Least (cost, audit) and the repaired rows, from every way to edit the rows."""
    faults, found = _faults(rows), []
    inserts = [()] + [tuple(x) for n in (1, 2) for x in product("ua", repeat=n)]
    edits = {"user": "u", "assistant": "a"}
    choices = []
    for (_, role, text), fault in zip(rows, faults, strict=True):
        own = [(3, "D", "", None)]
        if fault not in ("blank", "duplicate"):
            more = fault == "truncated"
            own += [(0 + more, "K", role[:1], f"{role}:{text}")] + [(2 + more, "R", i, f"{name}:{text}") for name, i in edits.items()]
        choices += [[(2 * len(x), "I" * len(x), "".join(x), [f"{dict(u='user', a='assistant')[c]}:" for c in x]) for x in inserts], own]
    choices.append([(2 * len(x), "I" * len(x), "".join(x), [f"{dict(u='user', a='assistant')[c]}:" for c in x]) for x in inserts])
    for way in product(*choices):
        if re.fullmatch("(s?(ua)+)?", "".join(w[2] for w in way)):
            lines = [x for w in way if w[3] for x in (w[3] if isinstance(w[3], list) else [w[3]])]
            found.append((sum(w[0] for w in way), "".join(w[1] for w in way), "\n".join(lines)))
    return min(found)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    texts = ["Made up.", "Cut off", " ", "", "Really?\n", "Yes!"]
    out = {i: [(t, rng.choice(["user", "assistant", "system", "tool"]), rng.choice(texts)) for t in sorted(rng.sample(range(9), rng.randint(1, 3)))] for i in range(16)}
    out |= {50: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")], 51: [(4, "user", "Hi!"), (4, "user", "Hi!")]}
    return out


def test_cheapest_repairs(spark, conversations):
    rows = [(c, *r, "x", "y") for c, own in conversations.items() for r in own]
    known = spark.createDataFrame([(c,) for c in [*conversations, 99]], "conv_id long")
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(3), known).collect()}
    for c, own in conversations.items():
        own = sorted(own)
        cost, audit, text = _best(own)
        r, faults, turns = found[c], _faults(own), {t for t, *_ in own}
        roles = "".join(x[1][0] for x in own)
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
        assert r.gaps == max(turns) - min(turns) + 1 - len(turns)
    assert tuple(found[99]) == (99, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert len(found) == len(conversations) + 1


def test_missing_values_and_no_rows(spark):
    rows = [(None, None, None, None, "x", "y"), (1, None, "user", "One.", "x", "y"), (1, None, "assistant", "Two.", "x", "y"), (1, 0, "user", None, "x", "y")]
    found = {r.conv_id: r for r in conversation_faults(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[None].blank, found[None].audit, found[None].gaps) == (1, "D", 0)
    # Without turns, rows go by role: the assistant's comes first.
    assert (found[1].blank, found[1].cost, found[1].audit) == (1, 7, "IKKDI")
    assert conversation_faults(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversations_share_the_grammar(spark):
    n = 3000
    rows = [(c, t, ["user", "assistant"][t % 2], f"Turn {t}.", "x", "y") for c in (1, 2) for t in range(n)]
    r = conversation_faults(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(x.cost, x.audit) for x in r] == [(0, "K" * n)] * 2
    rules = grammar(spark.createDataFrame([("ua" * n,)], "sequence string"))
    assert rules[0][0] in ("ua", "au") and len(rules) > 3
