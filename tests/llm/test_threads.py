"""The trie of conversation beginnings equals one built turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from keyfold.llm import threads
from keyfold.llm.ranking import running_sums
from keyfold.llm.threads import prefix_trie


def plain(turns, extra=()):
    by_conv = defaultdict(list, {c: [] for c in extra})
    for conv, turn, role, text in turns:
        if conv is not None:
            by_conv[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, rows in sorted(by_conv.items()):
        path = tuple(r[2:] for r in sorted(rows))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
        ends[path].append(conv)
    out = []
    for path, convs in members.items():
        inside = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in inside if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in inside if p)
        children = sum(len(p) == len(path) + 1 for p in inside)
        digest = hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()
        out.append((convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), children, len(leaves), saved, digest))
    return sorted(out, key=lambda r: r[:2])


SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string"


@pytest.fixture(scope="module")
def turns():
    # Made-up turns with common beginnings, a long conversation, nulls and repeated rows.
    pick = random.Random(3)
    rows = [(c, t, pick.choice(["user", "bot"]), pick.choice(["hi", "é", "", None])) for c in range(60) for t in range(pick.randrange(1, 6))]
    rows += [(c, t, "user", "same") for c in range(70, 100) for t in range(3)]
    rows += [(100, t, None, f"turn {t}") for t in range(40)]
    rows += [(101, None, "user", "first"), (101, 1, None, None), (101, 1, None, None), (101, 1, "bot", "é"), (None, 1, "user", "lost")]
    return rows


def table(spark, turns):
    return spark.createDataFrame([(*t, 7, "x") for t in turns], SCHEMA).repartition(4)


@pytest.mark.parametrize("few", [1 << 16, 20])
def test_same_as_a_plain_trie(spark, turns, few, monkeypatch):
    monkeypatch.setattr(threads, "PART", 16)
    monkeypatch.setattr(threads, "CHUNK", 20)
    extra = [5, 200, 201]
    got = prefix_trie(table(spark, turns), spark.createDataFrame([(c,) for c in [*extra, None]], "conv_id long"), few=few)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == plain(turns, extra)


def test_without_turns_or_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(nothing).count() == 0
    alone = prefix_trie(nothing, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert list(map(tuple, alone)) == plain([], [3, 4])


def test_running_sums_of_several_lists(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    heads = {0, 120, 121}
    rows = [(x, None if i in heads else order[i - 1], i) for i, x in enumerate(order)]
    want, total = {}, 0
    for x, prev, value in rows:
        total = value if prev is None else total + value
        want[x] = total
    got = running_sums(spark.createDataFrame(rows, "id long, prev long, v long"), ["v"], few=5)
    assert dict(map(tuple, got.collect())) == want
