"""Collocations equal those of a plain count over all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keyfold.llm.collocations import collocations, frequent


def plain(rows, max_words, least, inside, top):
    totals, counts = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in phrases.items():
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            longer = [b for q, b in phrases.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if all(100 * b < inside * a for b in longer):
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    # Made-up texts over few words, with ties, pieces, odd characters, a line that most texts share and a very long text.
    pick = random.Random(5)
    some = ["a", "B", "b", "ça", "d-e", "ff", "G", " x", "zz", "'"]
    text = lambda n: "".join(pick.choice(some) + pick.choice([" "] * 9 + ["\t", ", ", ".", "\n", "! "]) for _ in range(n))
    made = [(pick.choice(["en", "de", None]), text(pick.randrange(40)) + pick.choice(["", "the common line"])) for _ in range(400)]
    return made + [("en", text(30_000)), ("en", None), ("fr", ""), ("fr", " \n "), ("fr", "one two one"), ("x y", "p q r " * 12)]


@pytest.mark.parametrize(("max_words", "route_words"), [(3, 1 << 20), (3, 50), (4, 3000), (2, 1000)])
def test_same_as_a_plain_count(spark, rows, max_words, route_words):
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, phrase string").repartition(5)
    got = collocations(docs, max_words=max_words, least=5, top=40, route_words=route_words).collect()
    assert sorted(map(tuple, got)) == plain(rows, max_words, 5, 50, 40)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_partition_sizes_are_counts():
    symbols = np.random.default_rng(1).integers(0, 6, (3, 2000))
    for least in (1, 12):
        got = {tuple(symbols[: d + 1, p]): n for depths, at, sizes in frequent(symbols, least) for d, p, n in zip(depths, at, sizes)}
        want = Counter(tuple(symbols[: d + 1, i]) for d in range(3) for i in range(2000))
        assert got == {p: n for p, n in want.items() if n >= least}
