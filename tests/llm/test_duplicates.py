"""Near-duplicates and shared passages against brute force."""

import random

from pyspark.sql import functions as F

from keyfold.llm.passages import shared_passages
from keyfold.llm.simhash import first_documents, links, near_duplicates, simhash
from keyfold.llm.tables import components


def test_links_are_all_pairs_within_three_bits(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(20)]
    prints = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(6))) for b in base for _ in range(12)} | {0, 7, (1 << 64) - 1}
    signed = [x - (1 << 64) if x >> 63 else x for x in sorted(prints)]
    found = links(spark.createDataFrame([(x,) for x in signed], "fingerprint long")).collect()
    wanted = {(min(x, y), max(x, y)) for i, x in enumerate(signed) for y in signed[:i] if ((x ^ y) & ((1 << 64) - 1)).bit_count() <= 3}
    assert {tuple(sorted(r)) for r in found} == wanted


def test_the_search_for_links_is_sent_to_no_machine_as_a_whole(spark, capsys):
    prints = spark.range(1000).select(F.xxhash64("id").alias("fingerprint"))
    links(prints).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_long_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    random.Random(2).shuffle(pairs)
    found = {r["node"]: r["component"] for r in components(spark, spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 130)}


def test_odd_texts(spark, odd_texts, no_texts):
    found = {r["id"]: r["component"] for r in near_duplicates(odd_texts).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8}
    kept = first_documents(odd_texts)
    assert kept.columns == odd_texts.columns and {r["doc_id"] for r in kept.collect()} == {1, 4, 6, 8}
    assert near_duplicates(no_texts).count() == 0 and simhash(b" ") == 0
    long = {r["id"]: r["n_words"] for r in shared_passages(odd_texts).collect()}
    assert long == {6: 30_000, 7: 30_000}
    assert shared_passages(no_texts).count() == 0


def test_repeated_and_missing_ids(spark):
    one, two = ("first text with several words of its own", "another story about quite different things")
    rows = [(3, one), (3, one), (5, one), (5, two), (7, two), (None, two), (None, "no id here at all"), (None, "no id here at all")]
    kept = [tuple(r) for r in first_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(kept, key=str) == [(3, one), (5, two), (None, "no id here at all")]


def test_shared_passages_are_found_and_short_ones_are_not(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage, short = text(60), text(40)
    docs = [(i, f"{text(30 + i)} {passage if i % 2 else short} {text(25)}") for i in range(20)]
    found = {(r["id"], r["start_word"], r["end_word"]) for r in shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {(i, 30 + i, 90 + i) for i in range(1, 20, 2)}


def test_passages_are_found_beside_documents_with_only_their_tail(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    docs, wanted = [], set()
    for i in range(0, 200, 10):
        head, tail = text(25), text(30)
        docs += [(i + k, f"{text(40 + k)} {head} {tail} {text(40)}") for k in range(2)]
        docs += [(i + k, f"{text(40)} {tail} {text(40)}") for k in range(2, 8)]
        wanted |= {(i, 40, 95, i + 1), (i + 1, 41, 96, i)}
    found = shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).select("id", "start_word", "end_word", "other_id")
    assert {tuple(r) for r in found.collect()} == wanted


def test_shared_passages_equal_brute_force_where_ids_repeat_or_are_missing(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passages = [text(60) for _ in range(4)]
    one, two = f"{passages[0]} {text(45)}", f"{text(5)} {text(40)} {passages[1]}"
    rows = [(1, one), (1, two), (1, two), (2, f"{text(9)} {passages[0]}"), (3, f"{passages[1]} {text(3)} {passages[2]}"), (None, f"{text(7)} {passages[2]}"), (None, passages[3]), (None, f"a {passages[3]}"), (4, f"{text(80)}")]
    docs = sorted(set(rows), key=str)
    grams = [[tuple(t.split()[i : i + 50]) for i in range(len(t.split()) - 49)] for _, t in docs]
    wanted = []
    for number, (id_, _) in enumerate(docs):
        others = [{j for j, other in enumerate(grams) if j != number and gram in other} for gram in grams[number]]
        hits = [i for i, found in enumerate(others) if found]
        if hits:  # every text here shares one stretch, or two that a few words part
            parts = [[hits[0]]]
            for i in hits[1:]:
                parts[-1].append(i) if i - parts[-1][-1] <= 50 else parts.append([i])
            for part in parts:
                ids = [docs[j][0] for i in part for j in others[i] if docs[j][0] is not None]
                wanted.append((id_, part[0], part[-1] + 50, min(ids, default=None)))
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).select("id", "start_word", "end_word", "other_id")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str) and len(wanted) == 8
