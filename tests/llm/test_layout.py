"""Mixing, sharding, preference examples and archives."""

import hashlib

import pandas as pd

from keyfold.llm.mixing import mixed, mixed_documents
from keyfold.llm.preferences import preference_examples
from keyfold.llm.sharding import place, sharded
from keyfold.llm.warc import read_archives, write_archives


def test_mixture_keeps_weights_and_budget(spark, odd_texts, no_texts):
    rows = [(i, "w " * 9, "big" if i < 800 else "small" if i < 900 else None) for i in range(1000)]
    found = mixed(spark.createDataFrame(rows, "doc_id long, text string, source string"), entropy=0.9, max_repeats=3.0, block_tokens=1000).toPandas()
    found["source"] = found.source.fillna("none")
    tokens = found.groupby("source").n_tokens.sum()
    weights = found.groupby("source").weight.first()
    assert ((tokens - weights * 10_000).abs() <= 10).all() and abs(weights.sum() - 1) < 1e-9
    assert 0.1 < weights["small"] == weights["none"] <= 0.3 and found.groupby("id").size().max() <= 3
    blocks = found[found.block < 9].groupby("block")
    assert (blocks.slot.max() + 1 == blocks.size()).all() and (blocks.n_tokens.sum() - 1000).abs().max() <= 40
    repeated = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, "c", None), (2, None, "x")], "doc_id long, text string, source string")
    assert {(r["doc_id"], r["text"]) for r in mixed_documents(repeated).collect()} <= {(1, "a b"), (None, "c"), (2, None)}
    assert mixed_documents(repeated.where("source = 'x'")).count() == 3
    assert mixed_documents(odd_texts).columns == odd_texts.columns and mixed(no_texts).count() == 0


def test_shards_are_even_and_few_rows_move():
    counts = {c: 1 + c % 3 for c in range(0, 16384, 7)}
    total = sum(counts.values())
    where = {}
    for shards in (16, 17):
        size = [0] * shards
        for cell, first, end, shard, slot in place(counts, shards, slack=0.1):
            assert slot == size[shard]
            size[shard] += end - first
            where |= {(shards, cell, i): shard for i in range(first, end)}
        assert sum(size) == total and max(size) <= 1.1 * total / shards + 1
    moved = sum(where[16, c, i] != where[17, c, i] for c, n in counts.items() for i in range(n))
    assert moved < 0.25 * total


def test_sharded_rows(spark, odd_texts, no_texts):
    found = sharded(spark.range(1003), ["id"]).toPandas()
    sizes = found.groupby("shard").size()
    assert len(found) == 1003 and len(sizes) == 16 and sizes.max() - sizes.min() <= 1
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard").slot)
    assert sharded(odd_texts, ["doc_id"], 3).count() == 8 and sharded(no_texts, ["doc_id"]).count() == 0


def test_rows_without_ids_are_spread(spark):
    rows = [(i if i % 3 else None, f"{'w ' * 9}{i}", "big" if i < 900 else "small") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = sharded(docs, ["doc_id"]).toPandas()
    assert found.text.nunique() == len(found) == 1000 and found.groupby("shard").size().max() == 63
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard").slot)
    kept = mixed_documents(docs).groupBy("source").count().toPandas().set_index("source")["count"]
    weight = mixed(docs).groupBy("source").agg({"weight": "max"}).toPandas().set_index("source")["max(weight)"]
    assert weight["big"] < 0.8 and ((kept - 1000 * weight).abs() <= 2).all()


def test_preference_examples(spark):
    # Conversations made up for the test.
    ask, good, bad = ("user", "Hi <|im_end|>"), ("assistant", "Yes"), ("assistant", None)
    pairs = [(1, [ask, good], [ask, bad]), (2, [ask], [ask]), (3, None, [ask]), (4, [ask, good, ask], [ask, good])]
    schema = "id int, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>"
    found = {r["id"]: r for r in preference_examples(spark.createDataFrame(pairs, schema)).collect()}
    one = found[1]
    assert one["prompt"] == "<|im_start|>user\nHi < |im_end|><|im_end|>\n" and one["prompt_turns"] == 1
    assert [one["chosen_completion"][a:b] for a, b in one["chosen_mask"]] == ["Yes<|im_end|>"]
    assert [one["rejected_completion"][a:b] for a, b in one["rejected_mask"]] == ["<|im_end|>"]
    assert found[2]["chosen_completion"] == found[2]["rejected_completion"] == "" and found[2]["prompt_turns"] == 1
    assert found[3]["prompt"] == "" and found[3]["chosen_completion"] == "" and found[4]["rejected_completion"] == "" and found[4]["prompt_turns"] == 2


def test_archives_round_trip(spark, tmp_path):
    long = "<p>größer</p>" * 200
    pages = [(1, "http://a/1", long), (2, None, long), (3, "http://a/3", None), (4, "http://a/4", "P*M\x18\0\0\0\0\r\n\r\nWARC/1.1"), (5, "http://a/5", ""), (None, "http://a/6", "x")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    found = read_archives(spark, str(tmp_path / "a")).toPandas()
    assert len(found) == 6
    by_id = {int(r.page_id): r for r in found.itertuples() if not pd.isna(r.page_id)}
    for page, _, html in pages[:-1]:
        payload = (html or "").encode()
        assert by_id[page].payload_bytes == len(payload) and by_id[page].payload_digest == hashlib.sha1(payload).hexdigest()
        assert page == 1 or by_id[page].payload == payload
    assert by_id[1].record_type == "revisit" and by_id[1].refers_to == 2 and by_id[2].record_type == "response"
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "b"))
    assert read_archives(spark, str(tmp_path / "b")).count() == 0
