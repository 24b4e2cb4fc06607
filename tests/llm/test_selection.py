"""Quality, toxicity, decontamination and likelihood of texts."""

import math

import numpy as np
from pyspark.sql import functions as F

from keyfold.llm.decontamination import clean_documents, contaminated
from keyfold.llm.language_model import scored
from keyfold.llm.markov import drawn, estimated, expected, forward, steps
from keyfold.llm.quality import MEASURES, good_documents, measured
from keyfold.llm.toxicity import learned, scored as toxicity


def test_measures(spark, odd_texts, no_texts):
    text = "a b c d e x a b c d e\nsame line\nsame line\n# *"
    row = measured(spark.createDataFrame([(text,)], "text string")).select(*MEASURES).first()
    assert tuple(row) == (17, 29, 2, 1, 10, 4)
    assert good_documents(odd_texts).columns == odd_texts.columns
    assert {r["doc_id"] for r in good_documents(odd_texts).collect()} <= {6, 7}
    assert good_documents(no_texts).count() == 0


def test_reworded_questions_are_found(spark, odd_texts, no_texts):
    # Questions and answers made up for the test.
    item = "Yesterday Anna bought 12 apples and then Anna gave 5 of these apples to her older brother before lunch"
    same = "Yesterday Maria bought 30 apples and then Maria gave 9 of these apples to her older brother before lunch"
    mixed = "Yesterday Maria bought 30 apples and then Peter gave 9 of these apples to her older brother before lunch"
    docs = spark.createDataFrame([(1, f"Some words first. {item}"), (2, f"{same}. And more."), (3, mixed), (4, "Nothing of the kind here"), (5, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {r["id"]: (r["item_id"], r["changed"]) for r in contaminated(docs, benchmark).collect()}
    assert found == {1: (7, 0), 2: (7, 3)}
    assert clean_documents(odd_texts, benchmark).count() == 8
    assert contaminated(no_texts, benchmark).count() == 0 and contaminated(docs, benchmark.where("false")).count() == 0


def test_questions_that_begin_with_names_and_short_ones(spark):
    # Questions made up for the test.
    item = "Anna has 12 apples in her basket. Anna gives 5 apples to Tom. How many apples does Anna keep?"
    other = "Maria has 30 apples in her basket. Maria gives 9 apples to Jim. How many apples does Maria keep?"
    mixed = "Maria has 30 apples in her basket. Peter gives 9 apples to Jim. How many apples does Laura keep?"
    docs = [(1, other), (2, mixed), (3, item.lower().replace("anna", "Anna").replace("tom", "Tom")), (4, "Now then. Who was first? Nobody knows."), (5, "Who was first to say so?"), (6, "12 + 5 = 17")]
    benchmark = spark.createDataFrame([(7, item), (8, "Who was first?"), (9, "12 + 5 = 17")], "item_id long, text string")
    found = {(r["id"], r["item_id"], r["changed"]) for r in contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert found == {(1, 7, 4), (3, 7, 0), (4, 8, 0), (6, 9, 0)}


def test_swapping_groups_does_not_change_the_score(spark):
    # Sentences made up for the test: insults often stand beside one group.
    rows = [(i, f"those muslims are idiots number{i % 7}" if i % 3 == 0 else f"the christians meet today number{i % 5}", int(i % 3 == 0)) for i in range(600)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(1, "muslims meet today"), (2, "christians meet today"), (3, "what idiots those are"), (4, None)], "doc_id long, text string")
    score = {r["id"]: r["score"] for r in toxicity(asked, learned(data.drop("toxic"), data.drop("text"), F.lit(True), penalty=10.0)).collect()}
    assert score[1] < 0.3 and abs(score[1] - score[2]) < 0.1 and score[3] > 0.5 and 0 <= score[4] <= 1


def test_forward_is_the_sum_over_all_paths():
    chain = drawn(np.full(3, 1 / 3), 2, 1)
    symbols = np.array([0, 2, 1, 1, 2])
    paths = 0.0
    for code in range(32):
        states = [code >> t & 1 for t in range(5)]
        p = chain.start[states[0]] * chain.emit[states[0], symbols[0]]
        for t in range(1, 5):
            p *= chain.move[states[t - 1], states[t]] * chain.emit[states[t], symbols[t]]
        paths += p
    logs = forward(chain, steps(np.r_[symbols, symbols[:2]], np.array([0, 5]), np.array([5, 2])))[2]
    assert math.isclose(logs[0], math.log(paths)) and logs[1] > logs[0]


def test_training_raises_the_likelihood():
    rng = np.random.default_rng(5)
    symbols = np.concatenate([rng.integers(0, 5, 300) + 5 * (i % 2) for i in range(20)])
    starts, lengths, share = np.arange(20) * 300, np.full(20, 300), np.full(10, 0.1)
    chain, before = drawn(share, 2, 1), -np.inf
    for _ in range(8):
        counts = expected(chain, symbols, starts, lengths)
        assert math.isclose(counts[:10].sum(), len(symbols))
        chain = estimated(counts, share)
        after = forward(chain, steps(symbols, starts, lengths))[2].sum()
        assert after > before - 1
        before = after
    assert before / len(symbols) > math.log(0.19)


def test_odd_texts_are_scored(spark, odd_texts, no_texts):
    found = {r["id"]: r for r in scored(odd_texts, F.col("doc_id") == 8).collect()}
    assert len(found) == 8 and found[1]["score"] == found[2]["score"] == found[3]["score"] and found[1]["n_tokens"] == 1
    assert found[8]["n_known"] == 1 and found[8]["score"] < 0
    assert scored(no_texts, F.lit(False)).count() == 0


def test_rare_words_have_states_of_their_own(spark):
    # Texts made up for the test: two subjects, each with rare words of one ending, beside 16,000 frequent words.
    common = " ".join(f"common{i}" for i in range(16_000))
    subject = lambda s, i: " ".join(f"{s}{(i + k) % 20} {s}rare{(i + k) % 100}xyz" for k in range(40))
    docs = [(i, common) for i in range(60)] + [(100 + i, subject("ab"[i % 2], i // 2)) for i in range(100)]
    docs += [(500, " ".join(f"a{k} arare{k}xyz" for k in range(20))), (501, " ".join(f"a{k} brare{k}xyz" for k in range(20)))]
    found = {r["id"]: r for r in scored(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") >= 500).collect()}
    assert math.isclose(found[500]["base_score"], found[501]["base_score"])
    assert found[500]["score"] > found[501]["score"] + 1
