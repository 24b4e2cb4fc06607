"""Token counts and base scores equal a plain version; the model beats it on held-out texts."""

import math
import os
from collections import Counter

from pyspark.sql import functions as F

from keyfold.llm.language_model import scored


def test_base_scores_of_the_corpus(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(-1, None), (-2, " \t "), (-3, "É\x0b" * 50 + "Zz")], docs.select("doc_id", "text").schema))
    words = {r.doc_id: [*"".join(c.lower() if c.isascii() else c for c in r.text or "").encode().split(), b""] for r in docs.collect()}
    counts = Counter(w for i, x in words.items() if i % 4 for w in x)
    total = sum(counts.values())
    found = scored(docs.repartition(3), F.col("doc_id") % 4 == 0).collect()
    assert len(found) == len(words)
    for r in found:
        text = words[r.id]
        want = len(text), sum(counts[w] > 0 for w in text), total, r.id % 4 == 0
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == want
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in text), rel_tol=1e-9)
    held = [r for r in found if r.held_out and r.n_tokens > 20]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
