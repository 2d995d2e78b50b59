"""The toxicity classifier on texts made up for the test, with misspelt words it has not seen."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from corpus_pipeline import drop_toxic
from hourcast.llm import toxicity as toxicity_module
from hourcast.llm.toxicity import SAMPLED_CHARS, SAMPLED_PASSAGES, toxicity, train_toxicity


def _text(rng: random.Random, insult: str | None) -> str:
    words = ["".join(rng.choice(("ba", "lo", "mi", "ter", "sun", "po")) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(5, 120))]
    for _ in range(1 + len(words) // 30 if insult else 0):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def test_unseen_spellings_are_found_and_clean_texts_pass(spark):
    rng = random.Random(3)
    seen, unseen = ["grumblewit", "grumblewits", "foulbrained", "foulbrain"], ["grumblewitt", "foulbrainer"]
    rows = [(i, _text(rng, rng.choice(seen) if i % 4 == 0 else None), int(i % 4 == 0)) for i in range(400)]
    rows += [(400 + i, _text(rng, rng.choice(unseen) if i % 2 else None), i % 2) for i in range(80)]
    odd = [(1000, None, None), (1001, "", None), (1002, "word " * 50_000, None), (None, "x", 1)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows + odd], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:400] + odd], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    scored = {r.doc_id: r.score for r in docs.select("doc_id", toxicity(F.col("text"), model).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in scored.values()) and len(scored) == 484
    right = [(scored[i] >= 0.3) == bool(y) for i, _, y in rows[400:]]
    assert sum(right) >= 0.9 * len(right)
    assert scored[1000] == scored[1001] == model.base_rate
    nothing = train_toxicity(docs.limit(0), labels.limit(0))
    assert nothing.scores(["a", None]).max() <= 1e-5


def test_texts_without_words_are_not_dropped_as_toxic(spark, scratch):
    # Made-up texts; half of the labels say toxic.
    texts = ["you vile worthless scum" if i % 2 else "a calm walk along the river" for i in range(60)] + [None, "", " ... !"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = {r.doc_id for r in drop_toxic(spark, docs, scratch).collect()}
    assert kept == {*range(0, 60, 2), 60, 61, 62}


def test_what_is_learned_from_has_a_fixed_size(spark, monkeypatch):
    taught = []
    monkeypatch.setattr(toxicity_module, "fit", lambda texts, toxic, rate: taught.extend(texts))
    docs = spark.createDataFrame([(0, "calm " * 500_000), (1, "short"), (2, None)], "doc_id long, text string")
    train_toxicity(docs, spark.createDataFrame([(0, 0), (1, 1), (2, 0)], "doc_id long, toxic int"))
    size = SAMPLED_PASSAGES * (SAMPLED_CHARS + 1)
    assert sorted(len(text or "") for text in taught) == [0, 5, size - 1]
