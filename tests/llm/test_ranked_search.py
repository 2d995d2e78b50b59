"""Ranked search against scores worked out text by text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from hourcast.llm import ranked_search
from hourcast.llm.ranked_search import rank_texts


def _terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _brute(texts: list[tuple[int, str | None]], searches: list[tuple[int, str | None]], best: int) -> list[tuple]:
    counts = [(i, Counter(_terms(text))) for i, text in texts]
    counts = [(i, c) for i, c in counts if c]
    total, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for key, text in searches:
        scored = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(_terms(text)) if c[t])
            scored.append((-score, i))
        rows += [(key, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:best], 1) if score < 0]
    return sorted(rows)


def test_ranks_equal_those_of_a_plain_scan(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "Ab9éß" for b in ("", "x", "Yz", "ö", "77")]
    text = lambda n: "".join(rng.choice(words[:rng.randint(1, 25)]) + rng.choice(" -_\n.") for _ in range(n))
    texts = [(i, text(rng.choice([1, 3, 3, 8, 40, 200]))) for i in range(300)]
    texts += [(300, None), (301, ""), (302, " .. "), (303, texts[5][1]), (304, texts[5][1]), (305, "rare " + "ab " * 50_000)]
    searches = [(i, text(rng.randint(1, 9))) for i in range(12)] + [(12, None), (13, "unseen"), (14, "Rare, RARE"), (15, "")]
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in texts], "doc_id long, text string, score double").repartition(4)
    items = spark.createDataFrame(searches, "item_id long, text string")
    expected = _brute(texts, searches, 10)
    assert sorted(map(tuple, rank_texts(docs, items).collect())) == expected
    monkeypatch.setattr(ranked_search, "SEARCHES_AT_ONCE", 5)
    assert sorted(map(tuple, rank_texts(docs, items, best=3).collect())) == [r for r in expected if r[1] <= 3]


def test_empty_tables_and_missing_or_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (4, "one two"), (4, "one two"), (2, "three")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one"), (1, "one"), (1, "three")], "item_id long, text string")
    found = rank_texts(docs, items).collect()
    assert sorted((str(r.item_id), r["rank"], str(r.doc_id)) for r in found) == [
        ("1", 1, "2"), ("1", 1, "None"), ("1", 2, "4"), ("1", 3, "4"), ("None", 1, "None"), ("None", 2, "4"), ("None", 3, "4")]
    assert rank_texts(docs.limit(0), items).collect() == [] == rank_texts(docs, items.limit(0)).collect()


def test_parts_of_an_index_are_searched_one_after_the_other(monkeypatch):
    monkeypatch.setattr(ranked_search, "POSTINGS_AT_ONCE", 3)
    rows = [(i, 10 + i // 5, [0, 1][:i % 3], [i % 4 + 1, 2][:i % 3]) for i in range(60)]
    schema = pa.schema([("id", pa.int64()), ("m", pa.int64()), ("terms", pa.list_(pa.int32())), ("tfs", pa.list_(pa.int32()))])
    batches = [pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows[i:i + 4]], schema) for i in range(0, 60, 4)]
    found = next(ranked_search._best(batches, np.array([7, 5]), [(0, 9, np.array([0, 1]))], 10)).to_pylist()
    scores = [(-sum((7, 5)[t] * (10**9 * tf // (1000 * tf + 8 * m)) for t, tf in zip(own, tfs, strict=True)), i) for i, m, own, tfs in rows]
    assert [(-r["score"], r["id"]) for r in found] == sorted(scores)[:10]
