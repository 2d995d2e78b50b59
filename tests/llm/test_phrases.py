"""Phrases against counts of every phrase of every piece."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pyarrow as pa
import pytest

from hourcast.llm import phrases
from hourcast.llm.phrases import collocations


def _brute(rows: list[tuple[str | None, str | None]], least: int, best: int) -> list[tuple]:
    counts: dict[str, Counter[tuple[str, ...]]] = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        candidates = {p: c for p, c in own.items() if len(p) > 1 and c >= least}
        inside = {q[i:i + k] for q, c in candidates.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if own[q[i:i + k]] == c}
        rows_ = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]])
                                            for k in range(1, len(p)))
                rows_.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, rank, p.decode(), -a, left, right, n, -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(rows_)[:best], 1)]
    return sorted(result)


def test_phrases_equal_a_count_of_everything(spark, monkeypatch):
    rng = random.Random(2)
    words = ["The", "of", "é", "New", "york", "a-b", "\x01", "x y", "ß", *(f"w{i}" for i in range(30))]
    text = lambda n: "".join(rng.choice([rng.choice(words), rng.choice(words[:5]), "new York city hall steps today"])
                             + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(n))
    rows = [(rng.choice(["en", "de", None]), text(rng.choice([0, 1, 5, 60]))) for _ in range(150)]
    rows += [("en", None), ("fr", None), ("fr", "a b " * 40), ("fr", "a"), rows[3], rows[3], ("und", "q r s " * 30)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, count int").repartition(4)
    for least, best in ((6, 2000), (3, 20)):
        expected = _brute(rows, least, best)
        assert len(expected) > 40
        assert sorted(map(tuple, collocations(docs, best, least).collect())) == expected
    monkeypatch.setattr(phrases, "BITMAPS", 1)
    assert sorted(map(tuple, collocations(docs, 2000, 6).collect())) == _brute(rows, 6, 2000)
    assert collocations(docs.limit(0)).collect() == []


def test_a_task_passes_its_counts_on_in_parts(monkeypatch):
    monkeypatch.setattr(phrases, "HELD", 5)
    texts = ["a b c d e f. g", "a b c, a b", "", "h i j k l m n o p"]
    batches = [pa.RecordBatch.from_pydict({"lang": ["x", "y"], "text": texts[i:i + 2]}) for i in (0, 2)]
    parts = list(phrases._counted(batches, phrases._edges(b"\xff" * 8, b"\xff" * 8)))
    assert len(parts) > 2
    total = Counter()
    for row in pa.Table.from_batches(parts).to_pylist():
        total[row["lang"], row["phrase"]] += row["count"]
    assert total["y", "a b"] == 1 and total["y", "a b c"] == 1 and total["x", "a b c d e"] == 1 and total["x", "e f"] == 1
    assert sum(total.values()) == 5 + 2 + 1 + 8


@pytest.mark.parametrize(("held", "known"), [(5, 2), (40, 3), (300_000, 50_000)])
def test_counts_do_not_depend_on_how_many_words_are_taken_at_once(monkeypatch, held, known):
    monkeypatch.setattr(phrases, "HELD", held)
    monkeypatch.setattr(phrases, "KNOWN", known)
    texts = [("x", "a b c. d a b"), ("y", "a b"), ("x", ""), ("", "..  ,"), ("x", "b c rare a\tb c d a"), ("y", "c d"), ("x", "a b c. d a b")]
    batch = pa.RecordBatch.from_pydict({"lang": [lang for lang, _ in texts], "text": [text for _, text in texts]})
    common_words = bytearray(phrases.BITMAP // 8)
    for word in (lang + word for lang in (b"x", b"y") for word in (b"a", b"b", b"c", b"d")):
        bit = crc32(word) % phrases.BITMAP
        common_words[bit >> 3] |= 1 << (bit & 7)
    pairs = Counter()
    for row in pa.Table.from_batches(phrases._longer([batch], (bytes(common_words),))).to_pylist():
        pairs[row["bit"]] += row["count"]
    assert sorted(pairs.values()) == [1, 1, 1, 3, 4, 5]
    found = Counter()
    for row in pa.Table.from_batches(phrases._counted([batch], phrases._edges(bytes(common_words), b"\xff" * (phrases.BITMAP // 8)))).to_pylist():
        found[row["lang"], row["phrase"]] += row["count"]
    assert found == {("x", "a b c"): 2, ("x", "b c"): 3, ("x", "d a b"): 2, ("x", "a b"): 2, ("y", "a b"): 1, ("y", "c d"): 1,
                     ("x", "a b c d a"): 1, ("x", "b c d a"): 1, ("x", "c d a"): 1, ("x", "d a"): 1}


def test_phrases_end_before_three_words_that_are_rare():
    every, batch = b"\xff" * 4096, pa.RecordBatch.from_pydict({"lang": ["x", "x"], "text": ["a b c", "a b c d, e a b"]})
    threes = pa.Table.from_batches(phrases._longer([batch], (every, every))).to_pylist()
    assert sorted(row["count"] for row in threes) == [1, 1, 2]
    often = next(row["bit"] for row in threes if row["count"] == 2)
    bitmap = bytearray(4096)
    bitmap[often >> 3] = 1 << (often & 7)
    assert phrases._edges(every, every, bytes(bitmap))(b"x", b"a b c d  e a b".split(b" ")) == [b"a b c", b"b c", b"c d", b"e a", b"a b"]


def test_scores_beyond_64_bits_stay_exact(spark):
    row = spark.sql("SELECT 'en' lang, 'a b' phrase, 2 words, 3000000000000000L count")
    words = spark.sql("SELECT 'en' lang, explode(array('a', 'b')) phrase, 4000000000000001L count")
    scored = phrases._scored(row, words, words).first()
    assert scored.score == 1000 * 3 * 10**15 * (8 * 10**15 + 2) // (4 * 10**15 + 1) ** 2
