"""Suffix runs and the removal of repeated passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from hourcast.llm import suffix_dedup
from hourcast.llm.suffix_dedup import remove_repeats
from hourcast.llm.suffix_runs import (FIRST, KEY_BYTES, MIXED, REPEATED, common_prefix, front_code, front_decode, judge_runs,
                                      merge_runs)

KEYS = st.lists(st.text("ab", min_size=KEY_BYTES, max_size=KEY_BYTES).map(str.encode) | st.sampled_from(
    [b"a" * KEY_BYTES, b"b" * KEY_BYTES, b"a" * (KEY_BYTES - 1) + b"b"]), max_size=8).map(sorted)


@settings(max_examples=200, deadline=None)
@given(st.lists(KEYS, max_size=7))
def test_merge_sorts_and_knows_common_prefixes(lists):
    runs = []
    for strings in lists:
        shared, tails = front_code(strings)
        assert front_decode(shared, tails) == strings
        runs.append((shared, strings))
    merged = list(merge_runs(runs))
    strings = [runs[run][1][place] for _, run, place in merged]
    assert strings == sorted(s for own in lists for s in own)
    assert len({(run, place) for _, run, place in merged}) == len(merged)
    assert [same for same, *_ in merged[1:]] == [common_prefix(a, b) for a, b in zip(strings, strings[1:], strict=False)]


def _brute(texts: list[str | None], length: int) -> list[tuple[int, bytes]]:
    places: dict[bytes, list[tuple[int, int]]] = {}
    data = [(t or "").encode() for t in texts]
    for i, d in enumerate(data):
        for p in range(len(d) - length + 1):
            places.setdefault(d[p:p + length], []).append((i, p))
    gone = [set() for _ in data]
    for found in places.values():
        if len(found) > 1:
            for i, p in found:
                gone[i].update(range(p, p + length))
    return [(len(d), bytes(b for k, b in enumerate(d) if k not in gone[i])) for i, d in enumerate(data)]


def test_repeats_go_and_nothing_else(spark):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passage, other = text(300), text(120)
    texts = [text(50) + passage + text(70), passage, passage[:170] + text(30) + passage[100:], text(200) + passage[90:205],
             passage[90:205] + text(20), other, other + text(40), text(10) + other[3:] + other[:-3], None, "", "é", text(99),
             "x" * 150, "ab" * 90, "ab" * 100, text(3000), *[text(20) + other[:100] + text(20) for _ in range(6)]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(5)
    for length in (100, 101):
        rows = sorted(remove_repeats(docs, length=length).collect())
        assert [(r.n_bytes, bytes(r.kept)) for r in rows] == _brute(texts, length)
        assert all(r.n_bytes - len(r.kept) == sum(c.end - c.start for c in r.removed) for r in rows)
    assert remove_repeats(docs.limit(0)).collect() == []


def test_merged_runs_tell_which_keys_repeat_and_which_beginnings_go_on_differently():
    rng = random.Random(1)
    halves = [bytes([rng.randrange(3)] * 7 + [i]) for i in range(5)]
    runs = [sorted({rng.choice(halves) + rng.choice(halves) for _ in range(rng.randint(0, 9))}) for _ in range(6)]
    many = [np.array([rng.random() < 0.2 for _ in run], np.uint8) for run in runs]
    found = judge_runs([(*front_code(run), m) for run, m in zip(runs, many, strict=True)], KEY_BYTES)
    every = [key for run in runs for key in run]
    firsts = []
    for run, flags, twice in zip(runs, found, many, strict=True):
        assert len(run) == len(flags)
        for key, flag, again in zip(run, flags, twice, strict=True):
            assert bool(flag & REPEATED) == (every.count(key) > 1 or bool(again))
            assert bool(flag & MIXED) == (len({other for other in every if other[:8] == key[:8]}) > 1)
            firsts += [key] * bool(flag & FIRST)
    assert sorted(firsts) == sorted(set(every))


def test_a_block_sends_a_shared_passage_once(spark):
    """However many texts of a block hold a passage, its run has each key once, and the result stays exact."""
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passage = text(260)
    texts = [text(rng.randint(0, 60)) + passage + text(rng.randint(0, 60)) for _ in range(40)] + [text(300)]
    data = [t.encode() for t in texts]
    block = suffix_dedup._Block(list(map(len, data)), zstandard.compress(b"".join(data)), 100)
    assert len(block.covers) == len(set(block.covers)) < 0.6 * len(block.text) and max(block.copies) > 20
    assert len(block.cores) <= 2 * len({bytes(key[:8]) for key in block.cores})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert [(r.n_bytes, bytes(r.kept)) for r in sorted(remove_repeats(docs, length=100).collect())] == _brute(texts, 100)
