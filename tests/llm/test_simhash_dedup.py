"""SimHash fingerprints, Golay keys, components and near-duplicate groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from hourcast.llm.components import connected_components
from hourcast.llm.fingerprints import near_codewords, nearest_codeword, simhashes
from hourcast.llm.simhash_dedup import KEYS, drop_near_duplicates, fingerprint_keys, fingerprint_links, near_duplicates


def _simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(nodes, linked):
    left, found = set(nodes), {}
    while left:
        start = min(left)
        left.discard(start)
        stack, found[start] = [start], start
        while stack:
            a = stack.pop()
            for b in [b for b in left if linked(a, b)]:
                left.discard(b)
                found[b] = start
                stack.append(b)
    return found


def test_fingerprints_match_the_definition():
    rng = random.Random(1)
    texts = [None, "", " \t\n", "A", "a b", "a B c", "É é\x0bx y", *(
        " ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (3, 4, 257, 258, 700))]
    assert [int(x) for x in simhashes(texts)] == [_simhash(t) for t in texts]
    assert len(simhashes([])) == 0


def test_words_a_bit_apart_share_a_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 2000)
    codes, present = near_codewords(words)
    for bit in range(23):
        nearest = nearest_codeword(words ^ (1 << bit))
        assert ((codes == nearest[:, None]) & present).any(axis=1).all()


def test_links_are_all_pairs_within_three_bits(spark):
    rng = random.Random(2)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        base = rng.getrandbits(64)
        values |= {base} | {base ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (1, 2, 3, 3, 3, 4)}
    signed = [v - (v >> 63 << 64) for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    mask = (1 << 64) - 1
    assert {tuple(r) for r in links.collect()} == {
        (a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 3}


def test_keys_are_not_gathered_for_a_broadcast(spark, capsys):
    fingerprint_links(spark.range(1000).withColumnRenamed("id", "fingerprint")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_unrelated_fingerprints_rarely_meet_under_a_key():
    values = np.random.default_rng(5).integers(-(1 << 63), (1 << 63) - 1, 100_000)
    keys = pa.Table.from_batches(fingerprint_keys([pa.record_batch([values], ["fingerprint"])])).to_pandas()
    stored, looked_up = keys[keys.stored].key.value_counts(), keys[~keys.stored].key.value_counts()
    assert stored.sum() == len(KEYS) * len(values)
    itself = len(KEYS) * len(values)  # each is found under its own keys
    met = (stored * looked_up.reindex(stored.index, fill_value=0)).sum() - itself
    assert met < 0.01 * len(values)


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(200, 201), (201, 202), (202, 200)]
    links += [(300, 300), (301, None), (5, 4)]
    random.Random(3).shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 150)} | {i: 200 for i in (200, 201, 202)}


def test_groups_and_kept_rows(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(400)]
        texts += [" ".join(words)] * 2
        words[rng.randrange(400)] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " ", "one", "One", "word " * 30000]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rows += [rows[0], (None, "no id", None), (None, texts[0], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    prints = {i: _simhash(t) for i, t, _ in rows if i is not None}
    wanted = _components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert all(r.component_id == wanted[r.doc_id] for r in found if r.doc_id is not None)
    assert {r.component_id for r in found if r.doc_id is None} == {None, 0}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(wanted.values()))
    assert ids.count(None) == 1
    empty = docs.where(F.lit(False))
    assert near_duplicates(empty).count() == drop_near_duplicates(empty).count() == 0
