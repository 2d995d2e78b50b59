"""Quality counts, licence places, personal data, packing, leaks and languages on odd rows made up for the test."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from hourcast.llm import decontamination
from hourcast.llm.decontamination import LEAST_OVERLAP, BenchmarkIndex, drop_contaminated, find_leaks
from hourcast.llm.language_id import identify_languages
from hourcast.llm.license_scan import scan_licenses
from hourcast.llm.packing import END_ID, pack_texts
from hourcast.llm.personal_data import find_personal_data, mask_personal_data
from hourcast.llm.quality_rules import judge_quality
from hourcast.llm.tokens import load_tokenizer

RNG = random.Random(11)
PROSE = [" ".join(RNG.choice(["the", "of", "river", "stone", "and", "a", "quiet", "morning", "walks"]) + "." * (i % 9 == 8)
                  for i in range(RNG.randint(20, 300))) for _ in range(12)]
ITEM = "Which metal melts in a warm hand and boils far above two thousand degrees? The answer is gallium of course."
TEXTS = [*PROSE, None, "", " \n\t", "a b c a b c a b c", "x " * 40_000, PROSE[0], PROSE[1] + " " + ITEM + " " + PROSE[2],
         "Mail a.b@c.example.org, a@b.com_c@d.net or +1 (017) 555-7713; 10.0.0.256 1.2.3.4.5.6.7.8 4111 1111 1111 1111 0",
         'é token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" end', "9" * 30_000 + "." * 50 + "a" * 30_000,
         "Released under the MIT  License.\nmit license; gnu General-public license\nLicensed under CC BY-NC 4.0."]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, 7) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, spans string, row int").repartition(3)


def test_quality_counts(docs):
    for r in judge_quality(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.doc.text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert not (r.kept and r.base_failed)
    assert judge_quality(docs.limit(0)).count() == 0


def test_licenses(docs):
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    last = rows[len(TEXTS) - 1]
    assert (last.n_base, last.first_word, last.last_word, last.base_labels) == (4, 3, 13, "cc-by,gpl,mit")
    assert last.labels == "cc-by,cc-by-nc,gpl,mit"
    assert all(r.labels == "" and r.score == 0 for i, r in rows.items() if i < len(TEXTS) - 1)


def test_notices_count_across_line_breaks_but_not_across_a_text(spark):
    # Made-up texts around the wording of licence notices.
    mit = """# Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software and associated
# documentation files (the "Software"), to deal in it"""
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the\n"
           "following conditions are met:")
    far = " ".join(f"{word} " + "filler " * 30 for word in "released under the mit license".split())
    texts = [mit, *("word " * n + bsd + " end" * n for n in (0, 30, 47, 48, 90, 1000)), far, "released\nunder the\nMIT\nlicense", "", None]
    rows = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [rows[i].labels for i in range(len(texts))] == ["mit", *["bsd"] * 6, "", "mit", "", ""]
    assert all(n - 30 <= rows[i].notices[0].word <= n for i, n in enumerate((0, 30, 47, 48, 90, 1000), 1))


def test_personal_data(docs):
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in find_personal_data(docs).collect()}
    at = next(i for i, t in enumerate(TEXTS) if t and t.startswith("Mail"))
    assert found[at] == [("email", "a.b@c.example.org"), ("email", "a@b.com"), ("email", "_c@d.net"),
                         ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("phone", "+1 (017) 555-7713")]
    assert found[at + 1] == [("secret", "04dbebab91ab85687d33eeaaf9ac699e1188f962")]
    masked = mask_personal_data(docs)
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert masked.columns == docs.columns and texts[at + 1] == 'é token = "[SECRET]" end'
    assert all(texts[i] == t for i, t in enumerate(TEXTS) if not found[i])


def test_secrets_of_any_length_after_any_separator(spark):
    # The tokens are made up for the test.
    token = "".join(RNG.choice("abcdefXYZ0123456789") for _ in range(180)) + "a1"
    texts = [f'token = "{token}"', f"api key:\n{token[:40]}\n", f"secret\t{token[:32]}", f"password ({token[:128]}7)"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [s.value for s in r.spans] for r in rows} == {
        0: [token], 1: [token[:40]], 2: [token[:32]], 3: [token[:128] + "7"]}


def test_added_tokens_get_their_own_number(spark):
    # Made-up texts that hold the vocabulary's added token literally.
    end = "<|endoftext|>"
    texts = [f"one {end} two", end, f"a  {end}{end}\n b <|endoftext|", f"don't  {end}  stop é 北京 12345 \n\n x"]
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r.start, bytes(r.tokens)) for r in rows if r.doc_id == i)
        ids = np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist()
        assert ids == [*whole.encode(text, add_special_tokens=False).ids, END_ID] and 50256 in ids


def test_long_runs_of_blanks_do_not_stop_packing(spark):
    texts = [" " * 1_000_000, "one" + " " * 1_000_000 + "two <|endoftext|>", "\n " * 600_000]
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), window=1 << 17).collect()
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(bytes(r.tokens) for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i), "<u4")
        assert ids.tolist() == [*whole.encode(text, add_special_tokens=False).ids, END_ID]


def test_packing_is_an_exact_round_trip(docs):
    rows = pack_texts(docs, window=256, open_windows=4).collect()
    encode = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode_ordinary
    for i, text in enumerate(TEXTS):
        pieces = sorted((r.start, bytes(r.tokens)) for r in rows if r.doc_id == i)
        assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == [*encode(text or ""), END_ID]
    sizes = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sizes[r.sequence_id]
        sizes[r.sequence_id] += len(r.tokens) // 4
    assert all(n & (n - 1) == 0 and n <= 256 for n in sizes.values())


def test_leaks(spark, docs):
    items = [(1, ITEM), (2, None), (3, "one"), (4, "What never occurs in any of these texts at all? This sentence here.")]
    items += [(10 + i, " ".join(RNG.choice(["the", "of", "stone", "and", f"w{i}"]) for _ in range(30))) for i in range(80)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    holder = next(i for i, t in enumerate(TEXTS) if t and ITEM in t)
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()] == [(holder, 1)]
    assert drop_contaminated(docs, benchmark).count() == len(TEXTS) - 1
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_a_large_benchmark_is_searched_in_passes_of_one_index_each(spark, docs, monkeypatch):
    items = [(i, " ".join(text.split()[:30])) for i, text in enumerate(PROSE)] + [(99, ITEM), (100, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = lambda found: sorted((r.doc_id, r.item_id) for r in found.collect())
    once, kept = rows(find_leaks(docs, benchmark)), drop_contaminated(docs, benchmark).count()
    monkeypatch.setattr(decontamination, "MAX_INDEXED_ITEMS", 3)
    sizes = [len(index.value.items) for index, several in decontamination._indexes(benchmark) if several]
    assert len(sizes) == 5 and max(sizes) < len(items)
    assert rows(find_leaks(docs, benchmark)) == once and len(once) > len(PROSE)
    assert drop_contaminated(docs, benchmark).count() == kept < len(TEXTS)


def test_leaks_are_found_with_their_answer_in_another_order():
    question, answer = "which old river runs past nine mills here", "slow green water today"
    index = BenchmarkIndex([(1, f"{question} {answer}"), (2, "gallium melts"), (3, "some quite different words that nobody asks about at all")])
    found = lambda text: [match["item_id"] for match in index.matches(text)]
    assert found(f"{question} indeed today the water is green and slow") == [1]
    assert found("today the water is green and slow") == []
    assert found("it melts as gallium does") == [2]


def test_every_item_that_passes_the_check_is_retrieved():
    rng = random.Random(3)
    for _ in range(300):
        items = [[rng.choice("abcdefghijklmnop"[:rng.randint(2, 16)]) for _ in range(rng.randint(2, 40))] for _ in range(5)]
        index = BenchmarkIndex([(i, " ".join(words)) for i, words in enumerate(items)])
        text = [w if rng.random() > 0.03 else "z" for w in rng.choice(items)]
        cut = rng.randint(len(text) // 2, len(text))
        text = (text[:cut] + rng.sample(text[cut:], len(text) - cut))[:2 * index.longest]
        there = lambda item: frozenset(zip(*(text[k:] for k in range(len(next(iter(item.question))))), strict=False))
        passing = {item.id for item in index.items
                   if len(item.question & there(item)) >= LEAST_OVERLAP * len(item.question)
                   and len(item.answer.intersection(text)) >= LEAST_OVERLAP * len(item.answer)}
        assert passing <= {match["item_id"] for match in index.matches(" ".join(text))}


def test_languages(spark):
    en, fr = "the house and the sea of the north ", "la maison et la mer dans le nord "
    page = lambda lang, text: f'<html lang="{lang}"><script>le la et</script><p>{text * 9}</p></html>'
    rows = [(i, f"http://a{i % 3}.example.com/en/{i}", page("en", en)) for i in range(20)]
    rows += [(20 + i, f"http://b{i % 3}.example.com/fr/{i}", page("fr", fr)) for i in range(20)]
    rows += [(50, "http://c.example.com/x", page("en", fr)), (51, "http://b1.example.com/fr/", None), (52, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.language, r.probability) for r in identify_languages(pages).collect()}
    assert all(got[i][0] == ("en" if i < 20 else "fr") for i in [*range(40), 50, 51])
    assert len(got) == len(rows) and all(0 < p <= 1.000001 for _, p in got.values())
    assert identify_languages(pages.limit(0)).count() == 0


def test_a_language_of_few_pages_is_known_among_many(spark):
    """Seventy made-up languages with words of their own; the last has four pages, two of them without a declaration."""
    rng = random.Random(2)
    names = [a + b for a in "abcdefg" for b in "hijklmnopq"]
    words = {name: ["".join(rng.choice("aeioubdkmnrst") for _ in range(6)) for _ in range(30)] for name in names}
    text = lambda name: " ".join(rng.choices(words[name], k=25))
    pages = [(name, f'<html lang="{name}"><p>{text(name)}</p>') for name in names[:-1] for _ in range(12)]
    pages += [(names[-1], f"<html{declared}><p>{text(names[-1])}</p>") for declared in (f" lang={names[-1]}", f' lang="{names[-1]}"', "", "")]
    rows = [(i, f"http://site{i % 5}.example.com/{i}", html, "other") for i, (_, html) in enumerate(pages)]
    table = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, language string")
    found = identify_languages(table).collect()
    assert len(found) == len(rows) + 1 and all(r.language == pages[r.page_id][0] for r in found)


def test_pages_that_open_much_and_close_nothing_take_no_time(spark):
    started = time.monotonic()
    bad = ["<!--" * 250_000, "<script>" * 100_000, "<" * 1_000_000, "<html " * 150_000, "<style" * 100_000 + "</styl"]
    pages = spark.createDataFrame([(i, None, html) for i, html in enumerate([*bad, '<html lang="en">some words</html>'])],
                                  "page_id long, url string, html string")
    assert {r.language for r in identify_languages(pages).collect()} == {"en"}
    assert time.monotonic() - started < 30
