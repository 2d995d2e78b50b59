"""Exact counts and places of the text operators against plain Python loops, on random texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from hourcast.llm.license_scan import PHRASES, scan_licenses
from hourcast.llm.personal_data import find_personal_data
from hourcast.llm.quality_rules import judge_quality

PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Pieces of made-up addresses and numbers, which chance joins to right, broken and overlapping ones.
PIECES = ["a", "Z9", "x.y", "@", "@", ".", ".com", "-", "_", "+", "+1", "%", " ", " ", "\n", "(", ")", "0", "7", "255", "256", "010",
          "1.2.3.4", "10.0.0.", "4111 1111 1111 1111", "4111-1111", "5500000000000004", "555 0100", "é", "😀", "mail@b.org", ",", ":"]
WORDS = [*{word for phrase in PHRASES for word in phrase.split()}, "MIT", "License", "é", "zero", "gnu general public", "cc by"]


def _texts(pieces: list[str], separators: list[str], seed: int, most: int) -> list[str | None]:
    rng = random.Random(seed)
    return [None, "", *("".join(rng.choice(pieces) + rng.choice(separators) for _ in range(rng.randint(1, most))) for _ in range(300))]


def _table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)


def _counts(kind: str, match: str) -> bool:
    digits = [int(d) for d in match if d.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_of_exact_kinds(spark):
    texts = _texts(PIECES, [""], 5, 40)
    found = {r.doc_id: [(s.kind, s.start, s.end, s.value) for s in r.spans if s.always] for r in find_personal_data(_table(spark, texts)).collect()}
    wanted = {i: [(kind, m.start(), m.end(), m[0]) for kind, pattern in PERSONAL.items()
                  for m in re.finditer(pattern, text or "") if _counts(kind, m[0])] for i, text in enumerate(texts)}
    assert found == wanted
    assert {span[0] for spans in wanted.values() for span in spans} == set(PERSONAL)


def test_places_of_licence_phrases(spark):
    texts = _texts(WORDS, [" ", " ", "-", "\n", "", "1"], 6, 60)
    rows = {r.doc_id: r for r in scan_licenses(_table(spark, texts)).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    places = 0
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        at = sorted((k, label) for phrase, label in PHRASES.items() for k in range(len(words))
                    if words[k:k + len(phrase.split())] == phrase.split())
        row = rows[i]
        assert (row.n_words, row.n_base) == (len(words), len(at))
        assert (row.first_word, row.last_word) == ((at[0][0], at[-1][0]) if at else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in at}))
        assert {label for _, label in at} <= set(row.labels.split(","))
        places += len(at)
    assert places > 100


@pytest.mark.parametrize("separators", [[" "], [" ", "\n", "\n\n", "\t", "\x0b"]])
def test_quality_counts_and_limits(spark, separators):
    texts = _texts(["a", "b", "#", "c|d", "<p>", "$5", "é", "e" * 9, "f", "g", "h", "i", "j", "k"], separators, 7, 130)
    failed = set()
    for row in judge_quality(_table(spark, texts)).collect():
        text = texts[row.doc.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(i, i + 3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        failed.add(row.base_failed)
    assert failed == {True, False}


def test_function_words_say_nothing_against_texts_in_other_languages(spark):
    text = "rzeka kamień poranek cicho płynie. " * 20
    rows = [(i, text, lang) for i, lang in enumerate(["pl", None, "en", "de"])]
    votes = {r.doc.lang: r.function_words for r in judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), language_column="lang").collect()}
    assert votes == {"pl": None, None: None, "en": 0, "de": 0}
