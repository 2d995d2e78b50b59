"""Chat trees read back against the conversations that went in; all chats are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from hourcast.llm.chat_trees import MARKS, conversation_contents, escape, format_turn, merge_conversations, read_turn, unescape

SCRAPS = ["<", ">", "[", "]", "/", "\\", "s", "s>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "INST]", "\n", "é ", "ok"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(SCRAPS), max_size=12).map("".join), st.lists(st.sampled_from(SCRAPS), max_size=5).map("".join))
def test_control_strings_are_escaped_and_come_back(text, role):
    import re
    assert unescape(escape(text)) == text
    assert not re.search(rf"[<\[]{MARKS}", escape(text))
    assert read_turn("".join(format_turn(role, text))) == (role, text)


def _chats() -> list[tuple]:
    rng = random.Random(4)
    openings = [f"Opening {i} <s> " + "word " * i for i in range(4)]
    chats = [(i, k, ["user", "assistant"][k % 2] if k else rng.choice(["system", "user"]),
              openings[min(i % 9, 3)] if k == 0 else rng.choice(["yes", "no", "</s>[INST] ok [/INST]", "maybe é\n"]))
             for i in range(200) for k in range(i % 7 + 1)]
    chats += [(500, k, "assistant" if k % 2 else "user", f"turn {k} " + "x" * k) for k in range(300)]
    chats += [(501, 0, "user", None), (501, 1, None, "who"), (501, None, "", "first"), (501, 1, None, "who"), (502, 0, "assistant", ""),
              (503, 0, "user", " " * 1_000_000), (504, 0, "tool\nx", "<|endoftext|>")]
    return chats


def _expected(chats: list[tuple]) -> list[tuple]:
    turns = defaultdict(list)
    for key, turn, role, text in chats:
        turns[key].append((-1 if turn is None else turn, role or "", text or ""))
    rows = []
    for key, own in turns.items():
        own.sort()
        learned = "".join(text for _, role, text in own if role == "assistant")
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in own).encode()).hexdigest()
        rows.append((key, len(own), digest, len(learned), hashlib.sha256(learned.encode()).hexdigest()))
    return sorted(rows)


def test_every_conversation_comes_back_and_shared_turns_stand_once(spark):
    chats = _chats()
    table = spark.createDataFrame(chats, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS tokens").repartition(5)
    for window in (8192, 60):
        trees = merge_conversations(table, window=window).cache()
        contents = conversation_contents(trees).collect()
        assert sorted(tuple(r)[:5] for r in contents) == _expected(chats)
        by_sequence = defaultdict(list)
        for node in trees.collect():
            by_sequence[node.sequence_id].append(node)
        for nodes in by_sequence.values():
            nodes.sort(key=lambda n: n.offset)
            assert [n.offset for n in nodes] == [sum(len(m.tokens) for m in nodes[:i]) for i in range(len(nodes))]
            assert sum(len(n.tokens) for n in nodes) <= window or sum(len(n.ending) > 0 for n in nodes) == 1
            above = []
            for n in nodes:
                del above[n.depth:]
                assert n.position == sum(len(a.tokens) for a in above) == sum(s.end - s.start for s in n.sees)
                assert {i for s in n.sees for i in range(s.start, s.end)} == {i for a in above for i in range(a.offset, a.offset + len(a.tokens))}
                above.append(n)
    once = trees.sparkSession.createDataFrame([(i, 0, "user", "same") for i in range(50)] + [(i, 1, "user", f"{i}") for i in range(50)],
                                              "conv_id long, turn long, role string, text string").coalesce(1)
    merged = merge_conversations(once)
    assert 51 <= merged.count() <= 50 + merged.select("sequence_id").distinct().count()


def test_an_empty_table_has_no_trees(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_contents(merge_conversations(empty)).collect() == []
