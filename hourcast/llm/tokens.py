"""Token numbers of whole texts, by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import json
from functools import cache
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from a file of ranks, with the added tokens of the JSON file of the same name beside it."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    added = json.loads(Path(path).with_suffix(".json").read_text("utf-8"))["added_tokens"]
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={token["content"]: token["id"] for token in added})


@cache
def _patient_tokenizer(path: str, added: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(Path(path).with_suffix(".json")))
    tokenizer.encode_special_tokens = not added
    return tokenizer


def encode_text(text: str, path: str, added: bool = True) -> list[int]:
    """The tokens of a text of any length.

    With `added`, an added token that stands literally in the text gets its
    own number; without, it is text like any other. Very long runs of blanks
    are beyond the faster library's patterns, so the slower one takes those texts.
    """
    try:
        return load_tokenizer(path).encode(text, allowed_special="all" if added else set(), disallowed_special=())
    except ValueError:
        return _patient_tokenizer(path, added).encode(text, add_special_tokens=False).ids
