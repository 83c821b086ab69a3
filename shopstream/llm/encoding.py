"""Token ids of the public byte-level BPE vocabularies."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

#: How byte-level BPE splits a text into words; possessive, so that long words cost no retries.
SPLIT = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+$|\s+(?!\S)|\s"""

#: The faster encoder cannot take back white space of about a million characters.
LONG_SPACE = re.compile(r"\s{100000}")


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The printable letter by which byte-level vocabularies write each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_pair_encoding(path: str):
    """The byte-level BPE of a ``tokenizers`` JSON file, with its added tokens.

    Ids of such a vocabulary are the ranks of its merges, which is all that the
    faster encoder needs.  ``encode(text, allowed_special="all")`` gives the ids
    of ``tokenizers``, where an added token written out in a text is one id.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = byte_letters()
    ranks = {
        bytes(letters[c] for c in piece): rank
        for piece, rank in spec["model"]["vocab"].items()
        if piece not in special
    }
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def text_encoder(path: str) -> Callable[[str], list[int]]:
    """Token ids of a text of any length, as ``tokenizers`` gives them for the vocabulary file."""
    from tokenizers import Tokenizer

    fast = byte_pair_encoding(path)

    def ids(text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return ids
