"""Byte-level byte-pair encoding of texts, and helpers shared by the tokenising modules.

Vocabulary files of the tokenizers library are read as they are; encoding runs
in tiktoken, which gives the same ids several times faster.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken

# Ids as stored: unsigned, 32 bits, little-endian.
ID_TYPE = np.dtype("<u4")
# How byte-level vocabularies cut a text into words before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A text taken as one word.
WHOLE = r"(?s:.+)"
# tiktoken finds white space by backtracking, which fails at a million characters
# in a row; runs of this length are cut out before.
LONG_SPACE = 200_000
_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]++")


def bytes_by_character() -> dict[str, int]:
    """Byte-level vocabularies spell each byte as one visible character: printable
    Latin-1 as itself, the others as the characters from 256 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


@lru_cache(maxsize=4)
def byte_pair_encoding(path: str, words: str = WORDS) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE file, for texts cut by the pattern ``words``."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    spelled = bytes_by_character()
    ranks = {bytes(spelled[character] for character in token): i
             for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=words, mergeable_ranks=ranks, special_tokens=special)


def encode(text: str, path: str, special: bool = False) -> np.ndarray:
    """Ids of a text under a byte-level BPE file.  Strings of special tokens that
    occur in it get these tokens' ids if ``special``, else they are ordinary text."""
    encoding = byte_pair_encoding(path)
    allowed = encoding.special_tokens_set if special else set()

    def ids(part: str, words: tiktoken.Encoding = encoding) -> np.ndarray:
        return words.encode_to_numpy(part, allowed_special=allowed, disallowed_special=())

    parts, done = [], 0
    # A run twice as long as a window fills at least one.
    if any(text[at:at + LONG_SPACE].isspace() for at in range(0, len(text) - LONG_SPACE + 1, LONG_SPACE)):
        for run in _SPACE.finditer(text):
            if run.end() - run.start() >= LONG_SPACE:
                # The last space before a word goes with the word.
                last = run.end() == len(text) or text.startswith(tuple(allowed), run.end())
                end = run.end() - (not last)
                parts += [ids(text[done:run.start()]), ids(text[run.start():end], byte_pair_encoding(path, WHOLE))]
                done = end
    rest = ids(text[done:])
    return np.concatenate([*parts, rest]) if parts else rest


def in_parts(texts: list[str], characters: int = 1_000_000) -> Iterator[list[str]]:
    """``texts`` in runs of about so many characters, to bound memory."""
    part: list[str] = []
    size = 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part
