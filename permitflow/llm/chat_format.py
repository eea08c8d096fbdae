r"""Chat conversations as token ids with a loss mask.

A turn reads ``### role: text</turn>``.  The three marks are reserved ids
above the vocabulary; roles and texts are encoded by themselves and spliced
between them, so no token spans a mark.  Where a text holds one of the marks'
strings, one more backslash goes before it, which decoding takes away again.
The loss mask covers the assistant's texts; it is the running sum of +1 where
such a text starts and -1 where it ends.

NULL texts and roles count as empty.  Turns are ordered by ``turn`` (NULL
first), then role and text; repeated rows stay repeated turns.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.llm.encoding import byte_pair_encoding, encode

OPEN, SEPARATE, CLOSE = "### ", ": ", "</turn>"
MARKS = (OPEN, SEPARATE, CLOSE)
LEARNED_ROLE = "assistant"

_CONTROL = re.compile(r"(\\*)(### |</turn>)")
_ESCAPED = re.compile(r"\\(\\*)(### |</turn>)")


def escape(text: str) -> str:
    """One more backslash before every control string."""
    return _CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def first_reserved(tokenizer: str) -> int:
    """The first id above the vocabulary and its own special token."""
    return byte_pair_encoding(tokenizer).max_token_value + 1


def format_conversations(conversations: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per ``conv_id``: ``input_ids`` and ``loss_mask`` of all its turns."""
    path = tokenizer or default_tokenizer()

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series([encode(escape(text or ""), path).astype(np.int32) for text in texts])

    @F.pandas_udf("input_ids array<int>, loss_mask array<tinyint>")
    def assembled(turns: pd.Series) -> pd.DataFrame:
        opening, separator, closing = (np.array([first_reserved(path) + i], np.int32) for i in range(len(MARKS)))
        rows = []
        for segments in turns:
            parts, steps, length = [], [], 0
            for segment in segments:
                role, text = (np.asarray(segment[name], np.int32) for name in ("role_ids", "text_ids"))
                parts += [opening, role, separator, text, closing]
                start = length + len(role) + 2
                length = start + len(text) + 1
                if segment["learned"]:
                    steps.append((start, start + len(text)))
            change = np.zeros(length + 1, np.int8)
            for start, end in steps:
                change[start] += 1
                change[end] -= 1
            rows.append((np.concatenate(parts), np.cumsum(change[:-1], dtype=np.int8)))
        return pd.DataFrame(rows, columns=["input_ids", "loss_mask"])

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", F.struct(
        "turn", role.alias("role"), text.alias("text")).alias("place"), encoded(role).alias("role_ids"),
        encoded(text).alias("text_ids"), (role == LEARNED_ROLE).alias("learned"))
    ordered = F.array_sort(F.collect_list(F.struct("place", "role_ids", "text_ids", "learned")))
    segments = F.transform(ordered, lambda x: F.struct(x["role_ids"], x["text_ids"], x["learned"]))
    return (turns.groupBy("conv_id").agg(segments.alias("turns"))
            .select("conv_id", assembled("turns").alias("f")).select("conv_id", "f.input_ids", "f.loss_mask"))


def read_turns(input_ids: np.ndarray, tokenizer: str) -> list[tuple[str, str]]:
    """Role and text of every turn, from the token ids alone."""
    decode, first = byte_pair_encoding(tokenizer).decode_bytes, first_reserved(tokenizer)
    marks = np.flatnonzero(input_ids >= first).reshape(-1, len(MARKS))
    return [(unescape(decode(input_ids[opening + 1:separator].tolist()).decode()),
             unescape(decode(input_ids[separator + 1:closing].tolist()).decode()))
            for opening, separator, closing in marks]


def rendered_length(input_ids: np.ndarray, tokenizer: str) -> int:
    """Characters of the conversation written as text, marks included."""
    encoding, first = byte_pair_encoding(tokenizer), first_reserved(tokenizer)
    marks = np.flatnonzero(input_ids >= first)
    written = encoding.decode_bytes(input_ids[input_ids < first].tolist()).decode()
    return len(written) + sum(len(MARKS[input_ids[at] - first]) for at in marks)


def learned_text(input_ids: np.ndarray, loss_mask: np.ndarray, tokenizer: str) -> str:
    """The texts under the loss mask, one after another."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], loss_mask, [0]])))
    decode = byte_pair_encoding(tokenizer).decode_bytes
    return "".join(unescape(decode(input_ids[start:end].tolist()).decode()) for start, end in edges.reshape(-1, 2))
