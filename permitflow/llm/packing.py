"""Pack tokenised examples into training sequences of one length.

Vector bin packing: a sequence has room for so many tokens, segments and
loss-bearing tokens at once.  It is filled by the example that fits and whose
needs point most in the direction of the room left (largest dot product).
Where nothing fits whole, and cutting is allowed, the best match is cut to
fill the sequence and the rest waits for another one.

Packing needs no shuffle: each task packs its own rows, a few thousand at a
time.  Parts as long as a sequence go straight into sequences of their own.
The last few sequences of a task take the largest power of two that the
remaining tokens fill, so that they need no padding either.

NULL texts count as empty; an empty text is its end marker alone.  Where a text
holds the string of a special token, it gets that token's id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.llm.encoding import ID_TYPE, encode
from permitflow.sources.tables import table_path

# Examples packed together.
GROUP = 1024
END_ID = 1

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


@dataclass(frozen=True)
class Limits:
    """Room of one sequence."""
    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


Piece = tuple[int, int, int]  # example, first token, number of tokens


def pack(tokens: np.ndarray, loss: np.ndarray, limits: Limits, cut: bool = True) -> Iterator[list[Piece]]:
    """Sequences for examples of ``tokens`` tokens each, of which the last
    ``loss`` bear loss.  Without ``cut``, every example must fit a sequence."""
    full = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    start = np.zeros(len(tokens), np.int64)
    waiting = np.flatnonzero(np.asarray(tokens) > 0)
    # Tokens, one segment and loss-bearing tokens of every waiting example.
    needs = np.stack([np.asarray(tokens)[waiting], np.ones(len(waiting)), np.asarray(loss)[waiting]]).astype(np.int64)
    left = int(needs[0].sum())
    while len(waiting):
        size = limits.tokens if not cut or left >= limits.tokens else 1 << (left.bit_length() - 1)
        room = np.array([size, limits.segments, limits.loss_tokens])
        sequence: list[Piece] = []
        while len(waiting) and room[0] > 0 and room[1] > 0:
            match = (room / full ** 2) @ needs
            fitting = np.where((needs[0] <= room[0]) & (needs[2] <= room[2]), match, -1)
            at = int(np.argmax(fitting))
            length = int(needs[0, at])
            if fitting[at] < 0:
                at = int(np.argmax(match))
                # Tokens before the loss-bearing ones, and as many of those as there is room for.
                length = int(min(room[0], needs[0, at] - needs[2, at] + room[2])) if cut else 0
            if length <= 0:
                break
            example, rest = int(waiting[at]), int(needs[0, at]) - length
            borne = max(0, int(needs[2, at]) - rest)
            sequence.append((example, int(start[example]), length))
            start[example] += length
            room -= (length, 1, borne)
            left -= length
            if rest:
                needs[0, at], needs[2, at] = rest, needs[2, at] - borne
            else:  # the last one takes its place
                waiting[at], needs[:, at] = waiting[-1], needs[:, -1]
                waiting, needs = waiting[:-1], needs[:, :-1]
        if not sequence:
            raise ValueError("an example is larger than a sequence")
        yield sequence


def _parts(borne: np.ndarray, limits: Limits) -> Iterator[tuple[int, int]]:
    """Starts and ends of the parts of an example that fit a sequence; ``borne`` is its running number of loss-bearing
    tokens."""
    start = before = 0
    while start < len(borne):
        end = min(start + limits.tokens, int(np.searchsorted(borne, before + limits.loss_tokens, side="right")))
        yield start, end
        start, before = end, int(borne[end - 1])


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack instruction data, ``examples(example_id, input_ids, loss_mask)`` as chat formatting makes them, within all
    three limits.

    One row per piece: where it starts in its example, its ids and loss mask, and the sequence and offset that it went
    to.  Only examples larger than a sequence are cut.  Those without ids have no piece.  Tokens without an entry in the
    mask bear no loss, and a NULL id counts as 0."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first in range(0, len(batch), GROUP):
                parts = []
                for example_id, ids, mask in batch.iloc[first:first + GROUP].itertuples(index=False):
                    loss = np.zeros(len(ids), np.int8)
                    loss[:len(mask)] = np.asarray(mask[:len(ids)]) != 0
                    parts += [(example_id, start, ids[start:end], loss[start:end])
                              for start, end in _parts(np.cumsum(loss, dtype=np.int64), limits)]
                rows = []
                sizes = np.array([(len(ids), loss.sum()) for *_, ids, loss in parts], np.int64).reshape(-1, 2)
                for sequence in pack(sizes[:, 0], sizes[:, 1], limits, cut=False):
                    offset = 0
                    for part, _, length in sequence:
                        rows.append((*parts[part], sequence_id, offset))
                        offset += length
                    sequence_id += 1
                done = pd.DataFrame(rows, columns=["example_id", "start", "input_ids", "loss_mask", "sequence_id", "offset"])
                yield done.astype({"example_id": batch["example_id"].dtype})

    whole = lambda column: F.transform(F.coalesce(column, F.array()), lambda x: F.coalesce(x.cast("int"), F.lit(0)))
    id_type = examples.schema["example_id"].dataType.simpleString()
    return (examples.select("example_id", whole("input_ids").alias("input_ids"), whole("loss_mask").alias("loss_mask"))
            .mapInPandas(packed, f"example_id {id_type}, start long, input_ids array<int>, loss_mask array<tinyint>, "
                                 "sequence_id long, offset long"))


def pack_documents(documents: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = END_ID) -> DataFrame:
    """Tokenise ``documents(doc_id, text)`` with a byte-level tokenizer file, end
    each with ``end_id`` and pack them.  One row per piece: where it starts in
    its document, its ids (unsigned 32-bit, little-endian), the document's
    number of tokens, and the sequence and offset that it went to."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([end_id], ID_TYPE).tobytes()
        width = ID_TYPE.itemsize
        sequence_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        rests: list[tuple] = []  # document, its ids, where its last part starts

        def flush() -> pd.DataFrame:
            nonlocal sequence_id, rows, rests
            lengths = np.array([len(ids) // width - first for _, ids, first in rests], np.int64)
            for sequence in pack(lengths, lengths, limits):
                offset = 0
                for example, start, length in sequence:
                    doc_id, ids, first = rests[example]
                    start += first
                    rows.append((doc_id, start, length, ids[width * start:width * (start + length)],
                                 len(ids) // width, sequence_id, offset))
                    offset += length
                sequence_id += 1
            done = pd.DataFrame(rows, columns=[field.split()[0] for field in PIECES.split(", ")])
            done["doc_id"] = done["doc_id"].astype("Int64")
            rows, rests = [], []
            return done

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = encode(text or "", tokenizer, special=True).astype(ID_TYPE, copy=False).tobytes() + end
                tokens, first = len(ids) // width, 0
                while tokens - first >= limits.tokens:
                    rows.append((doc_id, first, limits.tokens, ids[width * first:width * (first + limits.tokens)],
                                 tokens, sequence_id, 0))
                    sequence_id += 1
                    first += limits.tokens
                if tokens > first:
                    rests.append((doc_id, ids, first))
                held += tokens
                if len(rests) >= GROUP or held >= GROUP * limits.tokens:
                    yield flush()
                    held = 0
        if rows or rests:
            yield flush()

    return documents.select("doc_id", "text").mapInPandas(packed, PIECES)


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    return pack_all(spark.read.parquet(table_path(root, "documents")), tokenizer)


def pack_all(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """As ``packed_documents``, for a given table; ``tokenizer`` defaults to the
    byte-level vocabulary in the folder TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(documents, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
