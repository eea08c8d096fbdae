"""SentencePiece models run by the tokenizers library.

The model file's protobuf holds everything needed: the normaliser's rules, the
pieces with their scores, and their kinds.  From these the module rebuilds
text normalisation with the visible space marker, and a unigram or byte-pair
model with byte fallback, and encodes batches in the library's threads.  The
SentencePiece library checks all of it: every text's normalised form, and the ids
of every piece of text when it is first met.

NULL texts count as empty and have no ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec, TrainerSpec
from tokenizers import Tokenizer, models, normalizers

from permitflow.llm.encoding import ID_TYPE, in_parts
from permitflow.sources.tables import table_path

SPACE = "▁"
# Distinct pieces remembered, at most; beyond that the memory starts anew.
REMEMBERED = 200_000
Kind = ModelProto.SentencePiece


def byte_pair_merges(pieces: list) -> list[tuple[str, str]]:
    """Merges in the order of the scores of what they make."""
    ids = {piece.piece: i for i, piece in enumerate(pieces) if piece.type in (Kind.NORMAL, Kind.USER_DEFINED)}
    merges = []
    for text, i in ids.items():
        for cut in range(1, len(text)):
            left, right = text[:cut], text[cut:]
            if left in ids and right in ids:
                merges.append((-pieces[i].score, ids[left], ids[right], left, right))
    return [merge[3:] for merge in sorted(merges)]


class PieceEncoder:
    """Ids of normalised texts as little-endian bytes.  The model never merges
    across the ends of ``pieces``, and these occur again and again: only pieces
    not met before go to the tokenizer, and to ``reference`` for comparison."""

    def __init__(self, tokenizer: Tokenizer, reference: SentencePieceProcessor, pieces: str):
        self.tokenizer = tokenizer
        self.reference = reference
        self.differing: set[str] = set()
        self.pieces = re.compile(pieces)
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        cut = [self.pieces.findall(text) for text in texts]
        new = list(set().union(*cut).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(set().union(*cut))
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        expected = self.reference.encode(new, num_threads=1)
        self.differing.update(piece for piece, ids, given in zip(new, encoded, expected) if ids != given)
        self.known.update((piece, np.array(ids, ID_TYPE).tobytes()) for piece, ids in zip(new, encoded))
        return [b"".join(map(self.known.__getitem__, text)) for text in cut]

    def agrees(self, text: str) -> bool:
        """Whether no piece of an encoded text got other ids from the reference."""
        return not self.differing or self.differing.isdisjoint(self.pieces.findall(text))


class SentencePieces:
    """Encoder and decoder for one model file."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        self.rules = ModelProto.FromString(model).normalizer_spec
        trained, pieces = proto.trainer_spec, list(proto.pieces)
        if trained.model_type == TrainerSpec.UNIGRAM:
            # Control pieces never stand for text: a character that no text holds hides them.
            tokens = models.Unigram([("\ufffe" * (piece.type == Kind.CONTROL) + piece.piece, piece.score)
                                     for piece in pieces], trained.unk_id, trained.byte_fallback)
        elif trained.model_type == TrainerSpec.BPE:
            tokens = models.BPE({piece.piece: i for i, piece in enumerate(pieces)}, byte_pair_merges(pieces),
                                unk_token=pieces[trained.unk_id].piece, fuse_unk=True,
                                byte_fallback=trained.byte_fallback, cache_capacity=0)
        else:
            raise ValueError("only unigram and byte-pair models are supported")
        charsmap = self.rules.precompiled_charsmap
        self.characters = normalizers.Precompiled(charsmap) if charsmap else None
        # No cuts where a piece of the vocabulary has a space inside.
        spaced = any(SPACE in piece.piece.lstrip(SPACE) for piece in pieces)
        self.reference = SentencePieceProcessor(model_proto=model)
        # The same model for text that is normalised already.
        proto.normalizer_spec.CopyFrom(NormalizerSpec(name="identity", add_dummy_prefix=False, escape_whitespaces=False,
                                                      remove_extra_whitespaces=False))
        self.encoder = PieceEncoder(Tokenizer(tokens), SentencePieceProcessor(model_proto=proto.SerializeToString()),
                                    "(?s:.+)" if spaced else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.surfaces = [self._surface(piece, trained.unk_surface) for piece in pieces]

    @staticmethod
    def _surface(piece, unknown: str) -> bytes:
        if piece.type == Kind.BYTE:
            return bytes([int(piece.piece[3:5], 16)])  # <0xNN>
        if piece.type == Kind.CONTROL:
            return b""
        return (unknown if piece.type == Kind.UNKNOWN else piece.piece.replace(SPACE, " ")).encode()

    def normalise(self, text: str) -> str:
        if self.characters:
            text = self.characters.normalize_str(text)
        if self.rules.remove_extra_whitespaces:
            text = re.sub(" +", " ", text.strip(" "))
        if self.rules.add_dummy_prefix and text:
            text = " " + text
        return text.replace(" ", SPACE) if self.rules.escape_whitespaces else text

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """Each text's ids, and whether the SentencePiece library agrees with them."""
        normalised = [self.normalise(text) for text in texts]
        ids = [np.frombuffer(found, ID_TYPE) for found in self.encoder(normalised)]
        return ids, [own == given and self.encoder.agrees(own)
                     for own, given in zip(normalised, map(self.reference.normalize, texts))]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.surfaces.__getitem__, ids.tolist())).decode("utf-8", "replace")
        if self.rules.remove_extra_whitespaces:
            return text.lstrip(" ")
        return text.removeprefix(" ") if self.rules.add_dummy_prefix else text


@lru_cache(maxsize=2)
def load(path: str) -> SentencePieces:
    with open(path, "rb") as file:
        return SentencePieces(file.read())


def encode_documents(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``documents(doc_id, text)``, whether
    the ids decode to the same text, and whether the SentencePiece library agrees."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = load(model)
        for batch in batches:
            doc_ids = iter(batch["doc_id"].astype("Int64"))
            for texts in in_parts([text or "" for text in batch["text"]]):
                ids, agrees = pieces.encode(texts)
                yield pd.DataFrame({
                    "doc_id": pd.array([next(doc_ids) for _ in texts], "Int64"),
                    "ids": [part.view(np.int32) for part in ids],
                    "round_trip": [pieces.decode(part) == text for part, text in zip(ids, texts)],
                    "agrees": agrees})

    return documents.select("doc_id", "text").mapInPandas(
        encode, "doc_id long, ids array<int>, round_trip boolean, agrees boolean")


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """SentencePiece ids of every document; ``model`` defaults to the byte-pair
    model in the folder TOKENIZER_DIR."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(spark.read.parquet(table_path(root, "documents")), model)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "round_trip", "agrees")
