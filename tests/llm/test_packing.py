"""Packed pieces against the tokenizers library; limits and padding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from permitflow.llm import chat_format, encoding, packing
from permitflow.sources.tables import table_path
from tests.llm.conftest import ODD_TEXTS

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokens(texts: list[str | None], plain: bool = False) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(VOCABULARY)
    if plain:
        tokenizer.encode_special_tokens = True
    return [e.ids + [1] for e in tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)]


def test_every_token_is_in_one_piece_and_sequences_are_full(spark, corpus):
    documents = spark.read.parquet(table_path(corpus, "documents")).select("doc_id", "text").collect()
    ids = dict(zip((d.doc_id for d in documents), tokens([d.text for d in documents])))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.packed_documents(spark, corpus).collect():
        part = np.array(ids[row.doc_id][row.start:row.start + row.length], "<u4")
        assert zlib.crc32(part.tobytes()) == row.ids_crc32 and row.doc_tokens == len(ids[row.doc_id])
        pieces[row.doc_id].append((row.start, row.length))
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts, length in [(pieces[i], len(v)) for i, v in ids.items()] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, size in sorted(parts):
            assert start == at and size > 0
            at += size
        assert at == length if length else at <= 2048 and at & (at - 1) == 0  # no padding at all
    assert set(pieces) == set(ids)


def test_three_limits_hold_with_and_without_cutting():
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 400, 500)
    loss = (sizes * rng.random(500)).astype(int)
    limits = packing.Limits(tokens=1024, segments=6, loss_tokens=500)
    for cut in (True, False):
        covered = np.zeros(500, int)
        sequences = list(packing.pack(sizes, loss, limits, cut))
        for sequence in sequences:
            borne = 0
            for example, start, length in sequence:
                assert start == covered[example] and (cut or length == sizes[example])
                covered[example] += length
                answer = sizes[example] - loss[example]
                borne += max(0, start + length - max(start, answer))
            assert sum(p[2] for p in sequence) <= 1024 and len(sequence) <= 6 and borne <= 500
        assert (covered == sizes).all()
        assert len(sequences) <= 1.15 * max(sizes.sum() / 1024, loss.sum() / 500, 500 / 6) + 10


def test_odd_texts_and_empty_tables(spark, odd_documents, no_documents):
    texts = [text for text in ODD_TEXTS if len(text or "") < 50_000] + ["a\tb  c\n\n d.e <|endoftext|> 'tis\x1c? \x85 x"]
    texts += ["one<|endoftext|>two", "<|endoftext|>", "one \n<|endoftext|> two"]
    for special in (True, False):
        encoded = [encoding.encode(text or "", VOCABULARY, special).tolist() + [1] for text in texts]
        assert encoded == tokens(texts, plain=not special)
    packed = packing.pack_all(odd_documents)
    assert packed.where("start = 0").count() == odd_documents.count()
    assert packing.pack_all(no_documents).count() == 0


def test_very_long_white_space():
    texts = [before + " " * 1_100_000 + after for before, after in [("", ""), ("one ", " 2"), ("a\x1c", "\x1cb")]]
    texts += ["one" + "\n" * 1_100_000 + "two", "one" + "\u3000" * 1_000_001 + "\t!", " " * 1_100_000 + "<|endoftext|>"]
    for text in texts:
        assert [*encoding.encode(text, VOCABULARY, special=True).tolist(), 1] == tokens([text])[0]


def test_chats_are_packed_within_all_limits(spark, corpus):
    chats = chat_format.format_conversations(spark.read.parquet(table_path(corpus, "conversations")))
    examples = chats.withColumnRenamed("conv_id", "example_id")
    given = {row.example_id: (row.input_ids, row.loss_mask) for row in examples.collect()}
    limits = packing.Limits(tokens=256, segments=3, loss_tokens=60)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_examples(examples, limits).collect():
        pieces[row.example_id].append((row.start, row.input_ids, row.loss_mask))
        sequences[row.sequence_id].append((row.offset, len(row.input_ids), sum(row.loss_mask)))
    assert {i: (sum((p[1] for p in sorted(parts)), []), sum((p[2] for p in sorted(parts)), []))
            for i, parts in pieces.items()} == given
    for parts in sequences.values():
        offsets, lengths, losses = zip(*sorted(parts))
        assert offsets == tuple(sum(lengths[:i]) for i in range(len(lengths)))
        assert sum(lengths) <= 256 and len(lengths) <= 3 and sum(losses) <= 60
    assert any(sum(p[2] for p in parts) > 50 and sum(p[1] for p in parts) < 200 for parts in sequences.values())


def test_examples_without_ids_or_masks(spark):
    rows = [(1, None, None), (2, [], [1]), (None, [5, None], None), (4, [7] * 5, [1, 1, 1, None]), (4, [7] * 5, [0] * 9)]
    examples = spark.createDataFrame(rows, "example_id long, input_ids array<int>, loss_mask array<int>")
    found = packing.pack_examples(examples, packing.Limits(4, 2, 2)).collect()
    assert sorted((r.example_id or 0, r.start, r.input_ids, r.loss_mask) for r in found) == [
        (0, 0, [5, 0], [0, 0]), (4, 0, [7] * 2, [1, 1]), (4, 0, [7] * 4, [0] * 4), (4, 2, [7] * 3, [1, 0, 0]),
        (4, 4, [7], [0])]
    assert packing.pack_examples(examples.limit(0)).count() == 0
