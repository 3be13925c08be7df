"""Byte-level BPE, piece counts and packing against the public libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm import byte_bpe, packing, token_counts
from ledgerline.llm.pair_merging import load_ranks

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_DOCS = "doc_id long, text string, ids string, offset int"


def odd_texts(count: int) -> list[str]:
    """Made-up texts of pieces that tokenizers treat specially."""
    pick = random.Random(1)
    parts = ["a", "st", "re", "ll", "the", "'", "'ll", " ", "  ", "\n", "5", "12", "!", "é", "é", "中", "\U0001f600", "½", "\0", "\x1c", "\x85", "Σ", "İ", "<|endoftext|>"]
    return ["".join(pick.choices(parts, k=pick.randint(0, 25))) for _ in range(count)] + ["", "a" * 5000, "ab" * 3000 + "!" * 999]


def test_byte_bpe_equals_library_and_decodes():
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=load_ranks(RANKS), special_tokens={})
    texts, bpe = odd_texts(5000), byte_bpe.byte_bpe(RANKS)
    for text, (ids, offsets) in zip(texts, bpe.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), repr(text)
        assert bpe.tokens.decode(ids, offsets) == text.encode()


def test_encoding_tables(spark):
    docs = spark.createDataFrame([(1, "The cat's", "x", 0), (2, None, "x", 0), (3, "", None, 1), (4, "The cat's", "x", 0)], ODD_DOCS)
    rows = {r["doc_id"]: r for r in byte_bpe.decode_documents(byte_bpe.encode_documents(docs, RANKS), RANKS).collect()}
    assert {i: bytes(r["decoded"]) for i, r in rows.items()} == {1: b"The cat's", 2: b"", 3: b"", 4: b"The cat's"}
    assert rows[1]["ids"] == rows[4]["ids"] and not rows[2]["ids"]
    assert byte_bpe.encode_documents(docs.limit(0), RANKS).count() == 0


def test_large_batches_and_long_texts_are_decoded_in_parts(monkeypatch):
    monkeypatch.setattr(byte_bpe, "RUN_TOKENS", 100)
    texts = odd_texts(500)
    encoded = byte_bpe.byte_bpe(RANKS).encode(texts)
    batch = pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*encoded)], ["ids", "offsets"])
    parts = list(byte_bpe.in_parts(batch, 0, 400))
    assert len(parts) > 20 and pa.Table.from_batches(parts).to_pylist() == batch.to_pylist()
    assert all(sum(map(len, p.column(0).to_pylist()[:-1])) < 400 for p in parts)
    assert [byte_bpe.token_bytes(RANKS).decode(*row) for row in encoded] == [text.encode() for text in texts]


def test_word_tokens_equal_library():
    library = Tokenizer.from_file(WORDS)
    library.encode_special_tokens = True
    texts = odd_texts(5000)
    for text, ids in zip(texts, packing.word_tokenizer(WORDS).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_best_cuts_cost_no_more_than_any_other():
    pick = random.Random(4)
    for _ in range(40):
        ends = np.cumsum([pick.randint(1, 9) for _ in range(6)])
        positions, penalty = packing.possible_cuts(ends, ends[:0], 16)
        free = {1 << b for b in range(1, 5)}

        def cost(cuts):
            sizes = np.diff(cuts)
            extra = sum(penalty[list(positions).index(c)] + packing.SEQUENCE_COST for c in cuts[1:])
            return extra + sum(0 if s in free else 16 - s for s in sizes) if sizes.max() <= 16 else np.inf

        inner = list(positions[1:-1])
        every = ([positions[0], *(p for i, p in enumerate(inner) if n >> i & 1), positions[-1]] for n in range(1 << len(inner)))
        assert cost(packing.best_cuts(positions, penalty, 16)) == min(map(cost, every))


@pytest.mark.parametrize("window", [16, 2048])
def test_pieces_rebuild_documents(spark, window):
    texts = ["One two. Three!", None, "", "word " * 5000, "One two. Three!", "x" * 3000]
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(texts)], ODD_DOCS).coalesce(2)
    pieces = packing.pack_documents(docs, WORDS, window).toPandas()
    encoded = packing.word_tokenizer(WORDS).encode([t or "" for t in texts])
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        assert b"".join(own["ids"]) == encoded[i] + b"\1\0\0\0"
        assert (own["start"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() == own["doc_tokens"].iloc[0]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= window
    assert pieces["doc_id"].nunique() == len(texts)
    assert packing.pack_documents(docs.limit(0), WORDS).count() == 0


def model_with_plain_scores(path: str) -> SentencePieceProcessor:
    """The vocabulary as a unigram model whose placeholder scores are just below all others."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    worst = min(p.score for p in model.pieces if p.score > token_counts.PLACEHOLDER_SCORE)
    for piece in model.pieces:
        piece.score = max(piece.score, worst - 1)
    return SentencePieceProcessor(model_proto=model.SerializeToString())


def test_piece_counts_equal_library(spark):
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library, counter = model_with_plain_scores(path), token_counts.piece_counter(path)
    for text in odd_texts(3000)[:-2]:
        assert counter.count(text) == len(library.encode(text)), repr(text)
    docs = spark.createDataFrame([(1, "the cat", "x", 0), (2, None, "x", 0)], ODD_DOCS)
    assert {r["doc_id"]: r["n_pieces"] for r in token_counts.count_pieces(docs, path).collect()} == {1: len(library.encode("the cat")), 2: 0}
