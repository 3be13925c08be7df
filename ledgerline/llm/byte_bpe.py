"""Byte-level BPE encoding and decoding of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerline.llm.pair_merging import load_ranks, merger_of_ranks
from ledgerline.llm.pretokenize import cut_pieces

#: Characters cut into pieces at once.
RUN_CHARS = 1 << 20
#: Tokens decoded at once.
RUN_TOKENS = 1 << 18


class TokenBytes:
    """The bytes of every token of a rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.letters = np.frombuffer(b"".join(ranks), np.uint8)  # all tokens end to end
        self.sizes, self.places = np.zeros((2, max(ranks.values()) + 1), np.int64)
        order = np.fromiter(ranks.values(), np.int64)
        self.sizes[order] = sizes = np.fromiter(map(len, ranks), np.int64)
        self.places[order] = np.cumsum(sizes) - sizes

    def decode(self, ids: bytes, offsets: bytes) -> bytes:
        """The bytes of ids that start at the given offsets, RUN_TOKENS of them at a time."""
        parts = []
        for at in range(0, len(ids), 4 * RUN_TOKENS):
            tokens = np.frombuffer(ids[at : at + 4 * RUN_TOKENS], "<u4")
            starts = np.frombuffer(offsets[at : at + 4 * RUN_TOKENS], "<u4")
            sizes = self.sizes[tokens]
            shift = self.places[tokens] - (starts - starts[0])
            parts.append(self.letters[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes())
        return b"".join(parts)


class ByteBpe:
    """Encodes texts to token ids."""

    def __init__(self, path: str):
        ranks = load_ranks(path)
        self.merger = merger_of_ranks(ranks)
        self.tokens = TokenBytes(ranks)

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """For each text its ids, and the byte offsets at which they start, as unsigned 32-bit integers."""
        found = []
        for ids in self.merger.encode(*cut_pieces(texts, keep_space=True), gap=1):
            sizes = self.tokens.sizes[np.frombuffer(ids, "<u4")]
            found.append((ids, (np.cumsum(sizes) - sizes).astype("<u4").tobytes()))
        return found


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The worker's encoder for a rank file, kept between tasks."""
    return ByteBpe(path)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> TokenBytes:
    """The worker's decoder for a rank file, kept between tasks. It needs no merges."""
    return TokenBytes(load_ranks(path))


def in_runs(texts: Iterable[str]) -> Iterator[list[str]]:
    """Consecutive texts of about RUN_CHARS characters together."""
    run, chars = [], 0
    for text in texts:
        run.append(text)
        chars += len(text)
        if chars >= RUN_CHARS:
            yield run
            run, chars = [], 0
    if run:
        yield run


def in_parts(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose values in a binary column have about ``size`` bytes together."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        before = ends[at - 1] if at else 0
        end = min(int(np.searchsorted(ends, before + size)) + 1, len(batch))
        yield batch.slice(at, end - at)
        at = end


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode each document's whole text.

    Returns ``doc_id``; ``ids``, the token ids, and ``offsets``, the byte at
    which each token starts, both as little-endian unsigned 32-bit integers.
    Null counts as empty and gives no ids; an empty table gives no rows.  Texts
    may be of any length.  Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks_path)
        for batch in batches:
            at = 0
            for run in in_runs([t or "" for t in batch.column(1).to_pylist()]):
                ids, offsets = zip(*bpe.encode(run))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(run)), pa.array(ids, pa.binary()), pa.array(offsets, pa.binary())],
                    ["doc_id", "ids", "offsets"],
                )
                at += len(run)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, offsets binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode what :func:`encode_documents` returns: ``doc_id``, ``ids`` and ``decoded``, the text's bytes.

    Rows are decoded in runs of bounded size, and so are the tokens of a long text.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(ranks_path)
        for batch in batches:
            for part in in_parts(batch, 1, 4 * RUN_TOKENS):
                texts = [tokens.decode(*row) for row in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids", "offsets").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
