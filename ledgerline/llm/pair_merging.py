"""Byte-pair merging of many distinct pieces at once, with a bounded cache."""

from __future__ import annotations

import base64
import json
from collections.abc import Callable

import numpy as np

#: The cache is emptied when it holds this many pieces (about 100 MB).
CACHE_PIECES = 400_000

NO_MERGE = np.int64(1) << 40


class PairMerger:
    """Token ids of pieces, by merging the adjacent pair of lowest rank until none is left.

    ``merges`` has a row ``left id, right id, rank, merged id`` per pair.
    ``first`` gives the id of each byte, ``last`` the same for a piece's last byte.
    """

    def __init__(self, merges: np.ndarray, first: np.ndarray, last: np.ndarray):
        keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(merges[order, 2], NO_MERGE)
        self.merged = np.zeros(merges[:, 2].max() + 1, np.int64)
        self.merged[merges[:, 2]] = merges[:, 3]
        self.first, self.last = first, last
        self.cache: dict[str, bytes] = {}

    def pair_ranks(self, symbols: np.ndarray, piece: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ranks of the pairs that start at the given symbols."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] << 32 | symbols[after]
        found = np.searchsorted(self.keys, keys)
        right = (self.keys[found] == keys) & (piece[at] == piece[after]) & (after > at)
        return np.where(right, self.ranks[found], NO_MERGE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        letters = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = self.first[letters]
        symbols[np.cumsum(sizes) - 1] = self.last[letters[np.cumsum(sizes) - 1]]
        piece = np.repeat(np.arange(len(pieces)), sizes)
        ranks = self.pair_ranks(symbols, piece, np.arange(len(symbols)))
        finished: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(piece)))
            open_ = lowest < NO_MERGE
            if not open_.all():
                finished.append((piece[~open_], symbols[~open_]))
                symbols, piece, ranks, lowest = symbols[open_], piece[open_], ranks[open_], lowest[open_]
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == lowest)
            begins = np.diff(hits, prepend=-2) > 1  # overlapping pairs, as in aaa: every second one
            nth = np.arange(len(hits))
            hits = hits[(nth - np.maximum.accumulate(np.where(begins, nth, 0))) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            changed = np.cumsum(keep)[hits] - 1
            symbols, piece, ranks = symbols[keep], piece[keep], ranks[keep]
            changed = np.concatenate([changed, np.maximum(changed - 1, 0)])
            ranks[changed] = self.pair_ranks(symbols, piece, changed)
        piece = np.concatenate([p for p, _ in finished])
        order = np.argsort(piece, kind="stable")
        ids = np.concatenate([s for _, s in finished])[order].astype("<u4").tobytes()
        stops = np.cumsum(np.bincount(piece, minlength=len(pieces)) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]

    def encode(self, pieces: list[str], ends: np.ndarray, gap: int = 0) -> list[bytes]:
        """Ids of each text, whose pieces end at ``ends``; ``gap`` pieces between texts are left out."""
        ids = cached(self.cache, pieces, lambda new: self.merge([p.encode("utf-8", "replace") for p in new]))
        stops = ends.tolist()
        return [b"".join(ids[a:b]) for a, b in zip([0, *(stop + gap for stop in stops)], stops)]


def cached(cache: dict[str, bytes], keys: list[str], compute: Callable[[list[str]], list[bytes]]) -> list[bytes]:
    """The value of every key; the values that the cache lacks are computed together."""
    values = list(map(cache.get, keys))
    missing = [i for i, v in enumerate(values) if v is None]
    if missing:
        new = list({keys[i] for i in missing})
        found = dict(zip(new, compute(new)))
        for i in missing:
            values[i] = found[keys[i]]
        if len(cache) + len(found) > CACHE_PIECES:
            cache.clear()
        cache.update(found)
    return values


def load_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token from a file with a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merger_of_ranks(ranks: dict[bytes, int]) -> PairMerger:
    """A merger for a vocabulary in which any two tokens merge that form a token; ids are ranks."""
    merges = [
        (ranks[left], ranks[right], rank, rank)
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if (left := token[:cut]) in ranks and (right := token[cut:]) in ranks
    ]
    letters = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
    return PairMerger(np.array(merges, np.int64), letters, letters)


def merger_of_tokenizer(path: str) -> tuple[PairMerger, dict[str, int]]:
    """A merger, and the vocabulary, of a tokenizer file of byte letters with ends of words."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    vocabulary, end = model["vocab"], model["end_of_word_suffix"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merges = [(vocabulary[a], vocabulary[b], rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)]
    # Bytes that are no visible Latin-1 character are written as the code points from 256 on.
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    letters = [chr(b if b in visible else 256 + hidden.index(b)) for b in range(256)]
    first, last = (np.array([vocabulary[c + x] for c in letters], np.int64) for x in ("", end))
    return PairMerger(np.array(merges, np.int64), first, last), vocabulary
