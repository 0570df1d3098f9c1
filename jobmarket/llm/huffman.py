"""Canonical length-limited Huffman codes over token ids, packed and read with numpy."""

from __future__ import annotations

import numpy as np

CHECKPOINT_IDS = 256  # ids between two stored bit offsets


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Code length per symbol, at most ``limit`` bits, with the smallest total length.

    Package-merge: at each level the symbols and the pairs of the level below are merged by
    weight. Of the cheapest 2n - 2 items at the top, every symbol adds a bit to its code, and
    every pair stands for two items one level down.
    """
    if len(counts) == 1:
        return np.ones(1, dtype=np.int64)
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    levels = []
    items = weights
    is_symbol = np.ones(len(weights), dtype=bool)
    for _ in range(limit):
        levels.append(is_symbol)
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, pairs])
        by_weight = np.argsort(merged, kind="stable")
        items, is_symbol = merged[by_weight], by_weight < len(weights)
    lengths = np.zeros(len(counts), dtype=np.int64)
    taken = 2 * len(counts) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:taken].sum())
        lengths[order[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


class Codebook:
    """Codes for ``symbols`` of given ``lengths``, numbered in order of length, then symbol."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((symbols, lengths))
        self.symbols = np.asarray(symbols, dtype=np.int64)[order]
        sizes = np.asarray(lengths, dtype=np.int64)[order]
        self.limit = max(1, int(sizes.max(initial=1)))
        spans = np.left_shift(1, self.limit - sizes)  # table slots that start with a code
        firsts = np.cumsum(spans) - spans
        top = int(self.symbols.max(initial=0)) + 1
        self.codes = np.zeros(top, dtype=np.uint64)
        self.lengths = np.zeros(top, dtype=np.int64)
        self.codes[self.symbols] = (firsts >> (self.limit - sizes)).astype(np.uint64)
        self.lengths[self.symbols] = sizes
        # For every possible run of ``limit`` bits: the symbol it starts with, and its length.
        slots = 1 << self.limit
        self.slot_symbol = np.zeros(slots, dtype=np.uint32)
        self.slot_length = np.ones(slots, dtype=np.int64)
        used = int(spans.sum())
        self.slot_symbol[:used] = np.repeat(self.symbols, spans)
        self.slot_length[:used] = np.repeat(sizes, spans)

    def pack(self, ids: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
        """Packs consecutive runs of ids, ``counts`` long, into one block each; also returns
        the bit offset of every 256th id of a block."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        firsts = np.cumsum(counts) - counts
        base = np.concatenate([[0], ends])  # bits before each id
        bits = base[firsts + counts] - base[firsts]
        n_bytes = (bits + 7) // 8
        block_start = np.cumsum(n_bytes) - n_bytes
        at = ends - sizes + np.repeat(8 * block_start - base[firsts], counts)
        words = np.zeros(int(n_bytes.sum()) // 8 + 2, dtype=np.uint64)
        if len(ids):
            codes = self.codes[ids]
            word, room = at >> 6, 64 - (at & 63) - sizes
            spill = room < 0
            shifted = np.where(spill, codes >> np.maximum(-room, 0).astype(np.uint64),
                               codes << np.maximum(room, 0).astype(np.uint64))
            changes = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[changes]] = np.bitwise_or.reduceat(shifted, changes)
            words[word[spill] + 1] |= codes[spill] << (64 + room[spill]).astype(np.uint64)
        packed = words.astype(">u8").tobytes()
        blocks = [packed[a:a + n] for a, n in zip(block_start.tolist(), n_bytes.tolist())]
        offsets = [at[first:first + count:CHECKPOINT_IDS] - 8 * start for first, count, start
                   in zip(firsts.tolist(), counts.tolist(), block_start.tolist())]
        return blocks, offsets

    def unpack(self, blocks: list[bytes], counts: np.ndarray,
               offsets: list[np.ndarray]) -> np.ndarray:
        """The ids of all blocks. Reading starts at every stored offset at once, and each step
        looks up one id per offset in the table."""
        starts = np.cumsum([0, *map(len, blocks)])[:-1]
        data = np.frombuffer(b"".join(blocks) + bytes(8), dtype=np.uint8).astype(np.int64)
        lanes = np.array([len(x) for x in offsets], dtype=np.int64)
        at = np.concatenate([np.zeros(0, np.int64), *offsets]).astype(np.int64)
        at += 8 * np.repeat(starts, lanes).astype(np.int64)
        number = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        rest = np.minimum(np.repeat(counts, lanes) - CHECKPOINT_IDS * number, CHECKPOINT_IDS)
        target = np.repeat(np.cumsum(counts) - counts, lanes) + CHECKPOINT_IDS * number
        order = np.argsort(-rest, kind="stable")  # lanes that end early come last
        at, rest, target = at[order], rest[order], target[order]
        ids = np.zeros(int(counts.sum()), dtype=np.uint32)
        for step in range(int(rest.max(initial=0))):
            live = int(np.searchsorted(-rest, -step, side="left"))
            now = at[:live]
            byte = now >> 3
            window = (data[byte] << 24) | (data[byte + 1] << 16) | (data[byte + 2] << 8) | (
                data[byte + 3])
            slot = (window >> (32 - self.limit - (now & 7))) & ((1 << self.limit) - 1)
            ids[target[:live] + step] = self.slot_symbol[slot]
            at[:live] = now + self.slot_length[slot]
        return ids
