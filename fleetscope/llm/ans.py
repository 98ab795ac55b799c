"""Static range asymmetric numeral system for arrays of token ids.

A *group* is a self-contained piece of an archive: one frequency table, shared by its blocks, and the
blocks.  All numbers are little-endian.

    group    magic "FSANS1\\r\\n", u32 header length, header, blocks, u32 crc32 of all before it
    header   u64 documents, u64 tokens, u32 distinct ids, u32 blocks; then per document i64 id and u64
             tokens; per distinct id u32 id and u32 frequency (they add up to 2**18); per block u64 bytes
    block    u32 tokens, u32 lanes, u32 checkpoints, u32 words, u32 crc32 of its ids; per checkpoint u32
             word position and a u64 state per lane; then the u32 code words

Token ``i`` of a block belongs to lane ``i % lanes``: the lanes are independent coders that interleave
their words in one stream.  A checkpoint holds what a decoder needs to begin at a multiple of
``CHECKPOINT`` rows, so a reader can decode parts of a block alone or side by side.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MAGIC = b"FSANS1\r\n"
SCALE_BITS = 18
LANES = 1024
CHECKPOINT = 256
BLOCK = 1 << 20
_LOW = np.uint64(1 << 31)
_U = np.uint64


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to 2**SCALE_BITS, each at least 1."""
    total, space = int(counts.sum()), 1 << SCALE_BITS
    if len(counts) > space:
        raise ValueError(f"more than {space} distinct ids in one group")
    scaled = np.maximum(1, counts.astype(np.float64) * space / total).astype(np.int64)
    excess = int(scaled.sum()) - space
    if excess < 0:
        scaled[np.argmax(scaled)] -= excess
    while excess > 0:  # take from the most frequent, which lose least
        top = np.argsort(-scaled, kind="stable")[: max(1, len(scaled) // 8)]
        cut = np.minimum(scaled[top] // 2, -(-excess // len(top)))
        cut = np.minimum(cut, np.maximum(0, excess - (np.cumsum(cut) - cut)))
        scaled[top] -= cut
        excess -= int(cut.sum())
    return scaled.astype(np.uint32)


def encode_block(symbols: np.ndarray, freq: np.ndarray, start: np.ndarray, ids: np.ndarray) -> bytes:
    """``symbols`` index ``freq`` and ``start``; ``ids`` are the same tokens, for the checksum."""
    n = len(symbols)
    lanes = min(LANES, max(1, -(-n // 64)))
    rows = -(-n // lanes)
    state = np.full(lanes, _LOW)
    words, positions, states = [], [], []
    for r in range(rows - 1, -1, -1):  # a coder is a stack: the last token goes in first
        s = symbols[r * lanes:(r + 1) * lanes]
        x, f = state[: len(s)], freq[s]
        over = x >= f << _U(63 - SCALE_BITS)
        if over.any():
            words.append((x[over] & _U(0xFFFFFFFF)).astype("<u4"))
            x = np.where(over, x >> _U(32), x)
        else:
            words.append(np.empty(0, "<u4"))
        q = x // f
        state[: len(s)] = (q << _U(SCALE_BITS)) + (x - q * f) + start[s]
        if r % CHECKPOINT == 0:
            states.append(state.astype("<u8").tobytes())
            positions.append(r)
    words.reverse()
    before = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    marks = b"".join(struct.pack("<I", before[r]) + s for r, s in zip(reversed(positions), reversed(states), strict=True))
    return struct.pack("<5I", n, lanes, len(states), int(before[-1]), zlib.crc32(ids.astype("<u4"))) + marks + b"".join(w.tobytes() for w in words)


@dataclass
class Table:
    """Decoding table: for every slot of the scale its symbol; ids, frequencies and starts by symbol."""

    ids: np.ndarray
    freq: np.ndarray

    def __post_init__(self):
        self.start = (np.cumsum(self.freq, dtype=np.uint64) - self.freq).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(self.freq), dtype=np.uint32), self.freq)
        self.freq = self.freq.astype(np.uint64)


def decode_block(block: bytes | memoryview, table: Table, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids between checkpoints ``first`` and ``last``; all of them by default, then also checked."""
    n, lanes, marks, n_words, crc = struct.unpack_from("<5I", block)
    size = 4 + 8 * lanes
    words = np.frombuffer(block, "<u4", n_words, 20 + marks * size)
    position = struct.unpack_from("<I", block, 20 + first * size)[0]
    state = np.frombuffer(block, "<u8", lanes, 24 + first * size).astype(np.uint64)
    begin, end = first * CHECKPOINT * lanes, n if last is None else min(n, last * CHECKPOINT * lanes)
    out = np.empty(end - begin, np.uint32)
    mask = _U((1 << SCALE_BITS) - 1)
    for at in range(0, end - begin, lanes):
        k = min(lanes, end - begin - at)
        x = state[:k]
        slot = x & mask
        s = table.symbol[slot]
        out[at:at + k] = s
        x = table.freq[s] * (x >> _U(SCALE_BITS)) + slot - table.start[s]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _U(32)) | words[position:position + len(low)]
        position += len(low)
        state[:k] = x
    ids = table.ids[out]
    if first == 0 and last is None and zlib.crc32(ids.astype("<u4")) != crc:
        raise ValueError("checksum of a block differs")
    return ids


def encode_group(doc_ids: list[int], lengths: list[int], ids: np.ndarray) -> bytes:
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    counts[used], frequency = np.arange(len(used)), counts[used]
    symbols = counts[ids]
    table = Table(used.astype(np.uint32), frequencies(frequency) if len(used) else np.empty(0, np.uint32))
    blocks = [encode_block(symbols[i:i + BLOCK], table.freq, table.start, ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    docs = np.empty(len(doc_ids), "<i8,<u8")
    docs["f0"], docs["f1"] = doc_ids, lengths
    freq = np.empty(len(used), "<u4,<u4")
    freq["f0"], freq["f1"] = used, table.freq
    header = struct.pack("<QQII", len(docs), len(ids), len(used), len(blocks)) + docs.tobytes() + freq.tobytes() + np.asarray([len(b) for b in blocks], "<u8").tobytes()
    body = MAGIC + struct.pack("<I", len(header)) + header + b"".join(blocks)
    return body + struct.pack("<I", zlib.crc32(body))


def decode_group(group: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """The documents of a group in order: id and token ids."""
    if group[:8] != MAGIC or zlib.crc32(memoryview(group)[:-4]) != struct.unpack("<I", group[-4:])[0]:
        raise ValueError("not a whole group of token ids")
    n_docs, _, n_ids, n_blocks = struct.unpack_from("<QQII", group, 12)
    at = 36
    docs = np.frombuffer(group, "<i8,<u8", n_docs, at)
    freq = np.frombuffer(group, "<u4,<u4", n_ids, at := at + 16 * n_docs)
    sizes = np.frombuffer(group, "<u8", n_blocks, at := at + 8 * n_ids)
    at += 8 * n_blocks
    table, rest, d = Table(freq["f0"].copy(), freq["f1"].copy()), np.empty(0, np.uint32), 0
    lengths = docs["f1"].astype(np.int64)
    for size in [*sizes.tolist(), None]:
        if size is not None:
            rest = np.concatenate([rest, decode_block(memoryview(group)[at:at + size], table)])
            at += size
        used = 0
        while d < n_docs and used + lengths[d] <= len(rest):
            yield int(docs["f0"][d]), rest[used:used + lengths[d]]
            used += lengths[d]
            d += 1
        rest = rest[used:]
