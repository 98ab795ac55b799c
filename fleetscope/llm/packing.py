"""Best-two-fit packing of token pieces into sequences of fixed length."""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm import tokens
from fleetscope.llm.storage import written

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces packed together; each such group leaves about one sequence partly filled.
GROUP_PIECES = 200_000


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of every piece.

    A bin takes the longest piece left that fits, again and again.  If a gap remains, its smallest
    piece is put back when two other pieces fill the widened gap better.  Pieces of equal length are
    alike, so the search runs over the distinct lengths left, at most ``capacity`` of them.
    """
    order = np.argsort(lengths, kind="stable")
    ends = np.searchsorted(lengths[order], np.arange(capacity + 2))
    stock = {n: order[ends[n]:ends[n + 1]].tolist() for n in range(capacity + 1) if ends[n] < ends[n + 1]}
    left = sorted(stock)
    # below[x]: the longest length in stock up to x, or -1.
    below = np.full(capacity + 1, -1)
    below[left] = left
    below = np.maximum.accumulate(below)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def take(n: int) -> int:
        item = stock[n].pop()
        if not stock[n]:
            i = bisect_left(left, n)
            del left[i]
            below[n:left[i] if i < len(left) else None] = left[i - 1] if i else -1
        return item

    def give(n: int, item: int) -> None:
        if not stock.get(n):
            stock[n] = []
            i = bisect_left(left, n)
            insort(left, n)
            below[n:left[i + 1] if i + 1 < len(left) else None] = n
        stock[n].append(item)

    number = 0
    while left:
        items, gap = [], capacity
        while (n := int(below[gap])) >= 0:
            items.append((n, take(n)))
            gap -= n
        if gap and len(items) > 1 and left:
            small, item = items[-1]
            room = gap + small
            first = np.asarray(left[: bisect_right(left, room)])
            if len(first):
                second = below[room - first]
                # A pair of equal lengths needs two pieces; with one, the next shorter length will do.
                for i in np.flatnonzero(second == first):
                    if len(stock[int(first[i])]) < 2:
                        second[i] = below[first[i] - 1] if first[i] else -1
                total = np.where(second >= 0, first + second, -1)
                best = int(np.argmax(total))
                if total[best] > small:
                    items.pop()
                    a, b = int(first[best]), int(second[best])
                    items += [(a, take(a)), (b, take(b))]
                    give(small, item)
        at = 0
        for n, item in items:
            bins[item], offsets[item] = number, at
            at += n
        number += 1
    return bins, offsets


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of every text's ids, closed by ``end_id``: only texts longer than ``capacity`` are cut."""
    end = np.asarray([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(tokenizer_path).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py()) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                columns = zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in columns], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    ``docs`` has doc_id and text; other columns are not used.  Null and empty texts are one piece that
    holds the end id.  Repeated documents are packed as often as they occur.  Result: doc_id, piece,
    start, length, ids_crc32, sequence_id and offset.  An empty table gives an empty table.

    Texts are read once and not shuffled: only the pieces' lengths are dealt at random to groups of
    about ``GROUP_PIECES``, and each group is packed in one task.
    """
    pieces = written(cut_into_pieces(docs, tokenizer_path, end_id, capacity), "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def packed(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        bins, rows["offset"] = best_two_fit(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=(key[0] << 32) + bins).drop(columns="part")

    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return pieces.withColumn("part", part).groupBy("part").applyInPandas(
        packed, f"{PIECES}, sequence_id long, offset long")
