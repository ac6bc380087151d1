"""Packing of tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from crewpay.llm.token_ids import TokenIds

END_OF_DOCUMENT = 1
# Lengths are rounded up to so many classes for the choice of combinations.
CLASSES = 128
# Document ends packed together; a partition has as many pools as it needs.
POOL = 4096


@cache
def combinations() -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All ways to fill a window with two or three length classes, and how
    often each way (column) uses each class (row)."""
    ways = [(a, CLASSES - a) for a in range(1, CLASSES // 2 + 1)]
    for a in range(1, CLASSES // 3 + 1):
        ways += [(a, b, CLASSES - a - b) for b in range(a, (CLASSES - a) // 2 + 1)]
    uses = np.zeros((CLASSES + 1, len(ways)))
    for column, way in enumerate(ways):
        np.add.at(uses[:, column], list(way), 1)
    return ways, uses


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by the active-set method."""
    gram, target = a.T @ a, a.T @ b
    x = np.zeros(a.shape[1])
    used: list[int] = []
    for _ in range(3 * a.shape[0]):
        slope = target - gram[:, used] @ x[used]
        slope[used] = 0
        best = int(slope.argmax())
        if slope[best] <= 1e-7 * max(1.0, float(b.sum())):
            break
        used.append(best)
        while used:
            solved = np.linalg.lstsq(gram[np.ix_(used, used)], target[used], rcond=None)[0]
            if solved.min() > 0:
                x[used] = solved
                break
            old, low = x[used], solved <= 0
            step = (old[low] / np.maximum(old[low] - solved[low], 1e-12)).min()
            x[used] = old + step * (solved - old)
            gone = [k for k in used if x[k] <= 1e-10]
            x[gone] = 0
            used = [k for k in used if x[k] > 1e-10]
    return x


def pack(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each of ``lengths``, all at most
    ``window``, so that no sequence holds more than ``window`` tokens.

    Repeat counts of the combinations are fitted to the histogram of lengths
    and rounded down. The few pieces left over go, longest first, to the
    fullest sequence that still has room, or to a new one.
    """
    ways, uses = combinations()
    kind = -(-lengths * CLASSES // window)
    fitted = nonnegative_least_squares(uses, np.bincount(kind, minlength=CLASSES + 1))
    waiting = [np.flatnonzero(kind == k).tolist() for k in range(CLASSES + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[tuple[int, int]] = []
    for way in np.flatnonzero(fitted >= 1):
        classes = ways[way]
        for _ in range(int(fitted[way])):
            if any(len(waiting[k]) < classes.count(k) for k in classes):
                break
            at = 0
            for k in classes:
                piece = waiting[k].pop()
                sequence[piece], offset[piece] = len(room), at
                at += lengths[piece]
            room.append((window - at, len(room)))
    count = len(room)
    room.sort()
    for piece in sorted((p for group in waiting for p in group), key=lambda p: -lengths[p]):
        place = bisect.bisect_left(room, (lengths[piece], -1))
        space, number = room.pop(place) if place < len(room) else (window, count)
        count = max(count, number + 1)
        sequence[piece], offset[piece] = number, window - space
        bisect.insort(room, (space - lengths[piece], number))
    return sequence, offset


def _values(column: pa.Array) -> Iterator:
    return (value.as_py() for value in column)


def pack_documents(docs: DataFrame, tokenizer_json: str, window: int = 2048) -> DataFrame:
    """Packs every document of ``docs(doc_id, text)`` into sequences of at most
    ``window`` tokens; other columns are ignored.

    A document is its token ids and an end mark; a null or empty text is the
    mark alone. It is cut after every ``window`` tokens: whole windows are
    sequences of their own, and the ends are packed together, in the order in
    which documents are read, so an order given to the input is kept from pool
    to pool. Repeated rows are packed as often as they occur. Returns one row
    for each piece: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.

    Each partition packs its own documents and numbers sequences from its own
    range, so nothing is shuffled and a repeated task gives the same rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def rows(columns: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, mark = TokenIds(shared.value), np.array([END_OF_DOCUMENT], "<u4")
        following = TaskContext.get().partitionId() << 33
        ends: list[tuple] = []

        def packed() -> pa.RecordBatch:
            nonlocal following
            columns = list(zip(*ends, strict=True))
            sequence, offset = pack(np.array(columns[2]), window)
            out = rows([*columns, sequence + following, offset])
            following += int(sequence.max()) + 1
            ends.clear()
            return out

        for batch in batches:
            whole: list[tuple] = []
            for doc_id, text in zip(*map(_values, batch.columns), strict=True):
                ids = np.append(tokens.encode(text), mark)
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    row = (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))
                    if len(piece) == window:
                        whole.append((*row, following, 0))
                        following += 1
                    else:
                        ends.append(row)
                if len(ends) >= POOL:
                    yield packed()
            if whole:
                yield rows(list(zip(*whole, strict=True)))
        if ends:
            yield packed()

    schema = ", ".join(f"{name} long" for name in names)
    return docs.select("doc_id", "text").mapInArrow(run, schema)
