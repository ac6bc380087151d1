"""Word and shingle hashes of whole texts, computed over Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at once; bounds the memory of a task whatever a text's length.
BLOCK = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_POWER = np.full(BLOCK + 1, _BASE, np.uint64)
_INVERSE = np.full(BLOCK + 1, pow(_BASE, -1, 2**64), np.uint64)
for _table in (_POWER, _INVERSE):
    _table[0] = 1
    np.multiply.accumulate(_table, out=_table)


def mixed(x: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finalizer: each ``seed`` gives another hash of ``x``."""
    x = x ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _hash_block(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data``, at most BLOCK bytes, and their starts.
    No word runs across a position in ``starts``."""
    word = ~_SPACE[data]
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = ~word[:-1]
    fresh[starts] = True
    first = np.flatnonzero(word & fresh[:-1])
    last = np.flatnonzero(word & (fresh[1:] | np.append(~word[1:], True))) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _POWER[: len(data)], out=total[1:])
    return (total[last] - total[first]) * _INVERSE[first], first


def _long_text(data: np.ndarray) -> np.ndarray:
    """Word hashes of one text of any length, block by block. A word that runs
    on into the next block has its hash carried on there."""
    out, begun = [np.empty(0, np.uint64)], 0
    for at in range(0, len(data), BLOCK):
        block = data[at : at + BLOCK]
        hashes, first = _hash_block(block, np.zeros(1, np.int64))
        if begun and len(first) and first[0] == 0:
            out[-1][-1:] += hashes[:1] * np.uint64(pow(_BASE, begun, 2**64))
            hashes = hashes[1:]
        if len(hashes):
            out.append(hashes)
        gaps = np.flatnonzero(_SPACE[block])
        begun = len(block) - 1 - int(gaps[-1]) if len(gaps) else begun + len(block)
    return np.concatenate(out)


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of ``texts`` in blocks: the first row of the block, all its
    hashes, and where each row's hashes begin and end.

    Words are runs of bytes other than ASCII white space, with A-Z as a-z. A
    null text has no words.
    """
    column = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK, "right")) - 1)
        part = data[offsets[row] : offsets[end]]
        if len(part) > BLOCK:
            hashes = _long_text(part)
            yield row, hashes, np.array([0, len(hashes)])
        else:
            bounds = offsets[row : end + 1] - offsets[row]
            hashes, first = _hash_block(part, bounds)
            yield row, hashes, np.searchsorted(first, bounds)
        row = end


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct hashed shingles of ``words`` consecutive words of each text,
    sorted. A shorter text is one shingle; a text without words has none."""
    for _, hashes, bounds in word_hashes(texts):
        hashes = mixed(hashes, 1)
        runs = hashes[: max(0, len(hashes) - words + 1)].copy()
        for k in range(1, words):
            runs = mixed(runs * np.uint64(3) + hashes[k : k + len(runs)], k + 1)
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - begin >= words:
                yield np.unique(runs[begin : end - words + 1])
            elif end > begin:
                whole = np.uint64(end - begin)
                for h in hashes[begin:end]:
                    whole = mixed(np.array([whole]) * np.uint64(5) + h, 99)[0]
                yield np.array([whole])
            else:
                yield np.empty(0, np.uint64)
