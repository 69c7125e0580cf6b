"""Array views of text columns: UTF-8 bytes, word boundaries and rolling hashes.

The functions work on blocks of whole texts laid end to end in one byte array, so a task
handles millions of characters with a few array operations and bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1


def byte_class(excluded: bytes) -> np.ndarray:
    """Lookup table that is true for every byte but the excluded ones."""
    table = np.ones(256, bool)
    table[list(excluded)] = False
    return table


#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words end at white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACED = byte_class(b" \t\n\x0b\x0c\r")
#: Words are runs of digits, small letters and non-ASCII characters.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[97:123] = ALNUM[128:] = True


@dataclass
class Block:
    """Whole texts end to end: text i is ``data[offsets[i]:offsets[i + 1]]``; ``rows`` are its rows in the batch."""

    data: np.ndarray
    offsets: np.ndarray
    rows: slice

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``size`` bytes; a null is an empty text.

    After the last block, Arrow gives memory that it no longer uses back to the system, for workers live on.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], slice(first, last))
        first = last
    pa.default_memory_pool().release_unused()


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64; they are kept for the next call."""
    if len(_POWERS["up"]) < n:
        size = max(n, BLOCK_BYTES + (BLOCK_BYTES >> 2))
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            _POWERS[name] = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)], dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; equal ranges have equal hashes wherever they stand."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


@dataclass
class Words:
    """The words of a block in order; those of text i are ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def words(block: Block, inside: np.ndarray, lower: bool = True) -> Words:
    """Maximal runs of bytes that ``inside`` allows, none across two texts."""
    data = LOWER[block.data] if lower else block.data
    n = len(data)
    allowed = np.zeros(n + 2, bool)
    allowed[1:-1] = inside[data]
    starts, ends = allowed[1:] & ~allowed[:-1], allowed[:-1] & ~allowed[1:]
    cuts = block.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    starts[cuts], ends[cuts] = allowed[cuts + 1], allowed[cuts]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(starts, ends, range_hashes(data, starts, ends), np.searchsorted(starts, block.offsets))


def sequence_hashes(found: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every k consecutive words of a text, and the index of each first word in the block."""
    n = len(found.hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total = total * np.uint64(_BASE) + found.hashes[j : j + n]
    whole = np.ones(n + k, bool)
    for j in range(1, k):
        late = found.offsets[1:] - j
        whole[late[late >= 0]] = False
    # A text of fewer than k words also rules out starts in the text before it; those stand
    # within k - 1 words of that text's own end, so they are out already.
    first = np.flatnonzero(whole[:n])
    return mix(total[first]), first


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every k words in a row of one text, given the words' own hashes."""
    return sequence_hashes(Words(words, words, words, np.array([0, len(words)])), k)[0]


def hash_words(texts: list[str], k: int) -> list[np.ndarray]:
    """The k-word hashes of a few texts, as ``sequence_hashes`` gives them for a column."""
    out = []
    for text in texts:
        for block in text_blocks(pa.array([text]), 1 << 30):
            out.append(sequence_hashes(words(block, ALNUM), k)[0])
    return out
