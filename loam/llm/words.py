"""Words of whole Arrow text columns as NumPy arrays, and hashes of word sequences.

The text operators compare sequences of words: shingles, passages, benchmark
windows.  Splitting and hashing word by word in Python would dominate their cost,
so this module works on the UTF-8 bytes of many texts at once: a table maps each
byte to "inside a word" or not (and folds case where asked), words are the runs of
such bytes within one text, and a polynomial over prefix sums gives the hash of
any word or word sequence with a few array operations.

Hashes depend only on the words, never on the batch, the partition or the process.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps
from types import ModuleType
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of text handled at once; a longer text is handled alone.
BLOCK_BYTES = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def worker_memo(name: str, make: Callable):
    """``make()``, kept for the life of the Python worker process.

    Shipped functions are rebuilt for every task, so what is costly to build
    (a tokenizer, a table of powers) is kept on a module object instead.
    """
    memo = sys.modules.setdefault("loam_worker_memo", ModuleType("loam_worker_memo"))
    if not hasattr(memo, name):
        setattr(memo, name, make())
    return getattr(memo, name)


def release_memory() -> None:
    """Give memory that this worker no longer uses back to the system.

    Workers serve one task after another, and would otherwise keep the most that any of them took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run``, a function over batches, which releases its memory at the end of the task."""

    def released(batches: Iterator) -> Iterator:
        try:
            yield from run(batches)
        finally:
            release_memory()

    return released


def trimmed(run: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """``run``, a function over columns, which releases its memory after every batch."""

    @wraps(run)
    def released(*columns: pa.Array) -> pa.Array:
        try:
            return run(*columns)
        finally:
            release_memory()

    return released


class Rules(NamedTuple):
    """Which bytes belong to words, and the value each byte counts as."""

    inside: np.ndarray
    value: np.ndarray


def byte_rules(letters_and_digits: bool = False, fold_case: bool = False) -> Rules:
    """Word bytes: all but ASCII white space, or only letters, digits and non-ASCII bytes.

    With ``fold_case``, A-Z count as a-z; no other letter is changed.
    """
    codes = np.arange(256)
    if letters_and_digits:
        lower = (codes >= 97) & (codes <= 122)
        upper = (codes >= 65) & (codes <= 90)
        inside = (codes >= 128) | ((codes >= 48) & (codes <= 57)) | lower | upper
    else:
        inside = ~np.isin(codes, [9, 10, 11, 12, 13, 32])
    folded = np.where((codes >= 65) & (codes <= 90) & fold_case, codes + 32, codes)
    values = mix(np.arange(1, 257, dtype=np.uint64))
    return Rules(inside, values[folded])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = h.astype(np.uint64)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash factor and of its inverse, modulo 2^64."""

    def table(size: int) -> tuple[np.ndarray, np.ndarray]:
        up, down = np.full(size, _FACTOR, np.uint64), np.full(size, pow(_FACTOR, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        return np.multiply.accumulate(up), np.multiply.accumulate(down)

    # Only the table that ordinary blocks need stays in memory.
    size = BLOCK_BYTES + 1024
    up, down = worker_memo("powers", lambda: table(size)) if n <= size else table(n)
    return up[:n], down[:n]


class Words(NamedTuple):
    """Words of a block of texts: byte ranges, hashes, and each text's first word (one entry more at the end)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each text in them; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], (at - at[0]).astype(np.int64)


def blocks(texts: pa.Array, rules: Rules) -> Iterator[tuple[int, int, Words]]:
    """The words of texts ``lo`` to ``hi``, block by block, whole texts only."""
    data, at = text_bytes(texts)
    lo = 0
    while lo < len(at) - 1:
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + BLOCK_BYTES, "right")) - 1)
        yield lo, hi, find_words(data[at[lo] : at[hi]], at[lo : hi + 1] - at[lo], rules)
        lo = hi


def find_words(data: np.ndarray, at: np.ndarray, rules: Rules) -> Words:
    """Split the texts at offsets ``at`` of ``data`` into words."""
    n = len(data)
    inside = rules.inside[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    bounds = at[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < n)]
    opens[bounds] = inside[bounds]
    closes[bounds - 1] = inside[bounds - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(rules.value[data] * up[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    return Words(data, start, end, hashes, np.searchsorted(start, at))


def sequence_hashes(values: np.ndarray, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Hash of ``values[start : start + length]`` for every start; equal sequences get equal hashes."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[start + length] - sums[start]) * down[start] + np.asarray(length).astype(np.uint64))


def window_starts(first: np.ndarray, width: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of all windows of ``width`` words that lie in one text.

    With ``short``, a text with fewer words, but not none, is one window of all it has.
    """
    n = int(first[-1]) if len(first) else 0
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(n)
    full = left >= width
    length = np.full(n, width, np.int64)
    if short:
        small = first[:-1][(counts > 0) & (counts < width)]
        full[small] = True
        length[small] = left[small]
    start = np.flatnonzero(full)
    return start, length[start]
