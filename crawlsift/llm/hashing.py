"""Vectorised 64-bit hashes of the words and word runs of an Arrow batch of texts."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

U = np.uint64
BASE = 0x9E3779B97F4A7C15 | 3
WIDTH = 5


@lru_cache(1)
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte (capital letters as small ones), which bytes are space, odd multipliers."""
    rng = np.random.default_rng(20)
    code = rng.integers(0, 2**64, 256, dtype=U)
    code[65:91] = code[97:123]
    space = np.zeros(256, bool)
    space[[32, *range(9, 14)]] = True
    return code, space, rng.integers(0, 2**64, 512, dtype=U) | U(1)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts end to end, and where each text starts (and the last ends). Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, A-Z as a-z, and where each text's words start (and the last's end)."""
    code, space, _ = tables()
    word = ~space[data]
    edge = np.zeros(len(data) + 1, np.int8)
    edge[:-1] += word
    edge[1:] -= word
    first, last = edge[:-1] == 1, np.zeros(len(data) + 1, bool)
    last[:-1] |= edge[:-1] == -1
    last[-1] = bool(len(data)) and word[-1]
    # words also end where texts do
    inner = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(data))]
    cut = inner[word[inner] & word[inner - 1]]
    first[cut] = True
    last[cut] = True
    begin, end = np.flatnonzero(first), np.flatnonzero(last)
    total = np.zeros(len(data) + 1, U)
    np.cumsum(code[data] * powers(BASE, len(data)), out=total[1:])
    inverse = powers(pow(BASE, -1, 2**64), len(data))
    return mix((total[end] - total[begin]) * inverse[begin]), np.searchsorted(begin, starts)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of five words, and where each text's runs start (and the last's end).

    A text of one to four words has one run, the whole of it; one without words has none.
    """
    words, starts = word_hashes(*text_bytes(texts))
    n_words = np.diff(starts)
    n_runs = np.where(n_words > 0, np.maximum(n_words - WIDTH + 1, 1), 0)
    run_starts = np.append(0, np.cumsum(n_runs))
    at = np.arange(run_starts[-1]) + np.repeat(starts[:-1] - run_starts[:-1], n_runs)
    end = np.repeat(starts[1:], n_runs)
    words, runs = np.append(words, np.zeros(WIDTH, U)), np.zeros(len(at), U)
    for k, factor in enumerate(tables()[2][:WIDTH]):
        runs += np.where(at + k < end, words[at + k], U(0)) * factor
    return mix(runs), run_starts
