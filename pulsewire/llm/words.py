"""Word hashing over whole Arrow batches of text.

Words are runs of bytes that a 256-entry byte table maps to something other
than zero; the table also folds letter case. Each word gets a 64-bit hash, and
runs of consecutive words get a hash of their own, all with numpy over the
batch's text buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_RADIX = np.uint64(0x9E3779B97F4A7C15)
_RADIX_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_ORDER = np.uint64(0xD6E8FEB86659FD93)


def byte_table(separators: bytes | range | set[int], lower: bool = True) -> np.ndarray:
    """Byte -> byte of the word, 0 for bytes in ``separators``; A-Z become a-z if ``lower``."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255  # 0 marks separators here, and no UTF-8 text has the byte 255
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


# Words are what white space leaves: everything but space and the controls 9-13.
SPACED_WORDS = byte_table({0x20, *range(0x09, 0x0E)})
# Words are runs of ASCII letters and digits and of any character beyond ASCII.
PLAIN_WORDS = byte_table({*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})


class Words(NamedTuple):
    """The words of a batch, row by row."""

    hashes: np.ndarray  # uint64, one per word
    rows: np.ndarray  # int64, the row each word is in, ascending
    first: np.ndarray  # int64, rows + 1 entries: row r has words first[r]:first[r + 1]
    starts: np.ndarray  # int64, byte offset of each word in its row's UTF-8 text
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values in which every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the rows' offsets; null rows are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(batch: pa.RecordBatch, column: int | str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts in ``column`` have about ``most_bytes`` together, so that memory is bounded by that or one text."""
    _, offsets = text_buffer(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def hash_words(texts: pa.Array, table: np.ndarray = SPACED_WORDS) -> Words:
    """Find and hash every word of every row; work is cut into chunks between words."""
    body, offsets = text_buffer(texts)
    hashes, starts, ends = [], [], []
    power, inverse = _powers(_RADIX, 0), _powers(_RADIX_INVERSE, 0)
    at = 0
    while at < len(body):
        end = min(at + CHUNK_BYTES, len(body))
        chunk = table[body[at:end]]
        while end < len(body) and chunk[-1]:  # reach the end of the word that the cut hits
            more = table[body[end:end + CHUNK_BYTES]]
            gap = np.flatnonzero(more == 0)
            more = more[:gap[0] + 1] if len(gap) else more
            chunk, end = np.concatenate([chunk, more]), end + len(more)
        solid = np.empty(len(chunk) + 2, bool)
        solid[0] = solid[-1] = False
        np.not_equal(chunk, 0, out=solid[1:-1])
        edge = solid[1:] != solid[:-1]
        opens, closes = edge & solid[1:], edge & solid[:-1]
        # A row's end closes a word even when the next row starts with one.
        cuts = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end, "left")] - at
        cuts = cuts[solid[cuts] & solid[cuts + 1]]
        opens[cuts] = closes[cuts] = True
        s, e = np.flatnonzero(opens), np.flatnonzero(closes)
        if len(s):
            if len(power) < len(chunk) + 1:
                power, inverse = _powers(_RADIX, len(chunk) + 1), _powers(_RADIX_INVERSE, len(chunk) + 1)
            sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(chunk * power[:len(chunk)], out=sums[1:])
            hashes.append(mix((sums[e] - sums[s]) * inverse[s]))
            starts.append(s + at)
            ends.append(e + at)
        at = end
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    starts, ends = join(starts, np.int64), join(ends, np.int64)
    first = np.searchsorted(starts, offsets)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(join(hashes, np.uint64), rows, first, starts - offsets[rows], ends - offsets[rows])


def hash_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within a row, and the index of each run's first word."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total, factor = np.zeros(n, np.uint64), np.uint64(length)
    for k in range(length):
        factor = np.multiply(factor, _ORDER, dtype=np.uint64) if k else _ORDER
        total += words.hashes[k:k + n] * factor
    inside = np.flatnonzero(words.rows[:n] == words.rows[length - 1:])
    return mix(total[inside]), inside


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct runs of ``length`` words, as (rows, sorted hashes).

    A row with fewer words, but not none, has its whole sequence as one run.
    """
    runs, at = hash_runs(words, length)
    rows = words.rows[at]
    counts = np.diff(words.first)
    for short in range(1, length):
        if len(few := np.flatnonzero(counts == short)):
            more, where = hash_runs(words, short)
            keep = np.isin(words.rows[where], few)
            runs, rows = np.concatenate([runs, more[keep]]), np.concatenate([rows, words.rows[where][keep]])
    order = np.lexsort((runs, rows))
    runs, rows = runs[order], rows[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], runs[new]
