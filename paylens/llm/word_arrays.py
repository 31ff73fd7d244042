"""Words of Arrow string columns as NumPy arrays, without a Python object per word.

``WORDS_BY_SPACE`` takes everything but ASCII white space as part of a word;
``WORDS_BY_LETTER`` takes ASCII letters and digits and every non-ASCII character. Both
read UTF-8 bytes, with A-Z lower-cased unless ``fold_case`` is off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
WORDS_BY_SPACE = np.array([c not in b" \t\n\v\f\r" for c in range(256)])
WORDS_BY_LETTER = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])

_LONG_WORD = 256
_PART_MASK = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive zero-copy slices of ``batch`` with about ``max_bytes`` of text each.

    A single longer text is a slice of its own.
    """
    if batch.num_rows == 0:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, done + max_bytes, "right")), start + 1)
        yield batch.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array, word_bytes: np.ndarray, beginning: int = 0, fold_case: bool = True) -> tuple[np.ndarray, ...]:
    """(64-bit hash of every word in order, offsets of each row's words). NULL has none.

    With ``beginning`` (at most 8), a third array hashes the first so many bytes of every
    word, which inflected forms share.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    first, last = int(offsets[0]), int(offsets[-1])
    raw = data.slice(first, last - first).to_pybytes() if data else b""
    if fold_case:
        raw = raw.translate(LOWER)
    offsets = offsets - first
    padded = np.frombuffer(raw + bytes(16), np.uint8)
    inside = word_bytes[padded[: len(raw)]]
    if not inside.any():
        none = np.zeros(0, np.uint64)
        return (none, np.zeros(len(texts) + 1, np.int64)) + (none,) * bool(beginning)
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    lengths = np.flatnonzero(inside & (~after | edge[1:])) + 1 - starts
    parts = np.ndarray((len(raw) + 9,), "<u8", padded, strides=(1,))
    hashes = mix((parts[starts] & _PART_MASK[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    done, rest = 8, np.flatnonzero((lengths > 8) & (lengths <= _LONG_WORD))
    while len(rest):
        part = parts[starts[rest] + done] & _PART_MASK[np.minimum(lengths[rest] - done, 8)]
        hashes[rest] = mix(hashes[rest] * np.uint64(0xD6E8FEB86659FD93) + part)
        done += 8
        rest = rest[lengths[rest] > done]
    for i in np.flatnonzero(lengths > _LONG_WORD):
        word = raw[starts[i] : starts[i] + lengths[i]]
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    rows = np.searchsorted(starts, offsets)
    if beginning:
        return hashes, rows, mix((parts[starts] & _PART_MASK[np.minimum(lengths, beginning)]) + np.uint64(1))
    return hashes, rows


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Each row's set of ``width``-word shingles as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as its one shingle; a text
    without words, or NULL, has the empty set.
    """
    words, rows = word_hashes(texts, WORDS_BY_SPACE)
    factor = np.uint64(0x9FB21C651E98DF25)
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        rolled = rolled * factor + words[i : i + len(rolled)]
    rolled = mix(rolled)
    out = []
    for start, end in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if end - start >= width:
            found = np.sort(rolled[start : end - width + 1])
            out.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for word in words[start:end]:
                whole = mix(whole * factor + word)
            out.append(whole)
        else:
            out.append(words[:0])
    return out
