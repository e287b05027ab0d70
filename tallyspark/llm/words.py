"""Word and word-window hashes of whole text columns, as numpy arrays.

Used inside tasks on Arrow batches. A word is a run of bytes without ASCII
white space. Equal words have equal 64-bit hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
_FACTOR = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser); each seed gives another one."""
    x = x + np.uint64((int(seed) + 1) * _FACTOR & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    values = mixed(np.arange(256, dtype=np.uint64))
    values[_SPACES] = 0
    if lower:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_IN_WORD = ~np.isin(np.arange(256), _SPACES)


def _powers(n: int) -> np.ndarray:
    """Powers of an odd factor, one for each byte position within a word."""
    out = np.full(n, _FACTOR, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_text, hashes, bounds)`` for slices of about a megabyte of a string column.

    Text ``first_text + i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``. Null texts have none.
    ``lower`` treats A-Z as a-z.
    """
    texts = texts.cast(pa.large_string())
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        part, marks = data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        yield at, *_hash_slice(part, marks, lower)
        at = to


def _hash_slice(data: np.ndarray, marks: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    inside = _IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    text_starts = marks[:-1][marks[:-1] < len(data)]
    begins[text_starts] = inside[text_starts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(marks), np.int64)
    # Bytes after a word are white space with value 0, so each sum runs to the next word.
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = _VALUES[lower][data[starts[0]:]] * _powers(int(lengths.max()))[place]
    return mixed(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, marks)


def window_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; empty if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(_powers(size + 1)[1:]):
        total += words[k:k + n] * factor
    return mixed(total, seed)


def signed(x: np.ndarray) -> np.ndarray:
    """The same bits as Spark's ``long``."""
    return x.view(np.int64)


def grouped_pairs(batches: Iterator[pa.RecordBatch], keys: list[str], member: list[str], lead: list[str],
                  names: list[str]) -> Iterator[pa.RecordBatch]:
    """Link later members of each key to its first one, over batches sorted by keys and member.

    Rows are taken as they stream by, so a key may have any number of members.
    Repeats of the row before are skipped. The output holds the
    keys, the ``member`` columns and the ``lead`` columns of the key's first row.
    """
    carry = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in dict.fromkeys([*keys, *member, *lead])}
        if carry is not None:  # the first row of the open key and the last row seen
            cols = {c: np.concatenate([carry[c], v]) for c, v in cols.items()}
        n = len(cols[keys[0]])
        fresh = np.r_[True, np.any([cols[c][1:] != cols[c][:-1] for c in keys], axis=0)]
        first = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
        new = ~fresh & np.any([cols[c] != cols[c][first] for c in member], axis=0)
        new[1:] &= np.any([cols[c][1:] != cols[c][:-1] for c in member], axis=0)
        new[:0 if carry is None else 2] = False
        rows = np.flatnonzero(new)
        out = [*[cols[c][rows] for c in [*keys, *member]], *[cols[c][first[rows]] for c in lead]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], names=names)
        carry = {c: v[[first[-1], n - 1]] for c, v in cols.items()}
