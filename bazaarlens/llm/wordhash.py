"""Hash the words and shingles of many texts at once with numpy.

Texts arrive as Arrow string columns. Words are maximal runs of bytes other
than space, tab, line feed, vertical tab, form feed and carriage return; A-Z
may be lower-cased. Each word gets a hash from prefix sums over the bytes, so no
Python object is made per word. Two polynomials modulo primes make up the hash;
unlike one modulo a power of two, no simple pattern of letters makes them collide. Callers cut batches first: memory
stays at a small multiple of the text given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SLICE = 1 << 19
# (prime, base): a word's hash joins its polynomials modulo both primes.
_PRIMES = [(2**31 - 1, 1_103_515_245), (2**31 - 19, 1_518_500_249)]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32
_powers: list[tuple[int, np.ndarray, np.ndarray]] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that any of their bits can serve as a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(prime, powers of a base, powers of its inverse), at least ``n`` of each, for both primes."""
    if not _powers or len(_powers[0][1]) < n:
        made = []
        for prime, base in _PRIMES:
            rows = []
            for factor in (base, pow(base, -1, prime)):
                row = np.ones(1, np.uint64)
                while len(row) < max(n, 2 * _SLICE):
                    row = np.r_[row, row * np.uint64(pow(factor, len(row), prime)) % np.uint64(prime)]
                rows.append(row)
            made.append((prime, *rows))
        _powers[:] = made
    return _powers


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row starts; null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, begin: np.ndarray, stop: np.ndarray,
                table: np.ndarray = _SAME) -> np.ndarray:
    """Hash of ``data[begin:stop]`` for each of many ascending spans, bytes mapped by ``table``."""
    out = np.zeros(len(begin), np.uint64)
    at = 0
    while at < len(begin):
        end = max(at + 1, int(np.searchsorted(stop, begin[at] + _SLICE, "right")))
        low, high = int(begin[at]), int(stop[end - 1])
        values = table[data[low:high]].astype(np.uint64) + np.uint64(1)
        first, last = begin[at:end] - low, stop[at:end] - low
        total = np.zeros(high - low + 1, np.uint64)
        for prime, power, inverse in _power_tables(high - low):
            np.cumsum(values * power[:high - low], out=total[1:])
            part = (total[last] - total[first]) % np.uint64(prime) * inverse[first] % np.uint64(prime)
            out[at:end] = out[at:end] << np.uint64(31) | part
        out[at:end] = mix(out[at:end])
        at = end
    return out


def runs_of(data: np.ndarray, rows: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the maximal runs of bytes marked ``inside``; no run goes on into the next row."""
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    begin = np.flatnonzero(inside & (edge[:-1] | ~np.r_[False, inside[:-1]]))
    return begin, np.flatnonzero(inside & (edge[1:] | ~np.r_[inside[1:], False])) + 1


def word_hashes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the position of each row's first word."""
    data, rows = utf8(column)
    begin, stop = runs_of(data, rows, ~_SPACE[data])
    return span_hashes(data, begin, stop, _LOWER if lower else _SAME), np.searchsorted(begin, rows)


def follow(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a word run that goes on with ``right`` after ``left``."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words is one shingle as a whole; one without words has none.
    """
    words, rows = word_hashes(column)
    runs = words
    for k in range(1, width):
        runs = follow(runs[:-1], words[k:]) if len(words) > k else runs[:0]
    for start, end in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if end - start >= width:
            yield distinct(runs[start:end - width + 1])
        else:
            whole = words[start:start + 1]
            for k in range(start + 1, end):
                whole = follow(whole, words[k:k + 1])
            yield whole if end > start else words[:0]


def pieces(column: pa.Array, most_bytes: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Row ranges of ``column`` that hold about ``most_bytes`` of text each, or one longer row.

    Memory that earlier batches left unused goes back to the system first.
    """
    pa.default_memory_pool().release_unused()
    _, rows = utf8(column)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(rows, rows[at] + most_bytes, "right")) - 1)
        yield at, end
        at = end


def gather(table: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``table[start:start + size]`` for each start and size, one after the other."""
    ends = np.cumsum(sizes)
    shift = np.repeat(starts - ends + sizes, sizes)
    return table[shift + np.arange(int(ends[-1]) if len(ends) else 0)]


def distinct_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of spans that lie end to end: one span of each content, and for every span which of those equals it.

    Hashes find equal spans; the bytes are then compared.
    """
    _, first, which = np.unique(span_hashes(data, starts[:-1], starts[1:]), return_index=True, return_inverse=True)
    sizes, like = np.diff(starts), first[which]
    if (sizes == sizes[like]).all() and np.array_equal(gather(data, starts[like], sizes), data[:starts[-1]]):
        return first, which
    places: dict[bytes, int] = {}
    which = np.array([places.setdefault(data[a:b].tobytes(), len(places)) for a, b in zip(starts[:-1], starts[1:], strict=True)])
    return np.unique(which, return_index=True)[1], which
