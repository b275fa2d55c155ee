"""Words of whole Arrow text columns as numpy arrays, without a Python loop per word.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. In UTF-8 those are single bytes that occur inside no other
character, so words are found on the raw bytes.
"""

from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Odd bases of the polynomial hashes; each has an inverse modulo 2**64.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit mixing function (splitmix64's finaliser) over an unsigned array."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _powers(base: int, n: int) -> np.ndarray:
    """base to the power of 0 to n - 1; the powers for texts of common size are kept."""
    return _first_powers(base, 1 << 20)[:n] if n <= 1 << 20 else _first_powers.__wrapped__(base, n)


@lru_cache
def _first_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Rabin-Karp hashes, modulo 2**64, of values[starts:ends], from one running sum."""
    prefix = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=prefix[1:])
    inverse = _powers(pow(base, -1, 1 << 64), len(values) + 1)
    return (prefix[ends] - prefix[starts]) * inverse[starts]


class Words:
    """The words of one Arrow string array.

    ``data`` holds the texts' bytes end to end; word i is ``data[starts[i]:ends[i]]`` with
    the 64-bit hash ``hashes[i]``; document d has the words ``first[d]:first[d + 1]``.
    Null texts have no words.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8) if raw else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        self.offsets = offsets
        solid = ~_SPACE[self.data]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        inner = offsets[:-1][offsets[:-1] < len(self.data)]
        begins[inner] = solid[inner]
        stops = solid
        stops[:-1] &= ~solid[1:] | begins[1:]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.byte_hashes(self.starts, self.ends)

    def byte_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each start up to its end."""
        return mix(_range_hashes(self.data.astype(np.uint64) + np.uint64(1), starts, ends, _BYTE_BASE))

    def document_of(self, at: np.ndarray) -> np.ndarray:
        """The document that each of these words belongs to."""
        return np.searchsorted(self.first, at, side="right") - 1

    def window_starts(self, size: int) -> np.ndarray:
        """The first word of every window of ``size`` consecutive words of one document."""
        at = np.arange(max(0, len(self.hashes) - size + 1))
        document_end = np.repeat(self.first[1:], np.diff(self.first))[: len(at)]
        return at[at + size <= document_end]

    def window_hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the ``size`` words from each start on."""
        return self.span_hashes(starts, starts + size)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the words from each start up to its end."""
        return mix(_range_hashes(self.hashes, starts, ends, _WORD_BASE))

    def joined(self, kept: np.ndarray) -> list[bytes]:
        """Each document's kept words, joined by one space."""
        # Take a kept word together with the white space after it, then drop the last space.
        change = np.zeros(len(self.data) + 2, dtype=np.int8)
        closing = np.zeros(len(self.data) + 1, dtype=bool)
        closing[self.offsets] = True
        ends = self.ends[kept]
        change[self.starts[kept]] += 1
        change[ends + ~closing[ends]] -= 1
        taken = np.cumsum(change[:-2], dtype=np.int8).astype(bool)
        data = np.where(_SPACE[self.data], np.uint8(0x20), self.data)[taken].tobytes()
        places = np.concatenate([[0], np.cumsum(taken)])[self.offsets]
        return [data[a:b].rstrip(b" ") for a, b in zip(places, places[1:])]


def in_pieces(column: pa.Array, max_bytes: int = 512 << 10):
    """Slices (start, array) of a text column holding about ``max_bytes`` each, at least one text.

    Small pieces stay in the processor's cache, which makes the passes over them much faster.
    """
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1)
        yield start, column.slice(start, stop - start)
        start = stop
