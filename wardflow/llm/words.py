"""Words and shingles of many texts at once, as 64-bit hashes in NumPy arrays.

These helpers run inside tasks, straight on Arrow's buffers, so no Python object is made per word.
Two different words or shingles get the same hash with a chance of one in 2**64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = " \t\n\x0b\x0c\r"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NOT_WHITE_SPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
_LETTER_OR_DIGIT = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
# A character of a script without spaces, which is captured, or a sign beyond ASCII.
_CJK_OR_SYMBOL = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pN\pM]"


@dataclass(frozen=True)
class RaggedArray:
    """One list per text: the list of text ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type
    ) -> RaggedArray:
        """Read each value of a string or binary column as an array. Null reads as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        offsets = (self.bounds * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.bounds[text] : self.bounds[text + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """For each value, the text that it belongs to."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def where(self, wanted: np.ndarray) -> RaggedArray:
        """The same texts with only the wanted values."""
        places = np.flatnonzero(wanted)
        return RaggedArray(self.values[places], np.searchsorted(places, self.bounds))

    def take(self, texts: np.ndarray) -> RaggedArray:
        """The lists of the given texts."""
        sizes = self.bounds[texts + 1] - self.bounds[texts]
        return RaggedArray.of_sizes(
            self.values[ranges(self.bounds[texts], sizes)], sizes
        )

    def cut(self, size: int) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
        """Pieces of ``size`` values at most, one per text at least, with their texts and starts."""
        counts = np.maximum(-(-self.sizes // size), 1)
        owners = np.repeat(np.arange(len(self)), counts)
        starts = size * ranges(np.zeros_like(counts), counts)
        bounds = np.append(self.bounds[owners] + starts, len(self.values))
        return RaggedArray(self.values, bounds), owners, starts

    def sums(self, numbers: np.ndarray) -> np.ndarray:
        """Add up one number per value for each text."""
        filled = self.sizes > 0
        totals = np.zeros(len(self), numbers.dtype)
        totals[filled] = np.add.reduceat(numbers, self.bounds[:-1][filled])
        return totals

    def run_starts(self, keys: np.ndarray) -> np.ndarray:
        """Which values are the first of their text or have another key than the one before."""
        first = np.ones(len(keys) + 1, bool)
        first[1:-1] = keys[1:] != keys[:-1]
        first[self.bounds] = True
        return first[:-1]

    def sorted(self) -> RaggedArray:
        ordered = RaggedArray(self.values.copy(), self.bounds)
        for text in np.flatnonzero(self.sizes > 1):
            ordered[text].sort()
        return ordered

    def distinct(self) -> RaggedArray:
        """Each list as a sorted set."""
        ordered = self.sorted()
        return ordered.where(ordered.run_starts(ordered.values))


def concat_rowwise(parts: list[RaggedArray]) -> RaggedArray:
    """Append, text by text, the lists of several parts."""
    sizes = sum(part.sizes for part in parts)
    joined = RaggedArray.of_sizes(np.empty(sizes.sum(), parts[0].values.dtype), sizes)
    free = joined.bounds[:-1].copy()
    for part in parts:
        joined.values[ranges(free, part.sizes)] = part.values
        free += part.sizes
    return joined


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for ``size`` steps, for each start and size in turn."""
    ends = np.cumsum(sizes, dtype=np.int64)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, with the constants of the SplitMix64 generator."""
    mixed = numbers + _STEP
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


@dataclass(frozen=True)
class WordSpans:
    """Where the words of some texts lie in their UTF-8 bytes."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> WordSpans:
        """Runs of anything but ASCII white space, exactly as written."""
        return cls._find(texts, _NOT_WHITE_SPACE)

    @classmethod
    def folded(cls, texts: pa.Array) -> WordSpans:
        """Lower-cased runs of letters and digits. Chinese and Japanese characters stand alone."""
        spaced = pc.replace_substring_regex(texts, _CJK_OR_SYMBOL, r" \1 ")
        return cls._find(pc.utf8_lower(spaced), _LETTER_OR_DIGIT)

    @classmethod
    def _find(cls, texts: pa.Array, word_bytes: bytes) -> WordSpans:
        space = pa.scalar(" ", texts.type)
        nothing = pa.scalar("", texts.type)
        spaced = RaggedArray.from_binary(
            pc.binary_join_element_wise(nothing, texts, space), np.uint8
        )
        # The padding lets eight bytes be read at once from any place in a word.
        data = spaced.values.tobytes() + b" " * 8
        inside = np.frombuffer(data.translate(word_bytes), bool)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts = edges[::2].copy()
        return cls(
            data, starts, edges[1::2] - starts, np.searchsorted(starts, spaced.bounds)
        )

    def hashes(self) -> RaggedArray:
        """The hash of each whole word."""
        hashes = mix64(self._eight_bytes(self.starts, self.lengths))
        long = np.flatnonzero(self.lengths > 8)
        more = (self.lengths[long] - 1) // 8
        skipped = 8 * ranges(np.ones_like(more), more)
        word = np.repeat(long, more)
        parts = self._eight_bytes(
            self.starts[word] + skipped, self.lengths[word] - skipped
        )
        parts = mix64(parts ^ mix64(skipped.view(np.uint64)))
        hashes[long] += RaggedArray.of_sizes(parts, more).sums(parts)
        return RaggedArray(mix64(hashes + self.lengths.view(np.uint64)), self.bounds)

    def stems(self, length: int) -> RaggedArray:
        """The hash of the first ``length`` bytes, at most eight, of each longer word."""
        starts = RaggedArray(self.starts, self.bounds).where(self.lengths > length)
        return RaggedArray(
            mix64(self._eight_bytes(starts.values, length)), starts.bounds
        )

    def _eight_bytes(
        self, places: np.ndarray, available: np.ndarray | int
    ) -> np.ndarray:
        at_each_byte = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return at_each_byte[places] & _LOW_BYTES[np.minimum(available, 8)]


def hash_windows(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """One hash for the ``width`` consecutive hashes from each start, which depends on the order."""
    combined = hashes[starts]
    for step in range(1, width):
        combined = mix64(combined) + hashes[step:][starts]
    return combined


def ngrams(words: RaggedArray, width: int) -> RaggedArray:
    """The hash of every ``width`` consecutive words of each text."""
    sizes = np.maximum(words.sizes - width + 1, 0)
    return RaggedArray.of_sizes(
        hash_windows(words.values, ranges(words.bounds[:-1], sizes), width), sizes
    )


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Like ``ngrams``, but a text of fewer words has them all as its one shingle."""
    full = ngrams(words, width)
    short = np.flatnonzero((words.sizes > 0) & (words.sizes < width))
    whole = np.empty(len(short), np.uint64)
    for size in np.unique(words.sizes[short]):
        alike = words.sizes[short] == size
        whole[alike] = hash_windows(words.values, words.bounds[short[alike]], size)
    sizes = np.maximum(full.sizes, words.sizes > 0)
    return RaggedArray.of_sizes(
        np.insert(full.values, full.bounds[short], whole), sizes
    )


class HashIndex:
    """Finds hashes in a sorted array of distinct hashes, going by their leading bits."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = len(keys).bit_length() + 1
        self._shift = np.uint64(64 - bits)
        self._first = np.searchsorted(
            keys, np.arange(1 << bits, dtype=np.uint64) << self._shift
        )
        self._keys = np.append(keys, ~np.uint64(0))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash among the keys, or -1."""
        places = self._first[(hashes >> self._shift).view(np.int64)]
        behind = np.flatnonzero(self._keys[places] < hashes)
        while len(behind):
            places[behind] += 1
            behind = behind[self._keys[places[behind]] < hashes[behind]]
        return np.where(
            (self._keys[places] == hashes) & (places < len(self._keys) - 1), places, -1
        )
