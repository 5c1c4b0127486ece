"""Ragged arrays stored as flat values plus offsets, and tokenized texts in the same layout."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd 64-bit multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The key width fits most words, and the chunk size keeps the keys in a core's CPU cache.
_KEY_BYTES, _KEYS_AT_ONCE = 16, 8192


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.empty(len(lengths) + 1, np.int64)
    offsets[0], offsets[1:] = 0, lengths
    return np.add.accumulate(offsets, out=offsets)


def even_slices(count: int, max_size: int) -> Iterator[slice]:
    """Split `count` elements into the fewest near-equal slices of at most `max_size` each."""
    num_slices = -(-count // max_size)
    return (
        slice(count * i // num_slices, count * (i + 1) // num_slices)
        for i in range(num_slices)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return (starts - offsets[:-1]).repeat(lengths) + np.arange(offsets[-1])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. An empty list sums to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], axis=0)
    return totals


def find(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted `keys`, or `len(keys)` if it is missing."""
    indices = np.searchsorted(keys, queries)
    if len(keys):
        indices[keys.take(indices, mode="clip") != queries] = len(keys)
    return indices


def extend_hash(hashes: np.ndarray | np.uint64, values: np.ndarray) -> np.ndarray:
    """Return each sequence's 64-bit hash updated with one more value."""
    mixed = (hashes + values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, several times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null texts."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def take_lists(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather lists by index into flat values and offsets, with one contiguous copy per list."""
    data, byte_offsets = utf8_bytes(binary_array(values, offsets).take(indices))
    return data.view(values.dtype), byte_offsets // values.itemsize


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each list."""
    buffers = map(
        pa.py_buffer, (offsets * np.int64(values.itemsize), values.view(np.uint8))
    )
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, *buffers])


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def as_row_view(values: np.ndarray) -> np.ndarray:
    """View each row as a single element, which NumPy copies faster than individual values."""
    return values.view(f"V{values.shape[1] * values.itemsize}")[:, 0]


def key_slots(keys: np.ndarray, num_bits: int) -> np.ndarray:
    """Hash each key from `Spans.keys` to a slot index of `num_bits` bits."""
    hashes = keys[:, -1] * _HASH_MULTIPLIER
    for column in keys.T[-2::-1]:
        hashes ^= column
        hashes *= _HASH_MULTIPLIER
    hashes >>= np.uint64(64 - num_bits)
    return hashes.view(np.int64)


def keys_differ(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the rows where two `Spans.keys` arrays differ."""
    return (keys != other_keys).view(f"u{keys.shape[1]}")[:, 0] > 0


@dataclass(frozen=True)
class Spans:
    """Zero-copy substrings of a shared buffer: string `i` is `data[starts[i]:ends[i]]`.

    Spans are in ascending order and don't overlap.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Spans":
        """Create one span covering each text. Texts must be non-null."""
        data, offsets = utf8_bytes(texts)
        return cls(data, offsets[:-1], offsets[1:])

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, indices: np.ndarray | slice) -> "Spans":
        return Spans(self.data, self.starts[indices], self.ends[indices])

    def copied(self) -> pa.Array:
        """Copy the strings into an Arrow array."""
        offsets = np.zeros(2 * len(self) + 1, np.int64)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        with_gaps = binary_array(self.data, offsets).view(pa.large_string())
        return with_gaps.take(np.arange(1, len(with_gaps), 2))

    def keys(self, width: int) -> np.ndarray:
        """Pack each string into a `width`-byte row of uint64 values. The last byte is its length.

        Keys are collision-free for strings shorter than `width`.
        """
        start, end = (self.starts[0], self.ends[-1]) if len(self) else (0, 0)
        data = np.concatenate([self.data[start:end], np.zeros(width, np.uint8)])
        sliding_windows = np.ndarray(end - start + 1, f"V{width}", data, strides=1)
        keys = sliding_windows[self.starts - start].view(np.uint8).reshape(-1, width)
        lengths = np.minimum(self.ends - self.starts, width)
        keys &= _prefix_masks(width).take(lengths, axis=0)
        keys[:, -1] = lengths
        return keys.view(np.uint64)

    def firsts(self) -> np.ndarray:
        """Return the index of each string's first occurrence.

        Each string is compared with the first one in its hash slot. Only hash collisions and
        strings too long for a key fall back to individual lookups.
        """
        indices = np.arange(len(self), dtype=np.min_scalar_type(len(self)))
        num_bits = max(len(self).bit_length() - 1, 1)
        hash_table = np.full(1 << num_bits, len(self), indices.dtype)
        keys = np.empty((len(self), _KEY_BYTES // 8), np.uint64)
        first_seen = np.empty(len(self), np.intp)
        unresolved = np.empty(len(self), bool)
        for chunk in even_slices(len(self), _KEYS_AT_ONCE):
            keys[chunk] = chunk_keys = self[chunk].keys(_KEY_BYTES)
            np.minimum.at(
                hash_table, slots := key_slots(chunk_keys, num_bits), indices[chunk]
            )
            first_seen[chunk] = hash_table.take(slots)
            too_long = self.ends[chunk] - self.starts[chunk] >= _KEY_BYTES
            unresolved[chunk] = too_long | keys_differ(
                chunk_keys, keys.take(first_seen[chunk], axis=0)
            )

        fallback_indices = np.flatnonzero(unresolved)
        codes = self[fallback_indices].copied().dictionary_encode().indices.to_numpy()
        first_by_code = np.full(len(fallback_indices), len(self))
        np.minimum.at(first_by_code, codes, fallback_indices)
        first_seen[fallback_indices] = first_by_code.take(codes)
        return first_seen


@cache
def _prefix_masks(width: int) -> np.ndarray:
    """Return byte masks where row `n` keeps the first `n` of `width` bytes."""
    return np.tri(width + 1, width, -1, np.uint8) * 255


def _hash_words(words: pa.Array) -> np.ndarray:
    digests = map(
        xxhash.xxh3_64_digest, to_python_strings(words.cast(pa.large_binary()))
    )
    return np.frombuffer(b"".join(digests), ">u8").astype(np.uint64)


def split_words(texts: pa.Array) -> tuple[Spans, np.ndarray]:
    """Tokenize texts as in `Words.of`, returning word spans and per-text offsets."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts.fill_null("")))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Spans(data, starts, ends), np.searchsorted(starts, offsets)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text `i` has `distinct[codes[offsets[i]:offsets[i + 1]]]`.

    Per-word values are computed only once for each distinct word.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lowercase A-Z and split on ASCII whitespace. A null text has no words."""
        words = cls.numbered(*split_words(texts))
        return cls(words.distinct.cast(texts.type), words.codes, words.offsets)

    @classmethod
    def numbered(cls, words: Spans, offsets: np.ndarray) -> "Words":
        """Dictionary-encode tokenized texts, assigning codes in order of first occurrence."""
        first_seen = words.firsts()
        codes = np.arange(len(words), dtype=np.int32)
        distinct = np.flatnonzero(first_seen == codes)
        codes[distinct] = np.arange(len(distinct), dtype=np.int32)
        return cls(words[distinct].copied(), codes.take(first_seen), offsets)

    def respelled(self, replacements: pa.Array) -> "Words":
        """Map each distinct word to its replacement, dropping words that become empty."""
        encoded = replacements.dictionary_encode()
        codes = encoded.indices.to_numpy()[self.codes]
        return Words(encoded.dictionary, codes, self.offsets)._without("")

    def _without(self, word: str | int) -> "Words":
        drop_indices = np.flatnonzero(
            self.codes == pc.index(self.distinct, word).as_py()
        )
        offsets = self.offsets - np.searchsorted(drop_indices, self.offsets)
        return Words(self.distinct, np.delete(self.codes, drop_indices), offsets)

    def split(self) -> "Words":
        """Finish tokenizing texts split on only some of their whitespace, matching `of`."""
        nested = Words.of(self.distinct)
        codes, offsets = take_lists(nested.codes, nested.offsets, self.codes)
        return Words(nested.distinct, codes, offsets[self.offsets])

    def bare(self) -> "Words":
        """Normalize words: apply Unicode lowercasing and strip surrounding ASCII punctuation."""
        return self.respelled(self._bare_spellings())

    def bare_terms(self) -> "Words":
        """Normalize as in `bare`, replacing the distinct words with sorted, signed `hashes`."""
        hashes = _hash_words(self._bare_spellings())
        terms, codes = np.unique(hashes.view(np.int64), return_inverse=True)
        words = Words(
            pa.array(terms), codes.astype(np.int32).take(self.codes), self.offsets
        )
        return words._without(_hash_words(pa.array([""])).view(np.int64).item())

    def _bare_spellings(self) -> pa.Array:
        return pc.utf8_lower(
            pc.ascii_trim(self.distinct, string.punctuation + string.whitespace)
        )

    def take(self, texts: np.ndarray) -> "Words":
        """Select texts by index."""
        lengths = self.lengths[texts]
        encoded = pa.array(
            self.codes[concat_ranges(self.offsets[texts], lengths)]
        ).dictionary_encode()
        distinct = self.distinct.take(encoded.dictionary)
        return Words(distinct, encoded.indices.to_numpy(), lengths_to_offsets(lengths))

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return _hash_words(self.distinct)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which has one entry per distinct word, over each text's words."""
        return sums(word_values[self.codes], self.offsets)

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word codes, text indices and term frequencies, sorted by code and text."""
        num_texts = len(self.lengths)
        shift = num_texts.bit_length()
        # Narrower integer types sort faster.
        dtype = np.int32 if max(len(self.distinct), 1) << shift < 1 << 31 else np.int64
        text_ids = np.repeat(np.arange(num_texts, dtype=dtype), self.lengths)
        pairs, counts = np.unique(
            self.codes.astype(dtype) << shift | text_ids, return_counts=True
        )
        pairs = pairs.astype(np.int64)
        return pairs >> shift, pairs & (1 << shift) - 1, counts
