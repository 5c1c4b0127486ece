"""Tokenize with public byte-level BPE vocabularies, encoding each distinct word only once."""

import base64
import json
import os
from collections.abc import Callable
from functools import cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cratebook.llm.ragged import (
    Spans,
    Words,
    code_points,
    key_slots,
    keys_differ,
    lengths_to_offsets,
    concat_ranges,
    to_python_strings,
    take_lists,
    utf8_bytes,
)

# Byte-level BPE pre-tokenization. No token spans two pre-tokens. The last character of a whitespace
# run also goes with the text that follows; `_BatchBpeEncoder` handles that case.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)
# Unicode whitespace lookup table. The last entry covers all higher code points.
_IS_WHITESPACE = np.zeros(0x3002, bool)
_IS_WHITESPACE[
    [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
] = True
_IS_WHITESPACE[[0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = True

# A space starts a new pre-token unless followed by whitespace or a special token, both of which
# begin with one of the bytes excluded here.
_IS_WORD_START = np.ones(256, bool)
_IS_WORD_START[[*range(0x21), ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]] = False

# Words that start at such a space and contain only characters whose category is stable across
# Unicode versions: Latin, Greek and Cyrillic. All regex engines pre-tokenize them identically.
_PLAIN_WORD = r"^ [^\x00-\x20<\x{80}-\x{BF}\x{500}-\x{10FFFF}][^<\x{500}-\x{10FFFF}]*$"
_WORDS_PER_CALL = 4096
# Per-process cache limits: number of words, and token ids per word.
_REMEMBERED_WORDS, _REMEMBERED_IDS = 120_000, 16
# Cache key size in bytes (cached words must be shorter), and slot hash size in bits.
_KEY_BYTES, _SLOT_BITS = 32, 20


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"give the path of {name}, or set TOKENIZER_DIR to its folder")
    return os.path.join(directory, name)


class _CachedEncoder:
    """Encodes texts word by word, caching the token ids of repeated words.

    Common words recur in every batch of a corpus. The cache is bounded and doesn't affect results.
    """

    def __init__(
        self, encode_each: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    ):
        self._encode_each = encode_each
        # Empty slots point to entry 0, a sentinel whose key matches no word.
        self._places = np.zeros(1 << _SLOT_BITS, np.int32)
        self._keys = ~np.zeros((1, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros(0, np.uint32)
        self._counts = np.zeros(1, np.int64)

    def spell(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts into flat token ids and per-text offsets."""
        distinct = Spans.of(words.distinct)
        slots = key_slots(keys := distinct.keys(_KEY_BYTES), _SLOT_BITS)
        entry_indices = self._places.take(slots)
        misses = np.flatnonzero(
            keys_differ(keys, self._keys.take(entry_indices, axis=0))
        )
        cacheable = (entry_indices == 0) & (
            distinct.ends - distinct.starts < _KEY_BYTES
        )
        entry_indices[misses] = len(self._keys) + np.arange(len(misses))
        ids, offsets = self._encode_each(words.distinct.take(misses))
        ids = np.append(self._ids, ids)
        counts = np.append(self._counts, np.diff(offsets))
        ids, offsets = take_lists(ids, lengths_to_offsets(counts), entry_indices)

        if num_free := _REMEMBERED_WORDS + 1 - len(self._keys):
            freqs = np.bincount(words.codes, minlength=len(distinct))
            counts = np.diff(offsets)
            to_cache = np.flatnonzero(
                cacheable & (freqs > 1) & (counts <= _REMEMBERED_IDS)
            )[:num_free]
            self._ids = np.append(self._ids, take_lists(ids, offsets, to_cache)[0])
            self._counts = np.append(self._counts, counts[to_cache])
            self._places[slots[to_cache]] = len(self._keys) + np.arange(len(to_cache))
            self._keys = np.concatenate([self._keys, keys[to_cache]])

        ids, offsets = take_lists(ids, offsets, words.codes)
        return ids, offsets[words.offsets]


def _byte_level_ranks(model: dict) -> dict[bytes, int] | None:
    """Map a BPE model's token bytes to ids, or return None unless ids increase in merge order."""
    # Printable bytes map to themselves, and the rest map to code points from 256 up.
    alphabet = sorted(map(ord, ByteLevel.alphabet()))
    unprintable = sorted(set(range(256)).difference(alphabet))
    to_bytes = dict(zip(alphabet[-len(unprintable) :], unprintable, strict=True))
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if any(
        model["vocab"][prev] >= model["vocab"][curr] for prev, curr in pairwise(merged)
    ):
        return None
    tokens = [*ByteLevel.alphabet(), *merged]
    return {
        token.translate(to_bytes).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


class _BatchBpeEncoder:
    """BPE-encodes many words per call, which is ten times as fast as one call per word."""

    def __init__(self, ranks: dict[bytes, int]):
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        # Never emitted. With no special tokens, tiktoken would match one at every character.
        special = {"<|unused|>": len(self.token_bytes)}
        self.encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode space-prefixed words into flat token ids and per-word offsets."""
        data, offsets = utf8_bytes(words)
        text = str(data, "utf-8")
        # Split wherever a pre-token ends inside a whitespace run. A regex would need lookahead to
        # find these positions, which forces a much slower engine for all words.
        is_space = np.append(_IS_WHITESPACE.take(code_points(text), mode="clip"), True)
        candidates = np.flatnonzero(is_space[:-2] & is_space[1:-1]) + 1
        is_boundary = np.append(~is_space[1:], True)
        is_boundary[lengths_to_offsets(pc.utf8_length(words).to_numpy())] = True
        boundaries = [0, *candidates[is_boundary[candidates]].tolist(), len(text)]
        encode = partial(self.encoding.encode_to_numpy, disallowed_special=())
        ids = np.concatenate(
            [encode(text[start:end]) for start, end in pairwise(boundaries)]
        )
        return ids, np.searchsorted(
            lengths_to_offsets(self.token_bytes.take(ids)), offsets
        )


class TextEncoder:
    """Produces the same token ids as a byte-level `tokenizers` file.

    Plain words are batch-encoded with the file's merge ranks. The rest fall back to `tokenizers`.
    """

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        config = json.loads(Path(path).read_bytes())
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if not (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(
                token["content"].startswith("<") for token in config["added_tokens"]
            )
            and (ranks := _byte_level_ranks(config["model"]))
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self._merger, self._speller = _BatchBpeEncoder(ranks), _CachedEncoder(
            self._encode_each
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into flat token ids and per-text offsets."""
        return self.encode_parts(self.cut_before_spaces(texts))

    def encode_parts(self, parts: Words) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts already split by `cut_before_spaces`, with the same output as `encode`."""
        return self._speller.spell(parts)

    def _encode_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        ids, offsets = self._merger.encode_each(words.filter(is_plain))
        fallback_words = to_python_strings(words.filter(~is_plain))
        fallback_ids = []
        for start in range(0, len(fallback_words), _WORDS_PER_CALL):
            batch = fallback_words[start : start + _WORDS_PER_CALL]
            fallback_ids += [
                e.ids
                for e in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]

        counts = np.append(
            np.diff(offsets), np.fromiter(map(len, fallback_ids), np.int64)
        )
        ids = np.append(ids, np.fromiter(chain.from_iterable(fallback_ids), np.uint32))
        # Plain words now come first, so restore the input order.
        order = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return ids[
            concat_ranges(lengths_to_offsets(counts)[order], counts[order])
        ], lengths_to_offsets(counts[order])

    @staticmethod
    def cut_before_spaces(texts: pa.Array) -> Words:
        """Split texts at boundaries that no token or word can cross."""
        data, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = _IS_WORD_START.take(data[1:].take(spaces))
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return Words.numbered(
            Spans(data, bounds[:-1], bounds[1:]), np.searchsorted(bounds, offsets)
        )


class WordEncoder:
    """Encodes pre-tokenized texts using a BPE ranks file, prefixing each word with a space."""

    def __init__(self, path: str):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self._merger = _BatchBpeEncoder(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )
        self._speller = _CachedEncoder(self.encode_each)
        self.size = len(self._merger.token_bytes)

    def encode_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words into flat token ids and per-word offsets. Empty words produce no tokens."""
        non_empty = pc.binary_length(words).to_numpy() > 0
        prefixed = pc.binary_replace_slice(words.filter(non_empty), 0, 0, " ")
        ids, offsets = self._merger.encode_each(prefixed)
        return ids, offsets[lengths_to_offsets(non_empty)]

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts into flat token ids and per-text offsets."""
        return self._speller.spell(words)


@cache
def text_encoder(path: str) -> TextEncoder:
    """Return the per-process encoder for a `tokenizers` file, which must exist on all executors."""
    return TextEncoder(path)


@cache
def word_encoder(path: str) -> WordEncoder:
    """Return the per-process encoder for a BPE ranks file, which must exist on all executors."""
    return WordEncoder(path)
