"""Test vectorized tokenization, dictionary encoding and BPE against word-by-word references."""

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from cratebook.llm import ragged
from cratebook.llm.ragged import Words
from cratebook.llm.subwords import vocabulary_file, word_encoder
from tests.llm.corpora import prose

# Synthetic fragments: control characters, and words just under and over the key widths.
PIECES = [*"aB.é国\0\x08\x0e \t\r\n\xa0", "x" * 7, "x" * 14, "x" * 15, "x" * 31]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(PIECES), max_size=20).map("".join)
)


def listed(words: Words) -> list[list]:
    decoded = words.distinct.take(words.codes).tolist()
    return [
        decoded[start:][:n]
        for start, n in zip(words.offsets, words.lengths, strict=False)
    ]


def assert_numbered_in_order(texts: list[str | None]) -> None:
    expected = [
        [word.decode() for word in (text or "").encode().lower().split()]
        for text in texts
    ]
    words = Words.of(pa.array(["skipped", *texts]).slice(1))
    assert listed(words) == expected
    assert words.distinct.tolist() == list(
        dict.fromkeys(w for text in expected for w in text)
    )


@settings(deadline=None)
@given(TEXTS)
def test_word_codes_follow_first_occurrence_order(texts):
    assert_numbered_in_order(texts)


def test_hash_collisions_do_not_merge_words(monkeypatch):
    monkeypatch.setattr(ragged, "_KEYS_AT_ONCE", 50)
    monkeypatch.setattr(
        ragged, "key_slots", lambda keys, _: (keys[:, 0] % 2).astype(int)
    )
    assert_numbered_in_order([prose(n % 7, 80) for n in range(10)])


@settings(deadline=None)
@given(TEXTS)
def test_terms_are_hashes_of_normalized_words(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [
        list(map(xxhash.xxh3_64_intdigest, text)) for text in listed(words.bare())
    ]
    assert [
        [term % 2**64 for term in text] for text in listed(words.bare_terms())
    ] == expected


def test_whitespace_splitting_matches_lookahead_regex():
    encoder = word_encoder(vocabulary_file("byte_bpe_50k.tiktoken"))
    encoding = encoder._merger.encoding
    reference = tiktoken.Encoding(
        "plain",
        pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
        mergeable_ranks={
            t: encoding.encode_single_token(t) for t in encoding.token_byte_values()
        },
        special_tokens={},
    )
    whitespace = [chr(n) for n in range(0x3100) if chr(n).isspace()] + [
        "\u180e",
        "\u200b",
    ]
    templates = (
        "{}",
        "{}a",
        "a{}",
        "a\xa0{}",
        "\xa0\xa0{}",
        "a\xa0\xa0{}b",
        "{}\xa0\xa0.",
    )
    words = [template.format(char) for char in whitespace for template in templates]
    ids, offsets = encoder.encode_each(pa.array(["", *words]))
    expected = [[], *(reference.encode_ordinary(f" {word}") for word in words)]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None)
@given(TEXTS)
def test_cached_encoding_matches_per_word_encoding(texts):
    encoder = word_encoder(vocabulary_file("byte_bpe_50k.tiktoken"))
    words = Words.of(pa.array(texts * 2, pa.string()))
    expected = encoder.encode_each(words.distinct.take(words.codes))[0].tolist()
    assert [encoder.encode(words)[0].tolist() for _ in range(2)] == [expected] * 2
