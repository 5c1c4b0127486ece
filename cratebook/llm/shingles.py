"""Build each document's word shingles, ordered by ascending corpus-wide document frequency.

Frequencies are counted in one shuffle of packed arrays. Each block of documents hash-partitions its
distinct shingles and their counts into buckets. Each bucket sums the counts and returns, per block,
the shingles that occur more than once. Pre-aggregation limits a shingle to one entry per block
however common it is, and the number of buckets scales with the corpus size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from cratebook.llm.batches import Columns, assign_blocks, map_partitions
from cratebook.llm.documents import row_key, text_or_empty
from cratebook.llm.ragged import (
    Words,
    extend_hash,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    sums,
)
from cratebook.sources.scratch import materialize

# A token packs a shingle's hash in the low bits and its frequency class above, so tokens sort
# rarest first. Class 0 means unique to one document; frequency doubles every four classes.
HASH_BITS = 56
_TEXT_BYTES_PER_BUCKET = 8 << 20
# Number of bits identifying a shingle within a bucket. Colliding shingles share one frequency,
# which can only move them later in the sort order.
_SLOT_BITS = np.uint64(32)

_SETS_SCHEMA = (
    "row long, row_key struct<doc_id: long, text: long>, size int, fingerprint binary,"
    "tokens array<long>"
)


def build_ordered_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each document's `row`, `row_key`, `size`, sorted `tokens` and 128-bit `fingerprint`.

    `tokens` and their `fingerprint` are null when less than `percent` of the shingles occur in
    other documents, because such a document can't reach that similarity threshold.
    """
    texts_df = docs.select(row_key(), text_or_empty().alias("text"))
    blocks_df = materialize(
        assign_blocks(texts_df).withColumn("bytes", octet_length("text"))
    )
    num_buckets = (
        blocks_df.agg(F.sum("bytes")).first()[0] or 0
    ) // _TEXT_BYTES_PER_BUCKET + 1
    slots = np.uint64(num_buckets) << _SLOT_BITS

    partial_counts_df = map_partitions(
        blocks_df.select("block", "text"),
        partial(_count_blocks, width=width, slots=slots),
        "bucket long, block long, slots array<int>, counts array<int>",
    )
    # Materialize so the counts' shuffle files are cleaned up before the texts are shuffled.
    classes_df = materialize(
        partial_counts_df.groupBy("bucket").applyInArrow(
            _aggregate_bucket,
            "bucket long, block long, slots array<int>, classes array<byte>",
        )
    )

    def sort_tokens(block: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        return _sort_block_tokens(block, shared_shingles, width, slots, percent)

    return (
        blocks_df.groupBy("block")
        .cogroup(classes_df.groupBy("block"))
        .applyInArrow(sort_tokens, _SETS_SCHEMA)
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return sorted, distinct shingle hashes per text. Fewer than `width` words form one shingle."""
    words = Words.of(texts)
    # Zero-pad each text so shingles never cross text boundaries and short texts fill one shingle.
    offsets = lengths_to_offsets(words.lengths + width)
    padded_hashes = np.zeros(offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.lengths)] = words.hashes()[
        words.codes
    ]
    hashes = np.uint64(0)
    for step in range(width):
        hashes = extend_hash(hashes, padded_hashes[step : step + offsets[-1]])
    hashes >>= np.uint64(64 - HASH_BITS)
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return [
        _sorted_unique(hashes[start : start + n])
        for start, n in zip(offsets, counts, strict=False)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _count_blocks(
    batches: Iterator[pa.RecordBatch], width: int, slots: np.uint64
) -> Iterator[Columns]:
    for batch in batches:
        block_runs = np.unique(
            batch["block"].to_numpy(), return_index=True, return_counts=True
        )
        for block_id, start, num_rows in zip(*block_runs, strict=True):
            hashes = np.concatenate(
                shingle_sets(batch["text"].slice(start, num_rows), width)
            )
            used_slots, counts = np.unique(hashes % slots, return_counts=True)
            buckets, sizes = np.unique(used_slots >> _SLOT_BITS, return_counts=True)
            yield {
                "bucket": buckets.astype(np.int64),
                "block": np.full(len(buckets), block_id),
                "slots": list_array(
                    used_slots.astype(np.int32), lengths_to_offsets(sizes)
                ),
                "counts": list_array(
                    counts.astype(np.int32), lengths_to_offsets(sizes)
                ),
            }


def _aggregate_bucket(sent: pa.Table) -> pa.Table:
    slot_lists = sent["slots"].combine_chunks()
    codes = slot_lists.flatten().dictionary_encode().indices.to_numpy()
    frequencies = np.bincount(codes, _flatten_lists(sent["counts"]))[codes]
    shared_indices = np.flatnonzero(frequencies > 1)
    offsets = np.searchsorted(shared_indices, slot_lists.offsets.to_numpy())
    classes = np.minimum(np.ceil(4 * np.log2(frequencies[shared_indices])), 127).astype(
        np.int8
    )
    return pa.table(
        {
            "bucket": sent["bucket"],
            "block": sent["block"],
            "slots": list_array(slot_lists.flatten().take(shared_indices), offsets),
            "classes": list_array(classes, offsets),
        }
    )


def _lookup_frequency_classes(
    slots: np.ndarray, shared_shingles: pa.Table
) -> np.ndarray:
    """Look up each slot's frequency class in `shared_shingles`, defaulting to 0."""
    buckets = np.repeat(
        shared_shingles["bucket"].to_numpy(),
        pc.list_value_length(shared_shingles["slots"]),
    )
    shared_slots = buckets << int(_SLOT_BITS) | _flatten_lists(
        shared_shingles["slots"]
    ).view(np.uint32)
    indices = pc.index_in(slots, pa.array(shared_slots)).fill_null(-1).to_numpy()
    return np.append(_flatten_lists(shared_shingles["classes"]).astype(np.int64), 0)[
        indices
    ]


def _sort_block_tokens(
    block: pa.Table,
    shared_shingles: pa.Table,
    width: int,
    slots: np.uint64,
    percent: int,
) -> pa.Table:
    doc_shingles = shingle_sets(block["text"].combine_chunks(), width)
    sizes = np.array([len(shingles) for shingles in doc_shingles], np.int64)
    hashes = np.concatenate(doc_shingles)
    offsets = lengths_to_offsets(sizes)
    classes = _lookup_frequency_classes(
        (hashes % slots).view(np.int64), shared_shingles
    )
    tokens = classes << HASH_BITS | hashes.view(np.int64)

    shared_counts = sums(np.sign(classes), offsets)
    sorted_tokens = [None] * len(doc_shingles)
    for row in np.flatnonzero((sizes > 0) & (100 * shared_counts >= percent * sizes)):
        sorted_tokens[row] = np.sort(tokens[offsets[row] : offsets[row + 1]])
    fingerprints = [
        None if token_set is None else xxhash.xxh3_128_digest(token_set)
        for token_set in sorted_tokens
    ]
    return pa.table(
        {
            "row": block["row"],
            "row_key": block["row_key"].cast(
                pa.struct({"doc_id": pa.int64(), "text": pa.int64()})
            ),
            "size": pa.array(sizes, pa.int32()),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "tokens": pa.array(sorted_tokens, pa.list_(pa.int64())),
        }
    )
