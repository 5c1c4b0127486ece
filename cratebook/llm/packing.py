"""Sequence packing that places lexically similar documents in the same training sequence.

Each document is linked to its top BM25 neighbour in the whole corpus, and the resulting connected
components are grouped into shards of bounded size. The first document in a window is its seed. The
rest of the window is filled with the shard's top unused hits for the seed's terms, still scored
with corpus-wide statistics. A document that overflows is split at the boundary and seeds the next
window, so only a task's last window can be partially filled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    when,
    xxhash64,
)

from cratebook.llm.batches import Columns, map_partitions
from cratebook.llm.bm25 import Postings, Queries, Search, best_neighbours
from cratebook.llm.documents import text_or_empty
from cratebook.llm.ragged import (
    Words,
    binary_array,
    find,
    lengths_to_offsets,
    take_lists,
)
from cratebook.llm.subwords import text_encoder, vocabulary_file
from cratebook.operators.graph import component_roots
from cratebook.operators.joins import lookup
from cratebook.session import settings_applied
from cratebook.sources.scratch import materialize, tidy

_GROUP_KEYS = ("root", "hub", "part")
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    "ids binary"
)
# Intermediate files hold all texts but are short-lived, so favour write speed over file size.
_FAST_WRITE_OPTIONS = {
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    *,
    window: int = 1024,
    end_id: int = 0,
    query_terms: int = 32,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences of `window` tokens.

    Each document is encoded with the byte-level `vocabulary` (by default `byte_bpe_50k.json` in
    TOKENIZER_DIR) and terminated with `end_id`. A seed's query is its `query_terms`
    highest-weighted terms. Its top hit in the corpus is in the same shard, unless their connected
    component exceeds `shard_bytes`.

    Returns one row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens`
    tokens, `sequence_id`, `offset` within that sequence, and `ids` as little-endian 32-bit
    integers. Every token is in exactly one piece. Sequence ids are unique but not consecutive.

    A null or empty text is encoded as just `end_id`, and a long text spans several sequences. Each
    row is packed as a separate document, including duplicate rows and rows with a null or
    duplicate id. Ties between neighbours are broken by position in the shard.
    """
    if window < 1:
        raise ValueError(f"a window must hold at least one id, got {window}")
    vocabulary = vocabulary or vocabulary_file("byte_bpe_50k.json")
    grouped_docs = group_by_neighbours(docs, query_terms, shard_bytes)
    pack = partial(
        _pack_shard, vocabulary=vocabulary, end_id=end_id, query_terms=query_terms
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        cursor = _PackingCursor(window, sequence=TaskContext.get().partitionId() << 32)
        for shard in iter_shards(batches, shard_bytes):
            yield pack(shard, cursor)

    return map_partitions(
        partition_by_group(grouped_docs), pack_partition, _PIECES_SCHEMA
    )


def group_by_neighbours(
    docs: DataFrame, query_terms: int, shard_bytes: int
) -> DataFrame:
    """Return each `doc_id` and `text` with its `best_neighbours` columns and component `root`.

    Rows with the same `root`, `hub` and `part` belong in one shard. An oversized component is split
    by hub (a document that another links to), keeping each hub with the non-hub documents that link
    to it. A hub group that is still too large is split into single rows to avoid partition skew.
    """
    with settings_applied(docs.sparkSession, _FAST_WRITE_OPTIONS):
        return tidy(_find_neighbours_in_halves)(docs, query_terms, shard_bytes)


def _find_neighbours_in_halves(
    docs: DataFrame, query_terms: int, shard_bytes: int
) -> list[DataFrame]:
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    extra_columns = {
        "row": monotonically_increasing_id(),
        "bytes": octet_length("text") + 1,
    }
    texts = materialize(texts.withColumns(extra_columns))
    neighbours = best_neighbours(texts.select("row", "text"), query_terms, shard_bytes)
    edges = neighbours.select("row", "neighbour")
    hubs = edges.select(
        col("neighbour").alias("row"), col("neighbour").alias("hub")
    ).distinct()
    members = materialize(
        texts.select("row", "bytes")
        .join(edges, "row")
        .join(hubs, "row", "left")
        .withColumn("hub", coalesce("hub", "neighbour", "row"))
    )
    group_keys = lookup(members, _hub_groups(members, shard_bytes), ["hub"]).select(
        "row",
        "root",
        when(col("large_root"), col("hub")).otherwise(0).alias("hub"),
        when(col("large_hub"), col("row")).otherwise(0).alias("part"),
    )
    grouped_docs = (
        texts.drop("bytes").join(neighbours, "row").join(materialize(group_keys), "row")
    )
    # The texts are on disk both before and after this join, so shuffle only half of them at a time.
    # Keep runs of adjacent rows together, as they tend to be similar and compress better.
    in_first_half = xxhash64(shiftright("row", 10)) < 0
    return [grouped_docs.filter(in_first_half), grouped_docs.filter(~in_first_half)]


def _hub_groups(members: DataFrame, shard_bytes: int) -> DataFrame:
    """Map each `hub` to its component's minimum row (`root`) and flag whether either is oversized.

    A row with no incoming edges cannot connect other rows, so only hub edges are traversed.
    """
    hub_edges = members.filter(col("row") == col("hub")).select("row", "neighbour")
    components = component_roots(hub_edges.toDF("source", "target")).toDF(
        "hub", "group"
    )
    aggregates = F.min("row").alias("row"), F.sum("bytes").alias("bytes")
    hubs = members.groupBy("hub").agg(*aggregates).join(components, "hub", "left")
    hubs = materialize(hubs.withColumn("group", coalesce("group", "hub")))
    is_oversized = col("bytes") > shard_bytes
    roots = hubs.groupBy("group").agg(*aggregates).select("group", "row", is_oversized)
    flagged_hubs = hubs.select("hub", "group", is_oversized.alias("large_hub"))
    return lookup(flagged_hubs, roots.toDF("group", "root", "large_root"), ["group"])


def partition_by_group(grouped_docs: DataFrame) -> DataFrame:
    """Range-partition and sort the output of `group_by_neighbours` so each group is contiguous."""
    return grouped_docs.repartitionByRange(*_GROUP_KEYS).sortWithinPartitions(
        *_GROUP_KEYS, "row"
    )


def iter_shards(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split `partition_by_group` output at the next group boundary once `size` bytes accumulate."""
    buffer, buffered_bytes, previous_key = [], 0, None
    for batch in batches:
        group_keys = zip(
            *(batch[name].to_pylist() for name in _GROUP_KEYS), strict=True
        )
        lengths = pc.binary_length(batch["text"]).to_pylist()
        start = 0
        for i, (key, length) in enumerate(zip(group_keys, lengths, strict=True)):
            if buffered_bytes >= size and key != previous_key:
                yield pa.concat_batches([*buffer, batch.slice(start, i - start)])
                buffer, buffered_bytes, start = [], 0, i
            buffered_bytes = buffered_bytes + length + 1
            previous_key = key
        buffer.append(batch.slice(start))
    if buffered_bytes:
        yield pa.concat_batches(buffer)


class ShardIndex:
    """A BM25 inverted index that uses the indexed texts themselves as queries.

    `queries` and `mean_length` supply corpus statistics. By default they are computed from `texts`.
    """

    def __init__(
        self,
        texts: pa.Array | Words,
        queries: Queries | None = None,
        mean_length: float | None = None,
    ):
        index = Postings(texts)
        mean_length = index.lengths.mean() if mean_length is None else mean_length
        n_docs = len(index.lengths)
        queries = queries or index.queries(
            index.holders, n_docs, mean_length, len(index.terms)
        )
        self._search = Search(
            index, queries, find(index.terms, queries.terms), mean_length
        )

    def scores(self, seed: int, query_terms: int) -> np.ndarray:
        """Return each text's BM25 score for the top-weighted terms of the text at index `seed`."""
        return self._search.scores_for(seed, query_terms)


@dataclass
class _PackingCursor:
    """A task's next write position. Carries a partially filled window over to the next shard."""

    window: int
    sequence: int
    offset: int = 0

    def place(self, tokens: int) -> Iterator[tuple[int, int, int, int]]:
        """Advance past a document, yielding each piece's start, length, sequence and offset."""
        start = 0
        while start < tokens:
            length = min(tokens - start, self.window - self.offset)
            yield start, length, self.sequence, self.offset
            completed_windows, self.offset = divmod(self.offset + length, self.window)
            self.sequence += completed_windows
            start += length


def _retrieval_order(
    index: ShardIndex, sizes: list[int], cursor: _PackingCursor, query_terms: int
) -> Iterator[int]:
    """Yield document indices, greedily taking the top unused hit for the current window's seed."""
    used_mask = np.zeros(len(sizes))
    scores, offset = None, cursor.offset
    for _ in sizes:
        doc_index = int((used_mask if scores is None else scores + used_mask).argmax())
        used_mask[doc_index] = -np.inf
        yield doc_index
        if scores is None or offset == 0 or offset + sizes[doc_index] > cursor.window:
            scores = index.scores(doc_index, query_terms)
        offset = (offset + sizes[doc_index]) % cursor.window


def _pack_shard(
    shard: pa.RecordBatch,
    cursor: _PackingCursor,
    vocabulary: str,
    end_id: int,
    query_terms: int,
) -> Columns:
    encoder = text_encoder(vocabulary)
    pretokenized = encoder.cut_before_spaces(shard["text"])
    ids, offsets = encoder.encode_parts(pretokenized)
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    sizes = np.diff(offsets) + 1
    queries = Queries.unpacked(shard["terms"], shard["rarities"])
    index = ShardIndex(pretokenized.split(), queries, shard["mean_length"][0].as_py())
    order = _retrieval_order(index, sizes.tolist(), cursor, query_terms)
    pieces = [(i, *piece) for i in order for piece in cursor.place(int(sizes[i]))]
    doc_indices, starts, lengths, sequence_ids, sequence_offsets = np.array(
        pieces, np.int64
    ).T
    ids, _ = take_lists(ids, lengths_to_offsets(sizes), doc_indices[starts == 0])
    return {
        "doc_id": shard["doc_id"].take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": sizes[doc_indices],
        "sequence_id": sequence_ids,
        "offset": sequence_offsets,
        "ids": binary_array(ids, lengths_to_offsets(lengths)).cast(pa.binary()),
    }
