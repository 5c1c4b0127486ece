"""Exact BM25 nearest-neighbour search for every document, using corpus-wide statistics.

Documents are indexed in blocks, and Spark aggregates document frequencies across the blocks. Each
partition of queries is then searched against each partition of blocks, and the top hits are merged.
Cheap score upper bounds prune nearly all documents for a query, and the remaining candidates are
scored exactly. For a query of rare terms, bounds are computed only for documents that contain one
of them. The search is exact and memory per task is bounded, but the cost of computing the bounds is
quadratic in the number of documents. A term is the 64-bit hash by which a word is compared.
"""

import math
import pickle
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from cratebook.llm.batches import Columns, map_partitions, iter_text_slices
from cratebook.llm.ragged import (
    Words,
    binary_array,
    even_slices,
    find,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sums,
    take_lists,
    utf8_bytes,
)
from cratebook.session import settings_applied
from cratebook.sources.scratch import materialize, tidy

# Standard BM25 parameters for term frequency (TF) saturation and length normalization.
_K1, _B = 1.2, 0.75
_BLOCKS_PER_TASK, _QUERIES_PER_TASK = 512, 131_072
# Size limits for a segment, the group of index blocks that a task holds in memory at once.
_SEGMENT_BYTES, _SEGMENT_BLOCKS = 40 << 20, 64
_SCORES_PER_STEP, _QUERIES_PER_STEP = 1 << 16, 128
# Maximum candidates scored individually per query and segment. The rest are scored block by block.
_RARE_TERM_DOC_FREQ = 8
# For terms in more than this fraction of documents, a dense row sums faster than a posting list.
_COMMON_TERM_FRACTION = 1 / 24
# A query is narrow (selective) if its terms have at most this many postings per segment document.
_NARROW_FRACTION = 1 / 6
# Batch size for narrow queries, and the number of score accumulators that fit in the CPU cache.
_NARROW_PER_STEP, _SUMS_AT_ONCE = 512, 1 << 17
# Document frequencies are aggregated in bands (term hash ranges) of about this many entries.
_BAND_ENTRIES = 1 << 19
# Each block is a single multi-megabyte row, so keep Parquet from buffering hundreds of them.
_LARGE_ROW_OPTIONS = {
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class Queries:
    """One query per document, stored as flat arrays of terms and their IDFs (`rarities`).

    The query for document `i` is `terms[offsets[i]:offsets[i + 1]]`, in descending weight order.
    """

    terms: np.ndarray
    rarities: np.ndarray
    offsets: np.ndarray

    @classmethod
    def unpacked(cls, terms: pa.Array, idfs: pa.Array) -> "Queries":
        """Deserialize queries from the binary columns produced by `packed`."""
        data, offsets = utf8_bytes(terms)
        return cls(
            data.view(np.int64), utf8_bytes(idfs)[0].view(np.float64), offsets // 8
        )

    def packed(self) -> Columns:
        """Serialize `terms` and `rarities` to binary columns with one row per query."""
        return {
            name: [part.tobytes() for part in np.split(values, self.offsets[1:-1])]
            for name, values in (("terms", self.terms), ("rarities", self.rarities))
        }


class Postings:
    """An inverted index with sorted `terms` and their document frequencies (`holders`)."""

    def __init__(self, texts: pa.Array | Words):
        words = (texts if isinstance(texts, Words) else Words.of(texts)).bare_terms()
        self.terms = words.distinct.to_numpy()
        term_ids, docs, counts = words.postings()
        self.lengths = words.lengths
        self.holders, self._docs, self.counts = (
            values.astype(np.min_scalar_type(values.max(initial=0)))
            for values in (
                np.bincount(term_ids, minlength=len(self.terms)),
                docs,
                counts,
            )
        )

    def saturations(self, mean_length: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each posting's document index and saturated TF (its BM25 weight before IDF)."""
        docs = self._docs.astype(np.int64)
        return docs, self._saturated(docs, self.counts, mean_length)

    def dampings(self, mean_length: float) -> np.ndarray:
        """Return each document's length norm: the TF at which a term has half its max weight."""
        return _K1 * (1 - _B + _B * self.lengths / max(mean_length, 1))

    def _saturated(
        self, docs: np.ndarray, counts: np.ndarray, mean_length: float
    ) -> np.ndarray:
        return _saturations(counts, self.dampings(mean_length).take(docs))

    def saturations_at(
        self, term_ids: np.ndarray, docs: np.ndarray, mean_length: float
    ) -> np.ndarray:
        """Return the saturated TF for each (term ID, document) pair, or 0 if the term is absent."""
        starts = lengths_to_offsets(self.holders)[term_ids]
        sizes = self.holders[term_ids].astype(np.int64)
        # Vectorized binary search over all the requested posting lists.
        active = np.flatnonzero(sizes > 1)
        while len(active):
            half = sizes[active] >> 1
            starts[active] += half * (self._docs[starts[active] + half] <= docs[active])
            sizes[active] -= half
            active = active[sizes[active] > 1]
        counts = self.counts[starts] * (self._docs[starts] == docs)
        return self._saturated(docs, counts, mean_length)

    def queries(
        self, holders: np.ndarray, size: int, mean_length: float, top_k: int
    ) -> Queries:
        """Build a query from each document's `top_k` highest-weighted terms.

        `holders` gives each term's document frequency in a corpus of `size` documents.
        """
        idfs = np.log1p((size - holders.astype(np.int64) + 0.5) / (holders + 0.5))
        term_ids = parent_indices(lengths_to_offsets(self.holders))
        # Only terms that also occur in another document can match a neighbour.
        is_shared = (holders > 1)[term_ids]
        docs, tf_weights = self.saturations(mean_length)
        term_ids = term_ids[is_shared]
        docs = docs[is_shared]
        num_docs = len(self.lengths)
        top, lengths = _top_weights_per_doc(
            docs, idfs[term_ids] * tf_weights[is_shared], num_docs, top_k
        )
        return Queries(
            self.terms[term_ids[top]], idfs[term_ids[top]], lengths_to_offsets(lengths)
        )


def _saturations(counts: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
    counts = counts.astype(np.float64)
    return counts * (_K1 + 1) / (counts + length_norms)


def _top_weights_per_doc(
    docs: np.ndarray, weights: np.ndarray, size: int, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and counts of up to `top_k` top weights in each of `size` documents."""
    counts = np.bincount(docs, minlength=size)
    top_counts = np.minimum(counts, top_k)
    # Rounded weights sort much faster and leave only a few candidates to sort exactly.
    sort_keys = (docs << 32) - weights.astype(np.float32).view(np.int32)
    cutoffs = lengths_to_offsets(counts)[:-1] + top_counts - 1
    candidates = np.flatnonzero(sort_keys <= np.sort(sort_keys)[cutoffs[docs]])
    order = candidates[np.lexsort((-weights[candidates], docs[candidates]))]
    return (
        order[concat_ranges(np.searchsorted(docs[order], np.arange(size)), top_counts)],
        top_counts,
    )


class Search:
    """Scores queries against an index, given each query term's index in `postings.terms`."""

    def __init__(
        self,
        postings: Postings,
        queries: Queries,
        term_ids: np.ndarray,
        mean_length: float,
    ):
        self._queries = queries
        self._size = len(postings.lengths)
        self._docs, self._saturations = postings.saturations(mean_length)
        self._starts = lengths_to_offsets(postings.holders)[term_ids]
        self._lengths = np.append(postings.holders, 0)[term_ids]

    def scores(self, query_ids: np.ndarray, query_terms: int) -> np.ndarray:
        """Return a query-by-document BM25 matrix using each query's top `query_terms` terms."""
        starts = self._queries.offsets[query_ids]
        counts = np.minimum(self._queries.offsets[query_ids + 1] - starts, query_terms)
        term_indices = concat_ranges(starts, counts)
        lengths = self._lengths[term_indices]
        hits = concat_ranges(self._starts[term_indices], lengths)
        cells = (
            np.repeat(parent_indices(lengths_to_offsets(counts)) * self._size, lengths)
            + self._docs[hits]
        )
        weights = (
            np.repeat(self._queries.rarities[term_indices], lengths)
            * self._saturations[hits]
        )
        return np.bincount(cells, weights, len(query_ids) * self._size).reshape(
            len(query_ids), -1
        )

    def scores_for(self, seed: int, query_terms: int) -> np.ndarray:
        """Return the row of `scores` for the single query `seed`, without the batching overhead."""
        start, end = self._queries.offsets[seed : seed + 2].tolist()
        term_slice = slice(start, min(end, start + query_terms))
        hits = concat_ranges(
            self._starts[term_slice], lengths := self._lengths[term_slice]
        )
        weights = self._queries.rarities[term_slice].repeat(
            lengths
        ) * self._saturations.take(hits)
        return np.bincount(self._docs.take(hits), weights, self._size)


@tidy
def best_neighbours(texts: DataFrame, query_terms: int, block_bytes: int) -> DataFrame:
    """Find the top-scoring BM25 neighbour of each `text`, identified by a unique `row` ID.

    `neighbour` holds that document's row ID, or null if no other document shares a word. The result
    also includes the serialized query of up to `query_terms` terms and `mean_length`, the average
    document length in words.
    """
    with settings_applied(texts.sparkSession, _LARGE_ROW_OPTIONS):
        schema = "block long, texts long, words long, entries long, index binary"
        blocks = materialize(
            map_partitions(
                texts, partial(_build_block_indexes, size=block_bytes), schema
            )
        )
        totals = blocks.agg(
            F.count("*"), *map(F.sum, ("texts", "words", "entries"))
        ).first()
        num_blocks, num_docs, num_words, num_entries = (n or 0 for n in totals)
        mean_length = num_words / max(num_docs, 1)
        doc_freqs = _corpus_doc_frequencies(
            blocks, math.ceil(num_entries / _BAND_ENTRIES)
        )
        queries = materialize(
            _build_corpus_queries(blocks, doc_freqs, num_docs, mean_length, query_terms)
        )

        tiles = _build_search_tiles(blocks, num_blocks, queries, num_docs)
        search = partial(_search, mean_length=mean_length, query_terms=query_terms)
        hits = map_partitions(tiles, search, "row long, neighbour long, score double")
        best_neighbour = min_by("neighbour", struct(-col("score"), "neighbour"))
        neighbours = materialize(
            hits.groupBy("row").agg(best_neighbour.alias("neighbour"))
        )
    return queries.join(neighbours, "row", "left").withColumn(
        "mean_length", lit(mean_length)
    )


def _build_block_indexes(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[Columns]:
    for batch in iter_text_slices(batches, size):
        row_ids = batch["row"].to_numpy()
        postings = Postings(batch["text"])
        yield {
            "block": row_ids[:1],
            "texts": [len(row_ids)],
            "words": [postings.lengths.sum()],
            "entries": [len(postings.terms)],
            "index": [pickle.dumps((row_ids, postings))],
        }


def _pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each list as a binary value to avoid per-element overhead in Spark."""
    return binary_array(values, offsets).cast(pa.binary())


def _unpack_lists(
    lists: pa.ChunkedArray, kind: type = np.int64
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_bytes(lists.combine_chunks())
    return data.view(kind), offsets // np.dtype(kind).itemsize


def _corpus_doc_frequencies(blocks: DataFrame, num_bands: int) -> DataFrame:
    """Return corpus document frequencies (`holders`) per `block` and `band` of its sorted terms."""

    def emit_block_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for index in batch["index"]:
                row_ids, postings = pickle.loads(index.as_buffer())
                hash_prefixes = (postings.terms >> 32) + (1 << 31)
                band_ids, lengths = np.unique(
                    hash_prefixes * num_bands >> 32, return_counts=True
                )
                yield {
                    "block": np.full(len(band_ids), row_ids[0]),
                    "band": band_ids,
                    "terms": _pack_lists(postings.terms, lengths_to_offsets(lengths)),
                    "holders": _pack_lists(
                        postings.holders.astype(np.int32), lengths_to_offsets(lengths)
                    ),
                }

    def sum_freqs(band: pa.Table) -> pa.Table:
        terms, offsets = _unpack_lists(band["terms"])
        term_ids = pa.array(terms).dictionary_encode().indices.to_numpy()
        totals = np.bincount(
            term_ids, _unpack_lists(band["holders"], np.int32)[0]
        ).astype(np.int64)
        doc_freqs = _pack_lists(totals.take(term_ids), offsets)
        return band.select(["block", "band"]).append_column("holders", doc_freqs)

    schema = "block long, band long, terms binary, holders binary"
    block_freqs = map_partitions(blocks.select("index"), emit_block_freqs, schema)
    return block_freqs.groupBy("band").applyInArrow(
        sum_freqs, "block long, band long, holders binary"
    )


def _build_corpus_queries(
    blocks: DataFrame, holders: DataFrame, size: int, mean_length: float, top_k: int
) -> DataFrame:
    """Build a serialized query per `row`, selecting and weighting terms by corpus statistics."""

    def build_queries(block: pa.Table, bands: pa.Table) -> pa.Table:
        row_ids, postings = pickle.loads(block["index"][0].as_buffer())
        doc_freqs, _ = _unpack_lists(bands.sort_by("band")["holders"])
        return pa.table(
            {
                "row": row_ids,
                **postings.queries(doc_freqs, size, mean_length, top_k).packed(),
            }
        )

    cogrouped = (
        blocks.select("block", "index")
        .groupBy("block")
        .cogroup(holders.groupBy("block"))
    )
    return cogrouped.applyInArrow(
        build_queries, "row long, terms binary, rarities binary"
    )


def _build_search_tiles(
    blocks: DataFrame, count: int, queries: DataFrame, size: int
) -> DataFrame:
    """Build one partition (tile) for each pair of block partition and query partition.

    A tile contains each of its blocks (`index`) and query chunks (`asking`) exactly once.
    """

    def chunk_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunk_size = math.ceil(_QUERIES_PER_TASK / 128)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                row_ids, *query_cols = batch.slice(start, chunk_size).columns
                chunk = row_ids.to_numpy(), Queries.unpacked(*query_cols)
                yield {"asking": [pickle.dumps(chunk)]}

    cores = blocks.sparkSession.sparkContext.defaultParallelism
    query_partitions = max(math.ceil(size / _QUERIES_PER_TASK), 1)
    block_partitions = max(
        math.ceil(count / _BLOCKS_PER_TASK), min(cores // query_partitions, count), 1
    )
    chunks = map_partitions(queries, chunk_queries, "asking binary")
    query_df = _repartition_with_marker(chunks, "first_chunk", query_partitions).hint(
        "shuffle_replicate_nl"
    )
    index_df = _repartition_with_marker(
        blocks.select("index"), "first_block", block_partitions
    )
    first_block = col("first_block")
    first_chunk = col("first_chunk")
    return index_df.join(query_df, first_block | first_chunk).select(
        when(first_chunk, col("index")).alias("index"),
        when(first_block, col("asking")).alias("asking"),
    )


def _repartition_with_marker(
    df: DataFrame, marker_col: str, num_partitions: int
) -> DataFrame:
    """Repartition round-robin and flag the first row of each partition in `marker_col`."""
    is_first = monotonically_increasing_id() % (1 << 33) == 0
    return df.repartition(num_partitions).withColumn(marker_col, is_first)


def _search(
    tile: Iterator[pa.RecordBatch], mean_length: float, query_terms: int
) -> Iterator[Columns]:
    """Load a tile's queries, which arrive with its first block, then search segment by segment."""
    chunks = []
    segment = []
    segment_bytes = 0
    hits = None
    for batch in tile:
        for index, query_chunk in zip(batch["index"], batch["asking"], strict=True):
            if query_chunk.is_valid:
                if hits:
                    raise RuntimeError("queries arrived after their search had begun")
                chunks.append(pickle.loads(query_chunk.as_buffer()))
            elif segment_bytes >= _SEGMENT_BYTES or len(segment) >= _SEGMENT_BLOCKS:
                hits = hits or _BestHits(chunks, mean_length, query_terms)
                chunks.clear()
                hits.search(segment)
                segment, segment_bytes = [], 0
            if index.is_valid:
                segment.append(pickle.loads(index.as_buffer()))
                segment_bytes += index.as_buffer().size
    if segment:
        hits = hits or _BestHits(chunks, mean_length, query_terms)
        hits.search(segment)
        yield hits.found()


class _ScoreUpperBounds:
    """BM25 weights of the given terms in a segment, quantized by rounding up to small integers."""

    def __init__(
        self,
        segment: Sequence[Postings],
        terms: np.ndarray,
        idfs: np.ndarray,
        mean_length: float,
        weight_dtype: np.dtype,
    ):
        self.starts = lengths_to_offsets([len(block.lengths) for block in segment])
        num_docs = self.starts[-1]
        doc_freqs = np.zeros(len(terms) + 1, np.int32)
        self.places = term_ids_by_block = [
            find(terms, block.terms).astype(np.int32) for block in segment
        ]
        for block, term_ids in zip(segment, term_ids_by_block, strict=True):
            doc_freqs[term_ids] += block.holders
        doc_freqs[-1] = 0
        common_terms = np.flatnonzero(doc_freqs > num_docs * _COMMON_TERM_FRACTION)
        # Common terms have no posting list, so give them a cost above the narrow query limit.
        self._loads = doc_freqs.copy()
        self._loads[common_terms], doc_freqs[common_terms] = num_docs, 0
        self._lines = np.full(len(doc_freqs), -1, np.int32)
        self._lines[common_terms] = np.arange(len(common_terms))
        # The last row and the padding after the last list absorb postings that don't belong there.
        self._table = np.zeros((len(common_terms) + 1, num_docs), weight_dtype)

        self._offsets = offsets = lengths_to_offsets(doc_freqs).astype(np.int32)
        self._entry = np.dtype(
            [("doc", np.min_scalar_type(num_docs)), ("weight", weight_dtype)]
        )
        entries = np.empty(offsets[-1] + num_docs, self._entry)
        self._counts = np.empty(
            len(entries), np.result_type(*(block.counts for block in segment))
        )
        self._dampings = np.concatenate(
            [block.dampings(mean_length) for block in segment]
        )
        cursors = offsets.copy()
        for block, term_ids, start in zip(
            segment, term_ids_by_block, self.starts[:-1], strict=True
        ):
            docs, weights = block.saturations(mean_length)
            posting_terms = parent_indices(
                block_offsets := lengths_to_offsets(block.holders)
            )
            weights *= idfs.take(term_ids, mode="clip").take(posting_terms)
            block_entries = np.empty(len(docs), self._entry)
            block_entries["doc"], block_entries["weight"] = docs + start, weights + 1
            cells = (self._lines.take(term_ids) * np.int64(num_docs) + start).take(
                posting_terms
            ) + docs
            self._table.reshape(-1)[cells] = block_entries["weight"]
            shifts = (
                np.where(doc_freqs.take(term_ids), cursors.take(term_ids), offsets[-1])
                - block_offsets[:-1]
            )
            targets = shifts.take(posting_terms) + np.arange(len(docs))
            entries.put(targets, block_entries)
            self._counts[targets] = block.counts
            cursors[term_ids] += block.holders
        # Store posting lists as binary values so that gathering a list is a single memory copy.
        self._lists = binary_array(entries, offsets)

    def are_narrow(self, term_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the queries selective enough to search by posting lists alone."""
        cumulative_costs = lengths_to_offsets(self._loads.take(term_ids)).take(offsets)
        return np.diff(cumulative_costs) <= self.starts[-1] * _NARROW_FRACTION

    def listed(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the terms' concatenated posting lists as (documents, weights, list offsets)."""
        data, byte_offsets = utf8_bytes(self._lists.take(term_ids))
        entries = data.view(self._entry)
        return entries["doc"], entries["weight"], byte_offsets // entries.itemsize

    def saturations(
        self, term_ids: np.ndarray, positions: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        """Return exact saturated TFs for `docs`, given their positions in the posting lists."""
        counts = self._counts.take(self._offsets.take(term_ids) + positions)
        return _saturations(counts, self._dampings.take(docs))

    def listed_totals(
        self,
        docs: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        self_docs: np.ndarray,
    ) -> np.ndarray:
        """Return the upper bound for each posting's query and document, or 0 for a self-match."""
        width = self.starts[-1] + 1
        step = math.ceil(_SUMS_AT_ONCE / width)
        row_starts = np.arange(len(self_docs)) % step * width
        lengths = np.diff(offsets)
        acc = np.empty(step * width, weights.dtype)
        totals = np.empty(len(docs), weights.dtype)
        self_cells = row_starts + self_docs
        batch_offsets = [*offsets[:-1:step].tolist(), len(docs)]
        for first, (start, end) in zip(
            range(0, len(self_cells), step), pairwise(batch_offsets), strict=True
        ):
            batch = slice(first, first + step)
            cells = row_starts[batch].repeat(lengths[batch])
            cells += docs[start:end]
            acc.view(np.uint8).fill(0)
            np.add.at(acc, cells, weights[start:end])
            acc[self_cells[batch]] = 0
            totals[start:end] = acc.take(cells)
        return totals

    def totals(self, term_ids: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each query's upper bounds for all documents, reusing the same output array."""
        totals = np.empty(self.starts[-1], self._table.dtype)
        table = list(self._table)
        for first in range(0, len(offsets) - 1, _QUERIES_PER_STEP):
            batch_offsets = offsets[first : first + _QUERIES_PER_STEP + 1]
            batch_terms = term_ids[batch_offsets[0] : batch_offsets[-1]]
            batch_offsets = batch_offsets - batch_offsets[0]
            docs, weights, list_offsets = self.listed(batch_terms)
            docs = docs.astype(np.intp)
            sparse_offsets = list_offsets[batch_offsets].tolist()
            rows = self._lines.take(batch_terms)
            dense_offsets = lengths_to_offsets(rows >= 0)[batch_offsets].tolist()
            rows = rows[rows >= 0].tolist()
            for (low, high), (start, end) in zip(
                pairwise(dense_offsets), pairwise(sparse_offsets), strict=True
            ):
                totals.fill(0)
                for row in rows[low:high]:
                    totals += table[row]
                np.add.at(totals, docs[start:end], weights[start:end])
                yield totals


class _BestHits:
    """Tracks each query's top hit across the segments searched so far, excluding self-matches."""

    def __init__(
        self,
        chunks: Sequence[tuple[np.ndarray, Queries]],
        mean_length: float,
        query_terms: int,
    ):
        query_rows, batches = zip(*chunks, strict=True)
        self._mean_length = mean_length
        self._query_terms = query_terms
        self._askers = np.concatenate(query_rows)
        self._offsets = lengths_to_offsets(
            np.concatenate([np.diff(batch.offsets) for batch in batches])
        )
        terms = np.concatenate([batch.terms for batch in batches])
        terms.sort()
        self._terms = terms = np.append(terms[:1], terms[1:][terms[1:] != terms[:-1]])
        self._rarities = np.zeros(len(terms))
        term_ids = []
        for batch in batches:
            unique_terms, inverse = np.unique(batch.terms, return_inverse=True)
            term_ids.append(find(terms, unique_terms).astype(np.int32)[inverse])
            self._rarities[term_ids[-1]] = batch.rarities
        self._codes = np.concatenate(term_ids)

        # Quantization adds at most 1 per term, so leave enough headroom to prevent overflow.
        self._slack = np.diff(self._offsets) + 1
        self._unit = np.min_scalar_type(int(self._slack.max()) << 10)
        max_score = max(
            sums(batch.rarities, batch.offsets).max() for batch in batches
        ) * (_K1 + 1)
        self._scale = (np.iinfo(self._unit).max - int(self._slack.max())) / (
            max_score or 1
        )
        self._reached = np.ones(len(self._askers), np.int64)
        self._best = np.zeros(len(self._askers))
        self._neighbours = np.zeros(len(self._askers), np.int64)

    def search(self, segment: Sequence[tuple[np.ndarray, Postings]]) -> None:
        """Score the segment's candidate documents and update each query's top hit."""
        if not len(self._terms):
            return
        row_ids, blocks = zip(*segment, strict=True)
        scaled_idfs = self._rarities * self._scale
        bounds = _ScoreUpperBounds(
            blocks, self._terms, scaled_idfs, self._mean_length, self._unit
        )
        order = np.argsort(row_ids := np.concatenate(row_ids))
        self_docs = np.append(order, len(row_ids))[find(row_ids[order], self._askers)]
        batches = even_slices(len(self_docs), _NARROW_PER_STEP)
        wide_ids = np.concatenate(
            [
                self._search_narrow(bounds, row_ids, self_docs, batch)
                for batch in batches
            ]
        )
        if len(wide_ids):
            self._search_wide(bounds, segment, self_docs, wide_ids)

    def _search_narrow(
        self,
        bounds: _ScoreUpperBounds,
        row_ids: np.ndarray,
        self_docs: np.ndarray,
        batch: slice,
    ) -> np.ndarray:
        """Run a batch's narrow queries on posting lists alone and return the other query IDs."""
        query_ids = np.arange(batch.start, batch.stop)
        offsets = self._offsets[batch.start : batch.stop + 1]
        term_ids = self._codes[offsets[0] : offsets[-1]]
        lengths = np.diff(offsets)
        is_narrow = bounds.are_narrow(term_ids, offsets - offsets[0])
        docs, weights, list_offsets = bounds.listed(
            term_ids := term_ids[is_narrow.repeat(lengths)]
        )
        num_postings = np.diff(
            list_offsets.take(lengths_to_offsets(lengths * is_narrow))
        )
        wide_ids = query_ids[~is_narrow]
        query_ids = query_ids[num_postings > 0]
        num_postings = num_postings[num_postings > 0]

        totals = bounds.listed_totals(
            docs,
            weights,
            query_offsets := lengths_to_offsets(num_postings),
            self_docs[query_ids],
        )
        max_bounds = np.maximum.reduceat(totals, query_offsets[:-1])
        thresholds = np.maximum(
            self._reached[query_ids], max_bounds - self._slack[query_ids]
        )
        self._reached[query_ids] = thresholds
        # A document that survives pruning retains all of its postings, in query term order.
        candidates = np.flatnonzero(
            totals >= thresholds.astype(totals.dtype).repeat(num_postings)
        )
        lists, queries = (
            starts.searchsorted(candidates, "right") - 1
            for starts in (list_offsets, query_offsets)
        )
        term_ids, docs = term_ids[lists], docs[candidates]
        scores = self._rarities[term_ids] * bounds.saturations(
            term_ids, candidates - list_offsets[lists], docs
        )
        pairs, pair_ids = np.unique(queries * len(row_ids) + docs, return_inverse=True)
        queries, docs = np.divmod(pairs, len(row_ids))
        self._offer(query_ids[queries], np.bincount(pair_ids, scores), row_ids[docs])
        return wide_ids

    def _search_wide(
        self,
        bounds: _ScoreUpperBounds,
        segment: Sequence[tuple[np.ndarray, Postings]],
        self_docs: np.ndarray,
        wide_ids: np.ndarray,
    ) -> None:
        """Run wide (non-selective) queries using an upper bound for every document."""
        # Queries with the same last term tend to share others, so their dense rows stay in cache.
        wide_ids = wide_ids[np.argsort(self._codes[self._offsets[wide_ids + 1] - 1])]
        query_ids, candidates, needs_scan = self._candidates(
            bounds, wide_ids, self_docs[wide_ids]
        )
        order = np.argsort(candidates, kind="stable")
        pairs_by_block = np.split(
            order, np.searchsorted(candidates[order], bounds.starts[1:-1])
        )
        batch_size = math.ceil(4 * _SCORES_PER_STEP / self._slack.max())
        for block_idx, ((row_ids, postings), block_pairs) in enumerate(
            zip(segment, pairs_by_block, strict=True)
        ):
            block_term_ids = np.full(
                len(self._terms) + 1, len(postings.terms), np.int32
            )
            block_term_ids[bounds.places[block_idx]] = np.arange(len(postings.terms))
            for start in range(0, len(block_pairs), batch_size):
                pairs = block_pairs[start : start + batch_size]
                batch = query_ids[pairs]
                docs = candidates[pairs] - bounds.starts[block_idx]
                self._offer(
                    batch,
                    self._pair_scores(postings, block_term_ids, batch, docs),
                    row_ids[docs],
                )
            scan_ids = wide_ids[needs_scan[:, block_idx]]
            for start in range(0, len(scan_ids), batch_size):
                batch = scan_ids[start : start + batch_size]
                self._offer(
                    batch,
                    *self._best_in_block(row_ids, postings, block_term_ids, batch),
                )

    def found(self) -> Columns:
        """Return the `row`, `neighbour` and `score` columns for queries that have a hit."""
        has_hit = self._best > 0
        columns = {
            "row": self._askers,
            "neighbour": self._neighbours,
            "score": self._best,
        }
        return {name: values[has_hit] for name, values in columns.items()}

    def _candidates(
        self, bounds: _ScoreUpperBounds, asking: np.ndarray, self_docs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the (query, document) pairs that survive pruning for the query IDs in `asking`.

        The number of pairs per query is capped. Blocks containing any further candidates are
        flagged for a full scan in the returned query-by-block mask.
        """
        thresholds = self._reached[asking].tolist()
        slack = self._slack[asking].tolist()
        self_docs = self_docs.tolist()
        starts = bounds.starts[:-1]
        queries = array("i")
        docs = array("i")
        needs_scan = np.zeros((len(self_docs), len(starts)), bool)
        term_lists = take_lists(self._codes, self._offsets, asking)
        for query, totals in enumerate(bounds.totals(*term_lists)):
            if self_docs[query] < len(totals):
                totals[self_docs[query]] = 0
            max_bound = totals.item(doc := totals.argmax())
            if max_bound < thresholds[query]:
                continue
            thresholds[query] = threshold = max(
                thresholds[query], max_bound - slack[query]
            )
            for _ in range(_RARE_TERM_DOC_FREQ):
                queries.append(query)
                docs.append(doc)
                totals[doc] = 0
                if totals.item(doc := totals.argmax()) < threshold:
                    break
            else:
                needs_scan[query] = np.maximum.reduceat(totals, starts) >= threshold
        self._reached[asking] = thresholds
        return asking[np.asarray(queries)], np.asarray(docs), needs_scan

    def _offer(
        self, query_ids: np.ndarray, scores: np.ndarray, hits: np.ndarray
    ) -> None:
        """Keep the highest-scoring hit for each query, breaking ties by lowest row ID."""
        order = np.lexsort((hits, -scores, query_ids))
        top = order[np.diff(query_ids[order], prepend=-1) > 0]
        query_ids = query_ids[top]
        scores = scores[top]
        hits = hits[top]
        wins_tie = (scores == self._best[query_ids]) & (
            hits < self._neighbours[query_ids]
        )
        is_better = (scores > self._best[query_ids]) | wins_tie
        self._best[query_ids[is_better]] = scores[is_better]
        self._neighbours[query_ids[is_better]] = hits[is_better]

    def _pair_scores(
        self,
        postings: Postings,
        block_term_ids: np.ndarray,
        query_ids: np.ndarray,
        docs: np.ndarray,
    ) -> np.ndarray:
        """Return the exact BM25 score of each (query, document) pair."""
        term_ids, offsets = take_lists(self._codes, self._offsets, query_ids)
        block_term_ids = block_term_ids.take(term_ids)
        matched = np.flatnonzero(block_term_ids < len(postings.terms))
        pairs = parent_indices(offsets)[matched]
        tf_weights = postings.saturations_at(
            block_term_ids[matched], docs[pairs], self._mean_length
        )
        return np.bincount(
            pairs, self._rarities[term_ids[matched]] * tf_weights, len(query_ids)
        )

    def _best_in_block(
        self,
        row_ids: np.ndarray,
        postings: Postings,
        block_term_ids: np.ndarray,
        query_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        query_rows = self._askers[query_ids]
        starts = self._offsets[query_ids]
        counts = self._offsets[query_ids + 1] - starts
        term_ids = self._codes[concat_ranges(starts, counts)]
        queries = Queries(
            self._terms[term_ids], self._rarities[term_ids], lengths_to_offsets(counts)
        )
        search = Search(postings, queries, block_term_ids[term_ids], self._mean_length)
        top_scores = np.zeros(len(query_rows))
        hits = np.zeros(len(query_rows), np.int64)
        in_block = np.isin(query_rows, row_ids)
        step = math.ceil(_SCORES_PER_STEP / len(row_ids))
        for start in range(0, len(query_rows), step):
            batch = np.arange(start, min(start + step, len(query_rows)))
            scores = search.scores(batch, self._query_terms)
            for query in batch[in_block[batch]]:
                scores[query - start, row_ids == query_rows[query]] = 0
            hits[batch] = scores.argmax(axis=1)
            top_scores[batch] = scores[batch - start, hits[batch]]
        return top_scores, row_ids[hits]
