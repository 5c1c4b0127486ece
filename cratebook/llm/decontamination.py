"""Detect benchmark contamination in a corpus using a positional inverted index.

The index has one posting per word occurrence. Each benchmark window (n-gram) is looked up by its
rarest word, and subtracting that word's offset gives candidate start positions. The candidates are
intersected with the posting lists of the next rarest words, and the few that remain are verified
against the text. Only built-in DataFrame functions are used, so no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cratebook.llm.documents import tokenize_words, row_key, text_or_empty
from cratebook.operators.columns import with_columns_once
from cratebook.operators.joins import broadcast_if_small, lookup
from cratebook.sources.scratch import materialize, tidy

# Posting lists are intersected within chunks of this many words, which avoids a quadratic join
# when a long document repeats the same word.
_CHUNK_WORDS = 64


def _doc_hash() -> Column:
    # The index stores documents and terms as hashes. A collision only adds a candidate to verify.
    return xxhash64(row_key()).alias("doc")


def _chunk_index(position: Column) -> Column:
    return floor(position / _CHUNK_WORDS).cast("int")


def build_postings(docs: DataFrame) -> DataFrame:
    """Build the index (`term`, `doc`, `position`), which can be stored and reused per benchmark."""
    texts = docs.select(_doc_hash(), text_or_empty().alias("text"))
    words = texts.select(
        "doc", posexplode(tokenize_words("text")).alias("position", "word")
    )
    return words.select(F.hash("word").alias("term"), "doc", "position")


def find_matches(
    docs: DataFrame,
    postings: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    slop: int = 2,
    probes: int = 2,
) -> DataFrame:
    """Return all benchmark window matches as `row_key`, `item_id`, `start`, `length` and `gaps`.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. It
    matches where its words appear in order with at most `slop` intervening words in total. `gaps`
    counts the intervening words and is 0 for an exact match. `probes` is the number of posting
    lists intersected per window; it affects only performance.
    """
    if window < 1 or probes < 1 or not 0 <= slop <= _CHUNK_WORDS // 2:
        raise ValueError(
            f"need window >= 1, probes >= 1 and slop from 0 to {_CHUNK_WORDS // 2}"
        )
    item_windows = _benchmark_windows(benchmark, window)
    phrases = materialize(
        item_windows.select("phrase")
        .distinct()
        .withColumn("query", monotonically_increasing_id())
    )
    queries = materialize(_rarest_terms(phrases, postings, probes))
    candidates = materialize(_intersect_postings(postings, queries, probes, slop))
    matches = _verify_candidates(docs, candidates, phrases, window, slop)
    return lookup(matches, item_windows.distinct(), ["phrase"], "inner").select(
        "row_key",
        "item_id",
        "start",
        "length",
        (col("length") - size("phrase")).alias("gaps"),
    )


@tidy
def contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, slop: int = 2
) -> DataFrame:
    """Measure each document's overlap with a benchmark that has `item_id` and `text` columns.

    Returns one row per input row, with `doc_id`, `n_words`, `n_hit` (words covered by an exact
    window match), `items` (sorted IDs of items with an exact match), `contaminated` (`n_hit` > 0),
    `near_items` (items that match only with gaps; see `find_matches`) and `row_key`.

    Null and empty texts in either table have no words. Duplicate documents get identical results.
    Documents with a null or non-unique ID are evaluated on their own text, whatever its length.
    Duplicate items count once. An item with a null ID contributes to `n_hit` but is not listed.
    """
    postings = materialize(build_postings(docs))
    matches = find_matches(docs, postings, benchmark, window=window, slop=slop)

    is_exact = col("gaps") == 0
    end = col("start") + col("length")
    preceding_rows = (
        Window.partitionBy("row_key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = end - greatest(
        "start", F.max(when(is_exact, end)).over(preceding_rows)
    )
    hits = matches.withColumn("fresh", when(is_exact, greatest(newly_covered, lit(0))))
    doc_stats = hits.groupBy("row_key").agg(
        F.sum("fresh").alias("n_hit"),
        collect_set(when(is_exact, col("item_id"))).alias("items"),
        collect_set("item_id").alias("all_items"),
    )

    word_counts = docs.select(
        row_key(), size(tokenize_words(text_or_empty())).cast("long").alias("n_words")
    )
    n_hit = coalesce("n_hit", lit(0))
    return lookup(word_counts, doc_stats, ["row_key"]).select(
        "row_key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce(sort_array("items"), array()).alias("items"),
        (n_hit > 0).alias("contaminated"),
        coalesce(sort_array(array_except("all_items", "items")), array()).alias(
            "near_items"
        ),
        "row_key",
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Explode items into sliding windows, returning `item_id` and `phrase` (an array of words)."""
    items = benchmark.select("item_id", tokenize_words(text_or_empty()).alias("words"))
    positions = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    starts = items.filter(size("words") > 0).withColumn("first", explode(positions))
    return starts.select(
        "item_id", F.slice("words", col("first"), window).alias("phrase")
    )


def _rarest_terms(
    phrases: DataFrame, postings: DataFrame, num_probes: int
) -> DataFrame:
    """Select `probes` per `query`: the terms with the shortest posting lists, and their offsets."""
    words = phrases.select("query", posexplode("phrase").alias("offset", "word"))
    terms = words.select("query", "offset", F.hash("word").alias("term"))
    distinct_terms = broadcast_if_small(terms.select("term").distinct())
    term_counts = (
        postings.join(distinct_terms, "term", "left_semi").groupBy("term").count()
    )
    probe = struct(coalesce("count", lit(0)).alias("count"), "term", "offset")
    rarest = F.slice(sort_array(collect_list(probe)), 1, num_probes)
    return (
        lookup(terms, term_counts, ["term"])
        .groupBy("query")
        .agg(rarest.alias("probes"))
    )


def _intersect_postings(
    postings: DataFrame, queries: DataFrame, probes: int, slop: int
) -> DataFrame:
    """Find each (`query`, `doc`, `origin`) where all probes are within `slop` of their offsets."""

    def get_probe(rank: int) -> Column:
        return coalesce(get("probes", rank), get("probes", 0))

    anchors = broadcast_if_small(queries.withColumn("term", get_probe(0)["term"]))
    origin = (col("position") - get_probe(0)["offset"]).alias("origin")
    candidates = postings.join(anchors, "term").select("query", "probes", "doc", origin)

    chunk_range = sequence(
        _chunk_index(col("position") - slop), _chunk_index(col("position") + slop)
    )
    for rank in range(1, probes):
        probe_terms = broadcast_if_small(
            queries.select(get_probe(rank)["term"].alias("term")).distinct()
        )
        probe_postings = postings.join(probe_terms, "term", "left_semi").select(
            col("doc").alias("listed_doc"),
            "term",
            "position",
            explode(chunk_range).alias("stretch"),
        )
        expected_position = col("origin") + get_probe(rank)["offset"]
        join_condition = [
            col("doc") == col("listed_doc"),
            get_probe(rank)["term"] == col("term"),
            _chunk_index(expected_position) == col("stretch"),
            F.abs(col("position") - expected_position) <= slop,
        ]
        candidates = candidates.join(probe_postings, join_condition, "left_semi")
    return candidates.filter(col("origin") >= 0).drop("probes").distinct()


def _extract_chunks(docs: DataFrame, starts: DataFrame, overlap: int) -> DataFrame:
    """Return `row_key` and `words` for each `doc` and chunk index (`stretch`) in `starts`.

    Each chunk is extended by the `overlap` words that follow it.
    """

    def slice_chunk(chunk_idx: Column) -> Column:
        words = F.slice("words", chunk_idx * _CHUNK_WORDS + 1, _CHUNK_WORDS + overlap)
        return struct(chunk_idx.alias("stretch"), words.alias("words"))

    doc_chunks = materialize(
        starts.groupBy("doc").agg(collect_set("stretch").alias("stretches"))
    )
    texts = docs.select(_doc_hash(), row_key(), text_or_empty().alias("text"))
    candidate_docs = texts.join(
        broadcast_if_small(doc_chunks.select("doc")), "doc", "left_semi"
    )
    tokenized = with_columns_once(
        candidate_docs.join(doc_chunks, "doc"), words=tokenize_words("text")
    )
    return tokenized.select(
        "doc", "row_key", inline(transform("stretches", slice_chunk))
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, phrases: DataFrame, window: int, slop: int
) -> DataFrame:
    """Return verified matches near the candidates as `row_key`, `phrase`, `start` and `length`.

    Each candidate is joined only to its own chunk of the text. Spark buffers all join output for
    an input row, so joining the full text would hold one copy in memory per candidate.
    """
    start = explode(sequence(greatest(col("origin") - slop, lit(0)), col("origin")))
    starts = candidates.select("query", "doc", start.alias("start"))
    starts = starts.withColumn("stretch", _chunk_index(col("start")))
    chunks = materialize(_extract_chunks(docs, starts, window + slop - 1))
    candidate_chunks = chunks.hint("merge").join(starts, ["doc", "stretch"])
    offset_in_chunk = col("start") % _CHUNK_WORDS
    passage = F.slice("words", offset_in_chunk + 1, size("phrase") + slop)
    passages = (
        lookup(candidate_chunks, phrases, ["query"], "inner")
        .filter(get("words", offset_in_chunk) == get("phrase", 0))
        .select("row_key", "phrase", "start", passage.alias("passage"))
        .distinct()
    )
    with_length = passages.withColumn(
        "length", _match_length(col("passage"), col("phrase"))
    )
    return with_length.filter(isnotnull("length")).drop("passage")


def _match_length(passage: Column, phrase: Column) -> Column:
    """Return the length of the shortest passage prefix with `phrase` as a subsequence, or null."""

    def match_next_word(consumed: Column, word: Column) -> Column:
        distance = array_position(F.slice(passage, consumed + 1, size(passage)), word)
        return when(distance > 0, consumed + distance.cast("int"))

    return aggregate(phrase, lit(0), match_next_word)
