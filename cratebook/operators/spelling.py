"""Fuzzy string matching using signature-based joins instead of all-pairs comparison."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    bit_count,
    bit_xor,
    call_function,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    format_string,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    nullif,
    overlay,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cratebook.functions.cells import ColumnOrName
from cratebook.operators.columns import with_columns_once
from cratebook.operators.joins import (
    semi_join,
    anti_join,
    lookup,
    salted_lookup,
    repartition_for_fanout,
    tiled_join,
)
from cratebook.operators.sets import PAIR_KEYS, ceil_fraction
from cratebook.sources.scratch import materialize

_SIDES = ("left", "right")
# Most texts have a match at this similarity, and finding those needs only short prefixes.
_CLOSE_MATCH_RATIO = Fraction(3, 4)
# Prefixes are sized so that similar texts share this many tokens, which rarely happens by chance.
_MIN_SHARED_TOKENS = 3
# Each trigram of a text flips one bit in these 64-bit words. Two texts differ in at least as many
# trigrams as bits, which prunes nearly all false positives before the shuffle.
_MASK_COLUMNS = ("mask_0", "mask_1", "mask_2")
# The bitmap filter is cheap enough to allow large tiles, so few rows are replicated across tiles.
_TILE_SIZE = 16_384


def edit_distance_join(
    texts: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Return all pairs of distinct `text` values in a group that are at most `max_edits` apart.

    The result has one row per pair, with the keys, text_a, text_b and distance.
    """
    distance = levenshtein("text_a", "text_b", max_edits)
    scored_pairs = edit_candidates(texts, keys, max_edits).withColumn(
        "distance", distance
    )
    return scored_pairs.filter(col("distance") > 0).distinct()


def edit_candidates(texts: DataFrame, keys: Sequence[str], max_edits: int) -> DataFrame:
    """Return a superset of the text pairs within `max_edits` edits, possibly with duplicates.

    A text split into `max_edits` + 1 segments shares an intact segment with any match, at nearly
    the same position (Li et al., "Pass-Join", 2011). A segment such as 'Greatest Hits' may be too
    frequent to join on. Its texts are matched by their deletion variants instead (Bocek et al.,
    "Fast Similarity Search in Large Dictionaries", 2007), at a cost that depends on the length of
    a text but not on the number of other texts.
    """
    multi_text_groups = texts.groupBy(*keys).count().filter(col("count") > 1)
    texts = materialize(semi_join(texts, multi_text_groups, keys).select(*keys, "text"))
    segments = range(max_edits + 1)
    shorter = _substring_buckets(
        texts, keys, len(segments), [(0, segment, 0) for segment in segments]
    )
    # Some segment p is intact, with at most p edits before it and at most max_edits - p after it.
    probes = [
        (length_diff, segment, shift)
        for length_diff, segment in product(segments, segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    longer = _substring_buckets(texts, keys, len(segments), probes)

    estimated_variants = F.pow(F.max(F.length("text")), max_edits) / math.factorial(
        max_edits
    )
    bucket_stats = shorter.groupBy("bucket").agg(
        (count("*") > estimated_variants).alias("is_crowded")
    )
    hot_buckets = materialize(bucket_stats.filter("is_crowded"))
    if hot_buckets.isEmpty():
        return _join_on_buckets(shorter, longer, keys)
    hot_texts = (
        semi_join(longer, hot_buckets, ["bucket"]).select(*keys, "text").distinct()
    )
    variants = _deletion_buckets(hot_texts, max_edits)
    non_hot_rows = anti_join(shorter, hot_buckets, ["bucket"])
    return _join_on_buckets(non_hot_rows, longer, keys).union(
        _join_on_buckets(variants, variants, keys)
    )


def _substring_buckets(
    texts: DataFrame,
    keys: Sequence[str],
    num_segments: int,
    probes: Sequence[tuple[int, int, int]],
) -> DataFrame:
    """Hash one substring per probe: segment `piece` of a text `extra` shorter, offset by `shift`."""
    probe_columns = ("extra", "piece", "shift")
    probe = inline(array(*[struct(*map(lit, probe)) for probe in probes])).alias(
        *probe_columns
    )
    length = F.length("text") - col("extra")
    start, end = (
        floor(length * (col("piece") + i) / num_segments).cast("int") for i in (0, 1)
    )
    substring = F.substring("text", start + col("shift") + 1, end - start)
    bucket = xxhash64(*keys, length, "piece", substring)
    return texts.select("*", probe).select(*texts.columns, bucket.alias("bucket"))


def _deletion_buckets(texts: DataFrame, max_deletions: int) -> DataFrame:
    """Hash each variant of a text with up to `max_deletions` code points deleted into a bucket."""
    variants = repartition_for_fanout(texts).withColumns(
        {"rest": col("text"), "start": lit(1)}
    )
    position = col("at")
    # Deleting any character in a run of repeats gives the same text, so only try the first.
    is_run_start = F.substring("rest", position - 1, 1) != F.substring(
        "rest", position, 1
    )
    for _ in range(max_deletions):
        # Deleting at the position past the end is a no-op.
        variants = (
            variants.withColumn("at", explode(sequence("start", F.length("rest") + 1)))
            .filter((position == col("start")) | is_run_start)
            .withColumns(
                {"rest": overlay("rest", lit(""), position, 1), "start": position}
            )
        )
    return variants.select(*texts.columns, xxhash64("rest").alias("bucket"))


def _join_on_buckets(
    shorter: DataFrame, longer: DataFrame, keys: Sequence[str]
) -> DataFrame:
    pairs = lookup(
        longer.withColumnRenamed("text", "text_b"),
        shorter.withColumnRenamed("text", "text_a"),
        [*keys, "bucket"],
        "inner",
    )
    length_diff = F.length("text_b") - F.length("text_a")
    is_ordered = (length_diff > 0) | (
        (length_diff == 0) & (col("text_a") < col("text_b"))
    )
    return pairs.filter(is_ordered).select(*keys, "text_a", "text_b")


def trigrams(text: ColumnOrName) -> Column:
    """Return the text's distinct substrings of three code points."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(\P{Cs}..))"), 1))


def with_similarity(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Add `similarity`, the Jaccard index of two texts' trigrams, or null if neither has any."""
    tokenized = pairs.withColumns(
        {"_left": trigrams(left_col), "_right": trigrams(right_col)}
    )
    overlap = array_size(array_intersect("_left", "_right"))
    similarity = try_divide(
        overlap, array_size("_left") + array_size("_right") - overlap
    )
    return with_columns_once(tokenized, similarity=similarity).drop("_left", "_right")


def trigram_containment(left_col: str, right_col: str) -> Column:
    """Return the similarity of two names from 0 to 1, or null if either is empty.

    The score is the fraction of the shorter name's trigrams found in the other, so an addition such
    as '(Deluxe)' or another artist is not penalized. A typo can change most trigrams of a short
    name, so names within two edits score at least their normalized Levenshtein similarity.
    """
    left_trigrams, right_trigrams = (
        trigrams(format_string(" %s ", name)) for name in (left_col, right_col)
    )
    min_size = least(array_size(left_trigrams), array_size(right_trigrams))
    containment = try_divide(
        array_size(array_intersect(left_trigrams, right_trigrams)), min_size
    )
    edit_distance = nullif(levenshtein(left_col, right_col, 2), lit(-1))
    edit_similarity = 1 - try_divide(
        edit_distance, greatest(F.length(left_col), F.length(right_col))
    )
    return when(
        (col(left_col) != "") & (col(right_col) != ""),
        greatest(containment, edit_similarity),
    )


def nearest_by_trigrams(
    left: DataFrame, right: DataFrame, min_similarity: float
) -> DataFrame:
    """Match distinct `text` values, returning left_text, right_text and Jaccard `similarity`.

    The result always includes each left text's best matches, provided they reach `min_similarity`.
    Only texts without a close match are searched down to that threshold.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, got {min_similarity}"
        )

    def find_matches(texts: DataFrame, threshold: Fraction) -> DataFrame:
        candidates = trigram_candidates(texts, right, threshold)
        scored_pairs = with_similarity(candidates, "left_text", "right_text")
        return materialize(scored_pairs.filter(col("similarity") >= float(threshold)))

    min_threshold = Fraction(str(min_similarity))
    close_matches = find_matches(left, max(min_threshold, _CLOSE_MATCH_RATIO))
    if min_threshold >= _CLOSE_MATCH_RATIO:
        return close_matches
    unmatched = anti_join(
        left, close_matches.withColumnRenamed("left_text", "text"), ["text"]
    )
    return close_matches.union(find_matches(unmatched, min_threshold))


def _trigram_bit(word_index: int) -> Column:
    """Return the bit for `trigram` if it falls in the given word of the mask, otherwise 0."""
    trigram_hash = xxhash64("trigram")
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(trigram_hash, 64).cast("int")
    )
    return when(
        pmod(shiftright(trigram_hash, 6), len(_MASK_COLUMNS)) == word_index, bit
    ).otherwise(0)


def _passes_bitmap_filter(threshold: Fraction) -> Column:
    """Check whether the Hamming distance of a pair's masks allows it to reach the threshold."""
    hamming_distance = sum(
        bit_count(expr(f"left_{mask} ^ right_{mask}")) for mask in _MASK_COLUMNS
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    total_size = expr("bigint(left_size + right_size)")
    return hamming_distance <= total_size * float(max_diff_ratio) + 0.5


def trigram_candidates(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return distinct (left_text, right_text) candidates, including all that reach the threshold.

    Uses prefix and positional filtering: with trigrams ordered by ascending frequency, similar
    texts must share early trigrams and have enough remaining after them. The bitmap filter prunes
    pairs within the join task. Trigrams that are frequent on both sides are joined in tiles.
    """
    tagged_inputs = [
        texts.select(lit(side).alias("side"), "text")
        for side, texts in zip(_SIDES, (left, right), strict=True)
    ]
    texts = materialize(
        tagged_inputs[0]
        .union(tagged_inputs[1])
        .withColumn("id", monotonically_increasing_id())
    )
    tokens = with_columns_once(texts, trigrams=trigrams("text")).select(
        "side",
        "id",
        array_size("trigrams").alias("size"),
        explode("trigrams").alias("trigram"),
    )
    trigram_counts = materialize(tokens.groupBy("trigram").count())
    frequency_window = Window.partitionBy("id").orderBy("count", "trigram")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    masks = {
        mask: bit_xor(_trigram_bit(i)).over(full_window)
        for i, mask in enumerate(_MASK_COLUMNS)
    }
    prefixes = materialize(
        salted_lookup(tokens, trigram_counts, ["trigram"], "id", sizes=trigram_counts)
        .withColumns(
            {"after": col("size") - row_number().over(frequency_window), **masks}
        )
        .filter(
            col("after") >= ceil_fraction(col("size"), threshold) - _MIN_SHARED_TOKENS
        )
        .drop("count")
    )
    side_counts = [
        count_if(col("side") == side).alias(f"{side}_count") for side in _SIDES
    ]
    posting_sizes = materialize(
        prefixes.groupBy("trigram")
        .agg(*side_counts)
        .filter("left_count > 0 AND right_count > 0")
    )
    postings = salted_lookup(prefixes, posting_sizes, ["trigram"], "id", "inner")
    side_columns = ("id", "size", "after", *_MASK_COLUMNS)
    left_postings, right_postings = (
        postings.filter(col("side") == side).select(
            *posting_sizes.columns,
            *[col(name).alias(f"{side}_{name}") for name in side_columns],
        )
        for side in _SIDES
    )
    joined = tiled_join(
        left_postings,
        right_postings,
        ["trigram"],
        sizes=("left_count", "right_count"),
        salts=PAIR_KEYS,
        tile=_TILE_SIZE,
    ).withColumn(
        "needed",
        ceil_fraction(expr("left_size + right_size"), threshold / (1 + threshold)),
    )
    min_overlap = col("needed")
    pairs = (
        joined.filter(_passes_bitmap_filter(threshold))
        .filter(least("left_size", "right_size") >= min_overlap)
        .filter(least("left_after", "right_after") >= min_overlap - _MIN_SHARED_TOKENS)
        .groupBy(*PAIR_KEYS, "needed")
        .count()
        .filter(col("count") >= least(min_overlap, lit(_MIN_SHARED_TOKENS)))
    )
    for side in _SIDES:
        text_lookup = texts.select("id", "text").toDF(f"{side}_id", f"{side}_text")
        pairs = lookup(pairs, text_lookup, [f"{side}_id"])
    return pairs.select("left_text", "right_text")
