"""Licence detection using an exact set-containment join between text blocks and templates.

Tokens are word bigrams, so scattered occurrences of a notice's words don't match. They are sorted
by ascending corpus frequency. A block that meets the containment threshold for a template must
share a prefix token with it, so only prefixes are joined; length and positional filters then leave
few candidate pairs to intersect. Only DataFrame functions are used, and the texts are read once
and never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_max,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from cratebook.llm.documents import tokenize_words, row_key, text_or_empty
from cratebook.operators.joins import literal_table
from cratebook.sources.scratch import materialize, tidy

LabelledTexts = Sequence[tuple[str, str]]

# (label, phrase) pairs. A phrase matches wherever its words appear consecutively.
PHRASES: LabelledTexts = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# (label, template) pairs with the standard wording of each licence notice.
TEMPLATES: LabelledTexts = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", "under the terms of the GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    ("reserved", "All rights reserved"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Limit the total length of phrases and templates so that they are safe to broadcast.
_MAX_CHARACTERS = 2_000_000


@tidy
def scan_licenses(
    docs: DataFrame,
    *,
    phrases: LabelledTexts = PHRASES,
    templates: LabelledTexts = TEMPLATES,
    percent: int = 80,
    stride: int = 32,
) -> DataFrame:
    """Label each document with the licences it mentions or quotes.

    Blocks of 2 * `stride` tokens start every `stride` words, so any notice of up to `stride` tokens
    fits in one block. A block matches if it contains `percent`% of a template's distinct tokens.

    Returns one row per input row with `doc_id` and `n_words`; `n_phrases`, `first_word`,
    `last_word` and `phrase_labels`, which summarise phrase matches and their start positions;
    `blocks`, the `start`, `label` and `containment` of each template match; `labels` from both
    match types; and `score`, the highest containment, or 0 if no template matches.

    Null and empty texts have no words or labels. Duplicate rows get identical results. Rows with a
    null or duplicate id are matched on their own text. Text length is not limited.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, got {percent}")
    if sum(len(text) for _, text in [*phrases, *templates]) > _MAX_CHARACTERS:
        raise ValueError(
            f"phrases and templates may have {_MAX_CHARACTERS} characters in all"
        )
    phrase_tokens = _tokenize_labelled_texts(docs.sparkSession, phrases)
    template_tokens = _tokenize_labelled_texts(docs.sparkSession, templates)
    if (
        not phrase_tokens.union(template_tokens)
        .filter(~size("tokens").between(1, stride))
        .isEmpty()
    ):
        raise ValueError(
            f"phrases and templates need from 2 to {stride + 1} words at this stride"
        )

    vocabulary = (
        phrase_tokens.union(template_tokens)
        .select(explode("tokens").alias("token"))
        .distinct()
    )
    scanned = materialize(_scan(docs, vocabulary))
    hits = scanned.filter("wanted").select("row_key", "position", "token")
    blocks = (
        _find_template_matches(hits, template_tokens, percent, stride)
        .groupBy("row_key")
        .agg(
            sort_array(collect_set(struct("start", "label", "containment"))).alias(
                "blocks"
            )
        )
    )
    word_counts = scanned.filter(col("position") == 0).select("row_key", "n_words")
    joined = word_counts.join(
        _find_phrase_matches(hits, phrase_tokens), "row_key", "left"
    ).join(blocks, "row_key", "left")
    filled = joined.withColumns(
        {c: coalesce(c, array()) for c in ("phrase_labels", "blocks")}
    )
    return filled.select(
        "row_key.doc_id",
        "n_words",
        coalesce("n_phrases", lit(0)).alias("n_phrases"),
        "first_word",
        "last_word",
        "phrase_labels",
        "blocks",
        sort_array(array_union("phrase_labels", "blocks.label")).alias("labels"),
        coalesce(array_max("blocks.containment"), lit(0.0)).alias("score"),
    )


def _token_at(position: Column) -> Column:
    """Return the bigram starting at `position` in the `words` column, or null at the last word."""
    return concat(get("words", position), lit(" "), get("words", position + 1))


def _tokenize_labelled_texts(
    spark: SparkSession, labelled_texts: LabelledTexts
) -> DataFrame:
    """Return each text's index (`number`), `label` and `tokens`, preserving token order."""
    indexed_texts = [(index, *entry) for index, entry in enumerate(labelled_texts)]
    table = literal_table(spark, indexed_texts, "number int, label string, text string")
    tokens = array_compact(transform("words", lambda _, position: _token_at(position)))
    return table.withColumn("words", tokenize_words("text")).select(
        "number", "label", tokens.alias("tokens")
    )


def _scan(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the positions of vocabulary tokens, flagged `wanted`, plus position 0 of every row."""
    tokenized = docs.select(row_key(), tokenize_words(text_or_empty()).alias("words"))
    positions = sequence(lit(0), greatest(size("words") - 2, lit(0)))
    tokens = tokenized.withColumn("position", explode(positions)).select(
        "row_key",
        size("words").cast("long").alias("n_words"),
        col("position").cast("long"),
        _token_at(col("position")).alias("token"),
    )
    flagged = tokens.join(
        broadcast(vocabulary.withColumn("wanted", lit(True))), "token", "left"
    )
    return flagged.filter(col("wanted") | (col("position") == 0))


def _find_phrase_matches(hits: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find exact phrase matches and aggregate them by document."""
    exploded_tokens = posexplode("tokens").alias("offset", "token")
    phrase_tokens = phrases.select(
        "number", "label", size("tokens").alias("size"), exploded_tokens
    )
    start = (col("position") - col("offset")).alias("start")
    candidates = hits.join(broadcast(phrase_tokens), "token").groupBy(
        "row_key", "number", "label", "size", start
    )
    matches = candidates.agg(size(collect_set("offset")).alias("found")).filter(
        "found = size"
    )
    return matches.groupBy("row_key").agg(
        count("*").alias("n_phrases"),
        F.min("start").alias("first_word"),
        F.max("start").alias("last_word"),
        sort_array(collect_set("label")).alias("phrase_labels"),
    )


def _find_template_matches(
    hits: DataFrame, templates: DataFrame, percent: int, stride: int
) -> DataFrame:
    """Return `row_key`, `start`, `label` and `containment` for each block-template match."""
    frequencies = broadcast(materialize(hits.groupBy("token").count()))
    sort_key = struct(coalesce("count", lit(0)).alias("count"), "token")
    tokens_by_frequency = sort_array(collect_set(sort_key))["token"]

    template_sets = materialize(
        templates.select("number", "label", explode("tokens").alias("token"))
        .join(frequencies, "token", "left")
        .groupBy("number", "label")
        .agg(tokens_by_frequency.alias("template"))
        .withColumn("needed", ceil(size("template") * percent / 100).cast("int"))
    )
    min_overlap = template_sets.agg(F.min("needed")).first()[0] or 1

    block_index = floor(col("position") / stride)
    covering_blocks = sequence(greatest(block_index - 1, lit(0)), block_index)
    blocks = (
        hits.join(frequencies, "token")
        .withColumn("block_number", explode(covering_blocks))
        .groupBy("row_key", (col("block_number") * stride).alias("start"))
        .agg(tokens_by_frequency.alias("block"))
        .filter(size("block") >= min_overlap)
    )

    def explode_prefixes(
        token_sets: DataFrame, column: str, required_overlap: Column
    ) -> DataFrame:
        prefix = F.slice(column, 1, size(column) - required_overlap + 1)
        return token_sets.select("*", posexplode(prefix).alias(f"in_{column}", "token"))

    template_prefixes = broadcast(
        explode_prefixes(template_sets, "template", col("needed"))
    )
    length_filter = size("block") >= col("needed")
    max_overlap = least(
        size("block") - col("in_block"), size("template") - col("in_template")
    )
    candidates = explode_prefixes(blocks, "block", lit(min_overlap)).join(
        template_prefixes, "token"
    )
    overlap = array_intersect("template", "block")
    # A pair can join on several tokens. Deduplicate by keeping only its first shared token.
    is_match = (get(overlap, 0) == col("token")) & (size(overlap) >= col("needed"))
    return candidates.filter(
        length_filter & (max_overlap >= col("needed")) & is_match
    ).select(
        "row_key",
        "start",
        "label",
        (size(overlap) / size("template")).alias("containment"),
    )
