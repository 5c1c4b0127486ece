"""Tests for limiting how often sheet cells are shuffled during write-back."""

from cratebook.operators import joins


def test_bloom_filters_have_no_false_negatives_even_when_saturated(spark, monkeypatch):
    df = spark.range(3000)
    keys_df = spark.range(0, 3000, 10).selectExpr("int(id) AS id")
    for num_words, max_rows in ((1 << 20, 310), (4, 3000)):
        monkeypatch.setattr(joins, "_FILTER_WORDS", num_words)
        candidates_df = df.filter(joins.might_contain_key(keys_df, "id"))
        for filtered_df in (joins.bloom_prefilter(df, keys_df, ["id"]), candidates_df):
            ids = [row.id for row in filtered_df.collect()]
            assert (
                set(range(0, 3000, 10)) <= set(ids)
                and len(set(ids)) == len(ids) <= max_rows
            )
