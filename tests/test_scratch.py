"""Tests for cleanup of the temporary files that operators write to the shared directory."""

from pathlib import Path
from urllib.parse import urlparse

from cratebook.sources.scratch import materialize, temporary_steps, tidy


def test_multipart_result_outlives_intermediates_and_is_deleted_on_context_exit(spark):
    intermediate_files = []

    def get_input_files(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    def materialize_and_split(df):
        materialized_df = materialize(df)
        intermediate_files.extend(get_input_files(materialized_df))
        return [materialized_df.filter("id < 4"), materialized_df.filter("id >= 4")]

    with temporary_steps(spark):
        result_df = tidy(materialize_and_split)(spark.range(10))
        assert intermediate_files and not any(map(Path.exists, intermediate_files))
        assert sorted(row.id for row in result_df.collect()) == list(range(10))
        result_files = get_input_files(result_df)
    assert result_files and not any(map(Path.exists, result_files))
