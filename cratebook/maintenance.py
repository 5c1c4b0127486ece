"""Maintenance commands for output tables. They use the same calling convention as jobs."""

from pyspark.sql import DataFrame, SparkSession

from cratebook.errors import InputError
from cratebook.sources.tables import Table
from cratebook.sources.workspace import Workspace


def _known(table: Table, commit: int | None) -> int | None:
    if commit and commit not in [existing.number for existing in table.commits()]:
        raise InputError(f"{table.path} has no commit {commit}")
    return commit


def show_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    table: str,
    commit: int | None = None,
) -> DataFrame:
    """Read an output table at its latest version, or as of the given commit."""
    output_table = Workspace(spark, data_dir, out_dir).open(table)
    return output_table.read(_known(output_table, commit))


def table_history(
    spark: SparkSession, data_dir: str, out_dir: str, *, table: str
) -> DataFrame:
    """List an output table's completed commits and their folders, newest first."""
    output_table = Workspace(spark, data_dir, out_dir).open(table)
    rows = [
        (*commit, output_table.folder(commit))
        for commit in reversed(output_table.commits())
    ]
    return spark.createDataFrame(
        rows, "commit long, kind string, label string, folder string"
    )


def restore_table(
    spark: SparkSession, data_dir: str, out_dir: str, *, table: str, commit: int
) -> DataFrame:
    """Restore an output table to its state as of an earlier commit.

    For `sheet_rows` and `artwork_map`, commit 0 is the original input table. A restore creates a
    new commit, so it can be rolled back in the same way.
    """
    output_table = Workspace(spark, data_dir, out_dir).open(table)
    return output_table.restore(_known(output_table, commit))


COMMANDS = {
    command.__name__: command for command in (show_table, table_history, restore_table)
}
