"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession

from cratebook.session import settings_applied
from cratebook.sources.folders import Folder

# Upstream shuffle files are no longer needed once an intermediate result is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Paths of intermediate results written in each session's innermost `temporary_steps` block.
_temporary_paths: dict[SparkSession, list[str]] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cratebook-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{shared_folder(spark)}/cratebook/{prefix}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique intermediate result path, cleaned up by any enclosing `temporary_steps`."""
    path = new_scratch_path(spark, "step")
    _temporary_paths.get(spark, []).append(path)
    return path


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the rows to the checkpoint directory and read them back, using `spark` if provided.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, a Parquet table
    supports downstream column pruning and gives the planner accurate size statistics.
    """
    spark = spark or rows.sparkSession
    path = new_intermediate_path(spark)
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results that the session materialized in this block.

    Blocks can be nested. A job's result may depend on these files, so consume or save it before
    exiting. Output tables are not affected.
    """
    outer_paths = _temporary_paths.get(spark)
    _temporary_paths[spark] = []
    try:
        yield
    finally:
        written_paths = _temporary_paths.pop(spark)
        if outer_paths is not None:
            _temporary_paths[spark] = outer_paths
        for path in written_paths:
            Folder(spark, path).remove()


def tidy(
    operator: Callable[..., DataFrame | list[DataFrame]],
) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result eagerly and delete its intermediates.

    Use for operators whose intermediate data is much larger than their result. Each step's shuffle
    files are deleted as soon as it is written, so peak disk usage depends on the largest step
    rather than the sum of all steps. If the final step is the largest, the operator can return a
    list of DataFrames, which are materialized sequentially and unioned.
    """

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        with temporary_steps(spark), settings_applied(spark, _SHUFFLE_CLEANUP_SETTINGS):
            result = operator(rows, *args, **kwargs)
            parts = list(
                map(materialize, result if isinstance(result, list) else [result])
            )
            result_paths = [_temporary_paths[spark].pop() for _ in parts]
        _temporary_paths.get(spark, []).extend(result_paths)
        return reduce(DataFrame.union, parts)

    return wrapper
