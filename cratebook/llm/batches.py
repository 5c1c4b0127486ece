"""Helpers for running NumPy text processing in Spark tasks on size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cratebook.sources.folders import Folder
from cratebook.sources.scratch import new_scratch_path

Columns = Mapping[str, pa.Array | np.ndarray | Sequence]

# Intermediate arrays use roughly 30x the memory of the input text.
SLICE_BYTES = 2 << 20
# Work done once per distinct word is cheaper when amortized over a whole Arrow batch.
BATCH_BYTES = 2 * SLICE_BYTES

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size if not already set."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    folder = Folder(spark, new_scratch_path(spark, "code"))
    folder.create("cratebook-code.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/cratebook-code.zip")
    _prepared_contexts.add(spark.sparkContext)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `size` bytes of `text` each, split on row boundaries."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        total = int(lengths.sum())
        slice_ids = (
            (np.cumsum(lengths) - lengths)
            * max(round(total / size), 1)
            // max(total, 1)
        )
        _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, count in zip(starts, counts, strict=True):
            yield batch.slice(start, count)


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `compute` to the Arrow batches of each partition.

    `compute` yields any number of output batches, each a mapping from column name to values.
    """
    prepare_workers(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    carry: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return one row per document: the pass-through `carry` columns, then the output of `func`.

    `func` receives a slice of complete texts, with nulls replaced by empty strings.
    """
    new_fields = StructType.fromDDL(schema)
    if conflicts := set(carry) & set(new_fields.names):
        raise ValueError(
            f"can't carry columns named like the result's: {sorted(conflicts)}"
        )
    df = docs.select(*dict.fromkeys([*carry, "text"]))
    df = df.withColumn("text", df["text"].cast("string"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_text_slices(batches, slice_bytes):
            yield {name: batch[name] for name in carry} | dict(
                func(batch["text"].fill_null(""))
            )

    return map_partitions(
        df, compute, StructType([*(df.schema[c] for c in carry), *new_fields])
    )


def assign_blocks(rows: DataFrame) -> DataFrame:
    """Add a unique `row` ID and a `block` ID that groups rows into blocks of bounded text size.

    The IDs depend on the input partitioning, so materialize the result before reusing it.
    """
    input_cols = rows.columns

    def assign_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        next_id = TaskContext.get().partitionId() << 33
        for batch in iter_text_slices(batches):
            ids = {
                "block": np.full(len(batch), next_id),
                "row": next_id + np.arange(len(batch)),
            }
            yield {name: batch[name] for name in input_cols} | ids
            next_id += len(batch)

    return map_partitions(
        rows,
        assign_ids,
        StructType([*rows.schema, *StructType.fromDDL("block long, row long")]),
    )
