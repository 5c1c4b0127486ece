"""Reader for dumps stored as one JSON file each."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    regexp_extract,
    rpad,
    shiftrightunsigned,
    timestamp_add,
    to_timestamp_ntz,
    unix_seconds,
    when,
    xxhash64,
)

_FILE_NAME = (
    r"\A([0-9]{1,18})(?:_([0-9]{4}-[0-9]{2}-[0-9]{2})(?:T([0-9]{6}))?)?\.json\z"
)


def read_dump_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files such as `7.json`, `7_2024-07-01.json` or `7_2024-07-01T183000.json` as dumps.

    The name has the sheet id and the time of export. Without a time, that of the file's last change
    counts, in UTC. Any other name stops the job. A dump's id is a hash of its file's name.
    """
    files = spark.read.text(folder, wholetext=True).select(
        "value", "_metadata.file_name", "_metadata.file_modification_time"
    )

    def extract_group(index: int) -> Column:
        return regexp_extract("file_name", _FILE_NAME, index)

    error = raise_error(
        concat("file_name", lit(" isn't named after a sheet id and time"))
    )
    sheet_id = when(extract_group(1) != "", extract_group(1).cast("long")).otherwise(
        error
    )
    timestamp_text = concat_ws(" ", extract_group(2), rpad(extract_group(3), 6, "0"))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    modified_at = timestamp_add("SECOND", unix_seconds("file_modification_time"), epoch)
    exported_at = when(extract_group(2) == "", modified_at).otherwise(
        to_timestamp_ntz(timestamp_text, lit("yyyy-MM-dd HHmmss"))
    )
    return files.select(
        shiftrightunsigned(xxhash64("file_name"), 1).alias("dump_id"),
        sheet_id.alias("sheet_id"),
        exported_at.alias("exported_at"),
        col("value").alias("json_text"),
        lit(1).alias("parts"),
        lit(0).alias("entries_before"),
    )
