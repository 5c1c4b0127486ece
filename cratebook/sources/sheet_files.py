"""Reader for sheets stored as one CSV file each, with eleven cells per record and no IDs.

Spark's CSV reader skips empty lines, which would shift row positions, and reads each multiline CSV
file in a single task. Files are therefore read as text lines, which keeps them splittable. A line
starts a new record if it is preceded by an even number of quotes in its file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    struct,
    transform,
    when,
)

from cratebook.functions import cells, csv_lines
from cratebook.operators.columns import with_columns_once
from cratebook.operators.ordering import OrderedGroups, concat_in_order
from cratebook.sources.schemas import SHEET_CELLS
from cratebook.sources.scratch import materialize

# Spreadsheets have fewer rows than this, so row IDs can be derived from sheet ID and position.
MAX_SHEET_ROWS = 10**7
# Limit sheet IDs to eleven digits so that the derived row IDs fit in 64 bits.
_SHEET_ID = r"\A(?:0|[1-9][0-9]{0,10})(?=\.csv\z)"
_CELL_AFTER_COMMA = r',("(?:[^"]++|"")*+"|[^,"]*+)'


def read_sheet_files(
    spark: SparkSession, folder: str, header: bool = True
) -> DataFrame:
    """Read `<sheet_id>.csv` files as sheet rows with deterministic row IDs.

    Short records are padded and empty lines become blank rows. The job fails, reporting the file
    name, on an invalid file name, a stray quote, a non-blank cell after the eleventh, or a sheet
    that exceeds its row ID range.
    """
    records = _read_records(spark, folder).withColumn(
        "position", col("record_no") - int(header)
    )
    raw_cells = regexp_extract_all(concat(lit(","), "text"), lit(_CELL_AFTER_COMMA), 1)
    parsed = with_columns_once(records.filter(col("position") > 0), raw=raw_cells)
    unquoted = transform(
        "raw", lambda cell: csv_lines.decode(regexp_replace(cell, r'\A"|"\z', ""))
    )
    parsed = parsed.withColumn("cells", unquoted)

    sheet_id = regexp_substr("file", lit(_SHEET_ID)).cast("long")
    extra = F.slice("cells", len(SHEET_CELLS) + 1, array_size("cells"))
    error_message = (
        when(sheet_id.isNull(), "isn't named after a sheet id")
        .when(array_join("raw", ",") != col("text"), "has a stray quote")
        .when(
            ~cells.is_blank(array_join(extra, "")),
            "has a record of more than eleven cells",
        )
        .when(col("position") >= MAX_SHEET_ROWS, "has more rows than a sheet can have")
    )
    validated_id = when(error_message.isNull(), sheet_id).otherwise(
        raise_error(concat_ws(" ", "file", error_message))
    )
    return materialize(
        parsed.withColumn("sheet_id", validated_id).select(
            (col("sheet_id") * MAX_SHEET_ROWS + col("position")).alias("row_id"),
            "sheet_id",
            *[
                cells.stored(get("cells", i)).alias(name)
                for i, name in enumerate(SHEET_CELLS)
            ],
        )
    )


def _read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV records as `file`, 1-based `record_no` and `text` without the line terminator."""
    lines = spark.read.text(folder, lineSep="\n").select(
        col("_metadata.file_name").alias("file"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "line"
        ),
        "value",
        regexp_count("value", lit('"')).alias("quotes"),
    )
    starts_record = (col("quotes_so_far") - col("quotes")) % 2 == 0
    numbered = (
        OrderedGroups.of(lines, ["file"], ["line"])
        .with_running_sum("quotes_so_far", col("quotes"))
        .with_running_sum("record_no", starts_record.cast("int"))
    )
    text = regexp_replace(concat_in_order("value", "line", "\n"), r"\r\z", "")
    return numbered.rows.groupBy("file", "record_no").agg(text.alias("text"))
