"""Readers for CSV files with a header row, such as spreadsheet exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    translate,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from dialbook.files import Location
from dialbook.operators.ordering import sum_preceding, with_running_columns
from dialbook.operators.staging import materialize

# Standard CSV: quotes are escaped by doubling; surrounding whitespace and backslashes are preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

TABLE_SUFFIXES = (".csv", ".txt")
_TAB_COLUMNS = ("aba", "linha", "celulas")


def read_text_table(
    spark: SparkSession,
    path: str,
    header: Sequence[str] | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files with a common header. All values are read as strings, and empty cells as ''.

    ``header`` and ``line_end`` are detected unless given.
    """
    reader = spark.read.options(**CSV_DIALECT, multiLine=True)
    column_names = header or reader.csv(path, lineSep=line_end).columns
    # Use positional column names because a header cell may contain any character.
    positional_names = [f"cell_{position}" for position in range(len(column_names))]
    schema = StructType([StructField(name, StringType()) for name in positional_names])
    return (
        reader.csv(path, schema, lineSep=line_end)
        .select(*positional_names)
        .fillna("")
        .toDF(*column_names)
    )


def tab_folder(name: Column) -> Column:
    """Encode any tab name as an ASCII workbook folder name that is safe for file systems and URLs."""
    escaped = translate(replace(url_encode(name), lit("*"), lit("%2A")), "%", "~")
    return concat(lit("tab="), when(name == "", "~").otherwise(escaped))


def read_csv_tabs(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's UTF-8 CSV records as tab name (``aba``), 1-based row number (``linha``) and cells (``celulas``).

    A tab is a file ``NAME.csv`` or ``NAME.txt``, or a ``tab_folder`` of such files. Spark's CSV reader would skip
    blank records, require a fixed column count, and read each file in a single task. Files are therefore read as
    lines, and a line starts a record if an even number of quotes precedes it. This requires standard quoting:
    literal quotes appear only inside quoted cells and are doubled.
    """
    paths = [folder] if Location(spark, folder).exists() else []
    file_glob = "*{" + ",".join(TABLE_SUFFIXES) + "}"
    text_df = spark.read.text(
        paths, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=file_glob
    )
    lines = materialize(
        text_df.select(
            "value",
            input_file_name().alias("file"),
            input_file_block_start().alias("block"),
            monotonically_increasing_id().alias("line"),
        )
    )
    partition_by = ["file"]
    order_by = ["block", "line"]
    quote_count = regexp_count("value", lit('"'))
    with_quote_counts = with_running_columns(
        lines, partition_by, order_by, {"quotes": sum_preceding(quote_count)}
    )
    ends_record = ((col("quotes") + quote_count) % 2 == 0).cast("int")
    indexed_df = with_running_columns(
        with_quote_counts,
        partition_by,
        order_by,
        {"earlier": sum_preceding(ends_record)},
        keys_like=lines,
    )
    record_text = array_join(
        sort_array(collect_list(struct(*order_by, "value")))["value"], "\n"
    )
    records = indexed_df.groupBy("file", "earlier").agg(
        regexp_replace(record_text, r"\r\z", "").alias("record")
    )
    return records.select(
        _parse_tab_name(col("file")), col("earlier") + 1, _parse_cells(col("record"))
    ).toDF(*_TAB_COLUMNS)


def _parse_tab_name(url: Column) -> Column:
    folder_tab, file_stem = (
        regexp_extract(url, pattern, 1)
        for pattern in (r"/tab=([^/]+)/[^/]+\z", r"([^/]*)\.\w+\z")
    )
    escaped = when(folder_tab == "", replace(file_stem, lit("+"), lit("%2B"))).when(
        folder_tab == "~", ""
    )
    return url_decode(escaped.otherwise(translate(folder_tab, "~", "%")))


def _parse_cells(record: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"') & cell.endswith('"'), unescaped).otherwise(
            cell
        )

    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(_CELL_PATTERN)), unquote
    )
