"""Sheet sink that writes spreadsheet-compatible CSV files with a header row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from dialbook.sinks.versions import VersionedOutput
from dialbook.sources.csv_files import CSV_DIALECT, read_text_table

TAB_COLUMN = "tab"
CURRENT = "CURRENT"

# Multiline CSV files are not splittable on read, so cap the number of rows per file.
_ROWS_PER_FILE = 1_000_000


class Sheet(VersionedOutput):
    """A table of string columns, optionally partitioned into one folder per tab.

    For non-Spark readers, the ``CURRENT`` pointer file names the folder containing the current CSV files.
    """

    def replace(
        self, df: DataFrame, *, tabbed: bool = False, order_by: str | None = None
    ) -> int:
        """Overwrite the sheet with ``df`` and return the row count. Empty input leaves the sheet unchanged.

        If ``tabbed``, rows are partitioned by ``TAB_COLUMN``. The ``order_by`` column sorts the rows within
        each file. Neither column is written to the CSV. Rows are counted during the write, so checking for
        empty input does not need a second pass.
        """
        version = self.version + 1
        partition_columns = [TAB_COLUMN] if tabbed else []
        with self._new_folder() as folder:
            row_count = write_csv(df, folder.path, partition_columns, order_by)
        if row_count:
            header = [
                name
                for name in df.columns
                if name not in (*partition_columns, order_by)
            ]
            self._commit(version, [folder.name], header=header, rows=row_count)
            (self.location / CURRENT).update_text(f"{folder.name}\n")
        else:
            folder.discard()
        return row_count

    def read(self, tab: str | int | None = None) -> DataFrame:
        """Read the whole sheet, or a single tab without scanning the others."""
        manifest = self.current()
        folder = self._path(*manifest["folders"])
        path = folder if tab is None else f"{folder}/{TAB_COLUMN}={tab}"
        return read_text_table(self.spark, path, manifest["header"], line_end="\n")


def write_csv(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str] = (),
    order_by: str | None = None,
) -> int:
    """Write a DataFrame of strings to a new folder as CSV files with headers, and return the row count."""
    observation = Observation()
    df = df.observe(observation, count("*").alias("rows"))
    if order_by:
        df = df.sortWithinPartitions(*partition_columns, order_by).drop(order_by)
    writer = df.write.partitionBy(*partition_columns).options(
        **CSV_DIALECT, lineSep="\n", quoteAll=True, emptyValue=""
    )
    writer.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(path)
    return observation.get["rows"]
