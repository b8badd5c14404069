"""Workbook sink: named tabs stored at stable paths as CSV files with headers."""

from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from dialbook.files import Location, RunFolder
from dialbook.sinks.sheet import write_csv
from dialbook.sources.csv_files import TABLE_SUFFIXES, read_text_table, tab_folder


class WorkbookTab:
    """A tab stored as standard CSV files: ``tab=NAME/part-00000.csv``, ``part-00001.csv`` and so on.

    Each refresh rewrites every file, so no stale rows remain. All files are staged first, then each is replaced
    atomically. Readers may see a partially refreshed multi-file tab during the swap, or until the next run if
    the swap is interrupted. A ``Sheet`` is replaced atomically as a whole, but has no stable path.
    """

    def __init__(self, workbook: Location, name: str):
        self._workbook = workbook
        self.location = (
            workbook / workbook.spark.range(1).select(tab_folder(lit(name))).first()[0]
        )

    def replace(self, text_df: DataFrame) -> int:
        """Overwrite the tab with ``text_df`` and return the row count. Empty input leaves the tab unchanged."""
        existing_names = _list_table_files(self.location)
        staging = RunFolder(self._workbook, "_draft")
        try:
            csv_folder = staging / "whole"
            row_count = write_csv(text_df, csv_folder.path)
            if row_count and len(_list_table_files(csv_folder)) < len(existing_names):
                csv_folder = _redistribute_to_files(
                    csv_folder, staging / "dealt", text_df.columns, len(existing_names)
                )
            new_names = (
                name
                for name in map("part-{:05d}.csv".format, count())
                if name not in existing_names
            )
            for part, name in zip(
                _list_table_files(csv_folder) if row_count else [],
                chain(existing_names, new_names),
            ):
                (csv_folder / part).move_over(self.location / name)
            return row_count
        finally:
            staging.discard()

    def read(self) -> DataFrame:
        return read_text_table(self.location.spark, self.location.path, line_end="\n")


def _list_table_files(folder: Location) -> list[str]:
    return [
        name
        for name in folder.names()
        if name.endswith(TABLE_SUFFIXES) and name[0] not in "._"
    ]


def _redistribute_to_files(
    source: Location, target: Location, header: list[str], num_files: int
) -> Location:
    """Repartition a smaller output to the previous file count, since readers may reference each file by name."""
    write_csv(
        read_text_table(source.spark, source.path, header, "\n").repartition(num_files),
        target.path,
    )
    header_line = ",".join('"' + name.replace('"', '""') + '"' for name in header)
    for i in range(len(_list_table_files(target)), num_files):
        (target / f"unfilled-{i}.csv").create_text(f"{header_line}\n")
    return target
