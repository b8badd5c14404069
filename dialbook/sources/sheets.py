"""Reader for manually maintained call sheets, which arrive as cell arrays with a header row per tab."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    min_by,
    transform,
    trim,
    when,
)

from dialbook.functions.text import upper_case
from dialbook.operators.joins import join_salted
from dialbook.sources.schemas import SHEET_ROWS
from dialbook.sources.tables import Source, open_tables

CALL_SHEET_COLUMNS = (
    "nome",
    "telefone",
    "cpf",
    "data_nascimento",
    "data_inicio_plano",
    "desconto_valor",
    "data_contato",
    "resultado",
    "observacao",
)


def sheet_read(
    spark: SparkSession,
    source: Source,
    columns: Sequence[str] = CALL_SHEET_COLUMNS,
    lenient: bool = False,
) -> DataFrame:
    """Read each tab's data rows, with one string column for each name in ``columns``.

    Column order varies by tab. Each column maps to the first header cell that exactly matches its
    uppercased name. The value is null if the tab lacks the column, and '' if the row lacks the cell.
    If ``lenient``, header matching ignores case and leading or trailing spaces.
    """
    rows = open_tables(spark, source)[SHEET_ROWS]
    header_cells = (
        transform("celulas", lambda cell: upper_case(trim(cell)))
        if lenient
        else col("celulas")
    )
    # Aggregating positions instead of the header's cells keeps the shuffle to a few numbers per tab.
    header_positions = (
        rows.withColumn("celulas", header_cells)
        .groupBy("aba")
        .agg(
            F.min("linha").alias("_header_row"),
            *(
                min_by(array_position("celulas", name.upper()), "linha")
                .cast("int")
                .alias(name)
                for name in columns
            ),
        )
    )
    cells = (
        when(col(name) > 0, coalesce(get("celulas", col(name) - 1), lit(""))).alias(
            name
        )
        for name in columns
    )
    joined_df = join_salted(rows, header_positions, ["aba"], spread_by="linha")
    return joined_df.filter(col("linha") > col("_header_row")).select(
        "aba", "linha", *cells
    )
