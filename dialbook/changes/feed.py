"""Change feed helpers. Events can be late or duplicated, so they are ordered only by event time and change id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from dialbook.sinks.table import KeyedTable
from dialbook.sources.schemas import HOLDER_ATTRIBUTES


def is_delete() -> Column:
    """Return whether a change is a delete. All other operations carry the holder's full updated row."""
    return col("operacao") == "D"


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest row for each holder in the feed, with its ``revision`` and ``deleted`` flag.

    A revision is a struct of event time and change id, compared in that order.
    """
    revision = struct("alterado_em", "alteracao_id")
    row = struct(
        *HOLDER_ATTRIBUTES, revision.alias("revision"), is_delete().alias("deleted")
    )
    latest = changes.groupBy(col("cliente_id").alias("id")).agg(
        max_by(row, revision).alias("row")
    )
    return latest.select("id", "row.*")


def as_baseline_changes(holders: DataFrame) -> DataFrame:
    """Convert holder rows to the ``latest_changes`` schema, with a null revision that any change supersedes."""
    revision = lit(None).cast(
        "struct<alterado_em: timestamp_ntz, alteracao_id: bigint>"
    )
    return holders.withColumns({"revision": revision, "deleted": lit(False)})


def filter_newer_than_stored(changes: DataFrame, table: KeyedTable) -> DataFrame:
    """Drop ``changes`` whose holder already has the same or a newer revision in ``table``."""
    stored_revisions = table.read(matching=changes.select("id")).select(
        col("id").alias("_id"), col("revision").alias("_stored")
    )
    return changes.join(
        stored_revisions,
        (col("id") == col("_id")) & (col("revision") <= col("_stored")),
        "left_anti",
    )
