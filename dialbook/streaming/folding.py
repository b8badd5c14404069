"""Letting each conversation change a stored table exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from dialbook.files import Location
from dialbook.functions.dates import month_start
from dialbook.operators.staging import materialized
from dialbook.sinks.ledger import Ledger
from dialbook.sinks.table import KeyedTable
from dialbook.streaming.feeds import TriggerConfig, run_stream


def merge_conversation_stream(
    stream: DataFrame,
    state: Location,
    pace: TriggerConfig,
    table: KeyedTable,
    summarise: Callable[[DataFrame], DataFrame],
    changes_from: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Per batch, ``summarise`` the conversations not seen before and merge ``changes_from`` that summary.

    ``stream`` has ``id`` and ``data_conversa``. A replayed batch is skipped if the table has it, and
    otherwise finds the same conversations new as it did the first time. Returns the table.
    """
    stream = stream.withColumn("month", month_start("data_conversa"))
    seen = Ledger(state / "seen", stream.schema, ["id"], "month")

    def fold(rows: DataFrame, batch: int) -> None:
        if table.has_batch(batch):
            return
        # Once stored, the summary has a known size, and a small one looks up its rows without a shuffle.
        with materialized(summarise(seen.admit(rows, batch))) as summary:
            table.merge(changes_from(summary), batch)

    run_stream(stream, state, pace, fold)
    return table.read()
