"""Unattended publishing with settings validation, exit codes and a persistent run log."""

import logging
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from dialbook.files import Journal, Location
from dialbook.plans.contacts import contact_list
from dialbook.publishing.publish import refresh_sheet
from dialbook.publishing.render import render_text
from dialbook.publishing.stored_query import run_stored_query
from dialbook.rules import USED, Rules
from dialbook.sinks.sheet import Sheet
from dialbook.sources.tables import Source

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = """
    run_no INT, finished_at TIMESTAMP, outcome STRING, exit_code INT, rows_built BIGINT,
    column_names STRING, target_rows BIGINT, target_used BIGINT, message STRING
"""


@dataclass(frozen=True)
class PublishSettings:
    """Settings for publishing the result of ``query_file`` if set, otherwise the contact list for ``rules``."""

    source: Source | None = None
    target: str | None = None
    rules: Rules | None = None
    query_file: str | None = None
    run_log: str | None = None

    def check(self) -> None:
        """Raise a ``ValueError`` listing any missing required settings."""
        required = {
            "source": self.source,
            "target": self.target,
            "as-of date": self.rules or self.query_file,
        }
        missing = [name for name, value in required.items() if not value]
        if missing:
            raise ValueError(f"missing setting: {', '.join(missing)}")


@dataclass(frozen=True)
class RunResult:
    """The outcome of a run: 'published', 'empty' or 'failed'. Only 'published' modifies the target."""

    outcome: str
    message: str
    rows_built: int | None = None
    column_names: str | None = None

    @property
    def exit_code(self) -> int:
        return int(self.outcome == "failed")


def run_publish(spark: SparkSession, settings: PublishSettings) -> RunResult:
    """Run the publish job. Publishing errors are logged and reported in the result instead of being raised."""
    try:
        result = _attempt_publish(spark, settings)
    except Exception as error:
        log.exception("Publishing failed; the target keeps its previous content")
        result = RunResult(
            "failed", f"{type(error).__name__}: {error}".partition("\n")[0]
        )
    if settings.run_log:
        _record_run(spark, settings, result)
    return result


def read_run_log(spark: SparkSession, run_log: str) -> DataFrame:
    """Return one row per recorded run, including the target's row counts after that run."""
    return spark.read.schema(RUN_LOG_SCHEMA).json(run_log)


def _attempt_publish(spark: SparkSession, settings: PublishSettings) -> RunResult:
    settings.check()
    if settings.query_file:
        df = run_stored_query(
            spark,
            settings.source,
            settings.query_file,
            settings.rules and settings.rules.as_of,
        )
    else:
        df = contact_list(spark, settings.source, settings.rules)
    row_count = refresh_sheet(Sheet(Location(spark, settings.target)), render_text(df))
    if not row_count:
        return RunResult("empty", "no rows; the target was left alone", 0)
    return RunResult(
        "published", f"{row_count} rows published", row_count, ",".join(df.columns)
    )


def _record_run(
    spark: SparkSession, settings: PublishSettings, result: RunResult
) -> None:
    record = {
        **asdict(result),
        **_audit_target(spark, settings.target),
        "exit_code": result.exit_code,
        "finished_at": datetime.now(UTC).isoformat(),
    }
    journal = Journal(Location(spark, settings.run_log))
    run_number = len(journal) + 1
    journal.write(run_number, {"run_no": run_number, **record})


def _audit_target(spark: SparkSession, target: str | None) -> dict[str, int]:
    """Return the target's current row counts, or an empty dict if it cannot be read."""
    if not target:
        return {}
    try:
        sheet = Sheet(Location(spark, target))
        if not sheet.exists():
            return {"target_rows": 0, "target_used": 0}
        df = sheet.read()
        is_used = col("USO") == USED if "USO" in df.columns else lit(False)
        return (
            df.agg(
                count("*").alias("target_rows"), count_if(is_used).alias("target_used")
            )
            .first()
            .asDict()
        )
    except Exception:
        log.exception(
            "The target cannot be read; the run is recorded without its counts"
        )
        return {}
