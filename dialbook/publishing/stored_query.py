"""Run analyst-maintained SQL files and publish their results."""

import re
from datetime import date
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dialbook.files import Location
from dialbook.publishing.publish import publish
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sources.schemas import SCHEMAS
from dialbook.sources.tables import Source, open_tables

# A local path, a URL, or a package resource (file or directory).
QueryPath = str | Traversable

DEPENDENTS_WITH_HOLDERS = resources.files(__package__) / "dependents_with_holders.sql"
DAILY_QUERIES = resources.files(__package__) / "daily_queries"

# Matches quoted text and comments (captured to preserve them), or a trailing semicolon followed only by comments.
_COMMENT = r"--[^\n]*+|/\*(?>.*?\*/)"
_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_QUOTED_COMMENT_OR_TERMINATOR = re.compile(
    rf"({_QUOTED}|{_COMMENT})|;(?:[\s;]|{_COMMENT})*+\Z", re.DOTALL
)


def stored_query_publish(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    query_file: QueryPath = DEPENDENTS_WITH_HOLDERS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish a stored query's result, preserving its column names, and return the sheet's contents.

    Columns named after the contact list's date and price columns get the same formatting.
    """
    return publish(run_stored_query(spark, source, query_file, rules.as_of), target)


def run_stored_query(
    spark: SparkSession,
    source: Source,
    query_file: QueryPath,
    as_of: date | None = None,
) -> DataFrame:
    """Run the Spark SQL query in a UTF-8 file. The as-of date is available as the ``:as_of`` parameter.

    Source tables are exposed by name, with upper-case column names. They are bound as CTEs for this statement
    only, so existing session views are unaffected and the file can contain nothing but a query.
    """
    query = _QUOTED_COMMENT_OR_TERMINATOR.sub(
        lambda match: match[1] or "", _read_query_file(spark, query_file)
    )
    tokens = set(re.findall(r"\w+", query.lower()))
    tables = open_tables(spark, source)
    input_dfs = {
        name: tables[name].toDF(*map(str.upper, tables[name].columns))
        for name in SCHEMAS
        if name in tokens
    }
    if not input_dfs:
        raise ValueError(f"the query in {query_file} reads none of the source tables")
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in input_dfs)
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} ({escaped_query}\n)",
        {"as_of": as_of} if as_of else None,
        **input_dfs,
    )


def list_query_files(spark: SparkSession, folder: QueryPath) -> dict[str, QueryPath]:
    """Return the ``NAME.sql`` files in a folder, keyed by ``NAME``."""
    if isinstance(folder, str) and "://" in folder:
        if not Location(spark, folder).exists():
            raise FileNotFoundError(f"there is no query folder {folder}")
        files = {name: f"{folder}/{name}" for name in Location(spark, folder).names()}
    else:
        files = {
            file.name: file
            for file in (Path(folder) if isinstance(folder, str) else folder).iterdir()
        }
    return {
        name.removesuffix(".sql"): files[name]
        for name in sorted(files)
        if name.endswith(".sql")
    }


def _read_query_file(spark: SparkSession, query_file: QueryPath) -> str:
    if not isinstance(query_file, str):
        return query_file.read_text(encoding="utf-8-sig")
    return (
        Location(spark, query_file).read_text()
        if "://" in query_file
        else _read_query_file(spark, Path(query_file))
    )
