"""Compare every job that can be expressed in SQL with its reference query, run in DuckDB."""

import re
from pathlib import Path

import pytest

import dialbook
from dialbook.jobs import JOBS
from tests.support import assert_matches_sql

JOBS_WITH_SQL = sorted(
    {file.stem for file in Path(dialbook.__file__).parent.glob("*/*.sql")} & set(JOBS)
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(spark, medium, name):
    assert assert_matches_sql(JOBS[name](spark, medium), medium, name) > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_dirty_skewed_tables_without_broadcast_joins(
    spark, odd, as_if_large, capsys, name
):
    result_df = JOBS[name](spark, odd)
    assert assert_matches_sql(result_df, odd, name) > 0
    result_df.explain()
    assert not re.search("Cartesian|NestedLoop|EvalPython", capsys.readouterr().out)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty, name):
    result_df = JOBS[name](spark, empty)
    if name in JOBS_WITH_SQL:
        assert_matches_sql(result_df, empty, name)
    else:
        assert result_df.collect() == []
