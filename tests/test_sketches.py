"""Tests that sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from dialbook.sketches.users import (
    approx_service_users,
    approx_usage_flags,
    flag_usage_from_bloom_filter,
    estimate_users_from_sketches,
)
from dialbook.sketches.values import (
    approx_duration_quantiles,
    approx_placeholder_values,
)
from dialbook.sources.tables import open_tables
from tests.support import run_reference_sql, collect_rows


@pytest.fixture(params=["odd", "large"])
def source(request, samples, odd):
    return odd if request.param == "odd" else str(samples / "sf0.1")


def test_distinct_users_per_period_are_within_tolerance(spark, source, target):
    exact = run_reference_sql(source, "exact_service_users")
    estimates = collect_rows(approx_service_users(spark, source, target))
    assert sorted(estimates) == [
        (period, deliveries, pytest.approx(users, rel=0.02, abs=1))
        for period, deliveries, users in sorted(collect_rows(exact))
    ]
    assert collect_rows(estimate_users_from_sketches(spark, target)) == estimates


def test_bloom_filter_has_no_false_negatives(spark, source, target):
    user_ids = {id for id, _ in collect_rows(run_reference_sql(source, "usage_counts"))}
    result_df = approx_usage_flags(spark, source, target)
    flags = result_df.collect()
    assert collect_rows(result_df.select("id")) == collect_rows(
        open_tables(spark, source)["clientes"].select("id")
    )
    assert {flag for id, flag in flags if id in user_ids} == {"USOU"}
    non_user_flags = [flag for id, flag in flags if id not in user_ids]
    assert non_user_flags.count("N.USOU") >= 0.996 * len(non_user_flags)
    assert collect_rows(
        flag_usage_from_bloom_filter(result_df.select("id"), target)
    ) == collect_rows(result_df)


def test_duration_quantiles_are_within_rank_error(spark, source):
    durations_by_topic = dict(
        collect_rows(run_reference_sql(source, "sorted_durations")).keys()
    )
    for topic, count, *estimates in approx_duration_quantiles(spark, source).collect():
        durations = durations_by_topic.pop(topic)
        assert count == len(durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in durations
            assert bisect_left(durations, estimate) <= (quantile + 0.002) * count
            assert bisect_right(durations, estimate) >= (quantile - 0.002) * count
    assert not durations_by_topic


def test_placeholder_value_counts_are_within_tolerance(spark, source):
    reported = {
        row[:2]: row[2:] for row in approx_placeholder_values(spark, source).collect()
    }
    for field, value, count, total in collect_rows(
        run_reference_sql(source, "exact_value_counts")
    ):
        if (field, value) in reported:
            assert count >= 0.001 * total
            assert reported.pop((field, value)) == (
                total,
                pytest.approx(count, abs=0.00025 * total),
            )
        else:
            assert count <= 0.002 * total
    assert not reported
