import random

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64

from dialbook.llm.fingerprints import (
    parse_fingerprint,
    peel_difference,
    with_changes,
    with_comparisons,
    with_fingerprints,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    find_python_plan_nodes,
    with_clashing_columns,
)
from tests.support import create_df


def digests(text):
    lines = (line for line in (text or "").encode().split(b"\n") if line.strip())
    return {int.from_bytes(xxh64(line, 42).digest(), signed=True) for line in lines}


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_peeling_recovers_exactly_the_differing_paragraphs(spark):
    rng = random.Random(0)
    pairs = [
        tuple(make_paragraphs(rng.choices(range(size + 1), k=size)) for _ in "ab")
        for size in range(150)
    ]
    pairs += [
        (None, None),
        (None, "a"),
        (" \n\t", ""),
        ("a\nb\na", "b\n\na"),
        (make_paragraphs(range(5000)), "a"),
    ]
    changes_df = with_changes(
        create_df(spark, pairs, "old string, new string"), "old", "new"
    )
    assert not find_python_plan_nodes(changes_df)
    results = changes_df.collect()
    for row in results:
        old, new = digests(row.old), digests(row.new)
        assert (row.removed, row.added) == (sorted(old - new), sorted(new - old))
        assert row.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
    assert results[1].cells == 24 < results[140].cells < results[-1].cells


def test_recovers_small_edit_to_long_text_from_stored_fingerprints(spark):
    texts = [
        make_paragraphs(range(3000)),
        make_paragraphs(range(2, 3001)),
        make_paragraphs(range(500, 3000)),
    ]
    results = with_fingerprints(
        create_documents_df(spark, [(0, text, None) for text in texts])
    ).collect()
    assert all(len(row.fingerprint) < 1000 for row in results)
    original_iblt, *edited_iblts = (
        parse_fingerprint(lit(row.fingerprint)) for row in results
    )
    small_diff, large_diff = (
        spark.range(1)
        .select(*(peel_difference(original_iblt, iblt) for iblt in edited_iblts))
        .first()
    )
    assert small_diff.complete and not large_diff.complete
    assert (set(small_diff.removed), set(small_diff.added)) == (
        digests(make_paragraphs([0, 1])),
        digests(make_paragraphs([3000])),
    )


def test_compares_text_with_multiple_versions(spark):
    rows = [("a\nb\nc", "a\nb\nd", "c\nb\na"), (None, "", "a"), (None, "", "a")]
    versions_df = with_clashing_columns(
        create_df(spark, rows, "text string, draft string, final string")
    )
    edited, blank, duplicate = with_comparisons(
        versions_df, ["draft", "final"]
    ).collect()
    draft = edited.comparisons.draft
    final = edited.comparisons.final
    assert (set(draft.removed), set(draft.added), draft.likeness) == (
        digests("c"),
        digests("d"),
        0.5,
    )
    assert (
        draft.fingerprint != edited.fingerprint == final.fingerprint
        and final.likeness == 1
    )
    assert (
        [comparison.likeness for comparison in blank.comparisons] == [1, 0]
        and blank == duplicate
        and blank.row == "theirs"
    )
    assert with_comparisons(versions_df.limit(0), ["draft"]).collect() == []


def test_handles_edge_case_rows(spark):
    results = with_fingerprints(
        with_clashing_columns(create_documents_df(spark, make_edge_case_rows()))
    ).collect()
    digest_fingerprint_pairs = {
        (frozenset(digests(row.text)), row.fingerprint) for row in results
    }
    assert (
        len(results) == len(make_edge_case_rows()) and results[0].fingerprint == "iblt"
    )
    assert (
        len(digest_fingerprint_pairs)
        == len(dict(digest_fingerprint_pairs))
        == len({row.fingerprint for row in results})
    )
    assert with_fingerprints(create_documents_df(spark, [])).collect() == []
