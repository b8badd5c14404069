import random
import re
from collections import Counter
from math import log2, sqrt

import pytest
from pyspark.sql.functions import lit

from dialbook.llm.quality import (
    jensen_shannon_distance,
    language_profiles,
    with_quality,
)
from dialbook.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    make_typical_rows,
    generate_text,
    find_python_plan_nodes,
    with_clashing_columns,
)
from tests.support import collect_rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def reference_js_distance(p_counts, q_counts):
    pairs = [(p / sum(p_counts), q / sum(q_counts)) for p, q in zip(p_counts, q_counts)]
    return sqrt(
        sum(
            prob * log2(2 * prob / sum(pair)) for pair in pairs for prob in pair if prob
        )
        / 2
    )


@pytest.fixture(scope="module")
def profiles(spark):
    return language_profiles(
        with_clashing_columns(
            create_documents_df(
                spark, make_typical_rows(60) + make_edge_case_rows()[:10]
            )
        )
    )


def test_counts_match_brute_force(spark, profiles):
    rng, tokens = random.Random(0), [
        "a",
        "b",
        "a",
        "b",
        "B",
        "😀#",
        "<é>",
        "\xa0",
        "x\x85",
    ]
    separators = [" ", " ", " ", "\n", "\r\n", "\t", "\v\f", "\n \n"]
    texts = [
        "".join(rng.choice(tokens) + rng.choice(separators) for _ in range(size))
        for size in range(120)
    ]
    rows = make_edge_case_rows() + [
        (doc_id, text, "aa") for doc_id, text in enumerate(texts)
    ]
    quality_df = with_quality(
        with_clashing_columns(create_documents_df(spark, rows)), profiles
    )
    expected = Counter(
        (doc_id, "theirs", *reference_counts(text or "")) for doc_id, text, _ in rows
    )
    assert (
        collect_rows(quality_df.select("doc_id", "common", *COUNT_COLUMNS)) == expected
    )
    assert not find_python_plan_nodes(quality_df)


def test_distances_match_brute_force(spark, profiles):
    profile = profiles.filter("language = 'bb'").first()
    text = generate_text("bb", 200, 500)
    corpus_counts = Counter(
        split_words(
            " ".join(
                row[1]
                for row in make_typical_rows(60) + make_edge_case_rows()[:10]
                if row[2] == "bb"
            )
        )
    )
    assert (
        profile.common
        == sorted(corpus_counts, key=lambda word: (-corpus_counts[word], word))[:16]
    )
    assert profile.word_counts[:-1] == [corpus_counts[word] for word in profile.common]
    assert sum(profile.word_counts) == corpus_counts.total()

    common_counts = [split_words(text).count(word) for word in profile.common]
    char_class_counts = [
        sum(map(str.isspace, text)),
        0,
        0,
        text.count("."),
        0,
        sum(map(str.isalpha, text)),
    ]
    result = with_quality(
        create_documents_df(spark, [(1, text, "bb")]), profiles
    ).first()
    assert result.word_distance == pytest.approx(
        reference_js_distance(
            [*common_counts, 200 - sum(common_counts)], profile.word_counts
        )
    )
    assert result.character_distance == pytest.approx(
        reference_js_distance(char_class_counts, profile.class_shares)
    )
    extremes = jensen_shannon_distance(
        lit([1, 3]), lit([2, 6])
    ), jensen_shannon_distance(lit([1, 0]), lit([0, 5]))
    assert tuple(spark.range(1).select(*extremes).first()) == (0, 1)


def test_filter_decisions_and_distance_check_exemptions(spark, profiles):
    text = generate_text("aa", 400, 501)
    cases = [
        (text, "aa", True),
        (text.upper(), "aa", False),
        (text.replace(" ", "$$ "), "aa", False),
        (text, "bb", False),
        (generate_text("aa", 15, 502).upper(), "aa", True),
        (text.upper(), None, True),
        (text.upper(), "without a profile", True),
        (generate_text("aa", 9, 503), "aa", False),
    ]
    quality_df = with_quality(
        create_documents_df(
            spark, [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)]
        ),
        profiles,
    )
    assert collect_rows(quality_df.filter("kept").select("doc_id")) == {
        (doc_id,): 1 for doc_id, case in enumerate(cases) if case[2]
    }


def test_rejects_gibberish_lacking_common_words_at_or_above_min_length(spark):
    # Synthetic data: gibberish is words of random letters; in fluent text, every fifth word is a common word.
    rng = random.Random(0)
    common_words = [f"the{letter}s" for letter in "abcdefghijklmnop"]

    def make_gibberish(size):
        return ["".join(rng.choices("aeioulmnrs", k=5)) for _ in range(size)]

    def make_fluent_words(size):
        return [
            word if position % 5 else rng.choice(common_words)
            for position, word in enumerate(make_gibberish(size))
        ]

    def to_df(texts):
        return create_documents_df(
            spark,
            [(doc_id, " ".join(words), "dd") for doc_id, words in enumerate(texts)],
        )

    rejected = [
        make_gibberish(50),
        make_gibberish(100),
        make_gibberish(300),
        make_gibberish(99) + common_words[:1],
    ]
    accepted = [
        make_gibberish(49),
        make_fluent_words(50),
        make_fluent_words(100),
        make_fluent_words(300),
        make_gibberish(95) + common_words[:5],
    ]
    results = sorted(
        with_quality(
            to_df(rejected + accepted),
            language_profiles(to_df([make_fluent_words(5000)])),
        ).collect()
    )
    assert all(not row.base_failed and row.character_distance < 0.01 for row in results)
    assert [row.kept for row in results] == [False] * len(rejected) + [True] * len(
        accepted
    )


def test_error_rates_on_labelled_sample(spark, medium):
    quality_df = quality_verdicts(spark, medium).join(
        read_table(spark, medium, "labels"), "doc_id"
    )
    confusion_matrix = collect_rows(
        quality_df.filter("NOT base_failed").select("quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False] > 0


def test_handles_empty_input(spark):
    assert (
        with_quality(
            create_documents_df(spark, []),
            language_profiles(create_documents_df(spark, [])),
        ).collect()
        == []
    )
