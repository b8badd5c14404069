"""Quality filters based on repetition counts and on histogram distance from a per-language profile.

Prose in a given language has a stable distribution of character classes and common words. Tables, all-caps text and
symbol noise deviate from it, as measured by the Jensen-Shannon distance to the language's profile. All metrics are
computed per row with built-in Spark functions, so no text is shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import log
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    desc,
    element_at,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from dialbook.llm.columns import WHITESPACE_CHARS, let, unpack_row, pack_row, whole_text
from dialbook.operators.joins import join_lookup
from dialbook.operators.staging import materialize, materialized

REPEAT_WINDOW = 5
_POSITION_BITS = 31

# Uppercase letters, digits, punctuation, and symbols plus control characters. In the histogram, these classes
# lie between whitespace (the first bin) and all other letters (the last bin).
_SYMBOL_LIKE = r"#*%&@_\\"
_MINOR_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    rf"[\p{{P}}&&[^{_SYMBOL_LIKE}]]",
    rf"\p{{S}}{_SYMBOL_LIKE}[\p{{C}}&&[^{WHITESPACE_CHARS}]]",
)
_CLASS_COUNT = len(_MINOR_CLASSES) + 2


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds, and the minimum document and profile sizes required to compare histograms.

    Short texts deviate from their profile through sampling noise, so each squared distance threshold is raised by
    ``noise_allowance`` times the expected divergence of a random sample with the same word count.

    Common words cover only part of a language, so even a text without any stays close to the profile. Their total
    count is therefore checked too: a text needs ``fewest_common_percent`` of the count expected for its language
    and length, unless it is within ``common_deviations`` standard deviations of that count.
    """

    fewest_words: int = 10
    most_repeated_percent: int = 20
    character_distance: float = 0.17
    word_distance: float = 0.30
    noise_allowance: float = 2.0
    judged_characters: int = 200
    judged_words: int = 50
    profile_words: int = 1_000
    fewest_common_percent: int = 10
    common_deviations: float = 3.0


def language_profiles(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    num_common_words: int = 16,
) -> DataFrame:
    """Build character class and word histograms for each ``language``, skipping documents with a null language.

    ``class_shares`` holds each character class's median share per document, which is robust to outliers.
    ``word_counts`` counts each ``common`` word (the most frequent, ties broken alphabetically), then all other words.
    """
    texts = documents.select(
        col(language_column).cast("string").alias("language"),
        whole_text(text_column).alias("text"),
    )
    texts = texts.filter(col("language").isNotNull() & (col("text") != ""))

    # Round the shares so that the exact median only has to track about a thousand distinct values.
    counts = texts.select(
        "language",
        length("text").alias("size"),
        inline(array(_class_counts(col("text")))),
    )
    shares = (
        F.round(col("counts")[index] / col("size"), 3) for index in range(_CLASS_COUNT)
    )
    class_shares = counts.groupBy("language").agg(
        array(*map(median, shares)).alias("class_shares")
    )

    words = texts.select(
        "language", explode(_split_on_whitespace(col("text"))).alias("word")
    ).filter(col("word") != "")
    with materialized(words.groupBy("language", "word").count()) as vocabulary:
        rank = row_number().over(
            Window.partitionBy("language").orderBy(desc("count"), "word")
        )
        ranked = vocabulary.withColumn("place", rank).filter(
            col("place") <= num_common_words
        )
        sorted_words = sort_array(collect_list(struct("place", "word", "count")))
        top_words = ranked.groupBy("language").agg(
            sorted_words.alias("top"), F.sum("count").alias("in_top")
        )
        totals = vocabulary.groupBy("language").agg(F.sum("count").alias("words"))
        word_counts = array_append(col("top.count"), col("words") - col("in_top"))
        profiles = class_shares.join(totals, "language").join(top_words, "language")
        return materialize(
            profiles.withColumns(
                {"common": col("top.word"), "word_counts": word_counts}
            ).drop("top", "in_top")
        )


def with_quality(
    documents: DataFrame,
    profiles: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag for documents that pass all checks.

    ``n_words``, ``word_chars`` and ``n_symbols`` (any of ``#*$%&|<>``) are plain counts. ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in a repeated 5-gram.
    ``base_failed`` flags too few words or too many repeated ones. ``character_distance`` and ``word_distance`` are
    null if the text or profile is below its minimum size, or if the language is null or has no profile. A distance
    that is null or exactly at its threshold passes. A text with a non-null ``word_distance`` is also rejected if it
    has too few common words. Null and empty texts get zero counts and fail. Texts are not truncated, and each row is
    evaluated independently.
    """
    packed = documents.select(
        pack_row(documents).alias("row"),
        col(language_column).cast("string").alias("language"),
        whole_text(text_column).alias("text"),
    )
    valid_profiles = profiles.filter(col("words") >= rules.profile_words)
    metrics = let(
        array_remove(_split_on_whitespace(col("text")), ""),
        lambda words: _text_metrics(col("text"), words),
    )
    with_metrics = join_lookup(
        packed, valid_profiles, "language", spread_by="text"
    ).select("row", "class_shares", "word_counts", inline(array(metrics)))
    scored = with_metrics.select(
        "*",
        _check_divergence(
            col("classes.counts"),
            "class_shares",
            rules.judged_characters,
            rules.character_distance,
            rules,
        ),
        _check_divergence(
            col("commons"),
            "word_counts",
            rules.judged_words,
            rules.word_distance,
            rules,
        ),
    )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < rules.fewest_words) | (
        100 * n_repeated > rules.most_repeated_percent * n_words
    )
    diverges = coalesce(
        col("by_class_shares.diverges") | col("by_word_counts.diverges"), lit(False)
    )
    too_few_common_words = col("by_word_counts").isNotNull() & _lacks_common_words(
        rules
    )
    quality_columns = {
        "n_words": n_words,
        "word_chars": col("word_chars"),
        "n_symbols": col("classes.symbols"),
        "n_dup_lines": col("n_dup_lines"),
        "n_repeat_words": n_repeated,
        "base_failed": base_failed,
        "kept": ~base_failed & ~diverges & ~too_few_common_words,
        "character_distance": col("by_class_shares.distance"),
        "word_distance": col("by_word_counts.distance"),
    }
    return unpack_row(scored, quality_columns)


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Return the Jensen-Shannon distance, from 0 to 1, between two non-empty histograms with the same bins."""

    def normalize(histogram: Column) -> Column:
        return let(
            _array_sum(histogram),
            lambda total: transform(histogram, lambda count: count / total),
        )

    def kl_term(prob: Column, prob_sum: Column) -> Column:
        return when(prob > 0, prob * log2(2 * prob / prob_sum)).otherwise(0.0)

    terms = zip_with(
        normalize(counts),
        normalize(other_counts),
        lambda p, q: (kl_term(p, p + q) + kl_term(q, p + q)) / 2,
    )
    return sqrt(greatest(_array_sum(terms), lit(0.0)))


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by a 5-gram that occurs more than once in the array.

    Most texts have no duplicate n-gram hashes. For the rest, sorting the hashes finds candidate start positions, and
    only those n-grams are compared word for word.
    """

    def hash_ngrams(hashes: Column) -> Column:
        def hash_ngram(start: Column) -> Column:
            shifted = (
                shiftleft(hashes[start + offset], 7 * offset)
                for offset in range(1, REPEAT_WINDOW)
            )
            return reduce(
                lambda acc, word_hash: acc.bitwiseXOR(word_hash), shifted, hashes[start]
            )

        return transform(sequence(lit(0), size(words) - REPEAT_WINDOW), hash_ngram)

    def resolve_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        ngram = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(ngram.alias("run"), start.alias("place"))

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return _array_sum(gaps)

    def count_repeats(hashes: Column) -> Column:
        entries = transform(
            hashes,
            lambda ngram_hash, start: shiftleft(ngram_hash, _POSITION_BITS).bitwiseOR(
                start
            ),
        )
        candidates = transform(
            _duplicate_entries(
                entries, lambda entry: shiftright(entry, _POSITION_BITS)
            ),
            resolve_ngram,
        )
        starts = sort_array(
            _duplicate_entries(candidates, lambda entry: entry["run"])["place"]
        )
        return when(
            size(array_distinct(hashes)) < size(hashes),
            let(starts, count_covered_words),
        ).otherwise(0)

    ngram_hashes = let(transform(words, lambda word: crc32(word)), hash_ngrams)
    return (
        when(size(words) > REPEAT_WINDOW, let(ngram_hashes, count_repeats))
        .otherwise(0)
        .cast("long")
    )


def _duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` occurs more than once. ``key`` must be the entries' leading sort key."""

    def find_duplicates(ordered: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (key(entry) == key(get(ordered, index - 1))) | (
                key(entry) == key(get(ordered, index + 1))
            )

        return F.filter(ordered, is_duplicate)

    return let(sort_array(entries), find_duplicates)


def _normalize_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space."""
    return reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), "\t\n\v\f\r", text
    )


def _split_on_whitespace(text: Column) -> Column:
    """Split on whitespace, keeping empty strings. Using a single separator avoids the regex engine."""
    return split(_normalize_whitespace(text), " ")


def _text_metrics(text: Column, words: Column) -> Column:
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return struct(
        size(words).cast("long").alias("n_words"),
        length(concat_ws("", words)).cast("long").alias("word_chars"),
        let(lines, lambda arr: size(arr) - size(array_distinct(arr)))
        .cast("long")
        .alias("n_dup_lines"),
        count_repeated_words(words).alias("n_repeat_words"),
        _class_counts(text).alias("classes"),
        let(
            col("common"), lambda common_words: _word_counts(words, common_words)
        ).alias("commons"),
    )


def _class_counts(text: Column) -> Column:
    """Return a struct of the ``counts`` per character class and the number of ``symbols``.

    Spaces and the letters a-z make up most of a typical text, so they are removed before matching Unicode classes.
    """

    def count_classes(remainder: Column) -> Column:
        def count_matches(char_class: str) -> Column:
            return length(regexp_replace(remainder, f"[^{char_class}]+", ""))

        n_whitespace = size(split(text, " ")) - 1 + count_matches(WHITESPACE_CHARS)
        partial_counts = array(n_whitespace, *map(count_matches, _MINOR_CLASSES))
        counts = let(
            partial_counts,
            lambda arr: array_append(arr, length(text) - _array_sum(arr).cast("int")),
        )
        return struct(
            counts.alias("counts"),
            count_matches("#*$%&|<>").cast("long").alias("symbols"),
        )

    return let(regexp_replace(text, f"[ {ascii_lowercase}]+", ""), count_classes)


def _word_counts(words: Column, common_words: Column) -> Column:
    """Return the count of each common word, followed by the total count of all other words."""

    def build_histogram(ranks: Column) -> Column:
        counts = transform(
            common_words,
            lambda _, index: size(ranks) - size(array_remove(ranks, index + 1)),
        )
        return array_append(counts, size(words) - size(ranks))

    max_length = array_max(transform(common_words, lambda word: octet_length(word)))
    candidates = let(
        max_length,
        lambda limit: F.filter(words, lambda word: octet_length(word) <= limit),
    )
    ranks = transform(
        candidates, lambda word: array_position(common_words, word).cast("int")
    )
    return let(array_remove(ranks, 0), build_histogram)


def _check_divergence(
    counts: Column,
    profile_column: str,
    min_count: int,
    threshold: float,
    rules: QualityRules,
) -> Column:
    """Return a histogram's ``distance`` from a profile and whether it ``diverges``, or null with too little data."""
    sampling_noise = (size(counts) - 1) / (8 * log(2) * greatest("n_words", lit(1)))

    def apply_threshold(distance: Column) -> Column:
        diverges = distance**2 > threshold**2 + rules.noise_allowance * sampling_noise
        return struct(distance.alias("distance"), diverges.alias("diverges"))

    has_enough_data = (_array_sum(col(profile_column)) > 0) & (
        _array_sum(counts) >= max(min_count, 1)
    )
    return when(
        has_enough_data,
        let(jensen_shannon_distance(counts, col(profile_column)), apply_threshold),
    ).alias(f"by_{profile_column}")


def _lacks_common_words(rules: QualityRules) -> Column:
    """Check whether a text has far fewer common words than expected for its language, beyond sampling noise."""
    other_share = try_divide(
        element_at("word_counts", -1), _array_sum(col("word_counts"))
    )
    observed = col("n_words") - element_at("commons", -1)
    expected = col("n_words") * (1 - other_share)
    is_significant = expected - observed > rules.common_deviations * sqrt(
        expected * other_share
    )
    return (100 * observed < rules.fewest_common_percent * expected) & is_significant


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
