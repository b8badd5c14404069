"""Small test corpora. All languages, texts and insults are synthetic."""

import random
from itertools import product

from pyspark.sql.functions import create_map, lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"

_SYLLABLES = {
    "aa": "ka lo mi nu ta se ri wa".split(),
    "bb": "str ung eit sch pf ö ber ich".split(),
    "cc": "да же мо ры ну ски ло ва".split(),
}
INSULTS = ["blorp", "snargle", "quux"]

# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "label",
    "count",
    "score",
    "predicted",
    "lang_pred",
    "bits",
    "leader",
    "place",
    "word",
    "language",
    "common",
    "words",
    "key",
    "shard",
    "slot",
    "range",
    "digest",
    "rate",
    "copies",
    "n_tokens",
    "kept",
    "fingerprint",
    "batch",
    "_fields",
    "_added",
)


def generate_text(language, word_count, seed):
    """Generate multiline text whose word frequencies follow Zipf's law."""
    rng = random.Random(seed)
    vocabulary = [
        "".join(syllables)
        for size in (1, 2, 3)
        for syllables in product(_SYLLABLES[language], repeat=size)
    ]
    sampled_words = rng.choices(
        vocabulary, [1 / rank for rank in range(3, len(vocabulary) + 3)], k=word_count
    )
    return "".join(
        word + (".\n" if rng.random() < 0.06 else " ") for word in sampled_words
    ).strip()


def add_insults(text, seed):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_typical_rows(row_count, word_count=80):
    languages = [*_SYLLABLES] * row_count
    return [
        (
            doc_id,
            generate_text(languages[doc_id], word_count, doc_id),
            languages[doc_id],
        )
        for doc_id in range(row_count)
    ]


def make_edge_case_rows():
    """Return rows covering nulls in each column, blank and very long texts, and duplicate texts, rows and ids."""
    duplicate_row = (1004, generate_text("bb", 60, -1), "bb")
    return [
        (1000, None, "aa"),
        (1001, "", None),
        (1002, " \t\n\v\f\r", "aa"),
        (1003, "12 34 !? 😀", "aa"),
        duplicate_row,
        duplicate_row,
        (1004, generate_text("aa", 60, -2), "aa"),
        (1005, duplicate_row[1], None),
        (None, generate_text("cc", 60, -3), "cc"),
        (None, None, None),
        (-(1 << 63), generate_text("aa", 60_000, -4), "aa"),
        ((1 << 63) - 1, "ka" * 20_000, "aa"),
    ]


def create_documents_df(spark, rows):
    return create_df(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(table):
    """Add ``CONFLICTING_COLUMNS``, a column whose name needs escaping, and a non-comparable map column."""
    edge_case_columns = {"a.b`c": lit(1), "tags": create_map(lit("k"), lit("v"))}
    return table.withColumns(
        {**{name: lit("theirs") for name in CONFLICTING_COLUMNS}, **edge_case_columns}
    )


def find_python_plan_nodes(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [name for name in ("Python", "Pandas", "Arrow") if name in plan]
