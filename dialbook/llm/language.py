"""Language identification for documents that may mix languages.

Each word is assumed to come from one language, with a likelihood given by its character n-grams.
Expectation-maximization estimates each document's language proportions, and a language is selected only if it
raises the log-likelihood by more than a penalty (following Lui, Lau and Baldwin, 2014).
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dialbook.llm.classes import BUCKET_BITS, ClassModel
from dialbook.llm.columns import pack_row
from dialbook.llm.tasks import with_computed_columns
from dialbook.llm.words import LETTERS, Words, run_sums

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Character lookups run in chunks of this many likelihoods, regardless of text length or number of languages.
_CELLS_PER_STEP = 1 << 18

_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 2e-3


def fit_languages(
    documents: DataFrame, text_column: str = "text", language_column: str = "lang"
) -> ClassModel:
    """Learn n-gram likelihoods from all documents whose language is not null."""
    return ClassModel.fit(
        documents, text_column, language_column, _training_ngram_buckets
    )


def with_languages(
    documents: DataFrame,
    model: ClassModel,
    text_column: str = "text",
    penalty: float = 2.0,
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and ``languages``, the fraction of letters in each detected language.

    Each language after the first incurs ``penalty`` times the log of the word count. The score is the top
    language's fraction, multiplied by its probability relative to the languages that were not selected.
    Ties resolve to the first language name. Null texts and texts without letters get ``und`` with score 0, as do
    all texts if the model has no languages. Texts are never truncated, and each row is classified independently.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, languages map<string,double>"
    return with_computed_columns(
        documents,
        text_column,
        lambda texts: identify_languages(texts, broadcast_model.value, penalty),
        schema,
    )


def keep_identified(
    documents: DataFrame,
    model: ClassModel,
    text_column: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Return documents with a language score of at least ``min_score``, unchanged. Drop texts without letters."""
    scored_df = with_languages(
        documents.select(
            pack_row(documents).alias("row"), col(text_column).alias("text")
        ),
        model,
    )
    return scored_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def identify_languages(
    texts: list[bytes], model: ClassModel, penalty: float
) -> tuple[list, list, list]:
    """Return the top language, score and language fractions of each text."""
    labels = [UNDETERMINED] * len(texts)
    scores = [0.0] * len(texts)
    mixtures = [[] for _ in texts]
    valid_rows = [
        row
        for row, text in enumerate(texts)
        if any(map(str.isalpha, text.decode(errors="replace")))
    ]
    if not valid_rows or not model.names:
        return labels, scores, mixtures

    words = Words.of([texts[row] for row in valid_rows], LETTERS)
    likelihoods = _word_likelihoods(words, model)
    monolingual_loglik = run_sums(np.log(likelihoods), words.per_text)
    proportions = _select_languages(
        likelihoods,
        words.per_text,
        monolingual_loglik,
        penalty * np.log1p(words.per_text),
    )

    joint = likelihoods * np.repeat(proportions, words.per_text, axis=1)
    letter_counts = run_sums(
        joint * (words.lengths.astype(np.float32) / joint.sum(axis=0)), words.per_text
    )
    fractions = letter_counts / letter_counts.sum(axis=0)
    top_langs = fractions.argmax(axis=0)
    log_ratios = (
        monolingual_loglik - monolingual_loglik[top_langs, np.arange(len(valid_rows))]
    )
    confidences = 1 / (
        1 + np.where(proportions > 0, 0, np.exp(np.minimum(log_ratios, 0))).sum(axis=0)
    )
    for row, top_lang, confidence, text_fractions in zip(
        valid_rows, top_langs, confidences.tolist(), fractions.T.tolist()
    ):
        labels[row], scores[row] = (
            model.names[top_lang],
            text_fractions[top_lang] * confidence,
        )
        mixtures[row] = [
            (name, fraction)
            for name, fraction in zip(model.names, text_fractions)
            if fraction > 0
        ]
    return labels, scores, mixtures


def estimate_proportions(
    likelihoods: np.ndarray, sizes: np.ndarray, initial: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run expectation-maximization on all texts at once, returning their language proportions and log-likelihoods.

    ``likelihoods`` has a row per language and a column per word, and ``sizes`` gives each text's word count.
    A language whose ``initial`` proportion is 0 remains excluded. A text is no longer updated once it converges.
    """
    proportions = (initial / initial.sum(axis=0)).astype(np.float32)
    active = np.arange(len(sizes))
    active_likelihoods = likelihoods
    for _ in range(_MAX_ITERATIONS):
        joint = active_likelihoods * np.repeat(
            proportions[:, active], sizes[active], axis=1
        )
        updated = run_sums(joint / joint.sum(axis=0), sizes[active]) / sizes[active]
        unconverged = (
            np.abs(updated - proportions[:, active]).max(axis=0)
            > _CONVERGENCE_TOLERANCE
        )
        proportions[:, active] = updated
        if not unconverged.any():
            break
        if not unconverged.all():
            active, active_likelihoods = active[
                unconverged
            ], active_likelihoods.compress(
                np.repeat(unconverged, sizes[active]), axis=1
            )
    return proportions, run_sums(
        np.log((likelihoods * np.repeat(proportions, sizes, axis=1)).sum(axis=0)), sizes
    )


def _select_languages(
    likelihoods: np.ndarray,
    sizes: np.ndarray,
    monolingual_loglik: np.ndarray,
    penalty: np.ndarray,
) -> np.ndarray:
    """Greedily select each text's languages, starting from its best single language, and return their proportions.

    Candidates are tried in descending order of their proportion in the full mixture. That mixture is an upper bound
    on the log-likelihood, so selection stops for a text once the largest possible gain no longer exceeds the penalty.
    """
    full_mixture, max_loglik = estimate_proportions(
        likelihoods, sizes, np.ones_like(monolingual_loglik)
    )
    text_indices = np.arange(len(sizes))
    selected = np.zeros_like(full_mixture)
    loglik = monolingual_loglik.max(axis=0)
    selected[monolingual_loglik.argmax(axis=0), text_indices] = 1
    for candidate in np.argsort(-full_mixture, axis=0, kind="stable"):
        eligible = (
            (max_loglik - loglik > penalty)
            & (selected[candidate, text_indices] == 0)
            & (full_mixture[candidate, text_indices] > 0)
        )
        if not eligible.any():
            continue
        initial = selected.copy()
        initial[candidate, text_indices] = full_mixture[candidate, text_indices]
        eligible_likelihoods = likelihoods.compress(np.repeat(eligible, sizes), axis=1)
        trial_mixture, trial_loglik = estimate_proportions(
            eligible_likelihoods, sizes[eligible], initial[:, eligible]
        )
        accepted = trial_loglik - loglik[eligible] > penalty[eligible]
        (
            selected[:, text_indices[eligible][accepted]],
            loglik[text_indices[eligible][accepted]],
        ) = (trial_mixture[:, accepted], trial_loglik[accepted])
    return selected


def _word_likelihoods(words: Words, model: ClassModel) -> np.ndarray:
    """Return each word's likelihood in each language, relative to its most likely language."""
    sums = np.zeros((len(model.names), len(words.starts)), np.float32)
    chunk_size = _CELLS_PER_STEP // len(model.names)
    for start in range(0, len(words.codes), chunk_size):
        overlap = min(start, _MAX_NGRAM_LENGTH - 1)
        ngrams = _ngram_buckets(words.codes[start - overlap : start + chunk_size])
        char_loglik = sum(
            model.log_likelihoods.take(buckets[overlap:], axis=0) for buckets in ngrams
        )
        next_word, end_word = np.searchsorted(
            words.starts, [start + 1, start + chunk_size]
        )
        word_slice = slice(max(next_word - 1, 0), end_word)
        sums[:, word_slice] += np.add.reduceat(
            char_loglik, (words.starts[word_slice] - start).clip(0)
        ).T
    # Each character ends one n-gram of every length, so divide to correct for overcounting its evidence.
    return np.exp(np.maximum((sums - sums.max(axis=0)) / _MAX_NGRAM_LENGTH, -30))


def _ngram_buckets(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each length, yield the hash bucket of the n-gram ending at each character, or 0 if it spans two words."""
    in_word = codes != 0
    hashes = (codes + 1) * _NGRAM_HASH_MULTIPLIER
    valid = in_word
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        if length > 1:
            hashes = (
                np.roll(hashes ^ (hashes >> 15), 1) + codes
            ) * _NGRAM_HASH_MULTIPLIER
            valid = (
                in_word | np.roll(in_word, 1)
                if length == 2
                else np.roll(valid & in_word, 1)
            )
        yield (hashes >> (32 - BUCKET_BITS)) * valid


def _training_ngram_buckets(texts: list[bytes]) -> np.ndarray:
    return np.concatenate(list(_ngram_buckets(Words.of(texts, LETTERS).codes)))
