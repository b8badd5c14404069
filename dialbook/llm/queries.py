"""Reports that run the corpus operators on a folder of tables with the project's standard settings.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars) and ``labels`` (doc_id, quality, toxic).
Each report has one row per document. Where a model is trained, one fold of the ids is held out and flagged.
"""

from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, map_from_arrays, sha2, when

from dialbook.llm.byte_bpe import ByteBpe
from dialbook.llm.classes import ClassModel
from dialbook.llm.columns import in_fold
from dialbook.llm.encoding import encode_documents, token_count
from dialbook.llm.katz import fit_and_score
from dialbook.llm.language import fit_languages, with_languages
from dialbook.llm.mixing import (
    fit_domains,
    fit_mixture,
    with_domains,
    with_sampling_rates,
)
from dialbook.llm.quality import language_profiles, with_quality
from dialbook.llm.sharding import rendezvous_shard, with_shards
from dialbook.llm.simhash import near_duplicate_groups
from dialbook.llm.tasks import text_bytes
from dialbook.llm.token_counts import with_token_counts
from dialbook.llm.toxicity import fit_toxicity, with_toxicity
from dialbook.operators.staging import materialize
from dialbook.sources.tables import table_path

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
CONTEXT_TOKENS = 1024

# The training mix: high-quality text weighted by language, plus a small share of low-quality text. It has as many
# tokens as the corpus, and underrepresented domains are upsampled without a cap to reach their weights.
LOW_QUALITY = "low quality"
DOMAIN_WEIGHTS = {"en": 0.48, "de": 0.19, "fr": 0.19, "es": 0.12, LOW_QUALITY: 0.02}
MIX_SETTINGS = {"highest_rate": inf}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language and language shares, training on three quarters of the documents."""
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", in_fold("doc_id", 4, 2)
    )
    model = fit_languages(documents.filter(~col("held_out")))
    return with_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, training on the labels of two thirds of the documents."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = fit_toxicity(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    return with_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=3, most_bits=2
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition counts, distances from its language profile, and ``kept`` flag."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return with_quality(documents, language_profiles(documents)).drop("text", "lang")


def encoding_digests(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text, for auditing an encoded corpus."""
    encoded = encode_documents(
        read_table(spark, folder, "documents"),
        ByteBpe.load(tokenizer),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        token_count(col("token_ids")).alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "shared_bytes",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a Katz backoff model trained on 90% of the documents."""
    model, scores = fit_and_score(
        read_table(spark, folder, "documents"), ~in_fold("doc_id", 10, 0)
    )
    train_tokens = lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    counts = with_token_counts(
        read_table(spark, folder, "documents"), ByteBpe.load(tokenizer)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot among 40 equally weighted shards, and its shard after scaling to 41."""
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (length(text_bytes("text")).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard(col("doc_id"), [1] * (NUM_SHARDS + 1))
    return with_shards(records, "doc_id", [1] * NUM_SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate, and number of copies in the training mix."""
    documents = read_table(spark, folder, "documents")
    model = fit_labelled_domains(documents, read_table(spark, folder, "labels"))
    classified = materialize(
        with_domains(documents.select("doc_id", "source", "text"), model).drop("text")
    )
    rates = with_sampling_rates(
        classified, fit_mixture(classified, model.names, DOMAIN_WEIGHTS, **MIX_SETTINGS)
    )
    return rates.withColumn(
        "posteriors",
        map_from_arrays(lit(model.names).cast("array<string>"), "posteriors"),
    )


def fit_labelled_domains(documents: DataFrame, labels: DataFrame) -> ClassModel:
    """Fit the training mix's classifier. A labelled document's domain is its language, unless it is low quality."""
    quality_labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    languages = documents.groupBy("doc_id").agg(F.min("lang").alias("lang"))
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") > 0, col("lang")
    )
    return fit_domains(
        documents, quality_labels.join(languages, "doc_id").withColumn("domain", domain)
    )
