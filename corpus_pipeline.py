"""Pipeline that turns raw documents into a tokenized training mix.

Filters out toxic documents, then documents with no identified language, then near duplicates. The remaining documents
are resampled to the target domain weights and tokenized. Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is
the previous stage's output and ``sf_dir`` is the directory containing ``labels``. Every stage except the last returns
rows of ``docs`` unchanged, including any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from dialbook.llm.byte_bpe import ByteBpe
from dialbook.llm.encoding import encode_documents, token_count
from dialbook.llm.language import fit_languages, keep_identified
from dialbook.llm.mixing import mix_documents
from dialbook.llm.queries import (
    DOMAIN_WEIGHTS,
    MIX_SETTINGS,
    fit_labelled_domains,
    read_table,
)
from dialbook.llm.simhash import drop_near_duplicates
from dialbook.llm.toxicity import drop_toxic, fit_toxicity
from dialbook.operators.staging import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model and drop flagged documents. Keeps null and empty texts, and all rows if there are no labels."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts where no language reaches a 50% share, including null and empty texts.

    Drops all rows if no document has a language label.
    """
    return keep_identified(docs, fit_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the row with the lowest id. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, most_bits=2)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, oversampling underrepresented domains.

    Identical rows get the same sampling decision. Keeps all rows if there are no labels.
    """
    model = fit_labelled_domains(docs, read_table(spark, sf_dir, "labels"))
    return mix_documents(docs, model, DOMAIN_WEIGHTS, **MIX_SETTINGS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, token ids, token count and decoded-text SHA-256. Null text is treated as empty."""
    encoded = encode_documents(docs, ByteBpe.load(), with_decoded=True)
    return encoded.select(
        "doc_id",
        "token_ids",
        token_count(col("token_ids")).alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_domains),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each to Parquet to avoid recomputation after executor loss."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
