"""Classify a conversation's topic from the attendant's note."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_remove,
    col,
    explode_outer,
    get,
    lit,
    trim,
    when,
)

from dialbook.functions.dates import is_before_day
from dialbook.functions.text import lower_case, upper_case
from dialbook.operators.joins import join_lookup
from dialbook.operators.staging import materialize, resolve_output_location
from dialbook.plans.service_use import get_conversations, deduplicate_conversations
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sinks.versions import VersionedOutput
from dialbook.sources.schemas import TOPICS
from dialbook.sources.tables import Source, Tables, open_tables

# Feature hashing uses every word regardless of vocabulary size. Each task holds one weight per topic and bucket,
# so the bucket count is capped to keep the weights within 32 MB.
_BUCKETS_PER_WORD = 8
_MAX_WEIGHTS = 1 << 22


class _SavedPipeline(VersionedOutput):
    """Versioned storage for a fitted pipeline, with atomic commits."""

    def save(self, model: PipelineModel, cut_off: date) -> None:
        with self._new_folder() as folder:
            model.save(folder.path)
        self._commit(self.version + 1, [folder.name], cut_off=cut_off.isoformat())

    def load(self, cut_off: date) -> PipelineModel | None:
        """Return the saved model, or None if it is missing or was trained on data from ``cut_off`` onwards."""
        is_usable = (
            self.exists()
            and self.current().get("cut_off", date.max.isoformat())
            <= cut_off.isoformat()
        )
        return PipelineModel.load(*self.current_folders()) if is_usable else None


def conversation_topic_model(
    spark: SparkSession,
    source: Source,
    model: str | None = None,
    rules: Rules = DEFAULT_RULES,
    held_out_days: int = 90,
    retrain: bool = False,
) -> DataFrame:
    """Return the recorded and predicted topic of each conversation that has a note.

    A Naive Bayes classifier is fitted on the words of the 'train' split: rows with a known topic, dated
    before the ``held_out_days`` up to the as-of date. Other rows with a known topic form the 'test' split,
    and rows whose topic is missing or deleted are 'unlabelled'. The model is saved in the ``model`` directory
    and reused, unless it was trained on data from this run's test period or ``retrain`` is set.
    """
    cut_off = rules.start_of_last(held_out_days)
    model_store = _SavedPipeline(resolve_output_location(spark, model))
    notes = _labelled_notes(open_tables(spark, source), cut_off)
    pipeline = None if retrain else model_store.load(cut_off)
    if not pipeline and (
        pipeline := _fit_pipeline(notes.filter(col("split") == "train"))
    ):
        model_store.save(pipeline, cut_off)
    if pipeline:
        topic_indexer, *stages = pipeline.stages
        notes = PipelineModel(stages).transform(_with_words(notes))
        predicted_topic = get(lit(topic_indexer.labels), col("prediction").cast("int"))
    else:
        predicted_topic = lit(None)
    # Predict before deduplicating to keep the note text out of the shuffle.
    predictions = notes.withColumn("predicted_topic_id", predicted_topic.cast("long"))
    return deduplicate_conversations(
        predictions, "topic_id", "split", "predicted_topic_id"
    )


def _labelled_notes(tables: Tables, test_start: date) -> DataFrame:
    known_topics = tables[TOPICS].select(
        col("id").alias("topic_id"), col("id").alias("known_id")
    )
    notes = get_conversations(tables).filter(trim("descricao") != "")
    split = (
        when(col("known_id").isNull(), "unlabelled")
        .when(is_before_day("data_conversa", test_start), "train")
        .otherwise("test")
    )
    labelled = join_lookup(notes, known_topics, "topic_id", spread_by="id")
    return labelled.select(
        "id", col("known_id").alias("topic_id"), split.alias("split"), "descricao"
    )


def _fit_pipeline(notes: DataFrame) -> PipelineModel | None:
    examples = _with_words(
        materialize(deduplicate_conversations(notes, "topic_id", "descricao"))
    )
    occurrences = examples.select("topic_id", explode_outer("words").alias("word"))
    num_topics, vocab_size = occurrences.agg(
        approx_count_distinct("topic_id"), approx_count_distinct("word") + 1
    ).first()
    if not num_topics:
        return None
    num_buckets = max(
        min(_BUCKETS_PER_WORD * vocab_size, _MAX_WEIGHTS // num_topics), 1
    )
    stages = [
        StringIndexer(inputCol="topic_id", outputCol="label"),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=num_buckets, binary=True
        ),
        NaiveBayes(smoothing=min(vocab_size / num_buckets, 1.0)),
    ]
    return Pipeline(stages=stages).fit(examples)


def _with_words(notes: DataFrame) -> DataFrame:
    # Convert to upper case first so that forms such as 'ß' and 'SS' normalise to the same token.
    words = F.split(lower_case(upper_case("descricao")), r"[^\p{L}\p{M}\p{N}]+")
    return notes.withColumn("words", array_remove(words, ""))
