"""Tests for the ML models: held-out accuracy, no data leakage, and deterministic results."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct, lower, to_date, when

from dialbook.jobs import JOBS
from dialbook.models.cancellation import cancellation_risk
from dialbook.models.forecast import conversation_volume_forecast
from dialbook.models.matching import person_match_model
from dialbook.models.propensity import usage_propensity
from dialbook.models.recommendations import service_recommendations
from dialbook.models.segments import holder_segments
from dialbook.models.topics import conversation_topic_model
from dialbook.models.uplift import call_uplift_model
from dialbook.rules import Rules
from dialbook.sources.schemas import DEPENDENTS, HISTORY, HOLDERS
from dialbook.sources.tables import open_tables
from tests.support import (
    conversation,
    run_reference_sql,
    holder,
    collect_rows,
    write_tables,
)

# Maps each model to the reference query for its output, excluding the prediction columns.
DETERMINISTIC_PARTS = {
    "usage_propensity": "use_in_last_quarter",
    "cancellation_risk": "cancellation_labels",
    "conversation_topic_model": "note_splits",
    "holder_segments": "segment_inputs",
    "service_recommendations": "recommendation_places",
    "conversation_volume_forecast": "actual_volume",
    "call_uplift_model": "callable_non_users",
}


def area_under_curve(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def with_history_before(spark, source, cutoff_date):
    tables = open_tables(spark, source)
    return tables.replacing(
        {HISTORY: tables[HISTORY].where(to_date("data_conversa") < cutoff_date)}
    )


@pytest.mark.parametrize("name", DETERMINISTIC_PARTS)
def test_every_edge_case_row_gets_a_finite_prediction(spark, odd, as_if_large, name):
    result = JOBS[name](spark, odd).toArrow()
    expected = run_reference_sql(odd, DETERMINISTIC_PARTS[name])
    assert len(expected) > 0
    assert collect_rows(result.select(expected.column_names)) == collect_rows(expected)
    assert np.isfinite(result.drop_columns(expected.column_names).to_pandas()).all(
        axis=None
    )


@pytest.mark.parametrize("name", [*DETERMINISTIC_PARTS, "person_match_model"])
def test_predictions_do_not_depend_on_partitioning(spark, small, name):
    tables = open_tables(spark, small)
    shuffled = tables.replacing(
        {
            table: tables[table].repartition(5)
            for table in (HOLDERS, DEPENDENTS, HISTORY)
        }
    )
    assert Counter(JOBS[name](spark, shuffled).collect()) == Counter(
        JOBS[name](spark, tables).collect()
    )


def test_propensity_predicts_usage_without_label_leakage(spark, medium, target):
    scored_df = usage_propensity(spark, medium, target)
    pdf = scored_df.toPandas()
    assert area_under_curve(pdf.used, pdf.score) > 0.75
    assert pdf.score.mean() == pytest.approx(pdf.used.mean(), abs=0.06)

    past_only_df = usage_propensity(
        spark, with_history_before(spark, medium, date(2024, 12, 1))
    )
    assert collect_rows(past_only_df.drop("used")) == collect_rows(
        scored_df.drop("used")
    )


@pytest.mark.parametrize("job", [usage_propensity, conversation_topic_model])
def test_saved_model_is_reused_without_retraining(
    spark, small, target, monkeypatch, job
):
    first_run_rows = collect_rows(job(spark, small, target))
    monkeypatch.delattr("pyspark.ml.Estimator.fit")
    assert collect_rows(job(spark, small, target)) == first_run_rows


@pytest.mark.parametrize("job", [usage_propensity, conversation_topic_model])
def test_model_is_retrained_for_earlier_as_of_date_or_when_forced(
    spark, small, target, monkeypatch, job
):
    job(spark, small, target)
    monkeypatch.delattr("pyspark.ml.Estimator.fit")
    job(spark, small, target, Rules(as_of=date(2025, 3, 31)))
    for kwargs in ({"rules": Rules(as_of=date(2024, 12, 31))}, {"retrain": True}):
        with pytest.raises(AttributeError, match="fit"):
            job(spark, small, target, **kwargs)


def test_cancellation_risk_does_not_leak_holder_status(spark, medium):
    pdf = cancellation_risk(spark, medium).toPandas().set_index("id")
    assert area_under_curve(pdf.cancelled, pdf.risk) > 0.74
    assert pdf.risk.mean() == pytest.approx(pdf.cancelled.mean(), abs=0.02)

    tables = open_tables(spark, medium)
    active_id = int(pdf.index[~pdf.cancelled].min())
    status = when(col("id") == active_id, 5).otherwise(col("status_cliente_id"))
    holders_df = tables[HOLDERS].withColumn("status_cliente_id", status)
    relabeled_df = cancellation_risk(spark, tables.replacing({HOLDERS: holders_df}))
    assert relabeled_df.where(col("id") == active_id).first() == (
        active_id,
        True,
        pdf.risk[active_id],
    )


def test_topic_predictions_depend_only_on_note_text(spark, medium):
    predictions_df = conversation_topic_model(spark, medium)
    test_pdf = predictions_df.where("split = 'test'").toPandas()
    assert (test_pdf.topic_id == test_pdf.predicted_topic_id).mean() > 0.6
    notes_df = predictions_df.join(open_tables(spark, medium)[HISTORY], "id")
    counts_df = notes_df.groupBy(lower("descricao")).agg(
        count_distinct("predicted_topic_id").alias("topics")
    )
    assert counts_df.where("topics > 1").isEmpty()


def test_topic_model_handles_notes_without_tokens(spark, tmp_path):
    history = [
        conversation(1, 1, 2**60 + 1, datetime(2024, 1, 1), descricao="?"),
        conversation(2, 1, None, None, descricao="new"),
    ]
    source = write_tables(
        tmp_path,
        historico_conversa=history,
        historico_conversa_tipo_assunto=[{"id": 2**60 + 1}],
    )
    assert [
        row.predicted_topic_id
        for row in conversation_topic_model(spark, source).collect()
    ] == [2**60 + 1] * 2


def test_topic_model_keeps_rare_words_in_large_vocabulary(spark, tmp_path):
    frequent = [
        " ".join(f"w{word}" for word in range(start, start + 100))
        for start in range(0, 41_000, 100)
    ] * 2
    notes = [(1, note) for note in frequent] + [
        (2, " ".join(f"rare{word}" for word in range(10)))
    ]
    timestamp = datetime(2024, 1, 1)
    history = [
        conversation(id, 1, topic, timestamp, descricao=note)
        for id, (topic, note) in enumerate(notes)
    ]
    source = write_tables(
        tmp_path,
        historico_conversa=history,
        historico_conversa_tipo_assunto=[{"id": 1}, {"id": 2}],
    )
    predictions_df = conversation_topic_model(spark, source).select(
        "topic_id", "predicted_topic_id"
    )
    assert collect_rows(predictions_df) == {(1, 1): len(frequent), (2, 2): 1}


def test_segments_form_compact_clusters(spark, medium):
    pdf = holder_segments(spark, medium).toPandas()
    features = np.c_[pdf.idade, np.log1p(pdf[["tenure_days", "dependents", "uses"]])]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == pdf.segment).mean() > 0.98
    assert ((features - centroids[pdf.segment]) ** 2).sum() < 0.5 * (features**2).sum()


def test_recommendations_outperform_popularity_baseline(spark, medium):
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for _, holder_id, topic, _, day in collect_rows(
        run_reference_sql(medium, "service_conversations").drop_null()
    ):
        (train if day < date(2024, 12, 1) else holdout)[holder_id].add(topic)
    for holder_id, _, topic in service_recommendations(spark, medium).collect():
        recommended[holder_id].add(topic)
    assert not any(recommended[holder_id] & used for holder_id, used in train.items())

    popular = [
        topic
        for topic, _ in Counter(
            topic for used in train.values() for topic in used
        ).most_common()
    ]
    baseline = {
        holder_id: {*[topic for topic in popular if topic not in used][:3]}
        for holder_id, used in train.items()
    }

    def count_hits(recommendations):
        return sum(
            bool(recommendations[holder_id] & holdout[holder_id]) for holder_id in train
        )

    assert count_hits(recommended) > 3 * count_hits(baseline)


def test_forecast_outperforms_trailing_mean_without_leakage(spark, medium):
    forecast_df = conversation_volume_forecast(spark, medium)
    daily = forecast_df.toPandas().groupby("forecast_day")[["actual", "forecast"]].sum()
    timestamps = run_reference_sql(medium, "distinct_conversations")[
        "data_conversa"
    ].to_pandas()
    trailing_mean = (
        timestamps.between("2025-01-04", "2025-02-01", inclusive="left").sum() / 28
    )
    assert (daily.forecast - daily.actual).abs().mean() < 0.65 * (
        trailing_mean - daily.actual
    ).abs().mean()

    past_only_df = conversation_volume_forecast(
        spark, with_history_before(spark, medium, date(2025, 2, 1))
    )
    assert collect_rows(past_only_df.drop("actual")) == collect_rows(
        forecast_df.drop("actual")
    )


def test_forecast_extrapolates_short_constant_history(spark, tmp_path):
    history = [
        conversation(id, 1, 1, datetime(2025, 1, 29 + id % 3)) for id in range(12)
    ]
    forecast_df = conversation_volume_forecast(
        spark, write_tables(tmp_path, historico_conversa=history)
    )
    assert [row.forecast for row in forecast_df.collect()] == pytest.approx([4] * 28)


def test_uplift_recovers_treatment_effect_despite_confounding(spark, tmp_path):
    # Synthetic campaign and tax IDs. Holders who pay by bank slip are called more often and have a higher
    # baseline conversion rate, but calls affect only card payers, with an uplift of 0.3.
    rng, holders, history, sheet = Random(0), [], [], [["CPF", "DATA_CONTATO"]]
    for id in range(1, 8000):
        pays_by_card = id % 2 == 0
        called = rng.random() < (0.2 if pays_by_card else 0.6)
        holders.append(
            holder(id, cpf=f"1{id:010d}", forma_pagamento_id=13 if pays_by_card else 14)
        )
        sheet += [[f"1{id:010d}", "2024-10-01"]] * called
        if rng.random() < (0.05 + 0.3 * called if pays_by_card else 0.3):
            history.append(
                conversation(
                    id, id, 1, datetime(2024, 10, 1) + timedelta(rng.randrange(1, 31))
                )
            )
    source = write_tables(
        tmp_path,
        clientes=holders,
        historico_conversa=history,
        historico_conversa_tipo_assunto=[{"id": 1}],
        planilha_linhas=[
            {"aba": "calls", "linha": line, "celulas": cells}
            for line, cells in enumerate(sheet)
        ],
    )
    uplift = dict(
        call_uplift_model(spark, source)
        .groupBy(col("id") % 2 == 0)
        .avg("uplift")
        .collect()
    )
    assert uplift == pytest.approx({True: 0.3, False: 0.0}, abs=0.04)


def test_uplift_trains_on_closed_campaigns(spark, tmp_path):
    # Synthetic campaigns. The closed one has an uplift of 0.3 for card payers only; the active one has no usage yet.
    rng, participants = Random(0), []
    for id in range(8000):
        called = rng.random() < 0.6
        participant = {
            "id": id,
            "campanha_id": 1,
            "cliente_id": id,
            "grupo": "CONTATO" if called else "CONTROLE",
        }
        usage_date = (
            date(2022, 1, 9)
            if rng.random() < 0.1 + 0.3 * called * (id % 2 == 0)
            else None
        )
        participants += [
            {**participant, "data_uso": usage_date},
            {**participant, "id": -1 - id, "campanha_id": 2},
        ]
    end_dates = {1: date(2022, 3, 1), 2: date(2025, 3, 1)}
    source = write_tables(
        tmp_path,
        clientes=[holder(id, forma_pagamento_id=13 + id % 2) for id in range(8000)],
        campanhas=[
            {"id": id, "data_inicio": date(2022, 1, 1), "data_fim": end}
            for id, end in end_dates.items()
        ],
        campanha_participantes=participants,
    )
    uplift = dict(
        call_uplift_model(spark, source)
        .groupBy(col("id") % 2 == 0)
        .avg("uplift")
        .collect()
    )
    assert uplift == pytest.approx({True: 0.3, False: 0.0}, abs=0.04)


def test_matching_distinguishes_duplicates_from_relatives(spark, tmp_path):
    # Synthetic people. Each holder has a relative with the same phone and address; every third has a duplicate
    # record with a typo and possibly a new phone. Half of the tax IDs are held out for testing.
    rng, holders, dependents = Random(0), [], []

    def make_person():
        return {
            "nome": "".join(rng.choices("abcdefghilmnoprstu", k=14)),
            "data_nascimento": date(1950, 1, 1) + timedelta(rng.randrange(9000)),
            "cpf": str(rng.randrange(10**10, 10**11)),
        }

    for id in range(900):
        original = holder(id, **make_person(), endereco_id=id)
        mask = {"cpf": None} if id % 2 else {}
        holders.append(original)
        dependents.append(
            {
                "id": id,
                "cliente_id": id,
                **make_person(),
                "telefone_celular": original["telefone"],
                **mask,
            }
        )
        if id % 3 == 0:
            typo_pos = rng.randrange(14)
            phone = rng.choice(
                [original["telefone"], str(rng.randrange(10**10, 10**11))]
            )
            name = f"{original['nome'][:typo_pos]}x{original['nome'][typo_pos + 1 :]}"
            holders.append(
                {**original, "id": 1000 + id, "nome": name, "telefone": phone, **mask}
            )
    addresses = [
        {"id": id, "cep": str(rng.randrange(10**7, 10**8))} for id in range(900)
    ]
    source = write_tables(
        tmp_path, clientes=holders, dependentes=dependents, enderecos=addresses
    )

    matches = {
        row[:4]
        for row in person_match_model(spark, source)
        .where("match_probability > 0.5")
        .collect()
    }
    assert matches == {("TITULAR", id, "TITULAR", 1000 + id) for id in range(0, 900, 3)}


@pytest.mark.parametrize(
    "field, value", [("nome", "Mira Quenaldo"), ("email", "mira@example.com")]
)
def test_matching_scores_all_pairs_of_similar_records(spark, tmp_path, field, value):
    # A synthetic person with four matching records and two more that contain a typo.
    values = [value] * 4 + [f"x{value}"] * 2
    holders = [
        {"id": id, "data_nascimento": date(1980, 5, 5), field: variant}
        for id, variant in enumerate(values)
    ]
    scored_df = person_match_model(spark, write_tables(tmp_path, clientes=holders))
    assert collect_rows(scored_df.select("a_id", "b_id")) == Counter(
        combinations(range(6), 2)
    )


def test_matching_compares_full_emails_and_returns_null_for_missing_fields(
    spark, tmp_path
):
    # A synthetic person whose email contains spaces.
    emails = ["mira q a@example.com", "mira q b@example.com"]
    holders = [
        {"id": id, "nome": "Mira Quenaldo", "email": email}
        for id, email in enumerate(emails)
    ]
    (pair,) = person_match_model(
        spark, write_tables(tmp_path, clientes=holders)
    ).collect()
    assert pair[4:10] == ("same", None, None, None, "close", None)


def test_matching_scores_every_sample_pair_sharing_a_tax_id(spark, medium):
    by_tax_id = defaultdict(list)
    for tipo, id, key in collect_rows(
        run_reference_sql(medium, "people")
        .select(["tipo", "id", "cpf_key"])
        .drop_null()
    ):
        by_tax_id[key].append((tipo, id))
    expected = {
        frozenset(pair)
        for records in by_tax_id.values()
        for pair in combinations(records, 2)
    }
    assert (
        set()
        < expected
        <= {
            frozenset([row[:2], row[2:4]])
            for row in person_match_model(spark, medium).collect()
        }
    )
