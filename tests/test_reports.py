"""Tests for reports on small synthetic inputs with hand-computed results: ties, nulls and boundary values."""

import re
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from dialbook.jobs import JOBS
from dialbook.operators.staging import materialize
from dialbook.sources.schemas import HISTORY, TOPICS
from tests.support import (
    change,
    conversation,
    holder,
    collect_rows,
    make_sheet_tab,
    write_tables,
)

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
SERVICE, OTHER = 1, 3


def at(days, **kwargs):
    """Return midnight on March 1, 2024, offset by ``days`` and any other ``timedelta`` arguments."""
    return datetime(2024, 3, 1) + timedelta(days, **kwargs)


def tax_id(number):
    return f"1{number:010d}"


def make_service_conversations(*holders_and_times):
    return [
        conversation(id, holder_id, SERVICE, time)
        for id, (holder_id, time) in enumerate(holders_and_times)
    ]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **tables):
        source = write_tables(
            tmp_path, **{TOPICS: [{"id": SERVICE}, {"id": OTHER}], **tables}
        )
        return collect_rows(JOBS[name](spark, source))

    return run_report


def test_conversion_window_is_1_to_30_days_after_call(report):
    holders = [holder(id, cpf=tax_id(id)) for id in range(1, 5)] + [
        holder(9, cpf=tax_id(3))
    ]
    calls = [[tax_id(id), "2024-03-01", " atendeu"] for id in (1, 1, 2, 3, 4, 8)]
    calls += [[tax_id(1), "01/03/2024", "ATENDEU"], [tax_id(2), "2024-04-01"]]
    history = make_service_conversations(
        (1, at(0, hours=23)),
        (2, at(30, hours=23)),
        (3, at(31)),
        (9, at(1)),
        (4, at(0)),
        (4, at(1)),
    )
    sheet = make_sheet_tab("calls", ["CPF", "DATA_CONTATO", "RESULTADO"], *calls)
    actual = report(
        "campaign_conversion",
        clientes=holders,
        planilha_linhas=sheet,
        historico_conversa=history,
    )
    assert actual == Counter(
        [(MARCH, "ATENDEU", 4, 2, 1, 0.5), (APRIL, "", 1, 0, 0, 0)]
    )


def test_revenue_includes_negative_prices_and_uses_lower_median(report):
    agreed_prices = [None, Decimal(-5), Decimal(60), Decimal(150)]
    holders = [
        holder(id, valor_desconto_cartao_credito=price)
        for id, price in enumerate(agreed_prices)
    ]
    holders += [holder(5, plano_id=2), holder(6, plano_id=10)]
    plans = [{"id": 1, "nome": "Total", "mensalidade_cartao_credito": Decimal(100)}]
    actual = report(
        "plan_revenue",
        clientes=holders,
        planos=plans,
        historico_conversa=make_service_conversations((3, None)),
    )
    assert actual == Counter(
        [(1, 13, "Total", 4, 4, 305, 145, 155, 60), (2, 13, None, 1, 0, 0, 0, 0, None)]
    )


def test_state_history_merges_unchanged_states_and_closes_periods_on_delete(report):
    changes = [
        change(1, 1, at(0), plano_id=None),
        change(2, 1, at(1), plano_id=None, nome="renamed"),
        change(3, 1, at(2), plano_id=7),
        change(4, 1, at(2), "D"),
        change(5, 1, at(3), "I", plano_id=None),
        change(6, 2, at(0), "D"),
    ]
    assert report(
        "holder_state_history", clientes_alteracoes=changes[::-1] * 2
    ) == Counter([(1, 1, 3, 13, None, at(0), at(2)), (1, 2, 3, 13, None, at(3), None)])


def test_usage_is_attributed_to_plan_in_effect_at_event_time(report):
    changes = [
        change(1, 1, at(5), plano_id=2),
        change(2, 1, at(5), plano_id=3),
        change(3, 1, at(9), "D"),
    ]
    history = make_service_conversations(
        (1, at(5, microseconds=-1)),
        (1, at(5)),
        (1, at(8)),
        (1, at(9)),
        (1, None),
        (7, at(9)),
    )
    tables = {
        "clientes": [holder(1)],
        "clientes_alteracoes": changes,
        HISTORY: history * 2,
    }
    assert report("usage_by_plan_in_force", **tables) == Counter(
        [(MARCH, 1, 1, 1, 1), (MARCH, 3, 2, 1, 0), (MARCH, None, 2, 2, 1)]
    )


def test_cohorts_begin_at_history_start_and_use_inclusive_bounds(report):
    start_dates = {
        1: MARCH,
        2: MARCH,
        3: MARCH,
        4: MARCH,
        5: APRIL,
        6: date(2024, 2, 29),
        7: None,
    }
    history = make_service_conversations(
        (1, at(0, hours=9)),
        (2, at(30)),
        (2, at(40)),
        (3, at(31)),
        (4, at(91)),
        (5, at(30)),
        (6, at(1)),
    )
    holders = [holder(id, data_inicio_plano=start) for id, start in start_dates.items()]
    assert report(
        "first_use_cohorts", clientes=holders, historico_conversa=history
    ) == Counter([(MARCH, 4, 4, 2, 3, 30.5), (APRIL, 1, 0, 0, 0, None)])


def test_opt_out_suppresses_only_contacts_with_matching_phone_or_tax_id(report):
    holders = [holder(1, cpf="012.345.678-90"), holder(2), holder(3, cpf="00000000000")]
    dependents = [
        {"id": 1, "cliente_id": 1, "telefone_celular": "5233334444"},
        {"id": 2, "cliente_id": 3, "telefone_celular": holder(2)["telefone"]},
    ]
    opt_outs = [
        ["1234567890", "", " nao ligar"],
        ["00000000000", "52900000002", "NAO LIGAR"],
    ]
    sheet = make_sheet_tab(
        "calls",
        ["CPF", "TELEFONE", "RESULTADO"],
        *opt_outs,
        ["", "52900000003", "ATENDEU"],
    )
    actual = report(
        "opt_out_suppression",
        clientes=holders,
        dependentes=dependents,
        planilha_linhas=sheet,
    )
    assert sorted(row[:2] for row in actual) == [("DEPENDENTE", 1), ("TITULAR", 3)]


def test_preferences_break_ties_by_channel_name_and_earliest_hour(report):
    events = [
        (1, "Zap ", at(0, hours=20)),
        (1, "chat", at(0, hours=9)),
        (1, "", None),
        (1, "", None),
        (2, None, None),
    ]
    history = [
        conversation(id, holder_id, OTHER, time, canal=channel)
        for id, (holder_id, channel, time) in enumerate(events)
    ]
    holders = list(map(holder, (1, 2, 3)))
    actual = report(
        "contact_preferences",
        clientes=holders,
        historico_conversa=history + history[:1],
    )
    assert actual == Counter(
        [(1, 4, "chat", "morning"), (2, 1, None, None), (3, 0, None, None)]
    )


def test_header_audit_classifies_errors(report):
    header = [
        "Nome",
        "TELEFONE",
        "TELEFONE",
        "CPFS",
        "CPF ",
        "DATA_NASCIMENTO",
        "DATA_INICIO_PLANO",
        "DATA_CONTATO",
    ]
    sheet = make_sheet_tab(
        "calls", [*header, "RESULTDO", None, "OBSERVAÇÃO"], [], ["x"]
    )
    assert {
        row[1:4]
        for row in report("sheet_header_audit", planilha_linhas=sheet)
        if row[4] == 2
    } == {
        ("NOME", "misspelt", "Nome"),
        ("TELEFONE", "repeated", "TELEFONE"),
        ("CPF", "misspelt", "CPF "),
        ("DESCONTO_VALOR", "missing", None),
        ("RESULTADO", "misspelt", "RESULTDO"),
        ("OBSERVACAO", "misspelt", "OBSERVAÇÃO"),
    }


def test_lift_counts_first_assignment_and_usage_within_campaign_dates(report):
    end_dates = {1: APRIL, 2: date(2025, 2, 27), 3: date(2025, 2, 28)}
    assignments = [
        (1, "OUTRO", None),
        (1, " contato", MARCH),
        (1, "CONTROLE", None),
        (2, "CONTATO", date(2024, 4, 2)),
        (3, "Controle", APRIL),
        (None, "CONTROLE", None),
    ]
    participants = [
        {
            "id": id,
            "campanha_id": 1,
            "cliente_id": holder_id,
            "grupo": arm,
            "data_uso": usage_date,
        }
        for id, (holder_id, arm, usage_date) in enumerate(assignments)
    ]
    campaigns = [
        {"id": id, "data_inicio": MARCH, "data_fim": end}
        for id, end in end_dates.items()
    ]
    first, second = sorted(
        report(
            "campaign_lift",
            campanhas=campaigns,
            campanha_participantes=participants * 2,
        )
    )
    assert first == (1, 2, 1, 1, 1, -0.5, pytest.approx(1.96 * 0.125**0.5))
    assert second == (2, 0, 0, 0, 0, None, None)


@pytest.mark.parametrize("name", ["daily_usage_trend", "monthly_user_flow"])
def test_trends_scan_history_once(spark, small, monkeypatch, name):
    staged_dfs = []
    monkeypatch.setattr(
        "dialbook.usage.trends.materialize",
        lambda df: staged_dfs.append(df) or materialize(df),
    )
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df in (JOBS[name](spark, small), *staged_dfs)
    ]
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*data_conversa", "".join(plans))) == 1
    )
