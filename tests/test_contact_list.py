"""Tests for the contact list's business rules, using a synthetic household, and for its physical plan."""

from datetime import date
from decimal import Decimal

import pytest

from dialbook.plans.contacts import contact_list
from dialbook.rules import Rules
from tests.support import conversation, holder, write_tables


@pytest.fixture(scope="module")
def household(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("household"),
        clientes=[
            holder(
                1,
                telefone="(51) 99999-9999",
                endereco_id=1,
                forma_pagamento_id=14,
                valor_desconto_carne=Decimal(0),
                data_inicio_plano=date(2025, 1, 28),
                genero="F",
            ),
            holder(2, plano_id=22),
            holder(3, idade=17),
            holder(4, plano_id=None),
            holder(5, plano_id=10),
        ],
        dependentes=[
            {
                "id": 2,
                "cliente_id": 1,
                "nome": "Lia",
                "data_nascimento": date(2020, 2, 29),
                "telefone_celular": "5-5",
            },
            *(
                {"id": id, "cliente_id": holder_id, "telefone_celular": "1"}
                for id, holder_id in [(3, 3), (4, None), (5, 99)]
            ),
        ],
        enderecos=[
            {"id": 1, "cep": "\t01000-000 ", "bairro": " são joão", "cidade": "Vila\t"}
        ],
        status_cliente=[{"id": 3, "nome": "Ativo"}],
        formas_pagamento=[{"id": 14, "nome": "Carnê"}],
        planos=[{"id": 1, "nome": "Total", "mensalidade_carne": Decimal("89.90")}],
        historico_conversa=[
            conversation(1, 1, 1, None),
            conversation(2, 2, 3, None),
            conversation(3, 2, 96, None),
        ],
        historico_conversa_tipo_assunto=[{"id": 1}, {"id": 3}],
    )


def test_dependent_inherits_contract_from_holder_without_usable_phone(spark, household):
    dependent_row, holder_row = contact_list(spark, household).orderBy("TIPO").collect()
    assert dependent_row == (
        "DEPENDENTE",
        2,
        date(2025, 1, 28),
        date(2020, 2, 29),
        5,
        "0 a 18",
        "Lia",
        None,
        "55",
        None,
        None,
        "01000-000",
        "SÃO JOÃO",
        "VILA",
        "Ativo",
        "Carnê",
        "Total",
        "2 Meses",
        Decimal("89.90"),
        "Contrato digital",
        "USOU",
    )
    assert (
        holder_row.TIPO,
        holder_row.ID,
        holder_row.PLANO,
        holder_row.DESCONTO_VALOR,
        holder_row.USO,
    ) == ("TITULAR", 2, None, None, "N.USOU")


@pytest.mark.parametrize(
    "rules, holders",
    [
        (Rules(minimum_age=17), {2: "N.USOU", 3: "N.USOU"}),
        (Rules(excluded_plans=()), {2: "N.USOU", 5: "N.USOU"}),
        (Rules(blocked_phones=()), {1: "USOU", 2: "N.USOU"}),
        (Rules(service_topics=(3,)), {2: "USOU"}),
        (Rules(service_topics=()), {2: "N.USOU"}),
        (Rules(payment_methods=()), {}),
        (Rules(status=5), {}),
    ],
)
def test_rules_are_configurable(spark, household, rules, holders):
    holders_df = contact_list(spark, household, rules).filter("TIPO = 'TITULAR'")
    assert dict(holders_df.select("ID", "USO").collect()) == holders


def test_large_input_plan_pushes_down_filters_prunes_columns_and_shuffles_inputs_once(
    spark, small, as_if_large, capsys
):
    contact_list(spark, small).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(status_cliente_id,3)" in plan
        and "In(historico_conversa_tipo_assunto_id" in plan
    )
    assert (
        plan.count(
            "ReadSchema: struct<cliente_id:bigint,historico_conversa_tipo_assunto_id:bigint>"
        )
        == 1
    )
    assert plan.count("Arguments: hashpartitioning") == 5
    assert not any(
        node in plan
        for node in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
    )
