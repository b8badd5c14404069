"""Tests for the control group and call queue, whose random assignment the reference SQL cannot reproduce."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from dialbook.campaigns.effect import campaign_control_group
from dialbook.campaigns.queue import call_queue
from dialbook.sources.tables import open_tables
from tests.support import (
    assert_matches_sql,
    run_reference_sql,
    holder,
    collect_rows,
    make_sheet_tab,
    write_tables,
)


def test_control_group_is_exactly_ten_percent_of_each_plan(spark, odd, as_if_large):
    arms_df = campaign_control_group(spark, odd)
    assert_matches_sql(arms_df.drop("arm"), odd, "control_strata")
    control_counts = dict(
        arms_df.filter("arm = 'control'").groupBy("plano_id").count().collect()
    )
    assert (
        control_counts
        == dict(
            arms_df.filter("control_size > 0")
            .select("plano_id", "control_size")
            .collect()
        )
        != {}
    )


def test_assignment_is_unbiased_and_depends_only_on_seed(spark, tmp_path):
    plans = [1] * 6000 + [2] * 1999 + [3] * 10 + [4] * 9
    source = write_tables(
        tmp_path, clientes=[holder(id, plano_id=plan) for id, plan in enumerate(plans)]
    )
    arms_df = campaign_control_group(spark, source)
    control_ids_by_plan = defaultdict(list)
    for row in arms_df.filter("arm = 'control'").collect():
        control_ids_by_plan[row.plano_id].append(row.id)
    assert {plan: len(ids) for plan, ids in control_ids_by_plan.items()} == {
        1: 600,
        2: 199,
        3: 1,
    }
    assert 0.44 < sum(id < 3000 for id in control_ids_by_plan[1]) / 600 < 0.56

    tables = open_tables(spark, source)
    repartitioned_tables = tables.replacing(
        {"clientes": tables["clientes"].repartition(5, "telefone")}
    )
    assert collect_rows(
        campaign_control_group(spark, repartitioned_tables)
    ) == collect_rows(arms_df)
    assert collect_rows(campaign_control_group(spark, source, seed=1)) != collect_rows(
        arms_df
    )


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_call_queue_matches_brute_force_reference(spark, request, as_if_large, tables):
    source = request.getfixturevalue(tables)

    def get_reference_rows(query_name):
        return run_reference_sql(source, query_name).to_pylist()

    arms = dict(campaign_control_group(spark, source).select("id", "arm").collect())
    prices = {
        row["id"]: row["desconto_valor"]
        for row in get_reference_rows("effective_price")
    }
    people_by_key = {
        (row["tipo"], row["id"]): row for row in get_reference_rows("people")
    }
    people_by_phone, call_days, opt_outs = defaultdict(list), defaultdict(set), set()
    for contact in get_reference_rows("dial_numbers"):
        people_by_phone[contact["dial_number"]].append(
            people_by_key[contact["TIPO"], contact["ID"]]
        )
    for call in get_reference_rows("noted_calls"):
        call_days[call["dial_number"]] |= {call["call_day"]} - {None}
        if call["outcome"] in ("NAO LIGAR", "NÃO LIGAR"):
            opt_outs |= {call["dial_number"], call["cpf_key"]} - {None}
    for entry in get_reference_rows("campaign_entries"):
        if entry["data_fim"] >= date(2025, 2, 28) and not entry["called"]:
            arms[entry["cliente_id"]] = "control"

    expected_calls = []
    for phone, people in people_by_phone.items():
        adults = [person for person in people if 18 <= (person["idade"] or 0) <= 120]
        can_contact = all(
            arms.get(row["cliente_id"]) == "contact" and row["cpf_key"] not in opt_outs
            for row in people
        )
        cooldown_elapsed = all(day <= date(2025, 1, 29) for day in call_days[phone])
        if (
            phone
            and phone not in opt_outs
            and adults
            and can_contact
            and cooldown_elapsed
        ):
            callee = min(
                adults,
                key=lambda person: (
                    person["tipo"] != "TITULAR",
                    -person["idade"],
                    person["id"],
                ),
            )
            price = prices[callee["cliente_id"]]
            expected_calls.append(
                (
                    phone,
                    callee["tipo"],
                    callee["id"],
                    callee["nome"],
                    price,
                    len(call_days[phone]),
                )
            )
    expected_calls.sort(
        key=lambda call: (call[5], call[4] is None, -(call[4] or 0), call[0])
    )
    assert len(expected_calls) > 3
    assert collect_rows(call_queue(spark, source, callers=3)) == Counter(
        (index % 3 + 1, index // 3 + 1, *call)
        for index, call in enumerate(expected_calls)
    )


def test_call_queue_normalizes_sheets_and_ignores_implausible_ages(spark, tmp_path):
    # Synthetic tax ids. Holder 5 shares a phone with holder 4, whose stored age is a placeholder.
    holders = [holder(id, cpf=f"1{id:010d}") for id in (1, 2, 3)]
    holders += [
        holder(4, idade=999),
        holder(5, telefone=holder(4)["telefone"]),
        holder(6, idade=999),
    ]
    sheet = make_sheet_tab(
        "calls",
        ["CPF ", "telefone", "DATA_CONTATO", "Resultado"],
        ["10000000001", "", "", "não ligar"],
        ["", holder(2)["telefone"], " 30/01/2025", "ATENDEU"],
        ["", holder(3)["telefone"], "29/01/2025", "ATENDEU"],
    )
    queue_df = call_queue(
        spark,
        write_tables(tmp_path, clientes=holders, planilha_linhas=sheet),
        callers=1,
    )
    assert sorted(queue_df.select("turn", "id", "earlier_calls").collect()) == [
        (1, 5, 0),
        (2, 3, 1),
    ]


def test_persisted_arm_assignments_are_stable_across_runs(spark, tmp_path, target):
    def get_queued_ids(source_name, holder_ids):
        source = write_tables(
            tmp_path / source_name, clientes=list(map(holder, holder_ids))
        )
        return {row.id for row in call_queue(spark, source, target=target).collect()}

    contact_ids = get_queued_ids("ten", range(10))
    (control_id,) = set(range(10)) - contact_ids
    assert get_queued_ids("fewer", [control_id, min(contact_ids), 10]) == {
        min(contact_ids),
        10,
    }
