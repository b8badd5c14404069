"""Tests for call sheet imports and the phone corrections derived from calls. All personal data is synthetic."""

from datetime import date

import pytest

from dialbook.campaigns.call_log import call_sheet_import, phone_corrections
from dialbook.files import Location
from dialbook.sinks.table import KeyedTable
from dialbook.sources.schemas import SourceError
from tests.support import holder, make_sheet_tab, write_tables

CSV_EXPORT = """\
 nome ,Telefone,CPF ,DATA_CONTATO,NOME,resultado\r
"Lia ""Li""
Mora",(52) 91234-5678,, 05/03/2024 ,other, atendeu ,surplus\r
\r
Rui,(51) 99999-9999,123456789,2023-02-29\r
"""


def test_import_parses_types_and_reimport_overwrites_tab(spark, tmp_path, target):
    def read_table(name):
        return sorted(
            KeyedTable(Location(spark, target) / name, ["aba", "record_no"])
            .read()
            .collect()
        )

    export_dir = tmp_path / "exports"
    with pytest.raises(SourceError, match="no folder"):
        call_sheet_import(spark, str(export_dir), target)
    export_dir.mkdir()
    (export_dir / "March.csv").write_bytes(CSV_EXPORT.encode())
    expected = [
        (
            "March",
            2,
            'Lia "Li"\nMora',
            "5552912345678",
            None,
            date(2024, 3, 5),
            "ATENDEU",
            "",
            "accepted",
        ),
        ("March", 3, "", None, None, None, "", "", "no_person"),
        ("March", 4, "Rui", None, "00123456789", None, "", "", "no_day"),
    ]
    for _ in range(2):
        assert (
            sorted(call_sheet_import(spark, str(export_dir), target).collect())
            == expected
        )
    assert (read_table("calls"), read_table("quarantine")) == (
        [expected[0][:-1]],
        expected[1:],
    )

    (export_dir / "March.csv").write_bytes(
        CSV_EXPORT.replace("02-29", "02-28").encode()
    )
    call_sheet_import(spark, str(export_dir), target)
    assert [
        [row.record_no for row in read_table(name)] for name in ("calls", "quarantine")
    ] == [[2, 4], [3]]


def test_phones_are_filled_replaced_and_cleared(spark, tmp_path):
    def make_call(holder_id, phone_suffix, day, outcome):
        return [
            f"1{holder_id:010d}",
            f"529{phone_suffix:08d}",
            f"0{day}/03/2024",
            outcome,
        ]

    holders = [holder(id, cpf=f"1{id:010d}") for id in (2, 3, 4, 5)] + [
        holder(1, cpf="10000000001", telefone="51")
    ]
    calls = [
        *(
            make_call(1, phone_suffix, day, "ATENDEU")
            for phone_suffix, day in ((90, 1), (92, 2), (91, 2))
        ),
        *(
            make_call(2, 2, 1, "NUMERO ERRADO"),
            make_call(2, 2, 1, "ATENDEU"),
            make_call(2, 93, 1, "AGENDOU"),
        ),
        *(make_call(3, 3, 2, "NUMERO ERRADO"), make_call(3, 3, 3, "OCUPADO")),
        *(make_call(4, 4, 1, "NUMERO ERRADO"), make_call(4, 4, 2, "ATENDEU")),
        make_call(5, 94, 1, "ATENDEU"),
    ]
    sheet = make_sheet_tab(
        "calls", ["CPF", "TELEFONE", "DATA_CONTATO", "RESULTADO"], *calls, *calls
    )
    source = write_tables(tmp_path, clientes=holders, planilha_linhas=sheet)
    assert sorted(phone_corrections(spark, source).collect()) == [
        ("TITULAR", 1, "fill", None, "5552900000091", date(2024, 3, 2)),
        ("TITULAR", 2, "replace", "5552900000002", "5552900000093", date(2024, 3, 1)),
        ("TITULAR", 3, "clear", "5552900000003", None, None),
    ]
