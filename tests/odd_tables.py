"""Source tables with dirty data, edge cases and skew: one hot key accounts for a third of each table.

All names, phones, tax ids and notes are synthetic test data, as are their data quality issues.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import conversation, make_sheet_tab

COMPANY_HOLDER_ID = 7

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    " outer ",
    "tab\there",
    "line\nbreak",
    "dos\r\nbreak",
    "lone\rreturn",
    'say "hi", ok',
    '"',
    "back\\slash\\",
    '\\"',
    "\N{NO-BREAK SPACE}hard",
    "a/b=c%2F",
    "Conceição",
    "Jose\N{COMBINING ACUTE ACCENT}",
    "\N{GRINNING FACE}",
    "\N{HALFWIDTH WHITE CIRCLE}",
    "007",
    "#1",
]
_NAMES = [
    "Mira Quenaldo",
    "MIRA QUENALDO ",
    "Míra Quenald",
    "Mirra Quenalda",
    "ira Quenaldos",
    "Mira Qeunaldo",
    "Tovan Brexis",
    "Tovan d'Brexis",
    "Brexis Tovan",
    "Zé Pô",
    "Abcdef",
    "Abcdefgh",
    "Cdefgh",
]
_DAYS = [
    date(1, 1, 1),
    date(1582, 10, 10),
    date(1900, 1, 1),
    date(1949, 2, 28),
    date(1949, 3, 1),
    date(2000, 2, 29),
    date(2007, 2, 28),
    date(2007, 3, 1),
    date(2025, 2, 28),
    date(2025, 3, 10),
    date(9999, 12, 31),
    None,
]
_PHONES = [
    None,
    "",
    " ( ) - ",
    "(51)",
    "(51) 99999-9999",
    "00000-0000",
    "51\t9",
    "não tem",
    "+55 (52) 3333-4444",
    "052 91234-5678",
    "55 91234-5678",
    "5555912345678",
    "52 6333–4444",
    "٥٢٩١٢٣٤٥٦٧٨",
]
_TAX_IDS = [
    None,
    "",
    "000.000.000-00",
    "11111111111",
    "111111111",
    "12345678",
    "123456789012",
    "001.234.567-89",
    "123456789",
]
_EMAILS = [None, "", "none", "Ana@Example.com ", "ana@example.com"]
_PRICES = [
    None,
    None,
    *map(Decimal, ["0", "0", "-5", "0.01", "49.9", "1234.5", "20000", "9999999999.99"]),
]
_RAW_DATE_STRINGS = [
    "2024-02-29",
    "2023-02-29",
    "0000-01-01",
    "0001-01-01",
    "2024-3-1",
    " 2024-03-01",
    "2024-03-01\n",
    "01/03/2024",
    "",
    None,
]
_RAW_PRICE_STRINGS = [
    "2.675",
    "0.125",
    "-0.001",
    " 1.5e2 ",
    "+.5",
    "5.",
    "89,90",
    "R$ 5",
    "NaN",
    "1e999",
    "1d",
    "0x10",
    "5\n",
    "",
    None,
]
_OUTCOMES = ["ATENDEU", " atendeu", "AGENDOU", "NÃO LIGAR", "", None]
_HEADER = [
    "NOME",
    "TELEFONE",
    "CPF",
    "DATA_NASCIMENTO",
    "DATA_INICIO_PLANO",
    "DESCONTO_VALOR",
    "DATA_CONTATO",
    "RESULTADO",
    "OBSERVACAO",
]

# This hour does not exist in the session time zone because of the DST transition.
_DST_GAP_START = datetime(2024, 3, 10, 2, 0)


def generate_edge_case_tables(seed=1):
    """Generate rows for every source table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    history = [rng.conversation(conversation_id) for conversation_id in range(2500)]
    changes = [rng.change(change_id) for change_id in range(700)]
    # Simulate duplicate delivery, including one heavily duplicated conversation.
    history += (
        history[:200]
        + [
            conversation(
                2**40, COMPANY_HOLDER_ID, 1, _DST_GAP_START, duracao_segundos=5
            )
        ]
        * 1300
    )
    changes += changes[:80]
    rng.shuffle(history)
    rng.shuffle(changes)
    company_overrides = {
        "status_cliente_id": 3,
        "forma_pagamento_id": 14,
        "plano_id": 1,
        "idade": 18,
        "telefone": None,
    }
    return {
        "clientes": [
            {
                "id": id,
                **rng.holder(),
                **(company_overrides if id == COMPANY_HOLDER_ID else {}),
            }
            for id in rng.holder_ids
        ],
        "dependentes": [
            {
                "id": id,
                "cliente_id": rng.holder_id(),
                **rng.person(),
                "telefone_celular": rng.phone(),
            }
            for id in [*range(450), 2**33]
        ],
        "enderecos": [{"id": id, **rng.address()} for id in range(150)],
        "status_cliente": [{"id": 3, "nome": "Ativo"}, {"id": 5, "nome": None}],
        "formas_pagamento": [{"id": 14, "nome": "Carnê "}],
        "planos": [
            {
                "id": id,
                "nome": name,
                "mensalidade_carne": slip_price,
                "mensalidade_cartao_credito": card_price,
            }
            for id, name, slip_price, card_price in [
                (1, "Total", Decimal("89.9"), Decimal("80")),
                (2, "Total", None, Decimal("0")),
                (3, None, Decimal("1380.5"), None),
                (10, 'Old, "closed"', Decimal("10"), Decimal("10")),
            ]
        ],
        "historico_conversa": history,
        "historico_conversa_tipo_assunto": [
            {"id": id, "nome": rng.choice(["Dúvida", None])} for id in range(1, 13)
        ],
        "clientes_alteracoes": changes,
        "planilha_linhas": [
            *rng.tab("big", 1, _HEADER, 300),
            *rng.tab("reversed", 5, _HEADER[::-1], 60),
            *rng.tab(
                "misspelt",
                -3,
                ["Nome", "CPF ", None, "TELEFONE", "RESULTADO", "TELEFONE"],
                40,
            ),
            *rng.tab("no outcome", 1, ["CPF", "DATA_CONTATO"], 20),
            *rng.tab("only a header", 1, _HEADER, 0),
            *rng.tab("", 2**40, [], 3),
            *make_sheet_tab(
                "a/b=c%2F ~ção*+",
                [" cpf", "Telefone ", "data_contato", "Resultado"],
                *(rng.reported_number() for _ in range(60)),
            ),
        ],
        "campanhas": [
            {"id": id, "data_inicio": end_date - timedelta(59), "data_fim": end_date}
            for id, end_date in enumerate(
                [
                    date(2024, 3, 10),
                    date(2024, 3, 11),
                    date(2025, 2, 28),
                    date(2020, 1, 1),
                ]
            )
        ],
        "campanha_participantes": [
            rng.participant(participant_id) for participant_id in range(600)
        ]
        * 2,
    }


class _RandomDataGenerator(Random):
    holder_ids = (*range(300), -4, 2**33, 2**62)

    def mostly(self, hot_value, edge_cases, typical_value):
        """Sample a skewed value: the hot value (1/3), an edge case (1/6) or the typical value (1/2)."""
        return self.choice(
            [
                hot_value,
                hot_value,
                self.choice(edge_cases),
                typical_value,
                typical_value,
                typical_value,
            ]
        )

    def holder_id(self):
        return self.mostly(
            COMPANY_HOLDER_ID, [None, 999, 1000, -4, 2**33], self.randrange(220)
        )

    def phone(self):
        return self.mostly(
            "(52) 91111-1111", _PHONES, f"(52) 9{self.randrange(350):04d}-0000"
        )

    def tax_id(self):
        return self.mostly(
            "529.982.247-25", _TAX_IDS, f"{self.randrange(900):03d}.456.789-00"
        )

    def time(self):
        offset = timedelta(
            days=self.choice([-70, -31, -7, -1, 0, 1, 7, 30, 355, 356]),
            minutes=30 * self.randrange(4),
        )
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))
        return self.choice(
            [
                _DST_GAP_START,
                _DST_GAP_START + offset + jitter,
                _DST_GAP_START + offset + jitter,
            ]
        )

    def person(self):
        random_name = "".join(self.choices("abc", k=self.randrange(6, 10)))
        return {
            "nome": self.choice(
                [
                    self.choice([None, *EDGE_CASE_TEXTS]),
                    self.choice(_NAMES),
                    random_name,
                    random_name,
                ]
            ),
            "data_nascimento": self.mostly(
                date(1980, 5, 5),
                _DAYS,
                date(1990, 1, 1) + timedelta(self.randrange(60)),
            ),
            "cpf": self.tax_id(),
            "email": self.mostly(
                "none@example.com", _EMAILS, f"u{self.randrange(100)}@example.com"
            ),
        }

    def holder(self):
        tenure_days = self.choice(
            [0, 1, 2, 30, 31, 60, 61, 355, 360, 361, 386, 400, 690, 691]
        )
        return {
            **self.person(),
            "endereco_id": self.mostly(1, [None, 999], self.randrange(150)),
            "status_cliente_id": self.mostly(3, [None, 5, 5, 5, 9], 3),
            "forma_pagamento_id": self.mostly(13, [None, 1, 14], 14),
            "plano_id": self.mostly(1, [None, 10, 19, 20], self.choice([2, 3, 23])),
            "idade": self.mostly(
                44,
                [None, -1, 0, 17, 999, 2**31 - 1],
                self.choice([18, 19, 34, 35, 55, 56, 75, 76]),
            ),
            "data_inicio_plano": self.mostly(
                date(2024, 3, 10), _DAYS, date(2025, 2, 28) - timedelta(tenure_days)
            ),
            "genero": self.choice(["F", "M", "", None]),
            "telefone": self.phone(),
            "valor_desconto_carne": self.choice(_PRICES),
            "valor_desconto_cartao_credito": self.choice(_PRICES),
            "tipo_contrato": self.choice([None, "", "Televenda "]),
        }

    def address(self):
        malformed_city = self.choice(["\tsão zé ", "Sao Ze", "x" * 300])
        return {
            "cep": self.mostly(
                "00100-000",
                [None, "", "0010000", "\t 00.100-001 "],
                f"0020{self.randrange(9)}123",
            ),
            "bairro": self.mostly(
                "Centro", [None, *EDGE_CASE_TEXTS], f" Vila\t {self.randrange(20)}"
            ),
            "cidade": self.mostly(
                "São Zé", [None, " \t ", *EDGE_CASE_TEXTS], malformed_city
            ),
        }

    def conversation(self, conversation_id):
        event_time = self.time() if self.random() < 0.95 else None
        delay = timedelta(
            hours=self.choice([0, 24, 168]), microseconds=self.choice([-500_000, 0, 1])
        )
        return conversation(
            conversation_id,
            self.holder_id(),
            self.mostly(1, [None, 3, 96, 12], self.randrange(2, 10)),
            event_time,
            data_registro=(
                event_time + delay if event_time and self.random() < 0.9 else None
            ),
            canal=self.choice(["telefone", "Telefone ", "", None, "BALCÃO"]),
            duracao_segundos=self.choice(
                [None, -1, 0, 2**31 - 1, self.randrange(900), self.randrange(900)]
            ),
            descricao=self.choice([None, "ok", "OK", *EDGE_CASE_TEXTS]),
        )

    def change(self, change_id):
        operation = self.choice(["I", "U", "U", "U", "D", "d"])
        row = {} if operation == "D" and self.random() < 0.5 else self.holder()
        holder_id = self.holder_id()
        return {
            **row,
            "alteracao_id": change_id,
            "cliente_id": 1001 if holder_id is None else holder_id,
            "operacao": operation,
            "alterado_em": self.time(),
        }

    def reported_number(self):
        call_date = self.choice(
            ["2024-03-01", " 01/03/2024", "02/03/2024", "30/02/2024"]
        )
        return [
            self.tax_id(),
            self.phone(),
            call_date,
            self.choice(["numero errado", "ATENDEU", "AGENDOU", "OCUPADO"]),
        ]

    def participant(self, participant_id):
        return {
            "id": participant_id,
            "campanha_id": self.mostly(0, [None, 9], self.randrange(3)),
            "cliente_id": self.holder_id(),
            "grupo": self.mostly(
                "CONTATO",
                [None, "", " contato ", "OUTRO"],
                self.choice(["Controle ", "CONTATO"]),
            ),
            "data_uso": self.choice([None, self.time().date()]),
        }

    def tab(self, name, first_row_number, header, num_rows):
        rows = [header]
        for _ in range(num_rows):
            is_opt_out = self.random() < 0.05
            cells = {
                "NOME": self.choice([None, "NOME", *EDGE_CASE_TEXTS]),
                "TELEFONE": self.choice(
                    [*_PHONES, f"52 9{self.randrange(350):04d}0000"]
                ),
                "CPF": self.choice(_TAX_IDS) if is_opt_out else self.tax_id(),
                "DATA_NASCIMENTO": self.choice(_RAW_DATE_STRINGS),
                "DATA_INICIO_PLANO": self.choice(_RAW_DATE_STRINGS),
                "DESCONTO_VALOR": self.choice(_RAW_PRICE_STRINGS),
                "DATA_CONTATO": self.choice(
                    [self.choice(_RAW_DATE_STRINGS), str(self.time().date())]
                ),
                "RESULTADO": " nao ligar " if is_opt_out else self.choice(_OUTCOMES),
            }
            row = [cells.pop(column_name, "other") for column_name in header] + [
                "beyond the header"
            ]
            rows.append(row[: self.choice([0, 3, *[len(header)] * 8, len(row)])])
        return [
            {"aba": name, "linha": first_row_number + 2 * index, "celulas": row}
            for index, row in enumerate(rows)
        ]
