"""Schema definitions and schema validation for the source tables."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

HOLDERS = "clientes"
DEPENDENTS = "dependentes"
ADDRESSES = "enderecos"
STATUSES = "status_cliente"
PAYMENT_METHODS = "formas_pagamento"
PLANS = "planos"
HISTORY = "historico_conversa"
TOPICS = "historico_conversa_tipo_assunto"
CHANGES = "clientes_alteracoes"
SHEET_ROWS = "planilha_linhas"
CAMPAIGNS = "campanhas"
PARTICIPANTS = "campanha_participantes"

# The tables that the contact list is built from.
LIST_TABLES = (
    HOLDERS,
    DEPENDENTS,
    ADDRESSES,
    STATUSES,
    PAYMENT_METHODS,
    PLANS,
    HISTORY,
    TOPICS,
)

TOPIC_COLUMN = "historico_conversa_tipo_assunto_id"

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DAY = DateType()
_TIME = TimestampNTZType()
_MONEY = DecimalType(12, 2)

HOLDER_ATTRIBUTES = {
    "endereco_id": _ID,
    "status_cliente_id": _ID,
    "forma_pagamento_id": _ID,
    "plano_id": _ID,
    "idade": _INT,
    "data_inicio_plano": _DAY,
    "data_nascimento": _DAY,
    "nome": _TEXT,
    "genero": _TEXT,
    "cpf": _TEXT,
    "email": _TEXT,
    "telefone": _TEXT,
    "valor_desconto_carne": _MONEY,
    "valor_desconto_cartao_credito": _MONEY,
    "tipo_contrato": _TEXT,
}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    HOLDERS: _schema(id=_ID, **HOLDER_ATTRIBUTES),
    DEPENDENTS: _schema(
        id=_ID,
        cliente_id=_ID,
        data_nascimento=_DAY,
        nome=_TEXT,
        cpf=_TEXT,
        email=_TEXT,
        telefone_celular=_TEXT,
    ),
    ADDRESSES: _schema(id=_ID, cep=_TEXT, bairro=_TEXT, cidade=_TEXT),
    STATUSES: _schema(id=_ID, nome=_TEXT),
    PAYMENT_METHODS: _schema(id=_ID, nome=_TEXT),
    PLANS: _schema(
        id=_ID, nome=_TEXT, mensalidade_carne=_MONEY, mensalidade_cartao_credito=_MONEY
    ),
    HISTORY: _schema(
        id=_ID,
        cliente_id=_ID,
        historico_conversa_tipo_assunto_id=_ID,
        data_conversa=_TIME,
        data_registro=_TIME,
        canal=_TEXT,
        duracao_segundos=_INT,
        descricao=_TEXT,
    ),
    TOPICS: _schema(id=_ID, nome=_TEXT),
    CHANGES: _schema(
        alteracao_id=_ID,
        cliente_id=_ID,
        operacao=_TEXT,
        alterado_em=_TIME,
        recebido_em=_TIME,
        **HOLDER_ATTRIBUTES,
    ),
    SHEET_ROWS: _schema(aba=_TEXT, linha=_ID, celulas=ArrayType(_TEXT)),
    CAMPAIGNS: _schema(id=_ID, nome=_TEXT, data_inicio=_DAY, data_fim=_DAY),
    PARTICIPANTS: _schema(
        id=_ID, campanha_id=_ID, cliente_id=_ID, grupo=_TEXT, data_uso=_DAY
    ),
}

# Minimal schemas for sources that provide only the columns the contact list reads.
LIST_SCHEMAS = {
    **{name: SCHEMAS[name] for name in LIST_TABLES},
    HISTORY: _schema(cliente_id=_ID, historico_conversa_tipo_assunto_id=_ID),
    TOPICS: _schema(id=_ID),
}

Schemas = Mapping[str, StructType]

# Source types accepted for each declared type: databases store ids as INT and dates as DATETIME.
_COMPATIBLE_TYPES = {
    _ID: IntegralType,
    _INT: IntegralType,
    _MONEY: NumericType,
    _DAY: (TimestampNTZType, TimestampType),
    _TIME: TimestampType,
}


class SourceError(ValueError):
    """Raised when a source table is missing or fails validation."""


def check_schema(
    table: str, actual_schema: StructType, schemas: Schemas = SCHEMAS
) -> None:
    """Validate ``actual_schema``, raising a ``SourceError`` that lists all missing columns and incompatible types."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in schemas[table]:
        actual = actual_types.get(field.name)
        expected = field.dataType.simpleString()
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif actual.simpleString() != expected and not isinstance(
            actual, _COMPATIBLE_TYPES.get(field.dataType, ())
        ):
            errors.append(
                f"column {field.name} is {actual.simpleString()}, not {expected}"
            )
    if errors:
        raise SourceError(f"table {table}: {'; '.join(errors)}")
