"""Demographic and contract features for plan holders."""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, exp, log1p, when

from dialbook.rules import CARD_PAYMENT, MAX_PLAUSIBLE_AGE, SLIP_PAYMENT

# The columns that ``holder_features`` reads; ``dependents`` comes from ``with_dependent_count``.
HOLDER_INPUT_COLUMNS = (
    "idade",
    "dependents",
    "forma_pagamento_id",
    "data_inicio_plano",
)

_TYPICAL_AGE = 45


def holder_features(as_of: Column) -> list[Column]:
    """Build age, household size, payment method and sign-up recency features at ``as_of``. Each has a baseline of 0."""
    age = col("idade")
    payment_method = col("forma_pagamento_id")
    tenure_days = datediff(as_of, "data_inicio_plano")
    return [
        when(age.between(1, MAX_PLAUSIBLE_AGE), (age - _TYPICAL_AGE) / 10),
        log1p("dependents"),
        payment_method == SLIP_PAYMENT,
        payment_method == CARD_PAYMENT,
        when(tenure_days < 0, 1.0).otherwise(exp(-tenure_days / 90)),
    ]
