"""Business rules for contact eligibility, and the labels used in outputs."""

from dataclasses import dataclass
from datetime import date, timedelta

# Labels for the TIPO and USO columns, and the default contract type for holders without one.
HOLDER = "TITULAR"
DEPENDENT = "DEPENDENTE"
USED = "USOU"
NOT_USED = "N.USOU"
DEFAULT_CONTRACT_TYPE = "Contrato digital"

# IDs in status_cliente and formas_pagamento.
ACTIVE_STATUS = 3
CANCELLED_STATUS = 5
CARD_PAYMENT = 13
SLIP_PAYMENT = 14

ADULT_AGE = 18
MAX_PLAUSIBLE_AGE = 120

# Placeholder that attendants enter for an unknown date.
DUMMY_DATE = date(1900, 1, 1)

# IDs of the conversation topics that indicate the holder used the service.
SERVICE_TOPICS = (
    1,
    2,
    4,
    5,
    6,
    7,
    8,
    9,
    10,
    11,
    14,
    15,
    16,
    17,
    18,
    19,
    20,
    21,
    24,
    27,
    28,
    29,
    30,
    33,
    34,
    36,
    39,
    41,
    42,
    43,
    44,
    45,
    46,
    47,
    55,
    61,
    62,
    64,
    65,
    66,
    71,
    77,
    78,
    81,
    82,
    84,
    87,
    90,
    94,
    96,
    97,
)

# Placeholder phone numbers, in normalized form.
BLOCKED_PHONES = (
    "000000000",
    "0000000000",
    "00000000000",
    "51",
    "51000000",
    "51000000000",
    "51900000000",
    "51999988888",
    "51999999999",
    "99999999999",
)


@dataclass(frozen=True)
class Rules:
    """Eligibility criteria and as-of date for the contact list.

    Ages and tenures are computed relative to ``as_of`` rather than the current date, so runs are reproducible.
    """

    as_of: date = date(2025, 2, 28)
    status: int = ACTIVE_STATUS
    payment_methods: tuple[int, ...] = (CARD_PAYMENT, SLIP_PAYMENT)
    excluded_plans: tuple[int, ...] = (10, 19, 20)
    minimum_age: int = ADULT_AGE
    service_topics: tuple[int, ...] = SERVICE_TOPICS
    blocked_phones: tuple[str, ...] = BLOCKED_PHONES

    def start_of_last(self, days: int) -> date:
        """Return the start of a lookback window of ``days`` days ending on the as-of date, inclusive."""
        return self.as_of - timedelta(days - 1)


DEFAULT_RULES = Rules()
