"""Fixed value lists the normalisation rules depend on.

These values define the canonical vocabulary of the billing data (decline
codes, hard-decline set, card brand aliases, e-mail providers, audit
markers). They are kept together here, in their natural order, so that every
job applies the same vocabulary.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gateway decline strings (lower-cased) mapped to canonical decline codes.
DECLINE_CODE_MAP: dict[str, str] = {
    "not enough balance": "insufficient_funds",
    "refused": "do_not_honor",
    "declined non generic": "generic_decline",
    "issuer_not_available": "issuer_unavailable",
    "issuer unavailable": "issuer_unavailable",
    "acquirer error": "acquirer_error",
    "transaction not permitted": "transaction_not_allowed",
    "not supported": "not_supported",
    "card_velocity_exceeded": "velocity_exceeded",
    "withdrawal_count_limit_exceeded": "velocity_exceeded",
    "withdrawal count exceeded": "velocity_exceeded",
    "withdrawal amount exceeded": "velocity_exceeded",
    "issuer suspected fraud": "issuer_suspected_fraud",
    "incorrect_number": "invalid_card",
    "invalid_account": "invalid_card",
    "invalid card number": "invalid_card",
    "lost_card": "lost_stolen_card",
    "stolen_card": "lost_stolen_card",
    "pickup_card": "lost_stolen_card",
    "restricted card": "restricted_card",
    "blocked card": "blocked_card",
    "expired card": "expired_card",
    "incorrect_cvc": "invalid_cvc",
    "cvc declined": "invalid_cvc",
    "invalid pin": "invalid_pin",
    "pin tries exceeded": "invalid_pin",
    "invalid amount": "invalid_amount",
    "revocation_of_authorization": "revocation",
    "revocation_of_all_authorizations": "revocation",
    "revocation of auth": "revocation",
    "authentication required": "authentication_required",
    "reenter_transaction": "processing_error",
    "referral": "call_issuer",
    "stop_payment_order": "stop_payment",
    "invalid_expiry_year": "invalid_expiry",
    "payment_method_not_available": "payment_method_unavailable",
}

# Canonical decline codes after which a retry cannot succeed.
HARD_DECLINE_CODES: tuple[str, ...] = (
    "transaction_not_allowed",
    "card_not_supported",
    "not_supported",
    "fraudulent",
    "fraud",
    "issuer_suspected_fraud",
    "invalid_card",
    "lost_stolen_card",
    "restricted_card",
    "blocked_card",
    "expired_card",
    "invalid_cvc",
    "invalid_pin",
    "invalid_amount",
    "revocation",
    "stop_payment",
    "invalid_expiry",
    "payment_method_unavailable",
)

# Card brand spellings folded to one name.
CARD_BRAND_ALIASES: dict[str, str] = {
    "mastercard": "mc",
    "american_express": "amex",
    "diners_club": "diners",
    "cup": "unionpay",
}

# E-mail domain substrings and their category; the first match wins.
EMAIL_PROVIDERS: tuple[tuple[str, str], ...] = (
    ("gmail", "Gmail"),
    ("hotmail", "Hotmail"),
    ("icloud", "iCloud"),
    ("outlook", "Outlook"),
    ("yahoo", "Yahoo"),
)

# Audit error markers that record a decision, not a real payment call.
NON_CALL_MARKERS: tuple[str, ...] = ("DRY_RUN", "VELOCITY_CAP_7D", "call_retry_api not implemented")

SUCCESS_MESSAGE = "Payment collection success."
NOT_IMPLEMENTED_MESSAGE = "call_retry_api not implemented"


def literal_map(mapping: dict[str, str]) -> Column:
    """A ``MAP<STRING, STRING>`` literal, for lookups inside one expression."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
