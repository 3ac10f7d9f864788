"""Custom screening rule types. They also show how to add a type without modifying the built-in ones."""

from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit

from tallyhouse.operators.rules import BUILT_IN_TYPES, RuleParams, RuleType, is_listed

_MAX_CENTS = 10**18


def round_amount(params: RuleParams) -> tuple[Column, Column]:
    """Flag amounts that are an exact multiple of ``multiple``, which must be positive."""
    multiple = params.number("multiple")
    # Amounts are whole cents, so test divisibility by the smallest multiple that is a whole number of cents.
    divisor_cents = (Fraction(multiple) * 100).numerator if multiple else 0
    if not 0 < divisor_cents < _MAX_CENTS:
        return lit(False), lit("")
    reason = concat(
        lit("Amount "),
        col("amount").cast("string"),
        lit(f" is a multiple of {multiple.text}"),
    )
    return col("amount") % Decimal(divisor_cents).scaleb(-2) == 0, reason


def receiver_blacklist(params: RuleParams) -> tuple[Column, Column]:
    """Flag transactions whose receiver is in ``blacklist``."""
    reason = expr("'Receiver ' || receiver_id || ' is blacklisted'")
    return is_listed("receiver_id", params.user_ids("blacklist")), reason


EXTENDED_TYPES: Mapping[str, RuleType] = {
    **BUILT_IN_TYPES,
    "round_amount": round_amount,
    "receiver_blacklist": receiver_blacklist,
}
