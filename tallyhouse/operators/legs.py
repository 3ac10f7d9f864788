"""Splits transfers into sender and receiver legs."""

from pyspark.sql import DataFrame


def explode_legs(
    transfers: DataFrame, *passthrough_cols: str, suffix: str = "id"
) -> DataFrame:
    """Explode each transfer into two rows with ``user_<suffix>`` and the amount in either ``sent`` or ``received``.

    The other amount column is null. This lets both directions be aggregated in one scan and one shuffle.
    """
    sender_leg = (
        f"struct(sender_{suffix} AS user_{suffix}, amount AS sent, NULL AS received)"
    )
    receiver_leg = (
        f"struct(receiver_{suffix} AS user_{suffix}, NULL AS sent, amount AS received)"
    )
    return transfers.selectExpr(
        *passthrough_cols, f"inline(array({sender_leg}, {receiver_leg}))"
    )
