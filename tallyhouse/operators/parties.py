"""Flags transfers whose sender or receiver is not a known user, without shuffling the transfers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallyhouse.domain import ROLES
from tallyhouse.sources.workspace import Workspace

MAX_BROADCAST_USERS = 2_000_000

_BITMAP_WORD_SQL = "bit_or(shiftleft(1L, int(id & 63)))"
_NOT_IN_BITMAP_SQL = "coalesce(bit_get({0}_match, int({0}_id & 63)), 0) = 0"


class KnownUsers:
    """A set of user ids backed by a single-column DataFrame, which may contain duplicates."""

    def __init__(self, ids: DataFrame):
        self._ids = ids.toDF("id")
        # Exact bitmap with 64 ids per word. It has at most one row per id, and far fewer for sequential ids.
        self._words = self._ids.groupBy(expr("shiftright(bigint(id), 6)")).agg(
            expr(_BITMAP_WORD_SQL)
        )
        self.are_few = (
            ids.count() <= MAX_BROADCAST_USERS
            or self._words.count() <= MAX_BROADCAST_USERS
        )

    def mark_strangers(
        self, transfers: DataFrame, work: Workspace | None = None
    ) -> DataFrame:
        """Add ``sender_unknown`` and ``receiver_unknown`` flags for the ``sender_id`` and ``receiver_id`` columns.

        A small bitmap is broadcast. Joining a large one would shuffle the transfers twice, so an extra scan of the two
        columns and an anti join find the *unknown* ids instead. That lookup table is usually small.
        """
        if self.are_few:
            lookup, join_key_template, flag_template = (
                broadcast(self._words),
                "shiftright(bigint({0}_id), 6)",
                _NOT_IN_BITMAP_SQL,
            )
        else:
            party_ids = transfers.selectExpr(
                "explode(array(sender_id, receiver_id)) AS id"
            ).distinct()
            unknown_ids = (work or Workspace(transfers.sparkSession)).save(
                party_ids.join(self._ids, "id", "left_anti")
            )
            lookup, join_key_template, flag_template = (
                unknown_ids.selectExpr("id", "true"),
                "{0}_id",
                "{0}_match IS NOT NULL",
            )
        for role in ROLES:
            role_lookup = lookup.toDF(f"{role}_lookup", f"{role}_match")
            transfers = transfers.join(
                role_lookup,
                expr(f"{join_key_template.format(role)} = {role}_lookup"),
                "left",
            )
        flag_exprs = (
            f"{flag_template.format(role)} AS {role}_unknown" for role in ROLES
        )
        return transfers.selectExpr(
            "* EXCEPT (sender_lookup, sender_match, receiver_lookup, receiver_match)",
            *flag_exprs,
        )
