"""Test detection of unknown senders and receivers."""

import pytest

from tallyhouse.operators import parties
from tallyhouse.operators.parties import KnownUsers
from tallyhouse.sources.tables import literal_table
from tests.support import rows


@pytest.mark.parametrize("limit, is_broadcast", [(10, True), (0, False)])
def test_unknown_users_are_flagged_exactly_when_user_count_exceeds_broadcast_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(parties, "MAX_BROADCAST_USERS", limit)
    user_ids = [*range(-66, 130, 3), 63, None, -(2**63), 2**63 - 1]
    lookup_ids = [*range(-70, 200), -(2**63), 1 - 2**63, 2**63 - 2, 2**63 - 1, 2**32]
    pairs = list(zip(lookup_ids, reversed(lookup_ids)))
    known_users = KnownUsers(literal_table(spark, zip(user_ids), "user_id bigint"))
    flagged_df = known_users.mark_strangers(
        literal_table(spark, pairs, "sender_id bigint, receiver_id bigint")
    )
    assert rows(flagged_df) == sorted(
        (*pair, *(party_id not in user_ids for party_id in pair)) for pair in pairs
    )
    assert known_users.are_few == is_broadcast
