"""First-come, first-served conflict resolution, where each claimant acquires all of its keys or none."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.graph import kernels
from tallyhouse.operators.skew import lazy_salted_join, with_group_totals
from tallyhouse.sources.workspace import Workspace

CLAIMS_PER_TASK = 50_000


def find_losing_claimants(claims: DataFrame, work: Workspace) -> DataFrame:
    """Return each numeric ``claimant`` that requests a ``key`` already *acquired* by a lower-numbered claimant.

    Uses parallel greedy matching (Blelloch, Fineman and Shun, 2012): in each round, a claimant that is first on all its
    keys wins, and conflicting claimants are removed. A round resolves any number of conflicts on one key, but only one
    link of a dependency chain. If a round leaves most claims unresolved, or few remain, a single task processes the
    earliest claims sequentially.
    """
    loser_dfs = [claims.select("claimant").limit(0)]
    previous_count = math.inf
    claims = work.save(claims.select("claimant", "key").distinct())
    while True:
        claims, claim_count = work.save_counted(_find_contested_claims(claims))
        if not claim_count:
            break
        use_single_task = (
            claim_count <= CLAIMS_PER_TASK or 2 * claim_count > previous_count
        )
        loser_dfs.append(
            work.save(
                _losers_among_earliest(claims)
                if use_single_task
                else _find_round_losers(claims)
            )
        )
        if use_single_task and claim_count <= CLAIMS_PER_TASK:
            break
        claims = work.save(
            lazy_salted_join(
                claims.drop("first"), loser_dfs[-1], "claimant", "key", "left_anti"
            )
        )
        previous_count = math.inf if use_single_task else claim_count
    return reduce(DataFrame.union, loser_dfs)


def _find_contested_claims(claims: DataFrame) -> DataFrame:
    """Return the claims on keys with multiple claimants, along with each key's ``first`` claimant.

    Keys with the same set of claimants resolve identically, so they are collapsed into a 128-bit digest of that set.
    """
    digest_exprs = {
        f"half{seed}": f"sum(cast(xxhash64({seed}, claimant) AS decimal(28)))"
        for seed in range(2)
    }
    with_totals = with_group_totals(
        claims,
        ["key"],
        "claimant",
        first="min(claimant)",
        rivals="sum(1)",
        **digest_exprs,
    )
    return (
        with_totals.filter("rivals > 1")
        .selectExpr("claimant", "half0 || ' ' || half1 AS key", "first")
        .distinct()
    )


def _find_round_losers(claims: DataFrame) -> DataFrame:
    claimant_status = claims.groupBy("claimant").agg(
        expr("every(claimant = first) AS wins")
    )
    winners = claimant_status.filter("wins").selectExpr("claimant AS first")
    losing_claims = lazy_salted_join(
        claims.filter("claimant != first"), winners, "first", "claimant", "left_semi"
    )
    return losing_claims.select("claimant").distinct()


def _losers_among_earliest(claims: DataFrame) -> DataFrame:
    """Resolve the earliest claims in a single task and return the losers. Later claims cannot change the result."""
    earliest_claims = (
        claims.orderBy("claimant")
        .limit(CLAIMS_PER_TASK)
        .repartition(1)
        .sortWithinPartitions("claimant")
    )
    return earliest_claims.mapInArrow(kernels.settle_claims, "claimant bigint")
