import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import prefix_sums, sharding
from tallyhouse.llm.queries import balanced_shards
from tallyhouse.llm.sharding import assign_shards, link_documents_by_key, pair_quotas
from tallyhouse.sources.tables import literal_table
from tests.llm.support import (
    documents,
    uses_python_worker,
    spark_hash,
    with_clashing_columns,
)
from tests.support import rows

LINK_SCHEMA = "src bigint, dst bigint"


def assert_balanced_and_contiguous(assignments, shard_count, slack):
    loads, slots = Counter(), defaultdict(list)
    for row in assignments:
        loads[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert set(loads) <= set(range(shard_count))
    mean_load = loads.total() / shard_count
    max_doc_size = max(row.size for row in assignments)
    assert max(loads.values()) <= (1 + slack) * mean_load + max_doc_size
    assert (
        min(map(loads.__getitem__, range(shard_count)))
        >= (1 - slack) * mean_load - max_doc_size
    )
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_sample_corpus(spark, data_dir, sample_texts):
    result_df = balanced_shards(spark, data_dir)
    assignments = result_df.collect()
    shards_by_text = defaultdict(set)
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int>"
    )
    assert sorted((*row[:4], row.grown_shard) for row in assignments) == [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "bytes", None)
        for doc_id, text in sorted(sample_texts.items())
    ]
    for row in assignments:
        shards_by_text[sample_texts[row.doc_id]].add(row.shard)
    assert len(shards_by_text) < len(assignments) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
    assert_balanced_and_contiguous(assignments, 16, slack=0)
    assert not uses_python_worker(result_df)


def test_label_propagation_reduces_edge_cut_within_quotas(spark):
    rng = random.Random(0)
    # Twelve communities, grouped by id modulo 12, with a few edges between them.
    edges = {(a, a + 12 * rng.randint(1, 19)) for a in range(240) for _ in range(8)}
    edges = [
        (a, b) for a, b in edges | {(a, a + 1) for a in range(0, 240, 23)} if b < 240
    ]
    docs = documents(spark, [(doc_id, "text") for doc_id in range(240)])
    links = literal_table(spark, edges, LINK_SCHEMA)
    edge_cuts = []
    for steps in (0, 1, 6):
        assignments = assign_shards(
            docs, links, 4, slack=0.15, seeding_steps=0, max_steps=steps
        ).collect()
        assert_balanced_and_contiguous(assignments, 4, slack=0.15)
        shard_by_doc = {row.doc_id: row.shard for row in assignments}
        edge_cuts.append(sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges))
    assert (
        edge_cuts[0] > edge_cuts[1] > edge_cuts[2] and edge_cuts[2] < edge_cuts[0] / 2
    )


def generate_community_edges(num_communities, community_size, seed):
    """Generate edges within equal-sized communities whose node ids are randomly assigned."""
    rng = random.Random(seed)
    ids = rng.sample(
        range(num_communities * community_size), num_communities * community_size
    )
    index_pairs = (
        (i, i - i % community_size + rng.randrange(community_size))
        for i in range(len(ids))
        for _ in range(6)
    )
    return sorted({tuple(sorted((ids[a], ids[b]))) for a, b in index_pairs if a != b})


def reference_propagation_step(shard_by_node, edges, min_load, max_load):
    """Run one label propagation step over four shards, assuming documents of size 1."""
    adjacency, proposals, queues = defaultdict(list), {}, defaultdict(list)
    for a, b in edges + [edge[::-1] for edge in edges]:
        adjacency[a].append(b)
    for node, neighbours in adjacency.items():
        votes = Counter(map(shard_by_node.get, neighbours))
        current_votes = votes.pop(shard_by_node[node], 0)
        best_votes, target = max(
            (pair[::-1] for pair in votes.items()), default=(0, None)
        )
        if best_votes > current_votes:
            proposals[node] = best_votes - current_votes, spark_hash(node), target
    for node in sorted(
        proposals,
        key=lambda node: (
            -proposals[node][0].bit_length(),
            spark_hash(node) % 128,
            node,
        ),
    ):
        neighbour_proposals = [
            proposals[neighbour]
            for neighbour in adjacency[node]
            if neighbour in proposals
        ]
        if not any(
            proposal > proposals[node] and proposal[2] != proposals[node][2]
            for proposal in neighbour_proposals
        ):
            queues[shard_by_node[node], proposals[node][2]].append(node)

    def compute_loads(assignments):
        return [list(assignments.values()).count(shard) for shard in range(4)]

    while True:
        new_assignments = shard_by_node | {
            node: target for (_, target), queue in queues.items() for node in queue
        }
        if all(min_load <= load <= max_load for load in compute_loads(new_assignments)):
            return new_assignments
        requested_moves = {pair: len(queue) for pair, queue in queues.items()}
        quotas = pair_quotas(
            requested_moves, compute_loads(shard_by_node), min_load, max_load
        )
        queues = {pair: queues[pair][:quota] for pair, quota in quotas.items()}


def test_each_propagation_step_matches_reference(spark, monkeypatch, caplog):
    def queue_spy(nodes, *args):
        states.append(dict(rows(nodes, "node", "shard")))
        return original_queue(nodes, *args)

    states = []
    original_queue = sharding._queue
    edges = generate_community_edges(8, 50, seed=1)
    monkeypatch.setattr(sharding, "_queue", queue_spy)
    docs = documents(spark, [(doc_id, "") for doc_id in range(400)])
    links = literal_table(spark, edges, LINK_SCHEMA)
    states.append(
        dict(
            rows(
                assign_shards(docs, links, 4, seeding_steps=0, max_steps=3),
                "doc_id",
                "shard",
            )
        )
    )
    assert states[1:] == [
        reference_propagation_step(state, edges, 99, 101) for state in states[:-1]
    ]
    # Slack alone would allow only one incoming document per shard.
    assert sum(states[0][node] != states[1][node] for node in range(400)) > 12
    assert "had not settled after 3 steps" in caplog.text


def test_disjoint_communities_have_low_edge_cut_at_default_slack(spark, caplog):
    edges = generate_community_edges(48, 100, seed=2)
    docs = documents(spark, [(n, "x" * (n % 7)) for n in range(4800)])
    assignments = assign_shards(
        docs, literal_table(spark, edges, LINK_SCHEMA), 16
    ).collect()
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert (
        sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < len(edges) / 10
        and "not settled" not in caplog.text
    )
    assert_balanced_and_contiguous(assignments, 16, slack=0.01)


def test_quotas_allow_swaps_and_cycles_with_zero_slack():
    requested_moves = {(0, 1): 9, (1, 0): 4, (1, 2): 3, (2, 0): 7, (3, 0): 5}
    assert pair_quotas(requested_moves, [50] * 4, 50, 50) == {
        (0, 1): 7,
        (1, 0): 4,
        (1, 2): 3,
        (2, 0): 3,
    }
    assert pair_quotas({(3, 0): 5}, [50, 50, 49, 51], 48, 52) == {(3, 0): 2}


def test_skewed_null_ids_are_distributed_and_shards_stay_balanced(
    spark, monkeypatch, most_rows_with_one_lot
):
    monkeypatch.setattr(prefix_sums, "ROWS_PER_CELL", 100)
    docs = documents(
        spark, [(None, "same")] * 1000 + [(doc_id, "text") for doc_id in range(600)]
    )
    assignments = assign_shards(
        docs, literal_table(spark, [], LINK_SCHEMA), 8
    ).collect()
    assert_balanced_and_contiguous(assignments, 8, slack=0)
    assert len(assignments) == 1600 and most_rows_with_one_lot() == 1


def test_oversized_group_is_split_across_shards(spark, as_if_large):
    docs = documents(
        spark,
        [
            (doc_id, "copy" if doc_id % 3 == 0 else f"{doc_id:04}")
            for doc_id in range(600)
        ],
    )
    assignments = assign_shards(
        docs, link_documents_by_key(docs, col("text")), 8
    ).collect()
    assert Counter(row.shard for row in assignments) == dict.fromkeys(range(8), 75)
    assert (
        max(Counter(row.shard for row in assignments if row.text == "copy").values())
        == 75
    )


def test_edge_case_rows(spark):
    input_rows = [
        (None, None),
        (None, ""),
        (1, "a"),
        (1, "a"),
        (2, "é"),
        (3, "x" * 1_000_000),
        (4, None),
    ]
    docs = with_clashing_columns(documents(spark, input_rows), "shard", "slot", "node")
    links = literal_table(
        spark, [(1, 2), (2, 1), (4, 4), (4, 99), (None, 3)], LINK_SCHEMA
    )
    result_df = assign_shards(docs, links, 3)
    assignments = result_df.collect()
    expected_sizes = [
        (None, 1),
        (None, 1),
        (1, 2),
        (1, 2),
        (2, 3),
        (3, 1_000_001),
        (4, 1),
    ]
    assert rows(result_df, "doc_id", "size", "node") == [
        (*size, "mine") for size in expected_sizes
    ]
    assert len({row.shard for row in assignments if row.doc_id in (1, 2)}) == 1
    assert_balanced_and_contiguous(assignments, 3, slack=0.01)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    docs = documents(spark, [])
    links = literal_table(spark, [], LINK_SCHEMA)
    assert rows(assign_shards(docs, links, 4)) == []
    with pytest.raises(ValueError):
        assign_shards(docs, links, 0)
