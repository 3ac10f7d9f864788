import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import expr

from tallyhouse.llm import bitmap_index
from tallyhouse.llm.merkle import (
    DOCUMENT_FIELDS,
    TreeShape,
    compare_manifests,
    find_changes,
    update_manifest,
    verify_documents,
    write_manifest,
)
from tallyhouse.llm.queries import read_corpus_table, manifest_check
from tallyhouse.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    uses_python_worker,
    with_clashing_columns,
)
from tests.support import sort_rows, rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(nodes, arity):
    """Return the Merkle root and an inclusion proof for each leaf."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def reference_verification(records, arity=3, presented=lambda row: row):
    """Compute the expected result of verifying each row against the manifest of all rows, using an in-memory sort."""
    sources = defaultdict(lambda: ({}, []))
    for row in sorted(set(records), key=leaf_of):
        rows_by_id, unindexed = sources[row[1]]
        if row[0] is None or rows_by_id.setdefault(row[0], row) != row:
            unindexed.append(row)
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    groups = [
        [*map(rows_by_id.get, sorted(rows_by_id)), *unindexed]
        for rows_by_id, unindexed in map(sources.get, names)
    ]
    trees = [
        build_reference_tree(list(map(leaf_of, source_rows)), arity)
        for source_rows in groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], arity
    )
    expected = []
    for source_rows, (subroot, proofs), subroot_proof in zip(
        groups, trees, subroot_proofs
    ):
        for row, proof in zip(source_rows, proofs):
            node = leaf_of(presented(row))
            for left, right in proof + subroot_proof:
                node = digest(left, node, right)
            proof_digest = digest(
                *(left + right for left, right in proof + subroot_proof)
            )
            expected.append(
                (row[0], leaf_of(row), subroot, root, proof_digest, node, node == root)
            )
    return sort_rows(expected)


def test_bitmap_ranks_match_sorted_positions(spark, as_if_large):
    rng = random.Random(0)
    ids = {
        -(2**63),
        2**63 - 1,
        *range(-70, 4200),
        *(rng.getrandbits(bits) for bits in range(63) for _ in "abc"),
    }
    groups = {"all": sorted(ids), "odd": sorted(doc_id for doc_id in ids if doc_id % 2)}
    members = [
        (group, doc_id) for group, doc_ids in groups.items() for doc_id in doc_ids
    ]
    bitmaps = bitmap_index.build_bitmaps(
        literal_table(spark, members * 2, "group string, id bigint")
    )
    lookups = literal_table(
        spark,
        [(group, doc_id) for group in groups for doc_id in ids],
        "group string, id bigint",
    )
    joined = lookups.withColumn("chunk", expr(bitmap_index.CHUNK)).join(
        bitmaps, ["group", "chunk"], "left"
    )
    assert rows(
        joined.select("group", bitmap_index.rank().alias("rank"), "id").dropna()
    ) == [
        (group, *ranked)
        for group, doc_ids in groups.items()
        for ranked in enumerate(doc_ids)
    ]
    ranked = joined.withColumn("position", bitmap_index.rank()).filter(
        "position IS NOT NULL"
    )
    assert rows(ranked.select("group", bitmap_index.select())) == sorted(members)


def test_sample_corpus_with_changed_documents(spark, data_dir):
    docs = read_corpus_table(spark, data_dir, "documents")
    result = manifest_check(
        docs, docs.withColumn("text", expr("if(doc_id % 5 = 0, text || '.', text)"))
    )
    expected = reference_verification(
        rows(docs, *DOCUMENT_FIELDS),
        presented=lambda r: r if r[0] % 5 else (*r[:4], r[4] + "."),
    )
    assert rows(result) == expected and {row[-1] for row in expected} == {False, True}
    assert not uses_python_worker(
        result
    ) and "rangepartitioning" not in get_executed_plan(result)


@pytest.mark.parametrize(
    ("arity", "sizes"),
    [(3, [1, 2, 3, 4, 9, 10, 80, 81, 82, 6561, 6562]), (2, [64, 65, 129])],
)
def test_source_sizes_at_run_and_tile_boundaries(spark, as_if_large, arity, sizes):
    sizes = [*sizes, *[1] * (82 - len(sizes))]
    records = [
        (7 * n - 99, f"source {s}", "en", 1, "x")
        for s, size in enumerate(sizes)
        for n in range(size)
    ]
    docs = literal_table(spark, records, DOCUMENT_SCHEMA).repartition(5)
    assert rows(
        manifest_check(docs, docs, TreeShape(arity=arity))
    ) == reference_verification(records, arity)


def test_edge_case_rows(spark):
    sources = [None, "", "a", "B", "￿", "🙂"]
    records = [
        (i, sources[i % 6], None, None, text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    records += [
        records[3],
        records[3],
        (3, "B", "de", 2, "other"),
        (-5, "a", "en", -1, "é" * 1_000_000),
        (None,) * 5,
    ]
    records += [
        (None, source, "en", i, "")
        for i in range(40)
        for source in ("a", "only strays")
    ]
    docs = with_clashing_columns(
        literal_table(spark, records, DOCUMENT_SCHEMA),
        "group",
        "id",
        "hash",
        "position",
        "leaf",
    )
    assert rows(manifest_check(docs, docs)) == reference_verification(records)


def test_single_leaf_is_root_and_unknown_documents_have_no_proof(spark, tmp_path):
    record = (1, "web", "en", 1, "x")
    root = write_manifest(literal_table(spark, [record], DOCUMENT_SCHEMA), tmp_path)
    docs = literal_table(
        spark,
        [record, (2, *record[1:]), (None, *record[1:]), (1, "books", *record[2:])],
        DOCUMENT_SCHEMA,
    )
    unmatched = [
        (doc_id, None, None, root, None, None, False) for doc_id in (None, 1, 2)
    ]
    assert root == leaf_of(record)
    assert rows(verify_documents(docs, tmp_path)) == sort_rows(
        [(1, root, root, root, [], root, True), *unmatched]
    )
    with pytest.raises(FileExistsError):
        write_manifest(docs, tmp_path)


def test_empty_manifest_and_invalid_arity(spark, tmp_path):
    empty_docs, unknown_docs = (
        literal_table(spark, records, DOCUMENT_SCHEMA)
        for records in ([], [(1, "web", "en", 1, "x")])
    )
    assert write_manifest(empty_docs, tmp_path) is None
    assert rows(verify_documents(empty_docs, tmp_path)) == []
    assert rows(verify_documents(unknown_docs, tmp_path), "root", "verified") == [
        (None, False)
    ]
    with pytest.raises(ValueError):
        TreeShape(arity=1)


def reference_diff(old, new):
    before, after = (
        {(row[1], row[0]): leaf_of(row) for row in snapshot} for snapshot in (old, new)
    )
    leaves = {
        key: (before.get(key), after.get(key)) for key in before.keys() | after.keys()
    }
    change_types = {
        (False, True): "added",
        (True, False): "removed",
        (True, True): "changed",
    }
    return sort_rows(
        (*key, change_types[bool(prev), bool(curr)], prev, curr)
        for key, (prev, curr) in leaves.items()
        if prev != curr
    )


def test_detected_changes_match_full_diff(spark, tmp_path, as_if_large):
    rng = random.Random(0)
    ids = {
        -(2**63),
        2**63 - 1,
        *range(-200, 4300, 3),
        *(rng.getrandbits(40) for _ in range(300)),
    }
    old = [
        (doc_id, source, "en", 1, "x")
        for doc_id in sorted(ids)
        for source in (None, "", "same", "gone")
    ]
    sampled = [row for row in old if row[1] in (None, "") and rng.random() < 0.9]
    new = [row if rng.random() < 0.9 else (*row[:4], None) for row in sampled]
    new += [
        *(row for row in old if row[1] == "same"),
        *((n, source, "en", 1, "y") for n in (2, 5) for source in "=a"),
    ]
    old_docs, new_docs = (
        literal_table(spark, snapshot, DOCUMENT_SCHEMA) for snapshot in (old, new)
    )
    write_manifest(old_docs, tmp_path / "old")
    write_manifest(new_docs, tmp_path / "new")
    expected = reference_diff(old, new)
    assert {change for _, _, change, *_ in expected} == {"added", "changed", "removed"}
    assert rows(find_changes(new_docs, tmp_path / "old")) == expected
    assert (
        rows(compare_manifests(spark, tmp_path / "old", tmp_path / "new")) == expected
    )
    assert rows(compare_manifests(spark, tmp_path / "new", tmp_path / "new")) == []


def test_change_detection_with_edge_case_rows(spark, tmp_path):
    def make_docs(records):
        return with_clashing_columns(
            literal_table(spark, records, DOCUMENT_SCHEMA),
            "group",
            "id",
            "hash",
            "key",
            "change",
        )

    unchanged = (1, "a", None, None, "é" * 1_000_000)
    edited = (2, "a", "en", 0, "")
    null_id_row = (None, "a", "en", 1, "x")
    first, second = sorted([(*edited[:4], "one"), (*edited[:4], "two")], key=leaf_of)
    old = [unchanged, edited, null_id_row, (None,) * 5]
    new = [unchanged, unchanged, first, second, (*null_id_row[:4], "y"), (None,) * 5]
    write_manifest(make_docs(old), tmp_path / "old")
    assert rows(find_changes(make_docs(new), tmp_path / "old")) == [
        ("a", None, "added", None, leaf_of(new[4])),
        ("a", None, "removed", leaf_of(null_id_row), None),
        ("a", 2, "added", None, leaf_of(second)),
        ("a", 2, "changed", leaf_of(edited), leaf_of(first)),
    ]
    write_manifest(make_docs([]), tmp_path / "empty", TreeShape(arity=2))
    assert rows(find_changes(make_docs([]), tmp_path / "old")) == reference_diff(
        old, []
    )
    assert rows(
        compare_manifests(spark, tmp_path / "empty", tmp_path / "old")
    ) == reference_diff([], old)
    write_manifest(
        make_docs([]), tmp_path / "ids", TreeShape(fields=("doc_id", "source"))
    )
    with pytest.raises(ValueError, match="different fields"):
        compare_manifests(spark, tmp_path / "old", tmp_path / "ids")


def test_incremental_update_root_matches_full_rebuild(spark, tmp_path):
    old = [(i * 37, "ab"[i % 2], "en", 4, f"text {i}") for i in range(200)]
    # Add conflicting rows for IDs 0 and 74, plus rows with a null ID.
    old += [
        (0, "a", "de", 1, "rival"),
        (74, "a", "de", 1, "rival"),
        (None, None, None, None, None),
    ]
    upserts = [
        (0, "a", "en", 4, "edited"),
        (37, "c", "en", 4, "moved"),
        (5, "b", "en", 4, ""),
        (None, "a", "en", 4, "x"),
    ]
    removed = literal_table(
        spark, [(111,), (111,), (37,), (-1,), (None,)], "doc_id bigint"
    )
    merged = [row for row in old if row[0] not in (0, 37, 111)] + upserts

    write_manifest(
        literal_table(spark, old, DOCUMENT_SCHEMA), tmp_path / "1", TreeShape(arity=4)
    )
    changes = literal_table(spark, upserts * 2, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS hash", "3 AS key"
    )
    root = update_manifest(changes, tmp_path / "1", tmp_path / "2", removed)
    assert root == reference_verification(merged, arity=4)[0][3]
    result = verify_documents(
        literal_table(spark, merged, DOCUMENT_SCHEMA), tmp_path / "2"
    )
    assert rows(result, "count_if(verified)") == [(len(merged),)]


def test_insert_into_empty_manifest_then_delete_all_rows(spark, tmp_path):
    records = [(1, "a", "en", 4, "text")]
    docs = literal_table(spark, records, DOCUMENT_SCHEMA)
    empty_docs = literal_table(spark, [], DOCUMENT_SCHEMA)
    write_manifest(empty_docs, tmp_path / "1")
    assert update_manifest(docs, tmp_path / "1", tmp_path / "2") == leaf_of(records[0])
    assert (
        update_manifest(empty_docs, tmp_path / "2", tmp_path / "3", removed=docs)
        is None
    )
