from collections import Counter
from hashlib import sha256

from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.pieces import get_tokenizer_path
from tallyhouse.llm.queries import WORD_TOKENIZER, read_corpus_table, quality_report
from tallyhouse.sources.workspace import Workspace
from tests.llm.support import (
    documents,
    generate_words,
    with_clashing_columns,
    split_words,
)
from tests.llm.test_jaccard import brute_force_dedup
from tests.support import rows, values, write_table


def stage_results(spark, docs, data_dir):
    results, workspace = [docs], Workspace(spark)
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].columns == docs.columns
        results.append(workspace.save(stage(spark, results[-1], data_dir)))
    return results[1:]


def test_each_stage_processes_previous_stage_output(spark, data_dir, sample_texts):
    filtered, deduplicated, mixed, encoded = stage_results(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    assert values(filtered, "doc_id") == values(
        quality_report(spark, data_dir).filter("kept"), "doc_id"
    )

    components = brute_force_dedup(dict(rows(filtered, "doc_id", "text")), 5, 0.8)
    assert values(deduplicated, "doc_id") == [
        doc_id for doc_id, _, min_id, _ in components if doc_id == min_id
    ]

    copies = Counter(values(mixed, "doc_id"))
    word_counts = {n: len(split_words(text)) for n, text in sample_texts.items()}
    available = {
        doc_id: word_counts[doc_id] for doc_id in values(deduplicated, "doc_id")
    }
    assert copies.keys() < available.keys() and set(copies.values()) == {1, 2}
    assert (
        1.45
        < sum(word_counts[doc_id] for doc_id in copies.elements())
        / sum(available.values())
        < 1.55
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    token_ids = {
        n: " ".join(
            map(str, tokenizer.encode(sample_texts[n], add_special_tokens=False).ids)
        )
        for n in copies
    }
    digests = [
        (doc_id, sha256(token_ids[doc_id].encode()).hexdigest())
        for doc_id in copies.elements()
    ]
    assert rows(encoded, "doc_id", "ids_sha256") == digests


def test_edge_case_rows(spark, data_dir):
    first, second, long_text = (
        " ".join(generate_words(seed, length))
        for seed, length in enumerate((100, 100, 100_000))
    )
    records = [
        (1, first, None),
        (1, first, None),
        (2, f"{first} more", "a"),
        (None, second, "a"),
        (3, long_text, "b"),
    ]
    docs = documents(spark, [*records, (4, None, "a"), (5, "", None)], "source string")
    filtered, deduplicated, mixed, encoded = stage_results(
        spark, with_clashing_columns(docs, "kept", "target"), data_dir
    )
    assert values(filtered, "doc_id") == [None, 1, 1, 2, 3]
    assert values(deduplicated, "doc_id") == [None, 1, 3]
    assert values(mixed, "doc_id")[:5] == [None, None, 1, 1, 3]
    assert values(encoded, "doc_id") == values(mixed, "doc_id")


def test_empty_input(spark, tmp_path):
    write_table(
        tmp_path / "documents.parquet", [], "doc_id bigint, text string, source string"
    )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
