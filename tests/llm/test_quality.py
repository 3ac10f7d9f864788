import re
from collections import Counter

import pytest

from tallyhouse.llm.quality import Rule, assess_quality, filter_by_quality
from tallyhouse.llm.queries import read_corpus_table, quality_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_words,
    uses_python_worker,
    with_clashing_columns,
    split_words,
)
from tests.support import rows

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
GOOD_TEXT = " ".join(generate_words(1, 80))


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "A b c a b c",
        "x\n \nx\n \nx \n<#>",
        "ab c d a bc d",
    ]
    texts.append(" ".join(generate_words(2, 60_000) * 2 + generate_words(3, 30_000)))
    actual = rows(
        assess_quality(documents(spark, enumerate(texts))), "doc_id", *COUNT_COLUMNS
    )
    assert actual == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct trigrams, about ten pairs collide on 32 bits of their hashes.
    text = " ".join(f"w{i}" for i in range(300_000))
    assert rows(
        assess_quality(documents(spark, [(1, text)])), "n_words", "n_repeat_words"
    ) == [(300_000, 0)]


def test_sample_corpus(spark, data_dir, sample_texts):
    report_df = quality_report(spark, data_dir)
    assert rows(report_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *reference_counts(text)) for n, text in sorted(sample_texts.items())
    ]
    assert report_df.filter("base_failed AND kept").isEmpty()
    labelled_df = report_df.filter("NOT base_failed").join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        rows(
            labelled_df.selectExpr("quality", "int(kept)")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rate_by_label[0] < 0.02 and pass_rate_by_label[1] > 0.99


def test_reports_only_the_violated_rule(spark):
    words = generate_words(4, 80)
    lines = [" ".join(words[start : start + 8]) for start in range(0, 80, 8)]
    # Each text is built to violate exactly one rule.
    failing_text_by_rule = {
        "n_words": " ".join(words[:49]),
        "mean_word_length": " ".join(
            word if len(word) < 4 else word * 4 for word in words
        ),
        "symbol_ratio": " | ".join(lines) + " |",
        "non_letter_ratio": " ".join(
            word if len(word) < 4 else f"{word[:3]}{n:03}"
            for n, word in enumerate(words)
        ),
        "capital_ratio": GOOD_TEXT.upper(),
        "stop_word_ratio": " ".join(word for word in words if len(word) > 3),
        "repeat_word_ratio": f"{GOOD_TEXT} {GOOD_TEXT}",
        "dup_line_ratio": "\nmenu\n".join(["", *lines, ""]),
        "bullet_line_ratio": "\n".join(f" • {line}" for line in lines),
        "ellipsis_line_ratio": "... \n".join(lines),
    }
    texts = [*failing_text_by_rule.values(), " ".join(words[:50])]
    actual = rows(
        assess_quality(documents(spark, enumerate(texts))),
        "doc_id",
        "failed_rules",
        "kept",
    )
    assert actual == [
        *((doc_id, [rule], False) for doc_id, rule in enumerate(failing_text_by_rule)),
        (len(failing_text_by_rule), [], True),
    ]


def test_custom_rules_and_stop_words(spark):
    docs = documents(spark, [(1, "och att"), (2, "the of"), (3, None)])
    assert rows(
        filter_by_quality(docs, [Rule("stop_word_ratio", low=0.5)], ["och"]), "doc_id"
    ) == [(1,), (3,)]
    assert filter_by_quality(docs, []).count() == 3
    with pytest.raises(ValueError, match="Unknown measure"):
        Rule("beauty")


def test_filter_runs_in_single_native_pass_and_preserves_input_columns(spark, data_dir):
    docs = with_clashing_columns(
        documents(
            spark, [(None, GOOD_TEXT), (1, GOOD_TEXT), (1, GOOD_TEXT), (2, None)]
        ),
        "kept",
        "n_words",
    )
    assert filter_by_quality(docs).columns == docs.columns
    assert rows(filter_by_quality(docs), "doc_id", "kept") == [
        (None, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]
    assert rows(assess_quality(docs).filter("NOT kept"), "n_words", "size") == [
        (0, "mine")
    ]

    filtered_df = filter_by_quality(read_corpus_table(spark, data_dir, "documents"))
    assert not uses_python_worker(filtered_df) and "Exchange" not in get_executed_plan(
        filtered_df
    )
    # The trigrams are hashed once and sorted twice: once by hash and once by words.
    assert (
        get_executed_plan(filtered_df).count("xxhash64"),
        get_executed_plan(filtered_df).count("sort_array"),
    ) == (1, 2)


def test_empty_input(spark):
    assert rows(assess_quality(documents(spark, []))) == []
