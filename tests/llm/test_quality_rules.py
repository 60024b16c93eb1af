"""The low-quality texts in these tests are synthetic."""

import re
from collections import Counter

from ontime.llm import queries
from ontime.llm.quality_rules import (
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    Policy,
    apply_policy,
    compute_text_metrics,
    compute_rule_ablations,
    rule_bit,
    write_rule_ledger,
)
from tests.llm.brute_force import compute_base_metrics
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    read_sample_documents,
)
from tests.support import physical_plan, collect_sorted_rows

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

CLEAN_TEXT = generate_text(60, 1) + "."
FAILING_TEXT_BY_RULE = {
    "too_few_words": generate_text(19, 1) + ".",
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "odd_word_length": " ".join(word * 4 for word in CLEAN_TEXT.split()),
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": "\nhome\nback\n".join(
        generate_text(10, seed) + "." for seed in range(9)
    ),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": " ".join(str(number**3) for number in range(10, 70)) + ".",
    "few_distinct_words": generate_text(60, 1)
    .translate(str.maketrans("", "", ",."))
    .split()[0]
    + " one two" * 30
    + ".",
    "broken_encoding": CLEAN_TEXT.replace("k", "\N{REPLACEMENT CHARACTER}"),
    "unfinished": CLEAN_TEXT + " and",
}


def test_metrics_match_brute_force(spark):
    repetitive_texts = [
        "a " * 8,
        "a " * 9,
        "a b " * 5 + "c",
        "x\n\n \nx\nx \r\n \n<x>",
        f"{generate_text(8, 1)} z\n{generate_text(8, 1)}",
    ]
    documents = [
        *enumerate([*repetitive_texts, *FAILING_TEXT_BY_RULE.values()]),
        *edge_case_documents(),
    ]
    ledger_df = write_rule_ledger(make_documents_df(spark, documents))
    assert Counter(collect_sorted_rows(ledger_df, *METRIC_COLUMNS)) == Counter(
        (id_, *compute_base_metrics(text)) for id_, text in documents
    )


def test_sample_matches_brute_force(spark, small_dir):
    result = queries.rule_verdicts(spark, small_dir).toArrow()
    assert collect_sorted_rows(result, *METRIC_COLUMNS) == [
        (id_, *compute_base_metrics(text))
        for id_, text in read_sample_documents(small_dir)
    ]
    for n_words, n_repeat_words, base_failed, is_kept in collect_sorted_rows(
        result, "n_words", "n_repeat_words", "base_failed", "kept"
    ):
        assert base_failed == (
            n_words < 20 or 100 * n_repeat_words > 30 * n_words
        ) and not (base_failed and is_kept)


def test_policies_and_ablations_use_stored_bitmask(spark, tmp_path):
    write_rule_ledger(
        make_documents_df(
            spark, [*enumerate(FAILING_TEXT_BY_RULE.values()), (99, CLEAN_TEXT)]
        ),
        str(tmp_path),
    )
    ledger_df = spark.read.parquet(f"{tmp_path}/quality_ledger")
    failure_masks = dict(collect_sorted_rows(ledger_df, "doc_id", "failed_rules"))
    assert failure_masks[99] == 0 and all(
        failure_masks[doc_id] & rule_bit(rule)
        for doc_id, rule in enumerate(FAILING_TEXT_BY_RULE)
    )

    def get_passing_ids(policy: Policy) -> set[int]:
        return {
            doc_id
            for doc_id, is_kept in collect_sorted_rows(
                apply_policy(ledger_df, policy), "doc_id", "kept"
            )
            if is_kept
        }

    standard_ids = get_passing_ids(STANDARD_POLICY)
    assert (standard_ids, get_passing_ids(STRICT_POLICY)) == (
        {list(FAILING_TEXT_BY_RULE).index("unfinished"), 99},
        {99},
    )
    toggled_policies = {
        rule: Policy("trial", tuple(set(STANDARD_POLICY.rules) ^ {rule}))
        for rule in RULES
    }
    flipped_counts = {
        rule: len(get_passing_ids(policy) ^ standard_ids)
        for rule, policy in toggled_policies.items()
    }
    assert (
        dict(
            collect_sorted_rows(
                compute_rule_ablations(ledger_df), "rule", "flipped_docs"
            )
        )
        == flipped_counts
    )


def test_metrics_plan_has_no_python_udf_or_shuffle(spark):
    plan = physical_plan(
        compute_text_metrics(make_documents_df(spark, [(1, CLEAN_TEXT)]))
    )
    assert (
        not re.search("Python|Pandas|InArrow|Exchange", plan)
        and plan.count("zip_with") == 6
    )


def test_empty_table_has_an_empty_ledger(spark):
    ledger_df = write_rule_ledger(make_documents_df(spark, []))
    assert (
        apply_policy(ledger_df).count()
        == compute_rule_ablations(ledger_df).count()
        == 0
    )
