"""Rule-based quality filtering with a ledger of failure bitmasks, using only built-in DataFrame functions.

Text metrics are computed once. The ledger persists the metrics and a bitmask of failed rules, so applying
a new policy or running a rule ablation only scans a few integers per document.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.llm.corpus import evaluate_once, text_or_empty
from ontime.operators.materialize import materialize_parquet

LEDGER_TABLE = "quality_ledger"
WINDOW_WORDS = 8

# Failure predicates over the text metrics. A rule's position determines its bit, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many_symbols": "100 * n_symbols > 15 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "2 * n_capitals > word_chars",
    "few_letters": "2 * n_other_chars > word_chars",
    "few_distinct_words": "n_distinct_words * n_distinct_words < 2 * n_words",
    "broken_encoding": "100 * n_replacement_chars > word_chars",
    "unfinished": "NOT ends_sentence",
}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_IGNORED_CHARS_PATTERN = "[a-z ]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NON_LETTER_NON_SPACE_PATTERN = r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"
_SENTENCE_END_PATTERN = r"""[.!?。]["')\]]?\z"""


@dataclass(frozen=True)
class Policy:
    """A versioned rule set. A document is kept only if it passes every rule."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum({rule_bit(rule) for rule in self.rules})

    def rejects(self) -> Column:
        """Return a predicate that is true for ledger rows that fail the policy."""
        return F.col("failed_rules").bitwiseAND(self.mask) != 0


BASE_POLICY = Policy("base-1", ("too_few_words", "repeated_passages"))
STANDARD_POLICY = Policy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "odd_word_length",
        "many_symbols",
        "repeated_lines",
        "shouting",
        "few_letters",
        "few_distinct_words",
        "broken_encoding",
    ),
)
STRICT_POLICY = Policy("strict-1", (*STANDARD_POLICY.rules, "unfinished"))


def rule_bit(rule: str) -> int:
    """Return the rule's bit flag in ``failed_rules``."""
    return 1 << list(RULES).index(rule)


def write_rule_ledger(documents: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write and return one row per document with ``doc_id``, its metrics and the ``failed_rules`` bitmask.

    The ledger is written to a new ``<output_dir>/quality_ledger`` directory, or to the shared directory by
    default. Words are delimited by ASCII whitespace. Null or empty text has all-zero metrics and fails
    ``too_few_words``. Duplicate rows and rows with null ids are preserved, and empty input produces an
    empty ledger. Long texts are not truncated, and other columns are not read.
    """
    bitmask_sql = " | ".join(
        f"IF({predicate}, {rule_bit(rule)}L, 0L)" for rule, predicate in RULES.items()
    )
    ledger = compute_text_metrics(documents).withColumn(
        "failed_rules", F.expr(bitmask_sql)
    )
    if output_dir is None:
        return materialize_parquet(ledger, LEDGER_TABLE)
    ledger.write.parquet(f"{output_dir}/{LEDGER_TABLE}")
    return documents.sparkSession.read.parquet(f"{output_dir}/{LEDGER_TABLE}")


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to the ledger."""
    return ledger.withColumns(
        {"kept": ~policy.rejects(), "policy_version": F.lit(policy.version)}
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """For each rule, count the documents that fail it and those whose outcome depends on it alone.

    ``flipped_docs`` and ``flipped_words`` count what would be recovered by removing the rule from the policy,
    or dropped by adding it. ``also_failed`` is the bitmask of all other rules that ever fail together with it.
    """
    counts_by_mask = ledger.groupBy("failed_rules").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_bits = F.create_map(
        *(F.lit(item) for rule in RULES for item in (rule, rule_bit(rule)))
    )
    failed_rules = F.col("failed_rules")
    bit = F.col("bit")
    fails_rule = failed_rules.bitwiseAND(bit) != 0
    other_failures = failed_rules.bitwiseAND(F.bitwise_not(bit))
    is_sole_failure = fails_rule & (other_failures.bitwiseAND(policy.mask) == 0)

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        counts_by_mask.select("*", F.explode(rule_bits).alias("rule", "bit"))
        .groupBy("rule", (bit.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            sum_if("docs", fails_rule).alias("failing_docs"),
            sum_if("docs", is_sole_failure).alias("flipped_docs"),
            sum_if("words", is_sole_failure).alias("flipped_words"),
            F.bit_or(F.when(fails_rule, other_failures).otherwise(0)).alias(
                "also_failed"
            ),
        )
    )


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and the text metrics used by the rules."""
    text, words, lines, hashes, remaining_chars = map(
        F.col, ("text", "words", "lines", "hashes", "unusual")
    )
    tokenized = documents.select("doc_id", text_or_empty().alias("text")).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
            "unusual": F.regexp_replace(text, _IGNORED_CHARS_PATTERN, ""),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(remaining_chars, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, hashes),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(hashes)),
        "n_capitals": F.regexp_count(remaining_chars, F.lit(r"\p{Lu}")),
        "n_other_chars": F.regexp_count(
            remaining_chars, F.lit(_NON_LETTER_NON_SPACE_PATTERN)
        ),
        "n_replacement_chars": F.regexp_count(remaining_chars, F.lit(r"\x{FFFD}")),
    }
    return tokenized.withColumn(
        "hashes", F.transform(words, lambda word: F.xxhash64(word))
    ).select(
        "doc_id",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.coalesce(
            F.try_element_at(words, F.lit(-1)).rlike(_SENTENCE_END_PATTERN),
            F.lit(False),
        ).alias("ends_sentence"),
    )


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count words in repeated n-grams. The costly string build and sort run only if two n-gram hashes match."""
    has_duplicate_hash = (
        F.size(F.array_distinct(_sliding_windows(hashes, F.xxhash64)))
        <= F.size(words) - WINDOW_WORDS
    )
    ngrams = _sliding_windows(
        words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    return F.when(
        has_duplicate_hash,
        evaluate_once(_find_duplicate_positions(ngrams), _count_covered_words),
    ).otherwise(0)


def _sliding_windows(
    values: Column,
    combine: Callable[[Column, Column], Column],
    width: int = WINDOW_WORDS,
) -> Column:
    """Build each window of ``width`` values by combining its halves; slicing per window would take quadratic time."""

    def merge_halves(halves: Column) -> Column:
        count = F.greatest(F.size(halves) - width // 2, F.lit(0))
        return F.zip_with(
            F.slice(halves, 1, count),
            F.slice(halves, width // 2 + 1, count),
            lambda x, y: combine(x, y),
        )

    return (
        merge_halves(values)
        if width == 2
        else evaluate_once(_sliding_windows(values, combine, width // 2), merge_halves)
    )


def _find_duplicate_positions(values: Column) -> Column:
    """Return the indices of values that occur more than once in an array, in ascending order."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["value"].isin(
                F.get(sorted_entries, index - 1)["value"],
                F.get(sorted_entries, index + 1)["value"],
            )

        return F.filter(sorted_entries, is_duplicate)["place"]

    entries = F.transform(
        values,
        lambda value, index: F.struct(value.alias("value"), index.alias("place")),
    )
    return F.sort_array(evaluate_once(F.sort_array(entries), find_adjacent_duplicates))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the sorted ``starts``, counting overlapping words once."""
    word_counts = F.transform(
        starts,
        lambda start, index: F.least(
            F.get(starts, index + 1) - start, F.lit(WINDOW_WORDS)
        ),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)
