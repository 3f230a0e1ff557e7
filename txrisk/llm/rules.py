"""Document quality rules, stored as failure bitmasks and applied through versioned policies.

The texts are scanned once to evaluate the rules. Applying a policy, comparing two policies and
running per-rule ablations are then bitwise operations on one bitmask per document.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.errors import InvalidInputError
from txrisk.llm.measurements import compute_text_metrics

# Failure conditions. A rule's position is its bit in stored results, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "capitals": "100 * n_capitals > 50 * word_chars",
    "stutter": "100 * n_stutters > 30 * n_words",
    "dominant_word": "100 * n_top_word > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "digits": "100 * n_digits > 30 * word_chars",
    "exclamations": "100 * n_exclamations > 25 * n_words",
    "no_short_words": "100 * n_short_words < 2 * n_words",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


def build_rule_mask(rules: Iterable[str]) -> int:
    """Return the combined bitmask of the named rules."""
    rules = set(rules)
    if unknown := rules - RULE_BITS.keys():
        raise InvalidInputError(f"Unknown quality rules: {', '.join(sorted(unknown))}.")
    return sum(RULE_BITS[name] for name in rules)


@dataclass(frozen=True)
class Policy:
    """Keeps documents that fail no ``required`` rule and at most ``tolerated`` advisory rules."""

    version: str
    required: tuple[str, ...]
    advisory: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return a boolean column that is true where the failure bitmask passes this policy."""
        n_advisory_failures = F.bit_count(
            failures.bitwiseAND(build_rule_mask(self.advisory))
        )
        return (failures.bitwiseAND(build_rule_mask(self.required)) == 0) & (
            n_advisory_failures <= self.tolerated
        )


BASE_POLICY = Policy("1", required=("too_few_words", "repeated_windows"))
CURRENT_POLICY = Policy(
    "2",
    required=(*BASE_POLICY.required, "symbols", "capitals", "stutter"),
    advisory=(
        "dominant_word",
        "repeated_lines",
        "word_length",
        "digits",
        "exclamations",
        "no_short_words",
    ),
    tolerated=1,
)


def evaluate_rules(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, text metrics and a bitmask of failed rules (``failures``) per document.

    Null or blank texts have all-zero metrics and fail only ``too_few_words``. Long texts are not
    truncated. Rows with a null id are dropped, duplicate ids are resolved to the maximum text, and
    other columns are ignored. Empty input returns no rows.
    """
    bit_exprs = [
        f"if({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    ]
    return compute_text_metrics(docs_df).withColumn(
        "failures", F.expr(" | ".join(bit_exprs))
    )


def write_rule_results(docs_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the rule results as Parquet to a new ``output_dir`` and return the stored table."""
    results_df = evaluate_rules(docs_df)
    results_df.write.parquet(output_dir)
    return docs_df.sparkSession.read.schema(results_df.schema).parquet(output_dir)


def apply_policy(results_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag, ``policy`` version and ``failed_rules`` to the rule results."""
    failures = F.col("failures")
    failed_rules = [
        F.when(failures.bitwiseAND(bit) != 0, name) for name, bit in RULE_BITS.items()
    ]
    return results_df.withColumns(
        {
            "kept": policy.keeps(failures),
            "policy": F.lit(policy.version),
            "failed_rules": F.array_compact(F.array(*failed_rules)),
        }
    )


def _aggregate_by_failure_mask(results_df: DataFrame) -> DataFrame:
    """Count documents and words per failure bitmask, giving at most ``2 ** len(RULES)`` rows."""
    totals = F.count("*").alias("documents"), F.sum("n_words").alias("words")
    return results_df.groupBy("failures").agg(*totals)


def compute_ablations(
    results_df: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Measure the impact of each ``rule`` under ``policy``.

    ``n_failed`` counts the documents that fail the rule, and ``n_failed_alone`` those that fail no
    other. ``n_regained`` and ``words_regained`` count the extra documents and words kept without
    it. ``implies`` is the bitmask of rules that fail whenever it does, which reveals redundancy.
    """
    rule_map = F.create_map(
        *(F.lit(item) for entry in RULE_BITS.items() for item in entry)
    )
    exploded_df = _aggregate_by_failure_mask(results_df).select(
        "*", F.explode(rule_map).alias("rule", "bit")
    )
    failures, bit = F.col("failures"), F.col("bit")
    fails_rule = failures.bitwiseAND(bit) != 0
    is_regained = ~policy.keeps(failures) & policy.keeps(
        failures.bitwiseAND(F.bitwise_not(bit))
    )

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    return exploded_df.groupBy("rule").agg(
        sum_if("documents", fails_rule).alias("n_failed"),
        sum_if("documents", failures == bit).alias("n_failed_alone"),
        sum_if("documents", is_regained).alias("n_regained"),
        sum_if("words", is_regained).alias("words_regained"),
        F.bit_and(F.when(fails_rule, failures)).alias("implies"),
    )


def compare_policies(
    results_df: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count ``documents`` and ``words`` by old (``kept_before``) and new (``kept``) outcome."""
    failures = F.col("failures")
    outcomes = old_policy.keeps(failures).alias("kept_before"), new_policy.keeps(
        failures
    ).alias("kept")
    totals = F.sum("documents").alias("documents"), F.sum("words").alias("words")
    return _aggregate_by_failure_mask(results_df).groupBy(*outcomes).agg(*totals)
