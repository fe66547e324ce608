"""Rule-based quality filtering: texts are scanned once into a ledger table that drives all later decisions.

The ledger stores each document's metrics and a bitmask of failed rules. A policy is a version number and
a bitmask of enforced rules, so applying or comparing policies needs only bitwise operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscout.functions.sql import literal, named_columns
from voltscout.llm import arrays
from voltscout.llm.sieve import prefiltered_join
from voltscout.llm.texts import (
    TEXT_EXPR,
    TextBlock,
    Words,
    byte_class,
    nest_with_keys,
    map_texts,
)
from voltscout.sources.outputs import Output

WINDOW_WORDS = 8
# Blocklist of common English insults.
INSULTS = tuple(
    """asshole bastard bitch clown cretin dickhead disgusting dumb dumbass fuck fucking idiot idiots imbecile
    jerk loser losers moron morons pathetic scum scumbag shit slut stupid trash whore worthless""".split()
)

METRICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_digits": "ASCII digits",
    "n_upper": "ASCII capitals",
    "n_lower": "ASCII small letters",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in any eight-word window that the text holds twice or more",
    "n_stutters": "words that equal the word before",
    "n_insults": "listed words, in any case and whatever punctuation surrounds them",
}

_METRIC_BYTE_CLASSES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_upper": byte_class(rb"[A-Z]"),
    "n_lower": byte_class(rb"[a-z]"),
}
_TEXT_HASH_EXPR = f"xxhash64({TEXT_EXPR})"


@dataclass(frozen=True)
class QualityRule:
    """A SQL failure predicate on the metrics. Stored ledgers depend on ``bit``, so never reuse it for another rule."""

    bit: int
    name: str
    fails_if: str


RULES = (
    QualityRule(0, "too_short", "n_words < 20"),
    QualityRule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    QualityRule(2, "symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(3, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule(4, "shouting", "n_upper > n_lower AND 4 * n_upper > word_chars"),
    QualityRule(5, "stuttering", "100 * n_stutters > 20 * n_words"),
    QualityRule(
        6, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words"
    ),
    QualityRule(7, "mostly_digits", "100 * n_digits > 80 * word_chars"),
    QualityRule(8, "abusive", "n_insults >= 2 AND 200 * n_insults > n_words"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of enforced rules, stored as a bitmask."""

    version: int
    mask: int

    @classmethod
    def enforcing(cls, version: int, rules: Sequence[QualityRule]) -> QualityPolicy:
        """Create a policy that rejects documents failing any of the given rules."""
        return cls(version, sum({1 << rule.bit for rule in rules}))

    @property
    def keeps(self) -> str:
        """The SQL predicate matching ledger rows that pass this policy."""
        return f"((failures & {self.mask:d}) = 0)"


BASE_POLICY = QualityPolicy.enforcing(1, RULES[:2])
FORM_POLICY = QualityPolicy.enforcing(2, RULES[:8])
CURRENT_POLICY = QualityPolicy.enforcing(3, RULES[:9])


def compute_metrics(docs: DataFrame, insults: Sequence[str] = INSULTS) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the ``METRICS`` columns for every row, without a shuffle.

    All metrics are 0 for null or empty text, and long texts are not truncated. Rows with a null or
    duplicate ``doc_id`` are processed normally; the hash distinguishes their texts.
    """
    insult_hashes = TextBlock([" ".join(insults).encode().lower()]).bare_words().hashes
    fields = ", ".join(f"{name}: bigint" for name in METRICS)
    metrics_col = map_texts(
        lambda texts: _compute_block_metrics(texts, insult_hashes), f"struct<{fields}>"
    )
    metrics_df = docs.select(
        "doc_id",
        *named_columns(text_hash=_TEXT_HASH_EXPR),
        metrics_col.alias("measured"),
    )
    return metrics_df.select("doc_id", "text_hash", "measured.*")


def evaluate_rules(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Compute the ``failures`` bitmask. Can also be used to refresh a stored ledger after the rules change."""
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62")
    failure_exprs = (f"IF({rule.fails_if}, {1 << rule.bit}L, 0L)" for rule in rules)
    return metrics_df.withColumn("failures", F.expr(" | ".join(["0L", *failure_exprs])))


def write_ledger(
    docs: DataFrame, output: Output, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Compute metrics and rule failures, write them as a new ``quality_ledger`` version and read it back."""
    return output.versions("quality_ledger").write(
        evaluate_rules(compute_metrics(docs), rules)
    )


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``policy_version`` to the ledger, and a ``kept`` flag for rows that pass the policy."""
    return ledger.withColumns(
        {"policy_version": F.lit(policy.version), "kept": F.expr(policy.keeps)}
    )


def filter_documents(
    docs: DataFrame, ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Drop documents whose ledger entry fails the policy. All other rows are retained, including duplicates."""
    rejected_df = (
        ledger.where(f"NOT {policy.keeps}")
        .selectExpr("doc_id", "text_hash", "true AS rejected")
        .distinct()
    )
    joined_df = prefiltered_join(
        nest_with_keys(docs, doc_id="doc_id", text_hash=_TEXT_HASH_EXPR),
        rejected_df,
        ["doc_id", "text_hash"],
        "left",
    )
    return joined_df.where("rejected IS NULL").select("doc.*")


def compute_ablations(
    ledger: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """For each rule, count the failing documents, and the documents and words whose outcome depends on it alone.

    The latter would be restored by dropping an ``enforced`` rule, or removed by adding an unenforced one.
    """
    failure_counts_df = ledger.groupBy("failures").agg(
        *named_columns(docs="count(*)", words="sum(n_words)")
    )
    rule_structs = ", ".join(
        f"named_struct('rule', {literal(rule.name)}, 'flag', {1 << rule.bit}L)"
        for rule in rules
    )
    is_sole_failure = f"(failures & ({policy.mask:d} | flag)) = flag"
    return (
        failure_counts_df.selectExpr("*", f"inline(array({rule_structs}))")
        .groupBy("rule", *named_columns(enforced=f"(flag & {policy.mask:d}) <> 0"))
        .agg(
            *named_columns(
                failed_docs="sum(IF((failures & flag) <> 0, docs, 0))",
                decided_docs=f"sum(IF({is_sole_failure}, docs, 0))",
                decided_words=f"sum(IF({is_sole_failure}, words, 0))",
            )
        )
    )


def _compute_block_metrics(
    texts: TextBlock, insult_hashes: np.ndarray
) -> list[tuple[int, ...]]:
    words = texts.words()
    normalized_words = TextBlock([text.lower() for text in texts.each]).bare_words()
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts.each
    ]
    # Salt word hashes with the text index so that equal words match only within the same text.
    keys = arrays.mix64(words.hashes + arrays.owners(words.counts).astype(np.uint64))
    metrics = {
        **{
            name: np.add.reduceat(
                texts.flags(char_class), texts.bounds[:-1], dtype=np.int64
            )
            for name, char_class in _METRIC_BYTE_CLASSES.items()
        },
        "n_words": words.counts,
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": _count_flagged_words(
            words, _repeated_window_mask(keys, words.counts)
        ),
        "n_stutters": _count_flagged_words(words, keys[1:] == keys[:-1]),
        "n_insults": _count_flagged_words(
            normalized_words, np.isin(normalized_words.hashes, insult_hashes)
        ),
    }
    return list(zip(*(metrics[name] for name in METRICS)))


def _repeated_window_mask(keys: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    starts = arrays.concat_ranges(
        arrays.bounds(word_counts)[:-1], np.maximum(word_counts - WINDOW_WORDS + 1, 0)
    )
    duplicate_starts = starts[
        pd.Series(arrays.window_hashes(keys, WINDOW_WORDS)[starts])
        .duplicated(keep=False)
        .to_numpy()
    ]
    mask = np.zeros(len(keys), bool)
    for offset in range(WINDOW_WORDS):
        mask[duplicate_starts + offset] = True
    return mask


def _count_flagged_words(words: Words, flags: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), arrays.bounds(words.counts)))
