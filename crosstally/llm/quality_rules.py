"""Heuristic quality rules, evaluated per document and then per host.

A host that mostly serves low-quality pages is dropped entirely, since its few passing pages are
suspect too. Its failure rate is first shrunk towards the mean across hosts (empirical Bayes), so
that a small host is not dropped because of a couple of bad pages.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    expr,
    size,
    var_samp,
    when,
    zeroifnull,
)

from crosstally.llm.text import hash_windows, hash_words, map_texts
from crosstally.operators.joins import lookup_join
from crosstally.scratch import snapshot

# Each rule's failure condition, as a SQL predicate over the output of ``compute_text_signals``.
RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "2 * n_upper_words > n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}

_SIGNALS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, n_lines bigint, n_upper_words bigint"
)
_SYMBOLS = b"#*$%&|<>"
_PHRASE_WORDS = 5
# Minimum and maximum strength of the prior, as a pseudo-count of documents.
_PRIOR_STRENGTH = (2.0, 1000.0)


def compute_text_signals(docs: DataFrame, host_col: str) -> DataFrame:
    """Return ``doc_id``, ``host`` and the text statistics used by the quality rules.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, ``n_dup_lines``
    counts non-blank lines that duplicate an earlier one, and ``n_repeat_words`` counts words
    covered by a five-word phrase that occurs more than once.
    """
    signals = map_texts(_compute_signals, _SIGNALS_SCHEMA, "text").alias("signals")
    return docs.select("doc_id", col(host_col).alias("host"), signals).select(
        "doc_id", "host", "signals.*"
    )


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "host",
    rules: Mapping[str, str] = RULES,
    max_host_failure_rate: float = 0.5,
) -> DataFrame:
    """Return each row's text signals, ``failed_rules``, ``host_failure_rate`` and ``kept`` flag.

    A document is kept if it passes every rule and its host's smoothed failure rate is at most
    ``max_host_failure_rate``. A null text is treated as empty and fails as too short. Texts are
    never truncated. A row with a null host is evaluated on the rules alone and has a null rate.
    Duplicate rows are all counted and returned, null ids are preserved and other columns are
    ignored. Empty input produces empty output.
    """
    failures = [when(expr(condition), name) for name, condition in rules.items()]
    failed_rules = array_compact(array(*failures).cast("array<string>"))
    results = snapshot(
        compute_text_signals(docs, host_col).withColumn("failed_rules", failed_rules)
    )
    host_rates = estimate_host_failure_rates(results).select(
        "host", "host_failure_rate"
    )
    host_passes = zeroifnull("host_failure_rate") <= max_host_failure_rate
    return lookup_join(results, host_rates, ["host"]).withColumn(
        "kept", (size("failed_rules") == 0) & host_passes
    )


def estimate_host_failure_rates(rule_results: DataFrame) -> DataFrame:
    """Return ``documents``, ``failures`` and the posterior mean ``host_failure_rate`` per host."""
    host_stats = snapshot(
        rule_results.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            expr("count(*) AS documents"),
            expr("count_if(size(failed_rules) > 0) failures"),
        )
    )
    mean, strength = _fit_beta_prior(host_stats)
    smoothed_rate = (col("failures") + mean * strength) / (col("documents") + strength)
    return host_stats.withColumn("host_failure_rate", smoothed_rate)


def _fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength by the method of moments, weighting hosts equally.

    Only the variance not explained by sampling noise is attributed to differences between hosts.
    """
    rate = col("failures") / col("documents")
    moments = host_stats.agg(avg(rate), var_samp(rate), avg(1 / col("documents")))
    mean, variance, sampling_noise = moments.first()
    min_strength, max_strength = _PRIOR_STRENGTH
    if not variance or sampling_noise == 1:
        return mean or 0.0, max_strength
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)


def _compute_signals(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_phrase_words(words),
        len(lines),
        sum(map(bytes.isupper, words)),
    )


def _count_repeated_phrase_words(words: list[bytes]) -> int:
    phrase_hashes = hash_windows(hash_words(words), _PHRASE_WORDS)
    _, phrase_ids, counts = np.unique(
        phrase_hashes, return_inverse=True, return_counts=True
    )
    starts = np.flatnonzero(counts[phrase_ids] > 1)
    return int(np.minimum(np.diff(starts, append=len(words)), _PHRASE_WORDS).sum())
