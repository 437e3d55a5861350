"""Allow or block URLs using explicit rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path, so it can
recognise "casino" in an unseen host. Query strings and fragments are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from crosstally.llm.corpus import unpack_row, pack_row
from crosstally.llm.fitting import minimise
from crosstally.llm.text import hash_ngrams, map_texts

_NGRAM_LENGTHS = (3, 5)
# Number of hashed features for each of the host and the path.
_N_FEATURES = 2**16
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """An allow or block ``verdict`` for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model for blocking URLs, using L2-normalised n-gram vectors."""

    weights: np.ndarray
    bias: float

    def score(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked, or 0 if host and path are empty."""
        return map_texts(self._probability, "double", host, path)

    def _probability(self, host: bytes, path: bytes) -> float:
        if not len(features := _extract_features(host, path)):
            return 0.0
        log_odds = self.bias + self.weights[features].sum() / np.sqrt(len(features))
        return float(np.exp(-np.logaddexp(0, -log_odds)))


def train_url_model(
    labelled_urls: DataFrame, max_training_rows: int = 20_000
) -> UrlModel:
    """Train on ``url`` and ``blocked``, sampling at most ``max_training_rows`` rows by hash.

    Rows with nulls and duplicate rows are dropped. With no training rows, the model predicts 0.5.
    """
    sample = (
        labelled_urls.select("url", "blocked")
        .dropna()
        .distinct()
        .orderBy(xxhash64("url", "blocked"))
        .limit(max_training_rows)
        .select(
            map_texts(_extract_features, "array<int>", *_parse_host_and_path()),
            expr("if(blocked, 1, -1)"),
        )
        .toArrow()
    )
    if not len(sample):
        return UrlModel(np.zeros(2 * _N_FEATURES, np.float32), 0.0)
    ngrams = sample.column(0).combine_chunks()
    labels = sample.column(1).to_numpy()
    rows = ngrams.value_parent_indices().to_numpy()
    features = ngrams.flatten().to_numpy()
    values = ngrams.value_lengths().to_numpy()[rows] ** -0.5

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        log_odds = bias + np.bincount(rows, weights[features] * values, len(labels))
        losses = np.logaddexp(0, -labels * log_odds)
        logit_grads = labels * np.expm1(-losses) / len(labels)
        gradient = (
            np.bincount(features, logit_grads[rows] * values, len(weights))
            + _L2_PENALTY * weights
        )
        return losses.mean() + _L2_PENALTY / 2 * (weights @ weights), np.append(
            gradient, logit_grads.sum()
        )

    params = minimise(objective, 2 * _N_FEATURES + 1)
    return UrlModel(params[:-1].astype(np.float32), params[-1])


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule``, ``verdict`` and ``block_score`` per ``url``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    a URL is blocked when its score exceeds ``threshold``. A URL that is null or has no ``://`` gets
    an empty host and path and is allowed. URLs are never truncated. Duplicate rows get the same
    verdict. Other columns are preserved unless they share a name with one of the five added
    columns. Empty input produces empty output.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_names = [
        when(rule.fits(host, path), rule.host + rule.path) for rule in sorted_rules
    ]
    verdicts = [when(rule.fits(host, path), rule.verdict) for rule in sorted_rules]
    return unpack_row(
        pages.select(pack_row(), *_parse_host_and_path()).withColumn(
            "score", model.score(host, path)
        ),
        host=host,
        path=path,
        rule=coalesce(*rule_names, lit(None).cast("string")),
        verdict=coalesce(
            *verdicts, when(col("score") > threshold, "block"), lit("allow")
        ),
        block_score=col("score"),
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase).alias("host"), path.alias(
        "path"
    )


def _extract_features(host: bytes, path: bytes) -> np.ndarray:
    host_features, path_features = (
        hash_ngrams(part.decode(errors="replace").lower(), *_NGRAM_LENGTHS, _N_FEATURES)
        for part in (b"." + host + b".", path)
    )
    return np.unique(np.append(host_features, path_features + _N_FEATURES))
