"""A quality classifier that labels lines with a linear-chain conditional random field (CRF).

Each line is labelled good or bad. Emission scores come from shape features of the line and its two
neighbours, and transition weights link consecutive labels. A document's score is the expected
fraction of its characters in good lines, computed from the forward-backward marginals.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, explode_outer, xxhash64

from crosstally.llm.fitting import minimise
from crosstally.llm.text import map_texts, utf8

_LOWER = bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0x80, 0x100))
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_N_LINE_FEATURES = 12
_N_FEATURES = 3 * _N_LINE_FEATURES
# Training documents are split into chains of this many lines to bound the sample's size in bytes.
_CHAIN_LINES = 32
_DOCUMENTS_PER_BATCH = 1000
_L2_PENALTY = 1e-4
# Training labels are constant within a chain. Stronger regularisation stops the model from
# learning that label changes are impossible.
_TRANSITION_PENALTY = 1e-3


@dataclass(frozen=True)
class LineQualityModel:
    """A trained CRF for line quality.

    ``weights`` map a line's features to its log-odds of being good. ``transitions`` is a 2x2 matrix
    indexed by label (0 = bad, 1 = good).
    """

    weights: np.ndarray
    transitions: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 and the underlying ``line_scores`` per row.

        Blank lines are skipped, and a null or blank text scores 0. Each text is scored as a single
        chain regardless of length. Duplicate rows get the same score, null ids are preserved and
        other columns are ignored. Empty input produces empty output.
        """
        return docs.select(col("doc_id").cast("long"), utf8("text")).mapInArrow(
            self._score_batches,
            "doc_id bigint, score double, line_scores array<double>",
        )

    def _score_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                yield self._score_batch(
                    *batch.slice(start, _DOCUMENTS_PER_BATCH).columns
                )

    def _score_batch(self, ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        chains = [_split_lines(text.as_py()) for text in texts]
        n_lines = np.array([len(lines) for lines in chains])
        emissions = np.concatenate(
            [_extract_features(lines) @ self.weights for lines in chains]
        )
        _, p_good, _ = forward_backward(emissions, self.transitions, n_lines)
        lengths = [
            len(line.decode(errors="replace")) for lines in chains for line in lines
        ]
        chain_idx = np.repeat(np.arange(len(ids)), n_lines)
        good_chars, chars = (
            np.bincount(chain_idx, w, len(ids)) for w in (p_good * lengths, lengths)
        )
        line_scores = pa.ListArray.from_arrays(np.append(0, n_lines.cumsum()), p_good)
        return pa.record_batch(
            [ids, good_chars / np.maximum(chars, 1), line_scores],
            ["doc_id", "score", "line_scores"],
        )


def train_line_quality(
    docs: DataFrame, labels: DataFrame, max_training_chains: int = 4000
) -> LineQualityModel:
    """Train on document ``labels`` (``doc_id``, ``quality`` 0 or 1), applied to every line.

    Samples at most ``max_training_chains`` chains of up to 32 lines by hash. Labels that are null,
    conflict with each other, or have no id or matching document are ignored, and duplicates count
    once. With no usable labels, the model gives every line a probability of 0.5.
    """
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_training_chains)
    )
    chains = map_texts(_build_training_chains, "array<array<float>>", "text")
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
        .select("doc_id", "quality", explode_outer(chains).alias("chain"))
        .orderBy(xxhash64("doc_id", "chain"))
        .limit(max_training_chains)
        .toArrow()
        .drop_null()
    )
    if not len(sample):
        return LineQualityModel(np.zeros(_N_FEATURES), np.zeros((2, 2)))
    chains = sample["chain"].combine_chunks()
    return _fit(
        chains.flatten().to_numpy().reshape(-1, _N_FEATURES).astype(np.float64),
        chains.value_lengths().to_numpy() // _N_FEATURES,
        sample["quality"].to_numpy().astype(np.int64),
    )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, n_lines: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run forward-backward, vectorised over concatenated chains whose lengths are ``n_lines``.

    Returns the sum of the chains' log partition functions, each line's marginal probability of
    being good, and the expected transition counts.
    """
    chain_ends = np.repeat(n_lines.cumsum() - 1, n_lines)
    position = np.arange(len(emissions)) - np.repeat(
        n_lines.cumsum() - n_lines, n_lines
    )
    steps = np.split(
        np.argsort(position, kind="stable"), np.bincount(position).cumsum()
    )[1:-1]

    unary_scores = np.column_stack([np.zeros(len(emissions)), emissions])
    forward = unary_scores.copy()
    backward = np.zeros_like(unary_scores)
    for idx in steps:
        path_scores = forward[idx - 1, :, None] + transitions
        forward[idx] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for idx in reversed(steps):
        path_scores = transitions + (unary_scores[idx] + backward[idx])[:, None, :]
        backward[idx - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])

    log_partition = np.logaddexp(*forward[chain_ends].T)
    marginal_logits = forward + backward
    idx = np.flatnonzero(position)
    suffix_scores = (unary_scores + backward - log_partition[:, None])[idx, None, :]
    return (
        log_partition[position == 0].sum(),
        np.exp(marginal_logits[:, 1] - np.logaddexp(*marginal_logits.T)),
        np.exp(forward[idx - 1, :, None] + transitions + suffix_scores).sum(axis=0),
    )


def _fit(
    features: np.ndarray, n_lines: np.ndarray, labels: np.ndarray
) -> LineQualityModel:
    """Fit the CRF by maximising the L2-regularised conditional likelihood of the chain labels."""
    self_transitions = np.diag(np.bincount(labels, n_lines - 1, minlength=2))
    observed = np.append(np.repeat(labels, n_lines) @ features, self_transitions)
    penalty = np.append(
        np.full(_N_FEATURES, _L2_PENALTY), np.full(4, _TRANSITION_PENALTY)
    )

    def build_model(params: np.ndarray) -> LineQualityModel:
        return LineQualityModel(
            params[:_N_FEATURES], params[_N_FEATURES:].reshape(2, 2)
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        crf = build_model(params)
        emissions = features @ crf.weights
        log_partition, p_good, n_transitions = forward_backward(
            emissions, crf.transitions, n_lines
        )
        loss = (log_partition - observed @ params) / len(
            n_lines
        ) + penalty @ params**2 / 2
        expected = np.append(p_good @ features, n_transitions)
        return loss, (expected - observed) / len(n_lines) + penalty * params

    return build_model(minimise(objective, len(observed)))


def _split_lines(text: bytes) -> list[bytes]:
    return [line for line in map(bytes.strip, text.split(b"\n")) if line]


def _build_training_chains(text: bytes) -> list[np.ndarray]:
    features = _extract_features(_split_lines(text))
    starts = range(0, len(features), _CHAIN_LINES)
    return [features[start : start + _CHAIN_LINES].ravel() for start in starts]


def _extract_features(lines: list[bytes]) -> np.ndarray:
    """Concatenate the previous, current and next line's shape features, zero-padding the ends."""
    padding = (0.0,) * _N_LINE_FEATURES
    features = np.array(
        [padding, *map(_extract_shape_features, lines), padding], np.float32
    )
    return np.hstack([features[:-2], features[1:-1], features[2:]])


def _extract_shape_features(line: bytes) -> tuple[float, ...]:
    """Extract vocabulary-independent features. Non-ASCII bytes count as lowercase letters."""
    words = line.split()
    non_lowercase = line.translate(None, _LOWER + b" \t")
    non_alpha = non_lowercase.translate(None, _UPPER)
    non_alnum = non_alpha.translate(None, b"0123456789")
    symbols = non_alnum.translate(None, b".,;:'\"()-")
    return (
        1.0,
        log1p(len(words)) / 4,
        len(words) < 4,
        log1p(len(line) / len(words)) / 2,
        (len(non_lowercase) - len(non_alpha)) / len(line),
        (len(non_alpha) - len(non_alnum)) / len(line),
        min((len(non_alnum) - len(symbols)) / len(words), 1),
        min(len(symbols) / len(words), 1),
        1 - len(set(words)) / len(words),
        sum(map(bytes.__eq__, words, words[1:])) / len(words),
        line[:1].islower(),
        line.endswith((b".", b"?", b'"')),
    )
