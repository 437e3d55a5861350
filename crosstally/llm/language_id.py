"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Every language has a codeword, and every bit has a logistic classifier over hashed character
n-grams. A text is assigned the language whose codeword best matches the predicted bits, which
tolerates a few bit errors. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2008): each bit
is weighted per language by its classifier's training performance on that language.
"""

import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, xxhash64

from crosstally.llm.fitting import minimise
from crosstally.llm.text import hash_ngrams, map_texts

UNDETERMINED = "und"

_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_LONGEST_NGRAM = 4
_L2_PENALTY = 1e-5
_MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``codewords`` (values -1 and 1) and ``reliability`` have shape ``(n_languages, n_bits)``.
    """

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column | str, min_margin: float = 0.2) -> Column:
        """Predict the language as a struct of ``lang``, ``score`` (0 to 1) and ``is_ambiguous``.

        A prediction is ambiguous if the runner-up's score is within ``min_margin``; ties are
        broken alphabetically. A text that is null or has no letters is ``und``, with score 0, and
        ambiguous. If the model has no languages, all other texts are also ``und``, but not
        ambiguous. Texts are never truncated.
        """
        result_type = "lang string, score double, is_ambiguous boolean"
        return map_texts(partial(self._identify, min_margin), result_type, text)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert the classifiers' per-bit log-odds into a score for each language."""
        losses = (self.reliability * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        # Codewords differ in about half of their bits, so twice the mean loss is on the log scale.
        odds = np.exp(2 * (losses.min() - losses))
        return odds / odds.sum()

    def _identify(self, min_margin: float, text: bytes) -> tuple[str, float, bool]:
        features = _extract_features(len(self.weights), text)
        if features is None or not self.languages:
            return UNDETERMINED, 0.0, features is None
        scores = self.decode(features @ self.weights)
        *_, runner_up, best = 0.0, *sorted(scores.tolist())
        return self.languages[scores.argmax()], best, best - runner_up < min_margin


def train_language_model(
    labelled: DataFrame, max_training_rows: int = 2000, n_features: int = 4096
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using a sample of at most ``max_training_rows`` documents.

    Sampling uses a hash of ``doc_id`` and text, stratified evenly across up to 256 languages. Rows
    with a null language or no letters are skipped, duplicate rows count once, other columns are
    ignored, and empty input produces a model with no languages.
    """
    labelled = labelled.select("lang", "text", xxhash64("doc_id", "text").alias("draw"))
    lang_counts = (
        labelled.dropna(subset="lang").groupBy("lang").count().take(_MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    count_by_lang = map_from_arrays(
        lit([lang for lang, _ in lang_counts]).cast("array<string>"),
        lit([count for _, count in lang_counts]).cast("array<bigint>"),
    )
    sample = (
        labelled.withColumn("turn", pmod("draw", count_by_lang[col("lang")]))
        .filter(col("turn") * len(lang_counts) < max_training_rows)
        .distinct()
        .orderBy("turn", "draw", "lang")
        .limit(max_training_rows)
        .select(
            "lang",
            map_texts(partial(_extract_packed_features, n_features), "binary", "text"),
        )
        .collect()
    )
    sample = [(lang, packed) for lang, packed in sample if packed]
    languages, labels = np.unique([lang for lang, _ in sample], return_inverse=True)
    unpacked = (
        np.frombuffer(zlib.decompress(packed), np.float32) for _, packed in sample
    )
    features = np.fromiter(unpacked, np.dtype((np.float32, n_features)), len(sample))
    return _fit(languages.tolist(), labels, features)


def filter_identified_documents(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.2
) -> DataFrame:
    """Keep rows with at least one letter and an unambiguous language, preserving all columns."""
    return docs.filter(~model.predict("text", min_margin)["is_ambiguous"])


def codewords(n_languages: int) -> np.ndarray:
    """Build well-separated -1/1 codewords: exhaustive for up to six languages, else Hadamard."""
    if n_languages <= 6:
        bits = (
            np.arange(1, 2 ** max(n_languages - 1, 0))
            >> np.arange(n_languages)[:, None]
        )
    else:
        order = 2 ** (n_languages - 1).bit_length()
        bits = np.bitwise_count(np.arange(1, order) & np.arange(n_languages)[:, None])
    return np.where(bits & 1, 1, -1).astype(np.float32)


def _fit(
    languages: list[str], labels: np.ndarray, features: np.ndarray
) -> LanguageModel:
    codebook = codewords(len(languages))
    shape = features.shape[1], codebook.shape[1]
    if len(languages) < 2:
        return LanguageModel(languages, codebook, codebook, np.zeros(shape, np.float32))
    bits = codebook[labels]

    def compute_losses(weights: np.ndarray) -> np.ndarray:
        return np.logaddexp(
            0, -bits * (features @ weights.reshape(shape).astype(np.float32))
        )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss = compute_losses(weights)
        gradient = features.T @ (bits * np.expm1(-loss)) / len(bits)
        value = loss.sum(dtype=np.float64) / len(bits) + _L2_PENALTY / 2 * (
            weights @ weights
        )
        return value, gradient.ravel() + _L2_PENALTY * weights

    weights = minimise(objective, shape[0] * shape[1])
    reliability = np.zeros(codebook.shape)
    np.add.at(reliability, labels, np.exp(-compute_losses(weights)))
    reliability /= reliability.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages, codebook, reliability, weights.reshape(shape).astype(np.float32)
    )


def _extract_packed_features(n_features: int, text: bytes) -> bytes | None:
    """Extract and compress features for transfer; their few distinct values compress well."""
    features = _extract_features(n_features, text)
    return None if features is None else zlib.compress(features.tobytes(), level=3)


def _extract_features(n_features: int, text: bytes) -> np.ndarray | None:
    """Return sqrt-scaled, L2-normalised hashed n-gram counts, or None if there are no letters."""
    words = _LETTERS.findall(text.decode(errors="replace").lower())
    if not words:
        return None
    ngrams = hash_ngrams(f" {' '.join(words)} ", 1, _LONGEST_NGRAM, n_features)
    sqrt_counts = np.sqrt(np.bincount(ngrams, minlength=n_features), dtype=np.float32)
    return sqrt_counts / np.linalg.norm(sqrt_counts)
