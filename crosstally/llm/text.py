"""Text utilities for counting words, hashing words and n-grams, and applying Arrow UDFs."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Words are delimited by ASCII whitespace, in both Spark regexes and ``bytes.split``.
WORD_PATTERN = r"\S+"

# Odd multiplier used by all polynomial hashes: 2^64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column | str) -> Column:
    """Return the number of words in the text, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def utf8(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def map_texts(
    func: Callable[..., object], result_type: str, *text_cols: Column | str
) -> Column:
    """Apply ``func`` row by row to the UTF-8 bytes of ``text_cols`` using a batched Arrow UDF."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def map_batch(*columns: pa.Array) -> pa.Array:
        rows = ([text.as_py() for text in row] for row in zip(*columns))
        return pa.array([func(*row) for row in rows], arrow_type)

    return arrow_udf(map_batch, data_type)(*map(utf8, text_cols))


def hash64(data: bytes, seed: int = 0) -> int:
    """Return a 64-bit hash that fits Spark's signed ``bigint``."""
    return xxhash.xxh3_64_intdigest(data, seed) - 2**63


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``width`` symbols."""
    n_windows = max(len(symbols) - width + 1, 0)
    hashes = symbols[:n_windows].astype(np.uint64)
    for offset in range(1, width):
        hashes *= HASH_BASE
        hashes += symbols[offset : offset + n_windows]
    return hashes


def hash_ngrams(text: str, min_n: int, max_n: int, n_features: int) -> np.ndarray:
    """Hash character n-grams of length ``min_n`` to ``max_n`` to indices in ``[0, n_features)``."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    hashes = [code_points * HASH_BASE]
    for offset in range(1, max_n):
        hashes.append((hashes[-1][:-1] + code_points[offset:]) * HASH_BASE)
    return ((np.concatenate(hashes[min_n - 1 :]) >> 32) * n_features >> 32).view(
        np.int64
    )
