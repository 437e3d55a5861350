"""Helpers for generating synthetic test text from random syllables."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

SYLLABLES = {
    "en": "th er an he in on ed ing ly wh".split(),
    "de": "sch ein ung keit zu pf ä ü ver lich".split(),
    "fr": "eau oi é è ç aux ment que ai tre".split(),
    "es": "ción ñ rr ll ado os ue ez í bo".split(),
}


def random_words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def random_sentence(rng: random.Random, count: int, lang: str = "en") -> str:
    return " ".join(random_words(rng, count, lang)).capitalize() + "."


def with_typos(rng: random.Random, words: list[str], count: int) -> list[str]:
    """Return a copy of ``words`` with ``count`` of them replaced by random tokens."""
    typo_indices = set(rng.sample(range(len(words)), count))
    return [
        f"x{rng.random()}" if i in typo_indices else word
        for i, word in enumerate(words)
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with each of ``extra_cols`` set to "extra"."""
    schema = ", ".join(
        ["doc_id bigint, text string", *(f"{name} string" for name in extra_cols)]
    )
    return make_df(
        spark, schema, [(*row, *["extra"] * len(extra_cols)) for row in rows]
    ).coalesce(2)
