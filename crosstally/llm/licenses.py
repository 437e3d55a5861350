"""Detect licence notices in documents using a positional index of their rarest words.

Document frequencies are computed from the corpus. A notice is indexed by its *anchors*: the few
words with the highest inverse document frequency (IDF), each with its offset. An anchor found in a
document implies a candidate start position. A candidate matches if enough anchors agree on it and
all of the notice's key phrases occur nearby. Documents are processed entirely in Spark SQL.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    bool_or,
    broadcast,
    coalesce,
    collect_set,
    explode,
    expr,
    from_json,
    inline,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from crosstally.functions.columns import evaluate_once
from crosstally.llm.corpus import DOC_KEY, join_by_document, select_with_doc_key
from crosstally.scratch import snapshot

# In lower-cased text, a word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
# A notice with this many anchors can match with one missing; shorter notices require every word.
_ANCHOR_COUNT = 4
# Number of extra words searched for key phrases on each side of a candidate match.
_SLACK = 3
_INDEX_SCHEMA = (
    "array<struct<word string, offset int, rank int, is_lead boolean, notice int, label string, "
    "length int, anchors int, needed int, phrases array<string>>>"
)


@dataclass(frozen=True)
class Notice:
    """Notice text that identifies the licence ``label``. Required phrases are in square brackets."""

    label: str
    text: str

    @property
    def key_phrases(self) -> list[str]:
        """The phrases required for a match."""
        return re.findall(r"\[(.*?)\]", self.text)


# Phrases that identify a licence family regardless of context.
FAMILY_NOTICES = (
    Notice("cc-by", "[CC BY]"),
    Notice("gpl", "[General Public License]"),
    Notice("reserved", "[All rights reserved]"),
)

_AS_PUBLISHED = "as published by the Free Software Foundation, either"

# Standard notices and opening text of common licences.
LICENSE_NOTICES = (
    Notice("agpl", "GNU [Affero General Public] License"),
    Notice("apache-2.0", "[Apache License], Version [2.0]"),
    Notice(
        "bsd",
        "Redistribution and use in [source and binary forms], with or without modification, "
        "[are permitted]",
    ),
    Notice("cc-by-nc", "[CC BY-NC]"),
    Notice("cc-by-nc", "Creative Commons [Attribution-NonCommercial]"),
    Notice("cc-by-nd", "[CC BY-ND]"),
    Notice("cc-by-nd", "Creative Commons [Attribution-NoDerivatives]"),
    Notice("cc-by-sa", "[CC BY-SA]"),
    Notice("cc-by-sa", "Creative Commons [Attribution-ShareAlike]"),
    Notice("cc0-1.0", "[CC0 1.0]"),
    Notice("gpl-2.0", "[GNU General Public] License, [version 2]"),
    Notice("gpl-2.0", f"[GNU General Public] License {_AS_PUBLISHED} [version 2]"),
    Notice("gpl-3.0", "[GNU General Public] License, [version 3]"),
    Notice("gpl-3.0", f"[GNU General Public] License {_AS_PUBLISHED} [version 3]"),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or [distribute this software] for any purpose "
        "[with or without fee]",
    ),
    Notice("lgpl", "GNU [Lesser General Public] License"),
    Notice("mit", "[MIT License]"),
    Notice(
        "mit",
        "Permission [is hereby granted], [free of charge], to any person obtaining a copy of this "
        "software",
    ),
    Notice("mpl-2.0", "[Mozilla Public License], v. [2.0]"),
    Notice(
        "unlicense",
        "free and [unencumbered software] released into the [public domain]",
    ),
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = FAMILY_NOTICES + LICENSE_NOTICES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and licence notice ``matches``.

    Matches are sorted by ``start`` (a zero-based word offset) and ``label``. ``score`` is the
    fraction of anchors found at their expected positions. Case and punctuation are ignored. A null
    text has no words and no matches; texts are never truncated. Notices at the same position are
    all reported. Duplicate rows each get the same result, null ids are preserved, other columns
    are ignored, and empty input produces empty output.
    """
    if not notices or not all(_tokenize(notice.text) for notice in notices):
        raise ValueError("there must be notices, and each must have a word")
    tokenized_docs = snapshot(_find_license_words(docs, notices))
    matches = (
        _match_notices(tokenized_docs, notices)
        .groupBy(DOC_KEY)
        .agg(
            sort_array(collect_set(struct("start", "label", "score"))).alias("matches")
        )
    )
    return join_by_document(tokenized_docs, matches).selectExpr(
        "doc_id", "n_words", "coalesce(matches, array()) AS matches"
    )


def _find_license_words(docs: DataFrame, notices: Sequence[Notice]) -> DataFrame:
    """Find which notice words are ``present`` in each document, preserving their positions.

    ``outline`` is the document's words joined by spaces, with out-of-vocabulary words left empty.
    """
    vocabulary = sorted({word for notice in notices for word in _tokenize(notice.text)})
    words = regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD_PATTERN), 0)
    masked = transform(words, lambda word: when(word.isin(vocabulary), word))
    return select_with_doc_key(docs, evaluate_once(masked).alias("words")).selectExpr(
        *DOC_KEY,
        "bigint(size(words)) AS n_words",
        "array_compact(array_distinct(words)) AS present",
        "array_join(words, ' ', '') AS outline",
    )


def _match_notices(tokenized_docs: DataFrame, notices: Sequence[Notice]) -> DataFrame:
    # Both fit on the driver: the notice vocabulary bounds the counts, the notice count the index.
    frequencies = dict(
        tokenized_docs.select(explode("present")).groupBy("col").count().collect()
    )
    entries = [
        entry
        for id_and_notice in enumerate(notices)
        for entry in _index(*id_and_notice, frequencies)
    ]
    index = tokenized_docs.sparkSession.range(1).select(
        inline(from_json(lit(json.dumps(entries)), _INDEX_SCHEMA))
    )
    lead_words = sorted({entry["word"] for entry in entries if entry["is_lead"]})
    postings = (
        tokenized_docs.filter(arrays_overlap("present", lit(lead_words)))
        .select(*DOC_KEY, split("outline", " ").alias("words"))
        .select("*", posexplode_outer("words").alias("position", "word"))
        .join(broadcast(index), "word")
        .withColumn("start", expr("position - offset"))
    )
    span_start = f"greatest(start - {_SLACK}, 0)"
    span = f"concat_ws(' ', '', slice(words, {span_start} + 1, start + length + {_SLACK} - {span_start}), '')"
    return (
        postings.withColumn("span", evaluate_once(expr(f"if(is_lead, {span}, NULL)")))
        .withColumn(
            "has_phrases", expr("forall(phrases, phrase -> contains(span, phrase))")
        )
        .groupBy(*DOC_KEY, "notice", "label", "start", "anchors", "needed")
        .agg(
            expr("bit_count(bit_or(shiftleft(1, rank))) AS found"),
            bool_or("has_phrases").alias("has_phrases"),
        )
        .filter("found >= needed AND has_phrases")
        .selectExpr(
            *DOC_KEY,
            "greatest(start, 0L) AS start",
            "label",
            "found / anchors AS score",
        )
    )


def _index(
    notice_id: int, notice: Notice, frequencies: Mapping[str, int]
) -> list[dict]:
    """Build the postings for a notice.

    ``is_lead`` marks the rarest anchors, at least one of which occurs in every match.
    """
    words = _tokenize(notice.text)
    sort_keys = [(frequencies.get(word, 0), -len(word)) for word in words]
    offsets = sorted(range(len(words)), key=sort_keys.__getitem__)[:_ANCHOR_COUNT]
    min_anchors = min(len(offsets), _ANCHOR_COUNT - 1)
    return [
        {
            "word": words[offset],
            "offset": offset,
            "rank": rank,
            "is_lead": rank <= len(offsets) - min_anchors,
            "notice": notice_id,
            "label": notice.label,
            "length": len(words),
            "anchors": len(offsets),
            "needed": min_anchors,
            "phrases": [
                f" {' '.join(_tokenize(phrase))} " for phrase in notice.key_phrases
            ],
        }
        for rank, offset in enumerate(offsets)
    ]


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.lower())
