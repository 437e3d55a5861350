"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Lines end at ``\\n`` and are compared as sequences of words; an edit inserts, deletes or replaces a
word. Similar lines are found by a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007).
A *variant* of a line has ``max_edits`` gaps, each replacing a word or inserted between two words.
Two lines are within ``max_edits`` if and only if they share a variant. Because a variant preserves
its gap positions, all lines that share it are within that distance, so each is verified against
only the earliest one rather than pairwise.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    inline,
    inline_outer,
    min_by,
    octet_length,
    size,
    sort_array,
    split,
    struct,
)

from crosstally.llm import corpus
from crosstally.llm.corpus import (
    DOC_KEY,
    DOC_ORDER,
    join_by_document,
    select_with_doc_key,
)
from crosstally.llm.shared_keys import Postings, shared_keys
from crosstally.llm.text import HASH_BASE, hash64, hash_words, map_texts, utf8
from crosstally.operators.joins import lookup_join
from crosstally.scratch import measured_snapshot, release_snapshots, snapshot
from crosstally.session import discarding_shuffles

# Lines are keyed by two hashes, because a single 64-bit hash can collide in a large corpus.
_LINE_KEY = ["line_id", "line_check"]
_LINES_SCHEMA = "array<struct<line_no int, line_id bigint, line_check bigint, segments array<bigint>>>"
_LINE_POSITION = f"struct({DOC_ORDER}, line_no)"
_GAP = np.uint64(1)


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_words: int = 6,
    report: str | None = "removed_lines",
) -> DataFrame:
    """Remove duplicate lines from ``text`` and list their numbers in the column named by ``report``.

    A line is removed if any earlier line, by ``doc_id`` and position, is within ``max_edits`` of
    it. Lines with fewer than ``min_words`` words require an exact match. A line of n words has
    about (2n)^max_edits variants, so ``max_edits`` above 1 is only practical for short lines.

    Blank lines are kept, and null and empty texts are unchanged. Texts and lines are never
    truncated. Rows with the same id and text are deduplicated; null ids sort last. Other columns
    are preserved, an existing report column is overwritten, and empty input produces empty output.
    """
    if not 0 < max_edits < min_words:
        raise ValueError("max_edits must be at least 1 and less than min_words")
    with discarding_shuffles(docs.sparkSession):
        docs = corpus.deduplicate_documents(docs)
        removals = _find_duplicate_lines(docs, max_edits, min_words)
    annotated_docs = join_by_document(
        select_with_doc_key(docs, corpus.pack_row()), removals
    ).withColumn("lines", expr("if(removed IS NULL, NULL, split(row.text, '\n'))"))
    retained_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i])"
    )
    updates = {
        "text": expr(
            f"if(removed IS NULL, row.text, array_join({retained_lines_sql}, '\n'))"
        )
    }
    if report:
        updates[report] = expr("coalesce(removed, array())")
    return corpus.unpack_row(annotated_docs, **updates)


def _find_duplicate_lines(docs: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return the ``removed`` line numbers for each document that has duplicate lines."""
    fingerprints = map_texts(
        partial(_fingerprint_lines, max_edits, min_words), _LINES_SCHEMA, "text"
    )
    lines, segment_count = measured_snapshot(
        select_with_doc_key(docs, inline_outer(fingerprints)).filter(
            "line_no IS NOT NULL"
        ),
        F.sum(size("segments")),
    )
    with_shared_segment = (
        shared_keys(
            lines.select("line_id", "segments"),
            _generate_segment_postings,
            segment_count or 0,
        )
        .selectExpr("owner AS line_id", "true AS may_be_similar")
        .distinct()
    )
    candidates = snapshot(
        lines.groupBy(_LINE_KEY)
        .agg(expr(f"min({_LINE_POSITION}) AS first"), count("*").alias("copies"))
        .join(with_shared_segment, "line_id", "left")
        .filter("copies > 1 OR may_be_similar")
    )
    line_texts, variant_count = measured_snapshot(
        _with_text(candidates.filter("may_be_similar"), docs),
        F.sum(F.pow(octet_length("line") / 3, max_edits)),
    )
    variants = snapshot(
        shared_keys(
            line_texts.select("line_id", utf8("line")),
            partial(_generate_variant_postings, max_edits),
            int(variant_count or 0),
        ).toDF("line_id", "variant")
    )
    match_results = candidates.join(
        _match_earlier_lines(line_texts, variants, max_edits), _LINE_KEY, "left"
    )
    removals = snapshot(
        lookup_join(lines, match_results, _LINE_KEY, "inner")
        .filter(f"is_like_earlier OR NOT first <=> {_LINE_POSITION}")
        .groupBy(DOC_KEY)
        .agg(sort_array(collect_list("line_no")).alias("removed"))
    )
    release_snapshots(lines, candidates, line_texts, variants)
    return removals


def _with_text(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up the text of each distinct ``line`` from its ``first`` occurrence."""
    lines_by_doc = lines.groupBy("first.doc_id", "first.text_hash").agg(
        collect_list(struct(*_LINE_KEY, "first")).alias("wanted")
    )
    return (
        join_by_document(select_with_doc_key(docs, "text"), lines_by_doc, "inner")
        .select("wanted", split("text", "\n").alias("lines"))
        .select("lines", inline("wanted"))
        .selectExpr(*_LINE_KEY, "first", "lines[first.line_no] AS line")
    )


def _match_earlier_lines(
    line_texts: DataFrame, variants: DataFrame, max_edits: int
) -> DataFrame:
    """Return lines verified to be within ``max_edits`` of the earliest line sharing a variant."""
    earliest = (
        variants.join(line_texts.select("line_id", "first"), "line_id")
        .groupBy("variant")
        .agg(min_by("line_id", "first").alias("earlier_id"))
    )
    candidate_pairs = (
        lookup_join(variants, earliest, ["variant"])
        .filter("line_id != earlier_id")
        .select("line_id", "earlier_id")
        .distinct()
    )
    earlier_texts = line_texts.selectExpr("line_id AS earlier_id", "line AS earlier")
    return (
        lookup_join(
            candidate_pairs.join(line_texts, "line_id"), earlier_texts, ["earlier_id"]
        )
        .filter(
            map_texts(partial(_is_similar, max_edits), "boolean", "line", "earlier")
        )
        .selectExpr(*_LINE_KEY, "true AS is_like_earlier")
        .distinct()
    )


def _fingerprint_lines(max_edits: int, min_words: int, text: bytes) -> list[tuple]:
    fingerprints = []
    for line_no, line in enumerate(text.split(b"\n")):
        if words := line.split():
            normalised = b" ".join(words)
            segments = (
                _hash_segments(words, max_edits) if len(words) >= min_words else []
            )
            fingerprints.append(
                (line_no, hash64(normalised), hash64(normalised, 1), segments)
            )
    return fingerprints


def _hash_segments(words: Sequence[bytes], max_edits: int) -> list[int]:
    """Return blocking keys. Similar lines share at least one, so other lines need no variants.

    If the shorter line is split into ``max_edits + 1`` segments, at least one is unchanged by the
    edits, and its shift in position is bounded (Li, Deng, Wang and Feng, 2011).
    """
    keys, n_segments = [], max_edits + 1
    for length_diff in range(n_segments):
        length = len(words) - length_diff
        for i in range(n_segments):
            start = length * i // n_segments
            end = length * (i + 1) // n_segments
            remaining = max_edits - i
            for shift in range(
                max(-i, length_diff - remaining), min(i, length_diff + remaining) + 1
            ):
                segment = b" ".join(words[start + shift : end + shift])
                keys.append(hash64(segment, length * n_segments + i))
    return keys


def _generate_segment_postings(batch: pa.RecordBatch) -> Iterator[Postings]:
    line_ids, segments = batch.columns
    yield line_ids.take(
        segments.value_parent_indices()
    ).to_numpy(), segments.flatten().to_numpy()


def _generate_variant_postings(
    max_edits: int, batch: pa.RecordBatch
) -> Iterator[Postings]:
    for line_id, line in zip(*batch.columns):
        for keys in _hash_variants(hash_words(line.as_py().split()), max_edits):
            yield np.full(len(keys), line_id.as_py()), keys.view(np.int64)


def _hash_variants(
    word_hashes: np.ndarray, n_gaps: int, start: int = 0
) -> Iterator[np.ndarray]:
    """Yield polynomial hashes of all variants with ``n_gaps`` gaps at or after ``start``."""
    if n_gaps > 1:
        for pos in range(start, len(word_hashes) + 1):
            for n_deleted in range(1 + (pos < len(word_hashes))):
                variant = np.concatenate(
                    [word_hashes[:pos], [_GAP], word_hashes[pos + n_deleted :]]
                )
                yield from _hash_variants(variant, n_gaps - 1, pos + 1)
        return
    powers = np.cumprod(np.full(len(word_hashes) + 1, HASH_BASE))
    prefix = np.append(np.uint64(0), np.cumsum(word_hashes * powers[:-1]))
    prefix_with_gap = prefix + _GAP * powers
    suffix = prefix[-1] - prefix
    yield np.append(
        (prefix_with_gap[:-1] + suffix[1:])[start:],
        (prefix_with_gap + suffix * HASH_BASE)[start:],
    )


def _is_similar(max_edits: int, line: bytes, other: bytes) -> bool:
    return _is_within_edit_distance(line.split(), other.split(), max_edits)


def _is_within_edit_distance(
    left: list[bytes], right: list[bytes], max_edits: int
) -> bool:
    """Check for edit distance <= ``max_edits``: skip the common prefix, then try each edit."""
    mismatches = (
        i for i, (word, other) in enumerate(zip(left, right)) if word != other
    )
    if (pos := next(mismatches, None)) is None:
        return abs(len(left) - len(right)) <= max_edits
    return max_edits > 0 and any(
        _is_within_edit_distance(
            left[pos + left_skip :], right[pos + right_skip :], max_edits - 1
        )
        for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
    )
