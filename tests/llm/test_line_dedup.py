"""Tests that line deduplication matches a brute-force comparison against all earlier lines."""

import random

import pytest

from crosstally.llm.line_dedup import dedup_lines
from tests.comparing import assert_same_rows
from tests.llm.texts import documents, random_words, words_of


def edit_distance(words, other_words):
    row = list(range(len(other_words) + 1))
    for i, word in enumerate(words, start=1):
        prev_row, row = row, [i]
        for j, other in enumerate(other_words):
            row.append(
                min(prev_row[j] + (word != other), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def brute_force(rows, max_edits, min_words):
    def is_duplicate(words, other):
        threshold = max_edits if min(len(words), len(other)) >= min_words else 0
        return edit_distance(words, other) <= threshold

    seen_lines = []
    for doc_id, text in rows:
        lines, removed = text.split("\n"), []
        for line_number, words in enumerate(map(words_of, lines)):
            if words and any(is_duplicate(words, other) for other in seen_lines):
                removed.append(line_number)
            seen_lines.append(words)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), removed


@pytest.mark.parametrize(("max_edits", "vocabulary"), [(1, "abc"), (2, "abcdef")])
def test_dedup_lines_matches_brute_force(spark, max_edits, vocabulary):
    rng = random.Random(max_edits)

    def random_line():
        return rng.choice([" ", "\t "]).join(
            rng.choices(vocabulary, k=rng.randint(0, 8))
        )

    rows = [
        (doc_id, "\n".join(random_line() for _ in range(6))) for doc_id in range(60)
    ]
    result = dedup_lines(documents(spark, rows[::-1]), max_edits, min_words=4)
    assert_same_rows(result, brute_force(rows, max_edits, 4))


def test_dedup_lines_handles_edge_cases(spark):
    words = random_words(random.Random(3), 50_000)
    base, near_dup, distinct = (
        " ".join(words + suffix) for suffix in ([], ["x"], ["y", "z", "z"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "a\n\n \na\r"),
        (4, "b"),
        (4, "b"),
        (None, "b\nc"),
        (4, "d"),
    ]
    rows += [(5, base), (6, f"{near_dup}\n{distinct}"), (7, "e\n" * 20_000)]
    result = dedup_lines(documents(spark, rows, "removed_lines", "lines", "row"))
    assert result.columns == ["doc_id", "text", "removed_lines", "lines", "row"]
    expected = [
        (1, None, []),
        (2, "", []),
        (3, "a\n\n ", [3]),
        (4, "b", []),
        (None, "c", [0]),
    ]
    expected += [
        (4, "d", []),
        (5, base, []),
        (6, distinct, [0]),
        (7, "e\n", list(range(1, 20_000))),
    ]
    assert_same_rows(result, [(*row, "extra", "extra") for row in expected])
