"""Tests for detecting verbatim and templated benchmark leaks. All questions are synthetic."""

import random

from crosstally.llm import corpus, decontamination
from crosstally.llm.decontamination import drop_contaminated, flag_contamination
from tests.builders import make_df
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.texts import documents, random_sentence

WORD_PROBLEM_TEMPLATE = (
    "{} walks {} {} to the old mill, then {} walks {} {} back to meet {}. "
    "How far has {} walked in all?"
)
ORIGINAL = WORD_PROBLEM_TEMPLATE.format(
    "Alice", 3, "km", "Alice", 5, "km", "Omar", "Alice"
)
TEMPLATE_VARIANT = WORD_PROBLEM_TEMPLATE.format(
    "Bob", "1,200.5", "miles", "Bob", "seven", "miles", "Émile", "Bob"
)
PASSAGE = random_sentence(random.Random(9), 60)
BENCHMARK_ITEMS = [(1, ORIGINAL), (2, PASSAGE), (3, "Name the longest river on earth")]
BENCHMARK_ITEMS += [(4, "9 8 7 6 5 4 3 2 1")]


def test_flags_contamination_but_not_near_misses(spark):
    rng = random.Random(10)
    cases = [
        (ORIGINAL, 1, True),
        (ORIGINAL.upper().replace(" ", "!!\n"), 1, True),
        (ORIGINAL.lower(), 1, True),
        (TEMPLATE_VARIANT, 1, False),
        (
            WORD_PROBLEM_TEMPLATE.format(
                "Bob", 1, "mile", "Bob", 9, "miles", "Kim", "Bob"
            ),
            1,
            False,
        ),
        (
            WORD_PROBLEM_TEMPLATE.format(
                "Bob", 4, "miles", "Eve", 9, "miles", "Kim", "Joe"
            ),
            None,
            None,
        ),
        (
            WORD_PROBLEM_TEMPLATE.format(
                "Bob", 4, "miles", "Bob", 9, "hours", "Kim", "Bob"
            ),
            None,
            None,
        ),
        (
            WORD_PROBLEM_TEMPLATE.format(
                "Bob", 4, "miles", "Bob", 9, "miles", "Bob", "Bob"
            ),
            None,
            None,
        ),
        (
            WORD_PROBLEM_TEMPLATE.format(
                "Bob", "far", "away", "Bob", "right", "on", "her", "he"
            ),
            None,
            None,
        ),
        (" ".join(PASSAGE.split()[20:33]), 2, True),
        (" ".join(PASSAGE.split()[20:32]), None, None),
        ("name the longest river on earth", 3, True),
        ("9 8 7 6 5 4 3 2 1", 4, True),
        ("1 2 3 4 5 6 7 8 9", None, None),
    ]
    texts = [
        f"{random_sentence(rng, 20)} {case[0]} {random_sentence(rng, 20)}"
        for case in cases
    ]
    benchmark_df = make_df(spark, corpus.BENCHMARK, BENCHMARK_ITEMS)
    flagged_df = flag_contamination(documents(spark, enumerate(texts)), benchmark_df)
    assert_same_rows(
        flagged_df.select("doc_id", "contaminated", "item_id", "is_verbatim"),
        [(doc_id, case[1] is not None, *case[1:]) for doc_id, case in enumerate(cases)],
    )
    assert "Python" not in get_physical_plan(
        flagged_df
    ) and "NestedLoop" not in get_physical_plan(flagged_df)


def test_placeholder_heavy_items_require_full_template_match(spark):
    items = ["What is 15 percent of 240 dollars?", "Ann walks 3 km"]
    items += ["Add 3 kg, 4 kg and 5 kg, then 3 kg more"]
    cases = [
        ("What is 20 percent of 90 dollars?", 0),
        ("what is 20 percent of 90 dollars?", 0),
        ("What is 20 percent off 90 dollars?", None),
        ("Bob walks 12 miles", 1),
        ("Bob runs 12 miles", None),
        ("Add 7 lb, 1 lb and 2 lb, then 7 lb more", 2),
        ("Add 7 lb, 1 lb and 2 lb, then 8 lb more", None),
        ("Add 7 lb, 1 lb and 2 lb, then stir", None),
    ]
    rng = random.Random(12)
    texts = [
        f"{random_sentence(rng, 20)} {text} {random_sentence(rng, 20)}"
        for text, _ in cases
    ]
    benchmark_df = make_df(spark, corpus.BENCHMARK, list(enumerate(items)))
    flagged_df = flag_contamination(documents(spark, enumerate(texts)), benchmark_df)
    assert_same_rows(
        flagged_df.filter("contaminated").select(
            "doc_id", "item_id", "coverage", "is_verbatim"
        ),
        [
            (doc_id, item_id, 1.0, False)
            for doc_id, (_, item_id) in enumerate(cases)
            if item_id is not None
        ],
    )


def test_handles_edge_cases_when_benchmark_is_too_large_to_broadcast(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edge_case_items = [(0, ORIGINAL), (5, None), (None, "a b")]
    benchmark_df = make_df(
        spark, corpus.BENCHMARK, BENCHMARK_ITEMS * 2 + edge_case_items
    )
    long_text = (
        f"{random_sentence(random.Random(11), 50_000)} {TEMPLATE_VARIANT} {ORIGINAL}"
    )
    clean_rows = [(1, None), (2, ""), (3, "a b"), (None, "no id")]
    docs_df = documents(
        spark,
        [*clean_rows, (3, ORIGINAL), (3, ORIGINAL), (None, long_text)],
        "start",
        "row",
    )
    assert_same_rows(
        flag_contamination(docs_df, benchmark_df).select(
            "doc_id", "n_items", "item_id", "coverage"
        ),
        [(row[0], 0, None, 0.0) for row in clean_rows]
        + [(3, 2, 0, 1.0)] * 2
        + [(None, 2, 0, 1.0)],
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        [(*row, "extra", "extra") for row in clean_rows],
    )
