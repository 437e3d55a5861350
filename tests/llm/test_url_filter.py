"""Tests for URL rule precedence and the model fallback on unseen hosts. All URLs are synthetic."""

import random

from crosstally.llm import corpus, jobs
from crosstally.llm.url_filter import classify_urls, train_url_model
from tests.builders import make_df, append_input_file
from tests.comparing import assert_same_rows
from tests.llm.texts import random_words


def make_labelled_urls(rng, count):
    for _ in range(count):
        is_blocked = rng.random() < 0.3
        topics = (
            ["casino", "pills", "jackpot"] if is_blocked else ["news", "wiki", "garden"]
        )
        topic = rng.choice(topics)
        domain, path = random_words(rng, 2)
        urls = [f"http://{domain}{topic}.io/{path}", f"http://{domain}.io/{topic}"]
        yield rng.choice(urls), is_blocked


def test_longest_matching_rule_takes_precedence(spark, data_dir):
    cases = [
        (
            "http://A.Example.NET/en/X?y=/de/",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/#/en/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("x://net/a://b", "net", "/a://b", "net/", "block"),
        ("https://casino.org/fr/pills", "casino.org", "/fr/pills", "org/fr/", "allow"),
        ("https://casino.org/fr", "casino.org", "/fr", None, "block"),
        ("https://Énews.net?/", "Énews.net", "", None, "allow"),
        ("casino.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    append_input_file(
        data_dir, corpus.PAGES, [(i, case[0]) for i, case in enumerate(cases)]
    )
    append_input_file(
        data_dir, corpus.URL_LABELS, make_labelled_urls(random.Random(17), 300)
    )
    result = jobs.url_verdicts(spark, data_dir).drop("block_score")
    assert_same_rows(result, [(i, *case[1:]) for i, case in enumerate(cases)])


def test_held_out_urls_are_classified_correctly(spark):
    rng = random.Random(18)
    invalid_rows = [(None, True), ("http://a.io/", None), ("no scheme", False)]
    long_row = ("http://a.io/" + "/" * 500_000 + "casino/pills", True)
    training = [*make_labelled_urls(rng, 300), *invalid_rows]
    held_out = [*make_labelled_urls(rng, 200), long_row, long_row]
    model = train_url_model(make_df(spark, corpus.URL_LABELS, training))
    pages = make_df(spark, "url string, score boolean, host int", held_out)
    predictions = classify_urls(pages, model).collect()
    assert len(predictions) == len(held_out)
    assert all((row.verdict == "block") == row.score for row in predictions)
