"""Tests that quality signals match brute force and host failure rates shrink towards the prior."""

import random
from collections import Counter

from crosstally.llm import corpus, jobs
from crosstally.llm.quality_rules import apply_quality_rules
from tests.builders import make_df, append_input_file
from tests.comparing import assert_same_rows
from tests.llm.texts import random_sentence, words_of


def brute_force(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated),
        failed,
    )


def test_quality_signals_match_brute_force(spark, data_dir):
    rng = random.Random(7)
    fragments = [
        "a ",
        "A ",
        "é😀\t",
        "#<\n",
        "\n",
        " \n",
        "b\xa0c\x0b",
        "\x1c",
        "a\r\n",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(2, 9)], k=size))
        for size in range(80)
    ]
    texts += [None, random_sentence(rng, 60_000) + " a" * 6]
    append_input_file(data_dir, corpus.DOCUMENTS, enumerate(texts))
    result = jobs.rule_verdicts(spark, data_dir).collect()
    expected = [(doc_id, *brute_force(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows([row[:7] for row in result], expected)
    assert not any(row.kept and row.base_failed for row in result)


def test_high_failure_rate_drops_large_host_but_not_small_host(spark):
    valid_text = random_sentence(random.Random(8), 30)
    hosts = {f"usual{i}": (45, 5) for i in range(12)}
    hosts |= {"farm": (100, 200), "unlucky": (1, 2), None: (1, 30)}
    rows = [
        (None, text, host, "extra")
        for host, (n_valid, n_invalid) in hosts.items()
        for text in [valid_text] * n_valid + [valid_text.upper()] * n_invalid
    ]
    docs = make_df(
        spark, "doc_id bigint, text string, host string, n_words string", rows
    )
    result = apply_quality_rules(docs).collect()
    assert len(result) == len(rows)
    assert {tuple(row.failed_rules) for row in result} == {(), ("shouting",)}
    retained_counts = Counter(row.host for row in result if row.kept)
    assert retained_counts == {
        host: n_valid for host, (n_valid, _) in hosts.items() if host != "farm"
    }
    rates = {row.host: row.host_failure_rate for row in result}
    assert 0.1 < rates["usual0"] < rates["unlucky"] < 0.5 < rates["farm"] < 2 / 3
    assert rates[None] is None
