"""Tests that CRF marginals are exact and scores separate high- and low-quality held-out text."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from crosstally.llm import corpus, jobs
from crosstally.llm.quality_crf import forward_backward, train_line_quality
from tests.builders import make_df, append_input_file
from tests.comparing import assert_same_rows
from tests.llm.texts import documents, random_sentence


def lines(rng, count, is_good):
    """Generate ``count`` random sentences, corrupting them if ``is_good`` is false."""
    texts = [random_sentence(rng, rng.randint(5, 30)) for _ in range(count)]
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text[:3]} " * 20,
    ]
    corrupt = rng.choice(corruptions)
    return texts if is_good else list(map(corrupt, texts))


def make_labelled_corpus(rng):
    labels = [int(rng.random() < 0.7) for _ in range(300)]
    return [
        "\n".join(lines(rng, rng.randint(1, 40), is_good)) for is_good in labels
    ], labels


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5])
    emissions = rng.normal(size=9)
    transitions = rng.normal(size=(2, 2))
    log_partition = 0
    marginals = []
    transition_counts = np.zeros((2, 2))
    for chain in np.split(emissions, [3, 4]):
        paths = np.array(list(product([0, 1], repeat=len(chain))))
        weights = np.exp(
            [
                path @ chain + sum(map(transitions.item, pairwise(path)))
                for path in paths
            ]
        )
        log_partition += np.log(weights.sum())
        marginals += list(weights @ paths / weights.sum())
        for path, probability in zip(paths, weights / weights.sum()):
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    result = forward_backward(emissions, transitions, lengths)
    for actual, expected in zip(result, (log_partition, marginals, transition_counts)):
        assert actual == pytest.approx(expected)


def test_held_out_documents_are_classified_correctly_despite_flipped_labels(
    spark, data_dir
):
    texts, true_labels = make_labelled_corpus(random.Random(14))
    held_out = [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(300)]
    append_input_file(data_dir, corpus.DOCUMENTS, enumerate(texts))
    append_input_file(
        data_dir, corpus.LABELS, [(i, true_labels[i] ^ held_out[i]) for i in range(300)]
    )
    result = jobs.quality_scores(spark, data_dir)
    assert_same_rows(result.drop("score"), zip(range(300), held_out, true_labels))


def test_score_is_fraction_of_good_text_including_edge_cases(spark):
    rng = random.Random(15)
    texts, true_labels = make_labelled_corpus(rng)
    invalid_labels = [(0, 1 - true_labels[0]), (1, None), (None, 1), (999, 0)]
    labels = make_df(
        spark, corpus.LABELS, list(enumerate(true_labels)) * 2 + invalid_labels
    )
    model = train_line_quality(documents(spark, enumerate(texts)), labels)
    good = lines(rng, 3000, True)
    bad = lines(rng, 1000, False)
    rows = [(1, "\n".join(good + bad)), (2, None), (2, None), (None, " \n")]
    mixed_doc, *empty_docs = model.score(documents(spark, rows, "score")).collect()
    assert mixed_doc.score == pytest.approx(
        len("".join(good)) / len("".join(good + bad)), abs=0.02
    )
    assert min(mixed_doc.line_scores[:2998]) > 0.5 > max(mixed_doc.line_scores[3002:])
    assert_same_rows(empty_docs, [(2, 0.0, []), (2, 0.0, []), (None, 0.0, [])])
