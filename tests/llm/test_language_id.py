"""Tests for language identification on held-out texts and its error-correcting output codes."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from crosstally.llm import corpus, jobs
from crosstally.llm.language_id import (
    LanguageModel,
    codewords,
    filter_identified_documents,
    train_language_model,
)
from tests.builders import make_df, append_input_file
from tests.comparing import assert_same_rows
from tests.llm.texts import SYLLABLES, documents, random_sentence


def test_predicts_held_out_languages_without_label_leakage(spark, data_dir):
    rng = random.Random(12)
    true_labels = rng.choices(list(SYLLABLES), weights=[6, 2, 2, 1], k=300)
    texts = [random_sentence(rng, rng.randint(4, 60), lang) for lang in true_labels]
    held_out = [zlib.crc32(str(i).encode()) % 3 == 1 for i in range(300)]
    rows = [
        (i, texts[i], "leak" if held_out[i] else true_labels[i]) for i in range(300)
    ]
    long_text = f"{random_sentence(rng, 200)} {random_sentence(rng, 40_000, 'de')}"
    edge_cases = {None: "und", "": "und", "12 ½ _ !": "und", long_text: "de"}
    append_input_file(
        data_dir,
        corpus.DOCUMENTS,
        [*rows, *zip([None] * 4, edge_cases, ["en", "en", "fr", None])],
    )

    predictions = jobs.predicted_languages(spark, data_dir).collect()
    expected = [
        *zip(range(300), held_out, true_labels),
        *((None, False, lang) for lang in edge_cases.values()),
    ]
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_rejects_texts_with_ambiguous_language(spark):
    rng = random.Random(13)
    ambiguous_texts = [random_sentence(rng, 30) for _ in range(20)]
    french_text = random_sentence(rng, 30, "fr")
    rows = [
        (1, text, lang) for text in ambiguous_texts for lang in ("twin", "other twin")
    ]
    rows += [(2, random_sentence(rng, 30, "fr"), "fr") for _ in range(20)]
    model = train_language_model(make_df(spark, corpus.DOCUMENTS, rows))
    docs_df = documents(
        spark,
        [(1, ambiguous_texts[0]), (2, french_text), (2, french_text), (3, None)],
        "score",
    )
    assert_same_rows(
        filter_identified_documents(docs_df, model), [(2, french_text, "extra")] * 2
    )


@pytest.mark.parametrize(("lang", "expected"), [(None, "und"), ("en", "en")])
def test_model_with_at_most_one_language_rejects_only_texts_without_letters(
    spark, lang, expected
):
    docs_df = make_df(spark, corpus.DOCUMENTS, [(1, "word", lang), (2, "123", lang)])
    model = train_language_model(docs_df)
    identified_df = filter_identified_documents(docs_df, model).select(
        "doc_id", model.predict("text")["lang"]
    )
    assert_same_rows(identified_df, [(1, expected)])


@pytest.mark.parametrize("count", [4, 6, 7, 20])
def test_decoding_corrects_bit_errors(count):
    codebook = codewords(count)
    min_distance = min(
        (left != right).sum() for left, right in combinations(codebook, 2)
    )
    assert min_distance >= 4 and (codebook.min(axis=0) < codebook.max(axis=0)).all()
    model = LanguageModel(
        [], codebook, np.full(codebook.shape, 1 / codebook.shape[1]), np.zeros(0)
    )
    for language_index, codeword in enumerate(codebook):
        error_mask = np.arange(len(codeword)) < (min_distance - 1) // 2
        assert (
            model.decode(np.where(error_mask, -codeword, codeword)).argmax()
            == language_index
        )
