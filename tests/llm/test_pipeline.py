"""Tests for the output of each corpus pipeline stage and for running every job on empty input."""

import random
from collections import Counter
from functools import partial

import corpus_pipeline
from crosstally.llm import corpus, jobs
from crosstally.plans.running import run_concurrently
from crosstally.scratch import snapshot
from tests.builders import make_df, append_input_file
from tests.llm.texts import SYLLABLES, random_words, random_sentence, with_typos


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    rng = random.Random(19)
    question = random_sentence(rng, 30)
    footer = random_sentence(rng, 8)
    original = random_words(rng, 200)
    append_input_file(data_dir, corpus.BENCHMARK, [(1, question)])
    languages = list(SYLLABLES) * 10
    valid_rows = [
        (i, random_sentence(rng, 40, lang), lang, f"s{i % 3}")
        for i, lang in enumerate(languages)
    ]
    valid_rows += [
        (50, f"{' '.join(original)}\n{footer}"),
        (None, random_sentence(rng, 30_000)),
    ]
    valid_rows += [(51, f"{(trimmed := random_sentence(rng, 40))}\n{footer} again")]
    dropped_by_stage = {
        "language_id": [(60, None, "en"), (61, ""), (62, "12 34")],
        "line_dedup": [(63, valid_rows[0][1]), valid_rows[1]],
        "jaccard_join": [(64, " ".join(with_typos(rng, original, 3)))],
        "decontamination": [(65, f"{random_sentence(rng, 50)} {question}")],
    }
    rows = valid_rows + sum(dropped_by_stage.values(), [])
    conflicting_columns = "row string, size string, removed_lines int, text_hash string"
    docs = make_df(spark, f"{corpus.DOCUMENTS.schema}, {conflicting_columns}", rows)
    schema = docs.dtypes
    expected_counts = Counter(row[0] for row in rows)

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = snapshot(stage(spark, docs, data_dir))
        expected_counts -= Counter(row[0] for row in dropped_by_stage[name])
        assert docs.dtypes == schema
        assert Counter(row.doc_id for row in docs.collect()) == expected_counts, name
    assert docs.filter("doc_id = 51").select("text", "n_chars").first() == (
        trimmed,
        len(trimmed),
    )
    epoch_counts = Counter(
        row.doc_id for row in mix_stage(spark, docs, data_dir).collect()
    )
    assert (
        all(epoch_counts[doc_id] == 3 for doc_id in range(40))
        and epoch_counts[None] == 1
    )


def test_jobs_return_no_rows_for_empty_input(spark, data_dir):
    inputs = (
        corpus.DOCUMENTS,
        corpus.LABELS,
        corpus.BENCHMARK,
        corpus.PAGES,
        corpus.URL_LABELS,
    )
    for table in inputs:
        append_input_file(data_dir, table, [])

    def assert_empty(job):
        assert job(spark, data_dir).collect() == []

    all_jobs = [
        corpus_pipeline.run,
        jobs.near_duplicate_components,
        jobs.deduplicated_lines,
        jobs.source_mix,
        jobs.archived_pages,
        jobs.rule_verdicts,
        jobs.benchmark_leaks,
        jobs.predicted_languages,
        jobs.quality_scores,
        jobs.license_labels,
        jobs.url_verdicts,
    ]
    run_concurrently(spark, *(partial(assert_empty, job) for job in all_jobs))
