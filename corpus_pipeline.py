"""Build a training mix from raw documents in five stages of ``crosstally.llm`` operators.

Each stage is a function ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output
and ``sf_dir`` is the input table directory. All but the last preserve the input columns, including
extra ones. No stage truncates long texts, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from crosstally.llm import corpus, mixing
from crosstally.llm.decontamination import drop_contaminated
from crosstally.llm.jaccard_join import drop_near_duplicates
from crosstally.llm.jobs import SOURCE_WEIGHTS
from crosstally.llm.language_id import filter_identified_documents, train_language_model
from crosstally.llm.line_dedup import dedup_lines
from crosstally.llm.text import WORD_PATTERN, word_count
from crosstally.scratch import release_snapshots, snapshot
from crosstally.sources.warehouse import Warehouse


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with an ambiguous language, null text or no letters.

    The model is trained on rows with a ``lang`` label; without any labels, no language counts as
    ambiguous. Duplicate rows get the same result, and nulls in other columns are preserved.
    """
    return filter_identified_documents(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words.

    ``n_chars`` is recomputed. Duplicate rows are collapsed, and null ids are ordered last.
    """
    deduped = dedup_lines(docs, report=None).filter(col("text").rlike(WORD_PATTERN))
    return deduped.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each near-duplicate cluster.

    Duplicate rows are collapsed. Null and empty texts never match other documents and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, Warehouse(spark, sf_dir).read(corpus.BENCHMARK))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document once per ``epoch`` it is sampled in, up to three times.

    Overwrites any ``size``, ``source_size``, ``target``, ``repeats`` and ``epoch`` columns.
    Null is treated as its own source, texts with no words are excluded, and duplicate rows are
    sampled together.
    """
    docs_with_size = docs.withColumn("size", word_count("text"))
    return mixing.repeat_rows(
        mixing.plan_mix(
            docs_with_size, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
        )
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, snapshotting each result to the shared directory."""
    docs = Warehouse(spark, sf_dir).read(corpus.DOCUMENTS)
    for _, stage in STAGES:
        stage_input = docs
        docs = snapshot(stage(spark, docs, sf_dir))
        release_snapshots(stage_input)
    return docs
