"""Jobs that run each corpus operator with production parameters on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr

from crosstally.llm import (
    corpus,
    decontamination,
    language_id,
    licenses,
    mixing,
    page_archive,
    quality_crf,
    quality_rules,
    url_filter,
)
from crosstally.llm.jaccard_join import jaccard_join
from crosstally.llm.line_dedup import dedup_lines
from crosstally.llm.text import word_count
from crosstally.scratch import new_scratch_dir, snapshot
from crosstally.sources.warehouse import Warehouse

SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 75%."""
    components = jaccard_join(_read_documents(spark, data_dir)).components()
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within one word edit of an earlier line in the corpus."""
    return dedup_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr("doc_id", "text", "bigint(size(removed_lines)) AS n_removed_lines")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix the size of the corpus."""
    docs = _read_documents(spark, data_dir)
    doc_sizes = snapshot(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    return mixing.plan_mix(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "repeats * size AS taken",
        "source",
        "repeats",
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    captured_at: str = "2026-01-01T00:00:00Z",
) -> DataFrame:
    """Write pages to web archives with deduplicated payloads, then read back and index them."""
    archive_dir = archive_dir or new_scratch_dir(spark, "archive")
    pages = Warehouse(spark, data_dir).read(corpus.PAGES)
    page_archive.archive_pages(pages, archive_dir, captured_at)
    return page_archive.index_archive(spark, archive_dir).drop("url")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document, using ``source`` as its host."""
    return quality_rules.apply_quality_rules(
        _read_documents(spark, data_dir), "source"
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repeated_phrases')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host_failure_rate",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different slot values."""
    benchmark = Warehouse(spark, data_dir).read(corpus.BENCHMARK)
    return decontamination.flag_contamination(
        _read_documents(spark, data_dir), benchmark
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents held out of training."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_in_fold(1, of=3)
    model = language_id.train_language_model(docs.filter(~held_out))
    return docs.withColumns(
        {"held_out": held_out, "guess": model.predict("text")}
    ).selectExpr(
        "doc_id",
        "held_out",
        "guess.lang AS lang_pred",
        "guess.score",
        "guess.is_ambiguous",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with a fifth of the documents' labels held out of training."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_in_fold(0, of=5)
    labels = Warehouse(spark, data_dir).read(corpus.LABELS)
    model = quality_crf.train_line_quality(docs, labels.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.3D) AS predicted"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences detected in each document; ``base`` columns cover the three families."""
    family_labels = [notice.label for notice in licenses.FAMILY_NOTICES]
    return (
        licenses.scan_licenses(_read_documents(spark, data_dir))
        .withColumn(
            "base",
            F.filter("matches", lambda match: match["label"].isin(family_labels)),
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.start) AS first_word",
            "array_max(base.start) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
            "coalesce(array_max(matches.score), 0) AS score",
        )
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page's URL, training on ``labelled`` or the ``url_labels`` table."""
    warehouse = Warehouse(spark, data_dir)
    labelled = warehouse.read(corpus.URL_LABELS) if labelled is None else labelled
    model = url_filter.train_url_model(labelled)
    pages = warehouse.read(corpus.PAGES).select("page_id", "url")
    return url_filter.classify_urls(pages, model, URL_RULES).drop("url")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(corpus.DOCUMENTS)


def _is_in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of ``doc_id``, for portability. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
