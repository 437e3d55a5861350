"""Corpus table definitions, and helpers for keying documents and preserving their columns.

A document is identified by its ``doc_id`` and its text. Operators join on ``DOC_KEY`` so that the
result for one text is never applied to a different text with a duplicate or null id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, struct, xxhash64

from crosstally.operators.joins import lookup_join
from crosstally.scratch import measured_snapshot
from crosstally.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
PAGES = Table("pages", "page_id bigint, url string, html string")
URL_LABELS = Table("url_labels", "url string, blocked boolean")

DOC_KEY = ["doc_id", "text_hash"]

# Order documents by id, nulls last, with the text hash as a tiebreaker.
DOC_ORDER = "doc_id IS NULL AS lacks_id, doc_id, text_hash"


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``DOC_KEY`` columns, followed by ``columns``."""
    return docs.select("doc_id", xxhash64("text").alias("text_hash"), *columns)


def join_by_document(
    df: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join two DataFrames on ``DOC_KEY`` using null-safe equality."""
    return lookup_join(df, lookup_df, DOC_KEY, how, match_nulls=True)


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with internal columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **updates: Column) -> DataFrame:
    """Expand the ``pack_row`` struct, adding or replacing the columns given in ``updates``."""
    row = col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOC_KEY`` is not in ``rejected``."""
    rejected = rejected.select(DOC_KEY)
    return unpack_row(
        join_by_document(select_with_doc_key(docs, pack_row()), rejected, "left_anti")
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` and ``text``. Text is only shuffled if duplicate ids exist."""
    duplicate_ids, duplicate_count = measured_snapshot(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"), count("*")
    )
    if not duplicate_count:
        return docs
    same_id = docs["doc_id"].eqNullSafe(duplicate_ids["doc_id"])
    deduped = docs.join(duplicate_ids, same_id, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return docs.join(duplicate_ids, same_id, "left_anti").unionByName(deduped)
