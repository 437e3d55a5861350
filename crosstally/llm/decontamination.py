"""Detect benchmark items in documents, even when numbers, names or units have been substituted.

Both sides are normalized to templates, so "Ann walks 3 km" and "Bob walks 12 miles" both become
``<name> walks <number> <unit>``, and sliding token windows are joined on their hashes. A run of
matching windows counts if its placeholders are bound consistently: each value in the item must map
to one value in the document, and distinct names must stay distinct. Only Spark SQL is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    every,
    explode,
    expr,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from crosstally.functions.columns import evaluate_once
from crosstally.llm.corpus import (
    DOC_KEY,
    join_by_document,
    select_with_doc_key,
    exclude_documents,
)
from crosstally.scratch import measured_snapshot, snapshot

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed and currency, plus the percent and degree symbols.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph dollar dollars cent cents euro euros $ € £ ¥ percent % degree degrees °
""".split()

# Punctuation and whitespace are not tokenized, so changing them does not prevent a match.
_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+)*+|[$€£¥%°]"
_PLACEHOLDERS = "('<number>', '<name>', '<unit>')"
_ITEM_KEY = ["item_id", "item_hash", "item_tokens"]
# Items shorter than this are common phrases rather than evidence of a leak.
_MIN_ITEM_TOKENS = 4
# Shuffle the benchmark windows instead of broadcasting them if they exceed this in-memory size.
_MAX_BROADCAST_BYTES = 64 * 2**20


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 8,
    min_coverage: float = 0.5,
    min_tokens: int = 13,
) -> DataFrame:
    """Return ``matched_tokens``, ``coverage`` and ``is_verbatim`` per document and leaked item.

    An item has leaked if matching windows of ``width`` tokens cover at least ``min_coverage`` of
    it, or at least ``min_tokens`` tokens. Items shorter than ``width`` must match in full; null
    items and items under four tokens never match. A window that is more than half placeholders must
    match verbatim, unless the whole item matches with consistent bindings and has a literal token.
    """
    index, widths = _build_benchmark_windows(benchmark, width)
    windows = _build_token_windows(
        _build_templates(select_with_doc_key(docs, "text")).withColumn(
            "width", explode(widths)
        )
    )
    is_verbatim = "words = item_words"
    is_strong_match = f"is_specific OR {is_verbatim}"
    window_matches = windows.join(index, "window_hash").filter(
        f"has_literal OR {is_verbatim}"
    )
    # Treat the singular and plural forms of a unit as the same value.
    value_sql = "if(slot = '<unit>', trim(TRAILING 's' FROM {0}[i]), {0}[i])"
    binding_sql = f"concat_ws(' ', {value_sql.format('item_words')}, slot, {value_sql.format('words')})"
    bindings_sql = f"transform(template, (slot, i) -> if(slot IN {_PLACEHOLDERS}, {binding_sql}, NULL))"
    merge_bindings_sql = (
        "array_compact(array_distinct(flatten(collect_set(bindings) {})))"
    )
    match_runs = (
        window_matches.withColumn("bindings", expr(bindings_sql))
        .groupBy(*DOC_KEY, *_ITEM_KEY, "item_width", expr("start - item_start"))
        .agg(
            collect_set("item_start").alias("starts"),
            expr(
                f"collect_set(item_start) FILTER (WHERE {is_strong_match}) AS telling_starts"
            ),
            expr(
                f"collect_set(item_start) FILTER (WHERE {is_verbatim}) AS verbatim_starts"
            ),
            expr(merge_bindings_sql.format("")).alias("bindings"),
            expr(merge_bindings_sql.format(f"FILTER (WHERE {is_strong_match})")).alias(
                "telling_bindings"
            ),
        )
    )
    is_full_match = expr("size(starts) = item_tokens - item_width + 1")
    valid_starts = (
        when(is_full_match & _is_consistent("bindings"), col("starts"))
        .when(_is_consistent("telling_bindings"), col("telling_starts"))
        .otherwise(col("verbatim_starts"))
    )
    return (
        match_runs.withColumn("start", explode(valid_starts))
        .withColumn("is_verbatim", expr("array_contains(verbatim_starts, start)"))
        .withColumn("token", expr("explode(sequence(start, start + item_width - 1))"))
        .groupBy(*DOC_KEY, *_ITEM_KEY)
        .agg(
            size(collect_set("token")).alias("matched_tokens"),
            every("is_verbatim").alias("is_verbatim"),
        )
        .withColumn("coverage", expr("matched_tokens / item_tokens"))
        .filter(
            (col("coverage") >= min_coverage) | (col("matched_tokens") >= min_tokens)
        )
        .select(*DOC_KEY, "item_id", "matched_tokens", "coverage", "is_verbatim")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-coverage match per row.

    ``benchmark`` has ``item_id`` and ``text``; see ``find_benchmark_matches`` for the thresholds.
    Null and empty texts are never flagged, and an empty benchmark flags nothing. Texts are searched
    without truncation. Coverage ties go to the smallest item id. Duplicate rows each get the same
    result, duplicate items count once, null ids are preserved, other columns are ignored, and empty
    input produces empty output.
    """
    best_match_sql = (
        "min(struct(-coverage, item_id, coverage, matched_tokens, is_verbatim)) AS best"
    )
    matches_by_doc = (
        find_benchmark_matches(docs, benchmark, **thresholds)
        .groupBy(DOC_KEY)
        .agg(count("*").alias("n_items"), expr(best_match_sql))
    )
    return join_by_document(select_with_doc_key(docs), matches_by_doc).selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
        "bigint(coalesce(best.matched_tokens, 0)) AS matched_tokens",
        "best.is_verbatim",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all columns."""
    return exclude_documents(
        docs,
        snapshot(find_benchmark_matches(docs, benchmark, **thresholds).select(DOC_KEY)),
    )


def _build_templates(df: DataFrame) -> DataFrame:
    """Replace ``text`` with aligned token arrays: lowercase ``words`` and their ``template``."""
    return (
        df.withColumn(
            "tokens", evaluate_once(regexp_extract_all("text", lit(_TOKEN_PATTERN), 0))
        )
        .drop("text")
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn(
            "template", evaluate_once(zip_with("tokens", "words", _to_placeholder))
        )
        .drop("tokens")
    )


def _to_placeholder(token: Column, word: Column) -> Column:
    """Map a number, unit or name to its placeholder; otherwise return ``word``.

    Capitalised words count as names, since sentence-initial words are indistinguishable from them.
    """
    starts_with_digit = (word < chr(ord("9") + 1)) & (word >= "0")
    unit_or_number = when(word.isin(UNITS), "<unit>").otherwise("<number>")
    return (
        when(starts_with_digit, "<number>")
        .when(word.isin(NUMBER_WORDS + UNITS), unit_or_number)
        .when((token != word) & token.rlike(r"^\p{Lu}.*\p{Ll}"), "<name>")
        .otherwise(word)
    )


def _build_token_windows(templates: DataFrame) -> DataFrame:
    """Explode templates into sliding windows of ``width`` tokens.

    Each row has the window's ``start``, ``words``, ``template`` and a hash of the template.
    """
    starts_sql = (
        "if(size(template) >= width, sequence(1, size(template) - width + 1), NULL)"
    )
    return (
        templates.withColumn("start", explode(expr(starts_sql)))
        .withColumns(
            {name: F.slice(name, "start", "width") for name in ("words", "template")}
        )
        .withColumn("window_hash", xxhash64("template"))
    )


def _build_benchmark_windows(
    benchmark: DataFrame, width: int
) -> tuple[DataFrame, Column]:
    """Return the index of benchmark windows and the distinct window widths.

    Each item is also indexed in lowercase so that it matches all-lowercase and all-uppercase
    documents.
    """
    case_variants = benchmark.selectExpr(
        "item_id",
        "xxhash64(text) AS item_hash",
        "explode(array(text, lower(text))) AS text",
    )
    items = (
        _build_templates(case_variants)
        .withColumn("item_tokens", size("template"))
        .filter(col("item_tokens") >= _MIN_ITEM_TOKENS)
        .withColumn("width", least("item_tokens", lit(width)))
        .withColumn(
            "has_literal",
            expr(f"exists(template, token -> token NOT IN {_PLACEHOLDERS})"),
        )
    )
    index, (widths, estimated_bytes) = measured_snapshot(
        _build_token_windows(items)
        .selectExpr(
            *_ITEM_KEY,
            "window_hash",
            "has_literal",
            "width AS item_width",
            "start AS item_start",
            "words AS item_words",
            f"2 * size(filter(template, token -> token IN {_PLACEHOLDERS})) <= width AS is_specific",
        )
        .distinct(),
        struct(
            collect_set("item_width"),
            expr(
                "sum(100 + 16 * item_width + octet_length(array_join(item_words, '')))"
            ),
        ),
    )
    can_broadcast = (estimated_bytes or 0) <= _MAX_BROADCAST_BYTES
    return broadcast(index) if can_broadcast else index, lit(widths).cast("array<int>")


def _is_consistent(bindings_col: str) -> Column:
    """Check that no old value or new name repeats in distinct "old <placeholder> new" bindings."""
    old_values = expr(
        f"transform({bindings_col}, binding -> substring_index(binding, ' ', 2))"
    )
    new_names = expr(
        f"transform(filter({bindings_col}, binding -> contains(binding, '<name>')), "
        "binding -> substring_index(binding, ' ', -1))"
    )
    values = concat(old_values, new_names)
    return size(array_distinct(values)) == size(values)
