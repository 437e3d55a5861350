"""Mix sources according to target weights, capping the number of epochs per source."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    when,
    xxhash64,
    zeroifnull,
)

from crosstally.llm.corpus import unpack_row, pack_row
from crosstally.operators.joins import lookup_join
from crosstally.scratch import release_snapshots, snapshot

# Each source's documents are randomly ordered by a 64-bit hash and bucketed by its top 12 bits.
# Running totals are then needed only across buckets and across the documents of a single bucket.
_HASH_BUCKET = "shiftright(draw, 52)"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` in round-robin order.

    Sources are sorted by code point, nulls last.
    """
    sources = snapshot(
        docs.select("source")
        .distinct()
        .orderBy(asc_nulls_last("source"))
        .selectExpr(
            "source",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS id",
        )
    )
    partitions = sorted(
        sources.groupBy("part").agg(F.min("id"), F.count("*")).collect()
    )
    start_ranks = accumulate((count for *_, count in partitions), initial=0)
    offsets = {
        part: rank - first_id
        for (part, first_id, _), rank in zip(partitions, start_ranks)
    }
    offset_map = map_from_arrays(
        lit(list(offsets)).cast("array<int>"),
        lit(list(offsets.values())).cast("array<bigint>"),
    )
    cycle_index = (col("id") + offset_map[col("part")]) % len(cycle)
    return sources.select(
        "source", lit(list(map(float, cycle)))[cycle_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size_col: str = "size",
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``repeats`` count in the mix, and its source's ``source_size`` and ``target``.

    ``docs`` has ``doc_id``, ``source`` and the column named by ``size_col``; ``weights`` has
    ``source`` and ``weight``. The mix is ``fraction`` times the corpus size. Targets are
    proportional to the weights but capped at ``max_epochs`` times the source size, with the excess
    redistributed to the other sources by weight. Each source is repeated for as many full epochs as
    fit, then sampled in a seeded random order until it is within half a document of its target.
    The result does not depend on partitioning.

    A null source is treated as its own source. Sources without a positive weight and rows with a
    null or non-positive size are never sampled. Multiple weights for a source are summed. Duplicate
    rows are all counted and are sampled together, as are rows with a null id and the same size.
    Other columns are preserved unless they share a name with one of the three added columns. Empty
    input produces empty output.
    """
    hashed_docs = docs.select(
        pack_row(),
        "source",
        greatest(col(size_col).cast("long"), lit(0)).alias("size"),
        xxhash64(lit(seed), "doc_id", size_col).alias("draw"),
    ).withColumn("slice", expr(_HASH_BUCKET))
    sizes = snapshot(hashed_docs.drop("row"))
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = snapshot(
        lookup_join(totals, weights, ["source"], match_nulls=True)
        .withColumn("weight", zeroifnull("weight").cast("double"))
        .withColumn("cap", col("source_size") * float(max_epochs))
    )
    targets = (
        sources.withColumn(
            "target",
            least("cap", col("weight") * _compute_target_per_weight(sources, fraction)),
        )
        .withColumn(
            "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("remainder", expr("target - epochs * source_size"))
    )
    plan = snapshot(
        lookup_join(
            targets,
            _find_sampling_cutoffs(sizes, targets),
            ["source"],
            match_nulls=True,
        )
    )
    release_snapshots(sizes, sources)
    is_sampled = "coalesce(slice < last_slice OR draw <= last_draw, false)"
    return unpack_row(
        lookup_join(hashed_docs, plan, ["source"], match_nulls=True),
        source_size=col("source_size"),
        target=col("target"),
        repeats=expr(f"if(size > 0, epochs + int({is_sampled}), 0)"),
    )


def repeat_rows(plan: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per repetition, numbered by ``epoch``."""
    sampled_docs = plan.filter("repeats > 0")
    return sampled_docs.withColumn("epoch", expr("explode(sequence(1, repeats))"))


def _compute_target_per_weight(sources: DataFrame, fraction: float) -> float:
    """Compute the target size per unit of weight.

    Iterates because capping one source raises this value, which may cap further sources.
    """
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * scale >= col("cap")
        n_capped, total, capped_size, free_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not free_weight:
            return scale
        scale = max(scale, (fraction * total - capped_size) / free_weight)
        prev_n_capped = n_capped


def _find_sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find where each source's partial epoch ends.

    ``last_slice`` is the cutoff bucket and ``last_draw`` is the last sampled hash in it, if any.
    """
    sizes = sizes.filter("size > 0")
    source_window = Window.partitionBy("source")
    buckets = (
        sizes.groupBy("source", "slice")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "before", F.sum("size").over(source_window.orderBy("slice")) - col("size")
        )
    )
    cutoff_buckets = (
        lookup_join(buckets, targets, ["source"], match_nulls=True)
        .filter("before <= remainder AND remainder < before + size")
        .selectExpr("source", "slice", "remainder - before AS missing")
    )
    return (
        lookup_join(
            sizes, cutoff_buckets, ["source", "slice"], "inner", match_nulls=True
        )
        .groupBy("source", "slice", "missing", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("through", F.sum("size").over(source_window.orderBy("draw")))
        .groupBy("source", col("slice").alias("last_slice"))
        .agg(expr("max(draw) FILTER (WHERE through - size / 2 < missing) AS last_draw"))
    )
