"""Partition a table of sets into overlapping regions of Jaccard space for an exact similarity join.

Jaccard distance is a metric. Each set is a *resident* (primary member) of its nearest pivot's
region, and is replicated to other regions unless the triangle inequality rules out a match there.
Sets are ordered by size and id. Invariant: for any two similar sets, the later one is a member of
the earlier one's primary region. Comparing members with earlier residents therefore finds each
pair exactly once.

Unrelated texts are all at distance 1 from each other, so random pivots would not separate them.
The first level instead selects one pivot per neighbourhood, and compares each set only with the
candidate pivots found via its rarest shingles. Oversized regions are then split recursively using
sampled pivots.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    mode,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from crosstally.operators.joins import lookup_join
from crosstally.scratch import measured_snapshot, release_snapshots, snapshot

_PIVOTS_PER_SPLIT = 8
# Accept a split only if at most this fraction of the comparisons remains, so recursion terminates.
_MAX_SPLIT_LOAD_RATIO = 0.7
# A set adds one unit of load per this many shingles, so capacity also bounds a region's bytes.
_SHINGLES_PER_MEMBER = 1000
# Added to distance thresholds so that rounding errors cannot drop a pair on the boundary.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class JaccardSpace:
    """Partitions sets into regions by Jaccard distance.

    ``sets`` has the columns ``set_id``, ``size`` and ``shingles``. Shingles that occur in only one
    set may be omitted.
    """

    sets: DataFrame
    min_percent: int
    capacity: int

    @property
    def reach(self) -> float:
        """The maximum Jaccard distance between similar sets."""
        return 1 - self.min_percent / 100 + _ROUNDING_TOLERANCE

    def regions(self) -> DataFrame:
        """Return ``region``, ``set_id`` and ``is_resident`` per member, with region statistics.

        ``load`` and ``resident_load`` are size-weighted counts of members and residents. A load
        exceeds ``capacity`` only if pivots cannot split the region, e.g. with many near-duplicates.
        """
        prefixes = snapshot(self._rarest_shingles())
        assignments = snapshot(self._homes(prefixes))
        members = assignments.withColumn("is_resident", lit(True)).unionByName(
            self._visits(prefixes, assignments).withColumn("is_resident", lit(False))
        )
        regions = self._split_crowded(members.withColumnRenamed("pivot", "region"))
        release_snapshots(prefixes, assignments)
        return regions

    def _rarest_shingles(self) -> DataFrame:
        """Compute each set's ``prefix`` and the most common ``neighbourhood`` among its shingles.

        Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with shingles sorted by ascending
        frequency, a set's prefix overlaps the first ``indexed`` shingles of every earlier match.
        Shingles unique to a set would sort first and never match, so they only shorten its prefix.
        """
        postings = self.sets.select(
            "set_id", "size", explode("shingles").alias("shingle")
        )
        shingle_stats = postings.groupBy("shingle").agg(
            count("*").alias("holders"),
            expr(
                "min(shiftleft(size, 32) | shiftrightunsigned(set_id, 32)) AS smallest_holder"
            ),
        )
        pct = self.min_percent
        probe_length = f"size(ranked) + 1 - ({pct} * size + 99) div 100"
        index_length = (
            f"size(ranked) + 1 - ({2 * pct} * size + {99 + pct}) div {100 + pct}"
        )
        return (
            lookup_join(
                postings, shingle_stats.filter("holders > 1"), ["shingle"], "inner"
            )
            .groupBy("set_id", "size")
            .agg(
                sort_array(collect_list(struct("holders", "shingle"))).alias("ranked"),
                mode("smallest_holder", deterministic=True).alias("neighbourhood"),
                expr("sum(holders) / size AS centrality"),
            )
            .filter(f"{probe_length} > 0")
            .withColumn(
                "prefix", expr(f"slice(ranked.shingle, 1, int({probe_length}))")
            )
            .withColumn("indexed", expr(f"int(greatest({index_length}, 0))"))
            .drop("ranked")
        )

    def _homes(self, prefixes: DataFrame) -> DataFrame:
        """Assign each set to its nearest candidate ``pivot``.

        Candidates are the pivot of its neighbourhood and any pivot that shares a prefix shingle.
        """
        pivots = prefixes.groupBy("neighbourhood").agg(
            expr("max(struct(centrality, set_id, prefix)) AS centre")
        )
        local_pivots = lookup_join(prefixes, pivots, ["neighbourhood"])
        prefix_matches = lookup_join(
            prefixes.select("set_id", explode("prefix").alias("shingle")),
            pivots.selectExpr(
                "centre.set_id AS pivot", "explode(centre.prefix) AS shingle"
            ),
            ["shingle"],
            "inner",
        )
        candidates = local_pivots.selectExpr(
            "set_id", "centre.set_id AS pivot"
        ).unionByName(prefix_matches.drop("shingle"))
        return (
            self._measured(candidates.distinct())
            .groupBy("set_id", "size")
            .agg(F.min(struct("distance", "pivot")).alias("nearest"))
            .select("set_id", "size", "nearest.*")
        )

    def _visits(self, prefixes: DataFrame, assignments: DataFrame) -> DataFrame:
        """Replicate sets to other candidate regions whose pivot is within ``radius + reach``."""
        assigned = prefixes.join(assignments.select("set_id", "pivot"), "set_id")
        matches = lookup_join(
            assigned.selectExpr(
                "set_id", "pivot AS home", "explode(prefix) AS shingle"
            ),
            assigned.selectExpr(
                "pivot", "explode(slice(prefix, 1, indexed)) AS shingle"
            ).distinct(),
            ["shingle"],
            "inner",
        )
        pairs = self._measured(
            matches.filter("pivot != home").select("set_id", "pivot").distinct()
        )
        radii = assignments.groupBy("pivot").agg(F.max("distance").alias("radius"))
        return (
            lookup_join(pairs, radii, ["pivot"])
            .filter(col("distance") <= col("radius") + self.reach)
            .drop("radius")
        )

    def _measured(self, pairs: DataFrame) -> DataFrame:
        """Add each set's ``size`` and its Jaccard ``distance`` from ``pivot``."""
        sets = self.sets.select("set_id", "size", "shingles")
        pivots = sets.toDF("pivot", "pivot_size", "pivot_shingles")
        return (
            lookup_join(lookup_join(pairs, sets, ["set_id"]), pivots, ["pivot"])
            .withColumn("overlap", size(array_intersect("shingles", "pivot_shingles")))
            .selectExpr(
                *pairs.columns,
                "size",
                "1 - overlap / (size + pivot_size - overlap) AS distance",
            )
        )

    def _split_crowded(self, members: DataFrame) -> DataFrame:
        """Recursively split oversized regions into Voronoi cells while that saves comparisons."""
        members = members.select("region", "set_id", "size", "is_resident")
        is_oversized = col("load") > self.capacity
        members, n_oversized = measured_snapshot(
            lookup_join(
                members, _compute_loads(members, "region"), ["region"], "inner"
            ),
            count_if(is_oversized),
        )
        if not n_oversized:
            return members
        cells = self._voronoi_cells(members.filter(is_oversized))
        splits, n_splits = measured_snapshot(
            _compute_loads(cells, "parent", "parent_work", "region")
            .groupBy("parent", "parent_work")
            .agg(expr("sum(double(load) * resident_load) AS work"))
            .filter(col("work") <= col("parent_work") * _MAX_SPLIT_LOAD_RATIO)
            .select("parent"),
            count("*"),
        )
        if n_splits:
            members = lookup_join(
                members, splits.toDF("region"), ["region"], "left_anti"
            ).unionByName(
                self._split_crowded(lookup_join(cells, splits, ["parent"], "left_semi"))
            )
        release_snapshots(cells)
        return members

    def _voronoi_cells(self, members: DataFrame) -> DataFrame:
        """Sample pivots in each region and assign residents and replicas to their Voronoi cells.

        Any match of a cell's resident is within ``radius + reach`` of the cell's pivot, and at
        most ``2 * reach`` farther from that pivot than from its own nearest pivot.
        """
        pivots = (
            members.filter("is_resident")
            .groupBy(
                "region", pmod(xxhash64("region", "set_id"), lit(_PIVOTS_PER_SPLIT))
            )
            .agg(F.min("set_id").alias("pivot"))
            .select("region", "pivot")
        )
        members = members.selectExpr(
            "region",
            "set_id",
            "is_resident",
            "double(load) * resident_load AS parent_work",
        )
        member_window = Window.partitionBy("region", "set_id")
        candidates = snapshot(
            self._measured(lookup_join(members, pivots, ["region"], "inner"))
            .withColumn(
                "nearest", F.min(struct("distance", "pivot")).over(member_window)
            )
            .withColumn("is_resident", expr("is_resident AND pivot = nearest.pivot"))
            .withColumns(
                {"parent": col("region"), "region": xxhash64("region", "pivot")}
            )
        )
        radii = (
            candidates.filter("is_resident")
            .groupBy("region")
            .agg(expr("max(distance) radius"))
        )
        cells = snapshot(
            lookup_join(candidates, radii, ["region"], "inner")
            .filter(col("distance") <= col("radius") + self.reach)
            .filter(col("distance") <= col("nearest.distance") + 2 * self.reach)
        )
        release_snapshots(candidates)
        return cells


def _compute_loads(members: DataFrame, *keys: str) -> DataFrame:
    weight = f"ceil(size / {_SHINGLES_PER_MEMBER})"
    return members.groupBy(*keys).agg(
        count("*").alias("members"),
        expr(f"sum({weight}) AS load"),
        expr(f"sum({weight}) FILTER (WHERE is_resident) AS resident_load"),
    )
