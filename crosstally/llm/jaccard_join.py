"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Each document is represented by its set of ``width``-word shingles, with A-Z lower-cased; a shorter
text is a single shingle. Two documents match if their similarity is at least ``min_percent``.

Documents with identical sets form an equivalence class that is joined only once. Classes with too
few shared shingles to reach the threshold are pruned. The rest are partitioned into the Voronoi
regions of ``metric_regions`` and joined per region. Shingles and sets are keyed by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, count, expr

from crosstally.llm.corpus import (
    DOC_KEY,
    DOC_ORDER,
    deduplicate_documents,
    select_with_doc_key,
    exclude_documents,
)
from crosstally.llm.metric_regions import JaccardSpace
from crosstally.llm.shared_keys import Postings, shared_keys
from crosstally.llm.text import hash64, hash_windows, hash_words, map_texts, utf8
from crosstally.operators.graphs import connected_components, to_undirected
from crosstally.operators.joins import lookup_join
from crosstally.scratch import measured_snapshot, snapshot
from crosstally.session import discarding_shuffles

# Maximum number of shingles per matrix multiplication.
_BLOCK_SIZE = 4096


@dataclass(frozen=True)
class JaccardJoinResult:
    """The result of ``jaccard_join``, available as connected components or as matching pairs.

    ``membership`` has each input row's ``DOC_KEY``, ``n_shingles`` and equivalence class ``set_id``.
    """

    membership: DataFrame
    classes: DataFrame
    tiles: GroupedData
    min_percent: int

    def pairs(self) -> DataFrame:
        """Return ``set_id``, ``other_set_id`` and ``similarity`` once per matching class pair."""
        return self._per_tile(
            _build_tile_pairs, "set_id bigint, other_set_id bigint, similarity double"
        )

    def components(self) -> DataFrame:
        """Assign each input row to a connected component of the similarity graph.

        Returns ``DOC_KEY``, ``n_shingles``, ``component_id``, ``n_links`` and ``is_first``.
        ``component_id`` is the smallest ``doc_id`` in the component, or null if none of its rows
        has an id. ``is_first`` marks the component's representative document. Pairs are never
        shuffled: each task emits only match counts and a spanning forest.
        """
        matched_sets = snapshot(
            self._per_tile(
                _find_tile_components, "set_id bigint, root bigint, links bigint"
            )
            .groupBy("set_id")
            .agg(collect_set("root").alias("roots"), F.sum("links").alias("links"))
            .withColumn("root", array_min("roots"))
        )
        # Each tile's trees are already contracted, so only roots that share a set need merging.
        root_edges = to_undirected(
            matched_sets.selectExpr("root AS src", "explode(roots) AS dst")
        )
        labels = connected_components(root_edges).toDF("root", "component")
        class_components = snapshot(
            self.classes.join(
                lookup_join(matched_sets, labels, ["root"]), "set_id", "left"
            )
            .selectExpr(
                "set_id",
                "first",
                "coalesce(component, root, set_id) AS component",
                "coalesce(links, 0) + copies - 1 AS n_links",
            )
            .filter("n_links > 0")
        )
        representatives = class_components.groupBy("component").agg(
            F.min("first").alias("first")
        )
        assignments = lookup_join(
            class_components.drop("first"), representatives, ["component"]
        )
        return lookup_join(self.membership, assignments, ["set_id"]).selectExpr(
            *DOC_KEY,
            "n_shingles",
            "coalesce(first.doc_id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
            f"first IS NULL OR first <=> struct({DOC_ORDER}) AS is_first",
        )

    def _per_tile(
        self, join_fn: Callable[[pa.Table, int], pa.Table], schema: str
    ) -> DataFrame:
        min_percent = self.min_percent

        def join_tile(tile: pa.Table) -> pa.Table:
            return join_fn(tile, min_percent)

        return self.tiles.applyInArrow(join_tile, schema)


def jaccard_join(
    docs: DataFrame, min_percent: int = 75, width: int = 5, region_capacity: int = 512
) -> JaccardJoinResult:
    """Self-join ``docs`` on Jaccard similarity. Requires ``doc_id`` and ``text`` columns.

    Each task compares about ``region_capacity`` sets per side; this does not affect the results.
    A null or blank text has no shingles and matches nothing. Texts are never truncated. The
    threshold is inclusive. Duplicate rows match each other, rows with a null id are included,
    other columns are ignored, and empty input produces empty output.
    """
    if not 0 < min_percent <= 100 or width < 1:
        raise ValueError("min_percent must be from 1 to 100, and width at least 1")
    with discarding_shuffles(docs.sparkSession):
        signature = map_texts(
            partial(_compute_signature, width),
            "set_id bigint, n_shingles bigint",
            "text",
        )
        membership, shingle_count = measured_snapshot(
            select_with_doc_key(docs, signature.alias("signature")).select(
                *DOC_KEY, "signature.*"
            ),
            F.sum("n_shingles"),
        )
        classes = snapshot(
            membership.filter("n_shingles > 0")
            .groupBy("set_id")
            .agg(
                F.max("n_shingles").alias("size"),
                count("*").alias("copies"),
                expr(f"min(struct({DOC_ORDER})) AS first"),
            )
        )
        candidate_sets = snapshot(
            shared_keys(
                docs.select(utf8("text")),
                partial(_generate_postings, width),
                shingle_count or 0,
            )
            .groupBy(col("owner").alias("set_id"))
            .agg(collect_set("key").alias("shingles"))
            .join(classes.drop("first"), "set_id")
            .filter(f"100L * size(shingles) >= {min_percent} * size")
        )
        regions = JaccardSpace(candidate_sets, min_percent, region_capacity).regions()
    members = lookup_join(
        regions.filter("members > 1"), candidate_sets.drop("size"), ["set_id"]
    )
    return JaccardJoinResult(
        membership, classes, _group_into_tiles(members, region_capacity), min_percent
    )


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = 75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns."""
    docs = deduplicate_documents(docs)
    components = jaccard_join(docs, min_percent, width).components()
    return exclude_documents(
        docs, snapshot(components.filter("NOT is_first").select(DOC_KEY))
    )


def _hash_shingles(text: bytes, width: int) -> np.ndarray:
    word_hashes = hash_words(text.lower().split())
    hashes = np.sort(hash_windows(word_hashes, min(width, len(word_hashes)) or 1))
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]).view(np.int64)


def _compute_signature(width: int, text: bytes) -> tuple[int, int]:
    shingles = _hash_shingles(text, width)
    return hash64(shingles.tobytes()), len(shingles)


def _generate_postings(width: int, batch: pa.RecordBatch) -> Iterator[Postings]:
    for text in batch.column(0):
        shingles = _hash_shingles(text.as_py(), width)
        yield np.full(len(shingles), hash64(shingles.tobytes())), shingles


def _group_into_tiles(members: DataFrame, capacity: int) -> GroupedData:
    """Group by region, splitting regions over ``capacity`` into a member-by-resident tile grid."""
    return (
        members.withColumn("rows", expr(f"ceil(load / {capacity})"))
        .withColumn("columns", expr(f"ceil(resident_load / {capacity})"))
        .withColumn("row_start", expr("pmod(set_id, rows) * columns"))
        .withColumn("own_column", expr("if(is_resident, pmod(set_id, columns), NULL)"))
        .withColumn("across", expr("sequence(row_start, row_start + columns - 1)"))
        .withColumn("down", expr("sequence(own_column, rows * columns - 1, columns)"))
        .withColumn(
            "tile", expr("explode(coalesce(array_union(across, down), across))")
        )
        .selectExpr(
            "region",
            "tile",
            "set_id",
            "size",
            "copies",
            "shingles",
            "tile - tile % columns = row_start AS is_probe",
            "tile % columns <=> own_column AS is_target",
        )
        .groupBy("region", "tile")
    )


def _find_similar_sets(
    tile: pa.Table, min_percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the probe row indices, target row indices and similarities of matching pairs.

    To avoid duplicate pairs, a probe only matches targets that precede it by size and ``set_id``.
    """
    sizes = tile["size"].to_numpy()
    probes, targets = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("is_probe", "is_target")
    )
    intersection = _compute_intersection_sizes(
        tile["shingles"].combine_chunks(), probes, targets
    )
    union = sizes[probes, None] + sizes[targets] - intersection
    rank = np.argsort(np.lexsort((tile["set_id"].to_numpy(), sizes)))
    is_later = rank[probes, None] > rank[targets]
    matches = np.nonzero(is_later & (100 * intersection >= min_percent * union))
    return (
        probes[matches[0]],
        targets[matches[1]],
        intersection[matches] / union[matches],
    )


def _compute_intersection_sizes(
    sets: pa.ListArray, probes: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes by multiplying incidence matrices over the shared shingles."""
    _, shingle_idx, counts = np.unique(
        sets.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = sets.value_parent_indices().to_numpy()[is_shared[shingle_idx]]
    columns = (np.cumsum(is_shared) - 1)[shingle_idx[is_shared[shingle_idx]]]
    intersection = np.zeros((len(probes), len(targets)), np.int64)
    for start in range(0, n_shared := is_shared.sum(), _BLOCK_SIZE):
        in_block = (columns >= start) & (columns < start + _BLOCK_SIZE)
        incidence = np.zeros(
            (len(sets), min(_BLOCK_SIZE, n_shared - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersection += (incidence[probes] @ incidence[targets].T).astype(np.int64)
    return intersection


def _build_tile_pairs(tile: pa.Table, min_percent: int) -> pa.Table:
    probes, targets, similarity = _find_similar_sets(tile, min_percent)
    ids = tile["set_id"].to_numpy()
    return pa.table(
        {"set_id": ids[probes], "other_set_id": ids[targets], "similarity": similarity}
    )


def _find_tile_components(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return each matched set's root (smallest id in its local component) and matching row count."""
    tile = tile.sort_by("set_id")
    probes, targets, _ = _find_similar_sets(tile, min_percent)
    src = np.append(probes, targets)
    dst = np.append(targets, probes)
    roots = np.arange(len(tile))
    while (roots[probes] != roots[targets]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    match_counts = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    ids = tile["set_id"].to_numpy()
    has_match = match_counts > 0
    return pa.table(
        {
            "set_id": ids[has_match],
            "root": ids[roots[has_match]],
            "links": match_counts[has_match],
        }
    )
