"""Find the hashed keys that have more than one owner in a very large dataset.

Most shingles and line variants in a corpus occur only once and can never match in a join.
Identifying them requires shuffling every key, so keys are packed into arrays with one row per task
and bucket. This takes a fraction of the time and disk space of one row per key. When there are so
many buckets that the arrays would be short, the shuffle runs in two stages: first to a group of
buckets, then to the final bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

# Number of postings, i.e. (owner, key) pairs, that a task holds in memory at once.
POSTINGS_PER_TASK = 1_500_000
# Minimum packed array length. Shorter arrays cost more than a second shuffle.
_SHORTEST_PARCEL = 8

# Parallel ``int64`` arrays of owners and keys.
Postings = tuple[np.ndarray, np.ndarray]
PostingsExtractor = Callable[[pa.RecordBatch], Iterable[Postings]]

_BUCKET_SCHEMA = (
    "bucket int, owners array<bigint>, keys array<bigint>, is_shared array<boolean>"
)
_POSTING_COLUMNS = ("owners", "keys", "is_shared")


def shared_keys(
    df: DataFrame,
    postings_of: PostingsExtractor,
    n_postings: int,
    per_task: int = POSTINGS_PER_TASK,
) -> DataFrame:
    """Return every (``owner``, ``key``) pair whose key has multiple owners, each up to four times.

    ``postings_of`` extracts postings from a batch of ``df``, and ``n_postings`` is their estimated
    total. Keys must be uniformly distributed hashes. To limit skew, even a hot key sends only one
    posting to its own bucket per ``per_task`` postings read.
    """
    buckets = max(
        df.sparkSession.sparkContext.defaultParallelism, n_postings // per_task + 1
    )
    groups = buckets if buckets * _SHORTEST_PARCEL <= per_task else ceil(sqrt(buckets))
    packed = df.mapInArrow(
        partial(_partition_postings, postings_of, groups, per_task), _BUCKET_SCHEMA
    )

    def rebucket(group_chunk: pa.Table) -> pa.Table:
        offset = group_chunk["bucket"][0].as_py() * groups
        batch = _pack_postings(
            *_unpack_postings(group_chunk), lambda key: offset + key // groups % groups
        )
        return pa.Table.from_batches([batch])

    if groups < buckets:
        salt = pmod(xxhash64("owners", "keys"), lit(groups))
        packed = packed.groupBy("bucket", salt).applyInArrow(rebucket, _BUCKET_SCHEMA)
    return packed.groupBy("bucket").applyInArrow(
        _select_shared_postings, "owner bigint, key bigint"
    )


def _partition_postings(
    postings_of: PostingsExtractor,
    buckets: int,
    per_task: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def pack_buffer(buffer: list[Postings]) -> pa.RecordBatch:
        owners, keys = map(np.concatenate, zip(*buffer))
        return _pack_postings(
            owners, keys, np.zeros(len(keys), bool), lambda key: key % buckets
        )

    buffer, n_buffered = [], 0
    for batch in batches:
        for postings in postings_of(batch):
            buffer.append(postings)
            n_buffered += len(postings[1])
            if n_buffered >= per_task:
                yield pack_buffer(buffer)
                buffer, n_buffered = [], 0
    if n_buffered:
        yield pack_buffer(buffer)


def _pack_postings(
    owners: np.ndarray,
    keys: np.ndarray,
    is_shared: np.ndarray,
    partitioner: Callable[[np.ndarray], np.ndarray],
) -> pa.RecordBatch:
    """Deduplicate postings and pack them into one row per bucket.

    For a key already known to be shared, only one posting is partitioned by the key. The rest are
    salted with their owner to avoid skew.
    """
    is_distinct, is_first_of_key = _mark_shared(owners, keys, is_shared)
    bucket = partitioner(np.where(is_first_of_key, keys, keys ^ owners)).astype(
        np.int32
    )

    order = np.argsort(bucket.astype(np.min_scalar_type(bucket.max())), kind="stable")
    order = order[is_distinct[order]]
    starts = np.flatnonzero(_mark_run_starts(bucket[order]))
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    arrays = [
        pa.ListArray.from_arrays(offsets, col[order])
        for col in (owners, keys, is_shared)
    ]
    return pa.record_batch(
        [bucket[order[starts]], *arrays], ["bucket", *_POSTING_COLUMNS]
    )


def _unpack_postings(packed: pa.Table) -> list[np.ndarray]:
    return [np.array(pc.list_flatten(packed[name])) for name in _POSTING_COLUMNS]


def _select_shared_postings(bucket: pa.Table) -> pa.Table:
    owners, keys, is_shared = _unpack_postings(bucket)
    is_distinct, _ = _mark_shared(owners, keys, is_shared)
    mask = is_distinct & is_shared
    return pa.table({"owner": owners[mask], "key": keys[mask]})


def _mark_shared(
    owners: np.ndarray, keys: np.ndarray, is_shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Set ``is_shared`` in place for keys that have multiple owners or are already flagged.

    Returns two masks: the first deduplicates postings by (owner, key), the second by key.
    """
    order = np.argsort(keys)
    is_run_start = _mark_run_starts(keys[order])
    dup_idx = order[~(is_run_start & np.roll(is_run_start, -1))]
    dup_idx = dup_idx[np.lexsort((owners[dup_idx], keys[dup_idx]))]

    is_new_key = _mark_run_starts(keys[dup_idx])
    is_new_owner = is_new_key | _mark_run_starts(owners[dup_idx])
    group_ids = np.cumsum(is_new_key) - 1
    is_key_shared = (
        np.bincount(group_ids, (is_new_owner & ~is_new_key) | is_shared[dup_idx]) > 0
    )
    is_shared[dup_idx] = is_key_shared[group_ids]

    is_distinct, is_first_of_key = np.ones((2, len(keys)), bool)
    is_distinct[dup_idx], is_first_of_key[dup_idx] = is_new_owner, is_new_key
    return is_distinct, is_first_of_key


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
