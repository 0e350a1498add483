"""Word shingle sets and a near-duplicate candidate filter, based on shingle overlap, with no false negatives."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.llm.batches import iter_batch_slices

# Target number of postings sorted in memory per bucket, and bytes of text whose postings are packed together.
POSTINGS_PER_BUCKET = 500_000
SLICE_BYTES = 8 << 20
# Bytes of text hashed at a time, small enough to fit in the CPU cache.
HASH_CHUNK_BYTES = 1 << 18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_POSTINGS_SCHEMA = (
    "bucket long, shingles binary, owners binary, repeated binary, credited binary"
)


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` words.

    A non-empty text with fewer words has one shingle. Words are split on ASCII whitespace, and A-Z is lowercased.
    """
    for batch_slice in iter_batch_slices(texts, HASH_CHUNK_BYTES):
        values = texts[batch_slice].to_pylist()
        starts, word_hashes = _hash_words(b" ".join(values))
        ngram_hashes = [word_hashes]
        for offset in range(1, shingle_size):
            ngram_hashes.append(
                ngram_hashes[-1][:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
            )
        bounds = np.searchsorted(
            starts, np.cumsum([0, *(len(value) + 1 for value in values)])
        )
        for start, stop in pairwise(bounds.tolist()):
            extra_words = max(min(stop - start, shingle_size) - 1, 0)
            hashes = np.sort(ngram_hashes[extra_words][start : stop - extra_words])
            yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def shingle_hashes(text: Column, shingle_size: int) -> Column:
    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashes.view(np.int64)
                for hashes in iter_shingle_sets(texts, shingle_size)
            ],
            pa.list_(pa.int64()),
        )

    return shingles(text)


def shingle_set_digest(text: Column, shingle_size: int) -> Column:
    """Return the ``size`` and 128-bit ``digest`` of a text's shingle set. Equal sets have equal digests."""

    @F.arrow_udf("size long, digest binary")
    def digest(texts: pa.Array) -> pa.Array:
        digests = [
            (len(hashes), xxhash.xxh3_128_digest(hashes))
            for hashes in iter_shingle_sets(texts, shingle_size)
        ]
        return pa.array(digests, pa.struct({"size": pa.int64(), "digest": pa.binary()}))

    return digest(text)


def count_shared_shingles(
    texts: DataFrame, shingle_size: int, total_shingles: int
) -> DataFrame:
    """Count, per ``doc_id``, the shingles in its prefix that also appear in another document's prefix.

    A prefix is the lower half of a shingle set in hash order. Two sets with Jaccard similarity ``t`` share at least
    ``t - 1/2`` times the larger set's size in their prefixes, so a document with a lower count cannot match any
    other. Counts may be overestimated but never underestimated; documents with a count of zero are omitted.

    Postings are packed for the shuffle, at about five bytes each. A shingle that repeats within an input slice is
    marked as shared on the map side and emitted only once, so frequent shingles do not skew their buckets.
    """
    num_buckets = (
        total_shingles // (2 * POSTINGS_PER_BUCKET)
        + texts.sparkSession.sparkContext.defaultParallelism
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], SLICE_BYTES):
                yield _build_postings(batch[batch_slice], shingle_size, num_buckets)

    # Sort so that a retried task produces the same slices, keeping its postings consistent with those already shuffled.
    by_shingle = (
        texts.sortWithinPartitions("doc_id")
        .mapInArrow(emit_postings, _POSTINGS_SCHEMA)
        .groupBy("bucket")
    )
    shared_doc_ids = by_shingle.applyInArrow(
        lambda bucket: _find_shared_posting_owners(bucket, num_buckets),
        "bucket long, credited binary",
    )
    return shared_doc_ids.groupBy("bucket").applyInArrow(
        _count_shared_postings, "doc_id long, shared long"
    )


def _hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each word.

    A word's hash is the sum of the hashes of its 8-byte chunks, each mixed with its distance from the word's end.
    """
    codes = np.frombuffer(text.translate(_NORMALIZATION_TABLE) + b" " * 8, np.uint8)
    starts, ends = (
        np.flatnonzero(np.diff(codes != ord(" "), prepend=False)).reshape(-1, 2).T
    )
    chunk_counts = (ends - starts + 7) >> 3
    first_chunk_indices = np.cumsum(chunk_counts) - chunk_counts
    chunk_offsets = np.repeat(
        starts - 8 * first_chunk_indices, chunk_counts
    ) + 8 * np.arange(chunk_counts.sum())
    remaining_bytes = (np.repeat(ends, chunk_counts) - chunk_offsets).view(np.uint64)
    chunks = np.ndarray(len(text), "<u8", codes, strides=1)[chunk_offsets] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    return starts, np.add.reduceat(
        _mix_hashes(_mix_hashes(chunks) + remaining_bytes), first_chunk_indices
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ values >> 32) * _HASH_MULTIPLIER
    return values ^ values >> 32


def _build_postings(
    batch: pa.RecordBatch, shingle_size: int, num_buckets: int
) -> pa.RecordBatch:
    prefixes = [
        hashes[: (len(hashes) + 1) // 2]
        for hashes in iter_shingle_sets(batch["text"], shingle_size)
    ]
    hashes = np.concatenate(prefixes)
    doc_ids = np.repeat(
        batch["doc_id"].to_numpy(), [len(prefix) for prefix in prefixes]
    )
    is_duplicate = _duplicate_mask(hashes)
    singletons = hashes[~is_duplicate]
    repeated = np.unique(hashes[is_duplicate])
    shared_doc_ids = doc_ids[is_duplicate]
    singleton_buckets = (singletons >> 32) % num_buckets
    columns = {
        "shingles": _pack_by_bucket(singletons.astype(np.uint32), singleton_buckets),
        "owners": _pack_by_bucket(doc_ids[~is_duplicate], singleton_buckets),
        "repeated": _pack_by_bucket(
            repeated.astype(np.uint32), (repeated >> 32) % num_buckets
        ),
        "credited": _pack_ids_by_bucket(shared_doc_ids, num_buckets),
    }
    used_buckets = sorted(set().union(*columns.values()))
    packed = {
        name: pa.array([by_bucket.get(key, b"") for key in used_buckets], pa.binary())
        for name, by_bucket in columns.items()
    }
    return pa.record_batch({"bucket": pa.array(used_buckets, pa.int64()), **packed})


def _pack_by_bucket(values: np.ndarray, bucket_ids: np.ndarray) -> dict[int, bytes]:
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    used_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    return {
        key: part.tobytes()
        for key, part in zip(
            used_buckets.tolist(), np.split(values[order], starts)[1:], strict=True
        )
    }


def _pack_ids_by_bucket(ids: np.ndarray, num_buckets: int) -> dict[int, bytes]:
    return _pack_by_bucket(ids, _mix_hashes(ids.view(np.uint64)) % num_buckets)


def _unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _find_shared_posting_owners(bucket: pa.Table, num_buckets: int) -> pa.Table:
    """Return the document id of each shared posting in a bucket, repacked into buckets by document id."""
    doc_ids = _unpack(bucket["owners"], np.int64)
    is_duplicate = _duplicate_mask(
        np.concatenate(
            [_unpack(bucket[name], np.uint32) for name in ("shingles", "repeated")]
        )
    )
    by_bucket = _pack_ids_by_bucket(
        np.concatenate(
            [
                doc_ids[is_duplicate[: len(doc_ids)]],
                _unpack(bucket["credited"], np.int64),
            ]
        ),
        num_buckets,
    )
    return pa.table(
        {
            "bucket": pa.array(list(by_bucket), pa.int64()),
            "credited": pa.array(by_bucket.values(), pa.binary()),
        }
    )


def _count_shared_postings(bucket: pa.Table) -> pa.Table:
    return pa.table(
        list(np.unique(_unpack(bucket["credited"], np.int64), return_counts=True)),
        ["doc_id", "shared"],
    )


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    tie_indices = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[tie_indices]] = is_duplicate[order[tie_indices + 1]] = True
    return is_duplicate
