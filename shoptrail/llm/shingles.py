"""Executor-side helpers for computing text shingle sets and their fixed-size sketches."""

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash

NUM_MINHASH_TOKENS = 256
PARITY_BITS = 4096
SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, tokens binary, parity binary"
)

_SKETCH_TYPES = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
_SHINGLES_PER_BATCH = 1024


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


# Multiplying by an odd number permutes the 32-bit values.
_PERMUTATIONS = (
    splitmix64(np.arange(1, NUM_MINHASH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32)
    | 1
)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the ``width``-word shingles in UTF-8 text, lowercasing ASCII only.

    Text with fewer than ``width`` words produces a single shingle, and text with no words produces none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    num_shingles = max(1, len(word_hashes) - width + 1)
    shingles = np.zeros(num_shingles, np.uint64)
    for offset in range(min(width, len(word_hashes))):
        shingles = splitmix64(shingles + word_hashes[offset : offset + num_shingles])
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def minhash_tokens(shingles: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature with one byte per permutation. The token match rate estimates Jaccard similarity."""
    hashes32 = shingles.astype(np.uint32)
    chunks = (
        hashes32[start : start + _SHINGLES_PER_BATCH]
        for start in range(0, len(hashes32), _SHINGLES_PER_BATCH)
    )
    return np.min(
        [np.multiply.outer(chunk, _PERMUTATIONS).min(axis=0) for chunk in chunks],
        axis=0,
    ).astype(np.uint8)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Return a bitmap of the hash buckets that contain an odd number of shingles.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    buckets = ((shingles >> 32) % PARITY_BITS).astype(np.intp)
    return np.packbits(np.bincount(buckets, minlength=PARITY_BITS).astype(np.uint8) & 1)


def sketch_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Convert ``(doc_id, text)`` rows to ``SKETCH_SCHEMA`` rows. Empty shingle sets get size 0 and null sketch fields."""

    def compute_sketch(text: bytes) -> tuple:
        shingles = shingle_set(text, width)
        if not len(shingles):
            return 0, None, None, None
        fingerprint = xxhash.xxh3_128_digest(shingles)
        return (
            len(shingles),
            fingerprint,
            minhash_tokens(shingles).tobytes(),
            parity_bits(shingles).tobytes(),
        )

    for batch in filter(len, batches):
        columns = map(
            pa.array,
            zip(*(compute_sketch(text.as_py()) for text in batch["text"])),
            _SKETCH_TYPES,
        )
        yield pa.record_batch(
            [batch["doc_id"], *columns],
            ["doc_id", "n_shingles", "fingerprint", "tokens", "parity"],
        )


def confirm_batches(
    batches: Iterable[pa.RecordBatch], width: int, min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs using the exact Jaccard similarity of their full shingle sets.

    Yields batches of ``(doc_id, partner_id)`` where ``text`` and ``partner_text`` meet the ``min_percent`` threshold.
    """
    get_shingles = lru_cache(maxsize=16)(lambda text: shingle_set(text, width))

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return intersection_size > 0 and 100 * intersection_size >= min_percent * (
            len(left) + len(right) - intersection_size
        )

    for batch in batches:
        pairs = zip(batch["text"], batch["partner_text"])
        match_mask = [
            is_similar(get_shingles(left.as_py()), get_shingles(right.as_py()))
            for left, right in pairs
        ]
        yield batch.select(["doc_id", "partner_id"]).filter(
            pa.array(match_mask, pa.bool_())
        )
