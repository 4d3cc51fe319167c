"""Documents in blocks, and the numbers that blocks exchange as packed bytes.

Some questions about a text need counts from the whole corpus for nearly every
word or byte.  One row for each would be many times the corpus, so a block of
documents asks for all of them at once: sorted 64-bit hashes, split by range
into buckets, one row a bucket.  Each hash is asked for once a block however
often it occurs there, which also evens out frequent ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "_block"


def in_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """``docs`` with a block number, and how many blocks there are.

    Blocks hold about ``block_bytes`` of text.  Equal ids share a block; a
    document without id is placed by its text.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // block_bytes + 1
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    return docs.withColumn(BLOCK, F.pmod(place, F.lit(n))), n


def in_order(docs: pa.Table) -> pa.Table:
    """The documents of a block by id, null last, and then by text."""
    return docs.take(pc.sort_indices(docs, [("doc_id", "ascending"), ("text", "ascending")]))


def bucket_edges(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted unsigned ``hashes``, and their end."""
    step = (1 << 64) // buckets
    starts = np.array([i * step for i in range(buckets)], dtype=np.uint64)
    return np.append(np.searchsorted(hashes, starts), len(hashes))


def packed(numbers: np.ndarray) -> bytes:
    return np.ascontiguousarray(numbers).tobytes()


def unpacked(column: pa.ChunkedArray, dtype: str) -> list[np.ndarray]:
    """The number arrays of a binary column, one a row."""
    return [np.frombuffer(x.as_py(), dtype=dtype) for x in column]


def squeezed(numbers: np.ndarray, ascending: bool = False) -> bytes:
    """64-bit numbers in fewer bytes, for ``unsqueezed``.

    Of ``ascending`` numbers only the steps are kept.  Bytes of the same weight
    stand together, so those that are mostly zero take next to no room.
    """
    steps = np.diff(numbers, prepend=numbers.dtype.type(0)) if ascending else numbers
    planes = np.ascontiguousarray(steps).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unsqueezed(column: pa.ChunkedArray, dtype: str, ascending: bool = False) -> list[np.ndarray]:
    """The number arrays of a column of ``squeezed`` ones, one a row."""
    expand = zstandard.ZstdDecompressor().decompress
    planes = (np.frombuffer(expand(x.as_py()), np.uint8).reshape(8, -1) for x in column)
    arrays = [np.ascontiguousarray(p.T).reshape(-1).view(dtype) for p in planes]
    return [np.cumsum(a, dtype=dtype) for a in arrays] if ascending else arrays


def joined(arrays: list[np.ndarray], dtype: str) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.empty(0, dtype)
