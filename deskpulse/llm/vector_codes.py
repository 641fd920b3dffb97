"""Short codes for vectors: one codebook entry per part, computed in whole numbers.

A vector is cut into equal parts, and each part is replaced by the number of
its nearest codebook entry. Parts and entries are padded with zeros to a power
of two and brought into Walsh-Hadamard form, where squared distances are only
scaled by that length. They are added up from the coefficient with the fewest
sign changes on, and an entry is dropped as soon as its sum exceeds the whole
distance to a first guess. No floating point is involved, so the same vectors
give the same codes on any machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.batches import add_columns
from deskpulse.session import run_folder

SCALE = 4096
# Components count as at most this, so that no sum passes 64 bits.
LARGEST = 1 << 26
BLOCK = 4096


@dataclass(frozen=True)
class Codebooks:
    """Whole-number entries by part, entry and position within the part."""

    entries: np.ndarray

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose vector has only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite)


def whole_parts(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Components as whole numbers by row, part and position; missing ones are 0."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    real = np.zeros((len(vectors), parts * width))
    real[np.arange(parts * width) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False)
    return (np.floor(np.clip(real * SCALE, -LARGEST, LARGEST)).astype(np.int64)
            .reshape(len(vectors), parts, width))


def _butterflies(values: np.ndarray) -> np.ndarray:
    length, half = values.shape[-1], 1
    while half < length:
        pairs = values.reshape(*values.shape[:-1], -1, 2, half)
        values = np.stack([pairs[..., 0, :] + pairs[..., 1, :],
                           pairs[..., 0, :] - pairs[..., 1, :]], -2).reshape(values.shape)
        half *= 2
    return values


@cache
def _sequency_order(length: int) -> np.ndarray:
    """Coefficient numbers by how often their pattern of signs changes."""
    signs = _butterflies(np.eye(length, dtype=np.int64))
    return np.argsort((signs[1:] != signs[:-1]).sum(0), kind="stable")


def walsh(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of the last axis, fewest sign changes first."""
    width = parts.shape[-1]
    length = 1 << (width - 1).bit_length()
    padded = np.pad(parts, [(0, 0)] * (parts.ndim - 1) + [(0, length - width)])
    return _butterflies(padded)[..., _sequency_order(length)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each part's nearest entry, both given as
    coefficients. The lower number wins a tie."""
    so_far = (parts[:, :1] - entries[:, 0]) ** 2
    limit = ((parts - entries[so_far.argmin(1)]) ** 2).sum(1)
    row, entry = np.nonzero(so_far <= limit[:, None])
    so_far = so_far[row, entry]
    for k in range(1, parts.shape[1]):
        so_far = so_far + (parts[row, k] - entries[entry, k]) ** 2
        left = so_far <= limit[row]
        row, entry, so_far = row[left], entry[left], so_far[left]
    starts = np.searchsorted(row, np.arange(len(parts)))
    least = np.minimum.reduceat(so_far, starts)
    best = np.flatnonzero(so_far == least[row])
    return entry[best[np.searchsorted(row[best], np.arange(len(parts)))]], least // parts.shape[1]


def _assigned(vectors: pa.Array, codebooks: Codebooks, known: list[np.ndarray]
              ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of parts with the numbers of their entries and their distances."""
    count, _, width = codebooks.entries.shape
    for start in range(0, len(vectors), BLOCK):
        parts = whole_parts(vectors.slice(start, BLOCK), count, width)
        found = [nearest(walsh(parts[:, p]), known[p]) for p in range(count)]
        yield parts, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _first_entries(vectors: DataFrame, entries: int, parts: int) -> Codebooks | None:
    """The parts of the vectors with the smallest ids; repeated ids count once."""
    vectors = vectors.where("vec_id is not null")
    width = -(-max(vectors.agg(F.max(F.size("embedding"))).first()[0] or 0, 1) // parts)
    chosen = {}
    while len(chosen) < entries:
        later = vectors.where(F.col("vec_id") > max(chosen)) if chosen else vectors
        rows = later.orderBy("vec_id", "embedding").limit(entries).collect()
        if not rows:
            break
        for r in rows:
            chosen.setdefault(r.vec_id, r.embedding)
    first = [chosen[i] for i in sorted(chosen)[:entries]]
    if not first:
        return None
    whole = whole_parts(pa.array(first, pa.list_(pa.float64())), parts, width)
    return Codebooks(whole.transpose(1, 0, 2))


def fit(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6
        ) -> Codebooks | None:
    """Learn one codebook per part from all usable vectors.

    The first entries are the parts of the vectors with the smallest
    ``vec_id``. In every round each task adds up the parts nearest to each
    entry, Spark sums these few numbers, and the entry becomes their mean,
    rounded down. Entries that no part is near to stay. Vectors shorter than
    the longest one count as padded with zeros. None if there is no vector.
    """
    vectors = usable(vectors).select("vec_id", "embedding")
    codebooks = _first_entries(vectors, entries, parts)
    for _ in range(rounds if codebooks else 0):
        codebooks = _moved(vectors, codebooks)
    return codebooks


def _moved(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """The codebooks after one round over all vectors."""
    shape = codebooks.entries.shape

    def add_up(batches):
        known = list(walsh(codebooks.entries))
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            for parts, found, _ in _assigned(batch.column(0), codebooks, known):
                for p in range(shape[0]):
                    np.add.at(sums[p], found[:, p], parts[:, p])
                    counts[p] += np.bincount(found[:, p], minlength=shape[1])
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts.ravel()[used]),
             pa.array(list(sums.reshape(-1, shape[2])[used]), pa.list_(pa.int64()))],
            names=["entry", "count", "sums"])

    summed = (vectors.select("embedding")
              .mapInArrow(add_up, "entry long, count long, sums array<long>")
              .select("entry", "count", F.posexplode("sums").alias("position", "total"))
              .groupBy("entry", "position")
              .agg(F.sum("total").alias("total"), F.sum("count").alias("count")).collect())
    entries = codebooks.entries.copy()
    flat = entries.reshape(-1, shape[2])
    for r in summed:
        flat[r.entry, r.position] = r.total // r["count"]
    return Codebooks(entries)


def encode(vectors: DataFrame, codebooks: Codebooks | None,
           keep: list[str] | None = None) -> DataFrame:
    """Add ``code``, the entry numbers of a vector's parts with two hex digits
    each, and ``error``, its squared distance to these entries.

    Rows with a null vector or components that are null or not finite are
    left out. Without codebooks no row is returned.
    """
    def start():
        known = list(walsh(codebooks.entries))

        def compute(column):
            codes, errors = [], []
            for _, found, distance in _assigned(column, codebooks, known):
                codes += [bytes(row).hex() for row in found.astype(np.uint8)]
                errors.append(distance.sum(1))
            return codes, np.concatenate(errors)
        return compute

    kept = usable(vectors) if codebooks else vectors.limit(0)
    return add_columns(kept, ["embedding"], "code string, error long", start, keep)


def decode(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``approximation``, the vector that a ``code`` stands for."""
    entries = codebooks.entries / SCALE

    def start():
        def compute(column):
            return ([None if c is None else
                     np.concatenate([entries[p, n] for p, n in enumerate(bytes.fromhex(c))])
                     for c in column.to_pylist()],)
        return compute

    return add_columns(codes, ["code"], "approximation array<double>", start)


def compress(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """Learn codebooks from the vectors and return their codes and errors.

    ``label_error`` sums the errors of all vectors with the same ``label``;
    those without one belong together. Codes are stored once in the shared
    work folder, as both the sums and the result read them. Repeated rows are
    coded each; an empty table gives no rows.
    """
    codebooks = fit(vectors)
    folder = run_folder(spark, "vector_codes")
    encode(vectors, codebooks, keep=["vec_id", "label"]).write.parquet(folder)
    codes = spark.read.parquet(folder)
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (codes.join(sums, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(codebooks.digest() if codebooks else None).alias("codebooks_sha256")))
