"""Deterministic hashes: record digests and seeded uniform draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MASK_53 = (1 << 53) - 1


def record_digest(*cols: str, doubles: tuple[str, ...] = ()) -> Column:
    """SHA-256 of a canonical JSON form of the given fields, as 32 bytes.

    Two records get the same digest exactly when every field is equal (NULLs
    equal), up to SHA-256 collisions. Fields named in ``doubles`` are
    floating point: -0.0 and 0.0 compare equal, so both hash as 0.0.
    Streaming deduplication keys its state on the digest, so state holds 32
    bytes per record instead of the record.
    """
    parts = [_zero(c) if c in doubles else F.col(c) for c in cols]
    return F.unhex(F.sha2(F.to_json(F.struct(*parts)), 256))


def _zero(name: str) -> Column:
    c = F.col(name)
    return F.when(c == F.lit(0.0), F.lit(0.0)).otherwise(c).alias(name)


def row_digest(schema: T.StructType) -> Column:
    """SHA-256 of the columns of ``schema``, as hex; NULLs are equal, arrays compare element by element."""
    # Adding 0 makes -0.0 and 0.0 alike.
    return F.sha2(F.to_json(F.struct(*[
        F.transform(f.name, lambda x: x + F.lit(0.0)).alias(f.name) if isinstance(f.dataType, T.ArrayType)
        else F.col(f.name) for f in schema])), 256)


def uniform_hash(seed: int, *cols: Column | str) -> Column:
    """A value in [0, 1) fixed by ``seed`` and the given columns.

    Independent of partitioning and run, so samples built on it repeat.
    """
    parts = [F.lit(f"seed:{seed}")] + [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(*parts)
    return (h.bitwiseAND(F.lit(_MASK_53)).cast("double") / F.lit(float(1 << 53)))
