"""Deterministic, hash-based pseudo-random values.

Each value is a hash of the seed, a purpose-specific salt and the row's key. It does not depend on row
order or partitioning, and a retried task produces the same values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from riskloom.functions.columns import column


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a pseudo-random signed 64-bit integer."""
    return xxhash64(lit(seed), lit(salt), *keys)


def seeded_randint(bound: int, seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a pseudo-random integer in [0, bound)."""
    return pmod(seeded_hash(seed, salt, *keys), lit(bound))


def seeded_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a pseudo-random double in [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, salt, *keys), 11) / float(2**53)


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row. `xxhash64` skips nulls, so each column's null flag is hashed as well."""
    cols = [column(name) for name in df.columns]
    return xxhash64(*cols, *(col.isNull() for col in cols))
