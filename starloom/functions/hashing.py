"""Hashes and digests over multiple columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(*columns: str) -> Column:
    """Return a 64-bit hash. `xxhash64` skips nulls, so null flags distinguish rows with nulls in different columns."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def text_digest(*columns: str) -> Column:
    """Return a SHA-256 digest of string columns, collision-resistant enough to replace them in equality checks."""
    lengths = [F.coalesce(F.octet_length(column), F.lit(-1)) for column in columns]
    return F.unhex(F.sha2(F.concat_ws(",", *lengths, *columns), 256))
