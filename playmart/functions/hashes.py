"""128-bit hash fingerprints for comparing wide rows and sets.

Among a trillion distinct values, the probability of any collision is below 1 in 10^14.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, expr, lit, xxhash64

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Hash ``columns`` into the two ``FINGERPRINT_COLUMNS``, treating nulls as equal."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return [
        expr(f"xxhash64('{alias}', {hash_args}) AS {alias}")
        for alias in FINGERPRINT_COLUMNS
    ]


def set_fingerprint(*columns: str) -> Column:
    """Return an aggregate that fingerprints a set of rows, which must be distinct and null-free.

    The aggregate is fixed-size and order-independent, so the set never has to be collected.
    """
    hashes = (F.hex(bit_xor(xxhash64(lit(seed), *columns))) for seed in range(2))
    return concat_ws(":", count("*"), *hashes)
