"""Row hashing expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ("fingerprint_a", "fingerprint_b")


def fingerprint(*columns: str) -> list[Column]:
    """Return a 128-bit hash as the two `FINGERPRINT_COLUMNS`, to avoid shuffling wide values.

    The probability of any collision among a trillion distinct values is below 1 in 10**14.
    """
    # xxhash64 skips nulls, so pair each value with a null flag to capture which columns are null.
    hash_args = ", ".join(f"{name}, isnull({name})" for name in columns)
    return [
        F.expr(f"xxhash64('{alias}', {hash_args}) AS {alias}")
        for alias in FINGERPRINT_COLUMNS
    ]
