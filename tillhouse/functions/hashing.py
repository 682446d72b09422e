"""Compact hash fingerprints of column values."""

from pyspark.sql import Column

from tillhouse.functions.sql import named_exprs, quoted

FINGERPRINT_COLUMNS = ("_hash_a", "_hash_b")


def fingerprint(*columns: str) -> list[Column]:
    """Hash the given columns into the two 64-bit `FINGERPRINT_COLUMNS`.

    Hashes are much cheaper to shuffle and sort than strings. With 128 bits, the probability of any
    collision among a trillion distinct rows is about one in 10^15.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, columns))
    return named_exprs(
        **{
            name: f"xxhash64({seed}, {hash_inputs})"
            for seed, name in enumerate(FINGERPRINT_COLUMNS)
        }
    )
