"""Hash-based pseudorandom numbers that are deterministic across reruns and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def salted_hash(salt: str, key_col: str) -> Column:
    """Hash the salt and key to a uniformly distributed integer in ``[0, 2 ** HASH_BITS)``."""
    digest = F.sha2(F.concat_ws(":", F.lit(salt), F.col(key_col).cast("string")), 256)
    return F.conv(F.substring(digest, 1, HASH_BITS // 4), 16, 10).cast("bigint")


def salted_hash_bucket(num_buckets: int, salt: str, key_col: str) -> Column:
    """Hash the salt and key to a bucket number from 1 to ``num_buckets``, inclusive."""
    return (salted_hash(salt, key_col) % num_buckets + 1).cast("int")
