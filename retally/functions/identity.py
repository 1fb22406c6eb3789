"""Record hashing for deduplicating redelivered records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_digest() -> Column:
    """Return the SHA-256 digest of a log record's ``ts``, ``key`` and non-null ``value``.

    Redelivered records have the same digest, so it replaces the payload in shuffles and state.
    Null and empty keys hash differently.
    """
    key_length = F.coalesce(F.octet_length("key"), F.lit(-1))
    return F.unhex(
        F.sha2(F.concat_ws(":", F.unix_micros("ts"), key_length, "key", "value"), 256)
    )
