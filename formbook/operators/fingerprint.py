"""Input fingerprints for checking that an interrupted job can be resumed safely."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, lit, struct, xxhash64


def fingerprint(dfs: Sequence[DataFrame], settings: object = None) -> str:
    """Return a short hash of the DataFrames' contents and settings, independent of row order."""
    hashed_dfs = (df.select(xxhash64(struct("*")).alias("hash")) for df in dfs)
    checksums = (
        df.agg(lit(index), count("*"), bit_xor("hash"))
        for index, df in enumerate(hashed_dfs)
    )
    return digest(
        sorted(map(tuple, reduce(DataFrame.union, checksums).collect())), settings
    )


def digest(*values: object) -> str:
    """Return a short, filename-safe hash of the ``repr`` of ``values``."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]
