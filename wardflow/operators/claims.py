"""First-come, first-served key allocation, where each claimant acquires all its keys or none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardflow.operators.joins import anti_join, semi_join, skew_join, union_all
from wardflow.sources.scratch import materialize


def find_rejected_claimants(
    claims: DataFrame, claimant_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return the claimants rejected when distinct ``claims`` are resolved in claimant order.

    A claimant is rejected, and acquires no keys, if an earlier accepted claimant holds one of them.
    Each iteration accepts the claimants that rank first for all their keys and rejects those that
    conflict with them. Uncontested keys are skipped, which keeps iterations small and few.
    """
    keys = list(keys)
    rejected = [claims.select(claimant_col).limit(0)]
    while True:
        claimant_bounds = claims.groupBy(*keys).agg(
            F.min(claimant_col).alias("_first"), F.max(claimant_col).alias("_last")
        )
        contested_keys = claimant_bounds.where(col("_first") < col("_last"))
        claims = materialize(
            skew_join(claims.select(claimant_col, *keys), contested_keys, keys)
        )
        if claims.isEmpty():
            return union_all(rejected)
        blocked = claims.where(col(claimant_col) > col("_first"))
        unresolved = blocked.select(col(claimant_col).alias("_first"))
        newly_rejected = (
            anti_join(blocked, unresolved, "_first").select(claimant_col).distinct()
        )
        rejected.append(materialize(newly_rejected))
        claims = anti_join(
            semi_join(claims, blocked, claimant_col), rejected[-1], claimant_col
        )
