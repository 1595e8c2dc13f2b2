"""Range partitioning of stored tables on a single id or date column."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    to_date,
    unix_date,
)
from pyspark.sql.types import IntegralType, StructField

# Session config keys and their defaults. A table keeps the values in effect when it was created.
PARTITION_IDS = "spark.wardflow.partitionIds"
PARTITION_DAYS = "spark.wardflow.partitionDays"
MAX_PARTITIONS = "spark.wardflow.maxPartitions"
_DEFAULTS = {PARTITION_IDS: 1_000_000, PARTITION_DAYS: 32, MAX_PARTITIONS: 16_384}

# Partition limit per write when fitting the width: a base count plus one per _ROWS_PER_PARTITION.
_SPARE_PARTITIONS = 16
_ROWS_PER_PARTITION = 100_000

# Wide partitions are written in subranges of this many ids, up to _MAX_ID_RANGES per table.
_IDS_PER_RANGE = 125_000
_MAX_ID_RANGES = 256


@dataclass(frozen=True)
class Partitioning:
    """Assigns each range of ``width`` consecutive ids or days to a partition.

    Partition numbers wrap around after ``count`` ranges, which caps the partition count however
    sparse the ids are. Null and negative positions go to the first partition.
    ``elastic`` means the width was not explicitly configured, so ``fitted_to`` may increase it.
    """

    column: str
    in_days: bool
    width: int
    count: int
    elastic: bool = False

    @classmethod
    def by(cls, spark: SparkSession, field: StructField) -> Partitioning:
        def get_conf(key: str) -> int:
            return int(spark.conf.get(key, str(_DEFAULTS[key])))

        in_days = not isinstance(field.dataType, IntegralType)
        width_key = PARTITION_DAYS if in_days else PARTITION_IDS
        elastic = spark.conf.get(width_key, None) is None
        return cls(
            field.name, in_days, get_conf(width_key), get_conf(MAX_PARTITIONS), elastic
        )

    def fitted_to(self, df: DataFrame) -> Partitioning:
        """Return this partitioning with its width quadrupled until ``df`` fits the partition limit.

        This avoids the many small files and folders that sparse ids would otherwise produce. Only
        non-empty ranges are counted, so an outlier id does not inflate the width.
        """
        if not self.elastic:
            return self
        ranges = df.select(self._range().alias("range"))
        min_range, max_range, row_count = ranges.agg(
            F.min("range"), F.max("range"), F.count("*")
        ).first()
        partition_limit = _SPARE_PARTITIONS + row_count // _ROWS_PER_PARTITION
        if row_count <= partition_limit or max_range - min_range < partition_limit:
            return self

        doublings = explode(sequence(lit(0), lit(max_range.bit_length()), lit(2)))
        candidates = ranges.distinct().withColumn("doublings", doublings)
        range_count = count_distinct(expr("shiftright(range, doublings)")).alias("held")
        within_limit = (
            candidates.groupBy("doublings")
            .agg(range_count)
            .where(col("held") <= partition_limit)
        )
        return replace(
            self,
            width=self.width << min(row.doublings for row in within_limit.collect()),
        )

    def position(self) -> Column:
        """Return a row's id, or its date as days since the Unix epoch."""
        value = col(self.column)
        return (unix_date(to_date(value)) if self.in_days else value).cast("long")

    def number(self) -> Column:
        """Return a row's partition number."""
        return (self._range() % self.count).cast("int")

    def stretch(self) -> Column:
        """Return a row's subrange, used to parallelize writes to tables with few partitions.

        All high ids share the last subrange, so sparse ids add only a few files per write.
        """
        if self.width <= _IDS_PER_RANGE:
            return lit(0)
        return least(
            replace(self, width=_IDS_PER_RANGE)._range(), lit(_MAX_ID_RANGES - 1)
        )

    def numbers_between(self, first: int, last: int) -> set[int]:
        """Return the partition numbers covering positions ``first`` to ``last``, inclusive."""
        key_ranges = range(max(first, 0) // self.width, max(last, 0) // self.width + 1)
        return {key_range % self.count for key_range in key_ranges[: self.count]}

    def _range(self) -> Column:
        return call_function("div", greatest(self.position(), lit(0)), lit(self.width))
