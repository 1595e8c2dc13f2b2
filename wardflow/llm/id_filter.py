"""A Bloom filter that drops most texts before the shuffle when joining to a small set of ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    collect_list,
    conv,
    getbit,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from wardflow.operators.joins import union_all

# Size in bits of the bitmaps that Spark builds (4 KB).
_CHUNK_BITS = 1 << 15
# With one bit in 32 set, the false positive rate is about 3%.
_BITS_PER_ID = 32
# The filter is sent to every task, so cap it at 32 MB. More ids only raise the false positive rate.
_MAX_CHUNKS = 1 << 13


def might_contain(value: Column, ids: DataFrame) -> Column:
    """Test whether ``value`` is in the single integer column of ``ids``, with few false positives."""
    num_chunks = min(ids.count() * _BITS_PER_ID // _CHUNK_BITS + 1, _MAX_CHUNKS)

    def locate_bit(id_col: Column) -> tuple[Column, Column]:
        hashed = xxhash64(id_col.cast("long"))
        chunk = shiftrightunsigned(hashed, 32) % num_chunks
        return chunk.cast("int").alias("chunk"), hashed.bitwiseAND(
            _CHUNK_BITS - 1
        ).alias("bit")

    all_chunks = ids.sparkSession.range(num_chunks, numPartitions=1).toDF("chunk")
    bit_positions = union_all([ids.select(*locate_bit(ids[0])), all_chunks])
    bitmaps = bit_positions.groupBy("chunk").agg(
        bitmap_construct_agg("bit").alias("bitmap")
    )
    sorted_bitmaps = bitmaps.agg(
        sort_array(collect_list(struct("chunk", "bitmap")))["bitmap"]
    )

    chunk, bit = locate_bit(value)
    byte = substr(
        sorted_bitmaps.scalar()[chunk], shiftright(bit, 3).cast("int") + 1, lit(1)
    )
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
