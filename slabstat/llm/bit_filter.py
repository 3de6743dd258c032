"""A Bloom-style filter kept as a table of 64-bit words.

The filter's size is fixed by its number of bits, never by the data, so it may
be broadcast. It never misses a value that it holds; other values pass now and
then, more often as it fills, and callers verify what passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def slot_of(value: Column, bits: int = BITS) -> Column:
    """The filter bit of a 64-bit hash."""
    return F.pmod(value, F.lit(bits))


def bit_filter(slots: DataFrame) -> DataFrame:
    """(filter_word, filter_bits) from a table whose first column holds slots."""
    slot = F.col(slots.columns[0])
    return slots.filter(slot.isNotNull()).groupBy(F.shiftright(slot, 6).alias("filter_word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(`{slots.columns[0]}` & 63 as int))")).alias("filter_bits"))


def passing(rows: DataFrame, slot: str, words: DataFrame) -> DataFrame:
    """`rows` with boolean `passes`: whether the filter may hold column `slot`."""
    hit = F.expr(f"(shiftrightunsigned(filter_bits, cast(`{slot}` & 63 as int)) & 1) = 1")
    return rows.join(F.broadcast(words), F.shiftright(F.col(slot), 6) == F.col("filter_word"), "left") \
        .withColumn("passes", F.coalesce(hit, F.lit(False))).drop("filter_word", "filter_bits")
