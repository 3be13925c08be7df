"""Tell apart rows whose key surely occurs once, so that only the others travel.

A sieve is a set of keys in a fixed number of bits (at most 16 MB), which every
task gets.  A member is never refused.  What else gets through is compared in
vain, so a fuller sieve costs time and changes no result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a sieve, whatever the size of the data.
SIEVE_BITS = 1 << 27
#: Rows are dealt to so many tasks, or to more where shuffles have more partitions.
LEAST_SHARES = 128


def dealt(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows dealt out by the columns by which they are grouped next.

    Groups take far more memory in a task than in a shuffle, by whose size Spark
    would put shares together again; a given number of shares stays as it is.
    """
    shares = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(LEAST_SHARES, shares), *columns)


def _spot(key_hash: Column) -> Column:
    return F.pmod(key_hash, F.lit(SIEVE_BITS)) + 1


def sieve_of(hashes: DataFrame) -> DataFrame:
    """The sieve that holds every value of the column ``_hash``."""
    spot = _spot(F.col("_hash"))
    spots = hashes.select(F.bitmap_bucket_number(spot).alias("_block"), F.bitmap_bit_position(spot).alias("_bit"))
    return dealt(spots, "_block").groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_bits"))


def split_by_sieve(rows: DataFrame, keys: Sequence[Column | str], sieve: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose key may be in the sieve, and those whose key surely isn't."""
    spot = _spot(F.xxhash64(*keys))
    bit = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    tested = rows.join(F.broadcast(sieve), F.bitmap_bucket_number(spot) == F.col("_block"), "left")
    return tested.where(found).select(*rows.columns), tested.where(~found).select(*rows.columns)


def split_repeated(rows: DataFrame, keys: Sequence[Column | str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key may occur on several rows, and those whose key surely occurs once.

    All rows of a key are on the same side.  Only hashes are shuffled to find
    the repeated keys; they are counted after that, since most occur once.
    NULLs compare equal.
    """
    hashes = dealt(rows.select(F.xxhash64(*keys).alias("_hash")), "_hash")
    counts = hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    return split_by_sieve(rows, keys, sieve_of(counts.where("_n > 1")))


def split_members(rows: DataFrame, members: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key may be among ``members``, and those whose key surely isn't."""
    return split_by_sieve(rows, keys, sieve_of(members.select(F.xxhash64(*keys).alias("_hash"))))
