"""Exact duplicates by a tree of merges over runs of digests.

Every task reduces its documents to a run of distinct digests, each with the
smallest document id and the number of copies.  Runs then trade places in
rounds, as in a binomial tree: in each round a partition keeps the digests
whose next bits match its own number and sends the rest to the partners whose
numbers differ in those bits only.  Equal digests merge at every level, so a
text with any number of copies is one entry per partition at most.  Spark's
grouping merges them, in place of sorting and multiway merging.  After the last
round each partition holds all that is left of its share of the digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

WHITE_RUN = r"[\x20\x09-\x0D]+"


def merge_runs(runs: DataFrame, bits: int, bits_a_round: int) -> DataFrame:
    """One row per digest from partial runs, in ``bits / bits_a_round`` exchanges among ``2 ** bits`` partitions.

    ``runs`` has ``digest, n_bytes, keep_id, group_size``.  Two entries merge
    only if digest and length are both equal.
    """
    share = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    owner = F.pmod(F.spark_partition_id(), F.lit(1 << bits))
    merged = runs.withColumn("owner", owner.cast("int"))
    for low in range(0, bits, bits_a_round):
        mask = ((1 << min(bits_a_round, bits - low)) - 1) << low
        goes_to = F.col("owner").bitwiseAND(F.lit(~mask)).bitwiseOR(share.bitwiseAND(F.lit(mask)).cast("int"))
        merged = (
            merged.withColumn("owner", goes_to)
            .repartitionById(1 << bits, "owner")
            .groupBy("owner", "digest", "n_bytes")
            .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
    return merged.drop("owner")


def exact_duplicates(docs: DataFrame, bits_a_round: int = 2) -> DataFrame:
    """For every document, the equal document that stays.

    Texts are equal when identical after each run of ASCII white space became
    one blank; null counts as empty.  Returns ``doc_id``; ``keep_id``, the
    smallest id among equal texts; ``group_size``; ``kept``; ``text_sha256`` of
    the normalised text.  Other columns are not read, and an empty table gives
    no rows.  More ``bits_a_round`` mean fewer, wider exchanges.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_RUN, " ")
    digests = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("n_bytes")
    )
    digests = digests.checkpoint()
    runs = digests.groupBy(F.spark_partition_id().alias("task"), "digest", "n_bytes").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = merge_runs(runs.drop("task"), max(1, (partitions - 1).bit_length()), bits_a_round)
    repeated = groups.where("group_size > 1")
    return digests.join(repeated, ["digest", "n_bytes"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
