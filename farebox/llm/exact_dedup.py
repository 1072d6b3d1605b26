"""Exact deduplication by naming blocks of text with integers.

Every text is cut into blocks of a fixed size. Equal blocks get the same
integer name and different blocks get different ones; then adjacent names are
paired and every distinct pair is named in turn, until one name is left per
document. Two documents are equal exactly when they have the same number of
blocks and the same last name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import saved, with_row_key

BLOCK_BYTES = 4096
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _slot(value: Column, slot_bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 64 - slot_bits) if slot_bits < 64 else F.xxhash64(value)


def name_values(rows: DataFrame, values: str, slot_bits: int = 64) -> DataFrame:
    """Replace each element of the array column ``values`` by its name, a pair of integers (slot, rank).

    The slot is a hash of the value. Where different values meet in one slot,
    their position in sorted order tells them apart, so names never collide.
    With 64-bit slots, 10^10 different values make about three such meetings,
    which is why the list of them may pass through the driver program.
    """
    entries = rows.select(F.explode(values).alias("value")).select(_slot(F.col("value"), slot_bits).alias("slot"), "value")
    shared = entries.groupBy("slot").agg(F.min("value").alias("first"), F.max("value").alias("last")).where("first != last")
    crowded = [r.slot for r in shared.select("slot").collect()]
    rank = None
    if crowded:
        # rank of a value = how many different values of its slot sort before it
        ranked = (entries.where(F.col("slot").isin(crowded)).distinct().groupBy("slot")
                  .agg(F.sort_array(F.collect_list("value")).alias("sorted")))
        ranks = ranked.agg(F.map_from_entries(F.collect_list(F.struct("slot", "sorted"))).alias("ranks"))
        rows = rows.withColumn("ranks", ranks.scalar())
        rank = lambda v: F.coalesce(F.array_position(F.element_at("ranks", _slot(v, slot_bits)), v) - 1, F.lit(0)).cast("int")
    named = rows.withColumn(values, F.transform(values, lambda v: F.struct(
        _slot(v, slot_bits).alias("slot"), (rank(v) if rank else F.lit(0)).alias("rank"))))
    return named.drop("ranks")


def document_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES, slot_bits: int = 64) -> DataFrame:
    """One row per document: ``row``, ``doc_id``, ``text_sha256`` and its identity (``blocks``, ``name``).

    White space runs count as one space and a null text as empty. A block
    enters the naming as its SHA-256 digest, so only digests are shuffled.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ").cast("binary")

    def digests(t: Column) -> Column:
        last = F.greatest(F.ceil(F.octet_length(t) / block_bytes), F.lit(1)).cast("int") - 1
        return F.struct(
            F.sha2(t, 256).alias("sha"),
            F.transform(F.sequence(F.lit(0), last), lambda i: F.unhex(F.sha2(
                F.substring(t, i * block_bytes + 1, F.lit(block_bytes)), 256))).alias("parts"))

    # the text is bound to a lambda variable, so it is normalised once, not once per block
    read = with_row_key(docs.select("doc_id", "text"), "row").select(
        "row", "doc_id", F.transform(F.array(text), digests)[0].alias("d"))
    blocks = saved(read.select("row", "doc_id", F.col("d.sha").alias("text_sha256"),
                               F.size("d.parts").alias("blocks"), F.col("d.parts").alias("parts")), "block_digests")

    longest = blocks.agg(F.max("blocks")).first()[0] or 1
    named = saved(name_values(blocks, "parts", slot_bits), "block_names")
    done = named.where("size(parts) = 1")
    while longest > 1:
        longest = -(-longest // 2)
        # an odd last name is paired with null; every document with as many blocks is paired alike
        paired = named.where("size(parts) > 1").withColumn("parts", F.transform(
            F.sequence(F.lit(0), F.size("parts") - 1, F.lit(2)),
            lambda i: F.struct(F.get("parts", i).alias("left"), F.get("parts", i + 1).alias("right"))))
        named = saved(name_values(paired, "parts", slot_bits), "block_names")
        done = done.unionByName(named.where("size(parts) = 1"))
    return done.select("row", "doc_id", "text_sha256", "blocks", F.col("parts")[0].alias("name"))


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES, slot_bits: int = 64) -> DataFrame:
    """Find documents with equal text and say which one of each group stays.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256`` and ``row`` (the input row's number). The smallest
    doc_id stays; null ids come last, and of rows repeated with one id the first
    stays. An empty table gives an empty result; other columns are ignored.
    """
    named = document_names(docs, block_bytes, slot_bits)
    groups = named.groupBy("blocks", "name").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("keep"),
        F.count("*").alias("group_size"))
    return named.join(groups, ["blocks", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256", "row")
