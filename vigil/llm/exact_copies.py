"""Exact deduplication with a two-pass Bloom filter, in DataFrame functions only.

Two texts are equal when they are identical after deleting every white-space
character (space, 0x09-0x0D). Of equal texts the row with the most code points
stays, then the one with the smallest id.

The first pass marks, for each text's hash, a few positions of a bit table and
keeps the positions that were marked more than once. The second pass tests each
text against that table: a text with any position marked once cannot have a
copy and passes straight through. Only the others, with their hashes and never
with their texts, are shuffled and compared exactly, so the filter's false
positives cost a little time and change nothing.

The table's size follows the number of rows up to ``MOST_BITS``. Beyond that it
fills up and more hashes are shuffled; the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.session import materialize

#: Bits of the table for each row, and the most it ever has (2 ** 26: a broadcast of at most 2 ** 20 rows of 16 bytes).
BITS_PER_ROW, MOST_BITS = 16, 1 << 26
#: Positions marked for each text.
MARKS = 2
WHITE_SPACE = " \t\n\x0b\f\r"


def text_digest(text: str) -> Column:
    """SHA-256 of the text without white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, ""), 256)


def _marks(digest: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(k)), F.lit(bits)) for k in range(MARKS)]


def repeated_marks(digests: DataFrame, digest: str = "digest") -> tuple[DataFrame, int]:
    """The Bloom filter ``(word, mask)`` of positions marked more than once, and its number of bits."""
    rows, bits = digests.count(), 1 << 10
    while bits < min(MOST_BITS, rows * BITS_PER_ROW):
        bits *= 2
    table = (digests.select(F.explode(F.array(*_marks(F.col(digest), bits))).alias("position"))
             .groupBy("position").count().where("count > 1")
             .groupBy(F.shiftright("position", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(position & 63 as int))")).alias("mask")))
    return materialize(table, "repeated-marks"), bits


def with_suspicion(df: DataFrame, table: DataFrame, bits: int, digest: str = "digest") -> DataFrame:
    """Add ``suspect``: false only where no other row can have the same digest."""
    out, tests = df, []
    for k, position in enumerate(_marks(F.col(digest), bits)):
        out = (out.withColumn(f"_position{k}", position)
               .join(F.broadcast(table.select(F.col("word").alias(f"_word{k}"), F.col("mask").alias(f"_mask{k}"))),
                     F.shiftright(F.col(f"_position{k}"), 6) == F.col(f"_word{k}"), "left"))
        bit = F.expr(f"shiftright(_mask{k}, cast(_position{k} & 63 as int)) & 1")
        tests.append(F.coalesce(bit == 1, F.lit(False)))
    suspect = tests[0]
    for t in tests[1:]:
        suspect = suspect & t
    return out.withColumn("suspect", suspect).select(*df.columns, "suspect")


def copy_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Null texts are empty texts, and all empty texts are equal. Rows repeated with the same id and equally
    long texts count in ``group_size`` and share one ``kept``. An empty table gives no rows.
    """
    keys = materialize(docs.select(F.col(id_col).alias("doc_id"), text_digest(text_col).alias("digest"),
                                   F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars")), "text-digests")
    table, bits = repeated_marks(keys)
    tested = with_suspicion(keys, table, bits)
    suspects = tested.where("suspect").drop("suspect")
    groups = materialize(best_of_copies(suspects), "copy-groups")
    joined = (suspects.join(groups, "digest", "left")
              .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                      F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "digest"))
    alone = tested.where("not suspect").select("doc_id", F.col("doc_id").alias("keep_id"),
                                               F.lit(1).cast("long").alias("group_size"), "digest")
    return alone.unionByName(joined).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def best_of_copies(suspects: DataFrame) -> DataFrame:
    """Groups of at least two rows with one digest: ``digest, keep_id, group_size``; combined before the shuffle."""
    return (suspects.groupBy("digest")
            .agg(F.max(F.struct("n_chars", (-F.col("doc_id")).alias("least"))).alias("best"), F.count("*").alias("group_size"))
            .where("group_size > 1")
            .select("digest", (-F.col("best.least")).alias("keep_id"), "group_size"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns.

    Rows that no other can equal pass through unshuffled. Of rows repeated with the same id and an equal text
    of the same length, one stays.
    """
    digest, suspect = "_copy_digest", "suspect"
    keys = docs.select(F.col(id_col).alias("doc_id"), text_digest(text_col).alias("digest"),
                       F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"))
    keys = materialize(keys, "text-digests")
    table, bits = repeated_marks(keys)
    groups = materialize(best_of_copies(with_suspicion(keys, table, bits).where("suspect")), "copy-groups")
    best = groups.select(F.col("digest").alias("_best_digest"), F.col("keep_id").alias("_best_id"))
    tested = with_suspicion(docs.select(F.struct(*docs.columns).alias("_row"), text_digest(text_col).alias(digest)),
                            table, bits, digest)
    suspects = tested.where(suspect)
    in_group = suspects.join(best, (F.col(digest) == F.col("_best_digest"))
                             & F.col(f"_row.{id_col}").eqNullSafe(F.col("_best_id")), "left_semi")
    single = suspects.join(best, F.col(digest) == F.col("_best_digest"), "left_anti")
    stays = in_group.withColumn("_id", F.col(f"_row.{id_col}")).dropDuplicates([digest, "_id"])
    return (tested.where(f"not {suspect}").select("_row").union(single.select("_row")).union(stays.select("_row"))
            .select("_row.*"))
