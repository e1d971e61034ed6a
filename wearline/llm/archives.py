"""WARC archives: records with their offsets, and a Merkle audit of two replicas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.staging import staged

PAGES_PER_ARCHIVE = 10_000
# A leaf range spans 256 KiB of an archive; each further level joins 16 ranges. Archives may reach 4 TiB.
LEAF_SHIFT, LEVEL_SHIFT, LEVELS = 18, 4, 6


def warc_record(url: Column, payload: Column) -> Column:
    """The bytes of a WARC 1.1 resource record; null url and payload count as empty."""
    body = F.coalesce(payload, F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "),
        F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def fixity(record: Column) -> tuple[Column, Column]:
    """Length and digest of a record's bytes."""
    return F.octet_length(record).cast("long"), F.sha2(record, 256)


def archived(pages: DataFrame, *more: Column) -> DataFrame:
    """page_id, archive, offset, length and digest of each page's record, in archives of 10,000 page ids.

    Offsets follow page_id, then the digest. Pages with a null id lie in archive -1. Only lengths and
    digests are shuffled. Lengths are first summed by page_id and the digest's first byte, so that an
    archive's running sum has a bounded number of rows even if one id, or none, has most pages.
    ``more`` are further columns to keep with each record.
    """
    length, digest = fixity(warc_record(F.col("url"), F.col("html")))
    sized = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.floor(F.col("page_id") / PAGES_PER_ARCHIVE), F.lit(-1)).cast("long").alias("archive"),
        length.alias("length"),
        digest.alias("digest"),
        *more,
    )
    sized = staged(sized.withColumn("_part", F.substring("digest", 1, 2)), "archive-records")
    earlier = lambda by, order: F.coalesce(F.sum("length").over(Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sized.groupBy("archive", "page_id", "_part").agg(F.sum("length").alias("length"))
    parts = parts.select(F.col("archive").alias("_a"), F.col("page_id").alias("_id"), F.col("_part").alias("_p"), earlier(["archive"], ["page_id", "_part"]).alias("_start"))
    same = (F.col("archive") == F.col("_a")) & F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("_part") == F.col("_p"))
    inside = earlier(["archive", "page_id", "_part"], ["digest"])
    return sized.join(parts, same).withColumn("offset", F.col("_start") + inside).drop("_a", "_id", "_p", "_part", "_start")


def fixity_tree(records: DataFrame) -> list[DataFrame]:
    """Digests of a replica's ordered offset ranges, from the leaf ranges up to one root per archive.

    ``records`` has archive, offset, length and digest. A leaf range's digest covers its records'
    offsets, lengths and digests in order, a higher one those of its 16 ranges. A node joins a bounded
    number of parts, as a range is bounded in bytes.
    """
    part = F.concat_ws(":", F.col("offset").cast("string"), F.col("length").cast("string"), "digest")
    nodes = records.select("archive", F.shiftright("offset", LEAF_SHIFT).alias("range"), F.struct("offset", part.alias("part")).alias("p"))
    levels = []
    for _ in range(LEVELS):
        joined = F.concat_ws("|", F.transform(F.array_sort(F.collect_list("p")), lambda p: p["part"]))
        level = staged(nodes.groupBy("archive", "range").agg(F.sha2(joined, 256).alias("digest")), "fixity-level")
        levels.append(level)
        part = F.concat_ws(":", F.col("range").cast("string"), "digest")
        nodes = level.select("archive", F.shiftright("range", LEVEL_SHIFT).alias("range"), F.struct(F.col("range").alias("offset"), part.alias("part")).alias("p"))
    return levels


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """The records on which two replicas of the same archives differ.

    Returns archive, offset, page_id, length, problem ('corrupt', 'missing' or 'extra' in the replica)
    and both digests. Roots are compared first; from there only ranges whose digests differ are
    followed down to their records, so intact archives cost one comparison each.
    """
    trees = [fixity_tree(side) for side in (primary, replica)]
    suspect = None
    for mine, other in reversed(list(zip(*trees))):
        if suspect is not None:
            mine, other = (
                side.withColumn("up", F.shiftright("range", LEVEL_SHIFT)).join(suspect, ["archive", "up"], "left_semi").drop("up")
                for side in (mine, other)
            )
        pair = mine.withColumnRenamed("digest", "a").join(other.withColumnRenamed("digest", "b"), ["archive", "range"], "full")
        suspect = staged(pair.filter(~F.col("a").eqNullSafe(F.col("b"))).select("archive", F.col("range").alias("up")), "fixity-suspect")
    mine, other = (
        side.withColumn("up", F.shiftright("offset", LEAF_SHIFT)).join(suspect, ["archive", "up"], "left_semi")
        for side in (primary, replica)
    )
    names = ("page_id", "length", "digest")
    other = reduce(lambda df, c: df.withColumnRenamed(c, f"replica_{c}"), names, other.drop("up"))
    pair = mine.drop("up").join(other, ["archive", "offset"], "full")
    differs = ~(F.col("digest").eqNullSafe(F.col("replica_digest")) & F.col("length").eqNullSafe(F.col("replica_length")))
    problem = F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("corrupt")
    return pair.filter(differs).select(
        "archive",
        "offset",
        F.coalesce("page_id", "replica_page_id").alias("page_id"),
        F.coalesce("length", "replica_length").alias("length"),
        problem.alias("problem"),
        "digest",
        "replica_digest",
    )
