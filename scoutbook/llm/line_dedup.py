"""Removal of lines that many documents share, as one small bitmap for each document.

Lines travel as hashes.  They are range-partitioned by hash and sorted by document and position, so
one pass over a partition sees each line's first document and how many documents hold it.  A
very common line is dealt over several ranges by a salt and its few results are combined.  Texts
meet only the resulting bitmaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutbook.llm.quality import let
from scoutbook.llm.tables import materialise, maybe_in

#: Shortest line, in characters, and fewest documents with it for which copies are removed.
LEAST_CHARS, LEAST_DOCUMENTS = 40, 5
#: Ranges over which one line's documents are dealt.
SALTS = 64

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case; other letters keep theirs."""
    ascii_only = F.octet_length(line) == F.length(line)
    folded = F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))
    return F.btrim(folded, F.lit(" \t\n\x0b\f\r"))


def long_lines(text: Column) -> Column:
    """Array of (line, at): hash and place of each line of at least LEAST_CHARS characters."""
    return F.filter(F.transform(lines_of(text), lambda line, i: let(line_key(line), lambda key: F.when(
        F.length(key) >= LEAST_CHARS, F.struct(F.xxhash64(key).alias("line"), i.alias("at"))))), lambda k: k.isNotNull())


def keep_bitmaps(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, text_hash, n_dropped, keep) for the documents that lose lines.

    A line of at least LEAST_CHARS characters found in at least LEAST_DOCUMENTS documents stays only
    in the one with the largest doc_id.  keep maps a word number to 64 bits, bit k telling whether line
    64 * number + k stays; words without a dropped line are left out.  documents: doc_id, text; a
    null doc_id counts as one document below all others.  Rows sharing doc_id are one document.
    """
    lines = materialise(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(long_lines(F.col("text"))).alias("key"))
                        .select("doc_id", "text_hash", "key.*"), "line-hashes")

    order = [F.desc_nulls_last("doc_id"), F.col("at")]
    salted = (lines.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
              .repartitionByRange("line", "salt").sortWithinPartitions("line", "salt", *order))
    run = Window.partitionBy("line", "salt").orderBy(*order)
    by_document = Window.partitionBy("line", "salt").orderBy(F.desc_nulls_last("doc_id"))
    ends = (salted.select("line", "doc_id", F.row_number().over(run).alias("place"), F.lead("at").over(run).isNull().alias("last"),
                          F.dense_rank().over(by_document).alias("documents"))
            .where("place = 1 or last"))
    common = (ends.groupBy("line").agg(F.max("doc_id").alias("keeper"), F.sum(F.when(F.col("last"), F.col("documents"))).alias("n"))
              .where(F.col("n") >= LEAST_DOCUMENTS).select("line", "keeper"))
    dropped = (lines.join(common, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper"))))
    words = (dropped.groupBy("doc_id", "text_hash", F.shiftright("at", 6).alias("word"))
             .agg(F.expr("~bit_or(shiftleft(1L, at & 63))").alias("bits")))
    return words.groupBy("doc_id", "text_hash").agg(
        F.sum(64 - F.bit_count("bits")).cast("long").alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def drop_common_lines(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """documents with the lines removed that bitmaps drop, and n_lines and n_dropped added.

    All other columns stay.  A null text becomes empty, with one line.
    """
    marks = bitmaps.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"),
                           F.col("n_dropped").alias("_n_dropped"), F.col("keep").alias("_keep"))
    joined = documents.join(marks.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("_doc_id"))
                            & (F.xxhash64("text") == F.col("_text_hash")), "left")
    stays = F.filter(lines_of(F.col("text")), lambda line, i: F.coalesce(
        F.getbit(F.try_element_at(F.col("_keep"), F.shiftright(i, 6)), i.bitwiseAND(63)), F.lit(1)) == 1)
    kept = F.when(F.col("_keep").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(stays, "\n"))
    return (joined.withColumns({"n_lines": F.size(lines_of(F.col("text"))).cast("long"),
                                "n_dropped": F.coalesce("_n_dropped", F.lit(0)).cast("long"), "text": kept})
            .drop(*marks.columns))


def last_copies(documents: DataFrame, left: DataFrame, among: DataFrame) -> DataFrame:
    """doc_id of the documents in among that hold the one copy left of a common line.

    documents: doc_id and text with all lines; left: the same documents, or some of them, after the
    removal of common lines.  Only documents whose doc_id is in left count as holders of a line.
    """
    held = materialise(left.join(among.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi")
                       .select("doc_id", F.explode(long_lines(F.col("text"))["line"]).alias("line")), "held-lines")
    ids = left.select(F.col("doc_id").alias("_doc_id")).distinct()
    lines = maybe_in(documents.select("doc_id", F.explode(long_lines(F.col("text"))["line"]).alias("line")), "line", held)
    common = (lines.join(ids.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left_semi").distinct()
              .groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_DOCUMENTS))
    return held.join(common, "line", "left_semi").select("doc_id").distinct()
