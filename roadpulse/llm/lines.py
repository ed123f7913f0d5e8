"""Drop lines that stand in several documents, such as menus, notices and signatures.

Lines are compared without case and outer white space, by a 96-bit hash. A line
that too many documents hold stays only in the one with the smallest id. Only
hashes and positions are shuffled to find it; texts then meet the
positions of their own lines to drop.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table, written

WHITE_SPACE = " \t\n\x0b\x0c\r"
# A line that makes up more than one part in this many of all lines is looked up by broadcast: there can't be more such lines.
HOT_PARTS = 100_000


def _keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, row, at, a, b): the hash (a, b) of each line of ``min_chars`` characters or more, at its position."""
    lines = docs.where("doc_id is not null").select("doc_id", "row", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    key = F.translate(F.btrim("line", F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)
    return (lines.select("doc_id", "row", "at", key.alias("key")).where(F.char_length("key") >= min_chars)
            .select("doc_id", "row", "at", F.xxhash64("key").alias("a"), F.hash("key").alias("b")))


def _kept(lines: str, dropped: str) -> str:
    """SQL for a text without the lines at the positions ``dropped``, in time proportional to its lines."""
    return f"array_join(transform(array_except(sequence(0, size({lines}) - 1), {dropped}), i -> {lines}[i]), '\\n')"


def without_repeated_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Drop from the texts of ``docs`` (doc_id, text) the lines that ``min_documents`` documents or more hold.

    Returns (doc_id, text, n_lines, n_dropped), one row per input row; n_lines
    counts the lines before. Lines end at a line feed. They count as the same if
    they differ only in the case of A-Z and in outer ASCII white space; those
    of fewer than ``min_chars`` characters always stay. The document with the
    smallest doc_id that holds a line keeps it, as often as it stands there. A
    null text is an empty one, which is one empty line. Rows with the same
    doc_id are one document. Rows without doc_id stay as they are and count for
    no line. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64("text").alias("row"))
    lines = written(_keyed_lines(texts, min_chars), "lines")

    repeated = (lines.groupBy("a", "b")
                .agg(F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("first"), F.count("*").alias("lines"))
                .where(F.col("documents") >= min_documents).select("a", "b", "first", "lines"))
    repeated = written(repeated, "repeated-lines")
    is_hot = F.col("lines") > lines.count() / HOT_PARTS
    hot, others = F.broadcast(repeated.where(is_hot)), repeated.where(~is_hot)
    found = lines.join(hot, ["a", "b"]).unionByName(lines.join(hot, ["a", "b"], "left_anti").join(others, ["a", "b"]))
    dropped = (found.where("doc_id != first").groupBy(F.col("doc_id").alias("in_doc"), F.col("row").alias("in_row"))
               .agg(F.collect_set("at").alias("dropped")))

    joined = texts.join(dropped, (F.col("doc_id") == F.col("in_doc")) & (F.col("row") == F.col("in_row")), "left")
    # The text is split once, as the only element of an array.
    kept = F.expr(f"transform(array(split(text, '\\n', -1)), lines -> {_kept('lines', 'dropped')})[0]")
    return joined.select("doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
                         (F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
                         F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without the lines of 10 characters or more that earlier ones hold."""
    kept = without_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
