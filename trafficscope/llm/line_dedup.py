"""Removes runs of lines that also appear earlier in the corpus.

The corpus is a sequence of line ids, and prefix doubling groups its suffixes
by their first 1, 2, 4, 8... lines.  A group is an interval of the suffix array
whose longest common prefix reaches that depth; it is named after its earliest
suffix, so no sort order is needed, and the name says at once which suffixes are
later copies.  A suffix that shares its prefix with no other leaves the doubling.

Every repeated run that is long enough consists of shortest such runs, those that
just reach the least number of characters from their first line on or back from
their last.  Two overlapping prefixes name each of them, so the doubling ends at
the longest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from trafficscope.llm.frames import free_name, stored
from trafficscope.sources.tables import read_table

#: A run of lines with fewer characters stays: headings, licence lines and other short phrases.
MIN_CHARACTERS = 150


def _repeated(suffixes: DataFrame, prefix: list[str]) -> DataFrame:
    """Suffixes that share the columns ``prefix`` with another, with the earliest of each group as ``first``."""
    groups = (suffixes.groupBy(*prefix)
              .agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count(F.lit(1)).alias("suffixes"))
              .where("suffixes > 1").drop("suffixes"))
    return suffixes.join(groups, prefix).select(*(c for c in suffixes.columns if c not in prefix), "first")


def _shortest_runs(lines: DataFrame, min_characters: int) -> DataFrame:
    """(doc_id, line, size): from each line on, and back from each, the fewest lines with ``min_characters``.

    Runs across lines that are missing in ``lines`` may be longer than needed.
    """
    in_order = Window.partitionBy("doc_id").orderBy("line")
    # a run from line i to line j is long enough if i's mark is at most j's
    marks = (lines.groupBy("doc_id", "line").agg(F.min("characters").alias("characters"))
             .withColumn("total", F.sum("characters").over(in_order))
             .select("doc_id", F.explode(F.array(
                 F.struct((F.col("total") - F.col("characters") + min_characters).alias("mark"),
                          F.col("line").alias("start"), F.lit(None).cast("int").alias("last")),
                 F.struct(F.col("total").alias("mark"), F.lit(None).cast("int").alias("start"),
                          F.col("line").alias("last")))).alias("m")).select("doc_id", "m.*"))
    up, down = (Window.partitionBy("doc_id").orderBy(o) for o in (F.asc("mark"), F.desc("mark")))
    runs = marks.select("doc_id", "start", "last", F.max("start").over(up).alias("since"), F.min("last").over(down).alias("to"))
    line = F.when(F.col("start").isNull(), F.least("since", "last")).otherwise(F.col("start"))
    last = F.when(F.col("last").isNull(), F.greatest("to", "start")).otherwise(F.col("last"))
    return (runs.where("coalesce(start, since) IS NOT NULL AND coalesce(last, to) IS NOT NULL")
            .select("doc_id", line.alias("line"), (last - line + 1).alias("size")).distinct())


def repeated_runs(docs: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """(doc_id, start, stop): the stretches of lines that are later copies, maximal and disjoint.

    A run of lines with at least ``min_characters`` characters is a later copy
    if the same lines also start at a smaller (doc_id, line).
    Overlapping and touching copies form one stretch.  Rows with a null doc_id
    or text have none; rows that repeat a doc_id are taken as one document.
    """
    lines = (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
             .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
             .select("doc_id", "line", F.char_length("content").cast("long").alias("characters"),
                     F.xxhash64("content").alias("id")))
    suffixes = stored(_repeated(stored(lines, "lines"), ["id"]), "suffixes")
    runs = stored(_shortest_runs(suffixes, min_characters), "shortest-runs")
    longest = runs.agg(F.max("size")).first()[0] or 0
    depth, copies = 1, []
    while depth <= longest:
        head = suffixes.select("doc_id", "line", F.col("first").alias("head"))
        tail = suffixes.select("doc_id", (F.col("line") + depth).alias("stop"), F.col("first").alias("tail"))
        named = (runs.where(F.col("size").between(depth, 2 * depth - 1)).withColumn("stop", F.col("line") + F.col("size"))
                 .join(head, ["doc_id", "line"]).join(tail, ["doc_id", "stop"]))
        later = _repeated(stored(named, "named-runs"), ["head", "tail", "size"]).where(F.struct("doc_id", "line") != F.col("first"))
        copies.append(stored(later.select("doc_id", "line", "stop"), "copies"))
        if 2 * depth <= longest:
            rest = suffixes.select("doc_id", (F.col("line") - depth).alias("line"), F.col("first").alias("tail"))
            longer = suffixes.withColumnRenamed("first", "head").join(rest, ["doc_id", "line"])
            suffixes = stored(_repeated(stored(longer.select("doc_id", "line", "head", "tail"), "longer-suffixes"), ["head", "tail"]), "suffixes")
            if suffixes.isEmpty():
                break
        depth *= 2
    if not copies:
        return lines.select("doc_id", F.col("line").alias("start"), F.col("line").alias("stop")).limit(0)
    found = copies[0]
    for more in copies[1:]:
        found = found.unionByName(more)
    in_order = Window.partitionBy("doc_id").orderBy("line")
    reach = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (found.groupBy("doc_id", "line").agg(F.max("stop").alias("stop"))
            .withColumn("new", F.coalesce((F.col("line") > reach).cast("int"), F.lit(1)))
            .withColumn("stretch", F.sum("new").over(in_order))
            .groupBy("doc_id", "stretch").agg(F.min("line").alias("start"), F.max("stop").alias("stop"))
            .select("doc_id", "start", "stop"))


def remove_repeated_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """``docs`` with later copies of line runs cut out of ``text``, and the number of lines removed.

    All rows stay, also those whose text becomes empty; other columns don't
    change.  The count's name is ``removed_lines``, with underscores added if taken.
    """
    runs, count = free_name(docs, "runs"), free_name(docs, "removed_lines")
    cuts = (repeated_runs(docs, min_characters).groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(runs)))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.exists(
        F.col(runs), lambda run: (i >= run["start"]) & (i < run["stop"])))
    removed = F.aggregate(runs, F.lit(0), lambda total, run: total + run["stop"] - run["start"])
    columns = [F.when(F.col(runs).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
               if c == "text" else F.col(c) for c in docs.columns]
    return docs.join(cuts, "doc_id", "left").select(*columns, F.coalesce(removed, F.lit(0)).alias(count))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents without the passages that an earlier document, or an earlier part, already has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
