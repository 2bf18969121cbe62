"""Removing repeated and nearly repeated lines from a corpus, with Spark functions only.

Lines are compared in lower case without surrounding blanks.  Edits leave stretches of a line as
they were, so near copies share short windows of text.  Each line's windows with the lowest
hashes, the same choice in every line, are its buckets; short lines have narrow windows at
every character, long ones wider windows at every word.  Lines that meet in a bucket are linked
if their edit similarity is high enough, whatever else they share, and of each connected group
the first occurrence in the corpus stays.  Exact repeats are always found.  A near copy is missed
only if no chosen window is free of edits, which takes many small edits spread over the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.llm.linking import linked_groups
from atelier.session import broadcast_if_small, stage

# Lines up to three times as long as the shortest of their length class share its windows: the
# characters of a window and how many are chosen, by class.  Class 3 begins at 27 characters.
WINDOWS = {2: (6, 32), 3: (12, 32), 4: (16, 32), 5: (20, 16)}


def _row() -> Column:
    """Tells rows with one doc_id apart by their texts."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("row")


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a visible character: doc_id, row, line_no, its normalised text and that text's hash."""
    exploded = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), _row(), F.posexplode(F.split("text", "\n")).alias("line_no", "raw")
    )
    normal = exploded.select("doc_id", "row", "line_no", F.lower(F.trim(F.col("raw"), F.lit(" \t\r\v\f"))).alias("line"))
    return normal.where("line <> ''").withColumn("node", F.xxhash64("line"))


def _windows(length_class: int) -> Column:
    """The hashes of the windows chosen from ``line`` in a length class."""
    width, most = WINDOWS[length_class]
    # Scripts without blanks between words have a window at every character of any line.
    start = r"(?:(?<!\S)|(?=[\p{IsIdeographic}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]))" if length_class == max(WINDOWS) else ""
    found = F.regexp_extract_all("line", F.lit(f"(?s){start}(?=(.{{{width}}}))"), F.lit(1))
    hashes = F.array_distinct(F.transform(found, lambda window: F.xxhash64(window)))
    return F.slice(F.sort_array(hashes), 1, most)


def _bucket_rows(lines: DataFrame, percent: int) -> DataFrame:
    """(node, size, keys) of each distinct line: its windows in every length class it may share."""
    sized = lines.select("node", "line").dropDuplicates(["node"]).withColumn("size", F.length("line"))
    # Two lines whose lengths allow a link have a class in common.
    reach = (percent / 100) ** 0.5 * 0.999
    classes = F.array_distinct(F.array(*[F.floor(F.log(3.0, F.col("size") * edge)) for edge in (reach, 1 / reach)]))
    placed = sized.select("node", "size", "line", F.explode(classes).alias("class"))
    low, *middle, high = WINDOWS
    chosen = F.when(F.col("class") <= low, _windows(low))
    for length_class in middle:
        chosen = chosen.when(F.col("class") == length_class, _windows(length_class))
    windows = placed.select("node", "size", "class", chosen.otherwise(_windows(high)).alias("windows"))
    return windows.select("node", "size", F.transform("windows", lambda w: F.xxhash64("class", w)).alias("keys"))


def _shared_windows(rows: DataFrame) -> DataFrame:
    """(node, size, key) for the keys that several lines have; each line has a key once.

    Of all keys only their counts are shuffled.  Few are shared, so while these are small they are
    sent to the rows instead.
    """
    keyed = rows.select("node", "size", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    return keyed.join(broadcast_if_small(shared)[0], "key")


def repeated_lines(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The lines (row, line_no from 0) of ``docs`` that repeat an earlier one, exactly or nearly.

    Two lines are alike if the edits between them are at most ``100 - percent`` per cent of the
    longer one's characters.  Earlier means a smaller doc_id, then among rows with one doc_id the
    order of ``row``, a hash of id and text, then a smaller line number.  Blank lines never count; rows
    without an id or a text have no lines.
    """
    lines = _lines(docs.where("doc_id IS NOT NULL"))
    buckets = stage(_shared_windows(stage(_bucket_rows(lines, percent), "line_windows")), "line_buckets")
    candidates = buckets.select("node").distinct()
    texts = stage(
        lines.select("node", "line").join(candidates, "node", "left_semi").dropDuplicates(["node"]), "candidate_lines"
    )

    def confirm(pairs: DataFrame) -> DataFrame:
        left = texts.select(F.col("node").alias("a"), F.col("line").alias("left"))
        right = texts.select(F.col("node").alias("b"), F.col("line").alias("right"))
        longer = F.greatest(F.length("left"), F.length("right"))
        allowed = F.floor(longer * (100 - percent) / 100).cast("int")
        beside = pairs.join(left, "a").join(right, "b").withColumn("allowed", allowed)
        near = F.abs(F.length("left") - F.length("right")) <= F.col("allowed")
        # The work grows with the edits allowed, and most near copies differ in few: try those first.
        alike = "levenshtein(left, right, allowed div 8) >= 0 OR levenshtein(left, right, allowed) >= 0"
        return beside.where(near).where(alike).select("a", "b")

    def may_link(a: str, b: str) -> Column:
        shorter, longer = (f(F.col(f"{a}.size"), F.col(f"{b}.size")) for f in (F.least, F.greatest))
        return (longer - shorter) * 100 <= longer * (100 - percent)

    # Shared windows leave few pairs that are no links, so the final comparison may begin early.
    groups = linked_groups(buckets, confirm, may_link, least_gain=50)
    places = stage(
        lines.select("node", "doc_id", "row", "line_no")
        .join(groups.where("node <> component"), "node", "left")
        .select(F.coalesce("component", "node").alias("component"), "doc_id", "row", "line_no"),
        "line_places",
    )
    firsts = places.groupBy("component").agg(
        F.min(F.struct("doc_id", "row", "line_no")).alias("first"), F.count(F.lit(1)).alias("n")
    )
    repeated = places.join(firsts.where("n > 1"), "component")
    return repeated.where(F.struct("doc_id", "row", "line_no") > F.col("first")).select("row", "line_no")


def drop_repeated_lines(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Take repeated lines out of the documents.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row per row of
    ``docs``: doc_id, n_lines, n_removed and text, the lines kept.  A NULL text stays NULL.  Rows may
    share a doc_id; rows equal in id and text count as one and lose the same lines.
    """
    removed = repeated_lines(docs, percent).groupBy("row").agg(F.collect_set("line_no").alias("removed"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), _row())
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed"))
    shortened = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    return rows.join(removed, "row", "left").select(
        "doc_id",
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(shortened).alias("text"),
    )
