"""Mixing sources to target weights by entropy balancing.

Each source should give a set number of words.  Among all rates at which its documents
could be taken, none above a most, entropy balancing picks those closest to taking every
document once that meet this one constraint.  The solution is an exponential tilt,
rate = min(most, exp(tilt * relative length)): a source that should give less gives up its long
documents first, one that should give more repeats them first.  The tilt minimises a convex
function; Newton's method finds it for all sources at once, and halves the range that must
hold it wherever a step would leave this range.  Documents of one source and length have one
rate, so each step sums a table of lengths instead of the documents.  The rates are then
rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.numbering import number_within
from atelier.session import stage

WORD = r"[^\x20\x09-\x0D]+"
MOST_STEPS = 100
EXACT_ENOUGH = 1e-9


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """Add ``target`` to rows (source, source_size): a share of all words by weight.

    The weights repeat over the sources in code point order, NULL last.  No target exceeds
    ``most`` times its source's words; what is over goes to the others by weight.  That is
    one common level of words per unit of weight, up to which every source is filled: the
    highest that results from filling the sources with the least room first.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    room = F.col("source_size") * F.lit(float(most))
    by_room = Window.orderBy(room / F.col("_weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(room).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - full) / open_weight
    return (
        weighted.withColumn("_level", level)
        .withColumn("target", F.least(room, F.max("_level").over(everything) * F.col("_weight")))
        .drop("_weight", "_level")
    )


def balance(lengths: DataFrame, most: float = 3) -> DataFrame:
    """Add ``rate`` to rows (source_key, size, documents, source_size, source_documents, target).

    Targets are above zero and at most ``most`` times the source's size.  Documents without
    words have rate 1.  Raises an error if the words of any source do not settle at its target.
    """
    length = F.col("size") * F.col("source_documents") / F.col("source_size")
    table = stage(
        lengths.where("size > 0").select(
            "source_key", "documents", length.alias("x"), (F.col("target") / F.col("source_size")).alias("ratio")
        ),
        "lengths",
    )
    shortest = F.min("x")
    state = (
        table.groupBy("source_key")
        .agg(
            (F.sum(F.col("documents") * F.col("x")) * F.first("ratio")).alias("wanted"),
            F.first("ratio").alias("ratio"),
            F.least(F.lit(0.0), F.ln(F.first("ratio")) / shortest).alias("low"),
            F.when(F.first("ratio") > 1, F.log(F.lit(float(most))) / shortest).otherwise(0.0).alias("high"),
        )
        .select("source_key", "wanted", "low", "high", F.when(F.col("ratio") >= most, F.col("high")).otherwise(0.0).alias("tilt"))
    )
    rate = F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("x")))
    words = F.col("documents") * rate * F.col("x")
    state = stage(state, "tilt")
    for _ in range(MOST_STEPS):
        sums = (
            table.join(state.select("source_key", "tilt"), "source_key")
            .groupBy("source_key")
            .agg(F.sum(words).alias("words"), F.sum(F.when(rate < most, words * F.col("x"))).alias("slope"))
        )
        over = F.col("words") / F.col("wanted")
        settled = F.abs(over - 1) <= EXACT_ENOUGH
        newton = F.col("tilt") - F.ln(over) * F.col("words") / F.nullif(F.col("slope"), F.lit(0.0))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        state = stage(
            state.drop("settled")
            .join(sums, "source_key")
            .withColumn("low", F.when(over < 1, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(over > 1, F.col("tilt")).otherwise(F.col("high")))
            .select(
                "source_key",
                "wanted",
                "low",
                "high",
                F.when(settled, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"),
                settled.alias("settled"),
            ),
            "tilt",
        )
        if state.where("NOT settled").isEmpty():
            break
    else:
        raise ArithmeticError(f"The mix did not settle at its targets in {MOST_STEPS} steps")
    tilted = F.least(F.lit(float(most)), F.exp(F.col("tilt") * length))
    rated = lengths.join(state.select("source_key", "tilt"), "source_key", "left")
    return rated.withColumn("rate", F.when(F.col("size") > 0, tilted).otherwise(1.0)).drop("tilt")


def whole_copies(rated: DataFrame, most: int = 3) -> DataFrame:
    """Add ``copies``, the copies taken of all documents of a source and length together.

    From the longest documents to the shortest, the running total of copies follows that of
    the rates, so a source misses its words by less than one long document.  Then single
    copies of the longest documents that still fit into what is missing, or over, are added
    or taken away, until not even the shortest fits.
    """
    down = Window.partitionBy("source_key").orderBy(F.desc("size"))
    expected = F.col("rate") * F.col("documents")
    running = rated.withColumn("_upto", F.round(F.sum(expected).over(down)))
    cells = running.withColumn("copies", (F.col("_upto") - F.lag("_upto", 1, 0.0).over(down)).cast("long")).drop("_upto")
    cells = stage(cells.withColumn("copies", F.least("copies", F.col("documents") * most)), "copies")
    while True:
        missing = cells.groupBy("source_key").agg(
            (F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing")
        )
        beside = cells.join(missing, "source_key")
        room = F.when(F.col("missing") > 0, F.col("documents") * most - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (room > 0) & (F.col("size") <= F.abs("missing"))
        changes = (
            beside.where(fits)
            .groupBy("source_key")
            .agg(F.max(F.struct("size", room.alias("room"), "missing")).alias("best"))
            .select(
                "source_key",
                F.col("best.size").alias("size"),
                (
                    F.signum("best.missing")
                    * F.least(F.col("best.room"), F.floor(F.abs("best.missing") / F.col("best.size")))
                ).cast("long").alias("change"),
            )
        )
        changes = stage(changes, "copy_changes")
        if changes.isEmpty():
            return cells
        cells = stage(
            cells.join(changes, ["source_key", "size"], "left")
            .withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0)))
            .drop("change"),
            "copies",
        )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Decide how often to take every document so that each source comes near its target.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.  Returns one
    row per row of ``docs``: doc_id, size (words; 0 for a NULL text), source_size, target,
    taken (words, repeats counted) and copies (0 to ``most``).  Documents without words are
    taken once and count for nothing.  NULL is a source like any other.
    """
    sized = stage(
        docs.select(
            "doc_id",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.col("source").cast("string").alias("source"),
        ).withColumn("source_key", F.xxhash64(F.col("source").isNull(), F.col("source"))),
        "sized_documents",
    )
    lengths = stage(
        sized.groupBy("source", "source_key", "size").agg(F.count(F.lit(1)).alias("documents")), "source_lengths"
    )
    sources = lengths.groupBy("source", "source_key").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size"), F.sum("documents").alias("source_documents")
    )
    targets = stage(source_targets(sources, weights, most).drop("source"), "source_targets")
    cells = whole_copies(balance(lengths.drop("source").join(targets, "source_key"), most), most)
    numbered = number_within(
        sized.withColumn("_turn", F.xxhash64("doc_id")), ["source_key", "size"], ["_turn", "doc_id"], "_number"
    )
    every, extra = F.floor(F.col("copies") / F.col("documents")), F.col("copies") % F.col("documents")
    copies = F.when(F.col("size") == 0, 1).otherwise(every + (F.col("_number") < extra).cast("long")).cast("long")
    return numbered.join(cells, ["source_key", "size"]).select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies")
    )
