"""Type-1 upserts on natural keys, with stable surrogate ids and load stamps.

``upsert`` replaces ``MERGE INTO`` for Parquet tables: target rows whose key is in
the batch take the batch's attributes (even NULL) and keep their id; batch keys not
in the target become new rows with new ids; every other target row passes
unchanged, NULL-keyed rows included (a NULL key part never matches).  Batch rows
with a NULL key part are not inserted: they could never be matched again and would
pile up with every load.

When a batch holds several attribute tuples for one key, the greatest tuple wins,
NULL lowest, so the result does not depend on the order rows arrive in.

Plan shape: the batch is first reduced to one winner per key (partial
aggregation, so a key repeated a million times costs one row per map task) and,
unless the batch is known to be large, staged.  When the winners are under the broadcast bound (a counted size), the target
is left-joined to them and they are anti-joined to the target's matched keys; both
joins broadcast them, so the target is streamed without a shuffle.  Otherwise both
sides shuffle on the keys, once: a full outer join, staged, gives the updated rows
and the new keys.  Only the new keys go through id assignment; the target is never collected
or funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions import columns as C
from atelier.operators.keys import assign_ids
from atelier.session import BROADCAST_ROW_LIMIT, broadcast_if_small, max_long, stage, ts_lit

_HIT = "_upsert_hit"
_HELD = "_upsert_held"


def _new(c: str) -> str:
    return f"_upsert_new_{c}"


def pick_winners(batch: DataFrame, keys: list[str], updates: list[str]) -> DataFrame:
    """One row per key holding the greatest update tuple (NULL lowest)."""
    winner = F.max(F.struct(*[F.col(c) for c in updates])).alias("_w")
    return batch.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in updates])


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: list[str],
    updates: list[str],
    id_col: str,
    batch_micros: int,
    touch: str = "always",
    stamp_col: str = "load_dttm",
    keep_greater_since: int | None = None,
    highest_id: int | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Upsert ``batch`` into ``target`` on ``keys``; returns the whole table after the upsert.

    ``touch='always'`` restamps every matched row; ``touch='changed'`` restamps a
    matched row only when an update column really changes (NULL equal to NULL).
    ``keep_greater_since`` (epoch microseconds) makes a matched row stamped at or
    after that time keep its own tuple when it is greater than the batch's, so that
    successive micro-batches of one stream resolve conflicts as a single batch would.
    ``highest_id`` is the highest id already given, for a target that is only a part of its table.
    ``batch_rows`` is the size of a batch in which few keys repeat: if it is above the broadcast bound,
    the winners go into the join as they leave their shuffle, neither stored nor shuffled again.
    """
    if touch not in ("always", "changed"):
        raise ValueError("touch must be 'always' or 'changed'")
    # A batch row with a NULL key part could never be matched again; it is not inserted.
    winners, small = pick_winners(batch.where(C.all_not_null(keys)), keys, updates), False
    if batch_rows is None or batch_rows <= BROADCAST_ROW_LIMIT:
        winners, small = broadcast_if_small(winners)
    stamp = ts_lit(batch_micros)
    incoming = winners.select(*keys, *[F.col(c).alias(_new(c)) for c in updates]).withColumn(_HIT, F.lit(True))
    if small:
        joined = target.join(F.broadcast(incoming), keys, "left")
    else:
        joined = target.withColumn(_HELD, F.lit(True)).join(incoming, keys, "full_outer")
    hit = F.col(_HIT).isNotNull()

    take_new = hit
    if keep_greater_since is not None:
        own = F.struct(*[F.col(c) for c in updates])
        theirs = F.struct(*[F.col(_new(c)).alias(c) for c in updates])
        mine_greater = F.array_max(F.array(own, theirs)).eqNullSafe(own) & C.any_differs(
            [(c, _new(c)) for c in updates]
        )
        take_new = hit & ~((F.col(stamp_col) >= ts_lit(keep_greater_since)) & mine_greater)

    if touch == "always":
        new_stamp = F.when(hit, stamp).otherwise(F.col(stamp_col))
    else:
        changed = C.any_differs([(c, _new(c)) for c in updates])
        new_stamp = F.when(take_new & changed, stamp).otherwise(F.col(stamp_col))

    def output(c: str):
        if c in updates:
            return F.when(take_new, F.col(_new(c))).otherwise(F.col(c)).alias(c)
        if c == stamp_col:
            return new_stamp.alias(c)
        return F.col(c)

    if small:
        updated = joined.select(*[output(c) for c in target.columns])
        # The target streams past the broadcast batch; only its matched keys come back.
        matched = target.select(*keys).join(F.broadcast(winners.select(*keys)), keys, "left_semi")
        new_keys = winners.join(matched, keys, "left_anti")
    else:
        merged = stage(joined.select(*[output(c) for c in target.columns], _HELD), "upserted")
        updated = merged.where(F.col(_HELD).isNotNull()).drop(_HELD)
        new_keys = merged.where(F.col(_HELD).isNull()).select(*keys, *updates)
    base = max_long(target, id_col) if highest_id is None else highest_id
    new_rows = assign_ids(new_keys, keys, id_col, base=base).withColumn(stamp_col, stamp)
    return updated.unionByName(new_rows.select(*target.columns))


def new_key_ids(target: DataFrame, batch_keys: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Ids for the distinct batch keys the target does not hold, above the target's highest id."""
    new_keys = batch_keys.select(*keys).distinct().join(target.select(*keys), keys, "left_anti")
    return assign_ids(new_keys, keys, id_col, base=max_long(target, id_col))
