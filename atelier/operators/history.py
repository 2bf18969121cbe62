"""Every version of a dimension row, with the time it was valid (type 2 history).

The current versions are one table, of the dimension's size.  The versions that a load
ends are a table of that load's own, so that old versions are never read or written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier import schemas
from atelier.functions import columns as C
from atelier.operators.consolidate import dimension_rows
from atelier.operators.upsert import upsert
from atelier.session import ts_lit
from atelier.sources.tables import write_table


def load_versions(
    current: DataFrame, batch: DataFrame, table: str, batch_micros: int, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Apply a batch to the current versions; writes and returns the new current versions and the ended ones.

    ``current`` has the columns of the dimension, ``load_dttm`` being the start of the version.
    Ended versions have ``valid_to`` besides.  Only a batch row with other attributes (NULL equal
    to NULL) starts a version; a version that began with this very batch is replaced, so that a
    repeated load adds nothing.  Batches come in order of time.
    """
    spec = schemas.DIMENSIONS[table]
    merged = write_table(
        upsert(current, dimension_rows(batch, table), spec["keys"], spec["updates"], spec["id"], batch_micros, touch="changed"),
        f"{out_dir}/{table}",
    )
    started = merged.where(F.col("load_dttm") == ts_lit(batch_micros)).select(spec["id"])
    ended = current.where(F.col("load_dttm") < ts_lit(batch_micros)).join(started, spec["id"], "left_semi")
    ended = ended.select(*current.columns, ts_lit(batch_micros).alias("valid_to"))
    return merged, write_table(ended, f"{out_dir}/{table}_ended")


def version_rows(versions: DataFrame, table: str) -> DataFrame:
    """Versions of any dimension in one form: entity, id, key_parts, attributes, valid_from, valid_to."""
    spec = schemas.DIMENSIONS[table]
    valid_to = F.col("valid_to") if "valid_to" in versions.columns else F.lit(None).cast("timestamp")
    return versions.select(
        F.lit(table.removeprefix("d_")).alias("entity"),
        F.col(spec["id"]).alias("id"),
        C.key_parts(spec["keys"]).alias("key_parts"),
        C.key_parts(spec["updates"]).alias("attributes"),
        F.col("load_dttm").alias("valid_from"),
        valid_to.alias("valid_to"),
    )
