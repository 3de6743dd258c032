"""Bringing tables written in an older layout up to the current columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slabstat.sources.tables import SPECS


def upgrade_defaults(as_of) -> dict[str, Column]:
    """Documented defaults of added columns: active rows, incomplete
    snapshots, timestamps at ``as_of``; anything else NULL."""
    ts = F.lit(as_of).cast("timestamp")
    return {"is_active": F.lit(True), "is_complete": F.lit(False), "created_at": ts,
            "updated_at": ts, "discovered_at": ts, "computed_at": ts, "last_updated": ts}


def upgrade(df: DataFrame, table: str, as_of, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Select the table's current columns: renamed and cast where present,
    missing ones filled with their defaults. Running it on its own output
    changes nothing."""
    renames = dict(renames or {})
    for old, new in renames.items():
        if old in df.columns and new not in df.columns:
            df = df.withColumnRenamed(old, new)
    defaults = upgrade_defaults(as_of)
    cols = []
    for f in SPECS[table].schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)
