"""Keyed merges with a per-column update policy.

Parquet tables have no MERGE, so a merge is a function
``(target, batch) -> new target``:

1. the batch is reduced to one row per key, using an explicit ordering
   column ``seq`` (later rows win), with map-side partial aggregation so a
   hot key never gathers its raw rows in one task;
2. the reduced batch is full-outer-joined to the target on the key with
   NULL-safe equality (NULL key parts match NULL);
3. each column takes its value according to its policy.

Policies:
    overwrite  the batch value wins on a match, even NULL (last row)
    coalesce   the batch value wins unless NULL (last non-NULL row)
    keep       set on insert, never changed (first row)
    touch      set to ``as_of`` for every key the batch names
    track      set to ``as_of`` on insert and when some value really changed

Columns the batch does not supply keep their stored value on a match and get
their insert default (NULL unless given) on insert; with ``replace=True`` a
matched row is rebuilt from the batch and defaults instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OVERWRITE, COALESCE, KEEP, TOUCH, TRACK = "overwrite", "coalesce", "keep", "touch", "track"


def reduce_batch(batch: DataFrame, key: Sequence[str], seq: Column | str | None,
                 policies: Mapping[str, str] | None = None,
                 default: str = OVERWRITE) -> DataFrame:
    """One row per key: the last row's values (or the last non-NULL value for
    coalesce columns, the first row's for keep columns). Without ``seq`` the
    batch must already hold one row per key."""
    policies = policies or {}
    cols = [c for c in batch.columns if c not in key]
    if seq is None:
        return batch
    s = F.col(seq) if isinstance(seq, str) else seq
    aggs = []
    for c in cols:
        p = policies.get(c, default)
        if p == COALESCE:
            aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), s)).alias(c))
        elif p == KEEP:
            aggs.append(F.min_by(F.col(c), s).alias(c))
        else:
            aggs.append(F.max_by(F.col(c), s).alias(c))
    if not aggs:
        return batch.select(*key).distinct()
    return batch.groupBy(*key).agg(*aggs)


def merge(target: DataFrame, batch: DataFrame, key: Sequence[str],
          policies: Mapping[str, str] | None = None, *, default: str = OVERWRITE,
          seq: Column | str | None = None, as_of=None,
          insert_defaults: Mapping[str, Column] | None = None,
          replace: bool = False) -> DataFrame:
    """Merge ``batch`` into ``target`` by ``key``; returns the new target with
    the target's columns in order. Batch columns unknown to the target are
    ignored."""
    policies = dict(policies or {})
    insert_defaults = dict(insert_defaults or {})
    key = list(key)
    supplied = [c for c in batch.columns if c in target.columns and c not in key]
    if seq is not None:
        seq_name = "__seq"
        b = batch.withColumn(seq_name, F.col(seq) if isinstance(seq, str) else seq)
        reduced = reduce_batch(b.select(*key, *supplied, seq_name), key, seq_name, policies, default)
    else:
        reduced = batch.select(*key, *supplied)
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in target.columns]).withColumn("__in_t", F.lit(True))
    b = reduced.select(*[F.col(c).alias(f"b__{c}") for c in reduced.columns]).withColumn("__in_b", F.lit(True))
    cond = None
    for k in key:
        e = F.col(f"t__{k}").eqNullSafe(F.col(f"b__{k}"))
        cond = e if cond is None else cond & e
    j = t.join(b, cond, "full_outer")
    in_t = F.coalesce(F.col("__in_t"), F.lit(False))
    in_b = F.coalesce(F.col("__in_b"), F.lit(False))
    as_of_col = F.lit(as_of) if as_of is not None and not isinstance(as_of, Column) else as_of

    def new_value(c: str) -> Column:
        tc = F.col(f"t__{c}")
        p = policies.get(c, default)
        if p == TOUCH:
            return F.when(in_b, as_of_col).otherwise(tc)
        if c in supplied:
            bc = F.col(f"b__{c}")
            if p == KEEP:
                return F.when(in_t, tc).otherwise(bc)
            if p == COALESCE and not replace:
                return F.when(in_b, F.coalesce(bc, tc)).otherwise(tc)
            return F.when(in_b, bc).otherwise(tc)
        dflt = insert_defaults.get(c, F.lit(None))
        if replace:
            return F.when(in_b, dflt).otherwise(tc)
        return F.when(in_t, tc).otherwise(dflt)

    out_cols = {}
    for c in target.columns:
        if c in key:
            out_cols[c] = F.coalesce(F.col(f"t__{c}"), F.col(f"b__{c}"))
        elif policies.get(c) == TRACK:
            continue
        else:
            out_cols[c] = new_value(c)
    tracked = [c for c in target.columns if policies.get(c) == TRACK]
    if tracked:
        value_cols = [c for c in target.columns if c not in key and c not in tracked]
        changed = F.lit(False)
        for c in value_cols:
            changed = changed | ~out_cols[c].eqNullSafe(F.col(f"t__{c}"))
        for c in tracked:
            out_cols[c] = (F.when(~in_t, as_of_col).when(in_b & changed, as_of_col)
                           .otherwise(F.col(f"t__{c}")))
    return j.select(*[out_cols[c].cast(target.schema[c].dataType).alias(c) for c in target.columns])


def insert_if_absent(target: DataFrame, batch: DataFrame, key: Sequence[str],
                     insert_defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Add only batch rows whose key is not yet in the target; existing rows
    never change."""
    new = batch.join(target.select(*key), list(key), "left_anti")
    for c in target.columns:
        if c not in new.columns:
            new = new.withColumn(c, (insert_defaults or {}).get(c, F.lit(None)))
    new = new.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns])
    return target.unionByName(new)
