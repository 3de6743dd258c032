"""Feed and dimension jobs: read a table folder, run one operator, write its
tables under a fresh folder in the shared folder, and return the result.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.operators import certificates as C
from slabstat.operators import dimensions as D
from slabstat.operators import feed as FD
from slabstat.operators import reports as R
from slabstat.session import new_store
from slabstat.sources.tables import read_table

SNAPSHOT_AS_OF = datetime(2024, 12, 30, tzinfo=timezone.utc)
UPSERT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _feed(spark, root) -> DataFrame:
    return read_table(spark, root, "grade_row_feed")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table and return a DataFrame over the written files, so later
    steps read the stored result instead of recomputing it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def grade_row_merge_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Fold the whole feed into card_grade_rows and store it with its
    quarantine of rejected rows."""
    store = store or new_store(spark, "card_grade_rows")
    rows, bad = FD.grade_row_merge(_feed(spark, root))
    bad.write.mode("overwrite").parquet(f"{store}/_quarantine")
    return write_table(rows, f"{store}/card_grade_rows")


def certificate_history_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write the dated versions of every certificate, and apart from them the
    feed rows that name none."""
    store = store or new_store(spark, "certificates")
    history, bad = C.certificate_history(_feed(spark, root))
    bad.write.mode("overwrite").parquet(f"{store}/_quarantine")
    return write_table(history, f"{store}/certificate_history.parquet")


def card_match_job(spark: SparkSession, root: str) -> DataFrame:
    return C.card_match(_feed(spark, root), read_table(spark, root, "categories"), read_table(spark, root, "cards"))


def core_load_job(spark: SparkSession, root: str, store: str | None = None,
                  as_of: datetime = UPSERT_AS_OF, found: DataFrame | None = None) -> DataFrame:
    """Derive the card dimension from the feed, and from cards ``found``
    elsewhere (sport, year, set_title, card_name), upsert it into the four core
    tables (stable ids, parent ids filled) and write them. Returns the
    distinct card keys with their card_uid."""
    store = store or new_store(spark, "core")
    feed = _feed(spark, root)
    keys, bad = FD.card_keys(feed if found is None else feed.unionByName(found, allowMissingColumns=True))
    keys = write_table(keys, f"{store}/_card_keys")
    bad.write.mode("overwrite").parquet(f"{store}/_quarantine")
    tables = D.load_core(keys, *[read_table(spark, root, n) for n in
                                 ("categories", "years", "sets", "cards")], as_of)
    for name, df in zip(("categories", "years", "sets", "cards"), tables):
        df.write.mode("overwrite").parquet(f"{store}/{name}.parquet")
    return keys


def snapshot_build_job(spark: SparkSession, root: str, store: str | None = None,
                       as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Build one snapshot from the feed as of a time: append a complete
    snapshots row at ``as_of`` and write its populations rows, keyed by the
    grade whose value matches (the least id among grades of that value; a
    value no grade has is added as a new grade)."""
    store = store or new_store(spark, "snapshot")
    counts = write_table(FD.snapshot_counts(_feed(spark, root), as_of), f"{store}/_counts")
    snapshots = read_table(spark, root, "snapshots")
    known = snapshots.filter(F.col("captured_at") == F.lit(as_of)).agg(F.min("id")).first()[0]
    snap_id = F.lit(known) if known is not None else D.stable_id(F.lit("snapshot"), F.lit(as_of).cast("string"))
    new_snap = (spark.range(0 if known is not None else 1).select(snap_id.alias("id"), F.lit(as_of).cast("timestamp").alias("captured_at"),
                                      F.lit("feed").alias("source"), F.lit(True).alias("is_complete")))
    snapshots.unionByName(new_snap).write.mode("overwrite").parquet(f"{store}/snapshots.parquet")
    grades = read_table(spark, root, "grades")
    by_value = grades.filter(F.col("grade_value").isNotNull()).groupBy("grade_value").agg(
        F.min("id").alias("grade_id"))
    missing = (counts.select("grade_value").distinct().join(by_value, "grade_value", "left_anti")
               .select(D.stable_id(F.lit("grade"), F.col("grade_value")).alias("id"),
                       F.col("grade_value").cast("string").alias("grade_label"), "grade_value",
                       F.lit(True).alias("is_active")))
    all_grades = grades.unionByName(missing)
    all_grades.write.mode("overwrite").parquet(f"{store}/grades.parquet")
    gid = all_grades.filter(F.col("grade_value").isNotNull()).groupBy("grade_value").agg(
        F.min("id").alias("grade_id"))
    pops = (counts.join(F.broadcast(gid), "grade_value")
            .select(F.lit(snap_id).alias("snapshot_id"), "card_uid", "grade_id", "count",
                    "total_graded"))
    # One partition per snapshot: a repeated run replaces its own rows only.
    (pops.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_id").parquet(f"{store}/populations.parquet"))
    return counts


def grade_values_job(spark: SparkSession, root: str) -> DataFrame:
    return FD.grade_values(_feed(spark, root))


def approx_cert_count_job(spark: SparkSession, root: str) -> DataFrame:
    return FD.approx_cert_count(_feed(spark, root))


def approx_population_quantiles_job(spark: SparkSession, root: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of counts per grade label in
    the latest snapshot; rank error at most n / accuracy."""
    pops = R.latest_snapshot(read_table(spark, root, "populations"),
                             read_table(spark, root, "snapshots"))
    grades = F.broadcast(read_table(spark, root, "grades")
                         .select(F.col("id").alias("grade_id"), "grade_label"))
    return (pops.join(grades, "grade_id").groupBy("grade_label")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("count", 0.5, accuracy).alias("approx_median"),
                 F.percentile_approx("count", 0.9, accuracy).alias("approx_p90")))


def scope_filter_job(spark: SparkSession, root: str, sports=("Baseball", "Hockey"), years=(),
                     sets=(), cards=()) -> DataFrame:
    return (FD.scope_filter(_feed(spark, root), sports, years, sets, cards)
            .select("batch_id", "pos", "sport", "year", "set_title", "card_name", "cert_number"))


def population_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return FD.population_forecast(*[read_table(spark, root, n)
                                    for n in ("populations", "snapshots", "grades")])


def years_index_job(spark: SparkSession, root: str) -> DataFrame:
    return FD.years_index(_feed(spark, root)).select("sport", "year", "year_url", "discovered_at",
                                                      "is_active")


def sets_per_year_job(spark: SparkSession, root: str) -> DataFrame:
    return FD.sets_per_year(_feed(spark, root)).select("sport", "year", "set_title", "year_url",
                                                        "set_urls", "discovered_at")


def cards_per_set_job(spark: SparkSession, root: str) -> DataFrame:
    return FD.cards_per_set(_feed(spark, root)).select("sport", "year", "set_title", "card_name",
                                                        "set_url", "card_urls", "discovered_at")


def resolve_ids_job(spark: SparkSession, root: str) -> DataFrame:
    keys, _ = FD.card_keys(_feed(spark, root))
    return D.resolve_ids(keys, read_table(spark, root, "cards"))


def upsert_categories_job(spark: SparkSession, root: str, as_of: datetime = UPSERT_AS_OF) -> DataFrame:
    """Upsert the sports the feed names into categories."""
    sports = _feed(spark, root).select(F.col("sport").alias("name"))
    out = D.upsert_categories(read_table(spark, root, "categories"), sports, as_of)
    return out.select("name", "image_url", "description", "is_active", "updated_at", "created_at")


def upsert_years_job(spark: SparkSession, root: str, as_of: datetime = UPSERT_AS_OF) -> DataFrame:
    """Upsert the (sport, year) pairs the feed names into years."""
    categories = read_table(spark, root, "categories")
    pairs = D.pairs_from_feed(_feed(spark, root), categories)
    out = D.upsert_years(read_table(spark, root, "years"), pairs, as_of)
    return out.select("category_id", "year", "is_active", "updated_at", "created_at")


def cascade_delete_job(spark: SparkSession, root: str, sport: str = "Golf",
                       store: str | None = None) -> DataFrame:
    """Delete a sport and everything below it; write each table without its
    doomed rows and report rows before, deleted and after per table."""
    store = store or new_store(spark, "cascade")
    names = ("categories", "years", "sets", "cards", "populations")
    before = [read_table(spark, root, n) for n in names]
    after = D.cascade_delete(*before, sport=sport)
    parts = []
    for name, b, a in zip(names, before, after):
        a.write.mode("overwrite").parquet(f"{store}/{name}.parquet")
        kept = spark.read.parquet(f"{store}/{name}.parquet")
        parts.append(b.select(F.lit(name).alias("table_name"), F.lit(1).alias("_b"),
                              F.lit(0).alias("_a")))
        parts.append(kept.select(F.lit(name).alias("table_name"), F.lit(0).alias("_b"),
                                 F.lit(1).alias("_a")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = rows.groupBy("table_name").agg(F.sum("_b").cast("bigint").alias("rows_before"),
                                            F.sum("_a").cast("bigint").alias("rows_after"))
    return counts.select("table_name", "rows_before",
                         (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"),
                         "rows_after")


def active_cards_job(spark: SparkSession, root: str) -> DataFrame:
    return D.active_rows(read_table(spark, root, "cards")).select("id", "card_uid", "player", "set_id")


def insert_if_absent_job(spark: SparkSession, root: str, as_of: datetime = UPSERT_AS_OF) -> DataFrame:
    """Seed the lower-case sports and the seven grades, adding only names not
    already present; one row per category name, then per grade label."""
    cats, grades = read_table(spark, root, "categories"), read_table(spark, root, "grades")
    new_cats, new_grades = D.insert_seeds(cats, grades, as_of)
    old_c = cats.select("name").distinct().withColumn("_old", F.lit(True))
    old_g = grades.select(F.col("grade_label").alias("name")).distinct().withColumn("_old", F.lit(True))
    c = (new_cats.select(F.lit("category").alias("kind"), "name", "is_active")
         .join(old_c, "name", "left"))
    g = (new_grades.select(F.lit("grade").alias("kind"), F.col("grade_label").alias("name"), "is_active")
         .join(old_g, "name", "left"))
    return (c.unionByName(g)
            .select("kind", "name", F.col("_old").isNull().alias("inserted"), "is_active"))
