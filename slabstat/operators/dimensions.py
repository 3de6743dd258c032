"""Core dimension upserts: categories, years, sets, cards, with stable ids.

Ids derive from natural keys (first 15 hex digits of an md5), so the same key
gets the same id in every run and on every executor, and a child can carry
its parent's id without a round trip. Existing rows keep their stored ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slabstat.functions.columns import four_digit_year, id_from_hex
from slabstat.operators.merge import COALESCE, KEEP, OVERWRITE, TOUCH, merge

IMAGE_BASE = "https://img.grading.example/sport/"


def stable_id(*cols) -> Column:
    """64-bit id of a natural key: first 15 hex digits of md5 of its JSON."""
    return id_from_hex(F.md5(F.to_json(F.array(*[F.col(c).cast("string") if isinstance(c, str)
                                                  else c.cast("string") for c in cols]))))


def resolve_ids(keys: DataFrame, cards: DataFrame) -> DataFrame:
    """Give each card_uid a stable id: the stored cards.id where the card
    exists (the least one if the uid is stored twice), else the integer of the
    uid's first 15 hex digits."""
    stored = cards.groupBy("card_uid").agg(F.min("id").alias("_stored"))
    return (keys.select("card_uid").distinct()
            .join(stored, "card_uid", "left")
            .select("card_uid", F.coalesce("_stored", id_from_hex("card_uid")).alias("id"),
                    F.col("_stored").isNull().alias("is_new")))


def upsert_categories(categories: DataFrame, sports: DataFrame, as_of) -> DataFrame:
    """Upsert sport names (exact text) into categories: a match gets the
    batch image_url and a touched updated_at; a new name is inserted active
    with created_at = updated_at = as_of."""
    batch = (sports.select("name").distinct()
             .withColumn("image_url", F.concat(F.lit(IMAGE_BASE), F.lower("name"), F.lit(".png")))
             .withColumn("id", stable_id(F.lit("category"), F.col("name"))))
    return merge(categories, batch, ["name"],
                 {"id": KEEP, "image_url": OVERWRITE, "updated_at": TOUCH},
                 as_of=as_of,
                 insert_defaults={"is_active": F.lit(True), "created_at": F.lit(as_of)})


def upsert_years(years: DataFrame, pairs: DataFrame, as_of) -> DataFrame:
    """Upsert (category_id, year) pairs, touching updated_at only."""
    batch = (pairs.select("category_id", "year").distinct()
             .withColumn("id", stable_id(F.lit("year"), F.col("category_id"), F.col("year"))))
    return merge(years, batch, ["category_id", "year"], {"id": KEEP, "updated_at": TOUCH},
                 as_of=as_of,
                 insert_defaults={"is_active": F.lit(True), "created_at": F.lit(as_of)})


def upsert_sets(sets: DataFrame, batch: DataFrame, as_of, counts: str = COALESCE) -> DataFrame:
    """Upsert sets by (year_id, set_name): the stored category is kept, the
    two counts coalesce (a NULL never replaces a stored count; pass
    ``counts='overwrite'`` for the bulk behaviour) and updated_at is touched."""
    return merge(sets, batch, ["year_id", "set_name"],
                 {"id": KEEP, "category_id": KEEP, "num_sets": counts, "total_items": counts,
                  "updated_at": TOUCH},
                 as_of=as_of,
                 insert_defaults={"is_active": F.lit(True), "created_at": F.lit(as_of)})


def upsert_cards(cards: DataFrame, batch: DataFrame, as_of) -> DataFrame:
    """Upsert cards by card_uid: every attribute the batch supplies is
    overwritten, NULLs included; id is kept; updated_at touched."""
    return merge(cards, batch, ["card_uid"], {"id": KEEP, "updated_at": TOUCH}, as_of=as_of,
                 insert_defaults={"is_active": F.lit(True), "created_at": F.lit(as_of)})


def load_core(card_keys: DataFrame, categories: DataFrame, years: DataFrame, sets: DataFrame,
              cards: DataFrame, as_of) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Upsert the card dimension (sport, year, set, card names with card_uid)
    into the four core tables, filling parent ids from the upserted parents.
    Card names of the form ``Player #Number`` give player and card_number."""
    new_categories = upsert_categories(categories, card_keys.select(F.col("sport").alias("name")),
                                       as_of)
    cat_ids = new_categories.groupBy("name").agg(F.min("id").alias("category_id"))
    with_cat = card_keys.join(cat_ids.withColumnRenamed("name", "sport"), "sport")
    new_years = upsert_years(years, with_cat.select("category_id", "year"), as_of)
    year_ids = new_years.groupBy("category_id", "year").agg(F.min("id").alias("year_id"))
    with_year = with_cat.join(year_ids, ["category_id", "year"])
    set_batch = (with_year.select("category_id", "year_id", F.col("set_title").alias("set_name"))
                 .distinct()
                 .withColumn("id", stable_id(F.lit("set"), F.col("year_id"), F.col("set_name"))))
    new_sets = upsert_sets(sets, set_batch, as_of)
    set_ids = new_sets.groupBy("year_id", "set_name").agg(F.min("id").alias("set_id"))
    with_set = with_year.join(set_ids.withColumnRenamed("set_name", "set_title"),
                              ["year_id", "set_title"])
    parsed = F.regexp_extract("card_name", r"^(.*) #([^#]*)$", 2)
    card_batch = with_set.select(
        "card_uid", "category_id", "year_id", "set_id",
        F.when(parsed != "", parsed).alias("card_number"),
        F.when(parsed != "", F.regexp_extract("card_name", r"^(.*) #([^#]*)$", 1))
        .otherwise(F.col("card_name")).alias("player"),
        id_from_hex("card_uid").alias("id"))
    new_cards = upsert_cards(cards, card_batch, as_of)
    return new_categories, new_years, new_sets, new_cards


def pairs_from_feed(feed: DataFrame, categories: DataFrame) -> DataFrame:
    """(category_id, year) pairs named by the feed: four-digit years in
    1800-2100 under a category whose name equals the feed sport exactly."""
    y = four_digit_year("year")
    return (feed.select(F.col("sport").alias("name"), y.alias("year")).filter(F.col("year").isNotNull())
            .distinct()
            .join(categories.select("name", F.col("id").alias("category_id")), "name")
            .select("category_id", "year").distinct())


def cascade_delete(categories: DataFrame, years: DataFrame, sets: DataFrame, cards: DataFrame,
                   populations: DataFrame, sport: str):
    """Delete a sport and everything below it along the foreign keys.

    Doomed: the category rows named ``sport``; years under them; sets under a
    doomed category or year; cards under a doomed category, year or set;
    populations rows of doomed cards. Rows already orphaned stay. Returns the
    five new tables. Each doomed key set is found with a semi join and removed
    with an anti join, parents first."""
    d_cat = categories.filter(F.col("name") == sport).select(F.col("id").alias("category_id")).distinct()
    d_year = (years.join(d_cat, "category_id", "left_semi")
              .select(F.col("id").alias("year_id")).distinct())
    d_set = (sets.join(d_cat, "category_id", "left_semi")
             .unionByName(sets.join(d_year, "year_id", "left_semi"))
             .select(F.col("id").alias("set_id")).distinct())
    doomed_card = (cards.join(d_cat, "category_id", "left_semi")
                   .unionByName(cards.join(d_year, "year_id", "left_semi"))
                   .unionByName(cards.join(d_set, "set_id", "left_semi")))
    d_uid = doomed_card.select("card_uid").distinct()
    new_categories = categories.filter(~(F.col("name") == sport))
    new_years = years.join(d_cat, "category_id", "left_anti")
    new_sets = (sets.join(d_cat, "category_id", "left_anti")
                .join(d_year, "year_id", "left_anti"))
    new_cards = (cards.join(d_cat, "category_id", "left_anti")
                 .join(d_year, "year_id", "left_anti")
                 .join(d_set, "set_id", "left_anti"))
    new_pops = populations.join(d_uid, "card_uid", "left_anti")
    return new_categories, new_years, new_sets, new_cards, new_pops


def soft_delete(cards: DataFrame, ids: DataFrame, as_of) -> DataFrame:
    """Deactivate the listed card ids without removing rows; updated_at moves
    only where is_active changed."""
    listed = ids.select(F.col("id").alias("_id")).distinct().withColumn("_listed", F.lit(True))
    j = cards.join(listed, cards.id == listed._id, "left")
    hit = F.coalesce(F.col("_listed"), F.lit(False))
    changed = hit & F.col("is_active")
    return j.select(*[(F.when(hit, F.lit(False)).otherwise(F.col("is_active")).alias(c)
                       if c == "is_active"
                       else F.when(changed, F.lit(as_of).cast("timestamp")).otherwise(F.col(c)).alias(c)
                       if c == "updated_at" else F.col(c)) for c in cards.columns])


def active_rows(df: DataFrame) -> DataFrame:
    """Hide soft-deleted rows."""
    return df.filter(F.col("is_active"))


def upsert_totals(target: DataFrame, batch: DataFrame, key: str, as_of) -> DataFrame:
    """Upsert stored totals: each value coalesces (a NULL never replaces a
    stored value) and last_updated moves only when some value really changes."""
    from slabstat.operators.merge import TRACK
    values = [c for c in target.columns if c not in (key, "last_updated")]
    return merge(target, batch, [key], {**{c: COALESCE for c in values}, "last_updated": TRACK},
                 as_of=as_of)


def upsert_totals_rollups(target: DataFrame, batch: DataFrame, seq: str, as_of) -> DataFrame:
    """Upsert rollup rows keyed by (scope, sport, year, set_title, card_name)
    with NULL parts matching NULL; the last batch row of a key wins, NULL
    metrics are stored as an empty map, computed_at is touched."""
    key = ["scope", "sport", "year", "set_title", "card_name"]
    merged = merge(target, batch, key, {"computed_at": TOUCH}, seq=seq, as_of=as_of)
    return merged.withColumn("metrics", F.coalesce(
        "metrics", F.create_map().cast("map<string,double>")))


SEED_SPORTS = ["baseball", "football", "basketball", "hockey", "soccer"]
SEED_GRADES = ["10.0", "9.5", "9.0", "8.5", "8.0", "7.5", "7.0"]


def insert_seeds(categories: DataFrame, grades: DataFrame, as_of):
    """Insert the seed sports and grades whose name is not yet present
    (compared exactly); existing rows never change. Returns the new tables."""
    from slabstat.operators.merge import insert_if_absent
    spark = categories.sparkSession
    sports = (spark.createDataFrame([(s,) for s in SEED_SPORTS], "name string")
              .withColumn("id", stable_id(F.lit("category"), F.col("name"))))
    seed_grades = (spark.createDataFrame([(g,) for g in SEED_GRADES], "grade_label string")
                   .withColumn("grade_value", F.col("grade_label").cast("decimal(3,1)"))
                   .withColumn("id", stable_id(F.lit("grade"), F.col("grade_label"))))
    ts = F.lit(as_of).cast("timestamp")
    new_cats = insert_if_absent(categories, sports, ["name"],
                                {"is_active": F.lit(True), "updated_at": ts, "created_at": ts})
    new_grades = insert_if_absent(grades, seed_grades, ["grade_label"], {"is_active": F.lit(True)})
    return new_cats, new_grades


# DuckDB statements of the results over the tables registered as views.
_AS_OF_SQL = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
ACTIVE_CARDS_SQL = "SELECT id, card_uid, player, set_id FROM cards WHERE is_active"
UPSERT_CATEGORIES_SQL = """
WITH b AS (SELECT DISTINCT sport AS name FROM grade_row_feed)
SELECT coalesce(c.name, b.name) AS name,
       CASE WHEN b.name IS NOT NULL THEN 'https://img.grading.example/sport/' || lower(b.name) || '.png'
            ELSE c.image_url END AS image_url,
       c.description,
       CASE WHEN c.name IS NULL THEN true ELSE c.is_active END AS is_active,
       CASE WHEN b.name IS NOT NULL THEN """ + _AS_OF_SQL + """ ELSE c.updated_at END AS updated_at,
       CASE WHEN c.name IS NULL THEN """ + _AS_OF_SQL + """ ELSE c.created_at END AS created_at
FROM categories c FULL OUTER JOIN b ON c.name = b.name
"""
UPSERT_YEARS_SQL = """
WITH p AS (
  SELECT DISTINCT c.id AS category_id, CAST(f.year AS INTEGER) AS year
  FROM grade_row_feed f JOIN categories c ON c.name = f.sport
  WHERE regexp_full_match(f.year, '[0-9]{4}') AND CAST(f.year AS INTEGER) BETWEEN 1800 AND 2100)
SELECT coalesce(y.category_id, p.category_id) AS category_id, coalesce(y.year, p.year) AS year,
       CASE WHEN y.category_id IS NULL THEN true ELSE y.is_active END AS is_active,
       CASE WHEN p.category_id IS NOT NULL THEN """ + _AS_OF_SQL + """ ELSE y.updated_at END AS updated_at,
       CASE WHEN y.category_id IS NULL THEN """ + _AS_OF_SQL + """ ELSE y.created_at END AS created_at
FROM years y FULL OUTER JOIN p ON y.category_id = p.category_id AND y.year = p.year
"""
INSERT_IF_ABSENT_SQL = """
WITH sc AS (SELECT unnest(['baseball', 'football', 'basketball', 'hockey', 'soccer']) AS name),
sg AS (SELECT unnest(['10.0', '9.5', '9.0', '8.5', '8.0', '7.5', '7.0']) AS name)
SELECT 'category' AS kind, name, false AS inserted, is_active FROM categories
UNION ALL SELECT 'category', name, true, true FROM sc WHERE name NOT IN (SELECT name FROM categories)
UNION ALL SELECT 'grade', grade_label, false, is_active FROM grades
UNION ALL SELECT 'grade', name, true, true FROM sg WHERE name NOT IN (SELECT grade_label FROM grades)
"""
CASCADE_DELETE_SQL = """
WITH dc AS (SELECT id FROM categories WHERE name = 'Golf'),
dy AS (SELECT id FROM years WHERE category_id IN (SELECT id FROM dc)),
ds AS (SELECT id FROM sets WHERE category_id IN (SELECT id FROM dc) OR year_id IN (SELECT id FROM dy)),
dk AS (SELECT card_uid FROM cards WHERE category_id IN (SELECT id FROM dc) OR year_id IN (SELECT id FROM dy)
       OR set_id IN (SELECT id FROM ds))
SELECT 'categories' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE name = 'Golf') AS rows_deleted, count(*) FILTER (WHERE name <> 'Golf') AS rows_after
FROM categories
UNION ALL SELECT 'years', count(*), count(*) FILTER (WHERE category_id IN (SELECT id FROM dc)),
       count(*) FILTER (WHERE category_id NOT IN (SELECT id FROM dc)) FROM years
UNION ALL SELECT 'sets', count(*), count(*) FILTER (WHERE id IN (SELECT id FROM ds) AND
       (category_id IN (SELECT id FROM dc) OR year_id IN (SELECT id FROM dy))),
       count(*) FILTER (WHERE NOT (category_id IN (SELECT id FROM dc) OR year_id IN (SELECT id FROM dy))) FROM sets
UNION ALL SELECT 'cards', count(*), count(*) FILTER (WHERE category_id IN (SELECT id FROM dc)
       OR year_id IN (SELECT id FROM dy) OR set_id IN (SELECT id FROM ds)),
       count(*) FILTER (WHERE NOT (category_id IN (SELECT id FROM dc) OR year_id IN (SELECT id FROM dy)
       OR set_id IN (SELECT id FROM ds))) FROM cards
UNION ALL SELECT 'populations', count(*), count(*) FILTER (WHERE card_uid IN (SELECT card_uid FROM dk)),
       count(*) FILTER (WHERE card_uid NOT IN (SELECT card_uid FROM dk)) FROM populations
"""
