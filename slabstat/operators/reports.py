"""Population reports: joins, aggregations, windows and sorts over the core tables.

Every report is a function of DataFrames. "Latest" means the populations rows
of the one snapshot with the greatest ``captured_at`` overall, complete or
not. The joins fan out to one row per card and grade, so every average is
over card-grade rows. Reports ignore ``is_active``.

Join strategy: ``grades``, ``snapshots``, ``categories`` and ``years`` are
bounded dimensions (tens to a few hundred rows, growing by one row a week or
a year), so they are broadcast. ``cards`` and ``sets`` grow with the data, so
their joins are left to adaptive execution, which broadcasts them only when
their measured size is under the threshold and otherwise shuffles.

Each report has DuckDB SQL beside it that states the same result over the
tables registered as views under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slabstat.functions.columns import month_label, month_start


def _b(df: DataFrame) -> DataFrame:
    """Broadcast a bounded dimension table."""
    return F.broadcast(df)


def latest_snapshot_ids(snapshots: DataFrame) -> DataFrame:
    """Ids of the snapshot(s) with the greatest captured_at (one row unless
    two snapshots share the instant)."""
    top = snapshots.agg(F.max("captured_at").alias("_max_ts"))
    return (snapshots.join(_b(top), snapshots.captured_at == top._max_ts)
            .select(F.col("id").alias("snapshot_id"), "captured_at"))


def latest_snapshot(populations: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Populations rows of the latest snapshot, unchanged (repeats and rows
    whose card or grade is missing included)."""
    return populations.join(_b(latest_snapshot_ids(snapshots).select("snapshot_id")),
                            "snapshot_id", "left_semi")


LATEST_SNAPSHOT_SQL = """
SELECT p.snapshot_id, p.card_uid, p.grade_id, p.count, p.total_graded
FROM populations p
WHERE p.snapshot_id IN (SELECT id FROM snapshots WHERE captured_at = (SELECT max(captured_at) FROM snapshots))
"""


def _grade_dim(grades: DataFrame) -> DataFrame:
    return _b(grades.select(F.col("id").alias("grade_id"), "grade_label"))


def _card_dim(cards: DataFrame, *extra: str) -> DataFrame:
    return cards.select("card_uid", F.col("id").alias("card_id"), "set_id", "year_id",
                        "category_id", *extra)


def _set_dim(sets: DataFrame) -> DataFrame:
    return sets.select(F.col("id").alias("set_id"), "set_name",
                       F.col("year_id").alias("set_year_id"),
                       F.col("category_id").alias("set_category_id"))


def _year_dim(years: DataFrame, id_col: str = "year_id") -> DataFrame:
    return _b(years.select(F.col("id").alias(id_col), "year",
                           F.col("category_id").alias("year_category_id")))


def _sport_dim(categories: DataFrame, id_col: str = "category_id") -> DataFrame:
    return _b(categories.select(F.col("id").alias(id_col), F.col("name").alias("sport")))


def current_populations(cards, sets, years, categories, populations, grades, snapshots) -> DataFrame:
    """Current population per card and grade with card, set, year and sport
    names. Links follow the card's own set_id, year_id and category_id."""
    latest = latest_snapshot_ids(snapshots)
    pops = populations.join(_b(latest), "snapshot_id")
    return (pops
            .join(_card_dim(cards, "player", "card_number"), "card_uid")
            .join(_set_dim(sets).select("set_id", "set_name"), "set_id")
            .join(_b(years.select(F.col("id").alias("year_id"), "year")), "year_id")
            .join(_sport_dim(categories), "category_id")
            .join(_grade_dim(grades), "grade_id")
            .select("player", "card_number", "set_name", "year", "sport", "grade_label",
                    F.col("count").alias("population_count"), "total_graded", "captured_at"))


CURRENT_POPULATIONS_SQL = """
SELECT c.player, c.card_number, s.set_name, y.year, cat.name AS sport, g.grade_label,
       p.count AS population_count, p.total_graded, sn.captured_at
FROM populations p
JOIN snapshots sn ON sn.id = p.snapshot_id
JOIN cards c ON c.card_uid = p.card_uid
JOIN sets s ON s.id = c.set_id
JOIN years y ON y.id = c.year_id
JOIN categories cat ON cat.id = c.category_id
JOIN grades g ON g.id = p.grade_id
WHERE sn.captured_at = (SELECT max(captured_at) FROM snapshots)
"""


def sport_overview(categories, years, sets, cards) -> DataFrame:
    """Cards, sets and years per sport name, walking down with outer joins so
    sports with nothing below them give zeros. Cards are first reduced to
    their distinct (set, card) pairs so the wide table never fans out."""
    card_ids = cards.select("set_id", F.col("id").alias("card_id")).distinct()
    tree = (categories.select(F.col("id").alias("category_id"), F.col("name").alias("sport"))
            .join(years.select(F.col("id").alias("year_id"), "category_id"), "category_id", "left")
            .join(sets.select(F.col("id").alias("set_id"), "year_id"), "year_id", "left")
            .join(card_ids, "set_id", "left"))
    return (tree.groupBy("sport")
            .agg(F.count_distinct("card_id").alias("total_cards"),
                 F.count_distinct("set_id").alias("total_sets"),
                 F.count_distinct("year_id").alias("total_years"))
            .orderBy(F.desc("total_cards"), F.asc("sport")))


SPORT_OVERVIEW_SQL = """
SELECT cat.name AS sport, count(DISTINCT c.id) AS total_cards, count(DISTINCT s.id) AS total_sets,
       count(DISTINCT y.id) AS total_years
FROM categories cat
LEFT JOIN years y ON y.category_id = cat.id
LEFT JOIN sets s ON s.year_id = y.id
LEFT JOIN cards c ON c.set_id = s.id
GROUP BY cat.name
ORDER BY total_cards DESC, sport
"""


def grade_distribution(populations, grades, snapshots) -> DataFrame:
    """Total population, distinct cards and mean count per grade label in the
    latest snapshot, largest total first."""
    return (latest_snapshot(populations, snapshots)
            .join(_grade_dim(grades), "grade_id")
            .groupBy("grade_label")
            .agg(F.sum("count").alias("total_population"),
                 F.count_distinct("card_uid").alias("unique_cards"),
                 F.avg("count").alias("avg_population_per_card"))
            .orderBy(F.desc("total_population"), F.asc("grade_label")))


GRADE_DISTRIBUTION_SQL = """
SELECT g.grade_label, CAST(sum(p.count) AS BIGINT) AS total_population,
       count(DISTINCT p.card_uid) AS unique_cards, avg(p.count) AS avg_population_per_card
FROM populations p
JOIN grades g ON g.id = p.grade_id
WHERE p.snapshot_id IN (SELECT id FROM snapshots WHERE captured_at = (SELECT max(captured_at) FROM snapshots))
GROUP BY g.grade_label
ORDER BY total_population DESC, g.grade_label
"""


def set_performance(sets, years, categories, cards, populations, snapshots) -> DataFrame:
    """Per set in the latest snapshot: distinct cards and mean, largest and
    smallest count over card-grade rows."""
    pops = latest_snapshot(populations, snapshots).select("card_uid", "count")
    return (_set_dim(sets)
            .join(_year_dim(years, "set_year_id").select("set_year_id", "year"), "set_year_id")
            .join(_sport_dim(categories, "set_category_id"), "set_category_id")
            .join(cards.select(F.col("id").alias("card_id"), "set_id", "card_uid"), "set_id")
            .join(pops, "card_uid")
            .groupBy("set_name", "year", "sport")
            .agg(F.count_distinct("card_id").alias("card_count"),
                 F.avg("count").alias("avg_population"),
                 F.max("count").alias("max_population"),
                 F.min("count").alias("min_population"))
            .orderBy(F.desc("avg_population"), "set_name", "year", "sport"))


SET_PERFORMANCE_SQL = """
SELECT s.set_name, y.year, cat.name AS sport, count(DISTINCT c.id) AS card_count,
       avg(p.count) AS avg_population, max(p.count) AS max_population, min(p.count) AS min_population
FROM sets s
JOIN years y ON y.id = s.year_id
JOIN categories cat ON cat.id = s.category_id
JOIN cards c ON c.set_id = s.id
JOIN populations p ON p.card_uid = c.card_uid
WHERE p.snapshot_id IN (SELECT id FROM snapshots WHERE captured_at = (SELECT max(captured_at) FROM snapshots))
GROUP BY s.set_name, y.year, cat.name
ORDER BY avg_population DESC, s.set_name, y.year, sport
"""


def player_analysis(cards, sets, years, categories, populations, snapshots) -> DataFrame:
    """Per player (exact text) and sport in the latest snapshot, for players
    with more than one card."""
    pops = latest_snapshot(populations, snapshots).select("card_uid", "count")
    return (cards.filter(F.col("player").isNotNull())
            .select(F.col("id").alias("card_id"), "card_uid", "set_id", "player")
            .join(_set_dim(sets), "set_id")
            .join(_year_dim(years, "set_year_id").select("set_year_id"), "set_year_id")
            .join(_sport_dim(categories, "set_category_id"), "set_category_id")
            .join(pops, "card_uid")
            .groupBy("player", "sport")
            .agg(F.count_distinct("card_id").alias("total_cards"),
                 F.count_distinct("set_name").alias("unique_sets"),
                 F.avg("count").alias("avg_population"),
                 F.sum("count").alias("total_population"))
            .filter(F.col("total_cards") > 1)
            .orderBy(F.desc("total_population"), "player", "sport"))


PLAYER_ANALYSIS_SQL = """
SELECT c.player, cat.name AS sport, count(DISTINCT c.id) AS total_cards,
       count(DISTINCT s.set_name) AS unique_sets, avg(p.count) AS avg_population,
       CAST(sum(p.count) AS BIGINT) AS total_population
FROM cards c
JOIN sets s ON s.id = c.set_id
JOIN years y ON y.id = s.year_id
JOIN categories cat ON cat.id = s.category_id
JOIN populations p ON p.card_uid = c.card_uid
WHERE c.player IS NOT NULL
  AND p.snapshot_id IN (SELECT id FROM snapshots WHERE captured_at = (SELECT max(captured_at) FROM snapshots))
GROUP BY c.player, cat.name
HAVING count(DISTINCT c.id) > 1
ORDER BY total_population DESC, c.player, sport
"""


def _card_sport_chain(cards, sets, years, categories) -> DataFrame:
    """card_uid -> card id, set name, year and sport through the card's set,
    the set's year and the year's category."""
    return (cards.select(F.col("id").alias("card_id"), "card_uid", "set_id", "player",
                         "card_number")
            .join(_set_dim(sets).select("set_id", "set_name", "set_year_id"), "set_id")
            .join(_year_dim(years, "set_year_id"), "set_year_id")
            .join(_sport_dim(categories, "year_category_id"), "year_category_id"))


def monthly_trend(snapshots, populations, cards, sets, years, categories) -> DataFrame:
    """Per UTC calendar month and sport over all snapshots."""
    snaps = _b(snapshots.select(F.col("id").alias("snapshot_id"),
                                month_start("captured_at").alias("month")))
    chain = _card_sport_chain(cards, sets, years, categories).select("card_uid", "sport")
    return (populations.select("snapshot_id", "card_uid", "count")
            .join(snaps, "snapshot_id")
            .join(chain, "card_uid")
            .groupBy("month", "sport")
            .agg(F.count_distinct("card_uid").alias("cards_tracked"),
                 F.avg("count").alias("avg_population"),
                 F.sum("count").alias("total_population"))
            .orderBy("month", "sport"))


MONTHLY_TREND_SQL = """
SELECT date_trunc('month', sn.captured_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS month, cat.name AS sport,
       count(DISTINCT p.card_uid) AS cards_tracked, avg(p.count) AS avg_population,
       CAST(sum(p.count) AS BIGINT) AS total_population
FROM populations p
JOIN snapshots sn ON sn.id = p.snapshot_id
JOIN cards c ON c.card_uid = p.card_uid
JOIN sets s ON s.id = c.set_id
JOIN years y ON y.id = s.year_id
JOIN categories cat ON cat.id = y.category_id
GROUP BY 1, 2
ORDER BY 1, 2
"""


def grade_statistics(populations, grades, snapshots) -> DataFrame:
    """Per grade in the latest snapshot: sample size, mean, sample standard
    deviation, interpolated median, min and max of counts. The exact median
    keeps one counter per distinct count value, not per row."""
    return (latest_snapshot(populations, snapshots)
            .join(_grade_dim(grades), "grade_id")
            .groupBy("grade_label")
            .agg(F.count(F.lit(1)).alias("sample_size"),
                 F.avg("count").alias("mean_population"),
                 F.stddev_samp("count").alias("std_dev_population"),
                 F.percentile("count", 0.5).alias("median_population"),
                 F.min("count").alias("min_population"),
                 F.max("count").alias("max_population"))
            .orderBy(F.desc("mean_population"), "grade_label"))


GRADE_STATISTICS_SQL = """
SELECT g.grade_label, count(*) AS sample_size, avg(p.count) AS mean_population,
       stddev_samp(p.count) AS std_dev_population,
       quantile_cont(p.count, 0.5) AS median_population,
       min(p.count) AS min_population, max(p.count) AS max_population
FROM populations p
JOIN grades g ON g.id = p.grade_id
WHERE p.snapshot_id IN (SELECT id FROM snapshots WHERE captured_at = (SELECT max(captured_at) FROM snapshots))
GROUP BY g.grade_label
ORDER BY mean_population DESC, g.grade_label
"""


def population_change(populations, snapshots, cards, keep_first_change: bool = False) -> DataFrame:
    """Monthly mean count per card with the previous observed month's mean and
    the difference. As published, each card's earliest month is dropped before
    the previous month is looked up, so the second month has no change; pass
    ``keep_first_change=True`` to keep that change instead.

    The window runs per card over its monthly rows only, after aggregation,
    so its groups are bounded by the number of months."""
    snaps = _b(snapshots.select(F.col("id").alias("snapshot_id"),
                                month_start("captured_at").alias("month")))
    monthly = (populations.select("snapshot_id", "card_uid", "count")
               .join(snaps, "snapshot_id")
               .join(cards.select("card_uid"), "card_uid", "left_semi")
               .groupBy("card_uid", "month")
               .agg(F.avg("count").alias("avg_population")))
    w = Window.partitionBy("card_uid").orderBy("month")
    ranked = monthly.withColumn("_rn", F.row_number().over(w))
    if not keep_first_change:
        ranked = ranked.filter(F.col("_rn") > 1)
    out = (ranked
           .withColumn("prev_month_population", F.lag("avg_population").over(w))
           .withColumn("population_change", F.col("avg_population") - F.col("prev_month_population")))
    if keep_first_change:
        out = out.filter(F.col("_rn") > 1)
    return out.select("card_uid", "month", "avg_population", "prev_month_population",
                      "population_change")


POPULATION_CHANGE_SQL = """
WITH monthly AS (
  SELECT p.card_uid, date_trunc('month', sn.captured_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS month,
         avg(p.count) AS avg_population
  FROM populations p
  JOIN snapshots sn ON sn.id = p.snapshot_id
  WHERE p.card_uid IN (SELECT card_uid FROM cards)
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY card_uid ORDER BY month) AS rn FROM monthly
)
SELECT card_uid, month, avg_population,
       lag(avg_population) OVER (PARTITION BY card_uid ORDER BY month) AS prev_month_population,
       avg_population - lag(avg_population) OVER (PARTITION BY card_uid ORDER BY month) AS population_change
FROM ranked WHERE rn > 1
"""


def card_count(cards, sets, years, categories, sport: str = "Baseball", year_from: int = 1990,
               year_to: int = 1999) -> DataFrame:
    """Distinct cards of one sport (exact name) in an inclusive range of years."""
    chain = (_card_sport_chain(cards, sets, years, categories)
             .filter((F.col("sport") == sport) & F.col("year").between(year_from, year_to)))
    return chain.agg(F.count_distinct("card_id").alias("card_count"))


CARD_COUNT_SQL = """
SELECT count(DISTINCT c.id) AS card_count
FROM cards c
JOIN sets s ON s.id = c.set_id
JOIN years y ON y.id = s.year_id
JOIN categories cat ON cat.id = y.category_id
WHERE cat.name = 'Baseball' AND y.year BETWEEN 1990 AND 1999
"""


def common_grades(grades, populations, cards, sets, years, categories,
                  sport: str = "Hockey") -> DataFrame:
    """Total population per grade for one sport over all snapshots, largest first."""
    chain = (_card_sport_chain(cards, sets, years, categories)
             .filter(F.col("sport") == sport).select("card_uid"))
    return (populations.select("card_uid", "grade_id", "count")
            .join(chain, "card_uid")
            .join(_grade_dim(grades), "grade_id")
            .groupBy("grade_label")
            .agg(F.sum("count").alias("total_population"))
            .orderBy(F.desc("total_population"), "grade_label"))


COMMON_GRADES_SQL = """
SELECT g.grade_label, CAST(sum(p.count) AS BIGINT) AS total_population
FROM populations p
JOIN grades g ON g.id = p.grade_id
JOIN cards c ON c.card_uid = p.card_uid
JOIN sets s ON s.id = c.set_id
JOIN years y ON y.id = s.year_id
JOIN categories cat ON cat.id = y.category_id
WHERE cat.name = 'Hockey'
GROUP BY g.grade_label
ORDER BY total_population DESC, g.grade_label
"""


def player_inventory(cards, sets, years, populations, grades,
                     pattern: str = "%castellano%") -> DataFrame:
    """Every card, set, year, grade and count of players matching a
    case-insensitive LIKE pattern, over all snapshots."""
    matched = (cards.filter(F.lower("player").like(pattern.lower()))
               .select("card_uid", "set_id", "player", "card_number"))
    return (matched
            .join(_set_dim(sets).select("set_id", "set_name", "set_year_id"), "set_id")
            .join(_year_dim(years, "set_year_id").select("set_year_id", "year"), "set_year_id")
            .join(populations.select("card_uid", "grade_id", "count"), "card_uid")
            .join(_grade_dim(grades), "grade_id")
            .select("player", "card_number", "set_name", "year", "grade_label",
                    F.col("count").alias("population_count"))
            .orderBy("year", "set_name", "card_number"))


PLAYER_INVENTORY_SQL = """
SELECT c.player, c.card_number, s.set_name, y.year, g.grade_label, p.count AS population_count
FROM cards c
JOIN sets s ON s.id = c.set_id
JOIN years y ON y.id = s.year_id
JOIN populations p ON p.card_uid = c.card_uid
JOIN grades g ON g.id = p.grade_id
WHERE lower(c.player) LIKE '%castellano%'
ORDER BY y.year, s.set_name, c.card_number
"""


def card_history(snapshots, populations, cards, sets, years, grades,
                 player: str = "Rowan Castellano", set_name: str = "1952 Crestline Classic",
                 year: int = 1952) -> DataFrame:
    """One card's population per snapshot time and grade label."""
    matched = (cards.filter(F.col("player") == player).select("card_uid", "set_id")
               .join(_set_dim(sets).filter(F.col("set_name") == set_name)
                     .select("set_id", "set_year_id"), "set_id")
               .join(_year_dim(years, "set_year_id").filter(F.col("year") == year)
                     .select("set_year_id"), "set_year_id"))
    snaps = _b(snapshots.select(F.col("id").alias("snapshot_id"), "captured_at"))
    return (populations.select("snapshot_id", "card_uid", "grade_id", "count")
            .join(matched, "card_uid")
            .join(snaps, "snapshot_id")
            .join(_grade_dim(grades), "grade_id")
            .select("captured_at", "grade_label", F.col("count").alias("population_count"))
            .orderBy("captured_at", "grade_label"))


CARD_HISTORY_SQL = """
SELECT sn.captured_at, g.grade_label, p.count AS population_count
FROM cards c
JOIN sets s ON s.id = c.set_id
JOIN years y ON y.id = s.year_id
JOIN populations p ON p.card_uid = c.card_uid
JOIN snapshots sn ON sn.id = p.snapshot_id
JOIN grades g ON g.id = p.grade_id
WHERE c.player = 'Rowan Castellano' AND s.set_name = '1952 Crestline Classic' AND y.year = 1952
ORDER BY sn.captured_at, g.grade_label
"""

DEFAULT_COMPARED_SETS = ("1952 Crestline Classic", "1952 Northstar Base")


def set_comparison(sets, years, categories, cards, populations, grades, snapshots,
                   sport: str = "Baseball", year: int = 1952,
                   set_names=DEFAULT_COMPARED_SETS) -> DataFrame:
    """Named sets of one sport and year in the latest snapshot, per set and grade."""
    chosen = (_set_dim(sets).filter(F.col("set_name").isin(list(set_names)))
              .join(_year_dim(years, "set_year_id").filter(F.col("year") == year), "set_year_id")
              .join(_sport_dim(categories, "year_category_id")
                    .filter(F.col("sport") == sport), "year_category_id")
              .select("set_id", "set_name"))
    pops = latest_snapshot(populations, snapshots).select("card_uid", "grade_id", "count")
    return (chosen
            .join(cards.select(F.col("id").alias("card_id"), "set_id", "card_uid"), "set_id")
            .join(pops, "card_uid")
            .join(_grade_dim(grades), "grade_id")
            .groupBy("set_name", "grade_label")
            .agg(F.count_distinct("card_id").alias("card_count"),
                 F.avg("count").alias("avg_population"),
                 F.sum("count").alias("total_population"))
            .orderBy("set_name", "grade_label"))


SET_COMPARISON_SQL = """
SELECT s.set_name, g.grade_label, count(DISTINCT c.id) AS card_count, avg(p.count) AS avg_population,
       CAST(sum(p.count) AS BIGINT) AS total_population
FROM sets s
JOIN years y ON y.id = s.year_id
JOIN categories cat ON cat.id = y.category_id
JOIN cards c ON c.set_id = s.id
JOIN populations p ON p.card_uid = c.card_uid
JOIN grades g ON g.id = p.grade_id
WHERE cat.name = 'Baseball' AND y.year = 1952
  AND s.set_name IN ('1952 Crestline Classic', '1952 Northstar Base')
  AND p.snapshot_id IN (SELECT id FROM snapshots WHERE captured_at = (SELECT max(captured_at) FROM snapshots))
GROUP BY s.set_name, g.grade_label
ORDER BY s.set_name, g.grade_label
"""


def table_counts(**tables: DataFrame) -> DataFrame:
    """Row count of each given table (repeats included) and, on the
    categories row, the sorted list of distinct sport names."""
    parts = []
    for name, df in tables.items():
        if name == "categories":
            agg = df.agg(F.count(F.lit(1)).alias("row_count"),
                         F.array_sort(F.collect_set("name")).alias("sports"))
        else:
            agg = df.agg(F.count(F.lit(1)).alias("row_count"),
                         F.lit(None).cast("array<string>").alias("sports"))
        parts.append(agg.select(F.lit(name).alias("table_name"), "row_count", "sports"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_COUNTS_SQL = """
SELECT 'categories' AS table_name, count(*) AS row_count,
       (SELECT list(DISTINCT name ORDER BY name) FROM categories) AS sports FROM categories
UNION ALL SELECT 'years', count(*), NULL FROM years
UNION ALL SELECT 'sets', count(*), NULL FROM sets
UNION ALL SELECT 'cards', count(*), NULL FROM cards
UNION ALL SELECT 'grades', count(*), NULL FROM grades
UNION ALL SELECT 'snapshots', count(*), NULL FROM snapshots
UNION ALL SELECT 'populations', count(*), NULL FROM populations
"""


def card_totals_tree(categories, years, sets, cards, populations, snapshots) -> DataFrame:
    """One row per card whose chain card -> set -> year -> sport is whole,
    with its ids, names and latest-snapshot population (0 if none). A card is
    named as on its page, "Player #Number", or by its card_uid without a player."""
    per_card = (latest_snapshot(populations, snapshots)
                .groupBy("card_uid").agg(F.sum("count").alias("card_graded")))
    number = F.when(F.col("card_number") != "", F.concat(F.lit(" #"), "card_number"))
    name = F.coalesce(F.concat("player", number), "player", "card_uid")
    return (cards.select(F.col("id").alias("card_id"), "card_uid", "set_id", name.alias("card_name"))
            .join(_set_dim(sets).select("set_id", "set_name", "set_year_id"), "set_id")
            .join(_year_dim(years, "set_year_id"), "set_year_id")
            .join(_sport_dim(categories, "year_category_id"), "year_category_id")
            .join(per_card, "card_uid", "left")
            .select("card_id", "card_uid", "card_name", "set_id", "set_name",
                    F.col("set_year_id").alias("year_id"), F.col("year").cast("string").alias("year"),
                    F.col("year_category_id").alias("category_id"), "sport",
                    F.coalesce("card_graded", F.lit(0)).alias("card_graded")))


SET_PLACE = ["set_id", "set_name", "year_id", "year", "category_id", "sport"]


def totals_per_set(tree: DataFrame) -> DataFrame:
    """Distinct cards and their graded copies per set, with the set's place."""
    return tree.groupBy(*SET_PLACE).agg(F.count_distinct("card_id").alias("num_cards"),
                                        F.sum("card_graded").alias("total_graded"))


def rollup_rows(tree: DataFrame, per_set: DataFrame) -> DataFrame:
    """Totals at sport, year, set and card scope, with the name of each card.
    The upper scopes add up the per-set rows. Adding per-set distinct counts is
    exact because a card id (unique in cards) belongs to one set."""
    null = F.lit(None).cast("string")
    card = (tree.groupBy("sport", "year", "set_name", "card_uid")
            .agg(F.count_distinct("set_id").alias("num_sets"),
                 F.count_distinct("card_id").alias("num_cards"),
                 F.sum("card_graded").alias("total_graded"), F.min("card_name").alias("card_name"))
            .select(F.lit("card").alias("scope"), "sport", "year", F.col("set_name").alias("set_title"),
                    "card_uid", "card_name", "num_sets", "num_cards", "total_graded"))

    def level(scope: str, keys: list[str]) -> DataFrame:
        agg = per_set.groupBy(*keys).agg(F.count_distinct("set_id").alias("num_sets"),
                                         F.sum("num_cards").alias("num_cards"),
                                         F.sum("total_graded").alias("total_graded"))
        return agg.select(F.lit(scope).alias("scope"), "sport",
                          (F.col("year") if "year" in keys else null).alias("year"),
                          (F.col("set_name") if "set_name" in keys else null).alias("set_title"),
                          null.alias("card_uid"), null.alias("card_name"), "num_sets", "num_cards", "total_graded")

    rows = (card.unionByName(level("set", ["sport", "year", "set_name"]))
            .unionByName(level("year", ["sport", "year"]))
            .unionByName(level("sport", ["sport"])))
    return rows.select("scope", "sport", "year", "set_title", "card_uid",
                       F.col("num_sets").cast("bigint").alias("num_sets"),
                       F.col("num_cards").cast("bigint").alias("num_cards"),
                       F.col("num_cards").cast("bigint").alias("total_items"),
                       F.coalesce("total_graded", F.lit(0)).cast("bigint").alias("total_graded"), "card_name")


def totals_rollup(categories, years, sets, cards, populations, snapshots) -> DataFrame:
    """Stored totals at sport, year, set and card scope, with no grand total.

    num_sets counts distinct sets below, num_cards and total_items distinct
    cards below, total_graded sums the latest snapshot's counts of those
    cards."""
    tree = card_totals_tree(categories, years, sets, cards, populations, snapshots)
    return rollup_rows(tree, totals_per_set(tree)).drop("card_name")


TOTALS_ROLLUP_SQL = """
WITH latest AS (
  SELECT card_uid, sum(count) AS card_graded FROM populations
  WHERE snapshot_id IN (SELECT id FROM snapshots WHERE captured_at = (SELECT max(captured_at) FROM snapshots))
  GROUP BY card_uid
), tree AS (
  SELECT c.id AS card_id, c.card_uid, s.id AS set_id, s.set_name, CAST(y.year AS VARCHAR) AS year,
         cat.name AS sport, coalesce(l.card_graded, 0) AS card_graded
  FROM cards c
  JOIN sets s ON s.id = c.set_id
  JOIN years y ON y.id = s.year_id
  JOIN categories cat ON cat.id = y.category_id
  LEFT JOIN latest l ON l.card_uid = c.card_uid
), rolled AS (
  SELECT sport, year, set_name, card_uid, GROUPING(sport, year, set_name, card_uid) AS gid,
         count(DISTINCT set_id) AS num_sets, count(DISTINCT card_id) AS num_cards,
         sum(card_graded) AS total_graded
  FROM tree GROUP BY ROLLUP (sport, year, set_name, card_uid)
)
SELECT CASE gid WHEN 0 THEN 'card' WHEN 1 THEN 'set' WHEN 3 THEN 'year' ELSE 'sport' END AS scope,
       sport, year, set_name AS set_title, card_uid, num_sets, num_cards, num_cards AS total_items,
       CAST(coalesce(total_graded, 0) AS BIGINT) AS total_graded
FROM rolled WHERE gid <> 15
"""


def totals_by_ids(per_set: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Totals keyed by ids, the inputs of the per-sport, per-year and per-set
    totals tables: (category_totals, year_totals, set_totals) batches."""
    graded = F.sum("total_graded").cast("bigint").alias("total_graded")

    def level(key: str) -> DataFrame:
        return per_set.groupBy(key).agg(F.count_distinct("set_id").alias("num_sets"),
                                        F.sum("num_cards").alias("total_items"), graded)

    return level("category_id"), level("year_id"), per_set.groupBy("set_id").agg(
        F.sum("num_cards").alias("num_cards"), F.sum("num_cards").alias("total_items"), graded)


def population_reports(populations, grades, snapshots):
    """Flatten populations into history rows keyed by (card_uid, grade_label,
    snapshot_date). Returns ``(valid, quarantined)``.

    Repeated rows collapse: population_count is the greatest count of the
    key, total_graded the greatest non-NULL total. A row whose count is
    negative or whose total is below its count is quarantined with the
    reason."""
    snaps = _b(snapshots.select(F.col("id").alias("snapshot_id"),
                                F.col("captured_at").alias("snapshot_date")))
    rows = (populations.join(_grade_dim(grades), "grade_id")
            .join(snaps, "snapshot_id")
            .groupBy("card_uid", "grade_label", "snapshot_date")
            .agg(F.max("count").alias("population_count"),
                 F.max("total_graded").alias("total_graded"))
            .withColumn("snapshot_month", month_label("snapshot_date")))
    reason = (F.when(F.col("population_count") < 0, F.lit("population_count < 0"))
              .when(F.col("total_graded") < F.col("population_count"),
                    F.lit("total_graded < population_count")))
    flagged = rows.withColumn("reason", reason)
    valid = flagged.filter(F.col("reason").isNull()).drop("reason")
    quarantined = flagged.filter(F.col("reason").isNotNull())
    return valid, quarantined


def month_digests(populations, grades, snapshots) -> DataFrame:
    """(snapshot_month, rows, digest) of the counts that a month's history is
    built from. The digest adds up row hashes, so neither order nor layout of
    the rows matters, and each task sends one row per month."""
    snaps = _b(snapshots.select(F.col("id").alias("snapshot_id"), F.col("captured_at").alias("snapshot_date")))
    row = F.xxhash64("card_uid", "grade_label", "snapshot_date", "count", F.col("total_graded").isNull(), "total_graded")
    return (populations.join(_grade_dim(grades), "grade_id").join(snaps, "snapshot_id")
            .groupBy(month_label("snapshot_date").alias("snapshot_month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(20,0)")).alias("digest")))


POPULATION_REPORTS_SQL = """
SELECT p.card_uid, g.grade_label, sn.captured_at AS snapshot_date,
       max(p.count) AS population_count, max(p.total_graded) AS total_graded,
       strftime(sn.captured_at AT TIME ZONE 'UTC', '%Y_%m') AS snapshot_month
FROM populations p
JOIN grades g ON g.id = p.grade_id
JOIN snapshots sn ON sn.id = p.snapshot_id
GROUP BY p.card_uid, g.grade_label, sn.captured_at
HAVING NOT (max(p.count) < 0 OR coalesce(max(p.total_graded) < max(p.count), false))
"""

REPORTS_BETWEEN_SQL = """
SELECT * FROM (""" + POPULATION_REPORTS_SQL + """) r
WHERE r.snapshot_date BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-12-31 00:00:00+00'
"""
