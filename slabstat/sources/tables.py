"""Typed table specs and reads.

One declarative spec per table: its schema, natural key and parent links.
Reads always pass the explicit schema, so nothing is inferred, and column
pruning and filter pushdown reach the parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, B, TS, D = (T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(),
                     T.TimestampType(), T.DoubleType())
GRADE_DEC = T.DecimalType(3, 1)
SMAP = T.MapType(T.StringType(), T.StringType())
DMAP = T.MapType(T.StringType(), T.DoubleType())
SARR = T.ArrayType(T.StringType())


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    parents: tuple[tuple[str, str, str], ...] = field(default=())  # (column, parent table, parent column)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SPECS: dict[str, TableSpec] = {}


def _spec(name, cols, key=(), parents=()):
    SPECS[name] = TableSpec(name, _schema(*cols), tuple(key), tuple(parents))


_spec("categories", [("id", L, False), ("name", S, False), ("description", S, True),
                     ("is_active", B, False), ("updated_at", TS, False), ("image_url", S, True),
                     ("created_at", TS, True)], key=("name",))
_spec("years", [("id", L, False), ("category_id", L, False), ("year", I, False),
                ("is_active", B, False), ("updated_at", TS, False), ("created_at", TS, True)],
      key=("category_id", "year"), parents=(("category_id", "categories", "id"),))
_spec("sets", [("id", L, False), ("category_id", L, False), ("year_id", L, False),
               ("set_name", S, False), ("set_description", S, True), ("num_sets", L, True),
               ("total_items", L, True), ("is_active", B, False), ("updated_at", TS, False),
               ("created_at", TS, True)],
      key=("year_id", "set_name"),
      parents=(("category_id", "categories", "id"), ("year_id", "years", "id")))
_spec("cards", [("id", L, False), ("card_uid", S, False), ("category_id", L, False),
                ("year_id", L, False), ("set_id", L, False), ("card_number", S, True),
                ("player", S, True), ("detail_url", S, True), ("image_url", S, True),
                ("subset_name", S, True), ("variation", S, True), ("cert_number", S, True),
                ("is_active", B, False), ("updated_at", TS, False), ("created_at", TS, True)],
      key=("card_uid",),
      parents=(("category_id", "categories", "id"), ("year_id", "years", "id"),
               ("set_id", "sets", "id")))
_spec("grades", [("id", L, False), ("grade_label", S, False), ("grade_value", GRADE_DEC, True),
                 ("is_active", B, False)], key=("grade_label",))
_spec("snapshots", [("id", L, False), ("captured_at", TS, False), ("source", S, True),
                    ("is_complete", B, False)], key=("captured_at",))
_spec("populations", [("snapshot_id", L, False), ("card_uid", S, False), ("grade_id", L, False),
                      ("count", L, False), ("total_graded", L, True)],
      key=("snapshot_id", "card_uid", "grade_id"),
      parents=(("snapshot_id", "snapshots", "id"), ("card_uid", "cards", "card_uid"),
               ("grade_id", "grades", "id")))
_spec("population_reports", [("id", L, True), ("card_uid", S, False), ("grade_label", S, False),
                             ("snapshot_date", TS, False), ("population_count", L, False),
                             ("total_graded", L, True), ("created_at", TS, False),
                             ("updated_at", TS, False), ("snapshot_month", S, False)],
      key=("card_uid", "grade_label", "snapshot_date"))
_spec("category_totals", [("category_id", L, False), ("num_sets", L, True),
                          ("total_items", L, True), ("total_graded", L, True),
                          ("last_updated", TS, False)],
      key=("category_id",), parents=(("category_id", "categories", "id"),))
_spec("year_totals", [("year_id", L, False), ("num_sets", L, True), ("total_items", L, True),
                      ("total_graded", L, True), ("last_updated", TS, False)],
      key=("year_id",), parents=(("year_id", "years", "id"),))
_spec("set_totals", [("set_id", L, False), ("num_cards", L, True), ("total_items", L, True),
                     ("total_graded", L, True), ("last_updated", TS, False)],
      key=("set_id",), parents=(("set_id", "sets", "id"),))
_spec("totals_rollups", [("scope", S, False), ("sport", S, False), ("year", S, True),
                         ("set_title", S, True), ("card_name", S, True), ("metrics", DMAP, False),
                         ("computed_at", TS, False)],
      key=("scope", "sport", "year", "set_title", "card_name"))
_spec("years_index", [("sport", S, False), ("year", S, False), ("year_url", S, False),
                      ("is_active", B, False), ("discovered_at", TS, False)],
      key=("sport", "year"))
_spec("sets_per_year", [("sport", S, False), ("year", S, False), ("year_url", S, False),
                        ("set_title", S, False), ("set_urls", SARR, False), ("metrics", DMAP, True),
                        ("is_active", B, False), ("discovered_at", TS, False)],
      key=("sport", "year", "set_title"))
_spec("cards_per_set", [("sport", S, False), ("year", S, False), ("set_title", S, False),
                        ("set_url", S, False), ("card_name", S, False), ("card_urls", SARR, False),
                        ("metrics", DMAP, True), ("is_active", B, False),
                        ("discovered_at", TS, False)],
      key=("sport", "year", "set_title", "card_name"))
GRADE_ROW_COLUMNS = ["sport", "year", "set_title", "card_name", "card_url", "rank", "tag_grade",
                     "report_url", "rank_by_grade", "chronology", "chron_by_grade",
                     "completed_date_raw"]
_spec("card_grade_rows", [(c, S, c not in ("sport", "year", "set_title", "card_name", "card_url"))
                          for c in GRADE_ROW_COLUMNS]
      + [("completed_date_iso", TS, True), ("cert_number", S, False), ("is_active", B, False),
         ("discovered_at", TS, False)],
      key=("sport", "year", "set_title", "card_name", "cert_number"))
_spec("audit_logs", [("id", L, False), ("level", S, False), ("component", S, True),
                     ("operation", S, True), ("status", S, True), ("error_code", S, True),
                     ("error_message", S, True), ("context", S, True), ("message", S, False),
                     ("stack_trace", S, True), ("user_agent", S, True), ("ip_address", S, True),
                     ("execution_time_ms", L, True), ("created_at", TS, False)], key=("id",))
# Raw feeds and stores of what a crawler keeps in memory.
_spec("grade_row_feed", [("batch_id", L, False), ("pos", I, False)]
      + [(c, S, True) for c in GRADE_ROW_COLUMNS] + [("cert_number", S, True),
                                                     ("discovered_at", TS, False)],
      key=("batch_id", "pos"))
for pages in ("captures", "site_pages"):
    _spec(pages, [("url", S, False), ("html", S, True), ("fetched_at", TS, False),
                  ("rendered", B, False), ("level", S, True), ("sport", S, True)])
_spec("metric_samples", [("seq", L, False), ("name", S, False), ("ts", TS, False),
                         ("value", D, False), ("labels", SMAP, True)], key=("seq",))
_spec("span_events", [("seq", L, False), ("run_id", L, False), ("name", S, False),
                      ("kind", S, False), ("ts", TS, False)], key=("seq",))

CORE_TABLES = ("categories", "years", "sets", "cards", "grades", "snapshots", "populations")

# Foreign keys declared on the core tables (child column -> parent column).
FOREIGN_KEY_COLUMNS = ("category_id", "year_id", "set_id", "snapshot_id", "card_uid", "grade_id")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether ``<root>/<name>.parquet`` exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one table stored as ``<root>/<name>.parquet``."""
    return spark.read.schema(SPECS[name].schema).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def register_views(spark: SparkSession, root: str, names=None) -> list[str]:
    """Register each stored table as a temporary view under its own name, so
    SQL users and BI tools can query them with ``spark.sql``. Returns the
    names registered (tables missing from ``root`` are skipped)."""
    done = []
    for name in names or SPECS:
        if table_exists(spark, root, name):
            read_table(spark, root, name).createOrReplaceTempView(name)
            done.append(name)
    return done


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a table's columns in spec order and cast them to the spec types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in SPECS[name].schema.fields])
