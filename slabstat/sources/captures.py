"""Stored page fetches ("captures"): the typed table, and loose HTML files.

A crawler that saved pages as files rather than rows can be read with
``scan_html_files``: each file becomes one capture row whose URL is the
report base joined with the file's path below the folder, and whose fetch
time is the file's modification time. The file contents are decoded as UTF-8
in the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.sources.tables import read_table, table_exists

REPORT_BASE = "https://grading.example/pop-report"


def scan_captures(spark: SparkSession, root: str) -> DataFrame:
    """The captures table with its explicit schema."""
    return read_table(spark, root, "captures")


def page_copies(spark: SparkSession, root: str) -> DataFrame:
    """All stored page copies: captures and, where stored, the whole-site crawls
    in site_pages."""
    copies = read_table(spark, root, "captures")
    if table_exists(spark, root, "site_pages"):
        copies = copies.unionByName(read_table(spark, root, "site_pages"))
    return copies


def scan_html_files(spark: SparkSession, folder: str, base: str = REPORT_BASE,
                    glob: str = "*.html", rendered: bool = False) -> DataFrame:
    """Loose HTML files under ``folder`` (recursively) as capture rows. A file
    ``Baseball/1952.html`` becomes the page ``<base>/Baseball/1952``; a file
    named ``index.html`` stands for its folder's page."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder))
    prefix = folder.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), "^.*?" + re.escape(prefix), "")
    rel = F.regexp_replace(F.regexp_replace(rel, r"(^|/)index\.html$", ""), r"\.html$", "")
    url = F.when(rel == "", F.lit(base)).otherwise(F.concat(F.lit(base + "/"), rel))
    depth = F.when(rel == "", F.lit(0)).otherwise(F.size(F.split(rel, "/")))
    level = (F.when(depth == 0, "categories").when(depth == 1, "years").when(depth == 2, "sets")
             .when(depth == 3, "cards").otherwise("details"))
    return files.select(url.alias("url"), F.decode("content", "UTF-8").alias("html"),
                        F.col("modificationTime").alias("fetched_at"),
                        F.lit(rendered).alias("rendered"), level.alias("level"),
                        F.when(depth >= 1, F.split(rel, "/")[0]).alias("sport"))
