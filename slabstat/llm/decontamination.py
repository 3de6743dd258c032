"""Benchmark passages in documents, re-parameterised ones included.

Words are reduced to a template: numbers, names (capitalised words) and units
become typed placeholders, everything else its lower-case form. Windows of five
template words are matched by hash, and so are windows of the plain words, as a
copy in other letter case has other names. Windows with the item's own words
count as they are. The others of one item on one diagonal (the same shift
between item and document) must fill the slots consistently: each value of the
item stands for one value of the document and the reverse.

Items under five words are one window, looked for by its plain words. In scripts
written without spaces, every character is a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.llm.bit_filter import bit_filter, passing, slot_of
from slabstat.llm.store import read_table, written

WINDOW = 5
SIMILARITY = 0.8
#: Documents are dropped only for items of at least this many words.
SHORTEST = 3
#: Scripts whose words no space divides.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
BETWEEN = r"[^\p{L}\p{M}\p{N}]+"
UNITS = ("mm cm m km ft yd mi mg g kg lb oz ml l gal s sec min h hr hours minutes seconds days weeks months years "
         "mph kmh usd eur gbp dollars euros cents percent degrees watts volts metres meters miles feet inches grams "
         "kilograms pounds litres liters").split()
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"


def _plain(word: Column) -> Column:
    """The word without its letter case. "Straße" is "STRASSE" in capitals, so
    both are "strasse"."""
    return F.replace(F.lower(word), F.lit("ß"), F.lit("ss"))


def _template(word: Column) -> Column:
    """The template form of a word. Words all in capitals count as ordinary."""
    plain = _plain(word)
    return F.when((word >= "0") & (word < ":"), NUMBER).when((word != F.lower(word)) & (word != F.upper(word)), NAME) \
        .when(plain.isin(*UNITS), UNIT).otherwise(plain)


def _is_slot(form: Column) -> Column:
    return form.isin(*[F.xxhash64(F.lit(x)) for x in (NUMBER, NAME, UNIT)])


def _words(text: Column) -> Column:
    apart = F.when(text.rlike(UNSPACED), F.split(text, f"{BETWEEN}|(?<={UNSPACED})|(?={UNSPACED})"))
    # A text that starts or ends with a mark splits into an empty word there.
    return F.array_remove(F.coalesce(apart, F.split(text, BETWEEN)), "")


def _spelled(texts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, words, forms, plains): the words of `text` with hashes of their
    template and plain forms."""
    return texts.select(*keys, _words(F.col("text")).alias("words")).select(
        *keys, "words", F.transform("words", lambda w: F.xxhash64(_template(w))).alias("forms"),
        F.transform("words", lambda w: F.xxhash64(_plain(w))).alias("plains"))


def _stretch(words: str, at: Column, size: int) -> Column:
    """The hash of `size` words from `at` on; NULL where fewer are left."""
    return F.when(at + size <= F.size(words), F.xxhash64(*[F.get(words, at + k) for k in range(size)]))


def _windows(spelled: DataFrame, keys: list[str], short: tuple[int, ...] = ()) -> DataFrame:
    """(keys, words, forms, at, hash, plain): every window of five words, once
    for each hash that it can be matched by, and every window of a `short` size
    by its plain words.

    The arrays belong to the whole text. Reading them after the windows are
    filtered costs nothing for the windows that go.
    """
    least, at = min(WINDOW, *short, WINDOW), F.col("at")
    spots = F.when(F.size("words") >= least, F.sequence(F.lit(0), F.size("words") - least))
    match = lambda hash, plain: F.when(hash.isNotNull(), F.struct(hash.alias("hash"), plain.alias("plain")))
    form, plain = F.col("form"), F.col("plain")
    few = [match(h, h) for h in (_stretch("plains", at, size) for size in short)]
    return spelled.select(*keys, "words", "forms", "plains", F.explode(spots).alias("at")) \
        .withColumns({"form": _stretch("forms", at, WINDOW), "plain": _stretch("plains", at, WINDOW)}) \
        .select(*keys, "words", "forms", "at", F.explode(F.array(
            match(plain, plain), F.when(form != plain, match(form, plain)), *few)).alias("match")) \
        .filter("match is not null").select(*keys, "words", "forms", "at", "match.*")


def _outer_words() -> list[Column]:
    """The first and last word of a window, letter case aside. Neighbouring
    windows cover every word between them that way."""
    return [_plain(F.get("words", "at")).alias("first"), _plain(F.get("words", F.col("at") + (WINDOW - 1))).alias("last")]


def _item_windows(benchmark: DataFrame, shortest: int) -> DataFrame:
    """The windows to look for and how many each item has. Windows made of
    placeholders alone say nothing and are left out, unless the item has no
    others: then their plain words are looked for. `short` is the number of
    words of an item that is a shorter window."""
    items = _spelled(benchmark.select("item_id", F.col("text").cast("string").alias("text")).distinct()
                     .withColumn("item", F.xxhash64("item_id", "text")), ["item_id", "item"]) \
        .filter(F.size("words") >= shortest)
    form = lambda k: F.get("forms", F.col("at") + k)
    some_word = ~F.lit(True)
    for k in range(WINDOW):
        some_word = some_word | ~_is_slot(form(k))
    rows = _windows(items, ["item_id", "item"]).withColumn("telling", some_word)
    sizes = rows.groupBy("item").agg(F.count_distinct(F.when(F.col("telling"), F.col("at"))).alias("n_telling"),
                                     F.count_distinct("at").alias("n"))
    long = rows.select("*", *_outer_words()).join(sizes, "item") \
        .filter("telling or (n_telling = 0 and hash = plain)").select(
            "item_id", "item", F.col("at").alias("item_at"), "hash", F.col("plain").alias("item_plain"),
            F.when(_is_slot(form(0)), F.col("first")).alias("item_first"),
            F.when(_is_slot(form(WINDOW - 1)), F.col("last")).alias("item_last"),
            F.when(F.col("n_telling") > 0, F.col("n_telling")).otherwise(F.col("n")).alias("windows"),
            F.lit(None).cast("int").alias("short"))
    whole = F.coalesce(*[_stretch("plains", F.lit(0), size) for size in range(WINDOW - 1, 0, -1)])
    none = F.lit(None).cast("string")
    few = items.filter(F.size("words").between(1, WINDOW - 1)).select(
        "item_id", "item", F.lit(0).alias("item_at"), whole.alias("hash"), whole.alias("item_plain"), none.alias("item_first"),
        none.alias("item_last"), F.lit(1).cast("long").alias("windows"), F.size("words").alias("short"))
    return long.unionByName(few)


def _text_key() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("text_key")


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, shortest: int = 1) -> DataFrame:
    """(doc_id, text_key, item_id, share, reworded), one row per document text
    and benchmark item that it holds.

    `docs` has doc_id and text, `benchmark` item_id and text. `share` is the
    part of the item's windows found, at least `similarity`: with their own
    words in any letter case, or with consistent slots. `reworded` tells that
    some of them hold another value than the item. Items under `shortest` words
    are left out. Null and empty texts and items match nothing.
    """
    items = written(_item_windows(benchmark, shortest), "benchmark-windows")
    short = tuple(r.short for r in items.select("short").distinct().collect() if r.short)  # at most four sizes
    wanted = bit_filter(items.select(slot_of(F.col("hash")).alias("slot")).distinct())
    texts = docs.select(F.col("doc_id").cast("long"), _text_key(), F.col("text").cast("string").alias("text"))
    key = ["doc_id", "text_key"]
    rows = _windows(_spelled(texts, key), key, short).withColumn("slot", slot_of(F.col("hash")))
    met = passing(rows, "slot", wanted).filter("passes") \
        .select("doc_id", "text_key", "at", "hash", "plain", *_outer_words()).join(items, "hash") \
        .withColumn("changed", F.col("plain") != F.col("item_plain"))
    values = lambda a, b: F.collect_set(F.when(F.col("changed") & F.col(a).isNotNull(),
                                               F.struct(F.col(a).alias("old"), F.col(b).alias("new"))))
    key = ["doc_id", "text_key", "item_id", "item", "windows"]
    lines = met.groupBy(*key, (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set(F.when(~F.col("changed"), F.col("item_at"))).alias("same"),
        F.collect_set(F.when(F.col("changed"), F.col("item_at"))).alias("refilled"),
        F.array_union(values("item_first", "first"), values("item_last", "last")).alias("filled"))
    one_to_one = (F.size(F.array_distinct("filled.old")) == F.size("filled")) \
        & (F.size(F.array_distinct("filled.new")) == F.size("filled"))
    share = F.count_distinct("at") / F.col("windows")
    return lines.withColumn("refilled", F.when(one_to_one, F.col("refilled")).otherwise(F.array().cast("array<int>"))) \
        .select(*key, (F.size("refilled") > 0).alias("reworded"), F.explode(F.array_union("same", "refilled")).alias("at")) \
        .groupBy(*key).agg(share.alias("share"), F.bool_or("reworded").alias("reworded")) \
        .filter(F.col("share") >= similarity).select("doc_id", "text_key", "item_id", "share", "reworded")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of `docs` that hold no benchmark item, all columns unchanged.

    Items of one or two words are no proof of a copy and drop nothing. Rows with
    null or empty text stay, and so do repeated ones. Only rows that a fixed-size
    filter cannot clear are shuffled."""
    bad = written(contaminated(docs, benchmark, similarity, SHORTEST).select(
        F.xxhash64("doc_id", "text_key").alias("bad")).distinct(), "contaminated")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                         F.xxhash64(F.col("doc_id").cast("long"), _text_key()).alias("row_key"))
    tested = passing(packed.withColumn("slot", slot_of(F.col("row_key"))), "slot",
                     bit_filter(bad.select(slot_of(F.col("bad")).alias("slot")).distinct()))
    unsure = tested.filter("passes").join(bad, F.col("row_key") == F.col("bad"), "left_anti")
    return tested.filter("not passes").select("doc.*").unionByName(unsure.select("doc.*"))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document that holds a benchmark item."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("text_key")
