from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oracle import normalize
from slabstat.operators import dimensions as D
from slabstat.operators.merge import COALESCE, KEEP, TOUCH, merge

AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
SCHEMA = "k string, v bigint, w bigint, first_seen bigint, touched timestamp"
BATCH = "k string, v bigint, w bigint, first_seen bigint, seq bigint"

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
vals = st.one_of(st.none(), st.integers(-5, 5))
batch_rows = st.lists(st.tuples(keys, vals, vals, st.integers(0, 9)), max_size=12)
target_rows = st.lists(st.tuples(keys, vals, vals), max_size=4, unique_by=lambda r: r[0])

POLICIES = {"w": COALESCE, "first_seen": KEEP, "touched": TOUCH}


def _frames(spark, target, batch):
    t = spark.createDataFrame([(k, v, w, None, None) for k, v, w in target], SCHEMA)
    b = spark.createDataFrame([(k, v, w, i, i * 10 + s) for i, (k, v, w, s) in enumerate(batch)], BATCH)
    return t, b


def _brute(target, batch):
    """Apply batch rows one at a time in seq order."""
    table = {k: [v, w, None, None] for k, v, w in target}
    for i, (k, v, w, s) in sorted(enumerate(batch), key=lambda x: x[0] * 10 + x[1][3]):
        row = table.get(k)
        if row is None:
            table[k] = [v, w, i, AS_OF.replace(tzinfo=None)]
        else:
            row[0] = v
            row[1] = w if w is not None else row[1]
            row[3] = AS_OF.replace(tzinfo=None)
    return [(k, *r) for k, r in table.items()]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(target=target_rows, batch=batch_rows)
def test_merge_equals_row_by_row(spark, target, batch):
    t, b = _frames(spark, target, batch)
    got = merge(t, b, ["k"], POLICIES, seq="seq", as_of=AS_OF).collect()
    assert normalize(got) == normalize(_brute(target, batch))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(target=target_rows, batch=batch_rows)
def test_merge_is_idempotent_and_split_invariant(spark, target, batch):
    t, b = _frames(spark, target, batch)
    once = merge(t, b, ["k"], POLICIES, seq="seq", as_of=AS_OF)
    twice = merge(once, b, ["k"], POLICIES, seq="seq", as_of=AS_OF)
    assert normalize(once.collect()) == normalize(twice.collect())
    early, late = b.filter(F.col("seq") < 50), b.filter(F.col("seq") >= 50)
    split = merge(merge(t, early, ["k"], POLICIES, seq="seq", as_of=AS_OF), late, ["k"], POLICIES,
                  seq="seq", as_of=AS_OF)
    assert normalize(once.collect()) == normalize(split.collect())


def test_coalesce_and_overwrite_edges(spark):
    sets = spark.createDataFrame([(1, 10, 100, "S", 5)], "id long, category_id long, year_id long, "
                                 "set_name string, total_items long")
    for c, t in (("set_description", "string"), ("num_sets", "long"), ("is_active", "boolean"),
                 ("updated_at", "timestamp"), ("created_at", "timestamp")):
        sets = sets.withColumn(c, F.lit(None).cast(t))
    batch = spark.createDataFrame([(100, "S", None, 99)], "year_id long, set_name string, "
                                  "total_items long, category_id long")
    kept = D.upsert_sets(sets, batch, AS_OF).collect()[0]
    assert (kept.total_items, kept.category_id) == (5, 10)
    over = D.upsert_sets(sets, batch, AS_OF, counts="overwrite").collect()[0]
    assert over.total_items is None


def test_totals_track_changes_only(spark):
    empty = spark.createDataFrame([], "set_id long, num_cards long, total_items long, "
                                  "total_graded long, last_updated timestamp")
    b1 = spark.createDataFrame([(1, 3, 3, 7), (2, 4, 4, 8)], "set_id long, num_cards long, "
                               "total_items long, total_graded long")
    b2 = spark.createDataFrame([(1, 3, 3, None), (2, 5, 4, None)], "set_id long, num_cards long, "
                               "total_items long, total_graded long")
    later = datetime(2025, 2, 1, tzinfo=timezone.utc)
    out = {r.set_id: r for r in D.upsert_totals(D.upsert_totals(empty, b1, "set_id", AS_OF), b2,
                                                "set_id", later).collect()}
    assert out[1].total_graded == 7 and out[1].last_updated.month == 1
    assert out[2].num_cards == 5 and out[2].last_updated.month == 2


def test_null_key_parts_match(spark):
    empty = spark.createDataFrame([], "scope string, sport string, year string, set_title string, "
                                  "card_name string, metrics map<string,double>, computed_at timestamp")
    b = spark.createDataFrame([("sport", "Golf", None, None, None, {"n": 1.0}, 1),
                               ("sport", "Golf", None, None, None, None, 2)],
                              "scope string, sport string, year string, set_title string, "
                              "card_name string, metrics map<string,double>, seq int")
    out = D.upsert_totals_rollups(empty, b, "seq", AS_OF).collect()
    assert len(out) == 1 and out[0].metrics == {}


def test_cascade_delete_leaves_no_orphans(spark, root):
    from slabstat.sources.tables import read_table
    tabs = [read_table(spark, root, n) for n in ("categories", "years", "sets", "cards", "populations")]
    cats, years, sets, cards, pops = D.cascade_delete(*tabs, sport="Golf")
    golf = tabs[0].filter(F.col("name") == "Golf").select(F.col("id").alias("category_id"))
    assert years.join(golf, "category_id", "left_semi").count() == 0
    assert sets.join(golf, "category_id", "left_semi").count() == 0
    assert cards.join(golf, "category_id", "left_semi").count() == 0
    gone = tabs[3].join(cards, "card_uid", "left_anti").select("card_uid")
    assert pops.join(gone, "card_uid", "left_semi").count() == 0
