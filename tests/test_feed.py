import hashlib
import json
import os
import re
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duckdb_rows, normalize
from slabstat.operators import dimensions as D
from slabstat.operators import feed as FD
from slabstat.plans import feed as J
from slabstat.sources.tables import read_table

SQL_CASES = [
    ("grade_row_merge", J.grade_row_merge_job, FD.GRADE_ROW_MERGE_SQL),
    ("grade_values", J.grade_values_job, FD.GRADE_VALUES_SQL),
    ("scope_filter", J.scope_filter_job, FD.SCOPE_FILTER_SQL),
    ("years_index", J.years_index_job, FD.YEARS_INDEX_SQL),
    ("sets_per_year", J.sets_per_year_job, FD.SETS_PER_YEAR_SQL),
    ("cards_per_set", J.cards_per_set_job, FD.CARDS_PER_SET_SQL),
    ("active_cards", J.active_cards_job, D.ACTIVE_CARDS_SQL),
    ("upsert_categories", J.upsert_categories_job, D.UPSERT_CATEGORIES_SQL),
    ("upsert_years", J.upsert_years_job, D.UPSERT_YEARS_SQL),
    ("insert_if_absent", J.insert_if_absent_job, D.INSERT_IF_ABSENT_SQL),
    ("cascade_delete", J.cascade_delete_job, D.CASCADE_DELETE_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_feed_matches_sql(spark, name, job, sql, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(job(spark, root), sql, root)


def _py_uid(*parts):
    return hashlib.md5(json.dumps(list(parts)).encode()).hexdigest()


def _feed_rows(root):
    return pq.read_table(os.path.join(root, "grade_row_feed.parquet")).to_pylist()


def test_core_load_brute_force(spark, odd_root):
    rows = _feed_rows(odd_root)
    expected = set()
    for r in rows:
        y = r["year"]
        if y is not None and re.fullmatch(r"[0-9]{4}", y) and 1800 <= int(y) <= 2100:
            expected.add((r["sport"], int(y), r["set_title"], r["card_name"],
                          _py_uid(r["sport"], y, r["set_title"], r["card_name"])))
    got = J.core_load_job(spark, odd_root).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_snapshot_build_brute_force(spark, odd_root):
    as_of = datetime(2024, 12, 30, tzinfo=timezone.utc)
    certs = defaultdict(set)
    for r in _feed_rows(odd_root):
        g, y, c = r["tag_grade"], r["year"], r["cert_number"]
        if r["discovered_at"] > as_of or c is None or g is None or y is None:
            continue
        digits = re.sub(r"[^0-9]", "", c)
        if not digits or not re.fullmatch(r"[0-9]+(\.[0-9])?", g) or Decimal(g) >= 100:
            continue
        if not (re.fullmatch(r"[0-9]{4}", y) and 1800 <= int(y) <= 2100):
            continue
        uid = _py_uid(r["sport"], y, r["set_title"], r["card_name"])
        certs[(uid, Decimal(g).quantize(Decimal("0.1")))].add(digits)
    totals = defaultdict(int)
    for (uid, _), s in certs.items():
        totals[uid] += len(s)
    expected = sorted((uid, gv, len(s), totals[uid]) for (uid, gv), s in certs.items())
    got = sorted(tuple(r) for r in J.snapshot_build_job(spark, odd_root).collect())
    assert got == expected


def test_resolve_ids_keeps_stored_ids(spark, root):
    out = J.resolve_ids_job(spark, root)
    cards = read_table(spark, root, "cards").select("card_uid", F.col("id").alias("stored"))
    j = out.join(cards, "card_uid", "left")
    assert j.filter(~F.col("is_new") & (F.col("id") != F.col("stored"))).count() == 0
    new = j.filter(F.col("is_new")).select("card_uid", "id").collect()
    assert all(r.id == int(r.card_uid[:15], 16) for r in new)
    assert out.select("card_uid").distinct().count() == out.count()


def test_approx_cert_count_within_three_percent(spark, root):
    got = {r.sport: r.approx_certs for r in J.approx_cert_count_job(spark, root).collect()}
    _, exact = duckdb_rows("""
        SELECT sport, count(DISTINCT regexp_replace(cert_number, '[^0-9]', '', 'g'))
        FROM grade_row_feed WHERE length(regexp_replace(cert_number, '[^0-9]', '', 'g')) > 0
        GROUP BY sport""", root)
    assert set(got) == {s for s, _ in exact}
    for sport, n in exact:
        assert abs(got[sport] - n) <= 0.03 * n


def test_approx_quantiles_rank_bounds(spark, root):
    rows = J.approx_population_quantiles_job(spark, root).collect()
    _, vals = duckdb_rows("""
        SELECT g.grade_label, list(p.count ORDER BY p.count)
        FROM populations p JOIN grades g ON g.id = p.grade_id
        WHERE p.snapshot_id IN (SELECT id FROM snapshots WHERE captured_at = (SELECT max(captured_at) FROM snapshots))
        GROUP BY g.grade_label""", root)
    lists = dict(vals)
    assert {r.grade_label for r in rows} == set(lists)
    for r in rows:
        xs = lists[r.grade_label]
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.approx_median), (0.9, r.approx_p90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_grade_row_merge_is_split_invariant(spark, odd_root):
    feed = read_table(spark, odd_root, "grade_row_feed")
    whole = FD.reduce_grade_rows(FD.split_grade_rows(feed)[0])
    odd_b = FD.reduce_grade_rows(FD.split_grade_rows(feed.filter(F.col("batch_id") % 2 == 1))[0])
    even_b = FD.reduce_grade_rows(FD.split_grade_rows(feed.filter(F.col("batch_id") % 2 == 0))[0])
    folded = FD.fold_reduced(FD.fold_reduced(odd_b, even_b), odd_b)
    a = normalize(FD.finish_grade_rows(whole).collect())
    b = normalize(FD.finish_grade_rows(folded).collect())
    assert a == b


def test_population_forecast_has_rows_per_series(spark, small_root):
    out = J.population_forecast_job(spark, small_root)
    assert out.filter(F.col("forecast_count") < 0).count() == 0
    series = read_table(spark, small_root, "populations").join(
        read_table(spark, small_root, "grades").select(F.col("id").alias("grade_id")), "grade_id"
    ).select("card_uid", "grade_id").distinct().count()
    assert out.count() == 3 * series
