"""Certificate versions, card matching and audit rows of timed steps."""

import hashlib
import json
from collections import defaultdict

import pytest

from oracle import assert_same, data_root
from slabstat.operators.certificates import CERTIFICATE_HISTORY_SQL
from slabstat.operators.telemetry import AUDIT_TRAIL_SQL
from slabstat.plans import feed, telemetry


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_certificate_history(spark, sf):
    assert_same(feed.certificate_history_job(spark, data_root(sf)), CERTIFICATE_HISTORY_SQL, data_root(sf))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_audit_trail(spark, sf):
    assert_same(telemetry.audit_trail_job(spark, data_root(sf)), AUDIT_TRAIL_SQL, data_root(sf))


def test_audit_trail_runs_twice_without_new_rows(spark, odd_root, tmp_path):
    for _ in range(2):
        trail = telemetry.audit_trail_job(spark, odd_root, str(tmp_path))
    log = spark.read.parquet(f"{tmp_path}/audit_logs")
    assert log.count() == log.select("id").distinct().count() == trail.count() > 0
    noted = log.filter("message like 'Checkpoint: %'").first()
    assert set(json.loads(noted.context)) == {"checkpoint", "elapsed_ms"}


def _uid(*names):
    return hashlib.md5(json.dumps(names).encode()).hexdigest()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_card_match_against_every_possible_reading(spark, sf):
    read = lambda name, *columns: spark.read.parquet(f"{data_root(sf)}/{name}.parquet").select(*columns).collect()
    stored = {r.card_uid for r in read("cards", "card_uid")}
    sports = defaultdict(set)
    for r in read("categories", "name"):
        sports[r.name.strip().lower()].add(r.name)
    seen = defaultdict(set)
    for sport, year, title, card, *at in read("grade_row_feed", "sport", "year", "set_title", "card_name", "batch_id", "pos"):
        seen[sport, year, title, card].add(tuple(at))
    expected = {}
    for (sport, year, title, card), rows in seen.items():
        y = year.strip()
        years = [str(n) for n in range(1800, 2101) if str(n).endswith(y)] if len(y) == 2 and y.isdigit() else [y]
        tried = {_uid(s, n, title, card) for s in sports[sport.strip().lower()] for n in years} & stored
        exact = _uid(sport, year, title, card)
        uid, match = (exact, "exact") if exact in stored else (min(tried), "repaired") if tried else (None, "none")
        expected[sport, year, title, card] = (uid, match, len(rows))
    got = feed.card_match_job(spark, data_root(sf)).collect()
    assert len(got) == len(expected)
    assert {tuple(r[:4]): tuple(r[4:]) for r in got} == expected
    assert {"exact", "repaired"} <= {r.match for r in got}
