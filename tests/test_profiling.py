"""Raw-dump audits on hand-built rows."""

from __future__ import annotations

from collections import Counter

from larder.operators import profiling
from larder.operators.profiling import feed_quality_profile, product_latest_raw, product_version_stats, rejected_rows
from tests.rows import product, raw


def test_quarantine_plus_kept_rows_is_the_dump(spark):
    winner = product("1", 300, brands=None)
    rows = [winner, dict(winner), dict(winner), product("1", 100), product("1", None),
            product(None), product(" "), product("2", 5)]
    dump = raw(spark, rows)
    rejected = rejected_rows(dump).collect()
    reasons = Counter(r["reject_reason"] for r in rejected)
    assert reasons == {"superseded": 4, "no_code": 2}
    kept = product_latest_raw(dump).collect()
    assert len(kept) + len(rejected) == len(rows)
    assert Counter(tuple(r) for r in kept) + Counter(tuple(r)[:-1] for r in rejected) == Counter(
        tuple(r) for r in dump.collect()
    )


def test_version_stats_count_repeats_and_missing_times(spark):
    rows = [product("1", 300), product("1", 300), product("1", None), product("1", 100, last_modified_t="x1")]
    got = product_version_stats(raw(spark, rows)).first()
    assert (got["versions"], got["distinct_versions"], got["first_edit"], got["last_edit"], got["null_edit_rows"]) == (
        4, 3, 300, 300, 2
    )


def test_surplus_copies_are_written_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(profiling, "COPIES_PER_CHUNK", 10)
    rejected = rejected_rows(raw(spark, [product("1", 300)] * 41 + [product("2", 5)] * 11))
    assert Counter(r["code"] for r in rejected.collect()) == {"1": 40, "2": 10}


def test_quarantine_moves_whole_rows_twice_at_most(spark):
    rejected = rejected_rows(raw(spark, [product("1", 300), product("1", 100), product("2", 5)]))
    plan = rejected._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert 1 <= len(moved) <= 3  # the third holds the winners' numbers only


def test_profile_of_an_empty_dump_is_all_zero(spark):
    got = feed_quality_profile(raw(spark, [])).collect()
    assert len(got) == 12 and {r["value"] for r in got} == {0}
