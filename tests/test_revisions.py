"""Tests for fact revisions that exceed the broadcast limit. Edge-case keys are synthetic."""

import pytest

from salesloom.operators import bloom, joins
from salesloom.operators.revisions import filter_unrevised_facts
from salesloom.plans.fact_store import FactStore
from salesloom.session import with_settings
from tests.support.compare import assert_same_rows
from tests.support.rows import REVISION_SCHEMA, fact, make_df, make_revision, values
from tests.support.spark import max_shuffle_rows


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


def make_store_with_revisions(spark, path) -> FactStore:
    store = FactStore(spark, str(path))
    store.load(make_df(spark, [fact(sheet_id=n) for n in range(2000)]))
    revision_rows = [make_revision(n, 1, sheet_id=n) for n in range(0, 2000, 20)]
    store.merge(make_df(spark, revision_rows, REVISION_SCHEMA))
    return store


def test_unrevised_facts_bypass_shuffle(spark, tmp_path):
    store = make_store_with_revisions(spark, tmp_path)
    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert 100 <= max_shuffle_rows(store.read()) < 200


@pytest.mark.parametrize("filter_bytes", [8, bloom.MAX_FILTER_BYTES])
def test_bloom_false_positives_do_not_affect_results(
    spark, tmp_path, monkeypatch, filter_bytes
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", filter_bytes)
    store = make_store_with_revisions(spark, tmp_path)
    expected = [(n, None if n % 20 else n) for n in range(2000)]
    assert_same_rows(values(store.read(), "sheet_id", "revision_id"), expected)
    store.purge()
    assert store.table.read().count() == 1900


def test_null_duplicate_and_hot_keys_match_exactly(spark, tmp_path):
    unrevised = [
        ("", "Aland"),
        ("Aland", None),
        ("north", "Aland"),
        *[("North ", "Aland")] * 2,
    ]
    revised = [("North", "Aland")] * 2 + [(None, "Aland")] * 3000
    store = FactStore(spark, str(tmp_path))
    store.load(
        make_df(spark, [fact(state=s, country=c) for s, c in unrevised + revised])
    )
    revision_rows = [
        *[make_revision(1, 1, state=None)] * 2,
        make_revision(2, 1, withdrawn=True),
        make_revision(3, 1, state=None, country=None),
    ]
    store.merge(make_df(spark, revision_rows, REVISION_SCHEMA))
    expected = [(*market, None) for market in unrevised] + [
        (None, "Aland", 1),
        (None, None, 3),
    ]
    assert_same_rows(values(store.read(), "state", "country", "revision_id"), expected)


def test_filter_unrevised_facts_handles_empty_inputs_and_narrower_key_type(spark):
    facts = make_df(spark, [fact(sheet_id=1), fact(sheet_id=2)])
    revisions = make_df(spark, [make_revision(1, 1, sheet_id=1)], REVISION_SCHEMA)
    assert filter_unrevised_facts(facts.limit(0), revisions).isEmpty()
    assert filter_unrevised_facts(facts, revisions.limit(0)).count() == 2
    int_key_revisions = revisions.withColumn("sheet_id", revisions.sheet_id.cast("int"))
    assert values(filter_unrevised_facts(facts, int_key_revisions), "sheet_id") == [
        (2,)
    ]
