import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.checks import CheckFailed
from ledgerloom.plans import alerts as A
from ledgerloom.plans import quality as Q
from ledgerloom.sources.tables import Sources
from ledgerloom.testing import assert_same_rows


def test_pk_validation_matches_sql(spark, sf001):
    assert_same_rows(Q.pk_validation_from_sources(spark, sf001), Q.PK_VALIDATION_SQL, sf001,
                     list(Q.PRIMARY_KEYS))


def test_ingest_outcomes_add_up_to_raw_rows(spark, sf001):
    rep = {(r["table_name"], r["outcome"]): r["rows"] for r in Q.o2c_source_ingest(spark, sf001).collect()}
    src = Sources(spark, sf001)
    for t in Q.INGEST_TABLES:
        assert sum(v for (tt, _), v in rep.items() if tt == t) == src.raw(t).count()


def test_ingest_rerun_adds_nothing(spark, sf0001, scratch):
    acc, q = os.path.join(scratch, "acc"), os.path.join(scratch, "q")
    Q.ingest_sources(spark, sf0001, acc, q)
    before = [spark.read.parquet(f"{acc}/{t}").count() for t in Q.INGEST_TABLES]
    Q.ingest_sources(spark, sf0001, acc, q)
    after = [spark.read.parquet(f"{acc}/{t}").count() for t in Q.INGEST_TABLES]
    assert before == after


def test_source_checks_fail_the_run_and_store_rows(spark, sf001, scratch):
    store = os.path.join(scratch, "failing")
    with pytest.raises(CheckFailed):
        Q.check_sources_or_fail(spark, sf001, store)
    from ledgerloom.operators.maintenance import TableVersions
    assert TableVersions(spark, f"{store}/orders_customer_not_null").read().count() > 0


def test_null_profile_bands(spark, sf001):
    p = Q.null_profile_from_sources(spark, sf001)
    bad = p.filter((F.col("missing") == 0) != (F.col("band") == "NONE"))
    assert bad.count() == 0


def test_health_score_bounds(spark, sf001):
    r = A.operational_health_score(spark, sf001).first()
    assert 0 <= r["health_score"] <= 100
    assert r["health_score"] == max(0, 100 - r["performance_penalty"] - r["failure_penalty"]
                                    - r["freshness_penalty"])


def test_severity_compares_by_rank(spark):
    df = spark.createDataFrame([("HIGH",), ("CRITICAL",), ("LOW",)], "s string")
    worst = df.agg(A.rank_severity(F.max(A.severity_rank(F.col("s"))))).first()[0]
    assert worst == "CRITICAL"


def test_duplicate_summary_and_gaps_match_sql(spark, sf001):
    from ledgerloom.plans import order_to_cash as O
    assert_same_rows(Q.duplicate_key_summary_from_sources(spark, sf001),
                     Q.DUPLICATE_KEY_SUMMARY_SQL, sf001, list(Q.DUPLICATE_KEYS))
    assert_same_rows(O.o2c_enrichment_gaps(spark, sf001), O.ENRICHMENT_GAPS_SQL, sf001,
                     ["sales_orders", "invoices", "payments", "payment_terms", "customer_master"])


def test_profiles_match_sql(spark, sf001):
    tables = list(Q.FRESHNESS)
    assert_same_rows(Q.null_profile_from_sources(spark, sf001), Q.NULL_PROFILE_SQL, sf001, tables)
    assert_same_rows(Q.relationship_check_from_sources(spark, sf001), Q.RELATIONSHIP_CHECK_SQL,
                     sf001, tables)
    assert_same_rows(Q.source_freshness_from_sources(spark, sf001), Q.SOURCE_FRESHNESS_SQL, sf001,
                     tables)
