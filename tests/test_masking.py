"""Masking rules: hand-worked cases, and agreement with hashlib on whole tables."""

import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ledgerline.plans import cardholders as ch
from oracle import assert_same


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("m")).first()[0]


def test_hashes_agree_with_hashlib(spark, odd):
    rows = pq.read_table(f"{odd}/cardholders.parquet", columns=["customer_id", "email", "session_id"]).to_pylist()
    got = {r[0]: (r[1], r[2]) for r in ch.mask_hash_query(spark, odd).select("customer_id", "email", "session_id")
           .collect()}
    for r in rows:
        email, session = got[r["customer_id"]]
        assert email == (hashlib.sha256(r["email"].encode()).hexdigest() if r["email"] is not None else None)
        assert session == (hashlib.md5(r["session_id"].encode()).hexdigest() if r["session_id"] is not None else None)


@pytest.mark.parametrize("fn,sql", [
    (ch.mask_hash_query, ch.MASK_HASH_SQL),
    (ch.mask_redact_query, ch.MASK_REDACT_SQL),
    (ch.mask_tokenize_query, ch.MASK_TOKENIZE_SQL),
    (ch.mask_truncate_query, ch.MASK_TRUNCATE_SQL),
    (ch.mask_ip_query, ch.MASK_IP_SQL),
    (ch.mask_generalize_query, ch.MASK_GENERALIZE_SQL),
    (ch.mask_email_domain_query, ch.MASK_EMAIL_DOMAIN_SQL),
])
def test_mask_queries_match_sql(spark, odd, fn, sql):
    assert_same(fn(spark, odd), sql, odd)


def test_mask_table_applies_policy_only_where_masking_applies(spark, odd):
    clear = spark.read.parquet(f"{odd}/cardholders.parquet")
    masked = ch.mask_table_query(spark, odd, "production")
    assert masked.columns == clear.columns
    joined = masked.alias("m").join(ch.mask_tokenize_query(spark, odd).alias("t"), "customer_id")
    assert joined.where(~F.col("m.credit_card").eqNullSafe(F.col("t.credit_card"))).count() == 0
    same = masked.alias("m").join(clear.alias("c"), "customer_id")
    assert same.where(~F.col("m.user_agent").eqNullSafe(F.col("c.user_agent"))).count() == 0
    assert same.where(~F.col("m.tier").eqNullSafe(F.col("c.tier"))).count() == 0
    for env in ("development", "qa"):
        dev = ch.mask_table_query(spark, odd, env)
        assert dev.exceptAll(clear).count() == 0 and clear.exceptAll(dev).count() == 0
    staging = ch.mask_table_query(spark, odd, "staging")
    assert staging.exceptAll(masked).count() == 0
