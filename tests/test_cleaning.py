"""Cleaning strips the text of each field once."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from claimlens.operators.cleaning import clean_claims
from claimlens.sources.tables import CATEGORY_RULES_SCHEMA, RAW_CLAIM_SCHEMA, SPECIALTY_ALIASES_SCHEMA


def test_each_name_is_stripped_once(spark, tmp_path):
    tables = []
    for name, schema in (("raw", RAW_CLAIM_SCHEMA), ("rules", CATEGORY_RULES_SCHEMA), ("aliases", SPECIALTY_ALIASES_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / name))
        tables.append(spark.read.parquet(str(tmp_path / name)))
    plan = clean_claims(*tables)._jdf.queryExecution().optimizedPlan().toString()
    stripped = Counter(re.findall(r"trim\((?:CASE WHEN \(NOT )?(\w+)#", plan))
    assert {name: stripped[name] for name in ("payer", "claim_specialty", "_cl_category", "paid_raw")} == dict.fromkeys(("payer", "claim_specialty", "_cl_category", "paid_raw"), 1)


def test_cleaning_compiles_to_methods_that_java_optimises(spark):
    tables = [spark.createDataFrame([], schema) for schema in (RAW_CLAIM_SCHEMA, CATEGORY_RULES_SCHEMA, SPECIALTY_ALIASES_SCHEMA)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        execution = clean_claims(*tables)._jdf.queryExecution()
        code = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(execution, "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # Java interprets methods of more than 8,000 bytes, which takes several times as long.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_totals_need_no_specialty(spark):
    # Claim lines made up for this test.
    at = dt.datetime(2023, 5, 1)
    lines = [(1, 1, "　202301\t", " A ", "B", " P\x1f", " 1.00 ", at, "f"), (2, 1, "202302", "None", "B", "É ", "x", at, "f")]
    raw = spark.createDataFrame(lines, RAW_CLAIM_SCHEMA)
    rules, aliases = (spark.createDataFrame([], schema) for schema in (CATEGORY_RULES_SCHEMA, SPECIALTY_ALIASES_SCHEMA))
    short = clean_claims(raw, rules, None)
    assert sorted(short.collect()) == sorted(clean_claims(raw, rules, aliases).drop("claim_specialty").collect())
    assert sorted(row.payer for row in short.collect()) == ["P", "É"]
