"""Cleaning the raw claim feed.

Cleaning is one narrow pass over the claim rows: no shuffle. The two lookup
tables (category rules and specialty aliases) are tiny, so Spark broadcasts
them by their size. The order of steps follows the feed's rules:

1. null tokens become null in every business field;
2. the month is parsed positionally and rows without a month are rejected;
3. the amount is read as a number to cents (failures stay as null);
4. the category is recoded by an exact rule match, then rows whose recoded
   category is excluded are rejected (padded or null categories are kept);
5. category and payer are stripped and missing values become ``Unknown``;
6. the specialty is stripped, mapped through the alias table by its
   upper-cased form, or else title-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from claimlens.functions import (
    blank_to_unknown,
    coerce_amount,
    null_tokens_to_null,
    parse_month,
    strip_ws,
    title_case,
)
from claimlens.sources.tables import CLAIM_COLUMNS

CLEAN_COLUMNS = (
    "claim_id",
    "line_no",
    "month",
    "service_category",
    "claim_specialty",
    "payer",
    "paid_amount",
    "received_at",
    "source_file",
)

UNKNOWN = "Unknown"

# Schema of clean claims, for reading written clean tables back.
CLEAN_SCHEMA = StructType(
    [
        StructField("claim_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("month", DateType()),
        StructField("service_category", StringType()),
        StructField("claim_specialty", StringType()),
        StructField("payer", StringType()),
        StructField("paid_amount", DecimalType(18, 2)),
        StructField("received_at", TimestampType()),
        StructField("source_file", StringType()),
    ]
)


def _extra_columns(raw: DataFrame) -> list[str]:
    return [c for c in raw.columns if c not in CLAIM_COLUMNS and not c.startswith("_cl_")]


def tag_claims(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Raw rows plus ``_cl_month``, ``_cl_category`` and ``_cl_excluded``.

    ``_cl_category`` is the category after the exact recode, ``_cl_excluded``
    whether that recoded value is an excluded category. Both rule lookups are
    broadcast joins on the unique ``raw_category`` key.
    """
    recode = rules.select(
        F.col("raw_category").alias("_cl_rc_key"), F.col("recode_to").alias("_cl_recode")
    )
    exclude = rules.filter(F.col("excluded")).select(
        F.col("raw_category").alias("_cl_ex_key"), F.lit(True).alias("_cl_ex_flag")
    )
    category = null_tokens_to_null(F.col("service_category"))
    tagged = raw.withColumn("_cl_month", parse_month(null_tokens_to_null(F.col("month_raw"))))
    tagged = tagged.withColumn("_cl_cat0", category)
    tagged = tagged.join(recode, F.col("_cl_cat0") == F.col("_cl_rc_key"), "left")
    tagged = tagged.withColumn("_cl_category", F.coalesce("_cl_recode", "_cl_cat0"))
    tagged = tagged.join(exclude, F.col("_cl_category") == F.col("_cl_ex_key"), "left")
    return tagged.withColumn("_cl_excluded", F.coalesce("_cl_ex_flag", F.lit(False))).drop(
        "_cl_rc_key", "_cl_recode", "_cl_ex_key", "_cl_ex_flag", "_cl_cat0"
    )


def fill_stripped(stripped: Column, fill_unknown: bool = True) -> Column:
    """Fill missing values of stripped text as configured.

    With ``fill_unknown`` null, empty and ``nan`` become ``Unknown``. Without
    it a null becomes the text ``nan`` and a blank value the empty string.
    """
    if fill_unknown:
        return blank_to_unknown(stripped, UNKNOWN)
    return F.coalesce(stripped, F.lit("nan"))


def fill_name(c: Column, fill_unknown: bool = True) -> Column:
    """Strip a category or payer and fill missing values as configured."""
    return fill_stripped(strip_ws(c), fill_unknown)


def with_specialty(
    df: DataFrame, raw_col: str, aliases: DataFrame, out_col: str, fill_unknown: bool = True,
    aliased_col: str | None = None,
) -> DataFrame:
    """Add ``out_col``, the normalised specialty of ``raw_col``.

    Blank or missing text is ``Unknown``; otherwise the alias of its upper-cased
    form, else its title case.
    """
    lookup = aliases.select(
        F.col("alias").alias("_cl_alias"), F.col("specialty").alias("_cl_alias_to")
    )
    df = df.withColumn("_cl_text", strip_ws(null_tokens_to_null(F.col(raw_col))))
    df = df.withColumn("_cl_sp", fill_stripped(F.col("_cl_text"), fill_unknown))
    # Empty text is never aliased: it already means Unknown.
    df = df.join(
        lookup,
        (F.upper(F.col("_cl_sp")) == F.col("_cl_alias")) & (F.col("_cl_sp") != F.lit("")),
        "left",
    )
    normalised = (
        F.when(F.col("_cl_sp") == "", F.lit(UNKNOWN))
        .when(F.col("_cl_alias_to").isNotNull(), F.col("_cl_alias_to"))
        .otherwise(title_case(F.col("_cl_sp")))
    )
    df = df.withColumn(out_col, normalised)
    if aliased_col:
        df = df.withColumn(aliased_col, F.col("_cl_alias_to").isNotNull())
    return df.drop("_cl_text", "_cl_sp", "_cl_alias", "_cl_alias_to")


def clean_claims(
    raw: DataFrame, rules: DataFrame, aliases: DataFrame | None, fill_unknown: bool = True
) -> DataFrame:
    """Clean claim rows from the raw feed.

    One row per raw row whose month parses and whose recoded category is not
    excluded; repeats stay. Extra raw columns pass through after the clean
    columns. Without ``aliases`` the specialty is left out, for totals that
    don't need it.
    """
    extras = _extra_columns(raw)
    tagged = tag_claims(raw, rules).filter(
        F.col("_cl_month").isNotNull() & ~F.col("_cl_excluded")
    )
    specialty = []
    if aliases is not None:
        tagged = with_specialty(tagged, "claim_specialty", aliases, "_cl_specialty", fill_unknown)
        specialty = [F.col("_cl_specialty").alias("claim_specialty")]
    # Columns of their own, so that each text is stripped once.
    tagged = tagged.withColumns(
        {"_cl_category": strip_ws(F.col("_cl_category")), "_cl_payer": strip_ws(null_tokens_to_null(F.col("payer")))}
    )
    return tagged.select(
        "claim_id",
        "line_no",
        F.col("_cl_month").alias("month"),
        fill_stripped(F.col("_cl_category"), fill_unknown).alias("service_category"),
        *specialty,
        fill_stripped(F.col("_cl_payer"), fill_unknown).alias("payer"),
        coerce_amount(null_tokens_to_null(F.col("paid_raw"))).alias("paid_amount"),
        "received_at",
        "source_file",
        *extras,
    )


def rejected_claims(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Raw rows that cleaning leaves out, unchanged, with the reason.

    ``invalid_month`` is checked first, then ``excluded_category``. Together
    with :func:`clean_claims` every raw row is accounted for exactly once.
    """
    extras = _extra_columns(raw)
    tagged = tag_claims(raw, rules)
    reason = F.when(F.col("_cl_month").isNull(), F.lit("invalid_month")).when(
        F.col("_cl_excluded"), F.lit("excluded_category")
    )
    return (
        tagged.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*CLAIM_COLUMNS, *extras, "reason")
    )


def claims_by_month_and_category(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Month, category and amount of every clean row, and a row without a month for each
    raw row whose month does not parse, so that one scan gives both counts."""
    month, category = F.col("_cl_month"), F.col("_cl_category")
    return tag_claims(raw, rules).where(month.isNull() | ~F.col("_cl_excluded")).select(
        month.alias("month"),
        F.when(month.isNotNull(), fill_name(category)).alias("service_category"),
        coerce_amount(null_tokens_to_null(F.col("paid_raw"))).alias("paid_amount"),
    )


def kept_raw_claims(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Raw rows, unchanged, that cleaning keeps."""
    tagged = tag_claims(raw, rules)
    return tagged.filter(F.col("_cl_month").isNotNull() & ~F.col("_cl_excluded")).select(
        *raw.columns
    )


def invalid_month_count(raw: DataFrame) -> DataFrame:
    """Rows read and rows whose month does not parse, before category rules."""
    month = parse_month(null_tokens_to_null(F.col("month_raw")))
    return raw.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(month.isNull()).alias("invalid_months"),
    )


def month_mapping(raw: DataFrame) -> DataFrame:
    """Each distinct raw month text, its parsed month and its row count.

    Aggregates first, so parsing runs once per distinct text.
    """
    counts = raw.groupBy(null_tokens_to_null(F.col("month_raw")).alias("month_raw")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select("month_raw", parse_month(F.col("month_raw")).alias("month"), "rows")


def specialty_mapping(
    raw: DataFrame, rules: DataFrame, aliases: DataFrame, fill_unknown: bool = True
) -> DataFrame:
    """Each distinct raw specialty of kept rows, its normalised value and count."""
    kept = kept_raw_claims(raw, rules)
    counts = kept.groupBy(
        null_tokens_to_null(F.col("claim_specialty")).alias("claim_specialty_raw")
    ).agg(F.count(F.lit(1)).alias("rows"))
    mapped = with_specialty(
        counts, "claim_specialty_raw", aliases, "claim_specialty", fill_unknown, "aliased"
    )
    return mapped.select("claim_specialty_raw", "claim_specialty", "aliased", "rows")


def amount_parse_failures(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Paid-amount texts of kept rows that do not read as numbers, with counts."""
    kept = kept_raw_claims(raw, rules)
    text = null_tokens_to_null(F.col("paid_raw"))
    return (
        kept.filter(coerce_amount(text).isNull())
        .groupBy(text.alias("paid_raw"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
