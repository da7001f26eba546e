"""Reference SQL for DuckDB that states what each checkable query returns.

Each query's SQL lives in ``sql/<query>.sql`` and reads the shared common
table expressions below, which restate the cleaning rules in plain SQL over
the tables ``claim_payments``, ``category_rules`` and ``specialty_aliases``
(and ``payer_watch``). The tests run both engines and compare the rows.
"""

from __future__ import annotations

from importlib import resources

from claimlens.functions.text import NULL_TOKENS, WHITESPACE

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def _strip(expr: str) -> str:
    return f"trim({expr}, {_WS})"


def _nulled(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def _title(expr: str) -> str:
    # Upper-case a character after an uncased one (start, digit, mark, space).
    return (
        f"array_to_string(list_transform(range(1, length({expr}) + 1), lambda i: "
        f"CASE WHEN i = 1 OR lower(substr({expr}, i - 1, 1)) = upper(substr({expr}, i - 1, 1)) "
        f"THEN upper(substr({expr}, i, 1)) ELSE lower(substr({expr}, i, 1)) END), '')"
    )


def _fill(expr: str, fill_unknown: bool) -> str:
    if fill_unknown:
        return f"CASE WHEN {expr} IS NULL OR {expr} IN ('', 'nan') THEN 'Unknown' ELSE {expr} END"
    return f"coalesce({expr}, 'nan')"


def common_ctes(fill_unknown: bool = True) -> str:
    """Cleaning restated as CTEs: parsed, tagged, kept, clean_all, clean,
    months (with month_rank, 1 = latest) and payer_panel (zero-filled)."""
    sp = _fill(_strip("specialty_n"), fill_unknown)
    return f"""
parsed AS (
  SELECT *,
    CASE WHEN y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 THEN make_date(y, m, 1) END AS month
  FROM (
    SELECT *,
      TRY_CAST(substr({_strip('month_n')}, 1, 4) AS INTEGER) AS y,
      TRY_CAST(substr({_strip('month_n')}, 5, 2) AS INTEGER) AS m
    FROM (
      SELECT *,
        {_nulled('month_raw')} AS month_n,
        {_nulled('service_category')} AS category_n,
        {_nulled('claim_specialty')} AS specialty_n,
        {_nulled('payer')} AS payer_n,
        {_nulled('paid_raw')} AS paid_n
      FROM claim_payments
    )
  )
),
tagged AS (
  SELECT p.*,
    coalesce(r1.recode_to, p.category_n) AS category_rc,
    coalesce(r2.excluded, FALSE) AS excluded
  FROM parsed p
  LEFT JOIN category_rules r1 ON r1.raw_category = p.category_n
  LEFT JOIN category_rules r2
    ON r2.raw_category = coalesce(r1.recode_to, p.category_n) AND r2.excluded
),
kept AS (SELECT * FROM tagged WHERE month IS NOT NULL AND NOT excluded),
clean_all AS (
  SELECT k.*,
    {_fill(_strip('category_rc'), fill_unknown)} AS category_clean,
    CASE WHEN sp = '' THEN 'Unknown'
         WHEN a.specialty IS NOT NULL THEN a.specialty
         ELSE {_title('sp')} END AS specialty_clean,
    a.specialty IS NOT NULL AS aliased,
    {_fill(_strip('payer_n'), fill_unknown)} AS payer_clean,
    TRY_CAST({_strip('paid_n')} AS DECIMAL(18, 2)) AS paid_amount
  FROM (SELECT *, {sp} AS sp FROM kept) k
  LEFT JOIN specialty_aliases a ON a.alias = upper(k.sp) AND k.sp <> ''
),
clean AS (
  SELECT claim_id, line_no, month, category_clean AS service_category,
    specialty_clean AS claim_specialty, payer_clean AS payer, paid_amount,
    received_at, source_file
  FROM clean_all
),
months AS (
  SELECT month, row_number() OVER (ORDER BY month DESC) AS month_rank
  FROM (SELECT DISTINCT month FROM clean)
),
payer_panel AS (
  SELECT mo.month, p.payer, coalesce(s.net, 0) AS net
  FROM months mo
  CROSS JOIN (SELECT DISTINCT payer FROM clean) p
  LEFT JOIN (SELECT month, payer, sum(paid_amount) AS net FROM clean GROUP BY ALL) s
    ON s.month = mo.month AND s.payer = p.payer
)"""


# Queries whose SQL runs over the feed cleaned without the Unknown fill.
UNFILLED = frozenset({"clean_claims_unfilled"})


def query_body(name: str) -> str:
    """The query-specific SQL of ``name``."""
    return resources.files("claimlens.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("claimlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for query ``name``."""
    ctes = common_ctes(fill_unknown=name not in UNFILLED)
    return f"WITH {ctes}\nSELECT * FROM (\n{query_body(name)}\n) AS result"
