"""Cleaning: raw recall records to the typed 20-column ``recalls`` fact.

Every step is a narrow, per-row projection (no shuffle, no UDF), so cleaning
runs as one whole-stage-codegen span fused with the Parquet scan, and the row
count is preserved by construction. Steps, in order:

1. known cell corrections on raw text (before any parsing);
2. ``yyyyMMdd`` date parsing, unreadable dates become NULL;
3. state normalisation, keeping ``state_raw``;
4. sentinel recoding of the voluntary/mandated flag;
5. reason categorisation by ordered regex rules;
6. projection to the fixed column list (dropping ``product_type`` and ``openfda``).
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallspark import rules
from recallspark.functions import parse_ymd, reason_category
from recallspark.schemas import RECALLS_COLUMNS


def apply_known_fixes(df: DataFrame, fixes: Mapping[str, Mapping[str, str]] = rules.KNOWN_FIXES) -> DataFrame:
    """Overwrite raw cells of specific recalls by key, before parsing.

    The fixes are a small code-level table, so they compile to a CASE on the key
    rather than a join: no shuffle and no broadcast.
    """
    by_column: dict[str, list[tuple[str, str]]] = {}
    for key, cells in fixes.items():
        for column, value in cells.items():
            by_column.setdefault(column, []).append((key, value))
    updates = {}
    for column, pairs in by_column.items():
        expr = None
        for key, value in pairs:
            cond = F.col("recall_number") == F.lit(key)
            expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
        updates[column] = expr.otherwise(F.col(column))
    return df.withColumns(updates) if updates else df


def parse_dates(df: DataFrame, columns: Sequence[str] = rules.DATE_COLUMNS) -> DataFrame:
    """Parse each ``yyyyMMdd`` column to DATE; bad text becomes NULL."""
    return df.withColumns({c: parse_ymd(c) for c in columns})


def event_id_as_long(text: Column | str) -> Column:
    """Event id text as a base-10 integer; surrounding spaces and leading zeros
    are allowed, anything else (empty, letters, overflow) gives NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"^ *[+-]?[0-9]+ *\z"), F.trim(c).try_cast("long"))


def normalize_state(
    df: DataFrame,
    codes: Sequence[str] = rules.US_STATE_CODES,
    country: str = rules.US_COUNTRY,
) -> DataFrame:
    """Keep ``state`` only for exact allowed codes of the home country.

    The original text is preserved in ``state_raw``. Matching is exact: no
    trimming and no case folding.
    """
    keep = (F.col("country") == F.lit(country)) & F.col("state").isin(list(codes))
    return df.withColumns({
        "state_raw": F.col("state"),
        "state": F.when(keep, F.col("state")),
    })


def state_is_kept(state: Column | str, country: Column | str) -> Column:
    """TRUE when state cleaning keeps the value (NULL-safe, never NULL itself)."""
    s = F.col(state) if isinstance(state, str) else state
    c = F.col(country) if isinstance(country, str) else country
    return F.coalesce((c == F.lit(rules.US_COUNTRY)) & s.isin(list(rules.US_STATE_CODES)), F.lit(False))


def recode_voluntary(df: DataFrame, column: str = "voluntary_mandated") -> DataFrame:
    """Exactly 'N/A' or '' becomes 'Unknown'; NULL stays NULL."""
    c = F.col(column)
    return df.withColumn(
        column,
        F.when(c.isin(list(rules.VOLUNTARY_SENTINELS)), F.lit(rules.VOLUNTARY_UNKNOWN)).otherwise(c),
    )


def categorize_reasons(df: DataFrame, text_column: str = "reason_for_recall") -> DataFrame:
    return df.withColumn("reason_category", reason_category(text_column))


def clean_recalls(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The recalls fact: one row per raw row, repeats kept, 20 columns in order.

    ``keep`` names extra input columns (such as page lineage) carried through
    unchanged after the 20 recalls columns.
    """
    wanted = set(RECALLS_COLUMNS) | {"state", "reason_for_recall"} | set(keep)
    df = raw.select(*[c for c in raw.columns if c in wanted])
    df = apply_known_fixes(df)
    df = parse_dates(df)
    df = normalize_state(df)
    df = recode_voluntary(df)
    df = categorize_reasons(df)
    df = df.withColumn("event_id", event_id_as_long("event_id"))
    return df.select(*RECALLS_COLUMNS, *keep)


def landed_selection(state: str | None = None, lo: str | None = None, hi: str | None = None) -> Column:
    """A condition on landed text that every recall of a selection meets (ISO dates, inclusive).

    Cleaning hides dates and states from the scan. This weaker condition stands
    before it, so that files and row groups without a match are skipped; the
    selection itself is still applied to the cleaned rows. Recalls with a known
    fix always pass."""
    met = F.lit(True)
    if state is not None:
        met = met & (F.col("state") == F.lit(state)) & (F.col("country") == F.lit(rules.US_COUNTRY))
    if lo is not None:
        met = met & (F.col("recall_initiation_date") >= F.lit(lo.replace("-", "")))
    if hi is not None:
        met = met & (F.col("recall_initiation_date") <= F.lit(hi.replace("-", "")))
    return met | F.col("recall_number").isin(list(rules.KNOWN_FIXES))


def cleaning_report(raw: DataFrame, recalls: DataFrame) -> DataFrame:
    """One-row audit of the cleaning step.

    ``known_fixes_applied`` counts rows whose raw text a fix really changed.
    Both inputs are reduced by global aggregates with map-side partial
    aggregation, then the two one-row results are joined.
    """
    fix_hits = None
    for key, cells in rules.KNOWN_FIXES.items():
        for column, value in cells.items():
            hit = (F.col("recall_number") == F.lit(key)) & ~F.col(column).eqNullSafe(F.lit(value))
            fix_hits = hit if fix_hits is None else (fix_hits | hit)
    raw_side = raw.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(fix_hits if fix_hits is not None else F.lit(False)).alias("known_fixes_applied"),
    )
    clean_side = recalls.agg(
        F.count(F.lit(1)).alias("output_rows"),
        F.count_if(F.col("state").isNull()).alias("state_nulled_count"),
        F.count_if(F.col("recall_initiation_date").isNull()).alias("null_initiation"),
        F.count_if(F.col("center_classification_date").isNull()).alias("null_center_classification"),
        F.count_if(F.col("report_date").isNull()).alias("null_report"),
        F.count_if(F.col("termination_date").isNull()).alias("null_termination"),
    )
    return raw_side.crossJoin(clean_side).select(
        F.col("input_rows").cast("long"),
        F.col("output_rows").cast("long"),
        F.col("state_nulled_count").cast("long"),
        F.col("null_initiation").cast("long"),
        F.col("null_center_classification").cast("long"),
        F.col("null_report").cast("long"),
        F.col("null_termination").cast("long"),
        F.col("known_fixes_applied").cast("long"),
        F.array(*[F.lit(c) for c in rules.DROPPED_COLUMNS]).alias("dropped_columns"),
    )


# --- DuckDB reference SQL over the landed tables (views named after the tables).
# Python's Unicode \s is emulated by mapping non-ASCII white space to ' ', and
# \b by an explicit non-word-character class, since RE2 has neither.

_NONWORD = r"[^\p{L}\p{N}\p{M}_]"
_UNICODE_SPACE = r"[\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _re2_pattern(pattern: str) -> str:
    """The rule pattern with each \\b spelled as an explicit word edge."""
    out = re.sub(r"\\b(?=[a-z])", lambda m: f"(?:^|{_NONWORD})", pattern)
    return re.sub(r"(?<=[a-z])\\b", lambda m: f"(?:{_NONWORD}|$)", out)


def _reason_case_sql(text: str) -> str:
    norm = f"regexp_replace(lower({text}), '{_UNICODE_SPACE}', ' ', 'g')"
    arms = "\n".join(
        f"    WHEN regexp_matches({norm}, '{_re2_pattern(p)}') THEN '{label}'" for label, p in rules.REASON_RULES
    )
    return f"CASE\n{arms}\n    ELSE '{rules.RESIDUAL_CATEGORY}' END"


def _date_sql(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{8}}') "
        f"AND try_strptime({text}, '%Y%m%d')::DATE BETWEEN DATE '{rules.DATE_MIN}' AND DATE '{rules.DATE_MAX}' "
        f"THEN try_strptime({text}, '%Y%m%d')::DATE END"
    )


_STATES_SQL = ", ".join(f"'{s}'" for s in rules.US_STATE_CODES)

RECALLS_FROM_RAW_SQL = f"""
SELECT
  recall_number,
  CASE WHEN regexp_full_match(event_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(event_id) AS BIGINT) END AS event_id,
  status,
  classification,
  CASE WHEN voluntary_mandated IN ('N/A', '') THEN 'Unknown' ELSE voluntary_mandated END AS voluntary_mandated,
  initial_firm_notification,
  {_reason_case_sql('reason_for_recall')} AS reason_category,
  reason_for_recall,
  recalling_firm,
  city,
  CASE WHEN country = 'United States' AND state IN ({_STATES_SQL}) THEN state END AS state,
  state AS state_raw,
  country,
  product_description,
  product_quantity,
  distribution_pattern,
  {_date_sql("CASE WHEN recall_number = 'F-0880-2013' THEN '20121207' ELSE recall_initiation_date END")} AS recall_initiation_date,
  {_date_sql('center_classification_date')} AS center_classification_date,
  {_date_sql('report_date')} AS report_date,
  {_date_sql('termination_date')} AS termination_date
FROM recall_raw
"""

CLEAN_RECALLS_SQL = RECALLS_FROM_RAW_SQL

CLEANING_REPORT_SQL = f"""
WITH recalls AS ({RECALLS_FROM_RAW_SQL}),
raw_side AS (
  SELECT count(*)::BIGINT AS input_rows,
         count(*) FILTER (WHERE recall_number = 'F-0880-2013'
                          AND recall_initiation_date IS DISTINCT FROM '20121207')::BIGINT AS known_fixes_applied
  FROM recall_raw
),
clean_side AS (
  SELECT count(*)::BIGINT AS output_rows,
         count(*) FILTER (WHERE state IS NULL)::BIGINT AS state_nulled_count,
         count(*) FILTER (WHERE recall_initiation_date IS NULL)::BIGINT AS null_initiation,
         count(*) FILTER (WHERE center_classification_date IS NULL)::BIGINT AS null_center_classification,
         count(*) FILTER (WHERE report_date IS NULL)::BIGINT AS null_report,
         count(*) FILTER (WHERE termination_date IS NULL)::BIGINT AS null_termination
  FROM recalls
)
SELECT input_rows, output_rows, state_nulled_count, null_initiation, null_center_classification,
       null_report, null_termination, known_fixes_applied, ['openfda', 'product_type'] AS dropped_columns
FROM raw_side CROSS JOIN clean_side
"""
