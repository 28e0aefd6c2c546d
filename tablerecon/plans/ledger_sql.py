"""Reference SQL for the ledger reconciliation views, written for DuckDB.

Each constant states, in plain SQL over the tables ``legacy_txn`` and
``migrated_txn``, what one ledger job returns. Tests run them in DuckDB and
compare the results with the Spark jobs, so the two implementations check
each other. Canonical text is spelled out per column type in the shared
``CANONICAL_SIDES`` prefix.
"""

from __future__ import annotations

from tablerecon.functions.canonical import UNICODE_WHITESPACE

_WS = UNICODE_WHITESPACE


def _text(col: str) -> str:
    return f"coalesce(trim({col}, '{_WS}'), '')"


def _double(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL OR isnan({col}) THEN '' "
        f"WHEN isinf({col}) THEN CASE WHEN {col} > 0 THEN 'inf' ELSE '-inf' END "
        f"WHEN {col} = round({col}) AND abs({col}) < 9.2e18 THEN CAST(CAST({col} AS BIGINT) AS VARCHAR) "
        f"ELSE printf('%.15g', {col}) END"
    )


def _decimal(col: str) -> str:
    return (
        f"coalesce(regexp_replace(regexp_replace(CAST({col} AS VARCHAR), '(\\.[0-9]*[1-9])0+$', '\\1'), "
        f"'\\.0*$', ''), '')"
    )


def _timestamp(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN '' ELSE strftime({col}, '%Y-%m-%d %H:%M:%S') || "
        f"CASE WHEN epoch_us({col}) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us({col}) % 1000000 AS VARCHAR), 6, '0') "
        f"ELSE '' END END"
    )


def _integer(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), '')"


COMMON = (
    "txn_id", "account_no", "txn_ts", "posting_date", "amount", "fee",
    "currency", "status", "channel", "is_reversal", "branch_code", "memo",
)
NON_KEY = COMMON[1:]
_COLS = ", ".join(COMMON)

CANONICAL_SIDES = f"""
WITH l AS (
  SELECT {_integer('txn_id')} AS txn_id, {_text('account_no')} AS account_no, {_timestamp('txn_ts')} AS txn_ts,
         {_integer('posting_date')} AS posting_date, {_double('amount')} AS amount, {_decimal('fee')} AS fee,
         {_text('currency')} AS currency, {_text('status')} AS status, {_text('channel')} AS channel,
         CASE WHEN is_reversal IS NULL THEN '' WHEN is_reversal THEN '1' ELSE '0' END AS is_reversal,
         {_integer('branch_code')} AS branch_code, {_text('memo')} AS memo
  FROM legacy_txn),
r AS (
  SELECT {_double('txn_id')} AS txn_id, {_text('account_no')} AS account_no, {_timestamp('txn_ts')} AS txn_ts,
         {_text('posting_date')} AS posting_date, {_decimal('amount')} AS amount, {_double('fee')} AS fee,
         {_text('currency')} AS currency, {_text('status')} AS status, {_text('channel')} AS channel,
         {_integer('is_reversal')} AS is_reversal, {_integer('branch_code')} AS branch_code, {_text('memo')} AS memo
  FROM migrated_txn),
presence AS (
  SELECT {_COLS}, count(*) FILTER (WHERE side = 1) AS left_count, count(*) FILTER (WHERE side = 2) AS right_count
  FROM (SELECT 1 AS side, * FROM l UNION ALL SELECT 2 AS side, * FROM r) GROUP BY ALL),
one_sided AS (
  SELECT 'Datasource1' AS _datasource, {_COLS}, unnest(range(left_count)) AS copy_no FROM presence WHERE right_count = 0
  UNION ALL
  SELECT 'Datasource2' AS _datasource, {_COLS}, unnest(range(right_count)) AS copy_no FROM presence WHERE left_count = 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id, side ORDER BY {', '.join(NON_KEY)}) AS pair_rank
  FROM (SELECT 1 AS side, * FROM l UNION ALL SELECT 2 AS side, * FROM r)),
pairs AS (
  SELECT a.txn_id, a.pair_rank, {', '.join(f'a.{c} AS l_{c}, b.{c} AS r_{c}' for c in NON_KEY)}
  FROM ranked a JOIN ranked b ON a.txn_id = b.txn_id AND a.pair_rank = b.pair_rank AND a.side = 1 AND b.side = 2)
"""

ROW_COUNTS_SQL = """
SELECT 'RowCount' AS metric, 'Datasource 1' AS source, CAST(count(*) AS BIGINT) AS value FROM legacy_txn
UNION ALL
SELECT 'RowCount', 'Datasource 2', CAST(count(*) AS BIGINT) FROM migrated_txn
"""

ROW_PRESENCE_SQL = CANONICAL_SIDES + f"SELECT {_COLS}, CAST(left_count AS BIGINT) AS left_count, CAST(right_count AS BIGINT) AS right_count FROM presence"

ONLY_IN_DATASOURCE1_SQL = CANONICAL_SIDES + f"SELECT _datasource, {_COLS} FROM one_sided WHERE _datasource = 'Datasource1'"

ONLY_IN_DATASOURCE2_SQL = CANONICAL_SIDES + f"SELECT _datasource, {_COLS} FROM one_sided WHERE _datasource = 'Datasource2'"

UNMATCHED_ROWS_SQL = CANONICAL_SIDES + f"SELECT _datasource, {_COLS} FROM one_sided ORDER BY {_COLS}, _datasource"

SUMMARY_SQL = CANONICAL_SIDES + """
SELECT CAST(sum(left_count) AS BIGINT) AS source1_rows, CAST(sum(right_count) AS BIGINT) AS source2_rows,
       CAST(12 AS BIGINT) AS common_columns, CAST(1 AS BIGINT) AS only_in_ds1_columns, CAST(2 AS BIGINT) AS only_in_ds2_columns,
       CAST(sum(CASE WHEN right_count = 0 THEN left_count ELSE 0 END) + sum(CASE WHEN left_count = 0 THEN right_count ELSE 0 END) AS BIGINT)
         AS unmatched_rows
FROM presence
"""

MISSING_KEYS_SQL = CANONICAL_SIDES + """
SELECT 'Datasource1' AS _datasource, txn_id FROM (SELECT DISTINCT txn_id FROM l EXCEPT SELECT DISTINCT txn_id FROM r)
UNION ALL
SELECT 'Datasource2', txn_id FROM (SELECT DISTINCT txn_id FROM r EXCEPT SELECT DISTINCT txn_id FROM l)
"""

VALUE_COUNT_DELTAS_SQL = CANONICAL_SIDES + f"""
, cells AS (
  SELECT 1 AS side, column_name, value FROM (UNPIVOT l ON {_COLS} INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 2 AS side, column_name, value FROM (UNPIVOT r ON {_COLS} INTO NAME column_name VALUE value)),
counted AS (
  SELECT column_name, value, CAST(count(*) FILTER (WHERE side = 1) AS BIGINT) AS datasource1,
         CAST(count(*) FILTER (WHERE side = 2) AS BIGINT) AS datasource2
  FROM cells GROUP BY column_name, value)
SELECT column_name, value, datasource1, datasource2, datasource1 - datasource2 AS delta,
       CASE WHEN datasource1 > 0 AND datasource2 = 0 THEN 'Datasource1'
            WHEN datasource2 > 0 AND datasource1 = 0 THEN 'Datasource2' ELSE '' END AS only_in
FROM counted
"""

COLUMN_VALUE_DIFFS_SQL = f"""
SELECT column_name, value, datasource1, datasource2, delta, only_in FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY abs(delta) DESC, value) AS rank_in_column
  FROM ({VALUE_COUNT_DELTAS_SQL}))
WHERE rank_in_column <= 25
"""

COLUMN_DRIFT_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, column_name) AS BIGINT) AS rank, column_name, score FROM (
  SELECT column_name, CAST(sum(abs(delta)) AS BIGINT) AS score FROM ({COLUMN_VALUE_DIFFS_SQL}) GROUP BY column_name)
QUALIFY rank <= 10
"""

KEY_ALIGNED_ROWS_SQL = CANONICAL_SIDES + "SELECT txn_id, CAST(pair_rank AS BIGINT) AS pair_rank, " + ", ".join(
    f"l_{c}, r_{c}" for c in NON_KEY
) + " FROM pairs"

CELL_MISMATCHES_SQL = CANONICAL_SIDES + " UNION ALL ".join(
    f"SELECT txn_id, CAST(pair_rank AS BIGINT) AS pair_rank, '{c}' AS _column, l_{c} AS _datasource1, r_{c} AS _datasource2 "
    f"FROM pairs WHERE l_{c} <> r_{c}"
    for c in NON_KEY
)

MISMATCH_COUNTS_BY_COLUMN_SQL = CANONICAL_SIDES + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE l_{c} <> r_{c}) AS BIGINT) AS mismatches, "
    f"CAST(count(*) AS BIGINT) AS pairs FROM pairs"
    for c in NON_KEY
)

CHANGED_PAIRS_BY_ACCOUNT_SQL = CANONICAL_SIDES + """
SELECT l_account_no AS account_no, CAST(count(*) AS BIGINT) AS aligned_pairs,
       CAST(count(*) FILTER (WHERE """ + " OR ".join(f"l_{c} <> r_{c}" for c in NON_KEY) + """) AS BIGINT) AS differing_pairs
FROM pairs GROUP BY l_account_no
"""

DAILY_CONTROL_TOTALS_SQL = CANONICAL_SIDES + """
, both_sides AS (SELECT 1 AS side, posting_date, amount FROM l UNION ALL SELECT 2, posting_date, amount FROM r)
SELECT posting_date,
       CAST(count(*) FILTER (WHERE side = 1) AS BIGINT) AS legacy_rows,
       CAST(count(*) FILTER (WHERE side = 2) AS BIGINT) AS migrated_rows,
       CAST(coalesce(sum(TRY_CAST(NULLIF(amount, '') AS DECIMAL(38,6))) FILTER (WHERE side = 1), 0) AS DECIMAL(38,6)) AS legacy_amount,
       CAST(coalesce(sum(TRY_CAST(NULLIF(amount, '') AS DECIMAL(38,6))) FILTER (WHERE side = 2), 0) AS DECIMAL(38,6)) AS migrated_amount,
       CAST(count(*) FILTER (WHERE side = 1) - count(*) FILTER (WHERE side = 2) AS BIGINT) AS rows_diff,
       CAST(coalesce(sum(TRY_CAST(NULLIF(amount, '') AS DECIMAL(38,6))) FILTER (WHERE side = 1), 0)
            - coalesce(sum(TRY_CAST(NULLIF(amount, '') AS DECIMAL(38,6))) FILTER (WHERE side = 2), 0) AS DECIMAL(38,6)) AS amount_diff
FROM both_sides GROUP BY posting_date
"""

UNMATCHED_BY_POSTING_DATE_SQL = CANONICAL_SIDES + """
SELECT posting_date, _datasource, CAST(count(*) AS BIGINT) AS rows FROM one_sided GROUP BY posting_date, _datasource
"""

# Query name -> reference SQL.
LEDGER_REFERENCE_SQL = {
    "row_counts": ROW_COUNTS_SQL,
    "row_presence": ROW_PRESENCE_SQL,
    "only_in_datasource1": ONLY_IN_DATASOURCE1_SQL,
    "only_in_datasource2": ONLY_IN_DATASOURCE2_SQL,
    "unmatched_rows": UNMATCHED_ROWS_SQL,
    "summary": SUMMARY_SQL,
    "missing_keys": MISSING_KEYS_SQL,
    "value_count_deltas": VALUE_COUNT_DELTAS_SQL,
    "column_value_diffs": COLUMN_VALUE_DIFFS_SQL,
    "column_drift_ranking": COLUMN_DRIFT_RANKING_SQL,
    "key_aligned_rows": KEY_ALIGNED_ROWS_SQL,
    "cell_mismatches": CELL_MISMATCHES_SQL,
    "mismatch_counts_by_column": MISMATCH_COUNTS_BY_COLUMN_SQL,
    "changed_pairs_by_account": CHANGED_PAIRS_BY_ACCOUNT_SQL,
    "daily_control_totals": DAILY_CONTROL_TOTALS_SQL,
    "unmatched_by_posting_date": UNMATCHED_BY_POSTING_DATE_SQL,
}
