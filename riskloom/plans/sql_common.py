"""SQL fragments shared by the equivalent SQL statements of the jobs.

Each job module keeps, beside the job, a SQL statement stating the same
result over the stored tables (registered as views under their table
names).  The statements are written for DuckDB and are used as independent
checks of the Spark plans: the history is stated with a correlated
subquery, not with the window-and-join plan the library runs.
"""

OPEN_SQL = "99991231235959"

# The rebuilt history: every delivered row, with validTo replaced by the least
# non-null of the delivered validTo, OPEN and the next start of the same key.
HISTORY_CTE = f"""
h AS (
  SELECT r.*,
    least(r.validTo, {OPEN_SQL}, (
      SELECT min(x.validFrom) FROM risk_drops x
      WHERE x.riskSource.tradeId IS NOT DISTINCT FROM r.riskSource.tradeId
        AND x.valuationDate IS NOT DISTINCT FROM r.valuationDate
        AND x.valuationContext.description IS NOT DISTINCT FROM r.valuationContext.description
        AND x.measure.name IS NOT DISTINCT FROM r.measure.name
        AND x.validFrom > r.validFrom)) AS h_valid_to
  FROM risk_drops r
)"""

# The identifying columns of a document-level report.
SUMMARY_COLUMNS = """
  riskSource.sourceIdentifier AS source_id,
  riskSource.tradeId AS trade_id,
  valuationDate AS valuation_date,
  valuationContext.description AS description,
  measure.name AS measure_name,
  scenario.name AS scenario_name,
  validFrom AS valid_from"""

# Trade ids held in the default report books.
BOOK_MEMBERS_CTE = """
members AS (
  SELECT DISTINCT "index".tradeId AS member_trade_id FROM trade_index
  WHERE "index".bookId IN ('0300', '300', '0007', '3103') AND "index".tradeId IS NOT NULL
)"""


def history_report(where: str) -> str:
    """Summary columns of the history rows matching ``where``."""
    return f"WITH {HISTORY_CTE}\nSELECT {SUMMARY_COLUMNS},\n  h_valid_to AS valid_to\nFROM h\nWHERE {where}"


def delivered_report(where: str, extra: str = "") -> str:
    """Summary columns of the delivered rows matching ``where``."""
    return f"SELECT {SUMMARY_COLUMNS},\n  validTo AS valid_to{extra}\nFROM risk_drops\nWHERE {where}"
