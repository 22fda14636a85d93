"""Default parameters of the report jobs.

Every job takes its parameters as keyword arguments; these are the values it
uses when the caller passes none, so a job can be launched with only a
session and the folder holding the tables.
"""

# Books of the desk-level reports; ids are exact strings ("0300" is not "300").
BOOKS = ("0300", "300", "0007", "3103")
# Business day and instants of the daily "as known at" reports.
DAY = 20240315
AT = 20240315200000
PUBLISHED_AT = 20240315180000
END_OF_DAY = 20240315235959
# Earlier and later instants of the intraday change reports.
T1 = 20240315090000
T2 = 20240315210000
# Instant of the all-days snapshot.
ALL_DAYS_AT = 20240320120000
# Literal trade ids of the short-list lookup.
TRADE_IDS = ("TR0000000000", "TR0000000005", "TR0100000003")
# Window of the overlap query (validFrom before, validTo after).
OVERLAP_FROM_BEFORE = 20240310120000
OVERLAP_TO_AFTER = 20240312000000
# Half-open batch-timestamp window.
BATCH_START = 20240310000000
BATCH_END = 20240311000000
# Paths of the projection report.
PROJECTED_PATHS = ("riskSource.tradeId", "measure.name", "valuationContext.batcTimestamp", "validFrom")
# Load instant stamped on freshly read documents.
LOAD_AT = 20240501000000
# Batch day of the single-batch expiry and key reports.
BATCH_DAY = 20240315
# Consecutive drop folders of the bulk load (crosses a month end).
DROP_START = 20240329
DROP_DAYS = 5
# Calendar range of the per-day book counts (crosses a month end).
RANGE_FIRST_DAY = 20240328
RANGE_LAST_DAY = 20240402
# Sampling fraction and seed of the manual-check sample.
SAMPLE_FRACTION = 0.001
SAMPLE_SEED = 42
# Run times of the batches to take back out of the history (half-open).
FAULTY_START = 20240318190000
FAULTY_END = 20240320190000
# Standard hedging tenors, in years.
PILLARS = (1, 5, 10, 30)
# Versions that ended by then go to the archive.
ARCHIVE_CUTOFF = 20240401000000
# Measure of the evening rerun, and the time of day (HHmmss) from which its batches ran.
RERUN_MEASURE = "VEGA"
RERUN_FROM = 193000
