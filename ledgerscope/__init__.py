"""ledgerscope: budget-versus-actual variance analytics on Spark DataFrames.

The library reconciles transaction-level actuals with monthly budgets at the
grain month x department x category x region x account type, rolls the
reconciled cells up into reporting views and dashboard measures, checks the
quality of the underlying tables, loads raw ledger uploads, builds
driver-based plans and keeps results current from a stream of postings.

Every operator is a plain DataFrame-to-DataFrame function built from Spark's
built-in expressions, so Catalyst prunes columns, pushes filters to the
Parquet scan and plans partial aggregation before each shuffle.
"""

__version__ = "0.1.0"

# Version of the folder layout of stored job state; a change never resumes state written by another.
STORE_LAYOUT = 4
