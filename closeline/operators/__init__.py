"""Finance transformations that take the books or another report and return a DataFrame.

Each function documents how it handles duplicates. Statutory views and controls use *raw rows as
delivered*, including duplicates and restated versions, so they reconcile with each other and
source data quality issues stay visible. Customer, invoice and ledger entry analyses
*deduplicate* to the latest version of each record.

`sql/` contains an independent DuckDB implementation of each report that can be expressed in SQL.
"""
