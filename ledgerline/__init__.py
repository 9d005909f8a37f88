"""ledgerline: card-banking batch and streaming data jobs on Spark SQL.

The package is a set of plain functions from DataFrame to DataFrame (or
Column to Column).  Catalyst plans every job; nothing is collected to the
driver except small status figures.

Subpackages
-----------
sources    readers for file tables, dated layouts and JDBC
sinks      writers for files, JDBC, REST endpoints and wide-column stores
functions  column expressions: score bands, event categories, casts, masks
operators  DataFrame transforms: filters, joins, dedup, history, upserts
plans      reports and end-to-end batch jobs over the card-banking tables
streaming  Structured Streaming decode, dedup, windows and dead letters
"""

__version__ = "0.1.0"
