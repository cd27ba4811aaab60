"""Predefined queries over a folder of Parquet tables. Each takes `(spark, folder)` and returns a DataFrame.

Queries that write take an `output` folder, which defaults to a new one in the cluster's shared folder; the input folder
is never modified. Each `*_sql` module is a simpler DuckDB SQL reference implementation of the corresponding query
module, using the defaults below. The tests compare their results.
"""

from datetime import date, datetime

RUN_DATE = date(2022, 9, 14)
LEDGER_CUT_OFFS = (
    datetime(2022, 7, 20),
    datetime(2022, 9, 14),
    None,
)  # None includes all data loaded so far
CANDIDATE_VERSION = "08_31_2022"
MEDIA_INDUSTRIES = ("Broadcasting", "Media & Internet")
