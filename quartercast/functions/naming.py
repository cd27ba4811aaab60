"""Model file names and version names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_string, substring_index, to_date

# Model file name format (without extension) and the date pattern of version names.
MODEL_NAME_FORMAT = "%s_lookback%d_epoch%d_batch%d"
VERSION_PATTERN = "MM_dd_yyyy"


def model_name() -> Column:
    """Return a trial's model file name. The company is truncated at its first dot, so the name is not a unique key."""
    company_prefix = substring_index("company", ".", 1)
    return format_string(
        MODEL_NAME_FORMAT, company_prefix, "look_back", "epochs", "batch_size"
    )


def version_date(version: Column | str) -> Column:
    """Parse a version name as a date. Versions are ordered by this date, not lexicographically."""
    return to_date(version, VERSION_PATTERN)
