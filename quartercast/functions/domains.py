"""Expressions for email domains, which are used as company identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, substring_index


def email_domain(email: Column | str) -> Column:
    """Return the lowercased text after the last `@`, or the whole string if there is none. Whitespace is not trimmed."""
    return lower(substring_index(email, "@", -1))


def is_malformed_email(email: Column) -> Column:
    """Return true unless the address has exactly one `@`, text on both sides and no spaces. Null input returns null."""
    return ~email.rlike(r"\A[^@ ]+@[^@ ]+\z")
