"""Extract hierarchy levels from O*NET-SOC occupation codes such as ``15-1132.00``.

Each level strips a suffix and removes hyphens. A code with no matching suffix is not truncated,
so ``15-1132``, which has no dot, yields 151132 at every level.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobforecast.functions.numbers import to_number

# Patterns for the start of the suffix stripped at each level, and for a complete code.
DETAILED_SUFFIX_PATTERN = r"\."
BROAD_SUFFIX_PATTERN = r"[0-9]\."
MAJOR_SUFFIX_PATTERN = r"[0-9]{4}\."
ONET_CODE_PATTERN = r"\A[0-9]{2}-[0-9]{4}\.[0-9]{2}\z"


def _extract_code_prefix(code: Column, suffix_pattern: str) -> Column:
    return F.regexp_replace(code, f"(?s){suffix_pattern}.*|-", "")


def onet_detailed(code: Column) -> Column:
    """Return the detailed occupation as a string, e.g. ``151132``."""
    return _extract_code_prefix(code, DETAILED_SUFFIX_PATTERN)


def onet_broad(code: Column) -> Column:
    """Return the broad occupation as a number, e.g. 15113, or null if the prefix is not numeric."""
    return to_number(_extract_code_prefix(code, BROAD_SUFFIX_PATTERN))


def onet_major(code: Column) -> Column:
    """Return the major group as a number, e.g. 15, or null if the prefix is not numeric."""
    return to_number(_extract_code_prefix(code, MAJOR_SUFFIX_PATTERN))


def occupation_group(code: Column) -> Column:
    """Return the first two characters if both are digits, otherwise null."""
    return F.when(code.rlike(r"\A[0-9]{2}"), F.substring(code, 1, 2))


def is_well_formed(code: Column) -> Column:
    """Check whether the entire string matches the O*NET-SOC code format."""
    return code.rlike(ONET_CODE_PATTERN)
