"""Column expressions for object store keys from notifications and listings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only keys with this prefix are loaded, so that a job's own output never triggers another load.
RAW_PREFIX = "raw/"

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def in_zone(prefix: str = RAW_PREFIX) -> Column:
    """Check whether `object_key` starts with the case-sensitive prefix, regardless of subfolder or extension."""
    return F.col("object_key").startswith(prefix)


def decode_key(key: Column) -> Column:
    """URL-decode a key: `+` is a space and `%XX` a UTF-8 byte. Malformed keys are returned unchanged."""
    has_invalid_escape = key.rlike("%(?![0-9A-Fa-f]{2})")
    # The decoder replaces invalid UTF-8 with U+FFFD, so mask any U+FFFD already in the key to avoid false positives.
    masked = F.regexp_replace(key, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    has_invalid_utf8 = F.try_url_decode(masked).contains(_REPLACEMENT_CHARACTER)
    return F.when(has_invalid_escape | has_invalid_utf8, key).otherwise(
        F.try_url_decode(key)
    )
