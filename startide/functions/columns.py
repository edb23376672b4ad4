"""Column expressions over names, archive labels, JSON fields and text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Archive file names: the UTC hour as yyyy-MM-dd-H (hour not zero-padded), then .json.gz.
ARCHIVE_PATTERN = r"^(\d{4}-\d{2}-\d{2}-\d{1,2})\.json\.gz$"
HOUR_LABEL_FORMAT = "yyyy-MM-dd-H"

# ISO-8601 instants with a zone designator: Z or an offset such as +08:00.
ISO_INSTANT_PATTERN = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
                       r"(Z|[+-]\d{2}(:?\d{2})?)$")

# Leading or trailing white space in the sense of Python's str.strip(): Unicode white
# space plus the ASCII information separators U+001C to U+001F.
EDGE_SPACE_PATTERN = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def hour_from_archive(archive: str | Column = "archive") -> Column:
    """The archive's hour, parsed from its file name; null for names of another form."""
    col = F.col(archive) if isinstance(archive, str) else archive
    label = F.regexp_extract(col, ARCHIVE_PATTERN, 1)
    return F.try_to_timestamp(F.nullif(label, F.lit("")), F.lit(HOUR_LABEL_FORMAT))


def archive_label(hour: str | Column = "hour") -> Column:
    """``yyyy-MM-dd-H.json.gz`` for an hour, the hour not zero-padded."""
    col = F.col(hour) if isinstance(hour, str) else hour
    return F.concat(F.date_format(col, HOUR_LABEL_FORMAT), F.lit(".json.gz"))


def owner_of(name: str | Column = "repo_name") -> Column:
    """Text before the first '/', or null when there is none."""
    col = F.col(name) if isinstance(name, str) else name
    return F.when(F.instr(col, "/") > 0, F.substring_index(col, "/", 1))


def name_of(name: str | Column = "repo_name") -> Column:
    """Text after the first '/', which may hold more slashes or be empty; null without one."""
    col = F.col(name) if isinstance(name, str) else name
    pos = F.instr(col, "/")
    return F.when(pos > 0, col.substr(pos + 1, F.length(col)))


def is_lookupable(name: str | Column = "repo_name") -> Column:
    col = F.col(name) if isinstance(name, str) else name
    return F.instr(col, "/") > 0


def parse_instant(text: str | Column) -> Column:
    """An ISO-8601 instant with Z or an offset, as a UTC timestamp; null otherwise."""
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(trimmed))


def strip_edges(text: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode included."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(col, EDGE_SPACE_PATTERN, "")


def variant_integer(v: Column, path: str = "$") -> Column:
    """The 64-bit integer at ``path`` of a variant, or null when it is absent or written otherwise."""
    inner = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(inner) == F.lit("BIGINT"), F.try_variant_get(inner, "$", "bigint"))


def variant_string(v: Column, path: str = "$") -> Column:
    """The string at ``path`` of a variant, or null when it is absent or not a JSON string."""
    inner = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(inner) == F.lit("STRING"), F.try_variant_get(inner, "$", "string"))
