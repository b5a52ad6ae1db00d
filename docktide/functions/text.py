"""String expressions for station names and file names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_keyword(
    name: Column, keywords: Sequence[str], whole_words: bool = False
) -> Column:
    """Check whether a name contains any of the keywords, ignoring ASCII case."""
    if not keywords:
        return F.lit(False)
    pattern = "(?:" + "|".join(rf"\Q{keyword}\E" for keyword in keywords) + ")"
    if whole_words:
        pattern = rf"(?<![\p{{L}}\p{{N}}]){pattern}(?![\p{{L}}\p{{N}}])"
    return name.rlike(f"(?i){pattern}")


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def folder_name(text: Column) -> Column:
    """Sanitize text into a short, readable folder name, with a hash suffix to avoid collisions."""
    slug = F.substring(F.regexp_replace(text, "[^A-Za-z0-9_-]", "_"), 1, 64)
    return F.concat(slug, F.lit("-"), F.substring(F.md5(text), 1, 8))


def extract_file_month(name: Column) -> Column:
    """Extract the ``yyyyMM`` prefix from the name of a monthly trip file."""
    return F.substring(name, 1, 6)


def decode_path(uri: Column) -> Column:
    """Decode a percent-encoded path from Spark's file metadata."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def source_file_path() -> Column:
    """Return the path of the file that a row was read from."""
    return decode_path(F.col("_metadata.file_path"))
