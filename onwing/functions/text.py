"""Text clean-up and formatting for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    format_string,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
)

UNKNOWN = "Unknown"
ID_PREFIX = "ENG-"


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` would leave tabs and line breaks."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def title_case(text: Column) -> Column:
    """Capitalize each run of letters, so ``on-watch`` becomes ``On-Watch``; ``initcap`` only splits on spaces."""
    runs = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(runs, lambda run: initcap(run)), "")


def clean_label(text: Column) -> Column:
    """Strip and title-case a manually entered label, replacing null with ``Unknown``."""
    return coalesce(title_case(strip(text)), lit(UNKNOWN))


def contains_ignoring_case(text: Column, term: str) -> Column:
    """Test for a literal substring, ignoring case. ``%`` and ``_`` are not treated as wildcards."""
    return lower(text).contains(term.lower())


def display_id(engine_id: Column) -> Column:
    """Format an engine id for display to crews, such as ``ENG-0042``."""
    return format_string(f"{ID_PREFIX}%04d", engine_id)
