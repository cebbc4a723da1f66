"""Rules for grouping and labelling links in the report."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The link name reserved for a campaign's total row, and that row's display label.
TOTAL = "TOTAL"
TOTAL_LABEL = "TOTAL (%d links)"

_TOTAL_LABEL_PATTERN = r"^TOTAL \([0-9]+ links\)\z"


def is_named(link: Column) -> Column:
    """Check whether the link is neither null nor empty. Never null."""
    return link.isNotNull() & (link != "")


def link_bucket(link: Column) -> Column:
    """Return the link's grouping key in the report: its name, or TOTAL if it is null or empty."""
    return F.when(is_named(link), link).otherwise(TOTAL)


def has_own_row(link: Column) -> Column:
    """Check whether the link gets its own report row. Links in the TOTAL bucket only count towards the campaign total."""
    return link_bucket(link) != TOTAL


def adds_to_total_money(link: Column) -> Column:
    """Check whether the link's revenue counts towards the total. False if it is null, empty or contains TOTAL."""
    return ~link_bucket(link).contains(TOTAL)


def total_label(link_count: Column) -> Column:
    """Format the label of a total row. It uses the plural 'links' even when the count is 1."""
    return F.format_string(TOTAL_LABEL, link_count)


def is_total_label(link: Column) -> Column:
    """Check whether a stored link name exactly matches the format of a total row's label."""
    return link.rlike(_TOTAL_LABEL_PATTERN)
