"""Column expressions for parsing wiki links of the form ``[[Target#section|label]]``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    substring_index,
    trim,
)

from pagetrawl.functions.text import capitalize, collapse_whitespace

# Wiki markup. The link pattern's second alternative consumes an unclosed link without capturing
# it, which avoids repeatedly rescanning text that contains many opening brackets.
LINK_PATTERN = r"\[\[(?:([^\]]++)\]\]|[^\]]*+)"
REDIRECT_PATTERN = r"(?i)^#redirect ?\[\[([^\]]++)\]\]"
CATEGORY_PREFIX = "Category:"


def extract_links(text: Column | str) -> Column:
    """Extract the text inside each link's brackets, in order; empty for an unclosed link."""
    return regexp_extract_all(text, lit(LINK_PATTERN), 1)


def names_target(link: Column | str) -> Column:
    """Return whether a link has a non-empty target; false for links such as ``[[#top]]``."""
    return ~substring(link, 1, 1).isin("", "#", "|")


def link_target(link: Column | str) -> Column:
    """Return a link's target title, which is capitalised but not trimmed and may be empty."""
    return capitalize(
        substring_index(substring_index(collapse_whitespace(link), "|", 1), "#", 1)
    )


def link_label(link: Column | str) -> Column:
    """Return the text after a link's first ``|``, or null if it has no ``|``."""
    return get(split(collapse_whitespace(link), r"\|", 2), 1)


def redirect_link(body: Column | str) -> Column:
    """Extract the link from a leading ``#REDIRECT [[...]]``; empty if there is no redirect."""
    return regexp_extract(body, REDIRECT_PATTERN, 1)


def normalize_title(title: Column | str) -> Column:
    """Collapse runs of underscores and spaces to one space, then trim and capitalise the title."""
    return capitalize(trim(regexp_replace(title, "[ _]+", " ")))
