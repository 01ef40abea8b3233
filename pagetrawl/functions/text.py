"""Text normalisation and tokenisation, shared by pages, links and queries."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    translate,
    when,
)

# A token is a run of ASCII letters; blanks are the characters U+0000 to U+0020 (space).
TOKEN_PATTERN = "[a-zA-Z]+"
BLANKS = "".join(map(chr, range(ord(" ") + 1)))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with one space, preserving non-breaking spaces."""
    return regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def trim_blanks(text: Column | str) -> Column:
    """Remove spaces and control characters from both ends."""
    return btrim(text, lit(BLANKS))


def clean_text(text: Column | str) -> Column:
    """Collapse whitespace and trim. Bodies are stored in this form, and all offsets refer to it."""
    return trim_blanks(collapse_whitespace(text))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null or contains only blanks."""
    return coalesce(trim_blanks(text) == "", lit(True))


def capitalize(text: Column | str) -> Column:
    """Upper-case the first character, unless it would expand to several (e.g. German sharp s)."""
    first = substring(text, 1, 1)
    upper = F.upper(first)
    return concat(
        when(length(upper) == 1, upper).otherwise(first), substr(text, lit(2))
    )


def ascii_lower(text: Column | str) -> Column:
    """Lower-case ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_tokens(text: Column | str) -> Column:
    """Extract the tokens of a text in order, preserving case."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def extract_terms(text: Column | str) -> Column:
    """Extract the lower-cased tokens of a text in order."""
    return transform(extract_tokens(text), lower)


def token_count(text: Column | str) -> Column:
    """Count the tokens in a text."""
    return regexp_count(text, lit(TOKEN_PATTERN))


def query_terms(text: Column | str) -> Column:
    """Split a query into lower-cased terms, in order; empty for a null or blank query.

    Terms are split on whitespace only, so ``c++`` remains a single term and matches no page.
    """
    terms = regexp_extract_all(trim_blanks(lower(text)), lit(r"\S+"), 0)
    return coalesce(terms, array())


def normal_query(text: Column | str) -> Column:
    """Normalise a query's case and whitespace; a null or blank query becomes an empty string."""
    return array_join(query_terms(text), " ")
