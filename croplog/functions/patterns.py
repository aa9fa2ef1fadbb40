"""Search terms: exact match ignoring case and trailing blanks, and substring patterns with simple wildcards.

A substring pattern uses `%` for any run of characters, `_` for one character, `[abc]` or `[a-c]` for one character of
a set and `[^a]` for one character outside it; every other character is literal, backslash, dot and parentheses
included. One SQL expression turns a term into a Java regular expression, for lookups from Python and from SQL alike.
The term is bound as a value and never pasted into SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The regular expression that finds `term`, read as a wildcard pattern, anywhere in a string. The term is cut into sets
# and single characters. In a set, `a-c` is a range; a reversed range holds no character, and a set left empty matches
# none. A bracket that closes no set is literal, so `[]` is two plain characters. The flags ignore case by Unicode rules
# and let wildcards cross line breaks.
PATTERN_REGEX_SQL = r"""
concat('(?ius)', array_join(transform(regexp_extract_all(term, r'(?s)\[.[^\]]*\]|.', 0), token -> CASE
  WHEN token = '%' THEN '.*'
  WHEN token = '_' THEN '.'
  WHEN length(token) = 1 THEN concat(r'\Q', token, r'\E')
  ELSE regexp_replace(regexp_replace(concat(
    if(length(token) > 3 AND substr(token, 2, 1) = '^', '[^', '['),
    array_join(transform(
      regexp_extract_all(substr(token, if(length(token) > 3 AND substr(token, 2, 1) = '^', 3, 2)), r'(?s).-[^\]]|.(?!$)', 0),
      item -> CASE
        WHEN length(item) = 1 THEN concat(r'\Q', item, r'\E')
        WHEN substr(item, 1, 1) <= substr(item, 3, 1)
          THEN concat(r'\Q', substr(item, 1, 1), r'\E-\Q', substr(item, 3, 1), r'\E')
        ELSE '' END), ''),
    ']'), r'^\[\]$', '(?!)'), r'^\[\^\]$', '.')
  END), ''))
"""


def contains_pattern(column: str | Column, term: str | None) -> Column:
    """True where the column holds a substring matching the pattern; a null or empty term matches any non-null value."""
    col = F.col(column) if isinstance(column, str) else column
    if term is None or term == "":
        return col.isNotNull()
    regex = F.call_function("transform", F.array(F.lit(term)), F.expr(f"term -> {PATTERN_REGEX_SQL}"))
    return F.rlike(col, regex[0])


def equals_term(column: str | Column, term: str | None) -> Column:
    """Equality ignoring case and trailing blanks; leading blanks and accents count. A null term matches nothing."""
    col = F.col(column) if isinstance(column, str) else column
    if term is None:
        return F.lit(False)
    return F.lower(F.rtrim(col)) == F.lower(F.rtrim(F.lit(term)))


def name_order(column: str | Column) -> Column:
    """Sort key for names: case and trailing blanks ignored, nulls first."""
    col = F.col(column) if isinstance(column, str) else column
    return F.lower(F.rtrim(col)).asc_nulls_first()
