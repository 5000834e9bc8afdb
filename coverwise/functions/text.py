"""Text cleaning expressions that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() and str.split() treat as white space,
# written as a Java regex class: tab, line feed, vertical tab, form feed,
# carriage return, the information separators 0x1C-0x1F, space, next line,
# no-break space, ogham space mark, en quad to hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE_CLASS = (r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A"
                    r"\u2028\u2029\u202F\u205F\u3000]")

# Start-anchored email rule: text before the first '@', then text containing
# a '.' that is neither the first nor the last character before any next '@'.
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+"

# Stricter rule: the whole email holds one '@' only.
ONE_AT_PATTERN = r"^[^@]+@[^@]+\.[^@]+\z"

# Benefit vocabularies, compared stripped and ignoring case.
CLAIM_TYPES = ("Medical", "Pharmacy", "Dental", "Vision", "Behavioral")
PLAN_TYPES = ("Medical", "Dental", "Vision", "Life", "Disability")

_REST = 1 << 30  # substring length meaning "to the end"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip(x) -> Column:
    """Remove leading and trailing white space (Unicode, as Python strips)."""
    return F.regexp_replace(_c(x), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def collapse_spaces(x) -> Column:
    """Split at runs of white space, drop empty pieces, join with one space."""
    return strip(F.regexp_replace(_c(x), f"{WHITESPACE_CLASS}+", " "))


def stripped_or_null(x) -> Column:
    """The stripped text, or null when it is empty."""
    s = strip(x)
    return F.when(s != "", s)


def email_valid(x, pattern: str = EMAIL_PATTERN) -> Column:
    """True when ``pattern`` is found in the stripped email, ignoring case; never null."""
    return F.coalesce(strip(x).rlike(f"(?i){pattern}"), F.lit(False))


def email_domain(x) -> Column:
    """Text after the last '@', lower-cased and stripped; null without an '@'."""
    c = _c(x)
    return F.when(c.contains("@"), strip(F.lower(F.substring_index(c, "@", -1))))


def bad_email_reason(x) -> Column:
    """Ledger reason for a rejected email: ``bad_email:<stripped>`` or ``bad_email:nan``."""
    return F.concat(F.lit("bad_email:"), F.coalesce(strip(x), F.lit("nan")))


def coerce_iso_date(x) -> Column:
    """A stripped ``yyyy-MM-dd`` text that names a real day, else null."""
    s = strip(x)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(s, "yyyy-MM-dd"))


def capitalize_words(x) -> Column:
    """Collapse white space, then give each piece an upper-case first
    character and lower-case rest.  An all-space text gives ''; null stays null."""
    pieces = F.split(collapse_spaces(x), " ")
    fixed = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                    F.lower(F.substring(p, 2, _REST))))
    return F.array_join(fixed, " ")


def carrier_norm(x) -> Column:
    """Canonical carrier spelling (see :func:`capitalize_words`)."""
    return capitalize_words(x)


def _upper_letter(letter: Column) -> Column:
    """One letter in upper case; a letter whose upper case takes several letters stays."""
    return F.when(F.length(F.upper(letter)) == 1, F.upper(letter)).otherwise(letter)


def _lower_letters(word: Column) -> Column:
    """Each letter in lower case on its own, so the word's length never changes."""
    return F.array_join(F.transform(F.regexp_extract_all(word, F.lit("(?s)(.)"), 1), lambda x: F.substring(F.lower(x), 1, 1)), "")


def title_case(x) -> Column:
    """Collapse white space, then capitalise every maximal run of letters.

    ``o'neil MARY-jane 3rd`` becomes ``O'Neil Mary-Jane 3Rd``.  Null or empty
    input gives null; a name of only white space gives ''.
    """
    c = _c(x)
    runs = F.regexp_extract_all(collapse_spaces(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(runs, lambda r: F.when(r.rlike(r"^\p{L}"), F.concat(
        _upper_letter(F.substring(r, 1, 1)), _lower_letters(F.substring(r, 2, _REST)))).otherwise(r))
    return F.when(c.isNull() | (c == ""), F.lit(None)).otherwise(F.array_join(fixed, ""))


def note_pairs(x) -> Column:
    """Array of ``struct(k, v)`` note parts in text order, before key merging.

    Split on ';', '|' or ','; keep parts holding ':'; split each at its first
    ':' and strip both sides.  Null gives an empty array.
    """
    parts = F.filter(F.split(F.coalesce(_c(x), F.lit("")), "[;|,]", -1),
                     lambda p: F.instr(p, ":") > 0)
    return F.transform(parts, lambda p: F.struct(
        strip(F.substring_index(p, ":", 1)).alias("k"),
        strip(F.substring(p, F.instr(p, ":") + 1, _REST)).alias("v")))


def parse_notes(x) -> Column:
    """Parse ``key:value`` notes into a map; a repeated key keeps its first
    position and takes the value of its last occurrence; null gives ``{}``.

    A single expression, for ad-hoc use.  Spark re-evaluates expressions
    captured inside lambdas, so on whole tables prefer
    :func:`with_notes_map`, which stages the intermediate arrays as columns.
    """
    pairs = note_pairs(x)
    keys = F.array_distinct(F.transform(pairs, lambda e: e["k"]))
    values = F.transform(keys, lambda k: F.element_at(
        F.filter(pairs, lambda e: e["k"] == k), -1)["v"])
    return F.map_from_arrays(keys, values)


def with_notes_map(df, source: str, target: str):
    """Add ``target``: :func:`parse_notes` of ``source``, in O(n log n) per note.

    Parts are tagged with their position and sorted by (key, position), so
    the first and last occurrence of every key sit at the edges of its run;
    the merged entries are put back in order of first appearance.  Each
    intermediate array is its own column, so lambdas read it instead of
    recomputing it.
    """
    tagged = F.transform(note_pairs(source), lambda e, i: F.struct(
        e["k"].alias("k"), i.alias("i"), e["v"].alias("v")))
    staged = df.withColumn("__notes_sorted", F.array_sort(tagged))
    by_key = F.col("__notes_sorted")
    n = F.size(by_key)
    firsts = F.filter(by_key, lambda e, j: (j == 0) | (by_key[j - 1]["k"] != e["k"]))
    lasts = F.filter(by_key, lambda e, j: (j == n - 1) | (by_key[j + 1]["k"] != e["k"]))
    merged = F.array_sort(F.arrays_zip(
        F.transform(firsts, lambda e: e["i"]).alias("i"),
        F.transform(lasts, lambda e: e["k"]).alias("k"),
        F.transform(lasts, lambda e: e["v"]).alias("v")))
    staged = staged.withColumn("__notes_merged", merged)
    m = F.col("__notes_merged")
    out = F.map_from_arrays(F.transform(m, lambda e: e["k"]), F.transform(m, lambda e: e["v"]))
    return staged.withColumn(target, out).drop("__notes_sorted", "__notes_merged")


def normalized_type(x) -> Column:
    """Stripped, first letter upper case and the rest lower case; null stays null."""
    s = strip(x)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, _REST)))


def in_vocabulary(x, vocabulary) -> Column:
    """True when the stripped value matches one of ``vocabulary`` ignoring case."""
    return F.coalesce(F.lower(strip(x)).isin([v.lower() for v in vocabulary]), F.lit(False))
