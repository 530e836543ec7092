"""Text helpers for matching user-supplied regexes, validating formats and normalizing names."""

import re
import unicodedata

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# POSIX character classes mapped to their ASCII ranges.
_POSIX_CLASSES = {
    "[:alnum:]": "0-9A-Za-z",
    "[:alpha:]": "A-Za-z",
    "[:ascii:]": r"\x00-\x7f",
    "[:blank:]": r"\x20\t",
    "[:cntrl:]": r"\x00-\x1f\x7f",
    "[:digit:]": "0-9",
    "[:graph:]": "!-~",
    "[:lower:]": "a-z",
    "[:print:]": r"\x20-~",
    "[:punct:]": r"!-/:-@\[-`{-~",
    "[:space:]": r"\x20\t-\r",
    "[:upper:]": "A-Z",
    "[:word:]": "0-9A-Z_a-z",
    "[:xdigit:]": "0-9A-Fa-f",
}
# Replacements that preserve Java semantics for escapes the `regex` module interprets differently.
_JAVA_ESCAPES = {
    r"\d": "[0-9]",
    r"\D": "[^0-9]",
    r"\s": r"[\x20\t-\r]",
    r"\S": r"[^\x20\t-\r]",
    r"\w": "[0-9A-Z_a-z]",
    r"\W": "[^0-9A-Z_a-z]",
    r"\z": r"\Z",
    r"\Z": r"(?=\n?\Z)",
}
# Matches escapes, and groups with a large or unbounded non-possessive quantifier.
_ESCAPE_OR_REPEATED_GROUP = re.compile(
    r"\\.|(\)(?:[*+]|\{\d+,\}|\{(?:\d+,)?\d{3,}\})(?!\+))", re.DOTALL
)


def contains_match(text: Column, perl_pattern: str) -> Column:
    """Check whether non-null text contains a match for a user-supplied Perl-style pattern.

    Java's engine recurses on each repetition of a group, so long text would fail the task with a stack overflow.
    Such patterns run in the `regex` module, which backtracks on the heap, once per distinct value in a batch.
    """
    python_regex = (
        _compile_python_regex(perl_pattern)
        if any(_ESCAPE_OR_REPEATED_GROUP.findall(perl_pattern))
        else None
    )
    if python_regex is None:
        return text.rlike(to_java_pattern(perl_pattern))

    # Nested functions are serialized by value, so executors don't need this package installed.
    @pandas_udf("boolean")
    def search_udf(texts: pd.Series) -> pd.Series:
        return texts.isin(
            [value for value in set(texts.dropna()) if python_regex.search(value)]
        )

    return search_udf(text)


def _compile_python_regex(perl_pattern: str) -> regex.Pattern | None:
    """Compile a pattern with the `regex` module, preserving Java semantics. Return None if it is unsupported."""

    def translate_escape(match: re.Match) -> str:
        if match["quoted"] is not None:
            return regex.escape(match["quoted"])
        return (
            rf"\U{match['code']:0>8}"
            if match["code"]
            else _JAVA_ESCAPES.get(match[0], match[0])
        )

    escape_pattern = r"(?s)\\Q(?P<quoted>.*?)(?:\\E|\Z)|\\x\{(?P<code>\w+)\}|\\."
    try:
        return regex.compile(
            "(?V1-f)"
            + re.sub(
                escape_pattern, translate_escape, _expand_posix_classes(perl_pattern)
            )
        )
    except regex.error:
        return None


def _expand_posix_classes(pattern: str) -> str:
    for name, char_ranges in _POSIX_CLASSES.items():
        pattern = pattern.replace(name, f"[{char_ranges}]")
    return pattern


def to_java_pattern(perl_pattern: str) -> str:
    """Translate a Perl-style pattern for Spark's Java regex engine.

    Supports POSIX classes and (?P<name>...) groups, and treats only a line feed as a line terminator.
    """
    pattern = _expand_posix_classes(perl_pattern)
    # Java allows no underscores in group names, so the groups are numbered instead.
    for index, name in enumerate(re.findall(r"\(\?P<(\w+)>", pattern)):
        pattern = pattern.replace(f"(?P<{name}>", f"(?<group{index}>").replace(
            f"(?P={name})", rf"\k<group{index}>"
        )
    return f"(?d){pattern}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. Return null for null input."""
    return text.rlike(rf"\A(?:{pattern})\z")


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, strip accents, and trim and collapse whitespace.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct values rather than every row.
    """

    # Nested functions are serialized by value, so executors don't need this package installed.
    def normalize(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text)
        unaccented = "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )
        return re.sub(r"\s+", " ", unaccented.lower(), flags=re.ASCII).strip(" ")

    @pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.map(normalize, na_action="ignore")

    return normalize_udf(name)
