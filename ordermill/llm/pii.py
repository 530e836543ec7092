"""Detect and mask PII using only built-in Spark functions, with no shuffle.

For each kind of PII, a regex finds candidate spans, a validator such as a checksum confirms them, and context
words raise or lower their score. All patterns run in linear time and constant stack space for any text length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    exists,
    flatten,
    floor,
    forall,
    greatest,
    least,
    left,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from ordermill.llm.columns import sanitize_text

CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT, MIN_SCORE = 0.3, 0.2, 0.5
# Words suggesting that the following number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "version release build order invoice serial isbn sku tracking ticket".split()
)
# Country codes grouped by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one kind of PII.

    Leftmost non-overlapping matches of `pattern` that pass the `confirms` validator get the base `score`. SUPPORT is
    added near any of `context_words`, and DOUBT is subtracted after any of NEGATIVE_CONTEXT_WORDS. `telltale` is a
    prefilter: only texts containing it (or any digit, if None) are searched. A `fallback` span is dropped if another
    span covers it.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context_words: Sequence[str]
    telltale: str | None = None
    fallback: bool = False


def passes_luhn(digits: Column) -> Column:
    """Check whether a non-empty digit string passes the Luhn checksum used by payment cards."""

    def add_digit(acc: Column, position: Column) -> Column:
        weighted = (F.ascii(substring(digits, -position, 1)) - ord("0")) * (
            2 - position % 2
        )
        return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

    return aggregate(sequence(lit(1), F.length(digits)), lit(0), add_digit) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check whether an IBAN passes the mod-97 checksum, ignoring spaces."""
    compact = replace(account, lit(" "), lit(""))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    values = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))
    return (
        aggregate(
            values,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _accept_any_match(_: Column) -> Column:
    return lit(True)


def _is_card(match: Column) -> Column:
    return _let(
        _extract_digits(match),
        lambda digits: when(F.length(digits).between(12, 19), passes_luhn(digits)),
    )


def _is_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|0000$")


def _is_likely_secret(match: Column) -> Column:
    return (regexp_count(match, lit("[A-Za-z][0-9]")) >= 2) | match.startswith("AKIA")


def _iban_pattern() -> str:
    def body_pattern(length: int) -> str:
        groups, remainder = divmod(length - 4, 4)
        return f"[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (
            f" ?[A-Z0-9]{{{remainder}}}" if remainder else ""
        )

    countries = "|".join(
        f"(?:{codes.replace(' ', '|')}){body_pattern(length)}"
        for length, codes in IBAN_LENGTHS.items()
    )
    return rf"(?=[A-Z]{{2}}[0-9])\b(?:{countries})\b"


_CARD_CONTEXT_WORDS = "card visa mastercard amex credit debit".split()
_PHONE_CONTEXT_WORDS = "phone telephone tel mobile cell call fax".split()
# The lookbehinds avoid retrying a match mid-run, where it would fail just as it did at the start of the run.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _accept_any_match,
        0.8,
        "email mail contact write".split(),
        telltale="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        0.7,
        "ip host server address".split(),
    ),
    Recogniser("card", r"[0-9](?:[ -]?[0-9])++", _is_card, 0.7, _CARD_CONTEXT_WORDS),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.7,
        _PHONE_CONTEXT_WORDS,
        telltale="+",
    ),
    Recogniser(
        "iban",
        _iban_pattern(),
        passes_mod_97,
        0.8,
        "iban account bank transfer".split(),
    ),
    Recogniser(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_valid_ssn,
        0.4,
        ["ssn", "social security"],
        fallback=True,
    ),
    # Catches a card number adjacent to other numbers, where the combined run of digits fails the checksum.
    Recogniser(
        "adjacent_card",
        r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
        _is_card,
        0.6,
        _CARD_CONTEXT_WORDS,
        fallback=True,
    ),
    Recogniser(
        "national_phone",
        r"(?:\+1 ?)?\([2-9][0-9]{2}\) ?[0-9]{3}-[0-9]{4}(?![0-9])",
        _accept_any_match,
        0.6,
        _PHONE_CONTEXT_WORDS,
        telltale="(",
        fallback=True,
    ),
    Recogniser(
        "national_phone",
        r"(?<![0-9])[2-9][0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _accept_any_match,
        0.3,
        _PHONE_CONTEXT_WORDS,
        fallback=True,
    ),
    Recogniser(
        "secret",
        r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+",
        _is_likely_secret,
        0.3,
        "token key apikey secret password bearer credential".split(),
        fallback=True,
    ),
)


def find_pii(
    documents: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace a `pii` column with the spans in each row's `text` that score at least `min_score`.

    Each span has kind, start, end (code point offsets, end exclusive) and score. Spans are sorted by start, then by
    the order of `recognisers`; spans of different kinds may overlap. With the defaults, negative context never
    suppresses a validated email, ip, card or phone. Null or empty text has no spans. Rows are processed
    independently, so ids, duplicates and other columns are preserved.
    """
    return documents.withColumn("pii", _detect_spans(recognisers, min_score))


def mask_pii(
    documents: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span that `find_pii` detects in `text` with a placeholder for its kind, such as [EMAIL].

    Overlapping spans are merged and use the first span's kind. Texts without spans (including nulls) and all other
    columns are unchanged.
    """

    def mask_text(spans: Column) -> Column:
        code_points = encode(sanitize_text(), "UTF-32")
        masked = _let(
            code_points,
            lambda encoded: _let(
                _running_max_end(spans),
                lambda max_ends: _mask_spans(encoded, spans, max_ends),
            ),
        )
        return when(size(spans) > 0, masked).otherwise(col("text"))

    return documents.withColumn(
        "text", _let(_detect_spans(recognisers, min_score), mask_text)
    )


def _mask_spans(code_points: Column, spans: Column, max_ends: Column) -> Column:
    """Mask spans in UTF-32 text. The fixed-width encoding allows slicing without scanning the preceding text."""

    def slice_text(start: Column, end: Column) -> Column:
        encoded = substring(code_points, 4 * start + 1, 4 * (end - start))
        return decode(concat(lit(_BYTE_ORDER_MARK), encoded), "UTF-32")

    def render_segment(span: Column, index: Column) -> Column:
        placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
        return when(
            span["start"] >= max_ends[index],
            concat(slice_text(max_ends[index], span["start"]), placeholder),
        )

    suffix = slice_text(
        element_at(max_ends, -1), (F.length(code_points) / 4).cast("int")
    )
    return concat(array_join(transform(spans, render_segment), ""), suffix)


def _detect_spans(recognisers: Sequence[Recogniser], min_score: float) -> Column:
    def run_recognisers(text: Column, has_digit: Column) -> Column:
        span_arrays = []
        for rank, recogniser in enumerate(recognisers):
            passes_prefilter = (
                has_digit
                if recogniser.telltale is None
                else text.contains(recogniser.telltale)
            )
            span_arrays.append(
                when(passes_prefilter, _find_scored_spans(text, recogniser, rank))
            )
        spans = flatten(
            F.filter(F.array(*span_arrays), lambda span_array: span_array.isNotNull())
        )
        return _let(
            sort_array(F.filter(spans, lambda span: span["score"] >= min_score)),
            _drop_covered_spans,
        )

    return _let(
        sanitize_text(),
        lambda text: _let(
            text.rlike("[0-9]"), lambda has_digit: run_recognisers(text, has_digit)
        ),
    )


def _find_scored_spans(text: Column, recogniser: Recogniser, rank: int) -> Column:
    """Return one recogniser's matches as spans, with null entries for invalid matches, or null if none is valid."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return _let(
            _prefix_scan(segment_lengths, lambda a, b: a + b),
            lambda ends: build_spans(matches, gaps, ends),
        )

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, index: Column) -> Column:
            fields = {
                "start": ends[index] - F.length(match),
                "rank": lit(rank),
                "end": ends[index],
                "kind": lit(recogniser.kind),
                "score": _score_match(recogniser, gaps[index], gaps[index + 1]),
                "fallback": lit(recogniser.fallback),
            }
            return when(
                recogniser.confirms(match),
                struct(*(value.alias(name) for name, value in fields.items())),
            )

        return transform(matches, build_span)

    def matches_to_spans(matches: Column) -> Column:
        spans = _let(
            split(text, recogniser.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(exists(matches, recogniser.confirms), spans)

    return _let(regexp_extract_all(text, lit(recogniser.pattern), 0), matches_to_spans)


def _score_match(
    recogniser: Recogniser, text_before: Column, text_after: Column
) -> Column:
    def contains_any(context: Column, words: Sequence[str]) -> Column:
        return context.rlike(
            rf"(?i)(?<!\p{{L}})(?:{'|'.join(words) or '(?!)'})(?!\p{{L}})"
        ).cast("int")

    before = right(text_before, lit(CONTEXT_CHARACTERS))
    after = left(text_after, lit(CONTEXT_CHARACTERS))
    boost = SUPPORT * contains_any(
        concat_ws(" ", before, after), recogniser.context_words
    )
    return F.round(
        least(
            recogniser.score
            + boost
            - DOUBT * contains_any(before, NEGATIVE_CONTEXT_WORDS),
            lit(1.0),
        ),
        6,
    )


def _drop_covered_spans(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, index: ~span["fallback"] | (span["end"] > max_ends[index]),
        )

    fields = ("kind", "start", "end", "score")
    return transform(
        _let(_running_max_end(spans), filter_spans),
        lambda span: struct(*(span[name].alias(name) for name in fields)),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return _prefix_scan(
        concat(F.array(lit(0)), transform(spans, lambda span: span["end"])), greatest
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of a non-empty array in log2(n) passes. Repeated appends would copy O(n^2) elements."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    return _let(
        values,
        lambda array: aggregate(
            sequence(lit(0), floor(log2(size(array)))), array, scan_step
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and reuse it in `body`, since Spark does no subexpression elimination inside lambdas."""
    return transform(F.array(value), lambda bound: body(bound))[0]
