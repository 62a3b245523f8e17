"""String expressions that recognise all Unicode whitespace, including non-breaking spaces."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from phoneshelf.functions.basics import ColumnOrName

WHITESPACE = r"\p{IsWhite_Space}"

# Characters with the Unicode White_Space property.
_WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def decode_utf8(binary: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(_WHITESPACE_CHARS))


def extract_all_matches(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping matches of ``pattern``, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def extract_first_match(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return the first match of ``pattern``, or null (not an empty string) if there is none."""
    return F.get(extract_all_matches(text, pattern, group), 0)


def word(text: ColumnOrName, position: int) -> Column:
    """Return the word at the zero-based ``position``, or null if it is out of range."""
    return F.get(extract_all_matches(text, f"[^{WHITESPACE}]+"), position)


def classify(text: ColumnOrName, labels: Mapping[str, object]) -> Column:
    """Return the label of the first matching pattern in ``labels``, or null if none match."""
    return F.coalesce(
        *(
            F.when(F.rlike(text, F.lit(pattern)), label)
            for pattern, label in labels.items()
        )
    )


def upper_first(text: Column) -> Column:
    """Convert the first character to uppercase."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substr(text, F.lit(2)))


def title_case(text: ColumnOrName) -> Column:
    """Convert each run of letters to title case, so ``x9tel`` becomes ``X9Tel``."""
    segments = F.split(F.lower(text), r"(?<!\p{L})(?=\p{L})")
    return F.array_join(F.transform(segments, upper_first), "")


def replace_matches(
    text: Column, pattern: str, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each match of ``pattern`` with ``replacement(match)``, unless that is null."""
    segments = extract_all_matches(text, f"(?s){pattern}|(?:(?!{pattern}).)++")

    def replace_segment(segment: Column) -> Column:
        return F.coalesce(
            F.when(segment.rlike(f"(?s)^(?:{pattern})"), replacement(segment)), segment
        )

    rewritten = F.array_join(F.transform(segments, replace_segment), "")
    return F.when(text.rlike(f"(?s){pattern}"), rewritten).otherwise(text)


def decode_code_point(digits: Column, base: int) -> Column:
    """Return the character for the code point ``digits`` in ``base``, or null if it is invalid."""
    hexadecimal = F.lpad(F.conv(digits, base, 16), 8, "0")
    is_scalar_value = hexadecimal.rlike("^(?!0000D[89A-F])00(?:0|10)")
    return F.when(is_scalar_value, F.decode(F.unhex(hexadecimal), "UTF-32"))
