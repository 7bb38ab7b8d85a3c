"""Clean and parse manually entered spreadsheet cells into codes, names and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
# Also trim the four ASCII separator control characters that some exports leave behind.
PADDING = WHITE_SPACE + "\x1c\x1d\x1e\x1f"

# Placeholder used in reports for a missing product name.
UNNAMED_PRODUCT = "nan"

# Stricter than Spark's cast, which also accepts "7d", "NaN" and hexadecimal. Possessive
# quantifiers keep matching linear-time on long cells.
_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_PADDED_NUMBER = rf"(?U)\A[\s\x1c-\x1f]*+({_NUMBER})[\s\x1c-\x1f]*+\z"


def strip_padding(cell: Column) -> Column:
    """Cast to string and trim padding from both ends, preserving case and inner whitespace."""
    text = cell.cast("string")
    # Fast path: most cells need no trimming, and checking both ends is cheaper than btrim.
    is_trimmed = _starts_unpadded(text) & _starts_unpadded(F.substring(text, -1, 1))
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(PADDING)))


def is_blank(cell: Column) -> Column:
    """Return whether the cell is null, empty or contains only padding."""
    return cell.isNull() | (strip_padding(cell) == "")


def clean_product_name(cell: Column) -> Column:
    """Trim the product name, replacing null with a placeholder so the row remains usable."""
    return F.coalesce(strip_padding(cell), F.lit(UNNAMED_PRODUCT))


def parsed_number(cell: Column) -> Column:
    """Parse the cell as a finite double (ASCII digits only), or return null if invalid."""
    numeric_text = F.regexp_extract(cell.cast("string"), _PADDED_NUMBER, 1)
    number = F.nullif(numeric_text, F.lit("")).cast("double")
    return F.nullif(F.nullif(number, F.lit(float("inf"))), F.lit(float("-inf")))


def quantity(cell: Column) -> Column:
    """Parse the cell as a quantity, defaulting to 0 if it is missing or invalid."""
    text = cell.cast("string")
    # Fast path: most cells contain only a few digits, and this check is much cheaper than regex.
    is_digits = F.octet_length(text).between(1, 15) & (
        F.btrim(text, F.lit("0123456789")) == ""
    )
    # Adding zero normalizes -0.0 to 0.0.
    fallback = F.coalesce(parsed_number(cell) + 0.0, F.lit(0.0))
    return F.when(is_digits, text.cast("long").cast("double")).otherwise(fallback)


def _starts_unpadded(text: Column) -> Column:
    """Conservatively check for no leading padding; true for nearly all Latin and Cyrillic text."""
    return text.between("!", "~") | text.between("\xa1", chr(0x167F))
