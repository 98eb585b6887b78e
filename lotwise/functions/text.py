"""Text decoding and trimming helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    decode,
    length,
    lit,
    octet_length,
    substr,
    substring,
    translate,
    try_validate_utf8,
    when,
)

NO_BREAK_SPACE = "\xa0"
BYTE_ORDER_MARK = "\ufeff"

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Bytes 128-255 of each code page. The five bytes undefined in Windows-1250 map to code points of the same value.
_LATIN_1_CHARS = "".join(map(chr, range(128, 256)))
_WINDOWS_1250_CHARS = "".join(
    bytes([code]).decode("cp1250", "ignore") or chr(code) for code in range(128, 256)
)

# Byte-level patterns for well-formed UTF-16: code units outside the surrogate range, and surrogate pairs.
_VALID_UTF_16_PATTERNS = {
    "UTF-16LE": r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z",
    "UTF-16BE": r"(?s)\A(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+\z",
}


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_empty(text: Column) -> Column:
    """Check whether text is null or an empty string."""
    return text.isNull() | (text == "")


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def has_byte_order_mark(content: Column) -> Column:
    """Check whether binary content starts with a UTF-8 or UTF-16 byte order mark (BOM)."""
    return (
        _has_encoding_bom(content, "UTF-8")
        | _has_encoding_bom(content, "UTF-16LE")
        | _has_encoding_bom(content, "UTF-16BE")
    )


def decode_by_bom(content: Column) -> Column:
    """Decode bytes using the encoding indicated by the BOM, defaulting to Latin-1 if there is none.

    The BOM is stripped. Returns null if the content is malformed in the indicated encoding.
    """

    def build_branch(encoding: str) -> tuple[Column, Column]:
        body = substr(content, lit(len(BYTE_ORDER_MARK.encode(encoding)) + 1))
        if encoding in _VALID_UTF_16_PATTERNS:
            text = when(
                decode(body, "ISO-8859-1").rlike(_VALID_UTF_16_PATTERNS[encoding]),
                decode(body, encoding),
            )
        else:
            text = try_validate_utf8(body.cast("string"))
        return _has_encoding_bom(content, encoding), text

    decoded = (
        when(*build_branch("UTF-8"))
        .when(*build_branch("UTF-16LE"))
        .when(*build_branch("UTF-16BE"))
    )
    return decoded.otherwise(decode(content, "ISO-8859-1"))


def convert_to_windows_1250(text: Column, has_bom: Column) -> Column:
    """Reinterpret `decode_by_bom` output that had no BOM from Latin-1 to Windows-1250, which Spark doesn't support."""
    is_ascii = octet_length(text) == length(text)
    return when(has_bom | is_ascii, text).otherwise(
        translate(text, _LATIN_1_CHARS, _WINDOWS_1250_CHARS)
    )


def decode_windows_1250(content: Column) -> Column:
    """Decode bytes as Windows-1250 unless a BOM indicates UTF-8 or UTF-16. Returns null if malformed."""
    return convert_to_windows_1250(decode_by_bom(content), has_byte_order_mark(content))


def decode_utf_8(content: Column) -> Column:
    """Decode a binary or string column as UTF-8 and strip any leading BOM. Returns null if malformed."""
    text = try_validate_utf8(content.cast("string"))
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def _has_encoding_bom(content: Column, encoding: str) -> Column:
    bom = BYTE_ORDER_MARK.encode(encoding)
    return substring(content, 1, len(bom)) == lit(bom)
