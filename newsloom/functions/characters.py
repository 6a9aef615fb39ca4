"""Browser-compatible decoding of HTML character references, such as `&laquo;` and `&#8212;`."""

from __future__ import annotations

import html
import json
from html.entities import html5, name2codepoint

from newsloom.functions.common import sql_string

_NUMERIC_REFERENCE = r"&#(?:[0-9]++|[xX][0-9a-fA-F]++);?"
_REFERENCE_IN_TEXT = r"&[a-zA-Z][a-zA-Z0-9]*+;?"
# In a URL, `&copy=1` is a query parameter, not a copyright sign.
_REFERENCE_IN_ATTRIBUTE = r"&[a-zA-Z][a-zA-Z0-9]*+(?:;|(?!=))"

# Spark map lookups are linear scans, so put the common entities first.
_ENTITY_NAMES = sorted(
    html5, key=lambda name: (name[:-1] not in name2codepoint, html5[name])
)
_ENTITY_TO_CHAR = {f"&{name}": html5[name] for name in _ENTITY_NAMES}
_ENTITY_MAP_SQL = (
    f"from_json({sql_string(json.dumps(_ENTITY_TO_CHAR))}, 'map<string, string>')"
)
_LEGACY_ENTITY_PATTERN = "|".join(
    sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
)
# Look up the full name first, then fall back to a prefix match on the legacy entities that need no semicolon.
_DECODE_NAMED_SQL = f"""
    aggregate(
        array(piece, regexp_extract(piece, '^&(?:{_LEGACY_ENTITY_PATTERN})', 0)),
        string(NULL),
        (found, name) -> coalesce(found, try_element_at({_ENTITY_MAP_SQL}, name) || substr(piece, length(name) + 1)),
        found -> coalesce(found, piece))"""

# Browsers interpret code points 128 to 159 as Windows-1252.
_WINDOWS_1252_CHARS = "".join(html.unescape(f"&#{code};") for code in range(128, 160))
_CODE_POINT_SQL = r"""
    coalesce(
        try_cast(regexp_extract(piece, '^&#0*([0-9]{1,7});?$', 1) AS int),
        int(conv(regexp_extract(piece, '^&#[xX]0*([0-9a-fA-F]{1,6});?$', 1), 16, 10)))"""
# Spark's `chr` only supports values up to 255, so decode the code point as UTF-32 with a byte order mark.
_DECODE_NUMERIC_SQL = rf"""
    transform(array({_CODE_POINT_SQL}), code ->
        CASE WHEN code BETWEEN 128 AND 159 THEN substr({sql_string(_WINDOWS_1252_CHARS)}, code - 127, 1)
             WHEN code BETWEEN 1 AND {0xD7FF} OR code BETWEEN {0xE000} AND {0x10FFFF}
             THEN decode(unhex('0000FEFF' || lpad(hex(code), 8, '0')), 'UTF-32')
             ELSE '\ufffd' END)[0]"""


def html_unescape_sql(text_sql: str, in_attribute: bool = False) -> str:
    """Build SQL that decodes the character references in `text_sql` once, leaving unknown ones unchanged."""
    named_reference = _REFERENCE_IN_ATTRIBUTE if in_attribute else _REFERENCE_IN_TEXT
    tokens_sql = f"regexp_extract_all({text_sql}, {sql_string(f'[^&]++|{_NUMERIC_REFERENCE}|{named_reference}|&')}, 0)"
    decode_sql = f"""
        CASE WHEN NOT startswith(piece, '&') THEN piece
             WHEN startswith(piece, '&#') THEN {_DECODE_NUMERIC_SQL} ELSE {_DECODE_NAMED_SQL} END"""
    return f"if(contains({text_sql}, '&'), array_join(transform({tokens_sql}, piece -> {decode_sql}), ''), {text_sql})"
