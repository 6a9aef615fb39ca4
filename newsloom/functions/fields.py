"""Parse typed values from the strings on a news page: dates, comment counters and links."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    find_in_set,
    lit,
    regexp_extract,
    replace,
    split,
    try_make_timestamp_ntz,
    when,
)

from newsloom.functions.common import let

# Russian month names in the genitive case, as used in dates.
RUSSIAN_MONTHS = (
    "января",
    "февраля",
    "марта",
    "апреля",
    "мая",
    "июня",
    "июля",
    "августа",
    "сентября",
    "октября",
    "ноября",
    "декабря",
)


def written_time(text: Column, months: Sequence[str] = RUSSIAN_MONTHS) -> Column:
    """Read `5 декабря 2023 9:05` as a wall-clock time; any other or impossible text gives null."""
    month_pattern = "|".join(map(re.escape, months))
    timestamp_pattern = (
        rf"^\d\d?\s+(?:{month_pattern})\s+(?!0000)\d{{4}}\s+\d\d?:\d\d?\z"
    )

    def build_timestamp(parts: Column) -> Column:
        day, year, hour, minute = (parts[index].cast("int") for index in (0, 2, 3, 4))
        month = find_in_set(parts[1], lit(",".join(months)))
        return try_make_timestamp_ntz(year, month, day, hour, minute, lit(0))

    return when(
        text.rlike(timestamp_pattern), let(split(text, r"\s+|:"), build_timestamp)
    )


def parse_counter(label: Column, zero_label: str, affixes: Sequence[str]) -> Column:
    """Parse a counter label: 0 for `zero_label`, otherwise the integer left after removing `affixes`, or null."""
    stripped = label
    for affix in affixes:
        stripped = replace(stripped, lit(affix))
    digits = regexp_extract(stripped, r"^ *+([+-]?[0-9]++) *+\z", 1)
    return when(label == zero_label, 0).otherwise(digits.try_cast("int"))


def resolve_url(href: Column, listing_url: Column, section_path: str) -> Column:
    """Resolve `href` against a listing page URL that ends in `section_path`."""
    origin = regexp_extract(listing_url, r"^(?:[^/]*://)?[^/?#]*", 0)
    return (
        when(href.rlike("^https?://"), href)
        .when(
            href.startswith("/") & ~href.startswith(section_path), concat(origin, href)
        )
        .otherwise(concat(listing_url, replace(href, lit(section_path))))
    )


def extract_host(url: Column | str) -> Column:
    """Extract the host (the text between `://` and the next slash) without normalizing it."""
    return regexp_extract(url, "://([^/]*)", 1)
