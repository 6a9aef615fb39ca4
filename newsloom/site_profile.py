"""Per-site configuration for parsing news pages."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from newsloom.functions.fields import RUSSIAN_MONTHS
from newsloom.functions.markup import Selector


@dataclass(frozen=True)
class SiteProfile:
    """Selectors and localized labels for parsing a site's listing and article pages."""

    item: Selector = Selector("div", "item")
    # An item's first anchor links to its category and the second to the article.
    article_anchor: int = 2
    listing_path: str = "/online/"
    title: Selector = Selector("h1", "title")
    paragraph: Selector = Selector("p", "body")
    paragraph_separator: str = ""
    date: Selector = Selector("time", "date")
    months: tuple[str, ...] = RUSSIAN_MONTHS
    comments: Selector = Selector("span", "comments")
    # The label shown when there are no comments, and the text surrounding the count otherwise.
    no_comments_label: str = "Комментировать"
    counter_wrappers: tuple[str, ...] = ("Комментарии (", ")")

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> SiteProfile:
        """Build a profile from parsed JSON, in which selectors are written as `tag.class.class`."""
        profile = cls()
        for name, value in settings.items():
            if isinstance(getattr(profile, name), Selector):
                tag, *classes = value.split(".")
                value = Selector(tag, " ".join(classes))
            profile = replace(
                profile, **{name: tuple(value) if isinstance(value, list) else value}
            )
        return profile


DEFAULT_SITE = SiteProfile()

# Fallback for sites with unknown CSS classes: extract the first heading and all paragraphs, one per line.
GENERIC_SITE = SiteProfile(
    title=Selector("h1"), paragraph=Selector("p"), paragraph_separator="\n"
)
