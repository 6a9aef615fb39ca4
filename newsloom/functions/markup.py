"""Extract elements from raw HTML using JVM-side expressions.

Preprocess pages with `strip_hidden_markup`. The regexes then scan tag by tag without
backtracking, so markup inside an attribute value is never mistaken for an element, and long pages
cannot overflow the regex engine's stack.

An element ends at its own end tag or at that of an open ancestor; other end tags are ignored.
Well-formed elements take a regex-only fast path. A page is parsed a second time, with a stack of
open elements, only if the fast path cannot handle one of its matches.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, regexp_replace

from newsloom.functions.characters import html_unescape_sql
from newsloom.functions.common import sql_string

# Characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)

# Void elements have no content and no end tag.
VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Inline elements do not interrupt the surrounding text.
INLINE_TAGS = "a b br em i img mark s small span strong sub sup u".split()

_NAME_END = r"(?=[\s/>])"
# Matches up to the tag's closing `>`, ignoring any inside quoted values. Tolerates truncated pages.
_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
_TAG = rf"</?[a-zA-Z]{_TAG_BODY}>?"
_NAME = r"[a-zA-Z][^\s/>]*+"
_VOID = rf"(?i:{'|'.join(VOID_TAGS)}){_NAME_END}"
_ATTRIBUTE = r"""[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
# Captures a double-quoted, single-quoted or unquoted attribute value.
_VALUE = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
_HIDDEN_START = rf"<(?:[!?]|(?i:script|style){_NAME_END})"
# Matches a comment, a declaration, or a whole script or style element, whose tag name is group 2.
_HIDDEN = (
    r"<!--(?:[^-]++|-(?!->))*+(?:-->)?|<[!?][^>]*+>?"
    rf"|(?i:<(script|style){_TAG_BODY}(?:[^<]++|<(?!/\2{_NAME_END}))*+)(?:{_TAG})?"
)
_ANY_TAG, _ANY_CLASS = "anytag", "anyclass"


@dataclass(frozen=True)
class Selector:
    """Selects elements by tag name and optional space-separated classes, all of which must be present."""

    tag: str
    classes: str = ""

    @property
    def start_tag(self) -> str:
        """Regex matching the element's start tag."""
        class_lookaheads = "".join(
            rf"""(?={_attribute_prefix_pattern("class")}(?:"(?:[^"]*?\s)?{class_name}[\s"]|'(?:[^']*?\s)?{class_name}[\s']|{class_name}[\s>]))"""
            for class_name in map(re.escape, self.classes.split())
        )
        return rf"<{self.name}{class_lookaheads}{_TAG_BODY}>"

    @property
    def name(self) -> str:
        """Regex matching the element's full tag name."""
        return rf"(?i:{re.escape(self.tag)}){_NAME_END}"

    @property
    def is_paragraph(self) -> bool:
        """Whether this selects `p` elements, which are implicitly closed by the next `p` start tag."""
        return self.tag.lower() == "p"

    def literal(self, pattern: str) -> str:
        """Return the SQL literal for a regex or other string derived from this selector."""
        return sql_string(pattern)

    def apply(self, build_sql: Callable[[Selector], str]) -> str:
        """Return the SQL text-array expression that `build_sql` generates for this selector."""
        return build_sql(self)


@dataclass(frozen=True)
class RowSelector:
    """A per-row selector, read from `column` as `tag.class`. A null value matches nothing."""

    column: str

    def apply(self, build_sql: Callable[[Selector], str]) -> str:
        """Like `Selector.apply`, but with a separate branch for paragraphs, which have their own closing rules."""
        paragraph_sql, default_sql = (
            build_sql(_SelectorTemplate(tag, _ANY_CLASS, self.column))
            for tag in ("p", _ANY_TAG)
        )
        return f"""CASE WHEN {self.column} IS NULL THEN array() WHEN {self.column} LIKE 'p.%' THEN {paragraph_sql}
                        ELSE {default_sql} END"""


@dataclass(frozen=True)
class _SelectorTemplate(Selector):
    """A selector whose placeholders are replaced with each row's tag and class at query time."""

    column: str = ""

    def literal(self, pattern: str) -> str:
        tag = f"substring_index({self.column}, '.', 1)"
        class_name = f"substr({self.column}, instr({self.column}, '.') + 1)"
        quoted_class = rf"'\\Q' || {class_name} || '\\E'"
        return f"replace(replace({sql_string(pattern)}, '{_ANY_TAG}', {tag}), '{_ANY_CLASS}', {quoted_class})"


def strip_hidden_markup(html: Column | str) -> Column:
    """Remove scripts, styles, comments and declarations. Null input becomes an empty string."""
    pattern = rf"\G({_skip_until_pattern(_HIDDEN_START)})(?:{_HIDDEN}|\z)"
    return regexp_replace(coalesce(html, lit("")), pattern, "$1")


def extract_first_text(html_col: str, selector: Selector | RowSelector) -> Column:
    """Return the text of the first matching element in `html_col`, or null if there is no match.

    Tags are stripped, character references are decoded once, and Unicode whitespace is trimmed.
    """
    return expr(
        f"get({selector.apply(lambda sel: _matching_texts_sql(html_col, sel, only_first=True))}, 0)"
    )


def extract_all_texts(html_col: str, selector: Selector | RowSelector) -> Column:
    """Return the text of every matching element in `html_col`, in document order.

    An unclosed element ends with its parent, at the end of the page or at the next match.
    A `p` also ends at any following `p`.
    """
    return expr(
        selector.apply(lambda sel: _matching_texts_sql(html_col, sel, only_first=False))
    )


def extract_elements_with_class(html_col: str) -> Column:
    """Return the index (`place`), `selectors` and leading `text` of every element with a class attribute.

    The leading text stops at the element's end tag or at the first non-inline tag.
    """
    inline_tag = rf"(?!</(?i:\2){_NAME_END})</?(?i:{'|'.join(INLINE_TAGS)}){_NAME_END}{_TAG_BODY}>"
    pattern = rf"(?=(<({_NAME})(?={_attribute_prefix_pattern('class')}){_TAG_BODY}>(?:[^<]++|{inline_tag})*+)|){_TAG}"
    elements = (
        f"array_remove(regexp_extract_all({html_col}, {sql_string(pattern)}, 1), '')"
    )
    text = f"{_element_texts_sql('array(element)')}[0]"
    element_struct = f"named_struct('place', place, 'selectors', {_tag_selectors_sql('element')}, 'text', {text})"
    return expr(f"transform({elements}, (element, place) -> {element_struct})")


def extract_selectors(html_col: str) -> Column:
    """Return every `tag.class` selector that matches an element on the page."""
    tags = f"array_distinct(regexp_extract_all({html_col}, {sql_string(f'<[a-zA-Z]{_TAG_BODY}>')}, 0))"
    return expr(f"flatten(transform({tags}, tag -> {_tag_selectors_sql('tag')}))")


def extract_hrefs(html_col: str, selector: Selector, anchor_no: int) -> Column:
    """For every matching element, return the `href` of its `anchor_no`-th anchor (1-based), or null."""
    anchor = Selector("a").start_tag
    next_anchor = f"(?:{_skip_until_pattern(anchor)}{anchor})"
    item_pattern = rf"\G{_skip_until_pattern(selector.start_tag)}(?=({_well_formed_element_pattern(selector, nested=True)})|){selector.start_tag}"
    href_pattern = rf"^{_TAG}{next_anchor}{{{anchor_no - 1}}}{_skip_until_pattern(anchor)}<[aA]{_attribute_prefix_pattern('href')}{_VALUE}"
    matches = f"regexp_extract_all(content, {sql_string(href_pattern)}, 1)"
    href = f"get(transform({matches}, href -> {html_unescape_sql('href', in_attribute=True)}), 0)"
    return expr(
        f"transform({_matching_elements_sql(html_col, item_pattern, selector, nested=True)}, content -> {href})"
    )


def _matching_texts_sql(html_col: str, selector: Selector, only_first: bool) -> str:
    pattern = rf"{_skip_until_pattern(selector.start_tag)}(?:({_well_formed_element_pattern(selector)})|{selector.start_tag})"
    return _element_texts_sql(
        _matching_elements_sql(
            html_col,
            ("^" if only_first else r"\G") + pattern,
            selector,
            nested=only_first,
        )
    )


def _tag_selectors_sql(start_tag: str) -> str:
    """Build SQL for a start tag's `tag.class` selectors. Classes with a backslash cannot be quoted and are skipped."""
    tag = f"lower(regexp_extract({start_tag}, '^<([a-zA-Z0-9-]*)', 1))"
    class_attr = f"regexp_extract({start_tag}, {sql_string(f'^<{_NAME}{_attribute_prefix_pattern("class")}{_VALUE}')}, 1)"
    class_names = (
        f"regexp_extract_all({class_attr}, {sql_string(r'(?<!\S)[^\s\\]++(?!\S)')}, 0)"
    )
    return f"transform({class_names}, word -> {tag} || '.' || word)"


def _skip_until_pattern(stop_pattern: str) -> str:
    """Build a regex that consumes text and whole tags up to `stop_pattern`."""
    return rf"(?:[^<]++|(?!{stop_pattern})(?:{_TAG}|<))*+"


def _attribute_prefix_pattern(attribute: str) -> str:
    """Build a regex that matches from the end of a tag name to the start of the given attribute's value."""
    return rf"(?:[\s/]++|(?!(?i:{attribute})[\s=/>]){_ATTRIBUTE})*+(?i:{attribute})\s*+=\s*+"


def _well_formed_element_pattern(
    selector: Selector, nested: bool = False, max_depth: int = 3
) -> str:
    """Build a regex for a start tag and its content, requiring every inner end tag to close an inner element."""
    not_same_tag = f"(?!{selector.name})"
    leaf = rf"[^<]++|<(?![/a-zA-Z])|<{_VOID}{_TAG_BODY}>"
    balanced = leaf
    for level in range(max_depth):
        start_tag = f"<{'' if nested and not selector.is_paragraph else not_same_tag}(?<n{level}>{_NAME}){_TAG_BODY}(?<!/)>"
        balanced = rf"{leaf}|{start_tag}(?:{balanced})*+</\k<n{level}>>"
    end = f"</?{selector.name}" if selector.is_paragraph else f"</{selector.name}"
    return rf"{selector.start_tag}(?:{balanced}|<{not_same_tag}{_NAME}{_TAG_BODY}>)*+(?={end}|\z)"


def _matching_elements_sql(
    html_col: str, pattern: str, selector: Selector, nested: bool
) -> str:
    """Build SQL for the matching elements, including their start tags.

    `pattern` captures each well-formed element. An empty capture triggers the stack-based fallback.
    """
    fast_path = f"regexp_extract_all({html_col}, {selector.literal(pattern)}, 1)"
    fallback = _stack_parsed_elements_sql(html_col, selector, nested)
    return f"transform(array({fast_path}), plain -> if(array_contains(plain, ''), {fallback}, plain))[0]"


def _stack_parsed_elements_sql(html_col: str, selector: Selector, nested: bool) -> str:
    """Build SQL that finds all matching elements by folding over the page's tags.

    Unless `nested` is set, a match ends where the next one starts. The stack of open elements is
    encoded as `/inner>/outer>`, with each match prefixed by ` <start>`, the index of its start tag.
    When a match is popped, it is appended to the `closed` field as ` <end>:<start>`.
    """
    segments = (
        f"regexp_extract_all({html_col}, {sql_string(f'(?:{_TAG}|<)[^<]*+|[^<]++')}, 0)"
    )
    tag_name = f"lower(regexp_extract(piece, {sql_string(f'^<(?!{_VOID})(/?{_NAME}){_TAG_BODY}(?<!/)>')}, 1))"
    stack_entry = selector.literal(f"/{selector.tag.lower()}>")
    start_tag = selector.literal(f"^{selector.start_tag}")
    paragraph_case = (
        f"WHEN name = 'p' OR is_match THEN {stack_entry}"
        if selector.is_paragraph
        else ""
    )
    tags = f"""
        transform(pieces, (piece, n) -> zip_with(
            array({tag_name}), array(piece RLIKE {start_tag}), (name, is_match) -> named_struct(
                'n', n,
                'ends', CASE WHEN startswith(name, '/') THEN name || '>' {paragraph_case} END,
                'opens', CASE WHEN is_match THEN ' ' || n || {stack_entry}
                              WHEN name != '' AND NOT startswith(name, '/') THEN '/' || name || '>' ELSE '' END))[0])"""
    pop_length = "if(contains(state.opened, tag.ends), instr(state.opened, tag.ends) + length(tag.ends) - 1, 0)"
    still_open = "replace(substr(state.opened, length(ended) + 1), if(tag.opens = '/p>', '/p>', ''))"
    closed = "if(contains(ended, ' '), state.closed || replace(ended, ' ', ' ' || tag.n || ':'), state.closed)"
    closed_at_eof = (
        "state.closed || replace(state.opened, ' ', ' ' || size(pieces) || ':')"
    )
    spans = f"""
        aggregate({tags}, cast(struct('', '') AS struct<opened: string, closed: string>),
            (state, tag) -> transform(array(left(state.opened, {pop_length})),
                ended -> named_struct('opened', tag.opens || {still_open}, 'closed', {closed}))[0],
            state -> sort_array(transform(regexp_extract_all({closed_at_eof}, ' ([0-9:]+)'),
                span -> cast(reverse(split(span, ':')) AS array<int>))))"""
    end = "span[1]" if nested else "least(span[1], get(spans, place + 1)[0])"
    element = f"array_join(transform(sequence(span[0], {end} - 1), n -> pieces[n]), '')"
    elements = f"transform(array({spans}), spans -> transform(spans, (span, place) -> {element}))[0]"
    return f"transform(array({segments}), pieces -> {elements})[0]"


def _element_texts_sql(elements_sql: str) -> str:
    """Build SQL that converts an array of HTML fragments to plain text."""
    stripped = f"if(contains(content, '<'), regexp_replace(content, {sql_string(_TAG)}, ''), content)"
    without_tags = f"transform({elements_sql}, content -> {stripped})"
    return f"transform({without_tags}, raw -> btrim({html_unescape_sql('raw')}, {sql_string(WHITE_SPACE)}))"
