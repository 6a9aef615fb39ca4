"""Sentence splitting, tokenization and stemming.

There are three tokenizers, each with its own purpose. Dictionary matching uses stemmed `tokens`,
tone (sentiment) models use `tone_tokens`, and term weights and word vectors use `words`.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    concat,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    rtrim,
    size,
    split,
    when,
)

ASCII_SPACE = " \t\n\v\f\r"

TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Russian abbreviations whose period does not end a sentence: "named after", "street", and "city" or "year".
ABBREVIATIONS = ("им", "ул", "г")

# Stemming strips a run of these letters together with at most one of the Russian case endings below.
SOFT_LETTERS = "аеиоуыэюяйь"
CASE_ENDINGS = "ого его ому ему ыми ими ами ями ых их ым им ом ем ах ях ам ям".split()
_ENDING_CONSONANTS = "".join(sorted(set("".join(CASE_ENDINGS)) - set(SOFT_LETTERS)))

# Russian words that negate the following token: "not", "nor" and "without".
NEGATION_WORDS = ("не", "ни", "без")

_NON_BMP_CAPITAL = "\N{MATHEMATICAL BOLD CAPITAL A}"


def sentence_spans(
    text: Column | str, abbreviations: Sequence[str] = ABBREVIATIONS
) -> Column:
    """Split text into sentences after runs of `.!?` and at newlines, but not after initials or abbreviations.

    A span without closing punctuation may have trailing whitespace; remove it with `rtrim_whitespace`.
    """
    abbreviation_pattern = "|".join([r"\p{Lu}", *map(re.escape, abbreviations)])
    # Java lookbehind only steps by code point if the pattern contains a non-BMP character, so include one.
    abbreviation_dot = (
        rf"\.(?<=(?<!\p{{L}})(?:{abbreviation_pattern}|{_NON_BMP_CAPITAL})\.)"
    )
    return regexp_extract_all(
        text, lit(rf"[^.!?\s][^.!?\n]*(?:{abbreviation_dot}[^.!?\n]*)*+[.!?]*"), 0
    )


def rtrim_whitespace(text: Column) -> Column:
    """Remove trailing ASCII whitespace. Most values have none, so checking first avoids a string copy."""
    has_trailing_space = reduce(or_, (text.endswith(space) for space in ASCII_SPACE))
    return when(has_trailing_space, rtrim(text, lit(ASCII_SPACE))).otherwise(text)


def tokens(text: Column | str) -> Column:
    """Tokenize text into maximal runs of letters and numbers, preserving case."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def split_on_pattern(sentence: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Split a sentence around the matches of `pattern`. The input must not contain newlines.

    Matches are replaced with a newline first because `split` recompiles its regex for every row
    unless the delimiter is a single character.
    """
    return split(regexp_replace(sentence, pattern, "\n"), "\n")


def tone_tokens(text: Column | str) -> Column:
    """Lowercase and tokenize text."""
    return tokens(lower(text))


def subword_tokens(text: Column | str, length: int = 5) -> Column:
    """Return every tone token wrapped as `<token>`, followed by their character n-grams of size `length`."""
    wrapped = concat(lit("<"), array_join(tone_tokens(text), "> <"), lit(">"))
    full_tokens = regexp_extract_all(wrapped, lit("[^ ]{3,}"), 0)
    return concat(
        full_tokens, regexp_extract_all(wrapped, lit(f"(?=([^ ]{{{length}}}))[^ ]"), 1)
    )


def sequence_tokens(text: Column | str) -> Column:
    """Return the distinct unigrams and bigrams of the tone tokens, excluding unigrams that follow a negation word."""
    joined = concat(lit(" "), array_join(tone_tokens(text), " "))
    unigrams = regexp_extract_all(
        joined, lit(f"(?<! {'| '.join(NEGATION_WORDS)}) ([^ ]++)"), 1
    )
    return array_union(
        unigrams, regexp_extract_all(joined, lit(" (?=([^ ]++ [^ ]++))"), 1)
    )


def fold_case(text: Column | str) -> Column:
    """Lowercase text and normalize `ё` to `е`, since the two are used interchangeably."""
    return replace(lower(text), lit("ё"), lit("е"))


def stem_phrase(phrase: Column | str) -> Column:
    """Stem every token of a phrase whose tokens are separated by single spaces.

    Only tokens made entirely of Russian letters are stemmed, and stems keep at least three letters.
    The phrase is reversed so that finding a suffix takes one match attempt per token, not one per letter.
    """
    reversed_endings = "|".join(ending[::-1] for ending in CASE_ENDINGS)
    suffix_pattern = rf" (?:(?=.?[{_ENDING_CONSONANTS}])(?:{reversed_endings})|[{SOFT_LETTERS}])[{SOFT_LETTERS}]*(?=[а-я]{{3,}}(?![^ ]))"
    reversed_phrase = reverse(concat(fold_case(phrase), lit(" ")))
    return rtrim(reverse(regexp_replace(reversed_phrase, suffix_pattern, " ")))


def stem_hash(folded_token: Column) -> Column:
    """Cheaply hash the prefix of a case-folded token that stemming never alters, so a token and its stem hash equally."""
    return F.hash(
        left(folded_token, lit(3)),
        rtrim(folded_token, lit(SOFT_LETTERS + _ENDING_CONSONANTS)),
    )


def match_key(text: Column | str) -> Column:
    """Return the text's stems joined by single spaces, or an empty string if it has no tokens."""
    return stem_phrase(array_join(tokens(text), " "))


def stem_tokens(token_array: Column | str) -> Column:
    """Return one stem for each token."""
    return F.slice(
        split(stem_phrase(array_join(token_array, " ")), " "), 1, size(token_array)
    )


def words(text: Column) -> Column:
    """Lowercase text and split it on every ASCII whitespace character, matching MLlib's `Tokenizer`.

    Punctuation stays attached, and only trailing empty tokens are dropped. An empty string yields
    one empty token, and null yields an empty array.
    """
    trimmed = rtrim_whitespace(text)
    return when((text == "") | (trimmed != ""), split(lower(trimmed), r"\s")).otherwise(
        array()
    )
