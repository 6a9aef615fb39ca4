"""Rule-based Russian declension for personal names and the head words of landmark phrases.

Endings are listed by case: nominative, genitive, dative, accusative, instrumental, prepositional.
A slash separates two variants that cannot be disambiguated from spelling alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    flatten,
    floor,
    get,
    getbit,
    left,
    length,
    lit,
    regexp_extract_all,
    rtrim,
    sequence,
    split,
    substr,
    transform,
    when,
    zip_with,
)

from newsloom.functions import text
from newsloom.functions.common import let, record

CASES = (
    "nominative",
    "genitive",
    "dative",
    "accusative",
    "instrumental",
    "prepositional",
)

_CONSONANTS = "б в г д ж з к л м н п р с т ф х ц ч ш щ"

# Paradigms for personal name parts, as (role, gender, stem suffixes, case endings).
NAME_PARADIGMS = (
    ("surname", "male", "ов ев ин ын", "- а у а ым е"),
    ("surname", "female", "ов ев ин ын", "а ой ой у ой ой"),
    ("surname", "male", "ск цк", "ий ого ому ого им ом"),
    ("surname", "female", "ск цк", "ая ой ой ую ой ой"),
    ("surname", "male", "ук юк ян", "- а у а ом е"),
    ("surname", "male", "енко дзе швили", "- - - - - -"),
    ("surname", "female", "ук юк ян енко дзе швили", "- - - - - -"),
    ("patronymic", "male", "ович евич ьич", "- а у а ем/ом е"),
    ("patronymic", "female", "овн евн иничн", "а ы е у ой е"),
    ("given_name", "male", _CONSONANTS, "- а у а ом/ем е"),
    ("given_name", "male", "а е и", "й я ю я ем е/и"),
    ("given_name", "male", "л р", "ь я ю я ем е"),
    ("given_name", "female", _CONSONANTS, "а ы/и е у ой/ей е"),
    ("given_name", "female", "е и й л н о т ь", "я и е/и ю ей е/и"),
)

# Given names that are exceptions to the paradigms above. `^` anchors the start of the word.
IRREGULAR_NAMES = (
    ("given_name", "male", "^гаврил ^данил ^кузьм ^никит ^савв ^фом", "а ы е у ой е"),
    ("given_name", "male", "^лук", "а и е у ой е"),
    ("given_name", "male", "^иль", "я и е ю ёй е"),
    ("given_name", "male", "^л", "ев ьва ьву ьва ьвом ьве"),
    ("given_name", "male", "^пав", "ел ла лу ла лом ле"),
    ("given_name", "male", "^п", "ётр етра етру етра етром етре"),
    ("given_name", "female", "^любов ^нинел ^рахил ^эсфир ^юдиф", "ь и и ь ью и"),
)

# Fallback paradigms, used only if no more common one matches or their base form occurs in the corpus.
RARE_PARADIGMS = (
    ("given_name", "male", _CONSONANTS, "а ы/и е у ой/ей е"),
    ("given_name", "male", "д л н р с т", "я и е ю ей е"),
    ("surname", "male", _CONSONANTS, "ой ого ому ого ым/им ом"),
    ("surname", "female", _CONSONANTS, "ая ой ой ую ой ой"),
    ("surname", "male", "ых их", "- - - - - -"),
    ("surname", "female", "ых их", "- - - - - -"),
)
RAREST_PARADIGMS = (
    ("surname", "male", _CONSONANTS, "ый ого ому ого ым ом"),
    ("surname", "male", "г к х", "ий ого ому ого им ом"),
)

# Surnames without a distinctive suffix, such as `Цой` or `Меркель`. Female surnames are declined only if they end in `а`.
PLAIN_PARADIGMS = (
    ("surname", "male", _CONSONANTS, "- а у а ом/ем е"),
    ("surname", "male", "а е о у", "й я ю я ем е"),
    ("surname", "male", "б в д з л н р с т", "ь я ю я ем е"),
    ("surname", "female", f"{_CONSONANTS} й ь", "- - - - - -"),
)
RARE_PLAIN_PARADIGMS = tuple(
    ("surname", gender, *paradigm)
    for gender in ("male", "female")
    for paradigm in ((_CONSONANTS, "а ы/и е у ой/ей е"), ("е и о у э ю", "- - - - - -"))
)
PLAIN_RARITY = 3

# Given names that are common in the news. With a large corpus, these and all others are learned from the data.
COMMON_GIVEN_NAMES = (
    "Александр Алексей Алина Алла Анастасия Анатолий Ангела Андрей Анна Антон Аркадий Артём Барак Борис Вадим "
    "Валентин Валентина Валерий Василий Вера Виктор Виталий Владимир Владислав Вячеслав Галина Геннадий Георгий Герман "
    "Глеб Григорий Даниил Дарья Денис Джеймс Джон Джордж Дмитрий Дональд Дэвид Евгений Егор Екатерина Елена Елизавета "
    "Иван Игорь Илья Ирина Кирилл Константин Кристина Ксения Лариса Леонид Людмила Майкл Максим Марина Мария Михаил "
    "Наталья Никита Николай Нина Оксана Олег Ольга Павел Пётр Полина Роберт Роман Руслан Светлана Семён Сергей "
    "Станислав Степан Тамара Татьяна Тимур Фёдор Эдуард Эльвира Юлия Юрий Ярослав"
)

# Maps adjective endings to the noun endings that agree with them.
ADJECTIVE_NOUN_AGREEMENT = {
    "ый|ий|ой": "[^аеёиоуыэюя]",
    "ого|его": "[ая]",
    "ому|ему": "[ую]",
    "ым|им": "[аеёоя]м",
    "ом|ем": "[еиую]",
    "ая|яя": "[аяь]",
    "ой|ей": "[еиы]|[еёо]й|ью",
    "ую|юю": "[уюь]",
    "ое|ее": "[еёоя]",
    "ые|ие": "[аиыя]",
    "ых|их": "[^аеёиоуыэюя]",
    "ыми|ими": "ми",
}

# Nouns that are the head of a phrase even after another noun, as in `Казань Арена`.
TRAILING_HEAD_NOUNS = "арена банк кафе клуб маркет молл музей отель парк плаза стадион театр холл центр".split()

# Paradigms for landmark phrases, as (base form suffix pattern, characters to strip, case endings). First match wins.
ADJECTIVE_PARADIGMS = (
    ("[гкх]ий", 2, "ий ого ому ий им ом"),
    ("[гкхжш]ой", 2, "ой ого ому ой им ом"),
    ("[нжшчщ]ий", 2, "ий его ему ий им ем"),
    ("ый", 2, "ый ого ому ый ым ом"),
    ("ой", 2, "ой ого ому ой ым ом"),
    ("ая", 2, "ая ой/ей ой/ей ую ой/ей ой/ей"),
    ("яя", 2, "яя ей ей юю ей ей"),
    ("ое", 2, "ое ого ому ое ым/им ом"),
    ("ее", 2, "ее его ему ее им ем"),
    ("ые", 2, "ые ых ым ые ыми ых"),
    ("ие", 2, "ие их им ие ими их"),
    ("[ое]в", 0, "- а у - ым ом"),
    ("[ое]вы", 1, "ы ых ым ы ыми ых"),
)
NOUN_PARADIGMS = (
    ("[ыи]е [а-я]+а", 1, "а -/ов ам а ами ах"),
    ("ы", 1, "ы ов/- ам ы ами ах"),
    ("[гкхжшчщ]и", 1, "и ов/- ам и ами ах"),
    ("и", 1, "и ей/й ям и ями ях"),
    ("ковь", 3, "овь ви ви овь овью ви"),
    ("ень", 3, "ень ня/ени ню/ени ень нем/енью не/ени"),
    ("[бвлч]ей", 2, "ей ья/ея ью/ею ей ьем/еем ье/ее"),
    ("ек", 2, "ек ка/ека ку/еку ек ком/еком ке/еке"),
    ("гол", 2, "ол ла лу ол лом ле/лу"),
    ("[зрт]ел", 2, "ел ла/ела лу/елу ел лом/елом ле/еле"),
    ("[вт]ер", 2, "ер ра/ера ру/еру ер ром/ером ре/ере"),
    ("ий", 1, "й я ю й ем и"),
    ("ия", 1, "я и и ю ей и"),
    ("ие", 1, "е я ю е ем и"),
    ("ая", 2, "ая ой ой ую ой ой"),
    ("й", 1, "й я ю й ем е"),
    ("[гкхжшчщ]а", 1, "а и е у ой/ей е"),
    ("ца", 1, "а ы е у ей/ой е"),
    ("а", 1, "а ы е у ой е"),
    ("я", 1, "я и е ю ей е"),
    ("ь", 1, "ь и/я и/ю ь ью/ем и/е"),
    ("о", 1, "о а у о ом е"),
    ("е", 1, "е я/а ю/у е ем е"),
    ("ец", 2, "ец ца цу ец цом/цем це"),
    ("ок", 2, "ок ка/ока ку/оку ок ком/оком ке/оке"),
    ("[ое]в|ин", 0, "- а у - ом/ым е"),
    ("[жшчщц]", 0, "- а у - ом/ем е"),
    ("[аеиоуыэюя][а-я]+", 0, "- а у - ом е/у"),
)

_SPELLING_VARIANTS = 2


def iter_name_endings() -> Iterator[tuple[str, str, str, int, str, str, int]]:
    """Yield (role, suffix, gender, case index, ending, base ending, rarity) for every form of a name part."""
    by_rarity = (
        IRREGULAR_NAMES,
        NAME_PARADIGMS,
        RARE_PARADIGMS,
        RAREST_PARADIGMS,
        PLAIN_PARADIGMS,
        RARE_PLAIN_PARADIGMS,
    )
    for rarity, paradigms in enumerate(by_rarity, -1):
        for role, gender, stem_suffixes, endings in paradigms:
            forms = _parse_case_endings(endings)
            for stem_suffix, (case, variants) in product(
                stem_suffixes.split(), enumerate(forms)
            ):
                for ending in variants:
                    yield role, (stem_suffix + ending).replace(
                        "ё", "е"
                    ), gender, case, ending, forms[0][0], rarity


def build_name_pattern(role: str) -> str:
    """Build a regex matching a whole capitalized word that ends in any common name suffix for `role`."""
    suffixes = sorted(
        {
            suffix
            for part, suffix, *_, rarity in iter_name_endings()
            if part == role and rarity == 0
        }
    )
    return (
        rf"[А-ЯЁ][а-яё]{{3,}}+(?<={_build_trie_pattern(suffixes).replace('е', '[её]')})"
    )


def _build_trie_pattern(words: list[str]) -> str:
    """Build a trie-shaped regex matching any of the sorted `words`, so each shared prefix is tested only once."""
    by_letter = groupby(words, lambda word: word[:1])
    branches = [
        letter and letter + _build_trie_pattern([word[1:] for word in group])
        for letter, group in by_letter
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def build_agreeing_noun_pattern() -> str:
    """Build a regex matching whitespace followed by a lowercase word that agrees with the preceding adjective."""
    branches = (
        rf"(?<={adjective})[\s\xa0]++[а-яё]{{3,}}+(?<={noun})"
        for adjective, noun in ADJECTIVE_NOUN_AGREEMENT.items()
    )
    return f"(?:{'|'.join(branches)})"


def inflect_phrase(phrase: Column | str) -> Column:
    """Return the forms of a noun phrase in all cases, each as case-folded tokens joined by spaces.

    Spelling alone cannot distinguish `остров` or `набережная` from an adjective, so every word up to the
    first unambiguous noun is a candidate head. The head is declined along with the preceding adjectives.
    Preceding nouns, as in `музей-панорама`, and a following adjective are generated both declined and unchanged.
    """
    tokens = regexp_extract_all(
        text.fold_case(phrase), lit(f"{text.TOKEN_PATTERN}-?"), 0
    )

    def generate_forms(words: Column) -> Column:
        def apply_plan(plan: Column) -> Column:
            def build_form(form_index: Column) -> Column:
                case = form_index % len(CASES)
                variant_bits = floor(form_index / len(CASES)).cast("int")
                noun_index, adjective_index = (
                    case + len(CASES) * getbit(variant_bits, lit(bit)).cast("int")
                    for bit in (0, 1)
                )

                def inflect_word(word: Column, role: Column) -> Column:
                    inflected = when(role == "noun", get(word["noun"], noun_index))
                    inflected = inflected.when(
                        role == "adjective", get(word["adjective"], adjective_index)
                    )
                    return coalesce(inflected, word["text"])

                return array_join(zip_with(words, plan, inflect_word), " ")

            return transform(
                sequence(lit(0), lit(len(CASES) * _SPELLING_VARIANTS**2 - 1)),
                build_form,
            )

        return array_distinct(
            flatten(transform(_build_declension_plans(words), apply_plan))
        )

    return let(let(tokens, _add_word_forms), generate_forms)


def _add_word_forms(parts: Column) -> Column:
    """Annotate each word with its noun and adjective forms, or null where no paradigm matches."""

    def annotate_word(part: Column, index: Column) -> Column:
        word = rtrim(part, lit("-"))
        is_hyphenated = part.endswith("-")
        bigram = concat_ws(" ", get(parts, index - 1), word)
        return record(
            text=word,
            linked=is_hyphenated,
            noun=let(bigram, lambda context: _decline(word, context, NOUN_PARADIGMS)),
            adjective=when(~is_hyphenated, _decline(word, word, ADJECTIVE_PARADIGMS)),
        )

    return transform(parts, annotate_word)


def _build_declension_plans(words: Column) -> Column:
    """List the candidate declension plans for a phrase; each assigns every word a role: noun, adjective or fixed."""
    noun_mask = transform(
        words, lambda word: ~word["linked"] & word["adjective"].isNull()
    )
    first_noun = array_position(array_append(noun_mask, True), True).cast("int") - 1
    has_trailing_head = coalesce(
        get(words, first_noun + 1)["text"].isin(TRAILING_HEAD_NOUNS), lit(False)
    )

    def build_plan(plan_index: Column) -> Column:
        head = floor(plan_index / 4)
        with_nouns = plan_index % 2 == 1
        with_adjective = plan_index % 4 >= 2

        def assign_role(word: Column, index: Column) -> Column:
            agrees_with_head = (index < head) | ((index == head + 1) & with_adjective)
            role = when(word["adjective"].isNotNull() & agrees_with_head, "adjective")
            return role.when(
                (index == head) | ((index < head) & with_nouns), "noun"
            ).otherwise("fixed")

        return transform(words, assign_role)

    return array_distinct(
        transform(
            sequence(lit(0), 4 * (first_noun + has_trailing_head.cast("int")) + 3),
            build_plan,
        )
    )


def _parse_case_endings(endings: str) -> list[list[str]]:
    return [
        [variant.strip("-") for variant in ending.split("/")]
        for ending in endings.split()
    ]


def _decline(
    word: Column, context: Column, paradigms: tuple[tuple[str, int, str], ...]
) -> Column:
    """Decline a word with the first paradigm matching `context`, listing all cases for each spelling variant in turn."""
    matched_rules = when(lit(False), None)
    for suffix_pattern, strip_length, endings in paradigms:
        rules = ",".join(
            f"{strip_length}{variants[i]}"
            for i in (0, -1)
            for variants in _parse_case_endings(endings)
        )
        matched_rules = matched_rules.when(
            context.rlike(f"(?:{suffix_pattern})$"), rules
        )

    def apply_rule(rule: Column) -> Column:
        return concat(
            left(word, length(word) - left(rule, lit(1)).cast("int")),
            substr(rule, lit(2)),
        )

    return transform(split(matched_rules, ","), apply_rule)
