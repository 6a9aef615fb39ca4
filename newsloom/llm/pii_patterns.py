"""Word lists and regexes for PII detection. All patterns use Java syntax and have no capturing groups."""

from __future__ import annotations

# Common given names by script and gender (`x` is unisex). Used both
# to detect full names and as surrogates.
GIVEN_NAMES = {
    ("latin", "m"): (
        "Adam Ahmed Alexander Andreas Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel David Diego "
        "Edward Francisco François George Hans Henry Ivan Jack Jacques James Javier Jean John Joseph José Juan Jürgen "
        "Karl Kevin Klaus Louis Luis Manuel Marco Mark Martin Matthew Michael Michel Miguel Mohammed Nicolas Oliver "
        "Pablo Paul Pedro Peter Philippe Pierre Richard Robert Sergei Stefan Steven Thomas Tom William Wolfgang"
    ).split(),
    ("latin", "f"): (
        "Alice Amanda Amy Ana Angela Anna Anne Barbara Camille Carmen Carol Catherine Charlotte Claire Claudia Elena "
        "Elizabeth Emily Emma Eva Fatima Françoise Greta Hannah Helen Helga Ingrid Isabel Isabelle Jane Jennifer "
        "Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria Marie María Marta Mary Michelle Monika "
        "Nancy Natalia Nathalie Nicole Olga Olivia Patricia Petra Rachel Rebecca Sabine Sarah Sofia Sophie Susan "
        "Ursula"
    ).split(),
    (
        "latin",
        "x",
    ): "Alex Ariel Avery Casey Charlie Jamie Jesse Kai Kim Noa Quinn Riley Robin Sam Sasha Yuki".split(),
    ("cyrillic", "m"): (
        "Александр Алексей Андрей Борис Виктор Владимир Дмитрий Евгений Иван Игорь Илья Максим Михаил Никита "
        "Николай Олег Павел Пётр Сергей Юрий"
    ).split(),
    ("cyrillic", "f"): (
        "Александра Анастасия Анна Валентина Галина Дарья Евгения Екатерина Елена Ирина Ксения Лариса Людмила Марина "
        "Мария Наталья Нина Оксана Ольга Светлана Татьяна Юлия"
    ).split(),
    ("greek", "m"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
    ("greek", "f"): "Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
}

# Maps the nominative ending of a Russian given name to its genitive, dative, accusative, instrumental and
# prepositional endings. The first matching ending is used. Two known names also change their stem.
DECLENSIONS = {
    "га": "ги ге гу гой ге",
    "а": "ы е у ой е",
    "ия": "ии ии ию ией ии",
    "я": "и е ю ей е",
    "ий": "ия ию ия ием ии",
    "й": "я ю я ем е",
    "ь": "я ю я ем е",
    "": "а у а ом е",
}
OBLIQUE_STEMS = {"Павел": "Павл", "Пётр": "Петр"}


def _decline_name(name: str) -> list[str]:
    ending = next(ending for ending in DECLENSIONS if name.endswith(ending))
    stem = OBLIQUE_STEMS.get(name, name.removesuffix(ending))
    return [name, *(stem + case_ending for case_ending in DECLENSIONS[ending].split())]


# Inflected forms of each known given name, indexed by grammatical case.
CASE_FORMS = {
    name: _decline_name(name) if script == "cyrillic" else [name]
    for (script, _), names in GIVEN_NAMES.items()
    for name in names
}

HONORIFICS = {
    "m": "Mr|Sir|Herr|Monsieur|Sr|Señor",
    "f": "Mrs|Ms|Miss|Frau|Mme|Mlle|Madame|Sra|Señora",
    "x": "Dr|Prof",
}
ANY_HONORIFIC = "|".join(HONORIFICS.values())

# Particles that can appear inside a name. Surrogates preserve them.
NAME_PARTICLES = "al|bin|da|de|del|della|den|der|di|dos|du|la|le|van|von"

# In a large corpus, word frequencies identify common words. These lists are the fallback for small corpora:
# words that often precede a name, words that mark a non-person entity, names that are also common words, and
# suffixes that are frequent in longer English words but rare in names.
NON_NAME_LEADING_WORDS = (
    "After Also An And As Ask At Before But By Call Contact Dear Email For From He Hello Her Hi His However If In "
    "It Later Mayor Meet Minister My No Now Of On Our Please President Senator She So Thanks That The Then They "
    "This To Today We What When While Who With Yesterday Das Der Die El Les"
).split()
NON_PERSON_WORDS = (
    "Airport Bank Bay Bridge Center Church City College Company Corp County Court Hospital Hotel Inc Institute "
    "Island Kingdom Lake Las License Los Ltd Mount Museum New North Ocean Republic River Saint San Santa School "
    "South Square States Station Tower United University Valley"
).split()
AMBIGUOUS_NAMES = (
    "Bell Bill Black Brown Bush Cook Day Frank Grace Grant Green Hall Hill Hope King Long Mark May Page Park Price "
    "Rice Rose Stone Ward White Will Wood Young"
).split()
COMMON_WORD_SUFFIXES = (
    "ing|tion|sion|ment|ness|ity|ogy|ics|ism|day|ted|ive|ful|able|cal|nal"
)

# Articles and prepositions that often precede the name of a place or thing, but rarely that of a person.
NON_PERSON_PRECEDING_WORDS = "a|an|at|in|near|the|das|dem|den|der|des|die|eine[mnrs]?|im|dans|en|el|la|le|les|в|во|из|на"
# Russian prepositions that take the genitive.
GENITIVE_PREPOSITIONS = "без|для|до|от|у|после|против|ради"

# Name suffixes that indicate gender or kinship. Surrogates preserve them, along with any case ending that follows.
NAME_SUFFIX = "ович|евич|овн|евн|ичн|ич|ов|ев|ин|ск|цк|ov|ev|sk|ος|ου|ης|ας"
CASE_ENDING = "ого|ому|ая|ий|ым|им|ой|ом|ем|ую|а|у|е|ы|a|i|y"

CAPITALIZED_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
PATRONYMIC = r"[А-ЯЁ][а-яё]{1,20}(?:[ое]вич|ьич|[ое]вн|ичн)[а-я]{0,2}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9a-fA-F]{1,4}"

LEFT_BOUNDARY = r"(?<![\p{L}\p{N}])"
RIGHT_BOUNDARY = r"(?![\p{L}\p{N}])"

# A name candidate: two or more consecutive capitalized words. Honorifics may end with a period.
CAPITALIZED_RUN = (
    rf"(?=\p{{Lu}}){LEFT_BOUNDARY}(?:(?:{ANY_HONORIFIC})\.|{CAPITALIZED_WORD})"
    rf"(?: (?:(?:\p{{Lu}}\.|{NAME_PARTICLES}) ){{0,2}}(?:(?:{ANY_HONORIFIC})\.|{CAPITALIZED_WORD}{RIGHT_BOUNDARY})){{1,7}}"
)

# Provider-specific API key prefixes.
API_KEY_PREFIX = "AKIA|ASIA|AIza|gh[pousr]_|sk-|sk_live_|xox[abpr]-"

# Prefix shared by all JSON Web Tokens.
JWT_PREFIX = "eyJ"

# Street types by language, and the particles used with them. Surrogate addresses preserve both.
STREET_TYPES = {
    "en": "Street|Avenue|Road|Boulevard|Lane|Drive|Terrace|St|Ave|Rd|Blvd",
    "de": "straße|strasse|weg|gasse|allee|platz",
    "fr": "rue|avenue|boulevard|chemin|impasse",
    "es": "Calle|Avenida|Paseo|Plaza",
    "ru": "улица|улице|ул|проспект|проспекте|переулок|переулке|пер",
}
STREET_PARTICLES = "de|del|des|du|la|le|las|los|дом|д|кв"

_STREET_NAME = (
    rf"(?:(?:{STREET_PARTICLES}) ){{0,2}}{CAPITALIZED_WORD}(?: {CAPITALIZED_WORD})?"
)
_HOUSE_NUMBER = r"[1-9]\d{0,2}[a-zа-я]?"

_ADDRESS = (
    rf"[1-9]\d{{0,4}}[A-Z]? (?:{CAPITALIZED_WORD} ){{1,3}}(?:{STREET_TYPES['en']})"
    rf"|{CAPITALIZED_WORD}(?<=\p{{L}}{{4}}(?:{STREET_TYPES['de']})) {_HOUSE_NUMBER}"
    rf"|{_HOUSE_NUMBER},? (?i:{STREET_TYPES['fr']}) {_STREET_NAME}"
    rf"|(?:{STREET_TYPES['es']}) {_STREET_NAME},? {_HOUSE_NUMBER}"
    rf"|(?:{STREET_TYPES['ru']})\.? {CAPITALIZED_WORD}(?: {CAPITALIZED_WORD})?, (?:дом |д\. ?)?{_HOUSE_NUMBER}(?:, кв\. ?{_HOUSE_NUMBER})?"
)

_SECRET_LABEL = "(?i:token|secret|passwd|password|api[_-]?key|access[_-]?key)"

# Order matters: if two patterns match at the same position, the first takes precedence.
IDENTIFIER_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "secret": (
        rf"(?:{API_KEY_PREFIX})[A-Za-z0-9_-]{{16,}}+"
        rf"|{JWT_PREFIX}[\w-]{{8,}}+\.[\w-]{{8,}}+\.[\w-]{{8,}}+"
        r"|(?<=Bearer )(?=[A-Za-z_+/-]*+\d)[\w+/-]{16,}+"
        r"|(?<=\n)(?<=PRIVATE KEY-----\r?\n)[A-Za-z0-9+/]{40}[A-Za-z0-9+/=\r\n]*+"
        rf"""|(?<=["':=]|[:=] )(?<={_SECRET_LABEL}["']? ?[:=] ?["']?)(?=[A-Za-z_+/-]*+\d)[\w+/-]{{8,}}+"""
    ),
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    "mac": r"(?=..:)(?<!\b[0-9a-fA-F]{2}:)[0-9a-fA-F]{2}(?::[0-9a-fA-F]{2}){5}(?!:[0-9a-fA-F])",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|(?!97[89]\d{10}\b)[2-9]\d{12,18}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d\d-?\d\d"
        r"|0[1-9]\d{1,3} \d{3,4} \d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11}"
    ),
    "address": _ADDRESS,
}
