"""Tests for entity mention extraction. All persons and articles are fictional."""

from __future__ import annotations

import pytest

from newsloom.operators import coverage, gazetteer, landmarks, mentions
from tests.support import make_articles_df, frame, collect_tuples

GAZETTEER_ENTRIES = [
    ("place", "лысая гора", "лысая гора"),
    ("place", "лысая гора", " ЛЫСАЯ  ГОРА "),
    ("place", "речной порт", "речной порт"),
    ("place", "порт петров", "порт петров"),
    ("place", "планетарий", "планетарий"),
    ("place", "парк петрова", "парк имени ивана петрова"),
    ("place", "звезда", "звезда"),
    ("place", "кинотеатр", "звезда"),
    ("person", "Олег Звезда", "Звезда"),
    ("person", "Иван Петров", "Иван Петров"),
    ("person", "Анна Смирнова", "Анна Смирнова"),
    ("given_name", "Иван", "иван"),
    ("given_name", "Олег", "олег"),
    ("company", "завод", "завод"),
    ("place", None, "дождь"),
    ("place", "тире", " — "),
    (None, None, None),
]


@pytest.fixture(scope="module")
def entries(spark):
    return frame(spark, "gazetteer", GAZETTEER_ENTRIES)


@pytest.fixture(scope="module")
def index(entries):
    return gazetteer.build_index(entries)


def test_match_keys_merge_spelling_variants_and_invalid_entries_are_reported(entries):
    keys = collect_tuples(gazetteer.build_match_keys(entries))
    assert ("place", "лысая гора", "лыс гор", 2, 2, False) in keys
    assert {entity for _, entity, *_, ambiguous in keys if ambiguous} == {
        "звезда",
        "кинотеатр",
        "Олег Звезда",
    }
    problems = collect_tuples(gazetteer.invalid_entries(entries), "problem")
    assert problems == [
        ("no_entity",),
        ("no_tokens",),
        ("unknown_kind",),
        ("unknown_kind",),
    ]


def test_resolves_overlapping_matches(spark, index, either_join):
    news_df = make_articles_df(
        spark,
        "На Лысой горе, да, на лысой-горе. Речной. Порт закрыт",
        "В парке имени Ивана Петрова ждут Ивана Петрова",
        "Речной порт Петров",
        "Звезда, завод и дождь",
        None,
    )
    assert collect_tuples(
        mentions.entity_mentions(news_df, index), "news_id", "sent_no", "pos", "entity"
    ) == [
        (1, 0, 1, "лысая гора"),
        (1, 0, 5, "лысая гора"),
        (2, 0, 1, "парк петрова"),
        (2, 0, 6, "Иван Петров"),
        (3, 0, 0, "речной порт"),
        (3, 0, 1, "порт петров"),
        (4, 0, 0, "звезда"),
        (4, 0, 0, "кинотеатр"),
    ]


def test_finds_names_by_pattern(spark, index, either_join):
    news_df = make_articles_df(
        spark,
        "Выступил А.Б. Сидоров",
        "пришёл Ёлкин А.Б., один",
        "с Олегом Павловичем Седых и Марией Львовной",
        "у Олега Седых, но не у Марии Седых и не у ОЛЕГА СЕДЫХ",
        "это Иван Петров",
    )
    assert collect_tuples(
        mentions.name_shapes(news_df, index), "news_id", "pos", "rule", "name"
    ) == [
        (1, 1, "initials", "А Б Сидоров"),
        (2, 1, "initials", "Ёлкин А Б"),
        (3, 1, "patronymic", "Олегом Павловичем Седых"),
        (3, 5, "patronymic", "Марией Львовной"),
        (4, 1, "given", "Олега Седых"),
    ]


def test_builds_fact_table_and_routes_sentences_by_kind(spark, index):
    news_df = make_articles_df(
        spark,
        "Иван Петров и Анна Смирнова открыли планетарий, наш планетарий. Речной порт закрыт. Был А.Б. Сидоров. Дождь.",
    )
    assert collect_tuples(
        mentions.build_fact_table(news_df, index).drop("news_id")
    ) == [
        (0, "Анна Смирнова", "планетарий", "both"),
        (0, "Иван Петров", "планетарий", "both"),
        (1, None, "речной порт", "place_only"),
        (2, "А Б Сидоров", None, "person_only"),
    ]
    routed = collect_tuples(
        mentions.routed_sentences(news_df, index), "sent_no", "kind"
    )
    assert routed == [(0, "person"), (0, "place"), (1, "place"), (2, "person")]


def test_long_sentence_is_fully_scanned_and_shuffled_once(spark, index):
    many_mentions_text = "в планетарии опять " * 50_000 + "Иван Петров"
    no_mentions_text = "тихо " * 1000 + "и всё"
    news_df = make_articles_df(spark, many_mentions_text, no_mentions_text)
    assert collect_tuples(
        mentions.sentences_with_mentions(news_df, index, names=True)
    ) == [(1, 0, many_mentions_text, True, True)]
    spans_df = mentions.find_spans(news_df, index, sentence=True).where("news_id = 1")
    assert collect_tuples(spans_df.selectExpr("count(kind)", "count(sentence)")) == [
        (50_001, 1)
    ]


def test_unlisted_persons_merge_inflected_spellings(spark, index):
    news_df = make_articles_df(
        spark, "у Олега Рыбина, с Олегом Рыбиным", "у Олега Рыбина и у О.П. Рыбина"
    )
    assert collect_tuples(
        coverage.propose_unlisted_persons(mentions.name_shapes(news_df, index))
    ) == [
        ("о п рыбин", "О П Рыбина", 1, 1, 1),
        ("олег рыбин", "Олега Рыбина", 3, 2, 2),
    ]


def test_landmarks_match_only_valid_inflections(spark):
    matching_texts = {
        "лысая гора": "на Лысой горе",
        "дворец спорта": "во Дворце спорта",
        "речной порт": "в речном порту",
        "планетарий": "у планетария",
        "площадь героев": "перед площадью Героев",
        'музей-панорама "битва"': "из музея-панорамы «Битва»",
        "арт-причал": "на Арт-причале",
        "царев курган": "на Царёвом кургане",
        "орлова": "до Орловой пешком",
        "самара арена": "на Самара Арене",
        "чистые пруды": "на Чистых прудах",
        "красные ворота": "у Красных ворот",
        "остров песчаный": "на острове Песчаном",
        "набережная победы": "на набережной Победы",
        "старая церковь": "у старой церкви",
        "сосновая роща": "за сосновой рощей",
        "горячий камень": "у горячего камня",
    }
    non_matching_texts = [
        "лысый горим, лысую горе",
        "дворец спорту",
        "с Анной Орловой, А.Б. Орловой, Орловой А.Б. и Верой Львовной Орловой",
    ]
    entries = frame(
        spark,
        "gazetteer",
        [
            *(("place", name, name) for name in matching_texts),
            ("given_name", "Анна", "анна"),
        ],
    )
    mentions_df = landmarks.landmark_mentions(
        make_articles_df(spark, *matching_texts.values(), *non_matching_texts), entries
    )
    assert collect_tuples(mentions_df, "news_id", "entity") == list(
        enumerate(matching_texts, 1)
    )


def test_unlisted_landmarks_require_known_place_type(spark):
    known_places = ["невский мост", "старый мост", "башня кировского моста"]
    index = gazetteer.build_index(
        frame(spark, "gazetteer", [("place", name, name) for name in known_places])
    )
    news_df = make_articles_df(
        spark,
        "Волжский мост, на Волжском мосту, у Невского моста и у Кировского моста",
        "Волжский мост, Волжский житель, волжский мост",
    )
    assert collect_tuples(landmarks.propose_unlisted_landmarks(news_df, index)) == [
        ("волжск мост", "Волжский мост", 3, 2, 2)
    ]


def test_unlisted_landmarks_accept_agreeing_adjectives_except_sentence_initial_common_words(
    spark,
):
    known_places = ["площадь труда", "площадь мира", "соборная площадь"]
    index = gazetteer.build_index(
        frame(spark, "gazetteer", [("place", name, name) for name in known_places])
    )
    news_df = make_articles_df(
        spark,
        "на Красной площади, на Театральной  площади и на Сенной\xa0площади",
        "Огромная площадь пуста, огромная и тихая. Мы шли с Анной Рыбиной площадью, мимо Красного площади.",
    )
    actual = collect_tuples(
        landmarks.propose_unlisted_landmarks(news_df, index), "name"
    )
    assert actual == [
        ("Красной площади",),
        ("Сенной площади",),
        ("Театральной площади",),
    ]
