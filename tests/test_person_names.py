"""Tests for person name extraction and identity resolution. All persons and articles are fictional."""

from __future__ import annotations

from newsloom.operators import (
    gazetteer,
    identities,
    mentions,
    name_tagger,
    person_names,
)
from newsloom.plans import entities
from newsloom.sources.tables import load
from tests.support import make_articles_df, data_dir, frame, collect_tuples


def test_normalizes_names_to_base_form(spark):
    expected = {
        "с Иваном Ильичем Петровым": ("Петров", "Иван", "Ильич", "male"),
        "у Анны Сергеевны Орловой-Рыбиной": (
            "Орлова-Рыбина",
            "Анна",
            "Сергеевна",
            "female",
        ),
        "письмо Сорокину Андрею Петровичу": ("Сорокин", "Андрей", "Петрович", "male"),
        "видели Марию Вишневскую": ("Вишневская", "Мария", None, "female"),
        "подписано Б.В. Ковалёвым": ("Ковалёв", "Б.", "В.", "male"),
        "подписал Зайцев Г. Д. вчера": ("Зайцев", "Г.", "Д.", "male"),
        "спросите Веру Павловну": (None, "Вера", "Павловна", "female"),
        "о Лебедеве ни слова": ("Лебедев", None, None, "male"),
        "Вчера Волкова ушла, вчера же": ("Волкова", None, None, "female"),
        "Никита Смирнов": ("Смирнов", "Никита", None, "male"),
        "Илья Ильич Обломов": ("Обломов", "Илья", "Ильич", "male"),
        "Любовь Петровна Зайцева": ("Зайцева", "Любовь", "Петровна", "female"),
        "у Павла Гусева": ("Гусев", "Павел", None, "male"),
        "у Льва Дикого": ("Дикой", "Лев", None, "male"),
        "пришёл Миша Комаров": ("Комаров", "Миша", None, "male"),
        "о Мише Комарове": ("Комаров", "Миша", None, "male"),
        "читали Толстого": ("Толстой", None, None, "male"),
        "Сергей Черных": ("Черных", "Сергей", None, "male"),
        "Виктор Цой": ("Цой", "Виктор", None, "male"),
        "пели с Виктором Цоем": ("Цой", "Виктор", None, "male"),
        "Вчера Олег Мельник": ("Мельник", "Олег", None, "male"),
        "с Олегом Мельником": ("Мельник", "Олег", None, "male"),
        "у Германа Грефа": ("Греф", "Герман", None, "male"),
        "Ангела Меркель": ("Меркель", "Ангела", None, "female"),
        "с Мариной Влади": ("Влади", "Марина", None, "female"),
        "Ивану Петровичу Бондарю": ("Бондарь", "Иван", "Петрович", "male"),
        "письмо Шварцу Льву Ильичу": ("Шварц", "Лев", "Ильич", "male"),
        "подписал Г.О. Греф": ("Греф", "Г.", "О.", "male"),
        "жил в Туле Олег Ильич": (None, "Олег", "Ильич", "male"),
        "Потом Олег Ильич": (None, "Олег", "Ильич", "male"),
        "это Зульфия Орлова": ("Орлова", "Зульфия", None, "female"),
        "Зульфия Ким": ("Ким", "Зульфия", None, "female"),
        "ИВАН ПЕТРОВ": ("Петров", "Иван", None, "male"),
    }
    negative_cases = [
        "Магазин и магазин, тот магазин",
        "на Невском мосту",
        "у Большого театра",
        "с Иваном",
        None,
    ]
    negative_cases += [
        "Нева замёрзла",
        "это Ростов",
        "о Берлине",
        "в Заводове",
        "это Новый Уренгой",
        "Сегодня Казань",
    ]
    names_df = person_names.extract_normalized_names(
        make_articles_df(spark, *expected, *negative_cases)
    )
    assert collect_tuples(names_df, "news_id", *person_names.ROLES, "gender") == [
        (news_id, *name) for news_id, name in enumerate(expected.values(), 1)
    ]


def test_resolves_gender_ambiguous_surnames_from_other_articles(spark):
    news_df = make_articles_df(
        spark, "ждали Петрова", "пришла Орлова", "это Петров, а мы с Орловой"
    )
    assert collect_tuples(
        person_names.extract_normalized_names(news_df).where("news_id < 3"),
        "written",
        "surname",
        "grammatical_case",
    ) == [
        ("Орлова", "Орлова", "nominative"),
        ("Петрова", "Петров", "genitive"),
    ]


def test_normalized_surnames_match_held_out_gazetteer(spark):
    folder = data_dir("sf0.01")
    mentions_df = entities.entity_mentions(spark, folder).where(
        "kind = 'person' AND n_tokens > 1"
    )
    expected = set(
        collect_tuples(
            mentions_df.selectExpr(
                "news_id", "sent_no", "substring_index(entity, ' ', -1)"
            )
        )
    )
    actual = set(
        collect_tuples(
            entities.person_name_normal_forms(spark, folder),
            "news_id",
            "sent_no",
            "surname",
        )
    )
    assert len(expected & actual) > 0.97 * len(expected) > 1000


def test_distinguishes_persons_with_same_surname(spark):
    news_df = make_articles_df(
        spark,
        "пришёл Иван Ильич Петров. Тут Петров сел, тут же, тут",
        "пришёл Олег Петров, и Петров сел",
        "ушёл Петров",
        "звонил И.И. Петров",
        "с Анной Рыбиной, с А.С. Рыбиной и с Рыбиной",
    )
    gazetteer_df = frame(
        spark,
        "gazetteer",
        [("person", "Иван Петров", "Иван Ильич Петров"), ("person", None, None)],
    )
    watchlist_df = frame(spark, "persons", [(1, " РЫБИНА "), (2, "рыбина"), (3, None)])
    resolved_df = identities.resolve_identities(
        person_names.extract_normalized_names(news_df), gazetteer_df, watchlist_df
    )
    assert collect_tuples(
        resolved_df, "news_id", "identity", "basis", "entity", "is_watched"
    ) == [
        (1, "Иван Ильич Петров", "archive", "Иван Петров", False),
        (1, "Иван Ильич Петров", "article", "Иван Петров", False),
        (2, "Олег Петров", "archive", None, False),
        (2, "Олег Петров", "article", None, False),
        (3, None, "ambiguous", None, False),
        (4, "Иван Ильич Петров", "archive", "Иван Петров", False),
        *[(5, "Анна С. Рыбина", "archive", None, True)] * 3,
    ]


def test_different_given_names_are_never_merged(spark):
    texts = [
        "Олег Смирнов",
        "Никита Смирнов",
        "это Джо Смирнов",
        "Иван Петров",
        "Игорь Петров",
        "И. С. Петров",
    ]
    names_df = person_names.extract_normalized_names(make_articles_df(spark, *texts))
    resolved_df = identities.resolve_identities(
        names_df, frame(spark, "gazetteer", []), frame(spark, "persons", [])
    )
    assert [
        row[1:] for row in collect_tuples(resolved_df, "news_id", "identity", "basis")
    ] == [(None, "unread") if "Джо" in text else (text, "archive") for text in texts]


def test_different_surnames_are_never_merged(spark):
    texts = [
        "Иван Петрович Бондарь",
        "Иван Петрович Коваль",
        "Иван Петрович Мороз, а мороз всё мороз",
    ]
    texts += ["это Коваль Иван Петрович", "Гончар Иван Петрович"]
    names_df = person_names.extract_normalized_names(make_articles_df(spark, *texts))
    resolved_df = identities.resolve_identities(
        names_df, frame(spark, "gazetteer", []), frame(spark, "persons", [])
    )
    assert [row[1] for row in collect_tuples(resolved_df, "news_id", "identity")] == [
        *texts[:2],
        None,
        texts[1],
        None,
    ]


def test_tagger_finds_held_out_persons_and_atypical_surnames(spark):
    folder = data_dir("sf0.01")
    span_cols = ["news_id", "sent_no", "pos", "n_tokens"]
    unseen_names = [
        "Виктор Цой",
        "Олег Мельник",
        "Герман Греф",
        "Ангела Меркель",
        "Иван Петрович Бондарь",
    ]
    news_df = load(spark, folder, "news").union(
        make_articles_df(spark, *(f"Так что {name} и не был" for name in unseen_names))
    )
    gazetteer_df = load(spark, folder, "gazetteer")
    is_held_out = "kind <=> 'person' AND pmod(hash(entity), 3) = 0"
    train_index = gazetteer.build_index(gazetteer_df.where(f"NOT ({is_held_out})"))
    full_index = gazetteer.build_index(gazetteer_df)

    names_df = name_tagger.find_names(news_df, train_index).where("n_tokens > 1")
    names_by_span = {
        row[:4]: row[4] for row in collect_tuples(names_df, *span_cols, "name")
    }
    held_out_spans = set(
        collect_tuples(
            mentions.entity_mentions(news_df, full_index).where(
                f"{is_held_out} AND n_tokens > 1"
            ),
            *span_cols,
        )
    )
    true_spans = set(
        collect_tuples(
            mentions.find_spans(news_df, full_index, names=True).where(
                "kind = 'person'"
            ),
            *span_cols,
        )
    )
    new_spans = names_by_span.keys() - set(
        collect_tuples(mentions.entity_mentions(news_df, train_index), *span_cols)
    )
    assert len(held_out_spans & names_by_span.keys()) > 0.9 * len(held_out_spans) > 300
    assert len(new_spans & true_spans) > 0.9 * len(new_spans)
    assert set(unseen_names) <= set(names_by_span.values())
