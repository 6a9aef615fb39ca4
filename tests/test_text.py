from __future__ import annotations

import random
import re

from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import col

from newsloom.functions import text
from newsloom.operators import phrases
from tests.support import make_articles_df, frame, collect_dicts, collect_tuples


def test_split_sentences(spark):
    expected = {
        "Раз. Два!Три?! Четыре... ": ["Раз.", "Два!", "Три?!", "Четыре..."],
        "Сад им. А.Б. Орлова, ул. Мира, 2024 г. тих. Всё": [
            "Сад им. А.Б. Орлова, ул. Мира, 2024 г. тих.",
            "Всё",
        ],
        "Он с ним. Это СССР. Им. Ул. Да": [
            "Он с ним.",
            "Это СССР.",
            "Им.",
            "Ул.",
            "Да",
        ],
        "Рост 3.5 раза": ["Рост 3.", "5 раза"],
        "..! строка \t\r\nещё\rодна\xa0\n\n\xa0": ["строка", "ещё\rодна\xa0", "\xa0"],
        "А.. Б": ["А..", "Б"],
        "\U0001d401. 🙂Б. \U0001d41aБ. В": ["\U0001d401. 🙂Б. \U0001d41aБ.", "В"],
        " \n ": [],
        "": [],
        None: [],
    }
    actual = collect_tuples(phrases.split_sentences(make_articles_df(spark, *expected)))
    assert actual == [
        (news_id, sent_no, sentence)
        for news_id, sentences in enumerate(expected.values(), 1)
        for sent_no, sentence in enumerate(sentences)
    ]


def shortest_stem(token):
    word = token.lower().replace("ё", "е")
    suffix_pattern = f"[{text.SOFT_LETTERS}]*({'|'.join(text.CASE_ENDINGS)})?"
    stem_lengths = [
        length
        for length in range(3, len(word))
        if re.fullmatch(suffix_pattern, word[length:])
    ]
    return (
        word[: stem_lengths[0]]
        if stem_lengths and re.fullmatch("[а-я]+", word)
        else word
    )


def test_stems_are_shortest_valid_prefixes(spark):
    rng = random.Random(2)
    token_lists = [
        [
            "".join(rng.choices("аеиоуыяьгмхкЁОz7", k=rng.randint(1, 8)))
            for _ in range(rng.randint(0, 9))
        ]
        for _ in range(2000)
    ]
    tokens_df = frame(
        spark, "tokens array<string>", [(tokens,) for tokens in token_lists]
    )
    for row in collect_dicts(tokens_df.withColumn("stems", text.stem_tokens("tokens"))):
        assert row["stems"] == [shortest_stem(token) for token in row["tokens"]]


def test_hyphens_quotes_and_combining_marks_separate_tokens(spark):
    sentences_df = phrases.split_sentences(
        make_articles_df(spark, "Музея-панорамы «Влюблённых» за\u0301мок БК-13. —")
    )
    assert collect_tuples(phrases.with_stems(sentences_df), "sent_no", "stems") == [
        (0, ["муз", "панорам", "влюбленн", "за", "мок", "бк", "13"]),
        (1, []),
    ]


def test_words_match_mllib_tokenizer(spark):
    news_df = make_articles_df(
        spark, "", " ", " \n ", " А  б,\tВ\r\nё\xa0е\v.\f ", "one", "ΟΔΟΣ Café 🙂"
    )
    actual_df = news_df.withColumn("words", text.words(col("text")))
    comparison_df = Tokenizer(inputCol="text", outputCol="expected").transform(
        actual_df
    )
    assert all(row["words"] == row["expected"] for row in collect_dicts(comparison_df))
    assert collect_tuples(
        make_articles_df(spark, None).select(text.words(col("text")))
    ) == [([],)]


def test_subword_tokens_mark_word_boundaries(spark):
    assert collect_tuples(
        make_articles_df(spark, "Мосты, и", "...").select(text.subword_tokens("text"))
    ) == [
        ([],),
        (["<мосты>", "<и>", "<мост", "мосты", "осты>"],),
    ]
