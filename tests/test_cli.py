"""End-to-end tests for the CLI. Pages and articles are synthetic."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from newsloom import cli
from newsloom.jobs import recover
from newsloom.jobs.maintain import MentionChangeLog
from newsloom.sources import json_export
from newsloom.sources.batches import get_published_path
from tests.support import (
    arrow_table,
    article_html,
    parse_timestamp,
    listing_html,
    collect_tuples,
)

LISTING_URL = "https://city.news.example/online/"
NOON = parse_timestamp("2024-01-01 12:00")


def test_pipeline_runs_end_to_end_from_pages_to_report(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    page = article_html("T", "Мост открыт.").replace('"title"', '"headline"')
    tables = {
        "listing_pages": [(1, LISTING_URL, NOON, listing_html("a"))],
        "article_pages": [
            (1, LISTING_URL + "a", NOON, page),
            (2, LISTING_URL + "unlisted", NOON, page),
        ],
        "tone_examples": [(1, "открыт", "positive")],
        "imported_vectors": [("мост", [1.0, 0.0])],
    }
    for name, rows in tables.items():
        (tmp_path / name).mkdir()
        pq.write_table(arrow_table(name, rows), tmp_path / name / "rows.parquet")
    (tmp_path / "names.csv").write_text(
        'kind,entity,phrase\nplace,мост,"""мост"""\n', encoding="utf-8"
    )
    (tmp_path / "site.json").write_text(json.dumps({"title": "h1.headline"}))

    for command in (
        "train-tone --examples @tone_examples --tone-model @model",
        "--site @site.json run --store @store --listings @listing_pages --pages @article_pages"
        " --gazetteer @names.csv --tone-model @model",
        "--site @site.json stream ingest --inbox @article_pages --store @store --drain",
        "train-names --store @store --gazetteer @names.csv --name-tagger @tagger",
        "stream extract --follow @store --store @store --gazetteer @names.csv --name-tagger @tagger --drain",
        "backfill --store @store --gazetteer @names.csv --edits @names.csv --mentions @mentions",
        "--site @site.json upsert --store @store --pages @article_pages",
        "repair --store @store",
        "compact --store @store",
        "export tables --store @store --output @tables",
        "query backlog_status --tables @tables --output @backlog",
        "query news_export_reload --tables @tables --keep @kept",
        "--site @site.json correct --store @store --pages @article_pages --gazetteer @names.csv --tone-model @model",
        "stream monitor --inbox @article_pages --store @store --gazetteer @names.csv --tone-model @model --drain",
        "publish-models --store @store --word-vectors @imported_vectors --models @models",
        "apply-models --store @store --models @models --output @judged",
        "--site @site.json stream edits --inbox @article_pages --store @store --drain",
        "work score --store @store --tone-model @model",
        "learn-layouts --pages @article_pages --layouts @layouts",
        "recover --pages @article_pages --layouts @layouts --output @recovered",
        "train-vectors --store @store --models @vectors",
        "update-vectors --store @store --models @vectors",
        "stream word-index --inbox @imported_vectors --state @state --index @index --drain",
        "nearest мост --index @index --neighbors 3",
    ):
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
    backlog_df = spark.read.parquet(str(tmp_path / "backlog"))
    assert collect_tuples(backlog_df, "queue", "pending", "done") == [
        ("news", 0, 2),
        ("place", 1, 1),
    ]
    assert MentionChangeLog(spark, str(tmp_path / "mentions")).read().count() == 2
    assert (
        json_export.read_news_export(
            spark, str(tmp_path / "kept" / "news-export")
        ).count()
        == 2
    )
    assert (
        collect_tuples(
            spark.read.parquet(get_published_path(spark, str(tmp_path / "judged"))),
            "centre",
        )
        == [([1.0, 0.0],)] * 2
    )
    assert (
        collect_tuples(
            recover.load_records(spark, str(tmp_path / "recovered")), "title"
        )
        == [("T",)] * 2
    )

    with pytest.raises(ValueError, match="tone_model"):
        cli.main(["run", "--stage", "score", "--store", str(tmp_path / "store")])


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__.splitlines()[0]}" in help_text
        for name, query in cli.catalog().items()
    )
