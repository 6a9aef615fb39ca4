"""Tests for page layout learning and article recovery. The inline pages are synthetic."""

from __future__ import annotations

import re
import zlib
from html import unescape
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from newsloom.jobs import recover
from newsloom.plans import pages, sql
from tests.support import (
    arrow_table,
    parse_timestamp,
    data_dir,
    frame,
    collect_dicts,
    run_sql,
    collect_tuples,
)

VALUE_COLUMNS = ("title", "text", "published_at", "comment_count")


def with_renamed_classes(html):
    def hash_class_names(match):
        return match[1] + " ".join(
            f"c{zlib.crc32(class_name.encode()):x}" for class_name in match[2].split()
        )

    return html and re.sub(r"""(?i)(\bclass=["'])([^"'<>]*)""", hash_class_names, html)


@pytest.mark.parametrize("renamed", [False, True])
def test_recovery_preserves_accepted_pages_and_recovers_changed_layouts(
    spark, tmp_path, renamed
):
    input_dir = data_dir("sf0.01")
    fetches = run_sql("FROM article_pages", input_dir)
    rows = [{**row, "html": with_renamed_classes(row["html"])} for row in fetches]
    pq.write_table(
        arrow_table("article_pages", rows), tmp_path / "article_pages.parquet"
    )
    recovered = collect_dicts(
        pages.layout_recovery(spark, str(tmp_path) if renamed else input_dir)
    )
    html_by_id = {row["fetch_id"]: row["html"] or "" for row in fetches}
    recovered_by_id = {row["fetch_id"]: row for row in recovered}
    assert len(recovered) == len(html_by_id)

    checks_by_group = {"accepted": [], "no_title": [], "classless": []}
    for row in run_sql(sql.build_statement("article_records"), input_dir):
        page, actual = html_by_id[row["fetch_id"]], recovered_by_id[row["fetch_id"]]
        if "class=" not in page.lower():
            checks_by_group["classless"].append(
                (actual["title"], actual["text"]) == (None, "")
            )
        elif row["error"] is None:
            checks_by_group["accepted"].append(
                all(actual[name] == row[name] for name in VALUE_COLUMNS)
            )
        elif row["error"] == "no_title" and row["text"]:
            row["title"] = unescape(
                re.sub("<[^>]*>", "", re.findall("(?s)<h1[^>]*>(.*?)</h1>", page)[-1])
            ).strip()
            checks_by_group["no_title"].append(
                all(actual[name] == row[name] for name in VALUE_COLUMNS)
            )
    assert {
        group: np.mean(checks) for group, checks in checks_by_group.items()
    } == dict.fromkeys(checks_by_group, 1)


def test_saved_layouts_parse_new_pages_when_hosts_use_same_class_differently(
    spark, tmp_path, either_join
):
    templates = {
        "one": '<h2 class="a">Сайт</h2><h2 class="t">{0}</h2><div class="d">{1}</div><i class="n">{2}</i>{3}',
        "two": '<h1 class="a">{0}</h1><b class="views">9</b><span class="t">{1}</span>{3}<a class="d">{2}</a>',
    }
    body_templates = {
        "one": '<div class="w-1/2 x+">{} <b>слов</b></div><div class=x+>.</div>',
        "two": "<p class=n>{} слов.<p>",
    }

    def make_fetches_df(*contents):
        rows = [
            (
                fetch_id,
                f"https://{host}/",
                None,
                templates[host].format(
                    *header_fields, body_templates[host].format(body)
                ),
            )
            for fetch_id, (host, (*header_fields, body)) in enumerate(
                product(templates, contents)
            )
        ]
        return frame(spark, "article_pages", rows * 2)

    date = "5 декабря 2023 9:05"
    recover.learn_layouts(
        make_fetches_df(*[("Было", date, "Комментарии (3)", "много " * 9)] * 3),
        str(tmp_path / "layouts"),
    )
    new_fetches_df = make_fetches_df(
        ("Стало", date, "7", "Мало"), ("Без даты", "вчера", "7", "Мало")
    )
    recover.recover_articles(
        new_fetches_df, str(tmp_path / "layouts"), str(tmp_path / "records")
    )
    assert collect_tuples(
        recover.load_records(spark, str(tmp_path / "records")),
        *VALUE_COLUMNS,
        "outcome",
    ) == [
        *[("Без даты", "Мало слов.", None, 7, "incomplete")] * 2,
        *[("Стало", "Мало слов.", parse_timestamp("2023-12-05 09:05"), 7, "recovered")]
        * 2,
    ]
