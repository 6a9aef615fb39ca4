"""Tests for HTML parsing. All pages are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import html
import random
from html.parser import HTMLParser

from pyspark.sql.functions import col

from newsloom.functions import fields
from newsloom.functions.markup import WHITE_SPACE
from newsloom.operators import articles, links
from newsloom.site_profile import GENERIC_SITE, DEFAULT_SITE, SiteProfile
from tests.support import article_html, parse_timestamp, frame, collect_dicts

LISTING_URL = "https://city.news.example/online/"
NOON = parse_timestamp("2024-01-01 12:00")


def parse(spark, pages, column, site=DEFAULT_SITE):
    parsed_df = articles.with_page_fields(
        frame(spark, "html string", [(page,) for page in pages]), site
    )
    return {
        row["html"]: row[column]
        for row in collect_dicts(parsed_df.select("html", column))
    }


def evaluate(spark, values, column_fn):
    result_df = frame(spark, "value string", [(value,) for value in values]).withColumn(
        "result", column_fn(col("value"))
    )
    return {row["value"]: row["result"] for row in collect_dicts(result_df)}


def test_extracts_titles(spark):
    expected = {
        '<h1 class="title"> Парк &amp; музей&nbsp;\n</h1>': "Парк & музей",
        "<H1 id=a CLASS='big title'>A</H1>": "A",
        "<h1 class=title>A<span>B</span> C</h1>": "AB C",
        '<h1 class="logo">A</h1><h1 class="title"></h1><h1 class="title">B</h1>': "",
        '<h1 class="title-x" data-class="title">A</h1><h10 class="title">B</h10><h1 class="Title">C</h1>': None,
        "<h1 data-note=\" class='title' \">A</h1>": None,
        '<a title="<h1 class=\'title\'>no</h1>"></a><h1 onclick="a>b" class="title">yes</h1>': "yes",
        '<script>"<h1 class=title>A</h1>"</SCRIPT><!-- <h1 class=title>B</h1> --><h1 class=title>C</h1>': "C",
        '<!-- <script> --><h1 class="title">A<style>b{}</style>B</h1>': "AB",
        '<script>never closed <h1 class="title">A</h1>': None,
        '<div><h1 class="title">A</div>B': "A",
        '<h1 class="title">A</p>B</h1>C': "AB",
        '<div></div><h1 class="title">A</div>B</h1>C': "AB",
        '<h1 class="title">1 < 2 <b cl': "1 < 2",
        "": None,
        None: None,
    }
    assert parse(spark, expected, "title") == expected


def test_extracts_body_text(spark):
    expected = {
        '<p class="body">Вот <b>раз</b>.</p><p class="ad">Нет</p><p class="body"> Два. </p>': "Вот раз.Два.",
        '<p class="body">a<p>b<p class="body">c': "ac",
        '<section><p class="body"><b>a<br></section>b': "a",
        '<p class="body">a<picture><img src="x"></picture>b<pre>c</pre>d</p>e': "abcd",
        '<div><p class="body">a<div>b</div>c</div>d': "abc",
        '<p class="body">a</i>b\n  c</p>': "ab\n  c",
        **{
            f'<{parent}><p class="body">A</{parent}>TAIL': "A"
            for parent in ("span", "a", "font")
        },
        '<div><p class="body">A</li>B</p></div>': "AB",
        '<ul><li></ul><span><p class="body">A</li><span>B</span>C</span>D': "ABC",
        "<p>a</p>": "",
        None: "",
    }
    assert parse(spark, expected, "text") == expected


def test_nested_element_with_same_tag_does_not_close_outer_element(spark):
    page = '<span class="comments"><span>Комментарии (<span>1</span></span>2)</span><span>3</span>'
    assert parse(spark, [page], "comment_count") == {page: 12}


def test_character_references_are_decoded_once_like_html_unescape(spark):
    samples = [
        "&amp;lt; &#38;amp; &laquo;x&raquo; &hellip; &apos; &NotEqualTilde; &bsol; &dollar;1",
        "&#8212; &#x2116; &#X41; &#128578; &#0065 &#151; &#xFEFF;x",
        "&#0; &#xD800; &#1114112; &#99999999999999999999; &#xFFFFFFFFFF;",
        "R&D & &; &#; &#x; &unknown; &amp &am &copy2024 &notit;",
    ]
    expected = {f"<h1>{sample}</h1>": html.unescape(sample) for sample in samples}
    assert parse(spark, expected, "title", GENERIC_SITE) == expected


class ParagraphReader(HTMLParser):
    """Reference parser that collects the text of each <p> using the stdlib tokenizer and a stack of open elements."""

    def __init__(self, page):
        super().__init__()
        self.stack, self.paragraphs = [], []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "p":
            self.handle_endtag("p")
            self.paragraphs.append("")
        if tag != "br":
            self.stack.append(tag)

    def handle_endtag(self, tag):
        while tag in self.stack and self.stack.pop() != tag:
            pass

    def handle_data(self, data):
        if "p" in self.stack and "script" not in self.stack:
            self.paragraphs[-1] += data


def random_markup(rng, depth, in_paragraph=False):
    leaves = [
        "слово",
        " ",
        "a < b",
        "&amp;",
        "&nbsp;",
        "<br>",
        "<!-- <p> -->",
        "<script>'</p>'</script>",
        "\n",
    ]
    leaves += ["</li>", "</p>", "</span>", "</div>", "<span>"]
    parts = []
    for _ in range(rng.randint(0, 4)):
        if depth == 0 or rng.random() < 0.4:
            parts.append(rng.choice(leaves))
            continue
        tag = rng.choice(
            ["div", "b", "span"]
            if in_paragraph
            else ["div", "p", "P", "section", "span", "a"]
        )
        inner = random_markup(rng, depth - 1, in_paragraph or tag in "pP")
        is_unclosed = tag in "pP" and rng.random() < 0.5
        parts.append(
            f"<{tag}{rng.choice(['', ' id=x', ' title="a>b"'])}>{inner}{'' if is_unclosed else f'</{tag}>'}"
        )
        if is_unclosed:
            return "".join(parts) + rng.choice(["", "<p>next"])
    return "".join(parts)


def test_random_pages_match_stdlib_parser(spark):
    rng = random.Random(1)
    pages = {random_markup(rng, 5) for _ in range(1500)}
    expected = {
        page: "\n".join(
            text.strip(WHITE_SPACE) for text in ParagraphReader(page).paragraphs
        )
        for page in pages
    }
    assert parse(spark, pages, "text", GENERIC_SITE) == expected


def test_only_matching_end_tag_closes_listing_item(spark):
    def item_html(between_anchors):
        return f'<div class="item"><a href="/rubric/">R</a>{between_anchors}<a href="x">A</a></div>'

    pages = [
        item_html("</p>"),
        item_html("<div><b>new</div>"),
        item_html("</div>"),
        "<li>" + item_html("</li>"),
        item_html(item_html("")),
    ]
    polls_df = links.parse_polls(
        frame(
            spark,
            "listing_pages",
            [(n, LISTING_URL, NOON, page) for n, page in enumerate(pages)],
        )
    )
    article_url = LISTING_URL + "x"
    rubric_url = "https://city.news.example/rubric/"
    assert [row["links"] for row in collect_dicts(polls_df)] == [
        [article_url],
        [article_url],
        [None],
        [None],
        [rubric_url, article_url],
    ]


def test_large_page_is_not_truncated(spark):
    page = (
        "<div>" + '<p class="body">слово <b>ещё</b> &amp; <!-- -->' * 30_000 + "</div>"
    )
    assert parse(spark, [page], "text")[page] == "слово ещё &" * 30_000


def test_selectors_and_separator_are_configurable(spark):
    site = SiteProfile.from_settings(
        {"paragraph": "div.text.wide", "paragraph_separator": "|"}
    )
    page = '<div class="wide text">a<div>b</div></div><div class="text">no</div><div class="text x wide">c</div>'
    assert parse(spark, [page], "text", site) == {page: "ab|c"}


def test_parses_dates(spark):
    expected = {
        f"1 {name} 2024 0:0": parse_timestamp(f"2024-{month:02d}-01")
        for month, name in enumerate(fields.RUSSIAN_MONTHS, 1)
    }
    expected["05 \t декабря\n2020  9:05"] = parse_timestamp("2020-12-05 09:05")
    expected["29 февраля 2024 23:59"] = parse_timestamp("2024-02-29 23:59")
    expected["10 марта 2024 2:30"] = parse_timestamp("2024-03-10 02:30")
    invalid_dates = [
        "30 февраля 2020 10:00",
        "1 мая 2020 24:00",
        "1 мая 2020 1:60",
        "0 мая 2020 1:00",
        "1 мая 0000 1:00",
    ]
    invalid_dates += [
        "5 Мая 2020 10:00",
        "мая 2020 10:00",
        "5\xa0мая 2020 10:00",
        "5 мая 2020 10:00\n",
        "вчера",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid_dates)
    assert evaluate(spark, expected, fields.written_time) == expected


def test_parses_comment_counters(spark):
    expected = {
        "Комментировать": 0,
        "Комментарии (12)": 12,
        "7": 7,
        "Комментарии ( -3 )": -3,
        "+007)": 7,
    }
    expected |= {"2147483647": 2147483647}
    expected |= dict.fromkeys(
        ["2147483648", "Комментарии (1 234)", "комментарии (1)", "1.0", "٣", "", None]
    )
    counter_settings = DEFAULT_SITE.no_comments_label, DEFAULT_SITE.counter_wrappers
    assert (
        evaluate(
            spark,
            expected,
            lambda label: fields.parse_counter(label, *counter_settings),
        )
        == expected
    )


def test_validation_reports_first_error_and_keeps_html_only_for_rejected_rows(spark):
    pages = [
        None,
        "<p>",
        article_html("T", date="вчера", comments="?"),
        article_html("T", comments="?"),
    ]
    pages.append(article_html(""))
    fetches_df = frame(
        spark, "article_pages", [(n, "u", NOON, page) for n, page in enumerate(pages)]
    )
    rows = collect_dicts(articles.validate_fetches(fetches_df).orderBy("fetch_id"))
    assert [row["error"] for row in rows] == [
        "no_html",
        "no_title",
        "bad_date",
        "bad_comments",
        None,
    ]
    assert [row["html"] for row in rows] == [*pages[:4], None]
    assert (rows[3]["title"], rows[3]["published_at"]) == (
        "T",
        parse_timestamp("2023-12-05 09:05"),
    )


def test_extracts_link_from_second_anchor_of_each_item(spark):
    page = """
        <div class="item"><a href="/r/">R</a><a href="/online/news/1/online/x">A</a></div>
        <div class="item"><a href="/r/">only one</a></div>
        <div class="item-ad"><a href="/r/">R</a><a href="/ad/">A</a></div>
        <DIV CLASS='wide item'><div><abbr>18+</abbr><a>R</a></div><A HREF='/daily/2/?a=1&amp;b=2&copy=3'>B</A></DIV>
        <div class="item"><a href="/r/">R</a><a data-href="/no/">C</a><a href="/third/">D</a></div>
        <div class="item"><a href="/r/">R</a><a href=http://other.example/online/3>E</a></div>
        <div class="item"><a href="/r/">R</a><a href="">F</a></div>
        <div class="item"><a href="/r/">R</a></div><footer><a href="/about/">G</a></footer>
    """
    polls_df = links.parse_polls(
        frame(
            spark,
            "listing_pages",
            [(1, LISTING_URL, NOON, page), (2, LISTING_URL, NOON, None)],
        )
    )
    assert {
        row["pos"]: row["url"] for row in collect_dicts(links.explode_links(polls_df))
    } == {
        0: LISTING_URL + "news/1x",
        2: "https://city.news.example/daily/2/?a=1&b=2&copy=3",
        4: "http://other.example/online/3",
        5: LISTING_URL,
    }
