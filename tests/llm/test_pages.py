"""Main text and archive of small made-up pages."""

from __future__ import annotations

import hashlib

from sluice.llm import archive, html_text
from sluice.workspace import run_folder

PROSE = "This is the story of a river that was long and wide, and of the people who lived by it for many years."
PAGE = f"""<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies and this is a notice of the site that is long enough to be text for you.</div>
<article><h1>A &amp; B</h1><p>{PROSE}<br>More  <b>te</b>xt.<p>Short.</p><div class="comments"><p>{PROSE}</p></div></article>
<!-- <p>hidden</p> --><footer>&copy; us</footer>"""


def test_main_text():
    assert html_text.main_text(PAGE) == f"A & B\n{PROSE} More text.\nShort."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p>") == ""
    menu = "".join(f"<li><a href='{i}'>the page of item {i}</a></li>" for i in range(9))
    assert html_text.main_text(f"<body><ul>{menu}</ul><div><p>{PROSE}</p><p>End.</p></div>") == f"{PROSE}\nEnd."


def test_names_of_page_wrappers_do_not_hide_the_text():
    for name in ("layout with-sidebar", "site no-comments", "container ad-free"):
        assert html_text.main_text(f'<body><div class="{name}"><p>{PROSE}</p></div>') == PROSE
    assert html_text.main_text(f'<body><div class="page sidebar"><p>{PROSE}</p><article><p>{PROSE}</p></article></div>') == PROSE
    for name in ("ad", "post sidebar", "site-footer", "related-links"):
        assert html_text.main_text(f'<body><div class="{name}"><p>{PROSE}</p></div>') == ""


def test_forms_around_a_page_do_not_hide_it():
    field = "<p>Your name</p><input name=n>"
    assert html_text.main_text(f"<body><form id=aspnet><nav><a href=/>Home</a></nav><div><p>{PROSE}</p></div></form>") == PROSE
    assert html_text.main_text(f"<body><p>{PROSE}</p><form><article><p>{PROSE} 2</p></article>{field}</form>") == f"{PROSE}\n{PROSE} 2"
    assert html_text.main_text(f"<body><p>{PROSE}</p><form><p>{PROSE}</p>{field}</form>") == PROSE
    assert html_text.main_text(f"<body><form>{field}</form>") == ""


def test_titles_and_links_of_an_article_are_its_text():
    page = f"""<body><header><h1>Site</h1></header><article><header><h1><a href=/1>A title</a></h1></header><p>{PROSE}</p>
    <p>See <a href=/2>the full report on it</a>.</p><ul><li><a href=/3>Other story</a></ul></article>"""
    assert html_text.main_text(page) == f"A title\n{PROSE}\nSee the full report on it."


def test_links_around_blocks_are_no_text():
    card = f"<a href=/x><div><h3>Teaser</h3><p>{PROSE}</p></div>more</a>"
    assert html_text.main_text(f"<body><div>{card}{card}</div><article><p>{PROSE} 1</p>{card}</article>") == f"{PROSE} 1"
    for start in ("<a name=top>", "<p><a href=/x>forgotten end"):
        assert html_text.main_text(f"<body><article>{start}<p>{PROSE}</p><p>{PROSE}</p></article>").endswith(f"{PROSE}\n{PROSE}")


def test_archive_splits_the_records_of_a_frequent_payload(spark, monkeypatch):
    monkeypatch.setattr(archive, "PART_RECORDS", 10)
    folder = run_folder(spark)
    pages = [(i, f"http://a/{i}", PAGE if i % 3 else f"{PAGE}{i}") for i in range(90)]
    archive.write(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, "2024-01-01T00:00:00Z")
    got = archive.read(spark, folder).collect()
    assert sorted((r["key"], r["url"], bytes(r["payload"]).decode()) for r in got) == pages
    assert spark.read.parquet(f"{folder}/headers").where("key % 3 > 0").select("part").distinct().count() == 6


def test_archive_gives_back_every_record(spark):
    pages = [(3, "http://a/", PAGE), (1, "http://b/ x", PAGE), (2, None, PAGE), (4, "http://c/", "small"), (5, "http://d/", "small"), (6, "http://e/", None)]
    folder = run_folder(spark)
    archive.write(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, "2024-01-01T00:00:00Z")
    got = {r["key"]: r for r in archive.read(spark, folder).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None), 6: ("response", None),
    }
    for key, _, html in pages:
        data = (html or "").encode()
        assert bytes(got[key]["payload"]) == data and got[key]["digest"] == hashlib.sha256(data).hexdigest()
    records = {r["key"]: bytes(r["record"]) for r in archive.records(spark, folder).collect()}
    assert records[1].startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and records[1].endswith(b"\r\n\r\n" + PAGE.encode() + b"\r\n\r\n")
    assert b"Content-Length: 0\r\n\r\n\r\n\r\n" in records[2]
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
