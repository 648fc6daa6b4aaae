"""Web archives and text extraction."""

import zipfile

import pytest

from popstrat.llm import html, warc


def test_pages_come_back_from_their_packages(spark, scratch):
    rows = [(3, "http://a/", "same"), (1, "http://b/ö\n", "same"), (2, None, None), (5, "u", ""), (4, "u", "x" * 100_000)]
    rows += [(7, "r", "twice"), (7, "r", "twice"), (None, "n", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.read_archives(warc.archive_pages(pages, f"file://{scratch}/warc")).collect()
    kinds = sorted(((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in found), key=str)
    assert kinds == sorted(
        [
            (1, "response", None, 4),
            (3, "revisit", 1, 4),
            (0, "revisit", 1, 4),
            (2, "response", None, 0),
            (5, "revisit", 2, 0),
            (4, "response", None, 100_000),
            (7, "response", None, 5),
            (7, "revisit", 7, 5),
        ],
        key=str,
    )
    assert warc.read_archives(warc.archive_pages(pages.limit(0), f"file://{scratch}/none")).count() == 0


def test_damaged_payloads_are_not_reported_as_whole(spark, scratch):
    # The second record is damaged on purpose for the test.
    sound = warc.record(1, "u", b"payload", None, False)
    for name, data in (("sound", sound), ("damaged", sound.replace(b"\r\n\r\npayload", b"\r\n\r\npaXload"))):
        paths = [(p,) for p in warc.write_packages(f"file://{scratch}/{name}", [data])]
        found = warc.read_archives(spark.createDataFrame(paths, "path string"))
        if name == "sound":
            assert [r.payload_bytes for r in found.collect()] == [7]
        else:
            with pytest.raises(Exception, match="its headers say"):
                found.collect()


def test_large_directories_are_read(scratch, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)  # every size and offset takes its 64-bit form
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    records = [warc.record(i, "u", b"payload %d" % i, None, False) for i in range(50)]
    paths = list(warc.write_packages(f"file://{scratch}", records, package_bytes=3_000))
    assert len(paths) > 1
    assert [r.payload for p in paths for r in warc.read_package(p)] == [b"payload %d" % i for i in range(50)]


def test_articles_lose_what_surrounds_them():
    page = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body>
      <header><a href=/>Home</a></header><nav><ul><li><a href=/a>A</a></ul></nav>
      <div class="cookie-notice">We use cookies</div>
      <article><h1>Title &amp; more</h1><p>First <b>bold</b>\n text<br>goes on.<p>Short.
      <aside>Read also</aside><form><p>Your mail</p></form><!-- x --><section class="comments"><p>Nice!</p></section>
      <p>End</p></article><footer>&copy; me</footer>"""
    assert html.main_text(page) == "Title & more\nFirst bold text goes on.\nShort.\nEnd"
    assert html.main_text("") == "" and html.main_text("<p") == html.main_text("<!-- open") == ""


def test_wrappers_that_mention_side_parts_keep_their_article():
    text = "<h1>Title</h1><p>A sentence of the text that goes on for a few words.</p>"
    kept = "Title\nA sentence of the text that goes on for a few words."
    comments = '<div id="comments" class="comments-area"><article class="comment-body"><p>Nice!</p></article></div>'
    for page in (
        f'<div class="has-sidebar"><article>{text}</article></div>{comments}',
        f'<article class="post comments-open">{text}{comments}</article>',
        f'<main class="search">{text}{comments}</main>',
        f'<div class="sidebar"><article><p>Teaser</p></article></div><main><div class="widget Blog"><article>{text}</article></div></main>',
        f'<div class="widget"><article>{text}<div class="related-posts"><p>More</p></div></article></div>',
    ):
        assert html.main_text(page) == kept


def test_self_closed_drawings_end_by_themselves():
    page = '<article><p>One</p><svg class="a>b" width="1"/><p>Two <math/> more</p><svg><path d="z"/>no</svg><p>Three</p></article>'
    assert html.main_text(page) == "One\nTwo more\nThree"


def test_pages_without_an_article_element():
    """Blocks that are not among the labelled ones."""
    long = "A sentence of the text that goes on for quite a few words, as sentences in articles do. " * 3
    page = f"<div><a href=1>One</a></div><div><a href=2>Two</a></div><div><p>{long}</p><p>{long}</p></div><div><a href=3>Next</a></div>"
    assert html.main_text(page) == "\n".join([long.strip()] * 2)


def test_packages_are_read_side_by_side(spark, scratch):
    paths = [(path,) for i in range(20) for path in warc.write_packages(f"file://{scratch}", [warc.record(i, "u", b"x", None, False)])]
    packages = spark.createDataFrame(paths, "path string").coalesce(1)
    tasks = warc.read_archives(packages).selectExpr("spark_partition_id() as task").distinct().count()
    assert tasks > 10


def test_pages_of_unclosed_tags_take_little_time():
    for page in ("<svg " * 200_000, "<div>" * 50_000 + "</section>" * 50_000, "<!x" * 200_000 + "<p>text"):
        html.text_blocks(page)
    assert [b.text for b in html.text_blocks("<p>one<p>two <b")] == ["one", "two <b"]
    assert [b.text for b in html.text_blocks("<p>one<!-- a > b")] == ["one"]
    assert [b.text for b in html.text_blocks("<p>one<script>a > b")] == ["one"]
