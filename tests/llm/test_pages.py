"""Page layout, and archives read back through their index. All pages are made up."""

from __future__ import annotations

import hashlib

from stockroom.llm import page_text, web_archive


def test_layout():
    page = """<html><head><title>x</title><body><p>One<p>Two <b>bold</b> &amp; more
        <ul><li>a<li>b<ol><li>c<li>d</ol></ul><table><tr><th>Name<th>Qty<tr><td>apple pie<td>3</table>
        <div hidden>no</div><div style="display: none">no<div>no</div></div><pre>a  b\n c</pre>x<br>y<script>"</p>"</script> z"""
    assert page_text.visible_text(page) == (
        "One\n\nTwo bold & more\n\n- a\n- b\n  1. c\n  2. d\n\nName       Qty\napple pie  3\n\na  b\n c\n\nx\ny z")


def test_head_without_end_tag():
    for page in ("<html><head><title>T</title><h1>Hi</h1><p>text", "<head><meta charset=x> <link rel=y>\n<h1>Hi</h1>text",
                 "<head><style>p {}</style><h1>Hi</h1></head>text"):
        assert page_text.visible_text(page) == "Hi\n\ntext"
    assert page_text.visible_text("<head><title>T</title> Hi <b>there</b>") == "Hi there"


def test_only_hiding_attributes_hide():
    for shown in ('title="The hidden cost of cars"', "data-x='a hidden b'", 'title="display: none"', "class=hidden",
                  'style="backface-visibility: hidden"'):
        assert page_text.visible_text(f"<section {shown}>text</section>") == "text"
    for hiding in ("hidden", "id=a HIDDEN=''", "style='color: red; display:none'", "style=visibility:hidden"):
        assert page_text.visible_text(f"<section {hiding}>text</section>") == ""


def test_text_of_a_row_outside_its_cells():
    page = "<p>Before</p><table><tr>stray <b>text</b><td>a<td>b</tr> <tr> <td>c</table>"
    assert page_text.visible_text(page) == "Before\n\nstray text\n\na  b\nc"


def test_broken_markup_and_odd_rows(spark):
    for page in ("<", "a < b > c", "</p>x", "<p", "<script>x", "<!-- x", "<td>a</table>b", "<div " + "'" * 999, "<b>" * 3000):
        assert isinstance(page_text.visible_text(page), str)
    pages = spark.createDataFrame([(1, None), (1, ""), (None, "<p>x")], "page_id long, html string")
    assert [r.text for r in page_text.extract_text(pages).collect()] == ["", "", "x"]


def test_archive_round_trip(spark, scratch):
    same = "<p>é" + "x" * 200
    rows = [(5, "http://b.a.com/x?y=1#z", same), (3, "https://A.com:80/", same), (9, "http://b.a.com/x?y=1", same),
            (4, None, None), (6, "", "short"), (7, "http://[broken", "short"), (8, "a\tb\nc", "<p>")]
    rows += [(100 + i, "http://hot.example/page", f"<p>{i}" * 50) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archive.write_archive(pages, f"{scratch}/archive", block_entries=7)
    found = {int(r.id): r for r in web_archive.look_up(spark, f"{scratch}/archive", pages.union(pages)).collect()}
    assert len(found) == len(rows)
    assert web_archive.look_up(spark, f"{scratch}/archive", pages.union(pages)).count() == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "3") if page_id in (5, 9) else ("response", None))
        assert row.payload == (None if page_id in (5, 9) else payload)
    asked = spark.createDataFrame([("http://b.a.com/x?y=1",), ("http://none.example/",)], "url string")
    assert {r.id for r in web_archive.look_up(spark, f"{scratch}/archive", asked).collect()} == {"5", "9"}


def test_empty_archive(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    web_archive.write_archive(pages, f"{scratch}/empty")
    assert web_archive.look_up(spark, f"{scratch}/empty", pages).count() == 0
