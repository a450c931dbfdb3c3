"""The per-page HTML helper on small hand-written pages."""

import pyarrow as pa

from crawlsift.functions.html import Document, Field, Records, compile_selector, decode_entities
from crawlsift.site import DEFAULT_SITE

# made-up store and review pages for the test
STORE_PAGE = """<body>
<div id="appHubAppName">Ring &amp; Bolt</div>
<div id="game_highlights" data-appid="10">
  <div id="gameHeaderImageCtn"><img src="https://img.example.com/10.jpg"/></div>
  <div class="game_description_snippet">Short.</div>
  <div id="userReviews">
    <div class="user_reviews_summary_row" data-tooltip-html="recent"></div>
    <div class="user_reviews_summary_row" data-tooltip-html="overall"></div>
  </div>
  <div class="release_date"><div class="date">Jan 2, 2020</div></div>
  <div class="dev_row"><div class="summary" id="developers_list">Dev</div></div>
  <div class="dev_row"><div class="summary">Pub</div></div>
  <div id="glanceCtnResponsiveRight"><a class="app_tag"> Indie </a><a class="app_tag">Puzzle</a></div>
</div>
<div id="game_area_purchase">$9.99</div>
<div id="game_area_description">Long <b>text</b>.</div>
</body>"""

REVIEW_PAGE = """<body>
<div class="apphub_Card">
  <div class="found_helpful">3 people</div>
  <div class="vote_header"><div class="title">Recommended</div><div class="hours">1.5 hrs</div></div>
  <div class="apphub_CardTextContent">Très bien</div>
  <div class="apphub_CardContentAuthorBlock"><div class="apphub_friend_block_container">
    <a href="https://people.example.com/7/"></a>
    <div class="apphub_friend_block" data-miniprofile="7"><div class="apphub_CardContentMoreLink">12 products</div></div>
  </div></div>
</div>
<div class="apphub_Card"></div>
<form id="MoreContentForm1" action="https://forum.example.test/app/10/homecontent/?old=1">
  <input name="p" value="1"/><input name="cursor" value="A+/=="/><input name="p" value="2"/>
  <input name="flag"/><input name="blank" value=""/>
</form>
</body>"""


def read(page, fields):
    doc = Document(page)
    return {k: f.evaluate(doc) for k, f in fields.items()}


def test_store_page_fields():
    got = read(STORE_PAGE, DEFAULT_SITE.game_fields)
    assert got == {
        "app_id": "10", "img_href": "https://img.example.com/10.jpg", "title": "Ring & Bolt",
        "about": '<div class="game_description_snippet">Short.</div>',
        "description": '<div id="game_area_description">Long <b>text</b>.</div>',
        "date_release": "Jan 2, 2020", "products": '<div id="game_area_purchase">$9.99</div>',
        "rating": "overall", "developer": '<div class="summary" id="developers_list">Dev</div>',
        "publisher": '<div class="summary">Pub</div>', "tags": [" Indie ", "Puzzle"],
    }


def test_review_cards_and_form():
    doc = Document(REVIEW_PAGE)
    cards = Records(DEFAULT_SITE.card_selector, DEFAULT_SITE.card_fields).evaluate(doc)
    assert len(cards) == 2
    assert cards[0] == {
        "pos": 0, "found_helpful": '<div class="found_helpful">3 people</div>', "title": "Recommended",
        "hours": "1.5 hrs", "content": '<div class="apphub_CardTextContent">Très bien</div>',
        "user_href": "https://people.example.com/7/", "products_in_account": "12 products",
        "miniprofile": "7",
    }
    assert all(v is None for k, v in cards[1].items() if k != "pos")
    form = DEFAULT_SITE.form_selector
    assert Field(form, "attr", "action").evaluate(doc) == "https://forum.example.test/app/10/homecontent/?old=1"
    inputs = Records(f"{form} input", {"name": Field("*", "attr", "name"),
                                       "value": Field("*", "attr", "value")}).evaluate(doc)
    assert [(i["name"], i["value"]) for i in inputs] == [
        ("p", "1"), ("cursor", "A+/=="), ("p", "2"), ("flag", None), ("blank", "")]


def test_text_is_first_direct_text_node():
    doc = Document('<div id="t">a<b>b</b>c</div>')
    assert Field("#t", "text").evaluate(doc) == "a"
    assert Field("#t", "texts").evaluate(doc) == ["a", "c"]


def test_unclosed_markup_keeps_source_slice():
    page = '<div id="d">x <p><b>bold<br> more</div><div id="n">next</div>'
    doc = Document(page)
    assert Field("#d", "html").evaluate(doc) == '<div id="d">x <p><b>bold<br> more</div>'
    assert Field("#n", "text").evaluate(doc) == "next"


def test_first_data_appid_wins_even_when_empty():
    assert Field("*[data-appid]", "attr", "data-appid").evaluate(
        Document('<div data-appid=""><span data-appid="5"></span></div>')) == ""
    assert Field("*[data-appid]", "attr", "data-appid").evaluate(
        Document('<div data-appid="0"></div>')) == "0"


def test_last_child_is_the_parents_last_element():
    page = ('<div id="userReviews"><div class="user_reviews_summary_row" data-tooltip-html="a"></div>'
            '<span>other</span></div>')
    assert DEFAULT_SITE.game_fields["rating"].evaluate(Document(page)) is None


def test_script_text_is_not_markup():
    page = '<script>var x = "</p><a href=\'no\'>";</script><p>one<a href="/y">y</a>'
    doc = Document(page)
    assert Field("a", "attrs", "href").evaluate(doc) == ["/y"]


def test_entities_need_their_semicolon():
    assert decode_entities("a &amp; b &copy=2 &#36;5 &unknown;") == "a & b &copy=2 $5 &unknown;"
    doc = Document('<a href="/x?a=1&copy=2&amp;b=3">t&ampx</a>')
    assert Field("a", "attr", "href").evaluate(doc) == "/x?a=1&copy=2&b=3"
    assert Field("a", "text").evaluate(doc) == "t&ampx"


def test_selector_forms():
    doc = Document('<ul><li class="a b" id="x">1</li><li class="b">2</li></ul>'
                   '<form id="MoreContentForm2"><input name="q"></form>')
    assert [n.attrs.get("id") for n in doc.select(compile_selector("li.b"))] == ["x", None]
    assert len(doc.select(compile_selector("li:not(#x)"))) == 1
    assert len(doc.select(compile_selector("ul > li"))) == 2
    assert len(doc.select(compile_selector("form[id*='MoreContentForm'] input"))) == 1
    assert len(doc.select(compile_selector("li:first-child"))) == 1


def test_unsupported_selectors_are_rejected():
    import pytest

    for bad in ("a, b", "a + b", "a ~ b", "a:hover"):
        with pytest.raises(ValueError):
            compile_selector(bad)


def outer(page, selector):
    doc = Document(page)
    return [doc.html(node) for node in doc.select(compile_selector(selector))]


def test_end_tags_close_only_what_they_may():
    cell = "<div id=x><table><tr><td>a</div>b</td></tr></table>c</div>"
    assert outer(cell + "d", "#x") == [cell]
    inline = "<div>a</span>b</div>"
    assert outer(f"<span>{inline}</span>", "div") == [inline]
    items = "<ul><b>a</b></li><li>c</li></ul>"
    assert outer(f"<ul><li>{items}</li></ul>", "ul")[1] == items


def test_blocks_outlive_the_formatting_around_them():
    block = "<div id=x>a</b>b<i>c</i></div>"
    page = f"<div><b><i>t{block}d</div><p>e</p>"
    assert outer(page, "#x") == [block]
    assert outer(page, "b") == ["<b><i>t<div id=x>a</b>"]
    assert outer(page, "b #x") == [] and outer(page, "div > #x") == [block]
    assert outer(page, "#x i") == ["<i>c</i>"]
    link = "<p>a<a href=2>b</a>c</p>"
    assert outer(f"<a href=1>{link}", "p") == [link]
    item = "<li>a</b>b</li>"
    assert outer(f"<ul><b>{item}</ul>", "li") == [item]


def test_quotes_inside_unquoted_values():
    page = "<a title=it's href=/1>a</a> it's <a href='/2>3'>b</a>"
    doc = Document(page)
    assert Field("a", "attrs", "href").evaluate(doc) == ["/1", "/2>3"]


def test_pages_are_read_a_few_at_a_time():
    from crawlsift.operators.extract import slices

    whole = pa.record_batch({"page": pa.array(range(200))})
    parts = list(slices([whole]))
    assert max(p.num_rows for p in parts) <= 64
    assert [x for p in parts for x in p.column(0).to_pylist()] == list(range(200))
