import time

from timeclerk.llm.html_text import html_to_text


def test_implied_ends_lists_and_hidden_parts():
    page = "<title>t</title><p>One &amp; <b>two</b><p>three<ul><li>a<li>b<ol><li>c<li>d</ol></ul><div hidden>no</div><script>'</p>'</script>end"
    assert html_to_text(page) == "One & two\n\nthree\n\n- a\n- b\n  1. c\n  2. d\n\nend"


def test_table_cells_are_aligned():
    page = "<table><tr><th>Name<th>Qty<tr><td>apple</td> <td>10</td></tr><tr><td>fig<td style='display:none'>x</table>after"
    assert html_to_text(page) == "Name   Qty\napple  10\nfig\n\nafter"


def test_white_space_breaks_and_kept_text():
    assert html_to_text("a \n b<br>c <i> d</i><pre> x\n  y</pre>") == "a b\nc d\n\n x\n  y"


def test_broken_and_empty_pages():
    assert html_to_text(None) == html_to_text("") == html_to_text("<!-- open") == ""
    assert html_to_text("</b>1 < 2 <b>x<p") == "1 < 2 x<p"
    assert html_to_text("<div>" * 5000 + "deep") == "deep"
    assert html_to_text("<script>never closed") == ""


def test_a_head_without_end_tag_ends_at_the_first_content():
    assert html_to_text("<html><head><title>t</title><meta charset=utf-8><p>one<p>two") == "one\n\ntwo"
    assert html_to_text("<head><style>a</style> plain <b>text</b>") == "plain text"


def test_only_real_attributes_hide_an_element():
    shown = ['title="a hidden gem"', 'class="menu hidden md:flex"', 'aria-hidden="true"', 'data-style="display:none"', 'style="display:none;display:block"']
    assert [html_to_text(f"<a {attributes}>text</a>") for attributes in shown] == ["text"] * len(shown)
    hiding = ["hidden", 'class="a" HIDDEN=""', "style='color:red; display: none'", "style=visibility:hidden"]
    assert [html_to_text(f"<a {attributes}>text</a>") for attributes in hiding] == [""] * len(hiding)


def test_quotes_count_only_where_a_value_begins():
    assert html_to_text("<a href=/it's>It's visible</a> and more's text") == "It's visible and more's text"
    assert html_to_text('<a href=/?q="a>b</a> "c"') == 'b "c"'
    assert html_to_text('<a title = "1 > 0">b</a>') == "b"


def test_drawings_lists_of_options_and_invisible_elements_keep_what_shows():
    drawing = "<svg><title>t</title><defs><text>no</text></defs><style/><path d=''/><text>in a</text><text>drawing</text></svg>"
    assert html_to_text(f"One{drawing}after") == "One in a drawing after"
    assert html_to_text("<select><option>a<option selected>b<option>c</select>") == "b"
    assert html_to_text("<select><optgroup><option>a<option>b</optgroup></select>!") == "a !"
    assert html_to_text("<select multiple><option>a<option>b</select>") == "a b"
    assert html_to_text("<div style='visibility:hidden'>no <b style='visibility:visible'>yes</b> no</div>") == "yes"
    assert html_to_text("<div style='display:none'>no <b style='visibility:visible;display:block'>no</b></div>") == ""


def test_captions_and_spans_leave_the_columns_aligned():
    page = "<table><caption>A caption that is long</caption><tr><th>a<th>b<th>c<tr><td rowspan=2>1<td colspan=2>both<tr><td>2<td>3</table>"
    assert html_to_text(page) == "A caption that is long\na  b  c\n1  both\n   2  3"


def test_hidden_parts_stay_hidden_at_any_depth():
    assert html_to_text("<div>" * 300 + "<i hidden>no<b>no</b></i>yes") == "yes"


def test_time_grows_with_the_length_of_a_page_only():
    pages = [
        "<a " * 350_000, "<a b=\"'" * 150_000, "<b>x</b>" * 60_000, "<b>" * 150_000 + "</i>" * 150_000, "<!-- " * 200_000,
        "<table>" + "<td rowspan=99999>" * 20_000 + "<tr><td>x" * 50_000, "<script>" + "</script " * 100_000, "&#" + "9" * 900_000 + ";",
    ]
    for page in pages:
        begin = time.process_time()
        html_to_text(page)
        assert time.process_time() - begin < 5, page[:20]
