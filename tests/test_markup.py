"""Test that HTML parsing matches browser behavior. All markup, valid or malformed, is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchside.sources import layouts
from pitchside.sources.markup import parse_page


def parse_cell_texts(html):
    bodies = [
        child
        for child in parse_page(html).find_all("table")[0].children
        if child.tag == "tbody"
    ]
    return [
        [cell.text for cell in row.children] for body in bodies for row in body.children
    ]


@pytest.mark.parametrize(
    "html",
    [
        "<table><tbody><tr><td>a</td><td>b</td></tr><tr><td>c</td></tr></tbody></table>",
        "<TABLE><TR><TD>a<TD>b<TR><TD>c</TABLE>after",
        "<table><thead><tr><th>head<tbody><td>a<td>b<tr><td>c<tfoot><tr><td>foot",
        "<table><caption>title<tr><td><a><b>a<td><span>b</div></span><tr><td>c<td",
        "<table><tr><td>a<td>b<!-- <tr><td>x --><tr><td>c<script>'<tr><td>y'</script ><style>td{}</style>",
        "<table><tr><td title='1 > 0'>a<td title=\"it's <td>\">b<tr><td alt=it's>c<a href=\"cut > off",
        "<td>stray</td></table><table><tr><td>&#97;<td>&#x62;<tr><td>c<!-- never closed <td>",
        "<div><table><tr><td>a</div><td>b</tr></p><tr><td><br/>c<img src=x />",
    ],
)
def test_table_markup_variants_parse_to_same_cells(html):
    assert parse_cell_texts(html) == [["a", "b"], ["c"]]


def test_nested_table_rows_are_not_added_to_outer_table():
    assert parse_cell_texts(
        "<table><tr><td><table><tr><td>x<tr><td>y</table><td>z</table>"
    ) == [["xy", "z"]]


def test_text_is_decoded_and_not_stripped():
    assert parse_cell_texts("<table><tr><td> 1 < 2 &amp;&nbsp;&euro;\n<td></td>") == [
        [" 1 < 2 &\xa0€\n", None]
    ]


def test_parses_attributes():
    [link] = parse_page(
        "<A HREF='/a?b=1&amp;c=2' href=second Class=\" x\ty \" hidden>"
    ).find_all("a", "y")
    assert link.attrs == {"href": "/a?b=1&c=2", "class": " x\ty ", "hidden": ""}


def test_new_link_implicitly_closes_previous_link():
    assert [
        link.text for link in parse_page("<p><a>one<a>two</p>three").find_all("a")
    ] == ["one", "two"]


def test_league_link_counts_include_only_team_list():
    table = '<table class="items"><tr><td><a></a><a></a></table>'
    page = parse_page(f'{table}<div id="yw1">{table}</div>')
    assert layouts.LINK_COUNT_LAYOUTS["league"].read(page) == [2]
    assert layouts.LINK_COUNT_LAYOUTS["squad"].read(page) == [2, 2]
    assert layouts.LINK_COUNT_LAYOUTS["country"].read(page) == []


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<div>",
        "<b></i>",
        "<span><a>",
        "<div><td>",
        "&",
    ],
)
def test_pathological_html_parses_in_linear_time(piece):
    start_time = time.perf_counter()
    parse_page(piece * 50_000)
    assert time.perf_counter() - start_time < 5


HTML_FRAGMENTS = [
    '<table class="items">',
    '<table class="inline-table">',
    '<div id="yw1">',
    '<td class="posrela zentriert hauptlink rechts">',
    *'<tr> <tbody> <a> <img> </table> </td> </tr> </div> <!-- <script> < > " x </>'.split(),
]


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_parsing_arbitrary_html_does_not_raise(fragments):
    page = parse_page("".join(fragments))
    for layout in (
        layouts.LEAGUE_LIST_LAYOUT,
        layouts.TEAM_LIST_LAYOUT,
        layouts.TEAM_HEADER_LAYOUT,
        layouts.SQUAD_LIST_LAYOUT,
        layouts.STATS_LIST_LAYOUT,
    ):
        layout.read(page)


@pytest.mark.parametrize(
    "written, meant",
    [
        ("/k?id=1&region=2&copy=3&notify", "/k?id=1&region=2&copy=3&notify"),
        ("/k?a=1&amp;copy=2&#38;b=&#x33;", "/k?a=1&copy=2&b=3"),
        ("&copy; &copy &eacute/&nosuch; &amp;amp;", "© © é/&nosuch; &amp;"),
    ],
)
def test_attribute_entities_are_decoded_only_when_terminated(written, meant):
    assert parse_page(f'<a href="{written}">').find_all("a")[0].attrs["href"] == meant
