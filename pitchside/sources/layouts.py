"""Field extraction rules for each page type. They extract raw text only; type conversion happens in Spark."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql.types import ArrayType, DataType

from pitchside.schemas import (
    HEADER_FIELDS,
    INT,
    LEAGUE_FIELDS,
    TEAM_FIELDS,
    STRING,
    record,
    records,
    string_fields,
)
from pitchside.sources.markup import CELL_TAGS, Element

# The site's CSS classes for cells, flags and tables, and the id of the container of a league's team list.
CENTERED_CLASS = "zentriert"
RIGHT_ALIGNED_CLASS = "rechts"
MAIN_LINK_CLASS = "hauptlink"
TEAM_LINK_CLASS = "no-border-links"
NAME_CELL_CLASS = "posrela"
FLAG_CLASS = "flaggenrahmen"
LIST_TABLE_CLASS = "items"
INNER_TABLE_CLASS = "inline-table"
TEAM_LIST_ID = "yw1"

# CSS classes in the header of a team page.
HEADER_CLASS_PREFIX = "data-header__"
HEADLINE_CLASS = "data-header__headline-wrapper--oswald"
CLUB_INFO_CLASS = "data-header__club-info"
INFO_BOX_CLASS = "data-header__info-box"
HEADER_CONTENT_CLASS = "data-header__content"
TAB_BAR_CLASS = "tm-tabs"
TAB_CLASS = "tm-tab"


@dataclass(frozen=True)
class Layout:
    """A function that extracts data from a page, and the Spark data type of its result."""

    read: Callable[[Element], object]
    dtype: DataType


def _find_descendants(
    parents: Sequence[Element], tag: str | None = None, css_class: str | None = None
) -> list[Element]:
    """Return the matching descendants of all ``parents``, without duplicates."""
    if len(parents) == 1:
        return parents[0].find_all(tag, css_class)
    return list(
        dict.fromkeys(
            element for parent in parents for element in parent.find_all(tag, css_class)
        )
    )


def _get_text(elements: Sequence[Element], index: int = 0) -> str | None:
    return elements[index].text if index < len(elements) else None


def _get_attribute(elements: Sequence[Element], name: str) -> str | None:
    return elements[0].attrs.get(name) if elements else None


def _cells(row: Element, css_class: str | None = None) -> list[Element]:
    return [
        cell
        for cell in row.children
        if cell.tag in CELL_TAGS and (css_class is None or css_class in cell.classes)
    ]


def _find_body_rows(tables: Iterable[Element]) -> list[Element]:
    bodies = [
        section
        for table in tables
        for section in table.children
        if section.tag == "tbody"
    ]
    return [row for body in bodies for row in body.children if row.tag == "tr"]


def _find_list_rows(page: Element) -> list[Element]:
    return _find_body_rows(page.find_all("table", LIST_TABLE_CLASS))


def _find_league_rows(page: Element) -> list[Element]:
    return [
        row for row in _find_list_rows(page) if row.find_all("table", INNER_TABLE_CLASS)
    ]


def _find_team_rows(page: Element) -> list[Element]:
    containers = [
        element
        for element in page.find_all()
        if element.attrs.get("id") == TEAM_LIST_ID
    ]
    return _find_body_rows(_find_descendants(containers, "table", LIST_TABLE_CLASS))


def _parse_league_row(row: Element) -> tuple:
    name_table = row.find_all("table", INNER_TABLE_CLASS)[0]
    links = [link for link in name_table.find_all("a") if "href" in link.attrs]
    count_cells = [cell for cell in _cells(row) if cell.classes == {CENTERED_CLASS}]
    value_cells = [
        cell
        for cell in _cells(row, RIGHT_ALIGNED_CLASS)
        if MAIN_LINK_CLASS in cell.classes
    ]
    name = _get_text(_find_descendants(name_table.find_all("td")[1:2], "a"))
    return (
        name,
        _get_attribute(links, "href"),
        _get_text(count_cells, 0),
        _get_text(count_cells, 1),
        _get_text(value_cells),
    )


def _parse_team_row(row: Element) -> tuple:
    cells = _cells(row)
    links = _find_descendants(
        [
            cell
            for cell in row.find_all("td", TEAM_LINK_CLASS)
            if MAIN_LINK_CLASS in cell.classes
        ],
        "a",
    )
    squad_size, total_value = (
        _get_text(_find_descendants(cells[index : index + 1], "a")) for index in (2, 6)
    )
    return (
        _get_text(links),
        _get_attribute(links, "href"),
        squad_size,
        _get_text(cells, 3),
        _get_text(cells, 4),
        _get_text(cells, 5),
        total_value,
    )


def _parse_team_header(page: Element) -> tuple:
    club_info = _find_descendants(
        page.find_all(None, CLUB_INFO_CLASS), None, HEADER_CONTENT_CLASS
    )
    squad_info = _find_descendants(
        page.find_all(None, INFO_BOX_CLASS), None, HEADER_CONTENT_CLASS
    )
    return (
        _get_text(page.find_all(None, HEADLINE_CLASS)),
        _get_text(_find_descendants(club_info, "a"), 1),
        _get_text(
            _find_descendants(
                _find_descendants(page.find_all(None, HEADER_CONTENT_CLASS), "span"),
                "a",
            )
        ),
        _get_text(_find_descendants(squad_info[3:4], "a")),
        _get_attribute(
            _find_descendants(page.find_all("div", TAB_BAR_CLASS), "a", TAB_CLASS)[1:],
            "href",
        ),
    )


def _parse_squad_row(row: Element) -> tuple:
    name_cells = _cells(row, NAME_CELL_CLASS)
    name = _get_text(
        _find_descendants(_find_descendants(name_cells, "td", MAIN_LINK_CLASS), "a")
    )
    cells = _cells(row, CENTERED_CLASS)
    flags = [
        flag.attrs.get("alt") or None
        for flag in _find_descendants(cells[2:3], "img", FLAG_CLASS)
    ]
    current_club, signed_from = (
        _get_attribute(_find_descendants(cells[index : index + 1], "img"), "alt")
        or None
        for index in (3, 7)
    )
    birth, height, foot, joined = (_get_text(cells, index) for index in (1, 4, 5, 6))
    value = _get_text(_find_descendants(_cells(row, RIGHT_ALIGNED_CLASS), "a"))
    return (
        name,
        _get_text(_find_descendants(name_cells, "tr"), 1),
        birth,
        flags,
        current_club,
        height,
        foot,
        joined,
        signed_from,
        value,
    )


def _parse_stats_row(row: Element) -> tuple:
    name = _get_text(
        _find_descendants(
            _find_descendants(
                row.find_all("table", INNER_TABLE_CLASS), "td", MAIN_LINK_CLASS
            ),
            "a",
        )
    )
    return (
        name,
        [cell.text for cell in _cells(row, CENTERED_CLASS)],
        _get_text(_cells(row, RIGHT_ALIGNED_CLASS)),
    )


def _build_list_layout(
    rows: Callable[[Element], list[Element]], parse_row: Callable, **fields: DataType
) -> Layout:
    return Layout(
        lambda page: [parse_row(row) for row in rows(page)], records(**fields)
    )


def _build_link_count_layout(rows: Callable[[Element], list[Element]]) -> Layout:
    return Layout(
        lambda page: [len(row.find_all("a")) for row in rows(page)], ArrayType(INT)
    )


LEAGUE_LIST_LAYOUT = _build_list_layout(
    _find_league_rows, _parse_league_row, **string_fields(LEAGUE_FIELDS)
)
TEAM_LIST_LAYOUT = _build_list_layout(
    _find_team_rows, _parse_team_row, **string_fields(TEAM_FIELDS)
)
TEAM_HEADER_LAYOUT = Layout(
    _parse_team_header, record(**string_fields(HEADER_FIELDS), squad_link=STRING)
)
SQUAD_LIST_LAYOUT = _build_list_layout(
    _find_list_rows,
    _parse_squad_row,
    **string_fields(["player_name", "player_position", "birth_text"]),
    flags=ArrayType(STRING),
    **string_fields(
        [
            "current_club",
            "height_text",
            "foot",
            "joined_text",
            "signed_from",
            "value_text",
        ]
    ),
)
STATS_LIST_LAYOUT = _build_list_layout(
    _find_list_rows,
    _parse_stats_row,
    player_name=STRING,
    cell_texts=ArrayType(STRING),
    minutes_text=STRING,
)

# Layouts that count the links in each row, for every page type that contains a list.
LINK_COUNT_LAYOUTS = {
    "country": _build_link_count_layout(_find_league_rows),
    "league": _build_link_count_layout(_find_team_rows),
    "squad": _build_link_count_layout(_find_list_rows),
    "stats": _build_link_count_layout(_find_list_rows),
}
