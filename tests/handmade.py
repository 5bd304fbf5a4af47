"""Builders for small test tables. All names, pages and malformed files here are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pitchside.schemas import (
    COUNT_STAT_FIELDS,
    JSON_FIELD_NAMES,
    LEAGUE_FIELDS,
    TABLE_SCHEMAS,
    TEAM_FIELDS,
)

BASE_URL = "https://www.football.example"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
COUNTRIES = {1: "Aland", 2: "Bérnia", 3: "Corvia"}
LEAGUES = {
    league_id: (COUNTRIES[league_id % 3 + 1], f"League {league_id % 4}")
    for league_id in range(6)
}
PLAYER_NAMES = [
    "Ann Vale",
    "Bo Ød",
    "Cy O'Hara",
    "Di 𝔘rs",
    "Éd Pi",
    "E\N{COMBINING ACUTE ACCENT}d Pi",
    "ann vale",
]


def at(minutes: float) -> datetime:
    return datetime(2024, 3, 14, 20, tzinfo=UTC) + timedelta(minutes=minutes)


def write_rows(path: Path, table_name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])),
        path,
    )


def write_tables(folder: Path, **tables) -> str:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def make_team_docs(metrics, league="North", season=2022) -> list[dict]:
    """Build one team document for each tuple of the five team metrics."""
    teams = [
        dict(zip(TEAM_FIELDS, [f"T{n}", f"u{n}", *map(str, values)]))
        for n, values in enumerate(metrics)
    ]
    context = {
        "saved_at": at(0),
        "country_name": "Aland",
        "league_name": league,
        "season": season,
    }
    return [{"doc_id": n, **context, "teams": [team]} for n, team in enumerate(teams)]


def make_fetch(
    fetch_id, url, html=None, kind="other", status=200, minute=None, redirect_to=None
) -> dict:
    fetched_at = at(fetch_id if minute is None else minute)
    return dict(
        fetch_id=fetch_id,
        fetched_at=fetched_at,
        url=url,
        kind=kind,
        status=status,
        redirect_to=redirect_to,
        html=html,
    )


def league_path(league_id: int) -> str:
    return f"/l{league_id}/startseite/wettbewerb/L{league_id}"


def team_path(club_id: int, season: int) -> str:
    return f"/c{club_id}/startseite/verein/{club_id}/saison_id/{season}"


def _render_cell(text, css="zentriert") -> str:
    return f'<td class="{css}">{escape(text or "")}</td>'


def _render_link(text, url="#") -> str:
    href = "" if url is None else f' href="{escape(url.removeprefix(BASE_URL))}"'
    return f"<a{href}>{escape(text or '')}</a>"


def _render_images(alt_texts, css="crest") -> str:
    images = "".join(
        f'<img class="{css}" alt="{escape(alt)}"><br>' for alt in alt_texts or [] if alt
    )
    return f'<td class="zentriert">{images}</td>'


def render_list_page(rows) -> str:
    body = "\n".join(f"<tr>{row}</tr>" for row in rows)
    decoy = '<table class="items"><tbody><tr><td>decoy</td></tr></tbody></table>'
    table = f'<table class="items"><thead><tr><th>#</th></tr></thead><tbody>{body}</tbody></table>'
    head = f"<head><script>x = `{decoy}`</script></head>"
    return (
        f'<html>{head}<body><!-- {decoy} --><div id="yw1">{table}</div></body></html>'
    )


def league_row(league: dict) -> str:
    link = _render_link(league["league_name"], league["league_url"])
    title = f'<table class="inline-table"><tr><td></td><td>{link}</td></tr></table>'
    counts = (
        _render_cell("A", "zentriert tier")
        + _render_cell(league["club_num"])
        + _render_cell(league["player_num"])
    )
    return f"<td>{title}</td>{counts}{_render_cell(league['total_value'], 'rechts hauptlink')}"


def render_team_row(team: dict) -> str:
    name = f'<td></td><td class="hauptlink no-border-links">{_render_link(team["team_name"], team["team_url"])}</td>'
    metrics = (
        _render_cell(team["avg_age"])
        + _render_cell(team["foreigners_num"])
        + _render_cell(team["avg_market"], "rechts")
    )
    return f'{name}<td>{_render_link(team["squad_size"])}</td>{metrics}<td class="rechts">{_render_link(team["total_market"])}</td>'


def render_squad_row(row: dict) -> str:
    name = f'<tr><td class="hauptlink">{_render_link(row["player_name"])}</td></tr><tr>{_render_cell(row["player_position"], "")}</tr>'
    cells = (
        _render_cell(row["birth_text"])
        + _render_images(row["flags"], "flaggenrahmen")
        + _render_images([row["current_club"]])
    )
    cells += (
        _render_cell(row["height_text"])
        + _render_cell(row["foot"])
        + _render_cell(row["joined_text"])
        + _render_images([row["signed_from"]])
    )
    title = f'<td class="posrela"><table class="inline-table">{name}</table></td>'
    return f'{_render_cell("9")}{title}{cells}<td class="rechts hauptlink">{_render_link(row["value_text"])}</td>'


def render_stats_row(name, cells, minutes) -> str:
    links = _render_link(name) + _render_link("X.")
    title = f'<td><table class="inline-table"><tr><td class="hauptlink">{links}</td></tr></table></td>'
    return (
        _render_cell(cells[0])
        + title
        + "".join(map(_render_cell, cells[1:]))
        + _render_cell(minutes, "rechts")
    )


def render_team_page(header: dict, squad_url: str | None) -> str:
    def render_spans(*contents):
        return "".join(
            f'<span class="data-header__content">{content}</span>'
            for content in contents
        )

    transfer_record = f"<span>{_render_link(header['current_transfer_record'])}</span>"
    squad_info = render_spans(
        "1",
        "2",
        _render_link("3"),
        _render_link(header["national_players_num"]),
        transfer_record,
    )
    tab = (
        f'<a class="tm-tab" href="{escape(squad_url.removeprefix(BASE_URL))}">All</a>'
        if squad_url
        else ""
    )
    return (
        f'<h1 class="x data-header__headline-wrapper--oswald">{escape(header["team_name"] or "")}</h1>'
        f'<div class="data-header__club-info">{render_spans(_render_link("Tier"), _render_link(header["table_position"]))}</div>'
        f'<div class="data-header__info-box">{squad_info}</div>'
        f'<div class="tm-tabs"><a class="tm-tab" href="#">Short</a>{tab}</div>'
    )


class _DirtyDataGenerator:
    """Generate records from a few clubs and players so keys collide, corrupting fields at ``corruption_rate``."""

    def __init__(self, seed: int, corruption_rate: float = 0.06):
        self.random = random.Random(seed)
        self.dirt = corruption_rate

    def pick(self, *choices):
        return self.random.choice(choices)

    def spoil(self, value, *dirty_values):
        return (
            self.pick(None, *dirty_values)
            if self.random.random() < self.dirt
            else value
        )

    def text(self, value, *dirty_values):
        padded = self.pick(value, value, value, f"\N{THIN SPACE}{value}\xa0\n")
        return self.spoil(padded, "", " \xa0", "-", "empty string", *dirty_values)

    def several(self, factory, max_count):
        return self.spoil(
            [self.spoil(factory()) for _ in range(self.random.randint(1, max_count))],
            [],
        )

    def number(self, low, high, tenths=False):
        value = self.random.randint(low, high)
        return self.text(
            str(value / 10 if tenths else value),
            "nan",
            "1d",
            "2,5",
            "1e3",
            ".5",
            "-3",
            "+4",
            "3000000000",
        )

    def money(self):
        amount = self.pick(
            "€8.20m",
            "€750k",
            "€0.07m",
            "€1.25bn",
            f"€{self.random.randint(1, 60) / 10}m",
            "€4.10m",
            "12",
        )
        return self.text(amount, "€", "€5M", "€1,5m", "€-3.00m", "+€750k", "€0")

    def date(self):
        return self.text(
            self.pick("Mar 5, 1998", "Jul 1, 2022", "Jun 30, 2022", "Feb 29, 2000"),
            "Feb 30, 1999",
            "\xa0",
            "1999",
        )

    def context(self, league):
        country, name = LEAGUES[league]
        season = self.spoil(self.pick(2020, 2021, 2022, 2022, 2022, 2023))
        return {
            "country_name": self.text(country, "Nowhere"),
            "league_name": self.text(name),
            "season": season,
        }

    def saved(self, doc_id):
        return {
            "doc_id": doc_id * 37 % 101 - 20,
            "saved_at": at(self.pick(0, 239, 240, 500)),
        }

    def league(self, league_id=None):
        league_id = self.pick(*LEAGUES) if league_id is None else league_id
        url = self.spoil(
            BASE_URL + league_path(league_id), "", " ", BASE_URL + "/" + "x" * 250
        )
        values = [
            self.text(LEAGUES[league_id][1], "L" * 31),
            url,
            self.number(8, 12),
            self.number(200, 260),
            self.money(),
        ]
        return dict(zip(LEAGUE_FIELDS, values))

    def team(self, league, season):
        club_id = league * 10 + self.random.randrange(6)
        url = self.spoil(
            BASE_URL + team_path(club_id, season or 2022),
            "",
            " ",
            "empty string",
            BASE_URL + "/short",
        )
        metrics = [
            self.number(18, 28),
            self.number(230, 280, tenths=True),
            self.number(0, 5),
            self.money(),
            self.money(),
        ]
        return dict(
            zip(
                TEAM_FIELDS,
                [self.text(f"Club {club_id % 20}", "𝔘" * 30, "C" * 31), url, *metrics],
            )
        )

    def header(self, club_id):
        return {
            "team_name": self.text(f"Club {club_id % 20}"),
            "table_position": self.number(1, 5),
            "current_transfer_record": self.text("+€4.10m", "+-0"),
            "national_players_num": self.number(0, 9),
        }

    def player(self):
        stats = {
            name: self.spoil(self.random.randrange(4)) for name in COUNT_STAT_FIELDS
        }
        stats |= {
            "age": self.random.randint(17, 36),
            "ppg": self.spoil(1.75, float("nan")),
            "minutes_played": self.pick(0, 90, 900),
        }
        return {
            "player_name": self.text(self.pick(*PLAYER_NAMES), "N" * 51),
            "player_position": self.text(self.pick("Goalkeeper", "Winger"), "P" * 21),
            "date_of_birth": self.date(),
            "nationality": self.text(
                self.pick(
                    "Aland",
                    "Aland, Corvia",
                    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
                    "𝔘",
                )
            ),
            "current_club": self.text("No Club"),
            "height_cm": self.spoil(self.random.randint(170, 190), 0),
            "foot": self.text(self.pick("left", "Left", "right"), "ambidextrous"),
            "joined_date": self.spoil(self.date(), "00-00-0000"),
            "signed_from": self.text(self.pick("No Club", "Club 1")),
            "market_value": self.spoil(self.pick(25e3, 5e5, 1e6), 0.0, float("nan")),
            **(self.spoil(stats) or {}),
        }

    def squad_cells(self):
        return {
            "player_name": self.text(self.pick(*PLAYER_NAMES)),
            "player_position": self.text(self.pick("Goalkeeper", "Winger")),
            "birth_text": self.spoil(f"{self.date()} (24)", "Mar 5, 1998"),
            "flags": self.several(lambda: self.text(self.pick(*COUNTRIES.values())), 3),
            "current_club": self.text("Club 1"),
            "height_text": self.text("1,88m", "1.85m", "1,9m", "1,85 m", "m"),
            "foot": self.text("left"),
            "joined_text": self.date(),
            "signed_from": self.text(self.pick("No Club", "Club 2")),
            "value_text": self.money(),
        }

    def stats_cells(self):
        return [
            self.text(str(self.random.randrange(30)), "12a", "1,5", "1.75", "Not used")
            for _ in range(13)
        ]

    def minutes(self):
        return self.text(self.pick("3.060'", "90'"), "Minutes")

    def league_doc(self, doc_id):
        league_id = doc_id % len(LEAGUES)
        leagues = self.several(
            lambda: self.league(self.pick(league_id, league_id, None)), 3
        )
        return {
            **self.saved(doc_id),
            "country_name": self.text(LEAGUES[league_id][0], "Nowhere"),
            "leagues": leagues,
        }

    def team_doc(self, doc_id):
        context = self.context(league := self.pick(0, 0, *LEAGUES))
        return {
            **self.saved(doc_id),
            **context,
            "teams": self.several(lambda: self.team(league, context["season"]), 8),
        }

    def detail_doc(self, doc_id):
        league = self.pick(0, 0, 0, *LEAGUES)
        teams = self.several(
            lambda: self.header(league * 10 + self.random.randrange(6))
            | {"players": self.several(self.player, 6)},
            6,
        )
        return {**self.saved(doc_id), **self.context(league), "teams": teams}

    def visit(self, visit_id):
        league = self.pick(0, 0, 1)
        minute = self.pick(0, 30, 60)
        context = self.context(league)
        visit = {
            "visit_id": visit_id,
            "team_url": BASE_URL
            + team_path(
                league * 10 + self.random.randrange(4), context["season"] or 2022
            ),
        }
        rows = [
            {
                **visit,
                "row_pos": pos,
                "fetched_at": at(minute),
                **context,
                **self.squad_cells(),
            }
            for pos in range(self.pick(2, 6, 9))
        ]
        names = [self.text(self.pick(*PLAYER_NAMES)) for _ in range(6)]
        cells = [cell for _ in names for cell in self.stats_cells()]
        stats_lists = {
            "name_texts": self.spoil(
                [text for name in names for text in (name, " ", "X.")]
            ),
            "cell_texts": self.pick(cells, cells, cells[:31], None),
            "minute_texts": self.spoil(
                [self.minutes() for _ in range(self.pick(4, 6, 8))]
            ),
        }
        return rows, {
            **visit,
            "fetched_at": at(minute + self.pick(-1, 0, 5, 5, 60, 60.01)),
            **stats_lists,
        }

    def pages(self):
        page_specs = []
        for country_id in (1, 1, 2, 3, 3, 9):
            leagues = [
                self.league(league_id)
                for league_id, (country, _) in LEAGUES.items()
                if country == COUNTRIES.get(country_id)
            ]
            rows = ["<td>Tier</td>", *map(league_row, [*leagues, self.league()])]
            page_specs.append(
                (
                    f"{BASE_URL}/wettbewerbe/national/wettbewerbe/{country_id}",
                    render_list_page(rows),
                    "country",
                )
            )
        for league in (0, 0, *LEAGUES):
            rows = [render_team_row(self.team(league, 2022)) for _ in range(6)]
            page_specs.append(
                (
                    f"{BASE_URL}{league_path(league)}/plus/?saison_id=2022",
                    render_list_page(rows),
                    "league",
                )
            )
        for club_id in (0, 0, 1, 2, 3, 4, 5, 10, 11, 12, 20, 21, 22, 30, 31):
            squad_url = f"{BASE_URL}/c{club_id % 30}/kader?a=1&b=2"
            stats = [
                render_stats_row(
                    self.text(self.pick(*PLAYER_NAMES)),
                    self.stats_cells()[: self.pick(13, 13, 5)],
                    self.minutes(),
                )
                for _ in range(6)
            ]
            page_specs += [
                (
                    BASE_URL + team_path(club_id, 2022),
                    render_team_page(
                        self.header(club_id), None if club_id == 2 else squad_url
                    ),
                    "team",
                ),
                (
                    squad_url,
                    render_list_page(
                        render_squad_row(self.squad_cells()) for _ in range(6)
                    ),
                    "squad",
                ),
                (
                    f"{BASE_URL}/c{club_id}/leistungsdaten/verein/{club_id}/reldata/%262022/plus/1",
                    render_list_page(stats),
                    "stats",
                ),
            ]
        pages = []
        for url, html, kind in page_specs:
            html = self.pick(
                html,
                html.replace("</td>", "").replace("</tr>", ""),
                html.replace('"', "'").replace("<td", "<TD"),
            )
            status = self.spoil(200, 500, 404)
            pages.append(
                make_fetch(
                    len(pages),
                    url,
                    self.spoil(html, ""),
                    self.spoil(kind, "other"),
                    status,
                    self.pick(0, 59.99, 60, 200),
                )
            )
        edge_case_urls = [
            "HTTP://User:pw@WWW.Football.Example:81/a",
            "https://img.www.football.example",
            "https://notwww.football.example/",
        ]
        edge_case_urls += [
            f"{BASE_URL}@login.test/",
            f"{BASE_URL}.mirror.test/",
            "https://x.test/?www.football.example",
            "/news",
            "https:///a",
            "ftp://a/",
        ]
        pages += [make_fetch(100 + n, url) for n, url in enumerate(edge_case_urls)]
        redirects = {
            **{f"h{n}": f"h{n + 1}" for n in range(22)},
            "h22": "/news",
            "self": "self",
            "a": "b",
            "b": "a",
            "c": "gone",
            "d": "e",
            "e": None,
        }
        pages += [
            make_fetch(200 + n, url, status=self.pick(301, 308), redirect_to=target)
            for n, (url, target) in enumerate(redirects.items())
        ]
        return pages + pages[::7]


def _to_json(docs: list[dict], keyed: bool = False, **options) -> str:
    records = [
        {
            name: value
            for name, value in doc.items()
            if name not in ("doc_id", "saved_at")
        }
        for doc in docs
    ]
    text = json.dumps(
        {f"key_{n}": record for n, record in enumerate(records)} if keyed else records,
        **options,
    )
    for name, json_name in JSON_FIELD_NAMES.items():
        text = text.replace(f'"{name}"', f'"{json_name}"')
    return text.replace("NaN", "null")


def write_crawler_files(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write the four load inputs in the crawler's output format: one CSV file and three JSON files."""
    folder.mkdir(parents=True)
    csv_lines = [
        f'{row["country_id"] or ""},"{row["country_name"] or ""}"'
        for row in tables["country_list"]
    ]
    (folder / "country_list.csv").write_text(
        "\n".join(["country_id,country_name", *csv_lines]), "utf-8"
    )
    for name in ("league_docs", "team_docs", "detail_docs"):
        (folder / f"{name}.json").write_text(
            _to_json(tables[name], keyed=name == "detail_docs", indent=2), "utf-8"
        )
    return str(folder)


def _make_feed_files(leagues, teams, details) -> list[dict]:
    edge_case_texts = [
        None,
        "",
        " \n\xa0",
        "[]",
        "{}",
        "null",
        "[] []",
        "[]]",
        "[],[]",
        "{},{}",
        "{} x",
        "[{'country_name': 'A'}]",
        "[1 2]",
    ]
    texts_by_feed = {
        "leagues": [
            _to_json(leagues, indent=2),
            _to_json(leagues[:3], ensure_ascii=False),
            _to_json(leagues)[:-1],
            *edge_case_texts,
        ],
        "teams": [
            _to_json(teams[:9]),
            _to_json(teams)[:999],
            '[null, {"x": 1}, {"teams": [{"team_name": "A", "y": []}]}]',
            *edge_case_texts,
        ],
        "details": [
            _to_json(details[:6], keyed=True, indent=1),
            _to_json(details[:2], keyed=True)[:-1],
            _to_json(details[:2]),
            *edge_case_texts,
        ],
        "countries": [
            BOM
            + 'country_id,country_name\r\n1,"A, b"\r\n\r\n x ,"""B"""\r\n2.0,"\n C \r\n"\r\n,\r\n',
            "country_id,country_name\n\n 7 ,a\\b\n7,\n99999999999999999999,Big\n+8,Last",
            "country_id,country_name",
            BOM + "\r\n\r\ncountry_id,country_name\r\n3,Open end",
            'country_id,country_name\n4,"Mixed"\r\n\r\n5,Ends\n#6,Hash\n7\n8,More,fields\n"",""\n9,"Cut, off',
            'country_id,country_name\r\n4,Mixed\n\n5,"Ends"\n6,In "side"\r\n',
            " \n\t\n\xa0\n",
            "\xa0\n\xa0\n",
            *edge_case_texts[:2],
            "\n",
        ],
    }
    files = [(feed, text) for feed, texts in texts_by_feed.items() for text in texts]
    return [
        {"file_id": n - 3, "feed": feed, "file_text": text}
        for n, (feed, text) in enumerate(files)
    ]


def make_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, duplicates, ties, whitespace padding and unparseable text."""
    generator = _DirtyDataGenerator(seed)
    leagues = [generator.league_doc(n) for n in range(30)]
    teams = [generator.team_doc(n) for n in range(70)]
    details = [generator.detail_doc(n) for n in range(50)]
    visits = [generator.visit(n) for n in range(40)]
    squad_rows = [row for rows, _ in visits[:37] for row in rows]
    stats = [stats_row for _, stats_row in visits[3:]]
    countries = [
        *COUNTRIES.items(),
        (1, "Aland"),
        (1, "Zland"),
        (7, " Corvia\xa0"),
        (None, "Nowhere"),
        (8, " "),
        (9, "C" * 51),
        (10, None),
    ]
    labels = [
        (0, " Zed "),
        (0, "Top"),
        (0, "Top"),
        (1, " "),
        (2, None),
        (99, "Unknown"),
    ]
    label_rows = [
        {"league_url": BASE_URL + league_path(n), "display_name": name}
        for n, name in labels
    ]
    files = _make_feed_files(leagues, teams, details)
    return {
        "country_list": [
            {"country_id": country_id, "country_name": name}
            for country_id, name in countries
        ],
        "league_labels": [*label_rows, {"display_name": "No URL"}],
        "league_docs": leagues,
        "team_docs": teams,
        "detail_docs": details,
        "squad_rows": squad_rows + squad_rows[::9],
        "stats_lists": stats + stats[::6],
        "feed_files": files,
        "delivered_files": [
            {**file, "delivered_at": at(-file["file_id"] // 2)} for file in files
        ],
        "site_pages": generator.pages(),
    }
