"""Pure-Python reference implementations of the page parsing jobs, using html.parser and no code from the package."""

import re
from decimal import Decimal
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

BASE_URL = "https://www.football.example"


class _TreeBuilder(HTMLParser):
    ENDED_BY = {
        "td": {"td", "th"},
        "th": {"td", "th"},
        "tr": {"tr"},
        "tbody": {"thead"},
        "tfoot": {"tbody"},
    }

    def __init__(self):
        super().__init__()
        self.open = [Element("page")]

    def _end(self, tags):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag == "table":
                return

    def handle_starttag(self, tag, attrs):
        self._end(self.ENDED_BY.get(tag, ()))
        element = SubElement(self.open[-1], tag, dict(attrs))
        if tag not in ("br", "img", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        self._end({tag})

    def handle_data(self, data):
        SubElement(self.open[-1], "text").text = data


def tree(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def select(element, selector):
    """Return the descendants matching a CSS selector of the form ``tag.class .class tag``."""
    matches = [] if element is None else [element]
    for tag, *classes in (part.split(".") for part in selector.split()):
        descendants = dict.fromkeys(
            node
            for ancestor in matches
            for node in ancestor.iter()
            if node is not ancestor
        )
        matches = [
            node
            for node in descendants
            if tag in ("", node.tag)
            and set(classes) <= set(node.get("class", "").split())
        ]
    return matches


def get_or_none(items, index=0):
    return items[index] if index < len(items) else None


def text(element):
    return None if element is None else "".join(element.itertext()) or None


def text_at(element, selector, index=0):
    return text(get_or_none(select(element, selector), index))


def get_absolute_url(link):
    return (
        None
        if link is None or link.get("href") is None
        else BASE_URL + link.get("href")
    )


def strip(value):
    return value and value.strip()


def number(value):
    return (
        float(value)
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", strip(value) or "")
        else None
    )


def whole(value):
    return int(value) if re.fullmatch(r"[+-]?[0-9]{1,9}", strip(value) or "") else None


def cut(value):
    return (
        None
        if number(value) is None or abs(number(value)) >= 2**31
        else int(number(value))
    )


def money(value):
    match = re.fullmatch(
        r"([+-]?[0-9]+(?:\.[0-9]+)?)(k|m|bn|)", (strip(value) or "").replace("€", "")
    )
    return match and float(
        Decimal(match[1]) * {"": 1, "k": 10**3, "m": 10**6, "bn": 10**9}[match[2]]
    )


def count(value):
    return whole(value) if re.search("[0-9]", value or "") else 0


def list_rows(html, page_type):
    page = tree(html)
    scope = page.find(".//*[@id='yw1']") if page_type == "league" else page
    rows = [
        row
        for table in select(scope, "table.items")
        for row in table.findall("tbody/tr")
    ]
    return [
        row
        for row in rows
        if page_type != "country" or select(row, "table.inline-table")
    ]


def leagues_on(html):
    for row in list_rows(html, "country"):
        title = select(row, "table.inline-table")[0]
        counts = row.findall("td[@class='zentriert']")
        name = text_at(get_or_none(select(title, "td"), 1), "a")
        value = text(row.find("td[@class='rechts hauptlink']"))
        yield name, get_absolute_url(title.find(".//*[@href]")), text(
            get_or_none(counts)
        ), text(get_or_none(counts, 1)), value


def teams_on(html):
    for row in list_rows(html, "league"):
        link, cells = get_or_none(
            select(row, "td.hauptlink.no-border-links a")
        ), row.findall("td")
        metrics = [text(get_or_none(cells, index)) for index in (3, 4, 5)]
        yield text(link), get_absolute_url(link), text_at(
            get_or_none(cells, 2), "a"
        ), *metrics, text_at(get_or_none(cells, 6), "a")


def parse_header(html):
    page = tree(html)
    return (
        strip(text_at(page, ".data-header__headline-wrapper--oswald")),
        text_at(page, ".data-header__club-info .data-header__content a", 1),
        text_at(page, ".data-header__content span a"),
        text_at(
            get_or_none(
                select(page, ".data-header__info-box .data-header__content"), 3
            ),
            "a",
        ),
        get_absolute_url(get_or_none(select(page, "div.tm-tabs a.tm-tab"), 1)),
    )


def parse_profiles(html):
    for row_pos, row in enumerate(list_rows(html, "squad")):
        cells = [*select(row, "td.zentriert"), *[None] * 8]
        birth_text, height, foot, joined_date = (
            text(cells[index]) for index in (1, 4, 5, 6)
        )
        club, signed_from = (
            get_or_none([image.get("alt") for image in select(cells[index], "img")])
            or "empty string"
            for index in (3, 7)
        )
        nationalities = ", ".join(
            flag.get("alt") for flag in select(cells[2], "img.flaggenrahmen")
        )
        value = text_at(row, "td.rechts a")
        if name := strip(text_at(row, "td.posrela td.hauptlink a")):
            position = strip(text_at(row, "td.posrela tr", 1)) or None
            birth_date = birth_text and birth_text.split("(")[0].strip()
            height_cm = count(re.sub("[m,]", "", height or ""))
            joined_date = joined_date and joined_date.replace("\xa0", "00-00-0000")
            market_value = money(value) if re.search("[0-9]", value or "") else 0.0
            yield row_pos, name, position, birth_date, nationalities or None, club, height_cm, foot, joined_date, signed_from, market_value


def parse_season_stats(html):
    for row_pos, row in enumerate(list_rows(html, "stats")):
        cells = [*map(text, select(row, "td.zentriert")), *[None] * 13]
        minutes_text = strip(text_at(row, "td.rechts")) or ""
        if name := strip(text_at(row, "table.inline-table td.hauptlink a")):
            minutes_played = (
                0 if minutes_text == "-" else whole(re.sub("['.]", "", minutes_text))
            )
            yield row_pos, name, whole(cells[1]), *map(count, cells[3:12]), number(
                cells[12]
            ) or 0.0, minutes_played


def deduplicate_and_sort_fetches(pages):
    return sorted(
        {page["fetch_id"]: page for page in pages}.values(),
        key=lambda page: (page["fetched_at"], page["fetch_id"]),
    )


def get_successful_fetches(pages):
    return [
        page for page in deduplicate_and_sort_fetches(pages) if page["status"] == 200
    ]


def current(pages):
    return {page["url"]: page for page in get_successful_fetches(pages)}


def entries(docs, column):
    return [
        doc | entry
        for doc in sorted(docs, key=lambda doc: doc["doc_id"])
        for entry in doc[column] or []
        if entry
    ]


def build_stats_url(team_url):
    segments = team_url.split("/")
    return "/".join(
        [
            *segments[:4],
            "leistungsdaten",
            *segments[5:7],
            "reldata",
            "%26" + segments[-1],
            "plus/1",
        ]
    )


def crawl_leagues(country_list, pages):
    countries = sorted(
        (
            (strip(row["country_name"]), row["country_id"])
            for row in country_list
            if strip(row["country_name"]) and row["country_id"]
        ),
        reverse=True,
    )
    country_by_url = {
        f"{BASE_URL}/wettbewerbe/national/wettbewerbe/{country_id}": name
        for name, country_id in countries
    }
    leagues_by_url = {}
    for page in get_successful_fetches(pages):
        for name, url, *metrics in (
            leagues_on(page["html"]) if page["url"] in country_by_url else []
        ):
            if strip(name) and url and all(metrics):
                leagues_by_url.setdefault(
                    url, (country_by_url[page["url"]], strip(name), url, *metrics)
                )
    return list(leagues_by_url.values())


def crawl_teams(leagues, pages):
    league_season_by_url, teams_by_url = {}, {}
    for country, name, url in leagues:
        if strip(country) and strip(name) and strip(url):
            league_season_by_url.setdefault(
                f"{url}/plus/?saison_id=2022", (strip(country), strip(name), 2022)
            )
    for page in get_successful_fetches(pages):
        for name, url, *metrics in (
            teams_on(page["html"]) if page["url"] in league_season_by_url else []
        ):
            name, *metrics = (
                strip(field or "empty string") for field in (name, *metrics)
            )
            if url:
                teams_by_url.setdefault(
                    url, (*league_season_by_url[page["url"]], name, url, *metrics)
                )
    return list(teams_by_url.values())


def crawl_details(teams, pages):
    html_by_url = {url: page["html"] for url, page in current(pages).items()}
    for url, *context in {
        team[0]: team for team in reversed(teams) if team[0] in html_by_url
    }.values():
        *header, squad_url = parse_header(html_by_url[url])
        squad = {
            name: profile
            for _, name, *profile in parse_profiles(html_by_url.get(squad_url))
        }
        stats = {
            name: metrics
            for _, name, *metrics in parse_season_stats(
                html_by_url.get(build_stats_url(url))
            )
        }
        for name, profile in squad.items() or [(None, [None] * 9)]:
            yield url, *context, *header, name, *profile, *stats.get(name, [None] * 12)
