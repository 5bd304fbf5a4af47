"""Column functions for building and parsing the site's URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.functions.columns import ColumnOrName, as_column

SITE_HOST = "www.football.example"
SITE_ROOT = f"https://{SITE_HOST}"

# URL components for a country's league list, a league's season filter and a team's stats page.
COUNTRY_PATH = "/wettbewerbe/national/wettbewerbe/"
SEASON_QUERY = "/plus/?saison_id="
STATS_PATH = "/leistungsdaten/"
STATS_URL_FORMAT = f"%s{STATS_PATH}%s/reldata/%%26%s/plus/1"

_HOST_PATTERN = r"\A(?i:https?)://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)"


def absolute_url(href: ColumnOrName, root: str = SITE_ROOT) -> Column:
    """Convert a relative link to an absolute URL, returning null if ``href`` is null."""
    return F.concat(F.lit(root), href)


def country_url(country_id: ColumnOrName, root: str = SITE_ROOT) -> Column:
    """Build the URL of the page that lists a country's leagues."""
    return F.concat(F.lit(root + COUNTRY_PATH), as_column(country_id).cast("string"))


def season_url(league_url: ColumnOrName, season: ColumnOrName) -> Column:
    """Build the URL of the page that lists a league's teams for a season."""
    return F.concat(league_url, F.lit(SEASON_QUERY), as_column(season).cast("string"))


def stats_url(team_url: ColumnOrName) -> Column:
    """Build the stats page URL for the club and season in ``team_url``, or return null if it has too few segments."""
    segments = F.split(team_url, "/")
    club_base_url = F.array_join(F.slice(segments, 1, 4), "/")
    club_id_path = F.array_join(F.slice(segments, 6, 2), "/")
    return F.when(
        F.size(segments) >= 7,
        F.format_string(
            STATS_URL_FORMAT, club_base_url, club_id_path, last_url_segment(team_url)
        ),
    )


def last_url_segment(url: ColumnOrName) -> Column:
    """Return the text after the last slash. For a team URL, this is the season."""
    return F.substring_index(url, "/", -1)


def club_url(team_url: ColumnOrName) -> Column:
    """Remove the season from a team URL so that it identifies the club across seasons."""
    return F.regexp_replace(team_url, r"/[^/]*\z", "")


def url_host(url: ColumnOrName) -> Column:
    """Extract the lowercase host of an HTTP(S) URL, without user info or port. Any other input returns null."""
    host = F.lower(F.regexp_extract(url, _HOST_PATTERN, 1))
    return F.when(host != "", host)


def is_allowed_host(host: ColumnOrName, allowed_host: str = SITE_HOST) -> Column:
    """Check whether ``host`` is ``allowed_host`` or one of its subdomains. Null input returns false."""
    host = as_column(host)
    return host.isNotNull() & (
        (host == allowed_host) | host.endswith(f".{allowed_host}")
    )
