"""DuckDB reference queries for the crawl frontier jobs."""

from pitchside.entities.entities_sql import FETCHES, LEAGUE_ENTRIES
from pitchside.functions.notations_sql import is_not_blank

FETCH_VALIDATION_RESULTS = f"""
WITH authorities AS (SELECT *, regexp_extract(lower(url), '^https?://([^/?#]*)', 1) AS authority FROM {FETCHES})
SELECT fetch_id, url, nullif(regexp_replace(split_part(authority, '@', -1), ':[^\\]]*$', ''), '') AS host, status,
       CASE WHEN NOT coalesce('.' || host LIKE '%.www.football.example', false) THEN 'off_site'
            WHEN status = 200 THEN 'ok' ELSE 'failed' END AS verdict
FROM authorities
"""

BACKFILL_REQUESTS = f"""
WITH wanted AS (
    SELECT league_url, unnest(range(2018, 2024))::INTEGER AS season
    FROM (SELECT DISTINCT league_url FROM {LEAGUE_ENTRIES} WHERE {is_not_blank("league_url")}))
SELECT league_url, season, url, count(fetch_id) AS attempts, coalesce(bool_or(status = 200), false) AS fetched
FROM (SELECT *, league_url || '/plus/?saison_id=' || season AS url FROM wanted) LEFT JOIN {FETCHES} USING (url)
GROUP BY league_url, season, url
"""

RESOLVED_REDIRECTS = f"""
WITH RECURSIVE latest AS (
    SELECT * FROM {FETCHES} QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1),
links AS (SELECT url, redirect_to FROM latest WHERE status IN (301, 302, 303, 307, 308) AND redirect_to IS NOT NULL),
walk AS (
    SELECT url, redirect_to AS final_url, 1 AS hops FROM links
    UNION ALL
    SELECT walk.url, links.redirect_to, hops + 1 FROM walk JOIN links ON links.url = final_url WHERE hops < 20),
ends AS (SELECT * FROM walk WHERE final_url NOT IN (SELECT url FROM links))
SELECT links.url, final_url, hops,
       CASE WHEN hops IS NULL THEN 'too_many' WHEN latest.url IS NULL THEN 'unfetched'
            WHEN status = 200 THEN 'ok' ELSE 'failed' END AS outcome
FROM links LEFT JOIN ends ON ends.url = links.url LEFT JOIN latest ON latest.url = final_url
"""
