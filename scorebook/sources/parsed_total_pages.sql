-- Every totals page with the cells of its first table. Only the entities that figures come with are decoded.
WITH tables AS (
    SELECT *, regexp_extract(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<table\b.*?</table>') AS markup
    FROM total_pages
),
grids AS (
    SELECT
        *,
        [
            [
                trim(regexp_replace(regexp_replace(cell, '<[^>]*>', '', 'g'), '&nbsp;|&#160;|[\s\x{a0}]', ' ', 'g'))
                FOR cell IN regexp_extract_all(line, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>', 1)
            ]
            FOR line IN regexp_extract_all(markup, '(?is)<tr\b.*?</tr>')
        ] AS cells
    FROM tables
)
SELECT
    page_id, team, url, fetched_at, cells,
    coalesce(list_has_all(cells[1], ['Year', 'Pitches']), false) AS readable,
    row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1 AS is_latest
FROM grids
