-- Every report object that has a season, typed, and whether any of its values is malformed.
WITH objects AS (
    SELECT payload_id, report_season, team, version, unnest(objects) AS item FROM {{report_bodies}}
),
texts AS (
    SELECT
        *,
        [item ->> 'playerId', item ->> 'season'] AS integer_texts,
        [nullif(item ->> name, '') FOR name IN ['date', 'retrodate', 'eligibledate', 'returndate']] AS date_texts,
        nullif(item ->> 'loaddate', '') AS loaddate_text
    FROM objects
    WHERE (item ->> 'season') IS NOT NULL
),
parsed AS (
    SELECT
        *,
        [if(text SIMILAR TO '-?\d+(\.0)?', try_cast(text AS BIGINT), NULL) FOR text IN integer_texts] AS integers,
        [
            if(text SIMILAR TO '\d\d?/\d\d?/\d\d', try_strptime(text, '%m/%d/%y')::DATE, NULL) FOR text IN date_texts
        ] AS dates,
        try_cast(loaddate_text AS TIMESTAMP) AS loaddate
    FROM texts
)
SELECT
    payload_id, report_season, team, version,
    list_count(integers) < list_count(integer_texts)
        OR list_count(dates) < list_count(date_texts)
        OR (loaddate IS NULL AND loaddate_text IS NOT NULL) AS malformed,
    integers[1] AS playerid, integers[2] AS season, dates[1] AS date, item ->> 'injurySurgery' AS injurysurgery,
    dates[2] AS retrodate, dates[3] AS eligibledate, dates[4] AS returndate, loaddate,
    item ->> 'playerName' AS playername, item ->> 'pos' AS pos, item ->> 'status' AS status,
    item ->> '/team.code' AS team_code, item ->> 'latestUpdate' AS latestupdate
FROM parsed
