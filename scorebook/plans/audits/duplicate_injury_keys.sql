-- The duplicated injury keys and the columns in which they differ. Wrapping a value in a list makes null count.
SELECT
    playerid, season, date, injurysurgery, count(*) AS copies,
    concat_ws(
        ', ',
        if(count(DISTINCT [retrodate]) > 1, 'retrodate', NULL),
        if(count(DISTINCT [eligibledate]) > 1, 'eligibledate', NULL),
        if(count(DISTINCT [returndate]) > 1, 'returndate', NULL),
        if(count(DISTINCT [loaddate]) > 1, 'loaddate', NULL),
        if(count(DISTINCT [playername]) > 1, 'playername', NULL),
        if(count(DISTINCT [pos]) > 1, 'pos', NULL),
        if(count(DISTINCT [status]) > 1, 'status', NULL),
        if(count(DISTINCT [team_code]) > 1, 'team_code', NULL),
        if(count(DISTINCT [latestupdate]) > 1, 'latestupdate', NULL)
    ) AS diff
FROM injuries
GROUP BY playerid, season, date, injurysurgery
HAVING count(*) > 1
