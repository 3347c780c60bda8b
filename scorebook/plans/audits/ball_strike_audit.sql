-- The pitches whose count is impossible, or is not the one that the pitch before leads to.
WITH stated AS (
    SELECT game_pk, at_bat_number, pitch_number, min(COLUMNS(['game_date', 'balls', 'strikes']))
    FROM pitches
    WHERE at_bat_number IS NOT NULL AND pitch_number IS NOT NULL
    GROUP BY ALL
),
outcomes AS (
    SELECT
        *,
        CASE
            WHEN description IN ('ball', 'blocked_ball', 'pitchout') THEN [balls + 1, strikes]
            WHEN description = 'foul' THEN [balls, least(strikes + 1, 2)]
            WHEN description IN (
                'called_strike', 'swinging_strike', 'swinging_strike_blocked', 'foul_tip', 'foul_bunt', 'missed_bunt'
            ) THEN [balls, strikes + 1]
        END AS next_count
    FROM pitches
    WHERE balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2
),
implied AS (
    SELECT
        game_pk, at_bat_number, pitch_number + 1 AS pitch_number,
        min(next_count[1]) AS next_balls, min(next_count[2]) AS next_strikes
    FROM outcomes
    GROUP BY ALL
)
SELECT
    stated.*,
    if(pitch_number = 1, 0, next_balls) AS expected_balls,
    if(pitch_number = 1, 0, next_strikes) AS expected_strikes,
    CASE
        WHEN balls NOT BETWEEN 0 AND 3 OR strikes NOT BETWEEN 0 AND 2 THEN 'impossible'
        WHEN balls <> expected_balls OR strikes <> expected_strikes THEN 'unexpected'
    END AS fault
FROM stated LEFT JOIN implied USING (game_pk, at_bat_number, pitch_number)
WHERE fault IS NOT NULL
