-- All pitches from one day through another.
SELECT * FROM pitches WHERE game_date BETWEEN '2023-07-14' AND '2023-10-27'
