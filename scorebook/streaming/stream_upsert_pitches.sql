-- The latest edition of each pitch in the feed.
SELECT * FROM {{latest_editions}}
