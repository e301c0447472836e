SELECT
    comp, season, team, match_date, venue, opponent,
    CAST(if(venue IS NULL, 0, dense_rank() OVER (ORDER BY venue NULLS LAST)) - 1 AS INTEGER) AS venue_code,
    CAST(dense_rank() OVER (ORDER BY opponent) - 1 AS INTEGER) AS opp_code
FROM clean_match_log
