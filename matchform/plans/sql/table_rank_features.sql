WITH carried AS (
    SELECT
        comp, season, team,
        if(season = min(season) OVER (PARTITION BY comp), coalesce(prior_rank, -1), last_table_rank) AS last_rank
    FROM league_table
    LEFT JOIN prior_ranks USING (team)
)
SELECT f.* REPLACE (
    own.last_rank - other.last_rank AS rank_diff,
    CAST(own.last_rank = -1 AS INTEGER) - CAST(other.last_rank = -1 AS INTEGER) AS promoted_matchup
)
FROM match_features AS f
JOIN carried AS own ON (own.comp, own.season, own.team) = (f.comp, f.season, f.team)
JOIN carried AS other ON (other.comp, other.season, other.team) = (f.comp, f.season, f.opponent)
