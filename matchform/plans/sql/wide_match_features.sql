WITH named AS (
    SELECT *, CAST(dense_rank() OVER (ORDER BY opponent) - 1 AS INTEGER) AS opp_code
    FROM clean_match_log
    JOIN unbeaten_streak USING (comp, season, team, match_date)
),
sides AS (SELECT * FROM named JOIN last_season_rank USING (comp, season, team))
SELECT
    c.comp, c.season, c.team, c.match_date, c.opponent, c.venue, c.round_no, c.kickoff_hour, c.day_code,
    codes.venue_code, c.opp_code,
    sh_diff, sot_diff, dist_diff, gf_diff, ga_diff, xg_diff, xga_diff, poss_diff,
    c.streak, m.streak AS opp_streak, c.streak - m.streak AS unbeaten_streak_diff,
    c.last_rank, m.last_rank AS opp_last_rank, c.last_rank - m.last_rank AS rank_diff,
    CASE WHEN c.promoted = m.promoted THEN 0 WHEN c.promoted THEN 1 ELSE -1 END AS promoted_matchup,
    CASE WHEN c.match_result = 'W' THEN 1 ELSE 0 END AS target
FROM sides AS c
JOIN form_differences USING (comp, season, team, match_date)
JOIN category_codes AS codes USING (comp, season, team, match_date)
JOIN sides AS m ON (m.comp, m.season, m.match_date, m.team) = (c.comp, c.season, c.match_date, c.opponent)
