WITH teams AS (SELECT team AS name, count(*) AS n_rows FROM match_log GROUP BY team),
opponents AS (SELECT opponent AS name, count(*) AS n_rows FROM match_log WHERE opponent IS NOT NULL GROUP BY opponent)
SELECT
    name AS team_name, 'team' AS seen_as, n_rows,
    name IN (SELECT long_name FROM team_aliases JOIN opponents ON short_name = opponents.name) AS resolved
FROM teams
WHERE name NOT IN (SELECT name FROM opponents)
UNION ALL
SELECT name, 'opponent', n_rows, name IN (SELECT short_name FROM team_aliases JOIN teams ON long_name = teams.name)
FROM opponents
WHERE name NOT IN (SELECT name FROM teams)
