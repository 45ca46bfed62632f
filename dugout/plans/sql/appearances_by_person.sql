, slots AS (
    SELECT * FROM (VALUES
        (78, 'umpire'), (80, 'umpire'), (82, 'umpire'), (84, 'umpire'),
        (90, 'manager'), (92, 'manager'), (102, 'pitcher'), (104, 'pitcher'),
        (106, 'batter'), (109, 'batter'), (112, 'batter'), (115, 'batter'), (118, 'batter'),
        (121, 'batter'), (124, 'batter'), (127, 'batter'), (130, 'batter'),
        (133, 'batter'), (136, 'batter'), (139, 'batter'), (142, 'batter'), (145, 'batter'),
        (148, 'batter'), (151, 'batter'), (154, 'batter'), (157, 'batter')) AS s(pos, slot_role)
),
apps AS (
    SELECT DISTINCT regexp_replace(c.f[s.pos], '["\s]', '', 'g') AS person_id, s.slot_role, c.game_key
    FROM chosen c, slots s
)
SELECT a.person_id, a.slot_role, CAST(count(*) AS BIGINT) AS n_games, p.role, p.last_name, p.first_name
FROM apps a LEFT JOIN people p ON p.person_id = a.person_id
GROUP BY a.person_id, a.slot_role, p.role, p.last_name, p.first_name
