-- The ASCII form of every basketball name, letter by letter, and of the text that fills a missing one.
WITH names AS (
    SELECT player FROM season_sheets
    UNION SELECT player FROM basketball_projections
    UNION SELECT player FROM basketball_stats
    UNION SELECT '0.0'
), letters AS (
    SELECT player,
           list_transform(
               regexp_extract_all(player, '(?s).\pM*'),
               lambda l: CASE WHEN regexp_matches(l, '^\p{Latin}') THEN strip_accents(l) ELSE l END
           ) AS bases,
           MAP {'ø': 'o', 'Ø': 'O', 'đ': 'd', 'Đ': 'D', 'ð': 'd', 'Ð': 'D', 'ł': 'l', 'Ł': 'L', 'ı': 'i',
                'ß': 'ss', 'ẞ': 'SS', 'æ': 'ae', 'Æ': 'AE', 'œ': 'oe', 'Œ': 'OE', 'þ': 'th', 'Þ': 'Th'
           } AS plain
    FROM names
    WHERE player IS NOT NULL
)
SELECT player,
       coalesce(array_to_string(list_transform(bases, lambda l: coalesce(plain[l], l)), ''), '') AS ascii_name
FROM letters
