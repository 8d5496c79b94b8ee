WITH leagues AS (
    SELECT doc_id, run_at, league_id,
           from_json(
               CASE WHEN json_valid(json_text) THEN json_text END,
               '{"teams": [{"team_name": "VARCHAR", "owner_name": "VARCHAR", "roster": ["VARCHAR"]}]}'
           ) AS league
    FROM league_documents
), teams AS (
    SELECT doc_id, run_at, league_id,
           unnest(league.teams) AS team, generate_subscripts(league.teams, 1) AS team_place
    FROM leagues
), entries AS (
    SELECT *, unnest(team.roster) AS entry, generate_subscripts(team.roster, 1) AS slot_place FROM teams
)
SELECT doc_id, CAST(team_place - 1 AS INTEGER) AS team_idx, CAST(slot_place - 1 AS INTEGER) AS slot_idx,
       run_at, league_id, team.team_name AS fantasy_team_name, team.owner_name AS owner_name,
       substr(entry, 8, greatest(length(entry) - 8, 0)) AS player_name
FROM entries
