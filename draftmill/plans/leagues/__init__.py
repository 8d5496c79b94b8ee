"""Fantasy football leagues: rosters, lineups, free agents, trades and moves."""
