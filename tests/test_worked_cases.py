"""Small test cases with hand-computed results. Data quality issues in the inputs are intentional."""

from datetime import date, datetime

from draftmill.functions.literals import create_local_dataframe
from draftmill.plans.basketball.names import recover_unmatched_players
from draftmill.plans.football import trends
from draftmill.plans.football.jobs import RankingsBuild
from draftmill.plans.leagues import teams
from draftmill.plans.leagues.ledger import grade_trades
from draftmill.plans.leagues.lineage import build_team_lineage
from draftmill.plans.quality import deliveries, staged
from draftmill.schemas import Field
from draftmill.sources.registry import Registry
from tests.support import make_input_df, values

RUN_TIMESTAMP = datetime(2024, 2, 1)
REGISTRY = Registry(
    {"pg": (Field("Player", "player", "varchar", 3), Field("PTS", "pts"))}
)


def make_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 2, day, hour)


def files(spark, *csv_texts):
    return make_input_df(
        spark,
        "lake_files",
        [
            {"run_at": RUN_TIMESTAMP, "endpoint": "pg", "csv_text": text}
            for text in csv_texts
        ],
    )


def rosters(spark, *snapshots: dict[str, str]):
    """Build daily rosters for one league. Each snapshot maps teams to strings with one character per player."""
    rows = [
        {
            "run_at": make_timestamp(day),
            "league_id": 1,
            "fantasy_team_name": team,
            "player_name": player,
        }
        for day, snapshot in enumerate(snapshots, 1)
        for team, players in snapshot.items()
        for player in players
    ]
    return make_input_df(spark, "league_rosters", rows)


def create_rankings_df(spark, *players: tuple):
    columns = ("player_name", "player_position_id", "ppr_projs", "run_at")
    defaults = {"run_at": RUN_TIMESTAMP, "endpoint": "rb", "player_owned_avg": 50.0}
    rows = [
        defaults | dict(zip(columns, player)) | {"player_id": ord(player[0])}
        for player in players
    ]
    return make_input_df(spark, "football_rankings", rows)


def test_schema_drift_reports_missing_and_unexpected_columns(spark):
    drift_df = deliveries.detect_schema_drift(
        files(spark, "PTS,Player\n", "player,PTS,GP\n1,2,3", ""), REGISTRY
    )
    assert values(
        drift_df, "file_id", "missing_fields", "unexpected_fields", "passed"
    ) == [
        (0, [], [], True),
        (1, ["Player"], ["GP", "player"], False),
    ]


def test_field_widths_count_code_points_in_raw_values(spark):
    widths_df = deliveries.validate_field_widths(
        files(spark, 'Player\n😀😀😀\n"Bo, "\nNULL', f"PTS\n{'1' * 64}"), REGISTRY
    )
    assert values(
        widths_df, "field_name", "width_limit", "max_length", "too_long", "passed"
    ) == [
        ("PTS", 64, 64, 0, True),
        ("Player", 3, 4, 1, False),
    ]


def test_staged_strings_are_validated_against_registered_widths(spark):
    rows = [
        {"run_at": RUN_TIMESTAMP, "endpoint": "pg", "player": name}
        for name in ("Bo", "Annabel", "Annabel", None)
    ]
    tables = {
        "basketball_projections": make_input_df(spark, "basketball_projections", rows)
    }
    assert values(staged.overlong_values(tables, REGISTRY)) == [
        ("basketball_projections", RUN_TIMESTAMP, "pg", "player", 3, 7, 2, False)
    ]


def test_model_tests_count_duplicate_keys_and_nulls(spark, warehouse):
    build = RankingsBuild(warehouse, RUN_TIMESTAMP)
    players_df = create_local_dataframe(
        spark, zip([1, 1, 1, 2, None, None]), "player_id bigint"
    )
    build.table("players").replace(players_df)
    build.table("valuations").replace(players_df.filter("player_id = 2"))
    build.table("history").overwrite(
        players_df.selectExpr("*", "DATE '2024-02-01' AS projection_date")
    )
    build.table("benchmarks").replace(
        create_local_dataframe(
            spark, [("QB", 1.0), ("QB", None)], "pos string, level double"
        )
    )
    assert values(
        staged.run_model_tests(build).filter("NOT passed"),
        "model",
        "column_name",
        "test_name",
        "failures",
    ) == [
        ("football_benchmarks", "level", "not_null", 1),
        ("football_benchmarks", "pos", "unique", 1),
        ("football_history", "player_id", "not_null", 2),
        ("football_players", "player_id", "not_null", 2),
        ("football_players", "player_id", "unique", 1),
    ]


def test_accented_name_is_recovered_unless_match_is_ambiguous(spark):
    projections = [
        {"run_at": RUN_TIMESTAMP, "endpoint": "overall", "player": name}
        for name in ("Zoë Day", "Léa Fox", "Bo Li")
    ]
    stats = [
        {"run_at": RUN_TIMESTAMP, "player": name}
        for name in ("Bo Li", "Lea Fox", "Lea Fox", "Zoe Day")
    ]
    recovered_df = recover_unmatched_players(
        make_input_df(spark, "basketball_projections", projections),
        make_input_df(spark, "basketball_stats", stats),
    )
    assert values(recovered_df, "player", "row_id", "stats_row_id") == [
        ("Zoë Day", 0, 3)
    ]


def test_tied_teams_share_rank_and_unranked_players_score_zero(spark):
    rosters_df = rosters(spark, {"Otters": "abz", "Herons": "cc", "Moles": "d"})
    rankings_df = create_rankings_df(
        spark, ("a", "RB", 10.0), ("b", "WR", 20.0), ("c", "QB", 30.0), ("d", "TE", 5.0)
    )
    columns = (
        "fantasy_team_name",
        "players",
        "ranked_players",
        "total_ppr",
        "standing",
    )
    assert values(teams.compute_standings(rosters_df, rankings_df), *columns) == [
        ("Herons", 1, 1, 30.0, 1),
        ("Moles", 1, 1, 5.0, 3),
        ("Otters", 3, 2, 30.0, 1),
    ]


def test_selects_optimal_lineup_and_best_free_agent_upgrade(spark):
    rosters_df = rosters(spark, {"Otters": "abcdef"})
    rostered = [
        ("a", "QB", 90.0),
        ("b", "QB", 80.0),
        ("c", "RB", 50.0),
        ("d", "RB", 40.0),
        ("e", "RB", 30.0),
    ]
    rankings_df = create_rankings_df(
        spark,
        *rostered,
        ("f", "RB", 20.0),
        ("x", "QB", 100.0),
        ("y", "RB", 45.0),
        ("z", "TE", 12.0),
    )
    lineups_df = teams.select_starting_lineups(rosters_df, rankings_df)
    assert values(lineups_df, "slot", "player_name") == [
        ("FLEX", "e"),
        ("QB", "a"),
        ("RB1", "c"),
        ("RB2", "d"),
    ]
    upgrades_df = teams.find_best_upgrades(lineups_df, rosters_df, rankings_df)
    assert values(upgrades_df, "player_name", "slot", "benched_player", "ppr_gain") == [
        ("y", "FLEX", "e", 15.0)
    ]


def test_stints_span_date_gaps_and_restart_on_team_change(spark):
    club_by_day = {1: "AAA", 4: "AAA", 5: "BBB", 7: "AAA"}
    rows = [
        {"run_at": make_timestamp(day), "player_id": 1, "player_team_id": club}
        for day, club in club_by_day.items()
    ]
    stints_df = trends.compute_club_stints(
        make_input_df(spark, "football_rankings", rows)
    )
    assert values(
        stints_df, "valid_from", "valid_to", "last_seen", "team", "days_seen"
    ) == [
        (date(2024, 2, 1), date(2024, 2, 5), date(2024, 2, 4), "AAA", 2),
        (date(2024, 2, 5), date(2024, 2, 7), date(2024, 2, 5), "BBB", 1),
        (date(2024, 2, 7), None, date(2024, 2, 7), "AAA", 1),
    ]


def test_rerun_diff_reports_added_removed_and_changed_rows(spark):
    first_run = [("a", "RB", 10.0), ("b", "RB", 20.0), ("c", "RB", 30.0)]
    rerun = [
        ("a", "RB", 10.0, make_timestamp(1, 9)),
        ("b", "WR", None, make_timestamp(1, 9)),
        ("d", "RB", 40.0, make_timestamp(1, 9)),
    ]
    changes_df = trends.diff_reruns(
        create_rankings_df(
            spark, *first_run, *rerun, ("a", "RB", 99.0, make_timestamp(2))
        )
    )
    assert values(
        changes_df, "change_type", "changed_columns", "old_ppr", "new_ppr"
    ) == [
        ("added", None, None, 40.0),
        ("changed", "player_position_id,ppr_projs", 20.0, None),
        ("removed", None, 30.0, None),
    ]


def test_trade_requires_reciprocal_transfers_between_sole_owners(spark):
    pre_trade_rosters = {"Otters": "abx", "Herons": "cx", "Moles": "d"}
    rosters_df = rosters(
        spark, pre_trade_rosters, {"Otters": "cd", "Herons": "abx", "Moles": "e"}
    )
    # Add quarterbacks with 1 to 11 points. With the three traded players ranked above them, the 11th best has 4.
    other_qbs = [
        (name, "QB", float(points), make_timestamp(day))
        for points, name in enumerate("ABCDEFGHIJK", 1)
        for day in (2, 3)
    ]
    trade_day_rows = [
        ("a", "QB", 20.0, make_timestamp(2)),
        ("b", "QB", 30.0, make_timestamp(2)),
        ("c", "QB", 40.0, make_timestamp(2)),
    ]
    latest_rows = [
        ("a", "QB", 20.0, make_timestamp(3)),
        ("b", "QB", 30.0, make_timestamp(3)),
        ("c", "QB", 90.0, make_timestamp(3)),
    ]
    rankings_df = create_rankings_df(spark, *other_qbs, *trade_day_rows, *latest_rows)
    assert values(
        grade_trades(
            rosters_df, rankings_df.withColumn("half_ppr_projs", rankings_df.ppr_projs)
        )
    ) == [
        (make_timestamp(2), 1, "Herons", "Otters", ["a", "b"], ["c"], 6.0, -44.0),
        (make_timestamp(2), 1, "Otters", "Herons", ["c"], ["a", "b"], -6.0, 44.0),
    ]


def test_team_lineage_tracks_only_unambiguous_renames(spark):
    rosters_df = rosters(
        spark,
        {"Otters": "abc", "Herons": "def", "Moles": "ghi"},
        {"Seals": "abcx", "Cranes": "dey", "Voles": "ghi", "Mice": "ghi"},
        {"Seals": "z"},
        {"Otters": "z", "Herons": "def"},
    )
    columns = (
        "day(run_at)",
        "fantasy_team_name",
        "previous_name",
        "day(first_run_at)",
        "first_name",
        "renames",
    )
    assert values(
        build_team_lineage(rosters_df).filter("day(run_at) > 1").selectExpr(*columns)
    ) == [
        (2, "Cranes", None, 2, "Cranes", 0),
        (2, "Mice", None, 2, "Mice", 0),
        (2, "Seals", "Otters", 1, "Otters", 1),
        (2, "Voles", None, 2, "Voles", 0),
        (3, "Seals", "Seals", 1, "Otters", 1),
        (4, "Herons", None, 4, "Herons", 0),
        (4, "Otters", "Seals", 1, "Otters", 2),
    ]
