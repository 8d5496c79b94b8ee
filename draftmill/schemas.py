"""Feed endpoints, field definitions and input table schemas."""

from collections.abc import Iterable
from dataclasses import dataclass

BASKETBALL_POSITIONS = ("pg", "sg", "sf", "pf", "c", "g", "f")
BASKETBALL_LISTS = ("overall", *BASKETBALL_POSITIONS)
BASKETBALL_ENDPOINTS = (*BASKETBALL_LISTS, "stats")
FOOTBALL_LISTS = ("qb", "rb", "wr", "te")
FOOTBALL_ENDPOINTS = (*FOOTBALL_LISTS, "league")

# Maps declared field types to Spark SQL types. A declared float is double precision (8 bytes).
SPARK_TYPES = {
    "varchar": "string",
    "float": "double",
    "integer": "int",
    "bigint": "bigint",
    "timestamp": "timestamp_ntz",
}


@dataclass(frozen=True)
class Field:
    """A feed field definition. `name` is its header in pages and files; `column` is its table column name."""

    name: str
    column: str
    data_type: str = "float"
    max_width: int | None = None

    @property
    def is_text(self) -> bool:
        return self.data_type == "varchar"

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.data_type]


def _field(name: str, data_type: str = "float", max_width: int | None = None) -> Field:
    return Field(name, name.lower(), data_type, max_width)


PROJECTION_FIELDS = (
    _field("Player", "varchar", 100),
    _field("Team", "varchar", 3),
    _field("PTS"),
    _field("REB"),
    _field("AST"),
    _field("BLK"),
    _field("STL"),
    Field("FG%", "fg_pct"),
    Field("FT%", "ft_pct"),
    Field("3PM", "fg3m"),
    _field("GP"),
    Field("MIN", "mins"),
    Field("TO", "tov"),
)

STATS_FIELDS = (
    _field("Rk", "varchar", 100),
    _field("Player", "varchar", 100),
    _field("Pos", "varchar", 100),
    _field("Age", "varchar", 2),
    _field("Tm", "varchar", 3),
    _field("G", "integer"),
    _field("GS", "integer"),
    _field("MP"),
    _field("FG"),
    _field("FGA"),
    Field("FG%", "fg_pct"),
    Field("3P", "fg3"),
    Field("3PA", "fg3a"),
    Field("3P%", "fg3_pct"),
    Field("2P", "fg2"),
    Field("2PA", "fg2a"),
    Field("2P%", "fg2_pct"),
    Field("eFG%", "efg_pct"),
    _field("FT"),
    _field("FTA"),
    Field("FT%", "ft_pct"),
    _field("ORB"),
    _field("DRB"),
    _field("TRB"),
    _field("AST"),
    _field("STL"),
    _field("BLK"),
    _field("TOV"),
    _field("PF"),
    _field("PTS"),
)

FOOTBALL_STATISTICS = (
    "passing_att",
    "passing_cmp",
    "passing_yds",
    "passing_tds",
    "passing_ints",
    "rushing_att",
    "rushing_yds",
    "rushing_tds",
    "receiving_rec",
    "receiving_yds",
    "receiving_tds",
    "misc_fl",
)

FOOTBALL_PROJECTION_FIELDS = (
    _field("player_name", "varchar", 100),
    _field("player_team_id", "varchar", 100),
    *(_field(statistic) for statistic in FOOTBALL_STATISTICS),
)

RANKING_FIELDS = (
    _field("player_id", "bigint"),
    _field("player_name", "varchar"),
    _field("player_team_id", "varchar"),
    _field("player_position_id", "varchar"),
    _field("player_bye_week", "integer"),
    _field("player_owned_avg"),
    _field("player_owned_espn"),
    _field("player_owned_yahoo"),
    _field("player_ecr_delta"),
    _field("rank_ecr", "integer"),
    _field("rank_min", "integer"),
    _field("rank_max", "integer"),
    _field("rank_ave", "varchar"),
    _field("rank_std"),
    _field("pos_rank", "varchar"),
    _field("ppr_projs"),
    _field("half_ppr_projs"),
)

ROSTER_FIELDS = (
    _field("league_id", "bigint"),
    _field("fantasy_team_name", "varchar", 100),
    _field("owner_name", "varchar", 100),
    _field("player_name", "varchar", 100),
)


def get_column_names(fields: Iterable[Field]) -> list[str]:
    """Return the table column names of the fields, in order."""
    return [field.column for field in fields]


def _to_ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"{field.column} {field.spark_type}" for field in fields)


_DELIVERY_DDL = "run_at timestamp_ntz, arrived_at timestamp_ntz"
_RAW_STATS_DDL = ", ".join(
    f"{column} string" for column in get_column_names(STATS_FIELDS)
)

TABLE_SCHEMAS = {
    "feed_pages": f"page_id bigint, {_DELIVERY_DDL}, endpoint string, url string, html string",
    "lake_files": f"file_id bigint, {_DELIVERY_DDL}, endpoint string, csv_text string",
    "league_documents": f"doc_id bigint, {_DELIVERY_DDL}, league_id bigint, json_text string",
    "page_league_documents": f"doc_id bigint, {_DELIVERY_DDL}, league_id bigint, json_text string",
    "basketball_projections": f"row_id bigint, {_DELIVERY_DDL}, endpoint string, {_to_ddl(PROJECTION_FIELDS)}",
    "basketball_stats": f"row_id bigint, {_DELIVERY_DDL}, {_to_ddl(STATS_FIELDS)}",
    "season_sheets": f"row_id bigint, season int, {_RAW_STATS_DDL}",
    "football_rankings": f"row_id bigint, {_DELIVERY_DDL}, endpoint string, {_to_ddl(RANKING_FIELDS)}",
    "football_projections": (
        f"row_id bigint, {_DELIVERY_DDL}, endpoint string, {_to_ddl(FOOTBALL_PROJECTION_FIELDS)}"
    ),
    "league_rosters": f"row_id bigint, {_DELIVERY_DDL}, {_to_ddl(ROSTER_FIELDS)}",
    "field_registry": (
        "endpoint string, field_name string, column_name string, data_type string, max_width int"
    ),
}
