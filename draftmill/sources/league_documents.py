"""Parse stored JSON responses from the football league service."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    explode,
    from_json,
    get,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from draftmill.functions.labels import unwrap_roster_entry

LEAGUE_FIELDS = (
    "teams: array<struct<team_name: string, owner_name: string, roster: array<string>>>"
)

# Spark's JSON parsers stop after the first value and ignore trailing content. To detect it, the text is wrapped
# in a three-element array between two sentinels. Each sentinel holds a hash of the text, which the text itself
# cannot contain, so anything other than exactly one JSON value either fails to parse or displaces a sentinel.
_ENVELOPE_FIELDS = f"sealed: array<struct<seal: string, {LEAGUE_FIELDS}>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Replace `json_text` with the parsed `teams` and a `problem` code, null if the document has a roster entry.

    The codes are `no_text`, `invalid_json` (including truncated JSON) and `no_rosters`.
    """
    text_hash = xxhash64("json_text").cast("string")
    sentinel = to_json(struct(text_hash.alias("seal")))
    wrapped_json = concat(
        lit('{"sealed": ['),
        sentinel,
        lit(","),
        "json_text",
        lit(","),
        sentinel,
        lit("]}"),
    )
    strict_result = from_json(
        wrapped_json,
        f"struct<{_ENVELOPE_FIELDS}, misfit: string>",
        _STRICT_JSON_OPTIONS,
    )
    # Reparse only corrupt records, to distinguish malformed JSON from a field type mismatch.
    lenient_result = try_variant_get(
        try_parse_json("declared.misfit"), "$", f"struct<{_ENVELOPE_FIELDS}>"
    )
    envelope = when(
        col("declared.misfit").isNull(), col("declared").dropFields("misfit")
    )

    # Exploding a single-element array stops Catalyst from repeating the parse in every downstream filter.
    parsed_df = documents_df.withColumn("declared", explode(array(strict_result)))
    parsed_df = parsed_df.withColumn("envelope", envelope.otherwise(lenient_result))
    first, league, last = (get("envelope.sealed", idx) for idx in range(3))
    is_valid_json = coalesce(
        (size("envelope.sealed") == 3)
        & (first.seal == text_hash)
        & (last.seal == text_hash),
        lit(False),
    )
    teams = when(is_valid_json, league.teams)
    problem = (
        when(col("json_text").isNull(), "no_text")
        .when(~is_valid_json, "invalid_json")
        .when(exists(teams, lambda team: size(team["roster"]) > 0), None)
        .otherwise("no_rosters")
    )
    return parsed_df.withColumns({"teams": teams, "problem": problem}).drop(
        "json_text", "declared", "envelope"
    )


def get_invalid_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed documents that produce no roster rows, each with its `problem` code."""
    return parsed_df.filter(col("problem").isNotNull()).select(
        "doc_id", "run_at", "league_id", "problem"
    )


def explode_rosters(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed documents into one row per team and roster entry, with the team and slot indexes."""
    document_columns = ["doc_id", "run_at", "league_id"]
    teams_df = parsed_df.select(
        *document_columns, posexplode("teams").alias("team_idx", "team")
    )
    entries_df = teams_df.select(*document_columns, "team_idx", "team.*").select(
        "*", posexplode("roster").alias("slot_idx", "entry")
    )
    return entries_df.select(
        "doc_id",
        "team_idx",
        "slot_idx",
        "run_at",
        "league_id",
        col("team_name").alias("fantasy_team_name"),
        "owner_name",
        unwrap_roster_entry("entry").alias("player_name"),
    )


def build_league_feed(parsed_df: DataFrame) -> DataFrame:
    """Return the roster rows tagged with the `league` endpoint, ready to land alongside the scraped feeds."""
    return explode_rosters(parsed_df).withColumn("endpoint", lit("league"))
