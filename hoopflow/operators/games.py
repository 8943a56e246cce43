"""Parse and validate game documents.

A game file is one JSON document: ``gameid``, ``gamedate`` and a list of
plays (``events``).  Each play has ``eventId``, ``home`` and ``visitor``
blocks (name, teamid, abbreviation, players) and ``moments``.  A moment is a
positional list ``[period, wall ms, game clock, shot clock, _, entities]``
and each entity is ``[team_id, player_id, x, y, z]``.

Every file is parsed once, in one projection, into a ``plays`` array that
already carries the parsed entity lists.  Validation and all flattening
read that array, so no document is parsed twice on the common path.  Only a
file that the typed parse rejects is parsed again (as a variant) to name
the first rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType

from hoopflow.functions.scalars import float32, game_date, whole_number
from hoopflow.operators.dimensions import PLAYER_VALUES, raw_rosters
from hoopflow.schemas import CORRUPT, ENTITIES, GAME

# Validation rules, in the order a file is checked against them.
REASONS = (
    "not_json",
    "not_object",
    "no_gameid",
    "no_gamedate",
    "no_events",
    "bad_play",
    "bad_moment",
    "bad_entity",
)

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _wrapped(body: Column) -> Column:
    """A body as the first member of an object that ends with ``end``: the
    end is only read when the body is one complete JSON value."""
    return F.concat(F.lit('{"d":'), body, F.lit(',"end":1}'))


def _envelope(document: DataType) -> StructType:
    return StructType([StructField("d", document), StructField("end", IntegerType()), StructField(CORRUPT, StringType())])


def _plays(events: Column) -> Column:
    """Plays with their position and moments whose entity lists are parsed."""

    def moment(m: Column) -> Column:
        return F.struct(
            F.coalesce(F.size(m), F.lit(-1)).alias("items"),
            F.get(m, 0).alias("period"),
            F.get(m, 1).alias("wall_ms"),
            F.get(m, 2).alias("game_clock"),
            F.get(m, 3).alias("shot_clock"),
            F.from_json(F.get(m, 5), ENTITIES).alias("entities"),
        )

    def play(e: Column, i: Column) -> Column:
        return F.struct(
            i.alias("play_index"),
            e["eventId"].alias("event_id"),
            e["home"].alias("home"),
            e["visitor"].alias("visitor"),
            F.transform(e["moments"], moment).alias("moments"),
        )

    return F.transform(events, play)


def _variant_reason(v: Column) -> Column:
    """First broken rule of a file the typed parse could not read, found on
    a variant parse ``v`` of the body (null when the body is not JSON)."""
    top = F.try_variant_get(v, "$", "map<string,variant>")
    events = F.try_variant_get(v, "$.events", "array<variant>")

    def bad_play(e: Column) -> Column:
        obj = F.try_variant_get(e, "$", "map<string,variant>")
        return (
            obj.isNull()
            | F.try_variant_get(e, "$.home", "map<string,variant>").isNull()
            | F.try_variant_get(e, "$.visitor", "map<string,variant>").isNull()
            | F.try_variant_get(e, "$.moments", "array<variant>").isNull()
        )

    def moments(e: Column) -> Column:
        return F.try_variant_get(e, "$.moments", "array<variant>")

    def bad_moment(m: Column) -> Column:
        items = F.try_variant_get(m, "$", "array<variant>")
        return items.isNull() | (F.size(items) < 6)

    def bad_entity(m: Column) -> Column:
        ents = F.try_variant_get(m, "$[5]", "array<variant>")
        return ents.isNull() | F.exists(
            ents,
            lambda en: F.coalesce(
                F.size(F.try_variant_get(en, "$", "array<variant>")) != 5, F.lit(True)
            ),
        )

    return (
        F.when(v.isNull(), "not_json")
        .when(top.isNull(), "not_object")
        .when(F.try_variant_get(v, "$.gameid", "string").isNull(), "no_gameid")
        .when(~F.map_contains_key(top, "gamedate"), "no_gamedate")
        .when(F.coalesce(F.size(events), F.lit(0)) <= 0, "no_events")
        .when(F.exists(events, bad_play), "bad_play")
        .when(F.exists(events, lambda e: F.exists(moments(e), bad_moment)), "bad_moment")
        .when(F.exists(events, lambda e: F.exists(moments(e), bad_entity)), "bad_entity")
        .otherwise("not_json")
    )


def _typed_reason(g: Column, plays: Column, body: Column) -> Column:
    """First broken rule of a file the typed parse read, or null if valid."""
    no_gamedate = g["gamedate"].isNull() & ~F.coalesce(
        F.array_contains(F.json_object_keys(body), "gamedate"), F.lit(False)
    )

    def bad_entity(m: Column) -> Column:
        return m["entities"].isNull() | F.exists(
            m["entities"], lambda en: F.coalesce(F.size(en) != 5, F.lit(True))
        )

    return (
        F.when(g["gameid"].isNull(), "no_gameid")
        .when(no_gamedate, "no_gamedate")
        .when(F.coalesce(F.size(plays), F.lit(0)) <= 0, "no_events")
        .when(
            F.exists(
                plays,
                lambda p: p["home"].isNull() | p["visitor"].isNull() | p["moments"].isNull(),
            ),
            "bad_play",
        )
        .when(F.exists(plays, lambda p: F.exists(p["moments"], lambda m: m["items"] < 6)), "bad_moment")
        .when(F.exists(plays, lambda p: F.exists(p["moments"], bad_entity)), "bad_entity")
    )


def parse_games(files: DataFrame) -> DataFrame:
    """One row per file: the file's own columns, ``game_id``,
    ``game_date_text``, ``game_date``, ``plays`` and ``reason`` (null for a
    valid game document, else the first rule it breaks).

    The parse and the nested ``plays`` array are computed in projections, and
    the per-file result is emitted through a one-element ``inline``.  A filter
    on ``reason`` then stops at that generator instead of being pushed below
    it, which would re-run the JSON parse once per reference.
    """
    keep = [c for c in files.columns if c != "body"]
    read = F.from_json(_wrapped(F.col("body")), _envelope(GAME), _PARSE_OPTIONS)
    whole = F.col("_e.d").isNotNull() & F.col(f"_e.{CORRUPT}").isNull() & (F.col("_e.end") == 1)
    typed_ok = F.coalesce(F.col("_ok"), F.lit(False))
    variant = F.try_parse_json(_wrapped(F.col("body")))
    parsed = (
        files.select(*keep, "body", read.alias("_e"))
        .select(*keep, "body", F.col("_e.d").alias("_g"), whole.alias("_ok"))
        .select(
            *keep,
            "body",
            "_g",
            "_ok",
            _plays(F.col("_g.events")).alias("_plays"),
            F.when(~typed_ok, variant).alias("_w"),
        )
        .withColumn("_v", F.when(F.try_variant_get("_w", "$.end", "int") == 1, F.try_variant_get("_w", "$.d", "variant")))
    )
    reason = F.when(
        typed_ok, _typed_reason(F.col("_g"), F.col("_plays"), F.col("body"))
    ).otherwise(_variant_reason(F.col("_v")))
    record = F.struct(
        F.coalesce(
            F.col("_g.gameid"), F.try_variant_get(F.col("_v"), "$.gameid", "string")
        ).alias("game_id"),
        F.col("_g.gamedate").alias("game_date_text"),
        game_date(F.col("_g.gamedate")).alias("game_date"),
        F.col("_plays").alias("plays"),
        reason.alias("reason"),
    )
    return parsed.select(*keep, "body", F.inline(F.array(record)))


def valid_games(parsed: DataFrame) -> DataFrame:
    """Parsed files that are valid game documents, without their bodies."""
    return parsed.filter(F.col("reason").isNull()).drop("body", "reason")


def quarantined(parsed: DataFrame) -> DataFrame:
    """Parsed files that break a rule, with the reason and the body."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "path",
        "member",
        "modified",
        "reason",
        F.when(F.col("reason").isin("not_json", "not_object"), F.lit(None).cast("string"))
        .otherwise(F.col("game_id"))
        .alias("game_id"),
        "body",
    )


def game_headers(files: DataFrame) -> DataFrame:
    """Every file's header: path, game_id, game_date_text, plays (the
    ``events`` list's length, zero allowed) and ``reason``, null when the body
    is one JSON object with a text ``gameid``, a text ``gamedate`` and an
    ``events`` list, else the first of these that fails (``not_json``,
    ``not_object``, ``no_gameid``, ``no_gamedate``, ``no_events``).  A file
    whose plays have an unexpected shape still reports its header, and a file
    of any size is read."""
    read = F.from_json(_wrapped(F.col("body")), _envelope(StringType()), _PARSE_OPTIONS)
    whole = F.when((F.col("_e.end") == 1) & F.col(f"_e.{CORRUPT}").isNull(), F.coalesce("_e.d", F.lit("null")))

    def text(name: str) -> Column:
        return F.when(F.schema_of_variant(f"_h.{name}") == "STRING", F.try_variant_get(f"_h.{name}", "$", "string"))

    header = (
        files.select("path", read.alias("_e"))
        .select("path", whole.alias("_d"))
        .select("path", "_d", F.from_json("_d", "gameid variant, gamedate variant, events array<string>").alias("_h"))
        .select("path", "_d", text("gameid").alias("game_id"), text("gamedate").alias("game_date_text"), F.size("_h.events").alias("_plays"))
    )
    reason = (
        F.when(F.col("_d").isNull(), "not_json")
        .when(~F.col("_d").startswith("{"), "not_object")
        .when(F.col("game_id").isNull(), "no_gameid")
        .when(F.col("game_date_text").isNull(), "no_gamedate")
        .when(F.coalesce(F.col("_plays"), F.lit(-1)) < 0, "no_events")
    )
    return header.select(
        "path", "game_id", "game_date_text", F.col("_plays").cast("int").alias("plays"), reason.alias("reason")
    )


def _loss_counts(df: DataFrame, table_name: str, cells: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Unpivot ``{column: (raw, typed)}`` and count, per column, the raw
    values present and those the typed column lost."""
    arr = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                raw.isNotNull().cast("long").alias("present"),
                (raw.isNotNull() & typed.isNull()).cast("long").alias("lost"),
            )
            for name, (raw, typed) in cells.items()
        ]
    )
    counted = df.select(F.inline(arr)).groupBy("column_name").agg(
        F.sum("present").alias("raw_values"), F.sum("lost").alias("lost")
    )
    order = F.array(*[F.lit(n) for n in cells])
    # Columns that never occur (no rows at all) still get a zero row.
    names = df.sparkSession.range(1).select(F.posexplode(order).alias("_pos", "column_name"))
    return names.join(counted, "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.coalesce("raw_values", F.lit(0)).cast("long").alias("raw_values"),
        F.coalesce("lost", F.lit(0)).cast("long").alias("lost"),
    )


def cast_losses(valid: DataFrame) -> DataFrame:
    """Per stored table and column: how many output rows carry a raw value
    (present and not JSON null) and how many of those the column's type
    cannot hold.  Raw values are taken by position, as the loaders take
    them; each table's rows are counted in one pass with a partial
    aggregate, so only one row per column leaves each task."""
    ents = (
        valid.select("game_id", "game_date_text", F.explode("plays").alias("p"))
        .select("game_id", "game_date_text", F.col("p.event_id").alias("event_id"), F.explode("p.moments").alias("m"))
        .select("game_id", "game_date_text", "event_id", "m.period", "m.game_clock", "m.shot_clock", F.explode("m.entities").alias("e"))
    )
    item = [F.get("e", i) for i in range(5)]
    location = _loss_counts(
        ents,
        "location_data",
        {
            "team_id": (item[0], whole_number(item[0])),
            "player_id": (item[1], whole_number(item[1])),
            "location_x": (item[2], float32(item[2])),
            "location_y": (item[3], float32(item[3])),
            "location_z": (item[4], float32(item[4])),
            "game_clock": (F.col("game_clock"), float32(F.col("game_clock"))),
            "shot_clock": (F.col("shot_clock"), float32(F.col("shot_clock"))),
            "period": (F.col("period"), whole_number(F.col("period"), "int")),
            "game_id": (F.col("game_id"), F.col("game_id")),
            "event_id": (F.col("event_id"), F.col("event_id")),
            "game_date": (F.col("game_date_text"), game_date(F.col("game_date_text"))),
        },
    )
    roster = raw_rosters(valid, ("game_date_text",))
    raw = {n: F.col(f"raw_{n}") for n in PLAYER_VALUES}
    players = _loss_counts(
        roster,
        "players_data",
        {
            "last_name": (raw["last_name"], raw["last_name"]),
            "first_name": (raw["first_name"], raw["first_name"]),
            "player_id": (raw["player_id"], whole_number(raw["player_id"])),
            "jersey_number": (raw["jersey_number"], raw["jersey_number"]),
            "position": (raw["position"], raw["position"]),
            "game_id": (F.col("game_id"), F.col("game_id")),
            "team_id": (F.col("raw_team_id"), whole_number(F.col("raw_team_id")).cast("string")),
            "game_date": (F.col("game_date_text"), F.col("game_date")),
        },
    )
    home, visitor = F.get(F.col("plays"), 0)["home"], F.get(F.col("plays"), 0)["visitor"]
    teams = _loss_counts(
        valid,
        "team_data",
        {
            "home_team_name": (home["name"], home["name"]),
            "home_team_abbreviation": (home["abbreviation"], home["abbreviation"]),
            "home_team_id": (home["teamid"], whole_number(home["teamid"])),
            "visitant_team_name": (visitor["name"], visitor["name"]),
            "visitant_team_abbreviation": (visitor["abbreviation"], visitor["abbreviation"]),
            "visitant_team_id": (visitor["teamid"], whole_number(visitor["teamid"])),
            "game_id": (F.col("game_id"), F.col("game_id")),
            "game_date": (F.col("game_date_text"), F.col("game_date")),
        },
    )
    return location.unionByName(players).unionByName(teams)
