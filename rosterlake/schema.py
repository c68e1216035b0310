"""Table layouts of the scrape snapshot and the keyed warehouse.

One ``TableSpec`` per table holds its Spark schema, surrogate key, natural
key, unique keys, NOT NULL columns, length limits and foreign keys. The
constraint checker, the loaders and the readers all work from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    surrogate_key: str | None = None
    natural_key: tuple[str, ...] = ()
    unique_keys: tuple[tuple[str, ...], ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, kind = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[kind.strip()], True))
    return T.StructType(fields)


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
}

# The statistics measures the warehouse keeps, named <family>_<suffix>.
STAT_MEASURES = [
    "passing_games", "passing_attempts", "passing_completion", "passing_yards",
    "passing_touchdown", "passing_interceptions", "passing_passer_rating",
    "rushing_games", "rushing_attempts", "rushing_yards", "rushing_touchdown",
    "receiving_rec", "receiving_yards", "receiving_touchdown",
    "tackles_solo", "tackles_total", "sacks_sacks", "scoring_points",
]

# Header aliases: a whole normalised header on the left is replaced by the
# measure suffix on the right before the caption is prefixed.
HEADER_ALIASES = {
    "g": "games",
    "tfl": "tackles_for_loss",
    "tfl_yards": "tackles_for_loss_yards",
    "att": "attempts",
    "yards_att": "yards_attempted",
    "fg": "field_goals",
    "int": "interceptions",
    "int_ret": "interceptions_returned",
    "1xp": "one_xp",
    "2xp": "two_xp",
    "rating": "passer_rating",
    "comp": "completion",
    "td": "touchdown",
}

# Roster cells by position on a roster page, left to right.
ROSTER_FIELDS = [
    "number", "player_name", "position_name", "year_in_school", "height",
    "weight", "player_hometown", "last_school",
]

SITE_PAGES = TableSpec(
    "site_pages",
    _struct("page_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string"),
    natural_key=("page_id",),
)

ROSTER_ROWS = TableSpec(
    "roster_rows",
    _struct(
        "scrape_run int, scraped_at timestamp_ntz, year int, team_name string, ordinal int, "
        "number int, player_name string, position_name string, year_in_school string, "
        "height string, weight int, player_hometown string, last_school string, url string"
    ),
)

STAT_CELLS = TableSpec(
    "stat_cells",
    _struct(
        "cell_id bigint, page_url string, scraped_at timestamp_ntz, caption string, "
        "header string, value string, cell_pos int"
    ),
    natural_key=("cell_id",),
)

LABEL_SHEET = TableSpec(
    "label_sheet",
    _struct(
        "player_id bigint, player_name string, player_hometown string, team_name string, "
        "position_name string, flag string"
    ),
)

STATE_CODES = TableSpec("state_codes", _struct("state string, fips string"), natural_key=("state",))

CONFERENCE_DIM = TableSpec(
    "conference_dim",
    _struct("conference_id bigint, conference_name string"),
    surrogate_key="conference_id",
    natural_key=("conference_name",),
    unique_keys=(("conference_name",),),
    not_null=("conference_id", "conference_name"),
    max_length={"conference_name": 64},
)

TEAM_DIM = TableSpec(
    "team_dim",
    _struct("team_id bigint, team_name string, team_city string, team_state string"),
    surrogate_key="team_id",
    natural_key=("team_name",),
    unique_keys=(("team_name",),),
    not_null=("team_id", "team_name"),
    max_length={"team_name": 128, "team_city": 128, "team_state": 4},
)

POSITION_DIM = TableSpec(
    "position_dim",
    _struct("position_id bigint, position_name string"),
    surrogate_key="position_id",
    natural_key=("position_name",),
    unique_keys=(("position_name",),),
    not_null=("position_id", "position_name"),
    max_length={"position_name": 4},
)

PLAYER_DIM = TableSpec(
    "player_dim",
    _struct("player_id bigint, player_name string, player_hometown string, flag boolean"),
    surrogate_key="player_id",
    natural_key=("player_name", "player_hometown"),
    not_null=("player_id", "player_name"),
    max_length={"player_name": 256, "player_hometown": 256},
)

MEMBERSHIP = TableSpec(
    "membership",
    _struct("team_id bigint, conference_id bigint, year int, games_won int, games_lost int"),
    natural_key=("team_id", "conference_id", "year"),
    unique_keys=(("team_id", "conference_id", "year"),),
    not_null=("team_id", "conference_id"),
    foreign_keys={"team_id": ("team_dim", "team_id"),
                  "conference_id": ("conference_dim", "conference_id")},
)

ROSTER_FACT = TableSpec(
    "roster_fact",
    _struct(
        "player_id bigint, team_id bigint, position_id bigint, year int, "
        "year_in_school string, height string, weight int"
    ),
    natural_key=("player_id", "team_id", "position_id", "year"),
    not_null=("player_id", "team_id", "position_id", "year", "year_in_school"),
    max_length={"year_in_school": 4, "height": 8},
    foreign_keys={"player_id": ("player_dim", "player_id"),
                  "team_id": ("team_dim", "team_id"),
                  "position_id": ("position_dim", "position_id")},
)

STAT_FACT = TableSpec(
    "stat_fact",
    T.StructType(
        [T.StructField("player_id", T.LongType()), T.StructField("year", T.IntegerType())]
        + [T.StructField(m, T.DoubleType()) for m in STAT_MEASURES]
    ),
    natural_key=("player_id", "year"),
    not_null=("player_id", "year"),
    foreign_keys={"player_id": ("player_dim", "player_id")},
)

DIMENSIONS = (CONFERENCE_DIM, TEAM_DIM, POSITION_DIM, PLAYER_DIM)
WAREHOUSE = (CONFERENCE_DIM, TEAM_DIM, POSITION_DIM, PLAYER_DIM, MEMBERSHIP, ROSTER_FACT, STAT_FACT)
SNAPSHOT = (SITE_PAGES, ROSTER_ROWS, STAT_CELLS, LABEL_SHEET, STATE_CODES)
SPECS = {spec.name: spec for spec in WAREHOUSE + SNAPSHOT}
