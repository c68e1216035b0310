"""Position cohorts and the rate of a hand-assigned label within them.

A cohort holds the roster seasons of players at one position (quarterbacks
by default) who have statistics in any season and whose team belongs to a
conference in any season. ``rate`` is the number of true flags over the
number of players ``n``; unlabelled players count in ``n``, and a group
whose flags are all NULL has a NULL rate.

Every step is an equi-join or an algebraic aggregate (min/max/sum/count of
structs), so Spark combines partial aggregates on the map side and a hot
team or player never lands whole in one task. No table is broadcast by a
hint: Catalyst and adaptive execution do so by measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .clean import union_ragged


def flag_rate(flag: Column) -> Column:
    """True flags over all rows; NULL when every flag is NULL."""
    return F.sum(flag.cast("int")) / F.count(F.lit(1))


def weighted_mean(rate: Column, weight: Column, skip_nulls: bool = False) -> Column:
    """sum(rate * weight) / sum(weight).

    With ``skip_nulls`` rows with a NULL rate are left out with their weight;
    otherwise one NULL rate makes the result NULL.
    """
    if skip_nulls:
        return F.try_divide(F.sum(rate * weight), F.sum(F.when(rate.isNotNull(), weight)))
    return F.when(F.count(rate) == F.count(F.lit(1)), F.try_divide(F.sum(rate * weight), F.sum(weight)))


def plain_mean(rate: Column) -> Column:
    """Unweighted mean; one NULL rate makes it NULL."""
    return F.when(F.count(rate) == F.count(F.lit(1)), F.avg(rate))


def position_ids(position_dim: DataFrame, position: str) -> DataFrame:
    return position_dim.filter(F.col("position_name") == position).select("position_id").distinct()


def one_flag_per_player(player_dim: DataFrame) -> DataFrame:
    """(player_id, flag): the flag of the lowest row of each player id."""
    return (player_dim.groupBy("player_id")
            .agg(F.min(F.struct("player_name", "player_hometown", "flag")).alias("r"))
            .select("player_id", F.col("r.flag").alias("flag")))


def team_conference_by_year(membership: DataFrame) -> DataFrame:
    """(team_id, year, conference_id): the lowest conference of a team-season."""
    return membership.groupBy("team_id", "year").agg(F.min("conference_id").alias("year_conference_id"))


def team_first_conference(membership: DataFrame) -> DataFrame:
    """(team_id, first_conference_id): conference of the lowest (year, conference_id)."""
    return (membership.groupBy("team_id")
            .agg(F.min(F.struct("year", "conference_id")).alias("f"))
            .select("team_id", F.col("f.conference_id").alias("first_conference_id")))


def team_latest_conference(membership: DataFrame) -> DataFrame:
    """(team_id, conference_id): conference of the latest year, ties to the lowest id."""
    latest = F.max(F.struct(F.col("year"), (-F.col("conference_id")).alias("neg")))
    return (membership.groupBy("team_id").agg(latest.alias("l"))
            .select("team_id", (-F.col("l.neg")).alias("conference_id")))


def position_cohort(wh: dict[str, DataFrame], position: str = "QB") -> DataFrame:
    """(player_id, team_id, year, conference_id, flag), one row per roster season.

    Players must exist in the player table and have statistics in any season;
    teams must exist in the team table and have a membership in any season.
    The conference is the team's membership in that year, else its lowest
    (year, conference_id).
    """
    roster = (wh["roster_fact"]
              .join(position_ids(wh["position_dim"], position), "position_id", "left_semi")
              .select("player_id", "team_id", "year")
              .distinct())
    players_with_stats = wh["stat_fact"].select("player_id").distinct()
    teams = wh["team_dim"].select("team_id").distinct()
    flags = one_flag_per_player(wh["player_dim"])
    return (roster
            .join(players_with_stats, "player_id", "left_semi")
            .join(flags, "player_id", "inner")
            .join(teams, "team_id", "left_semi")
            .join(team_first_conference(wh["membership"]), "team_id", "inner")
            .join(team_conference_by_year(wh["membership"]), ["team_id", "year"], "left")
            .select("player_id", "team_id", "year",
                    F.coalesce("year_conference_id", "first_conference_id").alias("conference_id"),
                    "flag"))


def players_once(cohort: DataFrame) -> DataFrame:
    """(player_id, year, team_id, flag): each player on the team of their lowest (year, team_id) row."""
    return (cohort.groupBy("player_id")
            .agg(F.min(F.struct("year", "team_id", "flag")).alias("r"))
            .select("player_id", "r.year", "r.team_id", "r.flag"))


def team_rate(wh: dict[str, DataFrame], position: str = "QB", cohort: DataFrame | None = None) -> DataFrame:
    """Per team: location, latest conference, rate of the flag and player count n."""
    cohort = position_cohort(wh, position) if cohort is None else cohort
    per_team = (players_once(cohort).groupBy("team_id")
                .agg(flag_rate(F.col("flag")).alias("rate"), F.count(F.lit(1)).alias("n")))
    conference = (team_latest_conference(wh["membership"])
                  .join(wh["conference_dim"], "conference_id", "left")
                  .select("team_id", "conference_name"))
    teams = wh["team_dim"].select("team_id", "team_name", "team_city", "team_state")
    return (per_team.join(teams, "team_id", "inner")
            .join(conference, "team_id", "left")
            .select("team_id", "team_name", "team_city", "team_state", "conference_name", "rate", "n"))


def team_rate_changes(before: dict[str, DataFrame], after: dict[str, DataFrame], position: str = "QB") -> DataFrame:
    """Per team with a deleted or relabelled player: its rate and number of players before and after.

    ``after`` holds the tables with new labels and without deleted players;
    other players keep their team, so each is counted once for both.
    """
    now = one_flag_per_player(after["player_dim"]).select("player_id", F.col("flag").alias("new_flag"), F.lit(True).alias("stays"))
    players = (players_once(position_cohort(before, position)).join(now, "player_id", "left")
               .withColumn("stays", F.coalesce("stays", F.lit(False))))
    n, stay, removed = F.count(F.lit(1)), F.count_if("stays"), F.count_if(~F.col("stays"))
    relabelled = F.count_if(F.col("stays") & ~F.col("flag").eqNullSafe(F.col("new_flag")))
    teams = (players.groupBy("team_id")
             .agg(flag_rate(F.col("flag")).alias("old_rate"), n.alias("old_n"),
                  F.try_divide(F.sum(F.col("new_flag").cast("int")), stay).alias("new_rate"), stay.alias("new_n"),
                  relabelled.alias("relabelled"), removed.alias("removed"))
             .filter("relabelled + removed > 0"))
    return (teams.join(before["team_dim"].select("team_id", "team_name"), "team_id")
            .select("team_id", "team_name", "old_rate", "old_n", "new_rate", "new_n", "relabelled", "removed"))


def position_moves(wh: dict[str, DataFrame], position: str = "QB") -> DataFrame:
    """Per first season and flag of players who start at the position: how many are listed later, and how many elsewhere.

    A recruit has moved if some later season lists them, but not at the position.
    """
    positions = wh["position_dim"].groupBy("position_id").agg(F.max(F.col("position_name") == position).alias("here"))
    seasons = (wh["roster_fact"].join(positions, "position_id").groupBy("player_id", "year")
               .agg(F.coalesce(F.max("here"), F.lit(False)).alias("here")))
    players = (seasons.groupBy("player_id").agg(F.min(F.struct("year", "here")).alias("entry"), F.max("year").alias("last"),
                                                F.max(F.when(~F.col("here"), F.col("year"))).alias("last_elsewhere"))
               .filter("entry.here").join(one_flag_per_player(wh["player_dim"]), "player_id"))
    entry = F.col("entry.year")
    return (players.groupBy(entry.alias("entry_year"), "flag")
            .agg(F.count(F.lit(1)).alias("recruits"), F.count_if(F.col("last") > entry).alias("returned"),
                 F.count_if(F.col("last_elsewhere") > entry).alias("moved"))
            .withColumn("rate", F.try_divide("moved", "returned")))


def state_rate(team_rates: DataFrame) -> DataFrame:
    """Unweighted mean of team rates per team state, NULL state being one group."""
    return (team_rates.groupBy("team_state")
            .agg(plain_mean(F.col("rate")).alias("rate"), F.count(F.lit(1)).alias("teams")))


def overall_rate(team_rates: DataFrame) -> DataFrame:
    """Player-weighted mean of team rates, skipping NULL rates and their weights."""
    return (team_rates.agg(weighted_mean(F.col("rate"), F.col("n"), skip_nulls=True).alias("rate"))
            .select("rate", F.round("rate", 3).alias("rate_rounded")))


def conference_rate(team_rates: DataFrame) -> DataFrame:
    """Player-weighted mean of team rates per conference; a NULL rate propagates."""
    return (team_rates.groupBy("conference_name")
            .agg(weighted_mean(F.col("rate"), F.col("n")).alias("rate"),
                 F.sum("n").cast("bigint").alias("n")))


def conference_year_rate(wh: dict[str, DataFrame], position: str = "QB",
                         cohort: DataFrame | None = None) -> DataFrame:
    """Rate per conference and season, each player counted once per season.

    A (player, year) counts on its row with the lowest team_id, in that row's
    conference.
    """
    cohort = position_cohort(wh, position) if cohort is None else cohort
    per_season = (cohort.groupBy("player_id", "year")
                  .agg(F.min(F.struct("team_id", "conference_id", "flag")).alias("r"))
                  .select("year", F.col("r.conference_id").alias("conference_id"),
                          F.col("r.flag").alias("flag")))
    return _by_conference_and_year(per_season, wh["conference_dim"])


def _by_conference_and_year(players: DataFrame, conference_dim: DataFrame) -> DataFrame:
    return (players.join(conference_dim, "conference_id", "left")
            .groupBy("conference_name", "year")
            .agg(flag_rate(F.col("flag")).alias("rate"), F.count(F.lit(1)).alias("n")))


def starter_rate(wh: dict[str, DataFrame], position: str = "QB") -> DataFrame:
    """Rate among starters per conference and season, beside the rate among all listed players.

    A team's starter of a season has its most passing attempts, at least one;
    ties go to the lowest player id. ``listed_rate`` is that of ``conference_year_rate``.
    """
    cohort = position_cohort(wh, position)
    thrown = F.col("passing_attempts")
    attempts = (wh["stat_fact"].groupBy("player_id", "year").agg(F.max(F.when(~F.isnan(thrown), thrown)).alias("attempts"))
                .filter("attempts > 0"))
    best = F.max(F.struct("attempts", (-F.col("player_id")).alias("tie"), "conference_id", "flag"))
    starters = (cohort.join(attempts, ["player_id", "year"]).groupBy("team_id", "year").agg(best.alias("s"))
                .select("year", "s.conference_id", "s.flag"))
    listed = conference_year_rate(wh, cohort=cohort).select(
        F.col("conference_name").alias("_name"), F.col("year").alias("_year"), F.col("rate").alias("listed_rate"))
    same = F.col("conference_name").eqNullSafe(F.col("_name")) & F.col("year").eqNullSafe(F.col("_year"))
    return (_by_conference_and_year(starters, wh["conference_dim"]).join(listed, same, "left")
            .select("conference_name", "year", "rate", "n", "listed_rate"))


def yearly_rate(conference_year_rates: DataFrame) -> DataFrame:
    """Player-weighted mean across conferences per season; a NULL rate propagates."""
    return (conference_year_rates.groupBy("year")
            .agg(weighted_mean(F.col("rate"), F.col("n")).alias("rate"),
                 F.sum("n").cast("bigint").alias("n")))


def extreme_states(state_rates: DataFrame) -> DataFrame:
    """The lowest- and highest-rate states; ties go to the first state by code point."""
    rated = state_rates.filter(F.col("team_state").isNotNull() & F.col("rate").isNotNull())
    ends = rated.agg(
        F.min(F.struct(F.col("rate").alias("key"), F.col("team_state"), F.col("rate"))).alias("lowest"),
        F.min(F.struct((-F.col("rate")).alias("key"), F.col("team_state"), F.col("rate"))).alias("highest"),
    )
    rows = ends.select(F.explode(F.array(
        F.struct(F.lit("lowest").alias("which"), F.col("lowest").alias("s")),
        F.struct(F.lit("highest").alias("which"), F.col("highest").alias("s")),
    )).alias("e"))
    return (rows.filter(F.col("e.s").isNotNull())
            .select(F.col("e.which").alias("which"), F.col("e.s.team_state").alias("team_state"),
                    F.col("e.s.rate").alias("rate"), F.round("e.s.rate", 3).alias("rate_rounded")))


def complete_with_lookup(state_rates: DataFrame, codes: DataFrame) -> DataFrame:
    """Every listed state code with its state rate, NULL where no team is located."""
    rates = state_rates.filter(F.col("team_state").isNotNull()).select(
        F.col("team_state").alias("state"), "rate")
    return codes.select("state", "fips").join(rates, "state", "left").select("state", "fips", "rate")


def rank_conferences(conference_rates: DataFrame) -> DataFrame:
    """Rank by rate, lowest first; the min-max range of rates on every row.

    The input holds one row per conference, so the ranking window is small.
    """
    everything = Window.partitionBy()
    ranked = Window.partitionBy(F.col("rate").isNull()).orderBy("rate")
    return conference_rates.select(
        "conference_name", "rate",
        F.when(F.col("rate").isNotNull(), F.rank().over(ranked)).cast("int").alias("rank"),
        F.min("rate").over(everything).alias("min_rate"),
        F.max("rate").over(everything).alias("max_rate"),
    )


def top_states(wh: dict[str, DataFrame], k: int = 5, position: str = "QB",
               cohort: DataFrame | None = None) -> DataFrame:
    """The k states with the highest pooled share of flagged players, as 'flagged/n'."""
    cohort = position_cohort(wh, position) if cohort is None else cohort
    states = wh["team_dim"].select("team_id", "team_state")
    pooled = (players_once(cohort).join(states, "team_id", "inner")
              .filter(F.col("team_state").isNotNull())
              .groupBy("team_state")
              .agg(F.count_if(F.col("flag")).alias("flagged"), F.count(F.lit(1)).alias("n"),
                   F.count("flag").alias("labelled")))
    pooled = pooled.withColumn("rate", F.when(F.col("labelled") > 0, F.col("flagged") / F.col("n")))
    top = pooled.orderBy(F.desc_nulls_last("rate"), F.asc("team_state")).limit(k)
    order = Window.orderBy(F.desc_nulls_last("rate"), F.asc("team_state"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "team_state",
        F.col("flagged").cast("bigint").alias("flagged"), F.col("n").cast("bigint").alias("n"),
        "rate", F.concat_ws("/", F.col("flagged").cast("string"), F.col("n").cast("string")).alias("label"))


def trend_with_benchmark(conference_year_rates: DataFrame, yearly_rates: DataFrame,
                         outside: DataFrame | None = None, total_label: str = "Overall") -> DataFrame:
    """Stack conference-season rates, the overall season rate and an outside series.

    ``outside`` has columns (series, year, rate). Only rows with a rate stay.
    """
    parts = [
        conference_year_rates.select(F.col("conference_name").alias("series"), "year", "rate",
                                     F.col("n").cast("bigint").alias("n")),
        yearly_rates.select(F.lit(total_label).alias("series"), "year", "rate"),
    ]
    if outside is not None:
        parts.append(outside.select(F.col("series").cast("string"), F.col("year").cast("int"),
                                    F.col("rate").cast("double")))
    return select_series(union_ragged(parts), "series", drop_null="rate")


def select_series(df: DataFrame, key: str, names: list[str] | None = None,
                  drop_null: str | None = None) -> DataFrame:
    """Rows a chart needs: the named series, or the groups that have a value."""
    if names is not None:
        df = df.filter(F.col(key).isin(names))
    if drop_null is not None:
        df = df.filter(F.col(drop_null).isNotNull())
    return df


def unlabeled_worklist(wh: dict[str, DataFrame], position: str = "QB") -> DataFrame:
    """Players at the position with statistics and no label, one row each, by name.

    The team is that of the player's roster row at the position with the
    lowest (year, team_id); no conference is needed.
    """
    roster = (wh["roster_fact"]
              .join(position_ids(wh["position_dim"], position), "position_id", "left_semi")
              .join(wh["team_dim"].select("team_id").distinct(), "team_id", "left_semi")
              .join(wh["stat_fact"].select("player_id").distinct(), "player_id", "left_semi")
              .groupBy("player_id")
              .agg(F.min(F.struct("year", "team_id")).alias("r"))
              .select("player_id", F.col("r.team_id").alias("team_id")))
    players = (wh["player_dim"].groupBy("player_id")
               .agg(F.min(F.struct("player_name", "player_hometown", "flag")).alias("p"))
               .filter(F.col("p.flag").isNull())
               .select("player_id", F.col("p.player_name").alias("player_name"),
                       F.col("p.player_hometown").alias("player_hometown")))
    team_names = (wh["team_dim"].groupBy("team_id")
                  .agg(F.min("team_name").alias("team_name")))
    return (players.join(roster, "player_id", "inner")
            .join(team_names, "team_id", "inner")
            .select("player_id", "player_name", "player_hometown", "team_name",
                    F.lit(position).alias("position_name"), F.lit(None).cast("boolean").alias("flag"))
            .orderBy("player_name", "player_id"))
