"""Whether conferences differ by more than chance, and by more than where and when their players come from.

Spark reduces the players to one row per group; what is fitted or drawn from
these rows is small: their number is bounded by conferences, seasons and home
states, never by players.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_ws
from .cohort import players_once, position_cohort, team_latest_conference

#: How often the flags are dealt out anew; the error of the chance stays under 0.005 in all but one of 100,000 runs.
DEALS, DEALS_AT_ONCE = 200_000, 10_000


def labelled_players(wh: dict[str, DataFrame], position: str = "QB") -> DataFrame:
    """(conference_name, year, state, flag) of each labelled player, counted once for their first team and season.

    state is the part of the hometown after its last comma, NULL if there is none.
    """
    town = F.col("home.player_hometown")
    state = F.when(F.instr(town, ",") > 0, F.upper(trim_ws(F.substring_index(town, ",", -1))))
    homes = (wh["player_dim"].groupBy("player_id").agg(F.min(F.struct("player_name", "player_hometown", "flag")).alias("home"))
             .select("player_id", F.when(state != "", state).alias("state")))
    conferences = team_latest_conference(wh["membership"]).join(wh["conference_dim"], "conference_id", "left").select("team_id", "conference_name")
    return (players_once(position_cohort(wh, position)).filter(F.col("flag").isNotNull())
            .join(homes, "player_id").join(conferences, "team_id", "left").select("conference_name", "year", "state", "flag"))


def fit_effects(codes: np.ndarray, n: np.ndarray, flagged: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """A constant and the effects of each column's codes on the log-odds of a flag, each effect drawn to zero.

    Minimises the negative log-likelihood plus half the sum of the squared
    effects by Newton steps. Row i stands for n[i] players.
    """
    sizes = codes.max(axis=0) + 1
    columns = np.concatenate([[1], 1 + np.cumsum(sizes)])
    x = np.zeros((len(codes), columns[-1]))
    x[:, 0] = 1
    for i, first in enumerate(columns[:-1]):
        x[np.arange(len(codes)), first + codes[:, i]] = 1
    drawn = np.append(0.0, np.ones(columns[-1] - 1))
    theta = np.zeros(columns[-1])

    def loss(theta: np.ndarray) -> float:
        score = x @ theta
        return float(n @ np.logaddexp(0, score) - flagged @ score + (drawn * theta**2).sum() / 2)

    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ theta))
        slope = x.T @ (n * p - flagged) + drawn * theta
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + np.diag(drawn), slope)
        size = 1.0
        while loss(theta - size * step) > loss(theta) and size > 1e-8:
            size /= 2
        theta -= size * step
        if np.abs(step).max() < 1e-12:
            break
    return theta[0], [theta[a:b] for a, b in zip(columns[:-1], columns[1:])]


def adjusted_rates(players: DataFrame) -> DataFrame:
    """(conference_name, n, rate, adjusted_rate): adjusted for season and home state.

    adjusted_rate is the mean, over all players, of their modelled chance of a
    flag if all were in the conference; it is the rate itself if all flags are equal.
    """
    groups = players.groupBy("conference_name", "year", "state").agg(F.count(F.lit(1)).alias("n"), F.count_if("flag").alias("flagged")).collect()
    names = {row["conference_name"]: None for row in groups}
    rows = []
    if groups:
        places = [{value: i for i, value in enumerate(dict.fromkeys(row[column] for row in groups))} for column in ("conference_name", "year", "state")]
        codes = np.array([[places[i][row[i]] for i in range(3)] for row in groups])
        n, flagged = (np.array([row[column] for row in groups], float) for column in ("n", "flagged"))
        mixed = 0 < flagged.sum() < n.sum()
        constant, (conferences, years, states) = fit_effects(codes, n, flagged) if mixed else (0.0, [np.zeros(1)] * 3)
        for name in names:
            own = codes[:, 0] == places[0][name]
            rate = flagged[own].sum() / n[own].sum()
            score = constant + conferences[places[0][name]] + years[codes[:, 1]] + states[codes[:, 2]] if mixed else None
            adjusted = np.average(1 / (1 + np.exp(-score)), weights=n) if mixed else rate
            rows.append((name, int(n[own].sum()), float(rate), float(adjusted)))
    return players.sparkSession.createDataFrame(rows, "conference_name string, n bigint, rate double, adjusted_rate double")


def gap_test(players: DataFrame) -> DataFrame:
    """(conferences, players, gap, chance): the range between the conferences' rates, and how likely chance makes one as wide.

    Chance deals the same flags out anew among all players, who stay in their
    conferences. Each deal only needs each conference's number of flags.
    """
    groups = players.groupBy("conference_name").agg(F.count(F.lit(1)).alias("n"), F.count_if("flag").alias("flagged")).collect()
    spark, schema = players.sparkSession, "conferences bigint, players bigint, gap double, chance double"
    if not groups:
        return spark.createDataFrame([(0, 0, None, None)], schema)
    n, flagged = (np.array([row[column] for row in groups]) for column in ("n", "flagged"))
    gap = float(np.ptp(flagged / n))
    if gap < 1e-9:
        return spark.createDataFrame([(len(n), int(n.sum()), gap if len(n) > 1 else 0.0, 1.0)], schema)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for seed in batch["id"]:
                dealt = np.random.default_rng(seed).multivariate_hypergeometric(n, flagged.sum(), DEALS_AT_ONCE, method="marginals")
                yield pd.DataFrame({"wide": [int((np.ptp(dealt / n, axis=1) >= gap - 1e-9).sum())]})

    return (spark.range(DEALS // DEALS_AT_ONCE).mapInPandas(deal, "wide bigint")
            .agg(F.lit(len(n)).cast("bigint").alias("conferences"), F.lit(int(n.sum())).alias("players"), F.lit(gap).alias("gap"),
                 (F.sum("wide") / DEALS).alias("chance"))
            .select("conferences", F.col("players").cast("bigint"), "gap", "chance"))
