"""Distinct rows, first-row de-duplication and resolution of duplicate people.

"First" rows are chosen with ``min`` over a struct whose leading fields are
the order, which Spark combines map-side: a hot key (one name holding a third
of all rows) is reduced in every task before the shuffle instead of being
sorted whole in one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.text import trim_ws
from ..functions.similarity import MATCH_THRESHOLD, char_score, hometown_scores, split_hometown, tokens
from ..session import fresh_dir, stored


def distinct_dimension(rows: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """(kind, name): the distinct non-NULL values of each named column."""
    columns = columns or {"team": "team_name", "position": "position_name"}
    out = None
    for kind, col in columns.items():
        part = (rows.select(F.lit(kind).alias("kind"), F.col(col).alias("name"))
                .filter(F.col("name").isNotNull()))
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs compare equal."""
    return df.distinct()


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row per key by ``order``; rows tied on the whole order are interchangeable.

    NULL keys group together.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    if not order and not rest:
        return df.select(*keys).distinct()
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return (df.groupBy(*keys).agg(F.min(packed).alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in list(order) + rest])
            .select(*df.columns))


ROSTER_ORDER = ["year", "team_name", "ordinal", "scrape_run", "scraped_at"]


def dedup_keep_first(rows: DataFrame, key_sets: Sequence[Sequence[str]] = (
        ("player_name", "player_hometown"), ("player_name", "team_name", "position_name")),
        order: Sequence[str] = ROSTER_ORDER) -> DataFrame:
    """Keep the first row per first key set, then the first survivor per the next."""
    out = rows
    for keys in key_sets:
        out = first_per_key(out, list(keys), [c for c in order if c not in keys])
    return out


def repeated_keys(df: DataFrame, key: str = "player_name", times: int = 2) -> DataFrame:
    """Rows whose key occurs exactly ``times`` times."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == times)
    return df.join(counts.select(key), key, "left_semi")


def score_duplicate_pairs(players: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """(id_a, id_b, char_score, token_score, is_match) for names occurring exactly twice.

    A name seen exactly twice gives one pair, built by one aggregate per name
    (no self-join): id_a is the smaller id.
    """
    two = (players.groupBy("player_name")
           .agg(F.count(F.lit(1)).alias("_n"),
                F.min(F.struct("player_id", "player_hometown")).alias("a"),
                F.max(F.struct("player_id", "player_hometown")).alias("b"))
           .filter(F.col("_n") == 2))
    scores = hometown_scores(F.col("a.player_hometown"), F.col("b.player_hometown"), threshold)
    return two.select(F.col("a.player_id").alias("id_a"), F.col("b.player_id").alias("id_b"),
                      scores.alias("s")).select("id_a", "id_b", "s.char_score", "s.token_score", "s.is_match")


def fuzzy_dedup(players: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """(player_id, kept_id, survives): the later record of each matching pair maps
    to the earlier one; every other player maps to itself."""
    losers = (score_duplicate_pairs(players, threshold).filter("is_match")
              .filter(F.col("id_a") != F.col("id_b"))
              .select(F.col("id_b").alias("player_id"), F.col("id_a").alias("winner")))
    ids = players.select("player_id").distinct()
    return (ids.join(losers, "player_id", "left")
            .select("player_id", F.coalesce("winner", "player_id").alias("kept_id"))
            .withColumn("survives", F.col("kept_id") == F.col("player_id")))


def approx_distinct_per_group(df: DataFrame, group: str, items: Sequence[str],
                              rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct item tuples per group (NULL is a value)."""
    return df.groupBy(group).agg(
        F.approx_count_distinct(F.struct(*items), rsd).cast("bigint").alias("players"))


def dataset_counts(rows: DataFrame) -> DataFrame:
    """Distinct seasons, teams, positions and (name, hometown) players."""
    player = F.when(F.col("player_name").isNotNull(), F.struct("player_name", "player_hometown"))
    return rows.agg(
        F.count_distinct("year").alias("seasons"),
        F.count_distinct("team_name").alias("teams"),
        F.count_distinct("position_name").alias("positions"),
        F.count_distinct(player).alias("players"),
    ).select(*[F.col(c).cast("bigint").alias(c) for c in ("seasons", "teams", "positions", "players")])


def weight_quantiles(roster_fact: DataFrame, position_dim: DataFrame,
                     accuracy: int = 10000) -> DataFrame:
    """(position_name, n, p50, p90) of listed weights; quantiles from a mergeable sketch."""
    weights = (roster_fact.filter(F.col("weight").isNotNull()).select("position_id", "weight")
               .join(position_dim.select("position_id", "position_name"), "position_id"))
    q = F.percentile_approx("weight", [0.5, 0.9], accuracy)
    return (weights.groupBy("position_name")
            .agg(F.count("weight").alias("n"), q.alias("q"))
            .select("position_name", F.col("n").cast("bigint").alias("n"),
                    F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")))


# --- identity clusters ----------------------------------------------------

def _name_key(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def home_area(hometown: str) -> Column:
    """The state of a hometown as a text that is never NULL, as a missing state equals a missing one."""
    return F.coalesce(F.concat(F.lit("="), split_hometown(hometown)[1]), F.lit(""))


def matching_towns(towns: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """(area, town_a, town_b): the pairs of different towns of one area that match, each once.

    Each score is computed for the pairs that an exact filter leaves, so no
    matching pair is lost and not all pairs of an area are compared:

    * characters: two towns within the edit bound share a character trigram
      among the first 3*d+1 trigrams of each (prefix filter under one global
      order of trigrams, rarest first), where d bounds the edit distance a
      match allows for that town's length; their lengths differ by d at most.
      Towns of up to five characters match only when equal;
    * tokens: a token match needs the smaller token set's rarest token to
      occur in the larger set.
    """
    if threshold < MATCH_THRESHOLD:
        raise ValueError("the filters are exact only for thresholds of at least 0.8")
    towns = towns.select("area", "town", F.length("town").alias("len"), tokens(F.col("town")).alias("toks"))
    # Grams with their occurrence number, so repeated grams stay distinct.
    grams = (towns.select("area", "town", "len", F.posexplode(
                F.transform(F.sequence(F.lit(1), F.greatest(F.col("len") - 2, F.lit(1))),
                            lambda i: F.substr(F.col("town"), i, F.lit(3)))).alias("pos", "gram"))
             .filter(F.length("gram") == 3))
    grams = grams.withColumn("gram", F.concat_ws("#", "gram", F.row_number().over(
        Window.partitionBy("area", "town", "gram").orderBy("pos")).cast("string")))
    freq = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("freq"))
    d = F.ceil(F.col("len") * (1 - threshold) / threshold) - 1
    prefix = (grams.join(freq, "gram")
              .withColumn("r", F.row_number().over(Window.partitionBy("area", "town").orderBy("freq", "gram")))
              .filter(F.col("r") <= 3 * d + 1).select("area", "gram", "town", "len", d.alias("d")))
    a, b = F.col("x.town"), F.col("y.town")
    by_gram = (prefix.alias("x").join(prefix.alias("y"), ["area", "gram"])
               .filter((F.abs(F.col("x.len") - F.col("y.len")) <= F.greatest("x.d", "y.d")) & (a < b) & (char_score(a, b) > threshold))
               .select("area", a.alias("town_a"), b.alias("town_b")))

    toks = towns.select("area", "town", "toks", F.size("toks").alias("ntok"), F.explode("toks").alias("tok"))
    tfreq = toks.groupBy("tok").agg(F.count(F.lit(1)).alias("freq"))
    rarest = (toks.join(tfreq, "tok")
              .withColumn("r", F.row_number().over(Window.partitionBy("area", "town").orderBy("freq", "tok")))
              .filter(F.col("r") <= F.col("ntok") - F.floor(F.col("ntok") * threshold)))
    by_tok = (rarest.alias("x").join(toks.alias("y"), ["area", "tok"])
              .filter((F.col("x.ntok") <= F.col("y.ntok")) & (a != b)
                      & (F.size(F.array_intersect("x.toks", "y.toks")) / F.col("x.ntok") > threshold))
              .select("area", F.least(a, b).alias("town_a"), F.greatest(a, b).alias("town_b")))
    return by_gram.unionByName(by_tok).distinct()


#: Up to so many towns of one name and state are compared pair by pair.
CROWDED = 1000


def identity_links(players: DataFrame, threshold: float = MATCH_THRESHOLD, crowded: int = CROWDED) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the same-person graph.

    Nodes are player ids. Records whose name (trimmed, lower-cased) and
    hometown (town and state) are equal after normalisation share a spelling
    and are linked through it; distinct spellings of one name and state are
    linked when the hometown rule matches.

    The few towns that one name has in a state are compared directly, so the
    work grows with the players. Names with more than ``crowded`` towns in a
    state look up the matches among these towns, found once a state.
    """
    recs = stored(players.select("player_id", _name_key("player_name").alias("name_key"), home_area("player_hometown").alias("area"),
                                 split_hometown("player_hometown")[0].alias("town")), "identity-records")
    nodes = recs.select("player_id").distinct()
    usable = recs.filter(F.col("town").isNotNull() & (F.length("town") > 0))
    group, spelling = ["name_key", "area"], ["name_key", "area", "town"]
    spellings = usable.groupBy(*spelling).agg(F.min("player_id").alias("sid"))
    member_edges = (usable.join(spellings, spelling)
                    .select(F.col("player_id").alias("src"), F.col("sid").alias("dst")))
    sizes = stored(spellings.groupBy(*group).agg(F.count(F.lit(1)).alias("towns")).filter("towns > 1"), "towns-of-names")
    # Small tables with many pairs: an explicit number of partitions keeps adaptive execution from joining them in a few tasks.
    tasks = int(players.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = (spellings.join(sizes.filter(F.col("towns") <= crowded), group, "left_semi").repartition(tasks, *group)
           .withColumn("toks", tokens(F.col("town"))).withColumn("len", F.length("town"))
           .withColumn("letters", _bits(F.split("town", ""))).withColumn("words", _bits("toks")))
    match_edges = (few.alias("x").join(few.alias("y"), group)
                   .filter((F.col("x.town") < F.col("y.town")) & _towns_match(threshold))
                   .select(F.col("x.sid").alias("src"), F.col("y.sid").alias("dst")))
    many = sizes.filter(F.col("towns") > crowded)
    if not many.isEmpty():
        rest = spellings.join(many, group, "left_semi")
        matches = matching_towns(rest.select("area", "town").distinct(), threshold)
        match_edges = match_edges.unionByName(
            rest.withColumnRenamed("town", "town_a").join(matches, ["area", "town_a"])
            .select("name_key", "area", F.col("town_b").alias("town"), F.col("sid").alias("src"))
            .join(rest, spelling).select("src", F.col("sid").alias("dst")))
    return nodes, member_edges.unionByName(match_edges)


def _bits(texts: Column | str) -> Column:
    """A set of texts as 64 bits, one bit for all texts of a hash value."""
    return F.aggregate(texts, F.lit(0).cast("bigint"), lambda bits, text: bits.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(text), F.lit(64)).cast("int"))))


def _towns_match(threshold: float) -> Column:
    """Whether the towns of x and y match.

    Most pairs are ruled out by their bits: an edit changes two of a town's
    letters at most, and each token that only one town has sets one bit.
    """
    longer, fewer = F.greatest("x.len", "y.len"), F.least(F.size("x.toks"), F.size("y.toks"))
    both = F.col("x.words").bitwiseAND(F.col("y.words"))
    edits = F.bit_count(F.col("x.letters").bitwiseXOR(F.col("y.letters"))) / 2
    alone = F.least(F.bit_count(F.col("x.words").bitwiseXOR(both)), F.bit_count(F.col("y.words").bitwiseXOR(both)))
    # The bounds are a little wider than the scores, whose last digit is rounded.
    near = F.greatest(edits, F.abs(F.col("x.len") - F.col("y.len"))) <= longer * (1 - threshold) + 0.001
    by_letters = near & (char_score(F.col("x.town"), F.col("y.town")) > threshold)
    by_words = (alone <= fewer * (1 - threshold) + 0.001) & (F.size(F.array_intersect("x.toks", "y.toks")) / fewer > threshold)
    return by_letters | by_words


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, label): the smallest id reachable from each node.

    ``nodes`` has a column id, ``edges`` the columns src and dst.

    Min-label propagation with shortcutting: each round a node takes the
    smallest label among itself and its neighbours, or the label of its label
    where that is smaller, so rounds grow with the logarithm of a component's
    diameter. Only nodes with an edge take part in the rounds; every other node
    is its own component and is added at the end.

    Each round's labels are written below the session's checkpoint folder and
    read back, so plans don't grow with the rounds and a lost executor costs
    tasks of one round at most. Only the count of changed labels reaches the
    driver.
    """
    spark = nodes.sparkSession
    folder = fresh_dir(spark, "components")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    pairs = edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    # Both directions of a pair from one row; a union would find the pairs twice.
    turned = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = kept(pairs.select(F.inline(F.array(F.struct("src", "dst"), turned))).distinct(), "edges")
    labels = kept(both.groupBy("src").agg(F.min("dst").alias("near"))
                    .select(F.col("src").alias("id"), F.least("src", "near").alias("label")), "labels-0")
    rounds = 0
    while True:
        rounds += 1
        offers = (both.join(labels.withColumnRenamed("id", "src"), "src")
                  .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("offer")))
        hop = labels.select(F.col("id").alias("label"), F.col("label").alias("hop"))
        moved = kept(labels.join(offers, "id").join(hop, "label")
                       .select("id", F.least("label", "offer", "hop").alias("label"), F.col("label").alias("before")), f"labels-{rounds}")
        labels = moved.select("id", "label")
        if moved.filter(F.col("label") < F.col("before")).isEmpty():
            break
    alone = nodes.select("id").distinct().join(labels, "id", "left_anti").select("id", F.col("id").alias("label"))
    return labels.unionByName(alone)


def player_identity_clusters(players: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """(player_id, cluster_id): connected components of the same-person links,
    within each name; cluster_id is the smallest id of the cluster."""
    nodes, edges = identity_links(players, threshold)
    comps = connected_components(nodes.withColumnRenamed("player_id", "id"), edges)
    return comps.select(F.col("id").alias("player_id"), F.col("label").alias("cluster_id"))


#: A player's page; its last part but one is a number that the site gives one person in every season and team.
NUMBERED_PLAYER = r"^/[0-9]+/player/[^/]+/([0-9]+)/index\.html$"


def link_renamed_players(rows: DataFrame) -> DataFrame:
    """(player_name, player_hometown, site_number, person_number, spellings): the entries of each person, however they are spelt.

    Entries belong together if they share the site's number, or name and
    hometown, also through others. So numbers are linked that a spelling with a
    hometown has in common, each to the spelling's smallest one; the smallest
    number of a component names the person. Rows that link to another page name
    no player.
    """
    spelling, town = ["player_name", "player_hometown"], F.lower(trim_ws("player_hometown"))
    number = F.regexp_extract("url", NUMBERED_PLAYER, 1).try_cast("bigint")
    entries = (rows.filter(F.col("url").isNull() | F.col("url").rlike(NUMBERED_PLAYER))
               .select(F.lower(trim_ws("player_name")).alias("player_name"), F.when(town != "", town).alias("player_hometown"), number.alias("site_number"))
               .distinct())
    named = (entries.filter(F.col("player_hometown").isNotNull()).groupBy(*spelling).agg(F.min("site_number").alias("first")))
    numbered = entries.filter(F.col("site_number").isNotNull())
    edges = numbered.join(named, spelling).select(F.col("site_number").alias("src"), F.col("first").alias("dst"))
    people = connected_components(numbered.select(F.col("site_number").alias("id")), edges)
    found = (entries.join(named, spelling, "left").withColumn("id", F.coalesce("site_number", "first"))
             .join(people, "id", "left").select(*spelling, "site_number", F.col("label").alias("person_number")))
    counts = (found.filter(F.col("person_number").isNotNull()).select("person_number", *spelling).distinct()
              .groupBy("person_number").agg(F.count(F.lit(1)).alias("spellings")))
    return (found.join(counts, "person_number", "left")
            .select(*spelling, "site_number", "person_number", F.coalesce("spellings", F.lit(1)).alias("spellings")))
