"""Hot items: sliding one-hour view counts and the top five items every five minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.functions.text import leaderboard
from eventlens.operators.ranking import top_n
from eventlens.operators.windows import sliding_counts, sliding_sums
from eventlens.sources.readers import read_behavior_log
from eventlens.sources.tables import load

VIEW = "pv"
BEHAVIORS = ("pv", "cart", "fav", "buy")
SIZE_S, SLIDE_S, TOP = 3600, 300, 5
VIEW_NAME = "behavior_events"


def views(behavior: DataFrame) -> DataFrame:
    """Page views: behaviour exactly ``'pv'``; ``'PV'`` and ``' pv'`` are other events."""
    return behavior.where(F.col("behavior") == VIEW)


def item_view_counts(behavior: DataFrame, size_s: int = SIZE_S, slide_s: int = SLIDE_S) -> DataFrame:
    """Views per item in sliding windows: ``window_start, window_end, item_id, view_count``."""
    return sliding_counts(views(behavior).select("item_id", "ts"), ["item_id"], size_s, slide_s,
                          "view_count")


def rank_items(counts: DataFrame, n: int = TOP, count_col: str = "view_count",
               key: str = "item_id", groups: tuple[str, ...] = ()) -> DataFrame:
    """Top ``n`` keys per window by count, ties broken by the smaller key."""
    ranked = top_n(counts, [*groups, "window_end"], [F.desc(count_col), F.asc(key)], n)
    return ranked.select(*groups, "window_end", F.col("rank").cast("int").alias("rank"), key, count_col)


def hot_items(behavior: DataFrame, n: int = TOP, size_s: int = SIZE_S, slide_s: int = SLIDE_S) -> DataFrame:
    """The ``n`` most viewed items of every window: ``window_end, rank, item_id, view_count``."""
    return rank_items(item_view_counts(behavior, size_s, slide_s), n)


def hot_categories(behavior: DataFrame, n: int = TOP, size_s: int = SIZE_S,
                   slide_s: int = SLIDE_S) -> DataFrame:
    """The ``n`` most viewed categories per window, by each row's own ``category_id``."""
    counts = sliding_counts(views(behavior).select("category_id", "ts"), ["category_id"],
                            size_s, slide_s, "view_count")
    return rank_items(counts, n, key="category_id")


def hot_items_by_behavior(behavior: DataFrame, n: int = TOP, size_s: int = SIZE_S,
                          slide_s: int = SLIDE_S) -> DataFrame:
    """Top ``n`` items per (behaviour, window) for the four known behaviours."""
    known = behavior.where(F.col("behavior").isin(*BEHAVIORS)).select("behavior", "item_id", "ts")
    counts = sliding_counts(known, ["behavior", "item_id"], size_s, slide_s, "event_count")
    return rank_items(counts, n, count_col="event_count", groups=("behavior",))


HOT_ITEMS_SQL = """
SELECT item_id, cnt, window_end, CAST(row_num AS BIGINT) AS row_num
FROM (
  SELECT item_id, cnt, window_end,
         row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num
  FROM (
    SELECT item_id, window.end AS window_end, count(item_id) AS cnt
    FROM {view}
    WHERE behavior = 'pv'
    GROUP BY item_id, window(ts, '{size} seconds', '{slide} seconds')
  )
)
WHERE row_num <= {n}
"""


def hot_items_sql(spark: SparkSession, behavior: DataFrame, view: str = VIEW_NAME, n: int = TOP,
                  size_s: int = SIZE_S, slide_s: int = SLIDE_S) -> DataFrame:
    """Hot items stated as one Spark SQL statement over a named view.

    The view exposes ``item_id, behavior, ts``.  Spark's ``window`` takes
    the window size first and the slide second.
    """
    behavior.select("item_id", "behavior", "ts").createOrReplaceTempView(view)
    return spark.sql(HOT_ITEMS_SQL.format(view=view, size=size_s, slide=slide_s, n=n))


def leaderboard_text(ranking: DataFrame) -> DataFrame:
    """Each window's ranking as one text block: ``window_end, text``."""
    line = F.concat(F.lit("Top"), F.col("rank").cast("string"), F.lit(": item_id="),
                    F.col("item_id").cast("string"), F.lit(" views="),
                    F.col("view_count").cast("string"))
    return leaderboard(ranking, line)


def ranking_changelog(behavior: DataFrame, cut_seq, n: int = TOP, size_s: int = SIZE_S,
                      slide_s: int = SLIDE_S) -> DataFrame:
    """Ranking rows added and removed between the log before ``cut_seq`` and the whole log.

    Both rankings come from one pass over the log: each pane carries its full
    count and its count of rows before the cut.  ``cut_seq`` is a number or a
    Column (for example a scalar subquery).
    """
    early = F.when(F.col("seq") < cut_seq, 1).otherwise(0)
    counts = sliding_sums(views(behavior), ["item_id"], size_s, slide_s,
                          {"view_count": F.lit(1), "_early": early})
    after = rank_items(counts.select("window_end", "item_id", "view_count"), n)
    before = rank_items(counts.where("_early > 0").select(
        "window_end", "item_id", F.col("_early").alias("view_count")), n)
    cols = ["is_add", "window_end", "rank", "item_id", "view_count"]
    added = after.exceptAll(before).withColumn("is_add", F.lit(True)).select(*cols)
    removed = before.exceptAll(after).withColumn("is_add", F.lit(False)).select(*cols)
    return added.unionByName(removed)


def midpoint_seq(raw: DataFrame) -> "F.Column":
    """Scalar subquery: the middle of the table's arrival-offset range."""
    return raw.select(F.floor((F.min("seq") + F.max("seq")) / 2)).scalar()


def _behavior(spark: SparkSession, folder: str) -> DataFrame:
    return read_behavior_log(load(spark, folder, "behavior_log"))


def run_item_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    return item_view_counts(_behavior(spark, folder))


def run_hot_items(spark: SparkSession, folder: str) -> DataFrame:
    return hot_items(_behavior(spark, folder))


def run_hot_items_sql(spark: SparkSession, folder: str) -> DataFrame:
    return hot_items_sql(spark, _behavior(spark, folder))


def run_leaderboard_text(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboard_text(hot_items(_behavior(spark, folder)))


def run_ranking_changelog(spark: SparkSession, folder: str) -> DataFrame:
    raw = load(spark, folder, "behavior_log")
    return ranking_changelog(read_behavior_log(raw), midpoint_seq(raw))


def run_hot_categories(spark: SparkSession, folder: str) -> DataFrame:
    return hot_categories(_behavior(spark, folder))


def run_hot_items_by_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return hot_items_by_behavior(_behavior(spark, folder))
