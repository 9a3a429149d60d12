"""Groups of users tied together by clicks on each other's impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.quality import click_user_mismatch
from adpulse.session import checkpoint_root


def _towards_least(links: DataFrame) -> DataFrame:
    """One round: neighbours of a user are tied to the least of them, first the later ones, then the earlier ones.

    Links run from ``later`` to ``earlier`` user ids. Users stay connected as before, and every round shortens the way to
    the least one. Neighbours are never gathered: a busy user costs a minimum and a join that can be split.
    """
    both = links.toDF("user", "other").union(links.select("earlier", "later"))
    least = both.groupBy("user").agg(F.least(F.min("other"), "user").alias("least"))
    outer = both.where(F.col("other") > F.col("user")).join(least, "user").select(F.col("other").alias("later"), F.col("least").alias("earlier"))
    nearest = outer.groupBy("later").agg(F.min("earlier").alias("least"))
    inner = outer.join(nearest, "later").where(F.col("earlier") != F.col("least")).select("earlier", "least")
    return nearest.union(inner).toDF("later", "earlier").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every user has either one link to an earlier user or only links from later ones."""
    ends = links.select(F.col("later").alias("user"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("earlier", F.lit(0), F.lit(1)))
    return ends.groupBy("user").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(F.col("up") + F.col("down") > 1).isEmpty()


def linked_user_groups(imps: DataFrame, clicks: DataFrame) -> DataFrame:
    """Users with a link, the first user of their group in code point order, and the group's size.

    Two users are linked when one clicked an impression shown to the other. Rounds are checkpointed to the shared folder,
    and their number grows with the logarithm of the longest chain.
    """
    checkpoint_root(imps.sparkSession)
    a, b = F.col("click_user_id"), F.col("impression_user_id")
    links = click_user_mismatch(imps, clicks).select(F.greatest(a, b).alias("later"), F.least(a, b).alias("earlier")).distinct().checkpoint()
    while not _settled(links):
        links = _towards_least(links).checkpoint()
    sizes = links.groupBy("earlier").agg((F.count(F.lit(1)) + 1).alias("group_users"))
    members = links.join(sizes, "earlier").select(F.col("later").alias("user_id"), F.col("earlier").alias("group_id"), "group_users")
    return members.union(sizes.select("earlier", "earlier", "group_users"))


# Reference SQL (DuckDB): every user reached from each user, by repeated steps over links.
LINKED_USER_GROUPS_SQL = """
WITH RECURSIVE m AS (
  SELECT DISTINCT c.user_id AS a, i.user_id AS b FROM ad_clicks c JOIN ad_impressions i USING (impression_id)
  WHERE c.click_id IS NOT NULL AND c.user_id <> i.user_id
), l AS (SELECT a, b FROM m UNION SELECT b, a FROM m),
r AS (SELECT a AS user_id, a AS other FROM l UNION SELECT r.user_id, l.b FROM r JOIN l ON l.a = r.other),
g AS (SELECT user_id, min(other) AS group_id FROM r GROUP BY user_id)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_users FROM g
"""
