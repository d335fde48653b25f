"""Campaign targeting: retargeting audiences and media planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, when

from trailmart.functions.names import normalize_name
from trailmart.functions.shop import is_buy, is_view
from trailmart.operators.audiences import build_member_lookup
from trailmart.plans.joins import Lookup
from trailmart.plans.lineage import materialize

_PLAN_SCHEMA = (
    "place int, domain string, n_added bigint, n_reached bigint, share_reached double"
)


def undecided_shoppers(events: DataFrame, min_views: int = 2) -> DataFrame:
    """Return memberships with one retargeting audience per shop category.

    Users qualify if they viewed the category at least ``min_views`` times and have not bought from
    it since their last view.
    """
    ms = col("timestamp")
    return (
        events.na.drop(subset=["uid", "category", "timestamp"])
        .groupBy(normalize_name("category").alias("audience"), "uid")
        .agg(
            count_if(is_view()).alias("n_views"),
            F.max(when(is_view(), ms)).alias("last_view"),
            F.max(when(is_buy(), ms)).alias("last_buy"),
        )
        .filter(
            (col("n_views") >= min_views) & expr("(last_buy >= last_view) is not true")
        )
        .select("audience", "uid")
    )


def media_plan(
    visits: DataFrame, members: DataFrame, max_domains: int = 10
) -> DataFrame:
    """Select up to ``max_domains`` domains to reach an audience, using greedy maximum coverage.

    Popular domains overlap heavily, so each iteration picks the domain with the highest incremental
    reach, breaking ties by name. This guarantees at least 63% of the optimal reach. Reached members
    are removed after each pick, so the data shrinks with every iteration.
    """
    audience = build_member_lookup(members)
    user_domains = (
        audience.join_counted(visits.select("uid", "domain"), "semi")
        .drop("n")
        .distinct()
    )
    plan, n_reached = [], 0
    for rank in range(1, max_domains + 1):
        user_domains = materialize(user_domains)
        best = (
            user_domains.groupBy("domain")
            .count()
            .orderBy(desc("count"), "domain")
            .first()
        )
        if best is None:
            break
        domain, n_added = best
        n_reached += n_added
        plan.append((rank, domain, n_added, n_reached, n_reached / audience.n_rows))
        reached_users = Lookup(
            user_domains.filter(col("domain") == domain).select("uid"), "uid"
        )
        user_domains = reached_users.join(user_domains, "anti", stored=True)
    return visits.sparkSession.createDataFrame(plan, _PLAN_SCHEMA)
