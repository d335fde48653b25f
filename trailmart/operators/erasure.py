"""User erasure: remove listed users from tables and audience documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    isnotnull,
    lit,
    lower,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    raise_error,
    sort_array,
    struct,
    to_json,
    trim,
    when,
    zeroifnull,
)

from trailmart.plans.joins import Lookup
from trailmart.plans.lineage import materialize

_KEY, _LISTED = "_erasure_key", "_erasure_listed"


class UserErasure:
    """Erases the users listed in a DataFrame's ``uid`` column.

    IDs are matched case-insensitively and are not trimmed. Null IDs never match.
    """

    def __init__(self, users: DataFrame):
        keys = users.select(lower("uid").alias(_KEY)).na.drop().distinct()
        self._users = Lookup(keys.withColumn(_LISTED, lit(True)), _KEY)

    def without(self, df: DataFrame, uid: Column) -> DataFrame:
        """Remove listed users from a stored table, preserving duplicates in the remaining rows."""
        keyed_df = df.withColumn(_KEY, lower(uid))
        return self._users.join(keyed_df, "left_anti", stored=True).drop(_KEY)

    def without_members(self, lines: DataFrame) -> DataFrame:
        """Remove listed users from audience documents, given as one document per ``value``.

        Documents with no listed users keep their original text. Rewritten documents keep every
        list, even one that becomes empty, and preserve the order of the remaining elements.
        """
        documents = materialize(
            lines.withColumn("document", monotonically_increasing_id())
        )
        elements = explode_audience_lists(documents)
        keyed_df = elements.select("document", lower("uid").alias(_KEY))
        affected_ids = materialize(
            self._users.join(keyed_df, stored=True).select("document").distinct()
        )

        flagged_elements = self._marked(elements.join(affected_ids, "document"))
        retained_element = when(
            col(_LISTED).isNull() & isnotnull("place"), struct("place", "uid")
        )
        uids = when(col("has_list"), sort_array(collect_list(retained_element))["uid"])
        document_keys = documents.drop("value").columns
        audience_lists = flagged_elements.groupBy(
            *document_keys, "field", "audience", "has_list"
        ).agg(uids.alias("uids"))
        fields = sort_array(collect_list(struct("field", "audience", "uids")))
        document_json = to_json(
            map_from_arrays(fields["audience"], fields["uids"])
        ).alias("value")
        rewritten = audience_lists.groupBy(*document_keys).agg(document_json)
        unchanged = documents.join(affected_ids, "document", "left_anti")
        return unchanged.unionByName(rewritten).drop("document")

    def occurs_in(self, df: DataFrame) -> bool:
        """Return whether any row's ``uid`` is listed for erasure."""
        return not self._marked(df).filter(_LISTED).isEmpty()

    def census(self, df: DataFrame) -> DataFrame:
        """Count total rows, rows to erase and users to erase (by ``uid``) per ``p_date``."""
        user_counts = df.groupBy("p_date", lower("uid").alias("uid")).count()
        return (
            self._marked(user_counts)
            .groupBy("p_date")
            .agg(
                F.sum("count").alias("n_rows"),
                zeroifnull(F.sum(when(col(_LISTED), col("count")))).alias("n_listed"),
                count(_LISTED).alias("n_users"),
            )
        )

    def _marked(self, df: DataFrame) -> DataFrame:
        return self._users.join(df.withColumn(_KEY, lower("uid")), "left")


def explode_audience_lists(lines: DataFrame) -> DataFrame:
    """Explode ``value`` into one row per list element; ``place`` is null for empty or null lists.

    A malformed audience document raises an error, since it could contain a listed user.
    """
    document = from_json("value", "map<string, array<string>>")
    parse_error = when(
        trim("value") != "", raise_error("a line is no audience document")
    )
    fields = posexplode(coalesce(document, parse_error)).alias(
        "field", "audience", "uids"
    )
    audience_lists = (
        lines.select("*", fields)
        .drop("value")
        .withColumn("has_list", isnotnull("uids"))
    )
    return audience_lists.select(
        "*", posexplode_outer("uids").alias("place", "uid")
    ).drop("uids")
