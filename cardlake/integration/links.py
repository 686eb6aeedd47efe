"""Graph analysis of processor cards: linked customer groups and card replacement chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by

from cardlake.operators.graphs import connected_components, trace_to_roots
from cardlake.operators.joins import lookup_join
from cardlake.sources.scratch import materialize


def find_customer_groups(cards: DataFrame) -> DataFrame:
    """Group cardholders into connected components by shared card id, using the minimum customer id as group id.

    Each holder is linked to the card's minimum customer id, which needs one edge per holder rather than per pair.
    """
    cardholders = materialize(
        cards.select("card_id", "customer_id").dropna().distinct()
    )
    shared_cards = (
        cardholders.groupBy("card_id")
        .agg(F.min("customer_id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = lookup_join(cardholders, shared_cards, ["card_id"]).select(
        "customer_id", "first_holder"
    )
    non_root_members = connected_components(edges).toDF("customer_id", "group_id")
    sizes = non_root_members.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members = lookup_join(non_root_members, sizes, ["group_id"]).unionByName(
        sizes.withColumn("customer_id", col("group_id"))
    )
    return (
        cardholders.select("customer_id")
        .distinct()
        .join(members, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def resolve_replacement_chains(
    notices: DataFrame, issued_cards: DataFrame
) -> DataFrame:
    """Return each reissued card's original card, replacement count and the original's earliest issue date.

    The latest notice naming a predecessor takes precedence. Chains that reach a cycle are flagged ``in_loop``.
    """
    predecessors = (
        notices.dropna(subset=["replaces_card_id"])
        .groupBy("card_id")
        .agg(max_by("replaces_card_id", "update_id").alias("predecessor"))
    )
    issue_dates = issued_cards.groupBy(col("card_id").alias("root")).agg(
        F.min("issue_date").alias("issued")
    )
    return lookup_join(
        trace_to_roots(predecessors), issue_dates, ["root"], "left"
    ).select(
        col("node").alias("card_id"),
        col("root").alias("original_card_id"),
        col("steps").alias("replacements"),
        col("issued").alias("original_issue_date"),
        col("root").isNull().alias("in_loop"),
    )
