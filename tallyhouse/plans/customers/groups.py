"""Groups of customer keys linked by shared identifiers or by ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import AS_OF
from tallyhouse.functions.money import to_cents, from_cents
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.hierarchy import roll_up_hierarchy
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.series import filter_on_dates
from tallyhouse.periods import DateLike, month_end
from tallyhouse.plans.accounts import (
    PERIOD,
    is_category,
    read_accounts,
    drop_null_customers,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.workspace import materialize

# The account ID and the account system's internal customer number.
SHARED_IDENTIFIERS = ("acct_id", "apms_cstmr_id")


def find_linked_groups(accounts: DataFrame) -> DataFrame:
    """Group customers by shared identifiers and return each customer with its group's minimum key and size.

    Customers sharing an identifier are linked to the smallest key among them rather than pairwise, so an
    identifier shared by a million customers produces only a million edges.
    """
    customer_identifiers = materialize(
        drop_null_customers(accounts)
        .select("uen", F.posexplode(F.array(*SHARED_IDENTIFIERS)).alias("kind", "id"))
        .filter("id IS NOT NULL")
        .distinct()
    )
    shared_ids = (
        customer_identifiers.groupBy("id", "kind")
        .agg(F.min("uen").alias("b"), F.count("*").alias("users"))
        .filter("users > 1")
    )
    edges = skew_join(customer_identifiers, shared_ids, ["id", "kind"], "inner").select(
        F.col("uen").alias("a"), "b"
    )

    members = materialize(connected_components(edges).withColumnRenamed("node", "uen"))
    groups = members.groupBy("component").agg(
        F.min("uen").alias("group_uen"), F.count("*").alias("group_size")
    )
    linked_customers = skew_join(members, groups, ["component"])
    return (
        customer_identifiers.select("uen")
        .distinct()
        .join(linked_customers, "uen", "left")
        .select("uen", F.coalesce("group_uen", "uen").alias("group_uen"), "group_size")
        .fillna({"group_size": 1})
    )


def compute_group_exposure(
    entities: DataFrame, accounts: DataFrame, as_of: DateLike
) -> DataFrame:
    """Return each registered entity with its ultimate parent and its credit balance including all descendants.

    Entities in or below an ownership cycle have no ultimate parent and keep only their own balance.
    """
    credit_balances = (
        filter_on_dates(accounts.filter(is_category("crd")), PERIOD, [month_end(as_of)])
        .groupBy("uen")
        .agg(F.sum(to_cents("balance")).alias("credit"))
    )
    nodes = entities.join(credit_balances, "uen", "left").select(
        "uen", "parent_uen", F.zeroifnull("credit")
    )
    return roll_up_hierarchy(nodes.toDF("node", "parent", "value")).select(
        F.col("node").alias("uen"),
        F.col("root").alias("top_uen"),
        F.col("depth").cast("int").alias("depth"),
        F.col("size").alias("tree_size"),
        from_cents("value").alias("own_crd_bal"),
        from_cents("total").alias("tree_crd_bal"),
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customer keys that ever shared an account or a customer number, directly or transitively."""
    return find_linked_groups(read_accounts(spark, data_dir))


def ultimate_parent_exposure(
    spark: SparkSession, data_dir: str, *, as_of: DateLike = AS_OF
) -> DataFrame:
    """Resolve each customer's ultimate parent and roll up credit exposure at every ownership level."""
    return compute_group_exposure(
        read_table(spark, data_dir, "legal_entities"),
        read_accounts(spark, data_dir),
        as_of,
    )
