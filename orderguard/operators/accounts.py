"""User accounts that belong together because they share e-mail addresses."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderguard.session import checkpoint_root


def email_key(email: Column) -> Column:
    """An e-mail as it is compared: A-Z in lower case, without outer spaces; null if nothing is left."""
    return F.nullif(F.trim(F.translate(email, string.ascii_uppercase, string.ascii_lowercase)), F.lit(""))


def linked_accounts(accounts: DataFrame) -> DataFrame:
    """The group of every ``user_id``: the smallest id that shared e-mails lead to.

    ``accounts`` holds ``user_id`` and ``email``, with any number of rows per account.  Only
    e-mails of two or more accounts take part.  In each step an account, and the account its
    group is named for, take the smallest group found at their e-mails, and groups are
    replaced by the groups of their names.  This halves long chains instead of walking them,
    so the steps grow with the logarithm of a group's size.  The steps end once all accounts
    of every e-mail agree.
    """
    checkpoint_root(accounts.sparkSession)
    users = accounts.where("user_id is not null").select("user_id").distinct()
    links = accounts.select("user_id", email_key(F.col("email")).alias("email")).where(
        "user_id is not null and email is not null").distinct()
    shared = links.groupBy("email").agg(F.count("*").alias("n")).where("n > 1").select("email")
    links = links.join(shared, "email").checkpoint()
    groups = links.select("user_id", F.col("user_id").alias("group_id")).distinct()
    while True:
        placed = links.join(groups, "user_id")
        found = placed.groupBy("email").agg(F.min("group_id").alias("lowest"), F.max("group_id").alias("highest")).checkpoint()
        if found.where("lowest < highest").isEmpty():
            return users.join(groups, "user_id", "left").select("user_id", F.coalesce("group_id", "user_id").alias("group_id"))
        offers = placed.join(found, "email").select(F.explode(F.array("user_id", "group_id")).alias("user_id"), F.col("lowest").alias("group_id"))
        names = groups.select(F.col("user_id").alias("name"), F.col("group_id").alias("next"))
        jumps = groups.join(names, F.col("group_id") == F.col("name")).select("user_id", F.col("next").alias("group_id"))
        groups = offers.unionByName(jumps).groupBy("user_id").agg(F.min("group_id").alias("group_id")).checkpoint()


def with_group_fraud(groups: DataFrame, frauds: DataFrame) -> DataFrame:
    """Each account with its group's number of accounts, fraudulent orders and their value.

    Orders are added up per user before they meet the groups.
    """
    per_user = frauds.groupBy("user_id").agg(
        F.count("*").alias("cases"), F.sum(F.coalesce(F.col("amount"), F.lit(0)).cast("bigint")).alias("value"))
    totals = groups.join(per_user, "user_id", "left").groupBy("group_id").agg(
        F.count("*").alias("accounts"), F.coalesce(F.sum("cases"), F.lit(0)).alias("fraud_cases"),
        F.coalesce(F.sum("value"), F.lit(0)).alias("fraud_value"))
    return groups.join(totals, "group_id").select("user_id", "group_id", "accounts", "fraud_cases", "fraud_value")
