"""Join the card, account and client master tables to resolve cardholders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch.operators.grouping import (
    aggregate_for_skew_join,
    aggregate_by,
    union_all,
)
from cardwatch.sources.feeds import Masters

HOLDERS_VIEW = "v_clients_accounts_cards"
# Columns that identify a person in the fraud report.
PERSON_COLUMNS = ("passport_num AS passport", "full_name AS fio", "phone")

_COLUMNS = (
    "card_num",
    "account",
    "account_valid_to",
    "create_dt",
    "update_dt",
    "client",
    "concat_ws('', last_name, ' ', first_name, ' ', patronymic) AS full_name",
    "date_of_birth",
    "passport_num",
    "passport_valid_to",
    "phone",
)


def join_masters(masters: Masters, keep_orphans: bool = False) -> DataFrame:
    """Join each card to its accounts and their clients, if any. Duplicate master rows fan out.

    With `keep_orphans`, also keep accounts without a card and clients without an account. Spark can split skewed
    partitions on both sides only in an inner join, so each unmatched foreign key gets a placeholder parent row.
    """
    accounts = masters.accounts.selectExpr(
        "account AS account_id", "valid_to AS account_valid_to", "client"
    )
    clients = masters.clients.drop("create_dt", "update_dt")
    joined = masters.cards
    for children, foreign_key, parents, parent_key in (
        (masters.cards, "account", accounts, "account_id"),
        (accounts, "client", clients, "client_id"),
    ):
        # Always include a null key, since the previous join can also produce null foreign keys.
        referenced_keys = children.selectExpr(f"{foreign_key} AS {parent_key}").union(
            parents.sparkSession.sql("SELECT NULL")
        )
        valid_parents = parents.filter(f"{parent_key} IS NOT NULL")
        all_keys = union_all(
            [referenced_keys, valid_parents.selectExpr(parent_key, "true AS is_parent")]
        )
        unmatched_keys = (
            aggregate_by(all_keys, [parent_key], "count(is_parent) AS parents")
            .filter("parents = 0")
            .drop("parents")
        )
        joined = joined.join(
            union_all([valid_parents, unmatched_keys]),
            expr(f"{foreign_key} <=> {parent_key}"),
        )
        if keep_orphans:
            orphans = parents.join(
                aggregate_for_skew_join(children, foreign_key),
                expr(f"{foreign_key} = {parent_key}"),
                "left_anti",
            )
            joined = union_all([joined, orphans])
    return joined.selectExpr(*_COLUMNS)


def publish_holders_view(masters: Masters) -> DataFrame:
    """Register and return a temp view of joined cards, accounts and clients, including unmatched rows from each."""
    holders = join_masters(masters, keep_orphans=True)
    holders.createOrReplaceTempView(HOLDERS_VIEW)
    return holders
