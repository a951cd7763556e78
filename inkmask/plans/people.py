"""Jobs that identify the emails related to a person, to support data subject requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmask.functions.headers import extract_header_value
from inkmask.labels import PERSON
from inkmask.operators.components import connected_components
from inkmask.operators.rows import with_column_evaluated_once
from inkmask.operators.skew import salted_join
from inkmask.sources.archive import read_repartitioned, read_table


def person_mention_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mention counts and date ranges per person found by the entity model, normalizing case and whitespace."""
    normalized_name = F.trim(
        F.regexp_replace(F.lower("surface"), r"[ \t\r\n\xa0]+", " ")
    )
    mentions_per_mail = (
        read_table(spark, data_dir, "model_entities")
        .where(F.col("label") == PERSON)
        .select("mail_id", "start_char", "end_char", "surface")
        .distinct()
        .groupBy("mail_id", normalized_name.alias("person"))
        .agg(F.count("*").alias("n_mentions"))
        .where("person != ''")
    )
    return (
        salted_join(
            mentions_per_mail,
            read_table(spark, data_dir, "emails"),
            "mail_id",
            spread_by="person",
        )
        .groupBy("person")
        .agg(
            F.sum("n_mentions").alias("n_mentions"),
            F.count("*").alias("n_mails"),
            F.count_distinct("mailbox").alias("n_mailboxes"),
            F.min("received_at").cast("date").alias("first_day"),
            F.max("received_at").cast("date").alias("last_day"),
        )
    )


def link_sender_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sender's name variants and email addresses so they can be masked together.

    An email's From and X-From headers define an edge between an address and a name. Each connected
    component forms an alias group, identified by its lexicographically smallest address.
    """
    sender = F.struct(
        F.lower(extract_header_value("text", "From")).alias("address"),
        F.lower(extract_header_value("text", "X-From")).alias("name"),
    )
    # The type prefix sorts addresses before names, so the root of every component is an address.
    edges = (
        with_column_evaluated_once(
            read_repartitioned(spark, data_dir), "sender", sender
        )
        .where("sender.address != '' AND sender.name != ''")
        .selectExpr("'a' || sender.address AS address", "'n' || sender.name AS name")
        .distinct()
    )
    aliases = connected_components(edges)
    group_sizes = aliases.groupBy("root").agg(F.count("*").alias("group_size"))
    return salted_join(aliases, group_sizes, "root", spread_by="node").selectExpr(
        "if(startswith(node, 'a'), 'address', 'name') AS kind",
        "substring(node, 2) AS alias",
        "substring(root, 2) AS group_address",
        "group_size",
    )
