"""Select the labels to mask for each row from category flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkmask.functions.spans import label_array
from inkmask.labels import ALL_LABELS, CATEGORY_LABELS
from inkmask.operators.skew import lookup_join


def labels_from_flags() -> Column:
    """Return the labels selected by the flags ``mask_names``, ``mask_dates``, ``mask_phones`` and ``mask_address``.

    A null flag is treated as false.
    """
    return F.concat(
        *(
            F.when(F.col(f"mask_{category}"), label_array(labels)).otherwise(F.array())
            for category, labels in CATEGORY_LABELS.items()
        )
    )


def with_policy(
    df: DataFrame, policies: DataFrame, owner_col: str = "mailbox"
) -> DataFrame:
    """Add ``has_policy`` and ``labels``, which combines the owner's flagged categories with its ``extra_labels``.

    Rows without a policy default to all labels, so a missing policy never exposes data. The policies are broadcast
    if they are small enough. Otherwise the join is salted on the first column of ``df`` to handle skewed owners.
    """
    policy_labels = F.concat(labels_from_flags(), F.coalesce("extra_labels", F.array()))
    joined_df = lookup_join(
        df,
        policies.select(owner_col, policy_labels.alias("labels")),
        owner_col,
        df.columns[0],
        "left",
    )
    return joined_df.withColumns(
        {
            "has_policy": F.col("labels").isNotNull(),
            "labels": F.coalesce("labels", label_array(ALL_LABELS)),
        }
    )
