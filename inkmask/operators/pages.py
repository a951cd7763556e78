"""Join character ranges, one per row, with only the page of document text that contains them.

Joining the full text to every range would make the cost quadratic in the document length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmask.functions.binding import apply_sql, let_sql
from inkmask.functions.spans import substrings_sql

# Characters of context before and after a range that its page is guaranteed to include.
PAGE_MARGIN = 64
_PAGE_SIZE = 4096


def with_pages(
    ranges: DataFrame,
    docs: DataFrame,
    join_key: str,
    how: str = "inner",
    text_col: str = "text",
) -> DataFrame:
    """Add ``page`` (the text around each range), its offset ``page_start``, and the document's ``text_length``.

    A page starts every few thousand characters and extends through the following page. The first page holds the
    full text and is the fallback for ranges that fit no other page. A range matches no page if its document's
    text is null, and may match none if it starts past the end of the text.
    """
    later_pages = let_sql(
        bounds=f"""
            transform(sequence({_PAGE_SIZE}, n - 1, {_PAGE_SIZE}), low ->
                named_struct('start_char', low - {PAGE_MARGIN}, 'end_char', low + {2 * _PAGE_SIZE + PAGE_MARGIN}))""",
        result=substrings_sql("text", "bounds"),
    )
    all_pages = apply_sql(
        f"array(text) || if(n > {_PAGE_SIZE}, {later_pages}, array())",
        text=text_col,
        n="text_length",
    )
    pages_df = (
        docs.where(F.col(text_col).isNotNull())
        .withColumn("text_length", F.length(text_col))
        .select(
            join_key, "text_length", F.posexplode(all_pages).alias("_page_no", "page")
        )
        .withColumn(
            "page_start",
            F.greatest(F.col("_page_no") * _PAGE_SIZE - PAGE_MARGIN, F.lit(0)),
        )
    )
    fits_in_page = f"start_char >= 0 AND bigint(end_char) - start_char <= {_PAGE_SIZE}"
    paged_ranges_df = ranges.withColumn(
        "_page_no", F.expr(f"if({fits_in_page}, int(start_char DIV {_PAGE_SIZE}), 0)")
    )
    return paged_ranges_df.join(
        pages_df.hint("merge"), [join_key, "_page_no"], how
    ).drop("_page_no")
