"""Run a recognizer once per distinct phrase in a corpus and cache the results across runs."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmask.operators.pinned import ROW_ID, BucketedRows
from inkmask.operators.recognizer import Recognizer
from inkmask.operators.rows import explode_structs
from inkmask.operators.skew import lookup_join
from inkmask.sources.scratch import materialize
from inkmask.sources.tables import Table


@dataclass(frozen=True)
class PhraseTable:
    """A phrase recognizer that caches another recognizer's results in a table with one row per distinct phrase.

    Name candidates are classified without context and most are duplicates, so caching avoids nearly all calls to an
    expensive model. The trade-off is a shuffle of the phrases. The source documents are not shuffled.

    Attributes:
        path: where to persist the cache across runs. The cache contains unmasked names. Without a path, results are
            cached for a single call.
        version: an identifier that changes whenever the model's output may change. Each version is cached in its own
            ``model-<version>`` directory under ``path``, so a name missed by an older model does not stay unmasked
            under a newer one.
    """

    recognizer: Recognizer
    path: str | None = None
    version: str = ""

    def __post_init__(self) -> None:
        if self.path is not None and not re.fullmatch(r"[\w.-]+", self.version):
            raise ValueError(
                "Answers that are kept need their model's version, in letters, digits, dots and hyphens."
            )

    def answers(self, phrases_df: DataFrame) -> DataFrame:
        """Return materialized (phrase, spans) rows for the distinct phrases that have at least one span.

        ``phrases_df`` must have a single string column.
        """
        spark = phrases_df.sparkSession
        distinct_df = phrases_df.toDF("phrase").dropna().distinct()
        if self.path is None:
            return materialize(self._ask(distinct_df)).where(F.size("spans") > 0)
        cache = Table(spark, f"{self.path}/model-{self.version}")
        distinct_df = materialize(distinct_df)
        uncached_df = (
            materialize(distinct_df.join(cache.read(), "phrase", "left_anti"))
            if cache.exists()
            else distinct_df
        )
        if not (cache.exists() and uncached_df.isEmpty()):
            cache.append(self._ask(uncached_df))
        return materialize(
            cache.read()
            .where(F.size("spans") > 0)
            .join(distinct_df, "phrase", "left_semi")
        )

    def annotate(self, docs: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Delegate to the recognizer without caching, since full texts are rarely duplicated."""
        return self.recognizer.annotate(docs, text_col, output_col)

    def annotate_phrases(
        self, docs: DataFrame, phrases_col: str, output_col: str
    ) -> DataFrame:
        bucketed = BucketedRows(docs)
        padded_length = F.length("_phrase") + 1
        phrase_offset = (
            F.sum(padded_length).over(bucketed.each_row.orderBy("_place"))
            - padded_length
        ).cast("int")
        exploded_df = bucketed.table.select(
            "*", F.posexplode(phrases_col).alias("_place", "_phrase")
        )
        offsets_df = exploded_df.select(
            ROW_ID, F.col("_phrase").alias("phrase"), phrase_offset.alias("origin")
        )
        annotated_df = lookup_join(
            offsets_df,
            self.answers(exploded_df.select("_phrase")),
            "phrase",
            spread_by=ROW_ID,
        )
        spans_df = explode_structs(annotated_df, "spans", ROW_ID, "origin").withColumns(
            {
                offset_col: F.col(offset_col) + F.col("origin")
                for offset_col in ("start_char", "end_char")
            }
        )
        return bucketed.with_findings(
            spans_df, F.struct(*spans_df.drop(ROW_ID, "origin").columns), output_col
        )

    def _ask(self, phrases_df: DataFrame) -> DataFrame:
        """Repartition the phrases and run the recognizer on them.

        Phrases are small, so Spark would otherwise use only a few tasks, however expensive the model is.
        """
        repartitioned_df = phrases_df.repartition(
            phrases_df.sparkSession.sparkContext.defaultParallelism
        )
        return self.recognizer.annotate(repartitioned_df, "phrase", "spans")
