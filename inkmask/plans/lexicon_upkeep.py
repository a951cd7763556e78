"""Jobs that check the lexicon against the archive and propose new terms for it."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmask.functions.matching import find_surfaces
from inkmask.functions.overlaps import span_contains, with_overlapping
from inkmask.functions.patterns import LETTER_OR_DIGIT, NAME_CANDIDATE
from inkmask.functions.spans import (
    filter_spans_by_label,
    filter_valid_spans,
    with_surfaces,
)
from inkmask.labels import PERSON, PLACE_LABELS
from inkmask.operators.detection import apply_recognizer
from inkmask.operators.lexicon import Lexicon, TermMatcher
from inkmask.operators.rows import explode_structs, with_column_evaluated_once
from inkmask.operators.skew import lookup_join
from inkmask.plans.common import build_archive_redactor, overwrite_table
from inkmask.sources.archive import read_repartitioned, read_table
from inkmask.sources.scratch import materialize

# Captures a capitalised word and the preceding word. Each match consumes one word, so captures can overlap.
_NAME_CONTEXT_PATTERN = rf"(?=({LETTER_OR_DIGIT}++:? \p{{Lu}}\p{{Ll}}{{2,}}+(?!{LETTER_OR_DIGIT}))|){LETTER_OR_DIGIT}++"


def lexicon_term_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each term's exact matches, case-insensitive matches and distinct labels.

    This reveals unused terms, conflicting labels, and terms that are also common words. A single
    case-insensitive search provides both match counts, since the exact matches are a subset of its results.
    """
    entries = read_table(spark, data_dir, "lexicon").where("term IS NOT NULL")
    terms = entries.groupBy("term").agg(F.count_distinct("label").alias("n_labels"))
    exact_counts = materialize(
        apply_recognizer(
            read_repartitioned(spark, data_dir),
            "mail_id",
            _build_all_terms_matcher(entries, ignore_case=True),
        )
        .groupBy(F.col("surface").alias("term"))
        .agg(
            F.count("*").alias("n_exact"), F.count_distinct("mail_id").alias("n_mails")
        )
    )
    lowercase_term = F.lower("term").alias("folded")
    case_insensitive_counts = exact_counts.groupBy(lowercase_term).agg(
        F.sum("n_exact").alias("n_any_case")
    )
    usage = (
        terms.join(exact_counts, "term", "left")
        .select("*", lowercase_term)
        .join(case_insensitive_counts, "folded", "left")
    )
    return usage.drop("folded").fillna(0)


def unconfirmed_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count capitalised word pairs left after full redaction, which may be names missing from the lexicon."""
    redacted = build_archive_redactor(spark, data_dir).redact(
        read_repartitioned(spark, data_dir)
    )
    candidate_text = F.explode(find_surfaces("redacted", NAME_CANDIDATE))
    candidates = redacted.select("mail_id", "mailbox", candidate_text.alias("run"))
    return (
        candidates.withColumn(
            "pair", F.regexp_extract("run", r"\A[A-Z][a-z]+ [A-Z][a-z]+", 0)
        )
        .where("pair != ''")
        .groupBy("pair")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("mail_id").alias("n_mails"),
            F.count_distinct("mailbox").alias("n_mailboxes"),
        )
    )


def learn_lexicon(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive and store lexicon entries from the hand-labelled training emails.

    Each labelled string gets its most frequent label and a reliability score: the fraction of its
    occurrences in those emails that fall within a labelled span.
    """
    training_labels = read_table(spark, data_dir, "gold_labels").where("fold = 'train'")
    name_spans = filter_valid_spans(
        "text", filter_spans_by_label("spans", [PERSON, *PLACE_LABELS])
    )
    mails = with_column_evaluated_once(
        read_repartitioned(spark, data_dir).join(training_labels, "mail_id"),
        "gold",
        name_spans,
    )
    terms = materialize(
        explode_structs(mails, with_surfaces("text", "gold"))
        .groupBy(F.col("surface").alias("term"), "label")
        .count()
        .groupBy("term")
        .agg(
            F.min_by("label", F.struct(-F.col("count"), "label")).alias("label"),
            F.sum("count").alias("n_labelled"),
        )
    )
    annotated_mails = _build_all_terms_matcher(terms).annotate(mails, "text", "found")
    is_labelled = F.exists("others", lambda gold: span_contains(gold, F.col("span")))
    usage = (
        explode_structs(
            annotated_mails, with_overlapping(F.sort_array("found"), "gold")
        )
        .groupBy(F.col("span.surface").alias("term"))
        .agg(
            F.count("*").alias("n_occurrences"),
            F.avg(is_labelled.cast("int")).alias("reliability"),
        )
    )
    return overwrite_table(
        terms.join(usage, "term", "left").fillna(0, ["n_occurrences"]), output
    )


def grow_name_lexicon(
    spark: SparkSession,
    data_dir: str,
    min_occurrences: int = 5,
    min_known_percent: int = 80,
) -> DataFrame:
    """Find name words missing from the lexicon by bootstrapping from the contexts of known names.

    A context is the word preceding a capitalised word. It is trusted once it occurs ``min_occurrences`` times
    and at least ``min_known_percent`` percent of its occurrences precede known names. Unknown words that
    follow it are then added as names, which may make more contexts trusted. ``round_no`` is the iteration
    that added a word. The emails are scanned once; the iterations use counts per context and word.
    """
    bigram = F.explode(
        F.array_remove(
            F.regexp_extract_all("text", F.lit(_NAME_CONTEXT_PATTERN), 1), ""
        )
    ).alias("sighting")
    lexicon_words = (
        read_table(spark, data_dir, "lexicon")
        .select(
            F.explode(
                F.regexp_extract_all("term", F.lit(f"{LETTER_OR_DIGIT}+"), 0)
            ).alias("word"),
            "label",
        )
        .groupBy("word")
        .agg(F.bool_or(F.col("label").eqNullSafe(PERSON)).alias("is_name"))
    )
    bigram_counts = materialize(
        read_repartitioned(spark, data_dir)
        .select(bigram)
        .groupBy("sighting")
        .agg(F.count("*").alias("n"))
        .selectExpr(
            "substring_index(sighting, ' ', 1) AS context",
            "substring_index(sighting, ' ', -1) AS word",
            "n",
        )
    )
    # Both join keys are skewed: common words have many contexts, and common contexts precede many words.
    bigrams = materialize(
        lookup_join(
            bigram_counts,
            materialize(lexicon_words),
            "word",
            spread_by="context",
            how="left",
        )
    )
    added_words = bigrams.select("word", F.lit(0).alias("round_no")).where(F.lit(False))
    for iteration in count(1):
        annotated_bigrams = lookup_join(
            bigrams, added_words, "word", spread_by="context", how="left"
        )
        n_known = F.sum(F.when(F.col("is_name") | F.isnotnull("round_no"), F.col("n")))
        is_new = F.isnull("is_name") & F.isnull("round_no")
        is_trusted = (F.sum("n") >= min_occurrences) & (
            n_known * 100 >= F.sum("n") * min_known_percent
        )
        contexts_to_expand = (
            annotated_bigrams.groupBy("context")
            .agg((is_trusted & F.bool_or(is_new)).alias("fruitful"))
            .where("fruitful")
        )
        contexts = materialize(contexts_to_expand)
        if contexts.isEmpty():
            return added_words
        new_words = (
            lookup_join(
                annotated_bigrams.where(is_new), contexts, "context", spread_by="word"
            )
            .select("word")
            .distinct()
        )
        added_words = materialize(
            added_words.union(new_words.withColumn("round_no", F.lit(iteration)))
        )


def _build_all_terms_matcher(
    terms: DataFrame, *, ignore_case: bool = False
) -> TermMatcher:
    """Build a matcher for all ``terms``, regardless of label or tier."""
    entries = terms.select("term", F.lit("TERM").alias("label"), F.lit(1).alias("tier"))
    return Lexicon(entries).matcher([1], ignore_case=ignore_case)
