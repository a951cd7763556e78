"""String features of name candidates and detected entities, used by the binary classifiers."""

from __future__ import annotations

from pyspark.sql import Column

from inkmask.functions.binding import ColumnLike, apply_sql, let_sql
from inkmask.functions.patterns import LETTER_OR_DIGIT, NOT_LETTER_OR_DIGIT

# Size of the context window searched for neighbouring words on each side of an entity.
_CONTEXT_CHARS = 40


def candidate_features(surface: ColumnLike) -> Column:
    """Extract a candidate's shape, its words, and each word's prefix and suffixes. No context is used."""
    word_features_sql = """
        transform(words, word -> transform(
            array('word=' || word, 'starts=' || left(word, 3),
                  'ends=' || right(word, 2), 'ends=' || right(word, 3), 'ends=' || right(word, 4)),
            feature -> if(word RLIKE '^[A-Z]', 'A ', 'a ') || feature))"""
    return apply_sql(
        let_sql(
            words=f"regexp_extract_all(surface, r'{LETTER_OR_DIGIT}+', 0)",
            result=f"concat(array('shape=' || {_shape_sql('surface')}, 'first=' || get(words, 0)), flatten({word_features_sql}))",
        ),
        surface=surface,
    )


def entity_features(
    text: ColumnLike, start: ColumnLike, end: ColumnLike, label: ColumnLike
) -> Column:
    """Extract an entity's shape, first and last words, and neighbouring words, each crossed with its label.

    These features help detect incorrect labels and spans that are too short or too long.
    """

    def extract_sql(source: str, pattern: str) -> str:
        return f"regexp_extract({source}, r'{pattern}', 0)"

    word_pattern = f"{NOT_LETTER_OR_DIGIT}*{LETTER_OR_DIGIT}*"
    feature_exprs = {
        "label": "''",
        "shape": "shape",
        "first": "first_word",
        "last": "last_word",
        "first ends": "right(first_word, 3)",
        "last ends": "right(last_word, 3)",
        "before": "word_before",
        "after": "word_after",
        "before ends": "right(trim(word_before), 3)",
        "after ends": "right(word_after, 3)",
        "shape before": "shape_before",
        "shape after": "shape_after",
        "left edge": "shape_before || '|' || shape",
        "right edge": "shape || '|' || shape_after",
    }
    features_sql = ", ".join(
        f"concat(label, ' {name}=', {expr})" for name, expr in feature_exprs.items()
    )
    return apply_sql(
        let_sql(
            origin=f"greatest(low - {_CONTEXT_CHARS}, 0)",
            nearby=f"substring(text, origin + 1, high + {_CONTEXT_CHARS} - origin)",
            surface="substring(nearby, low - origin + 1, high - low)",
            word_before=f"reverse({extract_sql('reverse(left(nearby, low - origin))', word_pattern)})",
            word_after=extract_sql(
                "substring(nearby, high - origin + 1)", word_pattern
            ),
            first_word=extract_sql("surface", word_pattern),
            last_word=f"reverse({extract_sql('reverse(surface)', word_pattern)})",
            shape=_shape_sql("surface"),
            shape_before=_shape_sql("word_before"),
            shape_after=_shape_sql("word_after"),
            result=f"array({features_sql})",
        ),
        text=text,
        low=start,
        high=end,
        label=label,
    )


def _shape_sql(expr: str) -> str:
    """Build SQL for the word shape of ``expr``, e.g. "Ann Lee, 42" becomes "Aa Aa, 99"."""
    for pattern, symbol in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}", "9")):
        expr = f"regexp_replace({expr}, r'{pattern}', '{symbol}')"
    return expr
