"""Tests that each rule is either rejected or behaves the same in Python and the JVM. Test data is synthetic."""

import random
import re
import warnings

import pytest
from pyspark.sql import functions as F

from inkmask import Rule
from inkmask.functions.dialect import InvalidPattern
from inkmask.functions.engines import (
    has_engine_dependent_characters_sql,
    to_jvm_pattern,
    to_python_pattern,
    is_jvm_compatible,
    get_prefilter_literals,
)
from inkmask.functions.matching import find_spans
from inkmask.operators.rules import validate_rule
from inkmask.plans import audits, detection, redaction
from tests.support import naive
from tests.support.odd_archive import write_archive

SYNTAX = [
    *"aabbkKsS1 é😀ßİı.^$|||*+?()[]-&#{}\n",
    *r"( ( ) ) ) (?: (?: (?= (?! (?<= (?<! (?> (?i: (?-i: (?s: (?m: [^ [a-k] [^a] [\w-] [^\W\d] [😀-😎] [\s\D]".split(),
    *r"{2} {1,3} {2,} {,2} {0} *? +? ?? *+ ++ \b \b \B \d \D \s \S \w \W \A \Z \1 \n \v \. \x61 \u00e9 \012".split(),
]
PORTABLE_CHARS = "aaabbbkKsS11  \n\r\x1c\x85-&_éÉ😀😀ßẞİıiI\N{KELVIN SIGN}ſ𐐀𐐨"
ENGINE_DEPENDENT_CHARS = f"{PORTABLE_CHARS}\N{COMBINING ACUTE ACCENT}²ⓐ‿鿽\U00011f50"


def try_compile_pattern(pattern):
    with warnings.catch_warnings(action="ignore"):
        try:
            return re.compile(pattern)
        except re.error:
            return None


def find_match_spans(pattern, text):
    return [match.span() for match in pattern.finditer(text) if match[0]]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in (PORTABLE_CHARS, ENGINE_DEPENDENT_CHARS)
        for n in (1, 3, 9, 600)
    ]


@pytest.fixture(scope="module")
def judged():
    """Return validation results for random regex patterns, with and without repeated groups or lookarounds."""
    rng = random.Random(2)

    def random_fragment():
        return "".join(rng.choices(SYNTAX, k=rng.randint(1, 3)))

    templates = [
        "{}{}",
        "{}{}{}",
        "{}(?:{}){{1,3}}",
        "({}|{}){{2}}?{}",
        "(?<={}){}",
        "(?>{}|{}){}",
        "(?!{}){}",
    ]
    flags = ["", "", "(?i)", "(?m)", "(?sx)"]
    patterns = {
        rng.choice(flags)
        + rng.choice(templates).format(
            random_fragment(), random_fragment(), random_fragment()
        )
        for _ in range(20_000)
    }
    return [validate_rule(Rule("L", pattern)) for pattern in sorted(patterns)]


def test_valid_python_patterns_keep_semantics_unless_rejected_as_java_incompatible(
    judged, texts
):
    for rule, status, error in judged:
        if (reference := try_compile_pattern(rule.pattern)) is None:
            assert status == "invalid", rule.pattern
        elif status == "invalid":
            assert "Java" in error or re.search(r"\\(012|1)", rule.pattern), (
                rule.pattern,
                error,
            )
        else:
            assert status == (
                "matches_empty" if reference.fullmatch("") else "ok"
            ), rule.pattern
            translated = to_python_pattern(rule.pattern)
            assert all(
                find_match_spans(translated, text[:80])
                == find_match_spans(reference, text[:80])
                for text in texts
            ), rule.pattern


def test_jvm_compatible_rules_match_identically_in_jvm_and_python(spark, judged, texts):
    patterns = [
        rule.pattern
        for rule, status, _ in judged
        if status == "ok" and is_jvm_compatible(rule.pattern)
    ]
    assert len(patterns) > 2_000
    translations = [
        (
            pattern,
            to_jvm_pattern(pattern),
            to_jvm_pattern(pattern, spell_out_words=True),
        )
        for pattern in patterns
    ]
    patterns_df = spark.createDataFrame(
        translations, "pattern STRING, native STRING, explicit STRING"
    )
    selected_pattern_sql = (
        f"if({has_engine_dependent_characters_sql('text')}, explicit, native)"
    )
    matches_df = patterns_df.withColumn("text", F.explode(F.lit(texts))).selectExpr(
        "pattern",
        "text",
        *(
            f"regexp_replace(text, {pattern_sql}, '<$0>')"
            for pattern_sql in (selected_pattern_sql, "explicit")
        ),
    )
    for pattern, text, *marked in zip(
        *(column.to_pylist() for column in matches_df.toArrow().columns)
    ):
        assert marked == [to_python_pattern(pattern).sub(r"<\g<0>>", text)] * 2, pattern


def test_literal_prefilter_does_not_drop_matches(spark, judged, texts):
    assert get_prefilter_literals(r"\bPX[0-9]{9}") == ["PX"] and get_prefilter_literals(
        r"[0-9]+ (?:Street|St|Lane)"
    ) == ["Lane", "St"]
    assert (
        get_prefilter_literals(r"(?i)px")
        == get_prefilter_literals(r"(?:PX)?[0-9]")
        == get_prefilter_literals(r"(?!PX)\w")
        == get_prefilter_literals(r"PX|\d")
        == []
    )
    rules = [
        rule
        for rule, status, _ in judged
        if status == "ok" and get_prefilter_literals(rule.pattern)
    ]
    assert len(rules) > 1_000
    for rule in rules:
        matches = (
            match[0]
            for text in texts
            for match in to_python_pattern(rule.pattern).finditer(text[:80])
        )
        assert all(
            any(literal in match for literal in get_prefilter_literals(rule.pattern))
            for match in matches
        ), rule.pattern

    sampled_rules = random.Random(3).sample(
        [rule for rule in rules if is_jvm_compatible(rule.pattern)], 40
    )
    sampled_rules += [rule for rule in rules if not is_jvm_compatible(rule.pattern)][
        :20
    ]
    texts_df = spark.createDataFrame(
        [(text,) for text in texts], "text STRING"
    ).coalesce(1)
    for text, matches in texts_df.select(
        "text", find_spans("text", sampled_rules)
    ).collect():
        assert matches == [
            span
            for rule in sampled_rules
            for span in naive.find_regex_spans(
                try_compile_pattern(rule.pattern), text, "L"
            )
        ]


@pytest.mark.parametrize(
    ("body", "plain"),
    [
        (r"\Qa.b\E ?", r"a\.b ?"),
        (r"\x{41}", "A"),
        (r"(?<letter>\p{Lu})", "[AİΣK\N{KELVIN SIGN}]"),
        (r"(?i:k|i)", "[kK\N{KELVIN SIGN}iIİı]"),
        (r"\s\d", r"\s\d"),
        (r"(?m:.$\n^)", r"(?m:.$\n^)"),
    ],
)
def test_repeat_count_may_change_engine_but_not_matches(spark, body, plain):
    rules = [
        Rule(str(count), f"(?:{body}){{1,{count}}}") for count in (9, 99, 100, 100_000)
    ]
    assert is_jvm_compatible(rules[0].pattern) == (
        r"\p" not in body
    ) and not is_jvm_compatible(rules[-1].pattern)
    text = "a.b a.b axb AA İΣ kK\N{KELVIN SIGN}ı \x1c7 \U00011f50\nz\n"
    [[spans]] = spark.range(1).select(find_spans(F.lit(text), rules)).collect()
    assert spans and spans == [
        span
        for rule in rules
        for span in naive.find_regex_spans(f"(?:{plain})+", text, rule.label)
    ]


@pytest.mark.parametrize(
    ("pattern", "fault"),
    [
        (r"(?:[a-z&&[^x]]){1,99}", "intersection"),
        (r"(?:[a-z&&[^x]]){1,100}", "intersection"),
        (r"[[:alpha:]]", "nested class"),
        (r"(?x)[a b]", "unescaped space"),
        (r"a(?i)b", "not at the start"),
        (r"(?<=a|bc)d", "not fixed"),
        (r"\uD83D\uDE00", "no character"),
        (r"\p{Nonsense}", "unknown name"),
        (r"\h", "unknown escape"),
        (r"a{99999999999}", "number of repeats"),
        ("(" * 500 + ")" * 500, "inside one another"),
    ],
    ids=lambda value: value[:24],
)
def test_invalid_pattern_fails_fast_with_reason(spark, pattern, fault):
    result = validate_rule(Rule("L", pattern))
    assert result.status == "invalid" and fault in result.fault
    with pytest.raises(InvalidPattern, match=fault):
        find_spans("text", [result.rule])


def test_valid_rules_do_not_overflow_jvm_stack(spark):
    patterns = [
        r"[^ ]{1,90000}",
        r"[^ ]+",
        r"[^ ]{2,}?$",
        r"(?:a😀)+",
        r"(?:\w|\W){1,150}",
        r"(?:a😀){40000}",
    ]
    rules = [Rule(pattern, pattern) for pattern in patterns]
    text = "a😀" * 40_000
    [[spans]] = (
        spark.createDataFrame([(text,)], "text STRING")
        .select(find_spans("text", rules))
        .collect()
    )
    assert spans == [
        span
        for pattern in patterns
        for span in naive.find_regex_spans(pattern, text, pattern)
    ]


def test_rule_based_jobs_report_invalid_rules_and_continue(spark, tmp_path):
    patterns = [
        r"(?:\Qa.b\E ?)+",
        r"(?:\x{41})+",
        r"(?:[a-z&&[^x]]){1,99}",
        r"(?:[a-z&&[^x]]){1,100}",
    ]
    rules = [(rule_id, "EMAIL", pattern) for rule_id, pattern in enumerate(patterns)]
    folder = write_archive(
        tmp_path,
        {"emails": [(1, "box", "a", None, "a.b a.b, axb AA")], "pattern_rules": rules},
    )
    counts = sorted(
        detection.rule_hit_counts(spark, folder)
        .select("rule_id", "status", "n_kept")
        .collect()
    )
    assert counts == [(0, "ok", 1), (1, "ok", 1), (2, "invalid", 0), (3, "invalid", 0)]
    assert [row.surface for row in detection.detect_rules(spark, folder).collect()] == [
        "a.b a.b",
        "AA",
    ]
    assert (
        redaction.redact_with_custom_rules(spark, folder).first().redacted
        == "███████, axb ██"
    )
    assert audits.uncovered_identifiers(spark, folder).count() == 1
