"""Tests for chat formatting and parsing. All conversations are synthetic."""

from dataclasses import replace
from hashlib import sha256
from itertools import product

import pyarrow.parquet as pq
import pytest

from inkmask.llm.chat import digest_chats, format_chats
from inkmask.llm.chat_template import INSTRUCT_TEMPLATE, START, ChatTemplate, TurnFormat
from tests.llm.corpora import collect_multiset, get_executed_plan, with_clashing_columns

ROLES = ["user", "assistant", "system", "tool"]
MARKERS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[SYS]",
    "[ROLE]",
    "[TEXT]",
    "[/ROLE]",
]
# With this template, a trailing newline in the text would make the closing marker match too early.
PARAGRAPH_TEMPLATE = replace(
    INSTRUCT_TEMPLATE, formats={role: TurnFormat(f"{role}:", "\n\n") for role in ROLES}
)


def make_turns_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(
            rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
        )
    )


def make_dialogue(conv_id, *roles):
    return [(conv_id, turn, role, f"text {turn}") for turn, role in enumerate(roles)]


def compute_digests(turns):
    full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    loss_text = "".join(text or "" for _, role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(full_text.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


@pytest.mark.parametrize("template", [INSTRUCT_TEMPLATE, PARAGRAPH_TEMPLATE])
def test_turns_with_embedded_markers_round_trip(spark, template):
    parts = [*MARKERS, "\\", "[", "<", "/s>", "INST]", "\n", "é", "user:", ""]
    adversarial_texts = sorted(
        set(map("".join, product(parts, parts, ["", "\\", "\n", "[", "</s>"])))
    )
    turns = [(ROLES[n % 4], text) for n, text in enumerate(adversarial_texts)] + list(
        zip(adversarial_texts, reversed(adversarial_texts))
    )
    formatted_df = format_chats(
        make_turns_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)]), template
    )
    rendered = "".join(
        text
        for row in formatted_df.orderBy("position").collect()
        for text, _ in row.segments
    )
    for chunk_size in (3, len(rendered)):
        assert (
            list(
                template.read(
                    rendered[start : start + chunk_size]
                    for start in range(0, len(rendered), chunk_size)
                )
            )
            == turns
        )
    assert not any(
        operator in get_executed_plan(formatted_df) for operator in ("Python", "Arrow")
    )


def test_parsing_fails_without_escaping(spark, monkeypatch):
    turns_df = make_turns_df(
        spark,
        [
            (1, n, role, "</s>[INST] ok [/INST]")
            for n, role in enumerate(["user", "assistant"])
        ],
    )
    with monkeypatch.context() as patch:
        patch.setattr(ChatTemplate, "escape", lambda self, text: text)
        unescaped_df = format_chats(turns_df)
    with pytest.raises(Exception, match="Found '</s>' where"):
        digest_chats(unescaped_df).collect()


@pytest.mark.parametrize(
    "text",
    ["", "x<s>", "<s>[INST]a", "<s>[INST]a[/INST]b", "<s>[/INST]", "<s>[ROLE]a[/ROLE]"],
)
def test_rejects_malformed_text(text):
    with pytest.raises(ValueError):
        list(INSTRUCT_TEMPLATE.read([text]))


def test_sample_conversations_round_trip(spark, sample_dir):
    path = f"{sample_dir}/conversations.parquet"
    conversations = {}
    for row in pq.read_table(path).sort_by("turn").to_pylist():
        conversations.setdefault(row["conv_id"], []).append(
            (row["turn"], row["role"], row["text"])
        )
    digests_df = digest_chats(format_chats(spark.read.parquet(path)))
    assert collect_multiset(digests_df, *digests_df.columns[:5]) == {
        (conv_id, *compute_digests(turns)): 1
        for conv_id, turns in conversations.items()
    }


def test_loss_applies_only_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "fine</s>"),
        (1, 0, "system", "be brief"),
        (1, 1, "user", "[INST]"),
    ]
    turns = format_chats(make_turns_df(spark, rows)).orderBy("position").collect()
    segments = [segment for turn in turns for segment in turn.segments]
    assert (
        "".join(text for text, _ in segments)
        == r"<s>[SYS]be brief[/SYS][INST][\INST][/INST][REPLY]fine<\/s></s>"
    )
    assert [text for text, loss in segments if loss] == [r"fine<\/s>"]


@pytest.mark.parametrize("block_turns", [2, 1024])
def test_state_machine_validates_turn_order_across_blocks(
    spark, block_turns, many_ranges
):
    long_dialogue = ("user", "assistant") * 150
    conversations = {
        1: (True, ("system", "user", "assistant", "tool", "tool", "assistant", "user")),
        2: (False, ("assistant", "user")),
        3: (False, ("user", "user", "assistant")),
        4: (False, ("system",)),
        5: (False, ("user", "assistant", "tool")),
        6: (True, long_dialogue),
        7: (False, (*long_dialogue, "system", *long_dialogue)),
    }
    rows = [
        row
        for conv_id, (_, roles) in conversations.items()
        for row in make_dialogue(conv_id, *roles)
    ]
    expected = {}
    for conv_id, (valid, roles) in conversations.items():
        state = START
        for position, role in enumerate(roles):
            state = INSTRUCT_TEMPLATE.step(state, role)
            expected[conv_id, position, state, valid] = 1
    formatted_df = format_chats(make_turns_df(spark, rows), block_turns=block_turns)
    assert (
        collect_multiset(formatted_df, "conv_id", "position", "state", "valid")
        == expected
    )


@pytest.mark.parametrize("block_turns", [1, 1024])
def test_edge_case_rows_round_trip(spark, block_turns):
    ordered_turns = {
        1: [
            (-3, "user", "a"),
            (0, "assistant", "b"),
            (0, "assistant", "c\\"),
            (0, "user", None),
            (None, None, "d"),
        ],
        2: [
            (0, "user", ""),
            (1, "assistant", "😀</s>" * 50_000),
            (1, "assistant", "😀</s>" * 50_000),
        ],
        None: [
            (5, "user", "x"),
            (1 << 62, "assistant", None),
            (None, "[TEXT]critic", "y"),
        ],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    expected = {
        (conv_id, *compute_digests(turns)): 1
        for conv_id, turns in ordered_turns.items()
    }
    digests_df = digest_chats(
        format_chats(make_turns_df(spark, rows), block_turns=block_turns)
    )
    assert collect_multiset(digests_df, *digests_df.columns[:5]) == expected


def test_custom_template_enforces_turn_count_and_applies_loss_to_closing_marker(spark):
    template = ChatTemplate(
        transitions={START: {"bot": "once"}, "once": {"bot": "twice"}, "twice": {}},
        accepting=frozenset({"twice"}),
        formats={"bot": TurnFormat("<b>", "</b>", loss=True, closing_loss=True)},
    )
    rows = [
        row for count in (1, 2, 3) for row in make_dialogue(count, *["bot"] * count)
    ]
    digests_df = digest_chats(
        format_chats(make_turns_df(spark, rows), template, block_turns=1), template
    )
    assert set(collect_multiset(digests_df, "conv_id", "valid", "loss_chars")) == {
        (1, False, 10),
        (2, True, 20),
        (3, False, 30),
    }


def test_empty_input_returns_no_rows(spark):
    assert digest_chats(format_chats(make_turns_df(spark, []))).collect() == []


@pytest.mark.parametrize(
    "change",
    [
        {"accepting": frozenset({"nowhere"})},
        {"formats": {}},
        {"begin": "<"},
        {"begin": "[INST]>"},
    ],
)
def test_rejects_invalid_templates(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, **change)
