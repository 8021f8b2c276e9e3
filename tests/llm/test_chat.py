"""Turn spans must be located in the output of any chat template. All conversations are synthetic test data."""

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from offcentre.llm import chat, reports
from offcentre.llm.chat import Message, format_conversations, locate_turns
from tests.llm import brute_force as brute
from tests.llm.made_up import make_documents_df, normalize_rows, generate_text

CHAT_SCHEMA = "conv_id long, turn long, role string, text string"
DIALOGUE = [
    Message("user", " Why? "),
    Message("assistant", "[hm] b"),
    Message("user", ""),
    Message("assistant", "a"),
]

control_strings = st.lists(
    st.sampled_from(
        ["\\", "#", "### ", "</turn>", "<", "/turn>", ":", "\n", "a", "b", "😀"]
    )
)
tricky_text = control_strings.map("".join)


def expected_digests(turns):
    """Return the expected round-trip lengths and hashes for a conversation of ``(role, text)`` turns."""
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        len(turns),
        brute.sha256(transcript),
        len(assistant_text),
        brute.sha256(assistant_text),
        len(chat.marked_turns(turns)),
    )


def extract_span_texts(output, spans):
    return [output[span.text_start : span.text_end] for span in spans]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.builds(Message, tricky_text, tricky_text), max_size=4))
def test_escapes_turn_markers_in_messages(messages):
    output, spans, rewrites_history = locate_turns(chat.marked_turns, messages)
    assert chat.parse_marked_turns(output) == messages
    assert output.count("###") == output.count("</turn>") == len(messages)
    assert list(map(chat.unescaped, extract_span_texts(output, spans))) == [
        message.text for message in messages
    ]
    assert [output[span.start : span.end] for span in spans] == [
        chat.marked_turns([message]) for message in messages
    ]
    assert not rewrites_history


def test_locates_turns_in_custom_template_with_prefix_and_trimming(spark):
    def template(messages):
        return "<s>" + "".join(
            f"[{i} {role}] {text.strip()} [end]"
            for i, (role, text) in enumerate(messages)
        )

    rows = [(1, turn, *message) for turn, message in enumerate(DIALOGUE)]
    (part,) = format_conversations(
        make_documents_df(spark, rows[::-1], CHAT_SCHEMA), template
    ).collect()
    assert (part.text, part.rewrites_history) == (template(DIALOGUE), False)
    assert extract_span_texts(part.text, part.turns) == ["Why?", "[hm] b", "", "a"]
    assert [part.text[start:end] for start, end in part.loss_mask] == ["[hm] b", "a"]


def test_detects_template_that_drops_earlier_reasoning():
    def template(messages):
        *history, last_turn = (f"{role}: {text}\n" for role, text in messages)
        return "".join(history).replace("[hm] ", "") + last_turn

    output, spans, rewrites_history = locate_turns(template, DIALOGUE)
    assert rewrites_history
    assert extract_span_texts(output, spans) == [" Why? ", "b", "", "a"]


def test_turns_omitted_by_template_have_empty_spans():
    output, spans, rewrites_history = locate_turns(
        lambda messages: chat.marked_turns(messages[-1:]), DIALOGUE
    )
    assert rewrites_history
    assert extract_span_texts(output, spans) == ["", "", "", "a"]


def test_detects_history_rewrites_regardless_of_turn_numbering(spark):
    def template(messages):
        *history, last_turn = (f"{role}: {text}\n" for role, text in messages)
        return "<s>" + "".join(history).replace("[hm] ", "") + last_turn

    turns_by_conv = {
        1: [0, 1000, 2000, 3000],
        2: [510, 511, 512, 513],
        None: [-(2**40), 0, 2**40, None],
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in turns_by_conv.items()
        for turn, message in zip(turns, DIALOGUE, strict=True)
    ]
    parts_df = format_conversations(
        make_documents_df(spark, rows[::-1], CHAT_SCHEMA), template
    )
    expected = [(conv_id, template(DIALOGUE), True) for conv_id in turns_by_conv]
    assert normalize_rows(
        parts_df.select("conv_id", "text", "rewrites_history").collect()
    ) == normalize_rows(expected)


def test_splits_long_conversations_by_turn_position(spark, any_bounds):
    turns_by_conv = {
        1: [-9, -1, 0, 3, 3, 3, 4, 900, 2**40, None],
        2: [0, 10, 20, 30],
        None: [1, 50, *[None] * 7],
    }
    rows, expected = [], []
    for conv_id, turns in turns_by_conv.items():
        messages = [
            Message("user", f"{position:02d}") for position in range(len(turns))
        ]
        rows += [
            (conv_id, turn, *message)
            for turn, message in zip(turns, messages, strict=True)
        ]
        for part_no, start in enumerate(range(0, len(turns), 4)):
            expected.append(
                (
                    conv_id,
                    part_no,
                    turns[start],
                    chat.marked_turns(messages[start : start + 4]),
                )
            )
    parts_df = format_conversations(
        make_documents_df(spark, rows[::-1], CHAT_SCHEMA), max_turns=4
    )
    assert normalize_rows(
        parts_df.select("conv_id", "part_no", "first_turn", "text").collect()
    ) == normalize_rows(expected)


def test_edge_case_and_large_conversations_round_trip(spark):
    conversations = {
        1: [
            (-3, "system", "s"),
            (0, "assistant", "tie"),
            (0, "user", "x"),
            (0, "user", "x"),
            (None, "user", "last"),
        ],
        2: [
            (0, None, "no role"),
            (1, "assistant", None),
            (2**40, "assistant", generate_text(1, 100_000)),
        ],
        3: [
            (turn, ("user", "assistant")[turn % 2], generate_text(turn, 2))
            for turn in range(1100)
        ],
        4: [(7, "assistant", f"{i:04d}") for i in range(600)],
        None: [(None, None, None)],
    }
    turns_df = make_documents_df(
        spark,
        [
            (conv_id, *row)
            for conv_id, rows in conversations.items()
            for row in reversed(rows)
        ],
        CHAT_SCHEMA,
    )
    expected = [
        (
            conv_id,
            *expected_digests([(role or "", text or "") for _, role, text in rows]),
        )
        for conv_id, rows in conversations.items()
    ]
    assert normalize_rows(
        reports.chat_round_trip(turns_df).collect()
    ) == normalize_rows(expected)
    parts_df = (
        format_conversations(turns_df, max_turns=100)
        .selectExpr("conv_id", "size(turns)")
        .where("conv_id > 2")
    )
    assert sorted(parts_df.collect()) == [(3, 100)] * 11 + [(4, 100)] * 6


def test_sample_conversations_round_trip(spark, sample_dir):
    path = f"{sample_dir}/conversations.parquet"
    conversations = pd.read_parquet(path).sort_values("turn").groupby("conv_id")
    expected = [
        (int(conv_id), *expected_digests(list(zip(rows.role, rows.text, strict=True))))
        for conv_id, rows in conversations
    ]
    assert normalize_rows(
        reports.chat_round_trip(spark.read.parquet(path)).collect()
    ) == normalize_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        reports.chat_round_trip(make_documents_df(spark, [], CHAT_SCHEMA)).collect()
        == []
    )
