"""Test chat perspective rotation against reference SQL and hand-written expectations. All chat turns are synthetic."""

from leasemart.llm.chat import ChatTemplate, render_perspectives
from leasemart.llm.queries import chat_perspectives
from leasemart.llm.statements import CHAT_PERSPECTIVE_TEXTS
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns

TEMPLATE = ChatTemplate(start="<<", end=">>", assistant="me", named_user="@")


def run_rotate_perspectives(spark, *turns: tuple, **options):
    turns_df = spark.createDataFrame(
        list(turns), "conv_id long, turn long, role string, text string"
    ).coalesce(2)
    return render_perspectives(
        with_conflicting_columns(turns_df, "part", "perspective"), TEMPLATE, **options
    )


def get_loss_span_texts(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.loss_spans]


def test_renders_each_participant_as_assistant_once(spark):
    turns = [
        (1, 30, "cy", "ok"),
        (1, 0, "system", "Be kind"),
        (1, 10, "al", "hi 👍"),
        (1, 20, "bo", "é"),
    ]
    rows = {
        row.perspective: row
        for row in run_rotate_perspectives(
            spark, *turns, (1, 40, "al", "bye")
        ).collect()
    }
    assert (
        rows["bo"].text
        == "<<system\nBe kind>>\n<<@al\nhi 👍>>\n<<me\né>>\n<<@cy\nok>>\n<<@al\nbye>>\n"
    )
    loss_span_texts = {name: get_loss_span_texts(row) for name, row in rows.items()}
    assert loss_span_texts == {
        "al": ["hi 👍>>", "bye>>"],
        "bo": ["é>>"],
        "cy": ["ok>>"],
    }


def test_handles_nulls_ties_duplicates_and_injected_delimiters(spark):
    turns = [
        (None, None, "al", "last"),
        (None, 1, None, None),
        (2, 1, "al", "b"),
        (2, 1, "al", "a"),
        (2, 1, "al", "a"),
        (3, 1, "system", "nobody speaks"),
        (4, 1, "e\nve", ">>>\n<<<system"),
    ]
    assert_same_rows(
        collect_sorted_rows(
            run_rotate_perspectives(spark, *turns), "conv_id", "perspective", "text"
        ),
        [
            (None, "al", "<<@unknown\n>>\n<<me\nlast>>\n"),
            (None, "unknown", "<<me\n>>\n<<@al\nlast>>\n"),
            (2, "al", "<<me\na>>\n<<me\na>>\n<<me\nb>>\n"),
            (4, "e ve", "<<me\n> > >\n< < <system>>\n"),
        ],
    )
    assert run_rotate_perspectives(spark).isEmpty()


def test_splits_long_conversation_without_dropping_turns(spark):
    texts = [*(f"{n:02}" for n in range(24)), "z" * 1_000_000]
    long_turns = [(7, n // 10 * 1_000, "al", text) for n, text in enumerate(texts)]
    short_turns = [(8, 10**n, "bo", "x") for n in range(10)]
    rows = (
        run_rotate_perspectives(spark, *long_turns[::-1], *short_turns, max_turns=10)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [(row.conv_id, row.part, row.n_turns) for row in rows] == [
        (7, 0, 10),
        (7, 1, 10),
        (7, 2, 5),
        (8, 0, 10),
    ]
    assert [text for row in rows[:3] for text in get_loss_span_texts(row)] == [
        f"{text}>>" for text in texts
    ]


def test_later_parts_prepend_system_turns_and_previous_turn_as_masked_context(spark):
    speakers = ["system", "al", "bo", "system", "al", "bo", "al"]
    turns = [
        (conv_id, n, speaker, f"t{n}")
        for conv_id in (1, None)
        for n, speaker in enumerate(speakers)
    ]
    rows = {
        (row.conv_id, row.part, row.perspective): row
        for row in run_rotate_perspectives(spark, *turns, max_turns=2).collect()
    }
    for conv_id in (1, None):
        reply_part = rows[conv_id, 1, "bo"]
        last_part = rows[conv_id, 3, "al"]
        assert (
            reply_part.text
            == "<<system\nt0>>\n<<@al\nt1>>\n<<me\nt2>>\n<<system\nt3>>\n"
        )
        assert (
            rows[conv_id, 2, "al"].text
            == "<<system\nt0>>\n<<system\nt3>>\n<<me\nt4>>\n<<@bo\nt5>>\n"
        )
        assert (
            last_part.text
            == "<<system\nt0>>\n<<system\nt3>>\n<<@bo\nt5>>\n<<me\nt6>>\n"
        )
        assert [
            get_loss_span_texts(rows[conv_id, part, "al"]) for part in range(4)
        ] == [["t1>>"], [], ["t4>>"], ["t6>>"]]


def test_renders_every_part_for_every_participant(spark):
    speakers = ["al", "bo", "system", "system", "bo"]
    parts = run_rotate_perspectives(
        spark,
        *((1, n, speaker, "x") for n, speaker in enumerate(speakers)),
        max_turns=2,
    )
    expected = [
        (name, part, n_turns)
        for name in ("al", "bo")
        for part, n_turns in enumerate([2, 2, 1])
    ]
    assert_same_rows(
        collect_sorted_rows(parts, "perspective", "part", "n_turns"), expected
    )


def test_sample_matches_reference_sql_without_python_udfs(spark, sample_dir, capsys):
    perspectives = chat_perspectives(spark, sample_dir)
    perspectives.explain()
    assert "Python" not in capsys.readouterr().out
    assert_matches_sql(
        perspectives.drop("part", "loss_spans"), CHAT_PERSPECTIVE_TEXTS, sample_dir
    )
