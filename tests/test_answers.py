"""Test context building, prompt rendering and model calls. All questions, people and responses are synthetic."""

import json

import pytest
from pyspark.errors import PythonException

from rowlore.models.base import LanguageModel
from rowlore.operators import answers, evaluation
from rowlore.plans import answers as jobs
from rowlore.sources.literals import create_literal_df
from tests.builders import call
from tests.spies import NO_DELAY_RETRY, Notebook
from tests.support import collect_sorted_tuples

QUESTIONS_SCHEMA = "question_id bigint, question string"
HITS_SCHEMA = "question_id bigint, hit_rank int, record_id string, entity string, sentence string, score double"


def make_prompts_df(spark, *prompts):
    return create_literal_df(
        spark, enumerate(prompts), "question_id bigint, prompt string"
    )


def make_uppercase_model(
    recorder: Notebook, failure_counts: dict[str, int]
) -> LanguageModel:
    """Build a model that returns the uppercased prompt after failing ``failure_counts[prompt]`` times (default 0)."""

    def generate(prompt: str) -> str:
        recorder.note(prompt)
        if recorder.entries().count(prompt) <= failure_counts.get(prompt, 0):
            raise TimeoutError("No reply.")
        return prompt.upper()

    return LanguageModel(
        name="shouting", load=lambda: generate, retry=NO_DELAY_RETRY, concurrency=2
    )


def test_prompt_contains_payloads_in_rank_order_and_verbatim_question(spark):
    questions_df = create_literal_df(
        spark, [(1, " {context} 100%\n?"), (2, ""), (3, None)], QUESTIONS_SCHEMA
    )
    hits_df = create_literal_df(
        spark,
        [(1, 10, "b", None, None, 0.1), (1, 2, "a", "order", "{question}", 0.9)],
        HITS_SCHEMA,
    )
    instruction = "You are an assistant who answers simple questions. Use the following context to answer the question concisely."
    assert collect_sorted_tuples(
        answers.with_prompts(answers.with_contexts(questions_df, hits_df)),
        "question_id",
        "hits",
        "prompt",
    ) == [
        (
            1,
            2,
            instruction
            + '\n\nContext: [{"order":"{question}"},{"None":null}]\nQuestion:  {context} 100%\n?\nAnswer: ',
        ),
        (2, 0, instruction + "\n\nContext: []\nQuestion: \nAnswer: "),
        (3, 0, None),
    ]


def test_accepts_custom_template_and_rejects_unknown_placeholders(spark):
    contexts_df = create_literal_df(
        spark, [("why", "[]")], "question string, context string"
    )
    assert (
        answers.with_prompts(contexts_df, "{{Q}} {question}: {context}").first().prompt
        == "{Q} why: []"
    )
    with pytest.raises(ValueError, match="history"):
        answers.with_prompts(contexts_df, "{history}")


def test_failures_are_retried_and_recorded_and_rerun_sends_only_failed_or_changed_prompts(
    spark, folder, tmp_path
):
    recorder = Notebook(tmp_path)
    model = make_uppercase_model(recorder, {"flaky": 2, "down": 3})
    first_run_df = answers.write_answers(
        folder, make_prompts_df(spark, "fine", "flaky", "down", None, "old"), model
    )
    assert collect_sorted_tuples(first_run_df, "question_id", "answer", "error") == [
        (0, "FINE", None),
        (1, "FLAKY", None),
        (2, None, "model_failed"),
        (3, None, "no_prompt"),
        (4, "OLD", None),
    ]
    assert recorder.take() == ["down"] * 3 + ["fine"] + ["flaky"] * 3 + ["old"]
    second_run_df = answers.write_answers(
        folder, make_prompts_df(spark, "fine", "flaky", "down", None, "new"), model
    )
    assert [
        answer
        for _, answer in collect_sorted_tuples(second_run_df, "question_id", "answer")
    ] == ["FINE", "FLAKY", "DOWN", None, "NEW"]
    assert recorder.take() == ["down", "new"]


def test_rerun_after_crash_skips_completed_batches(
    spark, folder, tmp_path, monkeypatch
):
    recorder = Notebook(tmp_path)
    prompts_df = make_prompts_df(spark, "a", "b", "c", "d")
    model = make_uppercase_model(recorder, {})
    side_effects = [answers.generate, lambda *_: 1 / 0]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(answers, "generate", lambda *args: side_effects.pop(0)(*args))
        answers.write_answers(folder, prompts_df, model, batches=2)
    assert recorder.take() == ["a", "b"]
    assert collect_sorted_tuples(
        answers.write_answers(folder, prompts_df, model, batches=2), "answer"
    ) == [("A",), ("B",), ("C",), ("D",)]
    assert recorder.take() == ["c", "d"]


def test_non_string_response_counts_as_failure(spark):
    null_response_model = LanguageModel(
        name="mute", load=lambda: print, retry=NO_DELAY_RETRY
    )
    row = answers.generate(make_prompts_df(spark, "hello"), null_response_model).first()
    assert (row.answer, row.error) == (
        None,
        "model_failed",
    ) and "NoneType" in row.error_detail


def test_model_load_error_fails_job(spark):
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        answers.generate(
            make_prompts_df(spark, "hello"),
            LanguageModel(name="broken", load=lambda: 1 / 0),
        ).collect()


def test_custom_model_sampling_settings_are_merged_with_default_temperature(
    spark, data
):
    vector = [1.0] * 384
    data.add("store_calls", [call(1, "add", "a", vector)])
    data.add(
        "shop_questions",
        [
            dict(
                question_id=1,
                question="Why?",
                collection_name="shop_384",
                embedding=vector,
            )
        ],
    )
    model = LanguageModel(
        name="echo",
        load=lambda: lambda prompt, **sampling: json.dumps(sampling),
        sampling={"top_k": 300},
    )
    (row,) = jobs.generate_with_model(spark, data.path, model=model).collect()
    assert (row.model, json.loads(row.answer)) == (
        "echo",
        {"temperature": 0.8, "top_k": 300},
    )


@pytest.fixture
def neighbours(data):
    names = [("Ilsa", "Varnhold"), ("Ilse", "Varnhold"), ("Tomo", "Quell")]
    data.add(
        "shop_customer",
        [
            dict(
                id=i,
                firstname=first,
                lastname=last,
                email=f"{first}@example.com",
                currentaddressid=911 + i,
            )
            for i, (first, last) in enumerate(names)
        ],
    )
    data.add(
        "shop_address",
        [dict(id=911 + i, customerid=i, city=f"Town{i}") for i in range(3)],
    )
    data.add(
        "shop_questions",
        [dict(question_id=1, question="Where is the home of customer Ilse Varnhold?")],
    )
    return data.with_other_tables_empty().path


def test_customer_question_is_answered_from_matching_record(
    spark, neighbours, tmp_path
):
    create_literal_df(
        spark, [(5, "Email of Tomo Quell?")], QUESTIONS_SCHEMA
    ).write.parquet(str(tmp_path / "asked"))
    (row,) = jobs.rag_answer(
        spark, neighbours, questions=str(tmp_path / "asked"), k=2
    ).collect()
    assert (row.question_id, row.hits, row.top_doc_id) == (5, 2, "customer_id: 2")
    assert "Tomo@example.com" in row.answer


def test_customer_address_is_retrieved_by_two_hop_search_or_linked_documents(
    spark, neighbours
):
    (chained_row,) = jobs.chained_question(spark, neighbours).collect()
    assert (chained_row.address_id, chained_row.address_rank) == (
        912,
        1,
    ) and "Town1" in chained_row.answer
    (linked_row,) = jobs.linked_answer(spark, neighbours, k=1).collect()
    assert (
        linked_row.documents == 2
        and "Ilse Varnhold, born" in linked_row.prompt
        and "Town1" in linked_row.prompt
    )


def test_extracts_names_between_prefix_and_any_later_question_mark(spark):
    names_df = create_literal_df(
        spark, [("ann lee",), ("a? b",), ("bo x",)], "name string"
    )
    questions = [
        "Email OF CUSTOMER Ann Lee? And of customer a? b?",
        "of customer ann lee",
        "of customer of customer bo x??",
    ]
    mentions_df = evaluation.extract_mentioned_names(
        create_literal_df(spark, enumerate(questions), QUESTIONS_SCHEMA), names_df
    )
    assert collect_sorted_tuples(mentions_df, "question_id", "name") == [
        (0, "a? b"),
        (0, "ann lee"),
        (2, "bo x"),
    ]
