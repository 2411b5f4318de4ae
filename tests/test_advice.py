"""Tests for the advisor's context and answers, and the investigation of flagged debits."""

import pytest
from tallyweir.plans import advice, sql
from tests.awkward_rows import LARGE_ID


def collect_by_message_id(df):
    return {row["message_id"]: row for row in df.collect()}


@pytest.fixture(scope="module")
def contexts(spark, data_dir):
    return collect_by_message_id(advice.build_advisor_context(spark, data_dir))


def test_history_contains_previous_six_messages(books, contexts):
    messages_df = books.table("advisor_messages").select(
        "message_id", "chat_id", "speaker", "message_body"
    )
    messages = sorted(set(messages_df.collect()))
    speaker_labels = {"user": "Utilisateur", "assistant": "Conseiller"}
    assert len(contexts) == books.questions.count()
    for question_id, row in contexts.items():
        history = [
            (speaker, body)
            for message_id, chat_id, speaker, body in messages
            if chat_id == row["chat_id"] and message_id < question_id
        ]
        lines = [
            f"{speaker_labels[speaker]}: {body or ''}" for speaker, body in history
        ]
        assert row["history_block"] == ("\n".join(lines[-6:]) or "Aucun historique.")


def test_context_has_one_paragraph_per_block_with_account_specific_data(contexts):
    assert all(
        len(row["context_text"].split("\n\n")) == len(row["blocks"])
        for row in contexts.values()
    )
    assert contexts[-9]["blocks"] == ["credit_score", "anomaly"]
    scores, alerts = contexts[-9]["context_text"].split("\n\n")
    assert [line[2:9] for line in scores.splitlines()[1:]] == [
        "2028-01",
        "2025-02",
        "2025-01",
        "2020-01",
    ]
    assert alerts.splitlines()[1:] == ["- 2025-01-06: EUR100.00 (Été)"] * 2 + [
        "- 2025-01-07: EUR0.00 (TRAVEL)"
    ]
    assert contexts[-20]["context_text"].count("No data is available") == 2


def test_answers_use_question_language_cost_and_records(spark, data_dir, contexts):
    answers = collect_by_message_id(advice.answer_advisor_questions(spark, data_dir))
    assert set(answers) == set(contexts)
    assert (
        "EPICERIE DU COIN" in answers[-9]["answer"]
        and "A cost of EUR0.00" in answers[-9]["answer"]
    )
    assert answers[LARGE_ID]["answer"].startswith("Voici")
    assert (answers[-20]["has_data"], answers[-20]["records_cited"]) == (False, 0)
