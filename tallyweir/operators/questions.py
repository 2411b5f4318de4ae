"""Customer questions: intent detection, language detection and chat history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import ColumnLike, constant_array, case_when
from tallyweir.functions.rules import RuleBook
from tallyweir.functions.text import (
    is_not_blank,
    concat_ordered_lines,
    null_to_empty,
    words,
)
from tallyweir.operators import skew
from tallyweir.sources.scratch import materialize

GENERAL_INTENT = "general"
FRENCH, ENGLISH = "français", "English"
# Common French words used for language detection.
FRENCH_WORDS = (
    "je mon ma mes le la les de du des est sont avec pour dans sur par en un une "
    "pourquoi comment quand quel quelle combien puis peux dois peut doit"
).split()

# Length and formatting of the chat history passed to the advisor.
HISTORY_LENGTH = 6
USER_PREFIX = "Utilisateur: "
ADVISOR_PREFIX = "Conseiller: "
NO_HISTORY_TEXT = "Aucun historique."


def _is_question() -> Column:
    return (F.col("speaker") == "user") & is_not_blank("message_body")


def get_distinct_questions(messages: DataFrame) -> DataFrame:
    """Return the deduplicated, non-blank customer messages."""
    columns = ("message_id", "chat_id", "account_id", "message_body", "monthly_cost")
    return messages.filter(_is_question()).select(*columns).distinct()


def detect_intents(text: ColumnLike, rules: RuleBook) -> Column:
    """Return the intents whose keywords occur in ``text``, in rule order, defaulting to ``GENERAL_INTENT``."""
    matched_intents = rules.select("intent").all_outcomes(text)
    return F.when(F.size(matched_intents) > 0, matched_intents).otherwise(
        F.array(F.lit(GENERAL_INTENT))
    )


def route_by_intent(questions: DataFrame, rules: RuleBook) -> DataFrame:
    """Add each question's ``intents`` and ``language``."""
    is_french = F.arrays_overlap(
        words("message_body"), constant_array(FRENCH_WORDS, "string")
    )
    language = case_when([(is_french, FRENCH)], ENGLISH)
    return questions.withColumns(
        {"intents": detect_intents("message_body", rules), "language": language}
    )


def with_chat_history(
    questions: DataFrame, messages: DataFrame, history_length: int = HISTORY_LENGTH
) -> DataFrame:
    """Add a ``history_block`` of the messages just before each question, and the ``previous_question`` among them.

    Messages are numbered within each chat and joined on position, so a very long chat does not cause partition skew.
    """
    deduplicated = messages.select(
        "chat_id", "message_id", "speaker", "message_body"
    ).distinct()
    numbered = materialize(
        skew.with_position(deduplicated, ["chat_id"], skew.order_by_id("message_id")),
        "chats",
    )
    prior_positions = F.sequence(
        F.col("position") - history_length, F.col("position") - 1
    )
    lookup_keys = numbered.filter(_is_question()).select(
        "chat_id", "message_id", F.explode(prior_positions).alias("position")
    )
    prefix = case_when([(F.col("speaker") == "user", USER_PREFIX)], ADVISOR_PREFIX)
    histories = (
        lookup_keys.join(numbered.drop("message_id"), ["chat_id", "position"])
        .groupBy("message_id")
        .agg(
            concat_ordered_lines(
                "position", F.concat(prefix, null_to_empty("message_body"))
            ).alias("history_block"),
            F.max_by("message_body", F.when(_is_question(), F.col("position"))).alias(
                "previous_question"
            ),
        )
    )
    return questions.join(histories, "message_id", "left").fillna(
        {"history_block": NO_HISTORY_TEXT}
    )
