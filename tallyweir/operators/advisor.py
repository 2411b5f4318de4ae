"""Build the account metrics and context an advisor needs for a question, and generate the answer.

Answers are rendered from templates, so every number in them comes from the account's data. For more
natural wording, pass ``context_text`` and ``history_block`` to a language model instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import ColumnLike, case_when
from tallyweir.functions.rules import RuleBook
from tallyweir.operators.questions import FRENCH, GENERAL_INTENT, detect_intents
from tallyweir.operators.skew import skew_join, top_n_per_group
from tallyweir.operators.standing import affordability_columns

# Intents that reuse another intent's context block.
INTENT_TO_BLOCK = {"anomaly_detail": "anomaly"}


@dataclass(frozen=True)
class ListingTemplate:
    """English and French templates for a heading and the first ``count`` entries of an account's array column."""

    source: str
    count: int
    fields: tuple[str, ...]
    headings: tuple[str, str]
    lines: tuple[str, str]

    def text(self) -> Column:
        """Render the listing in the question's language, with a placeholder if the account has no entries."""
        entries = F.slice(self.source, 1, self.count)
        lines = F.transform(
            entries,
            lambda entry: _format_localized(
                *self.lines, *[entry[name] for name in self.fields]
            ),
        )
        placeholder = _format_localized(
            "- No data is available.", "- Aucune donnée disponible."
        )
        return F.concat_ws(
            "\n",
            _format_localized(*self.headings),
            F.coalesce(lines, F.array(placeholder)),
        )


SCORES_LISTING = ListingTemplate(
    "history",
    6,
    (
        "year_month",
        "credit_score",
        "credit_label",
        "dscr",
        "savings_pct",
        "income",
        "spend",
    ),
    ("Credit profile of the latest months:", "Profil de crédit des derniers mois :"),
    (
        "- %s: score %d (%s), debt cover %.2f, savings rate %.1f%%, income EUR%.2f, spend EUR%.2f",
        "- %s : score %d (%s), couverture %.2f, taux d'épargne %.1f%%, revenus EUR%.2f, dépenses EUR%.2f",
    ),
)
BUDGET_LISTING = ListingTemplate(
    "history",
    3,
    ("year_month", "income", "spend", "avg_3m_income", "avg_3m_spend", "credit_score"),
    ("Budget of the latest months:", "Budget des derniers mois :"),
    (
        "- %s: income EUR%.2f, spend EUR%.2f, usual income EUR%.2f, usual spend EUR%.2f, score %d",
        "- %s : revenus EUR%.2f, dépenses EUR%.2f, revenus habituels EUR%.2f, dépenses habituelles EUR%.2f, score %d",
    ),
)
ALERTS_LISTING = ListingTemplate(
    "alerts",
    10,
    ("day", "debit", "category"),
    ("Largest debits flagged for review:", "Principaux débits signalés :"),
    ("- %s: EUR%.2f (%s)", "- %s : EUR%.2f (%s)"),
)
FORECASTS_LISTING = ListingTemplate(
    "forecasts",
    4,
    ("year_month", "actual", "predicted", "gap"),
    ("Spend against its forecast:", "Dépenses face aux prévisions :"),
    (
        "- %s: spent EUR%.2f, forecast EUR%.2f, gap EUR%.2f",
        "- %s : dépensé EUR%.2f, prévu EUR%.2f, écart EUR%.2f",
    ),
)
CATEGORIES_LISTING = ListingTemplate(
    "categories",
    10,
    ("category", "total_spend", "tx_count"),
    ("Categories with the highest spend:", "Principaux postes de dépenses :"),
    ("- %s: EUR%.2f in %d transactions", "- %s : EUR%.2f en %d opérations"),
)
INCOME_LISTING = ListingTemplate(
    "snapshots",
    1,
    ("latest_month", "avg_income", "avg_income_6m", "avg_spend", "avg_net"),
    ("Monthly income:", "Revenus mensuels :"),
    (
        "- Up to %s: EUR%.2f lately and EUR%.2f over half a year, against spend of EUR%.2f, leaving EUR%.2f",
        "- Jusqu'à %s : EUR%.2f récemment et EUR%.2f sur un semestre, pour EUR%.2f de dépenses, reste EUR%.2f",
    ),
)
OVERVIEW_LISTING = ListingTemplate(
    "snapshots",
    1,
    (
        "latest_month",
        "credit_score",
        "credit_label",
        "avg_income",
        "avg_spend",
        "avg_net",
        "standing",
    ),
    ("Current standing:", "Situation actuelle :"),
    (
        "- %s: score %d (%s), income EUR%.2f, spend EUR%.2f, net EUR%.2f a month (%s)",
        "- %s : score %d (%s), revenus EUR%.2f, dépenses EUR%.2f, solde EUR%.2f par mois (%s)",
    ),
)
CONTEXT_BLOCKS = {
    "credit_score": (SCORES_LISTING,),
    "anomaly": (ALERTS_LISTING,),
    "cashflow": (FORECASTS_LISTING,),
    "spending": (CATEGORIES_LISTING,),
    "income": (INCOME_LISTING,),
    "affordability": (BUDGET_LISTING, FORECASTS_LISTING),
}


def _format_localized(english: str, french: str, *values: ColumnLike) -> Column:
    return F.printf(
        F.when(F.col("language") == FRENCH, french).otherwise(english), *values
    )


def _collect_per_account(df: DataFrame, rank_col: str, source: str) -> DataFrame:
    """Collect the top-ranked rows needed by the listings of ``source`` into one array per account."""
    listings = [
        listing
        for block in (*CONTEXT_BLOCKS.values(), (OVERVIEW_LISTING,))
        for listing in block
        if listing.source == source
    ]
    fields = dict.fromkeys(name for listing in listings for name in listing.fields)
    top_rows = df.filter(F.col(rank_col) <= max(listing.count for listing in listings))
    return top_rows.groupBy("account_id").agg(
        F.sort_array(F.collect_list(F.struct(rank_col, *fields))).alias(source)
    )


def build_account_metrics(
    history: DataFrame,
    snapshots: DataFrame,
    flagged: DataFrame,
    backtest: DataFrame,
    top_categories: DataFrame,
) -> DataFrame:
    """Return one row per account with the metrics for all context blocks, in arrays of at most ten entries."""
    alerts = top_n_per_group(
        flagged, ["account_id"], [F.desc("debit"), "entry_id"], ALERTS_LISTING.count
    )
    metric_dfs = [
        _collect_per_account(
            snapshots.withColumn("rank", F.lit(1)), "rank", "snapshots"
        ),
        _collect_per_account(history, "recency_rank", "history"),
        _collect_per_account(
            alerts.withColumn("day", F.col("date_operation").cast("string")),
            "rank",
            "alerts",
        ),
        _collect_per_account(backtest, "recency_rank", "forecasts"),
        _collect_per_account(top_categories, "spend_rank", "categories"),
    ]
    return reduce(
        lambda left, right: left.join(right, "account_id", "left"), metric_dfs
    )


def with_context(questions: DataFrame, account_metrics: DataFrame) -> DataFrame:
    """Add ``blocks`` and ``context_text`` (one paragraph per block) to routed questions."""

    def resolve_block(intent: Column) -> Column:
        return case_when(
            [(intent == name, block) for name, block in INTENT_TO_BLOCK.items()], intent
        )

    def render_block(block: Column) -> Column:
        texts = {
            name: F.concat_ws("\n", *[listing.text() for listing in listings])
            for name, listings in CONTEXT_BLOCKS.items()
        }
        return case_when(
            [(block == name, text) for name, text in texts.items()],
            OVERVIEW_LISTING.text(),
        )

    return (
        skew_join(questions, account_metrics, ["account_id"])
        .withColumn("blocks", F.array_distinct(F.transform("intents", resolve_block)))
        .withColumn(
            "context_text", F.array_join(F.transform("blocks", render_block), "\n\n")
        )
    )


def _format_affordability_sentence() -> Column:
    snapshot = F.get("snapshots", 0)
    affordability = affordability_columns(snapshot["avg_income"], snapshot["avg_net"])
    verdicts = {
        "AFFORDABLE": ("is affordable", "est abordable"),
        "TIGHT": ("would be tight", "serait serrée"),
        "NOT AFFORDABLE": ("is not affordable", "n'est pas abordable"),
    }
    verdict = case_when(
        [
            (affordability["verdict"] == name, _format_localized(*texts))
            for name, texts in verdicts.items()
        ]
    )
    sentence = _format_localized(
        "A cost of EUR%.2f a month %s: it would leave EUR%.2f.",
        "Une charge de EUR%.2f par mois %s : il resterait EUR%.2f.",
        "monthly_cost",
        verdict,
        affordability["net_after_cost"],
    )
    return F.when(verdict.isNotNull(), sentence)


def answer_questions(
    questions: DataFrame,
    account_metrics: DataFrame,
    search_contexts: DataFrame,
    rules: RuleBook,
) -> DataFrame:
    """Answer each routed question in its own language; ``questions`` must include the chat history.

    A question with no specific intent is treated as a follow-up and inherits the previous question's intents.
    """
    is_follow_up = (
        F.array_contains("intents", GENERAL_INTENT)
        & F.col("previous_question").isNotNull()
    )
    intents = F.when(
        is_follow_up, detect_intents("previous_question", rules)
    ).otherwise(F.col("intents"))
    related_records = F.concat(
        _format_localized("Related records:\n", "Éléments liés :\n"), "search_context"
    )
    intro = _format_localized(
        "Here is what your accounts show.",
        "Voici ce que montrent les données de vos comptes.",
    )
    return (
        with_context(questions.withColumn("intents", intents), account_metrics)
        .join(search_contexts.drop("account_id"), "message_id", "left")
        .select(
            "message_id",
            "chat_id",
            "account_id",
            "language",
            "blocks",
            F.coalesce("hit_count", F.lit(0)).alias("records_cited"),
            F.col("snapshots").isNotNull().alias("has_data"),
            F.concat_ws(
                "\n\n",
                intro,
                _format_affordability_sentence(),
                "context_text",
                related_records,
            ).alias("answer"),
        )
    )
