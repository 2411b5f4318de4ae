"""Search over account records, the retrieval-based advisor, and guardrails for LLM output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.jobs import quality
from tallyweir.models import forecasting
from tallyweir.operators import (
    advisor,
    guardrails,
    ledger,
    questions,
    review,
    spending,
    standing,
)
from tallyweir.plans.books import WIDE_COLUMNS, Books
from tallyweir.search import dense, documents, encoders, index
from tallyweir.search.documents import COLLECTIONS
from tallyweir.search.index import DEFAULT_HITS, SearchIndex
from tallyweir.sources.tables import read_table
from tallyweir.sources.warehouse import Warehouse


def _build_documents(views: Books) -> dict[str, DataFrame]:
    return documents.by_collection(
        views.stored_categorized, views.table("anomaly_labels")
    )


def _load_or_build_index(
    views: Books, output_dir: str | None, force: bool = False
) -> SearchIndex:
    """Return the index in ``output_dir``. The ledger is read only if a collection needs to be built."""
    search_index = SearchIndex(Warehouse(views.spark, output_dir))
    if force or not all(map(search_index.size, COLLECTIONS)):
        search_index.build(_build_documents(views), force)
    return search_index


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build search documents from transactions, monthly and category totals, and flagged debits."""
    return documents.combined(
        _build_documents(Books(spark, data_dir, keep=WIDE_COLUMNS))
    )


def build_search_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Write the documents and their term vectors as three collections, and return the vector entries."""
    search_index = _load_or_build_index(
        Books(spark, data_dir, keep=WIDE_COLUMNS), output_dir, force=force
    )
    key_columns = ["collection", "account_id", "doc_key"]
    return (
        search_index.vocabulary()
        .entries(search_index.read_all(), key_columns)
        .select(*key_columns, "dimension", "term", "weight")
    )


def search_index_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the index if needed and report the size of each collection."""
    return _load_or_build_index(
        Books(spark, data_dir, keep=WIDE_COLUMNS), output_dir
    ).status()


def embed_documents_neural(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write a dense embedding per document using a pretrained ONNX model, falling back to term weights.

    The model is loaded from ``model_dir`` if given, otherwise from the ``sentence_model`` table.
    """
    collections = _build_documents(Books(spark, data_dir, keep=WIDE_COLUMNS))
    all_documents = documents.combined(collections)
    encoder_factory = partial(
        encoders.OnnxSentenceEncoder, encoders.model_files(spark, data_dir, model_dir)
    )
    if encoders.can_load(encoder_factory):
        embeddings = encoders.embed_with_model(all_documents, encoder_factory)
    else:
        embeddings = encoders.embed_with_terms(
            all_documents, index.fit_vocabulary(collections), index.DIMENSIONS
        )
    return Warehouse(spark, output_dir).write(
        "document_embeddings", embeddings.drop("amount_eur")
    )


def search_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hits: int = DEFAULT_HITS,
) -> DataFrame:
    """For each question, retrieve that customer's most similar transactions."""
    views = Books(spark, data_dir, keep=["description"])
    search_index = SearchIndex(Warehouse(spark, output_dir))
    if not search_index.size("transactions"):
        search_index.build(
            {"transactions": documents.transaction_documents(views.stored_categorized)}
        )
    return search_index.search_transactions(views.questions, hits)


def search_all_collections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hits: int = DEFAULT_HITS,
) -> DataFrame:
    """For each question, retrieve the top transactions, summaries and flagged debits as numbered lines."""
    views = Books(spark, data_dir, keep=WIDE_COLUMNS)
    return _load_or_build_index(views, output_dir).search(views.questions, hits)


def search_context_blocks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hits: int = DEFAULT_HITS,
) -> DataFrame:
    """Concatenate the search results for each question into one context block for the advisor."""
    return index.context_blocks(
        search_all_collections(spark, data_dir, output_dir, hits)
    )


def approx_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the eight approximate nearest neighbours of each dense embedding."""
    return dense.find_nearest_neighbours(
        dense.filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    )


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the intent and language of each customer question."""
    views = Books(spark, data_dir)
    return questions.route_by_intent(views.questions, views.rules).drop(
        "message_body", "monthly_cost"
    )


def _get_routed_questions_with_history(views: Books) -> DataFrame:
    return questions.with_chat_history(
        questions.route_by_intent(views.questions, views.rules),
        views.table("advisor_messages"),
    )


def _build_account_metrics(views: Books) -> DataFrame:
    transactions = views.stored_categorized
    profile = views.stored_profile
    return advisor.build_account_metrics(
        history=standing.get_recent_history(
            profile, ledger.compute_monthly_aggregates(transactions)
        ),
        snapshots=standing.build_account_snapshot(profile),
        flagged=review.get_flagged_debits(transactions, views.table("anomaly_labels")),
        backtest=forecasting.backtest_ridge(views.forecast_examples),
        top_categories=spending.get_top_categories(transactions),
    )


def build_advisor_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each question's context from the account metrics relevant to its intents and the chat history."""
    views = Books(spark, data_dir, keep=["tx_id"])
    questions_with_context = advisor.with_context(
        _get_routed_questions_with_history(views), _build_account_metrics(views)
    )
    return questions_with_context.select(
        "message_id", "chat_id", "account_id", "blocks", "history_block", "context_text"
    )


def answer_advisor_questions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer each question in its own language using account metrics, retrieved records and chat history."""
    views = Books(spark, data_dir, keep=WIDE_COLUMNS)
    retrieved_context = index.context_blocks(
        _load_or_build_index(views, output_dir)
        .search(views.questions)
        .filter(F.col("score") > 0)
    )
    return advisor.answer_questions(
        _get_routed_questions_with_history(views),
        _build_account_metrics(views),
        retrieved_context,
        views.rules,
    )


def check_answer_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the advisor's logged answers cite the numbers returned by their lookups."""
    return guardrails.check_answer_grounding(
        read_table(spark, data_dir, "advisor_messages")
    )


def check_report_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each number quoted in an LLM-generated loan report with the value given to the model."""
    return guardrails.check_report_numbers(
        read_table(spark, data_dir, "loan_reports", spread=True)
    )


def split_report_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split loan reports into header fields and titled sections."""
    return guardrails.split_report_sections(read_table(spark, data_dir, "loan_reports"))


def audit_loan_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each loan report with warnings for missing sections and misquoted numbers."""
    return quality.audit_reports(
        read_table(spark, data_dir, "loan_reports", spread=True),
        Warehouse(spark, output_dir),
    )


def parse_verdict_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw LLM replies about flagged debits into validated verdicts."""
    return guardrails.parse_verdict_replies(
        read_table(spark, data_dir, "verdict_replies")
    )
