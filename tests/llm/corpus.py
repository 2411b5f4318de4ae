"""Small test corpora and helpers. All texts are synthetic, including the edge-case and offensive ones."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.sources.tables import create_small_df

SYLLABLES = {
    "en": "th er on an re he in ed ing tion sh wh".split(),
    "de": "sch ein ung ich keit ü ä tz pf ge ver ach".split(),
    "ru": "ко ст но то на ен ов ни ра во ль пр".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r",
    "a",
    "12345 !!!",
    "  two  leading,   trailing  ",
    "▁marks▁▁ and ▁ spaces",
    "nul\x00byte \x1c\x85\xa0  end",
    "ÉCOLE Straße İstanbul ΟΔΟΣ ﬁn é ́x",
    "汉字没有空格，但是有标点。🙂🧬\U000e0001",
    "<s> </s> <unk> <0x41> <|endoftext|> x<|startoftext|>y ` `` a` it's",
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "packed",
    "locator",
    "rank",
    "score",
    "shard",
    "slot",
    "ids",
    "digest",
    "fingerprint",
    "label",
    "key",
    "count",
    "verdict",
    "_route",
    "_place",
    "odd.name",
)


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words built from the language's syllables."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus columns with conflicting names and a map column."""
    extra_columns = [F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    df = create_small_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def make_edge_case_rows(long_text_words: int = 40_000) -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, an ID with two texts, and null IDs."""
    duplicate_id_rows = [(100, "said twice over")] * 2 + [
        (101, "one text"),
        (101, "another text"),
    ]
    long_text = generate_text(random.Random(0), long_text_words)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_id_rows,
        (None, "no id here"),
        (None, None),
        (-(2**62), long_text),
    ]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns into a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))


def get_test_data_dir(scale_factor: str = "sf0.01") -> str:
    """Return the directory of the input tables used by the query tests."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
