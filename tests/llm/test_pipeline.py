"""End-to-end test that each corpus pipeline stage removes exactly the documents injected for it."""

import random

import pandas as pd
import sentencepiece

import corpus_pipeline
from tallyweir.llm import queries
from tests.llm.corpus import generate_text


def test_each_stage_removes_only_its_injected_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    clean_rows = [
        (doc_id, generate_text(rng, 150, lang), lang)
        for doc_id, lang in enumerate(["en", "de"] * 20)
    ]
    benchmark_item = generate_text(rng, 30)
    long_text = generate_text(rng, 5000)
    clean_rows.append((40, long_text, None))
    injected_by_stage = {
        "language_id": [(100, None, "en"), (101, "12345 ...", "de")],
        "exact_dedup": [
            (102, clean_rows[0][1], "en"),
            (103, clean_rows[1][1].replace(" ", "", 1), "de"),
            clean_rows[2],
        ],
        "simhash_near_dedup": [
            (104, f"{long_text} the", "en"),
            (105, clean_rows[4][1].capitalize(), "en"),
        ],
        "benchmark_decontamination": [
            (
                106,
                f"{generate_text(rng, 90)} {benchmark_item} {generate_text(rng, 20)}",
                "en",
            )
        ],
        "sentencepiece_encoding": [],
    }
    rows = clean_rows + [
        row for stage_rows in injected_by_stage.values() for row in stage_rows
    ]
    columns = ["doc_id", "text", "lang", "score"]
    pd.DataFrame([(*row, "mine") for row in rows], columns=columns).to_parquet(
        tmp_path / "documents.parquet"
    )
    pd.DataFrame({"item_id": [0], "text": [benchmark_item]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )

    def wrap_with_input_check(name, stage):
        def run(spark, docs, sf_dir):
            assert docs.columns == columns and sorted(
                docs.toPandas()["doc_id"]
            ) == sorted(row[0] for row in rows)
            for row in injected_by_stage.pop(name):
                rows.remove(row)
            return stage(spark, docs, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_with_input_check(*stage) for stage in corpus_pipeline.STAGES],
    )
    encoded_rows = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id").collect()
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL)
    )
    expected = [
        (doc_id, reference_tokenizer.encode(text, add_eos=True))
        for doc_id, text, _ in clean_rows
    ]
    assert [(row.doc_id, row.ids) for row in encoded_rows] == expected
    assert not injected_by_stage
