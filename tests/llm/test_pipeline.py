"""Every stage's decisions must reach the next stage. The junk and the boilerplate are made up for the tests."""

from zlib import crc32

import corpus_pipeline
from tests.building import make_df
from tests.llm.texts import documents, generate_prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BOILERPLATE_LINE = "The best site in the world."


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_texts = {n: generate_prose(20_000 if n == 9 else 120, n) for n in range(60)}
    rows = [
        (n, f"{BOILERPLATE_LINE}\n{text}", "en", "big" if n % 4 else None, None)
        for n, text in clean_texts.items()
    ]
    rows += [
        (100, None, None, None, None),
        (101, "", "en", "big", 0),
        (102, "spam " * 90, "en", "big", 450),
    ]
    rows += [
        (103, clean_texts[1], "en", "big", 1),
        (104, f"{clean_texts[2]} more", None, None, 1),
        (None, *rows[5][1:]),
        rows[3],
    ]
    docs = input_df = documents(spark, rows, DOCUMENTS_SCHEMA)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs[name] = docs.collect()

    assert {row.doc_id for row in outputs["quality_rules"]} == {
        *clean_texts,
        103,
        104,
        None,
    }
    assert (
        len(outputs["line_dedup"])
        == len(outputs["quality_rules"])
        == len(clean_texts) + 4
    )
    deduplicated = sorted(
        (row.doc_id, row.text, row.n_chars) for row in outputs["near_duplicates"]
    )
    assert deduplicated == [(n, text, len(text)) for n, text in clean_texts.items()]
    assert 10 < len(outputs["mixing"]) < 60 and set(outputs["mixing"]) < set(
        outputs["near_duplicates"]
    )
    assert {row.doc_id for row in outputs["packing"]} == {
        row.doc_id for row in outputs["mixing"]
    }
    assert all(
        row.ids_crc32 == crc32(row.ids) and row.offset + row.length <= 1024
        for row in outputs["packing"]
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
