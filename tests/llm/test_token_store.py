"""Test lossless round trips and random access for grammar compression and the token store."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rootward.llm import recipe
from rootward.llm.grammar import compress
from rootward.llm.token_store import read_documents, read_token_range, write_token_store
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_edge_case_rows,
)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 2), max_size=60),
    st.integers(1, 9),
    st.integers(-3, 200),
    st.integers(0, 300),
)
def test_grammar_round_trips_any_range(motif, repeats, start, stop):
    ids = motif * repeats
    grammar = compress(np.array(ids, np.uint32))
    assert grammar.decode().tolist() == ids
    assert grammar.decode(start, stop).tolist() == ids[max(start, 0) : stop]


@pytest.mark.parametrize(
    "motif", [[7], np.random.default_rng(0).integers(0, 70_000, 100)]
)
def test_repetitive_input_compresses_to_few_rules(motif):
    ids = np.resize(motif, 50_000)
    grammar = compress(ids)
    assert len(grammar.sequence) + 3 * len(grammar.left) < 400
    assert np.array_equal(grammar.decode(), ids)


def test_rare_long_repeat_compresses_to_long_rule():
    ids = np.concatenate([np.tile(np.arange(400), 4), np.arange(1000, 200_000)])
    assert compress(ids).lengths.max() > 200


def test_round_trips_ids_too_large_for_fast_sort():
    ids = np.random.default_rng(0).choice([1, 2**22, 2**23], 2**18)
    assert np.array_equal(compress(ids).decode(), ids)


def test_store_round_trips_documents_in_order(spark, uncoalesced, tmp_path):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(30_000, 0),
                *(generate_prose(90, n % 7) for n in range(40)),
            ],
            -3,
        )
    )
    encoder = recipe.archive_encoder()
    path = str(tmp_path)
    docs_df = documents(spark, with_edge_case_rows(texts))
    tokenizer = Tokenizer.from_str(encoder.definition)
    write_token_store(docs_df, path, encoder, shard_bytes=3000)

    expected, stream = [], b""
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, len(stream) // 4, len(ids), ids.tobytes()))
        stream += ids.tobytes()
    assert sorted(read_documents(spark, path).collect()) == expected
    assert spark.read.parquet(f"{path}/parts").count() > 1

    start = expected[6][1] + 999
    stop = expected[30][1] + 5
    chunks = sorted(read_token_range(spark, path, start, stop).collect())
    assert (
        chunks[0].start == start
        and b"".join(chunk.ids for chunk in chunks) == stream[4 * start : 4 * stop]
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_store(docs_df, path, encoder)


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), recipe.archive_encoder())
    assert (
        read_documents(spark, str(tmp_path)).collect()
        == read_token_range(spark, str(tmp_path), 0, 9).collect()
        == []
    )
