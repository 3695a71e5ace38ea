"""Test that word-by-word encoding produces the same token IDs as the tokenizer library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from rootward.errors import ConfigurationError
from rootward.llm import recipe, tokenizing
from rootward.llm.words import WordSpans
from rootward.llm.workers import rebatch
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, words

TEXT_FRAGMENTS = [*"aZß.,'1 \n\t\r×é\u00a0\u0085\u0301\u2003İΣя雑\x1c\x00"]
TEXT_FRAGMENTS += ["'s", "  ", "the", "<|endoftext|>", "longerword"]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)
    | st.text(max_size=8),
    max_size=12,
)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("make", [recipe.archive_encoder, recipe.training_encoder])
def test_token_ids_match_reference_tokenizer(make):
    encoder = make()
    tokenizer = Tokenizer.from_str(encoder.definition)

    def assert_matches_reference(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, encoder.end_id]
            for text in texts
        ]
        assert encode_to_lists(encoder, texts) == expected

    assert_matches_reference(
        [*EDGE_CASE_TEXTS[1:], generate_prose(2000, 1), "x" * 5000]
    )
    settings(max_examples=150, deadline=None, database=None, derandomize=True)(
        given(TEXTS_STRATEGY)(assert_matches_reference)
    )()


def test_full_cache_does_not_change_token_ids(monkeypatch):
    encoder = recipe.training_encoder()
    texts = [generate_prose(300, seed) for seed in range(3)]
    expected = encode_to_lists(encoder, texts)
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_IDS", 16)
    assert [encode_to_lists(encoder, [text])[0] for text in texts] == expected


def test_encodes_full_text_when_tokenizer_does_not_split_punctuation():
    tokenizer = Tokenizer(
        models.WordLevel({"?": 1, "end.": 2, "end": 3}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert encode_to_lists(
        tokenizing.DocumentEncoder(tokenizer.to_str(), 0), ["end. end", ""]
    ) == [[2, 3, 0], [0]]


def test_unset_tokenizer_dir_raises_configuration_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError, match="TOKENIZER_DIR"):
        recipe.training_encoder()


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_word_hashes_are_consistent_and_collision_free(texts):
    spans = WordSpans.of(pa.array(["skipped", *texts])[1:])
    expected_words = [word for text in texts for word in words(text)]
    hashes = spans.hashes().tolist()
    assert spans.counts.tolist() == [len(words(text)) for text in texts]
    assert (
        len(set(expected_words))
        == len(set(hashes))
        == len(set(zip(expected_words, hashes, strict=True)))
    )


def test_rebatch_merges_and_splits_batches_in_order():
    texts = ["x" * size for size in (0, 0, 5000, 1, 400, 400, 400, 0)]
    batches = rebatch(pa.table({"text": texts}).to_batches(3), "text", 1000)
    assert [batch["text"].to_pylist() for batch in batches] == [
        texts[:3],
        texts[3:7],
        texts[7:],
    ]
