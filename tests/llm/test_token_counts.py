from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from inkmask.llm import queries
from inkmask.llm.token_counts import PreTokenizer, count_tokens
from tests.llm.corpora import collect_multiset, documents, edge_case_rows

FRAGMENTS = [
    *"ast1!'  \n\t\x1c\x85\u00a0\u2003é²鿽😀\u0301\U00031350",
    "'re",
    "'ll",
    "'S",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.resolve_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def split(tokenizer_file):
    return PreTokenizer(Path(tokenizer_file).read_text(encoding="utf-8"))


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=8),
        max_size=5,
    )
)
@settings(deadline=None, max_examples=500)
def test_encoding_pre_tokens_separately_matches_full_text_encoding(
    split, encode, texts
):
    tokens = split(pa.array(texts, pa.string()))
    pre_tokens = tokens.strings().to_pylist()
    for text, start, end in zip(texts, tokens.bounds, tokens.bounds[1:]):
        assert [
            token_id
            for pre_token in pre_tokens[start:end]
            for token_id in encode(pre_token.decode())
        ] == encode(text)


def test_sample_counts_match_reference_tokenizer(
    spark, sample_dir, sample_texts, encode
):
    sizes = {
        doc_id: (len(text.encode()), len(encode(text)))
        for doc_id, text in sample_texts.items()
    }
    expected = Counter(
        (doc_id, n_bytes, n_tokens, n_tokens > 512)
        for doc_id, (n_bytes, n_tokens) in sizes.items()
    )
    assert collect_multiset(queries.token_counts(spark, sample_dir)) == expected


@pytest.mark.parametrize("max_broadcast_terms", [0, 300])
def test_edge_case_counts_are_independent_of_broadcast_limit(
    spark, tokenizer_file, encode, max_broadcast_terms
):
    rows = [*edge_case_rows(), (1, "it's  <|endoftext|> over\n\n")]
    counts = count_tokens(
        documents(spark, rows), tokenizer_file, max_broadcast_terms=max_broadcast_terms
    )
    expected = Counter(
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    )
    assert collect_multiset(counts, "doc_id", "n_bytes", "n_tokens") == expected


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert count_tokens(documents(spark, []), tokenizer_file).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, []), queries.resolve_tokenizer_path("word_bpe_49k.json")
        )
