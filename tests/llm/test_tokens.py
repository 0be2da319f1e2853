from hypothesis import given, settings
from hypothesis import strategies as st

from coverstar.llm import tokens
from coverstar.llm.tokens import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    reference_token_ids,
    plain_tokenizer,
    get_tokenizer_path,
)

ENCODER = Encoder(get_tokenizer_path().read_text())
# Covers every special case in the byte-level pre-tokenizer regex, including ASCII and Unicode whitespace.
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0   　.,;:!?'aZ7é中—\U0001f600",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def encode_texts(encoder, texts):
    return [ids.tolist() for ids in encoder.encode(to_binary_array(texts), end_id=2)]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_texts(ENCODER, texts) == [
        reference_token_ids(text, 2) for text in texts
    ]


def test_encodes_edge_case_texts_when_word_cache_overflows(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 5)
    for _ in range(2):
        assert encode_texts(ENCODER, EDGE_CASE_TEXTS) == [
            reference_token_ids(text, 2) for text in EDGE_CASE_TEXTS
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_name = "word_bpe_49k.json"
    expected = [
        [
            *plain_tokenizer(tokenizer_name)
            .encode(text or "", add_special_tokens=False)
            .ids,
            2,
        ]
        for text in EDGE_CASE_TEXTS
    ]
    assert (
        encode_texts(
            Encoder(get_tokenizer_path(tokenizer_name).read_text()), EDGE_CASE_TEXTS
        )
        == expected
    )
