from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelmood.llm import tokenizing
from parcelmood.llm.tokenizing import Encoder, default_vocabulary_path
from tests.llm.made_up import generate_text

FRAGMENTS = [
    *" \n\t\r'sa1.!é漢👍<\x00\x1c\x85\u00a0\u2003",
    "  ",
    "\n\n",
    "'ll",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    tokenizer_json = (
        Path(default_vocabulary_path()).with_name(request.param).read_text("utf-8")
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=600, deadline=None, database=None)
@given(TEXTS)
def test_token_ids_match_reference_tokenizer(both, texts):
    encoder, tokenizer = both
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    ids, counts = encoder.encode(pa.array(["cut off", *texts])[1:], end_id=7)
    assert ids.tolist() == sum(expected, [])
    assert counts.tolist() == list(map(len, expected))


def test_cache_collisions_and_oversized_words_do_not_change_token_ids(
    tokenizer, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 3)
    encoder = Encoder(tokenizer.to_str())
    for seed in range(30):
        text = f"{generate_text(seed, 40, vocabulary=30)} internationalization{seed % 3} {'漢' * (seed % 6)}"
        assert encoder.encode(pa.array([text]), end_id=7)[0].tolist() == [
            *tokenizer.encode(text).ids,
            7,
        ]
