from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import library_ids, tokenizer_file
from vialflow.llm.tokens import Encoder

# Synthetic fragments that cover edge cases in splitting and case folding.
FRAGMENTS = [
    *"JIsStT'.,-1ÉéßÿΣİ×字😀",
    *" \n\x1c\x85\u00a0\u2003\u030c\u0307\u0338\x00=<",
]
FRAGMENTS += ["'re", "'LL", "Word", "naïve", "í", "<|endoftext|>"]
TEXTS = st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@cache
def encoder(name):
    return Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_token_ids_match_reference_tokenizer_on_full_texts(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()), end_id=7)
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [[*library_ids(text, name), 7] for text in texts]
