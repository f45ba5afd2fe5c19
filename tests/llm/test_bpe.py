import os
import pickle
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orrery.llm import bpe
from orrery.llm.bpe import ByteLevelCodec, FragmentEncoder


def description(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def odd_texts(seed, n):
    """Made-up strings that mix letters, marks, white space and special tokens at random."""
    rng = random.Random(seed)
    parts = [
        "a", "the", "Zq", "qz", "é", "ß", "ñandú", "Σ", "ΑΣ", "жар", "中文", "\U0001f600", "'", "'s", "'re", "'ll", "\"", "«", "»", "×",
        " ", "  ", "   ", "\n", "\n\n", "\t", "\r\n", " ", "　", " ", "\u0085", "é", "́", "\x00", "\x1c",
        ".", ",", "...", "!?", "<|endoftext|>", "<|startoftext|>", "<|", "|>", "1", "42", "٣", "½", "x" * 70, "A" * 300, "�",
    ]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(0, 40))) for _ in range(n)]


@pytest.mark.parametrize("kind, name", [(ByteLevelCodec, "byte_bpe_50k.json"), (FragmentEncoder, "word_bpe_49k.json")])
def test_ids_equal_those_of_whole_texts(kind, name, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 300)
    texts = [None, "", *odd_texts(1, 4000), " ".join(odd_texts(2, 3000))]
    whole = Tokenizer.from_str(description(name))
    whole.no_truncation()
    whole.no_padding()
    codec = pickle.loads(pickle.dumps(kind(description(name))))
    got = list(codec.encode(pa.array(texts)))
    assert len(got) == len(texts)
    for text, ids in zip(texts, got):
        want = whole.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == want, repr(text)
        if kind is ByteLevelCodec:
            assert codec.decode(ids) == whole.decode(want, skip_special_tokens=False) == (text or "")


def test_decoding_of_broken_characters():
    codec, whole = ByteLevelCodec(description("byte_bpe_50k.json")), Tokenizer.from_str(description("byte_bpe_50k.json"))
    rng = np.random.default_rng(3)
    for _ in range(200):
        ids = rng.integers(0, 400, 12)
        assert codec.decode(ids) == whole.decode(ids.tolist(), skip_special_tokens=False)


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        ByteLevelCodec(description("word_bpe_49k.json"))


def test_words_that_normalise_to_more_than_letters():
    texts = ["plain words here", "İstanbul word", "क़ next one", "שׁ x", "it's ('s) 'tis x'll", "a1b22c ³ ª"]
    whole, encoder = Tokenizer.from_str(description("word_bpe_49k.json")), FragmentEncoder(description("word_bpe_49k.json"))
    got = [ids.tolist() for ids in encoder.encode(pa.array(texts))]
    assert got == [whole.encode(t, add_special_tokens=False).ids for t in texts]
