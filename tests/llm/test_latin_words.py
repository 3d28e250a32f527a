"""Latin words take the short way to their token ids."""

from __future__ import annotations

import os
import random

from pulsewire.llm import token_store


def test_latin_words_have_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    letters = [chr(i) for i in range(256) if chr(i).isalpha()]
    assert set(token_store.letter_symbols(tokenizer)) == set(letters)
    rng = random.Random(2)
    words = [a + b for a in letters for b in letters if not (a + b).isascii()]
    words += ["".join(rng.choices(letters, k=rng.randrange(1, 20))) for _ in range(5000)]
    for word, ids in zip(words, token_store.word_encoder(path, False).encode([w.encode() for w in words]), strict=True):
        assert list(memoryview(ids).cast("I")) == tokenizer.encode(word, add_special_tokens=False).ids
