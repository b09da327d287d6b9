"""Word by word token ids."""

from __future__ import annotations

import os

from sparkrec.llm.token_ids import WordTokenizer


def test_a_full_memory_keeps_the_words_of_the_texts_at_hand(monkeypatch):
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.MOST_WORDS = 4
    learned = []
    learn = tokenizer._learn
    monkeypatch.setattr(tokenizer, "_learn", lambda *parts: (learned.append(sorted(w for p in parts for w in p.values())), learn(*parts)))
    texts = [b"the cat sat", b"The dog; the cat", b"it's the dog"]
    for text in texts:
        alone = tokenizer.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        assert tokenizer.encode([text])[0].tolist() == alone
    assert learned == [["cat", "sat", "the"], [";", "dog"], ["it's"]]
