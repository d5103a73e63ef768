"""Words that a worker meets for the first time are cut into pieces together, and as each would be alone."""

from gavel.llm.bpe import PairEncoder
from gavel.llm.queries import tokenizer_json

#: White space other than that between words, and letters that change with their neighbours; made up for the test.
ODD = ["\u00a0", "a\u00a0b", "\u0301e", "e\u0301", "\u2003x", "it's", "x\u0085", "12,5"]


def test_new_words_are_cut_together():
    coder, calls = PairEncoder(tokenizer_json()), []
    own = coder.normalizer

    class Counted:
        def normalize_str(self, text: str) -> str:
            calls.append(text)
            return own.normalize_str(text)

    coder.normalizer = Counted()
    coder.encode(" ".join(f"word{i}x don't" for i in range(500)).encode())
    assert len(calls) == 1


def test_odd_words_keep_their_own_ids():
    for words in (ODD, ODD[2:4] + ["one"], ["one", *ODD[:2]], ODD[5:6]):
        apart, together = PairEncoder(tokenizer_json()), PairEncoder(tokenizer_json())
        assert together.encode(" ".join(words).encode()) == b"".join(apart.encode_word(w.encode()) for w in words)
