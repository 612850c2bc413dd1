"""The word encoder's memory does not change its results."""

import os

import pyarrow as pa

from keyfold.llm.encoding import LONGEST_KEPT, WordEncoder


def test_forgetting_between_tasks_keeps_results():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["The cat sat on the mat", "", "new\nlines  and gaps ", "x" * (LONGEST_KEPT + 1) + " the Cat's 42 naïve 漢字 end"]
    encoder = WordEncoder(path)
    expected = [b"".join(i.to_bytes(4, "little") for i in encoder.tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    for _ in range(3):
        assert encoder.encode(pa.array(texts)) == expected
        encoder.forget_rare()
        assert not encoder.young and all(len(w) <= LONGEST_KEPT for w in encoder.old)
    encoder.encode(pa.array(["the cat"]))
    encoder.forget_rare()
    assert set(encoder.old) == {"the", "cat"}
    assert encoder.encode(pa.array(texts)) == expected
