"""Ids put together from known pieces equal those that the vocabulary gives for whole texts."""

import random

import numpy as np

from grantflow.llm import encoding


def test_pieces_give_the_ids_of_whole_texts():
    encoder = encoding.TextEncoder(encoding.vocabulary())
    letters = [chr(i) for i in range(33, 0x530) if chr(i).isprintable()]
    rng = random.Random(3)
    pool = [chr(i) for i in range(33, 0x3000) if chr(i).isprintable()] + list("  \n'.,#sStTΣσ") * 300
    texts = ["", "it's' x's, 'tis abc### a_b <|endoftext|>", "tab\tand\rno-break space", *(f"a{c}b {c} A{c}., x" for c in letters)]
    texts += ["".join(rng.choice(pool) for _ in range(60)) for _ in range(3000)]
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in whole]
