import random

import numpy as np
import pytest

from wxspark.llm import pieces

sentencepiece = pytest.importorskip("sentencepiece")


def test_ids_and_text_equal_the_librarys():
    path = pieces.model_path()
    own, library = pieces.PieceModel(open(path, "rb").read()), sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(1)
    known = sorted(own.ids)
    texts = ["", " ", " " * 70 + "hello  the", "a\tb\nc ", "<s> </s> <0x0A>"]
    texts += ["".join(rng.choice(" \n▁aeinst.,0é漢😀\x00") for _ in range(rng.randint(0, 25))) for _ in range(5000)]
    texts += ["".join(rng.choice(known) for _ in range(rng.randint(1, 6))) for _ in range(5000)]
    for text in texts:
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids)


def test_every_row_comes_back(odd_docs):
    found = {r.doc_id: r for r in pieces.encode_decode(odd_docs, pieces.model_path()).collect()}
    for row in odd_docs.collect():
        assert found[row.doc_id].decoded == (row.text or "").replace("▁", " ")
