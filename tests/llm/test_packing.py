import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cdmspark.llm.bpe import read_vocabulary
from cdmspark.llm.packing import pack_documents

from .helpers import ODD_TEXTS, documents, random_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("size", [16, 256])
def test_every_id_lies_in_one_piece_and_nothing_is_padded(spark, size):
    texts = [*ODD_TEXTS, *random_texts(300)]
    rows = pack_documents(documents(spark, texts).repartition(3), read_vocabulary(PATH), size).collect()
    library, docs, sequences = Tokenizer.from_file(PATH), defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(docs[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == want
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(want)}
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in pieces]).tolist()
        assert [r.offset for r in pieces] == [0, *ends[:-1]]
        assert ends[-1] <= size and ends[-1] & (ends[-1] - 1) == 0


def test_empty_table_and_bad_size(spark):
    assert pack_documents(documents(spark, []), read_vocabulary(PATH)).isEmpty()
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), read_vocabulary(PATH), 100)
