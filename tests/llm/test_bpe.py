import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cdmspark.llm.bpe import WordBpe, decode_documents, encode_documents, read_vocabulary
from cdmspark.llm.jobs import bpe_round_trip

from ..conftest import SMALL
from .helpers import ODD_TEXTS, documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
OWN, LIBRARY = WordBpe(read_vocabulary(PATH)), Tokenizer.from_file(PATH)


def same(text):
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    assert OWN.encode(text).tolist() == ids
    assert OWN.decode(ids) == LIBRARY.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["'s", "'", "ΑΣ", "é", "e\u0301", " ", "\n", "\x1c", "\x85", "<|", "İ",
                                 "<|endoftext|>", "1", "²", "½", "ß", "漢", "😀", "_", "theon",
                                 "erstwhile", "DON'T"]), max_size=12).map("".join))
def test_equals_library(text):
    same(text)


@pytest.mark.parametrize("text", [t for t in ODD_TEXTS if t])
def test_odd_texts(text):
    same(text)


def test_round_trip_of_table(spark):
    texts = [*ODD_TEXTS, "One"]
    encoded = encode_documents(documents(spark, texts), read_vocabulary(PATH))
    rows = {r.doc_id: r for r in decode_documents(encoded, read_vocabulary(PATH)).collect()}
    for i, text in enumerate(texts):
        ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids
        assert rows[i].decoded == LIBRARY.decode(ids, skip_special_tokens=False)
    assert encode_documents(documents(spark, []), read_vocabulary(PATH)).isEmpty()


def test_job_digests(spark):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{SMALL}/documents.parquet").collect()}
    rows = bpe_round_trip(spark, SMALL).collect()
    assert len(rows) == len(docs)
    for r in rows:
        ids = LIBRARY.encode(docs[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        text = LIBRARY.decode(ids, skip_special_tokens=False)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_forgetting_changes_nothing(monkeypatch):
    monkeypatch.setattr("cdmspark.llm.bpe.REMEMBERED", 2)
    fresh = WordBpe(read_vocabulary(PATH))
    text = "one two three, two one. One two!"
    assert np.array_equal(fresh.encode(text), OWN.encode(text))
