"""Token files against encoding each text by itself."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nimbuslake.llm.token_files import pack_ids, read_ids, read_token_files, unpack_ids, write_token_files
from nimbuslake.sources.storage import new_work_dir

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")

# Texts made up for the test: blanks of all kinds, split characters, joined punctuation, a long one.
TEXTS = [None, "", " ", "don't stop.It's 3.14!?  Two  blanks\n\n\tand a tab ", "r\r\nn\xa0no　break", "漢字 é😀 naïve-café",
         "same", "same", "x" * 3000, "word, " * 400_000]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 40), st.integers(0, 2 ** 32 - 1)), max_size=400), st.data())
def test_blocks_give_back_any_stretch(ids, data):
    blocks, starts = pack_ids(np.array(ids, np.uint32))
    a = data.draw(st.integers(0, len(ids)))
    b = data.draw(st.integers(a, len(ids)))
    assert unpack_ids(blocks, starts, a, b).tolist() == ids[a:b]


def test_files_hold_every_document_in_order(spark):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    rows = [(7 * k % 10, t, "extra") for k, t in enumerate(TEXTS)] + [(3, "again", None)]
    docs = spark.createDataFrame(rows, "id BIGINT, body STRING, part STRING").repartition(3)
    path = new_work_dir(spark, "token-files")
    write_token_files(docs, VOCABULARY, path, doc_id="id", text="body", segment_ids=1000)
    got = sorted(read_token_files(spark, path, with_ids=True).collect(), key=lambda r: r.start)
    encoded = {(i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])) for i, t, _ in rows}
    assert len(got) == len(rows) and {(r.doc_id, tuple(r.ids)) for r in got} == encoded
    assert [r.doc_id for r in got] == sorted(i for i, *_ in rows)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got[:-1])]).tolist()
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.n_tokens == len(r.ids) for r in got)
    everything = [i for r in got for i in r.ids]
    for start, length in ((0, 10), (777, 5000), (len(everything) - 3, 10), (len(everything), 5)):
        assert read_ids(spark, path, start, length).tolist() == everything[start:start + length]


def test_no_documents(spark):
    path = new_work_dir(spark, "token-files")
    write_token_files(spark.createDataFrame([], "doc_id BIGINT, text STRING"), VOCABULARY, path)
    assert read_token_files(spark, path).count() == 0 and len(read_ids(spark, path, 0, 5)) == 0


@pytest.mark.parametrize("text", ["a.b,c;d", "x<|endoftext|>y", "it's 'so' “quoted”…", "tab\tand\n\n new  line \n", "ab c \x0b d"])
def test_chunks_don_t_change_ids(text):
    from nimbuslake.llm.token_files import _Ids
    with open(VOCABULARY, "rb") as f:
        ids = _Ids(f.read())
    assert np.frombuffer(ids.of([text])[0], "<u4").tolist() == ids.tokenizer.encode(text, add_special_tokens=False).ids
