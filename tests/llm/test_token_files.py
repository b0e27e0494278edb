"""Token files read back against direct encoding of every text."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from paddock.llm.token_files import read_token_files, write_token_files
from tests.llm.rows import ODD, documents, prose


def test_files_hold_what_the_tokenizer_gives(spark, scratch):
    rng = random.Random(3)
    letters = "aZéИ漢 ' \t\n\r\x0b  .,-_0179<|>́İßſK"
    texts = [*ODD, *(prose(rng, 50) for _ in range(50)), *("".join(rng.choices(letters, k=60)) for _ in range(1500))]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    write_token_files(documents(spark, texts), scratch + "/tokens", path, 1)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, scratch + "/tokens").collect()}
    start = 0
    for i, text in sorted((((i * 7919) % 100_003, t) for i, t in enumerate(texts)), key=lambda x: x[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert got.pop(i) == (start, len(ids), zlib.crc32(np.array(ids, "<u4"))), repr(text)
        start += len(ids)
    assert not got


def test_no_rows_and_null_ids(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(None, "x"), (2, None), (2, "y")], "doc_id long, text string")
    write_token_files(docs, scratch + "/some", path, 1)
    rows = read_token_files(spark, scratch + "/some").orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(None, 0, 2), (2, 2, 1), (2, 3, 2)]
    write_token_files(docs.where("false"), scratch + "/none", path, 1)
    assert read_token_files(spark, scratch + "/none").count() == 0
