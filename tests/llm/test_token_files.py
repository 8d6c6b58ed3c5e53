"""Token files against the tokenizers library, document by document."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from wattline.llm import token_files
from wattline.sources.tables import new_workspace

#: Made-up fragments that meet white space of every kind next to words.
FRAGMENTS = [" ", " ", "  ", "\n", " ", "word", "x.", "'s", "12", "é", "<|endoftext|>", "　"]


def test_files_hold_the_library_ids_in_order(spark, monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY), encoding="utf-8") as f:
        content = f.read()
    library = Tokenizer.from_str(content)
    rnd = random.Random(5)
    texts = ["".join(rnd.choices(FRAGMENTS, k=rnd.randrange(25))) for _ in range(1500)]
    texts += [None, "", " ", "word " * 70_000, texts[0]]
    docs = spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    folder = new_workspace(spark, "token-files-test")
    files = token_files.write_token_files(docs.repartition(7), content, folder)
    rows = sorted(token_files.read_token_files(files, folder).collect())
    assert [r.doc_id for r in rows] == [3 * i for i in range(len(texts))]
    start = 0
    for r, text in zip(rows, texts):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(r.token_ids, "<u4").tolist() == want
        assert (r.start, r.n_tokens) == (start, len(want))
        start += len(want)


def test_several_tasks_read_the_files(spark):
    files = spark.createDataFrame([(f"f{i}", 0) for i in range(40)], "file string, start long").coalesce(1)
    read = token_files.read_token_files(files, "file:///nowhere")
    assert read.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_empty_table(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY), encoding="utf-8") as f:
        content = f.read()
    folder = new_workspace(spark, "token-files-test")
    files = token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), content, folder)
    assert token_files.read_token_files(files, folder).count() == 0
