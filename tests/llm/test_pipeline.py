"""The corpus pipeline on the small test tables."""

import os

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm.decontamination import without_benchmark
from revlens.llm.near_duplicates import one_per_group
from revlens.llm.tokens import END_ID, ID_TYPE, tokenizer_file


def test_stages_keep_the_documents_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        assert 0.5 * left < docs.count() <= left
        left = docs.count()
    name, stage = corpus_pipeline.STAGES[-1]
    packed = stage(spark, docs, folder).checkpoint()
    assert packed.select("doc_id").distinct().count() == left
    sequences = {}
    for r in packed.orderBy("sequence_id", "offset").collect():
        so_far = sequences.setdefault(r["sequence_id"], [])
        ids = np.frombuffer(r["ids"], ID_TYPE).tolist()
        assert r["offset"] == len(so_far) and r["length"] == len(ids)
        so_far += ids
    assert max(map(len, sequences.values())) <= 1024
    # A sequence of whole documents reads as their masked texts.
    whole = (F.col("piece") == 0) & F.hex("ids").endswith(np.array([END_ID], ID_TYPE).tobytes().hex())
    some = {r["sequence_id"] for r in packed.groupBy("sequence_id").agg(F.min(whole).alias("whole")).where("whole").collect()}
    tokenizer = Tokenizer.from_file(tokenizer_file())
    end = tokenizer.id_to_token(END_ID)
    texts = {r["text"] or "" for r in docs.collect()}
    for sequence in list(some)[:50]:
        read = tokenizer.decode(sequences[sequence], skip_special_tokens=False).split(end)
        assert read.pop() == "" and all(text in texts for text in read)
    assert some


def test_stages_decide_on_rows_not_ids(spark, scratch):
    copied, own, leak = (" ".join(f"{w}{i}" for i in range(60)) for w in ("copy", "own", "leak"))
    rows = [(1, copied), (1, copied), (2, copied), (2, own), (None, copied), (3, leak), (3, "clean"), (None, leak)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in one_per_group(spark, docs, scratch).collect()]
    assert sorted(left, key=str) == sorted([(1, copied), (2, own), (3, leak), (3, "clean")], key=str)
    folder = os.path.join(scratch, "rows-not-ids")
    spark.createDataFrame([(7, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    clean = [tuple(r) for r in without_benchmark(spark, docs, folder).collect()]
    assert sorted(clean, key=str) == sorted([r for r in rows if r[1] != leak], key=str)
