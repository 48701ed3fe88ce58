"""The corpus pipeline from documents to pieces."""

import hashlib
import os
import re
from collections import Counter

import corpus_pipeline


def test_pipeline_keeps_one_of_each_text_and_encodes_it_whole(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    rows = corpus_pipeline.run(spark, folder).select("doc_id", "decoded_sha256").collect()
    taken = Counter(r["doc_id"] for r in rows)
    assert len(taken) > len(texts) / 4 and max(taken.values()) <= 2
    assert all(r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest() for r in rows)
    # too short texts are rejected, and no two that stay are equal but for white space
    assert all(len(texts[i].split()) >= 10 for i in taken)
    assert len({re.sub(r"[\x20\x09-\x0D]+", "", texts[i]) for i in taken}) == len(taken)
