"""Digests that the corpus jobs return, against plain ones."""

import hashlib
import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from journey.llm import jobs
from journey.llm.alignment import align_tokens


def test_packed_documents_carry_checksums_of_their_ids(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    ids = {d: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4") for d, t in texts.items()}
    found = jobs.packed_documents(spark, folder).collect()
    assert sum(r.length for r in found) == sum(map(len, ids.values()))
    for r in found:
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert (len(piece), zlib.crc32(piece.tobytes()), len(ids[r.doc_id])) == (r.length, r.ids_crc32, r.doc_tokens)


def test_aligned_groups_are_hashed_unless_there_are_none(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    files = [jobs.tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    plain = {r.doc_id: r.groups for r in align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), *files).collect()}
    for r in jobs.aligned_tokenizers(spark, folder).collect():
        assert r.groups_sha256 == (hashlib.sha256(plain[r.doc_id].encode()).hexdigest() if plain[r.doc_id] else "")
