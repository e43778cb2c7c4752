"""Files that tasks write themselves."""

import base64
import os

import numpy as np

from termpulse.llm import packing
from termpulse.llm.folders import arrow_uri


def test_addresses_of_shared_folders():
    assert arrow_uri("s3a://bucket/some/folder") == arrow_uri("s3n://bucket/some/folder") == "s3://bucket/some/folder"
    assert arrow_uri("hdfs://host:8020/folder") == "hdfs://host:8020/folder"
    assert arrow_uri("/local/folder") == "/local/folder"


def test_matrices_hold_every_document(spark, tmp_path):
    rank_file = str(tmp_path / "bytes.tiktoken")  # a made-up vocabulary: a token for each byte
    with open(rank_file, "wb") as out:
        out.writelines(base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256))
    texts = [None, "", "a", "long " * 30, "\u00e9\n", "a", "x" * 15, "y" * 16]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    folder = str(tmp_path / "matrices")
    packed = packing.packed_tokens(docs, row_length=16, rank_file=rank_file)
    found: dict[int, dict[int, bytes]] = {}
    for r in packing.write_matrices(packed, folder).collect():
        row = np.fromfile(os.path.join(folder, r["file"]), "<i4").reshape(-1, 16)[r["row"]]
        assert r["segment_ends"][-1] == r["n_ids"] and (row[r["n_ids"] :] == 256).all()
        for doc, offset, begin, end in zip(r["doc_ids"], r["doc_offsets"], r["position_resets"], r["segment_ends"]):
            found.setdefault(doc, {})[offset] = row[begin:end].tolist()
    whole = {doc: [i for _, ids in sorted(parts.items()) for i in ids] for doc, parts in found.items()}
    assert whole == {i: [*(t or "").encode(), 256] for i, t in enumerate(texts)}
    assert packing.write_matrices(packed.limit(0), folder + "-none").count() == 0
