import pickle
import subprocess
import sys

import pyarrow.compute as pc
import pytest

from chartlake.llm.batches import (
    add_computed_columns,
    limit_batch_bytes,
    broadcast_model,
)
from chartlake.llm.documents import sanitize_text
from chartlake.llm.jaccard.shingles import Similarity
from tests.llm.corpus import documents
from tests.support import get_executed_plan

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_slice_size_is_bounded_and_filter_does_not_reevaluate_udf(spark):
    def count_slice_bytes(texts):
        return {"bytes": [pc.sum(pc.binary_length(texts)).as_py()] * len(texts)}

    df = documents(
        spark, [(n, "x" * (500 if n == 7 else 10)) for n in range(50)], partitions=1
    )
    sizes_df = add_computed_columns(
        df, sanitize_text(), count_slice_bytes, "bytes long", slice_size=30
    )
    oversized_df = sizes_df.filter("bytes > 30")
    assert [(row.doc_id, row.bytes) for row in oversized_df.collect()] == [(7, 500)]
    assert get_executed_plan(oversized_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(("own", "expected"), [(None, "4000000"), ("1234", "1234")])
def test_limit_batch_bytes_preserves_session_override(spark, own, expected):
    session = spark.newSession()
    if own:
        session.conf.set(MAX_BATCH_BYTES_KEY, own)
    limit_batch_bytes(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == expected


def test_broadcast_model_unpickles_without_package_installed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "broadcast", pickle.dumps)
    payload = broadcast_model(spark, Similarity(min_percent=75))
    load_script = "import pickle, sys; print(pickle.load(sys.stdin.buffer).radius)"
    block_import_script = "import sys; sys.modules['chartlake'] = None"
    worker_command = [sys.executable, "-c", f"{block_import_script}; {load_script}"]
    assert (
        subprocess.check_output(worker_command, input=payload, cwd=tmp_path).strip()
        == b"0.25"
    )
