"""Tests for reading a corpus that has too few files to use all cores."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.support import sort_rows
from tests.support import get_physical_plan
from venuelens.limits import SMALL_INPUT_BYTES
from venuelens.llm.corpus import read_texts
from venuelens.session import settings


def test_repartitions_only_small_tables_and_preserves_rows(spark, tmp_path):
    # Synthetic random hex strings keep the file large after compression.
    texts = [None, "", *(random.Random(n).randbytes(50_000).hex() for n in range(60))]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    repartitioned_df = read_texts(spark, str(tmp_path), "documents")
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )
    assert sort_rows(repartitioned_df) == sort_rows(enumerate(texts))
    with settings(spark, {SMALL_INPUT_BYTES.setting: 1 << 20}):
        assert "Exchange" not in get_physical_plan(
            read_texts(spark, str(tmp_path), "documents")
        )
