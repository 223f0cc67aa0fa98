"""Tests that encryption passes text through Python UDFs in batches of a few megabytes, regardless of partition size."""

import random
from collections.abc import Iterator
from threading import Barrier

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tallyroll.concurrency import run_in_parallel
from tallyroll.plans.collect import RunArchive
from tallyroll.plans.retention import audit_archive, audit_stream_archive, purge_archive
from tallyroll.storage import sealing
from tallyroll.storage.sealing import generate_master_key
from tallyroll.streaming.pages import ContinuousCollection
from tests.builders import make_envelope, make_df, make_page, make_record
from tests.compare import row_multiset, rows

MAX_BYTES = 3 << 20
PAGE_COUNT = 120


@pytest.fixture(scope="module")
def long_pages(spark, tmp_path_factory):
    """Write a 12 MB run that compresses to about half its size to a single file, and return the dataset path."""
    # The narratives are synthetic test data: random hex digits.
    texts = (random.Random(seed).randbytes(50_000).hex() for seed in range(PAGE_COUNT))
    bodies = (
        make_envelope([{**make_record(record_id), "memorial": text}], count=PAGE_COUNT)
        for record_id, text in enumerate(texts)
    )
    pages_df = make_df(
        spark,
        "api_pages",
        [
            make_page(1, 1, page_number, body)
            for page_number, body in enumerate(bodies, 1)
        ],
    )
    path = f"{tmp_path_factory.mktemp('long')}/pages"
    pages_df.coalesce(1).write.parquet(path)
    return path


@pytest.fixture
def large_batches_fail(monkeypatch):
    compress = sealing._compress.func
    decompress = sealing._decompress.func
    max_bytes = MAX_BYTES

    def check_batch_size(batch):
        if batch.nbytes > max_bytes:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    @F.arrow_udf(BinaryType())
    def checked_compress(texts: pa.Array) -> pa.Array:
        return compress(check_batch_size(texts))

    @F.arrow_udf(BinaryType())
    def checked_decompress(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return map(
            check_batch_size,
            decompress(
                (check_batch_size(compressed), sizes) for compressed, sizes in batches
            ),
        )

    monkeypatch.setattr(sealing, "_compress", checked_compress)
    monkeypatch.setattr(sealing, "_decompress", checked_decompress)


def test_highly_compressed_batch_is_decompressed_in_chunks():
    texts = [
        None,
        b"",
        *(bytes([byte_value]) * 500_000 for byte_value in range(40)),
        None,
    ]
    compressed = sealing._compress.func(pa.array(texts))
    sizes = pa.array(None if text is None else len(text) for text in texts)
    chunks = list(sealing._decompress.func(iter([(compressed, sizes)] * 2)))
    assert max(chunk.nbytes for chunk in chunks) <= MAX_BYTES
    assert pa.concat_arrays(chunks).equals(pa.array(texts * 2))


def test_parallel_actions_do_not_share_local_properties(spark):
    barrier = Barrier(2, timeout=60)

    def set_and_get_property(value):
        spark.sparkContext.setLocalProperty("action", value)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("action")

    assert run_in_parallel(
        spark, lambda: set_and_get_property("a"), lambda: set_and_get_property("b")
    ) == ["a", "b"]


def test_collect_and_purge_use_bounded_batches(
    spark, tmp_path, long_pages, large_batches_fail
):
    archive = RunArchive(spark, str(tmp_path), generate_master_key())
    archive.collect(spark.read.parquet(long_pages))
    purge_archive(archive, 0, generate_master_key())
    assert rows(archive.records(), "record_id") == row_multiset(
        *((str(record_id),) for record_id in range(PAGE_COUNT))
    )
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_stream_collection_and_audit_use_bounded_batches(
    spark, tmp_path, long_pages, large_batches_fail
):
    job = ContinuousCollection(spark, str(tmp_path), master_key=generate_master_key())
    job.start(long_pages).awaitTermination()
    (total_bytes,) = (
        spark.read.parquet(long_pages).select(F.sum(F.octet_length("body"))).first()
    )
    assert rows(
        audit_stream_archive(job.archive), "verdict", "fetches", "readable_bytes"
    ) == row_multiset(("accepted", PAGE_COUNT, total_bytes))


def test_audit_of_unpurged_runs_uses_bounded_batches(
    spark, tmp_path, long_pages, large_batches_fail
):
    archive = RunArchive(spark, str(tmp_path), generate_master_key())
    archive.collect(spark.read.parquet(long_pages))
    expected = (
        (record_id + 1, str(record_id), False) for record_id in range(PAGE_COUNT)
    )
    assert rows(
        audit_archive(archive), "position", "record_id", "purged"
    ) == row_multiset(*expected)
