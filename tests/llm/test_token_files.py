import io
import zlib
from pathlib import Path

import numpy as np
import pytest

from airledger.errors import InputError
from airledger.llm.queries import EXPORT_TOKENIZER, export_token_ids
from airledger.llm.tasks import lengths_to_offsets
from airledger.llm.token_files import (
    Shard,
    ShardWriter,
    pack_bits,
    read_token_files,
    unpack_bits,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    reference_token_ids,
    read_rows,
    write_tables,
)


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_is_contiguous_and_round_trips(width):
    ids = np.append(
        np.random.default_rng(width).integers(0, 2**width, 129), 2**width - 1
    )
    packed = pack_bits(ids, width)
    assert packed == sum(
        int(token_id) << i * width for i, token_id in enumerate(ids)
    ).to_bytes(24 * width, "little")
    assert unpack_bits(packed, width)[:130].tolist() == ids.tolist()


def test_shard_supports_random_access_reads():
    ids = np.random.default_rng(1).integers(0, 2**13, 1000, np.uint32)
    stream = io.BytesIO()
    writer = ShardWriter(stream, width=13, block_ids=128)
    writer.add([None, 5], ids[:300], np.array([0, 1, 300]))
    writer.add([9], ids[300:], np.array([0, 700]))
    assert writer.finish() == 1000

    shard = Shard(stream)
    assert shard.doc_ids.to_pylist() == [None, 5, 9]
    assert shard.document(1).tolist() == ids[1:300].tolist()
    for start, end in [(0, 1000), (127, 129), (128, 256), (999, 1000), (500, 500)]:
        assert shard.read(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        shard.read(0, 1001)
    with pytest.raises(ValueError, match="cut off"):
        Shard(io.BytesIO(stream.getvalue()[:-1]))


def test_export_orders_documents_across_shards(spark, sample, tmp_path):
    session = spark.newSession()
    output_dir = f"{tmp_path}/token ids"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [*read_rows(sample, "documents", "doc_id", "text")[::-1], *EDGE_CASE_ROWS]
    data_dir = write_tables(tmp_path, documents=rows)
    actual = sorted(
        export_token_ids(session, data_dir, output_dir).collect(),
        key=lambda row: row["start"],
    )

    ids_per_doc = reference_token_ids(EXPORT_TOKENIZER, (text for _, text in rows), 2)
    expected = [
        (row[0], len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids in zip(rows, ids_per_doc, strict=True)
    ]
    assert sort_rows(
        (doc_id, n_tokens, checksum) for doc_id, _, n_tokens, checksum in actual
    ) == sort_rows(expected)
    assert [row["doc_id"] for row in actual] == [row[0] for row in sort_rows(expected)]
    assert [row["start"] for row in actual] == lengths_to_offsets(
        [row["n_tokens"] for row in actual]
    )[:-1].tolist()
    shards = list(Path(output_dir).glob("shards/*.bin"))
    assert len(shards) > 1 and sum(
        shard.stat().st_size for shard in shards
    ) < 2.05 * sum(map(len, ids_per_doc))

    # Simulate an orphaned partial shard left by a task whose executor was lost.
    Path(output_dir, "shards/000000-stray.bin").write_bytes(
        shards[0].read_bytes()[:100]
    )
    assert read_token_files(spark, output_dir).count() == len(rows)
    with pytest.raises(InputError, match="already holds"):
        export_token_ids(spark, data_dir, output_dir)
