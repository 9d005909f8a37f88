"""Stored versions of the slot map, and what each placed record carries."""

import zlib

from ledgerline.llm import shard_map


def test_later_runs_edit_the_stored_map(spark, tmp_path):
    folder = str(tmp_path / "maps")
    docs = spark.range(4000).selectExpr("id AS doc_id", "repeat('x', CAST(id % 89 AS int)) AS text")
    runs = [{row.doc_id: row for row in shard_map.shard_documents(docs.where(f"doc_id < {rows}"), shards, 512, folder).collect()}
            for rows, shards in ((3000, 5), (4000, 5), (4000, 6))]
    assert [{row.map_version for row in run.values()} for run in runs] == [{1}, {2}, {3}]
    assert [len(run) for run in runs] == [3000, 4000, 4000] and shard_map.latest_version(spark, folder) == 3
    moved = [sum(new[doc].shard != row.shard for doc, row in old.items()) / len(old) for old, new in zip(runs, runs[1:])]
    assert moved[0] < 0.15 and moved[1] < 0.35
    assert shard_map.read_slot_map(spark, folder, 1).select("shard").distinct().count() == 5


def test_odd_rows_are_placed_with_size_and_checksum(spark):
    rows = [(1, "\u00e9 one", 7), (1, "\u00e9 one", 7), (None, None, 7), (None, "", 7), (2, "w" * 100_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    found = shard_map.shard_documents(docs, 3).select("doc_id", "size", "text_crc32").collect()
    expected = [(doc, len((text or "").encode()) + 8, zlib.crc32((text or "").encode())) for doc, text, _ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
