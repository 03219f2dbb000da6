"""Tests that versioned tables reflect all committed changes and are compacted into few layers."""

import random
from pathlib import Path

from pyspark.sql import functions as F

from kinfold.cli import main
from kinfold.sources import versions as layered
from kinfold.sources.versions import Versions
from tests.support import to_multiset


def test_upserts_and_deletes_match_reference_dict_across_compactions(spark, tmp_path):
    rng, expected, expected_log = random.Random(3), {}, []
    for step in range(11):
        changes = {key: [step] * rng.randrange(3) for key in rng.sample(range(12), 4)}
        if step == 0:
            changes = {key: [rng.randrange(10**9)] for key in range(3000)}
        rows = [
            (key, value)
            for key, values in changes.items()
            for value in values or [None]
        ]
        batch_df = spark.createDataFrame(rows, "key int, value int").coalesce(1)
        with Versions(spark, str(tmp_path)).draft() as draft:
            draft.append(
                "log", draft.upsert("rows", batch_df, ["key"], gone=F.isnull("value"))
            )
        expected |= changes
        expected_log += [row for row in rows if row[1] is not None]

    version = Versions(spark, str(tmp_path)).current()
    assert version.number == 10
    assert all(len(table.layers) <= 5 for table in version.tables.values())
    assert version.tables["rows"].layers[0].name.startswith("rows/000000000-")
    assert to_multiset(version.read("log")) == to_multiset(expected_log)
    assert to_multiset(version.read("rows")) == to_multiset(
        (key, value) for key, values in expected.items() for value in values
    )
    keys_df = spark.range(0, 12, 2).select(F.col("id").cast("int").alias("key"))
    result_df = version.lookup("rows", keys_df)
    assert to_multiset(result_df) == to_multiset(
        (key, value) for key in range(0, 12, 2) for value in expected[key]
    )


def test_lookup_prunes_buckets_in_layers_of_any_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layered, "BUCKET_BYTES", 8_000)
    store = Versions(spark, str(tmp_path))
    keys = [0, 7, 14, 9_000, 19_999, 50_000]
    for step in (1, 7, 1_000):
        with store.draft() as draft:
            batch_df = spark.range(0, 20_000, step, 1).selectExpr(
                "id", f"{step} AS step", "xxhash64(id) AS bulk"
            )
            draft.upsert(
                "rows",
                batch_df,
                ["id"],
                gone=(F.col("id") == 14) & (F.col("step") == 7),
            )
    assert [layer.buckets for layer in store.current().tables["rows"].layers] == [
        32,
        8,
        1,
    ]
    result_df = store.current().lookup(
        "rows", spark.createDataFrame([(key,) for key in keys], "id int")
    )
    assert to_multiset(result_df.drop("bulk")) == to_multiset(
        [(0, 1_000), (7, 7), (9_000, 1_000), (19_999, 7)]
    )
    assert len(result_df.inputFiles()) <= 2 * len(keys) + 1
    assert store.read("rows").count() == 19_999
    assert store.current().lookup("rows", spark.range(0)).isEmpty()


def test_read_since_skips_older_layers(spark, tmp_path):
    store = Versions(spark, str(tmp_path))
    for month in (1, 2):
        with store.draft() as draft:
            draft.append("rows", spark.range(month, month + 1), until=f"2024-0{month}")
    assert [
        store.current().read("rows", since=f"2024-0{month}").count()
        for month in (1, 2, 3)
    ] == [2, 1, 0]


def test_writer_deletes_only_its_own_expired_layers(spark, tmp_path, capsys):
    for num_writes in (1, 4):
        store = Versions(spark, str(tmp_path), keep=2)
        for row_count in range(num_writes):
            with store.draft() as draft:
                draft.write("rows", spark.range(row_count))
    assert store.read("rows").count() == 3
    assert sorted(int(layer.name[:9]) for layer in (tmp_path / "rows").iterdir()) == [
        0,
        3,
        4,
    ]
    assert [int(Path(layer).name[:9]) for layer in store.unused_layers()] == [0, 3]
    main(["unused", str(tmp_path)])
    assert capsys.readouterr().out.split() == store.unused_layers()
