from pyspark.sql.functions import col, concat, lit, lpad

from tests.support import create_df, get_physical_plan
from tradeflow.columns import LABEL_COLUMNS
from tradeflow.operators.extract import study_extract
from tradeflow.operators.joins import drop_keys, join_lookup
from tradeflow.runtime.scratch import materialize
from tradeflow.runtime.sizing import decoded_bytes, is_small, materialize_if_large
from tradeflow.sources.release import Release


def test_large_highly_compressible_key_set_is_not_broadcast(spark):
    digits = lpad(col("id").cast("string"), len(LABEL_COLUMNS), "0")
    labels = [
        concat(lit("a long and repetitive label "), digits.substr(position, 1)).alias(
            name
        )
        for position, name in enumerate(LABEL_COLUMNS, 1)
    ]
    keys_df = materialize(spark.range(1_000_000).select(*labels), "keys")
    df = spark.range(999_000, 1_001_000).select(*labels)
    assert "BroadcastHashJoin" in get_physical_plan(
        df.join(keys_df, list(LABEL_COLUMNS), "left_anti")
    )

    assert not is_small(keys_df)
    for filtered_df in (
        drop_keys(df, keys_df, LABEL_COLUMNS),
        join_lookup(df, keys_df, LABEL_COLUMNS, "left_semi"),
    ):
        assert len(filtered_df.collect()) == 1000
        assert "Broadcast" not in get_physical_plan(filtered_df)


def test_key_size_is_measured_during_materialization(spark, monkeypatch):
    rows = [("é", "other"), ("é", None), (None, "other")] * 1000
    df = create_df(spark, "key string, value string", rows)
    key_bytes = decoded_bytes(df.select("key"))
    monkeypatch.delattr("tradeflow.runtime.sizing.decoded_bytes")
    assert is_small(materialize_if_large(df.limit(0), ["key"]).select("key"))
    keys_df = materialize_if_large(df, ["key"]).select("key")
    for limit in (key_bytes, key_bytes - 1):
        monkeypatch.setattr("tradeflow.runtime.sizing.BROADCAST_LIMIT", limit)
        assert is_small(keys_df) == (limit == key_bytes)


def test_extract_broadcasts_taxon_names(spark, small_release):
    release = Release(spark, small_release)
    assert "BroadcastHashJoin" in get_physical_plan(
        study_extract(release["flows"], release["taxa"])
    )


def test_decoded_bytes_includes_nested_string_and_binary_values(spark):
    schema = "`a.b` string, items array<struct<n: int, text: string>>, tags map<string, binary>"

    def measure_bytes(text):
        row = (text, [{"n": 1, "text": text}, None], {"key": text.encode()})
        return decoded_bytes(create_df(spark, schema, [row, (None, None, None)]))

    assert measure_bytes("é" * 500) - measure_bytes("") == 3000
    assert decoded_bytes(create_df(spark, schema, [])) == 0
