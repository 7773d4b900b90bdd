"""Pipeline declarations: defaults, required settings, rejected declarations."""

import pytest

from changeflow.spec import Pipeline, PipelineError, validate_declarations

REQUIRED = {
    "name": "orders",
    "topic": "cdcsrc.shop.orders",
    "target_path": "/lake/bronze/orders",
    "partition_columns": ["dt"],
    "checkpoint_path": "/lake/checkpoints/orders",
}


def test_defaults():
    p = Pipeline.from_mapping(REQUIRED)
    assert p.mode == "append" and p.primary_keys == () and p.max_offsets_per_trigger == 100000
    assert p.optimize_after_write and not p.vacuum_enabled and p.vacuum_retention_hours == 168
    assert p.bootstrap_servers == "localhost:9092" and p.schema_registry_url == "http://localhost:8081"


def test_overrides_and_key_order():
    p = Pipeline.from_mapping(dict(REQUIRED, mode="upsert", primary_keys=["order_id", "item_id"], bootstrap_servers="b:1"))
    assert p.primary_keys == ("order_id", "item_id") and p.bootstrap_servers == "b:1"


@pytest.mark.parametrize("missing", sorted(REQUIRED))
def test_each_required_setting(missing):
    with pytest.raises(PipelineError):
        Pipeline.from_mapping({k: v for k, v in REQUIRED.items() if k != missing})


@pytest.mark.parametrize(
    "changes",
    [{"mode": "upsrt"}, {"mode": "upsert"}, {"max_offsets_per_trigger": -5}, {"json_columns": {"address": "blob"}}],
)
def test_invalid_declarations(changes):
    with pytest.raises(PipelineError):
        Pipeline.from_mapping(dict(REQUIRED, **changes))


def test_unknown_transform_fails_before_any_stream():
    p = Pipeline.from_mapping(dict(REQUIRED, transformations=["transforms.nope"]))
    with pytest.raises(ValueError):
        p.resolved_transforms()


def test_table_of_declarations(spark):
    schema = (
        "name string, topic string, mode string, primary_keys array<string>, max_offsets_per_trigger bigint, "
        "target_path string, partition_columns array<string>, checkpoint_path string, "
        "json_columns array<struct<column:string,mode:string>>, transformations array<string>, "
        "transform_config array<struct<key:string,value:string>>, optimize_after_write boolean, "
        "vacuum_enabled boolean, vacuum_retention_hours int, bootstrap_servers string, schema_registry_url string"
    )
    rows = [
        ("a", "t", None, [], None, "/p", [], "/c", [], [], [], None, None, None, None, None),
        ("b", "t", "upsert", [], None, "/p", [], "/c", [], [], [], None, None, None, None, None),
        ("b", "t", "append", [], -1, "/p", None, "/c", [("x", "blob")], [], [], None, None, None, None, None),
        ("B ", None, "upsrt", ["k"], 5, None, ["dt"], "/c", [], [], [], False, True, 72, "h:1", "http://r"),
    ]
    got = {(r.name, tuple(r.errors)) for r in validate_declarations(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        ("a", ()),
        ("b", ("name", "primary_keys")),
        ("b", ("json_columns", "max_offsets_per_trigger", "name", "partition_columns")),
        ("B ", ("mode", "target_path", "topic")),
    }
