"""Test the physical plan properties that determine whether a load scales."""

import contextlib
import io
import re

import pytest

from vectorload import prepare
from vectorload.jobs import discover_jobs
from vectorload.jobs.classes import ARTICLE, FULL_ARTICLE, GAME
from vectorload.jobs.inputs import PER_TENANT, read_article_rows
from vectorload.jobs.loads.relational import denormalize_orders
from vectorload.jobs.tables import read_table
from vectorload.operators.messages import Route, build_routed_objects
from vectorload.operators.objects import accepted, build_objects, rejected
from vectorload.options import Roles

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if not job.__module__.endswith(".remote")
}


def get_initial_plan(df) -> str:
    """Return the formatted physical plan before adaptive query execution (AQE) changes it."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.select("*").explain("formatted")
    return stdout.getvalue()


def nodes(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", JOBS)
def test_result_plan_has_no_python_cartesian_or_nested_loop_nodes(runs, name):
    forbidden_pattern = r"Python|Pandas|InArrow|Cartesian|NestedLoop"
    assert [
        node
        for node in nodes(get_initial_plan(runs(JOBS[name])[0]))
        if re.search(forbidden_pattern, node)
    ] == []


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name.startswith(("encode_", "vectors_"))]
)
def test_encoding_does_not_shuffle(runs, name):
    assert "Exchange" not in nodes(get_initial_plan(runs(JOBS[name])[0]))


def test_unkeyed_load_is_single_stage_and_prunes_columns(spark, tables, target):
    target.create_classes(FULL_ARTICLE)
    articles_df = read_table(spark, tables, "articles")
    options = {
        "className": FULL_ARTICLE.name,
        "path": target.path,
        "ignore": articles_df.columns,
    }
    plan = get_initial_plan(prepare(articles_df, options))
    assert not {"Exchange", "Sort"} & set(nodes(plan))
    assert "embedding" not in re.search("ReadSchema: .*", plan).group()


def test_single_row_group_table_loads_without_shuffle(spark, data_root, target):
    target.create_classes(ARTICLE)
    df = read_article_rows(spark, str(data_root / "sf0.1")).select(
        *ARTICLE.property_names
    )
    assert "Exchange" not in nodes(
        get_initial_plan(prepare(df, className="Article", path=target.path))
    )


def test_rejected_row_filter_is_pushed_down_to_scan(spark, tables):
    df = read_article_rows(spark, tables).drop("id_col", "updated_at", "row_id")
    plan = get_initial_plan(
        rejected(build_objects(df, ARTICLE, Roles(vector="embedding")))
    )
    assert re.search(
        r"PushedFilters: .*word_count,2147483647.*IsNull\(embedding\)", plan
    )


def test_keyed_load_shuffles_once_after_partial_aggregation(spark, tables, target):
    target.create_classes(ARTICLE)
    df = read_article_rows(spark, tables, "tenant_name")
    plan = get_initial_plan(
        prepare(df, PER_TENANT, className=ARTICLE.name, path=target.path)
    )
    assert nodes(plan).count("Exchange") == 1
    assert plan.index("partial_max_by") < plan.index(") Exchange")


def test_line_items_are_shuffled_once_before_collect_list(spark, tables):
    input_dfs = (
        read_table(spark, tables, name) for name in ("orders", "lineitem", "customer")
    )
    plan = get_initial_plan(denormalize_orders(*input_dfs))
    shuffles = re.findall(r"\) Exchange\nInput .*", plan)
    (lineitem_shuffle,) = [shuffle for shuffle in shuffles if "l_quantity" in shuffle]
    assert plan.index(lineitem_shuffle) < plan.index("partial_collect_list")
    assert not [
        shuffle for shuffle in shuffles if re.search(r"\b(buf|lines)#", shuffle)
    ]
    assert len(re.findall(r"ReadSchema: struct<o_orderkey", plan)) == 1


def test_routed_messages_are_scanned_and_parsed_once(spark, tables):
    route = Route(GAME, Roles(id="id_column"))
    messages_df = read_table(spark, tables, "topic_messages")
    plan = get_initial_plan(
        accepted(build_routed_objects(messages_df, {"games": route, "people": route}))
    )
    assert (nodes(plan).count("Scan"), plan.count("parseJson")) == (1, 1)


def test_topic_routing_summary_scans_receipts_once_and_prunes_payload_columns(runs):
    plan = get_initial_plan(runs(JOBS["stream_route_topics"])[0])
    scans = re.findall(r"ReadSchema: .*", plan)
    assert len([scan for scan in scans if "outcome" in scan]) == 1
    assert not [scan for scan in scans if re.search("properties_json|vector", scan)]
    assert nodes(plan).count("Exchange") == 2
