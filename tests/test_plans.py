"""Physical-plan checks: pruning and pushdown at the scan, one client exchange, no Python in the log path."""

from trailvec.jobs import history
from trailvec.jobs.history import stages
from trailvec.plans.sessions import sessions_from_log


import contextlib
import io


def plan_of(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scan_pushes_partition_days_and_prunes_columns(spark, sf01):
    plan = plan_of(history.find_editors(spark, sf01))
    assert "PushedFilters" in plan and "year" in plan and "day" in plan
    assert "ReadSchema: struct<year:int,month:int,day:int,client_ip:string,user_agent:string," \
           "x_forwarded_for:string,uri_query:string>" in plan


def test_pageview_filters_reach_the_scan(spark, sf01):
    plan = plan_of(stages(spark, sf01).human_pageviews)
    assert "IsNotNull(is_pageview)" in plan and "EqualTo(webrequest_source,text)" in plan


def test_session_windows_share_one_client_exchange(spark, sf01):
    plan = plan_of(sessions_from_log(stages(spark, sf01).active, "en"))
    tree = plan.split("\n\n")[0]
    lines = tree.splitlines()
    first_window = min(i for i, line in enumerate(lines) if "Window" in line)
    # Above the first window operator (the plan prints top-down) no exchange may appear:
    # the windows and the grouping into sessions all reuse the client partitioning.
    assert not any("Exchange" in line for line in lines[:first_window])


def test_log_path_has_no_python(spark, sf01):
    for df in [stages(spark, sf01).active, sessions_from_log(stages(spark, sf01).active)]:
        plan = plan_of(df)
        for node in ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"]:
            assert node not in plan
