"""Physical-plan properties the jobs rely on at scale."""

from clickwave.plans import clicks, text


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark, sf001):
    plan = plan_text(clicks.log_outcomes(spark, sf001))
    assert "PushedFilters: [In(topic, [weblog.main,weblog.mobile])]" in plan
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("timestamp" not in line and "key:" not in line for line in read)


def test_counters_are_one_partial_aggregation_without_python(spark, sf001):
    plan = plan_text(clicks.click_dashboard(spark, sf001))
    assert "partial_count" in plan
    assert plan.count("Exchange hashpartitioning(metric") == 1
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan


def test_word_count_combines_map_side(spark, sf001):
    plan = plan_text(text.word_count(spark, sf001))
    assert "partial_count" in plan and "BatchEvalPython" not in plan
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("file_name" not in line for line in read)
