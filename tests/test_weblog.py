"""Access-log parsing, classification and counters on records built here.

The log lines below are made up for the tests.
"""

from pyspark.sql import functions as F

from clickwave.operators import metrics
from clickwave.operators.browsers import browser_of, load_rules
from clickwave.operators.weblog import classify_clicks, log_outcomes, parse_access_log

AGENT_CHROME = "Mozilla/5.0 (Windows NT 10.0) AppleWebKit/537.36 (KHTML like Gecko) Chrome/131.0 Safari/537.36"
AGENT_ANDROID = "Mozilla/5.0 (Linux; Android 14) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/130.0"


def records(spark, lines):
    rows = [
        (None, None if l is None else l.encode("utf-8"), "weblog.main", 0, i, None, 0)
        for i, l in enumerate(lines)
    ]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    return spark.createDataFrame(rows, schema)


LINES = {
    "1.2.3.4,2026-03-01 10:00:00,GET /article/12 HTTP/1.1,200," + AGENT_CHROME: None,
    "1.2.3.4,2026-03-01 10:00:00,GET / HTTP/1.1,404," + AGENT_ANDROID: None,
    "1.2.3.4,2026-03-01 10:00:00,GET /about": "fields",
    "1.2.3.4,2026-03-01 10:00:00,GET /,200,": "fields",
    "1.2.3.4,2026-03-01 10:00:00,GET,200,x": "request",
    "1.2.3.4,2026-03-01 10:00:00,,200,x": "request",
    "1.2.3.4,2026-03-01 10:00:00,GET /article/abc HTTP/1.1,200,x": "article_id",
    "1.2.3.4,2026-03-01 10:00:00,GET /article/ HTTP/1.1,200,x": "article_id",
    "1.2.3.4,2026-02-30 10:00:00,GET / HTTP/1.1,200,x": "time",
    "1.2.3.4,yesterday,GET /about HTTP/1.1,200,x": "time",
    "1.2.3.4,2026-03-01 10:00:00,GET / HTTP/1.1, 200,x": "status",
    "1.2.3.4,2026-03-01 10:00:00,GET /favicon.ico HTTP/1.1,200,-": None,
    "1.2.3.4,2026-03-01 10:00:00,GET /static/app.js HTTP/1.1,200,curl/8.0,extra,,": None,
    "1.2.3.4,2026-03-01 10:00:00,GET /articles/7 HTTP/1.1,+200,-\r": None,
    None: "fields",
}


def test_reject_reasons_and_fields(spark):
    parsed = parse_access_log(records(spark, list(LINES))).collect()
    assert {r["line"]: r["reject_reason"] for r in parsed} == LINES
    by_line = {r["line"]: r for r in parsed}
    ok = by_line["1.2.3.4,2026-03-01 10:00:00,GET /article/12 HTTP/1.1,200," + AGENT_CHROME]
    assert (ok["ip"], ok["day"], ok["url"], ok["article_id"], ok["status_code"]) == (
        "1.2.3.4", "20260301", "/article/12", 12, 200
    )
    android = by_line["1.2.3.4,2026-03-01 10:00:00,GET / HTTP/1.1,404," + AGENT_ANDROID]
    assert android["user_agent"] == "Mozilla/5.0 (Linux; Android 14) AppleWebKit/537.36 (KHTML"
    assert android["article_id"] == 0
    extra = by_line["1.2.3.4,2026-03-01 10:00:00,GET /static/app.js HTTP/1.1,200,curl/8.0,extra,,"]
    assert extra["user_agent"] == "curl/8.0"
    art = by_line["1.2.3.4,2026-03-01 10:00:00,GET /articles/7 HTTP/1.1,+200,-\r"]
    assert (art["article_id"], art["status_code"], art["user_agent"]) == (7, 200, "-\r")
    rejected = by_line["1.2.3.4,yesterday,GET /about HTTP/1.1,200,x"]
    assert all(rejected[c] is None for c in ("ip", "day", "url", "article_id", "status_code", "user_agent"))


def test_outcomes_add_up(spark):
    parsed = parse_access_log(records(spark, list(LINES)))
    out = {r["outcome"]: r["records"] for r in log_outcomes(parsed).collect()}
    assert sum(out.values()) == len(LINES)
    assert out["kept"] == 4 and out["untracked"] == 1


def test_classification_and_counters(spark):
    rules = spark.createDataFrame(
        [(1, "Bot", "(?i)(bot|spider)"), (2, "Chrome", "Chrome/"), (3, "Curl", "^curl/")],
        "priority int, browser string, pattern string",
    )
    compiled = load_rules(rules)
    parsed = parse_access_log(records(spark, list(LINES)))
    clicks = classify_clicks(parsed, browser_of("user_agent", compiled)).withColumn("region", F.lit("R"))
    rows = {r["url"]: r for r in clicks.collect()}
    assert set(rows) == {"/article/12", "/", "/static/app.js", "/articles/7"}
    assert rows["/"]["terminal_type"] == 1 and rows["/article/12"]["terminal_type"] == 0
    # the Android agent is cut at its first comma, so its Chrome token is not seen
    assert rows["/"]["browser"] == "Unknown"
    assert rows["/article/12"]["browser"] == "Chrome"
    assert rows["/static/app.js"]["browser"] == "Curl" and rows["/static/app.js"]["url_type"] == 4
    dash = {(r["metric"], r["field"]): r["clicks"] for r in metrics.dashboard(clicks).collect()}
    assert dash[("totalClickCount", "")] == 4
    for name in ("terminalType", "operationSystemType", "cityCount", "clickByDateCount"):
        assert sum(v for (m, _), v in dash.items() if m == name) == 4
    assert dash[("terminalType", "1")] == 1


def test_empty_input(spark):
    parsed = parse_access_log(records(spark, []))
    clicks = classify_clicks(parsed, F.lit("x")).withColumn("region", F.lit("R"))
    assert metrics.dashboard(clicks).count() == 0
    assert [tuple(r) for r in metrics.total_clicks(clicks).collect()] == [("totalClickCount", 0)]


def test_more_than_a_thousand_browser_rules(spark):
    from clickwave.operators.browsers import browser_of

    rules = [(f"b{i}", f"agent{i}$") for i in range(1001)] + [("late", "agent5")]
    agents = spark.createDataFrame([("agent0",), ("agent1000",), ("agent5",), ("agent5x",), ("other",), (None,)], "a string")
    got = [r[0] for r in agents.select(browser_of("a", rules)).collect()]
    assert got == ["b0", "b1000", "b5", "late", "Unknown", "Unknown"]
