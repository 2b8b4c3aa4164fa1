"""Range flattening and lookup against a brute-force scan of every address."""

import random

import pytest

from clickwave.operators.geo import flatten_ranges, locate, prepare_lookup, range_index, region_dim, typed_ranges


def brute_winner(ranges, addr):
    best = None
    for seq, lo, hi, region in ranges:
        if lo <= addr <= hi:
            key = (hi - lo, seq)
            if best is None or key > best[0]:
                best = (key, seq, region)
    return None if best is None else (best[1], best[2])


def check_runs(runs, ranges, space):
    runs = sorted(runs)
    for (lo1, hi1, s1, _), (lo2, hi2, s2, _) in zip(runs, runs[1:]):
        assert hi1 < lo2, "runs overlap"
        assert not (hi1 + 1 == lo2 and s1 == s2), "adjacent runs share a winner"
    owner = {}
    for lo, hi, seq, region in runs:
        assert lo <= hi
        for a in range(lo, hi + 1):
            owner[a] = (seq, region)
    for a in range(space):
        assert owner.get(a) == brute_winner(ranges, a), a


@pytest.mark.parametrize("seed", range(6))
def test_flatten_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    ranges = []
    for seq in range(1, 25):
        lo = rnd.randrange(0, 200)
        hi = lo + rnd.choice([0, 1, 3, 7, 15, 40, 90])
        ranges.append((seq, lo, hi, rnd.choice(["a", "b", None, "c"])))
    # identical bounds repeated later, and a range nested in another
    ranges.append((25, ranges[0][1], ranges[0][2], "again"))
    ranges.append((26, 50, 180, "outer"))
    ranges.append((27, 60, 70, "inner"))
    df = spark.createDataFrame(ranges, "seq long, lo long, hi long, region string")
    runs = [tuple(r) for r in flatten_ranges(df, bucket_bits=4).collect()]
    check_runs(runs, ranges, 320)


def test_bad_ranges_are_dropped_and_codes_resolved(spark):
    ranges = spark.createDataFrame(
        [
            (1, "10.0.0.0", "10.0.0.255", 1),
            (2, "10.0.0.0", "10.0.0.255", 2),  # same range later: wins the tie
            (3, "10.0.1.10", "10.0.1.0", 1),  # reversed
            (4, "bad", "10.0.6.1", 1),
            (5, " 10.9.9.0", "10.9.9.255", 1),  # padded
            (6, "10.0.2.0", "10.0.2.255", None),  # no code
            (7, "10.0.3.0", "10.0.3.255", 99),  # code without a region
            (8, "10.0.4.0", "10.0.4.255", 3),  # blank region name
            (9, "255.255.255.0", "255.255.255.255", 1),
        ],
        "seq long, ip_start string, ip_end string, region_code int",
    )
    sheet = spark.createDataFrame(
        [(1, "East", None, 1.0), (2, "West", None, 2.9), (3, "  ", None, 3.0), (4, "East2", None, 1.2)],
        "row_no int, name string, note string, code double",
    )
    dim = {r["code"]: r["region"] for r in region_dim(sheet).collect()}
    assert dim == {1: "East2", 2: "West", 3: "  "}
    valid = {r["seq"]: r["valid"] for r in typed_ranges(ranges).collect()}
    assert [s for s, v in sorted(valid.items()) if v] == [1, 2, 6, 7, 8, 9]
    index = range_index(ranges, sheet)
    runs = sorted(tuple(r) for r in index.collect())
    assert runs[0] == (167772160, 167772415, 2, "West")
    assert runs[-1] == (4294967040, 4294967295, 9, "East2")
    ips = spark.createDataFrame(
        [("10.0.0.7",), ("10.0.2.1",), ("10.0.3.1",), ("10.0.4.1",), ("10.0.5.1",), ("x",), (None,),
         ("255.255.255.255",), ("10.0.0.7",)],
        "ip string",
    )
    got = [(r["ip"], r["region"]) for r in locate(ips, "ip", prepare_lookup(index)).collect()]
    assert sorted(got, key=str) == sorted(
        [("10.0.0.7", "West"), ("10.0.2.1", "未知"), ("10.0.3.1", "未知"), ("10.0.4.1", "未知"),
         ("10.0.5.1", "未知"), ("x", "未知"), (None, "未知"), ("255.255.255.255", "East2"),
         ("10.0.0.7", "West")],
        key=str,
    )


def test_index_laws_on_tables(spark, sf001):
    from clickwave.sources.tables import read_table

    index = range_index(read_table(spark, sf001, "ip_ranges"), read_table(spark, sf001, "region_sheet"))
    runs = sorted(tuple(r) for r in index.collect())
    for (lo1, hi1, s1, _), (lo2, hi2, s2, _) in zip(runs, runs[1:]):
        assert lo1 <= hi1 < lo2
        assert not (hi1 + 1 == lo2 and s1 == s2)


def test_lookup_plan_is_a_hash_join(spark, sf001):
    from clickwave.plans import clicks

    df = clicks.clean_click_log(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_range_file_and_sheet_export(spark, scratch):
    import os

    from clickwave.sources.ipdata import read_ip_ranges_csv, read_region_sheet_csv

    # file contents are made up for the test
    with open(os.path.join(scratch, "ranges.csv"), "w") as fh:
        fh.write("10.0.0.0,10.0.0.255,1,extra\r\n10.0.0.0,10.0.0.255,2\n\n10.0.1.0,10.0.1.9,\n")
    with open(os.path.join(scratch, "sheet.csv"), "w", encoding="utf-8") as fh:
        fh.write("name,note,code\n东岚省,a,1\nWest,b,2.9\nEast,c,1.0\n")
    ranges = read_ip_ranges_csv(spark, os.path.join(scratch, "ranges.csv"))
    got = [tuple(r)[1:] for r in ranges.orderBy("seq").collect()]
    assert got == [("10.0.0.0", "10.0.0.255", 1), ("10.0.0.0", "10.0.0.255", 2), ("10.0.1.0", "10.0.1.9", None)]
    sheet = read_region_sheet_csv(spark, os.path.join(scratch, "sheet.csv"))
    assert {r["code"]: r["region"] for r in region_dim(sheet).collect()} == {1: "East", 2: "West"}
    index = range_index(ranges, sheet)
    assert [tuple(r) for r in index.orderBy("lo").collect()][0][3] == "West"

    with open(os.path.join(scratch, "bad.csv"), "w") as fh:
        fh.write("10.0.0.0,10.0.0.255,x1\n")
    with pytest.raises(Exception):
        read_ip_ranges_csv(spark, os.path.join(scratch, "bad.csv")).collect()
    with pytest.raises(Exception):
        read_ip_ranges_csv(spark, os.path.join(scratch, "missing.csv")).collect()


def test_flatten_wide_ranges_against_sampled_addresses(spark):
    top = (1 << 32) - 1
    ranges = [
        (1, 0, top, "all"),
        (2, 0, top, "all-later"),  # same width, later line wins
        (3, 1 << 31, top, "upper"),
        (4, 10, 5_000_000_000 % (1 << 32), "mid"),
        (5, 123_456, 9_999_999, "small"),
        (6, top - 5, top, "tail"),
    ]
    df = spark.createDataFrame(ranges, "seq long, lo long, hi long, region string")
    runs = sorted(tuple(r) for r in flatten_ranges(df).collect())
    assert runs == [(0, top, 2, "all-later")]
    df2 = spark.createDataFrame(ranges[2:], "seq long, lo long, hi long, region string")
    runs2 = sorted(tuple(r) for r in flatten_ranges(df2).collect())
    probes = [0, 9, 10, 11, 123_455, 123_456, 9_999_999, 10_000_000, (1 << 31) - 1, 1 << 31, top - 6, top - 5, top]
    for a in probes:
        got = [(s, r) for lo, hi, s, r in runs2 if lo <= a <= hi]
        want = brute_winner(ranges[2:], a)
        assert (got[0] if got else None) == want, a
    for (lo1, hi1, s1, _), (lo2, hi2, s2, _) in zip(runs2, runs2[1:]):
        assert hi1 < lo2 and not (hi1 + 1 == lo2 and s1 == s2)


def test_dense_index_uses_finer_blocks(spark):
    base = 10 << 24
    runs = [(base + 10 * i, base + 10 * i + 9, i, f"r{i % 7}") for i in range(200_000)] + [(11 << 24, (99 << 24) - 1, -1, "wide")]
    index = spark.createDataFrame(runs, "lo long, hi long, seq long, region string")
    lookup = prepare_lookup(index)
    assert lookup.blocks.groupBy("_block").count().agg({"count": "max"}).first()[0] <= 64
    assert lookup.blocks.count() < 3 * len(runs)
    ips = spark.createDataFrame(
        [("10.0.0.0",), ("10.0.0.255",), ("10.30.132.127",), ("10.30.132.128",), ("11.0.0.0",), ("98.255.255.255",), ("99.0.0.0",), ("x",)], "ip string"
    )
    got = {r["ip"]: r["region"] for r in locate(ips, "ip", lookup).collect()}
    assert got == {
        "10.0.0.0": "r0", "10.0.0.255": f"r{25 % 7}", "10.30.132.127": f"r{199_999 % 7}", "10.30.132.128": "未知",
        "11.0.0.0": "wide", "98.255.255.255": "wide", "99.0.0.0": "未知", "x": "未知",
    }
