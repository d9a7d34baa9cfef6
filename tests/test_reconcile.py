"""Key reconciliation on rows built here, including a skewed key spread over slices."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from cutover.functions.text import normal_form
from cutover.operators import ranking
from cutover.operators import reconcile as rc
from cutover.plans.convert import convert
from cutover.plans.risk import RISK_SPEC, aligned_schema_diff, converted_side, risk_alignment, risk_conversion, schema_diff_of

SPEC = rc.ReconSpec(keys=("k",), compare=("v",))
SCHEMA = "k int, v string"


def statuses(aligned):
    return sorted((r.k, r.pair_rank, r.status) for r in aligned.collect())


def counts(aligned):
    c = {}
    for r in aligned.select("status").collect():
        c[r.status] = c.get(r.status, 0) + 1
    return c


def test_edge_cases(spark):
    legacy = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, None), (4, "a"), (5, "a"), (None, "a"), (7, "a"), (7, "a")], SCHEMA
    )
    converted = spark.createDataFrame([(1, "a"), (2, "A"), (3, None), (4, None), (6, "a"), (None, "a"), (7, "a")], SCHEMA)
    aligned = rc.align(legacy, converted, SPEC)
    assert counts(aligned) == {"equal": 4, "changed": 2, "legacy_only": 2, "converted_only": 1}
    by_key = {(r.k, r.pair_rank): r.status for r in aligned.collect()}
    assert by_key[(None, 1)] == "equal"
    assert by_key[(7, 1)] == "equal" and by_key[(7, 2)] == "legacy_only"
    assert by_key[(4, 1)] == "changed"
    diffs = rc.cell_diffs(aligned, SPEC).collect()
    assert sorted((r.k, r.legacy_value, r.converted_value) for r in diffs) == [(2, "a", "A"), (4, "a", None)]


def test_blank_and_integer_text_match(spark):
    legacy = spark.createDataFrame([(1, ""), (2, "046"), (3, "-0"), (4, "1.0")], SCHEMA)
    converted = spark.createDataFrame([(1, None), (2, "46"), (3, "0"), (4, "1")], SCHEMA)
    assert counts(rc.align(legacy, converted, SPEC)) == {"equal": 3, "changed": 1}


def test_laws_on_the_risk_tables(spark, sf0001):
    conv = risk_conversion(spark, sf0001, publn_id="20230101000000")
    legacy = spark.read.parquet(f"{sf0001}/legacy_output.parquet").drop("publn_id")
    converted = converted_side(conv)
    aligned = rc.align(legacy, converted, RISK_SPEC)
    summary = rc.outcome_counts(aligned, RISK_SPEC).agg(
        *[F.sum(c).alias(c) for c in ("legacy_rows", "converted_rows", "equal", "changed", "legacy_only", "converted_only")]
    ).first()
    # Per side, rows = equal + changed + its one-sided rows.
    assert summary.legacy_rows == legacy.count() == summary.equal + summary.changed + summary.legacy_only
    assert summary.converted_rows == converted.count() == summary.equal + summary.changed + summary.converted_only
    # Swapping the sides swaps the one-sided sets.
    swapped = rc.align(converted, legacy, RISK_SPEC)
    left = rc.one_sided_rows(aligned, RISK_SPEC, "legacy")
    right = rc.one_sided_rows(swapped, RISK_SPEC, "converted")
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(map(tuple, right.collect()), key=repr)
    # A table matches itself, and repartitioning changes nothing.
    itself = rc.align(legacy, legacy.repartition(5), RISK_SPEC)
    assert counts(itself) == {"equal": legacy.count()}


def brute_ranks(pdf: pd.DataFrame, group, order) -> list[tuple]:
    out = []
    for _, g in pdf.sort_values(group + order, na_position="first").groupby(group, dropna=False, sort=False):
        rank = 0
        for row in g.itertuples(index=False):
            for _ in range(row.w):
                rank += 1
                out.append((*[getattr(row, c) for c in group + order], rank))
    return sorted(out, key=repr)


def test_ranks_of_a_hot_group_spread_over_slices(spark):
    rnd = random.Random(7)
    rows = [("hot", f"{rnd.randrange(400):04d}", 1) for _ in range(3000)]
    rows += [("hot", "0200", 5000)]  # one heavy row of copies, split into many chunks
    rows += [(f"k{i}", f"{rnd.randrange(9)}", rnd.randrange(1, 4)) for i in range(300)]
    pdf = pd.DataFrame(rows, columns=["g", "o", "w"]).groupby(["g", "o"], as_index=False)["w"].sum()
    df = spark.createDataFrame(pdf)
    got = ranking.ranks(df, ["g"], ["o"], "w", "rank", chunk=37)
    got_rows = sorted((tuple(r) for r in got.select("g", "o", "rank").collect()), key=repr)
    assert got_rows == brute_ranks(pdf, ["g"], ["o"])


def test_carried_offsets_walk():
    def b(s, first, ft, last, lt):
        return {"_slice": s, "_first": (first,), "_first_total": ft, "_last": (last,), "_last_total": lt}

    bounds = [b(0, "a", 5, "h", 3), b(1, "h", 4, "h", 4), b(2, "h", 2, "k", 1), b(3, "m", 1, "m", 1)]
    assert ranking.carried_offsets(bounds) == [(1, "h", 3), (2, "h", 7)]


def test_plans_stay_in_the_jvm(spark, sf001):
    conv = risk_conversion(spark, sf001, publn_id="20230101000000")
    plan = conv._jdf.queryExecution().executedPlan().toString()
    # The conversion never shuffles by key; at most a single-split input is
    # spread once by run date.
    assert "hashpartitioning" not in plan
    assert plan.count("Exchange") <= 1 and plan.count("rangepartitioning") <= 1
    for df in (conv, risk_alignment(spark, sf001, conv)):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_conversion_matches_itself_after_repartition(spark, sf001):
    extract = spark.read.parquet(f"{sf001}/risk_extract.parquet")
    sheet = spark.read.parquet(f"{sf001}/mapping_rules.parquet")
    a = convert(extract, sheet, "risk_master", publn_id="20230101000000")
    b = convert(extract.repartition(7), sheet, "risk_master", publn_id="20230101000000")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hot_group_is_split_across_slices(spark, work):
    # One key holds a third of the rows; its slices must land in several tasks.
    rows = [("hot", f"{i:06d}", 1) for i in range(6000)] + [(f"k{i}", "0", 1) for i in range(12000)]
    df = spark.createDataFrame(rows, "g string, o string, w long")
    path = f"{work}/slices"
    ranked = ranking.running_offset(df, ["g"], ["o"], "w", "start", num_partitions=8, work=path)
    slices = spark.read.parquet(path).where(F.col("g") == "hot").select("_slice").distinct().count()
    assert slices >= 2
    starts = sorted(r.start for r in ranked.where(F.col("g") == "hot").collect())
    assert starts == list(range(6000))


def test_group_of_identical_copies_is_split(spark):
    # A third of the rows are exact copies of one row: counted as one, then cut into chunks.
    df = spark.createDataFrame([("hot", "x", 6000)] + [(f"k{i}", "x", 1) for i in range(12000)], "g string, o string, w long")
    split = ranking.split_weights(df, "w", 1000)
    assert split.where("g = 'hot'").count() == 6
    ranked = ranking.ranks(df, ["g"], ["o"], "w", "rank", chunk=1000)
    assert sorted(r.rank for r in ranked.where(F.col("g") == "hot").collect()) == list(range(1, 6001))
    assert ranked.where(F.col("g") != "hot").where(F.col("rank") != 1).count() == 0


def plain_pairs(legacy, converted):
    """Pairs by the stated order, key by key: blank first, integers without leading zeros, then key text."""
    def order(row):
        key, value = row
        text = value or ""
        if text.lstrip("-").isdigit():
            text = str(int(text))
        return text, key is not None, key or "", value is not None, value or ""

    found = []
    for key in {r[0] or "" for r in legacy + converted}:
        left, right = (sorted((r for r in side if (r[0] or "") == key), key=order) for side in (legacy, converted))
        for rank in range(max(len(left), len(right))):
            a, b = (side[rank] if rank < len(side) else None for side in (left, right))
            found.append(((a or b)[0], rank + 1, a and a[1], b and b[1], a is not None, b is not None))
    return sorted(found, key=repr)


def test_pairs_equal_a_plain_pairing(spark, monkeypatch):
    rnd = random.Random(3)
    values = [None, "", "099", "99", "100", "-5", "-05", "a", "b", "10"]

    def rows(n):
        return [(rnd.choice([None, "", "x", "hot", "hot"]), rnd.choice(values)) for _ in range(n)]

    legacy, converted = rows(150), rows(130)
    sides = [spark.createDataFrame(r, "k string, v string") for r in (legacy, converted)]
    want = plain_pairs(legacy, converted)
    for least in (10**6, 60, 0):  # no key, one key or every key is spread over tasks
        monkeypatch.setattr(rc, "HEAVY_ROWS", least)
        got = rc.align(*sides, SPEC).select("k", "pair_rank", "legacy_v", "converted_v", "in_legacy", "in_converted")
        assert sorted(map(tuple, got.collect()), key=repr) == want


def test_integers_pair_without_leading_zeros(spark):
    legacy = spark.createDataFrame([(1, "100"), (1, "099")], SCHEMA)
    converted = spark.createDataFrame([(1, "100"), (1, "99")], SCHEMA)
    assert counts(rc.align(legacy, converted, SPEC)) == {"equal": 2}


def test_one_full_shuffle(spark, sf001):
    plan = risk_alignment(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_types_come_from_aligned_rows(spark):
    columns = "risk_id string, risk_dmn_cd string, system_id string, load_dt string, active_ind string, created_dt string, status_cd string"
    legacy = spark.createDataFrame([("1", "a", "046", "20230102", "Y", None, "1.5", "20230102"), (None, "7", "46", "x", "", "", "99999999999999999999", "20230102")], f"{columns}, run_date string")
    converted = spark.createDataFrame([("1", "a", "46", "20230102", "Y", "", "7", "20230102"), ("b", "", "4.6", "", "1", "", "", "20230103")], f"{columns}, run_date string")
    aligned = rc.align(legacy, converted, RISK_SPEC)
    want = schema_diff_of(spark, legacy, converted).collect()
    sides = [df.where("false") for df in (legacy, converted)]  # nothing can be read from the sides themselves
    assert aligned_schema_diff(spark, aligned, *sides, RISK_SPEC).collect() == want


def test_equal_pairs_are_saved_without_values(spark):
    sides = [spark.createDataFrame(r, SCHEMA) for r in ([(1, "046"), (2, "x"), (3, "7")], [(1, "46"), (2, "1.5"), (4, None)])]
    aligned = rc.align(*sides, SPEC)
    slim = rc.without_equal_values(aligned, SPEC).cache()
    assert [tuple(r) for r in slim.where("status = 'equal'").select("k", "legacy_v", "converted_v", rc.TYPE_CODES).collect()] == [(None, None, None, "2222")]
    for part in (rc.outcome_counts, rc.column_stats, rc.samples):
        assert sorted(map(str, part(slim, SPEC).collect())) == sorted(map(str, part(aligned, SPEC).collect()))


def test_saved_rows_do_not_grow_with_equal_pairs(spark):
    legacy = spark.range(500).selectExpr("id div 2 as k", "'7' as v")  # every key comes twice
    aligned = rc.align(legacy, legacy.where("k != 3"), SPEC)
    slim = rc.without_equal_values(aligned, SPEC).cache()
    assert sorted(map(tuple, slim.select("k", "status", "pair_rank", rc.PAIRS).collect()), key=repr) == [
        (3, "legacy_only", 1, 1), (3, "legacy_only", 2, 1), (None, "equal", 1, 249), (None, "equal", 2, 249),
    ]
    assert rc.outcome_counts(slim, SPEC).collect() == rc.outcome_counts(aligned, SPEC).collect()


def test_normal_forms(spark):
    forms = {None: "", "": "", "046": "46", "-0": "0", "-000": "0", "000": "0", "0": "0", "-007": "-7", "00a": "00a", "0.5": "0.5", "01\n": "01\n", "+01": "+01"}
    rows = spark.createDataFrame([(k, v) for k, v in forms.items()], "v string, want string")
    assert rows.where(normal_form(F.col("v")) != F.col("want")).collect() == []
