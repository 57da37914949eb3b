"""Damaged key ranges, balanced ranges, mapping rules, key conflicts and undeclared references, against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from shipshape.functions.hashing import row_string_sql
from shipshape.operators.damage import damaged_ranges
from shipshape.operators.mapping_rules import apply_rules, rule_table
from shipshape.plans import assessment, loading, reconciliation
from shipshape.session import new_run_dir
from shipshape.sources.balanced import scan_balanced_ranges
from shipshape.sources.store import TableStore
from tests.conftest import duck

FOLDERS = pytest.mark.parametrize("folder_name", ["sf001", "odd"])


@FOLDERS
def test_damaged_ranges_of_the_orders(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    source, target, pairs = reconciliation.order_pairs(spark, folder)
    held = [defaultdict(Counter), defaultdict(Counter)]
    for side, df, columns in zip(held, (source, target), ([(p.source, p.source_type) for p in pairs], [(p.target, p.target_type) for p in pairs])):
        for key, row in df.selectExpr("order_id", row_string_sql(columns)).collect():
            side[key][row] += 1
    want = set()
    keys = sorted(k for k in held[0].keys() | held[1].keys() if k is not None)
    runs = [(damaged, list(run)) for damaged, run in groupby(keys, key=lambda k: held[0][k] != held[1][k])]
    for damaged, run in [*runs, (held[0][None] != held[1][None], [None])]:
        if damaged:
            want.add((run[0], run[-1], len(run), *(sum(side[k].total() for k in run) for side in held)))
    rows = reconciliation.locate_damage(spark, folder).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want) > 10
    store = TableStore(spark, new_run_dir(spark, "damage-test"))
    assert damaged_ranges(store, source, source, [type(p)(p.source, p.source, p.group, p.source_type, p.source_type) for p in pairs], "order_id", 7).count() == 0


def balanced(ranges, keys, readers):
    """Check the promises of balanced ranges against all keys."""
    known = sorted(k for k in keys if k is not None)
    bounds = sorted((r for r in ranges if r["range_id"] is not None), key=lambda r: r["range_id"])
    assert sum(r["row_count"] for r in ranges) == len(keys) and len(bounds) <= readers
    assert bounds[0]["lower_bound"] == known[0] and bounds[-1]["upper_bound"] == known[-1] + 1
    assert all(a["upper_bound"] == b["lower_bound"] for a, b in zip(bounds, bounds[1:]))
    for r in bounds:
        own = [k for k in known if r["lower_bound"] <= k < r["upper_bound"]]
        assert len(own) == r["row_count"] > 0 and (len(own) <= 2 * max(len(known) / readers, 1) or len(set(own)) == 1)


def test_balanced_ranges(spark, sf001, odd):
    for folder in (sf001, odd):
        keys = [k for (k,) in duck(folder).execute("SELECT order_id FROM src_orders").fetchall()]
        balanced(loading.scan_balanced_ranges(spark, folder).collect(), keys, 32)
    # Invented keys: a frequent one among sparse ones, and very few.
    for keys in ([7] * 500 + [i * i * 10**9 for i in range(400)] + [8] * 300 + [-5, None], [3], [2**63 - 2] * 2 + [1]):
        table = spark.createDataFrame([(k,) for k in keys], "k long")
        balanced(scan_balanced_ranges(spark, table, "k", 8).collect(), keys, 8)
    assert scan_balanced_ranges(spark, table.limit(0), "k").count() == 0


@FOLDERS
def test_mapping_rules_of_all_tables(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    snake = lambda name: re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()
    want = {}
    for mapping, database, table, column, kind in duck(folder).execute(
            "SELECT mapping_id, source_database, source_table, source_column, target_type FROM column_mappings").fetchall():
        t, c = table.upper(), column.upper()
        if not t.startswith("AUDIT") and not c.startswith("PAYLOAD"):
            own = "NVARCHAR(20)" if t == "ASSET" and c.startswith("STATUS") else "NVARCHAR(50)" if c.startswith("STATUS") else "BIGINT" if c.endswith("ID") else None
            want[mapping] = (database, table, column, "mig_" + snake(table), snake(column), own or kind, own is not None)
    names = Counter((w[0], *w[3:5]) for w in want.values())
    got = {r[0]: tuple(r[1:]) for r in assessment.apply_mapping_rules(spark, folder).collect()}
    assert got == {m: (*w, names[w[0], w[3], w[4]] > 1) for m, w in want.items()}


def test_the_most_specific_rule_wins_and_clashes_are_marked(spark):
    columns = [(1, "D", "Orders.Q", "StartDt2", None), (2, "D", "Orders.Q", "START_DT2", "INT"), (3, "D", "OrdersXQ", "x", "INT")]  # invented
    mappings = spark.createDataFrame(columns, "mapping_id long, source_database string, source_table string, source_column string, target_type string")
    rules = rule_table(spark, [("zzz", "*")], [("*", "*", "A"), ("orders.*", "*", "B"), ("orders.*", "*2", "C")])
    found = {r["mapping_id"]: (r["target_table"], r["target_column"], r["target_type"], r["name_clash"]) for r in apply_rules(mappings, rules).collect()}
    assert found == {1: ("orders.q", "start_dt2", "C", True), 2: ("orders.q", "start_dt2", "C", True), 3: ("orders_xq", "x", "A", False)}


def stored_rows(folder):
    return [(tuple(t), {c["column_name"]: c["value"] for c in cells})
            for *t, cells in duck(folder).execute("SELECT database_name, owner, table_name, cells FROM src_rows").fetchall()]
