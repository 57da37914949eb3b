"""Deployment order of stored code, against a plain Python version and on made-up objects with cycles."""

from __future__ import annotations

import re

import pytest

from shipshape.operators.code_order import code_load_order
from shipshape.plans import assessment
from shipshape.sources.tables import read_table


def names(text: str) -> set[str]:
    text = re.sub(r"""--[^\n]*|/\*.*?(?:\*/|\Z)|'[^']*(?:'|\Z)|("[^"]*")""", lambda m: m[1] or " ", text, flags=re.S)
    quoted = re.findall(r'"([^"]*)"', text)
    return {n.upper() for n in quoted + re.findall(r"[\w$#]+", re.sub(r'"[^"]*"', " ", text))}


def expected(code: list, objects: list) -> dict:
    """Reachability decides the groups; levels are the longest way down through them."""
    found = {tuple(c[:4]): names(c[4]) for c in code}
    uses = {a: {b for b in found if b[0] == a[0] and b[2].upper() in used and b[2].upper() != a[2].upper()} for a, used in found.items()}
    reach = {}
    for a in uses:
        seen, todo = set(), [a]
        while todo:
            new = uses[todo.pop()] - seen
            seen |= new
            todo += new
        reach[a] = seen
    group = {a: frozenset([a, *(b for b in reach[a] if a in reach[b])]) for a in uses}
    levels = {}

    def level(g):
        if g not in levels:
            levels[g] = 1 + max((level(group[b]) for a in g for b in uses[a] if b not in g), default=-1)
        return levels[g]

    return {a: (level(group[a]), sorted({b[2] for b in group[a] if b != a}),
                sorted({o for db, o in objects if db == a[0] and o.upper() in found[a] and o.upper() != a[2].upper()})) for a in uses}


def result(df) -> dict:
    rows = df.collect()
    found = {tuple(r[:4]): (r["load_level"], r["cycle_with"], r["used_tables"]) for r in rows}
    assert len(found) == len(rows)
    return found


# Made up for the test: a cycle of three, one of two below it, comments, literals and quoted names.
CODE = [("d", "o", "A", "P", "begin b; t1; end"), ("d", "o", "B", "P", 'call "C" -- E'), ("d", "o", "C", "P", "a(); x; /* top */ 'E'"),
        ("d", "o", "X", "P", "y$1"), ("d", "p", "Y$1", "F", "X"), ("d", "o", "E", "P", "'it''s A' /* A"), ("d", "o", "TOP", "P", "c + \"my view\""),
        ("e", "o", "A", "P", "b"), ("d", "q", "X", "V", ""), ("d", "o", "Q", "P", "top q")]


@pytest.mark.parametrize("code", [CODE, CODE[:1], []])
def test_cycles_comments_and_quotes(spark, code):
    objects = [("d", "T1"), ("d", "My View"), ("e", "B")]
    sources = spark.createDataFrame(code, "database_name string, owner string, name string, type string, source_text string")
    catalog = spark.createDataFrame([("source", *o) for o in objects], "side string, database_name string, object_name string")
    found = result(code_load_order(sources, catalog))
    assert found == expected(code, objects)
    if code == CODE:
        assert found["d", "o", "A", "P"] == (2, ["B", "C"], ["T1"]) and found["d", "o", "TOP", "P"] == (3, [], ["My View"])


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_whole_tables(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    code = assessment.assemble_source(spark, folder).select("database_name", "owner", "name", "type", "source_text").collect()
    objects = read_table(spark, folder, "obj_catalog").where("side = 'source'").select("database_name", "object_name").distinct().collect()
    assert result(assessment.code_load_order(spark, folder)) == expected(code, [tuple(o) for o in objects]) != {}
