"""The columns of the secret report against the plain patterns of its three certain kinds."""

from __future__ import annotations

import hashlib
import re

from shipshape.llm.secret_scan import secret_report

PATTERNS = {"assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
            "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
# Invented credentials, several kinds to a text.
TEXTS = ["token=abc123 then " + "0af9" * 8, "AKIA" + "Z9" * 9 + " é AKIA" + "Q7" * 8 + " password: 'pässword' api_key=\"k3yk3yk3y\"", "secret = x", None, "",
         "deadbeef" * 3 + " " + "deadbeef" * 2, "😀 Token:  aaaaaa, APIKEY=bbbbbbb " + "AKIA" + "A" * 15, "passwd=" + "0" * 30]


def test_counts_and_digest_of_every_kind(spark, tmp_path):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in secret_report(spark, str(tmp_path)).collect()}
    totals = set()
    for i, text in rows:
        spans = []
        for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
            own = [m for m in re.finditer(pattern, text or "", re.I | re.A if kind == "assign" else 0) if len(m[group]) >= least]
            assert found[i][f"n_{kind}"] == len(own), (text, kind)
            spans += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in own]
        base = [s for *_, s in sorted(spans)]
        totals.add(tuple(found[i][f"n_{kind}"] for kind in PATTERNS))
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(found[i]["spans"].split(","))
    assert len(totals) > 4
