import pandas as pd
from pyspark.sql import functions as F

from scoutbook import jobs
from scoutbook.functions.columns import parse_instant
from scoutbook.operators import quality
from scoutbook.plans import checked_load
from scoutbook.sources import tables
from tests.builders import at, match_record, match_row, matches_df, page, pages_df
from tests.compare import data_dir


def test_match_record_reasons(spark):
    recs = [
        match_record(1, [("red", 0, [1, 2]), ("blue", 0, [3, 4])], scored=False),           # valid 0-0
        match_record(None, [("red", 5, [1, 2]), ("blue", 3, [3, 4])]),                      # null id
        match_record(3, [("red", 5, [1, 2])]),                                             # one alliance
        match_record(4, [("red", 5, [1]), ("blue", 3, [3, 4])]),                            # team count
        match_record(5, [("red", 5, [1, None]), ("blue", 3, [3, 4])]),                      # null team
        match_record(6, [("red", 5, [1, 3]), ("blue", 3, [3, 4])]),                         # repeated team
        match_record(7, [("red", None, [1, 2]), ("blue", 3, [3, 4])]),                      # null score
        match_record(8, [("red", 2, [1, 2]), ("blue", 0, [3, 4])], scored=False),           # unscored non-zero
        match_record(9, [("red", 2, [1, 2]), ("blue", 0, [3, 4])], updated="2026-04-01"),   # bad time
    ]
    out = quality.match_record_failures(pages_df(spark, "matches", [page(1, recs, at(1))])).toPandas()
    got = {(r.position, r.reason) for r in out.itertuples()}
    assert got == {(1, "null_id"), (2, "alliances"), (3, "team_count"), (4, "null_team"), (5, "repeated_team"),
                   (6, "null_score"), (7, "unscored_nonzero"), (8, "bad_time")}


def test_page_checks(spark):
    good = page(1, [match_record(1, [])], at(1))
    bad_count = page(2, [match_record(2, []), match_record(3, [])], at(1))
    bad_count["meta"]["to"] = 5
    dup = page(3, [match_record(4, []), match_record(4, [])], at(1))
    cur = page(4, [match_record(5, [])], at(1), current=2, last=1)
    df = quality.page_checks(pages_df(spark, "matches", [good, bad_count, dup, cur]), "matches").toPandas()
    ok = dict(zip(df.page_id, df.ok))
    assert ok == {1: True, 2: False, 3: False, 4: False}
    assert df.set_index("page_id").reason[1] is None


def test_duplicate_audit_brute_force(spark):
    root = data_dir("odd")
    got = jobs.duplicate_record_audit(spark, root).toPandas()
    pages = tables.read_pages(spark, root, "teams").toPandas()
    seen = {}
    for p in pages.itertuples():
        for rec in p.data:
            if rec["id"] is None:
                continue
            s = seen.setdefault(rec["id"], {"n": 0, "pages": set(), "v": set()})
            s["n"] += 1
            s["pages"].add(p.page_id)
            s["v"].add(repr(rec))
    want = {(k, v["n"], len(v["pages"]), len(v["v"])) for k, v in seen.items() if v["n"] > 1}
    t = got[got.listing == "teams"]
    assert {(r.record_id, r.occurrences, r.pages, r.versions) for r in t.itertuples()} == want


def test_team_play_components_brute_force(spark):
    root = data_dir("odd")
    got = jobs.team_play_components(spark, root).toPandas()
    m = tables.read_table(spark, root, "stored_matches").toPandas()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in m.itertuples():
        ts = [int(t) for t in (r.red_0_id, r.red_1_id, r.blue_0_id, r.blue_1_id) if not pd.isna(t)]
        for t in ts:
            parent.setdefault(t, t)
        for t in ts[1:]:
            a, b = find(ts[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {t: find(t) for t in parent}
    sizes = pd.Series(comp).value_counts()
    want = {(t, c, int(sizes[c])) for t, c in comp.items()}
    assert {(r.team_id, r.component_id, r.component_size) for r in got.itertuples()} == want


def test_sketches_meet_their_bounds(spark):
    root = data_dir("sf0.01")
    m = tables.read_table(spark, root, "stored_matches").toPandas()
    est = jobs.approx_distinct_teams(spark, root).toPandas().set_index("event_id").teams
    slots = m.melt(id_vars=["event_id"], value_vars=["red_0_id", "red_1_id", "blue_0_id", "blue_1_id"]).dropna()
    exact = slots.groupby("event_id").value.nunique()
    assert set(est.index) == set(exact.index)
    for ev, n in exact.items():
        assert abs(est[ev] - n) <= 0.1 * n and (n >= 100 or est[ev] == n)
    q = jobs.approx_score_quantiles(spark, root).toPandas()
    p = m[m.scored.eq(True) & m.red_score.notna() & m.blue_score.notna()]
    for r in q.itertuples():
        g = p[p.event_id == r.event_id]
        vals = sorted(list(g.red_score) + list(g.blue_score))
        assert r.n == len(vals)
        for qq, v in ((0.5, r.p50), (0.9, r.p90)):
            target = -(-int(qq * 1000000) * len(vals) // 1000000)
            pos = [i + 1 for i, x in enumerate(vals) if x == v]
            assert pos and min(abs(x - target) for x in pos) <= 0.01 * len(vals) + 1


def _iso(s):
    import re
    return s is not None and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})", s)


def test_match_failures_brute_force_on_odd(spark):
    root = data_dir("odd")
    pages = tables.read_pages(spark, root, "matches").toPandas()
    want = set()
    for p in pages.itertuples():
        for pos, r in enumerate(p.data):
            al = r["alliances"]
            reasons = []
            if r["id"] is None:
                reasons.append("null_id")
            colors = [a["color"] for a in al] if al is not None else None
            if al is None or len(al) != 2 or "red" not in colors or "blue" not in colors:
                reasons.append("alliances")
            if al is not None and any(a["teams"] is None or len(a["teams"]) != 2 for a in al):
                reasons.append("team_count")
            ids = [None if t is None or t["team"] is None else t["team"]["id"]
                   for a in (al if al is not None else []) for t in (a["teams"] if a["teams"] is not None else [])]
            if any(i is None for i in ids):
                reasons.append("null_team")
            real = [i for i in ids if i is not None]
            if len(set(real)) < len(real):
                reasons.append("repeated_team")
            scores = [a["score"] for a in (al if al is not None else [])]
            if r["scored"] is True and any(x is None for x in scores):
                reasons.append("null_score")
            if r["scored"] is False and any(x is not None and x != 0 for x in scores):
                reasons.append("unscored_nonzero")
            if not _iso(r["scheduled"]) or not _iso(r["updated_at"]):
                reasons.append("bad_time")
            want |= {(p.page_id, pos, x) for x in reasons}
    got = jobs.match_quality_quarantine(spark, root).toPandas()
    assert {(r.page_id, r.position, r.reason) for r in got.itertuples()} == want


def test_page_validation_brute_force_on_odd(spark):
    root = data_dir("odd")
    got = jobs.page_validation(spark, root).toPandas()
    for listing, table in (("events", "events"), ("matches", "matches"), ("rankings", "rankings"), ("teams", "teams")):
        pages = tables.read_pages(spark, root, table).toPandas()
        g = got[got.listing == listing].set_index("page_id")
        for p in pages.itertuples():
            m, n = p.meta, len(p.data)
            ids = [r["id"] for r in p.data]

            def ok(cond):
                return bool(cond) if cond is not None else False
            checks = [
                m["per_page"] is not None and n <= m["per_page"],
                m["total"] is not None and ((n == 0) if m["total"] == 0 else
                                            (m["to"] is not None and m["from"] is not None and n == m["to"] - m["from"] + 1)),
                m["current_page"] is not None and m["last_page"] is not None and m["current_page"] <= m["last_page"],
                m["current_page"] is not None and m["last_page"] is not None
                and ((m["next_page_url"] is None) == (m["current_page"] == m["last_page"])),
                all(i is not None for i in ids) and len(set(ids)) == len(ids),
            ]
            assert g.loc[p.page_id, "ok"] == all(ok(c) for c in checks)
            assert g.loc[p.page_id, "n_records"] == n


def test_only_sound_pages_and_records_are_loaded(spark, scratch):
    """Made-up pages: one repeats an id, and one record of the sound page lacks a team."""
    fine, torn = match_record(1, [("red", 5, [1, 2]), ("blue", 3, [3, 4])]), match_record(2, [("red", 5, [1, None]), ("blue", 3, [3, 4])])
    pages = pages_df(spark, "matches", [page(1, [fine, torn], at(1)), page(2, [match_record(3, []), match_record(3, [])], at(1))])
    stored = matches_df(spark, [match_row(9, [1, 2], [3, 4], 1, 2)])
    checks = checked_load.load_valid_pages(spark, {"matches": pages}, {"matches": stored}, f"{scratch}/pages")
    assert {(r["page_id"], r["ok"]) for r in checks.collect()} == {(1, True), (2, False)}
    assert {r["page_id"] for r in spark.read.parquet(f"{scratch}/pages/quarantine/matches").collect()} == {2}
    assert {r["id"] for r in checked_load.loaded_table(spark, f"{scratch}/pages", "matches").read().collect()} == {1, 2, 9}
    failures = checked_load.load_clean_matches(spark, pages, stored, f"{scratch}/records")
    assert {(r["page_id"], r["position"]) for r in failures.collect()} == {(1, 1), (2, 0), (2, 1)}
    assert {r["id"] for r in checked_load.loaded_table(spark, f"{scratch}/records", "matches").read().collect()} == {1, 9}


def test_an_alliance_without_team_list_hides_no_other_fault(spark):
    torn = match_record(1, [("red", 5, []), ("blue", 3, [7, 7])])
    torn["alliances"][0]["teams"] = None
    found = quality.match_record_failures(pages_df(spark, "matches", [page(1, [torn], at(1))])).collect()
    assert {r["reason"] for r in found} == {"team_count", "repeated_team"}


def test_all_iso_times_with_an_offset_are_read(spark):
    same = ["2026-04-01T09:30:00-05:00", "2026-04-01T14:30Z", "2026-04-01T15:30:00+0100", "2026-04-01T15:30+01",
            "2026-04-01T14:30:00.000000000Z", "2026-04-01T14:30:00.0+00:00"]
    odd = ["2026-04-01T14:30:00", "2026-04-01T14:30", "2026-04-01", "2026-13-01T14:30Z", "soon", "", None, "14:30Z"]
    times = spark.createDataFrame([(t,) for t in same + odd], "t string").select(F.unix_micros(parse_instant("t")).alias("m"))
    found = [r["m"] for r in times.collect()]
    assert set(found[:len(same)]) == {1_775_053_800_000_000} and set(found[len(same):]) == {None}
