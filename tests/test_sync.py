import datetime as dt

from scoutbook import schemas
from scoutbook.plans import sync

AS_OF = "2026-06-15T12:00:00+00:00"


def _events(spark, ends):
    rows = [{c: None for c in schemas.columns(schemas.STORED_EVENTS)} | {"id": i, "end": e} for i, e in ends]
    return spark.createDataFrame(rows, schemas.STORED_EVENTS)


def _utc(*a):
    return dt.datetime(*a, tzinfo=dt.timezone.utc)


def test_grace_window_counts_midnights(spark):
    ev = _events(spark, [(1, _utc(2026, 6, 12, 23, 59)), (2, _utc(2026, 6, 13)), (3, _utc(2026, 6, 17, 23)),
                         (4, _utc(2026, 6, 18)), (5, None), (6, _utc(2026, 6, 12, 0, 1))])
    st = {r.id: (r.days_since_end, r.status) for r in sync.event_sync_status(ev, AS_OF).collect()}
    assert st == {1: (3, "settled"), 2: (2, "window"), 3: (-2, "window"), 4: (-3, "upcoming"),
                  5: (None, None), 6: (3, "settled")}


def ids(df):
    return sorted(r.id for r in df.collect())


def test_skip_rules_and_absent_tables(spark):
    ev = _events(spark, [(1, _utc(2026, 6, 1)), (2, _utc(2026, 6, 1)), (3, _utc(2026, 6, 14)), (4, _utc(2026, 7, 1))])
    kids = spark.createDataFrame([(1,), (3,)], "event_id bigint")
    empty = spark.createDataFrame([], "event_id bigint")
    assert ids(sync.skip_children(spark, ev, kids, AS_OF)) == [1, 4]
    assert ids(sync.skip_children(spark, ev, empty, AS_OF)) == [4]
    assert ids(sync.skip_children(spark, ev, None, AS_OF)) == []
    assert ids(sync.skip_children(spark, None, kids, AS_OF)) == []


def test_dimension_check_counts_only(spark):
    listed = spark.createDataFrame([(1,), (2,), (2,)], "id bigint")
    stored = _events(spark, [(1, None), (9, None)])
    r = sync.dimension_sync_check(spark, listed, stored).first()
    assert (r.listed, r.stored, r.missing, r.sync) == (2, 2, 1, False)
    r = sync.dimension_sync_check(spark, listed.limit(0), None).first()
    assert (r.listed, r.stored, r.sync) == (0, None, True)


def test_incremental_sync_rerun_changes_nothing(spark, scratch):
    from scoutbook import jobs
    from scoutbook.sources import tables
    from scoutbook.sources.store import VersionedTable
    from tests.compare import data_dir
    root = data_dir("sf0.001")
    listings = ["events", "teams", "matches", "rankings"]
    pages = {k: tables.read_pages(spark, root, k) for k in listings}

    def run(stored, folder):
        out = {k: VersionedTable(spark, f"{folder}/{k}", schemas.STORED[f"stored_{k}"]) for k in listings}
        counts = sync.incremental_sync(spark, pages, stored, out, jobs.AS_OF, jobs.REGION, jobs.SINCE)
        counts = {r.table_name: (r.rows, r.inserted, r.replaced) for r in counts.collect()}
        return counts, {k: (out[k].read() if out[k].current_version() else stored[k]) for k in listings}

    first, state = run({k: tables.read_optional(spark, root, f"stored_{k}") for k in listings}, f"{scratch}/a")
    assert set(first) == set(listings)
    second, state2 = run(state, f"{scratch}/b")
    for k in ("matches", "rankings"):
        assert second[k][1] == 0  # nothing new to insert
        a = sorted(map(tuple, state[k].collect()), key=str)
        b = sorted(map(tuple, state2[k].collect()), key=str)
        assert a == b


def test_incremental_sync_counts_equal_plain_python(spark):
    from scoutbook import jobs
    from scoutbook.operators import flatten
    from scoutbook.sources import tables
    from tests.compare import data_dir
    root = data_dir("sf0.001")
    got = {r["table_name"]: (r["rows"], r["inserted"], r["replaced"]) for r in jobs.incremental_sync(spark, root).collect()}
    stored = {k: {r["id"] for r in tables.read_table(spark, root, f"stored_{k}").collect()} for k in got}
    landed = {k: flatten.FLATTENERS[k](tables.read_pages(spark, root, k)).collect() for k in ("matches", "rankings")}
    plan = {(r["table_name"], r["event_id"]) for r in jobs.sync_plan(spark, root).collect()}
    new = {k: {r["id"] for r in landed[k] if (k, r["event_id"]) in plan and r["division_id"] == 1} for k in landed}
    new |= {"events": {r["id"] for r in jobs.events_in_region_since(spark, root).collect()},
            "teams": {r["id"] for r in jobs.teams_for_events(spark, root).collect()}}
    if not jobs.dimension_sync_check(spark, root).first()["sync"]:
        new |= {"events": set(), "teams": set()}
    assert any(new.values())
    assert got == {k: (len(old | new[k]), len(new[k] - old), len(new[k] & old)) for k, old in stored.items()}
