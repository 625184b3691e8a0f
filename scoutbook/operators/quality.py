"""Checks on landed pages and records: envelopes, malformed matches, repeats, freshness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutbook.functions.columns import parse_instant
from scoutbook.operators.flatten import explode_records


def _check(cond: Column, reason: str) -> Column:
    # A null outcome (a null meta field) fails the check.
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(None)).otherwise(F.lit(reason))


def page_failure(pages: DataFrame) -> Column:
    """The first failed envelope check of a page as text, or null when the page is consistent."""
    m = F.col("meta")
    n = F.size("data")
    ids = F.transform("data", lambda r: r.id)
    checks = [
        _check(n <= m.per_page, "more records than per_page"),
        _check(F.when(m.total.isNull(), F.lit(None)).when(m.total == 0, n == 0)
               .otherwise(n == m["to"] - m["from"] + 1),
               "record count does not match from/to/total"),
        _check(m.current_page <= m.last_page, "current_page after last_page"),
        _check(m.next_page_url.isNull() == (m.current_page == m.last_page),
               "next_page_url inconsistent with last page"),
        _check(~F.exists(ids, lambda x: x.isNull()), "record with null id"),
        _check(F.size(F.array_distinct(ids)) == n, "record id repeated in page"),
    ]
    return F.coalesce(*checks)


def page_checks(pages: DataFrame, listing: str) -> DataFrame:
    """One row per page: listing, page_id, path, n_records, ok, reason (first failed check)."""
    reason = page_failure(pages)
    return pages.select(F.lit(listing).alias("listing"), "page_id", F.col("meta.path").alias("path"),
                        F.size("data").cast("int").alias("n_records"), reason.isNull().alias("ok"),
                        reason.alias("reason"))


def split_valid_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pages that pass, pages that fail with their reason); a projection, no join."""
    checked = pages.withColumn("reason", page_failure(pages))
    return checked.where(F.col("reason").isNull()).drop("reason"), checked.where(F.col("reason").isNotNull())


def match_record_reasons() -> Column:
    """Reasons why an exploded match record r is malformed, as an array; empty when it passes every check."""
    r = F.col("r")
    al = r.alliances
    colors = F.transform(al, lambda a: a.color)
    no_teams = F.array().cast("array<bigint>")
    team_ids = F.flatten(F.transform(al, lambda a: F.coalesce(F.transform(a.teams, lambda t: t.team.id), no_teams)))
    non_null_ids = F.filter(team_ids, lambda x: x.isNotNull())
    scores = F.transform(al, lambda a: a.score)
    scored = r.scored
    checks = F.array(
        F.when(r.id.isNull(), F.lit("null_id")),
        F.when(~F.coalesce((F.size(al) == 2) & F.array_contains(colors, "red") & F.array_contains(colors, "blue"),
                           F.lit(False)), F.lit("alliances")),
        F.when(F.coalesce(F.exists(al, lambda a: F.coalesce(F.size(a.teams), F.lit(-1)) != 2), F.lit(False)),
               F.lit("team_count")),
        F.when(F.coalesce(F.exists(team_ids, lambda x: x.isNull()), F.lit(False)), F.lit("null_team")),
        F.when(F.size(F.array_distinct(non_null_ids)) < F.size(non_null_ids), F.lit("repeated_team")),
        F.when(F.coalesce(scored, F.lit(False)) & F.coalesce(F.exists(scores, lambda s: s.isNull()), F.lit(False)),
               F.lit("null_score")),
        F.when((scored == F.lit(False)) & F.coalesce(F.exists(scores, lambda s: s.isNotNull() & (s != 0)),
                                                      F.lit(False)), F.lit("unscored_nonzero")),
        F.when(parse_instant(r.scheduled).isNull() | parse_instant(r.updated_at).isNull(), F.lit("bad_time")),
    )
    return F.array_compact(checks)


def match_record_failures(pages: DataFrame) -> DataFrame:
    """One row per failed check per landed match record (page_id, position, match_id, reason)."""
    return explode_records(pages).select("page_id", F.col("position").cast("int").alias("position"),
                                         F.col("r.id").alias("match_id"), F.explode(match_record_reasons()).alias("reason"))


def clean_match_records(pages: DataFrame) -> DataFrame:
    """Landed match records that pass every check, still nested, for the merge."""
    return explode_records(pages).where(F.size(match_record_reasons()) == 0)


def duplicate_record_audit(pages_by_listing: dict[str, DataFrame]) -> DataFrame:
    """Ids landed more than once: occurrences, pages holding them and distinct versions."""
    out = None
    for listing, pages in pages_by_listing.items():
        recs = explode_records(pages).where(F.col("r.id").isNotNull())
        part = (recs.groupBy(F.col("r.id").alias("record_id"))
                .agg(F.count(F.lit(1)).alias("occurrences"),
                     F.countDistinct("page_id").alias("pages"),
                     F.countDistinct(F.to_json("r", {"ignoreNullFields": "false"})).alias("versions"))
                .where(F.col("occurrences") > 1)
                .select(F.lit(listing).alias("listing"), "record_id", "occurrences", "pages", "versions"))
        out = part if out is None else out.unionByName(part)
    return out


def landing_lag(pages: DataFrame) -> DataFrame:
    """Per match page: newest readable updated_at among its records and the lag to landing."""
    newest = F.array_max(F.filter(F.transform("data", lambda r: parse_instant(r.updated_at)),
                                  lambda t: t.isNotNull()))
    p = pages.select("page_id", F.col("meta.path").alias("path"), "landed_at", newest.alias("max_updated_at"))
    lag = F.floor((F.unix_micros("landed_at") - F.unix_micros("max_updated_at")) / F.lit(1000000))
    return p.withColumn("lag_seconds", lag.cast("bigint"))
