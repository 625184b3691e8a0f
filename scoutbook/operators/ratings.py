"""Team ratings by least squares: OPR, CCWM and DPR.

Each rated alliance is one equation: the sum of its members' ratings should
equal its own score (OPR) or its winning margin (CCWM); DPR = OPR - CCWM.
Members are the distinct slot values of the alliance, and a null slot is a
member too: one unknown "phantom" team per rating group.  The rating vector
is the minimum-norm least-squares solution, pinv(M) b, the same answer as
pinv(MᵀM) Mᵀb.

How the work is laid out
------------------------
1. An alliance is a term of the normal equations: its team pair, a flag for
   the phantom, a count and score sums.  Alliances of groups too large for one
   task are folded, in Spark, into one term for each distinct pair and flag.
2. A group (event) whose terms fit one task is solved there: a dense symmetric
   eigen-decomposition of its MᵀM, or conjugate gradient for many teams, gives
   u = A⁺g for both right-hand sides and v = A⁺h for the phantom column h.
3. Larger groups, such as a season-long league event or the whole season, are
   solved together by conjugate gradient across tasks (see ``incidence``), so
   that no task's share grows with a group.
4. The phantom couples all teams of a group through a single unknown t.  With
   u and v, t has a closed form (below), after which every team's rating is
   u - t·v.  This step is a grouped sum and a join with the few large groups.

Phantom elimination: for block i let P_i project onto the columns of M_i,
β_i = (I-P_i) b_i and μ_i = (I-P_i) m_i (m = the phantom's column).  The
residual left after solving every block is Σ‖β_i - t μ_i‖², so
t = Σβ_i·μ_i / Σ‖μ_i‖², with β·μ = b·m - g·v and ‖μ‖² = m·m - h·v.  If the
phantom column lies in the span of the teams' columns (Σ‖μ‖² = 0), every t
fits equally well and the minimum-norm one is t = Σu·v / (1 + Σv·v).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoutbook.operators import graph
from scoutbook.operators.alliances import alliance_rows
from scoutbook.operators.incidence import Incidence, back, joined, kept

# The block solver runs in Python workers; ship its code with the task so the
# workers need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DENSE_LIMIT = 2000
# A group is solved inside one task, in some seconds, when it has at most this
# many terms; larger groups are solved across tasks.
TASK_TERM_LIMIT = 500_000
# Rows that a task sorts or sums on average, about 100 MB.
TASK_ROWS = 500_000
TASK_CG_TOL = 1e-13
TASK_CG_MAX_ITER = 100_000
EIGEN_RTOL = 1e-10
PHANTOM_RTOL = 1e-9
GROUP = "_grp"


def rated_alliances(matches: DataFrame, group_cols: list[str]) -> DataFrame:
    """Alliances of matches with both scores present, with own score and margin."""
    m = matches.where(F.col("red_score").isNotNull() & F.col("blue_score").isNotNull())
    a = alliance_rows(m, keep=[c for c in group_cols if c != "event_id"])
    return a.select(*group_cols, "match_id", "color", "slot_0", "slot_1",
                    F.col("score").cast("double").alias("own"),
                    (F.col("score") - F.col("opponent_score")).cast("double").alias("margin"))


def member_columns() -> list[Column]:
    """r0, r1 and has_ph of an alliance's slots: its distinct teams in order, and whether a slot is empty."""
    a, b = F.col("slot_0"), F.col("slot_1")
    # least/greatest skip nulls: r0 is null only when both slots are empty.
    return [F.least(a, b).alias("r0"), F.when(a.isNotNull() & b.isNotNull() & (a != b), F.greatest(a, b)).alias("r1"),
            (a.isNull() | b.isNull()).alias("has_ph")]


def single_terms(alliances: DataFrame, group_cols: list[str]) -> DataFrame:
    """Each alliance as a term of its own, in the columns of normal_terms."""
    return alliances.select(*group_cols, *member_columns(), F.lit(1).cast("long").alias("n"),
                            F.col("own").alias("s_own"), F.col("margin").alias("s_margin"))


def normal_terms(alliances: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compact normal-equation terms per (group, r0, r1, has_phantom).

    r0 < r1 are the alliance's real members (r1 null for a one-team alliance,
    r0 null when every slot is empty); n counts alliances; s_own and s_margin
    sum the right-hand sides.
    """
    return summed_terms(single_terms(alliances, group_cols), group_cols)


def summed_terms(terms: DataFrame, group_cols: list[str], *tasks: int) -> DataFrame:
    """Terms with those of the same group and members added up, in so many tasks or else as Spark is set."""
    # Most pairs play together once or twice, so sums formed before the shuffle would only fill the memory of the tasks
    # that read the matches.
    dealt = [*tasks, *[c for c in group_cols if c != GROUP], "r0", "r1"]
    return (terms.repartition(*dealt).groupBy(*group_cols, "r0", "r1", "has_ph")
            .agg(*[F.sum(c).alias(c) for c in ("n", "s_own", "s_margin")]))


def _solver_input(terms: DataFrame, keys: list[str]) -> DataFrame:
    """Term columns for the Python solver: team ids as non-null longs plus validity flags,
    so ids reach numpy as exact 64-bit integers rather than as floats with NaN."""
    return terms.select(
        *keys, F.coalesce("r0", F.lit(0)).alias("r0"), F.col("r0").isNotNull().alias("ok0"),
        F.coalesce("r1", F.lit(0)).alias("r1"), F.col("r1").isNotNull().alias("ok1"),
        "has_ph", "n", "s_own", "s_margin")


def _arrays(pdf: pd.DataFrame):
    r0 = pdf["r0"].to_numpy(dtype="int64")
    ok0 = pdf["ok0"].to_numpy(dtype=bool)
    r1 = pdf["r1"].to_numpy(dtype="int64")
    ok1 = pdf["ok1"].to_numpy(dtype=bool)
    n = pdf["n"].to_numpy(dtype="float64")
    ph = pdf["has_ph"].to_numpy(dtype=bool)
    rhs = np.column_stack([pdf["s_own"].to_numpy(dtype="float64"), pdf["s_margin"].to_numpy(dtype="float64")])
    return r0, ok0, r1, ok1, n, ph, rhs


def _solve_arrays(r0, ok0, r1, ok1, n, ph, rhs):
    """Dense or sparse minimum-norm solve of one block's normal equations.

    Returns (team ids, X with columns u_own, u_margin, v, B with columns g_own, g_margin, h).
    """
    ids = np.unique(np.concatenate([r0[ok0], r1[ok1]]))
    size = ids.size
    if size == 0:
        return ids.astype("int64"), np.zeros((0, 3)), np.zeros((0, 3))
    i0 = np.searchsorted(ids, r0[ok0])
    i1 = np.searchsorted(ids, r1[ok1])
    both = ok0 & ok1
    j0 = np.searchsorted(ids, r0[both])
    j1 = np.searchsorted(ids, r1[both])
    rows = np.concatenate([i0, i1, j0, j1])
    cols = np.concatenate([i0, i1, j1, j0])
    vals = np.concatenate([n[ok0], n[ok1], n[both], n[both]])
    B = np.empty((size, 3))
    for c, w in enumerate((rhs[:, 0], rhs[:, 1], n * ph)):
        B[:, c] = (np.bincount(i0, weights=w[ok0], minlength=size)
                   + np.bincount(i1, weights=w[ok1], minlength=size))
    if size <= DENSE_LIMIT:
        A = np.bincount(rows * size + cols, weights=vals, minlength=size * size).reshape(size, size)
        w, V = np.linalg.eigh(A)
        keep = w > EIGEN_RTOL * max(w.max(), 0.0)
        Vk = V[:, keep]
        X = Vk @ ((Vk.T @ B) / w[keep][:, None])
    else:
        X = _sparse_cg((rows, cols, vals, size), B)
    return ids.astype("int64"), X, B


def _sparse_cg(A, B: np.ndarray) -> np.ndarray:
    """Plain CG from zero on a sparse PSD system, one column at a time: the minimum-norm solution."""
    rows, cols, vals, size = A
    X = np.zeros_like(B)
    for c in range(B.shape[1]):
        b = B[:, c]
        nb = np.linalg.norm(b)
        if nb == 0.0:
            continue
        x = np.zeros(size)
        r = b.copy()
        p = r.copy()
        rr = r @ r
        for _ in range(TASK_CG_MAX_ITER):
            Ap = np.bincount(rows, weights=vals * p[cols], minlength=size)
            pAp = p @ Ap
            if not pAp > 0:
                raise RuntimeError("rating system is not positive semi-definite")
            a = rr / pAp
            x += a * p
            r -= a * Ap
            rr_new = r @ r
            if np.sqrt(rr_new) <= TASK_CG_TOL * nb:
                break
            p = r + (rr_new / rr) * p
            rr = rr_new
        else:
            raise RuntimeError("conjugate gradient did not converge for a rating block")
        X[:, c] = x
    return X


GROUP_OUT = T.StructType([
    T.StructField("team_id", T.LongType()), T.StructField("opr", T.DoubleType()),
    T.StructField("ccwm", T.DoubleType()),
])


def _phantom_shift(mm, bm, hv, gv, uv, vv):
    """The phantom's rating t (see module notes), from per-group sums; numpy or Spark columns."""
    if mm == 0:
        return 0.0
    smu = mm - hv
    if smu > PHANTOM_RTOL * mm:
        return (bm - gv) / smu
    return uv / (1.0 + vv)


def _solve_group(r0, ok0, r1, ok1, n, ph, rhs):
    """A whole rating group: block solve, then the phantom from the group's own sums.

    Returns (team ids, opr, ccwm, has_phantom); when has_phantom the last entry is the phantom.
    """
    ph_rows = ph | ~ok0
    mm = float(n[ph_rows].sum())
    real = ok0
    ids, X, B = _solve_arrays(r0[real], ok0[real], r1[real], ok1[real], n[real], ph[real], rhs[real])
    v, h = X[:, 2], B[:, 2]
    cols = []
    for k in (0, 1):
        bm = float(rhs[ph_rows, k].sum())
        u, g = X[:, k], B[:, k]
        t = _phantom_shift(mm, bm, float(h @ v), float(g @ v), float(u @ v), float(v @ v))
        cols.append(np.append(u - t * v, t) if mm > 0 else u - t * v)
    return ids, cols[0], cols[1], mm > 0


def _solve_sorted(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """Solve every group of a frame sorted by its group keys."""
    r0, ok0, r1, ok1, n, ph, rhs = _arrays(pdf)
    kv = [pdf[k].to_numpy() for k in keys]
    change = np.zeros(len(pdf), dtype=bool)
    change[0] = True
    for arr in kv:
        change[1:] |= arr[1:] != arr[:-1]
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], len(pdf))
    parts = {k: [] for k in keys}
    team, missing, opr, ccwm = [], [], [], []
    for a, b in zip(starts, ends):
        ids, o, c, phantom = _solve_group(r0[a:b], ok0[a:b], r1[a:b], ok1[a:b], n[a:b], ph[a:b], rhs[a:b])
        team.append(np.append(ids, 0) if phantom else ids)
        missing.append(np.arange(len(o)) == len(ids))  # the phantom row has no team id
        opr.append(o)
        ccwm.append(c)
        for k, arr in zip(keys, kv):
            parts[k].append(np.repeat(arr[a], len(o)))
    if not team:
        return pd.DataFrame({**{k: [] for k in keys}, "team_id": [], "opr": [], "ccwm": []})
    out = {k: np.concatenate(v) for k, v in parts.items()}
    out["team_id"] = pd.arrays.IntegerArray(np.concatenate(team).astype("int64"), np.concatenate(missing))
    out["opr"] = np.concatenate(opr)
    out["ccwm"] = np.concatenate(ccwm)
    return pd.DataFrame(out)


def solve_by_group(rows: DataFrame, keys: list[str], solve, schema: T.StructType, tasks: int = 1) -> DataFrame:
    """Rows solved in the task that holds their group; solve takes a frame of whole groups, sorted by keys.

    Input is hash-partitioned on the group keys and sorted within partitions, and each
    partition is read as Arrow batches; the groups complete in a batch are solved
    together, and a group cut by a batch boundary is carried into the next batch.
    """
    def fn(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = np.ones(len(pdf), dtype=bool)
            for k in keys:
                arr = pdf[k].to_numpy()
                last &= arr == arr[-1]
            cut = int(np.flatnonzero(~last)[-1]) + 1 if (~last).any() else 0
            carry = pdf.iloc[cut:].reset_index(drop=True)
            if cut:
                yield solve(pdf.iloc[:cut].reset_index(drop=True))[[f.name for f in schema.fields]]
        if carry is not None and len(carry):
            yield solve(carry)[[f.name for f in schema.fields]]

    return _spread(rows, keys, tasks).sortWithinPartitions(*keys).mapInPandas(fn, schema)


def _group_solutions_task(terms: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Solve every group in the task that holds it."""
    schema = T.StructType([terms.schema[k] for k in keys] + GROUP_OUT.fields)
    return solve_by_group(_solver_input(terms, keys), keys, lambda pdf: _solve_sorted(pdf, keys), schema, tasks_for(size))


def tasks_for(size: int) -> int:
    """So many tasks that none sorts or sums more rows as a table of `size` rows grows."""
    return -(-size // TASK_ROWS)


def _spread(df: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    """Hash-partition solver input on its group keys with an explicit partition count, `tasks` at least.

    The term table is small next to the work done on it in Python; left to adaptive
    execution, its shuffle would be coalesced into a few partitions and the solves would
    run on a few Python workers.  An explicit count keeps them spread over every core.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism, tasks)
    return df.repartition(n, *keys)


def assign_blocks(terms: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add `_block` to every real-team term: its partner-graph component within the group."""
    members = (terms.select(*group_cols, F.explode(F.array("r0", "r1")).alias("node"))
               .where(F.col("node").isNotNull()))
    edges = (terms.where(F.col("r1").isNotNull())
             .select(*group_cols, F.col("r0").alias("src"), F.col("r1").alias("dst")))
    labels = graph.connected_components(members, edges, group_cols)
    lab = labels.select(*group_cols, F.col("node").alias("r0"), F.col("label").alias("_block"))
    return terms.join(lab, [*group_cols, "r0"])


def _null_free_keys(rows: DataFrame, outer: list[str]) -> tuple[DataFrame, list[str], list[Column]]:
    """rows with group keys that are never null, so that joins on them are plain equi-joins; a null group value is
    a group of its own.  Also the keys' names, and columns that restore the original ones."""
    rows = rows.withColumn(GROUP, F.lit(0))
    keys, restore = [GROUP], []
    for i, c in enumerate(outer):
        kind = rows.schema[c].dataType
        default = F.lit(0) if isinstance(kind, T.NumericType) else F.lit("")
        rows = (rows.withColumn(f"_gn{i}", F.col(c).isNull())
                .withColumn(f"_gk{i}", F.coalesce(F.col(c), default.cast(kind))))
        keys += [f"_gn{i}", f"_gk{i}"]
        restore.append(F.when(~F.col(f"_gn{i}"), F.col(f"_gk{i}")).cast(kind).alias(c))
    return rows, keys, restore


def solve_ratings(matches: DataFrame, group_cols: list[str] | None = None,
                  task_limit: int = TASK_TERM_LIMIT, cg_tol: float = 1e-12,
                  cg_max_iter: int = 5000) -> DataFrame:
    """Minimum-norm OPR, CCWM, DPR per group (default: per event) over rated matches.

    Output: *group_cols, team_id (null for the phantom), opr, ccwm, dpr.
    group_cols=[] rates the whole table as one system.
    """
    matches, keys, restore = _null_free_keys(matches, ["event_id"] if group_cols is None else list(group_cols))
    return _solve_terms(single_terms(rated_alliances(matches, keys), keys), keys, restore, task_limit, cg_tol, cg_max_iter)


def ratings_from_terms(terms: DataFrame, group_cols: list[str], task_limit: int = TASK_TERM_LIMIT,
                       cg_tol: float = 1e-12, cg_max_iter: int = 5000) -> DataFrame:
    """solve_ratings for matches whose normal_terms are at hand, such as running sums."""
    terms, keys, restore = _null_free_keys(terms, group_cols)
    return _solve_terms(terms, keys, restore, task_limit, cg_tol, cg_max_iter)


def _solve_terms(terms: DataFrame, group_cols: list[str], restore: list[Column], task_limit: int, cg_tol: float,
                 cg_max_iter: int) -> DataFrame:
    """Ratings from terms of which several may have the same group and members."""
    sizes = terms.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_terms"))
    most, size = sizes.agg(F.max("_terms"), F.sum("_terms")).first()
    if most is None or most <= task_limit:
        out = _group_solutions_task(terms, group_cols, size or 0)
    else:
        # There are at most (size / task_limit) such groups.  Only their terms are worth adding up before the solve; the
        # sums feed the exact probe, the solves and the phantom sums, and are kept (memory, then disk) for them.
        long = F.broadcast(sizes.where(F.col("_terms") > task_limit).select(*group_cols).checkpoint())
        tasks = max(tasks_for(size), terms.sparkSession.sparkContext.defaultParallelism)
        summed = summed_terms(terms.join(long, group_cols, "left_semi"), group_cols, tasks).persist(StorageLevel.MEMORY_AND_DISK)
        big = (summed.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_terms")).where(F.col("_terms") > task_limit)
               .withColumn("fit", F.monotonically_increasing_id()).checkpoint())
        # Groups that fit one task are solved whole, phantom included, in one grouped pass.
        short = terms.join(long, group_cols, "left_anti").unionByName(summed.join(F.broadcast(big), group_cols, "left_anti"))
        out = _group_solutions_task(short, group_cols, size)
        if not big.isEmpty():
            out = out.unionByName(_solutions_across_tasks(summed, big, group_cols, cg_tol, cg_max_iter))
    out = out.withColumn("dpr", F.col("opr") - F.col("ccwm"))
    return out.select(*restore, "team_id", "opr", "ccwm", "dpr")


def _solutions_across_tasks(terms: DataFrame, big: DataFrame, group_cols: list[str], cg_tol: float, cg_max_iter: int) -> DataFrame:
    """Groups too large for one task: per-team pieces by steps across tasks, then one combine per group."""
    terms = terms.join(F.broadcast(big), group_cols)
    empty = F.when(F.col("has_ph"), F.col("n")).otherwise(0)
    rows = terms.where(F.col("r0").isNotNull()).select(
        "fit", F.col("r0").alias("team0"), F.lit(True).alias("used0"), F.coalesce("r1", F.lit(0)).alias("team1"),
        F.col("r1").isNotNull().alias("used1"), *[F.col(c).cast("double").alias(c) for c in ("n", "s_own", "s_margin")],
        empty.cast("double").alias("h"))
    system = Incidence(rows, [1, 1], ["n", "s_own", "s_margin", "h"], big.agg(F.sum("_terms")).first()[0])
    right = kept(joined(lambda b: back(b, b.values[:, 1:]), system.blocks))
    weights = kept(joined(lambda b: b.values[:, :1], system.blocks))
    solved = system.solve(weights, right, 0.0, cg_tol, cg_max_iter)
    found = joined(lambda *columns: np.column_stack(columns), solved, right, system.opposed())
    pieces = _least_norm(system.table(found, ["u_own", "u_margin", "v", "g_own", "g_margin", "h", "_part", "_side"]))
    pieces = pieces.join(F.broadcast(big), "fit")
    for done in (right, weights, solved):
        done.unpersist()
    system.close()

    is_ph = F.col("has_ph") | F.col("r0").isNull()
    scal = terms.groupBy(*group_cols).agg(
        F.sum(F.when(is_ph, F.col("n")).otherwise(0)).cast("double").alias("MM"),
        F.sum(F.when(is_ph, F.col("s_own")).otherwise(0.0)).alias("BM_own"),
        F.sum(F.when(is_ph, F.col("s_margin")).otherwise(0.0)).alias("BM_margin"))
    dots = pieces.groupBy(*group_cols).agg(
        F.sum(F.col("h") * F.col("v")).alias("HV"),
        F.sum(F.col("g_own") * F.col("v")).alias("GV_own"),
        F.sum(F.col("g_margin") * F.col("v")).alias("GV_margin"),
        F.sum(F.col("u_own") * F.col("v")).alias("UV_own"),
        F.sum(F.col("u_margin") * F.col("v")).alias("UV_margin"),
        F.sum(F.col("v") * F.col("v")).alias("VV"))
    g = scal.join(dots, group_cols, "left").fillna(0.0, ["HV", "GV_own", "GV_margin", "UV_own", "UV_margin", "VV"])
    smu = F.col("MM") - F.col("HV")
    fits = smu > F.lit(PHANTOM_RTOL) * F.col("MM")

    def t_of(k):
        return (F.when(F.col("MM") == 0, F.lit(0.0))
                .when(fits, (F.col(f"BM_{k}") - F.col(f"GV_{k}")) / smu)
                .otherwise(F.col(f"UV_{k}") / (F.lit(1.0) + F.col("VV"))))

    g = g.select(*group_cols, "MM", t_of("own").alias("t_own"), t_of("margin").alias("t_margin"))
    teams = pieces.join(F.broadcast(g), group_cols).select(
        *group_cols, "team_id",
        (F.col("u_own") - F.col("t_own") * F.col("v")).alias("opr"),
        (F.col("u_margin") - F.col("t_margin") * F.col("v")).alias("ccwm"))
    phantom = g.where(F.col("MM") > 0).select(
        *group_cols, F.lit(None).cast("bigint").alias("team_id"),
        F.col("t_own").alias("opr"), F.col("t_margin").alias("ccwm"))
    return teams.unionByName(phantom)


def _least_norm(pieces: DataFrame) -> DataFrame:
    """The shortest solutions: in parts where one side's values can rise as the other's fall, both sides sum to the same."""
    free = pieces.where("_side <> 0")
    if free.isEmpty():
        return pieces
    solved = ["u_own", "u_margin", "v"]
    shifts = free.groupBy("_part").agg(*[F.avg(F.col("_side") * F.col(c)).alias(f"_{c}") for c in solved])
    moved = free.join(shifts, "_part").withColumns({c: F.col(c) - F.col("_side") * F.col(f"_{c}") for c in solved})
    return pieces.where("_side = 0").unionByName(moved.select(pieces.columns))
