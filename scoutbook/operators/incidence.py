"""Large systems of teams and the alliances or matches that link them, solved across tasks.

Every row is an equation of a few members, each with a sign: the sum of its members' values.  With B the
matrix of these signs and W a weight for each row, ratings and strengths come from systems (BᵀWB + ridge) x = b.

Teams are dealt to blocks by a hash, and a block also holds every row that one of its teams is in.  So it
works out its own teams' part of a product by itself, once the other blocks have sent the values of the
teams met in its rows.  A step of conjugate gradient is then one exchange of such values, packed into
arrays, and one small sum; rows are grouped once, before the first step.
"""

from __future__ import annotations

import itertools
import pickle
import sys
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The code travels with its tasks, as that of the ratings does.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows that a block holds at most on average, about 200 MB while it is built.
BLOCK_ROWS = 1_000_000
#: Rows that a task gathers before it deals them to blocks.
DEALT_ROWS = 200_000
#: Steps after which a state is written to the checkpoint folder.  The Spark driver holds a plan of all steps since, so
#: this bounds its memory.
CHECKPOINT_STEPS = 4


class NotConverged(RuntimeError):
    pass


def block_of(frame: pd.DataFrame, number: int, signs: list[int], values: list[str]) -> SimpleNamespace:
    """Rows of some teams: the block's own `size` teams come first in `fit` and `team`, then those of other blocks by block.

    `members` has a team's place for each slot and row, and the place after the last team for an empty slot.
    """
    used = np.stack([frame[f"used{k}"].to_numpy(bool) for k in range(len(signs))])
    team, owner = (np.stack([frame[f"{c}{k}"].to_numpy("int64") for k in range(len(signs))])[used] for c in ("team", "owner"))
    fit = np.broadcast_to(frame["fit"].to_numpy("int64"), used.shape)[used]
    _, first, at = np.unique(_codes(fit, team), return_index=True, return_inverse=True)
    order = np.argsort(np.where(owner[first] == number, -1, owner[first]), kind="stable")
    place = np.empty(len(order), "int32")
    place[order] = np.arange(len(order))
    members = np.full(used.shape, len(order), "int32")
    members[used] = place[at]
    owner = owner[first][order]
    return SimpleNamespace(number=number, size=int((owner == number).sum()), rows=len(frame), values=frame[values].to_numpy(),
                           signs=signs, members=members, fit=fit[first][order], team=team[first][order], owner=owner)


def row_sums(block: SimpleNamespace, x: np.ndarray) -> np.ndarray:
    """B x for values of all the block's teams."""
    columns = np.vstack([x, np.zeros((1, x.shape[1]))]).T.copy()
    return np.stack([sum(sign * column.take(members, mode="clip") for sign, members in zip(block.signs, block.members))
                     for column in columns], axis=1)


def back(block: SimpleNamespace, y: np.ndarray, signs: list[int] | None = None) -> np.ndarray:
    """Bᵀ y for the block's own teams, or with other signs than B has."""
    places = [np.minimum(members, block.size) for members in block.members]
    return np.stack([sum(sign * np.bincount(at, column, block.size + 1)[:block.size] for sign, at in zip(signs or block.signs, places))
                     for column in y.T], axis=1)


def team_weights(block: SimpleNamespace, weight: np.ndarray) -> np.ndarray:
    """For the block's own teams, the summed weights of the rows that each is in."""
    return back(block, weight, [1] * len(block.signs))


def _codes(fit: np.ndarray, team: np.ndarray) -> np.ndarray:
    """One number for each pair of fit and team."""
    fits, teams = (np.unique(v, return_inverse=True) for v in (fit, team))
    return fits[1] * len(teams[0]) + teams[1]


def groups_by_owner(frame: pd.DataFrame, slots: int) -> pd.DataFrame:
    """(home, rows) with a frame's rows packed for every block that owns one of their teams."""
    columns, size = [frame[c].to_numpy() for c in frame.columns], len(frame)
    used = [np.flatnonzero(frame[f"used{k}"].to_numpy(bool)) for k in range(slots)]
    owned = [frame[f"owner{k}"].to_numpy("int64")[rows] * size + rows for k, rows in enumerate(used)]
    home, row = np.divmod(np.unique(np.concatenate(owned)), size)
    homes, starts = np.unique(home, return_index=True)
    return pd.DataFrame({"home": homes.astype("int32"), "rows": [
        pickle.dumps([c[rows] for c in columns]) for rows in np.split(row, starts[1:]) if len(rows)]})


class Incidence:
    """About `size` rows (fit long, team0, used0, team1, used1, ... and values) in blocks, with a sign for each slot."""

    def __init__(self, rows: DataFrame, signs: list[int], values: list[str], size: int):
        slots, cores = len(signs), rows.sparkSession.sparkContext.defaultParallelism
        self.spark, self.parts = rows.sparkSession, cores * max(1, -(-size * slots // (BLOCK_ROWS * cores)))
        parts = self.parts
        owners = rows.select("*", *[F.pmod(F.xxhash64("fit", f"team{k}"), F.lit(parts)).cast("int").alias(f"owner{k}")
                                    for k in range(slots)])
        columns = owners.columns

        def deal(batches):
            frames, held = [], 0
            for frame in itertools.chain(batches, [None]):
                if frame is not None:
                    frames.append(frame)
                    held += len(frame)
                if held and (frame is None or held >= DEALT_ROWS):
                    yield groups_by_owner(pd.concat(frames), slots)
                    frames, held = [], 0

        def pack(number, found):
            groups = [pickle.loads(rows) for _, rows in found]
            frame = pd.DataFrame({c: np.concatenate([g[k] for g in groups]) if groups else [] for k, c in enumerate(columns)})
            return [block_of(frame, number, signs, values)]

        packed = owners.mapInPandas(deal, "home int, rows binary").rdd.map(tuple)
        self.blocks = kept(packed.partitionBy(parts, int).mapPartitionsWithIndex(pack, preservesPartitioning=True))

        def ask(block):
            for q in np.unique(block.owner[block.size:]):
                wanted = block.owner == q
                yield int(q), (block.number, block.fit[wanted], block.team[wanted])

        def answer(block, asked):
            routes = {}
            for p, fit, team in asked:
                codes = _codes(np.append(block.fit[:block.size], fit), np.append(block.team[:block.size], team))
                own = codes[:block.size]
                order = np.argsort(own)
                routes[p] = order[np.searchsorted(own, codes[block.size:], sorter=order)]
            return block.number, routes

        self.routes = kept(joined(answer, self.blocks, self._delivered(self.blocks.flatMap(ask))))

    def _delivered(self, messages: RDD) -> RDD:
        """Messages (block, content) as one list in each block."""
        return messages.partitionBy(self.parts, int).mapPartitions(lambda sent: [[content for _, content in sent]], True)

    def sent(self, give, *values: RDD) -> RDD:
        """What each block needs to hear of other blocks' teams, where give works out a block's values of its own teams."""
        def send(route, *found):
            number, routes = route
            x = give(*found)
            return [(p, (number, x[slots])) for p, slots in routes.items()]

        return self._delivered(joined(send, self.routes, *values).flatMap(lambda messages: messages))

    def solve(self, weights: RDD, right: RDD, ridge: float, tol: float, max_iter: int = 5000) -> RDD:
        """x with (BᵀWB + ridge) x = right, for each column of right; weights have one column.

        Values are scaled by the root of each team's weight, which saves most steps where some teams play far more than
        others.  Where several x fit, this need not be the shortest.
        """
        def begin(block, weight, b):
            unit = (team_weights(block, weight) + ridge) ** -0.5
            return dict(unit=unit, r=unit * b, x=0 * b, p=0 * b, s=0 * b, w=0 * b)

        state = kept(joined(begin, self.blocks, weights, right))
        alpha = beta = gamma = norm = None
        for turn in range(max_iter + 1):
            def step(v, a=alpha, b=beta):
                if a is None:
                    return v
                p, s = v["r"] + b * v["p"], v["w"] + b * v["s"]
                return dict(unit=v["unit"], x=v["x"] + a * p, r=v["r"] - a * s, p=p, s=s)

            def scaled(v, step=step):
                return v["unit"] * step(v)["r"]

            def multiply(block, weight, v, sent, step=step):
                v = step(v)
                x = with_others(v["unit"] * v["r"], sent)
                return {**v, "w": v["unit"] * (back(block, weight * row_sums(block, x)) + ridge * x[:block.size])}

            after = kept(joined(multiply, self.blocks, weights, state, self.sent(scaled, state)),
                         turn % CHECKPOINT_STEPS == CHECKPOINT_STEPS - 1)
            new, delta = total(after.map(lambda v: np.stack([(v["r"] ** 2).sum(0), (v["r"] * v["w"]).sum(0)])))
            state.unpersist()
            state = after
            norm = new if norm is None else norm
            going = new > tol ** 2 * norm
            if not going.any():
                return joined(lambda v: v["unit"] * v["x"], state)
            beta = np.zeros(len(new)) if gamma is None else np.divide(new, gamma, out=np.zeros(len(new)), where=going)
            slope = delta if gamma is None else delta - np.divide(beta * new, alpha, out=np.zeros(len(new)), where=going)
            if (slope[going] <= 0).any():
                raise NotConverged("right-hand side outside the range of the matrix")
            alpha, gamma = np.divide(new, slope, out=np.zeros(len(new)), where=going), new
        raise NotConverged(f"conjugate gradient not converged after {max_iter} iterations")

    def opposed(self) -> RDD:
        """For each own team of rows with one or two members, a label of its linked part and its side there, 1 or -1.

        Where the members of every row are on different sides, one side's values can rise as the other's fall and all
        sums stay, so only such parts leave ratings open.  Teams of other parts have side 0.  Each team starts with a
        label for either side, and the least spread from one member's side to the other member's other side.
        """
        labels = kept(joined(lambda b: (np.arange(2 * b.size).reshape(-1, 2) + (b.number << 33), True), self.blocks))
        for turn in itertools.count():
            def spread(block, own, sent):
                met = with_others(own[0], sent)
                first, second = block.members
                second = np.where(second == len(met), first, second)
                after = met.copy()
                np.minimum.at(after, first, met[second][:, ::-1])
                np.minimum.at(after, second, met[first][:, ::-1])
                return after[:block.size], not (after == met)[:block.size].all()

            after = kept(joined(spread, self.blocks, labels, self.sent(lambda v: v[0], labels)),
                         turn % CHECKPOINT_STEPS == CHECKPOINT_STEPS - 1)
            changed = total(after.map(lambda v: v[1]), np.logical_or)
            labels.unpersist()
            labels = after
            if not changed:
                return joined(lambda v: np.column_stack([v[0].min(1), np.sign(v[0][:, 1] - v[0][:, 0])]), labels)

    def table(self, values: RDD, names: list[str]) -> DataFrame:
        """(fit, team_id, names) from each block's values of its own teams."""
        packed = joined(lambda b, x: (pickle.dumps((b.fit[:b.size], b.team[:b.size], x)),), self.blocks, values)
        schema = T.StructType([T.StructField("fit", T.LongType()), T.StructField("team_id", T.LongType()),
                               *[T.StructField(c, T.DoubleType()) for c in names]])

        def unpack(batches):
            for batch in batches:
                for fit, team, x in map(pickle.loads, batch["block"]):
                    yield pd.DataFrame({"fit": fit, "team_id": team, **{c: x[:, k] for k, c in enumerate(names)}})

        return self.spark.createDataFrame(packed, "block binary").mapInPandas(unpack, schema).checkpoint()

    def close(self) -> None:
        self.routes.unpersist()
        self.blocks.unpersist()


def joined(work, *values: RDD) -> RDD:
    """work(...) of each block's elements in all of values.

    All are dealt to tasks alike, so that their union lays a block's elements side by side, and one Python worker reads
    them in one pass.
    """
    return values[0].context.union(list(values)).mapPartitions(lambda found: [work(*found)], preservesPartitioning=True)


def with_others(own: np.ndarray, sent: list) -> np.ndarray:
    """Values of all a block's teams, from those of its own teams and what other blocks sent."""
    return np.concatenate([own, *[v for _, v in sorted(sent, key=lambda o: o[0])]])


def kept(values: RDD, checkpoint: bool = False) -> RDD:
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint:
        values.checkpoint()
    return values


def total(parts: RDD, add=np.add) -> np.ndarray:
    """The sum, or another merge, of one small array from each block."""
    return reduce(add, parts.collect())
