"""Cox proportional-hazards regression as a sequence of Spark aggregations.

Partial likelihood in counting-process form (an interval is at risk at day t
when start < t <= stop) with Efron's correction for tied event days, fitted by
Newton-Raphson with step halving. Many data sets are fitted in one loop.

Each Newton step is one Spark job over the intervals, grouped beforehand into
(data set, covariates, start, stop, event, count) rows and checkpointed:

1. For the current coefficients every group gets w = n * exp(x'b) and the
   vector z = w * (1, x, x x'). It contributes +z at its stop day and -z at
   its start day; summing by day and then running the sum from the last day
   down yields the risk-set sums S(t) without joining intervals to days.
2. On each event day with d events and event sums E, Efron's terms
   A = S - (k/d) E for k = 0..d-1 give the log-likelihood, score and information. A day's
   ties are split into blocks, so a day with very many events is spread over tasks.
3. The driver solves one p x p Newton system per data set. Only a row of sums per data set
   reaches the driver; the windows run over at most one row per day of follow-up.

A term may have no finite, unique maximum. Where no event falls on one value of an
indicator, its coefficient has no bound, and in the limit the intervals with that value are never at
risk; they are left out, and the other terms take their limiting values. Constant terms and terms
that depend on each other have no unique value. All these keep their rows, without numbers.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.sources.io import materialize

Z_95 = 1.959964
#: Ties of one day that a task expands.
TIE_BLOCK = 10_000
#: Categories of region that a model takes; more point to a column of another kind.
MOST_LEVELS = 60

FIT_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("coef", T.DoubleType()),
    T.StructField("se_coef", T.DoubleType()), T.StructField("hazard_ratio", T.DoubleType()),
    T.StructField("hr_lci", T.DoubleType()), T.StructField("hr_uci", T.DoubleType()),
    T.StructField("z", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
    T.StructField("n_events", T.LongType()), T.StructField("status", T.StringType()),
])


@dataclass
class CoxFit:
    """Result of one fit; numbers are None when the fit failed or a term has no finite, unique value."""

    terms: list[str]
    coef: list[float | None]
    se: list[float | None]
    n_events: int
    status: str
    loglik: list[float] = field(default_factory=list)
    iterations: int = 0

    def rows(self) -> list[tuple]:
        out = []
        for t, b, s in zip(self.terms, self.coef, self.se):
            if self.status != "converged" or b is None or s is None:
                out.append((t, None, None, None, None, None, None, None, self.n_events, self.status))
                continue
            z = b / s if s > 0 else None
            p = math.erfc(abs(z) / math.sqrt(2.0)) if z is not None else None
            out.append((t, b, s, _exp(b), _exp(b - Z_95 * s), _exp(b + Z_95 * s), z, p,
                        self.n_events, self.status))
        return out

    def to_df(self, spark) -> DataFrame:
        return spark.createDataFrame(self.rows(), FIT_SCHEMA)


def _exp(v: float) -> float:
    """exp that gives inf instead of raising for a huge argument."""
    return math.exp(v) if v < 709.0 else math.inf


def _pairs(p: int) -> list[tuple[int, int]]:
    return [(j, k) for j in range(p) for k in range(j, p)]


class _Sums:
    """Sums over grouped intervals, one row for each data set that is asked for.

    ``groups`` has data_set, start, stop, event and a count ``n``; ``covariates`` are (term, column) pairs over it.
    0/1 covariates are left uncentred so that x * x = x, and indicators of one categorical
    never both equal 1, so their products vanish: those sums are not computed.
    """

    def __init__(self, groups: DataFrame, covariates: list[tuple[str, F.Column]], binary: tuple[str, ...] = (),
                 exclusive: tuple[str, ...] = ()):
        self.names = [n for n, _ in covariates]
        self.binary = {j for j, n in enumerate(self.names) if n in binary}
        self.exclusive = {j for j, n in enumerate(self.names) if n in exclusive}
        self.spark = groups.sparkSession
        self.view = f"cox_groups_{uuid.uuid4().hex}"
        groups.select("data_set", "start", "stop", "event", F.col("n").cast("double").alias("n"),
                      *[c.cast("double").alias(f"x{j}") for j, (_, c) in enumerate(covariates)]).createOrReplaceTempView(self.view)
        self.partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def release(self) -> None:
        self.spark.catalog.dropTempView(self.view)

    def totals(self) -> dict[int, dict]:
        """Events, and each covariate's mean, range and sum over events, by data set."""
        own = [f(f"x{j}", j) for j in range(len(self.names)) for f in (
            lambda x, j: (F.sum(F.col("n") * F.col(x)) / F.sum("n")).alias(f"mean{j}"), lambda x, j: F.min(x).alias(f"min{j}"),
            lambda x, j: F.max(x).alias(f"max{j}"), lambda x, j: F.sum(F.col("n") * F.col("event") * F.col(x)).alias(f"events{j}"))]
        rows = self.spark.table(self.view).groupBy("data_set").agg(F.sum(F.col("n") * F.col("event")).alias("events"), *own).collect()
        return {r["data_set"]: r.asDict() for r in rows}

    def step(self, used: list[int], asked: dict[int, tuple]) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
        """Log partial likelihood, score and information over the covariates ``used`` (one Spark job).

        ``asked`` has for each data set its coefficients, its centres and the value of each covariate
        whose rows are left out (None for none). The query is generated as SQL text: one parse per Newton step instead
        of thousands of client-side expression calls.
        """
        out = {}
        for r in self.spark.sql(self._step_sql(used, asked)).collect():
            if r["min_a0"] is None or r["min_a0"] <= 0:
                continue
            info = np.zeros((len(used), len(used)))
            for j, k in _pairs(len(used)):
                info[j, k] = info[k, j] = r[f"i_{j}_{k}"]
            out[r["data_set"]] = (r["ll_eta"] - r["log_a0"], np.array([r[f"sx_{j}"] - r[f"u_{j}"] for j in range(len(used))]), info)
        return out

    def _step_sql(self, used: list[int], asked: dict[int, tuple]) -> str:
        """Every group adds +z on its stop day and -z on its start day (one exploded pair of rows); the per-day sums
        accumulated from the last day down are the risk-set sums. Event sums ride along on the stop rows.
        """
        p = range(len(used))
        kinds = {}
        for j, k in _pairs(len(used)):
            a, b = used[j], used[k]
            kinds[j, k] = "same" if j == k and a in self.binary else "zero" if j != k and {a, b} <= self.exclusive else "sum"
        summed = [pair for pair, kind in kinds.items() if kind == "sum"]
        eta = " + ".join(f"b{j} * c{j}" for j in p) or "0D"
        risk = {"r0": "sgn * w"} | {f"r1_{j}": f"sgn * w * c{j}" for j in p} | {f"r2_{j}_{k}": f"sgn * w * c{j} * c{k}" for j, k in summed}
        ev = ({"d": "ev * n", "ll_eta": "ev * n * eta", "e0": "ev * w"} | {f"sx_{j}": f"ev * n * c{j}" for j in p}
              | {f"e1_{j}": f"ev * w * c{j}" for j in p} | {f"e2_{j}_{k}": f"ev * w * c{j} * c{k}" for j, k in summed})
        daily = ", ".join(f"sum({e}) AS {n}" for n, e in {**risk, **ev}.items())
        cum = ", ".join(f"sum({n}) OVER desc_days AS {n}" for n in risk)
        ms = "".join(f", (r1_{j} - frac * e1_{j}) / a0 AS m{j}" for j in p)
        info = {"same": lambda j, k: f"m{j} - m{j} * m{j}", "zero": lambda j, k: f"-(m{j} * m{k})",
                "sum": lambda j, k: f"(r2_{j}_{k} - frac * e2_{j}_{k}) / a0 - m{j} * m{k}"}
        final = (["sum(ln(a0)) AS log_a0", "min(a0) AS min_a0", "sum(CASE WHEN k = 0 THEN ll_eta END) AS ll_eta"]
                 + [f"sum(CASE WHEN k = 0 THEN sx_{j} END) AS sx_{j}" for j in p] + [f"sum(m{j}) AS u_{j}" for j in p]
                 + [f"sum({info[kind](j, k)}) AS i_{j}_{k}" for (j, k), kind in kinds.items()])
        # One row of numbers per data set.
        every = range(len(self.names))
        values = ", ".join("(" + ", ".join([str(g), *[_num(beta[j]) for j in p], *[_num(centre[i]) for i in used],
                                            *["CAST(NULL AS DOUBLE)" if out[i] is None else _num(out[i]) for i in every]]) + ")"
                           for g, (beta, centre, out) in asked.items())
        names = ", ".join(["of", *[f"b{j}" for j in p], *[f"m{j}" for j in p], *[f"out{i}" for i in every]])
        centred = "".join(f", x{i} - m{j} AS c{j}, b{j}" for j, i in enumerate(used))
        kept = "".join(f" AND NOT x{i} <=> out{i}" for i in every)
        return f"""
WITH base AS (SELECT /*+ BROADCAST(t) */ data_set, start, stop, event, n{centred}
              FROM {self.view} JOIN (VALUES {values}) AS t({names}) ON data_set = of{kept}),
scored AS (SELECT *, n * exp(eta) AS w FROM (SELECT *, {eta} AS eta FROM base)),
deltas AS (SELECT *, CASE WHEN sgn > 0 AND event = 1 THEN 1D ELSE 0D END AS ev
           FROM scored LATERAL VIEW inline(array(named_struct('day', stop, 'sgn', 1D),
                                                 named_struct('day', start, 'sgn', -1D))) s),
daily AS (SELECT data_set, day, {daily} FROM deltas GROUP BY data_set, day),
at_risk AS (SELECT data_set, day, {", ".join(ev)}, {cum} FROM daily
    WINDOW desc_days AS (PARTITION BY data_set ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
blocks AS (SELECT * FROM at_risk LATERAL VIEW explode(sequence(0L, (CAST(round(d) AS BIGINT) - 1) DIV {TIE_BLOCK})) bb AS block
           WHERE d > 0.5),
spread AS (SELECT /*+ REPARTITION({self.partitions}, data_set, day, block) */ * FROM blocks),
ties AS (SELECT *, CAST(k AS DOUBLE) / d AS frac
         FROM spread LATERAL VIEW explode(sequence(block * {TIE_BLOCK}, least(CAST(round(d) AS BIGINT), (block + 1) * {TIE_BLOCK}) - 1)) kk AS k),
terms AS (SELECT *{ms} FROM (SELECT *, r0 - frac * e0 AS a0 FROM ties))
SELECT data_set, {", ".join(final)} FROM terms GROUP BY data_set
"""


def _num(v: float) -> str:
    """A finite float as a Spark SQL double literal."""
    return f"({float(v)!r}D)"


def _inverse(info: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A generalized inverse of the information, and which terms have a unique value."""
    if not np.all(np.isfinite(info)):
        raise FloatingPointError("information is not finite")
    size = np.sqrt(np.clip(np.diag(info), 0, None))
    flat = size <= 1e-7 * size.max(initial=0)
    scale = np.where(flat, 1.0, size)
    scaled = np.where(flat[:, None] | flat, 0, info / np.outer(scale, scale))
    values, vectors = np.linalg.eigh(scaled)
    null = values <= 1e-9 * max(values.max(initial=0), 1e-300)
    unique = ~flat & (np.abs(vectors[:, null]) < 1e-5).all(axis=1)
    inner = vectors[:, ~null] / values[~null] @ vectors[:, ~null].T
    return inner / np.outer(scale, scale), unique


@dataclass
class _Search:
    """One data set's way to the maximum; ``free`` are the places of its terms among those summed."""

    free: list[int]
    beta: np.ndarray
    n_events: int
    ll: float = math.nan
    step: np.ndarray | None = None
    history: list[float] = field(default_factory=list)
    unique: np.ndarray | None = None
    se: np.ndarray | None = None
    status: str = "running"

    def take(self, found: tuple | None, eps: float) -> None:
        """Move on to the tried coefficients, or halve a step that lowers the log-likelihood."""
        first = self.step is None
        if found is None:
            self.status = "failed"
            return
        ll, u, info = found
        self.history.append(ll)
        if not first and (not math.isfinite(ll) or ll < self.ll - 1e-12 * abs(self.ll)):
            self.step = self.step / 2
            return
        done = not first and (abs(1 - self.ll / ll) <= eps if ll else abs(self.ll) <= eps)
        if not first:
            self.beta = self.beta + self.step
        self.ll = ll
        own = np.ix_(self.free, self.free)
        try:
            inverse, self.unique = _inverse(info[own])
        except (np.linalg.LinAlgError, FloatingPointError):
            self.status = "failed"
            return
        self.step = np.zeros(len(self.beta))
        self.step[self.free] = inverse @ u[self.free]
        if done or not self.unique.any():
            self.status, self.se = "converged", np.sqrt(np.clip(np.diag(inverse), 0, None))


def fit_sets(groups: DataFrame, covariates: list[tuple[str, F.Column]], n_sets: int = 1, binary: tuple[str, ...] = (),
             exclusive: tuple[str, ...] = (), unfitted: dict[int, set[str]] | None = None, max_iter: int = 20,
             eps: float = 1e-9) -> list[CoxFit]:
    """Fit one Cox model to each of the data sets 0 to ``n_sets`` - 1 in ``groups`` (see ``group_intervals``).

    ``covariates`` are (term name, numeric column) pairs; ``unfitted`` names terms that a data set's model doesn't have,
    such as a reference level. Iterates from zero until the log-likelihood changes by at most ``eps`` relative, halving a
    step that lowers it; at most ``max_iter`` steps. Standard errors come from the inverse observed information.
    ``binary`` names 0/1 covariates and ``exclusive`` the indicators of one categorical. All data sets advance in the same
    Spark job per step; those that have converged drop out of it.
    """
    unfitted = unfitted or {}
    sums = _Sums(groups, covariates, binary, exclusive)
    try:
        totals = sums.totals()
        names, p = sums.names, len(sums.names)
        used = [j for j in range(p) if any(names[j] not in unfitted.get(g, ()) for g in range(n_sets))]
        centres, out, runs = {}, {}, {}
        for g, t in totals.items():
            events = int(t["events"] or 0)
            # Without an event at one value of an indicator, its intervals are never at risk in the limit.
            out[g] = [0.0 if j in sums.binary and t[f"events{j}"] == events else 1.0 if j in sums.binary and not t[f"events{j}"] else None
                      for j in range(p)]
            centres[g] = [0.0 if j in sums.binary else t[f"mean{j}"] or 0.0 for j in range(p)]
            free = [i for i, j in enumerate(used) if names[j] not in unfitted.get(g, ()) and out[g][j] is None and t[f"min{j}"] != t[f"max{j}"]]
            runs[g] = _Search(free, np.zeros(len(used)), events, status="running" if events else "failed")
        for _ in range(max_iter + 1):
            asked = {g: (r.beta if r.step is None else r.beta + r.step, centres[g], out[g]) for g, r in runs.items() if r.status == "running"}
            if not asked:
                break
            found = sums.step(used, asked)
            for g in asked:
                runs[g].take(found.get(g), eps)
        return [_result(runs.get(g), [n for n in names if n not in unfitted.get(g, ())], [names[j] for j in used]) for g in range(n_sets)]
    finally:
        sums.release()


def _result(run: _Search | None, terms: list[str], used: list[str]) -> CoxFit:
    if run is None or run.status != "converged":
        return CoxFit(terms, [None] * len(terms), [None] * len(terms), run.n_events if run else 0, "failed")
    known = {used[i]: (float(run.beta[i]), float(s)) for i, s, unique in zip(run.free, run.se, run.unique, strict=True) if unique}
    coef, se = ([known.get(t, (None, None))[k] for t in terms] for k in (0, 1))
    return CoxFit(terms, coef, se, run.n_events, "converged", run.history, len(run.history) - 1)


def group_intervals(intervals: DataFrame, columns: list[str], data_set: str | None = None) -> DataFrame:
    """Equal intervals (``columns``, start, stop, event) with a count ``n``, by data set.

    Stored without lineage, as every Newton step reads them. ``data_set`` names the column with the data set's number.
    """
    number = F.lit(0) if data_set is None else F.col(data_set)
    keys = [number.cast("int").alias("data_set"), *columns, *[F.col(c).cast("int").alias(c) for c in ("start", "stop", "event")]]
    return materialize(intervals.select(*keys).groupBy("data_set", *columns, "start", "stop", "event").agg(F.count(F.lit(1)).alias("n")),
                       "cox_groups")


def region_level(region: F.Column) -> F.Column:
    """A region without outer white space, its first letter in upper case and the rest in lower case; null if blank."""
    bare = F.regexp_replace(region, r"^\s+|\s+$", "")
    return F.when(bare != "", F.concat(F.upper(F.substring(bare, 1, 1)), F.lower(F.substring(bare, F.lit(2), F.length(bare)))))


def crude_fits(intervals: DataFrame, n_sets: int = 1, data_set: str | None = None) -> list[CoxFit]:
    """Cox model on time-varying exposure alone, for each data set."""
    groups = group_intervals(intervals, ["exposed"], data_set)
    return fit_sets(groups, [("exposed", F.col("exposed"))], n_sets, binary=("exposed",))


def adjusted_fits(intervals: DataFrame, n_sets: int = 1, data_set: str | None = None, exposures: tuple[str, ...] = ("exposed",)) -> list[CoxFit]:
    """Cox model on exposure, age at index, baseline screening and region, for each data set.

    A data set's first region by code point is its reference; intervals without a region are dropped.
    ``exposures`` are 0/1 columns of which at most one is 1.
    """
    known = intervals.withColumn("region", region_level(F.col("region"))).where("region IS NOT NULL")
    groups = group_intervals(known, [*exposures, "age_at_index", "baseline_screen_n", "region"], data_set)
    present = groups.select("data_set", "region").distinct().limit(MOST_LEVELS * n_sets + 1).collect()
    levels = sorted({r["region"] for r in present}, key=lambda v: v.encode())
    if len(levels) > MOST_LEVELS:
        raise ValueError(f"region has more than {MOST_LEVELS} levels")
    terms = {lv: f"region{lv}" for lv in levels}
    unfitted = {}
    for g in range(n_sets):
        own = [lv for lv in levels if (g, lv) in {(r["data_set"], r["region"]) for r in present}]
        unfitted[g] = {terms[lv] for lv in levels if lv not in own[1:]}
    covariates = [*[(e, F.col(e)) for e in exposures], ("age_at_index", F.col("age_at_index")), ("baseline_screen_n", F.col("baseline_screen_n")),
                  *[(terms[lv], (F.col("region") == F.lit(lv)).cast("int")) for lv in levels]]
    return fit_sets(groups, covariates, n_sets, binary=(*exposures, *terms.values()), exclusive=tuple(terms.values()), unfitted=unfitted)


def cox_crude(intervals: DataFrame) -> CoxFit:
    """Cox model on time-varying exposure alone."""
    return crude_fits(intervals)[0]


def cox_adjusted(intervals: DataFrame) -> CoxFit:
    """Cox model on exposure, age at index, baseline screening and region."""
    return adjusted_fits(intervals)[0]


CRUDE_LABEL = "crude"
ADJUSTED_LABEL = "adjusted (age, region, screening)"

EFFECT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("n_events", T.LongType()),
    T.StructField("hr", T.DoubleType()), T.StructField("hr_lci", T.DoubleType()),
    T.StructField("hr_uci", T.DoubleType()), T.StructField("ve_pct", T.DoubleType()),
    T.StructField("ve_lci", T.DoubleType()), T.StructField("ve_uci", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])

COEF_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("term", T.StringType()),
    T.StructField("coef", T.DoubleType()), T.StructField("exp_coef", T.DoubleType()),
    T.StructField("se_coef", T.DoubleType()), T.StructField("z", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])


def effectiveness_rows(fits: list[tuple[str, CoxFit]], term: str = "exposed") -> list[tuple]:
    """HR and VE = 100 (1 - HR) with 95% bounds (VE bounds swap HR bounds) per model."""
    out = []
    for label, fit in fits:
        row = next((r for r in fit.rows() if r[0] == term), None)
        if row is None or row[1] is None:
            out.append((label, fit.n_events, None, None, None, None, None, None, None))
            continue
        _, _, _, hr, lci, uci, _, p, n_ev, _ = row
        out.append((label, n_ev, hr, lci, uci, 100 * (1 - hr), 100 * (1 - uci), 100 * (1 - lci), p))
    return out


def effectiveness(spark, fits: list[tuple[str, CoxFit]], term: str = "exposed") -> DataFrame:
    return spark.createDataFrame(effectiveness_rows(fits, term), EFFECT_SCHEMA)


def coefficients(spark, fits: list[tuple[str, CoxFit]]) -> DataFrame:
    """Every term of every model: coef, exp(coef), se, z, p."""
    rows = []
    for label, fit in fits:
        for t, b, s, hr, _, _, z, p, _, _ in fit.rows():
            rows.append((label, t, b, hr, s, z, p))
    return spark.createDataFrame(rows, COEF_SCHEMA)
