"""Synthetic policies, payment schedules and claims, with injected faults.

Value domains (states, products, face amounts, statuses and their weights,
payment methods, causes) and rates are fixed below; every draw is a seeded
hash, so generation is distributed and reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ratioflow.schemas import MONEY
from ratioflow.synth.draws import choice, number_copies, randint, uniform, weighted_choice

# Value domains of the generated data.
STATES = ["CA", "TX", "FL", "NY", "IL", "WA", "MA", "GA", "NC", "AZ"]
PRODUCTS = ["Term 10", "Term 20", "Whole Life", "UL", "IUL"]
STATUSES = ["Inforce", "Lapsed", "Surrendered", "Pending", "Cancelled"]
STATUS_WEIGHTS = [70, 10, 8, 8, 4]
PAY_METHODS = ["ACH", "Card", "Check"]
CAUSES = ["Natural", "Accident", "Illness", "Other"]
FACE_AMOUNTS = [100000, 200000, 300000, 500000, 750000, 1000000]

# Generation parameters: history of 365 x 6 days, newest issue 30 days before
# the run date, premium rate 0.4% to 2% of face, 6 to 48 instalments 30 +/- 3
# days apart, a tenth of policies claim, reported 0 to 45 days after loss,
# paid 1,000 to 250,000.
HISTORY_DAYS = 365 * 6
NEWEST_ISSUE_DAYS = 30
PREMIUM_RATE = (0.004, 0.02)
INSTALMENTS = (6, 48)
INSTALMENT_DAYS = 30
JITTER_DAYS = 3
CLAIM_SHARE = 0.10
REPORT_LAG_DAYS = (0, 45)
PAID_RANGE = (1000.0, 250000.0)

# Fault rates.
PAYMENT_FAULTS = {"negate": 0.01, "null_amount": 0.01, "duplicate": 0.01}
CLAIM_FAULTS = {"negate": 0.03, "loss_before_issue": 0.02, "unknown_policy": 0.02}
LOSS_BEFORE_ISSUE_DAYS = (1, 365)


def _money(x: Column) -> Column:
    return F.round(x, 2).cast(MONEY)


def generate_policies(spark: SparkSession, n: int, seed: int, as_of: dt.date, first_id: int = 100000) -> DataFrame:
    """n policies: ids P<first_id + i>, issue dates uniform over the history,
    uniform state, product and face amount, premium a uniform share of face,
    holders drawn among 0.8 n, weighted statuses."""
    i = F.col("id")
    start = as_of - dt.timedelta(days=HISTORY_DAYS)
    span = HISTORY_DAYS - NEWEST_ISSUE_DAYS
    face = choice(FACE_AMOUNTS, seed, "face", i)
    rate = F.lit(PREMIUM_RATE[0]) + uniform(seed, "rate", i) * (PREMIUM_RATE[1] - PREMIUM_RATE[0])
    return spark.range(n).select(
        F.concat(F.lit("P"), (i + first_id).cast("string")).alias("policy_id"),
        F.date_add(F.lit(start), randint(0, span, seed, "issue", i)).alias("issue_date"),
        choice(STATES, seed, "state", i).alias("state"),
        choice(PRODUCTS, seed, "product", i).alias("product"),
        face.cast(MONEY).alias("face_amount"),
        _money(face * rate).alias("annual_premium"),
        F.concat(F.lit("PH"), (F.lit(200000) + randint(0, int(n * 0.8), seed, "holder", i)).cast("string"))
        .alias("policyholder_id"),
        weighted_choice(STATUSES, STATUS_WEIGHTS, seed, "status", i).alias("status"),
    )


def payment_schedules(policies: DataFrame, seed: int, as_of: dt.date) -> DataFrame:
    """Monthly instalments of each distinct (policy_id, issue_date,
    annual_premium) with all three non-NULL: k uniform in 6..48, instalment m
    dated issue + 30 m + j (j uniform in -3..3), amount premium / 12 to the
    cent, method uniform.  Instalments stop at the first dated on or after
    ``as_of``; dates rise by at least 24 days per instalment, so that is a
    filter and the kept instalments run from 0 without gaps."""
    keys = ["policy_id", "issue_date", "annual_premium"]
    pol = policies.where(F.col("policy_id").isNotNull() & F.col("issue_date").isNotNull()
                         & F.col("annual_premium").isNotNull()).select(*keys).distinct()
    pk = [F.col(c) for c in keys]
    k = randint(INSTALMENTS[0], INSTALMENTS[1], seed, "k", *pk)
    expanded = pol.select(*keys, F.explode(F.sequence(F.lit(0), k - 1)).alias("instalment"))
    m = F.col("instalment")
    jitter = randint(-JITTER_DAYS, JITTER_DAYS, seed, "jitter", *pk, m)
    dated = expanded.select(
        *keys, m.cast("int").alias("instalment"),
        F.date_add(F.col("issue_date"), (m * INSTALMENT_DAYS + jitter).cast("int")).alias("payment_date"),
        _money(F.col("annual_premium") / 12).alias("amount"),
        choice(PAY_METHODS, seed, "method", *pk, m).alias("payment_method"))
    return dated.where(F.col("payment_date") < F.lit(as_of))


def sample_exact(df: DataFrame, key: str, k: int, seed: int, buckets: int = 1 << 16) -> DataFrame:
    """Exactly k rows of ``df`` (distinct non-NULL ``key``), chosen without
    replacement by a seeded hash order.

    Keys are hashed into ``buckets`` ordered buckets; one small aggregate
    counts each bucket, whole buckets below the k-th key are taken, and only
    the one bucket holding the boundary is ranked (a window over that single
    bucket, about n / buckets rows), so no step orders the whole table."""
    h = F.xxhash64(F.lit(seed), F.lit("sample"), F.col(key))
    tagged = df.select("*", h.alias("_h"), F.floor((F.pmod(h, F.lit(1 << 62)) / float(1 << 62)) * buckets)
                       .cast("int").alias("_b"))
    counts = sorted((r["_b"], r["n"]) for r in tagged.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    taken, boundary, need = 0, None, 0
    for b, n in counts:
        if taken + n >= k:
            boundary, need = b, k - taken
            break
        taken += n
    if boundary is None:
        return tagged.drop("_h", "_b")
    from pyspark.sql import Window
    below = tagged.where(F.col("_b") < boundary)
    edge = (tagged.where(F.col("_b") == boundary)
            .withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy("_h", key)))
            .where(F.col("_r") <= need).drop("_r"))
    return below.unionByName(edge).drop("_h", "_b")


def generate_claims(policies: DataFrame, seed: int, as_of: dt.date) -> DataFrame:
    """One claim for each of exactly floor(n / 10) of the n distinct policy
    ids with an issue date (the least one is used): loss uniform from issue
    to the day before ``as_of``, reported 0..45 days later, paid uniform."""
    pol = (policies.where(F.col("policy_id").isNotNull() & F.col("issue_date").isNotNull())
           .groupBy("policy_id").agg(F.min("issue_date").alias("issue_date")))
    n = pol.count()
    chosen = sample_exact(pol, "policy_id", int(n * CLAIM_SHARE), seed)
    pid = F.col("policy_id")
    days = F.greatest(F.datediff(F.lit(as_of - dt.timedelta(days=1)), F.col("issue_date")), F.lit(0))
    loss = F.date_add(F.col("issue_date"), randint(F.lit(0), days, seed, "loss", pid))
    return chosen.select(
        F.concat(F.lit("C-"), pid).alias("claim_id"), "policy_id",
        loss.alias("loss_date"),
        F.date_add(loss, randint(REPORT_LAG_DAYS[0], REPORT_LAG_DAYS[1], seed, "lag", pid)).alias("reported_date"),
        _money(F.lit(PAID_RANGE[0]) + uniform(seed, "paid", pid) * (PAID_RANGE[1] - PAID_RANGE[0])).alias("paid_amount"),
        choice(CAUSES, seed, "cause", pid).alias("cause"))


def _numbered(rows: DataFrame, distinct: bool) -> DataFrame:
    """``rows`` with ``_copy``, as number_copies gives it; ``distinct`` rows need no shuffle for that."""
    return rows.withColumn("_copy", F.lit(0).cast("bigint")) if distinct else number_copies(rows)


def inject_payment_faults(payments: DataFrame, seed: int, rates: dict[str, float] | None = None,
                          distinct: bool = False) -> DataFrame:
    """Rows with non-NULL amount, each independently: negated (1%), then
    set NULL (1%, overriding), then followed by a copy whose method is
    redrawn among ACH, Card, Check (1%).  Equal input rows are numbered so
    each copy draws on its own; ``distinct`` says that there are none."""
    rates = {**PAYMENT_FAULTS, **(rates or {})}
    cols = payments.columns
    rows = _numbered(payments.where(F.col("amount").isNotNull()), distinct)
    key = [F.xxhash64(*[F.col(c) for c in cols]), F.col("_copy")]
    amount = F.when(uniform(seed, "negate", *key) < rates["negate"], -F.col("amount")).otherwise(F.col("amount"))
    amount = F.when(uniform(seed, "null", *key) < rates["null_amount"], F.lit(None).cast(MONEY)).otherwise(amount)
    dup = uniform(seed, "duplicate", *key) < rates["duplicate"]
    out = rows.select("*", amount.cast(MONEY).alias("_amount"),
                      F.explode(F.when(dup, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("_dup"))
    method = F.when(F.col("_dup") == 1, choice(PAY_METHODS, seed, "method", *key)).otherwise(F.col("payment_method"))
    return out.select(*[F.col("_amount").alias(c) if c == "amount" else method.alias(c) if c == "payment_method"
                        else F.col(c) for c in cols])


def inject_claim_faults(claims: DataFrame, policies: DataFrame, seed: int,
                        rates: dict[str, float] | None = None, distinct: bool = False) -> DataFrame:
    """Claims with non-NULL paid_amount whose policy_id has a policy row with
    an issue date (the least is used), each independently: amount negated
    (3%), loss moved 1..365 days before issue (2%), policy_id replaced by an
    id of no policy (2%).  Policies are reduced to one row per id before the
    join, so a policy with many claims meets one row.  ``distinct``: no two
    claims are equal."""
    rates = {**CLAIM_FAULTS, **(rates or {})}
    cols = claims.columns
    issue = (policies.where(F.col("policy_id").isNotNull() & F.col("issue_date").isNotNull())
             .groupBy("policy_id").agg(F.min("issue_date").alias("_issue")))
    rows = _numbered(claims.where("paid_amount is not null and policy_id is not null"), distinct).join(issue, "policy_id")
    key = [F.xxhash64(*[F.col(c) for c in cols]), F.col("_copy")]
    paid = F.when(uniform(seed, "negate", *key) < rates["negate"], -F.col("paid_amount")).otherwise(F.col("paid_amount"))
    back = randint(LOSS_BEFORE_ISSUE_DAYS[0], LOSS_BEFORE_ISSUE_DAYS[1], seed, "back", *key)
    loss = F.when(uniform(seed, "early", *key) < rates["loss_before_issue"], F.date_sub(F.col("_issue"), back)) \
        .otherwise(F.col("loss_date"))
    unknown = F.concat(F.lit("UNKNOWN-"), F.col("policy_id"), F.lit("-"), F.col("_copy").cast("string"))
    pid = F.when(uniform(seed, "unknown", *key) < rates["unknown_policy"], unknown).otherwise(F.col("policy_id"))
    repl = {"paid_amount": paid.cast(MONEY), "loss_date": loss, "policy_id": pid}
    return rows.select(*[repl[c].alias(c) if c in repl else F.col(c) for c in cols])
