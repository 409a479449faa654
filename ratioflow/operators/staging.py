"""Staging: normalise policies and label payments and claims.

Staged tables keep every raw column unchanged (apart from the normalised
policy text) and add ``dq_issue`` to payments and claims.
"""

from pyspark.sql import DataFrame, functions as F

from ratioflow.functions import title_case, upper_case
from ratioflow.operators.quality import before, payment_rules, flag, missing, negative, unmatched
from ratioflow.schemas import RAW_CLAIMS, RAW_POLICIES, RAW_PREMIUM_PAYMENTS

POLICY_COLUMNS = [f.name for f in RAW_POLICIES.fields]
PAYMENT_COLUMNS = [f.name for f in RAW_PREMIUM_PAYMENTS.fields]
CLAIM_COLUMNS = [f.name for f in RAW_CLAIMS.fields]


def normalise_policies(raw: DataFrame) -> DataFrame:
    """Upper-case state and title-case status; nothing is trimmed."""
    return raw.select(*[
        upper_case(F.col(c)).alias(c) if c == "state"
        else title_case(F.col(c)).alias(c) if c == "status"
        else F.col(c)
        for c in POLICY_COLUMNS
    ])


def stage_policies(raw: DataFrame) -> DataFrame:
    """Normalised policies with identical rows (all nine columns, NULLs equal,
    load stamp included) merged.  Later versions of a policy, which differ in
    some column, all stay.  The distinct is a hash aggregate with a map-side
    partial step, so exact copies collapse before the shuffle."""
    return normalise_policies(raw).distinct()


def stage_payments(raw: DataFrame) -> DataFrame:
    """Every raw payment, repeats kept, labelled with its first issue:
    missing_amount, negative_amount, missing_payment_date.  Payments are not
    checked against policies.  A narrow, shuffle-free projection."""
    return flag(raw.select(*PAYMENT_COLUMNS), payment_rules())


def policy_lookup(stg_policies: DataFrame) -> DataFrame:
    """The two columns of staged policies the claim rules need."""
    return stg_policies.select(F.col("policy_id").alias("_p_policy_id"), F.col("issue_date").alias("_p_issue_date"))


def stage_claims(raw: DataFrame, stg_policies: DataFrame) -> DataFrame:
    """Pair each raw claim with every staged policy row of equal policy_id
    (exact text; NULL matches nothing) or keep it once unpaired, then label
    it: missing_paid_amount, negative_paid_amount, unknown_policy_id,
    loss_before_issue.

    The lookup is a left outer equi-join on policy_id.  Neither side has a
    size bound, so no broadcast is forced: adaptive execution turns it into a
    broadcast join when the staged policies prove small at run time, and its
    skew handling splits a hot policy on the claim side otherwise.
    """
    joined = raw.select(*CLAIM_COLUMNS).join(
        policy_lookup(stg_policies), F.col("policy_id") == F.col("_p_policy_id"), "left")
    rules = [
        ("missing_paid_amount", missing("paid_amount")),
        ("negative_paid_amount", negative("paid_amount")),
        ("unknown_policy_id", unmatched(F.col("_p_policy_id"))),
        ("loss_before_issue", before(F.col("loss_date"), F.col("_p_issue_date"))),
    ]
    return flag(joined, rules).select(*CLAIM_COLUMNS, "dq_issue")
