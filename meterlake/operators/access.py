"""Access policy, report validation and audit trail operators.

The policy is a reporting rule over logged requests, not a security boundary:
a role check here decides what a job returns and what it records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.text import norm_label, strip

ANY_ROLE = "*"
# action -> roles allowed to perform it ('*' = any known role)
POLICY = {
    "read_audit_logs": ["admin"],
    "read_reports": ["admin", "analyst"],
    "create_report": ["admin", "analyst"],
    "export_report": ["admin", "analyst"],
    "decrypt": [ANY_ROLE],
    "login": [ANY_ROLE],
}

SEVERITIES = ["low", "medium", "high", "critical"]
STATUSES = ["open", "investigating", "resolved"]
DEFAULT_SOURCE = "sleep_lstm"
DEFAULT_REASON = "Model flagged abnormal trend."
DEFAULT_SUBJECT = "ST-0000"


def active_roles(staff: DataFrame) -> DataFrame:
    """login -> sorted distinct normalised roles of its active staff rows (a few per login)."""
    return (staff.where(F.col("active") == 1)
            .groupBy("login").agg(F.array_sort(F.collect_set(norm_label("role"))).alias("roles")))


def _policy_map() -> Column:
    return F.create_map(*[x for a, roles in POLICY.items() for x in (F.lit(a), F.array(*[F.lit(r) for r in roles]))])


def decide(roles: Column, action: Column) -> tuple[Column, Column]:
    """(decision, role) for a caller's active roles and an action: 401 unknown, 403 forbidden, 200 allowed."""
    allowed = F.element_at(_policy_map(), action)
    permitted = F.filter(roles, lambda r: F.array_contains(allowed, F.lit(ANY_ROLE)) | F.array_contains(allowed, r))
    known = roles.isNotNull() & (F.size(roles) > 0)
    ok = F.coalesce(F.size(permitted) > 0, F.lit(False))
    decision = F.when(~known | roles.isNull(), F.lit(401)).when(ok, F.lit(200)).otherwise(F.lit(403))
    role = F.when(ok, F.element_at(permitted, 1)).when(known, F.element_at(roles, 1))
    return decision, role


def access_decisions(log: DataFrame, staff: DataFrame) -> DataFrame:
    j = log.join(active_roles(staff), log["actor"] == F.col("login"), "left")
    decision, role = decide(F.col("roles"), F.col("action"))
    return j.select("access_id", "actor", "action", role.alias("staff_role"), decision.alias("decision"))


def access_review(log: DataFrame, staff: DataFrame) -> DataFrame:
    """One row per actor (null: requests without one): decisions counted, role claims that no active staff row backs."""
    j = log.join(active_roles(staff), log["actor"] == F.col("login"), "left")
    decision, _ = decide(F.col("roles"), F.col("action"))
    held = F.coalesce(F.array_contains("roles", norm_label("role")), F.lit(False))
    return (j.select("actor", "accessed_at", decision.alias("decision"), (F.col("role").isNotNull() & ~held).alias("false_claim"))
            .groupBy("actor").agg(
                F.count("*").alias("requests"), F.count_if(F.col("decision") == 200).alias("allowed"),
                F.count_if(F.col("decision") == 401).alias("unauthenticated"),
                F.count_if(F.col("decision") == 403).alias("forbidden"), F.count_if("false_claim").alias("false_claims"),
                F.max(F.when(F.col("decision") != 200, F.col("accessed_at"))).alias("last_denied_at")))


def caller_decision(staff: DataFrame, caller: str, action: str) -> DataFrame:
    """One row: the decision and role for ``caller`` performing ``action``."""
    one = active_roles(staff).where(F.col("login") == caller).agg(F.first("roles").alias("roles"))
    decision, role = decide(F.col("roles"), F.lit(action))
    return one.select(decision.alias("decision"), role.alias("role"))


def validate_reports(reports: DataFrame) -> DataFrame:
    """Trim, default and check severity and status of filed reports; first error wins."""
    src = strip("source")
    sev = F.lower(strip("severity"))
    st = F.lower(strip("status"))
    severity = F.when(F.col("severity").isNull(), F.lit("medium")).otherwise(sev)
    status = F.when(F.col("status").isNull(), F.lit("open")).otherwise(st)
    err = (F.when(~severity.isin(*SEVERITIES), F.lit("Invalid severity"))
           .when(~status.isin(*STATUSES), F.lit("Invalid status")))
    return reports.select(
        "report_id", F.when(src.isNull() | (src == ""), F.lit(DEFAULT_SOURCE)).otherwise(src).alias("source"),
        severity.alias("severity"), status.alias("status"),
        F.coalesce(strip("reason"), F.lit(DEFAULT_REASON)).alias("reason"),
        F.coalesce(strip("subject_user"), F.lit(DEFAULT_SUBJECT)).alias("user_id"),
        err.isNull().alias("accepted"), err.alias("error"), "submitted_by", "submitted_at")
