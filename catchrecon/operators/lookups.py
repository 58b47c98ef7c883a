"""Licence attributes in force at a time, and licence group membership.

The operations system resolves a licence's vessel and name through history
rows valid on ``[valid_from, valid_to)`` (``valid_to`` NULL = still in force).
Here that lookup is an equi-join on the licence plus a range predicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_force(keys: DataFrame, history: DataFrame, value: str, *, key: str = "lic_id",
             at: str = "at", out: str | None = None) -> DataFrame:
    """For each distinct (key, at) of ``keys``: ``value`` of the row in force at ``at``.

    Several rows in force: the latest valid_from wins, then the greatest value.
    None in force: NULL. Returns key, at, out.
    """
    out = out or value
    pairs = keys.select(key, at).distinct()
    hist = history.select(F.col("lic_id").alias("_h_key"), "valid_from", "valid_to",
                          F.col(value).alias("_h_val"))
    cond = ((F.col(key) == F.col("_h_key")) & (F.col("valid_from") <= F.col(at))
            & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to"))))
    best = (pairs.join(hist, cond, "left")
            .groupBy(key, at)
            .agg(F.max(F.when(F.col("_h_key").isNotNull(),
                              F.struct(F.col("valid_from"), F.col("_h_val")))).alias("_best")))
    return best.select(key, at, F.col("_best._h_val").alias(out))


def with_value_in_force(rows: DataFrame, history: DataFrame, value: str, *, key: str = "lic_id",
                        at: str = "at", out: str | None = None) -> DataFrame:
    """``rows`` with the ``value`` that :func:`in_force` finds for them, as column ``out``.

    Each licence's few history rows travel together, so ``rows`` is moved once, by licence.
    """
    held = (history.filter(F.col("lic_id").isNotNull()).groupBy(F.col("lic_id").alias(key))
            .agg(F.collect_set(F.struct("valid_from", "valid_to", F.col(value).alias("value"))).alias("_held")))
    valid = F.filter("_held", lambda h: (h["valid_from"] <= F.col(at)) & (h["valid_to"].isNull() | (F.col(at) < h["valid_to"])))
    best = F.array_max(F.transform(valid, lambda h: F.struct(h["valid_from"].alias("valid_from"), h["value"].alias("value"))))
    return rows.join(held, key, "left").withColumn(out or value, best["value"]).drop("_held")


def _reports_in_force(t, value: str) -> DataFrame:
    """Distinct catch reports with ``value`` of their licence at their period's start.

    Copies of a report are dropped last: what joins to the result by crpt_id then finds it in place.
    """
    periods = t.fishing_period.select(F.col("pd_id").alias("pd_pd_id"), "pd_start_dtt")
    reports = (t.catch_report.select("crpt_id", "pd_pd_id", F.col("lic_lic_id").alias("lic_id"))
               .join(periods, "pd_pd_id").drop("pd_pd_id"))
    return with_value_in_force(reports, t.licence_history, value, at="pd_start_dtt").dropDuplicates(["crpt_id"])


def vessel_asof(t) -> DataFrame:
    """Vessel holding each catch report's licence at the start of its period.

    Columns: crpt_id, lic_id, pd_start_dtt, vessel_id.
    """
    return _reports_in_force(t, "vessel_id").select("crpt_id", "lic_id", "pd_start_dtt", "vessel_id")


def licence_name_in_force(t) -> DataFrame:
    """Licence name (case kept) in force at each catch report's period start.

    Columns: crpt_id, lic_id, lic_name.
    """
    return _reports_in_force(t, "lic_name").select("crpt_id", "lic_id", "lic_name")


def licence_timeline(history: DataFrame) -> DataFrame:
    """The licence history without overlaps and copies: who holds each licence, from when to when.

    At each moment the row in force (see :func:`in_force`) holds the licence. The holder can
    only change where a row starts or ends, so it is looked up there, and stretches of one
    vessel and name are joined. Moments that no row covers stay uncovered; rows without
    licence or start cover none. The result of a timeline is the same timeline.
    Columns: lic_id, vessel_id, lic_name, valid_from, valid_to (exclusive; NULL if open).
    """
    rows = history.withColumn("holder", F.struct("vessel_id", "lic_name"))
    changes = rows.select("lic_id", F.explode(F.array("valid_from", "valid_to")).alias("at")).dropna()
    held = in_force(changes, rows, "holder")
    by_time = Window.partitionBy("lic_id").orderBy("at")
    starts = (held.withColumn("_before", F.lag("holder").over(by_time))
              .filter(~F.col("holder").eqNullSafe(F.col("_before"))))
    return (starts.withColumn("valid_to", F.lead("at").over(by_time)).filter(F.col("holder").isNotNull())
            .select("lic_id", "holder.vessel_id", "holder.lic_name", F.col("at").alias("valid_from"), "valid_to"))


GROUP_ATTRS = ("figr_cde", "grag_id", "lfaa_id", "spag_id")


def group_licences(licence: DataFrame) -> DataFrame:
    """Type-1 (group) licences with their four attributes and name."""
    return licence.filter(F.col("lictype_lictype_cde") == 1).select(
        F.col("lic_id").alias("group_lic_id"), F.col("lic_grp_nme").alias("licence_area"),
        *GROUP_ATTRS)


def licence_groups_of(licence: DataFrame, members: DataFrame, lic_col: str = "lic_id") -> DataFrame:
    """Join licences (``members`` with ``lic_col``) to every group sharing the four
    attributes; NULL in any attribute never matches. Adds group_lic_id, licence_area."""
    attrs = licence.select(F.col("lic_id").alias(lic_col), *GROUP_ATTRS)
    return members.join(attrs, lic_col).join(group_licences(licence), list(GROUP_ATTRS)).drop(*GROUP_ATTRS)


def licence_group_membership(licence: DataFrame) -> DataFrame:
    """Pairs of an individual (type-2) licence and its group licence(s).

    Columns: lic_id, group_lic_id, licence_area.
    """
    members = licence.filter(F.col("lictype_lictype_cde") == 2).select("lic_id")
    return licence_groups_of(licence, members).select("lic_id", "group_lic_id", "licence_area")
