"""Fishing-area hierarchy: one-level roll-up and full root resolution."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchrecon.session import checkpoint_dir

MGMT_AREA_PATTERN = r"^management area ([0-9]+)$"


def mgmt_area_number(name_col: str = "fa_nme"):
    """N when the name is exactly 'management area N', else NULL."""
    c = F.col(name_col)
    return F.when(c.rlike(MGMT_AREA_PATTERN),
                  F.regexp_extract(c, MGMT_AREA_PATTERN, 1).try_cast("int"))


def area_rollup(fishry_area: DataFrame) -> DataFrame:
    """Map each area one level up (parent if any, else itself) to its management area.

    Areas whose rolled-up area is not named 'management area N' are left out;
    a sub-sub-area (parent is a sub-area) is therefore left out too.
    Columns: fa_id, msfa_id, mgmt_area.
    """
    up = fishry_area.select("fa_id", F.coalesce("fa_fa_id", "fa_id").alias("msfa_id"))
    named = (fishry_area.select(F.col("fa_id").alias("msfa_id"), mgmt_area_number().alias("mgmt_area"))
             .filter(F.col("mgmt_area").isNotNull()))
    return up.join(named, "msfa_id").select("fa_id", "msfa_id", "mgmt_area")


def area_map(t) -> DataFrame:
    """``area_rollup`` of the sources as a broadcast dimension.

    The area table is small beside the events, so it goes to every task and
    these are not shuffled by area. Built once per source set.
    """
    return t.memo("area_map", lambda: F.broadcast(area_rollup(t.fishry_area)))


def area_root_resolution(fishry_area: DataFrame) -> DataFrame:
    """Resolve every area to its top-level ancestor through any number of levels.

    Pointer jumping: each round replaces an area's known ancestor by that
    ancestor's ancestor and adds up the distances, so ``ceil(log2(n)) + 2``
    rounds reach every root. An ancestor that does not exist or a cycle leaves
    root_id and depth NULL. Each round's state is checkpointed to the shared
    checkpoint folder so the plan does not double with every round.
    Columns: fa_id, root_id, depth, mgmt_area.
    """
    spark = fishry_area.sparkSession
    checkpoint_dir(spark)
    areas = fishry_area.select("fa_id", "fa_fa_id", "fa_nme").dropDuplicates(["fa_id"])
    n = max(areas.count(), 1)
    rounds = math.ceil(math.log2(n)) + 2
    # anc: furthest known ancestor; dist: steps to it; state: 'top' (anc has no
    # parent), 'lost' (anc's parent is not an area), 'open' otherwise.
    parents = areas.select(F.col("fa_id").alias("p_id"), F.col("fa_fa_id").alias("p_parent"))
    state = (areas.join(parents, F.col("fa_fa_id") == F.col("p_id"), "left")
             .select("fa_id",
                     F.coalesce("fa_fa_id", "fa_id").alias("anc"),
                     F.when(F.col("fa_fa_id").isNull(), 0).otherwise(1).alias("dist"),
                     F.when(F.col("fa_fa_id").isNull(), "top")
                      .when(F.col("p_id").isNull(), "lost")
                      .when(F.col("p_parent").isNull(), "top")
                      .otherwise("open").alias("state"))
             .checkpoint(eager=True))
    for _ in range(rounds):
        nxt = state.select(F.col("fa_id").alias("n_id"), F.col("anc").alias("n_anc"),
                           F.col("dist").alias("n_dist"), F.col("state").alias("n_state"))
        jumped = F.col("n_id").isNotNull()
        state = (state.join(nxt, (F.col("anc") == F.col("n_id")) & (F.col("state") == "open"), "left")
                 .select("fa_id",
                         F.when(jumped, F.col("n_anc")).otherwise(F.col("anc")).alias("anc"),
                         F.when(jumped, F.col("dist") + F.col("n_dist")).otherwise(F.col("dist")).alias("dist"),
                         F.when(jumped, F.col("n_state")).otherwise(F.col("state")).alias("state"))
                 .checkpoint(eager=True))
    names = areas.select(F.col("fa_id").alias("r_id"), mgmt_area_number().alias("r_mgmt"))
    resolved = F.col("state") == "top"
    return (state.join(names, (F.col("anc") == F.col("r_id")) & resolved, "left")
            .select("fa_id",
                    F.when(resolved, F.col("anc")).alias("root_id"),
                    F.when(resolved, F.col("dist")).cast("int").alias("depth"),
                    F.col("r_mgmt").alias("mgmt_area")))
