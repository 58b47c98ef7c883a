"""Reports of one trip that were recorded differently, matched without known pairs.

Pairs are only looked for where names agree but for one letter. How much each way of agreeing tells is then learned by
expectation-maximisation: reports of one trip name the same area far more often than chance would have it, so the more
pairs of a kind do so, the more of them are true. Each report is finally matched with the one that it fits best,
unless that fits another one better.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchrecon.session import materialise

#: How two names agree.
OTHER_LETTER, LOST_LETTER, SWAPPED, EQUAL = range(4)
ROUNDS = 500
#: Pairs less likely than this to be one trip are no matches.
LEAST = 0.1


def _variants(name: str) -> Column:
    """A name without each of its letters. Names that differ by one letter, or by two swapped neighbours, share one."""
    cut = F.transform(F.sequence(F.lit(1), F.length(name)), lambda k: F.concat(F.col(name).substr(F.lit(1), k - 1), F.col(name).substr(k + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(F.col(name)), cut))


def candidate_pairs(phoneins: DataFrame, logbooks: DataFrame) -> DataFrame:
    """Pairs with the same name and start days at most one apart, or similar names and the same day, and what agrees.

    Both tables have id, name, day and area. ``name_`` says how the names agree, ``day_`` by how many days the phone-in is
    later; ``area_`` is 1 for equal areas, 0 for different ones and -1 where one is missing.
    """
    left, right = (side.where("length(name) > 0 AND day IS NOT NULL").select("day", *[F.col(c).alias(f"{tag}_{c}") for c in ("id", "name", "area")])
                   for side, tag in ((phoneins, "l"), (logbooks, "r")))
    # Reports of one name meet in the weeks that hold their day or a neighbouring one, so that most logbooks are moved once.
    weeks = F.array_distinct(F.array(*[_week(F.date_add("day", k)) for k in (-1, 1)]))
    near = left.withColumn("week", _week(F.col("day"))).withColumnRenamed("day", "l_day").join(
        right.select(F.explode(weeks).alias("week"), F.col("day").alias("r_day"), "r_id", F.col("r_name").alias("l_name"), "r_area"), ["l_name", "week"])
    later = F.date_diff("l_day", "r_day")
    by_name = near.where(F.abs(later) <= 1).select("l_id", "r_id", F.lit(EQUAL).alias("name_"), later.alias("day_"), _same_area())
    letters = [F.array_join(F.array_sort(F.split(side, "")), "") for side in ("l_name", "r_name")]
    name = (F.when(letters[0] == letters[1], SWAPPED).when(F.length("l_name") != F.length("r_name"), LOST_LETTER).otherwise(OTHER_LETTER))
    by_day = (left.withColumn("part", F.explode(_variants("l_name"))).join(right.withColumn("part", F.explode(_variants("r_name"))), ["part", "day"])
              .where("l_name <> r_name").select("l_id", "r_id", name.alias("name_"), F.lit(0).alias("day_"), _same_area()))
    # Names can share several parts; only what agrees is moved to drop the repeats.
    return by_name.unionByName(by_day).dropDuplicates(["l_id", "r_id"])


def _week(day: Column) -> Column:
    return F.floor(F.unix_date(day) / 7)


def _same_area() -> Column:
    return F.when(F.col("l_area").isNull() | F.col("r_area").isNull(), -1).otherwise((F.col("l_area") == F.col("r_area")).cast("int")).alias("area_")


def chance_agreement(phoneins: DataFrame, logbooks: DataFrame) -> float:
    """How often a phone-in and any logbook of the same day name the same area, from the counts of each day and area."""
    sizes = [side.where("day IS NOT NULL AND area IS NOT NULL").groupBy("day", "area").agg(F.count("*").alias(n)) for side, n in ((phoneins, "l"), (logbooks, "r"))]
    days = sizes[0].join(sizes[1], ["day", "area"], "full").groupBy("day").agg(F.sum(F.col("l") * F.col("r")).alias("same"), (F.sum("l") * F.sum("r")).alias("all"))
    found = days.agg(F.sum("same").cast("double"), F.sum("all").cast("double")).first()
    return min(max((found[0] or 0.0) / (found[1] or 1.0), 0.001), 0.999)


def match_chances(counts: dict[tuple[int, int, int], int], chance: float) -> dict[tuple[int, int, int], float]:
    """The chance that a pair is one trip, by how names and days agree and whether areas do.

    ``counts`` has the number of pairs of each pattern, ``chance`` how often areas of different trips are equal. Each way
    in which names and days agree has its own share of true pairs; how often these have equal areas is common to all.
    """
    share, same = {pattern[:2]: 0.5 for pattern in counts}, 0.9
    for _ in range(ROUNDS):
        found = {}
        for pattern in counts:
            true, false = share[pattern[:2]], 1 - share[pattern[:2]]
            if pattern[2] >= 0:
                true, false = true * (same if pattern[2] else 1 - same), false * (chance if pattern[2] else 1 - chance)
            found[pattern] = true / max(true + false, 1e-300)
        expected = {pattern: n * found[pattern] for pattern, n in counts.items()}
        before = share, same
        share = {way: sum(n for p, n in expected.items() if p[:2] == way) / sum(n for p, n in counts.items() if p[:2] == way) for way in share}
        told = sum(n for p, n in expected.items() if p[2] >= 0)
        same = min(sum(n for p, n in expected.items() if p[2] == 1) / told, 0.999) if told else same
        if before == (share, same):
            break
    return found


def one_to_one(pairs: DataFrame) -> DataFrame:
    """The pairs in which each side is the best for the other, again without these, until none is left.

    ``pairs`` has l_id, r_id and probability; ties go to the smaller ids.
    """
    left = materialise(pairs)
    matched = None
    while not left.isEmpty():
        first = [F.row_number().over(Window.partitionBy(own).orderBy(F.desc("probability"), other)) == 1 for own, other in (("l_id", "r_id"), ("r_id", "l_id"))]
        found = materialise(left.select("*", first[0].alias("_l"), first[1].alias("_r")).where("_l AND _r").drop("_l", "_r"))
        matched = found if matched is None else matched.unionByName(found)
        left = materialise(left.join(found.select("l_id"), "l_id", "left_anti").join(found.select("r_id"), "r_id", "left_anti").select(pairs.columns))
    return left if matched is None else matched


def probable_double_reports(phoneins: DataFrame, logbooks: DataFrame) -> DataFrame:
    """Phone-ins and logbooks that probably report one trip: phonein_id, logbook_id, probability. No report is in two rows."""
    pairs = materialise(candidate_pairs(phoneins, logbooks))
    patterns = ["name_", "day_", "area_"]
    counts = {tuple(row[:3]): row[3] for row in pairs.groupBy(*patterns).count().collect()}  # at most 4 * 3 * 3 rows
    if not counts:
        return pairs.select(F.col("l_id").alias("phonein_id"), F.col("r_id").alias("logbook_id"), F.lit(0.0).alias("probability"))
    chances = match_chances(counts, chance_agreement(phoneins, logbooks))
    probability = F.create_map(*[F.lit(x) for pattern, chance in chances.items() for x in ("{} {} {}".format(*pattern), chance)])[F.concat_ws(" ", *patterns)]
    likely = pairs.select("l_id", "r_id", probability.alias("probability")).where(F.col("probability") >= LEAST)
    return one_to_one(likely).select(F.col("l_id").alias("phonein_id"), F.col("r_id").alias("logbook_id"), "probability")
