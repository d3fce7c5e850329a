"""What a trial shows: effects of diets and products, causes of death, evenness of flocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from henhouse.functions.keys import study_id, with_study_id
from henhouse.functions.text import to_long, trim_ws
from henhouse.operators import protocol as P
from henhouse.operators.summary import protocol_names

#: Growth measures compared between arms.
MEASURES = ("wt_bird", "gain_bird", "intake_bird", "fcr")
#: Cause of deaths without a diagnosis.
UNKNOWN_CAUSE = "inconnu"
#: Effects with a smaller standard error rest on too few blocks to be weighed by it.
LEAST_ERROR = 0.000001


def control_arm(block: DataFrame) -> DataFrame:
    """``study_id`` and ``control``, the lowest arm number whose item is a negative control."""
    items = P.label_values(block, "Items").where(P.control_kind(F.col("value")) == "Negative Control")
    return (items.groupBy(study_id(F.col("study_code")).alias("study_id"))
            .agg(F.min(to_long(F.col("arm"))).alias("control")).where("control IS NOT NULL"))


def pen_blocks(pens: DataFrame) -> DataFrame:
    """One row per pen of the pen lists."""
    return with_study_id(pens).dropDuplicates(["study_id", "pen"]).select("study_id", "pen", "block", "arm", "n_initial")


def treatment_effects(growth: DataFrame, pens: DataFrame, block: DataFrame) -> DataFrame:
    """Mean of every arm and its difference from the negative control within randomisation blocks.

    One row per study, period from 1 on, arm and measure. A difference compares
    the means of arm and control in each block that holds both; ``diff`` is the
    mean of these and ``diff_se`` its standard error. Pens without a block count
    in the arm's own mean only. Without a control there is no difference.
    """
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])
    rows = (growth.where("period >= 1").select("study_id", "pen", "period", "arm", F.explode(pairs).alias("pair"))
            .select("study_id", "pen", "period", "arm", "pair.*"))
    key = ["study_id", "period", "arm", "measure"]
    rows = (rows.join(pen_blocks(pens).select("study_id", "pen", "block"), ["study_id", "pen"], "left")
            .join(control_arm(block), "study_id", "left"))
    arms = rows.groupBy(*key).agg(F.count("value").alias("n_pens"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    blocks = rows.where("block IS NOT NULL AND value IS NOT NULL").groupBy(*key, "block").agg(
        F.avg("value").alias("block_mean"), F.first(F.concat(F.lit("R"), F.col("control"))).alias("control"))
    beside = Window.partitionBy("study_id", "period", "measure", "block")
    of_control = F.max(F.when(F.col("arm") == F.col("control"), F.col("block_mean"))).over(beside)
    effects = blocks.withColumn("difference", F.col("block_mean") - of_control).groupBy(*key).agg(
        F.count("difference").alias("n_blocks"), F.avg("difference").alias("diff"),
        (F.stddev_samp("difference") / F.sqrt(F.count("difference"))).alias("diff_se"))
    return arms.join(effects, key, "left").select(
        *key, "n_pens", "mean", "sd", F.coalesce("n_blocks", F.lit(0)).cast("long").alias("n_blocks"), "diff", "diff_se")


def arm_products(block: DataFrame) -> DataFrame:
    """``study_id``, ``arm`` and ``product`` of the arms that test exactly one product."""
    columns = P.label_values(block, "Items").select("source_file", "col_no", F.concat(F.lit("R"), to_long(F.col("arm"))).alias("arm"))
    names = protocol_names(block).where("TSPARMCD = 'TESTPROD'").select(
        "source_file", "col_no", F.col("STUDYID").alias("study_id"), "TSVAL")
    return (names.join(columns, ["source_file", "col_no"]).groupBy("study_id", "arm")
            .agg(F.collect_set("TSVAL").alias("products")).where((F.size("products") == 1) & F.col("arm").isNotNull())
            .select("study_id", "arm", F.col("products")[0].alias("product")))


def product_effects(effects: DataFrame, products: DataFrame) -> DataFrame:
    """Effect of each product pooled over all arms that test it, in a random-effects model.

    Arms are weighed by their precision and by ``tau2``, the variance between arms
    beyond what their standard errors explain. With one arm, its own difference.
    """
    key = ["product", "period", "measure"]
    weight = 1 / (F.col("diff_se") * F.col("diff_se"))
    arms = (effects.where(F.col("diff").isNotNull() & (F.col("diff_se") > LEAST_ERROR))
            .join(products, ["study_id", "arm"]).withColumn("w", weight))
    # three small aggregations: each needs the mean or the variance found by the one before
    first = arms.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_arms"), F.countDistinct("study_id").alias("n_studies"), F.sum("w").alias("sw"),
        F.sum(F.col("w") * F.col("w")).alias("sww"), (F.sum(F.col("w") * F.col("diff")) / F.sum("w")).alias("m"))
    off = F.col("diff") - F.col("m")
    spread = arms.join(first.select(*key, "m"), key).groupBy(*key).agg(F.sum(F.col("w") * off * off).alias("q"))
    between = (F.col("q") - (F.col("n_arms") - 1)) / (F.col("sw") - F.col("sww") / F.col("sw"))
    tau2 = F.when(F.col("n_arms") > 1, F.greatest(between, F.lit(0.0))).otherwise(F.lit(0.0))
    known = first.join(spread, key).select(*key, "n_arms", "n_studies", tau2.alias("tau2"))
    v = 1 / (F.col("diff_se") * F.col("diff_se") + F.col("tau2"))
    return arms.join(known, key).groupBy(*key, "n_arms", "n_studies", "tau2").agg(
        (F.sum(v * F.col("diff")) / F.sum(v)).alias("effect"), F.sqrt(1 / F.sum(v)).alias("effect_se")).select(
        *key, "n_arms", "n_studies", "effect", "effect_se", "tau2")


def causes_of_death(diagnosis: Column) -> Column:
    """Distinct causes in a diagnosis, the pieces between semicolons, in lower case."""
    pieces = F.array_distinct(F.filter(F.transform(F.split(F.lower(diagnosis), ";"), trim_ws), lambda x: x != ""))
    return F.when(F.size(pieces) > 0, pieces).otherwise(F.array(F.lit(UNKNOWN_CAUSE)))


def mortality_causes(deaths: DataFrame, pens: DataFrame, block: DataFrame) -> DataFrame:
    """Birds lost per study, arm and cause, and the risk beside the negative control's.

    ``all`` stands for every death; each cause found in a study has a row for each
    of its arms. The risk ratio pools the blocks that hold birds of both arms
    (Mantel-Haenszel). Pens without an initial bird count are left out with their
    deaths.
    """
    housed = pen_blocks(pens).where("n_initial IS NOT NULL")
    dead = (with_study_id(deaths).dropDuplicates(["study_id", "pen", "row_no"]).join(housed, ["study_id", "pen"])
            .select("study_id", "arm", "block", F.explode(F.concat(F.array(F.lit("all")), causes_of_death(F.col("diagnosis")))).alias("cause"))
            .groupBy("study_id", "arm", "block", "cause").agg(F.count(F.lit(1)).alias("dead")))
    groups = housed.groupBy("study_id", "arm", "block").agg(F.sum("n_initial").alias("birds"))
    causes = dead.select("study_id", "cause").union(housed.select("study_id", F.lit("all"))).distinct()
    cells = (groups.join(causes, "study_id").join(dead, ["study_id", "arm", "block", "cause"], "left")
             .withColumn("dead", F.coalesce("dead", F.lit(0))).join(control_arm(block), "study_id", "left"))
    beside = Window.partitionBy("study_id", "block", "cause")
    is_control = F.col("arm") == F.col("control")
    cells = cells.withColumns({"m": F.max(F.when(is_control, F.col("birds"))).over(beside),
                               "c": F.max(F.when(is_control, F.col("dead"))).over(beside)})
    both = (F.col("birds") > 0) & (F.col("m") > 0)
    total = F.col("birds") + F.col("m")
    risk, control_risk = (F.sum(F.when(both, F.col(a) * F.col(b) / total)) for a, b in (("dead", "m"), ("c", "birds")))
    sums = cells.groupBy("study_id", "arm", "cause").agg(
        F.sum("birds").alias("n_birds"), F.sum("dead").alias("n_dead"), risk.alias("risk"), control_risk.alias("control_risk"))
    return sums.select("study_id", F.concat(F.lit("R"), F.col("arm")).alias("arm"), "cause", "n_birds", "n_dead",
                       F.try_divide(100.0 * F.col("n_dead"), F.col("n_birds")).alias("pct"),
                       F.try_divide("risk", "control_risk").alias("risk_ratio"))


def flock_uniformity(weighings: DataFrame) -> DataFrame:
    """How evenly the birds of each pen weigh at each weighing.

    Weights below 10 were typed in kilograms and become grams. Weights are rounded
    to whole grams; of several weighings of a bird in a period the latest counts.
    ``uniformity`` is the percentage of birds within a tenth of the mean, compared
    in whole numbers, so a bird exactly on the limit is in.

    One shuffle by pen and period: copies, birds and pens all meet there.
    """
    key = ["study_id", "pen", "period"]
    kilos = F.col("weight") < 10
    grams = F.round(F.col("weight").try_cast("decimal(28,12)") * F.when(kilos, 1000).otherwise(1), 0).cast("long")
    birds = (with_study_id(weighings).where("weight > 0 AND NOT isnan(weight)")
             .select(*key, "animal_no", F.struct("weigh_date", "row_no", grams.alias("grams"), kilos.alias("kilos")).alias("last"))
             .repartition(*key).groupBy(*key, "animal_no").agg(F.max("last").alias("last")))
    flock = birds.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_birds"), F.count_if("last.kilos").alias("n_repaired"), F.sum("last.grams").alias("total"),
        F.stddev_samp("last.grams").alias("sd"), F.collect_list("last.grams").alias("weights"))  # the birds of one pen
    near = F.filter("weights", lambda w: 10 * F.abs(F.col("n_birds") * w - F.col("total")) <= F.col("total"))
    mean = F.col("total") / F.col("n_birds")
    return flock.select(*key, "n_birds", "n_repaired", mean.alias("wt_mean"), F.try_divide(100 * F.col("sd"), mean).alias("cv"),
                        (100.0 * F.size(near) / F.col("n_birds")).alias("uniformity"))
