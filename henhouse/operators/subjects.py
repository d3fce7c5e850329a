"""Subjects: bird roster, demographics (DM) and subject identifiers (SI).

Individual weighings hold one row per bird and weighing. Birds are keyed by
study, pen and animal number; the ring-based identifier of SI replaces the
temporary key of DM where both exist. Every grouping here is at bird or pen
grain, so even a study holding a large share of all birds spreads over many
keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from henhouse.functions.keys import DEFAULT_SITE, pad_number, pool_id, stored_study_id, with_study_id
from henhouse.functions.text import to_long
from henhouse.session import tasks_for

PEN = ["study_id", "pen"]
BIRD = [*PEN, "animal_no"]

DM_COLUMNS = ["STUDYID", "BRTHDTC", "DOMAIN", "AGEU", "SBSTRAIN", "SPECIES", "STRAIN", "SITEID",
              "SUBJID", "EUPOOLID", "USUBJID", "RFSTDAT", "RFSTTIM", "RFSTDTC", "AGE", "ARMCD",
              "ARM", "SETCD"]
SI_COLUMNS = ["DOMAIN", "STUDYID", "EUPOOLID", "USUBJID", "OSUBJID", "NSUBJID"]
#: Study attributes DM takes from the trial summary.
STUDY_ATTRIBUTES = ["AGE", "AGEU", "NUMANIEU", "EXPSTDTC", "STRAIN", "SBSTRAIN", "SPECIES",
                    "SSTYP"]


def _first_nn(c: str) -> Column:
    """First non-null value of ``c`` in ascending ``row_no``."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("row_no")))


_DEAD_OR_SPARE = ("mort", "remplacant")


def live_ring() -> Column:
    """The second ring, else the first; words in place of a number are no ring."""
    def word(c: str) -> Column:
        dead, spare = (F.contains(F.lower(c), F.lit(text)) for text in _DEAD_OR_SPARE)
        return dead | spare
    return F.coalesce(*[F.when(~word(c), F.col(c)) for c in ("ring_2", "ring_1")])


def _ring_key(ring: Column) -> Column:
    return F.when(ring.rlike(r"^[0-9]+$") & (F.length(ring) < 5), F.lpad(ring, 5, "0")).otherwise(ring)


def animal_roster(weighings: DataFrame) -> DataFrame:
    """One row per bird: first treatment, arm, birth date and rings; earliest weighing."""
    w = (weighings.withColumns({"study_id": stored_study_id("study_code"), "ring": live_ring()})
         .where(F.col("pen").isNotNull() & F.col("animal_no").isNotNull()))
    return (w.repartition(tasks_for(weighings), *PEN).groupBy(*BIRD)  # copies of a row change no first or least value
            .agg(_first_nn("treatment").alias("treatment"), _first_nn("arm").alias("arm"),
                 _first_nn("birth_date").alias("birth_date"),
                 F.min("weigh_date").alias("first_date"),
                 _first_nn("ring_start").alias("ring_start"), _first_nn("ring").alias("ring")))


def study_attributes(ts: DataFrame) -> DataFrame:
    """Trial-summary values pivoted to one row per study (lowest sequence per code)."""
    t = ts.where(F.col("TSPARMCD").isin(STUDY_ATTRIBUTES))
    return t.groupBy("STUDYID").agg(*[
        F.min_by(F.when(F.col("TSPARMCD") == c, F.col("TSVAL")),
                 F.when(F.col("TSPARMCD") == c, F.col("TSSEQ"))).alias(c)
        for c in STUDY_ATTRIBUTES])


def _dm_base(roster: DataFrame, attributes: DataFrame, site: str) -> DataFrame:
    # numbered first, while the birds of a pen are still together
    n = F.row_number().over(Window.partitionBy("study_id", "pen", "first_date").orderBy("animal_no"))
    return (roster.withColumn("n", n)
            .join(attributes.withColumnRenamed("STUDYID", "study_id"), "study_id", "left")
            .withColumn("EUPOOLID", pool_id(F.col("study_id"), F.col("pen"), site))
            .withColumn("RFSTDTC", F.col("EXPSTDTC")))


def _dm_select(d: DataFrame, subjid: Column, usubjid: Column, site: str) -> DataFrame:
    null = F.lit(None).cast("string")
    return d.select(
        F.col("study_id").alias("STUDYID"), F.date_format("birth_date", "yyyy-MM-dd").alias("BRTHDTC"),
        F.lit("DM").alias("DOMAIN"), "AGEU", "SBSTRAIN", "SPECIES", "STRAIN",
        F.lit(site).alias("SITEID"), subjid.alias("SUBJID"), "EUPOOLID", usubjid.alias("USUBJID"),
        null.alias("RFSTDAT"), null.alias("RFSTTIM"), "RFSTDTC",
        (F.datediff(F.try_to_date("RFSTDTC"), F.col("birth_date")) + 1).cast("int").alias("AGE"),
        F.concat(F.lit("R"), F.col("arm").cast("string")).alias("ARMCD"),
        F.col("treatment").alias("ARM"), F.col("arm").cast("string").alias("SETCD"))


def demographics(roster: DataFrame, attributes: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """SEND DM: one row per bird with a temporary key numbered within its pen.

    Birds are numbered by animal number within study, pen and first
    weighing date; numbers restart per date, so keys of birds first weighed
    on different dates can collide (see :func:`key_collisions`).
    """
    d = _dm_base(roster, attributes, site)
    temp = F.concat(pad_number(F.col("n"), 5), F.lit("T"))
    return _dm_select(d, temp, F.concat(F.col("EUPOOLID"), F.lit("_"), temp), site)


def demographics_ringed(roster: DataFrame, attributes: DataFrame,
                        site: str = DEFAULT_SITE) -> DataFrame:
    """DM in the older layout: a bird with a starting ring id is keyed by it."""
    d = _dm_base(roster, attributes, site)
    ring = F.col("ring_start")
    temp = F.concat(pad_number(F.col("n"), 5), F.lit("T"))
    subjid = F.when(ring.isNull(), temp).when(ring > 1, pad_number(ring, 5))
    usubjid = F.when(ring.isNull(), F.concat(F.col("EUPOOLID"), F.lit("_"), temp)) \
        .when(ring > 0, F.concat(F.col("EUPOOLID"), F.lit("_"), pad_number(ring, 5)))
    return _dm_select(d, subjid, usubjid, site)


def subject_identifiers(weighings: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """SEND SI: temporary key of every ringed bird mapped to its ring-based key."""
    w = weighings.withColumns({"study_id": stored_study_id("study_code"), "ring": live_ring()}).where(F.col("ring").isNotNull())
    rings = (w.repartition(tasks_for(weighings), *PEN).groupBy(*PEN, "ring")  # copies of a row change neither value
             .agg(_first_nn("arm").alias("arm"), F.min("weigh_date").alias("first_date")))
    n = F.row_number().over(Window.partitionBy("study_id", "pen", "first_date")
                            .orderBy(F.col("arm").asc_nulls_last(), "ring"))
    pool = pool_id(F.col("study_id"), F.col("pen"), site)
    out = (rings.withColumn("EUPOOLID", pool)
           .withColumn("OSUBJID", F.concat(F.col("EUPOOLID"), F.lit("_"),
                                           pad_number(n, 5), F.lit("T"))))
    return out.select(F.lit("SI").alias("DOMAIN"), F.col("study_id").alias("STUDYID"), "EUPOOLID",
                      F.col("OSUBJID").alias("USUBJID"), "OSUBJID",
                      F.concat(F.col("EUPOOLID"), F.lit("_"), _ring_key(F.col("ring"))).alias("NSUBJID"))


def subject_identifiers_ringed(weighings: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """SI in the older layout: ring 1 plus the starting ring id as key.

    Rows whose ring 1 is null or exactly ``mort`` (any case) are dropped; a
    null starting id forms its own group.
    """
    w = (with_study_id(weighings)
         .where(F.col("ring_1").isNotNull() & (F.lower("ring_1") != "mort")))
    key = ["study_id", "pen", "ring_1", "ring_start"]
    g = (w.dropDuplicates(["row_no"]).groupBy(*key)
         .agg(_first_nn("arm").alias("arm"), F.min("weigh_date").alias("first_date")))
    n = F.row_number().over(Window.partitionBy("study_id", "pen", "first_date")
                            .orderBy(F.col("arm").asc_nulls_last(), "ring_1", "ring_start"))
    pool = pool_id(F.col("study_id"), F.col("pen"), site)
    ring_id = F.col("ring_start")
    usubjid = F.when(ring_id.isNull(), F.concat(pool, F.lit("_"), pad_number(n, 5), F.lit("T"))) \
        .when(ring_id > 0, F.concat(pool, F.lit("_"), pad_number(ring_id, 5)))
    ring_no = to_long(F.col("ring_1"))
    nsubjid = F.concat(pool, F.lit("_"),
                       F.when(ring_no > 0, ring_no.cast("string")).otherwise(F.lit("")))
    return g.select(F.lit("SI").alias("DOMAIN"), F.col("study_id").alias("STUDYID"),
                    pool.alias("EUPOOLID"), usubjid.alias("USUBJID"), usubjid.alias("OSUBJID"),
                    nsubjid.alias("NSUBJID"))


def reidentify_subjects(roster: DataFrame, attributes: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Demographics with every ringed bird under the key of its own ring.

    The ring comes from the bird's own weighings, so no bird takes another's
    key; birds without a ring keep their temporary key.
    """
    d = _dm_base(roster, attributes, site)
    temp = F.concat(pad_number(F.col("n"), 5), F.lit("T"))
    key = F.concat(F.col("EUPOOLID"), F.lit("_"), F.coalesce(_ring_key(F.col("ring")), temp))
    return _dm_select(d, temp, key, site)


def key_collisions(dm: DataFrame) -> DataFrame:
    """Subject keys carried by more than one bird, with their count."""
    return dm.groupBy("USUBJID").agg(F.count("*").alias("n")).where(F.col("n") > 1)
