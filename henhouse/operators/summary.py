"""Trial summary (TS): study-level parameters in long code/value form.

Parameters come from three places: the pen list (design), the protocol grid
(feed phases, study span, test products) and the study registry. Labels of
the parameter codes come from the code list, a fixed table of a few dozen
rows that is broadcast to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from henhouse.functions.keys import study_id
from henhouse.functions.text import trim_ws
from henhouse.operators import protocol as P

TS_COLUMNS = ["STUDYID", "DOMAIN", "TSSEQ", "TSPARMCD", "TSPARM", "TSVAL"]

#: Fixed study constants of growth trials, in TS codes.
STUDY_CONSTANTS = {"SSTYP": "Croissance", "SRANDOM": "Y", "TFCNTRY": "FRA", "AGE": "1",
                   "AGEU": "JOURS"}
#: Default test facility location.
DEFAULT_FACILITY = "Site 1"

#: Feed label of feed phases 1 to 3 (starter, grower, finisher), as spelled
#: in the study records.
FEED_LABELS = {1: "Aliment «?Standard?», STARTER", 2: "Aliment «?Standard?» GROWER",
               3: "Aliment «?Standard?» FINSHER"}

#: Registry columns and their TS codes.
REGISTRY_CODES = {"director": "STDIR", "technical_lead": "STTECHMA", "species": "SPECIES",
                  "trial_type": "SSSBTYP", "location": "TSTFNAM", "description": "STITLE"}

#: Species given to a loaded study missing from the registry.
FALLBACK_SPECIES = "Poulet"

#: Token prefixes that are not test products, lots or diets: none marks,
#: control and diet tags, treatment tags and wording about diet levels.
PRODUCT_STOP_PREFIX = (r"^(/|PC|NC|Témoin RS blé|Témoin RD|T[1-9]|régime|dig|et|niveau|énergie"
                       r"|haut|bas|BD)")


def code_list_lookup(code_list: DataFrame, domain: str = "TS") -> DataFrame:
    """Code to label of one domain; the entry with the highest row number wins."""
    return (code_list.where(F.col("domain") == domain).groupBy("parmcd")
            .agg(F.max_by("parm", "row_no").alias("parm")))


def with_labels(params: DataFrame, code_list: DataFrame) -> DataFrame:
    """Attach TSPARM labels; the last entry of a code wins."""
    lookup = code_list_lookup(code_list).withColumnsRenamed({"parmcd": "TSPARMCD", "parm": "TSPARM"})
    return (params.join(lookup, "TSPARMCD", "left")
            .select(F.col("STUDYID"), F.lit("TS").alias("DOMAIN"), F.col("TSSEQ").cast("int"),
                    "TSPARMCD", "TSPARM", F.col("TSVAL").cast("string")))


def _long(df: DataFrame, codes: list[str], seq: Column | int = 1) -> DataFrame:
    seq_col = seq if isinstance(seq, Column) else F.lit(seq)
    return df.select("STUDYID", seq_col.alias("TSSEQ"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("TSPARMCD"), F.col(c).cast("string").alias("TSVAL"))
        for c in codes])).alias("kv")).select("STUDYID", "TSSEQ", "kv.TSPARMCD", "kv.TSVAL")


def design_values(pens: DataFrame, facility: str = DEFAULT_FACILITY) -> DataFrame:
    """One row per study with its design parameters as columns."""
    p = (pens.withColumn("STUDYID", study_id(F.col("study_code")))
         .dropDuplicates(["STUDYID", "pen"]))
    agg = p.groupBy("STUDYID").agg(
        F.count("pen").alias("NUMEU"), F.sum("n_initial").alias("SPLANSUB"),
        F.avg("n_initial").alias("mean_n"), F.count_distinct("block").alias("blocks"),
        F.min_by("sex", F.when(F.col("sex").isNotNull(), F.col("row_no"))).alias("SBSTRAIN"))
    return agg.select(
        "STUDYID", F.col("NUMEU").cast("long").alias("NUMEU"), F.col("SPLANSUB").cast("long"),
        F.floor("mean_n").cast("long").alias("NUMANIEU"),
        F.when(F.col("blocks") > 0, F.floor(F.col("NUMEU") / F.col("blocks"))).cast("long")
        .alias("NUMEUARM"),
        "SBSTRAIN", F.substring_index("SBSTRAIN", " ", 1).alias("STRAIN"),
        *[F.lit(v).alias(k) for k, v in STUDY_CONSTANTS.items()],
        F.lit(facility).alias("TSTFLOC"))


DESIGN_CODES = ["NUMEU", "SPLANSUB", "NUMANIEU", "NUMEUARM", "SBSTRAIN", "STRAIN", "SSTYP",
                "SRANDOM", "TFCNTRY", "TSTFLOC", "AGE", "AGEU"]


def design_parameters(pens: DataFrame, code_list: DataFrame,
                      facility: str = DEFAULT_FACILITY) -> DataFrame:
    """Design parameters of each study from its pen list."""
    return with_labels(_long(design_values(pens, facility), DESIGN_CODES), code_list)


def feed_phase_parameters(block: DataFrame, code_list: DataFrame) -> DataFrame:
    """Start, end, duration and feed label of every dated ``P<n>`` milestone."""
    m = P.milestones(block).where(F.col("phase").isNotNull())
    labels = F.create_map(*[x for k, v in FEED_LABELS.items() for x in (F.lit(k), F.lit(v))])
    m = m.select("STUDYID", "phase",
                 F.date_format("prev_date", "yyyy-MM-dd").alias("FDSTDTC"),
                 F.date_format("date", "yyyy-MM-dd").alias("FDENDTC"),
                 F.concat(F.lit("P"), F.datediff("date", "prev_date").cast("string"), F.lit("D"))
                 .alias("FDDUR"),
                 F.try_element_at(labels, F.col("phase")).alias("FEED"))
    return with_labels(_long(m, ["FDSTDTC", "FDENDTC", "FDDUR", "FEED"], F.col("phase")), code_list)


def study_span_parameters(block: DataFrame, code_list: DataFrame) -> DataFrame:
    """Experiment start and end, study length and time to terminal sacrifice."""
    m = P.milestones(block)
    s = m.groupBy("STUDYID").agg(F.min("date").alias("d0"), F.max("date").alias("d1"),
                                 F.min("phase").alias("seq"))
    length = F.concat(F.lit("P"), F.datediff("d1", "d0").cast("string"), F.lit("D"))
    s = s.select("STUDYID", "seq", F.date_format("d0", "yyyy-MM-dd").alias("EXPSTDTC"),
                 F.date_format("d1", "yyyy-MM-dd").alias("EXPENDTC"), length.alias("SLENGTH"),
                 length.alias("TRMSAC"))
    return with_labels(_long(s, ["EXPSTDTC", "EXPENDTC", "SLENGTH", "TRMSAC"], F.col("seq")),
                       code_list)


def registry_values(registry: DataFrame) -> DataFrame:
    """Registry rows with building and room split out of the parent path."""
    parent = F.col("parent")
    after = F.when(parent.contains("-"), F.expr("substring(parent, instr(parent, '-') + 1)")) \
        .otherwise(parent)
    words = F.split(F.trim(F.regexp_replace(after, "-", " ")), " ")
    building = F.concat(F.lit("Bâtiment "), F.array_join(F.slice(words, 1, 2), ""))
    room = F.trim(F.array_join(F.slice(words, F.lit(3), F.size(words)), " "))
    return registry.withColumns({
        "STUDYID": study_id(F.col("study_code")),
        "BUILDNUM": F.when(parent.isNotNull(), building),
        "ROOMNUM": F.when(parent.isNotNull(), room)})


def registry_parameters(registry: DataFrame, code_list: DataFrame) -> DataFrame:
    """Registry unpivoted to TS codes; repeats of a code are numbered by row."""
    r = registry_values(registry)
    items = [F.struct(F.lit(code).alias("TSPARMCD"), F.col(col).alias("TSVAL"))
             for col, code in REGISTRY_CODES.items()]
    items += [F.struct(F.lit("BUILDNUM").alias("TSPARMCD"), F.col("BUILDNUM").alias("TSVAL")),
              F.struct(F.lit("ROOMNUM").alias("TSPARMCD"), F.col("ROOMNUM").alias("TSVAL"))]
    long = (r.select("STUDYID", "row_no", F.explode(F.array(*items)).alias("kv"))
            .select("STUDYID", "row_no", "kv.TSPARMCD",
                    F.regexp_replace("kv.TSVAL", r"[\r\n]", "").alias("TSVAL")))
    seq = F.row_number().over(Window.partitionBy("STUDYID", "TSPARMCD").orderBy("row_no"))
    return with_labels(long.withColumn("TSSEQ", seq).drop("row_no"), code_list)


def registry_fallback(registry: DataFrame, pens: DataFrame, code_list: DataFrame) -> DataFrame:
    """Registry parameters of loaded studies; a study missing from it gets a species row."""
    loaded = pens.select(study_id(F.col("study_code")).alias("STUDYID")).distinct()
    params = registry_parameters(registry, code_list).join(loaded, "STUDYID", "left_semi")
    known = registry.select(study_id(F.col("study_code")).alias("STUDYID")).distinct()
    missing = (loaded.join(known, "STUDYID", "left_anti")
               .select("STUDYID", F.lit(1).alias("TSSEQ"), F.lit("SPECIES").alias("TSPARMCD"),
                       F.lit(FALLBACK_SPECIES).alias("TSVAL")))
    return params.unionByName(with_labels(missing, code_list))


def protocol_tokens(block: DataFrame) -> DataFrame:
    """Per arm column: test products, lots and main ingredient as tokens.

    Items split on ``+``; lots on the word ``et`` or ``&``; the main
    ingredient is kept whole. ``pos`` orders tokens within a cell.
    """
    g = P.arm_attributes(block)
    g = g.where(F.col("label").isin("Items", "Lots", "MP principale") & F.col("value").isNotNull())
    split = (F.when(F.col("label") == "Items", F.split("value", r"\+"))
             .when(F.col("label") == "Lots",
                   F.split("value", r"(?<![\p{L}\p{N}])et(?![\p{L}\p{N}])|&"))
             .otherwise(F.array("value")))
    code = (F.when(F.col("label") == "Items", "TESTPROD").when(F.col("label") == "Lots", "REFPT")
            .otherwise("DIET"))
    return g.select("source_file", "study_code", study_id(F.col("study_code")).alias("STUDYID"),
                    "col_no", code.alias("TSPARMCD"),
                    F.posexplode(split).alias("pos", "token")) \
        .withColumn("token", trim_ws(F.col("token")))


def protocol_names(block: DataFrame) -> DataFrame:
    """Protocol tokens as names in ``TSVAL``.

    Tokens starting with a stop prefix are dropped; activity suffixes
    (``<n> FTU``) and percentage prefixes (``<n.n>%``) are cut off.
    """
    t = protocol_tokens(block).where(~F.col("token").rlike(PRODUCT_STOP_PREFIX))
    v = F.split(F.col("token"), r"\d+\s+FTU")[0]
    v = F.element_at(F.split(v, r"\d+\.\d+%"), -1)
    return t.withColumn("TSVAL", trim_ws(v)).where(F.col("TSVAL").isNotNull() & (F.col("TSVAL") != ""))


def product_parameters(block: DataFrame, code_list: DataFrame) -> DataFrame:
    """Test products, lots and diets, deduplicated and numbered by first appearance."""
    first = protocol_names(block).groupBy("STUDYID", "TSPARMCD", "TSVAL").agg(
        F.min(F.struct("col_no", "pos")).alias("first"))
    seq = F.row_number().over(Window.partitionBy("STUDYID", "TSPARMCD").orderBy("first"))
    return with_labels(first.withColumn("TSSEQ", seq).drop("first"), code_list)


def trial_summary(parts: list[DataFrame]) -> DataFrame:
    """The TS table: all parameter families of every study together."""
    out = parts[0].select(*TS_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*TS_COLUMNS))
    return out
